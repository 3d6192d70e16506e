"""Document quality by attention over passages, learned from labels of whole documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodelearn.llm.batches import parts_by_bytes
from nodelearn.llm.encoding import forget_encoders
from nodelearn.llm.words import VISIBLE, hash_words

PASSAGE_BYTES = 512
# Passages described at a time: memory stays bounded however long a text is.
BLOCK_PASSAGES = 2_048
# Most labelled documents that a classifier is fitted on, half of them of each label if there are enough,
# and most passages of each, evenly spread over its text.
TRAINING_DOCUMENTS, TRAINING_PASSAGES = 3_000, 256
GOOD = 0.7

# Kinds of characters; a passage is described by how often each kind follows each other.
_KINDS = ["\n\r\t\v\f", " ", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,", "'\"()-:;", "!?"]
_CLASS = np.full(256, len(_KINDS), np.int64)
_CLASS[128:] = len(_KINDS) + 1
for _k, _characters in enumerate(_KINDS):
    _CLASS[list(_characters.encode())] = _k
_CLASSES = len(_KINDS) + 2
FEATURES = _CLASSES**2 + 2


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of every text, and the number of passages of each text; at least one."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    n = len(texts)
    if not n:
        return np.zeros((0, FEATURES), np.float32), np.zeros(0, np.int64)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    count = np.maximum(1, -(-np.diff(ends) // PASSAGE_BYTES))
    owner = np.repeat(np.arange(n), count)
    start = ends[:-1][owner] + PASSAGE_BYTES * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
    bounds, data = np.r_[start, ends[-1]], texts.buffers()[2] or pa.py_buffer(b"")
    blocks = range(0, len(owner), BLOCK_PASSAGES)
    return np.concatenate([_describe(data, bounds[i : i + BLOCK_PASSAGES + 1]) for i in blocks]), count


def _describe(data: pa.Buffer, bounds: np.ndarray) -> np.ndarray:
    """Features of adjoining passages, given where in the data they begin and end."""
    n, length = len(bounds) - 1, np.diff(bounds)
    kind, passage = _CLASS[np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]], np.repeat(np.arange(n), length)
    pairs = passage[1:] * _CLASSES**2 + kind[:-1] * _CLASSES + kind[1:]
    pairs = np.bincount(pairs[passage[1:] == passage[:-1]], minlength=n * _CLASSES**2).reshape(n, -1)
    words = hash_words(pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(bounds), data]), VISIBLE)
    many = np.diff(words.first)
    key = np.sort(np.repeat(np.arange(n), many) << 40 | (words.hashes >> np.uint64(24)).astype(np.int64))
    distinct = np.bincount(key[np.diff(key, prepend=-1) != 0] >> 40, minlength=n)
    some, letters = np.maximum(many, 1), np.maximum(length, 1)
    extra = np.stack([distinct / some, np.log1p(length / some)], axis=1)
    return np.hstack([np.sqrt(pairs / letters[:, None]), extra]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageClassifier:
    """Gated attention over passages: score = f(sum of a_k h_k), with weights a learned from document labels."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def _forward(self, x: np.ndarray, count: np.ndarray) -> dict[str, np.ndarray]:
        w, first = self.weights, np.cumsum(count) - count
        owner = np.repeat(np.arange(len(count)), count)
        tanh, gate, code = np.tanh(x @ w["attend"]), _sigmoid(x @ w["gate"]), np.tanh(x @ w["encode"])
        raw = (tanh * gate) @ w["mix"]
        share = np.exp(raw - np.maximum.reduceat(raw, first)[owner])
        share /= np.add.reduceat(share, first)[owner]
        bag = np.add.reduceat(share[:, None] * code, first)
        return {"tanh": tanh, "gate": gate, "code": code, "share": share, "bag": bag, "score": _sigmoid(bag @ w["out"] + w["bias"]), "owner": owner, "first": first}

    def score(self, features: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each document, given the features of its passages."""
        return self._forward((features - self.mean) / self.scale, count)["score"] if len(count) else np.zeros(0)

    @classmethod
    def fit(cls, features: np.ndarray, count: np.ndarray, labels: np.ndarray, steps: int = 200, width: int = 16, rate: float = 0.02) -> PassageClassifier:
        """Fit by Adam on all documents at once, both labels weighing the same."""
        random = np.random.default_rng(5)
        model = cls(features.mean(axis=0), features.std(axis=0) + 0.01)
        x = ((features - model.mean) / model.scale).astype(np.float32)
        near = lambda *shape: random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        w = model.weights = {k: near(x.shape[1], width) for k in ("attend", "gate", "encode")} | {"mix": near(width), "out": near(width), "bias": np.zeros(1, np.float32)}
        first_moment, second_moment = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        weight = np.where(labels == 1, 0.5 / max((labels == 1).sum(), 1), 0.5 / max((labels == 0).sum(), 1)).astype(np.float32)
        for step in range(1, steps + 1):
            f = model._forward(x, count)
            error = (f["score"] - labels.astype(np.float32)) * weight
            back = (error[:, None] * w["out"])[f["owner"]]
            gain = f["share"] * (f["code"] * back).sum(axis=1)
            gain -= f["share"] * np.add.reduceat(gain, f["first"])[f["owner"]]
            slope = gain[:, None] * w["mix"]
            grad = {
                "attend": x.T @ (slope * f["gate"] * (1 - f["tanh"] ** 2)),
                "gate": x.T @ (slope * f["tanh"] * f["gate"] * (1 - f["gate"])),
                "encode": x.T @ (f["share"][:, None] * back * (1 - f["code"] ** 2)),
                "mix": (f["tanh"] * f["gate"]).T @ gain,
                "out": f["bag"].T @ error,
                "bias": error.sum(keepdims=True),
            }
            for k, g in grad.items():
                g = g + 1e-4 * w[k]
                first_moment[k] += 0.1 * (g - first_moment[k])
                second_moment[k] += 0.001 * (g * g - second_moment[k])
                w[k] = (w[k] - rate * first_moment[k] / (1 - 0.9**step) / (np.sqrt(second_moment[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts_by_bytes(batches, 1):
        x, count = encode_passages(batch.column(1))
        own = np.split(x, np.cumsum(count)[:-1])
        packed = [p[np.unique(np.linspace(0, len(p) - 1, TRAINING_PASSAGES).astype(int))].tobytes() for p in own]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["label", "passages"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", limit: int = TRAINING_DOCUMENTS) -> PassageClassifier | None:
    """Fit a classifier on at most ``limit`` labelled documents, picked by a hash of their ids.

    Labels other than 0 and 1, labels without a document, and ids with both
    labels are left out. Returns None if no label is left. Without examples of
    one label, the classifier learns to expect the other.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label")).where("label in (0, 1)")
    known = known.groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("other")).where("label = other").select("id", "label")
    picked = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(limit // 2) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = texts.join(F.broadcast(picked[0].union(picked[1])), "id").select("label", "text").mapInArrow(_features, "label long, passages binary").toArrow()
    if not rows.num_rows:
        return None
    bags = [np.frombuffer(p, np.float32).reshape(-1, FEATURES) for p in rows["passages"].to_pylist()]
    return PassageClassifier.fit(np.concatenate(bags), np.array([len(b) for b in bags]), rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: PassageClassifier | None, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """Add ``score_col``, from 0 to 1, to every row; only the text is looked at.

    A column that already has this name is replaced. Texts that are null or blank
    score 0. Without a model all others score 1, so that nothing is rejected for
    want of labels. The rows pass through Python once, a few megabytes at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for part in parts_by_bytes(batches, 0):
            texts = pc.fill_null(part.column(0), "")
            score = np.ones(part.num_rows) if model is None else model.score(*encode_passages(texts)).astype(np.float64)
            score[np.asarray(pc.match_substring_regex(texts, r"^\s*$"))] = 0
            yield pa.RecordBatch.from_arrays([pa.array(score), *part.columns], ["score", "text", "others"])

    kept = [c for c in docs.columns if c != score_col]
    others = F.struct(F.lit(0).alias("place"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept) if c != text_col))
    rows = docs.select(F.col(text_col).cast("string").alias("text"), others.alias("others"))
    scored = rows.mapInArrow(run, f"score double, text string, others {rows.schema['others'].dataType.simpleString()}")
    text = F.col("text").cast(docs.schema[text_col].dataType)
    columns = [text.alias(c) if c == text_col else F.col(f"others.c{i}").alias(c) for i, c in enumerate(kept)]
    return scored.select(*columns, F.col("score").alias(score_col))
