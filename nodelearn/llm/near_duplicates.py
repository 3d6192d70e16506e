"""Near-duplicate documents: MinHash banding, exact confirmation, connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodelearn.llm.components import connected_components
from nodelearn.llm.storage import stored
from nodelearn.llm.words import VISIBLE, grams, hash_words, mix

BANDS = 32
# A block of documents compared at once holds at most about so many documents or shingles.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1 << 20


def shingle_set(words: np.ndarray, k: int) -> np.ndarray:
    """Sorted distinct k-word shingles; a text of fewer words is one shingle."""
    return np.unique(grams(words, min(k, len(words)))) if len(words) else words[:0]


@lru_cache(maxsize=4)
def _hash_functions(count: int) -> np.ndarray:
    """Odd factors and summands of hash functions on 32-bit values."""
    return np.random.default_rng(7).integers(0, 2**32, (2, count), np.uint32) | np.array([[1], [0]], np.uint32)


def minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """The minimum of each of ``count`` universal hash functions over a set of shingles."""
    random = _hash_functions(count)
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    out = np.full(count, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(out, (short[i : i + 1024] * random[0] + random[1]).min(axis=0), out=out)
    return out


def band_keys(shingles: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` minima."""
    own = minima(shingles, BANDS * rows).reshape(BANDS, rows).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(rows):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + own[:, i])
    return keys


def _sign(k: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hash_words(batch.column(1), VISIBLE)
            size, same, bands, known = [], [], [], {}
            for i in range(batch.num_rows):
                own = shingle_set(words.of(i), k)
                key = blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None
                if key is not None and key not in known:
                    known[key] = band_keys(own, rows).view(np.int64)
                size.append(len(own))
                same.append(key)
                bands.append(known.get(key))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "same", "bands"],
            )

    return run


def _shingles(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hash_words(batch.column(1), VISIBLE)
            sets = [shingle_set(words.of(i), k).tobytes() for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    return run


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Exact intersection sizes between all sets of two bounded lists."""
    sizes = [len(s) for s in left + right]
    values, code = np.unique(np.concatenate(left + right), return_inverse=True)
    code, owner = code[order := np.argsort(code, kind="stable")], np.repeat(np.arange(len(sizes)), sizes)[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, len(values), 4096):
        a, b = np.searchsorted(code, (low, low + 4096))
        has = np.zeros((len(sizes), 4096), np.float32)
        has[owner[a:b], code[a:b] - low] = 1
        out += has[: len(left)] @ has[len(left) :].T
    return out.astype(np.int64)


def _links(percent: int):
    """Links that join the sets of one pair of blocks: a spanning forest of all pairs that are similar enough."""

    def run(group: pa.Table) -> pa.Table:
        ids, sides = group["id"].to_numpy(), group["side"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        left = np.flatnonzero(sides == 0)
        right = np.flatnonzero(sides == 1) if (sides == 1).any() else left
        shared = overlaps([sets[i] for i in left], [sets[i] for i in right])
        sizes = np.array([len(s) for s in sets])
        similar = 100 * shared >= percent * (sizes[left][:, None] + sizes[right][None, :] - shared)
        a, b, seen, todo = [], [], set(), list(range(len(sets)))
        near = {int(i): right[similar[n]] for n, i in enumerate(left)}
        for n, i in enumerate(right):
            near[int(i)] = np.union1d(near.get(int(i), right[:0]), left[similar[:, n]])
        while todo:  # walk each connected part once
            start = todo.pop()
            if start in seen:
                continue
            seen.add(start)
            front = [start]
            while front:
                i = front.pop()
                for j in near.get(i, ()):
                    if (j := int(j)) not in seen:
                        seen.add(j)
                        front.append(j)
                        a.append(ids[i])
                        b.append(ids[j])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns (id, n_shingles, component_id, kept) for every row with an id:
    the size of its set, the smallest id it is linked to through any chain of
    links, and whether it is that document. Texts that are null or have no
    words form no set and link with nothing. Rows that repeat an id count as
    linked. Ties cannot arise: a group is named by its smallest id.

    Equal sets are merged first, so exact copies cost one row each. Sets that
    share all minima of a band meet in a family; inside a family, bounded
    blocks are compared on their full sets, so a large family is spread over
    many tasks. The number of minima in a band follows from ``percent`` so that
    a pair at the threshold misses every band with a chance under 0.01%.
    """
    rows = int(math.log(0.25) / math.log(percent / 100))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    signed = stored(
        texts.mapInArrow(_sign(shingle_words, rows), "id long, n_shingles long, same binary, bands array<long>"), "signatures"
    )
    distinct = stored(signed.where("same is not null").groupBy("same").agg(F.min(F.struct("id", "n_shingles", "bands")).alias("one")).select("same", "one.*"), "distinct")
    banded = distinct.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    families = connected_components(banded.join(shared, "band").select(F.col("id").alias("a"), F.col("low").alias("b")))
    families = stored(families.join(distinct.select(F.col("id").alias("node"), "n_shingles"), "node"), "families")
    blocks = families.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    # Each document goes to every pair of blocks that holds its own.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = (
        families.join(blocks, "component")
        .withColumn("own", own)
        .select("component", F.col("node").alias("id"), "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("component", "id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("int").alias("side"))
    )
    sets = texts.join(families.select(F.col("node").alias("id")), "id", "left_semi").mapInArrow(_shingles(shingle_words), "id long, shingles binary")
    links = placed.join(sets, "id").groupBy("component", "i", "j").applyInArrow(_links(percent), "a long, b long")
    found = connected_components(links)
    named = distinct.select("same", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("same", F.coalesce("component", "id").alias("component"))
    return (
        signed.join(named, "same", "left")
        .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
    )
