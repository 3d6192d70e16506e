"""Token counts of whole texts, counting whole-token words without merging them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodelearn.llm.encoding import PieceSplitter

CONTEXT_TOKENS = 4096
MARK = "\u2581"  # stands for a space inside the vocabulary


class TokenCounter:
    """Counts the tokens of texts under a sentencepiece BPE model.

    No vocabulary entry spans a word and the space after it, so words that
    follow single spaces are merged independently. The constructor checks this,
    and encodes every vocabulary string alone: those that come out as one token
    are counted by looking them up, and only other words are merged.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError(f"{path} has tokens that span words; its words can't be counted one by one")
        words = [p[1:] for p in pieces if p.startswith(MARK) and len(p) > 1]
        self.whole = pa.array([w for w, ids in zip(words, self.model.encode(words, num_threads=1)) if len(ids) == 1], pa.large_string())
        self.split = PieceSplitter("", f"^ |  | $|{MARK}", f"(?<=[^ {MARK}])(?= [^ {MARK}])")

    def __call__(self, texts: pa.Array) -> np.ndarray:
        if not len(texts):
            return np.zeros(0, np.int64)
        pieces, code, first = self.split(texts)
        words = pa.array(pieces, pa.large_string())
        count = np.asarray(pc.is_in(words, value_set=self.whole)).astype(np.int64)
        rest = np.flatnonzero(count == 0)
        for i in range(0, len(rest), 20_000):
            part = rest[i : i + 20_000]
            count[part] = [len(ids) for ids in self.model.encode([pieces[j] for j in part], num_threads=1)]
        return np.add.reduceat(count[code], first)


@lru_cache(maxsize=4)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, model_path: str, limit: int = CONTEXT_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, n_bytes of the UTF-8 text, n_tokens, and whether they exceed ``limit``.

    A null text counts as empty, with no bytes and no tokens. Rows are scored
    one by one, so null and repeated ids pass through. ``model_path`` must exist
    on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_path)
        for batch in batches:
            for i in range(0, batch.num_rows, 2_000):
                part = batch.slice(i, 2_000)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(counter(part.column(2)))], ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = rows.mapInArrow(run, "id long, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
