"""Benchmark passages inside training documents, found by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nodelearn.llm.batches import parts_by_bytes
from nodelearn.llm.storage import stored
from nodelearn.llm.words import ALPHANUMERIC, Words, grams, hash_words

# A shared span of SPAN words holds WINDOW runs of GRAM words. The one with the smallest hash is the fingerprint
# of the span, and REST words on either side of it are enough to tell how far the match goes.
SPAN, GRAM = 13, 9
WINDOW, REST = SPAN - GRAM + 1, SPAN - GRAM
FILTER_BITS = 1 << 23
PRINTS = "array<struct<span: long, fingerprint: long, start: long, around: array<long>>>"


def winnow(hashes: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Places of the smallest of WINDOW hashes, the last one if equal, for the windows that begin at ``windows``; each place once."""
    low, place, width = hashes, np.arange(len(hashes)), 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        later = low[step:] <= low[:-step]
        low, place, width = np.where(later, low[step:], low[:-step]), np.where(later, place[step:], place[:-step]), width + step
    chosen = np.zeros(len(hashes), bool)
    chosen[place[windows]] = True
    return np.flatnonzero(chosen)


def _around(words: Words, start: np.ndarray, owner: np.ndarray) -> pa.Array:
    """The REST words before each run of GRAM words, nearest first, and the REST words after it; null beyond the text."""
    at = start[:, None] + np.r_[-1 : -REST - 1 : -1, GRAM:SPAN]
    outside = (at < words.first[owner][:, None]) | (at >= words.first[owner + 1][:, None])
    near = words.hashes.view(np.int64)[np.where(outside, start[:, None], at)]
    offsets = np.arange(0, at.size + 1, at.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(near.ravel(), mask=outside.ravel()))


def _fingerprints(words: Words, span: int, allowed: np.ndarray | None) -> pa.Table:
    """The fingerprints of all runs of ``span`` words, for those shorter than SPAN the runs themselves.

    ``allowed`` is a bit table of fingerprints; without it, only texts of ``span`` words or, for SPAN, of more are read.
    """
    size = np.diff(words.first)
    hashes = grams(words.hashes, GRAM if span == SPAN else span)
    start = np.arange(max(len(words.hashes) - span + 1, 0))
    owner = np.searchsorted(words.first, start, "right") - 1
    inside = start + span <= words.first[owner + 1]
    if allowed is None:
        inside &= np.minimum(size[owner], SPAN) == span
    start = start[inside]
    if span == SPAN and len(start):
        start = winnow(hashes, start)
    if allowed is not None:
        bit = (hashes[start] & np.uint64(FILTER_BITS - 1)).astype(np.int64)
        start = start[(allowed[bit >> 3] >> (bit & 7) & 1).astype(bool)]
    owner = np.searchsorted(words.first, start, "right") - 1
    columns = [np.full(len(start), span), hashes[start].view(np.int64), start - words.first[owner], _around(words, start, owner), owner]
    return pa.table(columns, ["span", "fingerprint", "start", "around", "owner"])


def _scan(spans: list[int], allowed: np.ndarray | None):
    """Rows (id, n_words, prints) with the fingerprints of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_by_bytes(batches, 1):
            words = hash_words(part.column(1), ALPHANUMERIC)
            found = pa.concat_tables(_fingerprints(words, span, allowed) for span in spans or [SPAN]).sort_by("owner").combine_chunks()
            offsets = np.searchsorted(found["owner"].to_numpy(), np.arange(part.num_rows + 1)).astype(np.int32)
            prints = found.drop_columns("owner").to_struct_array().combine_chunks()
            columns = [part.column(0), pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(offsets), prints)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "prints"])

    return run


def _equal_words(side: int) -> Column:
    """How many words in a row are equal before (0) or after (1) a shared run."""
    part = lambda name: F.slice(name, side * REST + 1, REST)
    differs = F.zip_with(part("around"), part("item_around"), lambda a, b: F.coalesce(a != b, F.lit(True)))
    first = F.array_position(differs, True)
    return F.when(first == 0, REST).otherwise(first - 1)


def _filter(index: DataFrame) -> np.ndarray:
    """A bit table of all fingerprints. Its size is fixed; a larger benchmark only lets more false candidates through."""
    bit = F.col("fingerprint").bitwiseAND(F.lit(FILTER_BITS - 1))
    octets = index.select(bit.alias("bit")).groupBy(F.shiftright("bit", 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, cast(bit & 7 as int))")))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    rows = octets.toArrow()
    out[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return out


def benchmark_index(items: DataFrame) -> DataFrame:
    """The fingerprints of (id, text) rows as (span, fingerprint, item, item_around), each once."""
    prints = items.mapInArrow(_scan(list(range(1, SPAN + 1)), None), f"id string, n_words long, prints {PRINTS}")
    return prints.select(F.col("id").alias("item"), F.explode("prints").alias("p")).select("p.span", "p.fingerprint", "item", F.col("p.around").alias("item_around")).distinct()


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Measure how much of each document repeats benchmark items.

    Any SPAN consecutive words of an item that occur in a document count, as
    does a whole item of fewer words. Words are runs of digits, letters and
    characters outside ASCII, with A-Z as a-z.

    Returns one row per document row: id, n_words, n_hit (words inside an
    occurrence), items (ids of the items found, sorted as text), n_items, and
    contaminated: true if hits make up at least a twentieth of the words.
    Null texts have no words; items without words or id match nothing; repeated
    items, ids and rows are handled one by one; an empty benchmark hits nothing.

    Both sides are winnowed: of the GRAM-word runs in each span of SPAN words, the
    one with the smallest hash is kept. Equal spans keep the same one, so every
    shared span is met. Document fingerprints that no item has are dropped in the
    scan by a fixed-size bit table. The others are joined with those of the items,
    and each match is extended word by word in both directions.
    """
    tests = items.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).cast("string").alias("text")).where("id is not null")
    index = stored(benchmark_index(tests), "benchmark-index")
    spans = sorted(r.span for r in index.select("span").distinct().collect())  # SPAN values at most
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = dict(rows.dtypes)["id"]
    scanned = rows.mapInArrow(_scan(spans, _filter(index)), f"id {id_type}, n_words long, prints {PRINTS}")
    scanned = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "document-fingerprints")

    candidates = scanned.where(F.size("prints") > 0).select("row", F.explode("prints").alias("p")).select("row", "p.*")
    whole = F.col("span") < SPAN
    before, after = (F.when(whole, 0).otherwise(_equal_words(side)) for side in (0, 1))
    length = F.when(whole, F.col("span")).otherwise(before + GRAM + after)
    matches = candidates.join(index, ["span", "fingerprint"]).select("row", "item", "span", (F.col("start") - before).alias("start"), length.alias("length"))
    hits = stored(matches.where(F.col("length") >= F.col("span")).drop("span").withColumnRenamed("length", "span").distinct(), "benchmark-hits")
    end = F.col("start") + F.col("span")
    before = Window.partitionBy("row").orderBy("start", "span").rowsBetween(Window.unboundedPreceding, -1)
    fresh = end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))
    covered = hits.select("row", "span", "start").distinct().select("row", F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    named = hits.select("row", "item").distinct().groupBy("row").agg(F.array_sort(F.collect_list("item")).alias("items"))
    out = scanned.drop("prints").join(covered, "row", "left").join(named, "row", "left")
    n_hit, found = F.coalesce("n_hit", F.lit(0).cast("long")), F.coalesce("items", F.array().cast("array<string>"))
    return out.select(
        F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), F.size(found).cast("long").alias("n_items"), found.alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
