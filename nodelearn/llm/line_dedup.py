"""Boilerplate lines that many sites share, kept in one document and removed from the others."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodelearn.llm.batches import parts_by_bytes
from nodelearn.llm.storage import stored
from nodelearn.llm.words import VISIBLE, grams, hash_words

LEAST_SITES = 5
# Lines of fewer words are too common in ordinary prose to be judged.
LEAST_WORDS = 3
# Lines of more words don't recur by chance: a second document is enough, on whatever site.
LONG_WORDS = 50
SKETCH_ERROR = 0.05


def hash_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Lines of all texts, the hash of the words of each, their number, and the number of lines of each text."""
    parts = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    lines = parts.flatten()
    words = hash_words(lines, VISIBLE)
    size, out = np.diff(words.first), np.zeros(len(lines), np.int64)
    for n in np.unique(size[size > 0]):
        at = np.flatnonzero(size == n)
        # Runs of equal length share one pass; each pass reads only the words of its own lines.
        own = words.hashes[(words.first[at][:, None] + np.arange(n)).ravel()]
        out[at] = grams(own, int(n))[:: int(n)].view(np.int64)
    return lines, out, size, np.asarray(parts.value_lengths())


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts_by_bytes(batches, 2):
        _, hashes, size, count = hash_lines(part.column(2))
        offsets = pa.array(np.r_[0, np.cumsum(count)].astype(np.int32))
        lines = pa.StructArray.from_arrays([pa.array(hashes), pa.array(size)], ["line", "words"])
        yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.ListArray.from_arrays(offsets, lines)], ["id", "site", "lines"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebuild each text without the lines in its list; the other columns pass through."""
    for batch in parts_by_bytes(batches, 0):
        texts, drop = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        removed = np.zeros(batch.num_rows, np.int64)
        at = np.array([i for i, d in enumerate(drop) if d and texts[i]], np.int64)
        if len(at):
            lines, hashes, _, count = hash_lines(batch.column(0).take(pa.array(at)))
            lines, end = lines.to_pylist(), np.cumsum(count)
            for i, a, b in zip(at, end - count, end):
                keep = ~np.isin(hashes[a:b], drop[i])
                removed[i] = (~keep).sum()
                texts[i] = "\n".join(line for line, k in zip(lines[a:b], keep) if k)
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(removed), *batch.columns[2:]], ["text", "removed", *batch.schema.names[2:]])


def remove_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source", count_col: str = "removed_lines") -> DataFrame:
    """Remove lines that many sites share, and long lines that any documents share, but for the document with the smallest id.

    Returns the columns of ``docs`` with the text rewritten, and ``count_col``, the
    number of its removed lines, in place of any column of that name.
    A line is shared if it stands on LEAST_SITES or more distinct sites or, with
    more than LONG_WORDS words, in two or more documents. Lines are equal if
    their words are, whatever the case of A-Z and the white space between. Lines
    of fewer than LEAST_WORDS words stay, as do passages inside lines that differ
    otherwise. Shared lines go
    whatever share of a document they make up, so a text may end up empty. A null
    site is a site of its own; null texts stay null; rows with a null id, or that
    repeat an id, are treated as one document.

    Each line's sites are counted by a HyperLogLog sketch, merged by partial
    aggregation; only lines whose estimate is clearly above the threshold go
    without an exact count. Sites that share a register make an estimate too low
    by whole sites, so no line is ruled out by it. Lines seen on a single site
    never get a sketch.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.xxhash64(site_col), F.lit(0)).alias("site"), F.col(text_col).cast("string").alias("text"))
    id_type = dict(texts.dtypes)["id"]
    described = stored(texts.mapInArrow(_describe, f"id {id_type}, site long, lines array<struct<line: long, words: long>>"), "lines")
    lines = described.select("id", "site", F.explode("lines").alias("l")).select("id", "site", "l.*").where(F.col("words") >= LEAST_WORDS)

    several_sites = F.min("site") != F.max("site")
    several_ids = (F.min("id") != F.max("id")) | F.count("id").between(1, F.count("*") - 1)
    long_line = F.max("words") > LONG_WORDS
    spread = lines.groupBy("line").agg(F.min("id").alias("keeper"), long_line.alias("long"), F.when(long_line, several_ids).otherwise(several_sites).alias("several"))
    spread = stored(spread.where("several").select("line", "keeper", "long"), "shared-lines")
    shared = lines.join(spread, "line").select("line", "site", "keeper", "long", "id")
    sketched = shared.where("not long").groupBy("line").agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"))
    margin = 1 + 4 * SKETCH_ERROR
    sketched = stored(sketched, "site-spread")
    near = sketched.where(F.col("sites") < LEAST_SITES * margin).select("line")
    exact = shared.join(near, "line").select("line", "site").distinct().groupBy("line").agg(F.count("*").alias("sites")).where(F.col("sites") >= LEAST_SITES)
    boilerplate = sketched.where(F.col("sites") >= LEAST_SITES * margin).select("line").union(exact.select("line")).union(spread.where("long").select("line"))

    dropped = shared.join(boilerplate, "line").where(~F.col("id").eqNullSafe(F.col("keeper")))
    dropped = dropped.groupBy(F.col("id").alias("_id")).agg(F.collect_set("line").alias("_drop"))

    kept = [c for c in docs.columns if c != count_col]
    others = F.struct(F.lit(0).alias("place"), *(docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(kept) if c != text_col))
    rows = docs.join(dropped, docs[id_col].eqNullSafe(dropped["_id"]), "left")
    rows = rows.select(docs[text_col].cast("string").alias("text"), dropped["_drop"].alias("drop"), others.alias("others"))
    out = rows.mapInArrow(_remove, f"text string, removed long, others {rows.schema['others'].dataType.simpleString()}")
    return out.select(*(F.col("text" if c == text_col else f"others.c{i}").alias(c) for i, c in enumerate(kept)), F.col("removed").alias(count_col))
