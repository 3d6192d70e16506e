"""Short codes for vectors: each of several equal parts is replaced by its nearest codebook entry.

The nearest entry is found by pivots. The distances from every part to a few fixed
pivots are computed once and kept. In each round, the difference between a part's
and an entry's distance to the same pivot is a lower bound of their own distance.
Entries are tried in the order of these bounds, and an entry's exact distance, in
integers, is computed only if its bound doesn't rule it out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodelearn.llm.storage import stored

PARTS, ENTRIES, ROUNDS, PIVOTS = 16, 64, 2, 6
SCALE = 256
# Components beyond this would leave the range in which sums of squares are exact.
LARGEST = 2.0**20
# Bounds are kept as 32-bit numbers; this share of a distance covers their rounding.
SLACK = 1e-5


def farthest_first(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the points, each as far as possible from those taken before; fewer if there are fewer."""
    taken = [0]
    gap = ((points - points[0]) ** 2).sum(axis=1)
    while len(taken) < min(count, len(points)):
        taken.append(int(gap.argmax()))
        gap = np.minimum(gap, ((points - points[taken[-1]]) ** 2).sum(axis=1))
    return points[taken]


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distance of every point to each of the others."""
    return np.sqrt(((points[:, None, :] - others[None, :, :]) ** 2).sum(axis=2, dtype=np.float64))


def nearest_entries(part: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each part's nearest entry (ties to the lower index), its squared distance, and the exact distances computed.

    ``to_pivots`` holds the distances from the parts to the pivots.
    """
    from_entries = distances(entries, pivots)
    bound = np.zeros((len(part), len(entries)))
    for k in range(len(pivots)):
        far = to_pivots[:, k : k + 1].astype(np.float64) + from_entries[:, k]
        np.maximum(bound, np.abs(to_pivots[:, k : k + 1] - from_entries[:, k]) - SLACK * far, out=bound)
    choice, best = np.full(len(part), len(entries)), np.full(len(part), np.iinfo(np.int64).max)
    rows, evaluated = np.arange(len(part)), 0
    while len(rows):
        entry = bound.argmin(axis=1)
        # Bounds come in rising order: once one exceeds the best distance, all that are left do.
        open_ = bound[np.arange(len(rows)), entry] <= np.sqrt(best[rows].astype(np.float64))
        rows, entry, bound = rows[open_], entry[open_], bound[open_]
        exact = ((part[rows] - entries[entry]) ** 2).sum(axis=1)
        evaluated += len(rows)
        better = (exact < best[rows]) | (exact == best[rows]) & (entry < choice[rows])
        best[rows[better]], choice[rows[better]] = exact[better], entry[better]
        bound[np.arange(len(rows)), entry] = np.inf
    return choice, best, evaluated


@dataclass
class Codebooks:
    """Entries and pivots of each part position, of shape (parts, entries or pivots, width)."""

    entries: np.ndarray
    pivots: np.ndarray

    def encode(self, vectors: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry of every part of every vector, and the squared distance to it."""
        found = [nearest_entries(vectors[:, p], to_pivots[:, p], self.entries[p], self.pivots[p])[:2] for p in range(len(self.entries))]
        return np.stack([c for c, _ in found], axis=1), np.stack([d for _, d in found], axis=1)

    def digest(self) -> str:
        """A checksum of all entries' components as text, in the order of parts, entries and places."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)


def _shaped(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches of up to 2,000 rows with their vectors and pivot distances, cut into parts."""
    for batch in batches:
        for i in range(0, batch.num_rows, 2_000):
            rows = batch.slice(i, 2_000)
            vectors, near = (_matrix(rows.column(c), t) for c, t in (("whole", np.int64), ("to_pivots", np.float32)))
            yield rows, vectors.reshape(len(vectors), parts, -1), near.reshape(len(near), parts, -1)


def _list_column(rows: np.ndarray) -> pa.ListArray:
    n, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(0, n * width + 1, max(width, 1), dtype=np.int32)), pa.array(rows.ravel()))


def whole_vectors(vectors: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """The rows whose vector has finite components only, with the floor of ``scale`` times each as ``whole``.

    Vectors of different lengths, and components beyond LARGEST, are errors.
    """
    # Comparisons with null are null, and count as not finite.
    finite = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    small = F.forall(vector_col, lambda x: F.abs(x) <= LARGEST)
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    checked = F.when(small, whole).otherwise(F.raise_error(F.lit(f"a vector has a component beyond {LARGEST:.0f}")))
    return vectors.where(F.col(vector_col).isNotNull() & finite).withColumn("whole", checked)


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, Codebooks | None]:
    """Encode every vector by the index of the nearest codebook entry of each of its ``parts`` equal parts.

    Returns the rows (id, label, codes, error), error being the sum of the
    squared distances to the entries, and the codebooks; None if no vector is
    left. Components become floor(256 x). Vectors that are null or hold null or
    non-finite components are left out; a length that ``parts`` doesn't divide,
    or that differs between vectors, is an error. The codebooks start as the
    parts of the vectors with the ``entries`` smallest ids (of rows that repeat
    an id, the smallest vector counts). A round moves each entry to the floor of
    the mean of the parts nearest to it; entries without parts stay.

    Each task returns one partial sum per entry, so a round sends a table to the
    driver that is bounded by the codebooks' size. Rows may repeat an id; each
    is encoded.
    """
    spark = vectors.sparkSession
    named = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    whole = whole_vectors(named, "vector", SCALE).select("id", "label", "whole")
    sizes = whole.agg(F.min(F.size("whole")).alias("least"), F.max(F.size("whole")).alias("most")).first()
    codes_schema = f"id {dict(whole.dtypes)['id']}, label {dict(whole.dtypes)['label']}, codes array<int>, error long"
    if not sizes["most"]:
        return spark.createDataFrame([], codes_schema), None
    if sizes["least"] != sizes["most"] or sizes["most"] % parts:
        raise ValueError(f"vectors need one length that {parts} divides, not {sizes['least']} to {sizes['most']}")
    first = whole.where("id is not null").groupBy("id").agg(F.min("whole").alias("whole")).orderBy("id").limit(entries).collect()
    start = np.array([r["whole"] for r in first] or [[0] * sizes["most"]], np.int64).reshape(max(len(first), 1), parts, -1).swapaxes(0, 1)
    books = Codebooks(start.copy(), np.stack([farthest_first(p, PIVOTS) for p in start]))
    pivots = books.pivots

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 2_000):
                rows = batch.slice(i, 2_000)
                cut = _matrix(rows.column("whole"), np.int64).reshape(rows.num_rows, parts, -1)
                near = np.stack([distances(cut[:, p], pivots[p]) for p in range(parts)], axis=1)
                yield pa.RecordBatch.from_arrays([*rows.columns, _list_column(near.reshape(rows.num_rows, -1).astype(np.float32))], [*rows.schema.names, "to_pivots"])

    table = stored(whole.mapInArrow(measure, f"id {dict(whole.dtypes)['id']}, label {dict(whole.dtypes)['label']}, whole array<int>, to_pivots array<float>"), "pivot-distances")
    for _ in range(rounds):
        books = Codebooks(_moved(table, books), pivots)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cut, near in _shaped(batches, parts):
            codes, squared = books.encode(cut, near)
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("label"), _list_column(codes.astype(np.int32)), pa.array(squared.sum(axis=1))], ["id", "label", "codes", "error"])

    return table.mapInArrow(encode, codes_schema), books


def _moved(table: DataFrame, books: Codebooks) -> np.ndarray:
    """The entries after one round: the floor of the mean of the parts nearest to each."""
    parts, count, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, many = np.zeros((parts, count, width), np.int64), np.zeros((parts, count), np.int64)
        for _, cut, near in _shaped(batches, parts):
            codes, _ = books.encode(cut, near)
            for p in range(parts):
                np.add.at(sums[p], codes[:, p], cut[:, p])
                many[p] += np.bincount(codes[:, p], minlength=count)
        at = np.flatnonzero(many.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(many.ravel()[at]), _list_column(sums.reshape(-1, width)[at])], ["entry", "n", "sums"])

    partial = table.select("whole", "to_pivots").mapInArrow(add_up, "entry long, n long, sums array<long>")
    totals = partial.groupBy("entry").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width))).collect()
    moved = books.entries.reshape(-1, width).copy()
    for row in totals:
        moved[row["entry"]] = [row[f"s{i}"] // row["n"] for i in range(width)]
    return moved.reshape(books.entries.shape)


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add label_error: the error of all rows with the same label, null being a label of its own."""
    coded = stored(coded, "vector-codes")
    totals = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(*coded.columns, "label_error")
