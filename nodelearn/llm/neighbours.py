"""Nearest vectors by cosine, found through several shifted Hilbert orderings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodelearn.llm.hilbert import hilbert_index
from nodelearn.llm.storage import stored
from nodelearn.operators.running import running_totals

ORDERINGS, DIMENSIONS, BITS = 6, 8, 6
# Each ordering is cut into ranges of equally many vectors; a query meets its own range and REACH on either side.
REACH, LEAST_RANGE = 2, 1024
# The ranges are made so wide that SAMPLE queries find this share of their true neighbours.
SAMPLE, WANTED_RECALL = 200, 0.96
# Most queries or candidates compared in one task at a time.
GRID_ROWS = 4096


def _projection(width: int, ordering: int) -> tuple[np.ndarray, np.ndarray]:
    """Orthogonal directions and the shift of the grid of one ordering."""
    random = np.random.default_rng(ordering)
    n = min(width, DIMENSIONS)
    return np.linalg.qr(random.normal(size=(width, n)))[0], random.uniform(-0.12, 0.12, n)


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """The place of every vector along each ordering, as columns."""
    width = vectors.shape[1]
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
    keys = []
    for ordering in range(ORDERINGS):
        axes, shift = _projection(width, ordering)
        # A projected coordinate has a standard deviation of about 1 / sqrt(width); the grid spans six of them.
        cells = (unit @ axes * np.sqrt(width) / 6 + 0.5 + shift) * (1 << BITS)
        keys.append(hilbert_index(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64), BITS))
    return np.stack(keys, axis=1)


def _order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            vectors = np.asarray(batch.column(1).flatten()).reshape(batch.num_rows, -1)
            keys = curve_keys(vectors)
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, ORDERINGS, dtype=np.int32), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["id", "vector", "keys"])


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows["vector"].combine_chunks()
    return rows["id"].to_numpy(), np.asarray(vectors.flatten()).reshape(rows.num_rows, -1)


def _rerank(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if queries.num_rows and candidates.num_rows:
            (ids, q), (others, c) = _matrix(queries), _matrix(candidates)
            q_size, c_size = np.sqrt((q * q).sum(axis=1)), np.sqrt((c * c).sum(axis=1))
            for i in range(0, len(ids), 256):
                near = (q[i : i + 256] / q_size[i : i + 256, None]) @ (c / c_size[:, None]).T
                near[ids[i : i + 256, None] == others[None, :]] = -np.inf
                least = np.partition(near, -min(k, len(others)), axis=1)[:, -min(k, len(others))]
                for j, row in enumerate(near):
                    # Scores of equal vectors must be equal, so the few best are computed anew, one by one.
                    at = np.flatnonzero((row >= least[j] - 1e-9) & (row > -np.inf))
                    score = (c[at] * q[i + j]).sum(axis=1) / (c_size[at] * q_size[i + j])
                    best = np.lexsort((others[at], -score))[:k]
                    out.append((np.full(len(best), ids[i + j]), others[at][best], score[best]))
        query, vec, score = (np.concatenate(x) for x in zip(*out))
        return pa.table({"query_id": query, "vec_id": vec, "score": score})

    return run


def _all_pairs(queries: pa.Table, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(k)(queries, pa.Table.from_batches([batch])).to_batches()

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` first of each query, as (query_id, rank, vec_id, score)."""
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def place_on_curves(asked: DataFrame, placed: DataFrame) -> DataFrame:
    """(row, id, asked, ordering, place): how many vectors come before each query or vector along each ordering."""
    each = lambda df, query: df.select("row", "id", F.lit(query).alias("asked"), F.lit(int(not query)).alias("one"), F.posexplode("keys").alias("ordering", "key"))
    # A query stands before the vectors of its own key, and these by id, so that the first of many equal vectors are near.
    both = each(asked, True).unionByName(each(placed, False)).withColumn("order", F.struct("key", "one", "id", "row"))
    return stored(running_totals(both, ["ordering"], "order", ["one"]).select("row", "id", "asked", "ordering", F.col("one_before").alias("place")), "curve-places")


def choose_windows(asked: DataFrame, placed: DataFrame, places: DataFrame, k: int) -> tuple[int, int]:
    """The number of orderings and the width of a range that find WANTED_RECALL of the true neighbours with the fewest comparisons.

    The true neighbours of at most SAMPLE queries are found by comparing these with all vectors.
    """
    sample = asked.orderBy(F.xxhash64("id"), "row").limit(SAMPLE).select("id", "vector").toArrow()
    found = placed.select("id", "vector").mapInArrow(_all_pairs(sample, k), "query_id long, vec_id long, score double")
    true = _best(found, k).select("query_id", "vec_id")
    at = lambda query, name: places.where(F.col("asked") == query).select(F.col("id").alias(name), F.col("ordering").alias("ordering"), F.col("place").alias(f"{name}_place"))
    apart = true.join(at(False, "vec_id"), "vec_id").join(at(True, "query_id"), ["query_id", "ordering"])
    rows = apart.groupBy("query_id", "vec_id").pivot("ordering", list(range(ORDERINGS))).agg(F.min(F.abs(F.col("vec_id_place") - F.col("query_id_place")))).toPandas()
    steps = rows[[str(i) for i in range(ORDERINGS)]].to_numpy()
    options = []
    for n in range(2, ORDERINGS + 1):
        reach = np.quantile(steps[:, :n].min(axis=1), WANTED_RECALL, method="higher") if len(steps) else 0
        options.append((n * max(-(-int(reach) // REACH), LEAST_RANGE), n))
    cost, n = min(options)
    return n, cost // n


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest cosine for each query, by recall of nine in ten or better.

    Returns (query_id, rank, vec_id, score), nearest first, ties by smaller id;
    the score is exact. A vector never finds one of its own id. Vectors that are null, zero, empty,
    hold null or non-finite components, or lack an id take no part, nor do those
    whose length isn't the most common one. Rows that repeat an id with the same
    vector count once.

    Vectors are projected and ordered along shifted Hilbert curves. Every curve
    is cut into ranges of equally many vectors, and queries are compared with all
    vectors in the ranges around their own. ``choose_windows`` sets their width: where
    vectors form clusters, it depends on the clusters and not on the table's size;
    without any structure, the ranges must cover most of the data. Ranges are dealt
    out in grids of bounded blocks, so equal keys don't meet in one task.
    """
    double = F.col(vector_col).cast("array<double>")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    clean = lambda df: df.select(F.col(id_col).cast("long").alias("id"), double.alias("vector")).where("id is not null and vector is not null").where(usable)
    everything = clean(vectors)
    width = everything.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if width is None:
        return empty
    schema = "id long, vector array<double>, keys array<long>"
    ordered = lambda df: df.where(F.size("vector") == width.n).mapInArrow(_order, schema).withColumn("row", F.monotonically_increasing_id())
    placed = stored(ordered(everything), "vector-keys")
    asked = stored(ordered(clean(queries)), "query-keys")
    places = place_on_curves(asked, placed)
    orderings, size = choose_windows(asked, placed, places, k)

    at = places.where(F.col("ordering") < orderings).withColumn("range", F.floor(F.col("place") / size))
    places_of = lambda query: at.where(F.col("asked") == query).select("row", *(F.col(c).alias(c) for c in ("ordering", "range")))
    ranges = lambda df, query: df.select("row", "id", "vector").join(places_of(query), "row").drop("row")
    last = (placed.count() - 1) // size
    most = at.where("asked").groupBy("ordering", "range").count().agg(F.max("count")).first()[0] or 1
    rows, columns = -(-most * (2 * REACH + 1) // GRID_ROWS), -(-size // GRID_ROWS)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(int(n) - 1)))
    own = F.least("range", F.lit(last))
    around = F.explode(F.sequence(F.greatest(own - REACH, F.lit(0)), F.least(own + REACH, F.lit(last))))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(int(n))).cast("int")
    left = ranges(asked, True).withColumn("range", around).withColumn("row", block(rows)).withColumn("column", each(columns))
    right = ranges(placed, False).withColumn("column", block(columns)).withColumn("row", each(rows))
    keys = ["ordering", "range", "row", "column"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_rerank(k), "query_id long, vec_id long, score double")
    return _best(found, k)
