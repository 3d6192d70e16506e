"""The linear layer with a sigmoid, its loss, error and gradient.

Element-wise steps over 121-wide arrays (predictions, cell loss, output
error) are built-in array expressions and stay in the JVM. The matrix
products run on executors as NumPy over Arrow batches with ``mapInArrow``:
the weights travel once per step as a broadcast, and each partition returns
one partial sum per weight cell, so a training step moves a few hundred
kilobytes per partition whatever the number of nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = 1e-8
# Natural-log floor of the graph-by-graph loss, where ln(0) would be -inf.
LOG_FLOOR = -100.0
THRESHOLD = 0.5

# Extra cells of the partial-sum output that carry metric sums next to the gradient.
LOSS_CELL = -1
ACCURACY_CELL = -2
WEIGHT_CELL = -3


def to_matrix(col: pa.Array, width: int) -> np.ndarray:
    """A list column of fixed ``width`` as a 2-D float64 array."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    values = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    if values.size != len(col) * width:
        raise ValueError(f"expected vectors of width {width}")
    return values.reshape(len(col), width)


def from_matrix(mat: np.ndarray, value_type: pa.DataType = pa.float64()) -> pa.ListArray:
    """A 2-D array as an Arrow list column, one row per list."""
    n, w = mat.shape
    offsets = pa.array(np.arange(0, n * w + 1, w, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(mat.ravel(), type=value_type))


def sigmoid(z: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-z)); exp overflow gives exactly 0, never NaN for finite z."""
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-z))


def guarded_delta(a: np.ndarray, y: np.ndarray) -> np.ndarray:
    """a - y, but 0 wherever a is exactly 0 or exactly 1."""
    return np.where((a == 0.0) | (a == 1.0), 0.0, a - y)


def eps_loss(a: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cross-entropy with EPS inside both logarithms."""
    return -y * np.log(a + EPS) - (1.0 - y) * np.log(1.0 - a + EPS)


def floored_loss(a: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cross-entropy with both logarithms floored at LOG_FLOOR."""
    with np.errstate(divide="ignore"):
        la = np.maximum(np.log(a), LOG_FLOOR)
        lb = np.maximum(np.log(1.0 - a), LOG_FLOOR)
    return -(y * la + (1.0 - y) * lb)


LOSSES = {"eps": eps_loss, "floored": floored_loss}


def score(df: DataFrame, weights: np.ndarray, x_col: str = "x", keep: tuple[str, ...] = ("node_id",)) -> DataFrame:
    """Add z = x W and a = sigmoid(z) for every row; ``keep`` columns pass through."""
    spark = df.sparkSession
    n_in, n_out = weights.shape
    w_b = spark.sparkContext.broadcast(np.ascontiguousarray(weights))
    in_schema = df.select(*keep).schema
    out_schema = in_schema.simpleString()[len("struct<") : -1] + ", z array<double>, a array<double>"

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = w_b.value
        for b in batches:
            x = to_matrix(b.column(x_col), n_in)
            z = x @ w
            cols = [b.column(c) for c in keep] + [from_matrix(z), from_matrix(sigmoid(z))]
            yield pa.RecordBatch.from_arrays(cols, names=[*keep, "z", "a"])

    return df.select(*keep, x_col).mapInArrow(kernel, out_schema)


def predictions(a: Column, threshold: float = THRESHOLD) -> Column:
    """Per label, true only when the probability is strictly above the threshold."""
    return F.transform(a, lambda p: p > F.lit(threshold))


def cell_loss(a: Column, y: Column, eps: float = EPS) -> Column:
    """Per-label cross-entropy with ``eps`` inside both logarithms."""
    return F.zip_with(
        a, y, lambda p, t: -t * F.ln(p + F.lit(eps)) - (F.lit(1.0) - t) * F.ln(F.lit(1.0) - p + F.lit(eps))
    )


def floored_cell_loss(a: Column, y: Column) -> Column:
    """Per-label cross-entropy with both logarithms floored at LOG_FLOOR."""
    def safe_ln(v: Column) -> Column:
        return F.when(v > 0, F.greatest(F.ln(v), F.lit(LOG_FLOOR))).otherwise(F.lit(LOG_FLOOR))

    return F.zip_with(a, y, lambda p, t: -(t * safe_ln(p) + (F.lit(1.0) - t) * safe_ln(F.lit(1.0) - p)))


def output_delta(a: Column, y: Column) -> Column:
    """Per-label a - y, zero where a is exactly 0.0 or 1.0."""
    return F.zip_with(a, y, lambda p, t: F.when((p == 0.0) | (p == 1.0), F.lit(0.0)).otherwise(p - t))


def correct_cells(a: Column, y: Column, threshold: float = THRESHOLD) -> Column:
    """Per-label 1.0 where (a > threshold) equals (y = 1), else 0.0."""
    return F.zip_with(
        a, y, lambda p, t: F.when((p > F.lit(threshold)) == (t == 1.0), F.lit(1.0)).otherwise(F.lit(0.0))
    )


def array_sum(values: Column) -> Column:
    """Sum of a double array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)


def array_mean(values: Column) -> Column:
    return array_sum(values) / F.size(values)


def partial_sums(
    df: DataFrame,
    weights: np.ndarray,
    group_col: str | None = None,
    weight_col: str | None = None,
    loss: str = "eps",
    x_col: str = "x",
    y_col: str = "labels",
    gradient: bool = True,
    in_order: bool = False,
) -> DataFrame:
    """Per partition and group, partial sums of the gradient Xᵀδ and of the metrics.

    Output rows (group, cell, value): cells 0 .. n_in*n_out-1 hold the
    gradient row-major; LOSS_CELL and ACCURACY_CELL hold the sum over rows of
    the row weight times the row's summed cell loss and correct cells;
    WEIGHT_CELL holds the summed row weight. Without ``weight_col`` each row
    weighs 1. Adding the partials by (group, cell) gives exact sums for any
    partitioning. Without ``gradient`` there are only the metric cells. If each
    partition is sorted by its group, ``in_order`` hands a group on as soon as the next
    begins, so that a task never holds the gradients of all its groups.
    """
    spark = df.sparkSession
    n_in, n_out = weights.shape
    w_b = spark.sparkContext.broadcast(np.ascontiguousarray(weights))
    loss_fn = LOSSES[loss]
    cells = n_in * n_out if gradient else 0
    cell_ids = np.concatenate([np.arange(cells, dtype=np.int32), np.array([LOSS_CELL, ACCURACY_CELL, WEIGHT_CELL], dtype=np.int32)])
    cols = [c for c in (group_col, weight_col) if c] + [x_col, y_col]

    def packed(k, g: np.ndarray, extra: np.ndarray) -> pa.RecordBatch:
        values = np.concatenate([g.ravel(), extra])
        arrays = [pa.array(cell_ids), pa.array(values)]
        names = ["cell", "value"]
        if group_col:
            arrays.insert(0, pa.array(np.full(len(values), k)))
            names.insert(0, group_col)
        return pa.RecordBatch.from_arrays(arrays, names=names)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = w_b.value
        acc: dict = {}
        for b in batches:
            if b.num_rows == 0:
                continue
            x = to_matrix(b.column(x_col), n_in)
            y = to_matrix(b.column(y_col), n_out)
            rw = b.column(weight_col).to_numpy(zero_copy_only=False).astype(np.float64) if weight_col else np.ones(len(x))
            a = sigmoid(x @ w)
            d = guarded_delta(a, y) if gradient else None
            row_loss = loss_fn(a, y).sum(axis=1)
            row_acc = ((a > THRESHOLD) == (y == 1.0)).sum(axis=1).astype(np.float64)
            if group_col:
                keys = b.column(group_col).to_numpy(zero_copy_only=False)
                groups = [(k, keys == k) for k in np.unique(keys)]
            else:
                groups = [(None, slice(None))]
            for k, sel in groups:
                if in_order and k not in acc:
                    yield from (packed(done, *acc.pop(done)) for done in list(acc))
                g = x[sel].T @ d[sel] if gradient else np.zeros(0)
                extra = np.array([(rw[sel] * row_loss[sel]).sum(), (rw[sel] * row_acc[sel]).sum(), rw[sel].sum()])
                if k in acc:
                    acc[k][0] += g
                    acc[k][1] += extra
                else:
                    acc[k] = [g, extra]
        yield from (packed(k, *sums) for k, sums in acc.items())

    schema = "cell int, value double"
    if group_col:
        schema = f"{group_col} {df.schema[group_col].dataType.simpleString()}, " + schema
    return df.select(*cols).mapInArrow(kernel, schema)


def summed(partials: DataFrame, group_col: str | None = None) -> DataFrame:
    """Add the partials of ``partial_sums`` by (group, cell)."""
    keys = [group_col, "cell"] if group_col else ["cell"]
    return partials.groupBy(*keys).agg(F.sum("value").alias("value"))


def unpack(rows: list, n_in: int, n_out: int) -> tuple[np.ndarray, dict]:
    """Gradient matrix and metric sums from collected (cell, value) rows."""
    g = np.zeros(n_in * n_out)
    extra = {LOSS_CELL: 0.0, ACCURACY_CELL: 0.0, WEIGHT_CELL: 0.0}
    for r in rows:
        if r["cell"] >= 0:
            g[r["cell"]] = r["value"]
        else:
            extra[r["cell"]] = r["value"]
    return g.reshape(n_in, n_out), extra


def weights_frame(spark, weights: np.ndarray) -> DataFrame:
    """A weight matrix as (i, j, w) rows; small, built from the driver's copy."""
    n_in, n_out = weights.shape
    i, j = np.meshgrid(np.arange(n_in), np.arange(n_out), indexing="ij")
    table = pa.table({"i": i.ravel().astype(np.int32), "j": j.ravel().astype(np.int32), "w": weights.ravel()})
    return spark.createDataFrame(table)


def weights_from_frame(rows: list, n_in: int, n_out: int) -> np.ndarray:
    w = np.zeros((n_in, n_out))
    for r in rows:
        w[r["i"], r["j"]] = r["w"]
    return w


def grouped_cell_metrics(scored: DataFrame, by: str | None = None, floored: bool = False) -> DataFrame:
    """Loss and accuracy over scored rows (a, labels).

    With ``by`` None: plain means over all cells. With a column name: the
    cell means of each group, then their unweighted mean, so small groups
    weigh as much as large ones.
    """
    loss = floored_cell_loss(F.col("a"), F.col("labels")) if floored else cell_loss(F.col("a"), F.col("labels"))
    keys = [by] if by else []
    per_row = scored.select(
        *keys,
        array_sum(loss).alias("_l"),
        array_sum(correct_cells(F.col("a"), F.col("labels"))).alias("_c"),
        F.size("labels").alias("_k"),
    )
    cells = per_row.groupBy(*keys).agg((F.sum("_l") / F.sum("_k")).alias("loss"), (F.sum("_c") / F.sum("_k")).alias("accuracy"))
    return cells.agg(F.avg("loss").alias("loss"), F.avg("accuracy").alias("accuracy")) if by else cells


def cooccurrence_partials(df: DataFrame, width: int, group_col: str = "split", y_col: str = "labels") -> DataFrame:
    """Per partition and group, partial counts of Yᵀ Y: (group, cell = a * width + b, n)."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict = {}
        for b in batches:
            if b.num_rows == 0:
                continue
            y = (to_matrix(b.column(y_col), width) == 1.0).astype(np.float64)
            keys = np.asarray(b.column(group_col).to_pylist(), dtype=object)
            for k in set(keys.tolist()):
                sel = keys == k
                part = y[sel].T @ y[sel]
                acc[k] = acc[k] + part if k in acc else part
        for k, counts in acc.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([k] * counts.size), pa.array(np.arange(counts.size, dtype=np.int32)), pa.array(counts.ravel().round().astype(np.int64))],
                names=[group_col, "cell", "n"],
            )

    schema = f"{group_col} {df.schema[group_col].dataType.simpleString()}, cell int, n bigint"
    return df.select(group_col, y_col).mapInArrow(kernel, schema)
