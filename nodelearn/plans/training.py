"""Training jobs: the full-batch trainer and the graph-by-graph trainer.

Both persist their input table once and then run one distributed pass per
update. Only the weights (a few hundred kilobytes) and scalar metrics come
back to the Spark driver; the per-row work stays in executors.
"""

from __future__ import annotations

import hashlib
import json
import time
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodelearn.functions.parsing import all_finite
from nodelearn.operators import blocks as B
from nodelearn.operators import model as M
from nodelearn.operators.batching import assign_batches
from nodelearn.plans.graph import SplitGraph
from nodelearn.plans.io import read_if_present, write_table
from nodelearn.plans.preparation import quarantine_rows
from nodelearn.sources.tables import GraphInputs, load_inputs
from nodelearn.settings import INPUT_WIDTH, NUM_LABELS, SINGLE_BIAS_WIDTH, new_output_dir, start_weights

EPOCH_SCHEMA = "epoch int, loss double, accuracy double, seconds double"


@dataclass(frozen=True)
class TrainResult:
    """Where a run wrote its tables, and the tables read back."""

    out_dir: str
    history: DataFrame
    weights: DataFrame
    final: np.ndarray


def export_design_table(
    graph: SplitGraph,
    out_dir: str,
    batch_size: int = 512,
    num_buckets: int = 1,
    undirected: bool = False,
) -> DataFrame:
    """Write the training design table once: node_id, x, labels, batch_id, batch_n.

    Rows whose widths are not 102 and 121, or whose inputs are not finite,
    raise an error before any training step runs.
    """
    write_table(quarantine_rows(graph), f"{out_dir}/quarantine", ["source_table"])
    graph = graph.with_node_table(f"{out_dir}/nodes")
    design = graph.undirected_design("train") if undirected else graph.design("train")
    # The split's ids alone are ranked, from the node table: no vector passes through that shuffle.
    batches = assign_batches(graph.members.where(F.col("split") == "train").select("node_id"), batch_size, num_buckets)
    table = write_table(
        design.join(batches, "node_id").select("node_id", "x", "labels", "batch_id", "batch_n"), f"{out_dir}/design"
    )
    bad = table.where(
        (F.size("x") != INPUT_WIDTH) | (F.size("labels") != NUM_LABELS) | ~all_finite(F.col("x"))
    ).limit(1).count()
    if bad:
        raise ValueError("design table holds rows of the wrong width or with non-finite inputs")
    return table


STEP_SCHEMA = "step int, loss double, accuracy double, seconds double, n_in int, n_out int, w array<double>"


def _step_path(out_dir: str, step: int) -> str:
    return f"{out_dir}/steps/{step:06d}"


def _steps(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return read_if_present(spark, f"{out_dir}/steps/*", STEP_SCHEMA)


def _record_step(spark: SparkSession, out_dir: str, step: int, loss: float, accuracy: float, seconds: float, w: np.ndarray) -> None:
    """Write one completed step as a single row: its metrics and the weights after its update."""
    n_in, n_out = w.shape
    row = pa.table(
        {
            "step": pa.array([step], pa.int32()),
            "loss": [float(loss)],
            "accuracy": [float(accuracy)],
            "seconds": [float(seconds)],
            "n_in": pa.array([n_in], pa.int32()),
            "n_out": pa.array([n_out], pa.int32()),
            "w": pa.array([w.ravel()], pa.list_(pa.float64())),
        }
    )
    spark.createDataFrame(row).coalesce(1).write.mode("overwrite").parquet(_step_path(out_dir, step))


def _finished(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame] | None:
    """The history and weights tables of an earlier run, if it wrote both."""
    tables = [read_if_present(spark, f"{out_dir}/{name}") for name in ("history", "weights")]
    return None if any(t is None for t in tables) else tuple(tables)


def _check_settings(spark: SparkSession, out_dir: str, settings: dict) -> None:
    """Store a run's settings, or raise an error if its folder was made with others."""
    text = json.dumps(settings, sort_keys=True)
    known = read_if_present(spark, f"{out_dir}/settings", "settings string")
    if known is None:
        write_table(spark.createDataFrame([(text,)], "settings string").coalesce(1), f"{out_dir}/settings")
    elif (found := known.first()["settings"]) != text:
        raise ValueError(f"{out_dir} holds a run with other settings: {found}, not {text}")


def fit_full_batch(
    spark: SparkSession,
    design: DataFrame,
    weights: np.ndarray,
    out_dir: str,
    steps: int = 10,
    lr: float = 0.001,
    max_new_steps: int | None = None,
) -> TrainResult:
    """Full-batch descent over a design table with batch_id and batch_n.

    Each step: a = sigmoid(x W); loss and accuracy are means over batches of
    the batch cell means, taken before the update; W <- W - lr * (1/B) *
    sum of x^T delta. Every completed step is written at once as one row of
    metrics and weights, so a run restarted with the same ``out_dir``
    continues after its last completed step and never repeats one.
    ``max_new_steps`` stops a run early. The history and the final (i, j, w)
    weights are written as tables when the run ends.
    """
    n_in, n_out = weights.shape
    stats = design.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("batch_id").alias("b")).collect()[0]
    if stats["n"] == 0:
        raise ValueError("the training split has no nodes")
    num_batches = stats["b"]
    done = _steps(spark, out_dir)
    start = 0
    if done is not None:
        last = done.orderBy(F.col("step").desc()).limit(1).collect()
        if last:
            start = last[0]["step"] + 1
            weights = np.array(last[0]["w"]).reshape(last[0]["n_in"], last[0]["n_out"])
    end = steps if max_new_steps is None else min(steps, start + max_new_steps)
    rows = design.select("x", "labels", (1.0 / F.col("batch_n")).alias("rw")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for step in range(start, end):
            t0 = time.perf_counter()
            sums = M.summed(M.partial_sums(rows, weights, weight_col="rw")).collect()
            grad, extra = M.unpack(sums, n_in, n_out)
            loss = extra[M.LOSS_CELL] / (n_out * num_batches)
            accuracy = extra[M.ACCURACY_CELL] / (n_out * num_batches)
            weights = weights - lr * grad / num_batches
            _record_step(spark, out_dir, step, loss, accuracy, time.perf_counter() - t0, weights)
    finally:
        rows.unpersist()
    if start >= end and (known := _finished(spark, out_dir)):
        return TrainResult(out_dir, *known, weights)
    history = write_table(
        spark.read.schema(STEP_SCHEMA).parquet(f"{out_dir}/steps/*").select("step", "loss", "accuracy", "seconds").coalesce(1),
        f"{out_dir}/history",
    )
    final = write_table(M.weights_frame(spark, weights), f"{out_dir}/weights")
    return TrainResult(out_dir, history, final, weights)


def train_full_batch(
    spark: SparkSession,
    data_dir: str,
    weights: np.ndarray | None = None,
    steps: int = 10,
    lr: float = 0.001,
    batch_size: int = 512,
    num_buckets: int = 1,
    undirected: bool = False,
    out_dir: str | None = None,
    max_new_steps: int | None = None,
) -> TrainResult:
    """Load the raw inputs, build and write the design table, and train.

    Reusing ``out_dir`` resumes a stopped run: the design table is rebuilt
    only when it was never written. A folder made from other inputs or with
    other settings is an error; only the number of steps may change.
    """
    return train_on_inputs(spark, load_inputs(spark, data_dir), data_dir, weights, steps, lr, batch_size, num_buckets, undirected, out_dir, max_new_steps)


def train_on_inputs(
    spark: SparkSession,
    inputs: GraphInputs,
    source: str,
    weights: np.ndarray | None = None,
    steps: int = 10,
    lr: float = 0.001,
    batch_size: int = 512,
    num_buckets: int = 1,
    undirected: bool = False,
    out_dir: str | None = None,
    max_new_steps: int | None = None,
) -> TrainResult:
    """``train_full_batch`` on inputs read from anywhere; ``source`` names them in the run's settings."""
    out_dir = out_dir or new_output_dir(spark, "full-batch")
    w0 = start_weights() if weights is None else weights
    start = hashlib.sha256(np.ascontiguousarray(w0).tobytes()).hexdigest()
    settings = {"source": source, "lr": lr, "batch_size": batch_size, "num_buckets": num_buckets, "undirected": undirected, "start_weights": start}
    _check_settings(spark, out_dir, settings)
    design = read_if_present(spark, f"{out_dir}/design")
    if design is None:
        design = export_design_table(SplitGraph(inputs), out_dir, batch_size, num_buckets, undirected)
    return fit_full_batch(spark, design, w0, out_dir, steps, lr, max_new_steps)


# ---- graph by graph -------------------------------------------------------------------

def fit_by_graph(
    spark: SparkSession,
    design: DataFrame,
    weights: np.ndarray,
    out_dir: str,
    epochs: int = 10,
    lr: float = 20.0,
    loss: str = "floored",
    rows_per_task: int = B.ROWS_PER_TASK,
) -> TrainResult:
    """One update per graph in ascending graph_id order, ``epochs`` times.

    Per graph with n nodes: metrics from a = sigmoid(x W) before its update,
    then W <- W - lr * x^T delta / (n k). Epoch metrics are unweighted means
    over graphs. The design table is written once and kept in the executors as
    matrices. Each update needs the weights of the one before, so the weights
    travel: a job takes them through several consecutive small graphs where these
    lie, or adds up one large graph's gradient from many partitions.
    """
    n_in, k = weights.shape
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)
    table = write_table(design.repartition(parts, "node_id"), f"{out_dir}/design")
    graphs = [(r["graph_id"], r["count"]) for r in table.groupBy("graph_id").count().orderBy("graph_id").collect()]
    if not graphs:
        raise ValueError("no training graph has nodes")
    plan = B.stretches(graphs, rows_per_task)
    blocks = B.blocks_by_graph(table, plan, n_in, k)
    history = []
    try:
        for epoch in range(epochs):
            t0 = time.perf_counter()
            metrics = []
            for stretch in plan:
                weights, seen = B.update_through(blocks, stretch, weights, lr, loss)
                metrics += seen
            mean_loss, mean_accuracy = np.mean(metrics, axis=0)
            history.append((epoch, float(mean_loss), float(mean_accuracy), time.perf_counter() - t0))
    finally:
        blocks.unpersist()
    hist = write_table(spark.createDataFrame(history, EPOCH_SCHEMA).coalesce(1), f"{out_dir}/history")
    final = write_table(M.weights_frame(spark, weights), f"{out_dir}/weights")
    return TrainResult(out_dir, hist, final, weights)


def train_by_graph(
    spark: SparkSession,
    data_dir: str,
    weights: np.ndarray | None = None,
    epochs: int = 10,
    lr: float = 20.0,
    out_dir: str | None = None,
    undirected: bool = False,
) -> TrainResult:
    """Load the raw inputs, build the per-graph design table and train graph by graph."""
    out_dir = out_dir or new_output_dir(spark, "by-graph")
    graph = SplitGraph.from_folder(spark, data_dir).with_node_table(f"{out_dir}/nodes")
    design = graph.single_bias_design("train", same_graph=True, undirected=undirected)
    w0 = start_weights(rows=SINGLE_BIAS_WIDTH) if weights is None else weights
    return fit_by_graph(spark, design, w0, out_dir, epochs, lr)
