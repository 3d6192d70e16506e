"""Jobs over the model: batches, scores, gradients, training runs and evaluation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodelearn.operators import batching as Bt
from nodelearn.operators import model as M
from nodelearn.operators import neighbors as N
from nodelearn.operators.links import distinct_pairs
from nodelearn.plans import training as T
from nodelearn.plans.graph import SplitGraph
from nodelearn.plans.io import write_table
from nodelearn.sources.tables import load_inputs
from nodelearn.settings import (
    NUM_FEATURES,
    NUM_LABELS,
    SINGLE_BIAS_WIDTH,
    init_weights,
    new_output_dir,
    start_weights,
)

RANDOM_SEED = 42


def _graph(spark: SparkSession, data_dir: str) -> SplitGraph:
    return SplitGraph.from_folder(spark, data_dir)


def _cells(df: DataFrame, n_out: int, value: str = "value", out: str = "g") -> DataFrame:
    """Split a row-major cell number into (i, j)."""
    return df.where(F.col("cell") >= 0).select(
        *(c for c in df.columns if c not in ("cell", value)),
        (F.col("cell") / n_out).cast("int").alias("i"),
        (F.col("cell") % n_out).cast("int").alias("j"),
        F.col(value).alias(out),
    )


def export_design_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training design table with batch_id and batch_n, written once."""
    return T.export_design_table(_graph(spark, data_dir), new_output_dir(spark, "design"))


def assign_batches(spark: SparkSession, data_dir: str, num_buckets: int = 4) -> DataFrame:
    """Batch of every training node with four id buckets."""
    train = _graph(spark, data_dir).members.where(F.col("split") == "train").select("node_id")
    return Bt.assign_batches(train, 512, num_buckets).select("node_id", "bucket", "chunk", "batch_id")


def batch_sizes(spark: SparkSession, data_dir: str, num_buckets: int = 4) -> DataFrame:
    """Node count of every training batch with four id buckets."""
    train = _graph(spark, data_dir).members.where(F.col("split") == "train").select("node_id")
    return Bt.batch_sizes(Bt.assign_batches(train, 512, num_buckets))


def pack_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch's aligned node ids, input rows and label rows."""
    return Bt.pack_batches(export_design_table(spark, data_dir))


def forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """z = x W0 and a = sigmoid(z) for every training input."""
    return M.score(_graph(spark, data_dir).design("train"), start_weights())


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.score(_graph(spark, data_dir).design("train"), start_weights(), keep=("node_id", "labels"))


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 predictions of the start model, strictly above 0.5."""
    return _scored(spark, data_dir).select("node_id", M.predictions(F.col("a")).alias("pred"))


def cell_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node and label cross-entropy of the start model."""
    return _scored(spark, data_dir).select("node_id", M.cell_loss(F.col("a"), F.col("labels")).alias("loss"))


def output_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded output error of the start model per node and label."""
    return _scored(spark, data_dir).select("node_id", M.output_delta(F.col("a"), F.col("labels")).alias("delta"))


def batch_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed x^T delta of every batch under the start weights, one row per cell."""
    # A batch's rows meet in one task, where its sums are complete.
    design = export_design_table(spark, data_dir).repartitionByRange("batch_id").sortWithinPartitions("batch_id")
    sums = M.partial_sums(design, start_weights(), group_col="batch_id", in_order=True)
    return _cells(sums, NUM_LABELS).select("batch_id", "i", "j", "g")


def _mean_gradient(design: DataFrame, weights: np.ndarray) -> DataFrame:
    num_batches = design.select("batch_id").distinct().count()
    sums = M.summed(M.partial_sums(design, weights))
    return _cells(sums.withColumn("value", F.col("value") / num_batches), weights.shape[1])


def mean_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch gradients averaged with equal weight per batch."""
    return _mean_gradient(export_design_table(spark, data_dir), start_weights()).select("i", "j", "g")


def gradient_step(spark: SparkSession, data_dir: str, lr: float = 0.001) -> DataFrame:
    """The start weights after one full-batch update."""
    w0 = M.weights_frame(spark, start_weights())
    g = mean_gradient(spark, data_dir)
    return w0.join(g, ["i", "j"]).select("i", "j", (F.col("w") - lr * F.col("g")).alias("w"))


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and accuracy of each batch under the start weights."""
    design = export_design_table(spark, data_dir)
    sums = M.summed(M.partial_sums(design, start_weights(), group_col="batch_id", gradient=False), "batch_id")
    wide = sums.groupBy("batch_id").pivot("cell", [M.LOSS_CELL, M.ACCURACY_CELL, M.WEIGHT_CELL]).agg(F.first("value"))
    n = F.col(str(M.WEIGHT_CELL))
    return wide.select(
        "batch_id",
        n.cast("bigint").alias("n"),
        (F.col(str(M.LOSS_CELL)) / (n * NUM_LABELS)).alias("loss"),
        (F.col(str(M.ACCURACY_CELL)) / (n * NUM_LABELS)).alias("accuracy"),
    )


def plain_cell_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-cell loss and accuracy beside the batch-weighted means, under the start weights."""
    per_batch = batch_metrics(spark, data_dir)
    return per_batch.agg(
        F.sum("n").cast("bigint").alias("nodes"),
        (F.sum(F.col("loss") * F.col("n")) / F.sum("n")).alias("loss"),
        (F.sum(F.col("accuracy") * F.col("n")) / F.sum("n")).alias("accuracy"),
        F.avg("loss").alias("batch_loss"),
        F.avg("accuracy").alias("batch_accuracy"),
    )


# ---- training runs -----------------------------------------------------------------------

def train_full_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten full-batch steps from W0; loss and accuracy per step."""
    return T.train_full_batch(spark, data_dir).history


def train_full_batch_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weights after ten full-batch steps from W0."""
    return T.train_full_batch(spark, data_dir).weights


def train_full_batch_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten full-batch steps over the symmetrised training graph."""
    return T.train_full_batch(spark, data_dir, undirected=True).history


def train_full_batch_four_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten full-batch steps with batches from four id buckets."""
    return T.train_full_batch(spark, data_dir, num_buckets=4).history


def train_random_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten full-batch steps from seeded random start weights."""
    return T.train_full_batch(spark, data_dir, weights=init_weights(RANDOM_SEED)).history


def resume_training(spark: SparkSession, data_dir: str, stop_after: int = 4) -> DataFrame:
    """Train, stop after step ``stop_after``, restart in the same folder, and return the final weights."""
    out = new_output_dir(spark, "resumable")
    T.train_full_batch(spark, data_dir, out_dir=out, max_new_steps=stop_after + 1)
    return T.train_full_batch(spark, data_dir, out_dir=out).weights


def train_by_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten graph-by-graph epochs at rate 20; mean loss and accuracy per epoch."""
    return T.train_by_graph(spark, data_dir).history


def train_by_graph_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten graph-by-graph epochs over edges used in both directions; mean loss and accuracy per epoch."""
    return T.train_by_graph(spark, data_dir, undirected=True).history


def train_by_graph_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weights after ten graph-by-graph epochs."""
    return T.train_by_graph(spark, data_dir).weights


# ---- evaluation --------------------------------------------------------------------------

def split_scores(graph: SplitGraph, weights: np.ndarray, splits=("train", "val", "test"), keep: tuple[str, ...] = ()) -> DataFrame:
    """split, node_id, labels, ``keep`` and a for every node of the given splits, each through its own edges."""
    design = N.split_design_rows(graph.members, graph.neighbors, tuple(splits), keep)
    return M.score(design, weights, keep=("split", "node_id", "labels", *keep))


def cell_metrics(scored: DataFrame, keys: list[str], floored: bool = False) -> DataFrame:
    """nodes, mean cell loss and cell accuracy per group of ``keys``."""
    loss = M.floored_cell_loss(F.col("a"), F.col("labels")) if floored else M.cell_loss(F.col("a"), F.col("labels"))
    per_row = scored.select(
        *keys,
        M.array_sum(loss).alias("_l"),
        M.array_sum(M.correct_cells(F.col("a"), F.col("labels"))).alias("_c"),
        F.size("labels").alias("_k"),
    )
    return per_row.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("nodes"),
        (F.sum("_l") / F.sum("_k")).alias("loss"),
        (F.sum("_c") / F.sum("_k")).alias("accuracy"),
    )


def on_written_nodes(spark: SparkSession, data_dir: str, result: T.TrainResult) -> SplitGraph:
    """The graph of ``data_dir`` built on the node table a training run already wrote."""
    return SplitGraph.from_written_nodes(spark, data_dir, f"{result.out_dir}/nodes")


def trained_model(spark: SparkSession, data_dir: str) -> tuple[SplitGraph, np.ndarray]:
    result = T.train_full_batch(spark, data_dir)
    return on_written_nodes(spark, data_dir, result), result.final


def heldout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell loss and accuracy of the trained model on each split, through each split's own graph."""
    graph, w = trained_model(spark, data_dir)
    return cell_metrics(split_scores(graph, w), ["split"])


def predict_heldout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities and predictions of the trained model for validation and test nodes, written once."""
    graph, w = trained_model(spark, data_dir)
    scored = split_scores(graph, w, ("val", "test"))
    out = scored.select("split", "node_id", "a", M.predictions(F.col("a")).alias("pred"), "labels")
    table = write_table(out, f"{new_output_dir(spark, 'predictions')}/predictions", ["split"])
    return table.select("split", "node_id", "a", "pred")


def per_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation performance of the trained model broken down by label."""
    graph, w = trained_model(spark, data_dir)
    scored = split_scores(graph, w, ("val",))
    cells = scored.select(
        F.posexplode(
            F.arrays_zip(
                F.col("a").alias("a"),
                F.col("labels").alias("y"),
                M.cell_loss(F.col("a"), F.col("labels")).alias("l"),
            )
        ).alias("label_idx", "c")
    )
    pred = F.col("c.a") > M.THRESHOLD
    pos = F.col("c.y") == 1.0
    return cells.groupBy(F.col("label_idx").cast("int").alias("label_idx")).agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(pos).alias("positives"),
        F.count_if(pred).alias("predicted"),
        F.avg(F.when(pred == pos, 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg("c.l").alias("loss"),
    )


def heldout_after_random_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation loss and accuracy of the model trained from seeded random weights."""
    result = T.train_full_batch(spark, data_dir, weights=init_weights(RANDOM_SEED))
    return cell_metrics(split_scores(on_written_nodes(spark, data_dir, result), result.final, ("val",)), ["split"])


def sage_layer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-bias layer scores of validation nodes with the first 101 rows of W0."""
    design = _graph(spark, data_dir).single_bias_design("val", same_graph=False)
    return M.score(design, start_weights(rows=SINGLE_BIAS_WIDTH)).select("node_id", "a")


def heldout_by_graph_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per validation and test graph: nodes, floored-log loss and accuracy of the graph-by-graph model."""
    result = T.train_by_graph(spark, data_dir)
    w = result.final
    graph = on_written_nodes(spark, data_dir, result)
    parts = [
        M.score(graph.single_bias_design(s, same_graph=True).withColumn("split", F.lit(s)), w, keep=("split", "graph_id", "labels"))
        for s in ("val", "test")
    ]
    return cell_metrics(parts[0].unionByName(parts[1]), ["split", "graph_id"], floored=True)


def heldout_per_graph_metrics_full_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per validation and test graph: loss and accuracy of the full-batch model, beside those of the graph-by-graph model."""
    graph, w = trained_model(spark, data_dir)
    scored = split_scores(graph, w, ("val", "test"), keep=("graph_id",)).where(F.col("graph_id").isNotNull())
    full = cell_metrics(scored, ["split", "graph_id"])
    by_graph = heldout_by_graph_metrics(spark, data_dir)
    names = lambda kind: [F.col(c).alias(f"{kind}_{c}") for c in ("loss", "accuracy")]
    return full.select("split", "graph_id", "nodes", *names("full_batch")).join(by_graph.select("split", "graph_id", *names("by_graph")), ["split", "graph_id"])


def predict_unlabelled_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities and predictions of the trained model for nodes with features but no usable label entry, written once.

    A node's neighbours are all nodes with features that link to it, labelled or
    not and of any split.
    """
    result = T.train_full_batch(spark, data_dir)
    tables = _graph(spark, data_dir).tables
    known = write_table(tables.listed.rows.select("node_id").join(tables.features.rows, "node_id"), f"{result.out_dir}/known-nodes")
    open_nodes = N.append_bias(known.join(tables.labels.rows, "node_id", "left_anti"))
    links = load_inputs(spark, data_dir).graph_links.join(open_nodes.select(F.col("node_id").alias("target")), "target", "left_semi")
    means = N.neighbor_mean(distinct_pairs(links), N.append_bias(known), NUM_FEATURES + 1, keys=())
    design = N.attach_neighbors(open_nodes, means, NUM_FEATURES + 1, keys=())
    scored = M.score(design.select("node_id", "in_degree", F.concat("f", "m").alias("x")), result.final, keep=("node_id", "in_degree"))
    return write_table(scored.select("node_id", "in_degree", "a", M.predictions(F.col("a")).alias("pred")), f"{result.out_dir}/predictions")
