"""Validation of raw node inputs and assembly of the labelled node table.

Each validating operator returns a ``Checked`` pair: the rows that pass and a
quarantine of rejected raw rows with a reason, so that nothing is dropped
silently. All work is grouping and equi-joins on the node id, so Spark
partitions it by id and aggregates partially on the map side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodelearn.functions.parsing import all_finite, label_vector, node_id_from_key
from nodelearn.settings import NUM_FEATURES, NUM_LABELS
from nodelearn.sources.tables import GraphInputs


@dataclass(frozen=True)
class Checked:
    """Rows that passed validation, and the rejected raw rows with a ``reason`` column."""

    rows: DataFrame
    quarantine: DataFrame


def list_nodes(graph_nodes: DataFrame) -> Checked:
    """One row per node id whose records all agree (nulls equal); the rest are quarantined.

    Exact repeats collapse. The check is a min and a max of the whole record
    per id, so it aggregates partially before the shuffle.
    """
    record = F.struct("graph_id", "test", "val")
    per_id = graph_nodes.groupBy("node_id").agg(F.min(record).alias("lo"), F.max(record).alias("hi"))
    agree = F.col("lo").eqNullSafe(F.col("hi"))
    rows = per_id.where(agree).select("node_id", "lo.graph_id", "lo.test", "lo.val")
    conflicting = per_id.where(~agree).select("node_id")
    quarantine = graph_nodes.join(conflicting, "node_id", "left_semi").withColumn("reason", F.lit("conflict"))
    return Checked(rows, quarantine)


def load_class_map(class_map: DataFrame, width: int = NUM_LABELS) -> Checked:
    """Validated label vectors, one per node id whose valid entries all agree.

    Reasons, first match wins: ``bad_key``, ``bad_value`` (null or not a JSON
    array of ``width`` zeros and ones), ``conflict`` (valid entries of one id
    that carry different vectors).
    """
    parsed = class_map.select(
        "node_key",
        "labels_text",
        node_id_from_key(F.col("node_key")).alias("node_id"),
        label_vector(F.col("labels_text"), width).alias("labels"),
    )
    valid = parsed.where(F.col("node_id").isNotNull() & F.col("labels").isNotNull())
    per_id = valid.groupBy("node_id").agg(
        F.min(F.col("labels").cast("array<tinyint>")).alias("lo"),
        F.max(F.col("labels").cast("array<tinyint>")).alias("hi"),
    )
    rows = per_id.where(F.col("lo") == F.col("hi")).select("node_id", F.col("lo").cast("array<double>").alias("labels"))
    conflicting = per_id.where(F.col("lo") != F.col("hi")).select("node_id")
    rejected = parsed.where(F.col("node_id").isNull() | F.col("labels").isNull()).select(
        "node_key",
        "labels_text",
        F.when(F.col("node_id").isNull(), "bad_key").otherwise("bad_value").alias("reason"),
    )
    conflicts = valid.join(conflicting, "node_id", "left_semi").select(
        "node_key", "labels_text", F.lit("conflict").alias("reason")
    )
    return Checked(rows, rejected.unionByName(conflicts))


def load_id_map(id_map: DataFrame) -> Checked:
    """One matrix row number per node id.

    Keys follow the label-map key rule; an entry without a row number is a
    ``bad_value``. Two keys naming one id keep a single
    row when they agree on ``row_idx``; otherwise the id is quarantined as a
    ``conflict``.
    """
    keyed = id_map.select("node_key", "row_idx", node_id_from_key(F.col("node_key")).alias("node_id"))
    valid = keyed.where(F.col("node_id").isNotNull() & F.col("row_idx").isNotNull())
    per_id = valid.groupBy("node_id").agg(F.min("row_idx").alias("lo"), F.max("row_idx").alias("hi"))
    rows = per_id.where(F.col("lo") == F.col("hi")).select("node_id", F.col("lo").alias("row_idx"))
    conflicting = per_id.where(F.col("lo") != F.col("hi")).select("node_id")
    bad = keyed.where(F.col("node_id").isNull() | F.col("row_idx").isNull()).select(
        "node_key", "row_idx", F.when(F.col("node_id").isNull(), "bad_key").otherwise("bad_value").alias("reason")
    )
    conflicts = valid.join(conflicting, "node_id", "left_semi").select(
        "node_key", "row_idx", F.lit("conflict").alias("reason")
    )
    return Checked(rows, bad.unionByName(conflicts))


def account_for_entries(parsed: DataFrame, value_col: str) -> DataFrame:
    """Give every map entry with node_key and ``value_col`` its node_id, and the reason if it is rejected.

    Reasons, first match wins: ``bad_key``, ``bad_value`` (the value is null),
    ``conflict`` (valid entries of one id with different values). Rejected
    entries lose their value; no entry is dropped or merged.
    """
    keyed = parsed.withColumn("node_id", node_id_from_key(F.col("node_key")))
    valid = keyed.where(F.col("node_id").isNotNull() & F.col(value_col).isNotNull())
    per_id = valid.groupBy("node_id").agg((F.min(value_col) != F.max(value_col)).alias("_differs")).where("_differs")
    reason = (
        F.when(F.col("node_id").isNull(), "bad_key")
        .when(F.col(value_col).isNull(), "bad_value")
        .when(F.col("_differs"), "conflict")
    )
    joined = keyed.join(per_id, "node_id", "left").withColumn("reason", reason)
    return joined.select("node_key", "node_id", F.when(F.col("reason").isNull(), F.col(value_col)).alias(value_col), "reason")


def align_features(id_rows: DataFrame, feature_matrix: DataFrame, width: int = NUM_FEATURES) -> Checked:
    """Look up each node's feature row through the checked id map.

    Keeps nodes whose row exists and holds ``width`` finite values. Reasons
    for the rest: ``missing_row`` and ``non_finite`` (a NaN, an infinity or a
    wrong width). Matrix rows no entry points to are ignored.
    """
    matrix = feature_matrix.select(
        "row_idx",
        "features",
        ((F.size("features") == width) & all_finite(F.col("features"))).alias("_ok"),
    )
    joined = id_rows.join(matrix, "row_idx", "left")
    rows = joined.where(F.col("_ok")).select("node_id", "features")
    quarantine = joined.where(~F.coalesce(F.col("_ok"), F.lit(False))).select(
        "node_id",
        "row_idx",
        F.when(F.col("_ok").isNull(), "missing_row").otherwise("non_finite").alias("reason"),
    )
    return Checked(rows, quarantine)


@dataclass(frozen=True)
class NodeTables:
    """Every validated node-side table, with the assembled labelled nodes."""

    listed: Checked
    labels: Checked
    id_rows: Checked
    features: Checked
    nodes: DataFrame


def assemble_nodes(inputs: GraphInputs) -> NodeTables:
    """Join listed nodes, labels and features into the labelled node table.

    A node lacking labels or features vanishes, as do label and feature rows
    of ids no node record lists. All three sides are keyed by node id, so the
    joins share one hash partitioning.
    """
    listed = list_nodes(inputs.graph_nodes)
    labels = load_class_map(inputs.class_map)
    id_rows = load_id_map(inputs.id_map)
    features = align_features(id_rows.rows, inputs.feature_matrix)
    nodes = (
        listed.rows.join(labels.rows, "node_id")
        .join(features.rows, "node_id")
        .select("node_id", "graph_id", "test", "val", "features", "labels")
    )
    return NodeTables(listed, labels, id_rows, features, nodes)


def split_names(test: Column, val: Column) -> Column:
    """The splits a node belongs to: train when both flags are false, val, test.

    A null flag is neither true nor false, so a node may be in no split or in
    both held-out splits.
    """
    return F.array_compact(
        F.array(
            F.when((test == F.lit(False)) & (val == F.lit(False)), F.lit("train")),
            F.when(val, F.lit("val")),
            F.when(test, F.lit("test")),
        )
    )


def split_membership(nodes: DataFrame) -> DataFrame:
    """One row per (node, split) for every split the node belongs to, plus its other columns."""
    return nodes.select("*", F.explode(split_names(F.col("test"), F.col("val"))).alias("split"))


def split_label(test: Column, val: Column) -> Column:
    """A single label per node: train, val, test, val+test or none."""
    return (
        F.when(test & val, "val+test")
        .when(val, "val")
        .when(test, "test")
        .when((test == F.lit(False)) & (val == F.lit(False)), "train")
        .otherwise("none")
    )


def append_bias(nodes: DataFrame, col: str = "features", out: str = "f") -> DataFrame:
    """Add ``out``: the feature vector followed by a constant 1.0."""
    return nodes.withColumn(out, F.concat(F.col(col), F.array(F.lit(1.0))))


def node_coverage(inputs: GraphInputs, tables: NodeTables) -> DataFrame:
    """For every distinct listed node id: whether it is conflicting, has labels, has features, was assembled."""
    ids = inputs.graph_nodes.select("node_id").distinct()
    conflicting = tables.listed.quarantine.select("node_id").distinct().withColumn("conflicting", F.lit(True))
    labelled = tables.labels.rows.select("node_id", F.lit(True).alias("has_labels"))
    featured = tables.features.rows.select("node_id", F.lit(True).alias("has_features"))
    assembled = tables.nodes.select("node_id", F.lit(True).alias("assembled"))
    out = ids
    for side in (conflicting, labelled, featured, assembled):
        out = out.join(side, "node_id", "left")
    return out.select(
        "node_id",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("conflicting", "has_labels", "has_features", "assembled")],
    )


SPLIT_PREDICATES = {
    "train": "test = false AND val = false",
    "val": "val",
    "test": "test",
}


def select_split(nodes: DataFrame, predicate: str | Column) -> DataFrame:
    """Nodes selected by any SQL predicate over their columns; the presets are SPLIT_PREDICATES."""
    cond = F.expr(SPLIT_PREDICATES.get(predicate, predicate)) if isinstance(predicate, str) else predicate
    return nodes.where(cond)
