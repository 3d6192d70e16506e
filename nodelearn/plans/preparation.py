"""Jobs that validate the raw inputs and assemble the labelled node table.

Each takes a SparkSession and the folder holding the five input tables and
returns a DataFrame; jobs that must keep their result write it to the shared
work folder first and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodelearn.functions.parsing import all_finite, node_id_from_key
from nodelearn.operators import nodes as V
from nodelearn.operators.links import dangling_ids, with_dangling_flag
from nodelearn.plans.graph import SplitGraph
from nodelearn.plans.io import write_table
from nodelearn.settings import NUM_FEATURES, new_output_dir
from nodelearn.sources.tables import read_table


def load_class_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated 121-label vectors per node id; quarantine written beside the label table."""
    checked = V.load_class_map(read_table(spark, data_dir, "class_map"))
    out = new_output_dir(spark, "labels")
    write_table(checked.quarantine, f"{out}/quarantine")
    return write_table(checked.rows, f"{out}/labels")


def load_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature-matrix row number per valid node id."""
    checked = V.load_id_map(read_table(spark, data_dir, "id_map"))
    out = new_output_dir(spark, "id-map")
    write_table(checked.quarantine, f"{out}/quarantine")
    return checked.rows


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's finite 50-value feature row, found through the id map."""
    id_rows = V.load_id_map(read_table(spark, data_dir, "id_map"))
    checked = V.align_features(id_rows.rows, read_table(spark, data_dir, "feature_matrix"))
    out = new_output_dir(spark, "features")
    write_table(id_rows.quarantine.select("node_key", "reason").unionByName(
        checked.quarantine.select(F.col("node_id").cast("string").alias("node_key"), "reason")
    ), f"{out}/quarantine")
    return checked.rows


def assemble_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled node table keyed by node_id, with conflicting ids quarantined."""
    graph = SplitGraph.from_folder(spark, data_dir)
    out = new_output_dir(spark, "nodes")
    write_table(graph.tables.listed.quarantine, f"{out}/quarantine")
    return write_table(graph.nodes, f"{out}/nodes")


def split_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node_id, split) for every split each assembled node belongs to."""
    return SplitGraph.from_folder(spark, data_dir).members.select("node_id", "split")


def append_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every assembled node's features followed by 1.0."""
    return V.append_bias(SplitGraph.from_folder(spark, data_dir).nodes).select("node_id", "f")


def node_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listed node id, whether it reached the node table and what it lacks."""
    graph = SplitGraph.from_folder(spark, data_dir)
    return V.node_coverage(graph.inputs, graph.tables)


def _id_map_reasons(graph: SplitGraph) -> DataFrame:
    """node_key and first failing reason of every rejected raw id-map row."""
    raw = graph.inputs.id_map.select("node_key", "row_idx", node_id_from_key(F.col("node_key")).alias("node_id"))
    conflicting = (
        graph.tables.id_rows.quarantine.where(F.col("reason") == "conflict")
        .select(node_id_from_key(F.col("node_key")).alias("node_id"))
        .distinct()
        .withColumn("conflict", F.lit(True))
    )
    status = graph.inputs.feature_matrix.select(
        "row_idx", ((F.size("features") == NUM_FEATURES) & all_finite(F.col("features"))).alias("ok")
    )
    return (
        raw.join(conflicting, "node_id", "left")
        .join(status, "row_idx", "left")
        .select(
            "node_key",
            F.when(F.col("node_id").isNull(), "bad_key")
            .when(F.col("conflict"), "conflict")
            .when(F.col("ok").isNull(), "missing_row")
            .when(~F.col("ok"), "non_finite")
            .alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def _link_reasons(graph: SplitGraph) -> DataFrame:
    """source, target and reason of every rejected raw link row: null_target, then dangling."""
    links = graph.inputs.graph_links
    flagged = with_dangling_flag(links, dangling_ids(links, graph.inputs.graph_nodes))
    return flagged.select(
        "source",
        "target",
        F.when(F.col("target").isNull(), "null_target").when(F.col("dangling"), "dangling").alias("reason"),
    ).where(F.col("reason").isNotNull())


def quarantine_rows(graph: SplitGraph) -> DataFrame:
    """Every raw input row that validation rejects: source_table, record (its key as text), reason."""
    t = graph.tables
    parts = [
        t.labels.quarantine.select(F.lit("class_map").alias("source_table"), F.col("node_key").alias("record"), "reason"),
        _id_map_reasons(graph).select(F.lit("id_map").alias("source_table"), F.col("node_key").alias("record"), "reason"),
        t.listed.quarantine.select(F.lit("graph_nodes").alias("source_table"), F.col("node_id").cast("string").alias("record"), "reason"),
        _link_reasons(graph).select(
            F.lit("graph_links").alias("source_table"),
            F.concat_ws("->", F.col("source").cast("string"), F.coalesce(F.col("target").cast("string"), F.lit("null"))).alias("record"),
            "reason",
        ),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw input rows rejected by validation, counted per table and first failing reason."""
    rows = quarantine_rows(SplitGraph.from_folder(spark, data_dir))
    return rows.groupBy("source_table", "reason").agg(F.count(F.lit(1)).alias("rows"))
