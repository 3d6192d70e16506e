"""Declared schemas of the five raw inputs and a loader for Parquet copies of them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

GRAPH_NODES_SCHEMA = "node_id bigint, graph_id bigint, test boolean, val boolean"
GRAPH_LINKS_SCHEMA = "source bigint, target bigint, recorded_at timestamp"
CLASS_MAP_SCHEMA = "node_key string, labels_text string"
ID_MAP_SCHEMA = "node_key string, row_idx bigint"
FEATURE_MATRIX_SCHEMA = "row_idx bigint, features array<double>"

SCHEMAS = {
    "graph_nodes": GRAPH_NODES_SCHEMA,
    "graph_links": GRAPH_LINKS_SCHEMA,
    "class_map": CLASS_MAP_SCHEMA,
    "id_map": ID_MAP_SCHEMA,
    "feature_matrix": FEATURE_MATRIX_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``{data_dir}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class GraphInputs:
    """The raw inputs of one graph collection, as lazily read DataFrames."""

    graph_nodes: DataFrame
    graph_links: DataFrame
    class_map: DataFrame
    id_map: DataFrame
    feature_matrix: DataFrame


def load_inputs(spark: SparkSession, data_dir: str) -> GraphInputs:
    """Read all five inputs from a folder of Parquet tables."""
    return GraphInputs(**{name: read_table(spark, data_dir, name) for name in SCHEMAS})
