"""Streaming jobs run to completion over the input tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nodelearn.settings import new_output_dir
from nodelearn.sources.tables import CLASS_MAP_SCHEMA, GRAPH_LINKS_SCHEMA
from nodelearn.streaming import ingest as S


def stream_link_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the link records into the de-duplicated edge table and return its final state."""
    out = new_output_dir(spark, "link-ingest")
    S.ingest_links(S.table_stream(spark, data_dir, "graph_links", GRAPH_LINKS_SCHEMA), out).wait()
    return S.ingested_edges(spark, out)


def stream_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the link records into running distinct in-degrees."""
    out = new_output_dir(spark, "in-degree")
    S.track_in_degree(S.table_stream(spark, data_dir, "graph_links", GRAPH_LINKS_SCHEMA), out).wait()
    return S.in_degrees(spark, out)


def stream_daily_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the link records into per-day record and new-pair counts."""
    out = new_output_dir(spark, "daily-links")
    S.count_daily_links(S.table_stream(spark, data_dir, "graph_links", GRAPH_LINKS_SCHEMA), out).wait()
    return S.daily_links(spark, out)


def stream_class_map_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the label-map entries into the validated label table."""
    out = new_output_dir(spark, "label-ingest")
    S.ingest_class_map(S.table_stream(spark, data_dir, "class_map", CLASS_MAP_SCHEMA), out).wait()
    return S.ingested_labels(spark, out)
