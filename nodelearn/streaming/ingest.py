"""Streaming ingest of link records and label-map entries.

Every job takes any streaming DataFrame with the raw schema (a file stream,
a message queue) and an output folder holding its tables and checkpoints.
Stateful aggregates keep per-key state in Spark's checkpointed state store;
``foreachBatch`` upserts each batch's changed keys into a keyed table. A job
stopped at any point and started again with the same folder resumes after
the last committed batch. Nothing is dropped for lateness: no watermark is
set, since late rows must still lower first-seen times and land in their
own day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nodelearn.functions.parsing import label_bits, label_vector, node_id_from_key
from nodelearn.streaming.keyed_table import create_table, read_latest, upsert_batch

EDGES_SCHEMA = "source bigint, target bigint, copies bigint, first_recorded timestamp"
IN_DEGREE_SCHEMA = "node_id bigint, in_degree bigint"
DAYS_SCHEMA = "day date, links bigint"
PAIRS_SCHEMA = "source bigint, target bigint, first_recorded timestamp"
LABEL_STATE_SCHEMA = "node_id bigint, lo string, hi string"


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over one input table, a single Parquet file or a folder of them."""
    from pyarrow import fs

    from nodelearn.sources.files import arrow_filesystem

    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    filesystem, inner = arrow_filesystem(path)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if filesystem.get_file_info(inner).type == fs.FileType.Directory:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


@dataclass
class StreamRun:
    """The folder of a streaming job and its running queries."""

    out_dir: str
    queries: list[StreamingQuery]

    def wait(self) -> "StreamRun":
        for q in self.queries:
            q.awaitTermination()
        return self


def _start(df: DataFrame, out_dir: str, name: str, available_now: bool, **sink) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/{name}").queryName(
        f"{name}_{abs(hash(out_dir)) % 10**8}"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if "foreach_batch" in sink:
        return writer.outputMode("update").foreachBatch(sink["foreach_batch"]).start()
    return writer.outputMode("append").format("parquet").option("path", sink["path"]).start()


def _upserter(stream: DataFrame, table_path: str, keys: list[str], schema: str):
    create_table(stream.sparkSession, table_path)

    def run(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, table_path, batch_id, keys, schema)

    return run


def ingest_links(links: DataFrame, out_dir: str, available_now: bool = True) -> StreamRun:
    """Upsert a link stream into a de-duplicated edge table keyed by ordered pair.

    Rows with a null target go to ``quarantine``; the ``edges`` table holds
    per pair the rows seen and the earliest non-null curation time.
    """
    quarantine = links.where(F.col("target").isNull()).withColumn("reason", F.lit("null_target"))
    edges = (
        links.where(F.col("target").isNotNull())
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("recorded_at").alias("first_recorded"))
    )
    return StreamRun(
        out_dir,
        [
            _start(quarantine, out_dir, "link_quarantine", available_now, path=f"{out_dir}/quarantine"),
            _start(edges, out_dir, "edges", available_now, foreach_batch=_upserter(edges, f"{out_dir}/edges", ["source", "target"], EDGES_SCHEMA)),
        ],
    )


def ingested_edges(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/edges", ["source", "target"], EDGES_SCHEMA)


def track_in_degree(links: DataFrame, out_dir: str, available_now: bool = True) -> StreamRun:
    """Running count of distinct sources per target: de-duplicate pairs, then count per target."""
    counts = (
        links.where(F.col("target").isNotNull())
        .select("source", "target")
        .dropDuplicates(["source", "target"])
        .groupBy(F.col("target").alias("node_id"))
        .agg(F.count(F.lit(1)).alias("in_degree"))
    )
    return StreamRun(out_dir, [_start(counts, out_dir, "in_degree", available_now, foreach_batch=_upserter(counts, f"{out_dir}/in_degree", ["node_id"], IN_DEGREE_SCHEMA))])


def in_degrees(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/in_degree", ["node_id"], IN_DEGREE_SCHEMA)


def utc_day(ts) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def count_daily_links(links: DataFrame, out_dir: str, available_now: bool = True) -> StreamRun:
    """Per UTC day of curation: rows recorded, and per pair its first curation time."""
    stamped = links.where(F.col("recorded_at").isNotNull())
    days = stamped.groupBy(utc_day(F.col("recorded_at")).alias("day")).agg(F.count(F.lit(1)).alias("links"))
    pairs = (
        stamped.where(F.col("target").isNotNull())
        .groupBy("source", "target")
        .agg(F.min("recorded_at").alias("first_recorded"))
    )
    return StreamRun(
        out_dir,
        [
            _start(days, out_dir, "days", available_now, foreach_batch=_upserter(days, f"{out_dir}/days", ["day"], DAYS_SCHEMA)),
            _start(pairs, out_dir, "first_seen", available_now, foreach_batch=_upserter(pairs, f"{out_dir}/first_seen", ["source", "target"], PAIRS_SCHEMA)),
        ],
    )


def daily_links(spark: SparkSession, out_dir: str) -> DataFrame:
    """day, links and new_pairs from the two keyed tables of ``count_daily_links``."""
    days = read_latest(spark, f"{out_dir}/days", ["day"], DAYS_SCHEMA)
    pairs = read_latest(spark, f"{out_dir}/first_seen", ["source", "target"], PAIRS_SCHEMA)
    new = pairs.groupBy(utc_day(F.col("first_recorded")).alias("day")).agg(F.count(F.lit(1)).alias("new_pairs"))
    return days.join(new, "day", "left").select(
        "day", "links", F.coalesce(F.col("new_pairs"), F.lit(0)).cast("bigint").alias("new_pairs")
    )


def ingest_class_map(entries: DataFrame, out_dir: str, available_now: bool = True) -> StreamRun:
    """Validate label-map entries as they arrive and keep one agreed vector per node.

    Invalid entries go to ``quarantine`` with a reason. Per node the state is
    the smallest and largest vector seen; once they differ the node has
    conflicting entries and stays out for good.
    """
    parsed = entries.select(
        "node_key",
        "labels_text",
        node_id_from_key(F.col("node_key")).alias("node_id"),
        label_vector(F.col("labels_text")).alias("labels"),
    )
    bad = parsed.where(F.col("node_id").isNull() | F.col("labels").isNull()).select(
        "node_key", "labels_text", F.when(F.col("node_id").isNull(), "bad_key").otherwise("bad_value").alias("reason")
    )
    state = (
        parsed.where(F.col("node_id").isNotNull() & F.col("labels").isNotNull())
        .groupBy("node_id")
        .agg(F.min(label_bits(F.col("labels"))).alias("lo"), F.max(label_bits(F.col("labels"))).alias("hi"))
    )
    return StreamRun(
        out_dir,
        [
            _start(bad, out_dir, "label_quarantine", available_now, path=f"{out_dir}/quarantine"),
            _start(state, out_dir, "labels", available_now, foreach_batch=_upserter(state, f"{out_dir}/labels", ["node_id"], LABEL_STATE_SCHEMA)),
        ],
    )


def ingested_labels(spark: SparkSession, out_dir: str) -> DataFrame:
    """node_id and labels of every node whose valid entries agree so far."""
    state = read_latest(spark, f"{out_dir}/labels", ["node_id"], LABEL_STATE_SCHEMA)
    return state.where(F.col("lo") == F.col("hi")).select(
        "node_id",
        F.from_json("lo", "array<double>").alias("labels"),
    )
