"""Streaming jobs: final state equals the batch result, whatever the batch split or restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nodelearn.operators import links as L
from nodelearn.operators import nodes as V
from nodelearn.plans import stream_jobs as ST
from nodelearn.settings import new_output_dir
from nodelearn.sources.tables import GRAPH_LINKS_SCHEMA, read_table
from nodelearn.streaming import ingest as S
from nodelearn.streaming import keyed_table as K
from tests.helpers import assert_same_rows, spark_rows


def test_link_ingest_equals_distinct_links(spark, sf01):
    got = spark_rows(ST.stream_link_ingest(spark, sf01))
    want = spark_rows(L.distinct_links(read_table(spark, sf01, "graph_links")))
    assert_same_rows(got, want, ["source", "target"])


def test_in_degree_equals_degree_table(spark, sf01):
    got = spark_rows(ST.stream_in_degree(spark, sf01))
    deg = L.degree_table(read_table(spark, sf01, "graph_links")).where(F.col("in_degree") > 0)
    assert_same_rows(got, spark_rows(deg.select("node_id", "in_degree")), ["node_id"])


def test_class_map_ingest_equals_batch(spark, sf01):
    got = spark_rows(ST.stream_class_map_ingest(spark, sf01))
    want = spark_rows(V.load_class_map(read_table(spark, sf01, "class_map")).rows)
    assert_same_rows(got, want, ["node_id"])


def test_daily_links_equals_batch(spark, sf01):
    links = read_table(spark, sf01, "graph_links")
    stamped = links.where(F.col("recorded_at").isNotNull())
    days = stamped.groupBy(S.utc_day(F.col("recorded_at")).alias("day")).agg(F.count(F.lit(1)).alias("links"))
    first = L.distinct_links(links).where(F.col("first_recorded").isNotNull())
    new = first.groupBy(S.utc_day(F.col("first_recorded")).alias("day")).agg(F.count(F.lit(1)).alias("new_pairs"))
    want = days.join(new, "day", "left").fillna(0, ["new_pairs"])
    assert_same_rows(spark_rows(ST.stream_daily_links(spark, sf01)), spark_rows(want), ["day"])


def test_restart_over_many_batches(spark, sf001):
    """Links arrive as six files, one per micro-batch; the job is stopped after three and restarted."""
    links = read_table(spark, sf001, "graph_links")
    src = new_output_dir(spark, "stream-src")
    parts = links.withColumn("_p", F.pmod(F.xxhash64("source", "target", "recorded_at"), F.lit(6))).cache()
    out = new_output_dir(spark, "stream-out")

    def run():
        stream = spark.readStream.schema(GRAPH_LINKS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        S.ingest_links(stream, out).wait()
        S.track_in_degree(spark.readStream.schema(GRAPH_LINKS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src), out).wait()

    for p in range(3):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(src)
    run()
    for p in range(3, 6):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(src)
    run()
    run()
    assert_same_rows(spark_rows(S.ingested_edges(spark, out)), spark_rows(L.distinct_links(links)), ["source", "target"])
    deg = L.degree_table(links).where(F.col("in_degree") > 0).select("node_id", "in_degree")
    assert_same_rows(spark_rows(S.in_degrees(spark, out)), spark_rows(deg), ["node_id"])
    nulls = links.where(F.col("target").isNull()).count()
    assert spark.read.parquet(f"{out}/quarantine").count() == nulls


def test_old_batches_are_merged_and_no_longer_read(spark, monkeypatch):
    monkeypatch.setattr(K, "BATCHES_PER_MERGE", 3)
    path, schema, expected = f"{new_output_dir(spark, 'keyed')}/t", "k bigint, v string", {}
    with pytest.raises(FileNotFoundError):
        K.read_latest(spark, path, ["k"], schema)
    K.create_table(spark, path)
    assert K.read_latest(spark, path, ["k"], schema).count() == 0
    for batch in [0, 1, 2, 2, 3, 4, 5, 6, 6]:  # some batches are replayed after their merge
        rows = [(k, f"{batch}") for k in range(batch, 12, batch + 1)]
        K.upsert_batch(spark.createDataFrame(rows, schema), path, batch, ["k"], schema)
        expected |= dict(rows)
        latest = K.read_latest(spark, path, ["k"], schema)
        assert {r["k"]: r["v"] for r in latest.collect()} == expected
    folders = {f.split("/t/")[1].rsplit("/", 1)[0] for f in latest.inputFiles()}
    assert folders == {"base/epoch=1", "changes/epoch=2/batch=6"}
