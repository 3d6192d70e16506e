"""Physical plans: column pruning and filter pushdown reach the scans, aggregates combine map-side."""

from __future__ import annotations

from pyspark.sql import functions as F

from nodelearn.operators import links as L
from nodelearn.operators.batching import assign_batches
from nodelearn.plans.graph import SplitGraph
from nodelearn.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_link_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(SplitGraph.from_folder(spark, sf001).edges)
    scans = [line for line in plan.splitlines() if "graph_links" in line and "FileScan" in line]
    assert scans, plan
    for line in scans:
        assert "ReadSchema: struct<source:bigint,target:bigint>" in line
        assert "IsNotNull(target)" in line


def test_neighbour_mean_aggregates_partially(spark, sf001):
    plan = _plan(SplitGraph.from_folder(spark, sf001).neighbors)
    assert "partial_avg" in plan


def test_degree_table_is_one_shuffle_after_dedup(spark, sf001):
    plan = _plan(L.degree_table(read_table(spark, sf001, "graph_links")))
    assert "partial_sum" in plan
    assert "recorded_at" not in plan.split("FileScan")[1].split("ReadSchema")[1].split("\n")[0]


def test_batches_are_ranked_by_id_alone(spark, sf001):
    """No vector passes through the shuffle by ranges or the checkpoint that rank the ids."""
    nodes = SplitGraph.from_folder(spark, sf001).members.where("split = 'train'")
    before = nodes.select("node_id", F.col("features").alias("x"))
    plan = _plan(assign_batches(before, 4))
    ranked = [line for line in plan.splitlines() if "Scan ExistingRDD" in line]
    assert ranked and all("node_id" in line and "x#" not in line for line in ranked)
