"""Library operators without a job of their own, on small rows built here."""

from __future__ import annotations

import json
import tracemalloc

import numpy as np
from pyspark.sql import functions as F
from nodelearn.operators import links as L
from nodelearn.operators import model as M
from nodelearn.operators import neighbors as N
from nodelearn.operators import nodes as V


def test_select_split_presets_and_predicates(spark):
    nodes = spark.createDataFrame(
        [(1, False, False), (2, True, False), (3, False, True), (4, True, True), (5, None, False), (6, False, None)],
        "node_id bigint, test boolean, val boolean",
    )
    def ids(df):
        return sorted(r["node_id"] for r in df.collect())

    assert ids(V.select_split(nodes, "train")) == [1]
    assert ids(V.select_split(nodes, "val")) == [3, 4]
    assert ids(V.select_split(nodes, "test")) == [2, 4]
    assert ids(V.select_split(nodes, "node_id > 4")) == [5, 6]
    links = spark.createDataFrame([(1, 1), (1, 2), (3, 4), (4, 3), (4, 3), (3, None), (4, 2)], "source bigint, target bigint")
    g = L.split_graph(nodes, links, "val")
    assert sorted(tuple(r) for r in g.edges.collect()) == [(3, 4), (4, 3)]
    both = L.intersect_edges(links.where(F.col("target").isNotNull()), L.reverse_links(links).where(F.col("target").isNotNull()))
    assert sorted(tuple(r) for r in both.collect()) == [(1, 1), (3, 4), (4, 3)]


def test_mean_of_group_means(spark):
    rows = [("a", [0.9], [1.0]), ("a", [0.2], [1.0]), ("b", [0.7], [0.0])]
    scored = spark.createDataFrame(rows, "g string, a array<double>, labels array<double>")
    plain = M.grouped_cell_metrics(scored).collect()[0]
    grouped = M.grouped_cell_metrics(scored, "g").collect()[0]
    def l(p, y):
        return -y * np.log(p + 1e-8) - (1 - y) * np.log(1 - p + 1e-8)

    assert abs(plain["loss"] - np.mean([l(0.9, 1), l(0.2, 1), l(0.7, 0)])) < 1e-12
    assert abs(grouped["loss"] - np.mean([np.mean([l(0.9, 1), l(0.2, 1)]), l(0.7, 0)])) < 1e-12
    assert abs(plain["accuracy"] - 1 / 3) < 1e-12 and abs(grouped["accuracy"] - 0.25) < 1e-12


def test_sorted_groups_are_handed_on_one_by_one(spark):
    rows = [(i // 4, [float(i), 1.0], [float(i % 2)]) for i in range(40)]
    df = spark.createDataFrame(rows, "g int, x array<double>, labels array<double>").coalesce(1)
    w = np.array([[0.1], [-0.2]])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "6")
    try:
        sums = M.partial_sums(df, w, group_col="g", in_order=True).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = {(r["g"], r["cell"]): r["value"] for r in M.summed(M.partial_sums(df, w, group_col="g"), "g").collect()}
    assert len(sums) == len(expected) == 50
    assert all(np.isclose(r["value"], expected[r["g"], r["cell"]]) for r in sums)
    metrics = M.partial_sums(df, w, group_col="g", gradient=False).collect()
    assert {(r["g"], r["cell"]): r["value"] for r in metrics} == {k: v for k, v in expected.items() if k[1] < 0}


def test_a_graphs_messages_leave_a_task_as_few_rows(spark):
    # Twenty graphs of ten nodes, each node linked to all others of its graph.
    nodes = spark.range(200).selectExpr("id as node_id", "id % 20 as graph_id", "array(cast(id as double)) as f")
    ends = [nodes.selectExpr(f"node_id as {end}", "graph_id") for end in ("source", "target")]
    edges = ends[0].join(ends[1], "graph_id").where("source <> target")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = N.messages_by_graph(edges, nodes).localCheckpoint()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(r["source"], r["target"], r["message"][0]) for r in got.collect()} == {(s, t, float(s)) for s in range(200) for t in range(s % 20, 200, 20) if s != t}
    assert got.select("target", F.spark_partition_id()).distinct().count() < 2 * 200


def test_messages_are_summed_where_they_lie(spark):
    # Node 3 has no vector, node 0 no edges; each node links to the ten after it.
    nodes = spark.range(100).where("id <> 3").selectExpr("id as node_id", "array(cast(id as double), 1D) as f")
    edges = spark.range(1, 90).selectExpr("id as source", "explode(sequence(id + 1, id + 10)) as target", "if(id % 2 = 0, 'a', null) as kind")
    expected = {}
    for s in set(range(1, 90)) - {3}:
        for t in range(s + 1, s + 11):
            expected.setdefault((None if s % 2 else "a", t), []).append(float(s))
    means = N.neighbor_mean(edges, nodes, 2, keys=("kind",)).collect()
    assert {(r["kind"], r["node_id"]): r["in_degree"] for r in means} == {k: len(v) for k, v in expected.items()}
    assert all(np.allclose(r["neighbor_mean"], [np.mean(expected[r["kind"], r["node_id"]]), 1.0]) for r in means)
    assert N.message_sums(edges, nodes, 2, keys=("kind",)).count() < edges.count() / 2
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = N.message_sums(edges, nodes, 2, keys=("kind",), chunk_bytes=1).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    totals = {}
    for r in rows:
        totals[r["kind"], r["target"]] = totals.get((r["kind"], r["target"]), 0) + r["total"][0]
    assert totals == {k: sum(v) for k, v in expected.items()}


def test_links_stay_in_place_when_few_ids_are_dangling(spark):
    links = spark.range(50).selectExpr("id as source", "id + 1 as target")
    flagged = L.with_dangling_flag(links, spark.createDataFrame([(7,), (50,)], "node_id bigint"))
    assert "Exchange hashpartitioning" not in flagged._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["source"] for r in flagged.where("dangling").collect()) == [6, 7, 49]


def test_label_vectors_are_compared_as_bytes(spark):
    entries = spark.createDataFrame([("1", "[0, 1]"), ("01", "[0,1]"), ("2", "[1, 0]"), ("2", "[1, 1]")], "node_key string, labels_text string")
    checked = V.load_class_map(entries, width=2)
    assert [tuple(r) for r in checked.rows.collect()] == [(1, [0.0, 1.0])]
    assert sorted(r["reason"] for r in checked.quarantine.collect()) == ["conflict", "conflict"]
    assert "first(labels" not in checked.rows._jdf.queryExecution().executedPlan().toString()


def test_both_directions_are_merged_as_one_pair(spark):
    edges = spark.createDataFrame([("a", 1, 2), ("a", 2, 1), ("a", 3, 3), ("b", 2, 1), ("a", 5, 4)], "split string, source bigint, target bigint")
    both = L.symmetrize(edges)
    assert sorted(tuple(r) for r in both.collect()) == [("a", 1, 2), ("a", 2, 1), ("a", 3, 3), ("a", 4, 5), ("a", 5, 4), ("b", 1, 2), ("b", 2, 1)]
    assert "Union" not in both._jdf.queryExecution().executedPlan().toString()
