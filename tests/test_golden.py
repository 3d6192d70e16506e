"""A five-node graph with two features and two labels, checked against hand-computed values.

Node 2 has a self-loop and a duplicated in-edge, node 3 only an out-edge,
node 4 loses its edges to the cut; nodes 5 (val) and 6 (test) must not reach
training, and node 7 has no features. Link 99 -> 1 names an unlisted node.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from nodelearn.operators import batching as Bt
from nodelearn.operators import links as L
from nodelearn.operators import neighbors as N
from nodelearn.operators import nodes as V
from nodelearn.plans import training as T
from nodelearn.plans.graph import SplitGraph
from nodelearn.settings import new_output_dir
from nodelearn.sources.tables import GraphInputs
from tests import brute

W0 = np.array([[0.1, -0.2], [-0.3, 0.4], [0.05, -0.05], [0.2, 0.1], [-0.1, 0.3], [0.0, 0.0]])
LINKS = [(0, 1), (1, 0), (0, 2), (0, 2), (1, 2), (2, 2), (3, 2), (5, 4), (4, 6), (7, 0), (99, 1)]


@pytest.fixture(scope="module")
def graph(spark):
    nodes = spark.createDataFrame(
        [
            (0, 0, False, False, [1.0, 0.0], [1.0, 0.0]),
            (1, 0, False, False, [0.0, 1.0], [0.0, 1.0]),
            (2, 0, False, False, [1.0, 1.0], [1.0, 1.0]),
            (3, 0, False, False, [0.0, 0.0], [0.0, 0.0]),
            (4, 1, False, False, [1.0, 0.0], [1.0, 0.0]),
            (5, 1, False, True, [1.0, 1.0], [0.0, 1.0]),
            (6, 1, True, False, [1.0, 1.0], [0.0, 1.0]),
        ],
        "node_id bigint, graph_id bigint, test boolean, val boolean, features array<double>, labels array<double>",
    )
    links = spark.createDataFrame([(s, t, None) for s, t in LINKS], "source bigint, target bigint, recorded_at timestamp")
    members = V.split_membership(nodes)
    edges = L.induced_edges(links, members)
    return nodes, links, members, edges


def test_training_edges(graph):
    _, _, _, edges = graph
    train = sorted((r["source"], r["target"]) for r in edges.where(F.col("split") == "train").collect())
    assert train == [(0, 1), (0, 2), (1, 0), (1, 2), (2, 2), (3, 2)]
    assert L.symmetrize(edges.where(F.col("split") == "train")).count() == 9


def test_inputs(graph):
    nodes, _, members, edges = graph
    design = {r["node_id"]: r["x"] for r in N.design_rows(members, N.split_neighbors(members, edges, nodes, 2)).collect()}
    assert design == {
        0: [1, 0, 1, 0, 1, 1],
        1: [0, 1, 1, 1, 0, 1],
        2: [1, 1, 1, 0.5, 0.5, 1],
        3: [0, 0, 1, 0, 0, 0],
        4: [1, 0, 1, 0, 0, 0],
    }
    sym = L.symmetrize(edges)
    und = {r["node_id"]: r["m"] for r in N.undirected_neighbors(members, sym, nodes, "train", 2).collect()}
    assert und[0] == [0.5, 1, 1] and und[3] == [1, 1, 1]


def test_full_batch_steps(spark, graph):
    nodes, _, members, edges = graph
    design = N.design_rows(members, N.split_neighbors(members, edges, nodes, 2))
    batched = Bt.assign_batches(design, batch_size=2, num_buckets=1)
    assert sorted((r["node_id"], r["batch_id"]) for r in batched.collect()) == [(0, 0), (1, 0), (2, 1), (3, 1), (4, 2)]
    result = T.fit_full_batch(spark, batched, W0.copy(), new_output_dir(spark, "golden"), steps=2)
    hist = sorted((r["step"], r["loss"], r["accuracy"]) for r in result.history.collect())
    assert np.allclose([h[1] for h in hist], [0.633927, 0.633744], atol=1e-6)
    assert np.allclose([h[2] for h in hist], [0.75, 0.75], atol=1e-9)
    grad = np.array([[-0.491684, 0.178979], [-0.012492, -0.267581], [-0.158351, 0.211693],
                     [0.075004, -0.198684], [-0.249997, 0.101935], [-0.174993, -0.096749]])
    one = T.fit_full_batch(spark, batched, W0.copy(), new_output_dir(spark, "golden-one"), steps=1)
    assert np.allclose((W0 - one.final) / 0.001, grad, atol=1e-5)


def test_by_graph_epochs(spark, graph):
    nodes, _, members, edges = graph
    design = N.single_bias_rows(members, edges, "train", same_graph=True, features=2)
    result = T.fit_by_graph(spark, design, W0[:5].copy(), new_output_dir(spark, "golden-by-graph"), epochs=2, lr=20.0)
    hist = sorted((r["epoch"], r["loss"], r["accuracy"]) for r in result.history.collect())
    assert np.allclose([h[1] for h in hist], [0.420827, 0.526335], atol=1e-6)
    assert np.allclose([h[2] for h in hist], [0.8125, 0.8125], atol=1e-9)


def test_a_graph_spans_partitions(spark, graph):
    """The written design table spreads one graph over several files, and any number of them gives one result."""
    _, _, members, edges = graph
    design = N.single_bias_rows(members, edges, "train", same_graph=True, features=2)
    runs, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("1", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            runs.append(T.fit_by_graph(spark, design, W0[:5].copy(), new_output_dir(spark, "spread"), epochs=2, lr=20.0))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert np.allclose(runs[0].final, runs[1].final, rtol=1e-12, atol=1e-15)
    files = spark.read.parquet(f"{runs[1].out_dir}/design").select("graph_id", F.input_file_name().alias("file")).distinct().groupBy("graph_id").agg(F.count("*").alias("n"))
    assert max(r["n"] for r in files.collect()) > 1


def test_many_small_graphs_share_jobs(spark):
    """An epoch over many graphs takes a few jobs, and large graphs may lie in several partitions."""
    rng = np.random.default_rng(5)
    graph_id = np.repeat(np.arange(60), 4)
    x, y = rng.normal(size=(240, 3)), (rng.random((240, 2)) < 0.5).astype(float)
    rows = [(int(g), i - 100, x[i].tolist(), y[i].tolist()) for i, g in enumerate(graph_id)]
    design = spark.createDataFrame(rows, "graph_id long, node_id long, x array<double>, labels array<double>")
    history, w = brute.train_by_graph(graph_id, x, y, np.zeros((3, 2)), epochs=3, lr=0.5)
    for rows_per_task, most_jobs in ((1000, 40), (3, 400)):
        group = f"small-graphs-{rows_per_task}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            result = T.fit_by_graph(spark, design, np.zeros((3, 2)), new_output_dir(spark, group), epochs=3, lr=0.5, rows_per_task=rows_per_task)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert np.allclose(result.final, w, rtol=1e-9, atol=1e-12)
        assert np.allclose([(r["loss"], r["accuracy"]) for r in result.history.orderBy("epoch").collect()], history, rtol=1e-9)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) < most_jobs


def test_graph_inputs_join_links_to_nodes_twice(spark):
    """Links are cut to splits and to graphs in one go, also when used in both directions."""
    nodes = spark.createDataFrame([(i, g, False, False, [float(i)] * 50, [0.0] * 121) for i, g in enumerate([0, 0, 1, 1, None, None])], "node_id long, graph_id long, test boolean, val boolean, features array<double>, labels array<double>")
    links = spark.createDataFrame([(0, 1), (1, 2), (3, 2), (3, 2), (3, 3), (4, 5), (0, 4)], "source long, target long")
    graph = SplitGraph(GraphInputs(None, links, None, None, None), {"nodes": nodes})
    for undirected, expected in ((False, {0: 0.0, 1: 0.0, 2: 3.0, 3: 3.0}), (True, {0: 1.0, 1: 0.0, 2: 3.0, 3: 2.5})):
        design = graph.single_bias_design("train", undirected=undirected)
        assert {r["node_id"]: r["x"][51] for r in design.collect()} == expected
        # Two joins cut the links, and one puts the means on the nodes.
        assert design._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 3
