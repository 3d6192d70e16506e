"""Held-out evaluation against the NumPy restatement, and properties of the graph cut."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from nodelearn.operators import batching as Bt
from nodelearn.operators import links as L
from nodelearn.operators import model as M
from nodelearn.plans import model_jobs as J
from nodelearn.plans.graph import SplitGraph
from nodelearn.settings import SINGLE_BIAS_WIDTH, start_weights
from nodelearn.sources.tables import GraphInputs, load_inputs
from tests import brute


@pytest.fixture(scope="module")
def trained(spark, sf01):
    ids, x, y = brute.design(sf01)
    _, w = brute.full_batch(x, y, brute.batches(ids), brute.w0())
    return w


def _cell_metrics(x, y, w):
    a = brute.sigmoid(x @ w)
    loss = -y * np.log(a + 1e-8) - (1 - y) * np.log(1 - a + 1e-8)
    return a, loss.mean(), ((a > 0.5) == (y == 1)).mean()


def test_heldout_metrics(spark, sf01, trained):
    got = {r["split"]: r for r in J.heldout_metrics(spark, sf01).collect()}
    for split in ("train", "val", "test"):
        ids, x, y = brute.design(sf01, split)
        _, loss, acc = _cell_metrics(x, y, trained)
        assert got[split]["nodes"] == len(ids)
        assert abs(got[split]["loss"] - loss) < 1e-9 and abs(got[split]["accuracy"] - acc) < 1e-9


def test_predict_heldout_and_per_label(spark, sf01, trained):
    rows = {(r["split"], r["node_id"]): r for r in J.predict_heldout(spark, sf01).collect()}
    for split in ("val", "test"):
        ids, x, y = brute.design(sf01, split)
        a, _, _ = _cell_metrics(x, y, trained)
        for i, v in enumerate(ids):
            r = rows[(split, int(v))]
            assert np.allclose(r["a"], a[i], rtol=1e-9) and list(r["pred"]) == list(a[i] > 0.5)
    ids, x, y = brute.design(sf01, "val")
    a, _, _ = _cell_metrics(x, y, trained)
    per = {r["label_idx"]: r for r in J.per_label_metrics(spark, sf01).collect()}
    assert sorted(per) == list(range(121))
    for j in (0, 7, 120):
        assert per[j]["positives"] == int((y[:, j] == 1).sum())
        assert per[j]["predicted"] == int((a[:, j] > 0.5).sum())
        assert abs(per[j]["accuracy"] - ((a[:, j] > 0.5) == (y[:, j] == 1)).mean()) < 1e-12


def test_sage_layer_scores(spark, sf01):
    feats, labels, gid, split_nodes, split_edges = brute.graph(sf01)
    ids = sorted(split_nodes["val"])
    m = brute.mean_inputs(ids, split_edges["val"], feats, 50)
    x = np.array([np.concatenate([feats[v], [1.0], m[v]]) for v in ids])
    a = brute.sigmoid(x @ start_weights(rows=SINGLE_BIAS_WIDTH))
    got = {r["node_id"]: r["a"] for r in J.sage_layer_scores(spark, sf01).collect()}
    assert sorted(got) == ids
    for i, v in enumerate(ids):
        assert np.allclose(got[v], a[i], rtol=1e-12)


def test_heldout_by_graph_metrics(spark, sf01):
    _, g, x, y = brute.by_graph_design(sf01)
    _, w = brute.train_by_graph(g, x, y, start_weights(rows=SINGLE_BIAS_WIDTH))
    got = {(r["split"], r["graph_id"]): r for r in J.heldout_by_graph_metrics(spark, sf01).collect()}
    for split in ("val", "test"):
        _, gs, xs, ys = brute.by_graph_design(sf01, split)
        for gg in sorted(set(gs.tolist())):
            sel = gs == gg
            a = brute.sigmoid(xs[sel] @ w)
            r = got[(split, gg)]
            assert r["nodes"] == int(sel.sum())
            assert abs(r["loss"] - brute.floored(a, ys[sel]).mean()) < 1e-9


def test_results_ignore_partitioning(spark, sf01):
    base = load_inputs(spark, sf01)
    shuffled = GraphInputs(*[t.repartition(3, F.rand(7)) for t in (base.graph_nodes, base.graph_links, base.class_map, base.id_map, base.feature_matrix)])
    a = SplitGraph(base).design().collect()
    b = SplitGraph(shuffled).design().collect()
    da = {r["node_id"]: r["x"] for r in a}
    db = {r["node_id"]: r["x"] for r in b}
    assert sorted(da) == sorted(db)
    assert all(np.allclose(da[k], db[k], rtol=1e-12) for k in da)


def test_symmetrize_twice_changes_nothing(spark, sf01):
    g = SplitGraph.from_folder(spark, sf01)
    once = g.symmetric_edges
    twice = L.symmetrize(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_heldout_features_never_reach_training(spark, sf01):
    base = load_inputs(spark, sf01)
    held = base.graph_nodes.where(F.col("val") | F.col("test")).select("node_id")
    ids = base.id_map.withColumn("node_id", F.col("node_key").try_cast("bigint"))
    rows = ids.join(held, "node_id", "left_semi").select("row_idx")
    changed = base.feature_matrix.join(rows.withColumn("h", F.lit(True)), "row_idx", "left").select(
        "row_idx", F.when(F.col("h"), F.transform("features", lambda v: v * 3.0 + 1.0)).otherwise(F.col("features")).alias("features")
    )
    altered = GraphInputs(base.graph_nodes, base.graph_links, base.class_map, base.id_map, changed)
    a = {r["node_id"]: r["x"] for r in SplitGraph(base).design().collect()}
    b = {r["node_id"]: r["x"] for r in SplitGraph(altered).design().collect()}
    # Neighbour means are sums in shuffle order, so equal up to the last bit.
    assert a.keys() == b.keys() and all(np.allclose(a[k], b[k], rtol=1e-12, atol=1e-15) for k in a)


def test_batches_bounded_and_no_overflow(spark):
    big = 2**63 - 1
    ids = [big - i for i in range(1500)] + [-(2**63) + i for i in range(700)] + list(range(-300, 300))
    nodes = spark.createDataFrame([(v,) for v in ids], "node_id bigint")
    for buckets in (1, 4, 7):
        rows = Bt.assign_batches(nodes, 512, buckets).collect()
        assert len(rows) == len(ids) and {r["node_id"] for r in rows} == set(ids)
        sizes = {}
        for r in rows:
            assert 0 <= r["bucket"] < buckets and r["bucket"] == r["node_id"] % buckets
            sizes[r["batch_id"]] = sizes.get(r["batch_id"], 0) + 1
        assert max(sizes.values()) <= 512
        for r in rows:
            assert r["batch_n"] == sizes[r["batch_id"]]
        per_bucket = {}
        for r in sorted(rows, key=lambda r: r["node_id"]):
            per_bucket.setdefault(r["bucket"], []).append(r)
        for b, rs in per_bucket.items():
            assert [r["chunk"] for r in rs] == [i // 512 for i in range(len(rs))]


def test_saturated_predictions_give_no_error(spark):
    df = spark.createDataFrame([([36.8 * 1.0] + [0.0] * 101, [0.0] * 121), ([-710.0] + [0.0] * 101, [1.0] * 121)], "x array<double>, labels array<double>")
    w = np.zeros((102, 121))
    w[0, :] = 1.0
    scored = M.score(df, w, keep=("labels",)).select(
        M.output_delta(F.col("a"), F.col("labels")).alias("d"), M.cell_loss(F.col("a"), F.col("labels")).alias("l"), "a"
    ).collect()
    assert scored[0]["a"][0] == 1.0 and scored[0]["d"][0] == 0.0
    assert scored[1]["a"][0] == 0.0 and scored[1]["d"][0] == 0.0
    assert all(np.isfinite(r["l"]).all() for r in scored)
    half = spark.createDataFrame([([0.5],)], "a array<double>").select(M.predictions(F.col("a")).alias("p")).collect()
    assert half[0]["p"] == [False]
