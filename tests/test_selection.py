"""Jobs that choose by held-out nodes or explain the model, against plain NumPy versions."""

from __future__ import annotations

import numpy as np
import pytest
from nodelearn.operators.running import running_totals
from nodelearn.plans import model_jobs as J
from tests import brute
from tests.helpers import duck


@pytest.fixture(scope="module")
def trained(sf01):
    ids, x, y = brute.design(sf01)
    return ids, x, y, brute.full_batch(x, y, brute.batches(ids), brute.w0())


def _loss(x, y, w):
    a = brute.sigmoid(x @ w)
    return (-y * np.log(a + 1e-8) - (1 - y) * np.log(1 - a + 1e-8)).mean(), ((a > 0.5) == (y == 1)).mean()


def test_running_totals_cross_ranges(spark):
    rows = [(g, i, (i * 7) % 5) for g, n in (("a", 400), ("b", 3)) for i in range(n)]
    got = running_totals(spark.createDataFrame(rows, "g string, i long, v long").repartition(3), ["g"], "i", ["v"]).collect()
    assert len(got) == len(rows)
    assert all(r["v_before"] == sum(v for g, i, v in rows if g == r["g"] and i < r["i"]) for r in got)


def test_unlabelled_nodes_are_predicted_from_all_known_neighbours(spark, sf01, trained):
    w = trained[3][1]
    known = {r["node_id"]: np.append(r["features"], 1.0) for r in _known_nodes(spark, sf01).collect()}
    labelled = {r["node_id"] for r in J._graph(spark, sf01).tables.labels.rows.select("node_id").collect()}
    links = duck(sf01).execute("select distinct source, target from graph_links where target is not null").fetchall()
    got = {r["node_id"]: r for r in J.predict_unlabelled_nodes(spark, sf01).collect()}
    assert got.keys() == known.keys() - labelled and got
    for v, row in got.items():
        near = [known[s] for s, t in links if t == v and s in known]
        a = brute.sigmoid(np.concatenate([known[v], np.mean(near, axis=0) if near else np.zeros(51)]) @ w)
        assert row["in_degree"] == len(near) and np.allclose(row["a"], a, rtol=1e-9) and row["pred"] == [bool(p > 0.5) for p in row["a"]]


def _known_nodes(spark, data_dir):
    tables = J._graph(spark, data_dir).tables
    return tables.listed.rows.join(tables.features.rows, "node_id")


def test_full_batch_metrics_by_graph(spark, sf01, trained):
    w = trained[3][1]
    _, _, graph_of, _, _ = brute.graph(sf01)
    rows = J.heldout_per_graph_metrics_full_batch(spark, sf01).collect()
    other = {(r["split"], r["graph_id"]): r for r in J.heldout_by_graph_metrics(spark, sf01).collect()}
    assert {(r["split"], r["graph_id"]) for r in rows} == other.keys()
    for split in ("val", "test"):
        ids, x, y = brute.design(sf01, split)
        own = np.array([-1 if graph_of[int(v)] is None else graph_of[int(v)] for v in ids])
        for r in (r for r in rows if r["split"] == split):
            at = own == r["graph_id"]
            assert r["nodes"] == at.sum() and np.allclose((r["full_batch_loss"], r["full_batch_accuracy"]), _loss(x[at], y[at], w), rtol=1e-9)
            assert abs(r["by_graph_loss"] - other[split, r["graph_id"]]["loss"]) < 1e-9
