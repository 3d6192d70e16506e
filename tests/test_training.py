"""Training jobs against the NumPy restatement in tests/brute.py."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from nodelearn.operators import model as M
from nodelearn.plans import model_jobs as J
from nodelearn.plans import training as T
from nodelearn.settings import SINGLE_BIAS_WIDTH, new_output_dir, start_weights
from tests import brute


def _weights(df, n_in, n_out):
    return M.weights_from_frame(df.collect(), n_in, n_out)


@pytest.fixture(scope="module")
def directed(sf01):
    ids, x, y = brute.design(sf01)
    return ids, x, y


def test_design_rows_match(spark, sf01, directed):
    ids, x, y = directed
    rows = {r["node_id"]: r for r in J.export_design_table(spark, sf01).collect()}
    assert sorted(rows) == list(ids)
    batch = brute.batches(ids)
    for i, v in enumerate(ids):
        assert np.allclose(rows[v]["x"], x[i], rtol=1e-12, atol=1e-12)
        assert rows[v]["labels"] == list(y[i])
        assert rows[v]["batch_id"] == batch[i]
        assert rows[v]["batch_n"] == int((batch == batch[i]).sum())


def test_full_batch_history_and_weights(spark, sf01, directed):
    ids, x, y = directed
    hist, w = brute.full_batch(x, y, brute.batches(ids), brute.w0())
    result = T.train_full_batch(spark, sf01)
    got = sorted((r["step"], r["loss"], r["accuracy"]) for r in result.history.collect())
    assert [g[0] for g in got] == list(range(10))
    assert np.allclose([g[1] for g in got], [h[0] for h in hist], rtol=1e-9)
    assert np.allclose([g[2] for g in got], [h[1] for h in hist], rtol=1e-9)
    assert np.allclose(_weights(result.weights, 102, 121), w, rtol=1e-8, atol=1e-12)


def test_four_buckets(spark, sf01, directed):
    ids, x, y = directed
    hist, _ = brute.full_batch(x, y, brute.batches(ids, 512, 4), brute.w0())
    got = sorted((r["step"], r["loss"], r["accuracy"]) for r in J.train_full_batch_four_buckets(spark, sf01).collect())
    assert np.allclose([g[1] for g in got], [h[0] for h in hist], rtol=1e-9)
    assert np.allclose([g[2] for g in got], [h[1] for h in hist], rtol=1e-9)


def test_undirected(spark, sf01):
    ids, x, y = brute.design(sf01, undirected=True)
    hist, _ = brute.full_batch(x, y, brute.batches(ids), brute.w0())
    got = sorted((r["step"], r["loss"]) for r in J.train_full_batch_undirected(spark, sf01).collect())
    assert np.allclose([g[1] for g in got], [h[0] for h in hist], rtol=1e-9)


def test_resume_equals_uninterrupted(spark, sf01, directed):
    ids, x, y = directed
    _, w = brute.full_batch(x, y, brute.batches(ids), brute.w0())
    out = new_output_dir(spark, "resume-test")
    first = T.train_full_batch(spark, sf01, out_dir=out, max_new_steps=3)
    assert sorted(r["step"] for r in first.history.collect()) == [0, 1, 2]
    second = T.train_full_batch(spark, sf01, out_dir=out)
    assert sorted(r["step"] for r in second.history.collect()) == list(range(10))
    assert np.allclose(_weights(second.weights, 102, 121), w, rtol=1e-8, atol=1e-12)
    again = T.train_full_batch(spark, sf01, out_dir=out)
    assert sorted(r["step"] for r in again.history.collect()) == list(range(10))


def test_by_graph(spark, sf01):
    ids, g, x, y = brute.by_graph_design(sf01)
    hist, w = brute.train_by_graph(g, x, y, start_weights(rows=SINGLE_BIAS_WIDTH))
    result = T.train_by_graph(spark, sf01)
    got = sorted((r["epoch"], r["loss"], r["accuracy"]) for r in result.history.collect())
    assert np.allclose([r[1] for r in got], [h[0] for h in hist], rtol=1e-9)
    assert np.allclose([r[2] for r in got], [h[1] for h in hist], rtol=1e-9)
    assert np.allclose(_weights(result.weights, 101, 121), w, rtol=1e-7, atol=1e-10)


def test_undirected_by_graph_ignores_link_direction(spark, sf01):
    directed = T.train_by_graph(spark, sf01, epochs=1)
    both = T.train_by_graph(spark, sf01, epochs=1, undirected=True)
    x = lambda r: {row["node_id"]: row["x"][51:] for row in spark.read.parquet(f"{r.out_dir}/design").collect()}
    one, two = x(directed), x(both)
    assert one.keys() == two.keys() and sum(map(any, two.values())) >= sum(map(any, one.values())) and one != two


def test_a_folder_keeps_its_settings_and_a_finished_run(spark, sf01):
    out = new_output_dir(spark, "settled")
    first = T.train_full_batch(spark, sf01, out_dir=out, steps=2)
    again = T.train_full_batch(spark, sf01, out_dir=out, steps=2)
    assert first.history.count() == 2 and again.history.count() == 2  # the first run's files are still there
    with pytest.raises(ValueError, match="other settings"):
        T.train_full_batch(spark, sf01, out_dir=out, steps=2, undirected=True)


def test_gradient_and_batch_metrics(spark, sf01, directed):
    ids, x, y = directed
    batch = brute.batches(ids)
    w = brute.w0()
    a = brute.sigmoid(x @ w)
    d = np.where((a == 0) | (a == 1), 0.0, a - y)
    grads = {int(b): x[batch == b].T @ d[batch == b] for b in np.unique(batch)}
    got = J.batch_gradient(spark, sf01).collect()
    assert len(got) == len(grads) * 102 * 121
    for r in got:
        assert abs(r["g"] - grads[r["batch_id"]][r["i"], r["j"]]) <= 1e-9 * max(1, abs(r["g"]))
    mean = sum(grads.values()) / len(grads)
    step = {(r["i"], r["j"]): r["w"] for r in J.gradient_step(spark, sf01).collect()}
    assert np.allclose([step[(i, j)] for i in range(102) for j in range(121)], (w - 0.001 * mean).ravel(), rtol=1e-12)
    cell = -y * np.log(a + 1e-8) - (1 - y) * np.log(1 - a + 1e-8)
    plain = J.plain_cell_metrics(spark, sf01).collect()[0]
    assert plain["nodes"] == len(ids)
    assert abs(plain["loss"] - cell.mean()) < 1e-9
    assert abs(plain["accuracy"] - ((a > 0.5) == (y == 1)).mean()) < 1e-9


def test_forward_scores_and_cells(spark, sf01, directed):
    ids, x, y = directed
    a = brute.sigmoid(x @ brute.w0())
    pos = {v: i for i, v in enumerate(ids)}
    for r in J.forward_scores(spark, sf01).collect():
        assert np.allclose(r["a"], a[pos[r["node_id"]]], rtol=1e-12)
    for r in J.output_delta(spark, sf01).collect():
        i = pos[r["node_id"]]
        assert np.allclose(r["delta"], np.where((a[i] == 0) | (a[i] == 1), 0.0, a[i] - y[i]), atol=1e-12)
    for r in J.predict_labels(spark, sf01).collect():
        assert list(r["pred"]) == list(a[pos[r["node_id"]]] > 0.5)


def test_random_init_is_repeatable(spark, sf01):
    one = sorted((r["step"], r["loss"], r["accuracy"]) for r in J.train_random_init(spark, sf01).collect())
    two = sorted((r["step"], r["loss"], r["accuracy"]) for r in J.train_random_init(spark, sf01).collect())
    assert len(one) == 10
    assert np.allclose([o[1] for o in one], [t[1] for t in two], rtol=1e-9)
    assert abs(one[0][1] - np.log(2)) < 0.3
    assert all(0 <= o[1] <= 18.43 and 0 <= o[2] <= 1 for o in one)


def test_empty_training_split_is_an_error(spark, sf01):
    design = J.export_design_table(spark, sf01).where(F.lit(False))
    with pytest.raises(ValueError):
        T.fit_full_batch(spark, design, start_weights(), new_output_dir(spark, "empty"))
