"""Jobs whose output is bounded rather than fixed, checked against exact brute-force values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from nodelearn.operators import links as L
from nodelearn.plans import graph_reports as G
from nodelearn.plans import model_jobs as J
from nodelearn.sources.tables import read_table
from tests import brute
from tests.helpers import spark_rows


def test_in_degree_quantiles_within_one_percent(spark, sf01):
    degrees = sorted(r["in_degree"] for r in G.attach_neighbors(spark, sf01).where(F.col("split") == "train").collect())
    n = len(degrees)
    for r in G.in_degree_quantiles_approx(spark, sf01).collect():
        ranks = [i + 1 for i, d in enumerate(degrees) if d == r["in_degree"]]
        assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= 0.01 * n, r


def test_distinct_in_neighbour_estimates(spark, sf01):
    exact = {r["node_id"]: r["in_degree"] for r in G.degree_table(spark, sf01).where(F.col("in_degree") > 0).collect()}
    est = {r["node_id"]: r["est"] for r in G.distinct_in_neighbors_approx(spark, sf01).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.10 * exact[k] + 1 for k in exact)
    close = sum(abs(est[k] - exact[k]) <= 0.05 * exact[k] + 1 for k in exact)
    assert close >= 0.95 * len(exact)


def test_links_clustered_by_target_keep_every_row(spark, sf01):
    clustered = G.cluster_links_by_target(spark, sf01)
    links = read_table(spark, sf01, "graph_links")
    assert clustered.exceptAll(links).count() == 0 and links.exceptAll(clustered).count() == 0
    plan = clustered.groupBy("target").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    files = clustered.select(F.input_file_name().alias("f"), "target").distinct().groupBy("target").count()
    assert files.where(F.col("count") > 1).count() == 0


def test_buckets_grow_with_the_links(spark, sf01):
    links = read_table(spark, sf01, "graph_links").count()
    for share in (2, 9):
        clustered = G.cluster_links_by_target(spark, sf01, links_per_bucket=links // share)
        buckets = clustered.select(F.regexp_extract(F.input_file_name(), r"_(\d{5})\.", 1).alias("bucket"), "target")
        assert share / 2 < buckets.select("bucket").distinct().count() <= 2 * share + 2
        assert buckets.distinct().groupBy("target").count().where("count > 1").isEmpty()


def test_reverse_twice_is_identity(spark, sf001):
    links = read_table(spark, sf001, "graph_links")
    twice = L.reverse_links(L.reverse_links(links))
    assert twice.exceptAll(links).count() == 0 and links.exceptAll(twice).count() == 0


def test_pack_batches_aligned_and_metrics(spark, sf01):
    ids, x, y = brute.design(sf01)
    pos = {int(v): i for i, v in enumerate(ids)}
    for r in J.pack_batches(spark, sf01).collect():
        assert r["node_ids"] == sorted(r["node_ids"]) and r["n"] == len(r["node_ids"]) <= 512
        for k, v in enumerate(r["node_ids"]):
            assert np.allclose(r["xs"][k], x[pos[v]]) and r["ys"][k] == list(y[pos[v]])
    batch = brute.batches(ids)
    a = brute.sigmoid(x @ brute.w0())
    cell = -y * np.log(a + 1e-8) - (1 - y) * np.log(1 - a + 1e-8)
    got = {r["batch_id"]: r for r in J.batch_metrics(spark, sf01).collect()}
    for b in np.unique(batch):
        assert got[b]["n"] == int((batch == b).sum())
        assert abs(got[b]["loss"] - cell[batch == b].mean()) < 1e-9


def test_degree_histogram_sums(spark, sf01):
    hist = spark_rows(G.degree_histogram(spark, sf01))
    assert int(hist["nodes"].sum()) == G.degree_table(spark, sf01).count()
    assert (hist["in_degree"] >= 0).all() and hist["in_degree"].is_unique
