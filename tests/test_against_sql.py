"""Spark jobs against the DuckDB statements of what they return."""

from __future__ import annotations

import os

import pytest

from nodelearn.plans import graph_reports as G
from nodelearn.plans import model_jobs as J
from nodelearn.plans import preparation as P
from nodelearn.plans import sql_statements as S
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = [
    (P.load_class_map, S.LOAD_CLASS_MAP_SQL, ["node_id"]),
    (P.load_id_map, S.LOAD_ID_MAP_SQL, ["node_id"]),
    (P.align_features, S.ALIGN_FEATURES_SQL, ["node_id"]),
    (P.assemble_nodes, S.ASSEMBLE_NODES_SQL, ["node_id"]),
    (P.split_membership, S.SPLIT_MEMBERSHIP_SQL, ["node_id", "split"]),
    (G.induced_edges, S.INDUCED_EDGES_SQL, ["split", "source", "target"]),
    (G.neighbor_mean, S.NEIGHBOR_MEAN_SQL, ["split", "node_id"]),
    (G.degree_table, S.DEGREE_TABLE_SQL, ["node_id"]),
    (G.distinct_links, S.DISTINCT_LINKS_SQL, ["source", "target"]),
    (G.reciprocal_links, S.RECIPROCAL_LINKS_SQL, ["source", "target"]),
    (G.symmetrize_links, S.SYMMETRIZE_LINKS_SQL, ["split", "source", "target"]),
    (G.split_leakage_audit, S.SPLIT_LEAKAGE_AUDIT_SQL, ["source_split", "target_split"]),
    (G.cross_graph_links, S.CROSS_GRAPH_LINKS_SQL, ["source_graph", "target_graph"]),
    (G.label_cardinality, S.LABEL_CARDINALITY_SQL, ["split", "positives"]),
    (G.max_node_id, S.MAX_NODE_ID_SQL, None),
    (P.append_bias, S.APPEND_BIAS_SQL, ["node_id"]),
    (G.edge_messages, S.EDGE_MESSAGES_SQL, ["source", "target"]),
    (G.attach_neighbors, S.ATTACH_NEIGHBORS_SQL, ["split", "node_id"]),
    (G.isolated_nodes, S.ISOLATED_NODES_SQL, ["split", "node_id"]),
    (G.design_rows, S.DESIGN_ROWS_SQL, ["node_id"]),
    (G.undirected_neighbor_mean, S.UNDIRECTED_NEIGHBOR_MEAN_SQL, ["node_id"]),
    (G.by_graph_design, S.BY_GRAPH_DESIGN_SQL, ["node_id"]),
    (G.reverse_links, S.REVERSE_LINKS_SQL, None),
    (G.degree_histogram, S.DEGREE_HISTOGRAM_SQL, ["in_degree"]),
    (G.top_hubs, S.TOP_HUBS_SQL, ["rank"]),
    (G.graph_quality_report, S.GRAPH_QUALITY_REPORT_SQL, ["check"]),
    (G.graph_sizes, S.GRAPH_SIZES_SQL, ["graph_id"]),
    (G.split_summary, S.SPLIT_SUMMARY_SQL, ["split"]),
    (G.label_prevalence, S.LABEL_PREVALENCE_SQL, ["split", "label_idx"]),
    (G.feature_stats, S.FEATURE_STATS_SQL, ["split", "feature_idx"]),
    (P.node_coverage, S.NODE_COVERAGE_SQL, ["node_id"]),
    (P.quarantine_report, S.QUARANTINE_REPORT_SQL, ["source_table", "reason"]),
    (J.assign_batches, S.ASSIGN_BATCHES_SQL, ["node_id"]),
    (J.batch_sizes, S.BATCH_SIZES_SQL, ["batch_id"]),
    (G.split_degree_table, S.SPLIT_DEGREE_TABLE_SQL, ["split", "node_id"]),
    (G.label_cooccurrence, S.LABEL_COOCCURRENCE_SQL, ["split", "label_a", "label_b"]),
    (J.export_design_table, S.EXPORT_DESIGN_TABLE_SQL, ["node_id"]),
    (J.forward_scores, S.FORWARD_SCORES_SQL, ["node_id"]),
    (J.pack_batches, S.PACK_BATCHES_SQL, ["batch_id"]),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql, keys):
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(folder, sql), keys)
