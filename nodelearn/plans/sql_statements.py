"""DuckDB SQL stating what the preparation and graph jobs return.

Each constant is one SELECT over the raw input tables registered as views
under their own names (graph_nodes, graph_links, class_map, id_map,
feature_matrix). The tests run them in DuckDB and compare with the Spark jobs.
"""

_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_LABELS_PATTERN = r"\s*\[\s*(" + _NUMBER + r"\s*,\s*){120}" + _NUMBER + r"\s*\]\s*"

# Shared CTEs: validated labels, id map, features, listed nodes, assembled nodes,
# split membership, distinct pairs and induced edges.
BASE_CTES = rf"""
cm AS (
  SELECT CASE WHEN regexp_full_match(trim(node_key, E' \t\n\r'), '-?[0-9]+')
              THEN TRY_CAST(trim(node_key, E' \t\n\r') AS BIGINT) END AS node_id,
         CASE WHEN labels_text IS NOT NULL AND regexp_full_match(labels_text, '{_LABELS_PATTERN}')
              THEN list_transform(string_split(regexp_replace(labels_text, '[\[\]\s]', '', 'g'), ','),
                                  lambda v: CAST(v AS DOUBLE)) END AS vals
  FROM class_map
),
cm_ok AS (
  SELECT node_id, list_transform(vals, lambda v: CASE WHEN v = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS labels
  FROM cm
  WHERE node_id IS NOT NULL AND vals IS NOT NULL AND list_bool_and(list_transform(vals, lambda v: v = 0 OR v = 1))
),
labels AS (
  SELECT node_id, any_value(labels) AS labels FROM cm_ok GROUP BY node_id HAVING count(DISTINCT labels) = 1
),
im AS (
  SELECT CASE WHEN regexp_full_match(trim(node_key, E' \t\n\r'), '-?[0-9]+')
              THEN TRY_CAST(trim(node_key, E' \t\n\r') AS BIGINT) END AS node_id, row_idx
  FROM id_map
),
id_rows AS (
  SELECT node_id, min(row_idx) AS row_idx FROM im WHERE node_id IS NOT NULL
  GROUP BY node_id HAVING min(row_idx) = max(row_idx)
),
feats AS (
  SELECT i.node_id, f.features
  FROM id_rows i JOIN feature_matrix f USING (row_idx)
  WHERE len(f.features) = 50 AND list_bool_and(list_transform(f.features, lambda v: isfinite(v)))
),
listed AS (
  SELECT node_id, any_value(graph_id) AS graph_id, any_value(test) AS test, any_value(val) AS val
  FROM (SELECT DISTINCT node_id, graph_id, test, val FROM graph_nodes)
  GROUP BY node_id HAVING count(*) = 1
),
nodes AS (
  SELECT l.node_id, l.graph_id, l.test, l.val, f.features, b.labels
  FROM listed l JOIN labels b USING (node_id) JOIN feats f USING (node_id)
),
members AS (
  SELECT node_id, 'train' AS split FROM nodes WHERE test = false AND val = false
  UNION ALL SELECT node_id, 'val' FROM nodes WHERE val
  UNION ALL SELECT node_id, 'test' FROM nodes WHERE test
),
pairs AS (
  SELECT DISTINCT source, target FROM graph_links WHERE target IS NOT NULL
),
edges AS (
  SELECT a.split, p.source, p.target
  FROM pairs p JOIN members a ON a.node_id = p.source JOIN members b ON b.node_id = p.target AND b.split = a.split
)
"""

LOAD_CLASS_MAP_SQL = "WITH " + BASE_CTES + "SELECT node_id, labels FROM labels"

LOAD_ID_MAP_SQL = "WITH " + BASE_CTES + "SELECT node_id, row_idx FROM id_rows"

ALIGN_FEATURES_SQL = "WITH " + BASE_CTES + "SELECT node_id, features FROM feats"

ASSEMBLE_NODES_SQL = "WITH " + BASE_CTES + "SELECT node_id, graph_id, test, val, features, labels FROM nodes"

SPLIT_MEMBERSHIP_SQL = "WITH " + BASE_CTES + "SELECT node_id, split FROM members"

INDUCED_EDGES_SQL = "WITH " + BASE_CTES + "SELECT split, source, target FROM edges"

NEIGHBOR_MEAN_SQL = "WITH " + BASE_CTES + """,
msg AS (
  SELECT e.split, e.target AS node_id, list_append(n.features, 1.0) AS f
  FROM edges e JOIN nodes n ON n.node_id = e.source
),
cells AS (
  SELECT m.split, m.node_id, r.i, m.f[r.i + 1] AS v FROM msg m, range(51) r(i)
),
per_cell AS (
  SELECT split, node_id, i, avg(v) AS v, count(*) AS c FROM cells GROUP BY split, node_id, i
)
SELECT split, node_id, list(v ORDER BY i) AS neighbor_mean, max(c) AS in_degree
FROM per_cell GROUP BY split, node_id
"""

DEGREE_TABLE_SQL = "WITH " + BASE_CTES + """,
ends AS (
  SELECT target AS node_id, 1 AS i, 0 AS o FROM pairs
  UNION ALL SELECT source, 0, 1 FROM pairs
)
SELECT node_id, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree FROM ends GROUP BY node_id
"""

DISTINCT_LINKS_SQL = """
SELECT source, target, count(*) AS copies, min(recorded_at) AS first_recorded
FROM graph_links WHERE target IS NOT NULL GROUP BY source, target
"""

RECIPROCAL_LINKS_SQL = "WITH " + BASE_CTES + """
SELECT p.source, p.target FROM pairs p JOIN pairs r ON r.source = p.target AND r.target = p.source
"""

SYMMETRIZE_LINKS_SQL = "WITH " + BASE_CTES + """
SELECT DISTINCT split, source, target FROM (
  SELECT split, source, target FROM edges UNION ALL SELECT split, target, source FROM edges
)
"""

SPLIT_LEAKAGE_AUDIT_SQL = "WITH " + BASE_CTES + """,
lab AS (
  SELECT node_id,
         CASE WHEN test AND val THEN 'val+test' WHEN val THEN 'val' WHEN test THEN 'test'
              WHEN test = false AND val = false THEN 'train' ELSE 'none' END AS s
  FROM nodes
)
SELECT a.s AS source_split, b.s AS target_split, count(*) AS links
FROM pairs p JOIN lab a ON a.node_id = p.source JOIN lab b ON b.node_id = p.target
GROUP BY 1, 2
"""

CROSS_GRAPH_LINKS_SQL = "WITH " + BASE_CTES + """
SELECT a.graph_id AS source_graph, b.graph_id AS target_graph, count(*) AS links
FROM pairs p JOIN nodes a ON a.node_id = p.source JOIN nodes b ON b.node_id = p.target
WHERE a.graph_id IS NOT NULL AND b.graph_id IS NOT NULL AND a.graph_id <> b.graph_id
GROUP BY 1, 2
"""

LABEL_CARDINALITY_SQL = "WITH " + BASE_CTES + """
SELECT m.split, len(list_filter(n.labels, lambda v: v = 1))::INTEGER AS positives, count(*) AS nodes
FROM members m JOIN nodes n USING (node_id) GROUP BY 1, 2
"""

MAX_NODE_ID_SQL = "WITH " + BASE_CTES + "SELECT max(node_id) AS max_id FROM members WHERE split = 'train'"

# Neighbour means of the bias-extended vectors per split, and the zero default.
NEIGHBOR_CTES = """,
msg AS (
  SELECT e.split, e.target AS node_id, list_append(n.features, 1.0) AS f
  FROM edges e JOIN nodes n ON n.node_id = e.source
),
cells AS (
  SELECT m.split, m.node_id, r.i, m.f[r.i + 1] AS v FROM msg m, range(51) r(i)
),
per_cell AS (
  SELECT split, node_id, i, avg(v) AS v, count(*) AS c FROM cells GROUP BY split, node_id, i
),
nm AS (
  SELECT split, node_id, list(v ORDER BY i) AS neighbor_mean, max(c) AS in_degree
  FROM per_cell GROUP BY split, node_id
),
att AS (
  SELECT m.split, m.node_id,
         coalesce(nm.neighbor_mean, list_transform(range(51), lambda i: 0.0::DOUBLE)) AS m,
         coalesce(nm.in_degree, 0)::BIGINT AS in_degree
  FROM members m LEFT JOIN nm USING (split, node_id)
)
"""

APPEND_BIAS_SQL = "WITH " + BASE_CTES + "SELECT node_id, list_append(features, 1.0) AS f FROM nodes"

EDGE_MESSAGES_SQL = "WITH " + BASE_CTES + """
SELECT e.source, e.target, list_append(n.features, 1.0) AS message
FROM edges e JOIN nodes n ON n.node_id = e.source WHERE e.split = 'train'
"""

ATTACH_NEIGHBORS_SQL = "WITH " + BASE_CTES + NEIGHBOR_CTES + "SELECT split, node_id, m, in_degree FROM att"

ISOLATED_NODES_SQL = "WITH " + BASE_CTES + NEIGHBOR_CTES + "SELECT split, node_id FROM att WHERE in_degree = 0"

DESIGN_ROWS_SQL = "WITH " + BASE_CTES + NEIGHBOR_CTES + """
SELECT n.node_id, list_concat(list_append(n.features, 1.0), a.m) AS x, n.labels
FROM nodes n JOIN att a ON a.node_id = n.node_id AND a.split = 'train'
"""

UNDIRECTED_NEIGHBOR_MEAN_SQL = "WITH " + BASE_CTES + """,
sym AS (
  SELECT DISTINCT source, target FROM (
    SELECT source, target FROM edges WHERE split = 'train'
    UNION ALL SELECT target, source FROM edges WHERE split = 'train')
),
cells AS (
  SELECT s.target AS node_id, r.i, list_append(n.features, 1.0)[r.i + 1] AS v
  FROM sym s JOIN nodes n ON n.node_id = s.source, range(51) r(i)
),
per_cell AS (SELECT node_id, i, avg(v) AS v, count(*) AS c FROM cells GROUP BY node_id, i),
nm AS (SELECT node_id, list(v ORDER BY i) AS m, max(c) AS degree FROM per_cell GROUP BY node_id)
SELECT t.node_id, coalesce(nm.m, list_transform(range(51), lambda i: 0.0::DOUBLE)) AS m,
       coalesce(nm.degree, 0)::BIGINT AS degree
FROM members t LEFT JOIN nm USING (node_id) WHERE t.split = 'train'
"""

BY_GRAPH_DESIGN_SQL = "WITH " + BASE_CTES + """,
tn AS (SELECT n.* FROM nodes n JOIN members m USING (node_id) WHERE m.split = 'train' AND n.graph_id IS NOT NULL),
ge AS (
  SELECT e.source, e.target FROM edges e
  JOIN tn a ON a.node_id = e.source JOIN tn b ON b.node_id = e.target
  WHERE e.split = 'train' AND a.graph_id = b.graph_id
),
cells AS (
  SELECT g.target AS node_id, r.i, s.features[r.i + 1] AS v
  FROM ge g JOIN tn s ON s.node_id = g.source, range(50) r(i)
),
per_cell AS (SELECT node_id, i, avg(v) AS v FROM cells GROUP BY node_id, i),
nm AS (SELECT node_id, list(v ORDER BY i) AS m FROM per_cell GROUP BY node_id)
SELECT tn.node_id, tn.graph_id,
       list_concat(list_append(tn.features, 1.0), coalesce(nm.m, list_transform(range(50), lambda i: 0.0::DOUBLE))) AS x
FROM tn LEFT JOIN nm USING (node_id)
"""

REVERSE_LINKS_SQL = "SELECT target AS source, source AS target, recorded_at FROM graph_links"

DEGREE_HISTOGRAM_SQL = "WITH " + BASE_CTES + """,
ends AS (SELECT target AS node_id, 1 AS i FROM pairs UNION ALL SELECT source, 0 FROM pairs),
deg AS (SELECT node_id, sum(i)::BIGINT AS in_degree FROM ends GROUP BY node_id)
SELECT in_degree, count(*) AS nodes FROM deg GROUP BY in_degree
"""

TOP_HUBS_SQL = "WITH " + BASE_CTES + """,
deg AS (SELECT target AS node_id, count(*)::BIGINT AS in_degree FROM pairs GROUP BY target)
SELECT row_number() OVER (ORDER BY in_degree DESC, node_id)::INTEGER AS rank, node_id, in_degree
FROM deg ORDER BY in_degree DESC, node_id LIMIT 20
"""

GRAPH_QUALITY_REPORT_SQL = "WITH " + BASE_CTES + """,
ids AS (SELECT DISTINCT node_id FROM graph_nodes),
total AS (SELECT count(*) AS n FROM graph_links)
SELECT 'link_rows' AS "check", n FROM total
UNION ALL SELECT 'null_target', count(*) FROM graph_links WHERE target IS NULL
UNION ALL SELECT 'repeated_rows', (SELECT n FROM total) - (SELECT count(*) FROM (SELECT DISTINCT source, target, recorded_at FROM graph_links))
UNION ALL SELECT 'distinct_pairs', count(*) FROM pairs
UNION ALL SELECT 'self_loops', count(*) FROM pairs WHERE source = target
UNION ALL SELECT 'dangling_pairs', count(*) FROM pairs
  WHERE source NOT IN (SELECT node_id FROM ids) OR target NOT IN (SELECT node_id FROM ids)
UNION ALL SELECT 'reciprocal_pairs', count(*) FROM pairs p JOIN pairs r ON r.source = p.target AND r.target = p.source
UNION ALL SELECT 'hub_share_permille',
  (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM graph_links WHERE target IS NOT NULL GROUP BY target)) * 1000 // (SELECT n FROM total)
"""

GRAPH_SIZES_SQL = "WITH " + BASE_CTES + """,
g AS (SELECT * FROM nodes WHERE graph_id IS NOT NULL),
internal AS (
  SELECT a.graph_id, count(*) AS links FROM pairs p
  JOIN g a ON a.node_id = p.source JOIN g b ON b.node_id = p.target
  WHERE a.graph_id = b.graph_id GROUP BY a.graph_id
)
SELECT g.graph_id, count(*) AS nodes,
       count(*) FILTER (WHERE test = false AND val = false) AS train_nodes,
       count(*) FILTER (WHERE val) AS val_nodes, count(*) FILTER (WHERE test) AS test_nodes,
       coalesce(any_value(i.links), 0)::BIGINT AS internal_links
FROM g LEFT JOIN internal i USING (graph_id) GROUP BY g.graph_id
"""

SPLIT_SUMMARY_SQL = "WITH " + BASE_CTES + NEIGHBOR_CTES + """,
s(split) AS (VALUES ('train'), ('val'), ('test')),
sym AS (SELECT DISTINCT split, source, target FROM (
  SELECT split, source, target FROM edges UNION ALL SELECT split, target, source FROM edges))
SELECT s.split,
  (SELECT count(*) FROM members m WHERE m.split = s.split) AS nodes,
  (SELECT count(*) FROM edges e WHERE e.split = s.split) AS edges,
  (SELECT count(*) FROM att a WHERE a.split = s.split AND a.in_degree = 0) AS isolated,
  (SELECT count(*) FROM edges e WHERE e.split = s.split AND e.source = e.target) AS self_loops,
  (SELECT count(*) FROM sym y WHERE y.split = s.split) AS undirected_edges
FROM s
"""

LABEL_PREVALENCE_SQL = "WITH " + BASE_CTES + """,
cells AS (SELECT m.split, r.i, n.labels[r.i + 1] AS y FROM members m JOIN nodes n USING (node_id), range(121) r(i))
SELECT split, i::INTEGER AS label_idx, count(*) AS nodes, count(*) FILTER (WHERE y = 1) AS positives,
       (count(*) FILTER (WHERE y = 1)) / count(*) AS rate
FROM cells GROUP BY split, i
"""

FEATURE_STATS_SQL = "WITH " + BASE_CTES + """,
cells AS (SELECT m.split, r.i, n.features[r.i + 1] AS v FROM members m JOIN nodes n USING (node_id), range(50) r(i))
SELECT split, i::INTEGER AS feature_idx, count(*) AS nodes, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM cells GROUP BY split, i
"""

NODE_COVERAGE_SQL = "WITH " + BASE_CTES + """,
conflicting AS (
  SELECT node_id FROM (SELECT DISTINCT node_id, graph_id, test, val FROM graph_nodes)
  GROUP BY node_id HAVING count(*) > 1
)
SELECT g.node_id, c.node_id IS NOT NULL AS conflicting, b.node_id IS NOT NULL AS has_labels,
       f.node_id IS NOT NULL AS has_features, n.node_id IS NOT NULL AS assembled
FROM (SELECT DISTINCT node_id FROM graph_nodes) g
LEFT JOIN conflicting c USING (node_id) LEFT JOIN labels b USING (node_id)
LEFT JOIN feats f USING (node_id) LEFT JOIN nodes n USING (node_id)
"""

QUARANTINE_REPORT_SQL = "WITH " + BASE_CTES + """,
cm_conflict AS (SELECT node_id FROM cm_ok GROUP BY node_id HAVING count(DISTINCT labels) > 1),
cm_reason AS (
  SELECT CASE WHEN node_id IS NULL THEN 'bad_key'
              WHEN vals IS NULL OR NOT list_bool_and(list_transform(vals, lambda v: v = 0 OR v = 1)) THEN 'bad_value'
              WHEN node_id IN (SELECT node_id FROM cm_conflict) THEN 'conflict' END AS reason
  FROM cm
),
im_conflict AS (SELECT node_id FROM im WHERE node_id IS NOT NULL GROUP BY node_id HAVING min(row_idx) <> max(row_idx)),
fm AS (SELECT row_idx, len(features) = 50 AND list_bool_and(list_transform(features, lambda v: isfinite(v))) AS ok FROM feature_matrix),
im_reason AS (
  SELECT CASE WHEN im.node_id IS NULL THEN 'bad_key'
              WHEN im.node_id IN (SELECT node_id FROM im_conflict) THEN 'conflict'
              WHEN fm.ok IS NULL THEN 'missing_row'
              WHEN NOT fm.ok THEN 'non_finite' END AS reason
  FROM im LEFT JOIN fm USING (row_idx)
),
gn_conflict AS (
  SELECT node_id FROM (SELECT DISTINCT node_id, graph_id, test, val FROM graph_nodes) GROUP BY node_id HAVING count(*) > 1
),
ids AS (SELECT DISTINCT node_id FROM graph_nodes),
gl_reason AS (
  SELECT CASE WHEN target IS NULL THEN 'null_target'
              WHEN source NOT IN (SELECT node_id FROM ids) OR target NOT IN (SELECT node_id FROM ids) THEN 'dangling' END AS reason
  FROM graph_links
),
all_reasons AS (
  SELECT 'class_map' AS source_table, reason FROM cm_reason
  UNION ALL SELECT 'id_map', reason FROM im_reason
  UNION ALL SELECT 'graph_nodes', 'conflict' FROM graph_nodes WHERE node_id IN (SELECT node_id FROM gn_conflict)
  UNION ALL SELECT 'graph_links', reason FROM gl_reason
)
SELECT source_table, reason, count(*) AS rows FROM all_reasons WHERE reason IS NOT NULL GROUP BY 1, 2
"""

ASSIGN_BATCHES_SQL = "WITH " + BASE_CTES + """,
b AS (
  SELECT node_id, (((node_id % 4) + 4) % 4)::INTEGER AS bucket FROM members WHERE split = 'train'
),
r AS (SELECT node_id, bucket, row_number() OVER (PARTITION BY bucket ORDER BY node_id) AS rn FROM b)
SELECT node_id, bucket, ((rn - 1) // 512)::BIGINT AS chunk, (((rn - 1) // 512) * 4 + bucket)::BIGINT AS batch_id FROM r
"""

BATCH_SIZES_SQL = "WITH " + BASE_CTES + """,
b AS (SELECT node_id, ((node_id % 4) + 4) % 4 AS bucket FROM members WHERE split = 'train'),
r AS (SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY node_id) AS rn FROM b)
SELECT (((rn - 1) // 512) * 4 + bucket)::BIGINT AS batch_id, count(*) AS n FROM r GROUP BY 1
"""

SPLIT_DEGREE_TABLE_SQL = "WITH " + BASE_CTES + """,
ins AS (SELECT split, target AS node_id, count(*) AS d FROM edges GROUP BY 1, 2),
outs AS (SELECT split, source AS node_id, count(*) AS d FROM edges GROUP BY 1, 2)
SELECT m.split, m.node_id, coalesce(i.d, 0)::BIGINT AS in_degree, coalesce(o.d, 0)::BIGINT AS out_degree
FROM members m LEFT JOIN ins i USING (split, node_id) LEFT JOIN outs o USING (split, node_id)
"""

LABEL_COOCCURRENCE_SQL = "WITH " + BASE_CTES + """,
cells AS (SELECT m.split, m.node_id, r.i, n.labels[r.i + 1] AS y FROM members m JOIN nodes n USING (node_id), range(121) r(i)),
pos AS (SELECT split, node_id, i FROM cells WHERE y = 1),
per_split AS (SELECT DISTINCT split FROM members),
label_pairs AS (SELECT s.split, a.i AS label_a, b.i AS label_b FROM per_split s, range(121) a(i), range(121) b(i) WHERE a.i <= b.i),
hits AS (
  SELECT x.split, x.i AS label_a, y.i AS label_b, count(*) AS nodes
  FROM pos x JOIN pos y ON x.split = y.split AND x.node_id = y.node_id AND x.i <= y.i GROUP BY 1, 2, 3
)
SELECT p.split, p.label_a::INTEGER AS label_a, p.label_b::INTEGER AS label_b, coalesce(h.nodes, 0)::BIGINT AS nodes
FROM label_pairs p LEFT JOIN hits h USING (split, label_a, label_b)
"""

# Training inputs with their batches: ascending node ids cut into chunks of 512.
EXPORT_DESIGN_TABLE_SQL = "WITH " + BASE_CTES + NEIGHBOR_CTES + """,
design AS (
  SELECT n.node_id, list_concat(list_append(n.features, 1.0), a.m) AS x, n.labels
  FROM nodes n JOIN att a ON a.node_id = n.node_id AND a.split = 'train'
),
ranked AS (SELECT *, (row_number() OVER (ORDER BY node_id) - 1) // 512 AS b FROM design)
SELECT node_id, x, labels, b::BIGINT AS batch_id, (count(*) OVER (PARTITION BY b))::INTEGER AS batch_n FROM ranked
"""

# z = x W0 and a = sigmoid(z), with W0[i][j] = (((31i + 17j) mod 101) / 101 - 0.5) / sqrt(102)
# and its last row zero.
FORWARD_SCORES_SQL = "WITH " + BASE_CTES + NEIGHBOR_CTES + """,
design AS (
  SELECT n.node_id, list_concat(list_append(n.features, 1.0), a.m) AS x
  FROM nodes n JOIN att a ON a.node_id = n.node_id AND a.split = 'train'
),
xc AS (SELECT d.node_id, r.i, d.x[r.i + 1] AS v FROM design d, range(102) r(i)),
w AS (
  SELECT i.i, j.j,
         CASE WHEN i.i = 101 THEN 0.0 ELSE (((31 * i.i + 17 * j.j) % 101) / 101.0 - 0.5) / sqrt(102) END AS w
  FROM range(102) i(i), range(121) j(j)
),
zc AS (SELECT xc.node_id, w.j, sum(xc.v * w.w) AS z FROM xc JOIN w ON w.i = xc.i GROUP BY xc.node_id, w.j)
SELECT node_id, list(z ORDER BY j) AS z, list(1.0 / (1.0 + exp(-z)) ORDER BY j) AS a FROM zc GROUP BY node_id
"""

PACK_BATCHES_SQL = "WITH " + BASE_CTES + NEIGHBOR_CTES + """,
design AS (
  SELECT n.node_id, list_concat(list_append(n.features, 1.0), a.m) AS x, n.labels
  FROM nodes n JOIN att a ON a.node_id = n.node_id AND a.split = 'train'
),
ranked AS (SELECT *, (row_number() OVER (ORDER BY node_id) - 1) // 512 AS b FROM design)
SELECT b::BIGINT AS batch_id, count(*) AS n, list(node_id ORDER BY node_id) AS node_ids,
       list(x ORDER BY node_id) AS xs, list(labels ORDER BY node_id) AS ys
FROM ranked GROUP BY b
"""
