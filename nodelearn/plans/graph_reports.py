"""Jobs over the graph's structure: split edges, degrees, neighbour tables and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodelearn.operators import links as L
from nodelearn.operators import neighbors as N
from nodelearn.operators.model import cooccurrence_partials
from nodelearn.operators.nodes import append_bias
from nodelearn.plans.graph import SplitGraph
from nodelearn.plans.io import write_table
from nodelearn.settings import NUM_FEATURES, NUM_LABELS, SPLITS, new_output_dir
from nodelearn.sources.tables import read_table

# Relative standard deviation of the distinct-source sketch: 2% keeps every
# estimate within 10% at five standard errors.
SKETCH_RSD = 0.02
# Rank accuracy of the quantile sketch: relative error 1/accuracy of n.
QUANTILE_ACCURACY = 10_000
# A bucket of this many link records takes about 100 MB.
LINKS_PER_BUCKET = 4_000_000


def _graph(spark: SparkSession, data_dir: str) -> SplitGraph:
    return SplitGraph.from_folder(spark, data_dir)


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_links")


def induced_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split's inductive subgraph, written as an edge table partitioned by split."""
    edges = _graph(spark, data_dir).edges
    return write_table(edges, f"{new_output_dir(spark, 'edges')}/edges", ["split"]).select("split", "source", "target")


def reverse_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link record with source and target swapped."""
    return L.reverse_links(_links(spark, data_dir))


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ordered pair with its copy count and first curation time."""
    return L.distinct_links(_links(spark, data_dir))


def reciprocal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct links listed in both directions."""
    return L.reciprocal_links(_links(spark, data_dir))


def symmetrize_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split's induced graph made undirected."""
    return _graph(spark, data_dir).symmetric_edges.select("split", "source", "target")


def cluster_links_by_target(spark: SparkSession, data_dir: str, links_per_bucket: int = LINKS_PER_BUCKET) -> DataFrame:
    """The link table rewritten bucketed by target, returned as the bucketed table.

    Reading the result back, a per-target aggregate or join plans no exchange of
    link rows. The number of buckets follows from the number of links and is a
    power of two, so that tables of different sizes still join bucket by bucket.
    Links are dealt to the writing tasks by target, which gives a bucket few
    files; only a bucket with a hot target is written by several tasks.
    """
    out = new_output_dir(spark, "links-by-target")
    name = "links_by_target_" + out.rsplit("-", 1)[-1]
    links = _links(spark, data_dir)
    num_buckets = 1 << (max(links.count() - 1, 0) // links_per_bucket).bit_length()
    (
        links.hint("rebalance", num_buckets, "target")
        .write.mode("overwrite")
        .bucketBy(num_buckets, "target")
        .sortBy("target")
        .option("path", out)
        .saveAsTable(name)
    )
    return spark.table(name).select("source", "target", "recorded_at")


def degree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct in- and out-degree of every id in the raw links."""
    return L.degree_table(_links(spark, data_dir))


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ids per in-degree value."""
    return L.degree_histogram(L.degree_table(_links(spark, data_dir)))


def top_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 ids with the most distinct in-neighbours."""
    return L.top_hubs(L.degree_table(_links(spark, data_dir)), 20)


def graph_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem counts over the raw link records."""
    return L.graph_quality_report(read_table(spark, data_dir, "graph_nodes"), _links(spark, data_dir))


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct links between assembled nodes by the splits of their ends."""
    g = _graph(spark, data_dir)
    return L.split_leakage_audit(g.inputs.graph_links, g.nodes)


def graph_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes, split make-up and internal links of every graph of the collection."""
    g = _graph(spark, data_dir)
    return L.graph_sizes(g.inputs.graph_links, g.nodes)


def cross_graph_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct links joining two different graphs, per ordered graph pair."""
    g = _graph(spark, data_dir)
    return L.cross_graph_links(g.inputs.graph_links, g.nodes)


def max_node_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest node id of the training split."""
    m = _graph(spark, data_dir).members
    return m.where(F.col("split") == "train").agg(F.max("node_id").alias("max_id"))


def edge_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training edge with its source's bias-extended vector."""
    g = _graph(spark, data_dir)
    f = append_bias(g.nodes).select("node_id", "f")
    train = g.edges.where(F.col("split") == "train").select("source", "target")
    return N.edge_messages(train, f).select("source", "target", "message")


def neighbor_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and node with in-edges: mean of in-neighbours' bias-extended vectors."""
    g = _graph(spark, data_dir)
    f = append_bias(g.nodes).select("node_id", "f")
    return N.neighbor_mean(g.edges, f, NUM_FEATURES + 1).select("split", "node_id", "neighbor_mean", "in_degree")


def attach_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split's nodes with their neighbour mean, zeros without in-neighbours."""
    return _graph(spark, data_dir).neighbors.select("split", "node_id", "m", "in_degree")


def undirected_neighbor_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training nodes with neighbour means over the symmetrised training graph."""
    g = _graph(spark, data_dir)
    return N.undirected_neighbors(g.members, g.symmetric_edges, g.nodes).select("node_id", "m", "degree")


def design_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training inputs: 102 values per node with its labels."""
    return _graph(spark, data_dir).design("train")


def by_graph_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-graph training inputs of the single-bias layer, 101 values per node."""
    return _graph(spark, data_dir).single_bias_design("train", same_graph=True).select("node_id", "graph_id", "x")


def isolated_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of each split without any in-edge inside it."""
    nb = _graph(spark, data_dir).neighbors
    return nb.where(F.col("in_degree") == 0).select("split", "node_id")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: nodes, induced edges, isolated nodes, self-loops, symmetrised edges."""
    g = _graph(spark, data_dir)
    splits = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    nodes = g.members.groupBy("split").agg(F.count(F.lit(1)).alias("nodes"))
    edges = g.edges.groupBy("split").agg(
        F.count(F.lit(1)).alias("edges"), F.count_if(F.col("source") == F.col("target")).alias("self_loops")
    )
    isolated = g.neighbors.where(F.col("in_degree") == 0).groupBy("split").agg(F.count(F.lit(1)).alias("isolated"))
    sym = g.symmetric_edges.groupBy("split").agg(F.count(F.lit(1)).alias("undirected_edges"))
    out = splits
    for part in (nodes, edges, isolated, sym):
        out = out.join(part, "split", "left")
    cols = ["nodes", "edges", "isolated", "self_loops", "undirected_edges"]
    return out.select("split", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def _unpivot_positions(per_split: DataFrame, width: int, fields: tuple[str, ...], idx_name: str) -> DataFrame:
    """Turn one wide row per split into one row per (split, position), keeping ``nodes``."""
    structs = [
        F.struct(F.lit(i).alias(idx_name), *[F.col(f"{name}_{i}").alias(name) for name in fields]) for i in range(width)
    ]
    return per_split.select("split", "nodes", F.inline(F.array(*structs)))


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and feature: nodes, mean, sample stddev, min and max.

    One aggregate per split computes all 50 x 5 statistics with partial
    aggregation; rows are not exploded per feature.
    """
    m = _graph(spark, data_dir).members
    aggs = [F.count(F.lit(1)).alias("nodes")]
    for i in range(NUM_FEATURES):
        v = F.col("features")[i]
        aggs += [F.avg(v).alias(f"mean_{i}"), F.stddev_samp(v).alias(f"stddev_{i}"), F.min(v).alias(f"min_{i}"), F.max(v).alias(f"max_{i}")]
    per_split = m.groupBy("split").agg(*aggs)
    long = _unpivot_positions(per_split, NUM_FEATURES, ("mean", "stddev", "min", "max"), "feature_idx")
    return long.select(
        "split",
        F.col("feature_idx").cast("int"),
        "nodes",
        "mean",
        F.when(F.col("nodes") > 1, F.col("stddev")).alias("stddev"),
        "min",
        "max",
    )


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and label: nodes, positives and the positive rate."""
    m = _graph(spark, data_dir).members
    aggs = [F.count(F.lit(1)).alias("nodes")] + [
        F.count_if(F.col("labels")[j] == 1.0).alias(f"positives_{j}") for j in range(NUM_LABELS)
    ]
    per_split = m.groupBy("split").agg(*aggs)
    long = _unpivot_positions(per_split, NUM_LABELS, ("positives",), "label_idx")
    return long.select(
        "split",
        F.col("label_idx").cast("int"),
        "nodes",
        F.col("positives").cast("bigint"),
        (F.col("positives") / F.col("nodes")).alias("rate"),
    )


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: how many nodes have each number of positive labels."""
    m = _graph(spark, data_dir).members
    positives = F.size(F.filter("labels", lambda v: v == 1.0)).cast("int")
    return m.groupBy("split", positives.alias("positives")).agg(F.count(F.lit(1)).alias("nodes"))


def in_degree_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9, 0.99 and 1.0 quantiles of training in-degrees, zeros included."""
    nb = _graph(spark, data_dir).neighbors.where(F.col("split") == "train")
    qs = [0.5, 0.9, 0.99, 1.0]
    est = nb.agg(F.percentile_approx("in_degree", qs, QUANTILE_ACCURACY).alias("v"))
    return est.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("in_degree")))
    ).select(F.col("q").cast("double"), F.col("in_degree").cast("bigint"))


def distinct_in_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target, a HyperLogLog estimate of its distinct sources; repeats do not raise it."""
    links = _links(spark, data_dir).where(F.col("target").isNotNull())
    return links.groupBy(F.col("target").alias("node_id")).agg(
        F.approx_count_distinct("source", SKETCH_RSD).cast("bigint").alias("est")
    )


def split_degree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and member node: distinct in- and out-degree inside the split's induced graph, zeros included."""
    g = _graph(spark, data_dir)
    ends = g.edges.select(
        "split",
        F.inline(
            F.array(
                F.struct(F.col("target").alias("node_id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                F.struct(F.col("source").alias("node_id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            )
        ),
    )
    degrees = ends.groupBy("split", "node_id").agg(F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree"))
    return g.members.select("split", "node_id").join(degrees, ["split", "node_id"], "left").select(
        "split",
        "node_id",
        F.coalesce(F.col("in_degree"), F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce(F.col("out_degree"), F.lit(0)).cast("bigint").alias("out_degree"),
    )


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and label pair (a <= b): nodes positive for both labels.

    Each partition adds Y^T Y over its rows with NumPy and emits one partial
    count per cell; Spark sums the partials, so no row is exploded into
    label pairs.
    """
    m = _graph(spark, data_dir).members.select("split", "labels")
    sums = cooccurrence_partials(m, NUM_LABELS).groupBy("split", "cell").agg(F.sum("n").alias("nodes"))
    a = (F.col("cell") / NUM_LABELS).cast("int")
    b = (F.col("cell") % NUM_LABELS).cast("int")
    return sums.select("split", a.alias("label_a"), b.alias("label_b"), F.col("nodes").cast("bigint")).where(
        F.col("label_a") <= F.col("label_b")
    )
