"""Operators over link records: de-duplication, inductive cuts, direction and degrees.

Links are the largest table and have hot targets, so every per-target step
either aggregates partially before its shuffle or is a join that adaptive
execution can split when one target's partition is skewed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodelearn.operators.nodes import select_split, split_label

# About 10 MB of ids.
MOST_BROADCAST_IDS = 500_000


def distinct_pairs(links: DataFrame) -> DataFrame:
    """Distinct ordered (source, target) pairs of the link records with a non-null target."""
    return links.where(F.col("target").isNotNull()).select("source", "target").distinct()


def induced_edges(links: DataFrame, members: DataFrame, same_graph: bool = False) -> DataFrame:
    """Per split, the distinct links whose two ends are both nodes of that split.

    ``members`` holds (node_id, split) rows. Self-loops stay and direction is
    kept. A node in two splits takes its edges into both. If members have a
    graph_id, an edge gets that of its source. With ``same_graph``, both ends must
    have the same graph_id, too.
    """
    graph = [c for c in members.columns if c == "graph_id"]
    shared = ["split", "graph_id"] if same_graph else ["split"]
    return (
        distinct_pairs(links)
        .join(members.select(F.col("node_id").alias("source"), "split", *graph), "source")
        .join(members.select(F.col("node_id").alias("target"), *shared), ["target", *shared])
        .select("split", "source", "target", *graph)
    )


def reverse_links(links: DataFrame) -> DataFrame:
    """Swap source and target of every record; other columns are unchanged."""
    others = [c for c in links.columns if c not in ("source", "target")]
    return links.select(F.col("target").alias("source"), F.col("source").alias("target"), *others)


def distinct_links(links: DataFrame) -> DataFrame:
    """One edge per ordered pair, with its copy count and earliest non-null curation time."""
    return (
        links.where(F.col("target").isNotNull())
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("recorded_at").alias("first_recorded"))
    )


def reciprocal_links(links: DataFrame) -> DataFrame:
    """Distinct pairs whose reverse also occurs; a self-loop is its own reverse."""
    pairs = distinct_pairs(links)
    return pairs.join(reverse_links(pairs), ["source", "target"], "left_semi")


def symmetrize(edges: DataFrame, keys: tuple[str, ...] = ("split",)) -> DataFrame:
    """United with their reverses and merged, within each group of ``keys``; idempotent.

    No end is null. Edges are merged as unordered pairs, half as many rows as both directions.
    """
    pairs = edges.select(*keys, F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b")).distinct()
    one = F.struct(F.col("a").alias("source"), F.col("b").alias("target"))
    other = F.struct(F.col("b").alias("source"), F.col("a").alias("target"))
    return pairs.select(*keys, F.inline(F.when(F.col("a") == F.col("b"), F.array(one)).otherwise(F.array(one, other))))


def degree_table(links: DataFrame) -> DataFrame:
    """Distinct in- and out-degree of every id occurring as a source or target.

    One shuffle after de-duplication: each pair adds one to its target's
    in-degree and one to its source's out-degree, summed with map-side
    partial aggregation so hot targets do not skew the reduce.
    """
    ends = distinct_pairs(links).select(
        F.inline(
            F.array(
                F.struct(F.col("target").alias("node_id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                F.struct(F.col("source").alias("node_id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            )
        )
    )
    return ends.groupBy("node_id").agg(
        F.sum("i").cast("bigint").alias("in_degree"), F.sum("o").cast("bigint").alias("out_degree")
    )


def degree_histogram(degrees: DataFrame) -> DataFrame:
    """How many ids have each in-degree, zero included."""
    return degrees.groupBy("in_degree").agg(F.count(F.lit(1)).alias("nodes"))


def top_hubs(degrees: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` ids with the largest in-degree, ties to the smaller id, ranked from 1.

    The order-and-limit runs as a per-partition top-k followed by a merge of
    those small lists, so no task sees more than k rows per input partition.
    """
    top = degrees.orderBy(F.col("in_degree").desc(), F.col("node_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("in_degree").desc(), F.col("node_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "node_id", "in_degree")


def _check(name: str, value: DataFrame) -> DataFrame:
    """A one-row (check, n) frame from a one-row frame with column ``n``."""
    return value.select(F.lit(name).alias("check"), F.col("n").cast("bigint").alias("n"))


def _sum_rows(*frames: DataFrame) -> DataFrame:
    """Add single-row ``n`` frames into one row, without joining them."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.agg(F.sum("n").alias("n"))


def graph_quality_report(graph_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Counts of problems in the raw link records, one row per named check.

    link_rows, null_target, repeated_rows (rows beyond the distinct
    (source, target, recorded_at) rows), distinct_pairs, self_loops,
    dangling_pairs (an end no node record lists), reciprocal_pairs and
    hub_share_permille (largest row count of one target per thousand rows).
    """
    rows = links.agg(F.count(F.lit(1)).alias("n"))
    null_target = links.agg(F.count_if(F.col("target").isNull()).alias("n"))
    distinct_rows = links.select("source", "target", "recorded_at").distinct().agg(F.count(F.lit(1)).alias("n"))
    pairs = distinct_pairs(links)
    flagged = with_dangling_flag(pairs, dangling_ids(links, graph_nodes)).join(
        reverse_links(pairs).withColumn("recip", F.lit(True)), ["source", "target"], "left"
    )
    pair_counts = flagged.agg(
        F.count(F.lit(1)).alias("distinct_pairs"),
        F.count_if(F.col("source") == F.col("target")).alias("self_loops"),
        F.count_if(F.col("dangling")).alias("dangling_pairs"),
        F.count_if(F.col("recip").isNotNull()).alias("reciprocal_pairs"),
    )
    top = (
        links.where(F.col("target").isNotNull())
        .groupBy("target")
        .agg(F.count(F.lit(1)).alias("c"))
        .agg(F.coalesce(F.max("c"), F.lit(0)).alias("top"))
    )
    share = (
        rows.select(F.col("n").alias("rows"), F.lit(None).cast("bigint").alias("top"))
        .unionByName(top.select(F.lit(None).cast("bigint").alias("rows"), "top"))
        .agg(F.max("rows").alias("rows"), F.max("top").alias("top"))
        .select(F.when(F.col("rows") > 0, F.floor(F.col("top") * 1000 / F.col("rows"))).otherwise(0).alias("n"))
    )
    parts = [
        _check("link_rows", rows),
        _check("null_target", null_target),
        _check("repeated_rows", _sum_rows(rows, distinct_rows.select((-F.col("n")).alias("n")))),
    ]
    parts += [_check(c, pair_counts.select(F.col(c).alias("n"))) for c in pair_counts.columns]
    parts.append(_check("hub_share_permille", share))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_leakage_audit(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct links between assembled nodes counted by the split labels of their two ends."""
    labelled = nodes.select("node_id", split_label(F.col("test"), F.col("val")).alias("lab"))
    return (
        distinct_pairs(links)
        .join(labelled.select(F.col("node_id").alias("source"), F.col("lab").alias("source_split")), "source")
        .join(labelled.select(F.col("node_id").alias("target"), F.col("lab").alias("target_split")), "target")
        .groupBy("source_split", "target_split")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def _graph_ends(links: DataFrame, nodes: DataFrame) -> DataFrame:
    g = nodes.where(F.col("graph_id").isNotNull()).select("node_id", "graph_id")
    return (
        distinct_pairs(links)
        .join(g.select(F.col("node_id").alias("source"), F.col("graph_id").alias("source_graph")), "source")
        .join(g.select(F.col("node_id").alias("target"), F.col("graph_id").alias("target_graph")), "target")
    )


def cross_graph_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct links whose ends lie in two different graphs, counted per ordered graph pair."""
    return (
        _graph_ends(links, nodes)
        .where(F.col("source_graph") != F.col("target_graph"))
        .groupBy("source_graph", "target_graph")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def graph_sizes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per graph: assembled nodes, their split make-up, and distinct internal links."""
    g = nodes.where(F.col("graph_id").isNotNull())
    train = (F.col("test") == F.lit(False)) & (F.col("val") == F.lit(False))
    sizes = g.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(train).alias("train_nodes"),
        F.count_if(F.col("val")).alias("val_nodes"),
        F.count_if(F.col("test")).alias("test_nodes"),
    )
    internal = (
        _graph_ends(links, nodes)
        .where(F.col("source_graph") == F.col("target_graph"))
        .groupBy(F.col("source_graph").alias("graph_id"))
        .agg(F.count(F.lit(1)).alias("internal_links"))
    )
    return sizes.join(internal, "graph_id", "left").select(
        "graph_id",
        "nodes",
        "train_nodes",
        "val_nodes",
        "test_nodes",
        F.coalesce(F.col("internal_links"), F.lit(0)).cast("bigint").alias("internal_links"),
    )


def intersect_edges(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct (source, target) pairs present in both edge sets."""
    return a.select("source", "target").intersect(b.select("source", "target"))


@dataclass(frozen=True)
class Graph:
    """A node table and an edge table whose two ends are all in it."""

    nodes: DataFrame
    edges: DataFrame


def split_graph(nodes: DataFrame, links: DataFrame, predicate) -> Graph:
    """The inductive subgraph of the nodes a predicate selects: those nodes and the distinct links between them."""
    chosen = select_split(nodes, predicate)
    ids = chosen.select("node_id")
    edges = (
        distinct_pairs(links)
        .join(ids.withColumnRenamed("node_id", "source"), "source", "left_semi")
        .join(ids.withColumnRenamed("node_id", "target"), "target", "left_semi")
    )
    return Graph(chosen, edges)


def dangling_ids(links: DataFrame, graph_nodes: DataFrame) -> DataFrame:
    """Ids used as a link end (non-null) that no node record lists.

    Link ends are de-duplicated with map-side aggregation before the
    anti-join, so the link table itself is never shuffled here.
    """
    ends = links.select(F.col("source").alias("node_id")).unionByName(
        links.where(F.col("target").isNotNull()).select(F.col("target").alias("node_id"))
    )
    return ends.distinct().join(graph_nodes.select("node_id"), "node_id", "left_anti")


def with_dangling_flag(df: DataFrame, dangling: DataFrame, out: str = "dangling") -> DataFrame:
    """Add ``out``: whether the row's source or target is a dangling id.

    ``dangling`` is usually tiny next to the links. Up to MOST_BROADCAST_IDS of
    them are broadcast, so that no link moves; more are joined by a shuffle.
    """
    # Computed once and stored, since both ends are looked up in it.
    d = dangling.select("node_id").checkpoint(eager=True)
    if d.count() <= MOST_BROADCAST_IDS:
        d = F.broadcast(d)
    return (
        df.join(d.select(F.col("node_id").alias("source"), F.lit(True).alias("_ds")), "source", "left")
        .join(d.select(F.col("node_id").alias("target"), F.lit(True).alias("_dt")), "target", "left")
        .withColumn(out, F.col("_ds").isNotNull() | F.col("_dt").isNotNull())
        .drop("_ds", "_dt")
    )
