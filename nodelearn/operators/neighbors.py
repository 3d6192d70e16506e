"""One-hop mean aggregation and the model inputs built from it.

The inputs of the model do not depend on its weights, so all graph work is
one grouped mean per target, done once before training. Edges are laid beside
their sources' vectors, and each task adds up its own messages, so that no message
is ever built as a row and a hot target costs few partial rows per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodelearn.operators.model import from_matrix, to_matrix
from nodelearn.operators.nodes import append_bias
from nodelearn.settings import NUM_FEATURES

# Edges and vectors that a task adds up at once.
CHUNK_BYTES = 8 << 20


def edge_messages(edges: DataFrame, vectors: DataFrame, vec_col: str = "f", out: str = "message") -> DataFrame:
    """Each edge with its source's vector; ``vectors`` holds (node_id, vec_col)."""
    src = vectors.select(F.col("node_id").alias("source"), F.col(vec_col).alias(out))
    return edges.join(src, "source")


def messages_by_graph(edges: DataFrame, vectors: DataFrame, vec_col: str = "f", out: str = "message") -> DataFrame:
    """``edge_messages`` of edges and vectors with a graph_id, a graph's messages side by side.

    Most links stay inside a graph. Sums per target then leave a task as few rows,
    however many tasks there are; after a join on the source alone, a target's
    messages lie in as many tasks as it has neighbours. ``vectors`` holds a node once.
    """
    both = _beside_sources(edges, vectors, ["graph_id", "source"], vec_col, out)
    own = F.first(out, ignorenulls=True).over(Window.partitionBy("graph_id", "source"))
    return both.withColumn(out, own).where(F.col("target").isNotNull() & F.col(out).isNotNull())


def _beside_sources(edges: DataFrame, vectors: DataFrame, place: list[str], vec_col: str, out: str) -> DataFrame:
    """Edges and their sources' vectors as rows of one table, dealt out by ranges of ``place``."""
    src = vectors.withColumn("source", F.col("node_id")).select(*place, F.col(vec_col).alias(out))
    return edges.unionByName(src, allowMissingColumns=True).repartitionByRange(*place)


def _chunks(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[pa.Table]:
    """The batches put together into tables of about ``chunk_bytes``."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= chunk_bytes:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def message_sums(edges: DataFrame, vectors: DataFrame, width: int, vec_col: str = "f", keys: tuple[str, ...] = (), chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Partial sums of the source vectors of each target's edges: (keys, target, total, n), some rows per target.

    ``vectors`` holds a node once, with finite vectors. Edges are dealt out by the
    graph of their source, if both sides have a graph_id, and by the source: nodes
    that share targets then mostly lie in one task, which sums up their messages.
    """
    known = "graph_id" in edges.columns and "graph_id" in vectors.columns
    place = ["graph_id", "source"] if known else ["source"]
    both = _beside_sources(edges.select(*place, *keys, "target"), vectors, place, vec_col, "_v")
    # A row without a target is a vector, and stands before its node's edges.
    rows = both.sortWithinPartitions(*place, F.col("target").asc_nulls_first()).select("source", "target", *keys, "_v")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, known_vectors = np.zeros(0, np.int64), np.zeros((0, width))
        for chunk in _chunks(batches, chunk_bytes):
            chunk = chunk.combine_chunks()
            is_vector = np.asarray(pc.is_null(chunk["target"]))
            source = chunk["source"].to_numpy()
            # The last vector so far may belong to the first edges of this chunk.
            ids = np.r_[ids[-1:], source[is_vector]]
            known_vectors = np.r_[known_vectors[-1:], to_matrix(chunk["_v"].drop_null(), width)]
            owner = np.cumsum(is_vector) + (len(ids) - is_vector.sum()) - 1
            at = np.flatnonzero(~is_vector & (owner >= 0))
            at = at[ids[owner[at]] == source[at]]
            if not len(at):
                continue
            own = chunk.select([*keys, "target"]).take(pa.array(at))
            group = np.zeros(len(at), np.int64)
            for name in own.column_names:
                codes = own[name].combine_chunks().dictionary_encode("encode")
                group = group * len(codes.dictionary) + codes.indices.to_numpy()
            _, first, group = np.unique(group, return_index=True, return_inverse=True)
            owner = owner[at]
            total = np.stack([np.bincount(group, column[owner]) for column in np.ascontiguousarray(known_vectors.T)], axis=1)
            found = own.take(pa.array(first)).append_column("total", from_matrix(total)).append_column("n", pa.array(np.bincount(group)))
            yield from found.to_batches(max_chunksize=10_000)

    types = dict(edges.dtypes)
    return rows.mapInArrow(add_up, ", ".join([*(f"{k} {types[k]}" for k in (*keys, "target")), "total array<double>", "n bigint"]))


def neighbor_mean(
    edges: DataFrame,
    vectors: DataFrame,
    width: int,
    vec_col: str = "f",
    keys: tuple[str, ...] = ("split",),
    degree_col: str = "in_degree",
) -> DataFrame:
    """Element-wise mean of the source vectors of each target's distinct in-edges.

    ``edges`` must already be distinct per (keys, source, target); the count
    of rows is then the number of distinct in-neighbours. Targets without
    in-edges get no row.
    """
    if "graph_id" in edges.columns and "graph_id" in vectors.columns:
        sums = message_sums(edges, vectors, width, vec_col, keys)
    else:
        sums = edge_messages(edges, vectors, vec_col, "total").withColumn("n", F.lit(1).cast("bigint"))
    # Over the same rows, the mean total by the mean count is the total by the count.
    means = [F.avg(F.col("total")[i]) / F.avg("n") for i in range(width)]
    return sums.groupBy(*keys, F.col("target").alias("node_id")).agg(F.array(*means).alias("neighbor_mean"), F.sum("n").alias(degree_col))


def attach_neighbors(
    members: DataFrame,
    means: DataFrame,
    width: int,
    keys: tuple[str, ...] = ("split",),
    out: str = "m",
    degree_col: str = "in_degree",
) -> DataFrame:
    """Put the neighbour mean on every member node; zeros and degree 0 without in-edges."""
    zeros = F.array_repeat(F.lit(0.0), width)
    return members.join(means, [*keys, "node_id"], "left").select(
        *[c for c in members.columns],
        F.coalesce(F.col("neighbor_mean"), zeros).alias(out),
        F.coalesce(F.col(degree_col), F.lit(0)).cast("bigint").alias(degree_col),
    )


def split_neighbors(members: DataFrame, edges: DataFrame, nodes: DataFrame, features: int = NUM_FEATURES) -> DataFrame:
    """Every (split, node) with its bias-extended neighbour mean ``m`` and ``in_degree``."""
    f = append_bias(nodes).select("node_id", "graph_id", "f")
    means = neighbor_mean(edges, f, features + 1)
    return attach_neighbors(members.select("split", "node_id"), means, features + 1)


def design_rows(members: DataFrame, neighbors: DataFrame, split: str = "train") -> DataFrame:
    """Model inputs of one split: x = own bias-extended features ++ neighbour mean, with labels."""
    return split_design_rows(members, neighbors, (split,)).drop("split")


def split_design_rows(members: DataFrame, neighbors: DataFrame, splits: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """Model inputs of several splits in one plan: split, node_id, x and labels, each split through its own edges.

    ``keep`` names further columns of the members to pass through.
    """
    # Labels are zeros and ones: as bytes they take an eighth of the memory in the join.
    small = F.col("labels").cast("array<tinyint>").alias("labels")
    own = append_bias(members.where(F.col("split").isin(*splits))).select("split", "node_id", "f", small, *keep)
    nb = neighbors.where(F.col("split").isin(*splits))
    if len(splits) == 1:
        # One split: both sides hold only it, so node_id alone is the key.
        joined = own.join(nb.drop("split"), "node_id")
    else:
        joined = own.join(nb, ["split", "node_id"])
    return joined.select("split", "node_id", F.concat("f", "m").alias("x"), F.col("labels").cast("array<double>").alias("labels"), *keep)


def undirected_neighbors(
    members: DataFrame, sym_edges: DataFrame, nodes: DataFrame, split: str = "train", features: int = NUM_FEATURES
) -> DataFrame:
    """Neighbour means of one split over its symmetrised edges; column ``degree``."""
    f = append_bias(nodes).select("node_id", "f")
    e = sym_edges.where(F.col("split") == split)
    means = neighbor_mean(e, f, features + 1, degree_col="degree")
    m = members.where(F.col("split") == split).select("split", "node_id")
    return attach_neighbors(m, means, features + 1, degree_col="degree")


def single_bias_rows(
    members: DataFrame, edges: DataFrame, split: str, same_graph: bool, features: int = NUM_FEATURES, cut: bool = True
) -> DataFrame:
    """Inputs of the single-bias layer for one split: features ++ [1] ++ mean of raw neighbour features.

    With ``same_graph`` only nodes with a graph id take part and only edges
    whose ends share it count, as graph-by-graph training needs; otherwise all
    of the split's induced edges are used. Without ``cut``, the edges are already those
    within graphs and carry their graph_id, which saves two joins.
    """
    m = members.where(F.col("split") == split)
    if same_graph:
        m = m.where(F.col("graph_id").isNotNull())
    e = edges.where(F.col("split") == split)
    if same_graph and cut:
        g = m.select("node_id", "graph_id")
        e = (
            e.join(g.select(F.col("node_id").alias("source"), F.col("graph_id").alias("gs")), "source")
            .join(g.select(F.col("node_id").alias("target"), F.col("graph_id").alias("gt")), "target")
            .where(F.col("gs") == F.col("gt"))
            .select("split", "source", "target", F.col("gs").alias("graph_id"))
        )
    raw = m.select("node_id", "graph_id", F.col("features").alias("raw"))
    means = neighbor_mean(e, raw, features, vec_col="raw")
    with_m = attach_neighbors(m.select("split", "node_id", "graph_id", "features", "labels"), means, features)
    return with_m.select(
        "node_id",
        "graph_id",
        F.concat("features", F.array(F.lit(1.0)), "m").alias("x"),
        "labels",
    )
