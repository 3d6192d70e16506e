"""The lazily built chain from raw inputs to split graphs and model inputs.

Nothing here runs until an action; Catalyst prunes columns and pushes the
split filters of a query down to the scans.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodelearn.operators import links as L
from nodelearn.operators import neighbors as N
from nodelearn.operators import nodes as V
from nodelearn.plans.io import write_table
from nodelearn.sources.tables import GraphInputs, load_inputs


@dataclass
class SplitGraph:
    """Inputs and every derived table of one graph collection."""

    inputs: GraphInputs
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "SplitGraph":
        return cls(load_inputs(spark, data_dir))

    @classmethod
    def from_written_nodes(cls, spark: SparkSession, data_dir: str, path: str) -> "SplitGraph":
        """The graph of ``data_dir`` built on the node table that ``with_node_table`` wrote to ``path``."""
        return cls(load_inputs(spark, data_dir), {"nodes": spark.read.parquet(path)})

    @cached_property
    def tables(self) -> V.NodeTables:
        return V.assemble_nodes(self.inputs)

    @property
    def nodes(self) -> DataFrame:
        """Assembled labelled nodes: node_id, graph_id, test, val, features, labels."""
        if "nodes" in self._cache:
            return self._cache["nodes"]
        return self.tables.nodes

    def with_node_table(self, path: str) -> "SplitGraph":
        """Write the assembled nodes once to ``path`` and build every later table from that copy.

        The raw label, id and feature inputs are then parsed once, however
        many tables are derived from the nodes. The copy is a plain table:
        joins of edges to node vectors shuffle both sides, which lets adaptive
        execution split the partitions of hot sources.
        """
        return SplitGraph(self.inputs, {"nodes": write_table(self.tables.nodes, path)})

    @cached_property
    def members(self) -> DataFrame:
        """Assembled nodes with one row per split they belong to."""
        return V.split_membership(self.nodes)

    @cached_property
    def edges(self) -> DataFrame:
        """Induced edges of every split: split, source, target."""
        return L.induced_edges(self.inputs.graph_links, self.members)

    @cached_property
    def neighbors(self) -> DataFrame:
        """Every (split, node) with m and in_degree."""
        return N.split_neighbors(self.members, self.edges, self.nodes)

    @cached_property
    def symmetric_edges(self) -> DataFrame:
        return L.symmetrize(self.edges)

    @cached_property
    def edges_within_graphs(self) -> DataFrame:
        """Induced edges whose ends lie in one graph: split, source, target, graph_id."""
        return L.induced_edges(self.inputs.graph_links, self.members, same_graph=True)

    def design(self, split: str = "train") -> DataFrame:
        """node_id, x (102) and labels of one split over its directed edges."""
        return N.design_rows(self.members, self.neighbors, split)

    def undirected_design(self, split: str = "train") -> DataFrame:
        """node_id, x (102) and labels of one split over its symmetrised edges."""
        nb = N.undirected_neighbors(self.members, self.symmetric_edges, self.nodes, split)
        own = V.append_bias(self.members.where(F.col("split") == split)).select("node_id", "f", "labels")
        return own.join(nb.select("node_id", "m"), "node_id").select(
            "node_id", F.concat("f", "m").alias("x"), "labels"
        )

    def single_bias_design(self, split: str, same_graph: bool = True, undirected: bool = False) -> DataFrame:
        """node_id, graph_id, x (101) and labels for the single-bias layer."""
        edges, keys = (self.edges_within_graphs, ("split", "graph_id")) if same_graph else (self.edges, ("split",))
        return N.single_bias_rows(self.members, L.symmetrize(edges, keys) if undirected else edges, split, same_graph, cut=False)
