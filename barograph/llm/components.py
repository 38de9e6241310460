"""Connected components of an integer edge list, with edges contracted within each task before the shuffle."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barograph.llm.batches import rebatch_by_key
from barograph.llm.frames import materialise
from barograph.operators.joins import Lookup

EDGE_SCHEMA = "node long, target long"

_EDGES_PER_BATCH = 1 << 19


class UnionFind:
    """Vectorised union-find over integer nodes. ``join`` takes arrays of indices into ``members``."""

    def __init__(self, members: np.ndarray):
        self.nodes, self.node_of = np.unique(members, return_inverse=True)
        self.roots = np.arange(len(self.nodes))

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        left = self.node_of[left]
        right = self.node_of[right]
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, the smallest node in its set."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return pa.record_batch(
            {"node": self.nodes[non_roots], "target": self.nodes[self.roots[non_roots]]}
        )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node", _EDGES_PER_BATCH):
        union_find = UnionFind(
            np.append(edges["node"].to_numpy(), edges["target"].to_numpy())
        )
        union_find.join(*np.arange(2 * len(edges)).reshape(2, -1))
        yield union_find.links()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no row of their own.

    Each iteration contracts every task's edges into star graphs, then redirects each edge to its target's target
    (pointer jumping). Edges are partitioned by source node, not by root, so a large component does not cause skew.
    """
    while True:
        star_edges = materialise(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        parents = star_edges.groupBy(col("node").alias("via")).agg(
            F.min("target").alias("onward"),
            (F.min("target") < F.max("target")).alias("forks"),
        )
        parent_lookup = Lookup(parents, ["via"])
        joined = parent_lookup.join(
            star_edges.withColumnRenamed("target", "via"), "left", ["node"]
        )
        if (
            parent_lookup.table.where("forks").isEmpty()
            and joined.where("onward IS NOT NULL").isEmpty()
        ):
            return parent_lookup.table.selectExpr("via AS node", "onward AS root")
        edges = joined.selectExpr("node", "coalesce(onward, via) AS target")
