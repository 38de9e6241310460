"""Approximate nearest neighbour search over the stress histories of all geos, avoiding an all-pairs comparison.

Paths (monthly time series) are sorted by a random-hyperplane locality-sensitive hash (LSH), so paths with high
cosine similarity tend to sort close together. Each ordering is split into equal-sized leaves, and geos are compared
only within a leaf. Multiple orderings improve recall, and the best candidates across all of them are kept.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    lit,
    pandas_udf,
    posexplode,
    shiftright,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from barograph.definitions import OVERALL_INDEX_NAME
from barograph.operators.ranking import bucketed_rank, top_k
from barograph.operators.tiles import (
    top_k_per_row,
    monthly_paths,
    distinct_months,
    path_matrix,
    mask_self_matches,
)
from barograph.runtime import materialize

_N_HYPERPLANES = 32
_BAND_BITS = 16


@dataclass(frozen=True)
class SearchConfig:
    """Similarity search parameters. Each geo is compared with fewer than ``leaf_size`` others per ordering.

    The probability that two neighbours share a leaf scales roughly as ``1 / sqrt(n_leaves)``, so the search uses
    ``effort * sqrt(n_leaves)`` orderings, and the cost per geo grows with the square root of the number of geos.
    """

    leaf_size: int = 100
    effort: float = 5.0

    def n_leaves(self, n_paths: int) -> int:
        return max(math.ceil(n_paths / self.leaf_size), 1)

    def n_orders(self, n_paths: int) -> int:
        return math.ceil(self.effort * math.sqrt(self.n_leaves(n_paths)))


def normalise_paths(index: DataFrame) -> DataFrame:
    """Scale each geo's index path to unit L2 norm, dropping all-zero paths."""
    l2_norm = sqrt(
        aggregate("values", lit(0.0), lambda acc, value: acc + value * value)
    )
    paths = (
        monthly_paths(index, OVERALL_INDEX_NAME)
        .withColumn("length", l2_norm)
        .where("length > 0")
    )
    return paths.select(
        "geo",
        "months",
        transform("values", lambda value: value / col("length")).alias("values"),
    )


def assign_leaves(paths: DataFrame, config: SearchConfig) -> DataFrame:
    """Assign a ``leaf`` to each ``order_no`` and ``geo``. Leaf sizes differ by at most one."""
    n_paths = paths.count()
    n_orders = config.n_orders(n_paths)

    @pandas_udf("array<bigint>")
    def hash_paths(batch: pd.DataFrame) -> pd.Series:
        # Seed one generator per month so that all tasks generate the same hyperplanes without shared state.
        months = distinct_months(batch)
        rngs = [np.random.default_rng(month) for month in months]
        matrix = path_matrix(batch, months, 0.0)
        projections = (
            np.array([rng.normal(size=_N_HYPERPLANES) for rng in rngs])
            for _ in range(n_orders)
        )
        bit_weights = 1 << np.arange(_N_HYPERPLANES)
        return pd.Series(
            list(
                np.column_stack(
                    [(matrix @ normals > 0) @ bit_weights for normals in projections]
                )
            )
        )

    signatures = paths.select(
        "geo",
        posexplode(hash_paths(struct("months", "values"))).alias("order_no", "sides"),
    )
    band = shiftright("sides", _N_HYPERPLANES - _BAND_BITS)
    order_by = ["sides", xxhash64("geo", "order_no"), "geo"]
    ranked = bucketed_rank(
        materialize(signatures), ["order_no"], band, order_by, "place"
    )
    return ranked.selectExpr(
        "order_no",
        "geo",
        f"(place - 1) * {config.n_leaves(n_paths)} div {n_paths or 1} AS leaf",
    )


def find_similar_paths(
    index: DataFrame, k: int = 5, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find each geo's ``k`` approximate nearest neighbours by cosine similarity, treating missing months as 0.

    Similarities are exact, and with the default config over 90% of the returned peers are true nearest neighbours.
    """
    if config.leaf_size < 2 * (k + 1):
        raise ValueError(
            f"Leaves may be half full, so {k} peers take a leaf_size of {2 * (k + 1)} or more."
        )

    def find_leaf_neighbours(leaf: pd.DataFrame) -> pd.DataFrame:
        leaf = leaf.sort_values("geo")
        matrix = path_matrix(leaf, distinct_months(leaf), 0.0)
        geos = leaf["geo"].to_numpy()
        similarities = mask_self_matches(matrix @ matrix.T, leaf, leaf)
        rows, columns = top_k_per_row(similarities, k)
        return pd.DataFrame(
            {
                "geo": geos[rows],
                "peer_geo": geos[columns],
                "similarity": similarities[rows, columns],
            }
        )

    paths = materialize(normalise_paths(index))
    grouped = (
        assign_leaves(paths, config).join(paths, "geo").groupBy("order_no", "leaf")
    )
    candidates = grouped.applyInPandas(
        find_leaf_neighbours, "geo string, peer_geo string, similarity double"
    )
    deduplicated = candidates.groupBy("geo", "peer_geo").agg(
        F.max("similarity").alias("similarity")
    )
    peers = top_k(
        deduplicated, ["geo"], [desc("similarity"), "peer_geo"], k, "peer_rank"
    )
    return peers.select("geo", "peer_rank", "peer_geo", "similarity")
