"""Stress index correlations between members of a trade bloc.

Results are exact, so the cost is quadratic in bloc size. Correlations are computed with tiled matrix
multiplication, and each tile emits only a few rows per geo.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull

from barograph.definitions import MIN_MONTHS, OVERALL_INDEX_NAME
from barograph.operators.graph import connected_components
from barograph.operators.joins import salted_join
from barograph.operators.ranking import top_k
from barograph.operators.reshape import union_all
from barograph.operators.tiles import (
    BLOCK_SIZE,
    top_k_per_row,
    compare_in_tiles,
    monthly_paths,
    distinct_months,
    path_matrix,
    mask_self_matches,
)
from barograph.runtime import materialize

# When the variance is this small relative to the sum of squares, the matrix formula suffers catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-5


def _direct_correlation(x: np.ndarray, y: np.ndarray) -> float:
    overlap_mask = ~np.isnan(x + y)
    x, y = x[overlap_mask], y[overlap_mask]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else np.nan


def compute_overlap_correlations(
    seekers: pd.DataFrame, candidates: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``seekers`` x ``candidates`` matrices of overlapping month counts and correlations over those months.

    The correlation is NaN if the overlap is too short, either series is constant, or a geo is paired with itself.
    """
    months = distinct_months(seekers)
    left = path_matrix(seekers, months, np.nan)
    right = path_matrix(candidates, months, np.nan)
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T

    n_overlap = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    sum_sq_x = x**2 @ has_y
    sum_sq_y = has_x @ y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        scatter_x = sum_sq_x - sum_x**2 / n_overlap
        scatter_y = sum_sq_y - sum_y**2 / n_overlap
        correlations = (x @ y - sum_x * sum_y / n_overlap) / np.sqrt(
            scatter_x * scatter_y
        )
    has_min_overlap = n_overlap >= MIN_MONTHS
    is_unstable = (scatter_x <= _CANCELLATION_TOLERANCE * sum_sq_x) | (
        scatter_y <= _CANCELLATION_TOLERANCE * sum_sq_y
    )
    for row, column in np.argwhere(has_min_overlap & is_unstable):
        correlations[row, column] = _direct_correlation(left[row], right[column])
    return n_overlap.astype("int64"), mask_self_matches(
        np.where(has_min_overlap, correlations, np.nan), seekers, candidates
    )


def _select_top_peers(
    geos: pd.Series,
    peers: pd.Series,
    n_overlap: np.ndarray,
    correlations: np.ndarray,
    k: int,
) -> pd.DataFrame:
    rows, columns = top_k_per_row(correlations, k)
    pairs = {"geo": geos.to_numpy()[rows], "peer_geo": peers.to_numpy()[columns]}
    return pd.DataFrame(
        {
            **pairs,
            "n_months": n_overlap[rows, columns],
            "correlation": correlations[rows, columns],
        }
    )


def _find_top_peers_in_tile(
    seekers: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Find each geo's top ``k`` peers in the opposite block, reusing one correlation matrix for both directions."""
    n_overlap, correlations = compute_overlap_correlations(seekers, candidates)
    top_peers = _select_top_peers(
        seekers["geo"], candidates["geo"], n_overlap, correlations, k
    )
    if candidates is seekers:
        return top_peers
    return pd.concat(
        [
            top_peers,
            _select_top_peers(
                candidates["geo"], seekers["geo"], n_overlap.T, correlations.T, k
            ),
        ]
    )


def _find_edges_in_tile(
    seekers: pd.DataFrame, candidates: pd.DataFrame, min_correlation: float
) -> pd.DataFrame:
    """Return each connected geo's degree in the tile and its component root, the first reachable geo in ``seekers``."""
    adjacency = compute_overlap_correlations(seekers, candidates)[1] >= min_correlation
    sentinel = len(seekers)
    row_roots, prev_roots = np.arange(sentinel), None
    while not np.array_equal(row_roots, prev_roots):
        col_roots = np.where(adjacency, row_roots[:, None], sentinel).min(axis=0)
        prev_roots = row_roots
        neighbour_roots = np.where(adjacency, col_roots, sentinel).min(axis=1)
        row_roots = prev_roots[np.minimum(prev_roots, neighbour_roots)]

    row_geos = seekers["geo"].to_numpy()
    row_has_edge = adjacency.any(axis=1)
    col_has_edge = adjacency.any(axis=0)
    col_degrees = adjacency.sum(axis=0) * (candidates is not seekers)
    return pd.DataFrame(
        {
            "node": np.concatenate(
                [row_geos[row_has_edge], candidates["geo"].to_numpy()[col_has_edge]]
            ),
            "target": row_geos[
                np.concatenate([row_roots[row_has_edge], col_roots[col_has_edge]])
            ],
            "n_links": np.concatenate(
                [adjacency.sum(axis=1)[row_has_edge], col_degrees[col_has_edge]]
            ),
        }
    )


def _join_bloc_membership(paths: DataFrame, areas: DataFrame) -> DataFrame:
    return paths.join(areas.where(isnotnull("bloc")).select("geo", "bloc"), "geo")


def find_closest_peers(
    index: DataFrame, areas: DataFrame, k: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """For each geo, find the ``k`` members of its bloc whose index is most correlated with its own."""
    members = _join_bloc_membership(
        materialize(monthly_paths(index, OVERALL_INDEX_NAME)), areas
    )
    schema = "geo string, peer_geo string, n_months bigint, correlation double"
    tile_peers = compare_in_tiles(
        members, "bloc", partial(_find_top_peers_in_tile, k=k), schema, block_size
    )
    peers = top_k(
        tile_peers, ["geo"], [desc("correlation"), "peer_geo"], k, "peer_rank"
    )
    return peers.select("geo", "peer_geo", "peer_rank", "n_months", "correlation")


def find_correlated_groups(
    index: DataFrame,
    areas: DataFrame,
    min_correlation: float = 0.8,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group strongly correlated geos into connected components, each identified by its minimum ``geo`` value.

    Each tile emits only enough edges to preserve connectivity, rather than its full edge list.
    """
    paths = materialize(monthly_paths(index, OVERALL_INDEX_NAME))
    find_edges = partial(_find_edges_in_tile, min_correlation=min_correlation)
    schema = "node string, target string, n_links bigint"
    edges = materialize(
        compare_in_tiles(
            _join_bloc_membership(paths, areas), "bloc", find_edges, schema, block_size
        )
    )

    node_attributes = union_all(
        [
            paths.selectExpr("geo AS node", "geo AS target", "0L AS n_links"),
            edges.select("node", "n_links"),
            connected_components(edges),
        ]
    )
    by_geo = node_attributes.groupBy(col("node").alias("geo"))
    memberships = materialize(
        by_geo.agg(
            F.min("target").alias("group_geo"), F.sum("n_links").alias("n_links")
        )
    )
    group_sizes = memberships.groupBy("group_geo").agg(count("*").alias("group_size"))
    return salted_join(memberships, group_sizes, ["group_geo"], ["geo"]).select(
        "geo", "group_geo", "group_size", "n_links"
    )
