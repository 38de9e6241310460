"""Pairwise comparison of monthly series within groups using block matrix products, without a self-join.

A path is one series stored as a row with a ``geo`` and the arrays ``months`` and ``values``. Groups of any size
are split into bounded-size tiles that run in parallel. Each tile emits only a few rows per geo.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from barograph.functions.months import month_number
from barograph.operators.joins import Lookup
from barograph.operators.reshape import pack_series

# Approximate number of paths per block (one side of a tile).
BLOCK_SIZE = 512

# Round scores to this many decimals so that identical paths tie regardless of which tile scores them.
SCORE_DECIMALS = 12


def monthly_paths(df: DataFrame, value: str) -> DataFrame:
    """Build one path per geo from a table with one row per geo and month."""
    months = transform("points.date", lambda day: month_number(day))
    values = col("points")[value]
    return pack_series(df, ["geo"], [value]).select(
        "geo", months.alias("months"), values.alias("values")
    )


def path_matrix(
    paths: pd.DataFrame, calendar: np.ndarray, fill_value: float
) -> np.ndarray:
    """Build a matrix with one row per path and one column per month of the sorted ``calendar``."""
    months = np.concatenate(paths["months"].to_list())
    values = np.concatenate(paths["values"].to_list())
    row_indices = np.repeat(np.arange(len(paths)), paths["months"].map(len))
    in_calendar = np.isin(months, calendar)
    matrix = np.full((len(paths), len(calendar)), fill_value)
    matrix[row_indices[in_calendar], np.searchsorted(calendar, months[in_calendar])] = (
        values[in_calendar]
    )
    return matrix


def distinct_months(paths: pd.DataFrame) -> np.ndarray:
    """Return the sorted distinct months across all paths."""
    return np.unique(np.concatenate(paths["months"].to_list()))


def mask_self_matches(
    scores: np.ndarray, queries: pd.DataFrame, candidates: pd.DataFrame
) -> np.ndarray:
    """Clip scores to [-1, 1], round them, and set each geo's score against itself to NaN."""
    scores = np.clip(scores, -1.0, 1.0).round(SCORE_DECIMALS)
    self_indices = pd.Index(candidates["geo"]).get_indexer(queries["geo"])
    scores[np.flatnonzero(self_indices >= 0), self_indices[self_indices >= 0]] = np.nan
    return scores


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` non-NaN scores; ties go to the lowest column index."""
    columns = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    rows = np.broadcast_to(np.arange(len(scores))[:, None], columns.shape)
    is_scored = ~np.isnan(scores[rows, columns])
    return rows[is_scored], columns[is_scored]


def compare_in_tiles(
    paths: DataFrame,
    group_col: str,
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Hash each group into blocks and call ``compare`` once per unordered pair of blocks, including self-pairs.

    A self-pair passes the same object as both arguments. Blocks are sorted by geo. ``paths`` is read twice.
    """
    block_counts = paths.groupBy(group_col).agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    tiled = (
        Lookup(block_counts, [group_col])
        .join(paths, spread_by=["geo"])
        .withColumn("block", pmod(xxhash64("geo"), "n_blocks"))
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumns(
            {"down": least("block", "other"), "across": greatest("block", "other")}
        )
    )

    def compare_tile(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        _, left_id, right_id = key
        blocks = dict(iter(tile.sort_values("geo").groupby("block")))
        return (
            compare(blocks[left_id], blocks[right_id])
            if left_id in blocks and right_id in blocks
            else pd.DataFrame()
        )

    return tiled.groupBy(group_col, "down", "across").applyInPandas(
        compare_tile, schema
    )
