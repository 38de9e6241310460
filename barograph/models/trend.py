"""Estimate the trend of real output and the output gap with the Hodrick-Prescott filter."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barograph.indicators.observations import GEO
from barograph.operators.batched import map_series

# Standard smoothing parameter for monthly data (Ravn and Uhlig, 2002).
MONTHLY_SMOOTHING = 129_600.0


def smooth_trend(
    values: np.ndarray, lengths: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute the trend that minimises squared residuals plus ``smoothing`` times its squared second differences.

    The normal equations are pentadiagonal, so Gaussian elimination takes time and memory linear in the series length.
    """
    mean = np.nanmean(values[:, :, 0], axis=1)
    n_steps = values.shape[1]
    rhs = np.pad(np.nan_to_num(values[:, :, 0].T - mean), ((0, 2), (0, 0)))

    # Penalty on the second difference starting at each step; zero if it would extend past the end of the series.
    penalty = smoothing * (np.arange(n_steps + 2)[:, None] + 2 < lengths)
    penalty_lag1 = np.roll(penalty, 1, axis=0)
    penalty_lag2 = np.roll(penalty, 2, axis=0)
    diagonal = 1.0 + penalty + 4.0 * penalty_lag1 + penalty_lag2
    upper1 = -2.0 * (penalty + penalty_lag1)
    upper2 = penalty

    for step in range(n_steps):
        multiplier1 = upper1[step] / diagonal[step]
        multiplier2 = upper2[step] / diagonal[step]
        diagonal[step + 1] -= multiplier1 * upper1[step]
        upper1[step + 1] -= multiplier1 * upper2[step]
        diagonal[step + 2] -= multiplier2 * upper2[step]
        rhs[step + 1] -= multiplier1 * rhs[step]
        rhs[step + 2] -= multiplier2 * rhs[step]
    trend = np.zeros_like(rhs)
    for step in reversed(range(n_steps)):
        trend[step] = (
            rhs[step] - upper1[step] * trend[step + 1] - upper2[step] * trend[step + 2]
        ) / diagonal[step]
    return (trend[:n_steps] + mean).T[:, :, None]


def output_gap(levels: DataFrame, smoothing: float = MONTHLY_SMOOTHING) -> DataFrame:
    """Decompose 100 times the log of each geo's positive output levels into a trend and a percentage gap."""
    log_levels = levels.where("value > 0").selectExpr(
        "geo", "date", "value AS real_gdp_level", "100 * ln(value) AS y"
    )
    fitted = map_series(
        log_levels,
        GEO,
        ["y"],
        partial(smooth_trend, smoothing=smoothing),
        ["trend"],
        ["real_gdp_level"],
    )
    return fitted.select(
        "geo",
        "date",
        "real_gdp_level",
        "trend",
        expr("y - trend").alias("output_gap_pct"),
    )
