"""Single-factor models of each geo's seven z-scores, used for a PCA index and for nowcasting."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, isnotnull, when

from barograph.definitions import MIN_MONTHS, STRESS_INDEX
from barograph.functions.arithmetic import total
from barograph.functions.months import month_number
from barograph.functions.statistics import standardise
from barograph.indicators.observations import GEO
from barograph.indicators.scoring import combine_z_scores, add_signed_components
from barograph.operators.batched import map_series
from barograph.operators.joins import align_outer
from barograph.operators.resample import fill_calendar

# The first component is ambiguous if the second eigenvalue is nearly as large, or its loadings sum to almost zero.
_MAX_EIGENVALUE_RATIO = 0.99
_MIN_LOADING_SUM = 0.001

_MAX_PERSISTENCE = 0.98
_MIN_VARIANCE = 1e-4
_WEIGHTS = np.array(
    [STRESS_INDEX.weight(component) for component in STRESS_INDEX.components]
)


def _principal_axes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues (ascending) and eigenvectors of each series' covariance over its complete months."""
    is_complete = np.isfinite(values).all(axis=2, keepdims=True)
    n_months = is_complete.sum(axis=1, keepdims=True)
    masked = np.where(is_complete, values, 0.0)
    centred = np.where(
        is_complete, masked - masked.sum(axis=1, keepdims=True) / n_months, 0.0
    )
    return np.linalg.eigh(centred.transpose(0, 2, 1) @ centred / n_months)


def first_component(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each month's first principal component score and the component's explained variance ratio."""
    eigvals, eigvecs = _principal_axes(values)
    loading_sums = eigvecs[:, :, -1].sum(axis=1)
    is_identified = (eigvals[:, -2] <= _MAX_EIGENVALUE_RATIO * eigvals[:, -1]) & (
        np.abs(loading_sums) > _MIN_LOADING_SUM
    )
    scores = (
        values
        @ eigvecs[:, :, -1:]
        * np.where(is_identified, np.sign(loading_sums), np.nan)[:, None, None]
    )
    explained_ratios = eigvals[:, -1] / eigvals.sum(axis=1)
    return np.concatenate(
        [scores, np.broadcast_to(explained_ratios[:, None, None], scores.shape)], axis=2
    )


def principal_index(index: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Compute an index weighted by each geo's first principal component, or null if the component is ambiguous."""
    eligible = index.withColumn("n", count("*").over(Window.partitionBy("geo"))).where(
        col("n") >= min_months
    )
    outputs = ["pc_index", "explained_share"]
    fitted = map_series(eligible, GEO, STRESS_INDEX.z_columns, first_component, outputs)
    return fitted.select("geo", "date", *outputs)


def fill_from_factor(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each month's z-scores with missing values imputed, followed by the standard error of the index.

    Uses a two-step dynamic factor model (Doz, Giannone and Reichlin, 2011). The first principal component
    decomposes the complete months into a common factor and one residual per indicator, each modelled as AR(1).
    A Kalman filter then propagates these states month by month, updating on the available observations.
    """
    n_series, n_steps, n_inputs = values.shape
    loadings = _principal_axes(values)[1][:, :, -1:]
    factor = values @ loadings
    components = np.concatenate(
        [factor, values - factor * loadings.transpose(0, 2, 1)], axis=2
    )
    sum_squares = np.nansum(components**2, axis=1)
    variance = np.maximum(
        sum_squares / np.isfinite(components).sum(axis=1), _MIN_VARIANCE
    )
    lag_products = components[:, 1:] * components[:, :-1]
    autocovariance = np.nansum(lag_products, axis=1) / (
        np.isfinite(lag_products).sum(axis=1) + 1
    )
    persistence = np.clip(autocovariance / variance, 0.0, _MAX_PERSISTENCE)

    identity = np.eye(n_inputs + 1)
    obs_matrix = np.concatenate(
        [loadings, np.broadcast_to(np.eye(n_inputs), (n_series, n_inputs, n_inputs))],
        axis=2,
    )
    index_loadings = _WEIGHTS @ obs_matrix
    cov_decay = persistence[:, :, None] * persistence[:, None, :]
    process_cov = identity * (variance * (1.0 - persistence**2))[:, None, :]
    state = np.zeros_like(variance)
    state_cov = identity * variance[:, None, :]
    results = np.empty((n_series, n_steps, n_inputs + 1))
    for step in range(n_steps):
        state = persistence * state
        state_cov = cov_decay * state_cov + process_cov
        for observation, weights in zip(
            values[:, step].T, obs_matrix.transpose(1, 0, 2)
        ):
            cross_cov = np.einsum("sij,sj->si", state_cov, weights)
            gain = (
                cross_cov
                * (np.isfinite(observation) / (cross_cov * weights).sum(axis=1))[
                    :, None
                ]
            )
            state = (
                state
                + gain
                * (np.nan_to_num(observation) - (weights * state).sum(axis=1))[:, None]
            )
            state_cov = state_cov - gain[:, :, None] * cross_cov[:, None, :]
        results[:, step, :-1] = np.einsum("sij,sj->si", obs_matrix, state)
        results[:, step, -1] = np.einsum(
            "si,sij,sj->s", index_loadings, state_cov, index_loadings
        )
    results[:, :, :-1] = np.where(np.isfinite(values), values, results[:, :, :-1])
    results[:, :, -1] = np.sqrt(np.maximum(results[:, :, -1], 0.0))
    return results


def nowcast(indicators: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the indices after each geo's last indexed month, for months with at least one observed indicator.

    Observed values are used as is, on the scale of the published index; missing values are imputed.
    ``months_ahead``, ``n_observed`` and ``standard_error`` indicate how reliable each estimate is.
    """
    geo_window = Window.partitionBy("geo")
    z_columns = STRESS_INDEX.z_columns
    in_panel = bit_count("present") == len(indicators)
    z_scores = add_signed_components(
        align_outer(list(indicators.values()), GEO)
    ).withColumns(
        {
            component.z_column: standardise(component.name, geo_window, among=in_panel)
            for component in STRESS_INDEX.components
        }
    )
    last_indexed = F.max(when(total(z_columns).isNotNull(), col("date"))).over(
        geo_window
    )
    ragged_series = z_scores.withColumn(
        "has_edge", last_indexed < F.max("date").over(geo_window)
    ).where("has_edge")

    estimate_columns = [f"estimated_{name}" for name in z_columns]
    monthly = fill_calendar(ragged_series.select("geo", "date", *z_columns), GEO)
    with_horizon = monthly.withColumn(
        "months_ahead", month_number("date") - month_number(last_indexed)
    )
    imputed = map_series(
        with_horizon,
        GEO,
        z_columns,
        fill_from_factor,
        [*estimate_columns, "standard_error"],
        kept=["months_ahead"],
    )
    ragged_edge = (
        imputed.withColumn(
            "n_observed", total(isnotnull(name).cast("int") for name in z_columns)
        )
        .where("months_ahead > 0 AND n_observed > 0")
        .withColumns(
            {name: col(estimate) for name, estimate in zip(z_columns, estimate_columns)}
        )
    )
    return combine_z_scores(ragged_edge).select(
        "geo",
        "date",
        "months_ahead",
        "n_observed",
        *STRESS_INDEX.index_columns,
        "standard_error",
    )
