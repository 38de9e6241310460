"""Two-state (calm and crisis) Markov-switching model of each geo's index, following Hamilton (1989)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barograph.definitions import OVERALL_INDEX_NAME
from barograph.indicators.observations import GEO
from barograph.operators.batched import map_series
from barograph.operators.resample import fill_calendar
from barograph.operators.selection import drop_missing

OUTPUTS = (
    "crisis_probability",
    "filtered_probability",
    "calm_mean",
    "crisis_mean",
    "stay_calm",
    "stay_in_crisis",
    "separation",
    "has_converged",
)

# Prior pseudo-counts for the transition matrix. They keep both states persistent in short series.
_PRIOR_TRANSITION_COUNTS = np.array([[19.0, 1.0], [1.0, 9.0]])[:, :, None]
_INITIAL_STATE_PROBS = np.array([[2 / 3], [1 / 3]])
_MIN_VARIANCE_RATIO = 0.01

# A mixture of two equal-variance Gaussians is bimodal only if the means are over this many standard deviations apart.
_MIN_SEPARATION = 2.0


def _forward_backward(
    likelihood: np.ndarray, trans_probs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run the forward-backward algorithm.

    Returns the filtered and smoothed probabilities, indexed by [month, state, series], the expected
    transition counts per month, and the log-likelihood of each series.
    """
    predicted = np.empty_like(likelihood)
    filtered = np.empty_like(likelihood)
    state_probs = _INITIAL_STATE_PROBS
    for step, emission in enumerate(likelihood):
        predicted[step] = state_probs
        joint = state_probs * emission
        filtered[step] = joint / joint.sum(axis=0)
        state_probs = (filtered[step][:, None] * trans_probs).sum(axis=0)

    smoothed = filtered.copy()
    for step in reversed(range(len(likelihood) - 1)):
        smoothed[step] *= (
            trans_probs * (smoothed[step + 1] / predicted[step + 1])
        ).sum(axis=1)
    expected_counts = (
        filtered[:-1, :, None] * trans_probs * (smoothed[1:] / predicted[1:])[:, None]
    )
    return (
        filtered,
        smoothed,
        expected_counts,
        np.log((predicted * likelihood).sum(axis=1)).sum(axis=0),
    )


def two_states(
    values: np.ndarray,
    lengths: np.ndarray,
    tolerance: float = 1e-5,
    max_steps: int = 1000,
) -> np.ndarray:
    """Fit two state means, a shared variance and the transition probabilities by expectation-maximisation.

    Each series converges independently, once an iteration changes its log-posterior by less than ``tolerance``.
    A missing month advances the Markov chain but does not contribute to the likelihood. Results follow the
    order of ``OUTPUTS``.
    """
    observations = values[:, :, 0].T[:, None, :]
    total_variance = np.maximum(np.nanvar(observations[:, 0], axis=0), 1e-12)
    means = np.nanmean(observations[:, 0], axis=0) + np.outer(
        [-0.5, 1.0], np.sqrt(total_variance)
    )
    variance = total_variance / 2
    trans_counts = np.repeat(_PRIOR_TRANSITION_COUNTS, len(lengths), axis=2)
    results = np.empty((len(OUTPUTS), len(observations), len(lengths)))
    active = np.arange(len(lengths))
    prev_log_posterior = -np.inf

    for _ in range(max_steps):
        is_observed = np.isfinite(observations[..., active])
        y = np.nan_to_num(observations[..., active])
        trans_probs = trans_counts / trans_counts.sum(axis=1, keepdims=True)
        nll = is_observed * ((y - means) ** 2 / variance + np.log(variance)) / 2
        min_nll = nll.min(axis=1, keepdims=True)
        filtered, smoothed, expected_counts, scaled_loglik = _forward_backward(
            np.exp(min_nll - nll), trans_probs
        )
        log_posterior = (
            scaled_loglik
            - min_nll.sum(axis=(0, 1))
            + (_PRIOR_TRANSITION_COUNTS * np.log(trans_probs)).sum(axis=(0, 1))
        )
        unconverged = np.abs(log_posterior - prev_log_posterior) >= tolerance

        fitted = (
            *means,
            trans_probs[0, 0],
            trans_probs[1, 1],
            (means[1] - means[0]) / np.sqrt(variance),
            ~unconverged,
        )
        results[..., active] = np.broadcast_arrays(
            np.clip(smoothed[:, 1], 0.0, 1.0), filtered[:, 1], *fitted
        )
        if not unconverged.any():
            break

        active = active[unconverged]
        prev_log_posterior = log_posterior[unconverged]
        y = y[..., unconverged]
        weights = (is_observed * (smoothed + 1e-12))[..., unconverged]
        means = (weights * y).sum(axis=0) / weights.sum(axis=0)
        variance = (weights * (y - means) ** 2).sum(axis=(0, 1)) / weights.sum(
            axis=(0, 1)
        )
        variance = np.maximum(variance, _MIN_VARIANCE_RATIO * total_variance[active])
        means.sort(axis=0)
        has_next = (np.arange(1, len(observations))[:, None] < lengths[active])[
            :, None, None, :
        ]
        trans_counts = _PRIOR_TRANSITION_COUNTS + (
            has_next * expected_counts[..., unconverged]
        ).sum(axis=0)
    return results.T


def crisis_probabilities(index: DataFrame) -> DataFrame:
    """Return each indexed month's crisis probability, with the geo's state means and self-transition probabilities.

    ``crisis_probability`` is smoothed over the full history; ``filtered_probability`` uses only observations
    up to that month, under the same fitted model. The model always finds a higher-mean state, so check
    ``is_separated``: it is true when the means are more than two standard deviations apart (see ``separation``).
    """
    monthly = fill_calendar(index.select("geo", "date", OVERALL_INDEX_NAME), GEO)
    fitted = drop_missing(
        map_series(monthly, GEO, [OVERALL_INDEX_NAME], two_states, OUTPUTS),
        [OVERALL_INDEX_NAME],
    )
    return fitted.withColumns(
        {
            "has_converged": col("has_converged") > 0,
            "is_separated": col("separation") > _MIN_SEPARATION,
        }
    )
