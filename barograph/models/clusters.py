"""Stress regimes: k-means clustering of all geo-months, using the seven z-scores as features.

MLlib's random k-means initialisation depends on partitioning. This implementation initialises from exact
quantiles of the index, so results are deterministic and fit at least as well as the quantile buckets.
Each iteration is a single aggregation, and only the centroids are collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    ceil,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    lit,
)

from barograph.definitions import OVERALL_INDEX_NAME, STRESS_INDEX
from barograph.functions.arithmetic import total
from barograph.operators.ranking import values_at_ranks
from barograph.runtime import cached, materialize, create_local_dataframe

_FEATURE_COLUMNS = STRESS_INDEX.z_columns
_DISTANCE_EPSILON = 1e-9


@dataclass(frozen=True, order=True)
class Regime:
    """Summary statistics for one cluster. Regimes sort by their mean index."""

    mean_index: float
    centre: tuple[float, ...]
    n_points: int


def _centroid_distances(regimes: list[Regime]) -> Column:
    """Build an array with one struct per regime: the point's ``distance`` to its centroid, and its ``label``."""

    def build_distance_sql(centroid: tuple[float, ...]) -> str:
        return f"sqrt({' + '.join(f'pow({feature} - {coordinate!r}D, 2)' for feature, coordinate in zip(_FEATURE_COLUMNS, centroid))})"

    pairs = ", ".join(
        f"struct({build_distance_sql(regime.centre)}, {label})"
        for label, regime in enumerate(regimes)
    )
    return expr(f"array({pairs})").cast("array<struct<distance: double, label: int>>")


def _nearest_centroid(regimes: list[Regime]) -> Column:
    return array_min(_centroid_distances(regimes))


def _quantile_groups(points: DataFrame, k: int) -> Column:
    quantiles = values_at_ranks(
        points,
        OVERALL_INDEX_NAME,
        [],
        lambda size: [ceil(size * i / k) for i in range(1, k + 1)],
    )
    boundaries = sorted(row[OVERALL_INDEX_NAME] for row in quantiles.collect())
    return total(
        [
            lit(0),
            *(
                (col(OVERALL_INDEX_NAME) > boundary).cast("int")
                for boundary in boundaries
            ),
        ]
    )


def _summarise_clusters(
    points: DataFrame, labels: Column, previous_labels: Column
) -> tuple[dict[int, Regime], int]:
    """Return the regime for each label and the number of points whose label changed."""
    rows = (
        points.withColumn("label", labels)
        .withColumn("has_moved", col("label") != previous_labels)
        .groupBy("label")
        .agg(
            avg(OVERALL_INDEX_NAME),
            array(*map(avg, _FEATURE_COLUMNS)),
            count("*"),
            count_if("has_moved"),
        )
        .collect()
    )
    regimes = {
        label: Regime(mean, tuple(centroid), size)
        for label, mean, centroid, size, _ in sorted(rows)
    }
    return regimes, sum(n_reassigned for *_, n_reassigned in rows)


def _add_farthest_centroid(points: DataFrame, regimes: list[Regime]) -> list[Regime]:
    """Add a centroid at the point farthest from its nearest centroid, unless every point coincides with one."""
    min_distance = _nearest_centroid(regimes)["distance"]
    candidates = points.withColumn("remoteness", min_distance).where(
        col("remoteness") > _DISTANCE_EPSILON
    )
    farthest = (
        candidates.orderBy(desc("remoteness"), *_FEATURE_COLUMNS)
        .select(OVERALL_INDEX_NAME, *_FEATURE_COLUMNS)
        .take(1)
    )
    return [*regimes, *(Regime(row[0], tuple(row[1:]), 0) for row in farthest)]


def _fit_kmeans(
    points: DataFrame, k: int, tolerance: float
) -> tuple[Column, dict[int, Regime]]:
    """Run k-means until at most a ``tolerance`` fraction of points would be reassigned; return labels and regimes."""
    labels = _quantile_groups(points, k)
    regimes, _ = _summarise_clusters(points, labels, labels)
    n_points = sum(regime.n_points for regime in regimes.values())
    # Every iteration that reassigns a point lowers the within-cluster sum of squares, so the loop terminates.
    while regimes:
        centroids = list(regimes.values())
        if len(centroids) < k:
            centroids = _add_farthest_centroid(points, centroids)
        next_labels = _nearest_centroid(centroids)["label"]
        next_regimes, n_reassigned = _summarise_clusters(points, next_labels, labels)
        if len(centroids) == len(regimes) and n_reassigned <= tolerance * n_points:
            break
        labels, regimes = next_labels, next_regimes
    return labels, regimes


def cluster_stress_regimes(
    index: DataFrame, k: int = 4, tolerance: float = 0.005
) -> tuple[DataFrame, DataFrame]:
    """Cluster geo-months into stress regimes and return the assignments and the centroids.

    Each assignment has a ``regime`` (1 is the lowest stress) and the ``distance`` to its centroid.
    Fitting stops once at most a ``tolerance`` fraction of points would change regime.
    """
    points = materialize(
        index.select("geo", "date", OVERALL_INDEX_NAME, *_FEATURE_COLUMNS)
    )
    with cached(points.drop("geo", "date")) as features:
        labels, regimes = _fit_kmeans(features, k, tolerance)

    sorted_labels = sorted(regimes, key=regimes.get)
    sorted_regimes = [regimes[label] for label in sorted_labels]
    regime_id = array_position(lit(sorted_labels).cast("array<int>"), labels).cast(
        "int"
    )
    distance = get(_centroid_distances(sorted_regimes), col("regime") - 1)["distance"]
    assignments = points.withColumn("regime", regime_id).select(
        "geo", "date", OVERALL_INDEX_NAME, "regime", distance.alias("distance")
    )

    rows = [
        (rank, regime.n_points, regime.mean_index, *regime.centre)
        for rank, regime in enumerate(sorted_regimes, start=1)
    ]
    schema = ", ".join(
        [
            "regime int",
            "n_points bigint",
            *(f"{name} double" for name in (OVERALL_INDEX_NAME, *_FEATURE_COLUMNS)),
        ]
    )
    return assignments, create_local_dataframe(index.sparkSession, rows, schema)
