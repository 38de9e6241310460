"""Stress index rankings, high-stress episodes and trade bloc averages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    element_at,
    grouping,
    lit,
    min_by,
    struct,
    when,
)

from barograph.definitions import OVERALL_INDEX_NAME, STRESS_INDEX, STRESS_THRESHOLD
from barograph.functions.arithmetic import round_score
from barograph.indicators.observations import GEO
from barograph.indicators.scoring import is_stressed
from barograph.operators.ranking import top_k
from barograph.operators.timeseries import find_consecutive_runs
from barograph.runtime import materialize


def peak_date(score: Column) -> Column:
    """Return an aggregate expression for the earliest date with the maximum score, ignoring nulls."""
    return min_by("date", when(score.isNotNull(), struct(-round_score(score), "date")))


def rank_most_stressed_geos(index: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` geos by index for each month, with each geo's largest contributing component."""
    index = materialize(index)
    top_geos = top_k(
        index,
        ["date"],
        [round_score(OVERALL_INDEX_NAME).desc(), "geo"],
        k,
        "stress_rank",
    )
    components = STRESS_INDEX.components
    contributions = array(
        *(
            round_score(col(comp.z_column) * STRESS_INDEX.weight(comp))
            for comp in components
        )
    )
    max_position = array_position(contributions, array_max(contributions)).cast("int")
    top_component = element_at(lit([comp.name for comp in components]), max_position)
    geo_counts = index.groupBy("date").agg(count("*").alias("n_geos"))
    return top_geos.select(
        "date",
        "geo",
        "stress_rank",
        OVERALL_INDEX_NAME,
        top_component.alias("top_component"),
    ).join(geo_counts, "date")


def find_stress_episodes(
    index: DataFrame, threshold: float = STRESS_THRESHOLD
) -> DataFrame:
    """Find each geo's runs of consecutive calendar months above the threshold, with their length and peak."""
    return find_consecutive_runs(
        index,
        is_stressed(OVERALL_INDEX_NAME, threshold),
        GEO,
        count("*").cast("int").alias("n_months"),
        peak_date(col(OVERALL_INDEX_NAME)).alias("peak_date"),
        F.max(OVERALL_INDEX_NAME).alias("peak_index"),
        by="calendar",
    )


def compute_bloc_averages(index: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the monthly population-weighted index for each trade bloc and for the world."""
    with_population = index.join(
        areas.where("population > 0").select("geo", "bloc", "population"), "geo"
    )
    totals = with_population.groupingSets(
        [["date", "bloc"], ["date"]], "date", "bloc"
    ).agg(
        (grouping("bloc") == 1).alias("is_world"),
        count("*").alias("n_geos"),
        F.sum("population").alias("population"),
        (
            F.sum(col(OVERALL_INDEX_NAME) * col("population")) / F.sum("population")
        ).alias("weighted_index"),
        F.max(OVERALL_INDEX_NAME).alias("max_index"),
    )
    return totals.where("is_world OR bloc IS NOT NULL").selectExpr(
        "if(is_world, 'world', 'bloc') AS scope",
        "if(is_world, 'all', bloc) AS bloc",
        "date",
        "n_geos",
        "population",
        "weighted_index",
        "max_index",
    )
