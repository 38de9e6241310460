"""Labour cube analysis: label selection, z-scores, unemployment breakdowns and seasonal adjustment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    element_at,
    expr,
    get,
    lag,
    lead,
    when,
)

from barograph.definitions import SEASONALLY_ADJUSTED, UNEMPLOYMENT_RATE
from barograph.functions.arithmetic import row_mean, spread
from barograph.functions.months import month_number
from barograph.functions.text import contains_phrase, equals_any
from barograph.indicators.catalog import UNEMPLOYMENT
from barograph.indicators.labour import HeadlineRateCandidates
from barograph.indicators.observations import GEO, SERIES_KEY, series_months
from barograph.operators.joins import join_derived, salted_join
from barograph.operators.ranking import bucket_index, bucketed_rank
from barograph.operators.timeseries import date_ordered_window, zscore
from barograph.runtime import materialize_table

# Labels that identify series published without seasonal adjustment.
UNADJUSTED = ("Unadjusted", "Not seasonally adjusted")

# Bucket width for ranking rates, in percentage points.
_RATE_BAND = 0.5


def summarise_label_choices(cube: DataFrame) -> DataFrame:
    """Return each geo's selected labels, the row count they are based on (``n_candidates``) and the ``tier`` used."""
    candidates = HeadlineRateCandidates(cube)
    tiers = candidates.selection().cells().select("geo", "tier").distinct()
    return (
        candidates.geos.join(
            candidates.labels.withColumnRenamed("n_rows", "n_candidates"), "geo", "left"
        )
        .join(tiers, "geo", "left")
        .fillna({"n_candidates": 0, "tier": "none"})
    )


def compute_series_zscores(cube: DataFrame) -> DataFrame:
    """Standardise each series in a cube against its own history."""
    return zscore(series_months(cube), ["value"], SERIES_KEY)


def compute_gaps_to_headline(cube: DataFrame, unemployment: DataFrame) -> DataFrame:
    """Compare seasonally adjusted unemployment breakdowns with the headline rate and rank them per geo and month."""
    is_rate = contains_phrase("characteristic", UNEMPLOYMENT_RATE) & ~contains_phrase(
        "statistic", "error"
    )
    rates = materialize_table(
        series_months(
            cube.where(is_rate & equals_any("data_type", SEASONALLY_ADJUSTED))
        )
    )
    rate_counts = rates.groupBy("geo", "date", "value").count()
    bucket = bucket_index(-col("value"), _RATE_BAND)
    ranks = bucketed_rank(
        rate_counts,
        ["geo", "date"],
        bucket,
        [desc("value")],
        "rate_rank",
        weight="count",
    )
    ranked = salted_join(rates, ranks, ["geo", "date", "value"], ["vector_id"])
    return join_derived(
        ranked, unemployment, [UNEMPLOYMENT.column], GEO, "left"
    ).select(
        *SERIES_KEY,
        "date",
        col("value").alias("rate_pct"),
        col(UNEMPLOYMENT.column).alias("headline_pct"),
        spread("value", UNEMPLOYMENT.column).alias("gap_pct"),
        col("rate_rank").cast("int"),
    )


def seasonal_adjustment(cube: DataFrame) -> DataFrame:
    """Apply classical additive seasonal adjustment to series published unadjusted.

    The trend is a centred 12-month moving average. A calendar month's seasonal effect is its mean detrended
    value, centred so that the 12 effects sum to zero. It is null unless all 12 can be estimated.
    """
    value = col("value")
    date_window = date_ordered_window(SERIES_KEY)
    has_full_window = (
        month_number(lead("date", 6).over(date_window))
        - month_number(lag("date", 6).over(date_window))
        == 12
    )
    endpoint_sum = lag(value, 6).over(date_window) + lead(value, 6).over(date_window)
    trend = when(
        has_full_window,
        (F.sum(value).over(date_window.rowsBetween(-5, 5)) + endpoint_sum / 2) / 12,
    )

    series_window = Window.partitionBy(*SERIES_KEY)
    raw_effects = [
        expr(f"avg(if(month = {month}, detrended, NULL))").over(series_window)
        for month in range(1, 13)
    ]
    effect = element_at("raw_effects", col("month")) - row_mean(
        [get("raw_effects", i) for i in range(12)]
    )
    return (
        series_months(cube.where(equals_any("data_type", *UNADJUSTED)))
        .withColumn("trend", trend)
        .withColumns({"month": F.month("date"), "detrended": value - col("trend")})
        .withColumn("raw_effects", array(*raw_effects))
        .withColumn("seasonal_effect", effect)
        .select(
            *SERIES_KEY,
            "date",
            value,
            "trend",
            "seasonal_effect",
            spread(value, "seasonal_effect").alias("adjusted_value"),
        )
    )
