"""Evaluate the stress index against officially dated recessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from barograph.analysis.stress import peak_date
from barograph.definitions import (
    MAX_LAG,
    OVERALL_INDEX_NAME,
    STRESS_INDEX,
    STRESS_THRESHOLD,
)
from barograph.functions.arithmetic import round_score
from barograph.functions.months import month_number, month_start
from barograph.functions.statistics import population_stddev
from barograph.indicators.observations import GEO
from barograph.indicators.scoring import is_stressed
from barograph.operators.intervals import (
    interval_end,
    join_intervals,
    mark_covered,
    filter_valid_intervals,
)
from barograph.operators.ranking import exact_median, roc_summary
from barograph.operators.reshape import unpivot_long
from barograph.operators.selection import drop_missing
from barograph.runtime import materialize, materialize_table


def summarise_stress_by_recession(
    index: DataFrame, recessions: DataFrame, lookback_months: int = 12
) -> DataFrame:
    """Return each recession's mean and peak index, and its earliest warning in the preceding ``lookback_months``.

    Recessions with the same geo and dates are aggregated only once.
    """
    interval_keys = ["geo", "start_date", "end_date"]
    intervals = filter_valid_intervals(recessions).withColumn(
        "end_date", interval_end()
    )
    scores = materialize(index.select("geo", "date", OVERALL_INDEX_NAME))
    interval_scores = join_intervals(
        intervals.select(*interval_keys).distinct(), scores, GEO, lookback_months
    )

    recession_score = when(col("date") >= col("start_date"), col(OVERALL_INDEX_NAME))
    months_before = month_number("start_date") - month_number("date")
    summary = interval_scores.groupBy(*interval_keys).agg(
        count(recession_score).alias("n_months"),
        avg(recession_score).alias("mean_index"),
        F.max(recession_score).alias("peak_index"),
        peak_date(recession_score).alias("peak_date"),
        F.max(
            when((months_before > 0) & is_stressed(OVERALL_INDEX_NAME), months_before)
        ).alias("warning_months"),
    )
    joined = (
        intervals.select("recession_id", *interval_keys)
        .join(summary, interval_keys, "left")
        .fillna({"n_months": 0})
    )
    return joined.select("recession_id", "geo", *summary.columns[len(interval_keys) :])


def evaluate_signals(
    index: DataFrame, recessions: DataFrame, threshold: float = STRESS_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix and ROC AUC of each index and z-score across all geos with recession data."""
    labelled = drop_missing(
        mark_covered(index, filter_valid_intervals(recessions), GEO, "in_recession"),
        ["in_recession"],
    )
    scores = unpivot_long(labelled, ["in_recession"], STRESS_INDEX.columns).withColumn(
        "value", round_score("value")
    )
    summary = roc_summary(scores, "value", "in_recession", ["series"], threshold)
    all_series = index.sparkSession.range(1).select(
        explode(lit(STRESS_INDEX.columns)).alias("series")
    )
    return all_series.join(summary, "series", "left").fillna(
        0, ["n_hits", "n_misses", "n_false_alarms", "n_quiet"]
    )


def run_event_study(
    index: DataFrame, recessions: DataFrame, reach: int = MAX_LAG
) -> DataFrame:
    """Compute each index's mean, exact median and standard deviation by month offset from recession start."""
    group_keys = ["series", "offset_months"]
    offsets = explode(sequence(lit(-reach), lit(reach))).alias("offset_months")
    events = (
        filter_valid_intervals(recessions)
        .select("geo", month_start("start_date").alias("start"))
        .distinct()
    )
    # Each array has at most one entry per month. The merge hint stops Spark broadcasting based on a small file size.
    starts = (
        events.groupBy("geo")
        .agg(collect_list(month_number("start")).alias("starts"))
        .hint("merge")
    )
    joined = index.withColumn("month", month_number("date")).join(starts, "geo")
    exploded = joined.withColumn("start", explode("starts")).withColumn(
        "offset_months", expr("int(month - start)")
    )
    in_window = exploded.where(F.abs("offset_months") <= abs(reach))
    wide_scores = materialize_table(
        in_window.select("offset_months", *STRESS_INDEX.index_columns)
    )
    long_scores = unpivot_long(
        wide_scores, ["offset_months"], STRESS_INDEX.index_columns
    )

    summary = long_scores.groupBy(*group_keys).agg(
        count("*").alias("n_events"),
        avg("value").alias("mean_value"),
        population_stddev("value").alias("deviation"),
    )
    all_series = index.sparkSession.range(1).select(
        explode(lit(STRESS_INDEX.index_columns)).alias("series")
    )
    return (
        all_series.select("series", offsets)
        .join(summary, group_keys, "left")
        .join(
            exact_median(long_scores, "value", group_keys, "median_value"),
            group_keys,
            "left",
        )
        .fillna({"n_events": 0})
        .select(*group_keys, "n_events", "mean_value", "median_value", "deviation")
    )


def label_upcoming_recessions(
    monthly_df: DataFrame, recessions: DataFrame, horizon: int
) -> DataFrame:
    """Add ``label``: 1 if a recession covers the first day of any of the next ``horizon`` months, else 0.

    Geos without recession data are dropped because their labels are unknown.
    """
    first_month = add_months(month_start(date_sub("start_date", 1)), 1)
    last_month = month_start(interval_end())
    # A recession that covers no month start gets an empty interval, so its geo still counts as having recession data.
    label_intervals = filter_valid_intervals(recessions).select(
        "geo",
        when(first_month <= last_month, add_months(first_month, -horizon))
        .otherwise(first_month)
        .alias("start_date"),
        add_months(last_month, -1).alias("end_date"),
    )
    labelled = drop_missing(
        mark_covered(monthly_df, label_intervals, GEO, "label"), ["label"]
    )
    return labelled.withColumn("label", col("label").cast("int"))
