"""Filters for selecting series from multi-series tables."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from barograph.definitions import LabelRule
from barograph.functions.columns import all_of, column
from barograph.functions.parsing import parse_month
from barograph.functions.text import contains_any, contains_phrase, matches
from barograph.operators.reshape import repartition_by_entity, unpivot_long
from barograph.operators.schema import present_columns
from barograph.sizing import repartition_if_large


def filter_equals(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Keep rows where each column equals its given label."""
    return df.where(all_of(column(name) == label for name, label in labels.items()))


def filter_regex(
    df: DataFrame, name: str, pattern: str, case_sensitive: bool = False
) -> DataFrame:
    """Keep rows where the column contains a match for the regular expression."""
    return df.where(matches(name, pattern, case_sensitive))


def filter_active(df: DataFrame, flag_col: str = "terminated_flag") -> DataFrame:
    """Keep rows of series that the publisher has not discontinued."""
    return df.where(column(flag_col).isNull())


def filter_optional(
    df: DataFrame,
    equals: Mapping[str, str] | None = None,
    contains: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply equality and case-insensitive substring filters, skipping any with a missing column or empty label."""

    def get_applicable_filters(filters: Mapping[str, str] | None) -> dict[str, str]:
        return {
            name: filters[name]
            for name in present_columns(df, filters or ())
            if filters[name]
        }

    has_phrases = all_of(
        contains_phrase(name, phrase)
        for name, phrase in get_applicable_filters(contains).items()
    )
    return filter_equals(df, get_applicable_filters(equals)).where(has_phrases)


def drop_missing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the named columns."""
    return df.where(all_of(column(name).isNotNull() for name in names))


def filter_monthly_periods(df: DataFrame, period_col: str) -> DataFrame:
    """Keep rows whose period string is a month, not a year, quarter or day."""
    return df.where(parse_month(period_col).isNotNull())


def filter_since(df: DataFrame, start: date | None, name: str = "date") -> DataFrame:
    """Keep rows dated on or after ``start``, or all rows if ``start`` is None."""
    return (
        df
        if start is None
        else df.where(column(name) >= lit(start.isoformat()).cast("date"))
    )


def filter_fallback(
    df: DataFrame, tiers: Mapping[str, Column], keys: Sequence[str]
) -> DataFrame:
    """Keep each entity's rows from its first matching tier, and add the tier name as ``tier``.

    ``tiers`` maps names to conditions, strictest first. Aggregate ``df`` to monthly rows first.
    """
    tier_index = coalesce(
        *(when(condition, index) for index, condition in enumerate(tiers.values()))
    )
    return (
        repartition_if_large(df, keys)
        .withColumn("tier", F.min(tier_index).over(Window.partitionBy(*keys)))
        .where(tier_index == col("tier"))
        .withColumn("tier", get(lit(list(tiers)), "tier"))
    )


def is_eligible(name: str, rule: LabelRule) -> Column:
    """Return whether the column's label matches the rule's preferred labels or phrases."""
    return column(name).isin(*rule.preferred, *rule.phrases) | contains_any(
        name, rule.phrases, rule.whole_words
    )


def pick_labels(
    df: DataFrame,
    rules: Mapping[str, LabelRule],
    keys: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per entity with the selected label for each dimension and the entity's ``n_rows``.

    Each dimension is resolved independently: the first preferred label present, else the most frequent
    eligible one (ties go to the smallest), else null. A dimension missing from the table is null.
    If ``df`` is pre-aggregated, ``weight`` names the column holding the original row counts.
    """
    present = present_columns(df, rules)
    df = df.withColumns(
        {name: lit(None).cast("string") for name in rules if name not in present}
    )
    combinations = df.groupBy(*keys, *rules).agg(F.sum(weight or lit(1)).alias("count"))
    eligible = combinations.select(
        *keys,
        "count",
        *(
            when(is_eligible(name, rule), column(name)).alias(name)
            for name, rule in rules.items()
        ),
    )
    label_counts = (
        unpivot_long(eligible, [*keys, "count"], list(rules), "_dimension", "_label")
        .groupBy(*keys, "_dimension", "_label")
        .agg(F.sum("count").alias("n_rows"))
    )
    dimension = col("_dimension")
    label = col("_label")
    n_rows = col("n_rows")

    def pick_label(name: str, rule: LabelRule) -> Column:
        ranks = (
            when(label == preferred, rank)
            for rank, preferred in enumerate(rule.preferred)
        )
        sort_key = struct(coalesce(*ranks, lit(len(rule.preferred))), -n_rows, label)
        return min_by(
            label, when((dimension == name) & label.isNotNull(), sort_key)
        ).alias(name)

    return (
        repartition_by_entity(label_counts, keys)
        .groupBy(*keys)
        .agg(
            *(pick_label(name, rule) for name, rule in rules.items()),
            F.sum(when(dimension == next(iter(rules)), n_rows)).alias("n_rows"),
        )
    )


def date_range_by_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``first_date``, ``last_date`` and ``n_months``, given one row per month."""
    return df.groupBy(*keys).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("n_months"),
    )


def freshest_variant(df: DataFrame, variant: str, keys: Sequence[str]) -> DataFrame:
    """Keep all rows of each entity's variant with the latest date; ties go to the smallest variant.

    Aggregate ``df`` to one row per variant and month first.
    """
    sort_key = struct(-unix_date("date"), column(variant))
    latest_variant = min_by(column(variant), sort_key).over(Window.partitionBy(*keys))
    with_latest = repartition_if_large(df, keys).withColumn("_freshest", latest_variant)
    return with_latest.where(column(variant) == col("_freshest")).drop("_freshest")
