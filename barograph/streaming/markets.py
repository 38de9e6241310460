"""Streaming jobs for daily market quotes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    to_date,
    to_json,
    when,
    year,
)

from barograph.analysis.markets import BASELINE_DAYS, detect_volatility_spikes
from barograph.functions.parsing import parse_date
from barograph.indicators.catalog import MARKET_INDICATORS
from barograph.indicators.markets import (
    MONTHLY_QUOTE_AGGREGATION,
    date_ordered_struct,
    key_by_month,
    build_monthly_facts,
    monthly_market_columns,
    parse_volatility_quotes,
)
from barograph.operators.folding import MergeSpec
from barograph.operators.joins import Lookup
from barograph.operators.reshape import union_all
from barograph.runtime import materialize, run_concurrently
from barograph.sizing import estimate_task_count
from barograph.sources.tables import FEED_SERIES
from barograph.storage.table import BY_PERIOD, StoredTable
from barograph.streaming.job import StreamJob


class VolatilityMonthly(StreamJob):
    """Maintains the count and sum of daily closes, and the last close, per geo and month."""

    inputs = ("volatility_daily",)

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = "geo string, date date, n_closes bigint, vix_sum double, closing struct<day: date, value: double>"
        self.months = StoredTable(spark, f"{self.folder}/months", schema, BY_PERIOD)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        measures = {
            "n_closes": lit(1),
            "vix_sum": F.col("value"),
            "closing": date_ordered_struct("value"),
        }
        merge_spec = MergeSpec(
            ["geo", "date"], summed=["n_closes", "vix_sum"], greatest=["closing"]
        )
        self.months.merge(
            key_by_month(parse_volatility_quotes(batch), **measures),
            merge_spec,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.months.read().selectExpr(
            "geo",
            "date",
            "n_closes",
            "vix_sum / n_closes AS vix_monthly",
            "closing.day AS last_day",
            "closing.value AS last_close",
        )


class FinancialPanel(StreamJob):
    """Maintains monthly closing policy and yield quotes and volatility aggregates. Feeds update independently."""

    inputs = tuple(FEED_SERIES)

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = (
            "geo string, date date, policy struct<day: date, value: double>, "
            "yields struct<day: date, yld_2y: double, yld_10y: double>, "
            "n_closes bigint, vix_sum double, vix_low double, vix_high double"
        )
        self.panel = StoredTable(spark, f"{self.folder}/panel", schema, BY_PERIOD)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        feed_dfs = (batch.where(F.col("feed") == name) for name in self.inputs)
        self.panel.merge(
            build_monthly_facts(*feed_dfs), MONTHLY_QUOTE_AGGREGATION, batch_id
        )

    def result(self) -> DataFrame:
        indicator_cols = (
            col.alias(indicator.column)
            for indicator, col in zip(MARKET_INDICATORS, monthly_market_columns())
        )
        is_complete = expr(
            "policy IS NOT NULL AND yields IS NOT NULL AND n_closes IS NOT NULL"
        )
        return self.panel.read().select(
            "geo", "date", *indicator_cols, is_complete.alias("is_complete")
        )


class VolatilitySpikes(StreamJob):
    """Maintains the highest close per day, the number of quoted days per year, and the resulting spike alerts.

    A new or corrected close can change the alerts for its own day and the next twenty quoted days.
    Each batch therefore recomputes only the affected geo-years, reading their closes and the required lookback.
    """

    inputs = ("volatility_daily",)
    _YEAR = ("geo", "year")

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.closes = StoredTable(
            spark,
            f"{self.folder}/closes",
            "geo string, year int, date date, vix double",
            "year",
        )
        self.years = StoredTable(
            spark, f"{self.folder}/years", "geo string, year int, n_days bigint"
        )
        schema = "geo string, year int, date date, vix double, baseline_mean double, z double"
        self.alerts = StoredTable(spark, f"{self.folder}/alerts", schema, "year")

    def _closes_of(self, years: Lookup) -> DataFrame:
        return years.join(self.closes.read(near=years.table), "left_semi")

    def _years_in_reach(self, updated_years_df: DataFrame) -> DataFrame:
        """Return the geo-years needed to recompute alerts; ``is_stale`` marks those whose alerts may have changed."""
        year_asc_window = Window.partitionBy("geo").orderBy("year")
        year_desc_window = Window.partitionBy("geo").orderBy(desc("year"))
        first_day_idx = expr("last_day - n_days + 1")
        last_day_idx = F.col("last_day")
        last_updated_idx = F.max(when(F.col("is_touched"), last_day_idx)).over(
            year_asc_window
        )
        next_stale_idx = F.min(when(F.col("is_stale"), first_day_idx)).over(
            year_desc_window
        )
        return (
            union_all(
                [
                    self.years.read(),
                    updated_years_df.withColumn("is_touched", lit(True)),
                ]
            )
            .groupBy(*self._YEAR)
            .agg(
                F.max("n_days").alias("n_days"),
                bool_or("is_touched").alias("is_touched"),
            )
            .withColumn("last_day", F.sum("n_days").over(year_asc_window))
            .withColumn("is_stale", first_day_idx - last_updated_idx <= BASELINE_DAYS)
            .withColumn("is_needed", next_stale_idx - last_day_idx <= BASELINE_DAYS)
            .where("is_needed")
            .select(*self._YEAR, "n_days", "is_stale")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.alerts.has_applied(batch_id) and self.years.has_applied(batch_id):
            return
        quotes_df = parse_volatility_quotes(batch).selectExpr(
            "geo", "year(date) AS year", "date", "value AS vix"
        )
        updated_years, _ = run_concurrently(
            self.spark,
            [
                lambda: Lookup(quotes_df.select(*self._YEAR).distinct(), self._YEAR),
                lambda: self.closes.merge(
                    quotes_df,
                    MergeSpec([*self._YEAR, "date"], greatest=["vix"]),
                    batch_id,
                ),
            ],
        )
        day_counts_df = (
            self._closes_of(updated_years)
            .groupBy(*self._YEAR)
            .agg(count("*").alias("n_days"))
        )
        required_years = Lookup(self._years_in_reach(day_counts_df), self._YEAR)
        stale_years = required_years.where("is_stale")
        spikes_df = detect_volatility_spikes(
            self._closes_of(required_years)
        ).withColumn("year", year("date"))
        writes = [
            lambda: self.years.merge(
                stale_years.table, MergeSpec(self._YEAR, greatest=["n_days"]), batch_id
            ),
            lambda: self.alerts.replace(
                stale_years.table.select(*self._YEAR),
                stale_years.join(spikes_df, "left_semi"),
                batch_id,
            ),
        ]
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("year")


class FeedHealth(StreamJob):
    """Maintains the earliest arrival date of each distinct quote and the daily feed counts derived from it.

    If a duplicate of a stored quote has an earlier arrival date, its count as a new quote is retracted from
    the old date and added to the earlier one, so the result is independent of processing order.
    """

    inputs = tuple(FEED_SERIES)
    _QUOTE = ("feed", "geo", "date", "texts")
    _COUNTS = ("n_rows", "n_bad_date", "n_new", "n_late")
    _EARLIEST = MergeSpec(_QUOTE, least=["first_day"])
    _ADDED_UP = MergeSpec(["feed", "received_day"], summed=_COUNTS)
    _QUOTES_PER_TASK = 750_000

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = "feed string, geo string, date date, texts string, first_day date"
        self.quotes = StoredTable(spark, f"{self.folder}/quotes", schema, BY_PERIOD)
        schema = ", ".join(
            [
                "feed string",
                "received_day date",
                *(f"{name} bigint" for name in self._COUNTS),
            ]
        )
        self.counts = StoredTable(
            spark, f"{self.folder}/counts", schema, "year(received_day)"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.quotes.has_applied(batch_id):
            return
        raw_values_json = to_json(
            array(
                "obs_date",
                *(name for series in FEED_SERIES.values() for name in series),
            )
        )
        parsed_df = batch.withColumns(
            {
                "date": parse_date("obs_date"),
                "texts": raw_values_json,
                "day": to_date("received_at"),
            }
        )
        daily_counts_df = materialize(
            parsed_df.groupBy("feed", "day", "date").agg(count("*").alias("n_rows"))
        )
        arrivals_df = daily_counts_df.selectExpr(
            "feed",
            "day AS received_day",
            "n_rows",
            "if(date IS NULL, n_rows, 0) AS n_bad_date",
        )

        def update_counts(changed_quotes_df: DataFrame) -> None:
            deltas_df = (
                changed_quotes_df.selectExpr(
                    "feed",
                    "date",
                    "stack(2, first_day, 1, known_day, -1) AS (received_day, n_new)",
                )
                .where(isnotnull("received_day"))
                .selectExpr(
                    "feed",
                    "received_day",
                    "n_new",
                    "if(date < received_day, n_new, 0) AS n_late",
                )
            )
            self.counts.merge(
                union_all([arrivals_df, deltas_df]).fillna(0), self._ADDED_UP, batch_id
            )

        self.quotes.merge_folded(
            self._news(parsed_df, daily_counts_df),
            self._EARLIEST,
            batch_id,
            first=update_counts,
        )

    def _news(self, parsed_df: DataFrame, days: DataFrame) -> DataFrame:
        """Return quotes that are new or arrived before their ``known_day``, deduplicated in a single shuffle."""
        incoming_df = parsed_df.where(isnotnull("date")).selectExpr(
            *self._QUOTE, "day AS first_day", "true AS is_delivered"
        )
        stored_df = self.quotes.read(near=days).withColumnRenamed(
            "first_day", "known_day"
        )
        # Small enough to broadcast: one row per distinct quote date.
        matched_df = stored_df.join(
            broadcast(days.select("date").distinct()), "date", "left_semi"
        )
        n_tasks = (
            days.agg(F.sum("n_rows")).first()[0] or 0
        ) // self._QUOTES_PER_TASK + estimate_task_count(stored_df)
        combined_df = union_all([incoming_df, matched_df])
        repartition_args = (
            [n_tasks] if n_tasks > self.spark.sparkContext.defaultParallelism else []
        )
        deduplicate = MergeSpec(
            self._QUOTE, least=["first_day", "known_day"], greatest=["is_delivered"]
        )
        quotes_df = deduplicate(
            combined_df.repartition(*repartition_args, "geo", "date")
        )
        return quotes_df.where(
            "is_delivered AND coalesce(first_day < known_day, true)"
        ).drop("is_delivered")

    def result(self) -> DataFrame:
        return self.counts.read().selectExpr(
            "feed",
            "received_day",
            "n_rows",
            "n_bad_date",
            "n_new",
            "n_rows - n_bad_date - n_new AS n_resent",
            "n_late",
        )


def stream_volatility_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream daily closes into each geo's monthly count, mean and last close, with no cutoff for late data."""
    return VolatilityMonthly(spark, output_dir).backfill(data_dir)


def stream_financial_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the three market feeds into one monthly panel of policy rate, yield slope and volatility."""
    return FinancialPanel(spark, output_dir).backfill(data_dir)


def stream_volatility_spikes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on closes far above the previous twenty closes, and correct the alerts when late quotes arrive."""
    return VolatilitySpikes(spark, output_dir).backfill(data_dir)


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the market feeds into daily counts of invalid, new, resent and late rows."""
    return FeedHealth(spark, output_dir).backfill(data_dir)
