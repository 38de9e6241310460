"""Parse raw string columns into typed observations and select one series per geo."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, pmod, struct, when, year

from barograph.functions.parsing import (
    ISO_DATE_FORMATS,
    parse_date,
    parse_month,
    safe_numeric,
)
from barograph.operators.joins import Lookup
from barograph.operators.resample import dedupe_max
from barograph.operators.reshape import repartition_by_entity, union_tagged
from barograph.operators.schema import require_columns, select_parsed
from barograph.operators.selection import drop_missing
from barograph.sizing import estimate_task_count

GEO = ("geo",)
SERIES_KEY = ("geo", "vector_id")

# When partitioning observations by time, this many consecutive years together span all tasks.
_YEARS_PER_TASK = 4


def parse_monthly_observations(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``geo``, ``extra_cols``, ``date`` and ``value`` for rows with a valid month and numeric value."""
    require_columns(df, ["geo", "ref_date", "obs_value", *extra_cols])
    parsed_df = select_parsed(
        df,
        "geo",
        *extra_cols,
        date=parse_month("ref_date"),
        value=safe_numeric("obs_value")
    )
    return drop_missing(parsed_df, ["date", "value"])


def parse_daily_observations(
    feed: DataFrame,
    *extra_cols: str,
    day_forms: Sequence[str] = ISO_DATE_FORMATS,
    **series: str
) -> DataFrame:
    """Return ``geo``, ``extra_cols``, ``date`` and ``series`` for rows where the date and all series are valid.

    ``series`` maps each numeric output column to its source column in the feed.
    """
    require_columns(feed, ["geo", "obs_date", *extra_cols, *series.values()])
    numeric_exprs = {
        name: safe_numeric(source_col) for name, source_col in series.items()
    }
    parsed_df = select_parsed(
        feed,
        "geo",
        *extra_cols,
        date=parse_date("obs_date", forms=day_forms),
        **numeric_exprs
    )
    return drop_missing(parsed_df, ["date", *series])


def series_months(cube: DataFrame) -> DataFrame:
    """Deduplicate a cube to the maximum ``value`` per series and month, partitioned by series.

    Duplicate months are rare, so map-side aggregation would only buffer every row of an input split in memory.
    """
    return dedupe_max(
        repartition_by_entity(
            parse_monthly_observations(cube, "vector_id"), SERIES_KEY
        ),
        "value",
        SERIES_KEY,
    )


def get_valid_cube_rows(cubes: Mapping[str, DataFrame]) -> DataFrame:
    """Union the valid rows of all cubes as ``cube_name``, ``geo``, ``vector_id``, ``date`` and ``value``."""
    return union_tagged(
        {
            name: parse_monthly_observations(cube, "vector_id")
            for name, cube in cubes.items()
        },
        "cube_name",
    )


def build_cube_observations(
    cubes: Mapping[str, DataFrame], by_time: bool = False
) -> DataFrame:
    """Union all cubes and deduplicate to one row per series and month, with ``cube_name``, ``value`` and ``n_rows``.

    ``by_time`` repartitions so each task holds a bounded subset of a few years, for writes partitioned by period.
    """
    df = get_valid_cube_rows(cubes)
    keys = ["cube_name", *SERIES_KEY]
    if by_time:
        # Each task holds its rows twice: once for the aggregation and once for the sort before writing.
        n_tasks = max(
            2 * estimate_task_count(df), df.sparkSession.sparkContext.defaultParallelism
        )
        buckets_per_year = -(-n_tasks // _YEARS_PER_TASK)
        bucket_id = year("date") * buckets_per_year + pmod(
            F.hash(*SERIES_KEY), lit(buckets_per_year)
        )
        df = df.withColumn("_share", bucket_id).repartitionById(n_tasks, "_share")
        keys = [*keys, "_share"]
    return dedupe_max(df, "value", keys, "n_rows").drop("_share")


def get_rejected_cube_rows(cubes: Mapping[str, DataFrame]) -> DataFrame:
    """Return the raw rows rejected by ``build_cube_observations``, tagged with ``cube_name`` and ``reason``."""
    reason = (
        when(parse_month("ref_date").isNull(), "bad_month")
        .when(isnull("obs_value"), "missing_value")
        .when(safe_numeric("obs_value").isNull(), "bad_value")
    )
    return drop_missing(
        select_parsed(union_tagged(cubes, "cube_name"), "*", reason=reason), ["reason"]
    )


@dataclass(frozen=True)
class SeriesSelection:
    """Select one series per geo from the candidate rows of a monthly table.

    ``candidates`` contains ``geo``, the string columns ``ref_date`` and ``obs_value``, and the ``variant``
    columns that distinguish candidate series. ``choose`` filters aggregated *cells* (one per geo, variant
    and month) rather than raw rows, so it is unaffected by geo skew in the raw table.
    Pass precomputed cells as ``reduced``, along with the table's geos as ``all_geos``.
    """

    candidates: DataFrame
    variant: tuple[str, ...] = ()
    choose: Callable[[DataFrame], DataFrame] = lambda cells_df: cells_df
    reduced: DataFrame | None = None
    all_geos: DataFrame | None = None

    def _reduce(self, df: DataFrame) -> DataFrame:
        return dedupe_max(
            parse_monthly_observations(df, *self.variant),
            "value",
            ["geo", *self.variant],
            "n_rows",
        )

    def cells(self, geos: Lookup | None = None) -> DataFrame:
        """Return the selected cells with their maximum ``value`` and ``n_rows`` count, optionally limited to ``geos``."""
        if self.reduced is not None:
            return self.choose(
                geos.join(self.reduced, "left_semi") if geos else self.reduced
            )
        return self.choose(
            geos.restrict(self.candidates, self._reduce)
            if geos
            else self._reduce(self.candidates)
        )

    def levels(self, geos: Lookup | None = None) -> DataFrame:
        """Return the maximum selected ``value`` and the selected row count per geo and month."""
        if not self.variant:
            return self.cells(geos)
        monthly_groups = self.cells(geos).groupBy("geo", "date")
        return monthly_groups.agg(
            F.max("value").alias("value"), F.sum("n_rows").alias("n_rows")
        )

    def repeats(self) -> DataFrame:
        """Return the individual selected observations for each geo and month that has duplicates."""
        cell_key = struct("geo", "date", *self.variant).alias("cell")
        monthly_row_count = F.sum("n_rows").over(Window.partitionBy("geo", "date"))
        duplicate_keys_df = (
            self.cells()
            .withColumn("n_rows", monthly_row_count)
            .where("n_rows > 1")
            .select(cell_key)
        )
        observations_df = parse_monthly_observations(
            self.candidates, *self.variant
        ).select(cell_key, "value")
        return observations_df.join(duplicate_keys_df, "cell", "left_semi").select(
            "cell.geo", "cell.date", "value"
        )
