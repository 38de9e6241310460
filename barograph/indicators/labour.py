"""Select each geo's headline unemployment rate, allowing for dimension labels that vary by geo."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit, struct, when

from barograph.definitions import (
    LABOUR_LABELS,
    SEASONAL_COLUMNS,
    SEASONALLY_ADJUSTED,
    SEX_ALIASES,
    UNEMPLOYMENT_RATE,
    LabelRule,
)
from barograph.functions.columns import all_of
from barograph.functions.parsing import parse_month, safe_numeric
from barograph.functions.text import contains_phrase
from barograph.indicators.observations import GEO, SeriesSelection
from barograph.operators.joins import Lookup
from barograph.operators.schema import (
    detect_column_by_content,
    present_columns,
    require_columns,
    resolve_column,
)
from barograph.operators.selection import (
    drop_missing,
    filter_fallback,
    is_eligible,
    pick_labels,
)
from barograph.runtime import materialize_table
from barograph.sizing import rebind_to_session, scale_shuffle_partitions


def find_seasonal_column(cube: DataFrame) -> str:
    """The column in which this cube says that a series is seasonally adjusted; fails without one."""
    return detect_column_by_content(cube, SEASONAL_COLUMNS, SEASONALLY_ADJUSTED)


def filter_unemployment_rates(cube: DataFrame) -> DataFrame:
    """Filter the cube to unemployment rate rows."""
    return cube.where(contains_phrase("characteristic", UNEMPLOYMENT_RATE))


class HeadlineRateCandidates:
    """A labour cube, scanned once and pre-aggregated for headline rate selection.

    Labels that no rule can select need not be distinguished, so they are set to null during the scan. This
    collapses any number of breakdowns into a few cells per geo and month before the only shuffle of raw rows.
    Seasonal column detection, label voting and the rates all use these aggregated cells.

    Pass ``seasonal_column`` explicitly if ``cube`` is a subset of the table.
    """

    def __init__(
        self,
        cube: DataFrame,
        seasonal_column: str | None = None,
        rules: Mapping[str, LabelRule] = LABOUR_LABELS,
    ):
        require_columns(cube, ["geo", "ref_date", "obs_value", "characteristic"])
        resolved_df = resolve_column(cube, SEX_ALIASES, "sex")
        self._dimensions = present_columns(resolved_df, rules)
        candidate_cols = (
            [seasonal_column]
            if seasonal_column
            else present_columns(cube, SEASONAL_COLUMNS)
        )

        group_exprs = {
            name: when(is_eligible(name, rules[name]), col(name))
            for name in self._dimensions
        }
        group_exprs |= {
            f"adjusted_by_{name}": contains_phrase(name, SEASONALLY_ADJUSTED)
            for name in candidate_cols
        }
        masked_df = resolved_df.withColumn(
            "is_rate", contains_phrase("characteristic", UNEMPLOYMENT_RATE)
        ).withColumns(
            {name: when(col("is_rate"), expr) for name, expr in group_exprs.items()}
            | {
                name: when(col("is_rate"), col(name))
                for name in ("ref_date", "obs_value")
            }
            | {
                f"label_in_{name}": col(name).contains(SEASONALLY_ADJUSTED)
                for name in candidate_cols
            }
        )
        parsed_df = masked_df.withColumns(
            {"date": parse_month("ref_date"), "value": safe_numeric("obs_value")}
        )
        aggregated_df = parsed_df.groupBy("geo", *group_exprs, "date").agg(
            F.max("value").alias("value"),
            count("value").alias("n_rows"),
            count("*").alias("n_votes"),
            *(
                bool_or(f"label_in_{name}").alias(f"label_in_{name}")
                for name in candidate_cols
            ),
        )
        cells_df = rebind_to_session(
            materialize_table(scale_shuffle_partitions(aggregated_df)),
            cube.sparkSession,
        )

        matching_cols = (
            name
            for name in candidate_cols
            if seasonal_column or not cells_df.where(f"label_in_{name}").isEmpty()
        )
        if (detected_col := next(matching_cols, None)) is None:
            raise ValueError(
                f"No column holds {SEASONALLY_ADJUSTED!r}; the columns present are {cube.columns}."
            )
        self._rows = masked_df.withColumnRenamed(
            f"adjusted_by_{detected_col}", "is_adjusted"
        )
        self._cells = cells_df.withColumnRenamed(
            f"adjusted_by_{detected_col}", "is_adjusted"
        )
        self.geos = cells_df.select("geo").distinct()
        self.labels = pick_labels(
            self._cells.where("is_adjusted"), rules, GEO, weight="n_votes"
        )

    def selection(self) -> SeriesSelection:
        """Select the seasonally adjusted rate matching each geo's ``labels``.

        Adjusted rows count towards the label vote even if their values are invalid. A geo with no matching
        adjusted rate falls back to its rates for ages from 15, adjusted or not. The ``tier`` column of the
        selected cells records which case applied.
        """
        label_lookup = Lookup(
            self.labels.select("geo", struct(*self._dimensions).alias("picked")), GEO
        )
        matches_labels = all_of(
            F.expr(f"picked.{name} IS NULL OR picked.{name} = {name}")
            for name in self._dimensions
        )
        is_fallback_eligible = (
            isnotnull("age_group") if "age_group" in self._dimensions else lit(True)
        )

        def filter_headline_cells(cells_df: DataFrame) -> DataFrame:
            matched_df = label_lookup.join(cells_df, "left", spread_by=["date"]).where(
                matches_labels
            )
            return filter_fallback(
                matched_df,
                {"adjusted": col("is_adjusted"), "fallback": is_fallback_eligible},
                GEO,
            )

        valid_df = drop_missing(self._cells, ["date", "value"])
        return SeriesSelection(
            self._rows,
            (*self._dimensions, "is_adjusted"),
            filter_headline_cells,
            valid_df,
            self.geos,
        )


def select_unemployment(
    cube: DataFrame,
    seasonal_column: str | None = None,
    rules: Mapping[str, LabelRule] = LABOUR_LABELS,
) -> SeriesSelection:
    """Select each geo's headline unemployment rate using ``HeadlineRateCandidates``."""
    return HeadlineRateCandidates(cube, seasonal_column, rules).selection()
