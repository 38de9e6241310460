"""Industry-level analysis of the GDP cube."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from barograph.indicators.observations import parse_monthly_observations
from barograph.indicators.output import filter_real_output
from barograph.operators.resample import dedupe_max
from barograph.operators.timeseries import pct_change


def compute_contraction_breadth(cube: DataFrame) -> DataFrame:
    """Compute the share of industries with falling real output, and the worst performer, per geo and month."""
    industry_keys = ["geo", "naics"]
    levels = dedupe_max(
        parse_monthly_observations(
            filter_real_output(cube, economy_wide=False), "naics"
        ),
        "value",
        industry_keys,
    )
    n_contracting = count_if(col("value") < 0)
    worst_performer = F.min(struct("value", "naics"))
    return (
        pct_change(levels, "value", 1, industry_keys, by="calendar")
        .groupBy("geo", "date")
        .agg(
            count("*").alias("n_industries"),
            n_contracting.alias("n_contracting"),
            (n_contracting / count("*")).alias("contracting_share"),
            worst_performer["naics"].alias("worst_industry"),
            worst_performer["value"].alias("worst_growth_pct"),
        )
    )
