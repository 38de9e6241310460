"""Expected source headers for each dataset, and validation of downloads against them."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    forall,
    from_json,
    get,
    isnull,
    lit,
    size,
    transform,
    try_element_at,
    when,
)

from barograph.definitions import (
    CONFIDENCE_CODES,
    POLICY_RATE_ALIASES,
    SDMX_TIME_ALIASES,
    SDMX_VALUE_ALIASES,
    SEASONAL_COLUMNS,
    SEX_ALIASES,
)

CUBE_DATASETS = ("cpi", "labour", "gdp")
SECTIONED_DATASETS = ("policy", "yields")

# Source header for each label column in a cube download.
CUBE_LABEL_HEADERS = {
    "product": "Products and product groups",
    "uom": "UOM",
    "terminated_flag": "TERMINATED",
    "characteristic": "Labour force characteristics",
    "sex": "Sex",
    "age_group": "Age group",
    "statistic": "Statistics",
    "data_type": "Data type",
    "seasonal_adjustment": "Seasonal adjustment",
    "naics": "North American Industry Classification System (NAICS)",
    "prices": "Prices",
    "estimates": "Estimates",
}

# Series ids used as the column headers of the two bond yields.
YIELD_HEADERS = {"yld_2y": "BD.CDN.2YR.DQ.YLD", "yld_10y": "BD.CDN.10YR.DQ.YLD"}

CODE_HEADERS = {code: code.upper() for code in CONFIDENCE_CODES}
SEASONAL_HEADERS = tuple(CUBE_LABEL_HEADERS[name] for name in SEASONAL_COLUMNS)


def _required_cube_headers(*labels: str) -> list[tuple[str, ...]]:
    return [
        ("REF_DATE",),
        ("VALUE",),
        ("GEO",),
        *((CUBE_LABEL_HEADERS[name],) for name in labels),
    ]


# Required columns per dataset, each as a group of aliases: the time column, the value column, then the rest.
# Volatility files are read by position instead, and labour files also require a seasonal column.
REQUIRED_HEADERS = {
    "cpi": _required_cube_headers("product", "uom", "terminated_flag"),
    "labour": [*_required_cube_headers("characteristic"), SEX_ALIASES],
    "gdp": _required_cube_headers("naics", "seasonal_adjustment", "prices"),
    "confidence": [SDMX_TIME_ALIASES, SDMX_VALUE_ALIASES],
    "policy": [("date",), POLICY_RATE_ALIASES],
    "yields": [("date",), (YIELD_HEADERS["yld_10y"],), (YIELD_HEADERS["yld_2y"],)],
    "volatility": [],
}


def with_seasonal_column(decoded: DataFrame) -> DataFrame:
    """Replace ``n_hits``, the match counts for ``SEASONAL_HEADERS``, with ``seasonal_column`` and ``n_adjusted``."""
    match_counts = {name: get("n_hits", i) for i, name in enumerate(SEASONAL_HEADERS)}
    new_columns = {
        "seasonal_column": coalesce(
            *(when(count > 0, name) for name, count in match_counts.items())
        ),
        "n_adjusted": coalesce(
            *(when(count > 0, count) for count in match_counts.values()), lit(0)
        ),
    }
    return decoded.withColumns(new_columns).drop("n_hits")


def check_layout(decoded: DataFrame) -> DataFrame:
    """Validate each download against its dataset's required layout.

    Adds ``is_usable`` and ``needed_columns``. Rejected files get a ``reason``, and usable files get
    their resolved headers in ``time_column``, ``value_column`` and ``sex_column``.
    """
    dataset = col("dataset")
    header = col("header")
    is_labour = dataset == "labour"
    is_positional = dataset == "volatility"
    headers_by_dataset = from_json(
        lit(json.dumps(REQUIRED_HEADERS)), "map<string, array<array<string>>>"
    )
    required = try_element_at(headers_by_dataset, dataset)
    reason = (
        when(col("payload_kind") == "failed", "failed_request")
        .when(col("payload_kind") == "json", "json_envelope")
        .when(col("outcome") != "ok", col("outcome"))
        .when(required.isNull(), "unknown_dataset")
        .when(is_positional & (size(header) != 2), "wrong_width")
        .when(
            ~forall(required, lambda aliases: arrays_overlap(aliases, header)),
            "missing_columns",
        )
        .when(is_labour & isnull("seasonal_column"), "no_seasonal_column")
    )

    def resolve_alias(aliases: Column) -> Column:
        return get(array_intersect(aliases, header), 0)

    is_usable = isnull("reason")
    resolved = when(
        is_usable,
        when(is_positional, header).otherwise(transform(required, resolve_alias)),
    )
    return decoded.withColumn("reason", reason).withColumns(
        {
            "is_usable": is_usable,
            "needed_columns": transform(
                required, lambda aliases: array_join(aliases, " or ")
            ),
            "time_column": get(resolved, 0),
            "value_column": get(resolved, 1),
            "sex_column": when(
                is_usable & is_labour, resolve_alias(lit(list(SEX_ALIASES)))
            ),
        }
    )
