"""Select each geo's headline consumer price index."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barograph.definitions import HEADLINE_PRODUCT, INDEX_BASE_MARKER
from barograph.indicators.observations import GEO, SeriesSelection
from barograph.operators.schema import require_columns
from barograph.operators.selection import filter_active, filter_equals, freshest_variant


def filter_price_indices(cube: DataFrame) -> DataFrame:
    """Filter the price cube to index levels, excluding rates of change."""
    require_columns(
        cube, ["geo", "ref_date", "obs_value", "product", "uom", "terminated_flag"]
    )
    return cube.where(col("uom").contains(INDEX_BASE_MARKER))


def select_headline_prices(
    cube: DataFrame, product: str = HEADLINE_PRODUCT
) -> SeriesSelection:
    """Select the product's active price index, using the index base with the most recent data."""
    active_df = filter_active(
        filter_equals(filter_price_indices(cube), {"product": product})
    )
    return SeriesSelection(
        active_df,
        variant=("uom",),
        choose=partial(freshest_variant, variant="uom", keys=GEO),
    )
