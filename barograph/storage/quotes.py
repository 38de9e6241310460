"""Storage for current daily quotes, with upserts for late-arriving data and corrections."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from barograph.indicators.markets import unpivot_quotes, find_invalid_date_rows
from barograph.operators.folding import MergeSpec
from barograph.runtime import run_concurrently
from barograph.storage.table import BY_PERIOD, StoredTable, add_new_rows

_LATEST_QUOTE_FOLD = MergeSpec(
    ["geo", "series_name", "date"], latest=["received_at", "value"]
)


class QuoteStore:
    """Stores the latest received valid value per geo, series and day in ``quotes``, breaking ties by highest value.

    Upserts are idempotent and independent of batch order. Rows with an invalid date are written to
    ``quarantined_quotes``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        schema = "geo string, series_name string, date date, value double, received_at timestamp_ntz"
        self.quotes = StoredTable(spark, f"{folder}/quotes", schema, BY_PERIOD)

    def upsert(self, feeds: Mapping[str, DataFrame]) -> None:
        """Upsert one batch of raw rows, keyed by feed name."""
        writes = [
            lambda: self.quotes.merge(
                unpivot_quotes(feeds, "received_at"), _LATEST_QUOTE_FOLD
            ),
            lambda: add_new_rows(
                find_invalid_date_rows(feeds), f"{self.folder}/quarantined_quotes"
            ),
        ]
        run_concurrently(self.spark, writes)
