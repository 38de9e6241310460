"""Per-key aggregations that are associative and commutative, so they can be applied incrementally."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


@dataclass(frozen=True)
class MergeSpec:
    """Per-column aggregation rules for merging rows by key. Plain data, so it can be stored with a table.

    The ``latest`` columns all come from the same row: the maximum when ordered by those columns.
    """

    keys: Sequence[str]
    summed: Sequence[str] = ()
    greatest: Sequence[str] = ()
    least: Sequence[str] = ()
    latest: Sequence[str] = ()

    def __call__(self, df: DataFrame) -> DataFrame:
        aggregations = (
            (F.sum, self.summed),
            (F.max, self.greatest),
            (F.min, self.least),
        )
        return df.groupBy(*self.keys).agg(
            *(F.max(struct(*self.latest))[name].alias(name) for name in self.latest),
            *(
                agg_func(name).alias(name)
                for agg_func, names in aggregations
                for name in names
            ),
        )
