"""Streaming jobs for revisions to the statistical cubes."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barograph.indicators.catalog import read_sources
from barograph.indicators.revisions import (
    LATEST_REVISION_AGGREGATION,
    parse_revisions,
    find_invalid_date_revisions,
)
from barograph.runtime import materialize, run_concurrently
from barograph.storage.cubes import REVISION_SCHEMA, IndexStore
from barograph.storage.table import BY_PERIOD, StoredTable
from barograph.streaming.job import SCHEMAS, StreamJob


class RevisionUpsert(StreamJob):
    """Upserts the latest revision of each observation, tracking revision IDs to deduplicate redeliveries."""

    inputs = ("cube_revisions",)

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.latest = StoredTable(
            spark,
            f"{self.folder}/latest",
            f"{REVISION_SCHEMA}, n_revisions bigint",
            BY_PERIOD,
        )
        self.seen = StoredTable(
            spark,
            f"{self.folder}/revisions_seen",
            "revision_id bigint, date date",
            BY_PERIOD,
        )
        self.quarantine = StoredTable(
            spark,
            f"{self.folder}/quarantine",
            f"{SCHEMAS['cube_revisions']}, reason string",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.seen.has_applied(batch_id):
            return
        incoming = parse_revisions(batch)
        new_revisions = materialize(
            incoming.distinct().join(
                self.seen.read(near=incoming), "revision_id", "left_anti"
            )
        )
        merge_spec = replace(LATEST_REVISION_AGGREGATION, summed=["n_revisions"])
        writes = [
            lambda: self.latest.merge(
                new_revisions.withColumn("n_revisions", lit(1)), merge_spec, batch_id
            ),
            lambda: self.quarantine.append(
                find_invalid_date_revisions(batch), batch_id
            ),
        ]
        run_concurrently(self.spark, writes)
        self.seen.append(new_revisions, batch_id)

    def result(self) -> DataFrame:
        return self.latest.read()


class IndexRefresh(StreamJob):
    """Publishes the unrevised index, then recomputes it for the geos affected by each batch of revisions."""

    inputs = ("cube_revisions",)

    def __init__(
        self, spark: SparkSession, folder: str | None, sources: Mapping[str, DataFrame]
    ):
        super().__init__(spark, folder)
        self.store = IndexStore(spark, self.folder, sources)
        self.store.publish_unrevised()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.store.refresh(batch, batch_id)

    def result(self) -> DataFrame:
        return self.store.index.read()


def stream_revision_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest revision of each observation from a stream with redeliveries and late releases."""
    return RevisionUpsert(spark, output_dir).backfill(data_dir)


def stream_index_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the published stress indices as revisions arrive."""
    return IndexRefresh(spark, output_dir, read_sources(spark, data_dir)).backfill(
        data_dir
    )
