"""Jobs that update stored data when publishers revise, withdraw or republish it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barograph.analysis.vintages import build_index_vintages
from barograph.definitions import OVERALL_INDEX_NAME
from barograph.indicators.catalog import read_sources
from barograph.indicators.observations import build_cube_observations
from barograph.indicators.revisions import build_vintage_history
from barograph.runtime import resolve_output_folder
from barograph.sources.landing import read_downloads
from barograph.sources.layouts import CUBE_DATASETS
from barograph.sources.tables import read_cubes, read_table
from barograph.storage.cubes import IndexStore, ObservationStore
from barograph.storage.outputs import write_parquet
from barograph.storage.snapshots import SnapshotStore


def merge_cube_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge revisions, new months and withdrawals into the stored cube observations and return the result.

    The first run on an ``output_dir`` performs the initial load of the cubes; later runs only merge revisions.
    """
    store = ObservationStore(spark, resolve_output_folder(spark, output_dir))
    store.start_from(read_cubes(spark, data_dir))
    store.merge(read_table(spark, data_dir, "cube_revisions"))
    return store.read()


def cube_vintage_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each observation with its validity interval (SCD Type 2) for point-in-time queries."""
    observations_df = build_cube_observations(read_cubes(spark, data_dir))
    history_df = build_vintage_history(
        observations_df, read_table(spark, data_dir, "cube_revisions")
    )
    return write_parquet(
        history_df, resolve_output_folder(spark, output_dir), "vintages"
    )


def refresh_index_after_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored index for geos with revisions and return each month's original and current values."""
    store = IndexStore(
        spark, resolve_output_folder(spark, output_dir), read_sources(spark, data_dir)
    )
    store.publish_unrevised()
    store.refresh(read_table(spark, data_dir, "cube_revisions"))
    original_df = store.first_index.read().select(
        "geo", "date", col(OVERALL_INDEX_NAME).alias("old_index")
    )
    current_df = store.index.read().select(
        "geo", "date", col(OVERALL_INDEX_NAME).alias("new_index")
    )
    return original_df.join(current_df, ["geo", "date"], "full")


def real_time_index_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the index history as of each month end, with each value's revision since its first vintage."""
    return build_index_vintages(
        read_sources(spark, data_dir), read_table(spark, data_dir, "cube_revisions")
    )


def merge_refetched_cubes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the latest usable snapshot of each cube and log each download's inserts, updates and deletes."""
    store = SnapshotStore(spark, resolve_output_folder(spark, output_dir))
    store.apply(
        read_downloads(spark, data_dir).where(col("dataset").isin(*CUBE_DATASETS))
    )
    return store.log.read()
