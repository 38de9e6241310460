"""Storage for cube observations, updated by revisions or full downloads, and for the index derived from them."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from barograph.definitions import STRESS_INDEX
from barograph.indicators import revisions as revising
from barograph.indicators.catalog import (
    INDICATORS,
    UNEMPLOYMENT,
    build_indicators,
    build_panel_indicators,
)
from barograph.indicators.observations import GEO, build_cube_observations
from barograph.indicators.revisions import (
    OBSERVATION_KEY,
    REVISABLE_INDICATORS,
    LATEST_REVISION_AGGREGATION,
    parse_revisions,
    find_invalid_date_revisions,
)
from barograph.indicators.scoring import select_headline_indices, score_panel
from barograph.operators.joins import Lookup, align_inner
from barograph.runtime import materialize, run_concurrently
from barograph.storage.table import BY_GEO, BY_PERIOD, StoredTable, add_new_rows

REVISION_SCHEMA = (
    "cube_name string, geo string, vector_id bigint, date date, "
    "revision_id bigint, released_at timestamp_ntz, is_deleted boolean, value double"
)

_NON_REVISABLE_INDICATORS = [
    indicator
    for indicator in INDICATORS
    if indicator not in REVISABLE_INDICATORS.values()
]


class ObservationStore:
    """Stores cube observations and applies revisions, regardless of batching or arrival order.

    A deleted observation is kept as a tombstone with a null value, so an older revision cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.table = StoredTable(
            spark, f"{folder}/observations", REVISION_SCHEMA, BY_PERIOD
        )

    def start_from(self, cubes: Mapping[str, DataFrame]) -> None:
        """Initialize the table from the originally published cubes, unless it already exists."""
        if not self.table.exists:
            self.table.append(
                build_cube_observations(cubes, by_time=True), is_placed=True
            )

    def merge(self, revisions: DataFrame) -> None:
        """Upsert a batch of raw revisions. Those with an invalid month go to ``quarantined_revisions``."""
        writes = [
            lambda: self.table.merge(
                parse_revisions(revisions), LATEST_REVISION_AGGREGATION
            ),
            lambda: add_new_rows(
                find_invalid_date_revisions(revisions),
                f"{self.folder}/quarantined_revisions",
                ["revision_id"],
            ),
        ]
        run_concurrently(self.spark, writes)

    def read(self) -> DataFrame:
        """Return the current non-null observations, each with the ``revision_id`` that set it, if any."""
        return (
            self.table.read()
            .where(isnotnull("value"))
            .select(*OBSERVATION_KEY, "value", "revision_id")
        )


def _monthly_schema(value_columns: Iterable[str]) -> str:
    return ", ".join(
        ["geo string", "date date", *(f"{name} double" for name in value_columns)]
    )


class IndexStore:
    """Stores the published indices and refreshes them incrementally from revisions to static source tables.

    Revising one month changes a geo's means and standard deviations, and therefore its whole history. A refresh
    rescores only the geos in the batch, applying all their revisions to date. It reads only those geos' buckets
    of the precomputed tables: the cubes' candidate rows and the non-revisable indicators. All geos are rescored
    only if revisions change which column supplies the seasonal label.
    """

    def __init__(
        self, spark: SparkSession, folder: str, sources: Mapping[str, DataFrame]
    ):
        self.spark, self.sources = spark, sources
        schema = _monthly_schema(STRESS_INDEX.index_columns)
        self.index = StoredTable(spark, f"{folder}/index", schema, BY_GEO)
        self.first_index = StoredTable(spark, f"{folder}/first_index", schema)
        self.revisions = StoredTable(
            spark, f"{folder}/winning_revisions", REVISION_SCHEMA, BY_GEO
        )
        schema = _monthly_schema(
            indicator.column for indicator in _NON_REVISABLE_INDICATORS
        )
        self.unrevised = StoredTable(
            spark, f"{folder}/unrevised_indicators", schema, BY_GEO
        )
        schema = "cube_name string, geo string, vector_id bigint, date date, seasonal_column string"
        self.witnesses = StoredTable(spark, f"{folder}/seasonal_witnesses", schema)
        self._candidate_rows = revising.get_candidate_rows(sources)
        self.candidates = {
            name: StoredTable(spark, f"{folder}/{name}_candidates", df.schema, BY_GEO)
            for name, df in self._candidate_rows.items()
        }

    def publish_unrevised(self) -> None:
        """Write the index for the original tables, an immutable baseline copy, and the inputs for later refreshes.

        The index is built from the stored candidates, which avoids aggregating cubes for geos that cannot be scored.
        """
        if self.index.exists:
            return
        unrevised = materialize(
            align_inner(
                list(
                    build_panel_indicators(
                        self.sources, wanted=_NON_REVISABLE_INDICATORS
                    ).values()
                ),
                GEO,
            )
        )
        scorable_geos = Lookup(unrevised.select("geo").distinct(), GEO)
        initial_data = {
            self.unrevised: unrevised,
            self.witnesses: revising.sample_seasonal_observations(
                self.sources[UNEMPLOYMENT.table]
            ),
            **{
                self.candidates[name]: scorable_geos.join(df, "left_semi")
                for name, df in self._candidate_rows.items()
            },
        }
        run_concurrently(
            self.spark,
            [
                partial(table.append, df)
                for table, df in initial_data.items()
                if not table.exists
            ],
        )

        cubes = {
            indicator.table: self.candidates[name].read()
            for name, indicator in REVISABLE_INDICATORS.items()
        }
        options = {
            UNEMPLOYMENT.name: {
                "seasonal_column": self.witnesses.read().first().seasonal_column
            }
        }
        indicators = build_indicators(
            cubes, options, list(REVISABLE_INDICATORS.values())
        )
        index = materialize(
            select_headline_indices(
                score_panel(align_inner([*indicators.values(), unrevised], GEO))
            )
        )
        if not self.first_index.exists:
            self.first_index.append(index)
        self.index.append(index)

    def _seasonal_columns(self) -> tuple[str, str]:
        """Return the seasonal column used for the stored index, and the one that applies after all revisions."""
        sample = self.witnesses.read()
        confirmed = revising.confirm_seasonal_column(
            sample, self.revisions.read(near=sample)
        )
        current = confirmed or revising.find_revised_seasonal_column(
            self.sources[UNEMPLOYMENT.table], self.revisions.read()
        )
        return self.index.note or confirmed or sample.first().seasonal_column, current

    def rescore(self, geos: Lookup, seasonal_column: str) -> DataFrame:
        """Recompute the full index history of ``geos``, including label selection, growth rates and moments."""

        def read_for_geos(table: StoredTable) -> DataFrame:
            return geos.join(table.read(near=geos.table), "left_semi")

        tables = [self.revisions, self.unrevised, *self.candidates.values()]
        latest_revisions, unrevised, *cubes = run_concurrently(
            self.spark, (partial(read_for_geos, table) for table in tables)
        )
        revised = revising.build_revised_indicators(
            dict(zip(self.candidates, cubes)),
            materialize(latest_revisions),
            seasonal_column,
        )
        return select_headline_indices(
            score_panel(align_inner([*revised, unrevised], GEO))
        )

    def refresh(self, revisions: DataFrame, batch_id: int | None = None) -> None:
        """Replace the index history of every geo in a batch of raw revisions. This is idempotent."""
        if self.index.has_applied(batch_id):
            return
        parsed_revisions = parse_revisions(revisions)
        self.revisions.merge(parsed_revisions, LATEST_REVISION_AGGREGATION, batch_id)
        previous_column, current_column = self._seasonal_columns()
        affected = (
            parsed_revisions
            if current_column == previous_column
            else self.unrevised.read()
        )
        geos = Lookup(affected.select("geo").distinct(), GEO)
        self.index.replace(
            geos.table,
            self.rescore(geos, current_column),
            batch_id,
            note=current_column,
        )
