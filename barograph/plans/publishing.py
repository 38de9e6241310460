"""Helpers that write the indicators, the panel and its derived outputs to a run folder."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barograph.analysis import charts
from barograph.analysis.lead_lag import index_against_target
from barograph.analysis.quality import indicator_findings
from barograph.indicators.catalog import (
    INDICATORS,
    PANEL_COLUMNS,
    Indicator,
    IndicatorOptions,
    get_indicator_options,
)
from barograph.indicators.observations import GEO
from barograph.indicators.scoring import index_rows, score_panel
from barograph.operators.joins import align_inner
from barograph.operators.reshape import sort_by_time
from barograph.runtime import (
    submit_in_background,
    materialize,
    await_results,
    run_concurrently,
)
from barograph.sources.tables import table_path
from barograph.storage.files import Location
from barograph.storage.outputs import RunFolder

PANEL = "indicator_panel"
INDEX = "overall_index"
EXPORT = "index_export"

# Outputs derived from the scored panel. Each transform keeps a geo's rows contiguous and sorted.
SCORED_OUTPUTS = {
    PANEL: lambda scored_df: scored_df.select("geo", "date", *PANEL_COLUMNS),
    INDEX: index_rows,
    EXPORT: charts.long_export,
    "lead_lag_validation": index_against_target,
    "recession_shaded_indices": charts.shaded_indices,
    "component_contributions": charts.contributions,
}


def open_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    options: IndicatorOptions | None = None,
    resume: bool = False,
) -> RunFolder:
    """Open the output folder for a full run. It is resumable only if the source tables and options are unchanged."""
    locations = [
        Location(spark, table_path(data_dir, indicator.table))
        for indicator in INDICATORS
    ]
    source_metadata = [
        [location.path, location.size(), location.modified_at()]
        for location in locations
    ]
    return RunFolder(
        spark,
        output_dir,
        json.dumps([source_metadata, options], default=repr, sort_keys=True),
        resume,
    )


def _findings_name(indicator: Indicator) -> str:
    return f"{indicator.name}_findings"


@contextmanager
def saving_indicators(
    run: RunFolder,
    sources: Mapping[str, DataFrame],
    wanted: Sequence[Indicator] = INDICATORS,
    options: IndicatorOptions | None = None,
) -> Iterator[list[DataFrame]]:
    """Yield the requested indicators while writing pending ones and their ``<name>_findings`` in the background.

    No file is overwritten until every source has passed validation. Exiting the context waits for all writes.
    """
    read_futures = {
        indicator: submit_in_background(
            run.spark,
            partial(
                indicator.read,
                sources[indicator.table],
                **get_indicator_options(indicator, options),
            ),
        )
        for indicator in wanted
        if not (
            run.is_finished(indicator.name)
            and run.is_finished(_findings_name(indicator))
        )
    }
    write_futures = []

    def load_or_compute(indicator: Indicator) -> DataFrame:
        if indicator not in read_futures:
            return run.read(indicator.name)
        levels_df, geos_df = read_futures[indicator].result()
        monthly_df = materialize(sort_by_time(indicator.derive(levels_df), GEO))
        series_df = indicator.finish(monthly_df)
        build_findings = partial(indicator_findings, geos_df, monthly_df, series_df)
        await_results(read_futures.values())
        write_futures.append(
            submit_in_background(
                run.spark,
                partial(run.save, indicator.name, lambda: series_df, order=None),
            )
        )
        write_futures.append(
            submit_in_background(
                run.spark, partial(run.save, _findings_name(indicator), build_findings)
            )
        )
        return series_df

    try:
        yield run_concurrently(
            run.spark, (partial(load_or_compute, indicator) for indicator in wanted)
        )
    finally:
        await_results(write_futures)


def publish(
    run: RunFolder,
    sources: Mapping[str, DataFrame],
    options: IndicatorOptions | None = None,
    shared: Sequence[Indicator] = (),
) -> None:
    """Write all pending outputs, reading completed indicators from storage instead of recomputing them.

    A ``shared`` indicator is a single series built from all rows of its source and applied to every geo. Its source
    does not need a ``geo`` column, and it is written with ``geo`` set to ``all``.
    """
    sources = {
        **sources,
        **{
            indicator.table: sources[indicator.table].withColumn("geo", lit("all"))
            for indicator in shared
        },
    }
    pending_outputs = {
        name: transform
        for name, transform in SCORED_OUTPUTS.items()
        if not run.is_finished(name)
    }
    with saving_indicators(run, sources, options=options) as indicator_dfs:
        if pending_outputs:
            series_dfs = [
                df.drop("geo") if indicator in shared else df
                for indicator, df in zip(INDICATORS, indicator_dfs)
            ]
            scored_df = materialize(
                sort_by_time(score_panel(align_inner(series_dfs, GEO)), GEO)
            )
            write_tasks = (
                partial(run.save, name, partial(transform, scored_df), order=None)
                for name, transform in pending_outputs.items()
            )
            run_concurrently(run.spark, write_tasks)
