"""Test that jobs keep broadcasts, shuffles and per-task data small as their tables grow."""

import re
from datetime import date, datetime

import pytest

from barograph.analysis import recessions, vintages
from barograph.definitions import PROVIDER_DATE_FORMATS, STRESS_INDEX
from barograph.functions.parsing import parse_date
from barograph.indicators.catalog import INFLATION, UNEMPLOYMENT
from barograph.indicators.revisions import apply_cube_revisions
from barograph.jobs import JOBS
from barograph.sources.tables import read_table
from barograph.storage import snapshots
from barograph.storage.table import StoredTable
from barograph.streaming import markets
from tests import awkward
from tests.support import assert_same_rows, month, collect_rows


@pytest.fixture
def tiny_tasks(settings):
    """Lower the target task size so that small test tables are treated as large."""
    with settings(
        {"spark.barograph.taskBytes": "500", "spark.sql.shuffle.partitions": "2"}
    ):
        yield


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def calls_of(monkeypatch):
    """Return a helper that spies on a module's named functions and records each call's first argument."""

    def spy_on(module, *names):
        first_args = []

        def make_spy(func):
            return lambda first_arg, /, *args, **kwargs: first_args.append(
                first_arg
            ) or func(first_arg, *args, **kwargs)

        for name in (name for name in names if hasattr(module, name)):
            monkeypatch.setattr(module, name, make_spy(getattr(module, name)))
        return first_args

    return spy_on


def test_recession_event_windows_are_not_broadcast(table, calls_of):
    schema = ", ".join(
        [
            "geo string",
            "date date",
            *(f"{name} double" for name in STRESS_INDEX.index_columns),
        ]
    )
    index_df = table(
        schema, [("A", month(i), 1.0 * i, 1.0 * i, 1.0 * i) for i in range(1, 9)]
    )
    recessions_df = table(
        "geo string, start_date date, end_date date",
        [("A", month(i), None) for i in (1, 4, 4)],
    )
    materialized_dfs = calls_of(recessions, "materialize", "materialize_table")
    study_df = recessions.run_event_study(index_df, recessions_df, reach=1).select(
        "offset_months", "n_events", "median_value"
    )
    assert set(collect_rows(study_df)) == {(-1, 1, 3.0), (0, 2, 2.5), (1, 2, 3.5)}
    assert "Broadcast" not in get_executed_plan(*materialized_dfs)


def test_downloaded_observations_are_not_broadcast(spark, awkward_dir, calls_of):
    materialized_dfs = calls_of(snapshots, "materialize_table")
    assert not JOBS["merge_refetched_cubes"](spark, awkward_dir).isEmpty()
    assert (
        re.search(r"\w+Join", get_executed_plan(*materialized_dfs))[0]
        == "SortMergeJoin"
    )


def test_geos_without_market_data_are_not_replicated_across_vintages(
    spark, awkward_dir, calls_of
):
    align_inputs = calls_of(vintages, "align_inner")
    JOBS["real_time_index_vintages"](spark, awkward_dir)
    market_geos = set(
        collect_rows(read_table(spark, awkward_dir, "volatility_daily").select("geo"))
    )
    assert (
        set(collect_rows(read_table(spark, awkward_dir, "labour_cube").select("geo")))
        - market_geos
    )
    assert all(
        set(collect_rows(df.select("geo.geo"))) <= market_geos
        for df in align_inputs[-1]
    )


def test_large_tables_are_read_in_small_splits_without_changing_session_config(
    spark, awkward_dir, settings
):
    baseline_df = read_table(spark, awkward_dir, "labour_cube")
    with settings({"spark.barograph.taskBytes": "100"}):
        conf_before = spark.conf.getAll
        split_df = read_table(spark, awkward_dir, "labour_cube")
        assert split_df.sparkSession is spark and spark.conf.getAll == conf_before
    assert split_df.rdd.getNumPartitions() > 20 * baseline_df.rdd.getNumPartitions()
    assert split_df.schema == baseline_df.schema and collect_rows(
        split_df
    ) == collect_rows(baseline_df)


def test_rows_of_unrevised_months_are_not_shuffled(spark, table, settings):
    ref_date_expr = (
        "date_format(add_months('2020-01-01', int(id)), 'yyyy-MM') AS ref_date"
    )
    cube_df = spark.range(500).selectExpr(
        "string(id % 2) AS geo",
        "id % 2 AS vector_id",
        ref_date_expr,
        "'1.0' AS obs_value",
    )
    schema = "geo string, vector_id bigint, date date, is_deleted boolean, value double"
    revisions_df = table(
        schema, [("0", 0, month(1), False, 2.0), ("1", 1, month(2), True, None)]
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        revised_df = apply_cube_revisions(cube_df, revisions_df)
        assert_same_rows(
            map(tuple, revised_df.collect()),
            [("0", 0, "2020-01", "2.0"), *collect_rows(cube_df)[2:]],
        )
    executed_plan = spark._jvm.PythonSQLUtils.explainString(
        revised_df._jdf.queryExecution(), "formatted"
    )
    assert (
        max(
            map(
                float,
                re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", executed_plan),
            )
        )
        < 50
    )


def get_shuffle_partition_counts(df):
    """Return the partition count of each shuffle, from last to first."""
    return [
        int(count)
        for count in re.findall(
            r"Exchange \w+partitioning\(.*, (\d+)\), [A-Z]", get_executed_plan(df)
        )
    ]


def test_quotes_are_written_with_one_shuffle_and_no_materialization(
    spark, tmp_path, calls_of
):
    job = markets.FeedHealth(spark, tmp_path / "out")
    materialized_dfs = calls_of(markets, "materialize")
    written_dfs = calls_of(job.quotes, "_change")
    for day in (3, 2):
        quote = {
            "geo": "A",
            "obs_date": "2020-01-02",
            "received_at": datetime(2020, 1, day),
        }
        for name in job.inputs:
            awkward.write_table(
                tmp_path / name / f"{day}.parquet", name, [quote, quote]
            )
        job.start(job.read_inbox(tmp_path)).awaitTermination()
    expected_counts = [
        (date(2020, 1, 2), 2, 0, 1, 1, 0),
        (date(2020, 1, 3), 2, 0, 0, 2, 0),
    ]
    assert_same_rows(
        job.result(), [(name, *row) for name in job.inputs for row in expected_counts]
    )
    assert StoredTable(spark, tmp_path / "out/quotes").read().count() == len(job.inputs)
    assert not any("texts" in df.columns for df in materialized_dfs)
    assert [
        len(re.findall("Exchange hashpartitioning.*geo#", get_executed_plan(df)))
        for df in written_dfs
    ] == [1, 1]


def test_year_first_dates_are_parsed_without_field_extraction(spark, table):
    parsed_date = parse_date("text", forms=PROVIDER_DATE_FORMATS[:2])
    strings = [
        "\t2020/02/29 23:59:59 ",
        "2020-02-29 00:00:00",
        "2021/02/29",
        "2020/02-29",
        "2020/02/29 24:00:00",
    ]
    assert (
        collect_rows(table("text string", zip(strings)).select(parsed_date))
        == [(date(2020, 2, 29),)] * 2 + [(None,)] * 3
    )
    assert (
        get_executed_plan(
            spark.range(1)
            .selectExpr("string(id) AS text")
            .select(parsed_date.alias("day"))
        ).count("trim(")
        == 2
    )


def test_unpartitioned_table_is_written_without_sort(spark, tmp_path, calls_of):
    stored_table = StoredTable(spark, tmp_path, "id bigint")
    partition_by_calls = calls_of(type(spark.range(0).write), "partitionBy")
    for n_rows in (3, 0):
        stored_table.append(spark.range(n_rows))
    assert not partition_by_calls and len(stored_table.read().inputFiles()) == 1
    assert_same_rows(StoredTable(spark, tmp_path).read(), [(0,), (1,), (2,)])
