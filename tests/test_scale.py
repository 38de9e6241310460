"""Test query plan structure and the code paths used only for very large or heavily skewed data."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from barograph import runtime
from barograph.indicators import catalog, labour, scoring
from barograph.jobs import JOBS
from barograph.operators.joins import salted_join
from barograph.plans import inputs
from barograph.sources import downloads
from tests import awkward
from tests.support import assert_same_rows, collect_rows

LARGE_SCALE_CONF = {
    "spark.barograph.broadcastBytes": "-1",
    "spark.barograph.rowsPerSalt": "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|EvalPython"
)


@pytest.fixture
def plan_of(capsys, settings):
    def explain(df):
        with settings({"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def staged_plans(monkeypatch, plan_of):
    """Return a helper that captures the query plans of tables a module materializes in the shared folder."""

    def capture_plans(module):
        plans, materialize = [], module.materialize_table
        monkeypatch.setattr(
            module,
            "materialize_table",
            lambda df: plans.append(plan_of(df)) or materialize(df),
        )
        return plans

    return capture_plans


@pytest.mark.parametrize("sizes", [{}, LARGE_SCALE_CONF], ids=["small", "large"])
@pytest.mark.parametrize(
    "indicator", catalog.INDICATORS, ids=lambda indicator: indicator.name
)
def test_raw_rows_are_partially_aggregated_by_month_before_first_shuffle(
    spark, awkward_dir, plan_of, staged_plans, settings, indicator, sizes
):
    captured_plans = staged_plans(labour)
    with settings(sizes):
        final_plan = plan_of(inputs.load_indicator(spark, awkward_dir, indicator))
    (plan,) = (
        candidate
        for candidate in [*captured_plans, final_plan]
        if f"{indicator.table}.parquet" in candidate
    )
    first_shuffle, child_node = plan.rpartition("Exchange hashpartitioning")[2].split(
        "\n"
    )[:2]
    # When dates are truncated to months, Spark shows the month as a grouping expression.
    assert (
        "date#" if indicator.select else "_groupingexpression#"
    ) in first_shuffle and "partial_" in child_node
    assert (
        plan.count("FileScan") == 1
        and "obs_status" not in plan
        and "received_at" not in plan
    )
    assert not UNSCALABLE_PLAN_PATTERN.search(plan)


def test_label_filters_are_pushed_down_and_strings_are_parsed_once(
    spark, awkward_dir, plan_of
):
    plan = plan_of(inputs.load_indicator(spark, awkward_dir, catalog.INFLATION))
    assert "EqualTo(product,All-items)" in plan and "StringContains(uom,=100)" in plan
    assert plan.count("RLIKE(ref_date") == plan.count("RLIKE(obs_value") == 1


def test_alignment_and_scoring_share_one_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(scoring.score_panel(inputs.load_panel(spark, awkward_dir)))
    assert plan.count("Exchange") == plan.count(
        "Window ["
    ) == 1 and not UNSCALABLE_PLAN_PATTERN.search(plan)


def test_panel_indicators_match_under_default_and_large_scale_conf(
    spark, awkward_dir, settings
):
    sources = catalog.read_sources(spark, awkward_dir)
    with settings(LARGE_SCALE_CONF):
        large_scale_indicators = catalog.build_panel_indicators(sources)
    for name, indicator_df in catalog.build_panel_indicators(sources).items():
        assert_same_rows(large_scale_indicators[name], collect_rows(indicator_df))


def test_multi_file_payloads_are_decoded_once_without_shuffle(
    spark, tmp_path, plan_of, staged_plans, settings
):
    n_files = 2 * spark.sparkContext.defaultParallelism
    for file_index in range(n_files):
        rows = awkward.tables()["landed_files"][file_index::n_files]
        awkward.write_table(tmp_path / f"{file_index}.parquet", "landed_files", rows)
    captured_plans = staged_plans(downloads)
    with settings(LARGE_SCALE_CONF | {"spark.sql.files.maxPartitionBytes": "4m"}):
        records = downloads.cube_records(
            downloads.decode_downloads(spark.read.parquet(str(tmp_path))).chunks
        )
        plans = "".join([*captured_plans, plan_of(records)])
    assert plans.count("MapInArrow") == 1 and "Exchange" not in plans


def test_percentile_sketches_are_merged_in_two_stages(spark, awkward_dir, plan_of):
    shuffles = re.findall(
        "Exchange .*",
        plan_of(JOBS["approx_volatility_percentiles"](spark, awkward_dir)),
    )
    assert ["_lane" in shuffle for shuffle in shuffles] == [False, True]


def test_salted_join_spreads_hot_key_across_partitions(spark, settings):
    skewed_df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    with settings(LARGE_SCALE_CONF):
        joined = salted_join(skewed_df, spark.range(3000).toDF("key"), ["key"], ["id"])
        partition_sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 500


def test_output_folder_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.resolve_output_folder(
        spark
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda self, name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(spark)
