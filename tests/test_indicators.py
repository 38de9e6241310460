"""Test indicator schema handling, scoring rules and job outputs."""

import csv
import shutil
from datetime import date
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from barograph.__main__ import main
from barograph.definitions import (
    FINANCIAL_INDEX_NAME,
    MACRO_INDEX_NAME,
    STRESS_INDEX,
    Component,
    IndexDefinition,
)
from barograph.indicators import catalog, scoring
from barograph.plain_sql import plain_sql
from barograph.plans import cubes, index, indicators
from barograph.sources.tables import read_table
from barograph.storage import outputs
from tests import awkward
from tests.support import assert_matches_sql, assert_same_rows, month, collect_rows


@pytest.fixture
def source(spark, awkward_dir):
    return lambda indicator: read_table(spark, awkward_dir, indicator.table)


@pytest.mark.parametrize(
    ("indicator", "dropped"),
    [
        (catalog.INFLATION, ["terminated_flag"]),
        (catalog.UNEMPLOYMENT, ["sex"]),
        (catalog.UNEMPLOYMENT, ["data_type"]),
        (catalog.GDP_GROWTH, ["prices"]),
        (catalog.CONFIDENCE, ["time_period"]),
        (catalog.POLICY_RATE, ["static_atable_v39079", "v39079"]),
        (catalog.YIELD_SLOPE, ["yld_2y"]),
        (catalog.VOLATILITY, ["vix"]),
    ],
)
def test_missing_column_error_lists_available_columns(source, indicator, dropped):
    with pytest.raises(ValueError, match="columns present are"):
        indicator.build(source(indicator).drop(*dropped))


def test_unknown_resampling_method_raises(source):
    with pytest.raises(ValueError, match="median"):
        catalog.VOLATILITY.build(source(catalog.VOLATILITY), how="median")


@pytest.fixture
def panel(table):
    """Return a factory for a three-month panel where each indicator is 1, 2, 3 unless overridden."""

    def build_panel(**overrides):
        values = (
            overrides.get(name, [1.0, 2.0, 3.0]) for name in catalog.PANEL_COLUMNS
        )
        schema = ", ".join(
            [
                "geo string",
                "date date",
                *(f"{name} double" for name in catalog.PANEL_COLUMNS),
            ]
        )
        return table(schema, zip("AAA", map(month, [1, 2, 3]), *values))

    return build_panel


def test_scoring_applies_signs_and_weights(panel):
    expected_indices = [
        (0.0, -0.408248, -0.163299),
        (0.0, 0.0, 0.0),
        (0.0, 0.408248, 0.163299),
    ]
    expected_rows = [
        ("A", month(month_no), *indices)
        for month_no, indices in enumerate(expected_indices, start=1)
    ]
    assert_same_rows(
        scoring.select_headline_indices(scoring.score_panel(panel())),
        expected_rows,
        1e-6,
    )


def test_null_volatility_month_contributes_to_other_component_statistics(panel):
    scored_df = scoring.score_panel(panel(vix_monthly=[1.0, None, 3.0]))
    assert scoring.select_sub_index(scored_df, MACRO_INDEX_NAME).count() == 3
    assert_same_rows(
        scoring.index_rows(scored_df).select("overall_stress_index"),
        zip([-2 / 15, 2 / 15]),
    )


def test_constant_component_nulls_only_its_own_sub_index(panel):
    scored_df = scoring.score_panel(panel(policy_rate_pct=[0.1] * 3))
    assert [
        scoring.select_sub_index(scored_df, group).count()
        for group in (MACRO_INDEX_NAME, FINANCIAL_INDEX_NAME)
    ] == [3, 0]
    assert scoring.index_rows(scored_df).isEmpty()


def test_scoring_accepts_custom_index_definition(panel):
    definition = IndexDefinition(
        "fear",
        (Component("calm", "vix_monthly", -1, "markets", "Calm"),),
        {"markets": 2.0},
    )
    scored_df = scoring.select_headline_indices(
        scoring.score_panel(panel(), definition), definition
    ).where("month(date) = 1")
    assert_same_rows(scored_df, [("A", month(1), 1.5**0.5, 6**0.5)])


def test_geo_scores_are_independent_of_other_geos_and_row_order(
    spark, awkward_dir, index_of
):
    sources = {
        name: table.where(table[0] == "Reworded").repartition(5)
        for name, table in catalog.read_sources(spark, awkward_dir).items()
    }
    single_geo_df = scoring.index_rows(
        scoring.score_panel(catalog.build_panel(sources))
    )
    assert_same_rows(
        single_geo_df, collect_rows(index_of(awkward_dir).where("geo = 'Reworded'"))
    )


def read_csv_files(csv_dir):
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            yield list(csv.reader(file))


def assert_csv_sorted(csv_dir):
    """Assert that each geo's rows are contiguous and sorted by the second column (a date or a lag)."""
    geos = []
    for header, *rows in read_csv_files(csv_dir):
        for geo, group in groupby(rows, key=lambda row: row[0]):
            sort_keys = [
                row[1] if header[1] == "date" else int(row[1]) for row in group
            ]
            assert sort_keys == sorted(sort_keys)
            geos.append(geo)
    assert geos and len(geos) == len(set(geos))


def test_geo_with_empty_selection_is_reported(spark, tmp_path):
    rows = [
        {
            "geo": "Food only",
            "ref_date": "2020-01",
            "vector_id": 1,
            "product": "Food",
            "uom": "2002=100",
            "obs_value": "1",
        }
    ]
    assert indicators.inflation_yoy(
        spark, awkward.write_tables(tmp_path, {"cpi_cube": rows}), tmp_path
    ).isEmpty()
    findings = [
        row
        for _, *rows in read_csv_files(tmp_path / "inflation_yoy_findings")
        for row in rows
    ]
    assert findings == [["Food only", "empty_selection", "", ""]]


def test_cli_filters_by_geo_and_start_date(spark, awkward_dir, tmp_path, settings):
    with settings({"spark.sql.session.timeZone": "UTC"}):
        main(
            [
                "policy_rate_monthly",
                awkward_dir,
                str(tmp_path),
                "--geo=NA",
                "--geo=Plain",
                "--start=2023-02-02",
            ]
        )
    saved_rows = [
        tuple(row[:2])
        for _, *rows in read_csv_files(tmp_path / "policy_rate_monthly")
        for row in rows
    ]
    assert_same_rows(saved_rows, [("NA", "2023-02-01"), ("Plain", "2023-02-01")])
    with pytest.raises(SystemExit):
        main(["inflation_yoy", awkward_dir, "--start=2023-02-02"])


def test_every_cube_row_is_either_typed_or_quarantined(spark, awkward_dir, tmp_path):
    for _ in range(2):
        typed_df = cubes.typed_cube_load(spark, awkward_dir, tmp_path)
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantined_rows")
    n_rows = sum(
        len(rows) for name, rows in awkward.tables().items() if name.endswith("_cube")
    )
    assert typed_df.agg(F.sum("n_rows")).first()[0] + quarantine_df.count() == n_rows
    assert {row.reason for row in quarantine_df.select("reason").collect()} == {
        "bad_month",
        "missing_value",
        "bad_value",
    }


def test_writers_never_overwrite_non_output_directories(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    with pytest.raises(FileExistsError):
        outputs.write_csv(spark.range(1), tmp_path, "notes")
    with pytest.raises(ValueError):
        outputs.write_parquet(spark.range(1), tmp_path / "notes", "..")


def list_part_files_by_output(output_dir):
    return {
        output.name: sorted(part.name for part in output.glob("part-*"))
        for output in output_dir.iterdir()
    }


def test_cli_saves_job_result(spark, awkward_dir, tmp_path, settings):
    with settings({"spark.sql.session.timeZone": "UTC"}):
        main(["freshest_price_base", awkward_dir, str(tmp_path)])
        main(["policy_rate_monthly", awkward_dir, str(tmp_path), "--keep-result"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/freshest_price_base"),
        awkward_dir,
        plain_sql("freshest_price_base"),
    )
    assert next(read_csv_files(tmp_path / "policy_rate_monthly"))[0] == [
        "geo",
        "date",
        "policy_rate_pct",
    ]
    result_df = spark.read.parquet(f"{tmp_path}/policy_rate_monthly_result")
    assert_matches_sql(result_df, awkward_dir, plain_sql("policy_rate_monthly"))


def test_published_weights_sum_to_one():
    assert sum(map(STRESS_INDEX.weight, STRESS_INDEX.components)) == pytest.approx(1.0)


def test_splicing_processes_bases_in_order_without_revisiting_skipped_bases(
    spark, tmp_path
):
    bases = {
        "lead=100": {8: 10, 9: 11},
        "skipped=100": {1: 7, 6: 7, 12: 7},
        "second=100": {6: 4, 8: 5, 9: 99, 11: 99},
        "third=100": {3: 1, 6: 2, 7: 99},
    }
    common_fields = {"geo": "A", "vector_id": 1, "product": "All-items"}
    rows = [
        common_fields
        | {
            "uom": uom,
            "ref_date": f"2020-{month_no:02}",
            "obs_value": f"{value}",
            "terminated_flag": flag,
        }
        for (uom, levels), flag in zip(bases.items(), [None, "t", "t", "t"])
        for month_no, value in levels.items()
    ]
    spliced_df = cubes.spliced_price_index(
        spark, awkward.write_tables(tmp_path, {"cpi_cube": rows})
    )
    expected = [
        (3, 4.0, "third=100"),
        (6, 8.0, "second=100"),
        (8, 10.0, "lead=100"),
        (9, 11.0, "lead=100"),
    ]
    assert_same_rows(
        spliced_df,
        [("A", month(month_no), value, uom) for month_no, value, uom in expected],
    )
