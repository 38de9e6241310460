"""Small synthetic cases with hand-computed results, for jobs otherwise checked only against their reference SQL."""

from datetime import date, datetime

import pytest

from barograph.analysis import components, labour, markets, quality, recessions, stress
from barograph.definitions import (
    FINANCIAL_INDEX_NAME,
    MACRO_INDEX_NAME,
    OVERALL_INDEX_NAME,
    PROVIDER_DATE_FORMATS,
    STRESS_INDEX,
)
from barograph.functions.parsing import parse_date
from barograph.indicators.catalog import PANEL_COLUMNS
from barograph.indicators.observations import build_cube_observations
from barograph.indicators.revisions import build_vintage_history
from barograph.streaming.job import SCHEMAS
from barograph.streaming.markets import stream_feed_health
from tests import awkward
from tests.support import assert_same_rows, month

CUBE_SCHEMA = "geo string, vector_id bigint, ref_date string, obs_value string"
RECESSIONS_SCHEMA = "recession_id bigint, geo string, start_date date, end_date date"


@pytest.fixture
def index(table):
    """Return a factory that builds a stress index DataFrame from values keyed by geo and month.

    Z-scores default to 0. Both sub-indices are derived from the overall index value.
    """

    def build_index(values_by_geo, **z_scores):
        schema = ", ".join(
            [
                "geo string",
                "date date",
                *(f"{name} double" for name in STRESS_INDEX.columns),
            ]
        )
        rows = (
            (
                geo,
                month(m),
                z_scores
                | {
                    OVERALL_INDEX_NAME: value,
                    MACRO_INDEX_NAME: 2 * value,
                    FINANCIAL_INDEX_NAME: -value / 2,
                },
            )
            for geo, values_by_month in values_by_geo.items()
            for m, value in values_by_month.items()
        )
        return table(
            schema,
            [
                (*key, *(float(row.get(c, 0)) for c in STRESS_INDEX.columns))
                for *key, row in rows
            ],
        )

    return build_index


def test_summarises_stress_during_and_before_recessions(table, index):
    index_df = index({"A": {1: 3, 2: 1, 3: 1.5, 13: 2, 14: 4, 15: 1, 16: 4, 17: 9}})
    periods = [
        (1, "A", month(14), month(16)),
        (2, "A", month(17), None),
        (3, "B", month(1), None),
    ]
    summary = recessions.summarise_stress_by_recession(
        index_df, table(RECESSIONS_SCHEMA, [*periods, (4, "A", month(3), month(2))])
    )
    assert_same_rows(
        summary,
        [
            (1, "A", 3, 3.0, 4.0, month(14), 11),
            (2, "A", 1, 9.0, 9.0, month(17), 4),
            (3, "B", 0, *[None] * 4),
        ],
    )


def test_event_study_aggregates_by_offset_from_recession_start(table, index):
    index_df = index({"A": {4: 1, 9: 2}, "B": {2: 6}})
    starts = [
        ("A", month(3)),
        ("A", date(2020, 3, 20)),
        ("A", month(8)),
        ("B", month(1)),
    ]
    study = recessions.run_event_study(
        index_df,
        table(RECESSIONS_SCHEMA, [(n, *start, None) for n, start in enumerate(starts)]),
    )
    assert study.count() == 147
    assert_same_rows(
        study.where(
            f"series = '{OVERALL_INDEX_NAME}' AND offset_months IN (-4, 0, 1)"
        ).drop("series"),
        [
            (-4, 1, 1.0, 1.0, 0.0),
            (0, 0, None, None, None),
            (1, 3, 3.0, 2.0, (14 / 3) ** 0.5),
        ],
    )


def test_stress_episodes_end_at_threshold_or_gap(index):
    assert_same_rows(
        stress.find_stress_episodes(
            index({"A": {1: 2, 2: 3, 3: 3, 4: 1, 5: 1.5, 7: 4}})
        ),
        [
            ("A", month(1), month(3), 3, month(2), 3.0, False),
            ("A", month(5), month(5), 1, month(5), 1.5, False),
            ("A", month(7), month(7), 1, month(7), 4.0, True),
        ],
    )


def test_ranks_most_stressed_geos_with_top_weighted_component(index):
    index_df = index(
        {"b": {1: 2}, "C": {1: 2}, "a": {1: 1}}, z_gdp_stress=1.0, z_vix_stress=1.1
    )
    expected = [
        (month(1), "C", 1, 2.0, "gdp_stress", 3),
        (month(1), "b", 2, 2.0, "gdp_stress", 3),
    ]
    assert_same_rows(stress.rank_most_stressed_geos(index_df, k=2), expected)


def test_bloc_averages_are_weighted_by_population(table, index):
    areas = [("A", "N", 1), ("B", "N", 3), ("C", None, 4), ("D", "N", 0), ("E", "N", 9)]
    index_df = index({"A": {1: 4}, "B": {1: 0}, "C": {1: 2}, "D": {1: 99}})
    assert_same_rows(
        stress.compute_bloc_averages(
            index_df, table("geo string, bloc string, population bigint", areas)
        ),
        [
            ("bloc", "N", month(1), 2, 4, 1.0, 4.0),
            ("world", "all", month(1), 3, 8, 1.5, 4.0),
        ],
    )


def test_seasonal_adjustment_removes_january_peak_from_linear_trend(table):
    values = {m: m + 12.0 * (m % 12 == 1) for m in range(1, 25)}
    rows = [
        ("A", 1, f"{month(m):%Y-%m}", f"{value}", "unadjusted")
        for m, value in values.items()
    ]
    assert_same_rows(
        labour.seasonal_adjustment(table(f"{CUBE_SCHEMA}, data_type string", rows)),
        [
            (
                "A",
                1,
                month(m),
                value,
                m + 1.0 if 7 <= m <= 18 else None,
                11.0 if m % 12 == 1 else -1.0,
                m + 1.0,
            )
            for m, value in values.items()
        ],
    )


def test_suppressed_months_count_as_gaps_except_at_series_boundaries(table):
    raw_values = {
        "2019-10": "..",
        "2019-11": "1",
        "2020-01": "x",
        "2020-02": "1",
        "2020-03": "1",
        "2020-05": "1",
    }
    gaps = quality.find_series_gaps(
        {"cpi": table(CUBE_SCHEMA, [("A", 1, *obs) for obs in raw_values.items()])}
    )
    assert_same_rows(
        gaps,
        [
            ("cpi", "A", 1, month(0), month(1), 2),
            ("cpi", "A", 1, month(4), month(4), 1),
        ],
    )


def test_vintage_history_orders_by_release_and_keeps_highest_revision_id(table):
    may = datetime(2024, 5, 1)
    june = datetime(2024, 6, 1)
    changes = [
        (7, True, "9", june),
        (9, False, "3", may),
        (8, False, "2", may),
        (9, False, "3", may),
    ]
    revisions = [
        (revision_id, "cpi", "A", 1, "2020-01", *change, june, None)
        for revision_id, *change in changes
    ]
    observations = build_cube_observations(
        {"cpi": table(CUBE_SCHEMA, [("A", 1, "2020-01", "1")])}
    )
    history = build_vintage_history(
        observations, table(SCHEMAS["cube_revisions"], revisions)
    )
    versions = [(1, 1.0, None, may), (2, 3.0, may, june), (3, None, june, None)]
    assert_same_rows(
        history, [("cpi", "A", 1, month(1), *version) for version in versions]
    )


def test_variant_scores_skip_missing_indicators_but_are_null_for_missing_groups(table):
    schema = ", ".join(
        ["geo string", "date date", *(f"{name} double" for name in PANEL_COLUMNS)]
    )
    panel = table(schema, [("A", month(m), *[5.0] * 6, 10.0 * m) for m in (1, 2)])
    specs = table(
        "spec_name string, group_name string, group_weight double, indicator_name string, direction int",
        [
            ("calm", "g", 3.0, "vix_monthly", -1),
            ("calm", "g", 3.0, "policy_rate_pct", 1),
            ("void", "g", 1.0, "vix_monthly", 1),
            ("void", "h", 1.0, "unknown", 1),
        ],
    )
    scores_by_spec = {"calm": (3.0, -3.0), "void": (None, None)}
    expected = [
        (name, "A", month(m), scores[m - 1], 1)
        for name, scores in scores_by_spec.items()
        for m in (1, 2)
    ]
    assert_same_rows(components.score_variants(panel, specs), expected)


def test_rate_changes_use_highest_quote_per_day(table):
    quotes = [(-360, "9"), (0, "1"), (1, "1.0"), (2, "1"), (2, "2"), (3, "0.5")]
    rows = [("A", f"{month(m)}", rate) for m, rate in quotes]
    changes = markets.find_rate_changes(
        table("geo string, obs_date string, static_atable_v39079 string", rows)
    )
    assert_same_rows(
        changes,
        [("A", month(2), 1.0, 2.0, 1.0, 29), ("A", month(3), 2.0, 0.5, -1.5, None)],
    )


def test_inversion_period_ends_only_on_non_inverted_quote(table):
    quotes = [
        (1, "2", "1"),
        (2, "0", None),
        (5, "4", "1"),
        (5, "3", "9"),
        (6, "1", "1"),
        (7, "1", "0.5"),
    ]
    yields_df = table(
        SCHEMAS["yields_daily"],
        [("A", f"{month(m)}", *yields, None) for m, *yields in quotes],
    )
    expected = [
        ("A", month(1), month(5), 2, -3.0, False),
        ("A", month(7), month(7), 1, -0.5, True),
    ]
    assert_same_rows(markets.find_inversion_periods(yields_df), expected)


def test_feed_health_distinguishes_new_duplicate_late_and_undated_rows(spark, tmp_path):
    obs_date = "2020-01-01"
    arrivals = [
        (1, obs_date, "1"),
        (1, obs_date, "1"),
        (1, "n.d.", "1"),
        (2, obs_date, "1"),
        (2, obs_date, "1.0"),
    ]
    rows = [
        {"geo": "A", "received_at": datetime(2020, 1, n), "obs_date": day, "vix": vix}
        for n, day, vix in arrivals
    ]
    folder = awkward.write_tables(
        tmp_path,
        {"volatility_daily": rows[::-1], "policy_daily": [], "yields_daily": []},
    )
    assert_same_rows(
        stream_feed_health(spark, folder).drop("feed"),
        [(date(2020, 1, 1), 3, 1, 1, 1, 0), (date(2020, 1, 2), 2, 0, 1, 1, 1)],
    )


def test_parse_date_uses_first_format_that_yields_valid_date(table):
    cases = {
        " 2015-03-04 23:59:59\n": date(2015, 3, 4),
        "2015/03/04": date(2015, 3, 4),
        "03/04/2015": date(2015, 3, 4),
        "17/03/2015 00:00:00": date(2015, 3, 17),
        **dict.fromkeys(
            [
                "2015-03-04 24:00:00",
                "2015-03-04T00:00:00",
                "3/4/2015",
                "30/02/2015",
                "01/01/0000",
                None,
            ]
        ),
    }
    parsed = table("text string", zip(cases)).withColumn(
        "day", parse_date("text", forms=PROVIDER_DATE_FORMATS)
    )
    assert_same_rows(parsed, cases.items())
    with pytest.raises(ValueError, match="MM/yyyy"):
        parse_date("text", forms=["MM/yyyy"])
