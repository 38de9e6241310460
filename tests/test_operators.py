"""Test operators against small hand-checked inputs or brute-force reference results."""

import random
import statistics
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr

from barograph.definitions import CHART_RECESSIONS, LabelRule
from barograph.operators import (
    batched,
    correlation,
    graph,
    intervals,
    joins,
    ranking,
    resample,
    reshape,
    schema,
    selection,
    timeseries,
)
from tests.support import assert_same_rows, month, collect_rows


@pytest.fixture
def series(table):
    """Return a factory that builds a single unkeyed time series from a {month number: value} mapping."""
    return lambda values: table(
        "date date, v double", [(month(m), value) for m, value in values.items()]
    )


def test_validation_errors_list_missing_and_available_columns(series):
    with pytest.raises(ValueError, match=r"\['geo'\].*\['date', 'v'\]"):
        schema.require_columns(series({}), ["geo", "v"])
    with pytest.raises(ValueError, match=r"\['Sex', 'Gender'\].*\['date', 'v'\]"):
        schema.resolve_column(series({}), ["Sex", "Gender"], "sex")
    with pytest.raises(ValueError, match="nothing here"):
        schema.require_nonempty(series({}), "nothing here")


def test_resolve_column_uses_first_existing_alias_even_if_null(table):
    rates = table("`b.2` string, `a.1` string", [("2", None)])
    assert collect_rows(
        schema.resolve_column(rates, ["absent", "a.1", "b.2"], "rate").select("rate")
    ) == [(None,)]


def test_content_detection_respects_case_and_candidate_order(table):
    labels = table(
        "c string, b string, a string",
        [("Adjusted", "x", "not adjusted"), (None, "Adjusted", None)],
    )
    assert (
        schema.detect_column_by_content(labels, ["absent", "a", "b", "c"], "Adjusted")
        == "b"
    )
    with pytest.raises(ValueError, match="None of"):
        schema.detect_column_by_content(labels, ["a"], "Adjusted")


def test_optional_filters_skip_missing_columns_and_empty_labels(table):
    df = table("a string, b string", [("M", "Chained"), ("m", "chained"), ("M", None)])
    filtered = selection.filter_optional(
        df, equals={"a": "M", "b": "", "c": "X"}, contains={"b": "CHAIN", "d": "x"}
    )
    assert collect_rows(filtered) == [("M", "Chained")]


def test_pick_labels_ranks_by_preference_then_frequency_then_sort_order(table):
    rows = [
        ("A", "Value"),
        ("A", "Value"),
        ("A", "Estimate"),
        ("B", "Total B"),
        ("B", "Total A"),
        ("B", None),
    ]
    rows += [("C", "Total A"), ("C", "total z"), ("C", "total z"), ("D", "other")]
    rules = {
        "label": LabelRule(preferred=("Estimate", "Value"), phrases=("total",)),
        "absent": LabelRule(("x",)),
    }
    selected = selection.pick_labels(
        table("g string, label string", rows), rules, ["g"]
    )
    expected = [
        ("A", "Estimate", None, 3),
        ("B", "Total A", None, 3),
        ("C", "total z", None, 3),
        ("D", None, None, 1),
    ]
    assert_same_rows(selected, expected)


def test_fallback_tier_is_selected_per_entity(table):
    df = table(
        "g string, kind string",
        [("A", "adjusted"), ("A", "raw"), ("B", "raw"), ("C", None)],
    )
    tiers = {"best": expr("kind = 'adjusted'"), "second": expr("kind IS NOT NULL")}
    assert_same_rows(
        selection.filter_fallback(df, tiers, ["g"]),
        [("A", "adjusted", "best"), ("B", "raw", "second")],
    )


def test_freshest_variant_prefers_recency_over_history_length(table):
    rows = [("1992", month(m)) for m in range(-23, 1)]
    rows += [(base, month(m)) for base in ("2002", "2012") for m in (2, 3)]
    selected = selection.freshest_variant(
        table("base string, date date", rows), "base", []
    )
    assert_same_rows(selected, [("2002", month(2)), ("2002", month(3))])


def test_resampling_with_and_without_empty_months(table):
    quotes = [
        (date(2020, 1, 2), 40.0),
        (date(2020, 1, 30), 20.0),
        (date(2020, 1, 30), 15.0),
        (date(2020, 1, 31), None),
    ]
    daily = table("date date, v double", [*quotes, (date(2020, 3, 2), 30.0)])
    assert_same_rows(
        resample.month_end_last(daily, "v", []), [(month(1), 20.0), (month(3), 30.0)]
    )
    assert_same_rows(
        resample.resample_last(daily, "v", []),
        [(month(1), 20.0), (month(2), None), (month(3), 30.0)],
    )
    assert_same_rows(
        resample.resample_mean(daily, "v", []),
        [(month(1), 25.0), (month(2), None), (month(3), 30.0)],
    )


def test_resample_mean_of_constant_series_is_exact(table):
    daily = table(
        "date date, v double",
        [(date(2020, m, day), 0.1) for m in range(1, 13) for day in range(1, m + 2)],
    )
    assert {
        value for _, value in collect_rows(resample.resample_mean(daily, "v", []))
    } == {0.1}


def test_aligned_month_end_values_come_from_same_row(table):
    rows = [
        (date(2020, 1, 30), 1.0, 2.5),
        (date(2020, 1, 30), 0.9, 9.0),
        (date(2020, 1, 31), 1.2, None),
    ]
    month_end = resample.month_end_aligned(
        table("date date, `y.2` double, `y.10` double", rows), ["y.2", "y.10"], []
    )
    assert collect_rows(month_end) == [(month(1), 1.0, 2.5)]


def test_pct_change_by_rows_spans_gaps_and_skips_zero_denominator(series):
    levels = series({1: 100.0, 2: 110.0, 4: 121.0, 5: 0.0, 6: 5.0})
    assert_same_rows(
        timeseries.pct_change(levels, "v", 1, []),
        [(month(2), 10.0), (month(4), 10.0), (month(5), -100.0)],
    )
    assert_same_rows(
        timeseries.pct_change(levels, "v", 1, [], by="calendar"),
        [(month(2), 10.0), (month(5), -100.0)],
    )
    with pytest.raises(ValueError):
        timeseries.shift("v", 1, [], by="weeks")


def test_zscore_uses_population_stddev(series):
    scores = timeseries.zscore(
        series({1: 1.0, 2: 2.0, 3: 3.0, 4: None}), ["v"], []
    ).select("z_v")
    assert_same_rows(scores, zip([-(1.5**0.5), 0.0, 1.5**0.5, None]))
    assert (
        timeseries.zscore(series(dict.fromkeys(range(99), 0.1)), ["v"], [])
        .where("z_v IS NOT NULL")
        .isEmpty()
    )


def test_positive_lag_means_first_series_leads(table):
    rows = zip(
        map(month, [1, 2, 3, 7, 9]),
        [1.0, 3.0, 2.0, 5.0, 4.0],
        [9.0, 1.0, 3.0, 2.0, 5.0],
    )
    result = correlation.cross_correlation(
        table("date date, x double, y double", rows), ["x"], "y", [], 5
    )
    expected = [
        None,
        None,
        1.0,
        -0.995871,
        -0.035921,
        -0.6,
        1.0,
        -0.327327,
        1.0,
        None,
        None,
    ]
    assert_same_rows(
        result,
        [
            ("x", lag, 5 - abs(lag), value)
            for lag, value in enumerate(expected, start=-5)
        ],
        1e-6,
    )


def test_align_inner_keeps_null_values_and_drops_unmatched_rows(series):
    left = series({1: 1.0, 2: None, 3: 3.0})
    right = series({2: 5.0, 3: 6.0, 4: 7.0}).withColumnRenamed("v", "w")
    assert_same_rows(
        joins.align_inner([left, right], []),
        [(month(2), None, 5.0), (month(3), 3.0, 6.0)],
    )


def test_asof_join_never_looks_ahead(series):
    joined = joins.asof_join(
        series({1: 1.0, 2: 2.0, 4: 4.0}),
        series({2: 20.0, 5: 50.0}).toDF("date", "w"),
        [],
        "since",
    )
    assert_same_rows(
        joined,
        [
            (month(1), 1.0, None, None),
            (month(2), 2.0, month(2), 20.0),
            (month(4), 4.0, month(2), 20.0),
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join_with_and_without_broadcast(table, settings, how):
    df = table(
        "k string, n int",
        [(key, n) for n in range(40) for key in ("hot", f"k{n}")]
        + [(None, 1), ("hot", None)],
    )
    lookup_df = table(
        "k string, v int", [("hot", 1), ("hot", 2), ("k3", 3), ("unused", 4), (None, 5)]
    )
    small_lookup = joins.Lookup(lookup_df, ["k"])
    with settings(
        {"spark.barograph.broadcastBytes": "10", "spark.barograph.rowsPerSalt": "5"}
    ):
        large_lookup = joins.Lookup(lookup_df, ["k"])
        assert small_lookup.is_small and not large_lookup.is_small
        for lookup in (large_lookup, small_lookup):
            assert_same_rows(
                lookup.join(df, how), collect_rows(df.join(lookup_df, "k", how))
            )


def test_tag_intervals_includes_both_endpoints(series):
    tagged = intervals.tag_intervals(
        series(dict.fromkeys(range(2, 6), 0.0)), CHART_RECESSIONS, "start"
    ).drop("v")
    assert_same_rows(
        tagged,
        [
            (month(2), None),
            (month(3), month(3)),
            (month(4), month(3)),
            (month(5), None),
        ],
    )


def test_mark_covered_handles_nested_and_open_ended_intervals_without_duplicates(table):
    df = table(
        "g string, date date",
        [("A", month(m)) for m in range(1, 9)] + [("B", month(1))],
    )
    periods = [
        ("A", month(2), month(5)),
        ("A", month(3), month(3)),
        ("A", month(3), month(3)),
        ("A", month(7), None),
    ]
    covered = intervals.mark_covered(
        df, table("g string, start_date date, end_date date", periods), ["g"], "is_in"
    )
    assert_same_rows(
        covered,
        [("A", month(m), m not in (1, 6)) for m in range(1, 9)]
        + [("B", month(1), None)],
    )


def test_sort_by_time_orders_rows_within_each_entity(table):
    df = table(
        "g string, date date", [(key, month(m)) for m in (3, 1, 2) for key in "ba"]
    )
    assert [day for _, day in reshape.sort_by_time(df, ["g"]).collect()] == [
        month(1),
        month(2),
        month(3),
    ] * 2


@pytest.fixture
def scores():
    rng = random.Random(3)
    values = [
        (key, round(rng.gauss(0, 1), rng.choice([0, 1, 6])))
        for key in "a" * 300 + "b" * 41 + "c"
    ]
    return [
        (key, value + 0.0, key != "c" and rng.random() < 0.4 + value / 5)
        for key, value in values
    ]


@pytest.mark.parametrize("width", [0.01, 0.7])
def test_bucketed_rank_median_and_auc_are_exact(table, scores, width):
    df = table("g string, v double, positive boolean", scores)
    groups = {key: [row for row in scores if row[0] == key] for key in "abc"}
    ranks = [
        (*row, 1 + sum(other[1] < row[1] for other in groups[row[0]])) for row in scores
    ]
    assert_same_rows(
        ranking.bucketed_rank(
            df, ["g"], ranking.bucket_index("v", width), ["v"], "place"
        ),
        ranks,
    )
    medians = [
        (key, statistics.median(row[1] for row in rows)) for key, rows in groups.items()
    ]
    assert_same_rows(ranking.exact_median(df, "v", ["g"], "median", width), medians)

    def compute_auc(rows):
        pair_scores = [
            (a > b) + (a == b) / 2
            for _, a, label_a in rows
            if label_a
            for _, b, label_b in rows
            if not label_b
        ]
        return statistics.fmean(pair_scores) if pair_scores else None

    summary = ranking.roc_summary(df, "v", "positive", ["g"], 1.0, width)
    assert_same_rows(
        summary.select("g", "auc"),
        [(key, compute_auc(rows)) for key, rows in groups.items()],
    )


def get_ancestor_path(parents, node):
    path = []
    while node in parents and parents[node] not in path:
        node = parents[node]
        path.append(node)
    return path


PARENTS = {
    **{n: n + 1 for n in range(20)},
    30: 31,
    31: 32,
    32: 33,
    33: 31,
    40: 40,
    **dict.fromkeys(range(50, 60), 18),
}


def test_terminal_nodes_resolve_at_any_depth_and_are_null_for_cycles(table):
    expected = [
        (node, None if get_ancestor_path(PARENTS, node)[-1] in PARENTS else 20)
        for node in PARENTS
    ]
    assert_same_rows(
        graph.find_terminal_nodes(table("node int, target int", PARENTS.items())),
        expected,
    )


def test_leaf_ancestors_returns_each_ancestor_once(table):
    expected = [
        (leaf, ancestor)
        for leaf in PARENTS.keys() - PARENTS.values()
        for ancestor in get_ancestor_path(PARENTS, leaf)
    ]
    assert_same_rows(
        graph.leaf_ancestors(table("node int, target int", PARENTS.items())), expected
    )


def test_connected_components_on_long_path_with_random_node_order(table):
    path = random.Random(1).sample(range(24), 24)
    edges = table(
        "node int, target int", [*zip(path, path[1:]), (51, 50), (50, 51), (60, 60)]
    )
    assert_same_rows(
        graph.connected_components(edges),
        [*((node, 0) for node in range(1, 24)), (51, 50)],
    )


def test_batching_variable_length_series_preserves_order(monkeypatch):
    monkeypatch.setattr(batched, "_CELLS_PER_CALL", 6)
    totals = batched.apply_to_packed(
        lambda batch, _: batch.cumsum(axis=1),
        np.ones((15, 1)),
        np.array([2, 9, 1, 3]),
        1,
    )
    assert totals.ravel().tolist() == [1, 2, *range(1, 10), 1, 1, 2, 3]
