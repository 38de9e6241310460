"""Test column expressions on small inputs with manually verified results."""

from datetime import date, datetime
from functools import partial

import pytest
from hypothesis import HealthCheck, given, settings, strategies
from pyspark.sql.functions import lit

from barograph.functions import arithmetic, months, parsing, statistics, text
from tests import awkward, by_hand
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def over_texts(table):
    """Return a helper that applies a function to strings in a column whose name requires quoting."""
    return lambda column_fn, strings: [
        row[0]
        for row in collect_rows(
            table("`a.b` string", zip(strings)).select(column_fn("a.b"))
        )
    ]


def test_safe_numeric_accepts_only_finite_decimals(over_texts):
    assert over_texts(
        parsing.safe_numeric, [" 1.5\r\n", "1e3", "+.5", "5.", "-2E-1"]
    ) == [1.5, 1000.0, 0.5, 5.0, -0.2]
    assert set(over_texts(parsing.safe_numeric, awkward.BAD_NUMBERS)) == {None}
    assert str(over_texts(parsing.safe_numeric, ["-0.0"])) == "[0.0]"


def test_date_parsers_accept_only_valid_months_and_days(over_texts):
    assert over_texts(parsing.parse_month, ["\t2020-02 ", "0001-01"]) == [
        date(2020, 2, 1),
        date(1, 1, 1),
    ]
    assert over_texts(parsing.parse_date, ["2020-02-29\n", "1582-10-10"]) == [
        date(2020, 2, 29),
        date(1582, 10, 10),
    ]
    assert set(over_texts(parsing.parse_month, awkward.BAD_MONTHS)) == {None}
    assert set(over_texts(parsing.parse_date, awkward.BAD_DAYS)) == {None}


NEAR_VALID_STRINGS = strategies.text(
    "0129+-.eEdF \t\n\x0b", max_size=7
) | strategies.from_regex(
    r"[ \n]?[0-2]{3,5}-[01][0-9](-[0-3][0-9])?[ \nT]?", fullmatch=True
)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(strategies.lists(NEAR_VALID_STRINGS, min_size=150, max_size=150))
def test_parsing_matches_python_reference(over_texts, strings):
    assert over_texts(parsing.safe_numeric, strings) == list(
        map(by_hand.number, strings)
    )
    assert over_texts(parsing.parse_month, strings) == list(
        map(by_hand.first_day, strings)
    )
    assert over_texts(parsing.parse_date, strings) == list(map(by_hand.day, strings))


def test_strict_parsing_error_includes_invalid_value(over_texts):
    parse_month_strict = partial(parsing.parse_month, strict=True)
    assert over_texts(parse_month_strict, ["2020-01", None]) == [date(2020, 1, 1), None]
    with pytest.raises(Exception, match="Not a YYYY-MM month: 2020-13"):
        over_texts(parse_month_strict, ["2020-13"])


def test_classifies_period_formats(over_texts):
    periods = ["2020-01", "2020-Q4", " 2020", "2020-01-15", "2020-q1"]
    assert over_texts(parsing.period_form, periods) == [
        "monthly",
        "quarterly",
        "yearly",
        "daily",
        "other",
    ]


def test_matching_ignores_case_and_never_matches_null(over_texts):
    labels = ["Not SEASONALLY adjusted", "Unadjusted", None]
    assert over_texts(
        lambda name: text.contains_phrase(name, "Seasonally adjusted"), labels
    ) == [True, False, None]
    assert over_texts(
        lambda name: text.equals_any(name, "adjusted", "unadjusted"), labels
    ) == [False, True, None]
    assert over_texts(
        lambda name: text.contains_phrase(name, "a.b [1]"), ["A.B [1]", "axb 1"]
    ) == [True, False]
    assert over_texts(lambda name: text.matches(name, "été|x"), ["ÉTÉ", "ete"]) == [
        True,
        False,
    ]
    is_estimate = partial(text.contains_any, phrases=["%"], whole_words=["Estimate"])
    assert over_texts(is_estimate, ["(estimate)", "Estimated", "in%"]) == [
        True,
        False,
        True,
    ]


def test_normalize_text_strips_whitespace_before_quotes(over_texts):
    assert over_texts(text.normalize_text, ['\t"ÉTÉ  A"\r\n', '" a "', '""']) == [
        "été  a",
        " a ",
        "",
    ]


def test_month_number_round_trips_to_month_start(table):
    timestamps_df = table(
        "at timestamp_ntz", zip([datetime(2019, 12, 31, 23, 59), datetime(2020, 1, 1)])
    )
    result_df = timestamps_df.select(
        months.month_start("at"), months.month_date(months.month_number("at"))
    )
    assert_same_rows(result_df, [(date(2019, 12, 1),) * 2, (date(2020, 1, 1),) * 2])


def test_row_arithmetic_handles_nulls(table):
    result_df = table(
        "a double, b double", [(1.0, 4.0), (0.0, 2.0), (None, 2.0), (None, None)]
    ).select(
        arithmetic.spread("b", "a"),
        arithmetic.apply_sign("a", -1),
        arithmetic.row_mean(["a", "b"]),
        arithmetic.row_mean(["a", "b"], skip_missing=True),
        arithmetic.weighted_sum({"a": 2.0, "b": 0.5}),
        arithmetic.percent_change("b", "a"),
    )
    expected = [
        (3.0, -1.0, 2.5, 2.5, 4.0, 300.0),
        (2.0, 0.0, 1.0, 1.0, 1.0, None),
        (None, None, None, 2.0, None, None),
    ]
    assert_same_rows(result_df, [*expected, (None,) * 6])
    with pytest.raises(ValueError):
        arithmetic.apply_sign("a", 0)


def test_correlation_requires_variance_in_both_columns_of_non_null_pairs(table):
    rows = [
        ("line", 1.0, 6.0),
        ("line", 2.0, 4.0),
        ("line", 9.0, None),
        ("one", 1.0, 1.0),
        ("flat", 7.0, None),
    ]
    rows += [("flat", 0.1, float(n)) for n in range(50)]
    groups = table("g string, x double, y double", rows).repartition(7).groupBy("g")
    assert_same_rows(
        groups.agg(statistics.pearson("x", "y")),
        [("line", -1.0), ("one", None), ("flat", None)],
    )
    assert (
        groups.agg(statistics.population_stddev(lit(0.1)).alias("d"))
        .where("d <> 0")
        .isEmpty()
    )
