"""Test fitted models and approximations against brute force, ground truth or held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from barograph.analysis import comovement, similarity
from barograph.definitions import OVERALL_INDEX_NAME, STRESS_INDEX
from barograph.indicators.catalog import build_indicators, read_sources
from barograph.models import clusters, factors, recession, switching, trend
from barograph.plain_sql import plain_sql
from barograph.plans import index, inputs, markets
from barograph.sources.tables import read_table
from tests.support import assert_same_rows, month, collect_rows, run_sql

Z_COLUMNS = STRESS_INDEX.z_columns
PATH_SCHEMA = f"geo string, date date, {OVERALL_INDEX_NAME} double"


def query_as_pandas(data_dir, query_name):
    columns, rows = run_sql(data_dir, plain_sql(query_name))
    return pd.DataFrame(rows, columns=columns)


def to_pandas(df):
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def compute_roc_auc(labels, scores):
    return (scores.rank()[labels == 1].mean() - (labels.sum() + 1) / 2) / (
        labels == 0
    ).sum()


def test_volatility_percentiles_are_within_rank_tolerance(spark, data_dir):
    closes_pdf = query_as_pandas(data_dir, "closes_by_month")
    groups = {
        ("geo", geo): rows["value"] for geo, rows in closes_pdf.groupby("geo")
    } | {("world", "all"): closes_pdf["value"]}
    result = collect_rows(markets.approx_volatility_percentiles(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(groups)
    for scope, geo, n_closes, min_close, max_close, *quantiles in result:
        values = groups[scope, geo]
        assert (n_closes, min_close, max_close) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, quantile in zip([0.5, 0.9, 0.99], quantiles):
            assert (values == quantile).any()
            assert (
                (values < quantile).mean() - 0.002
                <= probability
                <= (values <= quantile).mean() + 0.002
            )


def compute_recall(peers_pdf, paths_pdf):
    wide_pdf = paths_pdf.pivot(
        index="geo", columns="date", values=OVERALL_INDEX_NAME
    ).fillna(0.0)
    unit_vectors = wide_pdf.div(np.linalg.norm(wide_pdf, axis=1), axis=0).dropna()
    cosine_similarities = unit_vectors @ unit_vectors.T
    assert peers_pdf.groupby("geo")["peer_geo"].nunique().to_dict() == dict.fromkeys(
        unit_vectors.index, min(5, len(unit_vectors) - 1)
    )
    assert (peers_pdf["geo"] != peers_pdf["peer_geo"]).all()
    assert list(peers_pdf["similarity"]) == pytest.approx(
        [
            cosine_similarities.at[pair]
            for pair in zip(peers_pdf["geo"], peers_pdf["peer_geo"])
        ]
    )
    sorted_pdf = peers_pdf.sort_values(
        ["geo", "similarity", "peer_geo"], ascending=[True, False, True]
    )
    assert (sorted_pdf.groupby("geo").cumcount() + 1 == sorted_pdf["peer_rank"]).all()
    top_5_cutoffs = {
        geo: cosine_similarities[geo].drop(geo).nlargest(5).min()
        for geo in unit_vectors.index
    }
    return (
        peers_pdf["similarity"] >= peers_pdf["geo"].map(top_5_cutoffs) - 1e-9
    ).mean()


def generate_paths(n_geos, n_clusters, noise):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(n_clusters, 40))
    return [
        (
            f"g{geo}",
            month(month_no),
            float(centroids[geo % n_clusters, month_no] + rng.normal(scale=noise)),
        )
        for geo in range(n_geos)
        for month_no in range(rng.integers(20), 40)
    ]


@pytest.mark.parametrize("noise", [0.3, 30.0])
def test_similarity_search_maintains_recall_with_many_leaves(table, noise):
    paths_df = table(
        PATH_SCHEMA,
        [
            *generate_paths(900, 30, noise),
            ("flat", month(1), 0.0),
            ("alone", month(500), 1.0),
        ],
    )
    assert (
        compute_recall(
            to_pandas(similarity.find_similar_paths(paths_df)), to_pandas(paths_df)
        )
        >= 0.93
    )


def test_comparisons_per_geo_scale_as_sqrt_n_despite_duplicate_paths(spark):
    def count_comparisons_per_geo(n_geos):
        values_expr = "if(id % 3 = 0, array(1D, 0D), array(sin(id), cos(id))) AS values"
        paths_df = spark.range(n_geos).selectExpr(
            "string(id) AS geo", "array(1, 2) AS months", values_expr
        )
        leaf_sizes_df = (
            similarity.assign_leaves(paths_df, similarity.SearchConfig())
            .groupBy("order_no", "leaf")
            .count()
        )
        return leaf_sizes_df.selectExpr("sum(count * (count - 1))").first()[0] / n_geos

    assert count_comparisons_per_geo(16 * 400) == pytest.approx(
        4 * count_comparisons_per_geo(400)
    )


def test_small_block_size_gives_exact_peers_and_groups(table):
    rows = generate_paths(40, 4, 0.5) + [
        ("step", month(i), 0.1 if i >= 0 else 3.0) for i in range(-5, 40)
    ]
    rows += [("nearly flat", month(i), 2 + 1e-6 * (i % 3)) for i in range(40)]
    paths_df = table(PATH_SCHEMA, rows)
    areas_df = paths_df.select("geo", lit("one bloc").alias("bloc")).distinct()
    wide_pdf = to_pandas(paths_df).pivot(
        index="date", columns="geo", values=OVERALL_INDEX_NAME
    )
    correlations = {
        geo: column.drop(geo).dropna()
        for geo, column in wide_pdf.corr(min_periods=24).items()
    }

    expected_peers = [
        (geo, peer, value)
        for geo, column in correlations.items()
        for peer, value in column.nlargest(3).items()
    ]
    assert_same_rows(
        comovement.find_closest_peers(paths_df, areas_df, block_size=9).select(
            "geo", "peer_geo", "correlation"
        ),
        expected_peers,
    )

    neighbors = {
        geo: set(column.index[column >= 0.8]) for geo, column in correlations.items()
    }
    components = {geo: {geo} for geo in neighbors}
    for _ in neighbors:
        components = {
            geo: members.union(*map(neighbors.get, members))
            for geo, members in components.items()
        }
    expected_groups = [
        (geo, min(members), len(members), len(neighbors[geo]))
        for geo, members in components.items()
    ]
    assert any(size > degree + 1 for *_, size, degree in expected_groups)
    assert_same_rows(
        comovement.find_correlated_groups(paths_df, areas_df, block_size=9),
        expected_groups,
    )


def test_ambiguous_principal_component_gives_nan_index():
    tied_eigenvalue_data = np.array([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]])
    anticorrelated_data = np.outer([1.0, 2.0, 3.0, 4.0], [1.0, -1.0])
    results = factors.first_component(
        np.stack([tied_eigenvalue_data, anticorrelated_data]), np.array([4, 4])
    )
    assert np.isnan(results[:, :, 0]).all() and results[:, 0, 1] == pytest.approx(
        [0.5, 1.0]
    )


def compute_dense_hp_trend(y):
    second_diff = np.diff(np.eye(len(y)), 2, axis=0)
    return np.linalg.solve(np.eye(len(y)) + 129_600 * second_diff.T @ second_diff, y)


@pytest.mark.parametrize("lengths", [[1], [2, 1], [5, 3, 2, 1]])
def test_short_series_trends_match_dense_hp_filter(lengths):
    values = np.where(
        np.arange(lengths[0]) < np.c_[lengths], np.arange(lengths[0]) ** 2 + 1.0, np.nan
    )
    trends = trend.smooth_trend(values[:, :, None], np.array(lengths), 129_600.0)
    for series, fitted, length in zip(values, trends, lengths):
        assert fitted[:length, 0] == pytest.approx(
            compute_dense_hp_trend(series[:length])
        )


def get_values_six_months_ahead(rows, values):
    return [
        values.get((geo, month(day.month + 6, day.year)))
        for geo, day in zip(rows["geo"], rows["date"])
    ]


@pytest.mark.parametrize(
    ("places", "n_regimes"),
    [([], 0), ([0.1] * 9, 1), ([0.1] * 9 + [0.2], 2), ([0.1] * 30 + [1, 2, 3], 4)],
)
def test_regime_count_is_reduced_only_with_too_few_distinct_points(
    table, places, n_regimes
):
    schema = ", ".join([PATH_SCHEMA, *(f"{name} double" for name in Z_COLUMNS)])
    clustered_df, _ = clusters.cluster_stress_regimes(
        table(
            schema,
            [
                ("A", month(month_no), *[float(value)] * 8)
                for month_no, value in enumerate(places)
            ],
        )
    )
    assert {row.regime for row in clustered_df.collect()} == set(
        range(1, n_regimes + 1)
    )


def test_recession_features_have_no_lookahead_and_model_fits_empty_history(
    spark, awkward_dir
):
    panel_df = inputs.load_panel(spark, awkward_dir)
    recessions_df = read_table(spark, awkward_dir, "recessions")
    pre_cutoff_df = recession.build_examples(
        panel_df.where("date < '2021-01-01'"), recessions_df
    )
    assert_same_rows(
        pre_cutoff_df,
        collect_rows(
            recession.build_examples(panel_df, recessions_df).where(
                "date < '2021-01-01'"
            )
        ),
    )
    predictions_df = recession.predict(
        recession.fit(pre_cutoff_df.limit(0)), pre_cutoff_df
    )
    assert_same_rows(predictions_df.select("probability").distinct(), [(0.5,)])


def test_switching_model_recovers_synthetic_crises_regardless_of_batching():
    in_crisis = np.arange(200) % 50 >= 40
    values = 2.0 * in_crisis + np.random.default_rng(2).normal(scale=0.6, size=(2, 200))
    values[:, 20:24], values[1, 120:] = np.nan, np.nan
    batch_results = switching.two_states(values[:, :, None], np.array([200, 120]))
    assert ((batch_results[0, :, 0] > 0.5) == in_crisis).mean() > 0.97
    assert batch_results[0, 0, 2:6] == pytest.approx([0.0, 2.0, 0.97, 0.9], abs=0.15)
    assert batch_results[1, :120] == pytest.approx(
        switching.two_states(values[1:, :120, None], np.array([120]))[0]
    )


def fit_switching_model(values, **fit_options):
    return dict(
        zip(
            switching.OUTPUTS,
            switching.two_states(values[None, :, None], np.array([400]), **fit_options)[
                0
            ].T,
        )
    )


def test_switching_model_detects_mild_crisis_and_converges():
    in_crisis = np.arange(400) % 50 >= 38
    values = 0.6 * in_crisis + np.random.default_rng(3).normal(scale=0.2, size=400)
    fit = fit_switching_model(values)
    assert (
        fit["crisis_mean"][0] == pytest.approx(0.6, abs=0.05)
        and fit["separation"][0] > 2
    )
    assert ((fit["crisis_probability"] > 0.5) == in_crisis).mean() > 0.97
    assert (
        fit["has_converged"].all()
        and not fit_switching_model(values, max_steps=2)["has_converged"].any()
    )
    assert fit["crisis_mean"] == pytest.approx(
        fit_switching_model(values, tolerance=1e-11)["crisis_mean"], abs=1e-4
    )


def test_pure_noise_has_low_state_separation():
    assert (
        fit_switching_model(np.random.default_rng(4).normal(size=400))["separation"][0]
        < 1
    )
