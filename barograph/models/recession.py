"""Predict the probability of a recession within six months, trained on all geos and evaluated out of time."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_repeat, coalesce, col, count, lit, when

from barograph.analysis.recessions import label_upcoming_recessions
from barograph.definitions import MIN_MONTHS, OVERALL_INDEX_NAME, STRESS_INDEX
from barograph.functions.arithmetic import round_score
from barograph.indicators.observations import GEO
from barograph.indicators.scoring import score_point_in_time
from barograph.operators.ranking import roc_summary
from barograph.operators.reshape import union_all, unpivot_long
from barograph.operators.timeseries import date_ordered_window, shift

HORIZON = 6

# Training ends one horizon before testing starts, so the test period cannot leak into the training labels.
TRAIN_BEFORE = date(2021, 7, 1)
TEST_FROM = date(2022, 1, 1)

_WARM_UP_MONTHS = 6
_MOMENTUM_ROWS = 3


def build_examples(
    panel: DataFrame,
    recessions: DataFrame,
    train_before: date = TRAIN_BEFORE,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Build examples (``split``, ``label``, ``inputs``, ``index_as_known``) for geos that have recession dates.

    The inputs are the point-in-time z-scores and their recent changes, with missing values filled with 0.
    No feature depends on a later month.
    """
    levels = [coalesce(name, lit(0.0)) for name in STRESS_INDEX.z_columns]
    changes = [
        coalesce(col(name) - shift(name, _MOMENTUM_ROWS, GEO), lit(0.0))
        for name in STRESS_INDEX.z_columns
    ]
    has_min_history = count("vix_monthly").over(date_ordered_window(GEO)) >= MIN_MONTHS
    date_col = col("date")
    features = score_point_in_time(panel, min_months=_WARM_UP_MONTHS).select(
        "geo",
        "date",
        when(date_col < lit(train_before), "train")
        .when(date_col < lit(test_from), "gap")
        .otherwise("test")
        .alias("split"),
        array(*levels, *changes).alias("inputs"),
        coalesce(
            when(has_min_history, round_score(OVERALL_INDEX_NAME)), lit(0.0)
        ).alias("index_as_known"),
    )
    return label_upcoming_recessions(features, recessions, HORIZON)


def fit(examples: DataFrame, penalty: float = 0.01) -> LogisticRegressionModel:
    """Fit an L2-regularised logistic regression on the ``train`` split from ``build_examples``.

    One all-zero example per class is added, as in Laplace smoothing, so the fit is defined even if the
    training period is empty or contains no recession.
    """
    zero_inputs = array_repeat(lit(0.0), 2 * len(STRESS_INDEX.components)).alias(
        "inputs"
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("int").alias("label"), zero_inputs
    )
    train_df = union_all(
        [examples.where("split = 'train'").select("label", "inputs"), prior]
    )
    estimator = LogisticRegression(regParam=penalty, tol=1e-5)
    return estimator.fit(train_df.withColumn("features", array_to_vector("inputs")))


def predict(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Add each example's ``probability`` of a recession within the horizon."""
    scored = model.transform(examples.withColumn("features", array_to_vector("inputs")))
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def evaluate_test_auc(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC on the ``test`` split for both the model and the point-in-time index."""
    test_df = predictions.where("split = 'test'").withColumn(
        "is_positive", col("label") == 1
    )
    scores = unpivot_long(
        test_df, ["is_positive"], ["probability", "index_as_known"], "score"
    )
    return roc_summary(
        scores, "value", "is_positive", ["score"], threshold=0.5
    ).selectExpr(
        "score",
        "n_hits + n_misses AS n_positive",
        "n_false_alarms + n_quiet AS n_negative",
        "auc AS test_auc",
    )
