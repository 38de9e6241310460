"""Validate the index as a leading indicator of unemployment and historical recessions."""

from pyspark.sql import DataFrame, SparkSession

from barograph.analysis import lead_lag, recessions
from barograph.plans.inputs import load_index, load_index_and_unemployment, load_scored
from barograph.sources.tables import read_table


def lead_lag_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the index with unemployment at 49 lags per geo. A positive lag means the index leads."""
    return lead_lag.index_against_target(load_scored(spark, data_dir))


def lead_lag_without_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lead-lag check in calendar months, excluding unemployment from the index to avoid circularity."""
    return lead_lag.correlate_other_components_with_unemployment(
        *load_index_and_unemployment(spark, data_dir)
    )


def component_peak_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lag of peak correlation with unemployment per geo, for each index and every other component."""
    return lead_lag.find_peak_leads(load_scored(spark, data_dir))


def labour_series_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each labour series' lag of peak correlation with the index, to show which groups are affected first."""
    return lead_lag.correlate_index_with_series(
        load_index(spark, data_dir), read_table(spark, data_dir, "labour_cube")
    )


def recession_stress_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the index level during each recession and its warning lead time in months."""
    return recessions.summarise_stress_by_recession(
        load_index(spark, data_dir), read_table(spark, data_dir, "recessions")
    )


def recession_signal_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each index and z-score as a recession signal, reporting hits, false alarms and ROC AUC."""
    return recessions.evaluate_signals(
        load_index(spark, data_dir), read_table(spark, data_dir, "recessions")
    )


def recession_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical path of the three indices from two years before to two years after a recession starts."""
    return recessions.run_event_study(
        load_index(spark, data_dir), read_table(spark, data_dir, "recessions")
    )
