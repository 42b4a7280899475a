"""Descriptive reports on the clean orders."""

from pyspark.sql import DataFrame, SparkSession

from cashtide.operators import reports
from cashtide.operators.history import get_latest_orders
from cashtide.operators.medians import estimate_amount_medians
from cashtide.plans import analysis, enrichment
from cashtide.queries import inputs
from cashtide.queries.features import enrich_orders


def clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the clean orders: order, date and ATM counts, total and mean amount, and date range."""
    return reports.summarize_orders(inputs.amounts(spark, data_dir))


def enrichment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the enriched orders: order, date, ATM and column counts, amounts and date range."""
    return enrichment.summarize(enrich_orders(spark, data_dir))


def fleet_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fleet analysis job and return its order amount statistics by weekday."""
    return analysis.analyse_fleet(
        inputs.create_scratch_store(inputs.amounts(spark, data_dir))
    )


def atm_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ATM analysis job and return each ATM's order volume, order frequency and peak weekday."""
    return analysis.analyse_atms(
        inputs.create_scratch_store(inputs.amounts(spark, data_dir))
    )


def atm_weekday_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order statistics by ATM and weekday."""
    return reports.compute_atm_weekday_statistics(inputs.amounts(spark, data_dir))


def weekend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fleet's mean order amount on weekends and weekdays."""
    return reports.compare_weekend_means(inputs.amounts(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute separate order amount histograms for weekends and weekdays."""
    return reports.compute_amount_histograms(inputs.amounts(spark, data_dir))


def approx_amount_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median order amount for the fleet, each weekday and each ATM."""
    return estimate_amount_medians(inputs.amounts(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest clean order for each ATM."""
    return get_latest_orders(inputs.load_clean_orders(spark, data_dir))


def history_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the order history with their history features, for spot-checking enrichment."""
    return reports.preview_history(inputs.amounts(spark, data_dir))
