"""Queries for the statistics and features used by the gradient-boosted models."""

from pyspark.sql import DataFrame, SparkSession

from cashtide.operators import examples, features, statistics
from cashtide.operators.forecasts import distinct_requests
from cashtide.operators.history import get_recent_orders
from cashtide.operators.holidays import build_calendar
from cashtide.operators.statistics import TargetStatistics
from cashtide.plans import enrichment
from cashtide.plans.outputs import CLEAN, load_calendar
from cashtide.queries import inputs
from cashtide.schema import BALANCE_COLUMNS, CONSUMPTION_COLUMNS, REQUIRED_COLUMNS
from cashtide.sources.store import Store, materialize
from cashtide.sources.tables import read_table


def history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-ATM and fleet statistics for the order amount and each denomination's consumption."""
    orders = materialize(
        inputs.load_clean_orders(spark, data_dir).selectExpr(
            *REQUIRED_COLUMNS, *BALANCE_COLUMNS
        )
    )
    history = materialize(features.add_consumption(orders).drop(*BALANCE_COLUMNS))
    return statistics.describe_targets(history, ["amount", *CONSUMPTION_COLUMNS])


def constant_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the consumption targets that need a model and return the constant forecast for the rest."""
    return statistics.detect_constant_targets(
        inputs.load_consumption_history(spark, data_dir), CONSUMPTION_COLUMNS
    )


def seasonal_mean_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its ATM's mean order amount for the target weekday and month."""
    requests = distinct_requests(read_table(spark, data_dir, "forecast_requests"))
    return statistics.with_seasonal_means(requests, inputs.amounts(spark, data_dir))


def base_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the amount model's base features per order: ATM statistics, recent amounts and passthrough columns."""
    history, amount_stats = _load_history_with_statistics(spark, data_dir)
    return examples.build_base_rows(history, amount_stats, amount_stats.long_histories)


def horizon_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each order with the later orders of the same ATM that serve as its forecast targets."""
    return examples.build_order_pairs(materialize(inputs.amounts(spark, data_dir)))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 49 features and the target amount for every order and horizon."""
    history, amount_stats = _load_history_with_statistics(spark, data_dir)
    base_rows = examples.build_bases_with_leads(
        history, amount_stats, long_histories=amount_stats.long_histories
    )
    return examples.build_training_examples(base_rows, history=history).drop(
        "order_count"
    )


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 49 features for each request from its ATM's latest order, using defaults for unknown ATMs."""
    orders = inputs.load_model_orders(spark, data_dir)
    # Rolling features are only needed for each ATM's latest order.
    recent = features.with_rolling_features(
        get_recent_orders(orders, features.LOOKBACK_ORDERS + 1), ["atm_id"]
    )
    requests = distinct_requests(
        read_table(spark, data_dir, "forecast_requests"), with_horizon=True
    )
    scoring_df = examples.build_scoring_examples(
        requests,
        examples.get_latest_base_rows(recent, "amount"),
        TargetStatistics.of(orders),
    )
    return scoring_df.drop("order_count", "known_atm")


def compute_holiday_flags(
    orders: DataFrame, requests: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compute holiday and holiday-eve flags from ``holidays`` for enriched orders, training examples and requests."""
    store = Store.scratch(orders.sparkSession)
    store.write(CLEAN, orders)
    history = enrichment.enrich(store, calendar=build_calendar(holidays))
    calendar = load_calendar(store)
    amount_stats = TargetStatistics.of(history)
    bases_with_leads = examples.build_bases_with_leads(
        history, amount_stats, long_histories=amount_stats.long_histories
    )
    training_df = examples.build_training_examples(bases_with_leads, calendar, history)
    unique_requests = distinct_requests(requests, with_horizon=True)
    latest_base_rows = examples.get_latest_base_rows(history, "amount")
    scoring_df = examples.build_scoring_examples(
        unique_requests, latest_base_rows, amount_stats, calendar=calendar
    )
    flag_exprs = [
        "horizon",
        "target_date",
        "target_is_holiday = 1",
        "target_is_eve_holiday = 1",
    ]
    return (
        history.selectExpr(
            "'enrich_orders'",
            "order_id",
            "0",
            "order_date",
            "is_holiday",
            "is_eve_holiday",
        )
        .union(training_df.selectExpr("'training_matrix'", "order_id", *flag_exprs))
        .union(scoring_df.selectExpr("'scoring_features'", "request_id", *flag_exprs))
        .toDF("stage", "row_id", "horizon", "flag_date", "is_holiday", "is_eve_holiday")
    )


def _load_history_with_statistics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TargetStatistics]:
    orders = inputs.load_model_orders(spark, data_dir)
    amount_stats = TargetStatistics.of(orders)
    return (
        materialize(features.add_rolling_features(orders, amount_stats.long_histories)),
        amount_stats,
    )
