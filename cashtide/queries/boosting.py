"""Training, backtest and forecast queries for boosted models. Each trains its own models with the light preset."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cashtide.config import PRODUCTION_PRESETS, BoostingSettings, Settings
from cashtide.operators.boosted_evaluation import held_out_forecasts
from cashtide.operators.boosting import BoostedForecaster
from cashtide.operators.consumption import ConsumptionForecaster
from cashtide.operators.forecasts import distinct_requests
from cashtide.operators.replenishment import PlanDays
from cashtide.operators.splits import OrderDays
from cashtide.plans import boosting, steps
from cashtide.plans.outputs import ENRICHED
from cashtide.queries import inputs
from cashtide.session import create_local_df
from cashtide.sources.store import Store, materialize
from cashtide.sources.tables import read_table, table_path

LIGHT_SETTINGS = BoostingSettings.preset("light")
# Production presets scaled down to 10, 13 and 20 trees.
PRESET_TRIALS = {
    name: BoostingSettings.preset(name).shortened(300) for name in PRODUCTION_PRESETS
}
# Use enough trees that early stopping can trigger.
EARLY_STOPPING_SETTINGS = replace(LIGHT_SETTINGS, trees=20)


def boosted_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the amount model. Return a one-row summary of dataset size, tree counts and validation error."""
    report = boosting.train_amount_model(
        _store(spark, data_dir), LIGHT_SETTINGS
    ).report()
    counts = (
        report.n_examples,
        report.n_validation,
        report.n_features,
        LIGHT_SETTINGS.trees,
        report.trees_kept,
    )
    schema = (
        "n_examples bigint, n_validation bigint, n_features int, tree_budget int, trees_kept int, "
        "validation_mae double, flat_mae double"
    )
    return create_local_df(
        spark, [(*counts, report.validation_mae, report.flat_mae)], schema
    )


def boosted_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved amount model's validation error per boosting round, up to early stopping or the tree limit."""
    model = boosting.train_amount_model(
        _store(spark, data_dir), EARLY_STOPPING_SETTINGS
    )
    report = model.report()
    return model.rounds().select(
        "*",
        lit(EARLY_STOPPING_SETTINGS.patience).alias("patience"),
        lit(EARLY_STOPPING_SETTINGS.trees).alias("tree_budget"),
        lit(report.n_examples).cast("bigint").alias("n_examples"),
        lit(report.n_validation).cast("bigint").alias("n_validation"),
        lit(report.flat_mae).cast("double").alias("flat_mae"),
    )


def boosted_resumed_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a saved amount model with twice the tree limit. Return all rounds, flagging new ones as ``added``."""
    store = _store(spark, data_dir)
    initial_tree_count = (
        boosting.train_amount_model(store, LIGHT_SETTINGS).report().trees_kept
    )
    rounds = boosting.resume_amount_model(store, 2 * LIGHT_SETTINGS.trees).rounds()
    return rounds.withColumn("added", col("round_no") > initial_tree_count)


def boosted_request_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with both the fitted amount model and a copy reloaded from the store."""
    store = _store(spark, data_dir)
    model = boosting.train_amount_model(store, LIGHT_SETTINGS)
    requests = read_table(spark, data_dir, "forecast_requests")
    reloaded_predictions = boosting.score_requests(store, requests).selectExpr(
        "request_id", "prediction AS reloaded_prediction"
    )
    return model.predict(distinct_requests(requests, with_horizon=True)).join(
        reloaded_predictions, "request_id"
    )


def boosted_batch_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out order's actual amount and its horizon-1 forecast from the ATM's last training order."""
    history = materialize(inputs.load_model_history(spark, data_dir))
    train, test = OrderDays.of(history).ratio().sides(history)
    return held_out_forecasts(BoostedForecaster(LIGHT_SETTINGS).fit(train), test)


def boosted_horizon_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ATM's daily amount for the 90 days after the latest order across all ATMs."""
    history = materialize(inputs.load_model_history(spark, data_dir))
    first_day = PlanDays.of(history).order_day + timedelta(days=1)
    forecasts = (
        BoostedForecaster(LIGHT_SETTINGS)
        .fit(history)
        .predict_path(history, first_day, LIGHT_SETTINGS.max_horizon)
    )
    return forecasts.selectExpr(
        "atm_id", "horizon", "target_date AS forecast_date", "prediction"
    )


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the amount model's 49 features by importance."""
    return (
        BoostedForecaster(LIGHT_SETTINGS)
        .fit(materialize(inputs.load_model_history(spark, data_dir)))
        .feature_importance()
    )


def boosted_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount model's errors by horizon on the last 20% of order dates."""
    return boosting.backtest_amount_model(_store(spark, data_dir), LIGHT_SETTINGS)


def boosted_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the amount model on three expanding-window folds, retraining for each fold."""
    return boosting.cross_validate_amount_model(_store(spark, data_dir), LIGHT_SETTINGS)


def boosted_preset_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate and rank scaled-down versions of the three production presets, flagging the one to deploy."""
    return boosting.select_preset(_store(spark, data_dir), PRESET_TRIALS)


def boosted_dmq_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast banknote consumption per ATM and denomination for the next delivery day."""
    store = _store(spark, data_dir)
    history = store.read(ENRICHED)
    models = boosting.train_consumption_models(store, history, LIGHT_SETTINGS)
    return models.consumption_on(None, PlanDays.of(history).delivery_day)


def fresh_history_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consumption forecasts based on the full history with those based on the training history alone.

    Both use the same saved models, fitted on the training split.
    """
    store = _store(spark, data_dir)
    history = store.read(ENRICHED)
    boosting.train_and_save_consumption_models(
        store, LIGHT_SETTINGS, history.filter(OrderDays.of(history).ratio().is_training)
    )
    models = ConsumptionForecaster.load(store, boosting.CONSUMPTION_MODELS)
    fresh_forecasts = materialize(
        models.forecast(PlanDays.of(history).delivery_day, history)
    )
    stale_forecasts = models.predict(
        fresh_forecasts.selectExpr("atm_id", "forecast_date AS target_date").distinct()
    )
    join_keys = ["atm_id", "denomination"]
    return fresh_forecasts.join(
        stale_forecasts.selectExpr(*join_keys, "prediction AS stale_prediction"),
        join_keys,
    )


def forecaster_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the weekday mean and boosted models on each denomination's consumption at a 7-day horizon."""
    return boosting.cross_validate_consumption(
        _store(spark, data_dir), LIGHT_SETTINGS, horizon=7, folds=3
    )


def boosted_dmq_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumption models' errors per denomination on the last 20% of order dates."""
    return boosting.backtest_consumption_models(_store(spark, data_dir), LIGHT_SETTINGS)


def dmq_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the consumption models outperform the weekday mean on at least four of the five denominations."""
    return boosting.benchmark_consumption_models(
        _store(spark, data_dir), LIGHT_SETTINGS
    )


def run_all_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline through enrichment, resume it from the persisted tables and return each step's status."""
    store = Store.scratch(spark)
    settings = Settings(
        source_path=table_path(data_dir, "cash_orders"), boosting=LIGHT_SETTINGS
    )
    results = steps.run_steps(store, settings, steps.select_steps(last="enrichment"))
    if results[-1].succeeded:
        results += steps.run_steps(
            store, settings, steps.select_steps(first="analysis")
        )
    rows = [
        (step_no, result.step, result.succeeded, result.output_rows)
        for step_no, result in enumerate(results, start=1)
    ]
    return create_local_df(
        spark, rows, "step_no int, step string, succeeded boolean, output_rows bigint"
    )


def _store(spark: SparkSession, data_dir: str) -> Store:
    return inputs.create_scratch_store(inputs.load_model_history(spark, data_dir))
