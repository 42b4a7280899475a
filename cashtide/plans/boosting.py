"""Training and backtesting the boosted models on the stored enriched table."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from cashtide.config import BoostingSettings
from cashtide.operators import boosted_evaluation
from cashtide.operators.baselines import BaselineForecaster, WeekdayMean
from cashtide.operators.boosting import BoostedForecaster
from cashtide.operators.consumption import ConsumptionForecaster
from cashtide.operators.cross_validation import Forecaster, cross_validate
from cashtide.operators.examples import MAX_SHORT_TERM_HORIZON
from cashtide.operators.features import add_raw_consumption
from cashtide.operators.forecasts import distinct_requests
from cashtide.operators.splits import TEST_FRACTION, OrderDays
from cashtide.plans.outputs import ENRICHED, report, load_calendar, write_all
from cashtide.schema import CONSUMPTION_COLUMNS, require_columns
from cashtide.session import run_concurrently
from cashtide.sources.store import Store, materialize

log = logging.getLogger(__name__)

AMOUNT_MODEL = "models/amount"
BACKTEST_MODEL = "models/amount_backtest"
CONSUMPTION_MODELS = "models/consumption"
LEARNED_CONSUMPTION = "learned_consumption"
FORECASTER_FOLDS = "cross_validation"
HORIZON_ERRORS = "boosting/horizons"
OVERALL_ERRORS = "boosting/overall"
TOP_FEATURES = "boosting/top_features"


def make_forecaster_factory(
    store: Store, settings: BoostingSettings
) -> Callable[[str], BoostedForecaster]:
    """Return a factory that creates a forecaster for a given target, using the enriched table's calendar."""
    return partial(BoostedForecaster, settings, calendar=load_calendar(store))


def train_amount_model(
    store: Store, settings: BoostingSettings, validation_df: DataFrame | None = None
) -> BoostedForecaster:
    """Fit the amount model on all orders and save it."""
    return _save_amount_model(
        store,
        make_forecaster_factory(store, settings)("amount").fit(
            store.read(ENRICHED), validation_df
        ),
    )


def resume_amount_model(
    store: Store, trees: int, validation_df: DataFrame | None = None
) -> BoostedForecaster:
    """Resume training the saved amount model from its last tree with a higher tree limit, and save the result."""
    model = BoostedForecaster.load(store, AMOUNT_MODEL)
    return _save_amount_model(
        store, model.resume(store.read(ENRICHED), trees, validation_df)
    )


def _save_amount_model(store: Store, model: BoostedForecaster) -> BoostedForecaster:
    model.save(store, AMOUNT_MODEL)
    summary = model.report()
    log.info(
        "amount model stored as of its best round, %d, with an error of %s",
        summary.trees_kept,
        summary.validation_mae,
    )
    return model


def score_requests(store: Store, requests: DataFrame) -> DataFrame:
    """Score the deduplicated requests with the saved amount model and write the predictions."""
    model = BoostedForecaster.load(store, AMOUNT_MODEL)
    return store.write(
        "boosting/answers",
        model.predict(distinct_requests(requests, with_horizon=True)),
    )


def train_consumption_models(
    store: Store, history: DataFrame, settings: BoostingSettings
) -> ConsumptionForecaster:
    """Fit the consumption models on ``history``, and warn about denominations with constant consumption."""
    models = ConsumptionForecaster(settings, load_calendar(store)).fit(history)
    for denomination, constant in models.constants.items():
        log.warning(
            "%d EUR notes need no model: their consumption is always %s",
            denomination,
            constant,
        )
    return models


def train_and_save_consumption_models(
    store: Store, settings: BoostingSettings, history: DataFrame | None = None
) -> None:
    """Fit the consumption models, by default on all orders, and save them for :func:`forecast_consumption`."""
    history = store.read(ENRICHED) if history is None else history
    train_consumption_models(store, history, settings).save(store, CONSUMPTION_MODELS)


def forecast_consumption(
    store: Store,
    target_date: date,
    horizon: int | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Write the forecast for ``target_date`` using the saved models and the current history, without retraining."""
    models = ConsumptionForecaster.load(store, CONSUMPTION_MODELS)
    history = store.read(ENRICHED) if history is None else history
    return store.write(
        LEARNED_CONSUMPTION, models.consumption_on(history, target_date, horizon)
    )


def cross_validate_forecasters(
    store: Store,
    factories: Mapping[str, Callable[[str], Forecaster]],
    targets: Sequence[str] = ("amount",),
    horizon: int = 1,
    folds: int = 3,
) -> DataFrame:
    """Write each forecaster's error metrics per target and expanding-window fold, and log their means."""
    scores = store.write(
        FORECASTER_FOLDS, _score_folds(store, folds, factories, targets, horizon)
    )
    report(
        "errors across folds",
        scores.groupBy("target", "model")
        .avg("mae", "flat_mae")
        .orderBy("target", "model"),
    )
    return scores


def cross_validate_consumption(
    store: Store, settings: BoostingSettings, horizon: int = 7, folds: int = 3
) -> DataFrame:
    """Run :func:`cross_validate_forecasters` for the weekday-mean baseline and boosted model on each denomination."""
    factories = {
        WeekdayMean.name: partial(BaselineForecaster, WeekdayMean()),
        "Boosted": make_forecaster_factory(store, settings),
    }
    return cross_validate_forecasters(
        store, factories, CONSUMPTION_COLUMNS, horizon, folds
    )


def _score_folds(store: Store, folds: int, *cv_args) -> DataFrame:
    history = store.read(ENRICHED)
    return cross_validate(history, OrderDays.of(history).folds(folds), *cv_args)


def backtest_amount_model(
    store: Store, settings: BoostingSettings, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Backtest the amount model on a chronological split and return its test metrics by horizon.

    Saves the model, the per-horizon and overall metrics, and the five most important features.
    """
    history = store.read(ENRICHED)
    train_df, test_df = OrderDays.of(history).ratio(test_fraction).sides(history)
    model = make_forecaster_factory(store, settings)("amount").fit(train_df)
    results = {
        HORIZON_ERRORS: boosted_evaluation.errors_by_horizon(model, test_df),
        OVERALL_ERRORS: boosted_evaluation.overall_errors(model, test_df),
        TOP_FEATURES: model.feature_importance().filter("importance_rank <= 5"),
    }
    write_tasks = [
        partial(write_all, store, results),
        partial(model.save, store, BACKTEST_MODEL),
    ]
    saved_results, _ = run_concurrently(store.spark, write_tasks)
    report("overall test errors", saved_results[OVERALL_ERRORS])
    report(
        "most important features",
        saved_results[TOP_FEATURES].orderBy("importance_rank"),
    )
    return saved_results[HORIZON_ERRORS]


def cross_validate_amount_model(
    store: Store, settings: BoostingSettings, folds: int = 3
) -> DataFrame:
    """Write metrics for an amount model fit on each expanding-window fold; log the MAE mean and standard deviation."""
    scores = _score_folds(
        store, folds, {"Boosted": make_forecaster_factory(store, settings)}
    )
    saved_scores = store.write(
        "boosting/folds", scores.drop("model", "target", "horizon")
    )
    report(
        "errors across folds",
        saved_scores.selectExpr("avg(mae) AS mean_mae", "stddev_samp(mae) AS std_mae"),
    )
    return saved_scores


def select_preset(
    store: Store, candidates: Mapping[str, BoostingSettings], folds: int = 3
) -> DataFrame:
    """Cross-validate hyperparameter presets for the amount model, and write a ranking that flags the one to deploy."""
    factories = {
        name: make_forecaster_factory(store, settings)
        for name, settings in candidates.items()
    }
    scores = _score_folds(store, folds, factories).withColumnRenamed(
        "model", "candidate"
    )
    ranking = boosted_evaluation.rank_candidates(scores, candidates).withColumnRenamed(
        "candidate", "preset"
    )
    saved_ranking = store.write("boosting/presets", ranking)
    report("preset to deploy", saved_ranking.filter("chosen"))
    return saved_ranking


def backtest_consumption_models(
    store: Store, settings: BoostingSettings, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Backtest short-term consumption models on a chronological split and write their test metrics."""
    history = store.read(ENRICHED)
    require_columns(history, CONSUMPTION_COLUMNS)
    train_df, test_df = OrderDays.of(history).ratio(test_fraction).sides(history)
    models = train_consumption_models(
        store, train_df, replace(settings, max_horizon=MAX_SHORT_TERM_HORIZON)
    )
    metrics = store.write(
        "boosting/consumption", boosted_evaluation.consumption_errors(models, test_df)
    )
    report("consumption errors", metrics)
    return metrics


def benchmark_consumption_models(
    store: Store, settings: BoostingSettings, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Write a benchmark of the consumption models against the weekday-mean baseline, and log whether they pass.

    Consumption columns missing from the enriched table are derived from balance decreases.
    """
    history = store.read(ENRICHED)
    if not set(CONSUMPTION_COLUMNS) <= set(history.columns):
        history = materialize(add_raw_consumption(history))
    split = OrderDays.of(history).ratio(test_fraction)
    models = train_consumption_models(
        store, history.filter(split.is_training), settings
    )
    scores = boosted_evaluation.benchmark_against_weekday_mean(models, history, split)
    comparison = store.write("boosting/benchmark", scores)
    report(
        "boosting against the weekday mean",
        comparison.select("denomination", "boosted_wins", "passed"),
    )
    return comparison
