"""Forecast and backtest queries for the baseline models."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cashtide.config import CleaningRules
from cashtide.functions.sql import to_aliased_columns
from cashtide.operators import baselines, evaluation, forecasts
from cashtide.operators.baselines import DEFAULT_BASELINES, Baseline
from cashtide.operators.forecasts import Period
from cashtide.operators.splits import OrderDays, describe_splits
from cashtide.plans import forecasting
from cashtide.queries import inputs
from cashtide.sources.store import materialize
from cashtide.sources.tables import read_table

# Forecast the month and the week immediately after the period covered by the clean orders.
_NEXT_DAY = CleaningRules().period_end + timedelta(days=1)
FORECAST_MONTH = Period.month(_NEXT_DAY.year, _NEXT_DAY.month)
FORECAST_WEEK = Period(_NEXT_DAY, _NEXT_DAY + timedelta(days=6))


def forecast_level_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each request using its ATM's latest amount, historical mean and seven-order moving average."""
    models = {
        "naive": baselines.Naive(),
        "historical_mean": baselines.HistoricalMean(),
        "moving_average": baselines.MovingAverage(7),
    }
    return _predict_requests(
        spark,
        data_dir,
        list(models.values()),
        {name: model.forecast() for name, model in models.items()},
    )


def forecast_weekday_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each request using its ATM's mean amount for that weekday. ``basis`` identifies any fallback used."""
    model = baselines.WeekdayMean()
    return _predict_requests(
        spark, data_dir, [model], {"prediction": model.forecast(), "basis": model.basis}
    )


def forecast_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each request using its ATM's amount from a week earlier. ``basis`` identifies any fallback used."""
    model = baselines.SeasonalNaive()
    return _predict_requests(
        spark, data_dir, [model], {"prediction": model.forecast(), "basis": model.basis}
    )


def forecast_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each request by extrapolating the trend of its ATM's last 30 orders."""
    model = baselines.Trend(30)
    return _predict_requests(
        spark, data_dir, [model], {"slope": model.slope, "prediction": model.forecast()}
    )


def forecast_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each request by averaging the seven default baselines."""
    model = baselines.Ensemble(DEFAULT_BASELINES)
    return _predict_requests(spark, data_dir, [model], {"prediction": model.forecast()})


def forecast_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the next month's daily forecast for each ATM."""
    return forecasting.publish_forecast(
        inputs.create_scratch_store(inputs.amounts(spark, data_dir)), FORECAST_MONTH
    )


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast totals for the next month."""
    return forecasts.forecast_totals(
        forecasts.period_forecast(inputs.amounts(spark, data_dir), FORECAST_MONTH)
    )


def top_forecast_atms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five ATMs with the highest forecast cash demand for the next month."""
    return forecasts.busiest_atms(
        forecasts.period_forecast(inputs.amounts(spark, data_dir), FORECAST_MONTH)
    )


def forecast_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven baselines' unrounded forecasts for each ATM and day of the next week."""
    return forecasts.forecast_days(
        inputs.amounts(spark, data_dir), FORECAST_WEEK, DEFAULT_BASELINES
    )


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seven baselines' forecasts for each ATM over the next week."""
    return forecasts.compare_forecasts(inputs.amounts(spark, data_dir), FORECAST_WEEK)


def temporal_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date boundaries, train and test sizes, and unseen ATM count of each backtest split."""
    return describe_splits(materialize(inputs.amounts(spark, data_dir)))


def baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the seven baselines by error on the last 10% of order dates."""
    return forecasting.rank_baselines(
        inputs.create_scratch_store(inputs.amounts(spark, data_dir))
    )


def baseline_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the seven baselines on three expanding-window folds."""
    return forecasting.cross_validate_baselines(
        inputs.create_scratch_store(inputs.amounts(spark, data_dir))
    )


def baseline_cv_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three baselines with the lowest mean error across folds."""
    return evaluation.best_across_folds(baseline_cross_validation(spark, data_dir))


def best_baseline_per_atm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best baseline for each ATM, with the weekday mean's error for comparison."""
    orders = materialize(inputs.amounts(spark, data_dir))
    return evaluation.best_per_atm(orders, OrderDays.of(orders).tail())


def forecast_per_denomination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual banknote consumption and its weekday mean forecast for each held-out order."""
    history = materialize(inputs.load_consumption_history(spark, data_dir))
    split = OrderDays.of(history).ratio()
    return evaluation.consumption_forecasts(
        history, split, [baselines.WeekdayMean()]
    ).drop("model")


def denomination_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven baselines' consumption errors per denomination and win counts against the weekday mean."""
    history = materialize(inputs.load_consumption_history(spark, data_dir))
    return evaluation.compare_on_consumption(history, OrderDays.of(history).ratio())


def _predict_requests(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[Baseline],
    output_exprs: Mapping[str, str],
) -> DataFrame:
    raw_requests = read_table(spark, data_dir, "forecast_requests")
    requests = forecasts.distinct_requests(raw_requests)
    first_day = raw_requests.selectExpr("min(target_date)").scalar()
    fitted = baselines.fit(models, inputs.amounts(spark, data_dir), first_day=first_day)
    return fitted.with_figures(requests).select(
        *requests.columns, *to_aliased_columns(output_exprs)
    )
