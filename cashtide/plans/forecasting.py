"""Backtesting the baselines on the stored enriched table, and publishing their forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cashtide.operators import evaluation, forecasts
from cashtide.operators.baselines import Baseline, WeekdayMean
from cashtide.operators.forecasts import Period
from cashtide.operators.reports import filter_by_atms
from cashtide.operators.splits import OrderDays
from cashtide.plans.outputs import ENRICHED, report
from cashtide.schema import REQUIRED_COLUMNS
from cashtide.sources.store import Store


def rank_baselines(store: Store) -> DataFrame:
    """Evaluate the baselines on the last 10% of dates (at least seven), write the ranking and log the top three."""
    orders = _read_amounts(store)
    ranking = store.write(
        "baselines/leaderboard",
        evaluation.leaderboard(orders, OrderDays.of(orders).tail()),
    )
    report("best baselines", ranking.filter("mae_rank <= 3").orderBy("mae_rank"))
    return ranking


def cross_validate_baselines(store: Store, folds: int = 3) -> DataFrame:
    """Write baseline metrics for each expanding-window fold, and log the three baselines with the lowest mean error."""
    orders = _read_amounts(store)
    scores = store.write(
        "baselines/folds",
        evaluation.cross_validate(orders, OrderDays.of(orders).folds(folds)),
    )
    report("best baselines across folds", evaluation.best_across_folds(scores))
    return scores


def publish_forecast(
    store: Store,
    period: Period,
    model: Baseline = WeekdayMean(),
    atm_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Write a daily forecast for the given ATMs (default: all) to a CSV named by period and model, and log its totals."""
    forecast = forecasts.period_forecast(
        filter_by_atms(_read_amounts(store), atm_ids), period, model
    )
    published = store.write_csv(f"forecasts/{period}_{model.name}", forecast)
    report("forecast totals", forecasts.forecast_totals(published))
    report("busiest ATMs", forecasts.busiest_atms(published))
    return published


def _read_amounts(store: Store) -> DataFrame:
    return store.read(ENRICHED).select(*REQUIRED_COLUMNS)
