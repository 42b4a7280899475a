"""Tests for the baseline forecasters, time-based splits and error metrics, using worked examples."""

from datetime import date

import pytest

from cashtide.errors import ShortHistoryError
from cashtide.functions.metrics import error_metrics
from cashtide.functions.sql import to_aliased_columns
from cashtide.operators import baselines
from cashtide.operators.baselines import (
    Ensemble,
    HistoricalMean,
    MovingAverage,
    Naive,
    SeasonalNaive,
    Trend,
    WeekdayMean,
)
from cashtide.operators.splits import OrderDays
from tests.builders import collect_column, day, make_df, make_history


def fit_and_forecast(orders, model, days, atm_id=1) -> list[float]:
    requests = make_df(
        orders.sparkSession,
        [{"atm_id": atm_id, "target_date": day(offset)} for offset in days],
    )
    return collect_column(
        baselines.fit([model], orders).forecast(requests), model.name, by="target_date"
    )


def make_order_days(count: int) -> OrderDays:
    return OrderDays([day(offset) for offset in range(count)], [1] * count)


@pytest.mark.parametrize(
    ("model", "expected"),
    [
        (Naive(), 60),
        (HistoricalMean(), 30),
        (MovingAverage(2), 40),
        (MovingAverage(9), 30),
    ],
)
def test_level_forecasts(spark, model, expected):
    assert fit_and_forecast(
        make_history(spark, [0, 1, 1], amount=[10, 20, 60]), model, [30]
    ) == [expected]


def test_unseen_weekday_falls_back_to_unweighted_mean_of_weekday_means(spark):
    assert fit_and_forecast(
        make_history(spark, [0, 1, 7], amount=[10, 50, 30]), WeekdayMean(), [14, 18]
    ) == [20, 35]


def test_seasonal_naive_uses_weekly_lag_with_fallback_within_three_days(spark):
    orders = make_history(spark, [0, 0, 2], amount=[0, 30, 60])
    assert fit_and_forecast(orders, SeasonalNaive(), [3, 4, 7, 8, 12, 13]) == [
        0,
        15,
        0,
        30,
        60,
        0,
    ]


def test_trend_extrapolates_by_day_in_both_directions_and_clips_at_zero(spark):
    orders = make_history(spark, [0, 10, 20, 30], amount=[999, 30, 20, 10])
    assert fit_and_forecast(orders, Trend(3), [28, 30, 32]) == [30, 10, 0]
    assert fit_and_forecast(make_history(spark, amount=[5]), Trend(), [9]) == [5]


def test_ensemble_weights_are_normalised(spark):
    orders = make_history(spark, amount=[0, 40])
    members = [Naive(), HistoricalMean()]
    assert fit_and_forecast(orders, Ensemble(members), [9]) == [30]
    assert fit_and_forecast(orders, Ensemble(members, [3, 1]), [9]) == [35]
    assert fit_and_forecast(orders, Ensemble(members, [30, 10]), [9]) == [35]
    with pytest.raises(ValueError, match="1 weights"):
        Ensemble(members, [1])


def test_all_models_forecast_zero_for_unknown_atm(spark):
    assert fit_and_forecast(
        make_history(spark, amount=[5, 6]),
        Ensemble(baselines.DEFAULT_BASELINES),
        [7],
        atm_id=2,
    ) == [0]


@pytest.mark.parametrize(
    ("actuals", "expected"),
    [([0.0, 10.0], (2, 2, 20)), ([0.0, 0.0], (5, 34**0.5, float("inf")))],
)
def test_percentage_error_skips_zero_actuals(spark, actuals, expected):
    df = make_df(
        spark,
        [
            {"actual": a, "prediction": p}
            for a, p in zip(actuals, [2.0, 8.0], strict=True)
        ],
    )
    assert tuple(df.agg(*to_aliased_columns(error_metrics())).first()) == pytest.approx(
        expected
    )


def test_split_sizes():
    assert [
        (fold.n_train, fold.n_test) for fold in make_order_days(10).folds().values()
    ] == [(2, 3), (5, 2), (7, 3)]
    assert len(make_order_days(10).folds(5)) == 5
    assert make_order_days(3).folds() == {}
    assert [make_order_days(n).tail().n_test for n in (7, 79, 80)] == [7, 7, 8]
    assert all(make_order_days(n).ratio().n_train == 4 * n // 5 for n in range(2, 400))


def test_splits_raise_on_too_few_dates():
    with pytest.raises(ShortHistoryError):
        make_order_days(6).tail()
    with pytest.raises(ShortHistoryError):
        make_order_days(1).ratio()
