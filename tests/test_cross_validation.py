"""Tests for cross-validation of baselines, boosted models and custom forecasters."""

import pytest
from cashtide.operators.baselines import SeasonalNaive, Trend, WeekdayMean
from cashtide.queries import baselines_sql, boosting
from tests.builders import make_history
from tests.compare import assert_same_rows, run_duckdb_query


class SpyForecaster:
    """A custom forecaster that records its target, training row count and request columns."""

    def __init__(self, forecast_expr: str, calls: list, target: str):
        self.forecast = forecast_expr
        self.seen = calls
        self.shown = [target]

    def fit(self, orders) -> None:
        self.shown.append(orders.count())

    def predict(self, requests):
        self.seen.append((*self.shown, *requests.columns))
        return requests.selectExpr("*", f"{self.forecast} AS prediction")


@pytest.fixture
def orders(spark):
    return make_history(spark, amount=[1, 3, 5, 7, 9, 11], dmq_5=[0] * 6)


def test_cross_validates_baseline_and_boosted_models_on_sample_consumption(
    spark, small_dir
):
    scores = boosting.forecaster_cross_validation(spark, small_dir)
    expected = run_duckdb_query(small_dir, baselines_sql.WEEKDAY_CONSUMPTION_FOLDS)
    model_columns = ["model", "mae", "rmse", "mape"]
    assert_same_rows(scores.filter("model = 'Weekday_Mean'"), expected)
    boosted = scores.filter("model = 'Boosted'")
    assert_same_rows(boosted.drop(*model_columns), expected.drop_columns(model_columns))
    assert boosted.selectExpr(
        "every(mae <= rmse) AND sum(mae) < sum(flat_mae)"
    ).first()[0]
