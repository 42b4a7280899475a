"""Tests that the boosted models avoid redundant scans and shuffles of the order history. Orders are synthetic."""

import re

import pytest
from cashtide.operators.boosting import BoostedForecaster
from cashtide.operators.statistics import describe_targets
from cashtide.queries.boosting import LIGHT_SETTINGS
from cashtide.schema import BALANCE_COLUMNS
from cashtide.sources.store import materialize
from tests.builders import MONDAY, day
from tests.compare import assert_same_rows, physical_plan


@pytest.fixture(scope="module")
def orders(spark):
    """One order per day for each of four ATMs, over three days."""
    df = spark.range(12).selectExpr(
        "id AS order_id",
        "id % 4 AS atm_id",
        f"DATE '{MONDAY}' + int(id div 4) AS order_date",
        "1000D + id AS amount",
        "10D + id * id AS dmq_5",
        *(f"2000D - id AS {column}" for column in BALANCE_COLUMNS),
    )
    return materialize(df)


def test_multi_target_statistics_shuffle_each_order_once(orders):
    stats = describe_targets(orders, ["amount", "dmq_5"])
    medians = {(row.atm_id, row.target): row.atm_median for row in stats.collect()}
    assert (len(medians), medians[1, "amount"], medians[1, "dmq_5"]) == (8, 1005, 35)
    assert re.findall(
        r"Exchange hashpartitioning\(atm_id#\w+, (target)?", physical_plan(stats)
    ) == [""]


def test_saved_model_predicts_without_rescanning_history(orders, store):
    model = BoostedForecaster(LIGHT_SETTINGS).fit(orders.filter("order_id < 4"))
    requests = store.spark.range(5).selectExpr(
        "id AS atm_id", f"DATE '{day(5)}' AS target_date"
    )
    expected = model.predict(requests).toArrow()
    model.save(store, "model")
    forecasts = model.predict(requests)
    model.save(store, "model")
    assert not set(orders.inputFiles()) & set(forecasts.inputFiles())
    assert_same_rows(forecasts, expected)
