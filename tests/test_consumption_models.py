"""Tests for scoring newer history with saved consumption models. The test fleet's consumption is synthetic."""

from dataclasses import replace

import pytest
from cashtide.errors import MissingTableError
from cashtide.plans import boosting as jobs
from cashtide.plans.outputs import ENRICHED
from cashtide.queries import baselines_sql, boosting, features_sql
from cashtide.schema import BALANCE_COLUMNS, CONSUMPTION_COLUMNS
from cashtide.sources.store import Store
from tests.builders import MONDAY, day
from tests.compare import run_duckdb_query


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory) -> Store:
    """Models trained on the first 60 days. Afterwards, ATM 0 closes, ATM 9 opens, and the others triple their consumption."""
    orders = spark.range(10 * 80).selectExpr(
        "id AS order_id",
        "id % 10 AS atm_id",
        f"DATE '{MONDAY}' + int(id div 10) AS order_date",
        "(atm_id + 1) * (20D + id div 10) * IF(id < 600, 1, 3) AS dmq_5",
        "IF(id < 600, 4D, 8D) AS dmq_10",
        *(f"2400D - id div 10 AS {column}" for column in BALANCE_COLUMNS),
    )
    store = Store(spark, str(tmp_path_factory.mktemp("trained")))
    history = store.write(ENRICHED, orders.filter("atm_id != IF(order_id < 600, 9, 0)"))
    jobs.train_and_save_consumption_models(
        store,
        replace(boosting.LIGHT_SETTINGS, max_horizon=14),
        history.filter("order_id < 600"),
    )
    return store


def test_forecasting_requires_saved_models(store):
    with pytest.raises(MissingTableError):
        jobs.forecast_consumption(store, day(0))


def test_fresh_history_forecasts_on_sample_tables(spark, small_dir):
    result = boosting.fresh_history_forecasts(spark, small_dir).toArrow().to_pandas()
    split = (
        run_duckdb_query(small_dir, baselines_sql.SPLIT_ORDERS)
        .to_pandas()
        .query("split_name == 'ratio'")
    )
    orders = (
        run_duckdb_query(small_dir, features_sql.CONSUMPTION)
        .to_pandas()
        .merge(split[["order_id", "tests"]])
    )
    train = orders[~orders.tests]
    latest = orders.sort_values(["order_date", "order_id"]).groupby("atm_id").last()
    for column in CONSUMPTION_COLUMNS:
        rows = (
            result[result.denomination == int(column.removeprefix("dmq_"))]
            .set_index("atm_id")
            .sort_index()
        )
        atm_means = train.groupby("atm_id")[column].mean().reindex(latest.index)
        assert rows.base_order_id.to_dict() == latest.order_id.to_dict()
        assert rows.last_dmq.tolist() == pytest.approx(latest[column].tolist())
        assert rows.known_atm.tolist() == atm_means.notna().tolist()
        assert rows.atm_mean.tolist() == pytest.approx(
            atm_means.fillna(train[column].mean()).tolist()
        )
        assert (rows.prediction == rows.stale_prediction)[~latest.tests].all()
        maes = [
            (forecast - rows.last_dmq).abs().mean()
            for forecast in (rows.prediction, rows.stale_prediction)
        ]
        assert maes[0] < min(
            maes[1], (train[column].mean() - rows.last_dmq).abs().mean()
        )
