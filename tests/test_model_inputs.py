"""Tests for the boosted models' target statistics and examples, using a history small enough to verify by hand.

ATM 1 orders 10 on Monday 5 January, 20 and then 60 on Wednesday 7 January, and 30 on Monday 2 February. ATM 2 orders 80
once. The fleet has a mean of 40, a median of 30 and a variance of 850.
"""

from math import log, sqrt

import pytest
from pytest import approx

from cashtide.operators import examples, statistics
from cashtide.operators.statistics import TargetStatistics
from tests.builders import day, make_df, make_history

FLEET_STD = sqrt(850)
ATM_STD = sqrt(1400 / 3)


@pytest.fixture(scope="module")
def orders(spark):
    atm_1_orders = make_history(
        spark, [0, 2, 2, 28], amount=[10, 20, 60, 30], dmq_5=[1, 2, 3, 4]
    )
    return atm_1_orders.union(
        make_history(spark, [1], atm_id=2, amount=[80], dmq_5=[9])
    )


@pytest.fixture(scope="module")
def amounts(orders):
    return TargetStatistics.of(orders)


def values(df, *columns: str) -> list:
    return [approx(tuple(row)) for row in df.select(*columns).collect()]


def test_statistics_for_even_order_count_and_single_order(orders):
    stats = statistics.describe_targets(orders, ["amount", "dmq_5"]).orderBy(
        "target", "atm_id"
    )
    assert values(
        stats, "order_count", *examples.ATM_STATISTICS, "atm_min", "atm_max"
    ) == [
        (4, 30, ATM_STD, 25, 28 / 3, 10, 60),
        (1, 80, FLEET_STD, 80, 0, 80, 80),
        (4, 2.5, sqrt(5 / 3), 2.5, 28 / 3, 1, 4),
        (1, 9, 0, 9, 0, 9, 9),
    ]
    assert values(stats, "fleet_mean", "fleet_std", "fleet_median")[0] == (
        40,
        FLEET_STD,
        30,
    )


def test_seasonal_means_fall_back_to_atm_mean_then_fleet_mean(spark, orders):
    cases = [(1, 2), (1, 35), (1, 60), (1, 364), (99, 0)]
    requests = make_df(
        spark,
        [{"atm_id": atm_id, "target_date": day(offset)} for atm_id, offset in cases],
    )
    result = statistics.with_seasonal_means(requests, orders).orderBy(
        "atm_id", "target_date"
    )
    assert values(result, "atm_weekday_mean", "atm_month_mean") == [
        (40, 30),
        (20, 30),
        (30, 30),
        (20, 30),
        (40, 40),
    ]


def test_lags_include_current_order_and_break_date_ties_by_order_id(orders, amounts):
    base_rows = examples.build_base_rows(orders, amounts).orderBy("order_id")
    assert values(base_rows, *examples.LAG_FALLBACKS, "dmq_5", "dmq_10") == [
        (10, 30, 10, 10, 0, 0, 0, 1, 0),
        (20, 10, 15, 15, sqrt(50), 0, 2, 2, 0),
        (60, 20, 30, 30, sqrt(700), 0, 0, 3, 0),
        (30, 60, 30, 30, ATM_STD, 0, 26, 4, 0),
        (80, 80, 80, 80, 0, 0, 0, 9, 0),
    ]


def test_horizon_counts_orders_not_days(orders):
    pairs = examples.build_order_pairs(orders).select(
        "order_id", "horizon", "target_order_id", "target_date", "target"
    )
    assert sorted(pairs.collect()) == [
        (1000, 1, 1001, day(2), 20),
        (1000, 2, 1002, day(2), 60),
        (1000, 3, 1003, day(28), 30),
        (1001, 1, 1002, day(2), 60),
        (1001, 2, 1003, day(28), 30),
        (1002, 1, 1003, day(28), 30),
    ]


def test_lags_fall_back_to_statistics_beyond_short_term_horizon(spark):
    history = make_history(spark, range(0, 66, 2), amount=range(1, 34))
    train = examples.build_training_examples(
        examples.build_bases_with_leads(history, TargetStatistics.of(history))
    )
    twelfth_order_rows = train.filter("order_id = 1011 AND horizon >= 14").orderBy(
        "horizon"
    )
    assert values(
        twelfth_order_rows,
        "horizon",
        "horizon_log",
        "is_short_term",
        "target",
        *examples.LAG_FALLBACKS
    ) == [
        (14, log(15), 1, 26, 12, 11, 10, 7.5, sqrt(2.5), 2.5, 2),
        (21, log(22), 0, 33, 17, 17, 17, 17, sqrt(93.5), 0, 2),
    ]
    # The target dates are Tuesday 24 February and Tuesday 10 March.
    calendar_columns = [
        "target_weekday",
        "target_month",
        "target_day",
        "target_month_cos",
        *statistics.SEASONAL_MEANS,
    ]
    assert values(twelfth_order_rows, *calendar_columns) == [
        (1, 2, 24, 0.5, 19, 21.5),
        (1, 3, 10, 0, 19, 31),
    ]


def test_scoring_derives_horizon_from_last_order_and_uses_fleet_statistics_for_unknown_atms(
    spark, orders, amounts
):
    cases = [
        (1, 31, None),
        (1, 0, None),
        (1, 31, 0),
        (1, 31, 15),
        (1, 365, None),
        (2, 31, 500),
        (99, 31, None),
    ]
    rows = [
        {"n": n, "atm_id": atm_id, "target_date": day(offset), "horizon": horizon}
        for n, (atm_id, offset, horizon) in enumerate(cases)
    ]
    result = examples.build_scoring_examples(
        make_df(spark, rows), examples.get_latest_base_rows(orders, "amount"), amounts
    ).orderBy("n")
    lag_columns = ["prev_amount", "rolling_std_5cmd", "days_since_last"]
    assert values(
        result, "horizon", *lag_columns, "atm_median", "dmq_5", "target_is_payday"
    ) == [
        (3, 60, ATM_STD, 26, 25, 4, 1),
        (1, 60, ATM_STD, 26, 25, 4, 1),
        (3, 60, ATM_STD, 26, 25, 4, 1),
        (15, 30, ATM_STD, 28 / 3, 25, 4, 1),
        (90, 30, ATM_STD, 28 / 3, 25, 4, 1),
        (90, 80, FLEET_STD, 0, 80, 9, 1),
        (1, 40, FLEET_STD, 0, 30, 0, 0),
    ]
