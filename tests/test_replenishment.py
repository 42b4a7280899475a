"""Tests for cassette states and replenishment planning rules, using hand-computed examples."""

from dataclasses import replace

import pytest

from cashtide.config import PlanningRules
from cashtide.operators import cassettes, features
from cashtide.operators.replenishment import (
    PlanDays,
    PlanningInputs,
    assess_risk,
    plan_orders,
    compute_top_ups,
)
from cashtide.schema import BALANCE_COLUMNS
from tests.builders import (
    counts,
    day,
    denomination_values,
    make_df,
    make_history,
    table,
)

PLAN_DAYS = PlanDays(day(20), day(23))
CONSUMPTION = (100.0, 80.0, 60.0, 40.0, 20.0)
DECLINING_BALANCES = [500 - 5 * i for i in range(20)]


def make_state(spark, balances, consumption=CONSUMPTION, stuck=False, divisor=1.0):
    cassette_state = (
        denomination_values("soldes", balances)
        | denomination_values("stuck", stuck)
        | denomination_values("stocked", True)
    )
    return make_df(
        spark,
        [
            {"atm_id": 1}
            | cassette_state
            | denomination_values("dmq_total", consumption)
            | denomination_values("dmq_divisor", divisor)
        ],
    )


def settings(spark, **overrides) -> PlanningInputs:
    row = {"atm_id": 1, **denomination_values("nb_cassettes", 1), **overrides}
    return PlanningInputs(atm_settings=table(spark, "atm_settings", [row]))


def make_declining_history(spark, **balances):
    return make_history(
        spark, **{**dict.fromkeys(BALANCE_COLUMNS, DECLINING_BALANCES), **balances}
    )


def test_cassette_is_stuck_after_three_zero_deltas_or_when_balance_is_missing(spark):
    orders = make_declining_history(
        spark,
        soldes_20=DECLINING_BALANCES[:16] + [42, 42, 42 + 1e-7, 42],
        soldes_50=DECLINING_BALANCES[:17] + [42] * 3,
    )
    assert counts(cassettes.detect_stuck_cassettes(orders).first(), "stuck") == (
        False,
        False,
        True,
        False,
        False,
    )
    assert cassettes.compute_current_states(orders.drop("soldes_5")).first().stuck_5
    assert (
        cassettes.detect_stuck_cassettes(orders, PlanningRules(stuck_changes=2))
        .first()
        .stuck_50
    )
    assert (
        not cassettes.detect_stuck_cassettes(orders, PlanningRules(stuck_window=3))
        .first()
        .stuck_20
    )
    assert (
        not cassettes.detect_stuck_cassettes(make_history(spark, soldes_5=[0, 0, 0]))
        .first()
        .stuck_5
    )


def test_consumption_uses_feature_mean_and_falls_back_to_mean_balance_decrease(spark):
    orders = make_history(spark, soldes_5=[100, 90, 120, 100, 70, 70])
    rate_expr = "dmq_total_5 / dmq_divisor_5"
    assert (
        cassettes.compute_current_states(features.add_consumption(orders))
        .selectExpr(rate_expr)
        .first()[0]
        == 25 / 6
    )
    assert (
        cassettes.compute_current_states(orders).selectExpr(rate_expr).first()[0] == 20
    )


def test_balance_at_loading_includes_only_due_pending_orders(spark):
    notes = denomination_values("pending", (1_000.0, 800.0, 500.0, 200.0, 100.0))
    pending = table(
        spark,
        "pending_orders",
        [{"atm_id": 1, "loading_date": day(n), **notes} for n in (20, 23, 24)],
    )
    row = compute_top_ups(
        make_state(spark, 500.0),
        PLAN_DAYS,
        inputs=PlanningInputs(pending_orders=pending),
    ).first()
    assert counts(row, "balance_at_loading") == (1_250, 1_100, 850, 600, 550)
    assert counts(row) == (1_250, 1_400, 1_650, 1_900, 1_950)


def test_same_day_delivery_leaves_balance_unchanged(spark):
    assert (
        counts(
            compute_top_ups(
                make_state(spark, 300.0), PlanDays(day(20), day(20))
            ).first(),
            "balance_at_loading",
        )
        == (300,) * 5
    )


def test_top_ups_round_half_to_even_with_exact_arithmetic(spark):
    row = compute_top_ups(
        make_state(spark, (2.5, 3.5, 0.5, 1e300, -9.0), 0.0), PLAN_DAYS
    ).first()
    assert counts(row) == (2_498, 2_496, 2_500, 0, 2_500)


def test_no_stockout_risk_when_evening_balance_equals_daily_consumption(spark):
    no_order_rules = PlanningRules(minimum_order=10**9)
    assert (
        not assess_risk(
            make_state(spark, 28.0, 700.0, divisor=100.0), PLAN_DAYS, no_order_rules
        )
        .first()
        .at_risk
    )
    assert (
        assess_risk(
            make_state(spark, 28.0, 701.0, divisor=100.0), PLAN_DAYS, no_order_rules
        )
        .first()
        .at_risk
    )


def test_order_for_nearly_empty_atm_is_limited_to_global_cap(spark):
    row = plan_orders(
        make_state(spark, (200.0, 150.0, 100.0, 60.0, 30.0)), PLAN_DAYS
    ).first()
    assert (counts(row, "predictif"), row.montant_total, row.is_command) == (
        (0, 0, 0, 1_000, 2_500),
        300_000,
        True,
    )


def test_order_for_nearly_full_atm_covers_expected_consumption(spark):
    row = plan_orders(make_state(spark, 2_490.0), PLAN_DAYS).first()
    assert (counts(row, "predictif"), row.montant_total) == (
        (260, 210, 160, 110, 60),
        18_100,
    )


def test_order_is_suppressed_with_alert_when_atm_has_no_cassettes(spark):
    row = plan_orders(
        make_state(spark, 100.0),
        PLAN_DAYS,
        inputs=settings(spark, **denomination_values("nb_cassettes", 0)),
    ).first()
    assert counts(row, "k7hs") == (True,) * 5
    assert (row.is_command, row.alerte_commande_supprimee, row.alerte_risque_vide) == (
        False,
        True,
        False,
    )


def test_cassette_swap_ignores_minimum_order_but_keeps_suppression_alert(spark):
    states = make_state(spark, 2_500.0, 0.0, stuck=(False, False, True, True, True))
    row = plan_orders(
        states, PLAN_DAYS, inputs=settings(spark, mode_chargement=" Clic-Clac\xa0")
    ).first()
    assert counts(row, "predictif") == (2_500, 2_500, 0, 0, 0)
    assert row.is_command and row.alerte_commande_supprimee


@pytest.mark.parametrize(
    ("round_day", "expected"), [(23, (1_250,) * 5), (22, (0, 0, 0, 0, 750))]
)
def test_exceptional_order_requires_delivery_round_and_ignores_carrier_limits(
    spark, round_day, expected
):
    delivery_rounds = table(
        spark,
        "delivery_rounds",
        [{"atm_id": 1, "round_date": day(round_day), "round_id": 1}],
    )
    inputs = replace(
        settings(spark, mode_livraison="axytrans"), delivery_rounds=delivery_rounds
    )
    row = plan_orders(make_state(spark, 0.0), PLAN_DAYS, inputs=inputs).first()
    assert counts(row, "predictif") == expected
    assert (row.alerte_risque_vide, row.is_command_exceptionnelle) == (
        True,
        round_day == 23,
    )


def test_capacities_loading_factor_and_consumption_are_configurable(spark):
    rules = PlanningRules(
        notes_per_cassette={5: 100, 10: 200, 20: 300, 50: 400, 100: 500},
        loading_factor=1.0,
    )
    inputs = PlanningInputs(
        consumption=make_df(spark, [{"atm_id": 1, **denomination_values("dmq", 10.0)}])
    )
    row = plan_orders(make_state(spark, 100.0), PLAN_DAYS, rules, inputs).first()
    assert counts(row, "predictif") == (10, 110, 210, 310, 410)


def test_current_balances_override_historical_balances(spark):
    balances = make_df(
        spark,
        [
            {"atm_id": atm_id, **denomination_values("soldes", 2_012.5)}
            for atm_id in (1, 2)
        ],
    )
    states = cassettes.compute_states_from_balances(
        balances, make_declining_history(spark)
    )
    with_history, without_history = (
        plan_orders(states, PLAN_DAYS).orderBy("atm_id").collect()
    )
    assert counts(with_history, "predictif") == (500,) * 5
    assert counts(without_history, "k7hs") == (True,) * 5


def test_stuck_cassette_detection_optionally_includes_current_balance(spark):
    orders = make_history(spark, soldes_5=[7, 7, 7], soldes_10=[7, 7, 7]).union(
        make_history(spark, atm_id=2, soldes_5=[7, 7, 7, 7], soldes_10=[7, 7, 7, 7])
    )
    balances = make_df(
        spark,
        [{"atm_id": atm_id, "soldes_5": 7.0, "soldes_10": 6.0} for atm_id in (1, 2, 3)],
    )

    def collect_stuck_flags(include_current: bool) -> list:
        states = cassettes.compute_states_from_balances(
            balances, orders, PlanningRules(stuck_counts_current=include_current)
        )
        return states.orderBy("atm_id").select("stuck_5", "stuck_10").collect()

    assert collect_stuck_flags(False) == [(False, False), (True, True), (True, True)]
    assert collect_stuck_flags(True) == [(True, False), (True, False), (True, True)]
