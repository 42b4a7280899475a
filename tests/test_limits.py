"""Tests for order limits and shared insurance against a reference implementation that iterates over orders and banknotes."""

import random

import pytest

from cashtide.config import PlanningRules
from cashtide.operators import limits
from cashtide.queries import planning, planning_sql
from cashtide.schema import DENOMINATIONS
from tests.builders import counts, denomination_values, make_df, table
from tests.compare import assert_same_rows, run_duckdb_query

LOW_LIMIT_RULES = PlanningRules(
    minimum_order=200,
    carrier_max_value=1_500,
    carrier_notes_per_container=20,
    global_cap=6_000,
)


def expand_notes(note_counts) -> list[int]:
    """Expand per-denomination counts into a list of banknote values, largest first."""
    return sorted(
        (
            denom
            for denom, count in zip(DENOMINATIONS, note_counts, strict=True)
            for _ in range(count)
        ),
        reverse=True,
    )


def tally(notes: list[int]) -> tuple:
    return tuple(notes.count(denom) for denom in DENOMINATIONS)


def trim_to_limit(notes: list[int], limit: float, measure=sum) -> bool:
    """Pop the smallest notes from the end of the list until it is within the limit. Return whether any were removed."""
    original_count = len(notes)
    while notes and measure(notes) > limit:
        notes.pop()
    return len(notes) < original_count


def expected_insured_order(order: dict, committed_eur: float) -> tuple:
    notes = expand_notes(counts(order))
    coverage = order["insurance_amount"]
    cut_by_agency = coverage > 0 and trim_to_limit(notes, coverage - committed_eur)
    cut_by_global = trim_to_limit(notes, LOW_LIMIT_RULES.global_cap - committed_eur)
    zeroed = (cut_by_agency or cut_by_global) and sum(
        notes
    ) < LOW_LIMIT_RULES.minimum_order
    return tally([] if zeroed else notes), cut_by_agency, cut_by_global, zeroed


def make_random_orders(count: int) -> list[dict]:
    rng = random.Random(count)
    return [
        {
            "draft_id": draft_id,
            "atm_id": rng.randrange(-5, 40),
            "agency_key": rng.choice(
                ["large", "large", "large", f"small {rng.randrange(20)}", None]
            ),
            **denomination_values(
                "notes",
                [rng.choice([0, rng.randrange(upper_bound)]) for _ in DENOMINATIONS],
            ),
            "capped_delivery": rng.random() < 0.7,
            "nb_conteneurs": rng.choice([1, 2]),
            "insurance_amount": rng.choice(
                [0.0, 150.0, rng.uniform(0, 7_000), rng.uniform(0, 7_000)]
            ),
            "committed_eur": rng.uniform(0, 6_500),
        }
        for draft_id, upper_bound in enumerate(
            rng.choices([2, 4, 30], [5, 3, 1], k=count)
        )
    ]


def test_minimum_and_carrier_limits(spark):
    orders = make_random_orders(1_500)
    results = limits.apply_carrier_limits(
        limits.apply_minimum(make_df(spark, orders), LOW_LIMIT_RULES), LOW_LIMIT_RULES
    )
    for order, row in zip(orders, results.orderBy("draft_id").collect(), strict=True):
        below_minimum = sum(expand_notes(counts(order))) < LOW_LIMIT_RULES.minimum_order
        notes = [] if below_minimum else expand_notes(counts(order))
        cut_by_value = order["capped_delivery"] and trim_to_limit(
            notes, LOW_LIMIT_RULES.carrier_max_value
        )
        cut_by_notes = order["capped_delivery"] and trim_to_limit(
            notes, 20 * order["nb_conteneurs"], len
        )
        assert counts(row) == tally(notes)
        assert (row.below_minimum, row.cut_by_value, row.cut_by_notes) == (
            below_minimum,
            cut_by_value,
            cut_by_notes,
        )


def test_insurance_limits_on_individual_orders(spark):
    orders = make_random_orders(1_501)
    results = limits.apply_insurance(
        make_df(spark, orders), "committed_eur", LOW_LIMIT_RULES
    )
    for order, row in zip(orders, results.orderBy("draft_id").collect(), strict=True):
        assert (
            counts(row),
            row.cut_by_agency,
            row.cut_by_global,
            row.zeroed,
        ) == expected_insured_order(order, order["committed_eur"])


def test_totals_are_exact_up_to_bigint_max_and_null_on_overflow(spark, tmp_path):
    bigint_max, rng = 2**63 - 1, random.Random(0)
    edge_cases = [
        (2 * 10**16, 0),
        (bigint_max // 5, 0),
        (bigint_max // 5 + 1, 0),
        (bigint_max - 1, 1),
        (bigint_max, 1),
        (0, 0),
    ]
    orders = [(*edge_case, 0, 0, 0) for edge_case in edge_cases]
    orders += [
        tuple(rng.getrandbits(rng.randint(50, 63)) for _ in DENOMINATIONS)
        for _ in range(200)
    ]
    drafts = [
        {"draft_id": n, "atm_id": 1, **denomination_values("notes", notes)}
        for n, notes in enumerate(orders)
    ]
    table(spark, "draft_orders", drafts).write.parquet(
        str(tmp_path / "draft_orders.parquet")
    )
    table(spark, "atm_settings", [{"atm_id": 1}]).write.parquet(
        str(tmp_path / "atm_settings.parquet")
    )

    totals = [
        (sum(notes), sum(denom * count for denom, count in zip(DENOMINATIONS, notes)))
        for notes in orders
    ]
    expected = [
        (notes, *(total if total <= bigint_max else None for total in row_totals))
        for notes, row_totals in zip(orders, totals)
    ]
    for query in (planning.carrier_caps, planning.order_totals):
        rows = sorted(query(spark, str(tmp_path)).collect())
        assert [
            (counts(row), row.note_count, row.value_eur) for row in rows
        ] == expected
    assert_same_rows(
        planning.order_totals(spark, str(tmp_path)),
        run_duckdb_query(str(tmp_path), planning_sql.DRAFT_TOTALS),
    )


def test_trim_to_value_can_end_below_limit(spark):
    row = limits.trim_to_value(
        make_df(spark, [denomination_values("notes", 1)]), "160", "cut"
    ).first()
    assert (counts(row), row.cut) == ((0, 0, 0, 1, 1), True)
