"""Tests for row-level features and summaries, using small inputs with hand-computed results."""

from datetime import date, datetime
from math import sqrt

import pytest
from pytest import approx

from cashtide.operators import features, profiling, replenishment
from cashtide.operators.baselines import HistoricalMean, Naive, WeekdayMean
from tests.builders import (
    day,
    make_export,
    make_export_row,
    denomination_values,
    make_df,
    make_history,
)


@pytest.fixture(scope="module")
def orders(spark):
    """Return orders for ATM 1 (10 and 30 on Mondays, 90 on the Saturday between) and ATM 2 (20 on that Saturday)."""
    return make_history(spark, [0, 5, 7], amount=[10, 90, 30]).union(
        make_history(spark, [5], atm_id=2, amount=[20])
    )


def test_state_features_ignore_nulls_in_totals_and_allow_negative_lead_times(spark):
    state = {
        "soldes_5": 3.0,
        "soldes_100": -1.0,
        "k7hs_5": 1,
        "cassette_1": 5,
        "cassette_2": 0,
        "cassette_3": -2,
    }
    df = make_df(
        spark,
        [
            {"order_date": day(3), "delivery_date": day(1), **state},
            {"order_date": day(4)},
        ],
    )
    actual = features.add_state_features(df).orderBy("order_date").drop(*df.columns)
    assert actual.columns == [
        "total_soldes",
        "total_k7hs",
        "cassettes_actives",
        "delivery_delay",
    ]
    assert actual.collect() == [(2, 1, 1, -2), (0, 0, 0, 0)]


def test_seasonal_features_add_month_period_flags_and_cyclical_encodings(spark):
    april_orders = make_df(
        spark,
        [
            {"order_date": date(2026, 4, day_of_month)}
            for day_of_month in (5, 6, 10, 11, 20, 21, 25, 26)
        ],
    )
    rows_by_day = {
        row.order_date.day: row
        for row in features.add_seasonal_features(april_orders).collect()
    }
    for flag, expected_days in {
        "is_month_start": {5},
        "is_month_middle": {11, 20},
        "is_month_end": {26},
    }.items():
        assert {
            day_of_month for day_of_month, row in rows_by_day.items() if row[flag]
        } == expected_days
    monday = rows_by_day[6]
    assert (
        monday.day_of_year,
        monday.quarter,
        monday.weekday_sin,
        monday.weekday_cos,
    ) == (96, 2, 0, 1)
    assert (monday.day_of_year_sin, monday.day_of_year_cos) == approx(
        (0.99675, -0.08055), abs=1e-5
    )


def test_source_coverage_counts_active_rows_and_non_null_atm_ids(spark):
    excluded_rows = [
        make_export_row(1, on=-5, atm=7, dc_annule=1),
        make_export_row(2, on=50, atm=8, dc_annule=None),
    ]
    active_rows = [
        make_export_row(3),
        make_export_row(3, on=2, dc_annule=2),
        make_export_row(4, on=1, atm=None),
    ]
    coverage = profiling.compute_source_coverage(
        make_export(spark, excluded_rows + active_rows)
    )
    assert coverage.first() == (3, datetime(2026, 1, 5), datetime(2026, 1, 7), 1)


def test_plan_summaries(spark):
    def make_plan_row(atm_id: int, note_count: int) -> dict:
        alerts = {
            "is_command_exceptionnelle": atm_id == 1,
            "alerte_risque_vide": atm_id < 3,
        }
        totals = {
            "is_command": note_count > 0,
            "alerte_commande_supprimee": note_count == 0,
            "montant_total": 185 * note_count,
        }
        return {
            "atm_id": atm_id,
            **denomination_values("predictif", note_count),
            **denomination_values("k7hs", note_count == 0),
            **alerts,
            **totals,
        }

    plan = make_df(
        spark, [make_plan_row(1, 100), make_plan_row(2, 0), make_plan_row(3, 20)]
    )
    assert replenishment.summarize_plan(plan).first() == (3, 2, 1, 2, 1, 22_200)
    agencies = make_df(
        spark, [{"atm_id": atm_id, "agency_key": "a"} for atm_id in (1, 2)]
    )
    denomination_50_totals = replenishment.aggregate_notes_by_agency(
        plan, agencies
    ).filter("denomination = 50")
    assert sorted(denomination_50_totals.collect()) == [
        ("", 50, 1, 1, 0, 20, 1_000),
        ("a", 50, 2, 1, 1, 100, 5_000),
    ]
