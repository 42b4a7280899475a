"""Tests for the cleaning rules, the join of header and detail exports, and the ingestion job."""

import logging
from datetime import date, datetime

import pytest

from cashtide.config import CleaningRules
from cashtide.operators import cleaning, merging
from cashtide.schema import LOADED_COLUMNS
from tests.builders import collect_column, day, make_export, make_export_row, make_df


@pytest.fixture
def dirty(spark):
    return make_export(
        spark,
        [
            make_export_row(1, 10.0, dc_annule=1),
            make_export_row(1, 11.0, on=3),
            make_export_row(2, -1.0),
            make_export_row(2, 100.0),
            make_export_row(3, float("nan")),
            make_export_row(3, 30.0, on=2, atm=2, dc_annule=None),
            make_export_row(4, 500_000.0, dc_date_cmd=datetime(2026, 12, 31, 23, 59)),
            make_export_row(5, 50.0, dc_date_cmd=datetime(2025, 12, 31, 23, 59)),
            make_export_row(6, 0.0, on=2),
            make_export_row(6, 61.0),
            make_export_row(None),
        ],
    )


def test_cleaning_rules_apply_in_order(dirty):
    cleaned = cleaning.clean_orders(dirty)
    assert cleaned.columns == LOADED_COLUMNS
    assert dict(cleaned.select("order_id", "amount").collect()) == {
        1: 11.0,
        3: 30.0,
        4: 500_000.0,
        6: 0.0,
    }


def test_rejected_rows_report_first_failed_rule(dirty):
    assert {
        row.row_no: (row.reason, row.first_row_no)
        for row in cleaning.find_rejected_rows(dirty).collect()
    } == {
        1: ("cancelled", None),
        3: ("invalid_amount", None),
        4: ("duplicate", 3),
        5: ("missing_value", None),
        8: ("out_of_period", None),
        10: ("duplicate", 9),
        11: ("missing_value", None),
    }


def test_period_and_amount_limits_are_configurable(dirty):
    rules = CleaningRules(date(2025, 12, 31), day(2), min_amount=-1.0, max_amount=40.0)
    assert collect_column(cleaning.clean_orders(dirty, rules), "order_id") == [2, 3, 6]


def test_casts_string_columns_with_workbook_headers(spark):
    headers = ("DC_Commande_Id", "DC_Date_Cmd", "DC_Montant_Cmd")
    rows = [
        (1, "2026-02-01", "12.5"),
        (2, "2026-02-01", "n/a"),
        (2, "2026-02-02", "7"),
        (3, "soon", "7"),
    ]
    raw = make_df(
        spark,
        [{"DC_Automate_Id": 1, **dict(zip(headers, row, strict=True))} for row in rows],
    )
    assert cleaning.clean_orders(raw, position=()).collect() == [
        (1, 1, date(2026, 2, 1), 12.5)
    ]
    assert cleaning.compute_cleaning_counts(raw, position=()).first() == (
        4,
        0,
        1,
        0,
        1,
        1,
        1,
    )


@pytest.mark.parametrize(
    ("shared", "expected"),
    [
        (["site", "Id_Commande", "dc_commande_id"], "dc_commande_id"),
        (["site", "Id_Commande"], "Id_Commande"),
        (["a", "b"], "a"),
    ],
)
def test_resolves_join_key(spark, shared, expected):
    df = make_df(spark, [dict.fromkeys(shared, 1)])
    assert merging.resolve_join_key(df, df) == expected
    assert merging.resolve_join_key(df, df, shared[0]) == shared[0]
