"""Tests for order features: hand-computed examples, and invariance to how long histories are segmented."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cashtide.operators import features
from cashtide.operators.history import IS_OVERLAP, SEGMENT_KEYS, Segments
from cashtide.operators.holidays import generate_holidays
from cashtide.operators.skew import SLICE_ROWS_OPTION
from cashtide.queries import inputs
from cashtide.sources.store import materialize
from tests.builders import collect_column, make_df, make_history
from tests.compare import assert_same_rows


def test_enrich_matches_hand_computed_features(spark):
    balances = {"soldes_5": [100, 200, 150], "soldes_10": [200, 300, 250]}
    orders = make_history(spark, [0, 3, 7], amount=[10_000, 15_000, 12_000], **balances)
    enriched = features.enrich(orders).orderBy("order_id").toArrow().to_pydict()
    expected = {
        "days_since_last_order": [0, 3, 4],
        "last_order_amount": [0, 10_000, 15_000],
        "avg_reload_frequency": [0, 1.5, 2.33],
        "avg_order_amount": [0, 10_000, 12_500],
        "std_order_amount": [0, 0, 3_535.53],
        "order_count_last_30d": [0, 1, 2],
        "dmq_volatilite": [0, 0, 3_535.53],
        "dmq_trend_7j": [0, 0, 5_000],
        "dmq_debut_mois_ratio": [1, 1.5, 0.96],
        "total_soldes": [300, 500, 400],
        "weekday_name": ["Lundi", "Jeudi", "Lundi"],
        "dmq_100": [0, 0, 0],
    }
    assert {column: enriched[column] for column in expected} == expected
    assert not {"total_ajustement", "soldes_ratio_assurance"} & set(enriched)


def test_adds_balance_to_insurance_ratio_when_insurance_amount_is_present(spark):
    orders = make_history(
        spark, amount=[1, 1], soldes_5=[500, 500], insurance_amount=[3_000, 0]
    )
    assert collect_column(features.enrich(orders), "soldes_ratio_assurance") == [
        0.167,
        0,
    ]


def test_30_day_order_count_excludes_same_day_orders(spark):
    orders = make_history(spark, [0, 0, 30, 31], amount=[1, 1, 1, 1])
    assert collect_column(
        features.add_history_features(orders), "order_count_last_30d"
    ) == [0, 0, 2, 1]


def test_consumption_requires_three_prior_balance_drops(spark):
    orders = make_history(spark, soldes_20=[100, 90, 120, 100, 70, 70])
    assert collect_column(features.add_consumption(orders), "dmq_20") == [
        0,
        0,
        0,
        0,
        10,
        15,
    ]


def test_raw_consumption_fills_only_missing_columns(spark):
    filled = features.add_raw_consumption(
        make_history(spark, soldes_5=[9, 2, 5], soldes_10=[9, 2, 5], dmq_10=[1, 1, 1])
    )
    assert [
        collect_column(filled, column) for column in ("dmq_5", "dmq_10", "dmq_20")
    ] == [[0, 7, 0], [1, 1, 1], [0, 0, 0]]


def test_generates_holidays_for_known_years(spark):
    holidays = generate_holidays(
        make_df(
            spark, [{"year": year} for year in (1954, 1981, 1997, 2008, 2026, 2038)]
        )
    ).collect()
    counts_by_year = {
        year: sum(row.year == year for row in holidays) for year in (1997, 2008, 2026)
    }
    assert counts_by_year == {1997: 10, 2008: 10, 2026: 11}
    easter_mondays = {
        date(1954, 4, 19),
        date(1981, 4, 20),
        date(2026, 4, 6),
        date(2038, 4, 26),
    }
    assert easter_mondays <= {row.holiday_date for row in holidays if row.is_movable}
    fixed_and_movable = {
        row.holiday_date for row in holidays if row.is_fixed and row.is_movable
    }
    assert fixed_and_movable == {date(1997, 5, 8), date(2008, 5, 1)}


def test_holiday_flags_match_holiday_table_over_400_years(spark):
    dates = spark.range(146_097).selectExpr("DATE '1900-01-01' + int(id) AS order_date")
    flagged = features.add_calendar_features(dates)
    holidays = generate_holidays(spark.range(1900, 2300).toDF("year")).select(
        "holiday_date"
    )
    assert_same_rows(
        flagged.filter("is_holiday").selectExpr("order_date AS holiday_date"), holidays
    )
    assert flagged.filter("order_date = '2026-12-31'").select(
        "is_eve_holiday", "is_payday"
    ).first() == (True, True)


def test_future_orders_do_not_leak_into_features(spark, awkward_dir):
    orders = materialize(inputs.load_clean_orders(spark, awkward_dir))
    before_cutoff = "order_date < '2026-07-01'"
    assert_same_rows(
        features.enrich(orders).filter(before_cutoff),
        features.enrich(orders.filter(before_cutoff)),
    )


@pytest.mark.parametrize("days", [1, 300])
def test_segment_size_is_bounded_for_skewed_key(spark, configure, days):
    configure(SLICE_ROWS_OPTION, 2_000)
    orders = spark.range(90_000).selectExpr(
        "id AS order_id",
        "IF(id % 3 = 0, -1, id % 1000) AS atm_id",
        f"DATE '2026-01-01' + int(id % {days}) AS order_date",
    )
    segmented = Segments.of(orders, before=29, after=90).rows
    assert (
        segmented.groupBy(*SEGMENT_KEYS).count().agg(F.max("count")).first()[0] < 3_000
    )
    assert_same_rows(Segments.own_rows(segmented), orders)
    assert segmented.filter(IS_OVERLAP).count() < 9_000


@pytest.mark.usefixtures("tiny_slices")
def test_large_constant_amounts_have_zero_stddev_across_segments(spark):
    orders = spark.range(3_000).selectExpr(
        "id AS order_id",
        "1L AS atm_id",
        "DATE '2026-01-01' + int(id div 40) AS order_date",
        "499999.99D AS amount",
    )
    assert features.add_history_features(orders).select(
        "std_order_amount"
    ).distinct().collect() == [(0.0,)]
