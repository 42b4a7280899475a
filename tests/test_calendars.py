"""Tests for custom holiday calendars, from the input table through enrichment, training and scoring. Holidays are synthetic."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from cashtide.errors import SchemaError
from cashtide.functions.dates import Calendar
from cashtide.operators.features import add_calendar_features
from cashtide.operators.holidays import build_calendar, generate_holidays
from cashtide.plans import boosting
from cashtide.queries.boosting import LIGHT_SETTINGS
from cashtide.session import create_local_df
from tests.builders import collect_column, day, make_df
from tests.compare import assert_same_rows, physical_plan


def make_date_range(spark, start: date, count: int):
    return spark.range(count).selectExpr(f"DATE '{start}' + int(id) AS order_date")


def get_flagged_days(dates, calendar: Calendar, condition: str) -> list[int]:
    return collect_column(
        add_calendar_features(dates, calendar).filter(condition), "day", by="order_date"
    )


def test_custom_holidays_replace_french_defaults_and_flag_eves_across_year_boundary(
    spark,
):
    holidays = [
        (date(2026, 12, 26),),
        (date(2026, 12, 27),),
        (date(2026, 12, 27),),
        (None,),
        (date(2027, 1, 1),),
    ]
    calendar = build_calendar(create_local_df(spark, holidays, "closed date"))
    dates = make_date_range(spark, date(2026, 12, 20), 20)
    assert get_flagged_days(dates, calendar, "is_holiday") == [26, 27, 1]
    assert get_flagged_days(dates, calendar, "is_eve_holiday") == [25, 26, 31]
    assert (
        get_flagged_days(
            dates,
            build_calendar(create_local_df(spark, [], "closed date")),
            "is_holiday OR is_eve_holiday",
        )
        == []
    )


def test_french_holiday_table_matches_default_flags_without_join(spark):
    calendar = build_calendar(
        generate_holidays(spark.range(2000, 2051).selectExpr("int(id) AS year"))
    )
    dates = make_date_range(spark, date(2000, 1, 1), 18_000)
    assert_same_rows(
        add_calendar_features(dates, calendar), add_calendar_features(dates)
    )
    assert "Join" not in physical_plan(add_calendar_features(dates, calendar))


def test_build_calendar_casts_strings_and_timestamps_and_rejects_invalid_input(spark):
    for value, dtype in (
        ("2026-03-02", "string"),
        (datetime(2026, 3, 2, 23), "timestamp_ntz"),
    ):
        assert build_calendar(
            create_local_df(spark, [(value,)], f"closed {dtype}")
        ) == Calendar.of([date(2026, 3, 2)])
    with pytest.raises(SchemaError, match="no date"):
        build_calendar(make_df(spark, [{"closed": "2026-02-30"}]))
    with pytest.raises(SchemaError, match="holiday_date"):
        build_calendar(make_df(spark, [{"closed": day(0), "name": "Founders' Day"}]))
