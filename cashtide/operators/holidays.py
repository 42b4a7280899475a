"""Generate a dimension table of French public holidays, and build a calendar from any holiday table."""

from pyspark.sql import DataFrame

from cashtide.errors import SchemaError
from cashtide.functions.dates import (
    EASTER_OFFSETS,
    FIXED_HOLIDAYS,
    Calendar,
    easter_sunday,
)
from cashtide.functions.sql import to_aliased_columns
from cashtide.schema import require_columns


def generate_holidays(years: DataFrame) -> DataFrame:
    """Return one row per holiday date in each ``year``. If Ascension falls on a fixed holiday, both flags are set."""
    fixed = [
        f"(make_date(year, {month}, {day}), true)" for month, day in FIXED_HOLIDAYS
    ]
    movable = [f"(easter + {offset}, false)" for offset in EASTER_OFFSETS]
    return (
        years.selectExpr("year", f"{easter_sunday('year')} AS easter")
        .selectExpr(
            "year",
            f"inline(array({', '.join(fixed + movable)})) AS (holiday_date, fixed)",
        )
        .groupBy("holiday_date", "year")
        .agg(
            *to_aliased_columns(
                {"is_fixed": "any(fixed)", "is_movable": "any(NOT fixed)"}
            )
        )
    )


def generate_holidays_for_dates(df: DataFrame, date_column: str) -> DataFrame:
    """Return holidays for the years ``date_column`` spans, plus the next in case the latest date is a holiday eve."""
    year_range = df.selectExpr(
        f"year(min({date_column})) AS first", f"year(max({date_column})) + 1 AS last"
    )
    return generate_holidays(
        year_range.selectExpr("explode(sequence(first, last)) AS year")
    )


def build_calendar(holidays: DataFrame) -> Calendar:
    """Build a calendar from a table's ``holiday_date`` column, or its only column, ignoring nulls and duplicates.

    Only distinct dates are collected to the driver, so the result size is bounded by the date range. An invalid date
    raises :class:`SchemaError`, since skipping it would silently turn a holiday into a working day.
    """
    holidays = holidays.toDF("holiday_date") if len(holidays.columns) == 1 else holidays
    require_columns(holidays, ["holiday_date"])
    parsed_dates = holidays.dropna(subset="holiday_date").selectExpr(
        "string(try_cast(holiday_date AS date))"
    )
    holiday_dates = [day for (day,) in parsed_dates.distinct().collect()]
    if None in holiday_dates:
        raise SchemaError("the holiday table holds a value that is no date")
    return Calendar.of(holiday_dates)
