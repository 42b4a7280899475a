"""Date expressions for the banking calendar (French by default). Weekdays run from 0 (Monday) to 6."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from cashtide.functions.sql import literal

WEEKDAY_NAMES = (
    "Lundi",
    "Mardi",
    "Mercredi",
    "Jeudi",
    "Vendredi",
    "Samedi",
    "Dimanche",
)

# French public holidays on fixed dates, as (month, day).
FIXED_HOLIDAYS = ((1, 1), (5, 1), (5, 8), (7, 14), (8, 15), (11, 1), (11, 11), (12, 25))
# Easter Monday, Ascension and Whit Monday, as days after Easter Sunday.
EASTER_OFFSETS = (1, 39, 50)

DAYS_PER_YEAR = 365.25


def weekday_name(weekday: str) -> str:
    """Return the French name for a weekday number."""
    return f"array({', '.join(map(literal, WEEKDAY_NAMES))})[{weekday}]"


def is_weekend(day: str) -> str:
    """Check whether the date is a Saturday or a Sunday."""
    return f"(weekday({day}) >= 5)"


def easter_sunday(year: str) -> str:
    """Compute Gregorian Easter, the Sunday after the paschal full moon, using Gauss's algorithm."""
    century = f"({year} div 100)"
    metonic_year = f"({year} % 19)"
    moon_shift = f"(15 + (3 * {century} + 3) div 4 - (8 * {century} + 13) div 25)"
    raw_offset = f"((19 * {metonic_year} + {moon_shift}) % 30)"
    # The raw offset counts days from 21 March to the full moon; its top one or two values are reduced by a day.
    offsets = f"IF({metonic_year} > 10, sequence(0, 27) || array(27, 28), sequence(0, 28) || array(28))"
    return f"next_day(make_date({year}, 3, 21) + get({offsets}, int({raw_offset})), 'Sunday')"


def is_holiday(day: str) -> str:
    """Check whether the date is a French public holiday. Movable holidays all fall between March and June."""
    fixed = tuple(100 * month + day_of_month for month, day_of_month in FIXED_HOLIDAYS)
    movable = f"month({day}) BETWEEN 3 AND 6 AND datediff({day}, {easter_sunday(f'year({day})')}) IN {EASTER_OFFSETS}"
    return f"(100 * month({day}) + day({day}) IN {fixed} OR {movable})"


@dataclass(frozen=True)
class Calendar:
    """Holiday calendar that uses only the ISO dates in ``listed``, or the French public holidays if it is None."""

    listed: tuple[str, ...] | None = None

    @classmethod
    def of(cls, holidays: Iterable[date | str] | None) -> "Calendar":
        """Create a calendar from the given holidays, removing duplicates."""
        return cls(
            None if holidays is None else tuple(sorted({str(day) for day in holidays}))
        )

    def is_holiday(self, day: str) -> str:
        """Check whether the date is a holiday. Spark converts the IN list to a hash set, so no join is needed."""
        if self.listed is None:
            return is_holiday(day)
        return (
            f"({day} IN ({', '.join(f'DATE {literal(d)}' for d in self.listed)}))"
            if self.listed
            else "false"
        )


def is_payday(day: str) -> str:
    """Check whether wages (from the 28th) or benefits (on the 5th) are paid on the date."""
    return f"(day({day}) >= 28 OR day({day}) = 5)"


def cyclical_encoding(name: str, value: str, period: float) -> dict[str, str]:
    """Encode a periodic value as ``<name>_sin`` and ``<name>_cos``, so the end of a cycle is adjacent to its start."""
    return {
        f"{name}_{func}": f"{func}(2 * pi() * {value} / {literal(period)})"
        for func in ("sin", "cos")
    }


def calendar_columns(day: str, calendar: Calendar = Calendar()) -> dict[str, str]:
    """Build the calendar columns for a date, including holiday and payday flags."""
    return {
        "year": f"year({day})",
        "month": f"month({day})",
        "day": f"day({day})",
        "weekday": f"weekday({day})",
        "weekday_name": weekday_name(f"weekday({day})"),
        "is_weekend": is_weekend(day),
        "week_number": f"weekofyear({day})",
        "is_holiday": calendar.is_holiday(day),
        "is_eve_holiday": calendar.is_holiday(f"date_add({day}, 1)"),
        "is_payday": is_payday(day),
    }


def seasonal_columns(day: str) -> dict[str, str]:
    """Build seasonality features for a date: its position in the month and year, plus cyclical encodings."""
    return {
        "day_of_year": f"dayofyear({day})",
        "quarter": f"quarter({day})",
        "is_month_start": f"day({day}) <= 5",
        "is_month_middle": f"day({day}) BETWEEN 11 AND 20",
        "is_month_end": f"day({day}) > 25",
        **cyclical_encoding("day_of_year", f"dayofyear({day})", DAYS_PER_YEAR),
        **cyclical_encoding("weekday", f"weekday({day})", 7),
    }
