"""Rounding and missing-value conventions for doubles."""


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite. Spark sorts NaN above infinity, so one comparison covers both."""
    return f"abs({value}) < double('inf')"


def finite_or_default(value: str, default: str = "NULL") -> str:
    """Replace null, NaN and infinite values with ``default``."""
    return f"IF({is_finite(value)}, {value}, {default})"


def non_negative(value: str) -> str:
    """Replace negative, null, NaN and infinite values with 0."""
    return f"greatest({finite_or_default(value, '0')}, 0)"


def round_half_even(value: str, decimals: int = 2) -> str:
    """Scale a double, round half to even and scale back. Adding 0 normalises negative zero.

    Spark's ``round`` and ``bround`` use the decimal representation instead, so they break some ties differently.
    """
    return f"(rint(({value}) * {10**decimals}) / {10**decimals} + 0)"


def snap_to_zero(value: str, tolerance: float) -> str:
    """Replace values within ``tolerance`` of 0 with exactly 0."""
    return f"IF(abs({value}) <= {tolerance!r}D, 0D, {value})"


def sample_stddev(value: str) -> str:
    """Build a sample standard deviation aggregate: null for a single value, exactly 0 for multiple equal values."""
    return f"CASE WHEN min({value}) < max({value}) THEN stddev_samp({value}) WHEN count({value}) > 1 THEN 0D END"


def slope(count: str, total: str, weighted_total: str, mean_position: str) -> str:
    """Compute the least-squares slope of ``count`` values at consecutive positions; 0 for fewer than two values.

    ``weighted_total`` is the sum of value times position. For integer amounts every step before the division is exact,
    so a slope on a rounding boundary is rounded the same way regardless of partitioning.
    """
    cross_product_sum = f"(({weighted_total}) - ({total}) * ({mean_position}))"
    return f"coalesce(try_divide({cross_product_sum} * 12, pow({count}, 3) - ({count})), 0)"
