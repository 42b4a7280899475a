"""Strict string parsing expressions. Malformed input yields null instead of raising an error."""

from cashtide.functions.numbers import finite_or_default
from cashtide.functions.sql import literal

ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
PLAIN_DECIMAL = r"\A[+-]?(\d+(\.\d*)?|\.\d+)\z"
DECIMAL = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,4})?\z"
WHOLE_NUMBER = r"\A[+-]?\d+(\.0*)?\z"


def matches(text: str, pattern: str) -> str:
    """Check whether the text matches a regular expression."""
    return f"({text} RLIKE {literal(pattern)})"


def parse_date(text: str) -> str:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return f"IF({matches(text, ISO_DATE)}, try_cast({text} AS date), NULL)"


def parse_number(text: str, data_type: str) -> str:
    """Parse a numeric string such as ``-12.5`` or ``2e-07``. Integer types accept ``12.0`` but not ``12.5``."""
    if data_type == "double":
        return f"IF({matches(text, DECIMAL)}, {finite_or_default(f'try_cast({text} AS double)')}, NULL)"
    # Avoid casting through double, which would lose precision for IDs above 2^53.
    as_decimal = f"try_cast({text} AS decimal(38, 18))"
    return (
        f"CASE WHEN {matches(text, WHOLE_NUMBER)} THEN try_cast(substring_index({text}, '.', 1) AS {data_type}) "
        f"WHEN {matches(text, DECIMAL)} AND {as_decimal} % 1 = 0 THEN try_cast({as_decimal} AS {data_type}) END"
    )


def parse(text: str, data_type: str) -> str:
    """Parse a string as ``data_type``. Booleans must be ``true`` or ``false`` (case-insensitive)."""
    if data_type == "date":
        return parse_date(text)
    if data_type == "boolean":
        return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    if data_type in ("double", "bigint", "int"):
        return parse_number(text, data_type)
    return text if data_type == "string" else f"try_cast({text} AS {data_type})"


def equals_ignore_case(text: str, expected: str) -> str:
    """Check whether the text equals ``expected``, ignoring case and surrounding Unicode whitespace. False for null."""
    escaped = expected.replace(r"\E", r"\E\\E\Q")
    pattern = rf"(?iU)\A\s*\Q{escaped}\E\s*\z"
    return f"({matches(text, pattern)} IS TRUE)"
