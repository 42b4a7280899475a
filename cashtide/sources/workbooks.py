"""Read orders from spreadsheet exports. The input is a DataFrame of ``file_name`` and ``content``, one row per workbook.

Orders are on the first sheet in tab order; its first row holds the ordering system's headers, in any order.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cashtide.errors import EmptySourceError
from cashtide.functions.parsing import PLAIN_DECIMAL, matches, parse_date, parse_number
from cashtide.functions.sql import literal, with_columns
from cashtide.schema import FIELDS, LOADED_COLUMNS
from cashtide.sources.decoders import decode_cells, decode_workbook
from cashtide.sources.files import decode_each, read_files, with_loaded_columns

# Sort key that orders rows across all files.
POSITION_COLUMNS = ("file_name", "sheet_row")

# Excel serial dates count days from this epoch; the bounds are 0001-01-01 and 9999-12-31.
EPOCH = "1899-12-30"
FIRST_DAY = -693_593
LAST_DAY = 2_958_465
# Sentinel for an amount that is present but not numeric. It is always out of range, so the order fails validation.
UNREADABLE_AMOUNT = -sys.float_info.max

_FILE_COLUMNS = (
    "sheet_count int, column_count int, data_rows bigint, missing array<string>"
)
_ROW_COLUMNS = "sheet_row int, cells array<struct<kind: string, text: string>>, has_all_columns boolean"


def read_workbook_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.xlsx`` files in a directory."""
    return read_files(spark, path, "*.xlsx")


def decode_workbooks(files_df: DataFrame, with_rows: bool = True) -> DataFrame:
    """Parse each workbook once, for use by :func:`audit_files` and :func:`extract_order_rows`."""
    decode = partial(
        decode_workbook, headers=[field.header for field in FIELDS], with_rows=with_rows
    )
    sheets_df = decode_each(files_df, decode, f"{_FILE_COLUMNS}, {_ROW_COLUMNS}")
    tagged_df = with_columns(
        sheets_df, {"amount_kind": f"cells[{LOADED_COLUMNS.index('amount')}].kind"}
    )
    amount_expr = f"coalesce(amount, IF(amount_kind = 'text', {literal(UNREADABLE_AMOUNT)}, NULL))"
    return with_columns(
        with_loaded_columns(tagged_df, "cells", _cast_cell), {"amount": amount_expr}
    ).drop("amount_kind")


def extract_cells(files_df: DataFrame) -> DataFrame:
    """Return the non-empty cells of all sheets as raw text. An unreadable file yields one row with a null ``sheet_no``."""
    cell_schema = "struct<column_no: int, kind: string, text: string>"
    schema = (
        f"sheet_no int, sheet_name string, sheet_row int, cells array<{cell_schema}>"
    )
    return decode_each(files_df, decode_cells, schema).selectExpr(
        "* EXCEPT (cells)", "inline_outer(cells)"
    )


def audit_files(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``status`` and counts. Counts are null for unreadable files."""
    status_expr = """CASE
        WHEN sheet_count IS NULL THEN 'unreadable'
        WHEN array_size(missing) > 0 THEN 'missing_columns'
        WHEN data_rows = 0 THEN 'empty'
        ELSE 'ok'
    END"""
    count_exprs = [
        "sheet_count",
        "column_count",
        "array_size(missing) AS missing_count",
        "data_rows",
    ]
    return decoded_df.filter("sheet_row IS NULL").selectExpr(
        "file_name", f"{status_expr} AS status", *count_exprs
    )


def extract_order_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the raw order rows of valid files, with the loaded columns and :data:`POSITION_COLUMNS`."""
    return decoded_df.filter("has_all_columns").selectExpr(
        *LOADED_COLUMNS, *POSITION_COLUMNS
    )


def extract_partial_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the rows of one half of a split export, with the loaded columns present in any of its files.

    Raises :class:`EmptySourceError` for a corrupt file, because a merge would silently lose its data.
    """
    if (
        corrupt_file := audit_files(decoded_df).filter("status = 'unreadable'").first()
    ) is not None:
        raise EmptySourceError(f"workbook {corrupt_file.file_name} is unreadable")
    presence_exprs = [
        f"any(NOT array_contains(missing, {literal(field.header)})) AS {field.name}"
        for field in FIELDS
    ]
    is_present = decoded_df.selectExpr(*presence_exprs).first()
    return decoded_df.filter("sheet_row IS NOT NULL").selectExpr(
        *(name for name in LOADED_COLUMNS if is_present[name])
    )


def _cast_cell(cell: str, data_type: str) -> str:
    """Build a SQL expression that casts a cell to ``data_type``; unsupported values become null."""
    kind, text = f"{cell}.kind", f"{cell}.text"
    if data_type == "string":
        return f"IF({kind} = 'text', {text}, NULL)"
    if data_type == "date":
        serial = f"try_cast({text} AS double)"
        from_serial = f"IF({serial} >= {FIRST_DAY} AND {serial} < {LAST_DAY + 1}, DATE '{EPOCH}' + int(floor({serial})), NULL)"
        exprs_by_kind = {
            "number": from_serial,
            "text": parse_date(text),
            "date": f"try_cast({text} AS date)",
        }
        return f"CASE {kind} {' '.join(f'WHEN {literal(k)} THEN {expr}' for k, expr in exprs_by_kind.items())} END"
    is_number = f"{kind} IN ('number', 'boolean') OR {kind} = 'text' AND {matches(text, PLAIN_DECIMAL)}"
    return f"IF({is_number}, {parse_number(text, data_type)}, NULL)"
