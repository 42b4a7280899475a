"""Builders for small synthetic test inputs."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cashtide.schema import per_denomination
from cashtide.session import create_local_df
from cashtide.sources.tables import SCHEMAS

MONDAY = date(2026, 1, 5)

_TYPES = {int: "bigint", float: "double", str: "string", date: "date", bool: "boolean"}


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``MONDAY``."""
    return MONDAY + timedelta(days=offset)


def denomination_values(prefix: str, values) -> dict:
    """Map a prefix's five denomination columns to five values, or to a single repeated scalar."""
    return dict(
        zip(
            per_denomination(prefix),
            values if isinstance(values, Sequence) else [values] * 5,
            strict=True,
        )
    )


def make_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    """Build a DataFrame from rows, inferring the schema from their non-null values."""
    column_types = {
        name: _TYPES[type(value)]
        for row in rows
        for name, value in row.items()
        if value is not None
    }
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
    return create_local_df(
        spark, [[row.get(name) for name in column_types] for row in rows], schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the named input table's schema. Missing columns default to null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return create_local_df(
        spark, [[row.get(column) for column in columns] for row in rows], SCHEMAS[name]
    )


def make_export_row(
    order_id: int | None,
    amount: float | None = 100.0,
    on: int = 0,
    atm: int | None = 1,
    **overrides,
) -> dict:
    """Build a raw export row for an order placed on :func:`day` ``on``."""
    placed_at = datetime.combine(day(on), datetime.min.time())
    base_fields = {
        "dc_commande_id": order_id,
        "dc_automate_id": atm,
        "dc_date_cmd": placed_at,
        "dc_montant_cmd": amount,
    }
    return {**base_fields, "dc_annule": 0, "exported_at": placed_at, **overrides}


def make_export(
    spark: SparkSession, rows: Iterable[Mapping], first_row_no: int = 1
) -> DataFrame:
    """Build a raw export DataFrame, assigning ``row_no`` in input order."""
    return table(
        spark,
        "cash_orders",
        [{"row_no": row_no, **row} for row_no, row in enumerate(rows, first_row_no)],
    )


def make_history(
    spark: SparkSession,
    days: Iterable[int] | None = None,
    atm_id: int = 1,
    **series: Sequence[float],
) -> DataFrame:
    """Build one ATM's clean order history from the given columns. ``days`` defaults to consecutive days."""
    values = list(zip(*series.values(), strict=True))
    rows = [
        {
            "order_id": order_id,
            "atm_id": atm_id,
            "order_date": day(offset),
            **dict(zip(series, map(float, row), strict=True)),
        }
        for order_id, (offset, row) in enumerate(
            zip(days or range(len(values)), values, strict=True), 1_000 * atm_id
        )
    ]
    return make_df(spark, rows)


def collect_column(df: DataFrame, name: str, by: str = "order_id") -> list:
    """Collect one column's values, sorted by the ``by`` column."""
    return [row[0] for row in df.orderBy(by).select(name).collect()]


def counts(row, prefix: str = "notes") -> tuple:
    """Return a row's five denomination values for the given prefix."""
    return tuple(row[name] for name in per_denomination(prefix))


def make_workbook(
    rows: Sequence[Sequence], shared_strings: bool = True, second_sheet: bool = False
) -> bytes:
    """Build an .xlsx file with these rows in its first sheet, which is stored in the archive as ``sheet2.xml``."""
    string_table: list[str] = []

    def render_cell(row_no: int, col_index: int, value) -> str:
        address = f"{chr(64 + col_index // 26) if col_index >= 26 else ''}{chr(65 + col_index % 26)}{row_no}"
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        runs = "".join(f"<r><t>{escape(run)}</t></r>" for run in (value[:2], value[2:]))
        string_table.append(f"<si>{runs}<rPh><t>?</t></rPh></si>")
        return f'<c r="{address}" t="s"><v>{len(string_table) - 1}</v></c>'

    sheet_data = "".join(
        f'<row r="{row_no}">{"".join(render_cell(row_no, col_index, value) for col_index, value in enumerate(row))}</row>'
        for row_no, row in enumerate(rows, 1)
    )
    rel_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    namespaces = f'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="{rel_namespace}"'

    def render_relationships(*targets: tuple[str, str]) -> str:
        template = '<Relationship Id="r{}" Type="{}/{}" Target="{}"/>'
        elements = [
            template.format(rel_id, rel_namespace, rel_type, target)
            for rel_id, (rel_type, target) in enumerate(targets)
        ]
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheets = (
        '<sheet name="Orders" r:id="r1"/>'
        + '<sheet name="Notes" r:id="r0"/>' * second_sheet
    )
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"<workbook {namespaces}><sheets>{sheets}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "s.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {namespaces}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {namespaces}><sheetData>{sheet_data}</sheetData></worksheet>",
        "xl/s.xml": f"<sst {namespaces}>{''.join(string_table)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
