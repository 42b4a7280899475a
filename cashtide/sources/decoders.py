"""Parse individual workbook and CSV files into rows of strings inside Spark tasks. Spark casts the values afterwards.

This module is pickled by value and sent to the executors, so it must not import the rest of the package.
"""

import csv
import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_BATCH = 10_000

# Maps XLSX cell type codes to value kinds. Other codes, such as errors, have no usable value.
CELL_KINDS = {
    "n": "number",
    "b": "boolean",
    "s": "text",
    "str": "text",
    "inlineStr": "text",
    "d": "date",
}

# Exceptions raised for a corrupt archive, or a corrupt or missing archive entry.
_ARCHIVE_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError)
_CORRUPT_WORKBOOK_ERRORS = (
    *_ARCHIVE_ERRORS,
    ElementTree.ParseError,
    LookupError,
    ValueError,
)

# The CSV reader treats a bare carriage return as a record terminator. Mask it during parsing with a lone surrogate,
# which never occurs in decoded text.
_LONE_RETURN = re.compile("\r(?!\n)")
_HIDDEN_RETURN = "\udc0d"

Cell = tuple[str, str]
SheetRows = Iterator[tuple[int, dict[int, Cell]]]


def decode_files(
    batches: Iterable[pa.RecordBatch],
    decode: Callable[[bytes], Iterable[dict]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Apply ``decode`` to each file and yield the rows, tagged with ``file_name``, in batches of bounded size."""
    rows = (
        {"file_name": name, **row}
        for batch in batches
        for name, content in zip(
            batch["file_name"].to_pylist(), batch["content"], strict=True
        )
        for row in decode(content.as_py())
    )
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def decode_csv(
    content: bytes, columns: Sequence[str], required: Sequence[str]
) -> Iterator[dict]:
    """Yield each record's ``record_no`` and ``fields`` in ``columns`` order, or one row of ``missing`` required columns."""
    csv.field_size_limit(2**31 - 1)
    stream = io.TextIOWrapper(
        io.BytesIO(content), encoding="utf-8-sig", errors="replace", newline="\n"
    )
    lines = (_LONE_RETURN.sub(_HIDDEN_RETURN, line) for line in stream)
    records = (
        [field.replace(_HIDDEN_RETURN, "\r") for field in record]
        for record in csv.reader(lines)
        if record
    )
    header = next(records, [])
    if missing := [name for name in required if name not in header]:
        yield {"missing": missing}
        return
    column_indices = [
        header.index(name) if name in header else sys.maxsize for name in columns
    ]
    for record_no, record in enumerate(records, start=1):
        fields = [
            (record[index] or None) if index < len(record) else None
            for index in column_indices
        ]
        yield {"record_no": record_no, "fields": fields}


def decode_workbook(
    content: bytes, headers: Sequence[str], with_rows: bool
) -> Iterator[dict]:
    """Yield a summary row of counts and ``missing`` headers, then optionally each data row in ``headers`` order.

    A corrupt file must yield only a single empty row, so the first sheet is fully buffered before anything is yielded.
    The XLSX format limits a sheet to about a million rows.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_names, read_sheet = _open_sheets(archive)
            positions, column_count, row_count, rows = {}, 0, 0, []
            for row_no, cells in read_sheet(0):
                if row_no == 1:
                    positions, column_count = {
                        text: column_no
                        for column_no, (_, text) in reversed(cells.items())
                    }, len(cells)
                    continue
                row_count += 1
                if with_rows:
                    rows.append(
                        (row_no, [cells.get(positions.get(name)) for name in headers])
                    )
    except _CORRUPT_WORKBOOK_ERRORS:
        yield {}
        return
    missing = [name for name in headers if name not in positions]
    yield {
        "sheet_count": len(sheet_names),
        "column_count": column_count,
        "data_rows": row_count,
        "missing": missing,
    }
    for row_no, cells in rows:
        yield {"sheet_row": row_no, "cells": cells, "has_all_columns": not missing}


def decode_cells(content: bytes) -> Iterator[dict]:
    """Yield the ``cells`` of each row in every sheet, or one empty row if :func:`decode_workbook` cannot read the file.

    Corrupt sheets after the first are skipped.
    """
    try:
        sheet_names, read_sheet = _open_sheets(zipfile.ZipFile(io.BytesIO(content)))
        first_sheet_rows = list(read_sheet(0))
    except _CORRUPT_WORKBOOK_ERRORS:
        yield {}
        return
    for index, name in enumerate(sheet_names):
        with suppress(*_CORRUPT_WORKBOOK_ERRORS):
            for row_no, cells in list(read_sheet(index)) if index else first_sheet_rows:
                cell_tuples = [(column_no, *cell) for column_no, cell in cells.items()]
                yield {
                    "sheet_no": index + 1,
                    "sheet_name": name,
                    "sheet_row": row_no,
                    "cells": cell_tuples,
                }


def _open_sheets(
    archive: zipfile.ZipFile,
) -> tuple[list[str], Callable[[int], SheetRows]]:
    """Return the sheet names in tab order and a function that locates and reads a sheet by its tab index."""
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook_path)
    sheet_elements = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )
    sheets = [
        {key.rpartition("}")[2]: value for key, value in element.items()}
        for element in sheet_elements
    ]
    string_items = (
        _iter_elements(archive, parts["sharedStrings"], "si")
        if "sharedStrings" in parts
        else ()
    )
    shared_strings = [_extract_rich_text(item) for item in string_items]
    sheet_names = [sheet.get("name", "") for sheet in sheets]
    return sheet_names, lambda index: _parse_rows(
        _iter_elements(archive, parts[sheets[index]["id"]], "row"), shared_strings
    )


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive paths that a part references, keyed by both relationship ID and relationship type."""
    directory, name = posixpath.split(part)
    parts = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(directory, relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = parts[
            relationship.attrib["Type"].rpartition("/")[2]
        ] = target
    return parts


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _parse_rows(
    rows: Iterable[ElementTree.Element], shared_strings: Sequence[str]
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield ``(row_no, {column_no: (kind, text)})`` for each row, skipping empty cells and empty rows."""
    row_no = 0
    for row in rows:
        row_no = int(row.get("r", row_no + 1))
        value_tag = row.tag.removesuffix("row") + "v"
        column_no = 0
        cells = {}
        for cell in row:
            column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
            type_code = cell.get("t", "n")
            text = (
                "".join(map(_extract_rich_text, cell))
                if type_code == "inlineStr"
                else cell.findtext(value_tag)
            )
            if text and type_code == "s":
                text = shared_strings[int(text)]
            if text:
                cells[column_no] = (CELL_KINDS.get(type_code, "other"), text)
        if cells:
            yield row_no, cells


def _parse_column_number(cell_ref: str) -> int:
    column_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic hints."""
    return "".join(
        node.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for node in item.iterfind(path)
    )
