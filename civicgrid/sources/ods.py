"""Read OpenDocument spreadsheets as rows of string cells for the sheet operators."""

import io
import zipfile
from collections.abc import Iterator
from xml.etree.ElementTree import Element, iterparse

from pyspark.sql import DataFrame

from civicgrid.session import register_module_by_value
from civicgrid.sources.files import decode_files

register_module_by_value(__name__)

_OFFICE = "{urn:oasis:names:tc:opendocument:xmlns:office:1.0}"
_TABLE = "{urn:oasis:names:tc:opendocument:xmlns:table:1.0}"
_TEXT = "{urn:oasis:names:tc:opendocument:xmlns:text:1.0}"


def read_first_sheets(workbooks: DataFrame) -> DataFrame:
    """Return ``file_name``, ``row_no`` and ``cells`` for the non-empty rows of each first sheet.

    A corrupt workbook produces one row with the error in ``problem`` instead. Numbers are returned
    as stored, without display formatting. Run-length encoded rows are expanded in Spark, and empty
    rows are never expanded.
    """
    row_runs_df = decode_files(
        workbooks, _iter_row_runs, "first bigint, last bigint, cells array<string>"
    )
    row_no_sql = "explode_outer(sequence(first, last)) AS row_no"
    return row_runs_df.selectExpr("file_name", "problem", row_no_sql, "cells")


def _iter_row_runs(content: bytes) -> Iterator[dict]:
    rows_seen = 0
    with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(
        "content.xml"
    ) as xml:
        for _, element in iterparse(xml):
            if element.tag == f"{_TABLE}table-row":
                first_row_no = rows_seen + 1
                rows_seen += int(element.get(f"{_TABLE}number-rows-repeated", 1))
                if cells := _parse_cells(element):
                    yield {"first": first_row_no, "last": rows_seen, "cells": cells}
                element.clear()
            elif element.tag == f"{_TABLE}table":
                return


def _parse_cells(row: Element) -> list[str | None]:
    """Return the row's cell values, dropping trailing empty cells."""
    cells, pending_nulls = [], 0
    for cell in row:
        repeats = int(cell.get(f"{_TABLE}number-columns-repeated", 1))
        value = cell.get(f"{_OFFICE}value") or "\n".join(
            map(_extract_text, cell.findall(f"{_TEXT}p"))
        )
        if value:
            cells += [None] * pending_nulls + [value] * repeats
        pending_nulls = 0 if value else pending_nulls + repeats
    return cells


def _extract_text(element: Element) -> str:
    if element.tag == f"{_TEXT}s":
        return " " * int(element.get(f"{_TEXT}c", 1))
    return (element.text or "") + "".join(
        _extract_text(child) + (child.tail or "") for child in element
    )
