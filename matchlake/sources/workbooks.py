"""Read the profile sheet from a folder of .xlsx workbooks.

Only cell values from each workbook's first sheet are read. Numbers become strings, and dates use day.month.year format.
"""

from __future__ import annotations

import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from typing import BinaryIO
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from matchlake.functions.text import blank_to_null
from matchlake.sources.file_scan import Export, decode_files
from matchlake.sources.sheet import (
    SHEET_COLUMNS,
    HEADERS,
    MISSING_COLUMNS_PREFIX,
    REQUIRED_COLUMNS,
)

# Built-in OOXML number format IDs for dates.
BUILT_IN_DATE_FORMATS = {"14", "15", "16", "17", "22"}
# Quoted text, escaped characters and [colour] or [locale] codes, which are ignored when detecting date formats.
FORMAT_LITERALS = re.compile(r'"[^"]*"|\\.|\[[^]]*]')
# OOXML escape sequence for characters that XML cannot represent.
ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


def read_workbooks(spark: SparkSession, folder: str) -> Export:
    """Read each data row as (workbook, sheet_row, eight sheet columns). Blank cells become null.

    Workbooks that are corrupt or missing a required column are rejected.
    """
    export = decode_files(spark, folder, "xlsx", _read_profile_rows, SHEET_COLUMNS)
    columns = [blank_to_null(col(column)).alias(column) for column in SHEET_COLUMNS]
    data_rows_df = export.records.select(
        col("file_name").alias("workbook"), col("place").alias("sheet_row"), *columns
    )
    return Export(data_rows_df, export.refused_files)


def _read_profile_rows(file: BinaryIO) -> Iterator[tuple[int, list[str | None]]]:
    try:
        rows = _FirstSheet(ZipFile(file)).rows()
        _, header = next(rows, (1, {}))
        positions = {
            column: next(
                (pos for pos, name in header.items() if name in HEADERS[column]), None
            )
            for column in SHEET_COLUMNS
        }
        if missing_columns := [
            column for column in REQUIRED_COLUMNS if positions[column] is None
        ]:
            raise ValueError(MISSING_COLUMNS_PREFIX + ", ".join(missing_columns))
        for row_number, values in rows:
            yield row_number, [values.get(pos) for pos in positions.values()]
    except (BadZipFile, EOFError, LookupError, ParseError, zlib.error) as error:
        raise ValueError(f"not a readable workbook: {error}") from error


class _FirstSheet:
    """Read the cell values of a workbook's first sheet as strings."""

    def __init__(self, archive: ZipFile):
        self._archive = archive
        workbook = fromstring(archive.read("xl/workbook.xml"))
        # OOXML has two namespaces. Matching the exact one is several times faster than using a wildcard.
        self._namespace = workbook.tag.removesuffix("workbook")
        relationship_id = [
            value
            for name, value in workbook.findall(".//{*}sheet")[0].items()
            if name.endswith("}id")
        ][0]
        targets = {
            item.get("Id"): item.get("Target")
            for item in self._part("xl/_rels/workbook.xml.rels")
        }
        self._path = posixpath.join("xl", targets[relationship_id]).lstrip("/")
        self._shared_texts = [
            self._rich_text(item) for item in self._part("xl/sharedStrings.xml")
        ]
        self._date_styles = _date_styles(self._part("xl/styles.xml"))
        uses_1904_epoch = any(
            item.get("date1904") in ("1", "true")
            for item in workbook.findall("{*}workbookPr")
        )
        self._day_zero = date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)

    def rows(self) -> Iterator[tuple[int, dict[int, str | None]]]:
        """Yield each row's number and its cell values, keyed by column number."""
        row_number = 0
        for _, element in iterparse(self._archive.open(self._path)):
            if element.tag.endswith("}row"):
                row_number = int(element.get("r", row_number + 1))
                column_number = 0
                values = {}
                for cell in element.findall(self._namespace + "c"):
                    column_number = (
                        _column_number(cell.get("r", "")) or column_number + 1
                    )
                    values[column_number] = self._text(cell)
                yield row_number, values
                element.clear()

    def _part(self, path: str) -> Element:
        return (
            fromstring(self._archive.read(path))
            if path in self._archive.namelist()
            else Element("absent")
        )

    def _text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._rich_text, cell))
        value = cell.findtext(self._namespace + "v")
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._shared_texts[int(value)]
        if (
            cell_type == "n"
            and cell.get("s") in self._date_styles
            and 0 <= float(value) < (date.max - self._day_zero).days
        ):
            return f"{self._day_zero + timedelta(days=float(value)):%d.%m.%Y}"
        return value

    def _rich_text(self, element: Element) -> str:
        runs = (element, *element.findall(self._namespace + "r"))
        text = "".join(run.findtext(self._namespace + "t", "") for run in runs)
        return ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _date_styles(styles: Element) -> set[str]:
    date_format_ids = BUILT_IN_DATE_FORMATS | {
        item.get("numFmtId")
        for item in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "[dy]", FORMAT_LITERALS.sub("", item.get("formatCode", "")).lower()
        )
    }
    cell_styles = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(index)
        for index, style in enumerate(cell_styles)
        if style.get("numFmtId") in date_format_ids
    }


def _column_number(cell_ref: str) -> int:
    """Convert a cell reference to a column number: 1 for ``A7``, 27 for ``AA7`` and 0 for an empty reference."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
