"""Workbook drops: the first sheet of each ``.xlsx`` file as typed rows.

Regional feeds export sale lines as weekly workbooks.  A workbook is a zip
of XML parts, so one file is read by one task: Spark lists the files
(``binaryFile``), spreads them over tasks, and each task streams its files'
first sheets row by row (``mapInPandas``), emitting Arrow batches of bounded
size.  Cells leave the task as text together with the file name and the
sheet's own row number (``line_no``, the number the drop shows), and Spark
casts them to the declared schema, so a bad cell becomes null rather than
failing the file.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecraft.session import ship_package

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
# Day zero of Excel's default (1900) date system, as used by serial day numbers.
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node: ET.Element) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{_MAIN}si")]


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    """The part holding the workbook's first sheet in tab order."""
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    first = next(workbook.iter(f"{_MAIN}sheet"))
    rel_id = first.get(f"{_REL}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook names no part for its first sheet")


class NumberText(str):
    """Text of a numeric cell, told apart from text cells that look like numbers."""


def _cell_text(cell: ET.Element, strings: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return None if node is None else _text_of(node)
    value = cell.find(f"{_MAIN}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return strings[int(value.text)]
    if kind == "b":
        return "true" if value.text == "1" else "false"
    if kind == "e":
        return None
    if kind == "n":
        return NumberText(value.text)
    return value.text


def sheet_rows(data: bytes) -> Iterator[tuple[int, dict[int, str | None]]]:
    """(row number, {column index: cell text}) for each row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(data)) as book:
        strings = _shared_strings(book)
        with book.open(_first_sheet_path(book)) as sheet:
            for _, node in ET.iterparse(sheet, events=("end",)):
                if node.tag != f"{_MAIN}row":
                    continue
                cells, position = {}, 0
                for cell in node.iter(f"{_MAIN}c"):
                    ref = _CELL_REF.match(cell.get("r", ""))
                    position = _column_index(ref.group(1)) if ref else position
                    cells[position] = _cell_text(cell, strings)
                    position += 1
                yield int(node.get("r")), cells
                node.clear()


def serial_to_text(value: str | None) -> str | None:
    """An Excel serial day number (as a date cell stores it) as ``YYYY-MM-DD HH:MM:SS``."""
    if value is None:
        return None
    try:
        serial = float(value)
    except ValueError:
        return value
    return (_EXCEL_EPOCH + dt.timedelta(days=serial)).replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")


def _parse_files(columns: dict[str, str], header_row: int, date_columns: tuple[str, ...], batch_rows: int):
    names = list(columns.values())
    date_at = [names.index(n) for n in date_columns]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for path, data in zip(files["path"], files["content"]):
                file_name = posixpath.basename(path)
                rows: list[list] = []
                where: dict[str, int] | None = None
                for row_no, cells in sheet_rows(bytes(data)):
                    if row_no <= header_row:
                        continue
                    if where is None:
                        headers = {(text or "").strip(): pos for pos, text in cells.items()}
                        where = {name: headers[h] for h, name in columns.items() if h in headers}
                        continue
                    values = [cells.get(where[n]) if n in where else None for n in names]
                    if all(v is None for v in values):
                        continue
                    for k in date_at:
                        if isinstance(values[k], NumberText):
                            values[k] = serial_to_text(values[k])
                    values = [str(v) if isinstance(v, NumberText) else v for v in values]
                    rows.append([file_name, row_no, *values])
                    if len(rows) >= batch_rows:
                        yield pd.DataFrame(rows, columns=["file_name", "line_no", *names])
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=["file_name", "line_no", *names])

    return parse


def read_workbooks(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header_row: int = 0,
    headers: dict[str, str] | None = None,
    date_columns: tuple[str, ...] = (),
    glob: str = "*.xlsx",
    batch_rows: int = 10_000,
) -> DataFrame:
    """The first sheet of every workbook under ``path`` with a declared schema.

    ``schema`` must start with ``file_name`` (string) and ``line_no`` (long):
    the file's base name and the sheet row number.  ``header_row`` is the
    0-based sheet row holding the headers (rows above it are skipped, as
    titles); ``headers`` maps header text to column name (default: headers are
    the column names).  Numeric cells of ``date_columns`` are Excel serial
    days and become ``YYYY-MM-DD HH:MM:SS`` text.  Rows with no cell in a
    declared column are skipped; a cell that does not cast is null.
    """
    ship_package(spark)
    value_fields = [f for f in schema.fields if f.name not in ("file_name", "line_no")]
    columns = headers or {f.name: f.name for f in value_fields}
    names = list(columns.values())
    text_schema = T.StructType(
        [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
        + [T.StructField(n, T.StringType()) for n in names]
    )
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )
    text = files.mapInPandas(_parse_files(columns, header_row, tuple(date_columns), batch_rows), text_schema)
    typed = [(_typed(f) if f.name in names else F.lit(None).cast(f.dataType)).alias(f.name) for f in value_fields]
    return text.select("file_name", "line_no", *typed)


def _typed(field: T.StructField) -> F.Column:
    """Cell text as the declared type; whole numbers stored as ``12.0`` fit integral types."""
    cell = F.col(field.name)
    if isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType)):
        number = cell.try_cast("double")
        return F.when(number == F.floor(number), number.try_cast(field.dataType))
    return cell.try_cast(field.dataType)
