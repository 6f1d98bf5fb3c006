"""Workbook drops: sheets written here by a minimal xlsx writer are read back exactly."""

from __future__ import annotations

import math
import os
import uuid
import zipfile
from xml.sax.saxutils import escape

import numpy as np

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecraft.sources.drops import read_drop_workbooks, read_drops
from pricecraft.sources.schemas import POS_RECORDS
from pricecraft.sources.workbooks import read_workbooks, serial_to_text

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _letters(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def write_xlsx(path: str, rows: dict[int, list], inline: bool = False) -> None:
    """A one-sheet workbook; ``rows`` maps a sheet row number to its cells
    (None leaves a cell out; str is text; bool and numbers are typed cells)."""
    strings: list[str] = []
    index: dict[str, int] = {}
    body = []
    for row_no in sorted(rows):
        cells = []
        for col, value in enumerate(rows[row_no]):
            ref = f"{_letters(col)}{row_no}"
            if value is None:
                continue
            if isinstance(value, bool):
                cells.append(f'<c r="{ref}" t="b"><v>{int(value)}</v></c>')
            elif isinstance(value, (int, float)):
                cells.append(f'<c r="{ref}"><v>{value!r}</v></c>')
            elif inline:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>')
            else:
                if value not in index:
                    index[value] = len(strings)
                    strings.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{index[value]}</v></c>')
        body.append(f'<row r="{row_no}">{"".join(cells)}</row>')
    shared = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook {_NS} {_R}><sheets><sheet name="Ventas" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            'Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {_NS}><sheetData>{"".join(body)}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst {_NS}>{shared}</sst>')


def _cell(v):
    """A pandas value as a plain Python cell value (NaN and None leave the cell out)."""
    if v is None:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    return v


def _fresh(spark) -> str:
    return f"{spark.conf.get('spark.checkpoint.dir')}/test-{uuid.uuid4().hex[:8]}"


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_drop_workbooks_round_trip(spark, odd):
    """Every distinct line of the odd drops, written one workbook per file under
    four title/header rows, reads back with the same values (nulls included)."""
    raw = read_drops(spark, os.path.join(odd, "pos_records.parquet"))
    lines = raw.distinct()  # copies of a line are identical
    source = lines.toPandas()
    folder = _fresh(spark)
    os.makedirs(_local(folder), exist_ok=True)
    value_names = [f.name for f in POS_RECORDS.fields][2:]
    for name, part in source.groupby("file_name"):
        rows = {1: ["Sales export"], 2: ["Feed drop"], 3: [], 4: value_names}
        for rec in part.itertuples(index=False):
            rows[int(rec.line_no)] = [_cell(getattr(rec, n)) for n in value_names]
        write_xlsx(os.path.join(_local(folder), name), rows)
    back = read_drop_workbooks(spark, folder)
    assert back.schema == POS_RECORDS
    assert back.count() == lines.count()
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0


def test_sheet_cells_and_headers(spark):
    """Inline text, typed cells, renamed headers, blank rows, serial dates, bad cells."""
    folder = _fresh(spark)
    os.makedirs(_local(folder), exist_ok=True)
    # made-up rows for the test
    rows = {
        1: ["Weekly export"],
        3: ["Fecha", "SKU", "Unidades", "Precio", "Activo", "Nota"],
        4: [45474.5, 101, 2, 1999.5, True, "first"],
        6: ["2024-07-02", 101.0, "x", "n/a", False, ""],
        7: [None, None, None, None, None, None],
        8: [None, 102, -1, None, None, "return"],
        9: ["45474", 103, 1, 5.0, None, None],
    }
    write_xlsx(os.path.join(_local(folder), "feed_20240708.xlsx"), rows, inline=True)
    schema = T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("day_text", T.StringType()),
            T.StructField("sku", T.LongType()),
            T.StructField("units", T.LongType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("active", T.BooleanType()),
            T.StructField("note", T.StringType()),
        ]
    )
    headers = {"Fecha": "day_text", "SKU": "sku", "Unidades": "units", "Precio": "price", "Activo": "active", "Nota": "note"}
    out = read_workbooks(spark, folder, schema, header_row=2, headers=headers, date_columns=("day_text",))
    got = [tuple(r) for r in out.orderBy("line_no").collect()]
    assert got == [
        ("feed_20240708.xlsx", 4, "2024-07-01 12:00:00", 101, 2, 1999.5, True, "first"),
        ("feed_20240708.xlsx", 6, "2024-07-02", 101, None, None, False, ""),
        ("feed_20240708.xlsx", 8, None, 102, -1, None, None, "return"),
        ("feed_20240708.xlsx", 9, "45474", 103, 1, 5.0, None, None),
    ]
    assert serial_to_text("45474") == "2024-07-01 00:00:00"
    assert out.where(F.col("sku").isNull()).count() == 0
