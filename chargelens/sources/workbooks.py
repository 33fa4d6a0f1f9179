"""Uploaded ``.xlsx`` workbooks: decoded on the executors, one task per batch of files.

A workbook is a zip of XML parts.  Only what the usage uploads need is
decoded: the first sheet, cell values, shared and inline strings.  Files are
read as a ``binaryFile``-shaped DataFrame (path, content) and expanded with
``mapInPandas``, so decoding scales with the number of files.
"""

from __future__ import annotations

import datetime
import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
PKG_NS = {"p": "http://schemas.openxmlformats.org/package/2006/relationships"}

# Spreadsheet serial day numbers count from this date.
SERIAL_EPOCH = datetime.date(1899, 12, 30)

# Header row position (1-based) in the usage uploads: three title rows come first.
HEADER_ROW = 4

# Source headers of the daily-summary uploads and their canonical names.
DAILY_HEADERS = {"날짜": "charge_date", "충전소명": "station_name", "충전기 유형": "charger_type",
                 "충전량(kWh)": "energy_kwh"}

ROWS = "source_path string, " + ", ".join(f"{name} string" for name in DAILY_HEADERS.values())


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", NS)
    rid = first.get(REL_NS)
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", PKG_NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise ValueError("first sheet not found")


def decode_first_sheet(content: bytes, header_row: int = HEADER_ROW):
    """Yield each data row as a dict of header to cell text; columns with a blank header are left out."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", NS)]
    sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows = {}
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        r = int(row.get("r"))
        cells = {}
        for c in row.findall("m:c", NS):
            kind = c.get("t")
            v = c.find("m:v", NS)
            if kind == "s":
                val = shared[int(v.text)]
            elif kind == "inlineStr":
                is_ = c.find("m:is", NS)
                val = _text(is_) if is_ is not None else ""
            elif kind == "str":
                val = (v.text or "") if v is not None else ""
            else:
                val = v.text if v is not None else None
            cells[_col_index(c.get("r"))] = val
        rows[r] = cells
    header = {i: v for i, v in rows.get(header_row, {}).items() if v not in (None, "")}
    for r in sorted(rows):
        if r <= header_row:
            continue
        cells = rows[r]
        if any(v not in (None, "") for v in cells.values()):
            yield {name: cells.get(i) for i, name in header.items()}


def _decode_files(batches):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = [(path, *(row.get(header) for header in DAILY_HEADERS)) for row in decode_first_sheet(bytes(content))]
            yield pd.DataFrame(rows, columns=["source_path", *DAILY_HEADERS.values()], dtype=object)


def daily_rows(files: DataFrame) -> DataFrame:
    """Typed daily summaries from the first sheet of each workbook, decoded one file at a time.

    Dates are serial day numbers; an empty energy cell is NULL.
    """
    serial = F.col("charge_date").try_cast("double")
    return files.select("path", "content").mapInPandas(_decode_files, ROWS).select(
        "source_path",
        F.date_add(F.lit(SERIAL_EPOCH.isoformat()).cast("date"), F.floor(serial).cast("int")).alias("charge_date"),
        "station_name",
        "charger_type",
        F.when(F.col("energy_kwh") != "", F.col("energy_kwh").try_cast("double")).alias("energy_kwh"),
    )
