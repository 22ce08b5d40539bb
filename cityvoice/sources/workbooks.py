"""Spreadsheet workbooks (XLSX) landed as binary rows, read into Spark rows.

Each workbook is unpacked on a worker with ``zipfile`` and ``xml.etree``: the
first sheet is read, its first row is the header and every later row becomes
a list of (header, value) pairs in column order. Workbooks that were not
downloaded (no content, or a status other than 200) are skipped. Workbooks
whose columns differ are then unioned by column name.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityvoice.functions.parsing import parse_number
from cityvoice.workers import ship_package

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

ROW_SCHEMA = "file_name string, row_no int, cells array<struct<name:string,value:string,col:int>>"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref or "A").group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Cell texts of the workbook's first sheet, row by row, gaps as None."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    names = set(zf.namelist())
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    target = "worksheets/sheet1.xml"
    if sheet is not None and "xl/_rels/workbook.xml.rels" in names:
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.findall("p:Relationship", _NS):
            if rel.get("Id") == sheet.get(_REL):
                target = rel.get("Target").lstrip("/")
                target = target[3:] if target.startswith("xl/") else target
    shared = []
    if "xl/sharedStrings.xml" in names:
        shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
    root = ET.fromstring(zf.read(f"xl/{target}"))
    rows = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            kind, v = c.get("t"), c.find("m:v", _NS)
            if kind == "inlineStr":
                value = _text(c)
            elif kind == "s" and v is not None:
                value = shared[int(v.text)]
            else:
                value = v.text if v is not None else None
            cells[_col_index(c.get("r"))] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for name, status, content in zip(pdf["file_name"], pdf["http_status"], pdf["content"]):
            if content is None or status != 200:
                continue
            rows = first_sheet_rows(bytes(content))
            if not rows:
                continue
            header = rows[0]
            for i, row in enumerate(rows[1:]):
                cells = [
                    {"name": h, "value": row[j] if j < len(row) else None, "col": j}
                    for j, h in enumerate(header)
                    if h is not None
                ]
                out.append((name, i, cells))
        yield pd.DataFrame(out, columns=["file_name", "row_no", "cells"])


def read_workbooks(files: DataFrame) -> DataFrame:
    """``(file_name, http_status, content)`` rows → one row per sheet row with its cells."""
    ship_package(files.sparkSession)
    return files.select("file_name", "http_status", "content").mapInPandas(_records, ROW_SCHEMA)


def read_workbook_files(spark, glob: str) -> DataFrame:
    """Workbook files matching ``glob`` read as binary, then as ``read_workbooks`` rows."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(glob)
    return read_workbooks(
        files.select(
            F.element_at(F.split("path", "/"), -1).alias("file_name"),
            F.lit(200).alias("http_status"),
            "content",
        )
    )


def union_periods(rows: DataFrame, drop: Sequence[str] = ("No",)) -> DataFrame:
    """Union workbook rows by column name; a column a workbook lacks is NULL there.

    Column names are few; they are collected and ordered as they
    first appear: by the first workbook (in file-name order) that has them,
    then by their position in its header.
    """
    names = rows.select("file_name", F.inline("cells")).groupBy("name").agg(
        F.min(F.struct("file_name", "col")).alias("first")
    )
    firsts = sorted(names.collect(), key=lambda r: (r["first"]["file_name"], r["first"]["col"], r["name"]))
    ordered = [r["name"] for r in firsts if r["name"] not in drop]

    def value(name: str):  # the first cell under a repeated header
        return F.get(F.filter("cells", lambda c: c["name"] == name), F.lit(0))["value"].alias(name)

    return rows.select("file_name", "row_no", *map(value, ordered))


# Headers of the monthly congestion workbooks, and the columns that they become.
CONGESTION_HEADERS = {
    "ถนน": "road",
    "ทิศทาง": "direction",
    "เขต": "district",
    "ช่วงเวลา": "time_slot",
    "ความเร็วเฉลี่ย (กม./ชม.)": "average_speed",
    "ระดับการจราจร": "level",
}


def congestion_readings(rows: DataFrame) -> DataFrame:
    """Workbook rows as readings with fixed columns: texts, and average_speed in km/h as a number.

    Columns are found by their header, wherever they stand. One that a workbook
    lacks is NULL there, as are empty cells and a speed that is no number.
    """
    def value(header: str):
        return F.get(F.filter("cells", lambda c: F.trim(c["name"]) == header), F.lit(0))["value"]

    columns = {name: F.when(F.trim(value(header)) != "", value(header)) for header, name in CONGESTION_HEADERS.items()}
    columns["average_speed"] = parse_number(columns["average_speed"])
    return rows.select("file_name", "row_no", *(column.alias(name) for name, column in columns.items()))
