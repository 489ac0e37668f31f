"""Spreadsheet workbooks (``.xlsx``) as DataFrames.

Workbooks come as rows with their bytes, from a table or a folder. Each task decodes
the first sheet of its workbooks with the standard library, so rows never pass
through the Spark driver. A workbook cannot be split; parallelism is per file. Every
cell becomes text: numbers plain decimals, date cells ``yyyy-MM-dd``. Empty cells, error
cells and missing-value tokens are null.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.functions.months import MISSING_TOKENS
from sellscope.functions.text import normalize_header_name
from sellscope.session import ship_package

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"([A-Z]+)")
# Number formats with built-in numbers that show dates.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_MISSING = frozenset(MISSING_TOKENS)
ROWS_AT_ONCE = 10_000
# What reading a file raises that is cut off, damaged, encrypted or no workbook at all.
UNREADABLE = (
    zipfile.BadZipFile, zlib.error, struct.error, EOFError, OSError, RuntimeError, ElementTree.ParseError,
    ArithmeticError, AttributeError, LookupError, TypeError, ValueError,
)


def _column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in _REF.match(ref).group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_MAIN}t"))


def _first_sheet_path(z: zipfile.ZipFile, workbook) -> str:
    rel_id = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet").get(f"{_DOC_REL}id")
    for rel in ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    return [_text_of(si) for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]


def _date_styles(z: zipfile.ZipFile) -> set[str]:
    """Cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ElementTree.fromstring(z.read("xl/styles.xml"))
    dates = set(_DATE_FORMATS)
    for own in styles.iter(f"{_MAIN}numFmt"):
        letters = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", own.get("formatCode", "")).lower()
        if re.search("[ymd]", letters):
            dates.add(int(own.get("numFmtId")))
    formats = styles.findall(f"{_MAIN}cellXfs/{_MAIN}xf")
    return {str(i) for i, f in enumerate(formats) if int(f.get("numFmtId", 0)) in dates}


def _number_text(text: str, is_date: bool, epoch: dt.date) -> str:
    number = Decimal(text)
    if is_date:
        return (epoch + dt.timedelta(days=int(number))).isoformat()
    return format(number, "f")


def sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Rows of the first sheet: the row's number in the sheet and its cells as text."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        workbook = ElementTree.fromstring(z.read("xl/workbook.xml"))
        settings = workbook.find(f"{_MAIN}workbookPr")
        late = settings is not None and settings.get("date1904") in ("1", "true")
        epoch = dt.date(1904, 1, 1) if late else dt.date(1899, 12, 30)
        shared, dates = _shared_strings(z), _date_styles(z)
        number = 0
        with z.open(_first_sheet_path(z, workbook)) as sheet:
            for _, el in ElementTree.iterparse(sheet, events=("end",)):
                if el.tag != f"{_MAIN}row":
                    continue
                number = int(el.get("r") or number + 1)
                cells: dict[int, str | None] = {}
                for pos, c in enumerate(el.iter(f"{_MAIN}c")):
                    ref, kind, v = c.get("r"), c.get("t"), c.find(f"{_MAIN}v")
                    if kind == "inlineStr":
                        value = _text_of(c)
                    elif v is None or v.text is None or kind == "e":
                        value = None
                    elif kind == "s":
                        value = shared[int(v.text)]
                    elif kind == "b":
                        value = "TRUE" if v.text == "1" else "FALSE"
                    elif kind == "d":
                        value = v.text[:10]
                    elif kind == "str":
                        value = v.text
                    else:
                        value = _number_text(v.text, c.get("s") in dates, epoch)
                    cells[_column_index(ref) if ref else pos] = None if value in _MISSING else value
                el.clear()
                yield number, [cells.get(i) for i in range(max(cells) + 1 if cells else 0)]


def _sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of workbooks as maps from normalized header to text; an unreadable workbook is one row with its error."""

    def block(key, numbers: list, cells: list, error: str | None = None) -> pa.RecordBatch:
        keys = pa.array([key] * len(numbers), kind)
        arrays = [keys, pa.array(numbers, pa.int64()), pa.array(cells, pa.map_(pa.string(), pa.string())), pa.array([error] * len(numbers), pa.string())]
        return pa.RecordBatch.from_arrays(arrays, names=["workbook", "row_number", "cells", "error"])

    for batch in batches:
        kind = batch.schema.field("workbook").type
        for key, content in zip(batch.column("workbook").to_pylist(), batch.column("content")):
            done = []
            try:
                rows = sheet_rows(content.as_py() or b"")
                headers = [None if h is None else normalize_header_name(h) for h in next(rows, (1, []))[1]]
                done = [(n, [(h, v) for h, v in dict(zip(headers, row)).items() if h is not None]) for n, row in rows]
            except UNREADABLE as error:
                yield block(key, [None], [None], f"{type(error).__name__}: {error}")
                continue
            for i in range(0, len(done), ROWS_AT_ONCE):
                yield block(key, *map(list, zip(*done[i : i + ROWS_AT_ONCE])))


def workbook_rows(workbooks: DataFrame, key: str = "workbook_id", content: str = "content") -> DataFrame:
    """Data rows of every workbook: ``workbook``, ``row_number`` (the header is row 1), ``cells`` by normalized header, ``error``.

    An unreadable workbook gives a single row without number and cells that holds the
    error, and doesn't stop the others.
    """
    ship_package(workbooks.sparkSession)
    held = workbooks.select(F.col(key).alias("workbook"), F.col(content).alias("content"))
    kind = held.schema["workbook"].dataType.simpleString()
    return held.mapInArrow(_sheets, f"workbook {kind}, row_number long, cells map<string,string>, error string")


def _headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, content in zip(batch.column("workbook").to_pylist(), batch.column("content")):
            try:
                names = next(sheet_rows(content.as_py() or b""), (1, []))[1]
            except UNREADABLE:
                continue
            arrays = [pa.array([key] * len(names), batch.schema.field("workbook").type), pa.array(range(1, len(names) + 1), pa.int32()), pa.array(names, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, names=["workbook", "position", "header"])


def workbook_headers(workbooks: DataFrame, key: str = "workbook_id", content: str = "content") -> DataFrame:
    """Header row of every readable workbook: ``workbook``, ``position`` (from 1) and the raw ``header``."""
    ship_package(workbooks.sparkSession)
    held = workbooks.select(F.col(key).alias("workbook"), F.col(content).alias("content"))
    kind = held.schema["workbook"].dataType.simpleString()
    return held.mapInArrow(_headers, f"workbook {kind}, position int, header string")


def columns_of(cells: Column, headers: list[str]) -> list[Column]:
    """One text column for each header, named as given; null where a workbook lacks it."""
    return [cells[normalize_header_name(h)].alias(h) for h in headers]


def read_folder(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Workbook files under a folder of any file system Spark reads: ``path`` and ``content``."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    return reader.load(path).select("path", "content")
