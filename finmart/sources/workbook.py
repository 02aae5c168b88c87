"""Spreadsheet workbooks (``.xlsx``) as Spark rows.

Workbooks come as rows of path and content, as Spark's ``binaryFile`` source gives them, so they
can lie in any store that the cluster reads. Each is decoded once, on the executors: first sheet,
first row as header, one output row per sheet row with its source file and row number. Sheets are
read as a stream and handed on in small batches, so a task holds one packed workbook and never a
whole unpacked sheet. Cells come out as text in a map keyed by header, so workbooks with different
columns share one schema; ``finmart.operators.shaping`` stacks them by column name and decides
column types. Workbooks that cannot be decoded (including legacy binary ``.xls``) are listed as
rejected with the reason, never silently dropped.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import accumulate, batched
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.sources import sinks

# The decoder runs in Python workers; shipping this module by value means executors need
# only PySpark and pandas, not an installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_CELL, _VALUE, _INLINE, _RUN = (f"{{{_NS['m']}}}{tag}" for tag in ("c", "v", "is", "t"))
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")

#: Sheet rows handed on at once.
BATCH_ROWS = 2000
OUTPUT_SCHEMA = ("source_file string, source_row long, cells map<string,string>, "
                 "error string")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(_RUN))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for nf in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "")).lower()
        custom[int(nf.get("numFmtId"))] = any(ch in code for ch in "dy") or "mm" in code
    out = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid):
            out.add(i)
    return out


def _serial_to_text(value: float, date1904: bool) -> str:
    base = _dt.datetime(1904, 1, 1) if date1904 else _dt.datetime(1899, 12, 30)
    moment = base + _dt.timedelta(days=value)
    if moment.time() == _dt.time(0):
        return moment.date().isoformat()
    return moment.replace(microsecond=0).isoformat(sep=" ")


def _elements(part, tag: str, within: str) -> Iterator[ET.Element]:
    """The elements of one tag directly in another one, each dropped from memory once it was used.

    An element is complete when the next one starts, so only starts are looked at."""
    tag, within = f"{{{_NS['m']}}}{tag}", f"{{{_NS['m']}}}{within}"
    above = last = None
    for _, node in ET.iterparse(part, ("start",)):
        if node.tag == tag and above is not None:
            if last is not None:
                yield last
                above.remove(last)
            last = node
        elif node.tag == within:
            above = node
    if last is not None:
        yield last


def _sheet_part(z: zipfile.ZipFile, workbook: ET.Element) -> str:
    """Name of the part that holds the first sheet."""
    rid = workbook.find("m:sheets/m:sheet", _NS).get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iterfind("rel:Relationship", _NS) if r.get("Id") == rid)
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[str, str]]]:
    """(sheet row number, {header: cell text}) for each filled row below the first one."""
    z = zipfile.ZipFile(io.BytesIO(content))
    workbook = ET.fromstring(z.read("xl/workbook.xml"))
    properties = workbook.find("m:workbookPr", _NS)
    date1904 = properties is not None and properties.get("date1904") in ("1", "true")
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        with z.open("xl/sharedStrings.xml") as part:
            shared = [_text(node) for node in _elements(part, "si", "sst")]
    dates = _date_styles(z)

    def text(cell: ET.Element) -> str | None:
        kind, value = cell.get("t", "n"), cell.find(_VALUE)
        if kind == "inlineStr":
            inline = cell.find(_INLINE)
            return "" if inline is None else _text(inline)
        if value is None or value.text is None:
            return None
        if kind == "s":
            return shared[int(value.text)]
        if kind == "b":
            return "TRUE" if value.text == "1" else "FALSE"
        if kind not in ("str", "e") and int(cell.get("s", "0")) in dates:
            return _serial_to_text(float(value.text), date1904)
        return value.text

    header: dict[int, str] | None = None
    columns: dict[str, int] = {}
    with z.open(_sheet_part(z, workbook)) as part:
        for n, row in enumerate(_elements(part, "row", "sheetData"), 1):
            cells = {}
            for place, cell in enumerate(row.findall(_CELL)):
                if (value := text(cell)) is None:
                    continue
                if ref := _CELL_REF.match(cell.get("r", "")):
                    if (place := columns.get(ref[1])) is None:
                        place = columns[ref[1]] = _column_index(ref[1])
                cells[place] = value
            if cells and header is None:
                header = {i: name.strip() for i, name in cells.items() if name.strip()}
            elif cells:
                yield int(row.get("r", n)), {header[i]: value for i, value in cells.items() if i in header}


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["source_file", "source_row", "cells", "error"]

    def batch(path: str, rows: list[tuple[int, dict[str, str]]]) -> pa.RecordBatch:
        cells = pa.MapArray.from_arrays(
            pa.array(accumulate((len(c) for _, c in rows), initial=0), pa.int32()),
            pa.array([name for _, c in rows for name in c], pa.string()),
            pa.array([value for _, c in rows for value in c.values()], pa.string()))
        return pa.RecordBatch.from_arrays(
            [pa.array([path] * len(rows)), pa.array([n for n, _ in rows], pa.int64()), cells,
             pa.nulls(len(rows), pa.string())], names)

    def refusal(path: str, error: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([path]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.map_(pa.string(), pa.string())),
             pa.array([error])], names)

    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            path = path.as_py()
            try:
                if not path.lower().endswith(".xlsx"):
                    raise ValueError("not an .xlsx workbook")
                for rows in batched(sheet_rows(content.as_py()), BATCH_ROWS):
                    yield batch(path, rows)
            except Exception as exc:  # a bad workbook is reported, not fatal
                yield refusal(path, f"{type(exc).__name__}: {exc}")


def workbook_files(spark: SparkSession, folder: str, pattern: str = "*.[xX][lL][sS]*") -> DataFrame:
    """``path`` and ``content`` of every workbook directly in ``folder`` (not recursive)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "false").load(folder).select("path", "content"))


def read_workbooks(files: DataFrame, store: str) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) of workbooks given as ``path`` and ``content``.

    Workbooks are decoded once, into the new table ``store``, from which both frames read. Of a
    workbook that breaks off half-way no row is returned."""
    sinks.write_counted(files.select("path", "content").mapInArrow(_decode, OUTPUT_SCHEMA), store, "errorifexists")
    decoded = files.sparkSession.read.schema(OUTPUT_SCHEMA).parquet(store)
    rejected = decoded.where(F.col("error").isNotNull()).select("source_file", "error")
    rows = decoded.where(F.col("error").isNull()).select("source_file", "source_row", "cells")
    return rows.join(rejected, "source_file", "left_anti"), rejected
