"""Spreadsheet workbooks (.xlsx) read as header-keyed records.

Spark has no spreadsheet source, so workbooks are loaded with the ``binaryFile``
source (one row per file, spread over tasks) and each is opened on an executor with
the standard ``zipfile`` and XML modules: the active sheet, its cached cell values
(formulas are not evaluated), the first non-blank row as header, blank rows and
unnamed columns skipped. Headers are normalised like upload headers.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from clinicflow.sources.uploads import normalize_header

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
#: Columns that a sheet can have.
MOST_COLUMNS = 16_384
RECORD_SCHEMA = "path string, record_no int, header string, value string"


def _column(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    if n > MOST_COLUMNS:
        raise ValueError(f"no sheet has a column {letters}")
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _active_sheet(z: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    view = book.find("m:bookViews/m:workbookView", NS)
    active = int(view.get("activeTab", "0")) if view is not None else 0
    sheets = book.findall("m:sheets/m:sheet", NS)
    rel_id = sheets[min(active, len(sheets) - 1)].get(f"{{{NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("p:Relationship", NS)
                  if r.get("Id") == rel_id)
    return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)


def sheet_rows(content: bytes) -> list[list[str | None]]:
    """Cell values (cached, as text) of the active sheet, row by row."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", NS)]
        sheet = ElementTree.fromstring(z.read(_active_sheet(z)))
    rows = []
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        at = -1
        for c in row.findall("m:c", NS):
            kind, v = c.get("t"), c.find("m:v", NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = _text(c)
            elif kind == "b" and v is not None:
                value = "TRUE" if v.text == "1" else "FALSE"
            else:
                value = v.text if v is not None else None
            # A cell without a reference stands right after the one before it.
            ref = c.get("r")
            at = _column(ref) if ref else at + 1
            cells[at] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def workbook_records(content: bytes) -> list[list[tuple[str, str | None]]]:
    """Records of a workbook: header-keyed values under the first non-blank row."""
    def blank(r):
        return all(v is None or not str(v).strip() for v in r)

    rows = [r for r in sheet_rows(content) if not blank(r)]
    if not rows:
        return []
    header = [normalize_header(h) if h is not None else "" for h in rows[0]]
    out = []
    for r in rows[1:]:
        rec = {}
        for i, h in enumerate(header):
            if h:
                rec[h] = r[i] if i < len(r) else None
        out.append(list(rec.items()))
    return out


def readable_records(content: bytes | None) -> list[list[tuple[str, str | None]]] | None:
    """``workbook_records``, or None for what is no workbook or a damaged one. Any part of a
    damaged file may be missing or wrong, so every error in reading it means the same."""
    try:
        return workbook_records(bytes(content or b""))
    except Exception:
        return None


def _batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            for no, rec in enumerate(readable_records(content) or [], 1):
                out.extend({"path": path, "record_no": no, "header": h, "value": v}
                           for h, v in rec)
        yield pd.DataFrame(out, columns=["path", "record_no", "header", "value"])


def read_workbooks(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """One row per workbook record and header: path, record_no, header, value. Files that
    can't be read give no rows."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", True).load(path).select("path", "content"))
    return files.mapInPandas(_batches, RECORD_SCHEMA)


def _uploaded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file_id", "record_no", "header", "value", "readable"]
    for pdf in batches:
        for file_id, content in zip(pdf["file_id"], pdf["content"]):
            records = readable_records(content)
            if records is None:
                yield pd.DataFrame([(file_id, None, None, None, False)], columns=columns)
                continue
            yield pd.DataFrame([(file_id, no, h, v, True) for no, rec in enumerate(records, 1)
                                for h, v in rec], columns=columns)


def uploaded_workbooks(workbook_file: DataFrame) -> DataFrame:
    """Records of uploaded workbooks: file_id, record_no, header, value and ``readable``. Files
    that are no workbooks or broke off during upload give one row that is not readable."""
    return workbook_file.select("file_id", "content").mapInPandas(
        _uploaded, "file_id long, record_no int, header string, value string, readable boolean")
