"""Spreadsheet workbooks (.xlsx) read in parallel, one task per workbook.

Files are listed and loaded by Spark's ``binaryFile`` source; each task opens
its workbooks with the standard library (an .xlsx file is a zip of XML
parts), reads the first sheet and yields one row per sheet row after the
header, with the cells' stored text. Only the workbooks' own rows pass
through Python; nothing is gathered on the driver.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)(\d+)")
# Characters XML cannot carry are stored as _xHHHH_ in workbook text.
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    first = book.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_unescape("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
            for si in root.findall("m:si", _NS)]


def sheet_rows(content: bytes, n_cols: int, skip_header: bool = True):
    """``(row_num, [cell text or None] * n_cols)`` of the first sheet.

    The sheet is parsed as a stream, each row cleared once read, so memory
    stays bounded by one row plus the shared-string table.
    """
    row_tag = f"{{{_NS['m']}}}row"
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        with z.open(_first_sheet_path(z)) as sheet:
            for _, row in ET.iterparse(sheet, events=("end",)):
                if row.tag != row_tag:
                    continue
                row_num = int(row.get("r"))
                if skip_header and row_num == 1:
                    row.clear()
                    continue
                cells: list[str | None] = [None] * n_cols
                for c in row.findall("m:c", _NS):
                    col = _column_index(_REF.match(c.get("r")).group(1))
                    if col >= n_cols:
                        continue
                    kind = c.get("t")
                    if kind == "inlineStr":
                        cells[col] = _unescape("".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t")))
                    else:
                        v = c.find("m:v", _NS)
                        if v is not None and v.text is not None:
                            cells[col] = strings[int(v.text)] if kind == "s" else v.text
                row.clear()
                yield row_num, cells


def read_workbooks(spark: SparkSession, path_glob: str, columns: Sequence[str],
                   chunk_rows: int = 10_000) -> DataFrame:
    """``workbook, row_num`` and the first ``len(columns)`` cells of every data row
    of the first sheet of each workbook matching ``path_glob``. Rows leave the
    parser in chunks of at most ``chunk_rows``."""
    cols = list(columns)
    schema = "workbook STRING, row_num INT, " + ", ".join(f"`{c}` STRING" for c in cols)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["workbook", "row_num", *cols]
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                out = []
                for row_num, cells in sheet_rows(bytes(content), len(cols)):
                    out.append([path, row_num, *cells])
                    if len(out) >= chunk_rows:
                        yield pd.DataFrame(out, columns=names)
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=names)

    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    return files.mapInPandas(parse, schema)
