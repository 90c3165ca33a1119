"""Landed spreadsheet workbooks (.xlsx) to sheet rows.

Workbooks are read with Spark's ``binaryFile`` source, so listing, glob
filtering and splitting the file set across tasks are Spark's own.  Each
task then opens its workbooks with the standard library (``zipfile`` and an
incremental XML parser) inside Arrow batches (``mapInArrow``) and emits one
row per sheet row: ``(path, sheet, row_ord, cells)``.  A worker holds one
workbook at a time, so the number of files can grow freely; only the size of
a single workbook is bounded by a Python worker's memory.

Cells are given by 1-based column position: a cell missing from the row is
NULL, and a row ends at its last stored cell.  Cell values are the stored
text (numbers as written, shared and inline strings resolved); dates stay as
their stored serial numbers.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Collection
from decimal import Decimal
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Ship this module's code with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHEET_ROW_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sheet", T.IntegerType()),
        T.StructField("row_ord", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_OFFICE_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
#: Position of the sheet with the figures of all consulates.
SUMMARY_SHEET = 7
_CELL_REF = re.compile(r"([A-Z]+)([0-9]*)")


def column_index(letters: str) -> int:
    """1-based column number of a column name (A -> 1, Z -> 26, AA -> 27)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(el) -> str:
    """Concatenated text of all ``<t>`` elements below ``el`` (rich-text runs included)."""
    return "".join(t.text or "" for t in el.iter(f"{_MAIN}t"))


def _sheet_parts(zf: zipfile.ZipFile) -> list[str]:
    """Worksheet part names in workbook order (position 1 first)."""
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = {}
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        t = rel.get("Target", "")
        target[rel.get("Id")] = t.lstrip("/") if t.startswith("/") else posixpath.normpath(f"xl/{t}")
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    return [target.get(s.get(f"{_OFFICE_REL}id"), "") for s in book.iter(f"{_MAIN}sheet")]


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _, el in ET.iterparse(fh):
            if el.tag == f"{_MAIN}si":
                out.append(_text_of(el))
                el.clear()
    return out


def _cell_value(c, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        inline = c.find(f"{_MAIN}is")
        return None if inline is None else _text_of(inline)
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        i = int(v.text)
        return shared[i] if 0 <= i < len(shared) else None
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return v.text


def _sheet_cells(zf: zipfile.ZipFile, part: str):
    """Yield ``(row_ord, {column: cell element})`` for every stored row of one sheet."""
    with zf.open(part) as fh:
        next_row = 1
        for _, el in ET.iterparse(fh):
            if el.tag != f"{_MAIN}row":
                continue
            row_ord = int(el.get("r") or next_row)
            next_row = row_ord + 1
            cells, col = {}, 0
            for c in el.iter(f"{_MAIN}c"):
                m = _CELL_REF.match(c.get("r") or "")
                col = column_index(m.group(1)) if m else col + 1
                cells[col] = c
            yield row_ord, cells
            el.clear()


def _number(c, shared: list[str]) -> Decimal | None:
    """A cell's number; a whole number stored as text counts, anything else is None."""
    value = None if c is None else _cell_value(c, shared)
    if value is None or (c.get("t", "n") != "n" and not re.fullmatch(r"\s*[+-]?[0-9]+\s*", value)):
        return None
    return Decimal(value.strip())


def _count(c, shared: list[str]) -> int | None:
    """A cell's number as a 64-bit integer; None if it has none."""
    try:
        value = int(_number(c, shared))
    except (TypeError, ValueError, ArithmeticError):
        return None
    return value if -(2**63) <= value < 2**63 else None


def _country(row_ord: int, cells: dict, shared: list[str]) -> str:
    """Country of a summary sheet's row; empty for title, header, blank rows and the grand total."""
    name = (_cell_value(cells[2], shared) or "").strip() if row_ord >= 3 and 2 in cells else ""
    return "" if name.lower() == "grand total" else name


def workbook_profile(content: bytes | None) -> tuple:
    """``(status, sheets, title, countries, applications)`` of one landed file.

    The status is 'legacy' for the older binary format, 'unreadable' for
    anything that is no complete workbook, 'no_summary' for a workbook without
    a seventh sheet, else 'ok'.  The last three values describe that sheet: the
    text of cell A1, the country rows (from row 3, without the grand total) and
    the applications in their column C.
    """
    content = content or b""
    if content.startswith(b"\xd0\xcf\x11\xe0"):
        return "legacy", None, None, None, None
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            parts = _sheet_parts(zf)
            if zf.testzip() or not parts or not set(parts) <= set(zf.namelist()):
                return "unreadable", None, None, None, None
            if len(parts) < SUMMARY_SHEET:
                return "no_summary", len(parts), None, None, None
            shared = _shared_strings(zf)
            title, countries, applications = None, 0, Decimal(0)
            for row_ord, cells in _sheet_cells(zf, parts[SUMMARY_SHEET - 1]):
                if row_ord == 1 and 1 in cells:
                    title = _cell_value(cells[1], shared)
                if _country(row_ord, cells, shared):
                    countries += 1
                    applications += _number(cells.get(3), shared) or 0
            return "ok", len(parts), title, countries, int(applications)
    except (zipfile.BadZipFile, zlib.error, ET.ParseError, KeyError, ValueError, ArithmeticError, EOFError, NotImplementedError, RuntimeError):
        return "unreadable", None, None, None, None


def workbook_rows(content: bytes, sheets: Collection[int] | None = None, checked: bool = False):
    """Yield ``(sheet, row_ord, cells)`` for every stored row of one workbook, or of its ``sheets``.

    Workbooks are recognised by content, not name.  A file that
    :func:`workbook_profile` calls 'legacy' or 'unreadable' yields no rows;
    ``checked`` says that the caller has ruled that out.
    """
    if not checked and workbook_profile(content)[0] in ("legacy", "unreadable"):
        return
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())
        shared = _shared_strings(zf)
        for sheet_no, part in enumerate(_sheet_parts(zf), start=1):
            if part not in names or (sheets is not None and sheet_no not in sheets):
                continue
            for row_ord, cells in _sheet_cells(zf, part):
                width = max(cells, default=0)
                yield sheet_no, row_ord, [_cell_value(cells[i], shared) if i in cells else None for i in range(1, width + 1)]


def _relative(path: str, root: str) -> str:
    """``path`` below ``root`` when it lies there, else ``path`` unchanged."""
    marker = root.rstrip("/") + "/"
    at = path.find(marker)
    return path[at + len(marker):] if at >= 0 else path


def parse_workbooks(files: DataFrame, root: str = "") -> DataFrame:
    """Sheet rows of the workbooks in ``files`` (columns ``path`` and ``content``).

    Paths are reported relative to ``root`` when they lie below it.
    """
    root_path = re.sub(r"^file:", "", root) if root else ""

    def run(batches):
        for batch in batches:
            paths, sheets, rows, cells = [], [], [], []
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                rel = _relative(path, root_path) if root_path else path
                for sheet, row_ord, values in workbook_rows(content):
                    paths.append(rel)
                    sheets.append(sheet)
                    rows.append(row_ord)
                    cells.append(values)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(paths, pa.string()),
                    pa.array(sheets, pa.int32()),
                    pa.array(rows, pa.int64()),
                    pa.array(cells, pa.list_(pa.string())),
                ],
                schema=pa.schema(
                    [("path", pa.string()), ("sheet", pa.int32()), ("row_ord", pa.int64()), ("cells", pa.list_(pa.string()))]
                ),
            )

    return files.select("path", "content").mapInArrow(run, SHEET_ROW_SCHEMA)


def check_workbooks(files: DataFrame) -> DataFrame:
    """Profile each file of ``files`` (path, content, others) with :func:`workbook_profile`; other columns stay."""
    kept = files.drop("content")
    added = "status string, sheets int, title string, countries bigint, applications bigint"
    schema = T.StructType(kept.schema.fields + T.StructType.fromDDL(added).fields)

    def run(batches):
        for batch in batches:
            profiles = [workbook_profile(c) for c in batch.column("content").to_pylist()]
            columns = [batch.column(n) for n in schema.names[:-5]]
            for k, kind in enumerate((pa.string(), pa.int32(), pa.string(), pa.int64(), pa.int64())):
                columns.append(pa.array([p[k] for p in profiles], kind))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return files.mapInArrow(run, schema)


def summary_figures(files: DataFrame) -> DataFrame:
    """Country rows of the seventh sheet of ``files`` (file_id and content), which must be readable workbooks.

    Counts are NULL where a cell holds no number.
    """
    schema = T.StructType.fromDDL("file_id bigint, row_ord bigint, name string, applications bigint, issued bigint, issued_ltv bigint, not_issued bigint")

    def run(batches):
        for batch in batches:
            rows = []
            for file_id, content in zip(batch.column("file_id").to_pylist(), batch.column("content").to_pylist()):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    shared = _shared_strings(zf)
                    for row_ord, cells in _sheet_cells(zf, _sheet_parts(zf)[SUMMARY_SHEET - 1]):
                        if name := _country(row_ord, cells, shared):
                            rows.append((file_id, row_ord, name, *[_count(cells.get(column), shared) for column in (3, 4, 6, 7)]))
            kinds = [pa.string() if name == "name" else pa.int64() for name in schema.names]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return files.select("file_id", "content").mapInArrow(run, schema)


def landed_files(spark: SparkSession, folder: str, glob: str = "*.xls*") -> DataFrame:
    """Path and content of every file matching ``glob`` anywhere below ``folder``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )


def read_workbooks(spark: SparkSession, folder: str, glob: str = "*.xls*") -> DataFrame:
    """Every sheet row of every workbook matching ``glob`` anywhere below ``folder``."""
    return parse_workbooks(landed_files(spark, folder, glob), folder)
