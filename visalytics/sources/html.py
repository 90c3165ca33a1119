"""Stored web pages to rows: table cells and links.

Pages are parsed inside the executors with the standard library's tolerant
HTML tokenizer, one page at a time, through Arrow batches (``mapInArrow``).
The parser never sees more than one page, so page count can grow freely;
only the size of a single page is bounded by a Python worker's memory.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the tasks themselves, so executors need no
# installed copy of the package to parse pages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("table_ord", T.IntegerType()),
        T.StructField("tr_ord", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

LINK_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("link_ord", T.IntegerType()),
        T.StructField("href", T.StringType()),
    ]
)


class _TableParser(HTMLParser):
    """Collects every <table> in document order as a list of rows of cell texts.

    Nested tables are separate tables; an unclosed cell or row is closed by
    the next one, as browsers do.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[str]]] = []
        self._stack: list[dict] = []  # open tables: rows, open row, open cell

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            table = {"rows": [], "row": None, "cell": None}
            self.tables.append(table["rows"])
            self._stack.append(table)
        elif not self._stack:
            return
        elif tag == "tr":
            self._close_row()
            self._stack[-1]["row"] = []
        elif tag in ("td", "th"):
            top = self._stack[-1]
            self._close_cell()
            if top["row"] is None:
                top["row"] = []
            top["cell"] = []
        elif tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag):
        if not self._stack:
            return
        if tag == "table":
            self._close_row()
            self._stack.pop()
        elif tag == "tr":
            self._close_row()
        elif tag in ("td", "th"):
            self._close_cell()

    def handle_data(self, data):
        if self._stack and self._stack[-1]["cell"] is not None:
            self._stack[-1]["cell"].append(data)

    def _close_cell(self):
        top = self._stack[-1]
        if top["cell"] is not None:
            top["row"].append("".join(top["cell"]))
            top["cell"] = None

    def _close_row(self):
        top = self._stack[-1]
        self._close_cell()
        if top["row"] is not None:
            top["rows"].append(top["row"])
            top["row"] = None

    def close(self):
        super().close()
        while self._stack:
            self._close_row()
            self._stack.pop()


class _LinkParser(HTMLParser):
    """Collects href values of <a> elements; comments, scripts and styles are skipped."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for name, value in attrs:
                if name == "href" and value is not None:
                    self.hrefs.append(value)
                    break


def parse_tables(html: str) -> list[list[list[str]]]:
    parser = _TableParser()
    parser.feed(html)
    parser.close()
    return parser.tables


def parse_links(html: str) -> list[str]:
    parser = _LinkParser()
    parser.feed(html)
    parser.close()
    return parser.hrefs


def extract_table_rows(pages: DataFrame, table_ord: int | None = None) -> DataFrame:
    """One row per <tr> of every table of every page (or of table ``table_ord``).

    Columns: page_id, table_ord (1-based, document order), tr_ord (1-based
    within its table) and cells (texts of td/th in order).  Input needs
    ``page_id`` and ``html``; NULL pages give nothing.
    """
    wanted = table_ord

    def run(batches):
        for batch in batches:
            ids = batch.column("page_id").to_pylist()
            docs = batch.column("html").to_pylist()
            out_id, out_table, out_tr, out_cells = [], [], [], []
            for page_id, html in zip(ids, docs):
                if html is None:
                    continue
                for t_i, rows in enumerate(parse_tables(html), start=1):
                    if wanted is not None and t_i != wanted:
                        continue
                    for r_i, cells in enumerate(rows, start=1):
                        out_id.append(page_id)
                        out_table.append(t_i)
                        out_tr.append(r_i)
                        out_cells.append(cells)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(out_id, pa.int64()),
                    pa.array(out_table, pa.int32()),
                    pa.array(out_tr, pa.int32()),
                    pa.array(out_cells, pa.list_(pa.string())),
                ],
                schema=pa.schema(
                    [("page_id", pa.int64()), ("table_ord", pa.int32()), ("tr_ord", pa.int32()), ("cells", pa.list_(pa.string()))]
                ),
            )

    return pages.select(F.col("page_id").cast("long"), "html").mapInArrow(run, TABLE_ROW_SCHEMA)


def extract_links(pages: DataFrame, contains: str | None = None) -> DataFrame:
    """One row per <a href> of every page, in document order, duplicates kept.

    With ``contains``, only hrefs containing that text (case-sensitive) are
    candidates, and ``link_ord`` numbers the candidates 1, 2, ... per page.
    """
    needle = contains

    def run(batches):
        for batch in batches:
            ids = batch.column("page_id").to_pylist()
            docs = batch.column("html").to_pylist()
            out_id, out_ord, out_href = [], [], []
            for page_id, html in zip(ids, docs):
                if html is None:
                    continue
                k = 0
                for href in parse_links(html):
                    if needle is not None and needle not in href:
                        continue
                    k += 1
                    out_id.append(page_id)
                    out_ord.append(k)
                    out_href.append(href)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_id, pa.int64()), pa.array(out_ord, pa.int32()), pa.array(out_href, pa.string())],
                schema=pa.schema([("page_id", pa.int64()), ("link_ord", pa.int32()), ("href", pa.string())]),
            )

    return pages.select(F.col("page_id").cast("long"), "html").mapInArrow(run, LINK_SCHEMA)
