"""The binary workbook reader on workbooks assembled in the test from raw package parts."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import DataFrameReader

from visalytics import jobs
from visalytics.sources.workbooks import column_index, read_workbooks, workbook_profile, workbook_rows
from visalytics.streaming.landing import ingest_landed_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _package(sheets: list[str], shared: list[str] | None = None, order: list[int] | None = None) -> bytes:
    """A workbook whose worksheet parts hold the given sheetData XML.

    ``order`` lists part numbers in workbook order, so a part can sit at
    another position than its file name suggests.
    """
    order = order or list(range(1, len(sheets) + 1))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
            + "".join(f'<sheet name="S{k}" sheetId="{k}" r:id="rId{k}"/>' for k in order)
            + "</sheets></workbook>",
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{PKG}">'
            + "".join(
                f'<Relationship Id="rId{k}" Type="{REL}/worksheet" Target="/xl/worksheets/part{k}.xml"/>'
                for k in range(1, len(sheets) + 1)
            )
            + "</Relationships>",
        )
        for k, data in enumerate(sheets, start=1):
            zf.writestr(f"xl/worksheets/part{k}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{data}</sheetData></worksheet>')
        if shared is not None:
            zf.writestr(
                "xl/sharedStrings.xml",
                f'<sst xmlns="{MAIN}">' + "".join(f"<si>{s}</si>" for s in shared) + "</sst>",
            )
    return buf.getvalue()


def test_column_index():
    assert [column_index(c) for c in ("A", "Z", "AA", "AZ", "BA")] == [1, 26, 27, 52, 53]


def test_shared_strings_numbers_and_gaps():
    # Workbook content made up for the test.
    shared = ["<t>GRAND TOTAL</t>", "<r><t>Rich </t></r><r><t>text</t></r>"]
    sheet = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1"><v>12.5</v></c></row>'
        '<row r="4"><c r="B4" t="s"><v>1</v></c><c r="D4" t="b"><v>1</v></c><c r="E4" t="str"><v>n/a</v></c></row>'
        "<row><c><v>7</v></c><c><v>8</v></c></row>"
    )
    rows = list(workbook_rows(_package([sheet], shared)))
    assert rows == [
        (1, 1, ["GRAND TOTAL", None, "12.5"]),
        (1, 4, [None, "Rich text", None, "TRUE", "n/a"]),
        (1, 5, ["7", "8"]),
    ]


def test_sheet_position_follows_workbook_order():
    first = '<row r="1"><c r="A1" t="inlineStr"><is><t>part one</t></is></c></row>'
    second = '<row r="1"><c r="A1" t="inlineStr"><is><t>part two</t></is></c></row>'
    rows = list(workbook_rows(_package([first, second], order=[2, 1])))
    assert rows == [(1, 1, ["part two"]), (2, 1, ["part one"])]


def test_read_workbooks_lists_and_parses_files(spark, tmp_path):
    sheet = '<row r="2"><c r="B2" t="inlineStr"><is><t>FRANCE</t></is></c></row>'
    (tmp_path / "y2019").mkdir()
    (tmp_path / "y2019" / "visa_statistics_2019.xlsx").write_bytes(_package([sheet]))
    (tmp_path / "notes.txt").write_text("not a workbook")
    (tmp_path / "legacy.xls").write_bytes(b"\xd0\xcf\x11\xe0" + b"\x00" * 32)
    got = [tuple(r) for r in read_workbooks(spark, str(tmp_path)).collect()]
    assert got == [("y2019/visa_statistics_2019.xlsx", 1, 2, [None, "FRANCE"])]


def _cell(ref: str, value: str, kind: str = "inlineStr") -> str:
    return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>' if kind == "inlineStr" else f'<c r="{ref}"><v>{value}</v></c>'


def _summary() -> bytes:
    """A made-up workbook whose seventh sheet has numbers, numbers as text, blanks and a grand total."""
    rows = [
        (1, _cell("A1", "Figures 2019")),
        (2, _cell("B2", "Country") + _cell("C2", "99", "n")),
        (3, _cell("B3", "Chad") + _cell("C3", "10", "n")),
        (4, _cell("B4", "Chad") + _cell("C4", "25")),
        (5, _cell("B5", "Peru") + _cell("C5", "n/a")),
        (6, _cell("B6", "  ") + _cell("C6", "1000", "n")),
        (7, _cell("B7", "Mali")),
        (8, _cell("B8", " GRAND Total ") + _cell("C8", "35", "n")),
    ]
    return _package([""] * 6 + ["".join(f'<row r="{n}">{cells}</row>' for n, cells in rows)])


@pytest.mark.parametrize(
    "content, expected",
    [
        (_summary(), ("ok", 7, "Figures 2019", 4, 35)),
        (_package([""] * 7), ("ok", 7, None, 0, 0)),
        (_package([""] * 4), ("no_summary", 4, None, None, None)),
        (_summary()[:-40], ("unreadable", None, None, None, None)),
        (b"<html>not found</html>", ("unreadable", None, None, None, None)),
        (b"", ("unreadable", None, None, None, None)),
        (b"\xd0\xcf\x11\xe0 rest", ("legacy", None, None, None, None)),
    ],
)
def test_file_profiles(content, expected):
    assert workbook_profile(content) == expected


def test_unreadable_files_are_reported_and_do_not_stop_the_rest(spark, tmp_path):
    for name, content in {"a.xlsx": _summary(), "b.xls": b"\xd0\xcf\x11\xe0", "c.xlsx": _summary()[:-40]}.items():
        (tmp_path / name).write_bytes(content)
    assert {row["path"] for row in read_workbooks(spark, str(tmp_path)).collect()} == {"a.xlsx"}
    rejects = {row["path"].rsplit("/", 1)[1]: row["status"] for row in jobs.landed_workbook_rejects(spark, str(tmp_path)).collect()}
    assert rejects == {"b.xls": "legacy", "c.xlsx": "unreadable"}


def test_landed_files_are_opened_once(spark, tmp_path, monkeypatch):
    """The second run opens the new and the changed file only, and drops the rows of the removed one."""
    for name in ("same.xlsx", "changed.xlsx", "removed.xlsx"):
        (tmp_path / name).write_bytes(_summary())
    files, rows = ingest_landed_workbooks(spark, str(tmp_path), [7])
    assert (files.count(), rows.count(), rows.where("sheet <> 7").count()) == (3, 24, 0)
    (tmp_path / "changed.xlsx").write_bytes(_package([""] * 6 + [f'<row r="3">{_cell("B3", "Chad")}</row>']))
    (tmp_path / "removed.xlsx").unlink()
    (tmp_path / "new.xlsx").write_bytes(_summary()[:-40])

    opened = []
    load = DataFrameReader.load
    monkeypatch.setattr(DataFrameReader, "load", lambda self, path=None, *a, **k: (opened.extend(path) if isinstance(path, list) else None, load(self, path, *a, **k))[1])
    files, rows = ingest_landed_workbooks(spark, str(tmp_path), [7])
    assert sorted(path.rsplit("/", 1)[1] for path in opened) == ["changed.xlsx", "new.xlsx"]
    assert dict(files.collect()) == {"same.xlsx": "ok", "changed.xlsx": "ok", "new.xlsx": "unreadable"}
    assert {row["path"]: row["count"] for row in rows.groupBy("path").count().collect()} == {"same.xlsx": 8, "changed.xlsx": 1}
