"""Figures that change between deliveries of the same year's workbook; the workbooks are made up."""

from __future__ import annotations

import pytest

from tests.test_workbooks import _cell, _package
from visalytics.plans.revisions import workbook_deliveries, workbook_revisions
from visalytics.sources.workbooks import check_workbooks, summary_figures


def _workbook(*rows: tuple) -> bytes:
    """A workbook whose seventh sheet has a country and up to four counts in each row from the third on."""
    text = ""
    for n, (country, *counts) in enumerate(rows, start=3):
        cells = _cell(f"B{n}", country) + "".join(_cell(f"{column}{n}", str(v), "n" if isinstance(v, (int, float)) else "inlineStr") for column, v in zip("CDFG", counts) if v is not None)
        text += f'<row r="{n}">{cells}</row>'
    return _package([""] * 6 + [text])


FILES = [
    (1, "x/visa_statistics_2019.xlsx", 1, _workbook(("CHAD", 10, "8", 1, 2), ("Chad", 99, 99, 99, 99), ("Atlantis", 5), ("Grand total", 15))),
    (3, "y/visa_statistics_2019_v2.xls", 2, _workbook((" chad ", 11, 8, "n/a", 2.0), (" ", 7), ("Mali", 4, None, 0))),
    (2, "visa_statistics_2019.xlsx", 2, _workbook(("Chad", 10, 8, 1, 2), ("ATLANTIS", 5))),
    (4, "visa_statistics_2019.xlsx", 3, b"<html>not found</html>"),
    (5, "visa_statistics_2014.xlsx", 1, _workbook(("Chad", 1))),
    (6, "visa_statistics_2014.xlsx", 2, _workbook(("Chad", 2))),
    (7, "visa_statistics_2018/notes_2018.xlsx", 1, _workbook(("Chad", 2))),
    (8, "visa_statistics_2020.xlsx", 1, _workbook(("Chad", 2))),
    (9, "visa_statistics_2020.xlsx", 5, _workbook()),
]


@pytest.mark.parametrize("files", [FILES, FILES[:1], []], ids=["all", "one", "none"])
def test_revisions(spark, files):
    landed = spark.createDataFrame([(i, p, t, bytearray(c)) for i, p, t, c in files], "file_id long, path string, landed_at int, content binary")
    countries = spark.createDataFrame([("TCD", r"\bchad"), ("MLI", r"\bmali\b"), ("XXX", None)], "iso3c string, name_regex string")
    deliveries = workbook_deliveries(check_workbooks(landed))
    figures = summary_figures(landed.join(deliveries, "file_id", "left_semi"))
    found = workbook_revisions(deliveries, figures, countries)
    expected = {
        (2019, 3, 2, "TCD", "applications", 10, 11), (2019, 3, 2, "TCD", "issued_ltv", 1, None), (2019, 3, 2, "ATLANTIS", "applications", 5, None),
        (2019, 3, 2, "MLI", "applications", None, 4), (2019, 3, 2, "MLI", "issued_ltv", None, 0), (2020, 9, 8, "TCD", "applications", 2, None),
    }
    columns = ["year", "file_id", "prev_file_id", "country", "measure", "old_value", "new_value"]
    assert found.columns == columns
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected if files is FILES else [], key=repr)
