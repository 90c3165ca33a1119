"""Reports on small tables that the tests make up, with the expected rows written out."""

from __future__ import annotations

import datetime as dt

from visalytics.plans import fees, network, notices, panel, rejection

REQUIREMENTS = "destination_iso3 string, nationality_iso3 string, waiver int"


def rows_of(frame, key: int = 1) -> dict:
    """Rows keyed by their first ``key`` columns."""
    return {tuple(row)[0] if key == 1 else tuple(row)[:key]: tuple(row)[key:] for row in frame.collect()}


def test_figure_marks_and_percentages(spark):
    rows = [("f", 3, "AAA", "Asia", 0.1, 0.15575, 0.2137, 2), ("f", 4, "BBB", "Asia", 0.2115, 0.15575, 0.2137, 2), ("f", 5, "CCC", "Africa", 0.0, 0.0, 0.2137, 1)]
    summary = spark.createDataFrame(rows, "path string, row_ord long, country_iso3 string, region string, rejection_rate double, region_mean double, global_mean double, region_rank int")
    marks = rejection.region_figure_marks(summary)
    found = {(r["mark"], r["region"], r["country_iso3"]): (r["position"], r["label"]) for r in marks.collect()}
    assert found == {
        ("country", "Asia", "AAA"): (2, "10%"), ("country", "Asia", "BBB"): (2, "21.15%"), ("country", "Africa", "CCC"): (1, "0%"),
        ("region_mean", "Asia", None): (2, "15.575%"), ("region_mean", "Africa", None): (1, "0%"), ("global_mean", None, None): (None, "21.37%"),
    }
    assert rejection.region_figure_marks(summary.where("false")).count() == 0


def test_groups_of_mutual_waivers(spark):
    chain = [("A", "B", 1), ("B", "A", 1), ("B", "C", 1), ("C", "B", 1), ("D", "A", 1), ("A", "D", 0), ("E", None, 1), ("D", "D", 1), ("TUV", "D", 1), ("D", "TUV", 1)]
    found = rows_of(network.waiver_network_components(spark.createDataFrame(chain, REQUIREMENTS)))
    assert found == {"A": ("A", 3, 1), "B": ("A", 3, 2), "C": ("A", 3, 1), "D": ("D", 1, 0), "E": ("E", 1, 0)}


def test_people_admitted_without_a_visa(spark):
    rules = spark.createDataFrame([("X", "EU", 1), ("X", "Y", 0), ("X", "Z", None), ("X", "Q", 1), ("X", "X", 1), ("Y", "Q", 1), (None, "Y", 1)], REQUIREMENTS)
    people = [("FRA", 2019, 60.0), ("DEU", 2019, 80.0), ("Y", 2019, 10.0), ("Y", 2018, 9.0), ("Z", 2019, 5.0)]
    indicators = spark.createDataFrame([("SP.POP.TOTL", *row) for row in people], "indicator string, iso3c string, year int, value double")
    members = spark.createDataFrame([("FRA",), ("DEU",), ("ITA",)], "iso3_state string")
    found = rows_of(network.visa_free_population(rules, indicators, members))
    assert found == {"X": (140.0, 10.0, 5.0, 1, 140 / 150), "Y": (0.0, 0.0, 0.0, 1, None)}


def test_sources_that_disagree(spark):
    day = lambda n: dt.datetime(2020, 1, n)
    rows = [(1, "A", None, day(1), 1), (2, "A", None, day(2), 0), (3, "A", None, day(2), 1), (4, "B", "C", day(1), 1), (5, "B", "C", day(3), 0), (6, "B", "D", day(1), None)]
    urls = ["https://One.example/x", "https://two.example", "https://one.example/y", "https://one.example/", "https://one.example/", "https://two.example/"]
    classified = spark.createDataFrame(rows, "notice_id long, destination_iso3 string, nationality_iso3 string, crawled_at timestamp_ntz, waiver int")
    delivered = spark.createDataFrame([*zip(range(1, 7), urls), (1, urls[0])], "notice_id long, source_url string")
    assert [tuple(r) for r in notices.source_conflicts(classified, delivered).collect()] == [("A", None, 1, 1, "one.example", 1, day(2), day(2))]


def test_fees_between_survey_years(spark):
    lines = [(2018, "AAA,FRA,60"), (2018, "BBB,FRA,90"), (2020, "AAA,FRA,80"), (2020, "CCC,FRA,10"), (2021, "DDD,FRA,5"), (2021, "DDD,USA,5"), (2021, "DDD,FRA,x")]
    frame = spark.createDataFrame([(k, "f", k, f"{text},,EUR,", year) for k, (year, text) in enumerate(lines)], "line_id long, file_name string, line_no int, line string, survey_year int")
    members = spark.createDataFrame([("FRA",)], "iso3_state string")
    found = rows_of(fees.fee_change_by_year(fees.parse_fee_lines(frame, also=["survey_year"]), members), key=2)
    assert found == {("FRA", 2018): (2, 75.0, None, None, None), ("FRA", 2020): (2, 45.0, 2018, 1, 20.0), ("FRA", 2021): (1, 5.0, 2020, 0, None)}


def test_workbook_totals_and_strictness(spark):
    row = lambda country, *numbers: [None, country, numbers[0], numbers[1], None, numbers[2], numbers[3], None]
    summary = [row("FRANCE", "10", "8", "1", "2"), row("chad", "5", "1,000", "", "1"), row("Grand total", "16", "9", None, "3"), row("GRAND TOTAL", "1", "1", "1", "1")]
    member = lambda name, origin, applied, refused: [name, origin, applied, None, None, None, refused]
    own = [member("France", "Chad", "100", "10"), member(" FRANCE ", "CHAD", "100", "10"), member("Italy", "Chad", "200", "60"), member("Italy", "Mali", "0", "0"), member("Italy", " ", "9", "9")]
    rows = [("a", 7, k, cells) for k, cells in enumerate(summary, start=3)] + [("a", 1, k, cells) for k, cells in enumerate(own, start=3)]
    sheets = spark.createDataFrame(rows, "path string, sheet int, row_ord long, cells array<string>")
    catalog = spark.createDataFrame([("a", 2019), ("b", 2018)], "path string, year int")
    found = rows_of(panel.workbook_total_check(sheets, catalog).select("path", "measure", "published", "summed", "unread", "difference"), key=2)
    assert found[("a", "applications")] == (16, 15, 0, 1)
    assert found[("a", "issued")] == (9, 8, 1, 1)
    assert found[("a", "issued_ltv")] == (None, 1, 0, None)
    assert found[("b", "not_issued")] == (None, 0, 0, None) and len(found) == 8
    strict = rows_of(panel.member_strictness(sheets, catalog), key=2)
    assert strict == {(2019, "FRANCE"): (200, 20, 0.1, 40.0, 0.5), (2019, "ITALY"): (200, 60, 0.3, 40.0, 1.5)}
