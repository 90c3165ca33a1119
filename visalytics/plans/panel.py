"""Rejection-rate panel from the per-country summary sheet of each workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalytics import constants as C
from visalytics.functions import text as T
from visalytics.operators import relational as R

PANEL_COLUMNS = (
    "path", "year", "row_ord", "country", "applications", "issued", "issued_ltv",
    "not_issued", "rejection_rate", "country_iso3", "continent", "region",
)

_COUNT_COLUMNS = ("applications", "issued", "issued_ltv", "not_issued")


def workbook_catalog(
    sheet_rows: DataFrame,
    first_year: int = C.PANEL_FIRST_YEAR,
    last_year: int = C.PANEL_LAST_YEAR,
) -> DataFrame:
    """Landed statistics workbooks (path, file_name, year) to ingest.

    A path qualifies when it contains the statistics prefix followed by four
    digits; the year is the first four-digit run anywhere in the path, so a
    year-named folder wins over the file name.
    """
    paths = sheet_rows.select("path").distinct()
    paths = paths.where(F.col("path").rlike(C.WORKBOOK_PREFIX + "[0-9]{4}"))
    out = paths.select(
        "path",
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        T.extract_year("path").alias("year"),
    )
    return out.where(F.col("year").between(first_year, last_year))


def summary_sheet_rows(sheet_rows: DataFrame, catalog: DataFrame, sheet: int = C.PANEL_SHEET) -> DataFrame:
    """Data rows (row 3 on) of the summary sheet of catalogued files, with the year."""
    rows = sheet_rows.where((F.col("sheet") == sheet) & (F.col("row_ord") >= 3))
    return rows.join(catalog.select("path", "year"), "path")


def typed_sheet_rows(rows: DataFrame) -> DataFrame:
    """Cells by 1-based position to typed columns; the country is title-cased."""
    cell = {name: F.try_element_at("cells", F.lit(pos)) for name, pos in C.SHEET_COLUMNS}
    return rows.select(
        "path",
        "year",
        F.col("row_ord").cast("long").alias("row_ord"),
        T.title_case(cell["country"]).alias("country"),
        *[T.plain_number(cell[c], "long").alias(c) for c in _COUNT_COLUMNS],
        T.plain_number(cell["rejection_rate"]).alias("rejection_rate"),
    )


def rejection_panel(
    sheet_rows: DataFrame, catalog: DataFrame, countries: DataFrame, members: DataFrame
) -> DataFrame:
    """Clean country-by-year panel; member states are excluded, rates are as published."""
    typed = typed_sheet_rows(summary_sheet_rows(sheet_rows, catalog))
    resolved = R.resolve_names(typed, "country", countries, "country_iso3", overrides=C.NAME_OVERRIDES)
    kept = resolved.where(F.col("country").isNotNull() & (F.col("country") != "Grand Total"))
    kept = R.drop_members(kept, "country_iso3", members)
    kept = R.convert_codes(kept, "country_iso3", countries, "iso3c", "continent", "continent", C.CONTINENT_OVERRIDES)
    kept = R.convert_codes(kept, "country_iso3", countries, "iso3c", "region", "region", C.REGION_OVERRIDES)
    return kept.select(*PANEL_COLUMNS)


def unresolved_country_names(sheet_rows: DataFrame, catalog: DataFrame, countries: DataFrame) -> DataFrame:
    """Workbook names that do not resolve to exactly one pattern, with usage."""
    typed = typed_sheet_rows(summary_sheet_rows(sheet_rows, catalog)).select("country", "year")
    named = typed.where(F.col("country").isNotNull() & ~F.col("country").isin("Grand Total", "Kosovo"))
    resolved = R.resolve_names(named, "country", countries, "__code", count_col="n_patterns")
    return (
        resolved.where(F.col("n_patterns") != 1)
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.first("n_patterns").alias("n_patterns"),
        )
    )


def workbook_total_check(sheet_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Published grand total of each workbook and measure against the sum of its country rows.

    ``unread`` counts country cells that hold something other than a plain
    number.  A file without summary sheet still has a row for each measure.
    """
    cell = {name: F.try_element_at("cells", F.lit(pos)) for name, pos in C.SHEET_COLUMNS}
    measures = F.array(*[
        F.struct(F.lit(name).alias("measure"), T.plain_number(cell[name], "long").alias("number"), cell[name].alias("cell"))
        for name in _COUNT_COLUMNS
    ])
    rows = summary_sheet_rows(sheet_rows, catalog).select("path", "row_ord", T.title_case(cell["country"]).alias("country"), F.inline(measures))
    total, country = F.col("country") == "Grand Total", F.col("country") != "Grand Total"
    sums = rows.groupBy("path", "measure").agg(
        F.min_by(F.struct("number"), F.when(total, F.col("row_ord"))).alias("total"),
        F.sum(F.when(country, F.col("number"))).alias("summed"),
        F.count(F.when(country & (F.trim("cell") != "") & F.col("number").isNull(), 1)).alias("unread"),
    )
    wanted = catalog.select("path", "year", F.explode(F.array(*map(F.lit, _COUNT_COLUMNS))).alias("measure"))
    published, summed = F.col("total.number"), F.coalesce("summed", F.lit(0))
    return wanted.join(sums, ["path", "measure"], "left").select(
        "path", "year", "measure", published.alias("published"), summed.alias("summed"),
        F.coalesce("unread", F.lit(0)).alias("unread"), (published - summed).alias("difference"),
    )


def member_strictness(sheet_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Refusals of each bloc member against those expected from where its applications come from.

    Reads the members' own sheets: issuing member, country applied from,
    applications and visas not issued.  The expectation applies the refusal
    rate that each country has over all members in the year.
    """
    rows = sheet_rows.where((F.col("sheet") != C.PANEL_SHEET) & (F.col("row_ord") >= 3)).join(catalog.select("path", "year"), "path")

    def cell(position: int) -> F.Column:
        return F.try_element_at("cells", F.lit(position))

    rows = rows.select(
        "year", F.upper(F.trim(cell(1))).alias("member"), F.upper(F.trim(cell(2))).alias("origin"),
        T.plain_number(cell(3), "long").alias("applications"), T.plain_number(cell(7), "long").alias("not_issued"),
    )
    rows = R.complete_cases(rows).where("member <> '' AND origin <> ''")
    sums = [F.sum("applications").alias("applications"), F.sum("not_issued").alias("not_issued")]
    pairs = rows.groupBy("year", "member", "origin").agg(*sums)
    rates = pairs.groupBy("year", "origin").agg(*sums).select("year", "origin", F.expr("try_divide(not_issued, applications)").alias("rate"))
    expected = F.sum(F.coalesce(F.col("applications") * F.col("rate"), F.lit(0.0))).alias("expected_not_issued")
    out = pairs.join(rates, ["year", "origin"]).groupBy("year", "member").agg(*sums, expected)
    return out.select(
        "year", "member", "applications", "not_issued", F.expr("try_divide(not_issued, applications)").alias("rejection_rate"),
        "expected_not_issued", F.expr("try_divide(not_issued, expected_not_issued)").alias("strictness"),
    )


def rejection_trend(panel: DataFrame) -> DataFrame:
    """Year-on-year change of each country's (mean) rejection rate."""
    rates = (
        panel.where(F.col("country_iso3").isNotNull() & F.col("rejection_rate").isNotNull())
        .groupBy("country_iso3", "year")
        .agg(F.avg("rejection_rate").alias("rate"))
    )
    prev = rates.select(
        "country_iso3", (F.col("year") + 1).alias("year"), F.col("rate").alias("prev_rate")
    )
    out = rates.join(prev, ["country_iso3", "year"], "left")
    return out.select(
        "country_iso3", "year", "rate", "prev_rate", (F.col("rate") - F.col("prev_rate")).alias("change")
    )


def rejection_rate_audit(panel: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Published rate against not_issued / applications for every panel row."""
    computed = F.when(
        F.col("not_issued").isNotNull() & F.col("applications").isNotNull() & (F.col("applications") != 0),
        F.col("not_issued") / F.col("applications"),
    )
    out = panel.select("path", "row_ord", "year", "country_iso3", "rejection_rate", computed.alias("computed_rate"))
    status = (
        F.when(F.col("computed_rate").isNull() | F.col("rejection_rate").isNull(), "not_computable")
        .when(F.abs(F.col("computed_rate") - F.col("rejection_rate")) > tolerance, "mismatch")
        .otherwise("ok")
    )
    return out.withColumn("status", status)


# Reference SQL (DuckDB dialect) over the input tables registered as views
# under their own names: an independent statement of the jobs above, used by
# the tests.

WORKBOOK_CATALOG_SQL = r"""
WITH p AS (SELECT DISTINCT path FROM sheet_rows WHERE regexp_matches(path, 'visa_statistics_[0-9]{4}'))
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name,
  CAST(regexp_extract(path, '([0-9]{4})', 1) AS INTEGER) AS year
FROM p WHERE CAST(regexp_extract(path, '([0-9]{4})', 1) AS INTEGER) BETWEEN 2015 AND 2020
"""
