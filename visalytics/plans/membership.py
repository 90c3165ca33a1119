"""Bloc membership from stored copies of the encyclopedia page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalytics import constants as C
from visalytics.functions import text as T
from visalytics.operators import relational as R
from visalytics.sources.html import extract_table_rows

MEMBERSHIP_TABLE_ORD = 3


def membership_page_fetches(pages: DataFrame, url: str = C.MEMBERSHIP_URL) -> DataFrame:
    """Successful, non-empty fetches of exactly ``url``."""
    return pages.where((F.col("url") == url) & (F.col("http_status") == 200) & F.col("html").isNotNull())


def latest_fetch(fetches: DataFrame) -> DataFrame:
    """The fetch with the latest fetched_at, ties to the larger page_id (one row)."""
    row = fetches.agg(
        F.max_by(F.struct("page_id", "fetched_at", "html"), F.struct("fetched_at", "page_id")).alias("r")
    )
    return row.where(F.col("r").isNotNull()).select("r.page_id", "r.fetched_at", "r.html")


def membership_rows(pages: DataFrame, countries: DataFrame) -> DataFrame:
    """Member rows of the third table of each page in ``pages`` (page_id, html).

    The first <tr> is the header; data rows are numbered 1, 2, ... and the
    total row is dropped.  Name and dates are cleaned of footnote marks and
    bracketed notes; two known-bad signing dates are fixed; names resolve to
    codes through the dictionary's patterns (exactly one match, else NULL).
    """
    rows = extract_table_rows(pages.select("page_id", "html"), table_ord=MEMBERSHIP_TABLE_ORD)
    rows = rows.where(F.col("tr_ord") >= 2).select(
        "page_id",
        (F.col("tr_ord") - 1).alias("row_ord"),
        T.strip_brackets(F.try_element_at("cells", F.lit(1))).alias("name"),
        T.parse_day_month_year(T.strip_brackets(F.try_element_at("cells", F.lit(4)))).alias("signed"),
        T.parse_day_month_year(T.strip_brackets(F.try_element_at("cells", F.lit(5)))).alias("implemented"),
    )
    rows = rows.where(F.col("row_ord") != C.MEMBERSHIP_TOTAL_ROW)
    rows = rows.withColumn(
        "signed",
        F.when(
            F.col("row_ord").isin(list(C.MEMBERSHIP_SIGNED_PATCH_ROWS)),
            F.lit(C.MEMBERSHIP_SIGNED_PATCH_DATE).cast("date"),
        ).otherwise(F.col("signed")),
    )
    resolved = R.resolve_names(rows, "name", countries, "iso3_state")
    return resolved.select(
        "page_id", F.col("row_ord").cast("int"), "iso3_state", "signed", "implemented"
    )


def membership_table(pages: DataFrame, countries: DataFrame, url: str = C.MEMBERSHIP_URL) -> DataFrame:
    """Membership (row_ord, iso3_state, signed, implemented) from the latest good fetch."""
    latest = latest_fetch(membership_page_fetches(pages, url))
    return membership_rows(latest, countries).drop("page_id")


def membership_changes(pages: DataFrame, countries: DataFrame, url: str = C.MEMBERSHIP_URL) -> DataFrame:
    """Codes added to or removed from the member list between consecutive fetches."""
    from visalytics.operators.sets import set_changes

    fetches = membership_page_fetches(pages, url).select("page_id", "fetched_at", "html")
    members = (
        membership_rows(fetches, countries)
        .where(F.col("iso3_state").isNotNull())
        .select("page_id", F.col("iso3_state").alias("item"))
        .distinct()
    )
    order = fetches.select(F.lit(url).alias("series"), "page_id", "fetched_at")
    changes = set_changes(order, members)
    return changes.select("page_id", "fetched_at", F.col("item").alias("iso3_state"), "change")
