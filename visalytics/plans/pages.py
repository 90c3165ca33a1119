"""Stored page fetches: workbook links, fetch health and page tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalytics import constants as C
from visalytics.functions import text as T
from visalytics.operators.sets import set_changes
from visalytics.sources.html import extract_links, extract_table_rows
from visalytics.sources.urls import last_path_segment, resolve_url, url_origin


def good_pages(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def statistics_link_manifest(pages: DataFrame) -> DataFrame:
    """Workbook links of stored pages and the file name each would be saved as."""
    good = good_pages(pages)
    links = extract_links(good.select("page_id", "html"), contains=".xls")
    excluded = F.lit(False)
    for frag in C.WORKBOOK_LINK_EXCLUDES:
        excluded = excluded | F.contains(F.col("href"), F.lit(frag))
    links = links.where(~excluded)
    year = F.coalesce(T.extract_year(last_path_segment("href")), T.extract_year("href"))
    ext = F.when(F.contains(F.col("href"), F.lit("xlsx")), F.lit(".xlsx")).otherwise(F.lit(".xls"))
    out = links.join(good.select("page_id", "url"), "page_id").select(
        "page_id", "url", "link_ord", "href", year.alias("year")
    )
    return out.withColumn(
        "file_name",
        F.when(F.col("year").isNotNull(), F.concat(F.lit(C.WORKBOOK_PREFIX), F.col("year").cast("string"), ext)),
    )


def link_changes(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Workbooks appearing on or vanishing from each index page between fetches."""
    fetches = manifest.select("page_id").distinct().join(pages.select("page_id", "url", "fetched_at"), "page_id")
    snapshots = fetches.select(F.col("url").alias("series"), "page_id", "fetched_at")
    items = manifest.where(F.col("file_name").isNotNull()).select("page_id", F.col("file_name").alias("item")).distinct()
    changes = set_changes(snapshots, items)
    return changes.select(F.col("series").alias("url"), "page_id", "fetched_at", F.col("item").alias("file_name"), "change")


def workbook_fetch_plan(
    pages: DataFrame,
    manifest: DataFrame,
    sheet_rows: DataFrame,
    first_year: int = C.PANEL_FIRST_YEAR,
    last_year: int = C.PANEL_LAST_YEAR,
) -> DataFrame:
    """Linked statistics workbooks that have not landed yet, with a download address."""
    wanted = manifest.where(F.col("file_name").isNotNull() & F.col("year").between(first_year, last_year))
    landed = sheet_rows.select(last_path_segment("path").alias("file_name")).distinct()
    missing = wanted.join(landed, "file_name", "left_anti")
    missing = missing.join(pages.select("page_id", "fetched_at"), "page_id")
    latest = missing.groupBy("file_name").agg(
        F.max_by(
            F.struct("year", "page_id", "url", "href"),
            F.struct("fetched_at", "page_id", (-F.col("link_ord")).alias("neg_ord")),
        ).alias("r")
    )
    return latest.select(
        "file_name", "r.year", "r.page_id", resolve_url(F.col("r.url"), F.col("r.href")).alias("href_url")
    )


def fetch_failure_report(pages: DataFrame) -> DataFrame:
    """Daily fetch health per host."""
    rows = pages.select(
        url_origin("url").alias("host"),
        F.to_date("fetched_at").alias("day"),
        "http_status",
        "html",
    )
    return rows.groupBy("host", "day").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("http_status") != 200, 1)).alias("failed"),
        F.count(F.when(F.col("html").isNull() | (F.col("html") == ""), 1)).alias("empty"),
    )


def crawl_page_latest(pages: DataFrame) -> DataFrame:
    """Latest fetch of every URL (fetched_at, then page_id) and the fetch count."""
    out = pages.groupBy("url").agg(
        F.max_by(
            F.struct("page_id", "fetched_at", "http_status", "html"), F.struct("fetched_at", "page_id")
        ).alias("r"),
        F.count(F.lit(1)).alias("n_fetches"),
    )
    return out.select("url", "r.page_id", "r.fetched_at", "r.http_status", "r.html", "n_fetches")


def extract_page_tables(pages: DataFrame) -> DataFrame:
    """Every table of every stored page as rows of cleaned cell texts.

    Columns: page_id, url, table_ord, row_ord (the <tr> position in its
    table), n_cells and cells (white space squeezed and trimmed).
    """
    rows = extract_table_rows(good_pages(pages).select("page_id", "html"))
    cleaned = F.transform("cells", lambda c: F.trim(F.regexp_replace(c, r"\s+", " ")))
    out = rows.join(pages.select("page_id", "url"), "page_id")
    return out.select(
        "page_id", "url", "table_ord", F.col("tr_ord").alias("row_ord"),
        F.size("cells").alias("n_cells"), cleaned.alias("cells"),
    )


# Reference SQL (DuckDB dialect) over the input tables registered as views
# under their own names: an independent statement of the jobs above, used by
# the tests.

FETCH_FAILURE_REPORT_SQL = r"""
SELECT lower(regexp_extract(url, '^([^:/?#]+://[^/]*)', 1)) AS host, CAST(fetched_at AS DATE) AS day,
  count(*) AS fetches, count(*) FILTER (WHERE http_status <> 200) AS failed,
  count(*) FILTER (WHERE html IS NULL OR html = '') AS empty
FROM crawl_pages GROUP BY 1, 2
"""


CRAWL_PAGE_LATEST_SQL = r"""
SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id, max(fetched_at) AS fetched_at,
  arg_max(http_status, (fetched_at, page_id)) AS http_status, arg_max(html, (fetched_at, page_id)) AS html,
  count(*) AS n_fetches
FROM crawl_pages GROUP BY url
"""


# Anchors found by pattern instead of a parser: comments and script/style
# blocks are cut out first, then every <a ...> tag's href value is taken in
# document order.
STATISTICS_LINK_MANIFEST_SQL = r"""
WITH good AS (
  SELECT page_id, url,
         regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<(script|style)\b.*?</(script|style)\s*>', '', 'g') AS body
  FROM crawl_pages WHERE http_status = 200 AND html IS NOT NULL
), lists AS (
  SELECT page_id, url,
         list_filter(
           list_transform(
             regexp_extract_all(body, '(?is)<a\s[^>]*?\bhref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]+)', 1),
             lambda r: CASE WHEN r LIKE '"%' OR r LIKE '''%' THEN r[2:-2] ELSE r END),
           lambda h: contains(h, '.xls')) AS c
  FROM good
), numbered AS (
  SELECT page_id, url, generate_subscripts(c, 1) AS link_ord, unnest(c) AS href FROM lists
), kept AS (
  SELECT *,
         CAST(coalesce(nullif(regexp_extract(regexp_extract(href, '([^/]*)$', 1), '[0-9]{4}'), ''),
                       nullif(regexp_extract(href, '[0-9]{4}'), '')) AS INT) AS year
  FROM numbered
  WHERE NOT (contains(href, 'bcps') OR contains(href, 'external_border_crossing') OR contains(href, 'list_of_consular_presence'))
)
SELECT page_id, url, CAST(link_ord AS INT) AS link_ord, href, year,
       CASE WHEN year IS NOT NULL THEN 'visa_statistics_' || year || CASE WHEN contains(href, 'xlsx') THEN '.xlsx' ELSE '.xls' END END AS file_name
FROM kept
"""

LINK_CHANGES_SQL = r"""
WITH m AS (WITH good AS (
  SELECT page_id, url,
         regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<(script|style)\b.*?</(script|style)\s*>', '', 'g') AS body
  FROM crawl_pages WHERE http_status = 200 AND html IS NOT NULL
), lists AS (
  SELECT page_id, url,
         list_filter(
           list_transform(
             regexp_extract_all(body, '(?is)<a\s[^>]*?\bhref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]+)', 1),
             lambda r: CASE WHEN r LIKE '"%' OR r LIKE '''%' THEN r[2:-2] ELSE r END),
           lambda h: contains(h, '.xls')) AS c
  FROM good
), numbered AS (
  SELECT page_id, url, generate_subscripts(c, 1) AS link_ord, unnest(c) AS href FROM lists
), kept AS (
  SELECT *,
         CAST(coalesce(nullif(regexp_extract(regexp_extract(href, '([^/]*)$', 1), '[0-9]{4}'), ''),
                       nullif(regexp_extract(href, '[0-9]{4}'), '')) AS INT) AS year
  FROM numbered
  WHERE NOT (contains(href, 'bcps') OR contains(href, 'external_border_crossing') OR contains(href, 'list_of_consular_presence'))
)
SELECT page_id, url, CAST(link_ord AS INT) AS link_ord, href, year,
       CASE WHEN year IS NOT NULL THEN 'visa_statistics_' || year || CASE WHEN contains(href, 'xlsx') THEN '.xlsx' ELSE '.xls' END END AS file_name
FROM kept),
f AS (
  SELECT DISTINCT p.url, p.page_id, p.fetched_at
  FROM (SELECT DISTINCT page_id FROM m) k JOIN crawl_pages p USING (page_id)
), o AS (
  SELECT *, lag(page_id) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS prev FROM f
), s AS (
  SELECT DISTINCT page_id, file_name FROM m WHERE file_name IS NOT NULL
)
SELECT o.url, o.page_id, o.fetched_at, s.file_name, 'added' AS change
FROM o JOIN s ON s.page_id = o.page_id
WHERE o.prev IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM s t WHERE t.page_id = o.prev AND t.file_name = s.file_name)
UNION ALL
SELECT o.url, o.page_id, o.fetched_at, s.file_name, 'removed' AS change
FROM o JOIN s ON s.page_id = o.prev
WHERE NOT EXISTS (SELECT 1 FROM s t WHERE t.page_id = o.page_id AND t.file_name = s.file_name)
"""
