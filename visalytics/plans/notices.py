"""Scraped requirement notices: validation, classification and health reports.

The notices table is the largest input and keeps growing.  Every job here is
a single scan plus aggregations keyed by notice, crawl, pair or day; partial
aggregation runs before each shuffle, so the hot destination (one country
holds a large share of all rows) is reduced map-side instead of landing whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalytics import constants as C
from visalytics.functions import text as T
from visalytics.operators.relational import attach_row, not_in

CLASSIFIED_COLUMNS = (
    "notice_id", "crawl_id", "row_ord", "crawled_at", "destination_iso3", "nationality_iso3",
    "requirement", "visa_requirement", "passport_requirement", "waiver",
)


def distinct_notices(notices: DataFrame) -> DataFrame:
    """One row per notice_id (re-deliveries are whole-row copies)."""
    return notices.dropDuplicates(["notice_id"])


def _quarantine_reason() -> F.Column:
    req = F.col("requirement")
    return (
        F.when(req.isNull(), F.lit("null_array"))
        .when(F.size(req) != 1, F.lit("size"))
        .when(F.element_at(req, 1).isNull(), F.lit("null_text"))
    )


def classify_notices(notices: DataFrame) -> DataFrame:
    """Valid notices split into visa and passport lines and classified.

    A notice is valid when its requirement holds exactly one non-NULL text.
    Codes get the 'D' -> 'DEU' fix and are otherwise kept as written.
    """
    rows = distinct_notices(notices).where(_quarantine_reason().isNull())
    text = F.element_at("requirement", 1)
    return rows.select(
        "notice_id",
        "crawl_id",
        "row_ord",
        "crawled_at",
        T.replace_first_token("destination_iso3", "D", "DEU").alias("destination_iso3"),
        T.replace_first_token("nationality_iso3", "D", "DEU").alias("nationality_iso3"),
        text.alias("requirement"),
        T.visa_line(text).alias("visa_requirement"),
        T.passport_line(text).alias("passport_requirement"),
        T.classify_waiver(text).alias("waiver"),
    )


def quarantine_notices(notices: DataFrame) -> DataFrame:
    """Notices whose requirement cannot hold exactly one text, with the reason."""
    rows = distinct_notices(notices).withColumn("reason", _quarantine_reason()).where(F.col("reason").isNotNull())
    return rows.select(
        "notice_id",
        "crawl_id",
        "destination_iso3",
        "nationality_iso3",
        F.when(F.col("requirement").isNotNull(), F.size("requirement")).cast("int").alias("n_elements"),
        "reason",
    )


def source_conflicts(classified: DataFrame, notices: DataFrame) -> DataFrame:
    """Country pairs whose scraped sources contradict each other in their latest notices."""
    host = F.lower(F.regexp_extract("source_url", "://([^/]*)", 1))
    hosts = notices.groupBy("notice_id").agg(F.min(host).alias("source"))
    rows = classified.where(F.col("waiver").isNotNull() & not_in(F.col("destination_iso3"), C.DROPPED_DESTINATIONS))
    rows = rows.select("notice_id", "destination_iso3", "nationality_iso3", "crawled_at", "waiver").join(hosts, "notice_id")
    pair = ["destination_iso3", "nationality_iso3"]
    last = F.max(F.struct("crawled_at", "notice_id", "waiver", "source"))
    by_source = rows.groupBy(*pair, "source").agg(last.alias("last")).select(*pair, "last.*")
    out = by_source.groupBy(*pair).agg(
        F.count(F.when(F.col("waiver") == 1, 1)).alias("waiving"),
        F.count(F.when(F.col("waiver") == 0, 1)).alias("requiring"),
        last.alias("last"),
        F.min("crawled_at").alias("oldest_at"),
    )
    return out.where("waiving > 0 AND requiring > 0").select(
        *pair, "waiving", "requiring", F.col("last.source").alias("latest_source"), F.col("last.waiver").alias("latest_waiver"),
        "oldest_at", F.col("last.crawled_at").alias("latest_at"),
    )


def duplicate_notice_report(notices: DataFrame) -> DataFrame:
    """Notice ids delivered more than once and whether all copies are identical.

    Two passes: a cheap count per id finds the repeated ids (a small share of
    all rows), then only their rows are compared exactly: all copies are
    identical when the smallest and the largest whole-row struct are equal
    (arrays element by element, NULL equal to NULL).
    """
    repeated = notices.groupBy("notice_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    row = F.struct(*[F.col(c) for c in notices.columns if c != "notice_id"])
    copies = notices.join(repeated.select("notice_id"), "notice_id", "left_semi")
    spread = copies.groupBy("notice_id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    out = repeated.join(spread, "notice_id")
    return out.select("notice_id", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"))


def crawl_summary(notices: DataFrame, classified: DataFrame) -> DataFrame:
    """One health line per crawl."""
    base = distinct_notices(notices).groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("notices"),
        F.count_distinct("destination_iso3").alias("destinations"),
        F.min("crawled_at").alias("first_crawled_at"),
        F.max("crawled_at").alias("last_crawled_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    valid = classified.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("valid"),
        F.count(F.when(F.col("waiver") == 1, 1)).alias("waived"),
        F.count(F.when(F.col("waiver") == 0, 1)).alias("required"),
        F.count(F.when(F.col("waiver").isNull(), 1)).alias("unknown"),
    )
    out = base.join(valid, "crawl_id", "left")
    return out.select(
        "crawl_id",
        "notices",
        F.coalesce("valid", F.lit(0)).alias("valid"),
        "destinations",
        F.coalesce("waived", F.lit(0)).alias("waived"),
        F.coalesce("required", F.lit(0)).alias("required"),
        F.coalesce("unknown", F.lit(0)).alias("unknown"),
        "first_crawled_at",
        "last_crawled_at",
        "last_ingested_at",
    )


def late_notice_report(notices: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per crawl day: notices, how many landed late, and the largest lag."""
    lag = F.expr("timestampdiff(MICROSECOND, crawled_at, ingested_at)")
    rows = distinct_notices(notices).select(F.to_date("crawled_at").alias("day"), lag.alias("lag_us"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("notices"),
        F.count(F.when(F.col("lag_us") > late_after_hours * 3600 * 1_000_000, 1)).alias("late"),
        F.floor(F.max("lag_us") / 1_000_000).cast("long").alias("max_lag_seconds"),
    )


def unclassified_phrases(classified: DataFrame) -> DataFrame:
    """Visa lines that no rule recognises, with counts."""
    return (
        classified.where(F.col("waiver").isNull())
        .groupBy("visa_requirement")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("destination_iso3").alias("n_destinations"))
    )


def notice_code_anomalies(classified: DataFrame) -> DataFrame:
    """Codes that are NULL or not exactly three upper-case letters, per column."""
    parts = []
    for label, col in (("destination", "destination_iso3"), ("nationality", "nationality_iso3")):
        parts.append(
            classified.where(~T.is_code(col))
            .groupBy(F.col(col).alias("code"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("crawled_at").alias("first_crawled_at"))
            .select(F.lit(label).alias("column"), "code", "rows", "first_crawled_at")
        )
    return parts[0].unionByName(parts[1])


def destination_openness_by_crawl(classified: DataFrame) -> DataFrame:
    """Per crawl and destination: counts by waiver and the waived share."""
    out = classified.groupBy("crawl_id", "destination_iso3").agg(
        F.min("crawled_at").alias("crawled_at"),
        F.count(F.lit(1)).alias("listed"),
        F.count(F.when(F.col("waiver") == 1, 1)).alias("waived"),
        F.count(F.when(F.col("waiver") == 0, 1)).alias("required"),
        F.count(F.when(F.col("waiver").isNull(), 1)).alias("unknown"),
    )
    decided = F.col("waived") + F.col("required")
    return out.withColumn("waived_share", F.when(decided > 0, F.col("waived") / decided))


def distinct_nationalities_approx(notices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per destination: exact row count and a HyperLogLog++ distinct-nationality estimate.

    ``rsd`` 0.01 keeps the relative error well inside 5% with high probability;
    the sketch is merged map-side, so a hot destination costs one sketch.
    """
    return (
        notices.where(F.col("destination_iso3").isNotNull())
        .groupBy("destination_iso3")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("nationality_iso3", rsd).alias("approx_nationalities"),
        )
    )


def missing_dyad_report(classified: DataFrame) -> DataFrame:
    """Per crawl and destination page: well-formed nationality codes it did not list.

    U, the set of well-formed nationality codes, has at most 26^3 members by
    its format, so it travels as one broadcast array.  Each page collects the
    nationalities it listed (bounded by U as well) and emits U minus those,
    so only the missing pairs are ever produced.
    """
    universe = classified.where(T.is_code("nationality_iso3")).agg(
        F.array_sort(F.collect_set("nationality_iso3")).alias("universe")
    )
    pages = (
        classified.where(F.col("destination_iso3").isNotNull())
        .groupBy("crawl_id", "destination_iso3")
        .agg(F.collect_set("nationality_iso3").alias("listed"))
    )
    with_universe = attach_row(pages, universe)
    missing = F.array_except(
        F.filter("universe", lambda n: n != F.col("destination_iso3")), F.col("listed")
    )
    return with_universe.select("crawl_id", "destination_iso3", F.explode(missing).alias("nationality_iso3"))


# Reference SQL (DuckDB dialect) over the input tables registered as views
# under their own names: an independent statement of the jobs above, used by
# the tests.

NOTICE_CLASSIFICATION_SQL = r"""
WITH once AS (
  SELECT * FROM notices QUALIFY row_number() OVER (PARTITION BY notice_id ORDER BY ingested_at) = 1
), valid AS (
  SELECT * FROM once WHERE requirement IS NOT NULL AND len(requirement) = 1 AND requirement[1] IS NOT NULL
)
SELECT notice_id, crawl_id, row_ord, crawled_at,
  regexp_replace(destination_iso3, '\bD\b', 'DEU') AS destination_iso3,
  regexp_replace(nationality_iso3, '\bD\b', 'DEU') AS nationality_iso3,
  requirement[1] AS requirement,
  nullif(regexp_extract(requirement[1], '([^\n]+)\n', 1), '') AS visa_requirement,
  nullif(regexp_extract(requirement[1], '\n([^\n]+)', 1), '') AS passport_requirement,
  CAST(CASE
    WHEN contains(requirement[1], 'Visa is required')
      OR contains(requirement[1], 'Es ist ein Visum erforderlich')
      OR contains(requirement[1], 'Visa may be obtained on arrival') THEN 0
    WHEN contains(requirement[1], 'Visa is not required') THEN 1
  END AS INTEGER) AS waiver
FROM valid
"""


NOTICE_QUARANTINE_SQL = r"""
WITH once AS (
  SELECT * FROM notices QUALIFY row_number() OVER (PARTITION BY notice_id ORDER BY ingested_at) = 1
)
SELECT notice_id, crawl_id, destination_iso3, nationality_iso3,
  CAST(len(requirement) AS INTEGER) AS n_elements,
  CASE WHEN requirement IS NULL THEN 'null_array'
       WHEN len(requirement) <> 1 THEN 'size'
       ELSE 'null_text' END AS reason
FROM once
WHERE requirement IS NULL OR len(requirement) <> 1 OR requirement[1] IS NULL
"""


CRAWL_SUMMARY_SQL = rf"""
WITH once AS (
  SELECT * FROM notices QUALIFY row_number() OVER (PARTITION BY notice_id ORDER BY ingested_at) = 1
), c AS ({NOTICE_CLASSIFICATION_SQL}),
base AS (
  SELECT crawl_id, count(*) AS notices, count(DISTINCT destination_iso3) AS destinations,
    min(crawled_at) AS first_crawled_at, max(crawled_at) AS last_crawled_at, max(ingested_at) AS last_ingested_at
  FROM once GROUP BY crawl_id
), v AS (
  SELECT crawl_id, count(*) AS valid, count(*) FILTER (WHERE waiver = 1) AS waived,
    count(*) FILTER (WHERE waiver = 0) AS required, count(*) FILTER (WHERE waiver IS NULL) AS unknown
  FROM c GROUP BY crawl_id
)
SELECT b.crawl_id, b.notices, coalesce(v.valid, 0) AS valid, b.destinations,
  coalesce(v.waived, 0) AS waived, coalesce(v.required, 0) AS required, coalesce(v.unknown, 0) AS unknown,
  b.first_crawled_at, b.last_crawled_at, b.last_ingested_at
FROM base b LEFT JOIN v USING (crawl_id)
"""


LATE_NOTICE_REPORT_SQL = r"""
WITH once AS (
  SELECT * FROM notices QUALIFY row_number() OVER (PARTITION BY notice_id ORDER BY ingested_at) = 1
)
SELECT CAST(crawled_at AS DATE) AS day, count(*) AS notices,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(crawled_at) > 86400000000) AS late,
  CAST(floor(max(epoch_us(ingested_at) - epoch_us(crawled_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM once GROUP BY 1
"""


DUPLICATE_NOTICE_REPORT_SQL = r"""
SELECT notice_id, count(*) AS copies,
  count(DISTINCT {'c': crawl_id, 'r': row_ord, 'ca': crawled_at, 'ia': ingested_at, 'd': destination_iso3,
                  'n': nationality_iso3, 'q': requirement, 'u': source_url}) = 1 AS identical
FROM notices GROUP BY notice_id HAVING count(*) >= 2
"""


UNCLASSIFIED_PHRASES_SQL = rf"""
WITH c AS ({NOTICE_CLASSIFICATION_SQL})
SELECT visa_requirement, count(*) AS n, count(DISTINCT destination_iso3) AS n_destinations
FROM c WHERE waiver IS NULL GROUP BY visa_requirement
"""


NOTICE_CODE_ANOMALIES_SQL = rf"""
WITH c AS ({NOTICE_CLASSIFICATION_SQL})
SELECT 'destination' AS "column", destination_iso3 AS code, count(*) AS rows, min(crawled_at) AS first_crawled_at
FROM c WHERE destination_iso3 IS NULL OR NOT regexp_full_match(destination_iso3, '[A-Z]{{3}}') GROUP BY 2
UNION ALL
SELECT 'nationality', nationality_iso3, count(*), min(crawled_at)
FROM c WHERE nationality_iso3 IS NULL OR NOT regexp_full_match(nationality_iso3, '[A-Z]{{3}}') GROUP BY 2
"""


DESTINATION_OPENNESS_BY_CRAWL_SQL = rf"""
WITH c AS ({NOTICE_CLASSIFICATION_SQL})
SELECT crawl_id, destination_iso3, min(crawled_at) AS crawled_at, count(*) AS listed,
  count(*) FILTER (WHERE waiver = 1) AS waived, count(*) FILTER (WHERE waiver = 0) AS required,
  count(*) FILTER (WHERE waiver IS NULL) AS unknown,
  CASE WHEN count(*) FILTER (WHERE waiver IS NOT NULL) > 0
       THEN count(*) FILTER (WHERE waiver = 1) / count(*) FILTER (WHERE waiver IS NOT NULL) END AS waived_share
FROM c GROUP BY crawl_id, destination_iso3
"""


MISSING_DYAD_REPORT_SQL = rf"""
WITH c AS ({NOTICE_CLASSIFICATION_SQL}),
u AS (SELECT DISTINCT nationality_iso3 AS n FROM c WHERE regexp_full_match(nationality_iso3, '[A-Z]{{3}}')),
pages AS (SELECT DISTINCT crawl_id, destination_iso3 FROM c WHERE destination_iso3 IS NOT NULL)
SELECT p.crawl_id, p.destination_iso3, u.n AS nationality_iso3
FROM pages p JOIN u ON u.n <> p.destination_iso3
WHERE NOT EXISTS (
  SELECT 1 FROM c WHERE c.crawl_id = p.crawl_id AND c.destination_iso3 = p.destination_iso3
    AND c.nationality_iso3 = u.n)
"""
