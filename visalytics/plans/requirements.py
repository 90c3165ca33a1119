"""Country-pair visa requirements: per-crawl dyads, the current table, history.

Pipeline order matters and follows the research design: drop excluded codes,
apply hand-checked patches, then merge member states into the bloc node and
keep one row per bloc-level pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visalytics import constants as C
from visalytics.operators import relational as R
from visalytics.operators.ordered import next_later
from visalytics.plans import notices as notice_plans

PAIR = ("destination_iso3", "nationality_iso3")

REQUIREMENT_COLUMNS = (
    "destination_iso3", "nationality_iso3", "requirement", "visa_requirement",
    "passport_requirement", "waiver", "notice_id", "crawled_at",
)

DYAD_COLUMNS = (
    "crawl_id", "row_ord", "destination_iso3", "nationality_iso3", "requirement",
    "visa_requirement", "passport_requirement", "waiver",
)


def dyad_patches(spark: SparkSession) -> DataFrame:
    return R.literal_table(
        spark,
        C.DYAD_PATCHES,
        "destination_iso3 string, nationality_iso3 string, visa_requirement string, waiver int",
    )


def drop_excluded(classified: DataFrame) -> DataFrame:
    """Drop excluded destinations, and excluded codes at either end (NULL stays)."""
    return classified.where(
        R.not_in(F.col("destination_iso3"), C.DROPPED_DESTINATIONS)
        & R.not_in(F.col("destination_iso3"), C.DROPPED_CODES)
        & R.not_in(F.col("nationality_iso3"), C.DROPPED_CODES)
    )


def apply_dyad_patches(df: DataFrame) -> DataFrame:
    """Overwrite visa text and waiver of the hand-checked pairs (no rows added)."""
    return R.patch_by_key(df, dyad_patches(df.sparkSession), PAIR, ("visa_requirement", "waiver"))


def not_bloc_self_loop(label: str = C.BLOC) -> F.Column:
    return ~(F.col("destination_iso3").eqNullSafe(F.lit(label)) & F.col("nationality_iso3").eqNullSafe(F.lit(label)))


def requirement_dyads(classified: DataFrame, members: DataFrame) -> DataFrame:
    """Bloc-level dyads of each crawl: first row (by row_ord) per crawl and pair."""
    rows = apply_dyad_patches(drop_excluded(classified))
    rows = R.recode_members(rows, PAIR, members, C.BLOC)
    rows = rows.select(*DYAD_COLUMNS)
    first = R.first_per_key(rows, ("crawl_id", *PAIR), ("row_ord",))
    return first.where(not_bloc_self_loop())


def latest_raw_pairs(classified: DataFrame) -> DataFrame:
    """Latest notice per raw pair (crawled_at, then notice_id), before patches."""
    rows = drop_excluded(classified).select(*REQUIREMENT_COLUMNS)
    return R.last_per_key(rows, PAIR, ("crawled_at", "notice_id"))


def merge_into_bloc(latest: DataFrame, members: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Patch, merge members into the bloc and keep one row per bloc-level pair, and per value of the columns ``also``.

    Of the rows that fall on one bloc-level pair, the one whose pre-merge
    (destination, nationality) sorts first by code wins (NULL codes last).
    """
    rows = apply_dyad_patches(latest).withColumns(
        {"__pre_d": F.col("destination_iso3"), "__pre_n": F.col("nationality_iso3")}
    )
    rows = R.recode_members(rows, PAIR, members, C.BLOC)
    order = (
        F.col("__pre_d").isNull(), F.col("__pre_d"), F.col("__pre_n").isNull(), F.col("__pre_n"),
    )
    first = R.first_per_key(rows, (*also, *PAIR), order)
    return first.where(not_bloc_self_loop()).select(*also, *REQUIREMENT_COLUMNS)


def current_requirements(classified: DataFrame, members: DataFrame) -> DataFrame:
    """The current bloc-level requirements table (batch form of the stream job)."""
    return merge_into_bloc(latest_raw_pairs(classified), members)


def requirements_as_of(classified: DataFrame, members: DataFrame, as_of: str) -> DataFrame:
    """The bloc-level table as it stood at ``as_of`` (notices crawled before it)."""
    before = classified.where(F.col("crawled_at") < F.lit(as_of).cast("timestamp_ntz"))
    return current_requirements(before, members)


def requirements_as_of_each(classified: DataFrame, members: DataFrame, times: Sequence[str]) -> list[DataFrame]:
    """The bloc-level table at each of ``times``, from one pass over the notices.

    One aggregate keeps, per raw pair, the latest notice crawled before each
    time (``max_by`` skips rows whose ordering value is NULL, i.e. notices at
    or after that time).  Every snapshot is read off the same aggregate, so
    the notices are scanned and shuffled once for all times; within one query
    the shared shuffle is reused.
    """
    rows = drop_excluded(classified).select(*REQUIREMENT_COLUMNS)
    rest = [c for c in REQUIREMENT_COLUMNS if c not in PAIR]
    order = F.struct("crawled_at", "notice_id")
    packed = rows.groupBy(*PAIR).agg(
        *[
            F.max_by(F.struct(*rest), F.when(F.col("crawled_at") < F.lit(t).cast("timestamp_ntz"), order)).alias(f"__at{i}")
            for i, t in enumerate(times)
        ]
    )
    out = []
    for i in range(len(times)):
        snap = packed.where(F.col(f"__at{i}").isNotNull()).select(
            *PAIR, *[F.col(f"__at{i}")[c].alias(c) for c in rest]
        )
        out.append(merge_into_bloc(snap.select(*REQUIREMENT_COLUMNS), members))
    return out


def requirements_by_month(classified: DataFrame, members: DataFrame) -> DataFrame:
    """The bloc-level table as it stood at the end of each month with notices, with ``month`` (its first day).

    A pair keeps its latest notice until a later month has another.  One row per
    pair and month with a change is carried forward; notices are shuffled once.
    """
    rows = classified.withColumn("month", F.trunc("crawled_at", "month"))
    months = rows.agg(F.array_sort(F.collect_set("month")).alias("months"))
    latest = R.last_per_key(drop_excluded(rows).select("month", *REQUIREMENT_COLUMNS), ("month", *PAIR), ("crawled_at", "notice_id"))
    until = F.lead("month").over(Window.partitionBy(*PAIR).orderBy("month"))
    held = R.attach_row(latest.withColumn("until", until), months)
    inside = F.filter("months", lambda m: (m >= F.col("month")) & (F.col("until").isNull() | (m < F.col("until"))))
    held = held.select(F.explode(inside).alias("month"), *REQUIREMENT_COLUMNS)
    return merge_into_bloc(held, members, ("month",))


def without_codes(requirements: DataFrame, codes=C.NETWORK_EXCLUDED_CODES) -> DataFrame:
    """Drop pairs having one of ``codes`` at either end (NULL codes stay)."""
    return requirements.where(
        R.not_in(F.col("destination_iso3"), codes) & R.not_in(F.col("nationality_iso3"), codes)
    )


def bloc_waivers(requirements: DataFrame, label: str = C.BLOC) -> DataFrame:
    """(nationality_iso3, waiver) of the bloc's rows: its policy towards each nationality."""
    return requirements.where(F.col("destination_iso3") == label).select("nationality_iso3", "waiver")


def member_policy_divergence(latest: DataFrame, members: DataFrame) -> DataFrame:
    """Non-member nationalities whose treatment differs between member states.

    ``latest`` is the latest notice per raw pair (``latest_raw_pairs``); the
    same table yields the bloc's own policy for comparison.
    """
    raw = apply_dyad_patches(latest)
    raw = R.flag_members(raw, "destination_iso3", members, "__dest_member")
    raw = R.flag_members(raw, "nationality_iso3", members, "__nat_member")
    rows = raw.where(F.col("__dest_member") & ~F.col("__nat_member") & F.col("nationality_iso3").isNotNull())
    counts = rows.groupBy("nationality_iso3").agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(F.col("waiver") == 1, 1)).alias("waived"),
        F.count(F.when(F.col("waiver") == 0, 1)).alias("required"),
        F.count(F.when(F.col("waiver").isNull(), 1)).alias("unknown"),
    )
    split = counts.where((F.col("waived") > 0) & (F.col("required") > 0))
    bloc = merge_into_bloc(latest, members)
    out = R.lookup(split, bloc_waivers(bloc), {"nationality_iso3": "nationality_iso3"}, {"waiver": "bloc_waiver"})
    return out.select("nationality_iso3", "members", "waived", "required", "unknown", "bloc_waiver")


# --- history of each pair -------------------------------------------------

def history_rows(classified: DataFrame) -> DataFrame:
    """What the history of a pair needs of each notice."""
    return classified.where(R.not_in(F.col("destination_iso3"), C.DROPPED_DESTINATIONS)).select(
        "destination_iso3", "nationality_iso3", "notice_id", "crawled_at", "waiver"
    )


# Notices of a pair are ordered by (crawled_at, notice_id).  A pair's rows are
# never windowed as one partition: a hot pair (one pair may hold a large share
# of all notices) would land in a single task.  Windows run per (pair, day of
# crawl); one summary row per (pair, day) then links each day to the pair's
# previous and next days.
ORDER = ("crawled_at", "notice_id")


def _bucket() -> Column:
    return F.date_trunc("day", F.col("crawled_at"))


def _within_bucket() -> Window:
    return Window.partitionBy(*PAIR, "__bucket").orderBy(*ORDER)


def _across_buckets() -> Window:
    return Window.partitionBy(*PAIR).orderBy("__bucket")


def _bucket_edges(rows: DataFrame) -> DataFrame:
    """Per (pair, bucket): waiver of its first and last notice, with the previous bucket's last waiver.

    ``prev_last`` is a struct so that a previous bucket whose last waiver is
    NULL is told apart from having no previous bucket.
    """
    order = F.struct(*[F.col(c) for c in ORDER])
    edges = rows.groupBy(*PAIR, "__bucket").agg(
        F.min_by(F.struct("waiver"), order).alias("first"),
        F.max_by(F.struct("waiver"), order).alias("last"),
    )
    return edges.withColumn("prev_last", F.lag("last").over(_across_buckets()))


def _join_on_pair_and_bucket(rows: DataFrame, per_bucket: DataFrame) -> DataFrame:
    """Attach the (pair, bucket) columns of ``per_bucket`` to ``rows``; NULL codes match NULL."""
    keys = [*PAIR, "__bucket"]
    right = per_bucket.select(*[F.col(c).alias(f"__k_{c}") for c in keys], *[c for c in per_bucket.columns if c not in keys])
    cond = [rows[c].eqNullSafe(right[f"__k_{c}"]) for c in PAIR] + [rows["__bucket"] == right["__k___bucket"]]
    return rows.join(right, cond).drop(*[f"__k_{c}" for c in keys])


def waiver_change_events(classified: DataFrame) -> DataFrame:
    """Every notice whose (non-NULL) waiver differs from the pair's previous one."""
    rows = history_rows(classified).where(F.col("waiver").isNotNull()).withColumn("__bucket", _bucket())
    rows = rows.withColumn("__prev", F.lag(F.struct("waiver")).over(_within_bucket()))
    edges = _bucket_edges(rows).select(*PAIR, "__bucket", F.col("prev_last.waiver").alias("__prev_bucket_last"))
    # The first notice of a bucket compares with the last of the previous bucket.
    rows = _join_on_pair_and_bucket(rows, edges)
    rows = rows.select(
        *PAIR, "notice_id", "crawled_at", "waiver",
        F.when(F.col("__prev").isNotNull(), F.col("__prev.waiver")).otherwise(F.col("__prev_bucket_last")).alias("old_waiver"),
    )
    changes = rows.where(F.col("old_waiver").isNotNull() & (F.col("old_waiver") != F.col("waiver")))
    return changes.select(
        *PAIR, "notice_id", F.col("crawled_at").alias("changed_at"), "old_waiver", F.col("waiver").alias("new_waiver")
    )


def waiver_responses(events: DataFrame) -> DataFrame:
    """For each change of a visa rule the next change that the other side made, in either direction.

    ``events`` is the result of ``waiver_change_events``; pairs without two
    different codes are left out.  One change may answer several others.
    """
    d, n = PAIR
    events = events.where(F.col(d) != F.col(n)).select("notice_id", d, n, "changed_at", "new_waiver")
    answers = {"notice_id": "answer_notice_id", "new_waiver": "answer_waiver", "changed_at": "__answered"}
    found = next_later(events, events, {d: n, n: d}, ("changed_at", "changed_at"), "notice_id", answers)
    days = F.expr("timestampdiff(MICROSECOND, changed_at, __answered) div 86400000000")
    return found.withColumn("answer_days", days).drop("__answered")


def requirement_history(classified: DataFrame) -> DataFrame:
    """Versions of each pair's policy: maximal runs of equal waiver (NULL equals NULL).

    A notice starts a version when it is the pair's first or its waiver
    differs from the previous notice's.  Its version number is the count of
    starts before its day (a running sum over one row per pair and day) plus
    the running count of starts within its day.  A version's valid_to is the
    next version's valid_from, found by an equi-join on (pair, number + 1), so
    a pair with many versions is spread over many tasks too.
    """
    rows = history_rows(classified).withColumn("__bucket", _bucket())
    within = _within_bucket()
    rows = rows.withColumn("__prev", F.lag(F.struct("waiver")).over(within))
    edges = _bucket_edges(rows).withColumn(
        "__first_starts",
        F.col("prev_last").isNull() | ~F.col("prev_last.waiver").eqNullSafe(F.col("first.waiver")),
    )
    edges = edges.select(*PAIR, "__bucket", "__first_starts")
    rows = _join_on_pair_and_bucket(rows, edges).select(
        *PAIR, "__bucket", "notice_id", "crawled_at", "waiver",
        F.when(F.col("__prev").isNull(), F.col("__first_starts"))
        .otherwise(~F.col("__prev.waiver").eqNullSafe(F.col("waiver")))
        .cast("int")
        .alias("__starts"),
    )
    rows = rows.withColumn("__local", F.sum("__starts").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    per_bucket = rows.groupBy(*PAIR, "__bucket").agg(F.sum("__starts").alias("__n_starts"))
    per_bucket = per_bucket.select(
        *PAIR, "__bucket",
        (F.sum("__n_starts").over(_across_buckets().rowsBetween(Window.unboundedPreceding, 0)) - F.col("__n_starts"))
        .alias("__offset"),
    )
    rows = _join_on_pair_and_bucket(rows, per_bucket).select(
        *PAIR, "notice_id", "crawled_at", "waiver", (F.col("__offset") + F.col("__local")).alias("__version"),
    )
    order = F.struct(*[F.col(c) for c in ORDER])
    versions = rows.groupBy(*PAIR, "__version").agg(
        F.min_by("notice_id", order).alias("first_notice_id"),
        F.min("crawled_at").alias("valid_from"),
        F.min_by(F.struct("waiver"), order)["waiver"].alias("waiver"),
        F.count(F.lit(1)).alias("n_notices"),
    )
    nxt = versions.select(
        *[F.col(c).alias(f"__next_{c}") for c in PAIR],
        (F.col("__version") - 1).alias("__next_of"),
        F.col("valid_from").alias("valid_to"),
    )
    cond = [versions[c].eqNullSafe(nxt[f"__next_{c}"]) for c in PAIR] + [versions["__version"] == nxt["__next_of"]]
    out = versions.join(nxt, cond, "left")
    return out.select(*PAIR, "first_notice_id", "valid_from", "valid_to", "waiver", "n_notices")


# Reference SQL (DuckDB dialect) over the input tables registered as views
# under their own names: an independent statement of the jobs above, used by
# the tests.

WAIVER_CHANGE_EVENTS_SQL = rf"""
WITH c AS ({notice_plans.NOTICE_CLASSIFICATION_SQL}),
k AS (
  SELECT *, lag(waiver) OVER (PARTITION BY destination_iso3, nationality_iso3 ORDER BY crawled_at, notice_id) AS old_waiver
  FROM c WHERE destination_iso3 IS DISTINCT FROM 'XKX' AND waiver IS NOT NULL
)
SELECT destination_iso3, nationality_iso3, notice_id, crawled_at AS changed_at, old_waiver, waiver AS new_waiver
FROM k WHERE old_waiver IS NOT NULL AND old_waiver <> waiver
"""


WAIVER_RESPONSES_SQL = rf"""
WITH e AS (
  SELECT notice_id, destination_iso3 AS d, nationality_iso3 AS n, changed_at, new_waiver
  FROM ({WAIVER_CHANGE_EVENTS_SQL}) WHERE destination_iso3 <> nationality_iso3
), answered AS (
  SELECT e.notice_id, arg_min(struct_pack(id := a.notice_id, w := a.new_waiver, t := a.changed_at), (a.changed_at, a.notice_id)) AS a
  FROM e JOIN e a ON a.d = e.n AND a.n = e.d AND a.changed_at > e.changed_at GROUP BY e.notice_id
)
SELECT e.notice_id, e.d AS destination_iso3, e.n AS nationality_iso3, e.changed_at, e.new_waiver,
  a.id AS answer_notice_id, a.w AS answer_waiver, (epoch_us(a.t) - epoch_us(e.changed_at)) // 86400000000 AS answer_days
FROM e LEFT JOIN answered USING (notice_id)
"""


REQUIREMENT_HISTORY_SQL = rf"""
WITH c AS ({notice_plans.NOTICE_CLASSIFICATION_SQL}),
k AS (
  SELECT *, CASE WHEN lag(notice_id) OVER w IS NULL OR lag(waiver) OVER w IS DISTINCT FROM waiver THEN 1 ELSE 0 END AS starts
  FROM c WHERE destination_iso3 IS DISTINCT FROM 'XKX'
  WINDOW w AS (PARTITION BY destination_iso3, nationality_iso3 ORDER BY crawled_at, notice_id)
), g AS (
  SELECT *, sum(starts) OVER (PARTITION BY destination_iso3, nationality_iso3 ORDER BY crawled_at, notice_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM k
), v AS (
  SELECT destination_iso3, nationality_iso3, version, arg_min(notice_id, (crawled_at, notice_id)) AS first_notice_id,
    min(crawled_at) AS valid_from, any_value(waiver) AS waiver, count(*) AS n_notices
  FROM g GROUP BY destination_iso3, nationality_iso3, version
)
SELECT destination_iso3, nationality_iso3, first_notice_id, valid_from,
  lead(valid_from) OVER (PARTITION BY destination_iso3, nationality_iso3 ORDER BY version) AS valid_to,
  waiver, n_notices
FROM v
"""
