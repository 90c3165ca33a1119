"""Streaming and incremental jobs over arriving notices, pages and workbooks.

Each job reads its input as a stream (Parquet files landing in a folder),
applies every micro-batch with ``foreachBatch`` to a versioned state table
(:mod:`visalytics.streaming.state`) and checkpoints its progress in the
shared checkpoint folder.  ``trigger(availableNow=True)`` processes what has
landed and stops, which suits scheduled runs; the same code runs as a
continuous stream with a processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visalytics.operators import relational as R
from visalytics.plans import notices as notice_plans
from visalytics.plans import requirements as req_plans
from visalytics.session import source_key, state_path
from visalytics.sources.storage import list_dirs, path_exists, stored
from visalytics.streaming.keyed import KeyedTable
from visalytics.streaming.state import VersionedTable

RAW_PAIR_SCHEMA = (
    "destination_iso3 string, nationality_iso3 string, requirement string, visa_requirement string, "
    "passport_requirement string, waiver int, notice_id bigint, crawled_at timestamp_ntz"
)
PAIR_NOTICE_SCHEMA = (
    "destination_iso3 string, nationality_iso3 string, notice_id bigint, crawled_at timestamp_ntz, waiver int"
)
HISTORY_SCHEMA = (
    "destination_iso3 string, nationality_iso3 string, first_notice_id bigint, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz, waiver int, n_notices bigint"
)
PAGE_STATE_SCHEMA = (
    "url string, page_id bigint, fetched_at timestamp_ntz, http_status int, html string, n_fetches bigint"
)
HOURLY_SCHEMA = "window_start timestamp_ntz, deliveries bigint, distinct_notices bigint, late bigint, hot_rows bigint"
SEEN_SCHEMA = "window_start timestamp_ntz, notice_id bigint, day date"


def stream_root(spark: SparkSession, name: str, source: str) -> str:
    """Folder for the state and progress of job ``name`` over ``source``.

    A file stream reads each path once.  If a file that was there in an earlier
    run has been replaced or removed, the job starts anew in another folder.
    """
    base = state_path(spark, f"{name}/{source_key(spark, source)}")
    schema = "path string, length long, modificationTime timestamp"
    files = spark.read.format("binaryFile").load(source).select("path", "length", "modificationTime")
    runs = sorted(int(run) for run in list_dirs(spark, base) if run.isdigit())
    number = runs[-1] if runs else 0
    if runs and path_exists(spark, f"{base}/{number}/files"):
        known = spark.read.schema(schema).parquet(f"{base}/{number}/files")
        if not known.join(files, ["path", "length", "modificationTime"], "left_anti").isEmpty():
            number += 1
    seen = stored(files, "files")
    seen.write.mode("overwrite").parquet(f"{base}/{number}/files")
    return f"{base}/{number}"


def _run_stream(stream: DataFrame, handler, checkpoint: str, max_files: int | None = None) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read_stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    """A file stream over ``source``: a folder of Parquet files, or ``folder/pattern``.

    A path that names a file (or a glob) watches its folder for files with
    that name pattern, so a landing folder can hold several tables.
    """
    folder, pattern = source, None
    if not _is_dir(spark, source):
        folder, pattern = os.path.dirname(source), os.path.basename(source)
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


# --- current requirements -------------------------------------------------------

def latest_raw_pairs_stream(spark: SparkSession, notices_source: str, max_files: int | None = None) -> DataFrame:
    """Upsert the latest notice per raw pair from a notice stream; all pairs.

    The state is keyed by raw (destination, nationality); a notice replaces
    the stored one only when it is newer (crawled_at, then notice_id), so late
    notices never overwrite newer ones and the final state does not depend on
    arrival order.
    """
    root = stream_root(spark, "current_requirements", notices_source)
    state = KeyedTable(spark, f"{root}/raw_pairs", req_plans.PAIR, {"rows": RAW_PAIR_SCHEMA})

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = req_plans.latest_raw_pairs(notice_plans.classify_notices(batch))
        state.merge(batch_id, fresh, lambda rows: R.last_per_key(rows, req_plans.PAIR, ("crawled_at", "notice_id")))

    _run_stream(_read_stream(spark, notices_source, max_files), handle, f"{root}/checkpoint")
    return state.read()


# --- latest page per URL -----------------------------------------------------------

def crawl_page_latest_stream(spark: SparkSession, pages_source: str, max_files: int | None = None) -> DataFrame:
    """Upsert the latest fetch per URL and count fetches, over a page stream."""
    root = stream_root(spark, "crawl_page_latest", pages_source)
    state = KeyedTable(spark, f"{root}/urls", ("url",), {"rows": PAGE_STATE_SCHEMA})
    fetch = ("page_id", "fetched_at", "http_status", "html")

    def latest(rows: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct(*fetch), F.struct("fetched_at", "page_id")).alias("r")
        return rows.groupBy("url").agg(newest, F.sum("n_fetches").alias("n_fetches")).select("url", *[f"r.{c}" for c in fetch], "n_fetches")

    def handle(batch: DataFrame, batch_id: int) -> None:
        each = batch.select("url", *fetch, F.lit(1).cast("long").alias("n_fetches"))
        state.merge(batch_id, latest(each), latest)

    _run_stream(_read_stream(spark, pages_source, max_files), handle, f"{root}/checkpoint")
    return state.read()


# --- policy history of each pair -------------------------------------------------------

def requirement_history_stream(spark: SparkSession, notices_source: str, max_files: int | None = None) -> DataFrame:
    """Merge a notice stream into the versioned policy history of each pair; the whole history.

    What matters of each notice is stored by pair.  A batch classifies its own
    notices only, and the history is made anew for the buckets that they fall
    into: a new version closes the one before, and late notices find their place.
    """
    root = stream_root(spark, "requirement_history", notices_source)
    state = KeyedTable(spark, f"{root}/pairs", req_plans.PAIR, {"rows": PAIR_NOTICE_SCHEMA, "history": HISTORY_SCHEMA})

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = req_plans.history_rows(notice_plans.classify_notices(batch))
        state.merge(batch_id, fresh, lambda rows: rows.dropDuplicates(["notice_id"]), {"history": req_plans.requirement_history})

    _run_stream(_read_stream(spark, notices_source, max_files), handle, f"{root}/checkpoint")
    return state.read("history")


# --- arrivals per hour ---------------------------------------------------------------

def notice_arrival_monitor_stream(
    spark: SparkSession, notices_source: str, hot_destination: str = "DEU", late_after_hours: int = 24,
    max_files: int | None = None,
) -> DataFrame:
    """Hourly arrival counters over a notice stream, with exact distinct notices.

    The hourly counters are additive and merged per batch.  Distinct notices
    need the (hour, notice_id) pairs seen so far.  Each batch adds its new pairs
    in a folder of its own, by day of landing, and counts only those absent from
    earlier batches, so a replayed batch is never counted twice.  It reads the
    earlier pairs of its own days only.
    """
    root = stream_root(spark, "notice_arrivals_by_day", notices_source)
    hourly = VersionedTable(spark, f"{root}/hourly", HOURLY_SCHEMA)
    seen_root = f"{root}/seen"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.date_trunc("hour", F.col("ingested_at")).cast("timestamp_ntz").alias("window_start"),
            "notice_id",
            (F.expr("timestampdiff(MICROSECOND, crawled_at, ingested_at)") > late_after_hours * 3_600_000_000)
            .alias("is_late"),
            F.coalesce(F.col("destination_iso3") == hot_destination, F.lit(False)).alias("is_hot"),
        )
        counts = rows.groupBy("window_start").agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count(F.when(F.col("is_late"), 1)).alias("late"),
            F.count(F.when(F.col("is_hot"), 1)).alias("hot_rows"),
        )
        pairs = rows.select("window_start", "notice_id", F.to_date("window_start").alias("day")).distinct()
        earlier_batches = [d for d in list_dirs(spark, seen_root) if d.startswith("batch=") and int(d[6:]) < batch_id]
        new_pairs = pairs
        if earlier_batches:
            days = [row["day"] for row in pairs.select("day").distinct().collect()]
            earlier = spark.read.schema(SEEN_SCHEMA).option("basePath", seen_root).parquet(*[f"{seen_root}/{d}" for d in earlier_batches])
            new_pairs = pairs.join(earlier.where(F.col("day").isin(days)), ["window_start", "notice_id"], "left_anti")
        new_pairs.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{seen_root}/batch={batch_id}")
        new_pairs = spark.read.schema(SEEN_SCHEMA).parquet(f"{seen_root}/batch={batch_id}")
        distinct = new_pairs.groupBy("window_start").agg(F.count(F.lit(1)).alias("distinct_notices"))
        inc = counts.join(distinct, "window_start", "full").na.fill(0, ["deliveries", "late", "hot_rows", "distinct_notices"])
        merged = (
            hourly.read(before=batch_id)
            .unionByName(inc.select(*[c.split()[0] for c in HOURLY_SCHEMA.split(", ")]))
            .groupBy("window_start")
            .agg(*[F.sum(c).alias(c) for c in ("deliveries", "distinct_notices", "late", "hot_rows")])
        )
        hourly.write(batch_id, merged)

    _run_stream(_read_stream(spark, notices_source, max_files), handle, f"{root}/checkpoint")
    return hourly.read().select(
        "window_start", "deliveries", "distinct_notices", "late",
        (F.col("hot_rows") / F.col("deliveries")).alias("hot_share"),
    )


# Reference SQL (DuckDB dialect) over the input tables registered as views
# under their own names: the final state of the arrival monitor, stated in one
# batch query, used by the tests.

NOTICE_ARRIVAL_MONITOR_SQL = r"""
SELECT date_trunc('hour', ingested_at) AS window_start,
       count(*) AS deliveries,
       count(DISTINCT notice_id) AS distinct_notices,
       count(*) FILTER (WHERE ingested_at - crawled_at > INTERVAL 24 HOUR) AS late,
       count(*) FILTER (WHERE destination_iso3 = 'DEU') / count(*) AS hot_share
FROM notices
GROUP BY 1
"""
