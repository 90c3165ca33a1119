"""Jobs that run again after new data have landed, and inputs that once broke a parser."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from visalytics import jobs
from visalytics.operators.spatial import assemble_polygons, stitch_rings
from visalytics.plans.fees import parse_fee_lines
from visalytics.plans.notices import classify_notices
from visalytics.plans.pipeline import Pipeline
from visalytics.plans.requirements import latest_raw_pairs, requirement_history
from visalytics.sources.urls import last_path_segment
from visalytics.streaming.incremental import incremental_panel_ingest
from visalytics.streaming.jobs import latest_raw_pairs_stream, notice_arrival_monitor_stream
from visalytics.streaming.keyed import KeyedTable


def test_staged_tables_follow_new_data(spark, sf001, tmp_path):
    """A report read twice in one session shows the notices that landed in between."""
    notices = spark.read.parquet(f"{sf001}/notices.parquet")
    middle = notices.agg(F.percentile_approx(F.col("crawled_at").cast("timestamp").cast("long"), 0.5)).first()[0]
    early = F.col("crawled_at").cast("timestamp").cast("long") < middle
    notices.where(early).coalesce(1).write.parquet(f"{tmp_path}/notices.parquet")
    first = jobs.notice_classification(spark, str(tmp_path)).count()
    notices.where(~early).coalesce(1).write.mode("append").parquet(f"{tmp_path}/notices.parquet")
    assert jobs.notice_classification(spark, str(tmp_path)).count() == jobs.notice_classification(spark, sf001).count() > first


def test_history_counts_notices_seen_late(spark, sf001, tmp_path):
    """Notices with an early landing time still count when a later run first sees them."""
    notices = spark.read.parquet(f"{sf001}/notices.parquet").where("destination_iso3 in ('FRA', 'JPN', 'BRA')")
    late = F.pmod(F.xxhash64("notice_id"), F.lit(3)) == 0
    notices.where(~late).coalesce(1).write.parquet(f"{tmp_path}/notices.parquet")
    jobs.requirement_history(spark, str(tmp_path))
    notices.where(late).coalesce(1).write.mode("append").parquet(f"{tmp_path}/notices.parquet")
    merged = jobs.requirement_history(spark, str(tmp_path))
    whole = requirement_history(classify_notices(notices)).select(*merged.columns)
    assert Counter(map(str, merged.collect())) == Counter(map(str, whole.collect()))


def test_replaced_file_starts_a_stream_anew(spark, sf001, tmp_path):
    """Only what the new file holds counts, although its path was read before."""
    notices = spark.read.parquet(f"{sf001}/notices.parquet")
    for keep in ("destination_iso3 = 'FRA'", "destination_iso3 = 'JPN'"):
        pq.write_table(notices.where(keep).toArrow(), f"{tmp_path}/notices.parquet")
        found = latest_raw_pairs_stream(spark, f"{tmp_path}/notices.parquet")
        expected = latest_raw_pairs(classify_notices(notices.where(keep))).select(*found.columns)
        assert Counter(map(str, found.collect())) == Counter(map(str, expected.collect()))


def test_a_batch_rewrites_only_its_buckets(spark, tmp_path):
    """Buckets split as they grow; a small batch leaves all others where they are; a replayed batch changes nothing."""
    table = KeyedTable(spark, str(tmp_path), ("k",), {"rows": "k long, v long", "sums": "k long, total long"}, bucket_rows=50)
    newest = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"))
    derive = {"sums": lambda rows: rows.select("k", (F.col("v") + 1).alias("total"))}
    expected = {}
    for batch, keys in enumerate([range(1000), range(500, 1500), [7], [], [7, None, 2000]]):
        before = table._buckets()
        fresh = spark.createDataFrame([(k, batch) for k in keys], "k long, v long")
        changed = table.merge(batch, fresh, newest, derive)
        assert len(changed) <= len(keys) and table.merge(batch, fresh, lambda rows: rows.where("false")) == []
        expected |= dict.fromkeys(keys, batch)
        assert {row["k"]: row["v"] for row in table.read().collect()} == expected
        assert {row["k"]: row["total"] for row in table.read("sums").collect()} == {k: v + 1 for k, v in expected.items()}
        after = table._buckets()
        assert all(after[name] == held for name, held in before.items() if name not in changed)
    assert len(after) > 20 and max(held["rows"] for held in after.values()) <= 100


def test_very_long_fee_notes(spark):
    """A made-up note of a megabyte is one field; without its closing quote the line is rejected."""
    note = 'a, ""b"" ' * 130_000
    lines = [(1, "f", 2, f'USA,FRA,80,90,EUR,"{note}"'), (2, "f", 3, f'USA,FRA,80,90,EUR,"{note}')]
    parsed = parse_fee_lines(spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string"))
    assert [row["reason"] for row in parsed.orderBy("line_id").collect()] == [None, "field_count"]


def test_query_string_is_no_part_of_a_file_name(spark):
    row = spark.createDataFrame([("https://a.example/2018/stats.xlsx?v=2021/x#y",)], "url string").select(last_path_segment("url")).first()
    assert row[0] == "stats.xlsx"


def test_holes_that_touch_a_corner():
    """A 4 x 4 block of cells without two cells that touch each other and one that touches the outline at a corner."""
    gone = {(1, 1), (2, 2)}
    count = Counter()
    for x in range(4):
        for y in range(4):
            if (x, y) not in gone:
                corners = [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]
                count.update(zip(corners, corners[1:]))
    edges = [(*a, *b) for a, b in count if (b, a) not in count]
    polygons = assemble_polygons(stitch_rings(edges))
    assert [len(p) for p in polygons] == [3]
    assert all(len(set(ring[:-1])) == len(ring) - 1 for p in polygons for ring in p)


def test_stored_panel_follows_the_member_list(spark, sf001, tmp_path):
    """A country that becomes a member leaves the stored panel, though no file changed."""
    p = Pipeline(spark, sf001)
    key, sheets = f"members-{tmp_path.name}", p.tables.sheet_rows
    first = incremental_panel_ingest(spark, key, sheets, p.countries(), p.members())
    code = first.where("country_iso3 is not null").agg(F.min("country_iso3")).first()[0]
    more = p.members().unionByName(spark.createDataFrame([(code,)], "iso3_state string"))
    second = incremental_panel_ingest(spark, key, sheets, p.countries(), more)
    assert second.where(F.col("country_iso3") == code).count() == 0
    assert second.count() == first.where(F.col("country_iso3").isNull() | (F.col("country_iso3") != code)).count() > 0


def test_notices_that_arrive_again_in_a_later_batch(spark, sf001, tmp_path):
    """Three batches with days in common; each repeats notices of the one before."""
    notices = spark.read.parquet(f"{sf001}/notices.parquet")
    for part in range(3):
        notices.where(f"notice_id % 3 IN ({part}, {(part + 1) % 3})").coalesce(1).write.mode("append").parquet(str(tmp_path / "notices"))
    source = str(tmp_path / "notices")
    found = {r["window_start"]: (r["deliveries"], r["distinct_notices"]) for r in notice_arrival_monitor_stream(spark, source, max_files=1).collect()}
    hours = spark.read.parquet(source).groupBy(F.date_trunc("hour", "ingested_at").cast("timestamp_ntz").alias("hour"))
    assert found == {r["hour"]: (r["n"], r["ids"]) for r in hours.agg(F.count("*").alias("n"), F.countDistinct("notice_id").alias("ids")).collect()}
