"""Landed workbook files, each opened once: a file log and the sheet rows read so far.

A run lists the landing folder and compares path, size and change time with the
log.  Only new and changed files are opened.  A changed file's rows are replaced
as a whole, and those of a removed file are dropped, in the same commit as the log.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visalytics.session import source_key, state_path
from visalytics.sources.workbooks import workbook_profile, workbook_rows
from visalytics.streaming.keyed import KeyedTable

FILE_SCHEMA = "path string, length bigint, modified timestamp, run bigint, status string, sheets array<struct<sheet:int,row_ord:bigint,cells:array<string>>>"


def _opened(batches: Iterator[pa.RecordBatch], sheets: Collection[int]) -> Iterator[pa.RecordBatch]:
    """Status of each file, and the rows of the wanted sheets."""
    kind = pa.list_(pa.struct([("sheet", pa.int32()), ("row_ord", pa.int64()), ("cells", pa.list_(pa.string()))]))
    for batch in batches:
        for k in range(batch.num_rows):
            path, content = (batch.column(name)[k].as_py() for name in ("path", "content"))
            status = workbook_profile(content)[0]
            rows = [] if status in ("legacy", "unreadable") else [dict(zip(("sheet", "row_ord", "cells"), row)) for row in workbook_rows(content, sheets, checked=True)]
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([status]), pa.array([rows], kind)], names=["file", "status", "sheets"])


def ingest_landed_workbooks(spark: SparkSession, folder: str, sheets: Collection[int], glob: str = "*.xls*") -> tuple[DataFrame, DataFrame]:
    """Bring the stored rows of ``sheets`` up to date with the workbooks below ``folder``.

    Returns the status of every landed file (path, status) and the sheet rows
    (path, sheet, row_ord, cells).  Paths are relative to the folder.
    """
    wanted = sorted(sheets)
    table = KeyedTable(spark, state_path(spark, f"landed_workbooks/{source_key(spark, folder)}-{'-'.join(map(str, wanted))}"), ("path",), {"rows": FILE_SCHEMA}, bucket_rows=200)
    below = re.sub(r"^file:", "", folder).rstrip("/") + "/"
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    relative = F.substr("path", F.instr("path", below) + F.lit(len(below)))
    landed = reader.load(folder).select(F.col("path").alias("file"), relative.alias("path"), "length", F.col("modificationTime").alias("modified"))
    known = table.read().select("path", "length", "modified")
    changed = landed.join(known, ["path", "length", "modified"], "left_anti").collect()
    gone = known.join(landed, "path", "left_anti").select("path")

    run = table.next_batch()
    fresh = gone.select("path", F.lit(run).cast("long").alias("run"), F.lit("gone").alias("status"))
    if changed:
        opened = spark.read.format("binaryFile").load([row["file"] for row in changed]).select("path", "content").mapInArrow(lambda it: _opened(it, wanted), "file string, status string, sheets array<struct<sheet:int,row_ord:bigint,cells:array<string>>>")
        listed = landed.select("file", "path", "length", "modified", F.lit(run).cast("long").alias("run"))
        fresh = fresh.unionByName(opened.join(listed, "file").drop("file"), allowMissingColumns=True)
    if changed or not gone.isEmpty():
        columns = [field.split()[0] for field in FILE_SCHEMA.split(", ")]
        fresh = spark.createDataFrame([], FILE_SCHEMA).unionByName(fresh, allowMissingColumns=True)
        newest = F.max_by(F.struct(*columns), "run").alias("newest")
        table.merge(run, fresh, lambda rows: rows.groupBy("path").agg(newest).select("newest.*").where("status <> 'gone'"))
    files = table.read()
    return files.select("path", "status"), files.select("path", F.inline("sheets"))
