"""Incremental maintenance of stored tables that are re-derived from landed files.

Both jobs keep numbered versions of their output table (see
:class:`~visalytics.streaming.state.VersionedTable`).  A run computes the next
version from the previous one plus what is new, writes it in full and only
then records its bookkeeping; an interrupted run leaves an incomplete version
that readers ignore and the next run overwrites.  Switching versions is the
atomic step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visalytics.operators.relational import attach_row
from visalytics.plans import panel as panel_plans
from visalytics.session import state_path
from visalytics.streaming.state import VersionedTable

PANEL_SCHEMA = (
    "path string, year int, row_ord bigint, country string, applications bigint, issued bigint, "
    "issued_ltv bigint, not_issued bigint, rejection_rate double, country_iso3 string, continent string, "
    "region string"
)
LOG_SCHEMA = "path string, fingerprint bigint, n_rows bigint"


def table_digest(df: DataFrame) -> DataFrame:
    """One row (digest): an order-free hash of all rows of ``df``."""
    total = F.sum(F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)")).cast("string")
    return df.agg(F.xxhash64(total, F.count(F.lit(1))).alias("digest"))


def file_fingerprints(sheet_rows: DataFrame, paths: DataFrame, countries: DataFrame, members: DataFrame) -> DataFrame:
    """(path, fingerprint, n_rows): an order-free hash of each file's rows and of the tables they are cleaned with."""
    rows = sheet_rows.join(paths.select("path"), "path", "left_semi")
    prints = rows.groupBy("path").agg(
        F.sum(F.xxhash64("sheet", "row_ord", "cells").cast("decimal(38,0)")).cast("string").alias("__h"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    prints = attach_row(prints, table_digest(countries).withColumnRenamed("digest", "__countries"))
    prints = attach_row(prints, table_digest(members).withColumnRenamed("digest", "__members"))
    return prints.select("path", F.xxhash64("__h", "__countries", "__members").alias("fingerprint"), "n_rows")


def incremental_panel_ingest(
    spark: SparkSession, key: str, sheet_rows: DataFrame, countries: DataFrame, members: DataFrame, inputs: str | None = None
) -> DataFrame:
    """Bring the stored panel up to date with the landed workbooks; return it.

    Only files that are new, or whose content changed, are parsed; their rows
    replace the file's previous rows as a whole.  A change of the country
    dictionary or the member list counts as a change of every file.  Files no longer landed drop
    out.  The file log (path, content fingerprint) is written with the panel
    version it describes.  ``inputs`` is a key of the stored input files: while it
    stays the same, nothing is read again.
    """
    root = state_path(spark, f"rejection_panel/{key}")
    panel = VersionedTable(spark, f"{root}/panel", PANEL_SCHEMA)
    log = VersionedTable(spark, f"{root}/log", LOG_SCHEMA)
    current = _committed(panel, log)
    seen = f"{current} {inputs}"
    if current is not None and inputs and log.read_note("inputs") == seen:
        return panel.read(before=current + 1).select(*[c.split()[0] for c in PANEL_SCHEMA.split(", ")])
    catalog = panel_plans.workbook_catalog(sheet_rows)
    prints = file_fingerprints(sheet_rows, catalog, countries, members)
    if current is None:
        old_log = spark.createDataFrame([], LOG_SCHEMA)
        old_panel = spark.createDataFrame([], PANEL_SCHEMA)
        version = 0
    else:
        old_log = log.read(before=current + 1)
        old_panel = panel.read(before=current + 1)
        version = current + 1
    unchanged = prints.join(old_log, ["path", "fingerprint", "n_rows"], "left_semi").select("path")
    todo = prints.join(unchanged, "path", "left_anti").select("path")
    columns = [c.split()[0] for c in PANEL_SCHEMA.split(", ")]
    if current is not None and todo.limit(1).count() == 0 and old_log.count() == prints.count():
        log.note("inputs", seen)
        return old_panel.select(*columns)
    fresh = panel_plans.rejection_panel(
        sheet_rows.join(todo, "path", "left_semi"), catalog.join(todo, "path", "left_semi"), countries, members
    )
    kept = old_panel.join(unchanged, "path", "left_semi")
    panel.write(version, kept.unionByName(fresh), partition_by=("year",))
    log.write(version, prints)
    log.note("inputs", f"{version} {inputs}")
    return panel.read(before=version + 1).select(*columns)


def _committed(panel: VersionedTable, log: VersionedTable) -> int | None:
    """Newest version for which both the panel and its file log are complete."""
    v_log = log.latest_version()
    while v_log is not None:
        if panel.latest_version(before=v_log + 1) == v_log:
            return v_log
        v_log = log.latest_version(before=v_log)
    return None
