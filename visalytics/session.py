"""Session settings, input tables and the shared staging area.

Jobs stage intermediate tables (membership, panel, requirements, ...) the way
the original research scripts handed files to each other.  The staging area is
the shared folder that the cluster names in ``spark.checkpoint.dir``; nothing
is ever written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for TIMESTAMP_NTZ arithmetic,
# adaptive execution for runtime join selection, partition coalescing and
# skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "visalytics", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: staged tables and streaming progress
    must live where every executor and a restarted driver can see them.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return value.rstrip("/")


def _run_key(spark: SparkSession) -> str:
    return spark.sparkContext.applicationId.replace("/", "_")


def source_key(spark: SparkSession, source: str) -> str:
    """Stable short key of an input folder, wherever the job was started from."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hashlib.sha1(fs.makeQualified(path).toString().encode()).hexdigest()[:12]


def content_key(spark: SparkSession, source: str, names: Collection[str] | None = None) -> str:
    """Short key of what an input folder holds: sizes, file counts and change times of its tables, or of those in ``names``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    seen = []
    for status in fs.listStatus(path) if fs.exists(path) else []:
        if names is not None and status.getPath().getName().removesuffix(".parquet") not in names:
            continue
        held = fs.getContentSummary(status.getPath())
        seen.append((status.getPath().getName(), held.getLength(), held.getFileCount(), status.getModificationTime()))
    return hashlib.sha1(repr(sorted(seen)).encode()).hexdigest()[:12]


def staging_path(spark: SparkSession, source: str, name: str) -> str:
    """Folder of staged table ``name`` derived from input folder ``source``.

    Staged tables of one application live under their own folder, keyed by the
    input location and content: two inputs never overwrite each other, and
    newly landed data are never answered from tables staged before.
    """
    digest = f"{source_key(spark, source)}-{content_key(spark, source)}"
    return f"{checkpoint_dir(spark)}/visalytics/{_run_key(spark)}/{digest}/{name}"


def state_path(spark: SparkSession, name: str) -> str:
    """Folder for long-lived job state (stream progress, merged tables)."""
    return f"{checkpoint_dir(spark)}/visalytics/state/{name}"


class Tables:
    """The input tables of one data folder, read lazily as Parquet."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
