"""Staged tables: write a DataFrame once, read it back as a fresh scan.

Writing an intermediate table cuts the lineage (the same job is never
recomputed by later stages) and lets later jobs prune partitions and columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from visalytics.session import checkpoint_dir


#: For rows of megabytes.  Writers and readers hold a whole row group, and writers look at its size only after 100 rows.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}


def stored(df: DataFrame, label: str, **options: int) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared checkpoint folder and scan it.

    The scan has no lineage, so a lost executor costs a re-read, never a
    recomputation, and the rows stay the same however often they are read.
    ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/visalytics/stored/{label}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    hpath, fs = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    hpath, fs = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile())


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file that must not exist yet; whether this call made it.

    The text goes to a file of its own first, so nobody reads half of it.
    """
    hpath, fs = _fs_path(spark, path)
    if fs.exists(hpath):
        return False
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    out = fs.create(own, False)
    out.write(bytearray(text.encode()))
    out.close()
    return bool(fs.rename(own, hpath))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself made earlier in this run."""
    hpath, fs = _fs_path(spark, path)
    fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file, replacing it atomically via rename."""
    hpath, fs = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".inprogress")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(hpath):
        fs.delete(hpath, False)
    fs.rename(tmp, hpath)


def read_text(spark: SparkSession, path: str) -> str | None:
    hpath, fs = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream)
    )
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def stage_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a scan of it.

    Column order is kept, also when partition columns move to the end of the
    stored layout.
    """
    columns = df.columns
    if partition_by:
        # Rebalance on the partition columns: each output folder gets few
        # files, and adaptive execution splits a hot partition value over
        # several tasks instead of one.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*columns)


def staged(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Reuse the table at ``path`` if this run already wrote it, else build it."""
    if path_exists(spark, f"{path}/_SUCCESS"):
        df = spark.read.parquet(path)
        meta = read_text(spark, f"{path}.columns")
        return df.select(*meta.split(",")) if meta else df
    df = build()
    write_text(spark, f"{path}.columns", ",".join(df.columns))
    return stage_table(df, path, partition_by)


def staged_lines(spark: SparkSession, path: str, lines: DataFrame, partition_by: Sequence[str]) -> None:
    """Write text files below ``path``, one row a line, unless this run already did."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        lines.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).text(path)
