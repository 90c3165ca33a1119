"""Exactly-once state for ``foreachBatch`` jobs.

A job's state table is stored as numbered versions ``v=<batch id>``.  Batch
``k`` reads the newest committed version below ``k``, merges its rows and
writes version ``k`` in full.  Replaying batch ``k`` after a failure rewrites
the same version from the same inputs, so a restart neither loses nor
double-applies a batch; Structured Streaming's checkpoint decides which
batches are replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visalytics.sources.storage import list_dirs, path_exists, read_text, write_text


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _versions(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.root):
            if name.startswith("v=") and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def latest_version(self, before: int | None = None) -> int | None:
        versions = [v for v in self._versions() if before is None or v < before]
        return versions[-1] if versions else None

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed version (below ``before``), or an empty table."""
        v = self.latest_version(before)
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={v}")

    def write(self, version: int, df: DataFrame, partition_by=()) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/v={version}")

    def note(self, name: str, text: str) -> None:
        write_text(self.spark, f"{self.root}/{name}", text)

    def read_note(self, name: str) -> str | None:
        return read_text(self.spark, f"{self.root}/{name}")
