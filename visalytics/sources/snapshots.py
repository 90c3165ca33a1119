"""Tables that are published together: readers see all of one version or all of the one before.

Each publication writes its tables to a new folder, checks them and only then
creates one small, numbered commit file.  Readers follow the commit with the
highest number.  A run that stops earlier, or fails its check, leaves no commit,
so the tables published before stay in force.  Creating one file is atomic on
file systems and object stores alike; nothing is renamed or overwritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from visalytics.sources.storage import create_text, list_files, read_text, stage_table


class Snapshots:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _numbers(self) -> list[int]:
        return sorted(int(name) for name in list_files(self.spark, f"{self.root}/commits") if name.isdigit())

    def current(self) -> dict | None:
        """The newest commit: its key, and folder and columns of each table."""
        numbers = self._numbers()
        return json.loads(read_text(self.spark, f"{self.root}/commits/{numbers[-1]:012d}")) if numbers else None

    def read(self, commit: dict, name: str) -> DataFrame:
        """A table of one commit; pass the same commit to read several tables of one version."""
        table = commit["tables"][name]
        return self.spark.read.parquet(table["path"]).select(*table["columns"])

    def publish(self, key: str, build: Callable[[Callable], None], check: Callable[[Callable], None]) -> dict:
        """Write new tables, check them and make them current.

        ``build(write)`` calls ``write(name, df, partition_by=())`` for each table
        and gets a scan of what was written.  ``check(read)`` reads them by name
        and raises if they must not be published.  ``key`` says what the tables
        were made from.  Of two runs that publish at once, the one that ends last
        is current; both versions are complete.
        """
        folder = f"{self.root}/tables/{uuid.uuid4().hex}"
        commit: dict = {"key": key, "tables": {}}

        def write(name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
            path = f"{folder}/{name}"
            commit["tables"][name] = {"path": path, "columns": df.columns}
            return stage_table(df, path, partition_by)

        build(write)
        check(lambda name: self.read(commit, name))
        number = max(self._numbers(), default=-1) + 1
        while not create_text(self.spark, f"{self.root}/commits/{number:012d}", json.dumps(commit)):
            number += 1
        return commit
