"""A stored table that is brought up to date by key, batch by batch.

Rows are dealt to buckets by a hash of their key.  A batch rewrites only the
buckets that its keys fall into, and a bucket that has grown too large is split,
so a small batch costs the same whatever is stored.  Each batch ends with one
commit file that lists where every bucket lies: a batch that stopped halfway left
no commit and is done again, and a batch that is replayed after its commit is
skipped.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visalytics.sources.storage import create_text, delete_own, list_dirs, list_files, read_text, stored


class KeyedTable:
    """``schemas`` names the tables kept: "rows", and any that are derived from them; each has the columns ``keys``."""

    def __init__(self, spark: SparkSession, root: str, keys: tuple[str, ...], schemas: dict[str, str], bucket_rows: int = 1_000_000):
        self.spark, self.root, self.keys, self.schemas, self.bucket_rows = spark, root.rstrip("/"), keys, schemas, bucket_rows
        self._made: set[str] = set()

    def _commits(self) -> list[str]:
        return [name for name in list_files(self.spark, f"{self.root}/commits") if name.isdigit()]

    def next_batch(self) -> int:
        """A number for the next batch, for callers that do not number theirs."""
        return int((self._commits() or ["-1"])[-1]) + 1

    def _buckets(self) -> dict[str, dict]:
        """Of the newest commit: folder and number of rows by bucket, "bits-number"; at first one bucket without a folder."""
        names = self._commits()
        return json.loads(read_text(self.spark, f"{self.root}/commits/{names[-1]}")) if names else {"0-0": {"folder": None, "rows": 0}}

    def _bucket_of(self, buckets: list[str]) -> Column:
        """The bucket of a row: the one whose number equals the lowest bits of the hash of its key."""
        by_bits: dict[int, list[int]] = {}
        for bits, number in (map(int, name.split("-")) for name in buckets):
            by_bits.setdefault(bits, []).append(number)
        key = F.xxhash64(*self.keys)
        low = {bits: key.bitwiseAND((1 << bits) - 1) for bits in by_bits}
        return F.coalesce(*[F.when(low[bits].isin(numbers), F.concat_ws("-", F.lit(bits), low[bits])) for bits, numbers in by_bits.items()])

    def _scan(self, buckets: dict[str, dict], name: str) -> DataFrame:
        paths = [f"{held['folder']}/{name}/bucket={bucket}" for bucket, held in buckets.items() if held["rows"]]
        if name != "rows":
            paths = [f"{held['folder']}/{name}/bucket={bucket}" for bucket, held in buckets.items() if name in held.get("derived", ())]
        schema = self.schemas[name]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, name: str = "rows") -> DataFrame:
        """The whole table as the newest committed batch left it."""
        return self._scan(self._buckets(), name)

    def merge(self, batch: int, fresh: DataFrame, combine: Callable[[DataFrame], DataFrame], derive: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> list[str]:
        """Add the rows of a batch; the buckets that were rewritten.

        ``combine`` turns the stored and the fresh rows of some keys into those to
        keep.  ``derive`` makes the other tables from the rows of some keys.
        """
        if f"{batch:012d}" in self._commits():
            return []
        buckets = self._buckets()
        fresh = stored(fresh, "fresh")
        added = {row["bucket"]: row["count"] for row in fresh.groupBy(self._bucket_of(list(buckets)).alias("bucket")).count().collect()}
        touched = {name: buckets.pop(name) for name in added}
        for name, held in touched.items():
            bits, number = map(int, name.split("-"))
            more = max(0, math.ceil(math.log2((held["rows"] + added[name]) / self.bucket_rows)))
            buckets |= {f"{bits + more}-{number + (k << bits)}": {"folder": None, "rows": 0} for k in range(1 << more)}

        folder = f"{self.root}/tables/{uuid.uuid4().hex}"
        if touched:
            rows = combine(self._scan(touched, "rows").unionByName(fresh))
            sizes = self._write(rows, f"{folder}/rows", list(buckets))
            for name, rows_held in sizes.items():
                buckets[name] = {"folder": folder, "rows": rows_held, "derived": []}
            for name, make in (derive or {}).items():
                merged = self._scan({bucket: buckets[bucket] for bucket in sizes}, "rows")
                for bucket in self._write(make(merged), f"{folder}/{name}", list(buckets)):
                    buckets[bucket]["derived"].append(name)
            self._made.add(folder)
        create_text(self.spark, f"{self.root}/commits/{batch:012d}", json.dumps(buckets))
        self._expire()
        return list(added)

    def _write(self, rows: DataFrame, path: str, buckets: list[str]) -> dict[str, int]:
        rows.withColumn("bucket", self._bucket_of(buckets)).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        if not list_dirs(self.spark, path):
            return {}
        return {row["bucket"]: row["count"] for row in self.spark.read.parquet(path).groupBy("bucket").count().collect()}

    def _expire(self) -> None:
        """Delete folders that this object wrote and that neither of the last two commits refers to."""
        used = set()
        for name in self._commits()[-2:]:
            used |= {held["folder"] for held in json.loads(read_text(self.spark, f"{self.root}/commits/{name}")).values()}
        for folder in self._made - used:
            delete_own(self.spark, folder)
        self._made &= used
