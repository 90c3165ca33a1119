"""Changes of a set between consecutive snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def set_changes(snapshots: DataFrame, items: DataFrame) -> DataFrame:
    """Items added or removed between consecutive snapshots of each series.

    ``snapshots``: (series, page_id, fetched_at), one row per snapshot, ordered
    within a series by fetched_at then page_id.  ``items``: (page_id, item),
    the distinct members of each snapshot's set.  Output: one row per snapshot
    after the first of its series and per item that entered ('added') or left
    ('removed') compared with the previous snapshot.

    Only the snapshot list goes through a window (one row per fetch); the item
    sets are compared by two equi-joins on (previous page, item).
    """
    w = Window.partitionBy("series").orderBy("fetched_at", "page_id")
    linked = snapshots.withColumn("prev_page_id", F.lag("page_id").over(w)).where(F.col("prev_page_id").isNotNull())
    cur = items.join(linked, "page_id")
    prev = items.withColumnRenamed("page_id", "prev_page_id")
    added = cur.join(prev, ["prev_page_id", "item"], "left_anti").select(
        "series", "page_id", "fetched_at", "item", F.lit("added").alias("change")
    )
    removed = (
        linked.join(prev, "prev_page_id")
        .join(items, ["page_id", "item"], "left_anti")
        .select("series", "page_id", "fetched_at", "item", F.lit("removed").alias("change"))
    )
    return added.unionByName(removed)
