"""Connected components of an undirected graph, as repeated joins and aggregates."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalytics.sources.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (src, dst: long) with the smallest node of its component.

    Returns (node, component), one row per node that has an edge.  Null ends and
    loops are ignored; repeated edges do no harm.

    Randomised contraction: in each pass every node joins the neighbour that
    comes first in a random order of the nodes, and the edges are redrawn
    between the merged nodes.  The number of nodes falls by a constant factor
    in each pass, whatever the graph looks like, so long chains need few passes.
    Each pass reads stored tables, and only aggregates and equi-joins run on
    them, so a node with very many edges is never gathered into one task.
    """
    order = random.Random(7)
    pairs = edges.select(F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst"))
    left = stored(pairs.where("src <> dst").distinct(), "edges")
    labels = None
    while not left.isEmpty():
        mask = F.lit(order.getrandbits(62))
        both = left.unionByName(left.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        # XOR with a random mask gives a new order of the nodes that can be undone.
        first = F.least(F.min(F.col("dst").bitwiseXOR(mask)), F.first("src").bitwiseXOR(mask)).bitwiseXOR(mask)
        merged = stored(both.groupBy("src").agg(first.alias("into")).withColumnRenamed("src", "old"), "merged")
        if labels is None:
            labels = merged.select(F.col("old").alias("node"), F.col("into").alias("label"))
        else:
            moved = labels.join(merged, labels["label"] == merged["old"], "left")
            labels = stored(moved.select("node", F.coalesce("into", "label").alias("label")), "labels")
        source, target = merged.toDF("src", "a"), merged.toDF("dst", "b")
        redrawn = left.join(source, "src").join(target, "dst").where("a <> b")
        left = stored(redrawn.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(), "edges")
    if labels is None:
        return left.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    names = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(names, "label").select("node", "component")
