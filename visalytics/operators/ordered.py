"""Order over whole tables, without gathering a table or a hot key in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visalytics.sources.storage import stored


def sort_rows(df: DataFrame, order: Sequence[Column | str], number: str) -> DataFrame:
    """``df`` in the given order, with consecutive numbers from 1 in column ``number`` (long).

    Rows are dealt to ranges of the order and sorted within each.  A row's number
    is its place in its range plus the rows of all ranges before, so only one
    count per range is put together.  Text is compared by code points; NULL comes
    first.  Rows that are equal in ``order`` get numbers in any order.
    """
    place = "__place"
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Written once: the places of a row must not change between its two uses.
    rows = stored(ranged.withColumn(place, F.monotonically_increasing_id()), "sorted")
    # An id holds the partition in its upper and the place within it in its lower 33 bits.
    part, within = F.shiftright(place, 33), F.col(place).bitwiseAND((1 << 33) - 1)
    sizes = {row["part"]: row["count"] for row in rows.groupBy(part.alias("part")).count().collect()}
    before, seen = {}, 0
    for key in sorted(sizes):
        before[key], seen = seen, seen + sizes[key]
    offsets = df.sparkSession.createDataFrame(list(before.items()), "__part long, __before long")
    out = rows.withColumn("__part", part).join(offsets, "__part")
    return out.select(*df.columns, (F.col("__before") + within + 1).alias(number)).orderBy(number)


def next_later(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str],
    at: tuple[str, str],
    tie: str,
    take: Mapping[str, str],
    bucket_days: int = 1,
) -> DataFrame:
    """Left join each row with the first row of its key in ``right`` that is later; forward as-of join.

    ``on`` maps key columns of ``left`` to those of ``right``; NULL keys match
    nothing.  ``at`` names the time column (timestamp_ntz) of each side.  Equal
    times do not count as later; of several first rows the one with the smallest
    ``tie`` is taken.  ``take`` maps columns of ``right`` to new columns of
    ``left``, NULL where nothing is later.

    A key's rows are dealt to stretches of ``bucket_days`` days.  Windows run
    within a stretch, and over one row per key and stretch, so a key with very
    many rows is spread over many tasks.
    """
    keys = [f"__k{i}" for i in range(len(on))]
    micros = lambda name: F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', `{name}`)")
    event = F.struct(micros(at[1]).alias("at"), F.col(tie).alias("tie"), *[F.col(c).alias(f"v{i}") for i, c in enumerate(take)])
    own = left.select(*[F.col(c).alias(k) for c, k in zip(on, keys)], micros(at[0]).alias("__at"), F.struct(*left.columns).alias("__row"))
    other = right.select(*[F.col(c).alias(k) for c, k in zip(on.values(), keys)], micros(at[1]).alias("__at"), event.alias("__event"))
    stretch = F.expr(f"floor(__at / {bucket_days * 86_400_000_000})").alias("__stretch")
    rows = own.unionByName(other, allowMissingColumns=True).select("*", stretch)

    latest_first = Window.partitionBy(*keys, "__stretch").orderBy(F.desc("__at")).rangeBetween(Window.unboundedPreceding, -1)
    near = rows.withColumn("__near", F.min("__event").over(latest_first)).where("__row is not null")
    firsts = rows.groupBy(*keys, "__stretch").agg(F.min("__event").alias("__first"))
    after = Window.partitionBy(*keys).orderBy(F.desc("__stretch")).rowsBetween(Window.unboundedPreceding, -1)
    far = firsts.select(*keys, "__stretch", F.min("__first").over(after).alias("__far"))
    found = near.join(far, [*keys, "__stretch"], "left").select("__row.*", F.coalesce("__near", "__far").alias("__next"))
    return found.select(*left.columns, *[F.col(f"__next.v{i}").alias(name) for i, name in enumerate(take.values())])
