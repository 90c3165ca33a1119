"""What a new delivery of a year's statistics workbook changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visalytics import constants as C
from visalytics.functions import text as T
from visalytics.operators import relational as R

MEASURES = ("applications", "issued", "issued_ltv", "not_issued")


def workbook_deliveries(files: DataFrame, first_year: int = C.PANEL_FIRST_YEAR, last_year: int = C.PANEL_LAST_YEAR) -> DataFrame:
    """Readable statistics workbooks with the year in their name and the same year's deliveries before and after.

    ``files`` has file_id, path, status and landed_at.
    """
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    year = F.regexp_extract(name, C.WORKBOOK_PREFIX + "([0-9]{4})", 1).try_cast("int")
    order = Window.partitionBy("year").orderBy("landed_at", "file_id")
    kept = files.where("status = 'ok'").select("file_id", "landed_at", year.alias("year")).where(F.col("year").between(first_year, last_year))
    return kept.select("year", "file_id", F.lag("file_id").over(order).alias("before"), F.lead("file_id").over(order).alias("after"))


def workbook_revisions(deliveries: DataFrame, figures: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per delivery, country and measure whose value differs from the delivery before.

    Each figure is sent once to its own delivery, as the new value, and once to
    the next one, as the old value; both meet in one aggregation.  A country
    that only one delivery has is NULL in the other.
    """
    named = R.resolve_names(figures.withColumn("title", T.title_case("name")), "title", countries, "code", overrides=C.NAME_OVERRIDES)
    named = named.withColumn("country", F.coalesce("code", F.upper("name"))).select("file_id", "country", "row_ord", *MEASURES)
    first = R.first_per_key(named, ["file_id", "country"], ["row_ord"]).join(deliveries, "file_id")
    measures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES]))
    values = first.select("year", "file_id", "before", "after", "country", measures.alias("m")).select("*", "m.*")
    none = F.lit(None).cast("bigint")

    def side(file_id: str, previous: str, old: F.Column, new: F.Column) -> F.Column:
        return F.struct(F.col(file_id).alias("file_id"), F.col(previous).alias("prev_file_id"), old.alias("old_value"), new.alias("new_value"))

    sides = F.array(side("file_id", "before", none, F.col("value")), side("after", "file_id", F.col("value"), none))
    pairs = values.select("year", "country", "measure", F.explode(sides).alias("s")).select("year", "country", "measure", "s.*")
    pairs = pairs.where("file_id IS NOT NULL AND prev_file_id IS NOT NULL")
    met = pairs.groupBy("year", "file_id", "prev_file_id", "country", "measure").agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value"))
    return met.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
