"""Rejection-rate analyses: regional summary, ranking, bands and map classes.

Region-level statistics are computed as a small aggregate (one row per year
and region) and joined back, instead of a window over all panel rows: the
number of regions is fixed, so the aggregate is tiny and broadcast, and the
global mean never needs an unpartitioned window over the fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visalytics import constants as C
from visalytics.functions import text as T
from visalytics.operators import relational as R
from visalytics.plans.requirements import bloc_waivers

FLAGSHIP_YEAR = 2019


def complete_panel_rows(panel: DataFrame, year: int | None = None) -> DataFrame:
    """Panel rows (of ``year``, if given) with no NULL in any column."""
    rows = panel if year is None else panel.where(F.col("year") == year)
    return R.complete_cases(rows)


def with_bloc_waiver(rows: DataFrame, requirements: DataFrame, key: str = "country_iso3") -> DataFrame:
    """Attach the bloc's waiver for each row's country; NULL when the bloc has no row."""
    return R.lookup(rows, bloc_waivers(requirements), {key: "nationality_iso3"}, ["waiver"])


def _region_stats(kept: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Per (by..., region): mean, and per (by...): global mean and region rank."""
    regions = kept.groupBy(*by, "region").agg(
        F.sum("rejection_rate").alias("__sum"), F.count(F.lit(1)).alias("__n")
    )
    regions = regions.withColumn("region_mean", F.col("__sum") / F.col("__n"))
    # The windows run over the per-region aggregate (a handful of rows per
    # year), never over the country rows themselves.
    scope = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    regions = regions.withColumn("global_mean", F.sum("__sum").over(scope) / F.sum("__n").over(scope))
    regions = regions.withColumn(
        "region_rank", F.row_number().over(scope.orderBy("region_mean", "region")).cast("int")
    )
    return regions.drop("__sum", "__n")


def regional_rejection_rows(panel: DataFrame, requirements: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Kept rows (waiver 0 or NULL) with region mean, global mean and region rank."""
    rows = with_bloc_waiver(R.complete_cases(panel), requirements)
    kept = rows.where(R.in_or_null(F.col("waiver"), [0]))
    stats = _region_stats(kept, by)
    return kept.join(F.broadcast(stats), [*by, "region"])


def regional_rejection(panel: DataFrame, requirements: DataFrame, year: int = FLAGSHIP_YEAR) -> DataFrame:
    """Flagship: rejection rates of visa-requiring countries in ``year`` with regional context."""
    out = regional_rejection_rows(panel.where(F.col("year") == year), requirements)
    return out.select(
        "path", "row_ord", "country", "country_iso3", "region", "rejection_rate", "waiver",
        "region_mean", "global_mean", "region_rank",
    )


def regional_rejection_by_year(panel: DataFrame, requirements: DataFrame) -> DataFrame:
    """The flagship summary for every panel year, each year computed on its own."""
    out = regional_rejection_rows(panel, requirements, by=("year",))
    return out.select(
        "year", "path", "row_ord", "country_iso3", "region", "rejection_rate", "waiver",
        "region_mean", "global_mean", "region_rank",
    )


def region_figure_marks(summary: DataFrame) -> DataFrame:
    """What the regional figure draws, one row per mark: countries, region means and the global mean.

    ``summary`` is the result of ``regional_rejection``.
    """
    countries = summary.select(
        F.lit("country").alias("mark"), "region", F.col("region_rank").alias("position"), "path", "row_ord",
        "country_iso3", F.col("rejection_rate").alias("value"),
    )
    regions = summary.groupBy("region").agg(
        F.lit("region_mean").alias("mark"), F.first("region_rank").alias("position"), F.first("region_mean").alias("value")
    )
    overall = summary.groupBy(F.lit("global_mean").alias("mark")).agg(F.first("global_mean").alias("value"))
    marks = countries.unionByName(regions, allowMissingColumns=True).unionByName(overall, allowMissingColumns=True)
    return marks.withColumn("label", T.percent_label("value"))


def region_ranking(panel: DataFrame, requirements: DataFrame, year: int = FLAGSHIP_YEAR) -> DataFrame:
    """One line per region: size, mean, exact median and rank."""
    rows = regional_rejection(panel, requirements, year)
    return rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_countries"),
        F.first("region_mean").alias("region_mean"),
        F.median("rejection_rate").alias("median_rate"),
        F.first("region_rank").alias("region_rank"),
    )


def rate_band_counts(panel: DataFrame, requirements: DataFrame) -> DataFrame:
    """Per year: countries per legend class, visa-free countries apart."""
    rows = with_bloc_waiver(R.complete_cases(panel), requirements)
    cls = F.when(F.col("waiver") == 1, F.lit(C.CLASS_VISA_FREE)).otherwise(T.rate_band("rejection_rate"))
    counted = rows.select("year", cls.alias("class")).groupBy("year", "class").agg(F.count(F.lit(1)).alias("n"))
    return counted.select("year", "class", T.class_label("class").alias("label"), "n")


def rejection_map_classes(
    units: DataFrame, panel: DataFrame, requirements: DataFrame, year: int = FLAGSHIP_YEAR
) -> DataFrame:
    """Legend class of each map unit: visa-free, the bloc, a rate band or no data."""
    rows = with_bloc_waiver(complete_panel_rows(panel, year), requirements).select(
        "country_iso3", "rejection_rate", "waiver"
    )
    distinct_units = units.select("unit").distinct()
    joined = distinct_units.join(rows, distinct_units["unit"] == rows["country_iso3"], "left")
    cls = (
        F.when(F.col("waiver") == 1, F.lit(C.CLASS_VISA_FREE))
        .when(F.col("unit") == C.BLOC, F.lit(C.CLASS_BLOC))
        .when(F.col("rejection_rate").isNotNull(), T.rate_band("rejection_rate"))
        .otherwise(F.lit(C.CLASS_NO_DATA))
    )
    out = joined.select("unit", "rejection_rate", "waiver", cls.cast("int").alias("class"))
    return out.withColumn("label", T.class_label("class"))
