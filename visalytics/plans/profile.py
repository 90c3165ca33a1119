"""One profile row per country, combining every country-level result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalytics import constants as C
from visalytics.plans.network import passport_rank, waiver_degree_table
from visalytics.plans.requirements import bloc_waivers


def country_profile(
    countries: DataFrame,
    panel: DataFrame,
    requirements: DataFrame,
    regime_iso3: DataFrame,
    indicators: DataFrame,
    year: int = 2019,
) -> DataFrame:
    """Rejection rate, bloc policy, degrees, passport rank, regime score and income per code.

    Each part is first reduced to one row per code, then joined to the
    country list with left joins, so no country is dropped or repeated.
    """
    base = countries.select("iso3c", "region")
    rate = (
        panel.where((F.col("year") == year) & F.col("country_iso3").isNotNull())
        .groupBy("country_iso3")
        .agg(F.avg("rejection_rate").alias("rejection_rate_2019"))
    )
    bloc = bloc_waivers(requirements).where(F.col("nationality_iso3").isNotNull())
    bloc = bloc.groupBy("nationality_iso3").agg(F.first("waiver").alias("bloc_waiver"))
    degrees = waiver_degree_table(requirements).where(F.col("country_iso3").isNotNull())
    ranks = passport_rank(requirements).select("nationality_iso3", "visa_free", F.col("rank").alias("passport_rank"))
    polity = (
        regime_iso3.where((F.col("year") == year - 1) & F.col("iso3c").isNotNull())
        .groupBy("iso3c")
        .agg(F.avg("polity2").alias("polity2_2018"))
    )
    gdp_code = C.INDICATORS[0][0]
    gdp = (
        indicators.where((F.col("year") == year) & (F.col("indicator") == gdp_code))
        .groupBy("iso3c")
        .agg(F.max("value").alias("gdp_pp_pc_2019"))
    )
    out = base.join(rate, base["iso3c"] == rate["country_iso3"], "left").drop("country_iso3")
    out = out.join(bloc, out["iso3c"] == bloc["nationality_iso3"], "left").drop("nationality_iso3")
    out = out.join(degrees, out["iso3c"] == degrees["country_iso3"], "left").drop("country_iso3")
    out = out.join(ranks, out["iso3c"] == ranks["nationality_iso3"], "left").drop("nationality_iso3")
    out = out.join(polity, "iso3c", "left")
    out = out.join(gdp, "iso3c", "left")
    return out.select(
        "iso3c", "region", "rejection_rate_2019", "bloc_waiver", "outdegree", "indegree",
        "visa_free", "passport_rank", "polity2_2018", "gdp_pp_pc_2019",
    )

