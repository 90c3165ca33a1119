"""Estimates of the visa rules that no source gives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visalytics import constants as C
from visalytics.operators import relational as R

#: Rules' worth of weight that the wider average has in a country's own share of waivers.
PRIOR_WEIGHT = 10


def _log_odds(p: Column) -> Column:
    return F.ln(p / (1 - p))


def missing_rule_estimates(requirements: DataFrame, countries: DataFrame) -> DataFrame:
    """Every pair of a destination and a nationality, with its rule if known and the estimated chance of a waiver.

    The estimate adds up, as log-odds, how open the destination is, how welcome
    the nationality is elsewhere, and how often rules follow the rule that the
    other side has.  The pair's own rule is taken out of every count before the
    estimate is made, so known pairs show how good the estimates are.  All
    counts are integers: the order of the rows cannot change a result.  Both
    ends are limited to codes of ``countries`` and the bloc.
    """

    def codes(end: str) -> DataFrame:
        found = R.flag_members(requirements.select(end).distinct(), end, countries, "known", member_col="iso3c")
        return found.where(F.col("known") | (F.col(end) == C.BLOC)).select(end)

    rule = {"destination_iso3": "destination_iso3", "nationality_iso3": "nationality_iso3"}
    other = {"destination_iso3": "nationality_iso3", "nationality_iso3": "destination_iso3"}
    # At most one nationality per country, so the list fits in a row.
    nationalities = codes("nationality_iso3").agg(F.collect_list("nationality_iso3").alias("all"))
    pairs = R.attach_row(codes("destination_iso3"), nationalities).select("destination_iso3", F.explode("all").alias("nationality_iso3"))
    pairs = R.lookup(pairs.where("destination_iso3 <> nationality_iso3"), requirements, rule, ["waiver"])
    pairs = R.lookup(pairs, requirements, other, {"waiver": "returned"})

    answered = F.col("waiver").isNotNull() & F.col("returned").isNotNull()
    totals = pairs.agg(
        F.coalesce(F.sum("waiver"), F.lit(0)).alias("waivers"), F.count("waiver").alias("rules"),
        *[F.count_if(answered & (F.col("returned") == r)).alias(f"answers_{r}") for r in (0, 1)],
        *[F.count_if(answered & (F.col("returned") == r) & (F.col("waiver") == 1)).alias(f"waived_{r}") for r in (0, 1)],
    )
    ends = {}
    for end in rule:
        group = Window.partitionBy(end)
        ends |= {f"{end}_waivers": F.coalesce(F.sum("waiver").over(group), F.lit(0)), f"{end}_rules": F.count("waiver").over(group)}
    rows = R.attach_row(pairs.withColumns(ends), totals)

    own, has = F.coalesce("waiver", F.lit(0)), F.col("waiver").isNotNull().cast("int")
    overall = (F.col("waivers") - own + 1) / (F.col("rules") - has + 2)

    def share(waivers: Column, rules: Column, wider: Column) -> Column:
        return (waivers + PRIOR_WEIGHT * wider) / (rules + PRIOR_WEIGHT)

    odds = -_log_odds(overall)
    for end in rule:
        odds = odds + _log_odds(share(F.col(f"{end}_waivers") - own, F.col(f"{end}_rules") - has, overall))

    # A known pair is in these counts twice: as a rule, and as the answer to the other side's rule.
    back, twice = F.col("returned"), (F.col("waiver") == F.col("returned")).cast("int")
    same = F.coalesce(twice, F.lit(0))
    answers = F.when(back == 1, F.col("answers_1")).otherwise(F.col("answers_0")) - has - same
    waived = F.when(back == 1, F.col("waived_1")).otherwise(F.col("waived_0")) - own - same * back
    mutual = (F.col("waived_0") + F.col("waived_1") - F.when(has == 1, own + back).otherwise(0) + 1) / (F.col("answers_0") + F.col("answers_1") - 2 * has + 2)
    odds = odds + F.when(back.isNotNull(), _log_odds(share(waived, answers, mutual)) - _log_odds(mutual)).otherwise(0.0)
    return rows.select("destination_iso3", "nationality_iso3", "waiver", F.when(F.col("rules") > 0, 1 / (1 + F.exp(-odds))).alias("p_waiver"))
