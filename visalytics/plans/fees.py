"""Fee-survey CSV lines to a typed fee table, a reject table and fee summaries.

Lines are parsed with column expressions: the CSV dialect (commas, double
quotes, doubled quotes inside quotes) is matched by one field regex and the
fields are pulled out with ``regexp_extract_all``, so parsing runs in the JVM
inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visalytics import constants as C
from visalytics.operators import relational as R

# One CSV field followed by its separator: a quoted field (with "" as an
# escaped quote) or an unquoted run without commas and quotes.  Possessive
# repeats keep the matcher from recursing once per character of a long note.
_FIELD = r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^,"]*+))(,|$)'
# A whole line of well-formed fields.
_LINE = r'^(?:(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)(?:,|$))*+$'

FEE_TABLE_COLUMNS = (
    "line_id", "file_name", "line_no", "source_iso3", "target_iso3", "tourist_visa",
    "business_visa", "currency", "notes",
)


def _clean_line() -> F.Column:
    line = F.regexp_replace(F.col("line"), "\r$", "")
    return F.regexp_replace(line, "^﻿", "")


def _fee_value(field: F.Column) -> F.Column:
    """Trimmed fee field: NULL when empty or 'NA', else a plain number or a bad marker."""
    return F.when(field.isNull() | (field == "") | (field == "NA"), F.lit(None).cast("double")).otherwise(
        F.when(field.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), field.try_cast("double"))
    )


def _fee_ok(field: F.Column) -> F.Column:
    return field.isNull() | (field == "") | (field == "NA") | field.rlike(r"^-?[0-9]+(\.[0-9]+)?$")


def parse_fee_lines(fee_lines: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Every data line with its fields and a reject reason (NULL when accepted).

    Blank lines and header lines are skipped; the rest is split into fields.
    A line that is not well-formed CSV, or has other than six fields, is a
    'field_count' reject; a fee that is neither empty, 'NA' nor a plain number
    is a 'bad_fee' reject.  Columns named in ``also`` are carried along.
    """
    rows = fee_lines.select("line_id", "file_name", "line_no", "line", *also, _clean_line().alias("clean"))
    rows = rows.where((F.trim(F.col("clean")) != "") & (F.col("clean") != C.FEE_HEADER))
    # Each match is one field plus separator; the empty match at the very end
    # (after a trailing comma) is its own field, and the regex engine yields
    # one spurious empty match after a final non-empty field, which is dropped.
    # Only well-formed lines are split: a quote that never closes would be
    # scanned again from each quote after it.
    fields = F.regexp_extract_all(F.col("clean"), F.lit(_FIELD), F.lit(0))
    matches = F.when(F.col("clean").rlike(_LINE), fields).otherwise(F.array().cast("array<string>"))
    rows = rows.withColumn("__m", matches)
    rows = rows.withColumn(
        "__m",
        F.when(
            (F.size("__m") > 0) & (F.element_at("__m", -1) == "") & ~F.col("clean").endswith(","),
            F.slice("__m", 1, F.size("__m") - 1),
        ).otherwise(F.col("__m")),
    )
    well_formed = F.col("clean").rlike(_LINE)
    n_fields = F.when(well_formed, F.size("__m")).otherwise(F.lit(-1))
    rows = rows.withColumn("__n", n_fields)

    def field(i: int) -> F.Column:
        raw = F.try_element_at("__m", F.lit(i))
        raw = F.regexp_replace(raw, ",$", "")
        quoted = raw.startswith('"')
        value = F.when(quoted, F.regexp_replace(F.regexp_replace(raw, r'^"|"$', ""), '""', '"')).otherwise(raw)
        value = F.trim(value)
        return F.when(value.isNull() | (value == "") | (value == "NA"), F.lit(None).cast("string")).otherwise(value)

    fields = {name: field(i) for i, name in enumerate(C.FEE_COLUMNS, start=1)}
    raw_fees = {
        name: F.trim(F.regexp_replace(F.regexp_replace(F.regexp_replace(F.try_element_at("__m", F.lit(i)), ",$", ""), r'^"|"$', ""), '""', '"'))
        for i, name in enumerate(C.FEE_COLUMNS, start=1) if name in ("tourist_visa", "business_visa")
    }
    reason = (
        F.when(F.col("__n") != len(C.FEE_COLUMNS), F.lit("field_count"))
        .when(~_fee_ok(raw_fees["tourist_visa"]) | ~_fee_ok(raw_fees["business_visa"]), F.lit("bad_fee"))
    )
    return rows.select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        fields["source_iso3"].alias("source_iso3"),
        fields["target_iso3"].alias("target_iso3"),
        _fee_value(raw_fees["tourist_visa"]).alias("tourist_visa"),
        _fee_value(raw_fees["business_visa"]).alias("business_visa"),
        fields["currency"].alias("currency"),
        fields["notes"].alias("notes"),
        reason.alias("reason"),
        *also,
    )


def accepted_fees(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*FEE_TABLE_COLUMNS)


def rejected_fees(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "line", "reason")


def member_target_fees(fee_table: DataFrame, members: DataFrame) -> DataFrame:
    return R.keep_members(fee_table, "target_iso3", members)


def with_bloc_waiver(fees: DataFrame, requirements: DataFrame) -> DataFrame:
    """Attach the bloc's waiver for the fee's source country (NULL when none)."""
    bloc = requirements.where(F.col("destination_iso3") == C.BLOC).select("nationality_iso3", "waiver")
    return R.lookup(fees, bloc, {"source_iso3": "nationality_iso3"}, ["waiver"])


def fee_distribution(fee_table: DataFrame, members: DataFrame, requirements: DataFrame) -> DataFrame:
    """Fee frequencies for bloc targets: over all pairs and over one row per visa-requiring source."""
    to_bloc = member_target_fees(fee_table, members)
    all_pairs = R.value_counts(to_bloc, ["tourist_visa"]).withColumn("scope", F.lit("all_pairs"))
    needing = with_bloc_waiver(to_bloc, requirements).where(R.in_or_null(F.col("waiver"), [0]))
    first = R.first_per_key(needing.select("source_iso3", "line_id", "tourist_visa"), ["source_iso3"], ["line_id"])
    per_source = R.value_counts(first, ["tourist_visa"]).withColumn("scope", F.lit("first_per_source"))
    return all_pairs.unionByName(per_source).select("scope", "tourist_visa", "n")


def visa_cost_by_income(
    fee_table: DataFrame, members: DataFrame, requirements: DataFrame, indicators: DataFrame, year: int = 2019
) -> DataFrame:
    """Per nationality the mean tourist-visa fee in euros, and how many days of average income it takes.

    Countries that waive the visa are counted, but their fee is not; an unknown
    rule counts as visa required.  Members travel freely among themselves.
    """
    fees = fee_table.where("currency = 'EUR' AND tourist_visa IS NOT NULL AND source_iso3 <> target_iso3")
    pairs = fees.groupBy("source_iso3", "target_iso3").agg(F.avg("tourist_visa").alias("fee"))
    for end in ("source", "target"):
        pairs = R.flag_members(pairs, f"{end}_iso3", members, f"{end}_member")
        pairs = pairs.withColumn(f"{end}_node", F.when(F.col(f"{end}_member"), F.lit(C.BLOC)).otherwise(F.col(f"{end}_iso3")))
    rules = requirements.where("waiver = 1").select(F.col("destination_iso3").alias("target_node"), F.col("nationality_iso3").alias("source_node"), F.lit(True).alias("exempt"))
    pairs = pairs.where("NOT (source_member AND target_member)").join(rules, ["source_node", "target_node"], "left")
    costs = pairs.groupBy("source_iso3").agg(
        F.count(F.lit(1)).alias("targets"),
        F.count("exempt").alias("exempt"),
        F.avg(F.when(F.col("exempt").isNull(), F.col("fee"))).alias("mean_fee"),
    )
    income = indicators.where((F.col("indicator") == "NY.GDP.PCAP.PP.CD") & (F.col("year") == year)).select("iso3c", F.col("value").alias("gdp_pp_pc"))
    out = R.lookup(costs, income, {"source_iso3": "iso3c"}, ["gdp_pp_pc"])
    return out.withColumn("income_days", F.when(F.col("gdp_pp_pc") > 0, F.col("mean_fee") / (F.col("gdp_pp_pc") / 365)))


def fee_change_by_year(parsed: DataFrame, members: DataFrame) -> DataFrame:
    """How each bloc member's tourist-visa fee moved from one survey year to its next.

    ``parsed`` holds parsed lines with their survey_year.  The change compares
    only sources surveyed in both years, so another mix of sources is no change.
    """
    rows = parsed.where("reason IS NULL AND source_iso3 IS NOT NULL AND tourist_visa IS NOT NULL")
    by_source = member_target_fees(rows, members).groupBy("target_iso3", "survey_year", "source_iso3").agg(F.avg("tourist_visa").alias("fee"))
    years = by_source.groupBy("target_iso3", "survey_year").agg(F.count(F.lit(1)).alias("sources"), F.avg("fee").alias("mean_fee"))
    years = years.withColumn("prev_year", F.lag("survey_year").over(Window.partitionBy("target_iso3").orderBy("survey_year")))
    before = by_source.select("target_iso3", F.col("survey_year").alias("prev_year"), "source_iso3", F.col("fee").alias("prev_fee"))
    both = by_source.join(years.select("target_iso3", "survey_year", "prev_year"), ["target_iso3", "survey_year"]).join(before, ["target_iso3", "prev_year", "source_iso3"])
    moved = both.groupBy("target_iso3", "survey_year").agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("fee") - F.col("prev_fee")).alias("change"))
    matched = F.when(F.col("prev_year").isNotNull(), F.coalesce("n", F.lit(0)))
    return years.join(moved, ["target_iso3", "survey_year"], "left").select(
        "target_iso3", "survey_year", "sources", "mean_fee", "prev_year", matched.alias("matched"), "change"
    )


def fee_summary_by_target(fee_table: DataFrame) -> DataFrame:
    """Tourist-visa fee profile per issuing country."""
    priced = F.col("tourist_visa").isNotNull()
    out = fee_table.groupBy("target_iso3").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("tourist_visa").alias("priced"),
        F.min("tourist_visa").alias("min_fee"),
        F.max("tourist_visa").alias("max_fee"),
        F.avg("tourist_visa").alias("mean_fee"),
        F.count(F.when(priced & (F.col("tourist_visa") == 0), 1)).alias("__free"),
    )
    return out.select(
        "target_iso3", "rows", "priced", "min_fee", "max_fee", "mean_fee",
        F.when(F.col("priced") > 0, F.col("__free") / F.col("priced")).alias("free_share"),
    )


def fee_quantiles_approx(fee_table: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile fee per issuing country.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so
    every group is summarised map-side; ``accuracy`` 10,000 bounds the rank
    error at 1/10,000 of the group size, inside the required 1%.
    """
    priced = fee_table.where(F.col("tourist_visa").isNotNull())
    out = priced.groupBy("target_iso3").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("tourist_visa", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return out.select("target_iso3", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def fee_by_waiver_status(fee_table: DataFrame, members: DataFrame, requirements: DataFrame) -> DataFrame:
    """Bloc visa fees by the bloc's policy towards the applicant's country."""
    rows = with_bloc_waiver(member_target_fees(fee_table, members), requirements)
    return rows.groupBy("waiver").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("tourist_visa").alias("priced"),
        F.avg("tourist_visa").alias("mean_fee"),
        F.min("tourist_visa").alias("min_fee"),
        F.max("tourist_visa").alias("max_fee"),
    )


# Reference SQL (DuckDB dialect) over the input tables registered as views
# under their own names: an independent statement of the line parser above,
# used by the tests.  A line is well-formed CSV when it is a sequence of
# quoted or plain fields separated by commas; its fields are then the
# matches of one field pattern.

_FEE_LINES_PARSED_SQL = r"""
WITH cleaned AS (
  SELECT line_id, file_name, line_no, line,
         regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS clean
  FROM fee_lines
), kept AS (
  SELECT * FROM cleaned
  WHERE trim(clean) <> '' AND clean <> 'source_iso3,target_iso3,tourist_visa,business_visa,currency,notes'
), split AS (
  SELECT *,
         regexp_full_match(clean, '("(?:[^"]|"")*"|[^,"]*)(,("(?:[^"]|"")*"|[^,"]*))*') AS well_formed,
         regexp_extract_all(clean, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1) AS raw
  FROM kept
), fields AS (
  SELECT *, list_transform(raw, lambda f: trim(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)) AS v
  FROM split
), judged AS (
  SELECT *,
         CASE
           WHEN NOT well_formed OR len(v) <> 6 THEN 'field_count'
           WHEN NOT (v[3] IN ('', 'NA') OR regexp_full_match(v[3], '-?[0-9]+(\.[0-9]+)?'))
             OR NOT (v[4] IN ('', 'NA') OR regexp_full_match(v[4], '-?[0-9]+(\.[0-9]+)?')) THEN 'bad_fee'
         END AS reason
  FROM fields
)
"""

FEE_TABLE_SQL = _FEE_LINES_PARSED_SQL + r"""
SELECT line_id, file_name, line_no,
       nullif(nullif(v[1], ''), 'NA') AS source_iso3,
       nullif(nullif(v[2], ''), 'NA') AS target_iso3,
       CAST(nullif(nullif(v[3], ''), 'NA') AS DOUBLE) AS tourist_visa,
       CAST(nullif(nullif(v[4], ''), 'NA') AS DOUBLE) AS business_visa,
       nullif(nullif(v[5], ''), 'NA') AS currency,
       nullif(nullif(v[6], ''), 'NA') AS notes
FROM judged WHERE reason IS NULL
"""

FEE_LINE_REJECTS_SQL = _FEE_LINES_PARSED_SQL + r"""
SELECT line_id, file_name, line_no, line, reason FROM judged WHERE reason IS NOT NULL
"""
