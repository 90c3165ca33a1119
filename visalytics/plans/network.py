"""The waiver network: countries as nodes, waivers as directed edges.

An edge runs from the destination (which grants the waiver) to the
nationality (which receives it), weighted by ``waiver``.  Every operator is
an aggregation keyed by one endpoint or a join on the pair, so the work grows
with the number of pairs and never gathers a node's neighbourhood in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visalytics import constants as C
from visalytics.operators import relational as R
from visalytics.operators.components import connected_components
from visalytics.plans.requirements import without_codes


def waiver_degree_table(requirements: DataFrame) -> DataFrame:
    """Out-degree (waivers granted) and in-degree (received) per destination code.

    Strict sums: one unknown waiver makes the degree unknown.  Codes that only
    occur as nationality get no row; a destination that is never a
    nationality has a NULL in-degree.
    """
    edges = without_codes(requirements)
    out_deg = edges.groupBy(F.col("destination_iso3").alias("country_iso3")).agg(
        R.strict_sum("waiver").cast("long").alias("outdegree")
    )
    in_deg = edges.groupBy(F.col("nationality_iso3").alias("__code")).agg(
        R.strict_sum("waiver").cast("long").alias("indegree")
    )
    joined = out_deg.join(in_deg, out_deg["country_iso3"].eqNullSafe(in_deg["__code"]), "left")
    return joined.select("country_iso3", "outdegree", "indegree")


def bloc_degree_balance(degrees: DataFrame, focus: str = C.BLOC) -> DataFrame:
    """Waivers received minus granted, with the bloc flagged and its surplus in words."""
    balance = F.col("indegree") - F.col("outdegree")
    is_focus = F.coalesce(F.col("country_iso3") == focus, F.lit(False))
    caption = F.when(
        is_focus & balance.isNotNull(),
        F.concat(
            F.lit(f"The {focus} receives "),
            balance.cast("string"),
            F.lit(" more\nvisa waivers than it provides."),
        ),
    )
    return degrees.select(
        "country_iso3", "outdegree", "indegree", balance.alias("balance"), is_focus.alias("is_focus"),
        caption.alias("caption"),
    )


def reciprocity_gaps(requirements: DataFrame) -> DataFrame:
    """Pairs (a < b) with known, differing waivers in the two directions."""
    known = requirements.where(
        F.col("destination_iso3").isNotNull() & F.col("nationality_iso3").isNotNull() & F.col("waiver").isNotNull()
    ).select("destination_iso3", "nationality_iso3", "waiver")
    ab = known.where(F.col("destination_iso3") < F.col("nationality_iso3")).select(
        F.col("destination_iso3").alias("country_a"), F.col("nationality_iso3").alias("country_b"),
        F.col("waiver").alias("a_waives_b"),
    )
    ba = known.where(F.col("destination_iso3") > F.col("nationality_iso3")).select(
        F.col("nationality_iso3").alias("country_a"), F.col("destination_iso3").alias("country_b"),
        F.col("waiver").alias("b_waives_a"),
    )
    both = ab.join(ba, ["country_a", "country_b"])
    return both.where(F.col("a_waives_b") != F.col("b_waives_a"))


def country_reciprocity_summary(requirements: DataFrame) -> DataFrame:
    """Per granting country: waivers granted and how they are answered."""
    rows = requirements.where(F.col("destination_iso3").isNotNull()).select(
        F.col("destination_iso3").alias("d"), F.col("nationality_iso3").alias("n"), "waiver"
    )
    reverse = requirements.select(
        F.col("nationality_iso3").alias("d"), F.col("destination_iso3").alias("n"),
        F.col("waiver").alias("back"), F.lit(True).alias("has_back"),
    ).where(F.col("d").isNotNull() & F.col("n").isNotNull())
    joined = rows.join(reverse, ["d", "n"], "left")
    granted = F.col("waiver") == 1
    out = joined.groupBy("d").agg(
        F.count(F.when(granted, 1)).alias("granted"),
        F.count(F.when(granted & (F.col("back") == 1), 1)).alias("reciprocated"),
        F.count(F.when(granted & (F.col("back") == 0), 1)).alias("refused"),
        F.count(F.when(granted & (F.col("has_back").isNull() | F.col("back").isNull()), 1)).alias("unknown"),
    )
    return out.select(
        F.col("d").alias("country_iso3"), "granted", "reciprocated", "refused", "unknown",
        F.when(F.col("granted") > 0, F.col("reciprocated") / F.col("granted")).alias("reciprocity_share"),
    )


def network_edges(requirements: DataFrame, vertices: DataFrame) -> DataFrame:
    """All waivers, with the vertex numbers of both ends (NULL where an end has no vertex).

    ``vertices`` has vertex_no and name.  An edge runs from the country that
    grants the waiver to the one that receives it.
    """
    waivers = without_codes(requirements).where("waiver = 1").select("destination_iso3", "nationality_iso3")
    ends = vertices.select("name", "vertex_no")
    edges = waivers.join(ends.toDF("destination_iso3", "from_no"), "destination_iso3", "left")
    return edges.join(ends.toDF("nationality_iso3", "to_no"), "nationality_iso3", "left").select("from_no", "to_no", "destination_iso3", "nationality_iso3")


def with_edge_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add to ``vertices`` how many edges leave and reach each; both columns add up to the number of edges."""
    leaving = edges.groupBy(F.col("from_no").alias("vertex_no")).agg(F.count(F.lit(1)).alias("out_edges"))
    reaching = edges.groupBy(F.col("to_no").alias("vertex_no")).agg(F.count(F.lit(1)).alias("in_edges"))
    return vertices.join(leaving, "vertex_no", "left").join(reaching, "vertex_no", "left").na.fill(0, ["out_edges", "in_edges"])


def waiver_network_components(requirements: DataFrame) -> DataFrame:
    """Groups of countries that are connected by waivers granted both ways.

    One row per code, linked or not: the first code of its group, the size of
    the group and the number of direct partners.
    """
    rows = without_codes(requirements).select(F.col("destination_iso3").alias("a"), F.col("nationality_iso3").alias("b"), "waiver")
    codes = rows.select(F.explode(F.array("a", "b")).alias("country_iso3")).where("country_iso3 IS NOT NULL").distinct()
    granted = rows.where("waiver = 1 AND a <> b").select("a", "b").distinct()
    mutual = granted.join(granted.select(F.col("b").alias("a"), F.col("a").alias("b")), ["a", "b"])
    partners = mutual.groupBy(F.col("a").alias("country_iso3")).agg(F.count(F.lit(1)).alias("partners"))
    groups = connected_components(mutual.select(F.xxhash64("a").alias("src"), F.xxhash64("b").alias("dst")))
    numbered = codes.withColumn("node", F.xxhash64("country_iso3")).join(groups, "node", "left")
    numbered = numbered.select("country_iso3", F.coalesce("component", "node").alias("group"))
    names = numbered.groupBy("group").agg(F.min("country_iso3").alias("component"), F.count(F.lit(1)).alias("size"))
    return numbered.join(names, "group").join(partners, "country_iso3", "left").select(
        "country_iso3", "component", "size", F.coalesce("partners", F.lit(0)).alias("partners")
    )


def visa_free_population(requirements: DataFrame, indicators: DataFrame, members: DataFrame, year: int = 2019) -> DataFrame:
    """How many people each destination admits without a visa; the bloc counts as its members together."""
    people = indicators.where((F.col("indicator") == "SP.POP.TOTL") & (F.col("year") == year)).select("iso3c", F.col("value").cast("double").alias("people"))
    bloc = R.keep_members(people, "iso3c", members).agg(F.sum("people").alias("people")).select(F.lit(C.BLOC).alias("iso3c"), "people")
    people = people.where(F.col("iso3c") != C.BLOC).unionByName(bloc)
    rows = requirements.where("destination_iso3 <> nationality_iso3").join(people, F.col("nationality_iso3") == F.col("iso3c"), "left")

    def total(kept: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(kept, F.col("people"))), F.lit(0.0))

    out = rows.groupBy("destination_iso3").agg(
        total(F.col("waiver") == 1).alias("admitted"),
        total(F.col("waiver") == 0).alias("refused"),
        total(F.col("waiver").isNull()).alias("unknown"),
        F.count(F.when(F.col("people").isNull(), 1)).alias("no_population"),
    )
    return out.withColumn("admitted_share", F.expr("try_divide(admitted, admitted + refused)"))


def waiver_network_by_month(requirements: DataFrame) -> DataFrame:
    """How open, mutual and equal the waiver network was at the end of each month, and how many rules changed.

    ``requirements`` is the result of ``requirements_by_month``.  Every month of
    it has a row, even if no rule was known.  The Gini index compares the shares
    of destinations that waive visas for each nationality.
    """
    months = requirements.select("month").distinct()
    before = months.withColumn("prev_month", F.lag("month").over(Window.partitionBy(F.lit(0)).orderBy("month")))
    rules = requirements.where("destination_iso3 <> nationality_iso3 AND waiver IS NOT NULL").select("month", F.col("destination_iso3").alias("d"), F.col("nationality_iso3").alias("n"), "waiver")
    rules = rules.join(before, "month")
    back = rules.select("month", F.col("n").alias("d"), F.col("d").alias("n"), F.col("waiver").alias("back"))
    earlier = rules.select(F.col("month").alias("prev_month"), "d", "n", F.col("waiver").alias("was"))
    each = rules.join(back, ["month", "d", "n"], "left").join(earlier, ["prev_month", "d", "n"], "left")
    counts = each.groupBy("month").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("waiver") == 1).alias("waivers"),
        F.count_if((F.col("waiver") == 1) & (F.col("back") == 1)).alias("reciprocated"),
        F.count_if((F.col("was") == 0) & (F.col("waiver") == 1)).alias("opened"),
        F.count_if((F.col("was") == 1) & (F.col("waiver") == 0)).alias("closed"),
    )
    shares = rules.groupBy("month", "n").agg(F.avg("waiver").alias("share"))
    ranked = shares.withColumn("i", F.row_number().over(Window.partitionBy("month").orderBy("share")))
    size, total = F.count(F.lit(1)), F.sum("share")
    gini = F.when(total > 0, (2 * F.sum(F.col("i") * F.col("share")) / total - (size + 1)) / size)
    out = months.join(counts, "month", "left").join(ranked.groupBy("month").agg(gini.alias("gini")), "month", "left")
    return out.na.fill(0, ["pairs", "waivers", "reciprocated", "opened", "closed"])


def passport_rank(requirements: DataFrame) -> DataFrame:
    """Nationalities ranked by visa-free destinations (ties share a rank)."""
    counts = requirements.where(F.col("nationality_iso3").isNotNull()).groupBy("nationality_iso3").agg(
        F.count(F.when(F.col("waiver") == 1, 1)).alias("visa_free"),
        F.count(F.lit(1)).alias("listed"),
        F.count(F.when(F.col("waiver").isNull(), 1)).alias("unknown"),
    )
    # The rank depends on visa_free alone: 1 + the number of nationalities
    # with a larger count.  It is computed over the distinct counts (at most
    # one per possible number of destinations), then joined back.
    levels = counts.groupBy("visa_free").agg(F.count(F.lit(1)).alias("__n"))
    above = Window.orderBy(F.col("visa_free").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        "visa_free", (F.lit(1) + F.coalesce(F.sum("__n").over(above), F.lit(0))).cast("long").alias("rank")
    )
    return counts.join(levels, "visa_free").select(
        "nationality_iso3", "visa_free", "listed", "unknown", "rank"
    )


def bloc_waiver_share_by_region(requirements: DataFrame, countries: DataFrame) -> DataFrame:
    """Per world region: share of nationalities the bloc exempts from visas."""
    rows = requirements.where(F.col("destination_iso3") == C.BLOC).select("nationality_iso3", "waiver")
    rows = R.lookup(rows, countries.select("iso3c", "region"), {"nationality_iso3": "iso3c"}, ["region"])
    out = rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("nationalities"),
        F.count(F.when(F.col("waiver") == 1, 1)).alias("waived"),
        F.count(F.when(F.col("waiver") == 0, 1)).alias("required"),
        F.count(F.when(F.col("waiver").isNull(), 1)).alias("unknown"),
    )
    return out.withColumn("waived_share", F.col("waived") / F.col("nationalities"))


def _region_of(codes: DataFrame, countries: DataFrame, col: str, out: str) -> DataFrame:
    dim = countries.select("iso3c", "region").unionByName(
        countries.sparkSession.createDataFrame([(C.BLOC, "Europe & Central Asia")], "iso3c string, region string")
    )
    return R.lookup(codes, dim, {col: "iso3c"}, {"region": out})


def waiver_matrix_by_region(requirements: DataFrame, countries: DataFrame) -> DataFrame:
    """Openness of each region towards travellers of each region."""
    rows = requirements.select("destination_iso3", "nationality_iso3", "waiver")
    rows = _region_of(rows, countries, "destination_iso3", "destination_region")
    rows = _region_of(rows, countries, "nationality_iso3", "nationality_region")
    out = rows.groupBy("destination_region", "nationality_region").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(F.col("waiver") == 1, 1)).alias("waived"),
        F.count("waiver").alias("classified"),
    )
    return out.withColumn(
        "waived_share", F.when(F.col("classified") > 0, F.col("waived") / F.col("classified"))
    )


def degree_shift(degrees_1: DataFrame, degrees_2: DataFrame) -> DataFrame:
    """How each country's degrees changed between two snapshots."""
    a = degrees_1.select(F.col("country_iso3").alias("__c1"), F.col("outdegree").alias("out_1"), F.col("indegree").alias("in_1"))
    b = degrees_2.select(F.col("country_iso3").alias("__c2"), F.col("outdegree").alias("out_2"), F.col("indegree").alias("in_2"))
    joined = a.join(b, a["__c1"].eqNullSafe(b["__c2"]), "full")
    return joined.select(
        F.coalesce("__c1", "__c2").alias("country_iso3"),
        "out_1", "in_1", "out_2", "in_2",
        (F.col("out_2") - F.col("out_1")).alias("out_change"),
        (F.col("in_2") - F.col("in_1")).alias("in_change"),
    )
