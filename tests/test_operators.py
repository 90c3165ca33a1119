"""Relational, set and text operators against brute-force Python versions on small built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from visalytics.functions import text as T
from visalytics.operators import relational as R
from visalytics.operators.sets import set_changes


def test_first_and_last_per_key_keep_whole_rows(spark):
    rnd = random.Random(7)
    rows = [
        (rnd.choice(["a", "b", None]), rnd.choice([1, 2, None]), i, rnd.choice(["x", None, ""]))
        for i in range(300)
    ]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "k1 string, k2 int, ord int, v string")
    first = {(r.k1, r.k2): (r.ord, r.v) for r in R.first_per_key(df, ["k1", "k2"], ["ord"]).collect()}
    last = {(r.k1, r.k2): (r.ord, r.v) for r in R.last_per_key(df, ["k1", "k2"], ["ord"]).collect()}
    want_first, want_last = {}, {}
    for k1, k2, o, v in sorted(rows, key=lambda r: r[2]):
        want_first.setdefault((k1, k2), (o, v))
        want_last[(k1, k2)] = (o, v)
    assert first == want_first
    assert last == want_last


def test_strict_sum_is_null_with_one_null(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 2), ("b", 3), ("c", None)], "k string, v int")
    got = {r.k: r.s for r in df.groupBy("k").agg(R.strict_sum("v").alias("s")).collect()}
    assert got == {"a": None, "b": 5, "c": None}


def test_value_counts_keeps_null_group(spark):
    df = spark.createDataFrame([(1,), (None,), (1,), (None,), (2,)], "v int")
    got = {r.v: r.n for r in R.value_counts(df, ["v"]).collect()}
    assert got == {1: 2, None: 2, 2: 1}


def test_not_in_keeps_null_and_in_or_null(spark):
    df = spark.createDataFrame([("ESH",), ("FRA",), (None,)], "c string")
    kept = sorted((r.c or "") for r in df.where(R.not_in(F.col("c"), ["ESH", "PSE"])).collect())
    assert kept == ["", "FRA"]
    df2 = spark.createDataFrame([(0,), (1,), (None,)], "w int")
    assert sorted(str(r.w) for r in df2.where(R.in_or_null(F.col("w"), [0])).collect()) == ["0", "None"]


def test_members_joins_are_null_safe(spark):
    df = spark.createDataFrame([("FRA", 1), ("USA", 2), (None, 3)], "c string, i int")
    members = spark.createDataFrame([("FRA",), ("DEU",)], "iso3_state string")
    assert sorted(r.i for r in R.keep_members(df, "c", members).collect()) == [1]
    assert sorted(r.i for r in R.drop_members(df, "c", members).collect()) == [2, 3]
    recoded = R.recode_members(df, ["c"], members, "EU")
    assert sorted((r.c or "-", r.i) for r in recoded.collect()) == [("-", 3), ("EU", 1), ("USA", 2)]


def test_patch_by_key_overwrites_and_never_adds(spark):
    df = spark.createDataFrame([("A", "B", 0), ("A", "C", None), ("D", "E", 1)], "d string, n string, w int")
    patches = spark.createDataFrame([("A", "C", 1), ("X", "Y", 0)], "d string, n string, w int")
    got = sorted((r.d, r.n, r.w) for r in R.patch_by_key(df, patches, ["d", "n"], ["w"]).collect())
    assert got == [("A", "B", 0), ("A", "C", 1), ("D", "E", 1)]


def test_patches_do_not_move_the_rows(spark, tmp_path):
    spark.range(50).selectExpr("cast(id as string) as d", "1 as w").write.parquet(f"{tmp_path}/rows")
    patches = R.literal_table(spark, [("7", 0)], "d string, w int")
    patched = R.patch_by_key(spark.read.parquet(f"{tmp_path}/rows"), patches, ["d"], ["w"])
    plan = patched._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan
    assert patched.where("w = 0").count() == 1 and patched.count() == 50


def test_resolve_names_single_match_only(spark):
    # Names and patterns made up for the test.
    dictionary = spark.createDataFrame(
        [("AAA", "^alpha"), ("BBB", "beta"), ("CCC", "beta land"), ("DDD", None)],
        "iso3c string, name_regex string",
    )
    df = spark.createDataFrame([("Alpha Republic",), ("Beta Land",), ("beta",), ("gamma",), (None,)], "name string")
    out = R.resolve_names(df, "name", dictionary, "code", overrides=[("gamma", "GGG")], count_col="n")
    got = {r.name: (r.code, r.n) for r in out.collect()}
    assert got["Alpha Republic"] == ("AAA", 1)
    assert got["Beta Land"] == (None, 2)
    assert got["beta"] == ("BBB", 1)
    assert got["gamma"][0] == "GGG"
    assert got[None][0] is None


def test_names_meet_every_pattern_that_matches(spark, sf001):
    """Same codes and counts as trying every pattern on every name; the added patterns and names are made up."""
    patterns = [r"un(ited)?.?stat|\busa\b", r"^(?!.*(north|dem(oc)?)).*korea", r"c[oô]te.d|ivory", r"\x41lpha", r"(?:al)+and", "ni+ger", "abcd*", r"abc\.x", "o", "", "(?s)mali", "MALI", "[a[b]]c", r"\Qa.b\E"]
    dictionary = spark.read.parquet(f"{sf001}/countries.parquet").select("iso3c", "name", "name_regex")
    made_up = spark.createDataFrame([(f"P{i}", None, p) for i, p in enumerate(patterns)] + [("P0", None, patterns[0])], dictionary.schema)
    dictionary = dictionary.unionByName(made_up)
    extra = ["", "o", "US", "unstated", "NIIGER", "Niger", "ab", "abc", "ABC.X", "Åland", "Aland", "Mali", "Côte d'Ivoire", "South Korea", "Korea (Democratic)", "alpha", "ac", "a.b", None]
    names = dictionary.select("name").unionByName(spark.createDataFrame([(n,) for n in extra], "name string")).distinct()
    tried = names.crossJoin(dictionary.select("iso3c", "name_regex")).where("name rlike concat('(?i)', name_regex)")
    expected = {r["name"]: (r["n"], r["code"] if r["n"] == 1 else None) for r in tried.groupBy("name").agg(F.count("*").alias("n"), F.min("iso3c").alias("code")).collect()}
    found = R.resolve_names(names, "name", dictionary, "code", count_col="n").collect()
    assert {r["name"]: (r["n"], r["code"]) for r in found if r["n"]} == expected
    keys = dictionary.where("name_regex IS NOT NULL AND iso3c NOT LIKE 'P%'").select(R.required_letters("name_regex").alias("k"))
    assert keys.where("array_contains(k, '')").count() <= 5


def test_set_changes_against_brute_force(spark):
    rnd = random.Random(3)
    snapshots, items, sets = [], [], {}
    for series in ("s1", "s2"):
        for j in range(6):
            page = len(snapshots) + 1
            at = dt.datetime(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 3))
            snapshots.append((series, page, at))
            sets[page] = {rnd.choice("abcdef") for _ in range(rnd.randint(0, 4))}
            items += [(page, it) for it in sets[page]]
    snap_df = spark.createDataFrame(snapshots, "series string, page_id long, fetched_at timestamp")
    item_df = spark.createDataFrame(items, "page_id long, item string")
    got = sorted((r.page_id, r.item, r.change) for r in set_changes(snap_df, item_df).collect())
    want = []
    for series in ("s1", "s2"):
        ordered = sorted((s for s in snapshots if s[0] == series), key=lambda s: (s[2], s[1]))
        for prev, cur in zip(ordered, ordered[1:]):
            a, b = sets[prev[1]], sets[cur[1]]
            want += [(cur[1], it, "added") for it in b - a] + [(cur[1], it, "removed") for it in a - b]
    assert got == sorted(want)


def _one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("o")).collect()[0].o


def test_text_functions(spark):
    assert _one(spark, T.extract_year, "visa_statistics_2019.xlsx") == 2019
    assert _one(spark, T.extract_year, "no year") is None
    assert _one(spark, T.title_case, "GUINEA-BISSAU") == "Guinea-Bissau"
    assert _one(spark, T.strip_brackets, "France [a]  (metropolitan) ") == "France"
    assert _one(spark, T.parse_day_month_year, "1 May 2004") == dt.date(2004, 5, 1)
    assert _one(spark, T.parse_day_month_year, "19 Dec 1996") == dt.date(1996, 12, 19)
    assert _one(spark, T.parse_day_month_year, "31 February 2004") is None
    assert _one(spark, lambda c: T.replace_first_token(c, "D", "DEU"), "D and D") == "DEU and D"
    assert _one(spark, lambda c: T.replace_first_token(c, "D", "DEU"), "DD") == "DD"
    assert _one(spark, T.visa_line, "Visa is required.\nPassport required.") == "Visa is required."
    assert _one(spark, T.passport_line, "Visa is required.\nPassport required.") == "Passport required."
    assert _one(spark, T.visa_line, "no newline") is None
    assert _one(spark, T.passport_line, "no newline") is None
    assert _one(spark, T.plain_number, "1,234") is None
    assert _one(spark, T.plain_number, "0.25") == 0.25
    assert _one(spark, T.plain_number, "n/a") is None


def test_classify_waiver_order(spark):
    cases = {
        "Visa is required.": 0,
        "Es ist ein Visum erforderlich": 0,
        "Visa may be obtained on arrival": 0,
        "Visa is not required.": 1,
        "Visa is not required. Visa is required for stays over 90 days.": 0,
        "visa is required": None,
        None: None,
    }
    for text, want in cases.items():
        assert _one(spark, T.classify_waiver, text) == want, text


def test_rate_band_edges(spark):
    cases = {0.0: 1, 0.0999: 1, 0.1: 2, 0.2: 3, 0.3: 4, 0.4: 5, 0.5: 6, 0.9: 6, None: None}
    for x, want in cases.items():
        assert _one(spark, T.rate_band, x, "double") == want, x
