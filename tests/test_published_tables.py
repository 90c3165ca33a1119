"""Tables published together, the exported waiver network, answers to rule changes, and the fitted selection model."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from visalytics import jobs
from visalytics.operators import selection
from visalytics.operators.ordered import next_later, sort_rows
from visalytics.plans import model, notices, requirements
from visalytics.plans.pipeline import STUDY_INPUTS, InvalidTables, Pipeline, check_study_tables
from visalytics.sources.snapshots import Snapshots


def _rows(df):
    return sorted(repr(tuple(row)) for row in df.collect())


@pytest.fixture
def folder(spark, sf001, tmp_path):
    """A copy of the small tables, to which new data can be added."""
    for name in STUDY_INPUTS:
        spark.read.parquet(f"{sf001}/{name}.parquet").coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_readers_see_one_version(spark, tmp_path):
    """A stop between two tables, or a failed check, leaves both old tables in force."""
    tables = Snapshots(spark, str(tmp_path))
    assert tables.current() is None

    def build(number, fail=False):
        def run(write):
            write("a", spark.range(number).toDF("x"))
            if fail:
                raise KeyboardInterrupt
            write("b", spark.range(number).select((F.col("id") % 2).alias("half"), "id"), ("half",))

        return run

    def refuse(read):
        assert read("a").count() == read("b").count() == 3
        raise InvalidTables("no")

    tables.publish("one", build(2), lambda read: None)
    with pytest.raises(KeyboardInterrupt):
        tables.publish("two", build(3, fail=True), lambda read: None)
    with pytest.raises(InvalidTables):
        tables.publish("three", build(3), refuse)
    old = tables.current()
    assert old["key"] == "one" and (tables.read(old, "a").count(), tables.read(old, "b").columns) == (2, ["half", "id"])
    tables.publish("four", build(5), lambda read: None)
    new = tables.current()
    assert (tables.read(new, "a").count(), tables.read(new, "b").count(), tables.read(old, "b").count()) == (5, 5, 2)


def test_publishing_reads_the_notices_classified_before(spark, folder, monkeypatch):
    """Copies are taken out of the notices once a run, whichever table asks first."""
    calls = []
    classify = notices.classify_notices
    monkeypatch.setattr(notices, "classify_notices", lambda rows: calls.append(1) or classify(rows))
    p = Pipeline(spark, folder)
    assert p.requirement_dyads().count() > 0
    assert len(calls) == 1
    assert _rows(p.requirements()) == _rows(requirements.current_requirements(classify(p.tables.notices), p.members()))


def test_published_tables_follow_the_input(spark, folder):
    first = {row["table_name"]: row for row in jobs.publish_study_tables(spark, folder).collect()}
    p = Pipeline(spark, folder)
    assert [first[name]["rows"] for name in ("membership", "rejections", "requirements")] == [p.membership().count(), p.rejection_panel().count(), p.requirements().count()]
    pairs = p.requirements().toPandas()
    codes = {c for c in [*pairs.destination_iso3, *pairs.nationality_iso3] if c is not None}
    assert (first["requirements"]["countries"], first["requirements"]["unresolved"]) == (len(codes), int((pairs.destination_iso3.isna() | pairs.nationality_iso3.isna()).sum()))

    commit = p.study_snapshots().current()
    assert _rows(jobs.publish_study_tables(spark, folder)) == sorted(repr(tuple(row)) for row in first.values())
    assert p.study_snapshots().current() == commit

    # A made-up notice for a pair of codes that no page has.
    notice = spark.read.parquet(f"{folder}/notices.parquet").where("size(requirement) = 1 and requirement[0] is not null").limit(1)
    notice.withColumns({"notice_id": F.lit(-5).cast("long"), "destination_iso3": F.lit("QQQ"), "nationality_iso3": F.lit("QQR")}).write.mode("append").parquet(f"{folder}/notices.parquet")
    second = {row["table_name"]: row for row in jobs.publish_study_tables(spark, folder).collect()}
    assert (second["requirements"]["rows"], second["requirements"]["countries"]) == (first["requirements"]["rows"] + 1, first["requirements"]["countries"] + 2)
    assert p.requirements().count() == first["requirements"]["rows"], "a reader keeps the version that it began with"


def test_invalid_tables_are_refused(spark):
    members = spark.createDataFrame([("FRA",)], "iso3_state string")
    panel = lambda code: spark.createDataFrame([(code,)], "country_iso3 string")
    pairs = lambda *rows: spark.createDataFrame(rows, "destination_iso3 string, nationality_iso3 string")
    check_study_tables(members, panel(None), pairs(("EU", None), ("USA", "EU"), ("USA", None)))
    for rejections, requirements in [(panel("FRA"), pairs(("USA", "EU"))), (panel("USA"), pairs(("FRA", "USA"))), (panel("USA"), pairs(("USA", "FRA"))), (panel("USA"), pairs(("EU", None), ("EU", None)))]:
        with pytest.raises(InvalidTables):
            check_study_tables(members, rejections, requirements)


def test_numbers_follow_code_points(spark):
    names = [chr(c) + str(k) for c in (0x41, 0x61, 0xE9, 0x4E00, 0x1F600) for k in range(80)] + [None, ""]
    random.Random(1).shuffle(names)
    frame = spark.createDataFrame([(name,) for name in names], "name string").repartition(7)
    numbered = sort_rows(frame, ["name"], "no").collect()
    assert [row["no"] for row in numbered] == list(range(1, len(names) + 1))
    assert [row["name"] for row in numbered] == [None, *sorted(filter(lambda n: n is not None, names))]
    assert sort_rows(frame.where("false"), ["name"], "no").count() == 0


def test_exported_network(spark, sf001):
    exported = jobs.waiver_network_export(spark, sf001).collect()
    vertices = {row["name"]: row for row in jobs.map_unit_centroids(spark, sf001).collect()}
    assert [(row["vertex_no"], row["name"]) for row in exported] == list(enumerate(sorted(vertices), 1))
    assert all((row["x"], row["y"]) == (vertices[row["name"]]["x"], vertices[row["name"]]["y"]) for row in exported)
    edges = [(d, n) for d, n, w in Pipeline(spark, sf001).requirements().select("destination_iso3", "nationality_iso3", "waiver").collect() if w == 1 and "TUV" not in (d, n) and d in vertices and n in vertices]
    assert {row["name"]: (row["out_edges"], row["in_edges"]) for row in exported} == {v: (sum(d == v for d, _ in edges), sum(n == v for _, n in edges)) for v in vertices}


def test_next_later(spark):
    """Against a search through all pairs: ties, missing answers, a key with most rows, and times before 1970."""
    draw = random.Random(4)
    rows = [(k, draw.choice(["a", "a", "a", "b", None]), draw.choice(["a", "a", "b"]), datetime(1969, 12, 20) + timedelta(hours=12 * draw.randrange(60), microseconds=draw.randrange(2))) for k in range(300)]
    frame = spark.createDataFrame(rows, "id long, x string, y string, t timestamp_ntz")
    found = next_later(frame, frame, {"x": "y", "y": "x"}, ("t", "t"), "id", {"id": "next_id", "t": "next_t"})
    expected = set()
    for k, x, y, t in rows:
        later = min(((t2, k2) for k2, x2, y2, t2 in rows if x == y2 and y == x2 and None not in (x, y) and t2 > t), default=(None, None))
        expected.add((k, x, y, t, later[1], later[0]))
    assert set(map(tuple, found.collect())) == expected


# Made-up countries: regime score, requirement, income and rejection rate with two local maxima of the likelihood.
SELECTED = [1, 1, 0, 0, 0, 1, 1, 1, 1, 1, 1, 0, 1, 0, 0, 0, 0, 1, 1, 1, 1, 0, 1, 1, 0, 1, 1, 0, 1, 1, 1]
REGIME = [-1.16, 1.7, 1.1, -0.28, -1.77, 1.36, -0.01, 1.54, -0.23, 0.24, -0.42, 0.21, 0.17, -2.08, 0.17, -1.07, -0.0, 0.05, 0.42, -1.3, 2.25, 0.48, -0.05, -0.25, -0.51, 0.02, -0.66, -0.39, -0.24, 1.06, 0.47]
INCOME = [-0.21, 1.08, -0.27, -2.43, -0.49, -0.47, -0.16, 1.24, -1.02, 0.25, 0.48, 0.16, 0.1, -0.48, -0.39, -0.93, 0.44, 0.53, -0.4, -0.64, 0.69, 0.82, 0.14, 1.65, -1.54, -0.41, -0.49, -0.6, -0.34, 1.16, -1.71]
RATE = [-1.43, 2.1, 3.02, -1.57, 2.32, 1.51, 0.08, 2.68, 0.54, -0.41, -0.09, 1.98, 2.41, 0.73, 1.72, 1.01, 0.94, 0.87, 0.92, -1.29, 1.58, 2.62, 0.71, 1.66, 0.64, -0.24, -0.3, 3.15, 0.19, 1.92, 0.42]


def _frame(spark, selected=SELECTED):
    rows = [(f"C{k}", None if k % 2 else "R", s, z, x, y) for k, (s, z, x, y) in enumerate(zip(selected, REGIME, INCOME, RATE))]
    return spark.createDataFrame(rows, "country_iso3 string, region string, selected int, polity2 double, gdp_pp_pc double, rejection_rate double")


def log_likelihood(g0, g1, b0, b1, sigma, rho) -> float:
    cdf = lambda v: max(0.5 * math.erfc(-v / math.sqrt(2)), 1e-300)
    total = 0.0
    for s, z, x, y in zip(SELECTED, REGIME, INCOME, RATE):
        a, u = g0 + g1 * z, (y - b0 - b1 * x) / sigma
        total += math.log(cdf((a + rho * u) / math.sqrt(1 - rho * rho))) - u * u / 2 - math.log(sigma * math.sqrt(2 * math.pi)) if s else math.log(cdf(-a))
    return total


def test_fit_finds_the_higher_of_two_maxima(spark):
    fit = {row["term"]: row for row in model.selection_model_fit(spark, _frame(spark)).collect()}
    point = [fit[term]["estimate"] for term in model.TOBIT_TERMS]
    assert all(row["converged"] for row in fit.values()) and fit["log_likelihood"]["estimate"] == pytest.approx(log_likelihood(*point), abs=1e-5)
    assert fit["rho"]["estimate"] < -0.5 and log_likelihood(*point) > -42.6
    near = np.random.default_rng(0).normal(0, 0.02, (200, 6))
    assert all(log_likelihood(*np.clip(point + step, [-9, -9, -9, -9, 0.01, -0.999], [9, 9, 9, 9, 9, 0.999])) <= log_likelihood(*point) + 1e-6 for step in near)

    # From the other side alone, the search ends at the lower maximum.
    rows, moments = selection.prepare(_frame(spark).withColumn("g", F.lit(0)), "g", "selected", "polity2", "rejection_rate", "gdp_pp_pc")
    assert selection.fit_tobit2(rows, "g", moments, {0: [0.3, 0.5, 0.5, 0.7, 0.2, 1.7]})[0]["ll"] < -47


def test_expected_rates(spark):
    frame = _frame(spark)
    fit = model.selection_model_fit(spark, frame)
    g0, g1, b0, b1, sigma, rho = (dict(fit.select("term", "estimate").collect())[term] for term in model.TOBIT_TERMS)
    for row in model.expected_rejection_rates(frame, fit).join(frame.select("country_iso3", "polity2", "gdp_pp_pc"), "country_iso3").collect():
        a = g0 + g1 * row["polity2"]
        density, below = math.exp(-a * a / 2) / math.sqrt(2 * math.pi), 0.5 * math.erfc(-a / math.sqrt(2))
        error = density / below if row["selected"] else -density / (1 - below)
        assert row["p_required"] == pytest.approx(below, rel=1e-6)
        assert row["expected_rate"] == pytest.approx(b0 + b1 * row["gdp_pp_pc"] + rho * sigma * error, rel=1e-6)
        assert row["ratio"] == (pytest.approx(row["rejection_rate"] / row["expected_rate"]) if row["selected"] else None)
    failed = model.expected_rejection_rates(frame, fit.withColumn("converged", F.lit(False))).collect()
    assert len(failed) == len(RATE) and {(row["p_required"], row["expected_rate"], row["ratio"]) for row in failed} == {(None, None, None)}
    with pytest.raises(selection.FitError):
        model.selection_model_fit(spark, _frame(spark, [1] * len(RATE)))
