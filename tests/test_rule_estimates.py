"""Estimated visa rules: which pairs, how good, and that a pair's own rule stays out."""

from __future__ import annotations

import pytest

from visalytics import jobs
from visalytics.plans.estimates import missing_rule_estimates
from visalytics.plans.pipeline import Pipeline

RULES = "destination_iso3 string, nationality_iso3 string, waiver int"
# Made-up rules; Q is no country, and one rule has no nationality.
MADE_UP = [("A", "B", 1), ("B", "A", 1), ("A", "C", 0), ("C", "A", 0), ("B", "C", 1), ("C", "B", 1), ("EU", "A", 1), ("A", "EU", None), ("C", "Q", 1), ("D", None, 1), ("D", "A", 0)]


def estimates(spark, rules):
    countries = spark.createDataFrame([(c,) for c in "ABCDE"], "iso3c string")
    return {(r[0], r[1]): (r[2], r[3]) for r in missing_rule_estimates(spark.createDataFrame(rules, RULES), countries).collect()}


def test_pairs_and_their_own_rules(spark):
    found = estimates(spark, MADE_UP)
    assert set(found) == {(d, n) for d in ("A", "B", "C", "D", "EU") for n in ("A", "B", "C", "EU") if d != n}
    assert all(found.get((d, n), (w,))[0] == w for d, n, w in MADE_UP)
    assert all(0 < p < 1 for _, p in found.values())
    assert estimates(spark, MADE_UP[::-1]) == found
    for d, n, w in MADE_UP:
        if (d, n) in found and w is not None:
            for other in (None, 1 - w):
                changed = estimates(spark, [(d, n, other) if (a, b) == (d, n) else (a, b, v) for a, b, v in MADE_UP])
                assert changed[(d, n)][1] == pytest.approx(found[(d, n)][1], abs=1e-12)


def test_no_known_rule_gives_no_estimate(spark):
    assert estimates(spark, [("A", "B", None), ("B", "C", None)]) == {("A", "B"): (None, None), ("A", "C"): (None, None), ("B", "C"): (None, None)}
    assert estimates(spark, [("A", "B", 1)])[("A", "B")] == (1, 0.5)
    assert estimates(spark, []) == {}


def test_better_than_the_overall_share(spark, sf001):
    rows = [(r["waiver"], r["p_waiver"]) for r in jobs.missing_rule_estimates(spark, sf001).collect() if r["waiver"] is not None]
    share = sum(w for w, _ in rows) / len(rows)
    assert len(rows) > 5000
    assert sum((w - p) ** 2 for w, p in rows) < 0.95 * sum((w - share) ** 2 for w, _ in rows)
    known = Pipeline(spark, sf001).requirements().where("waiver IS NOT NULL")
    assert known.count() >= len(rows)
