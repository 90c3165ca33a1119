"""Borders and the monthly waiver network, against plain Python versions."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date

import pytest

from visalytics import jobs
from visalytics.operators.spatial import shared_borders
from visalytics.plans.pipeline import Pipeline


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_land_borders(spark, data_root, name):
    folder = f"{data_root}/{name}"
    p = Pipeline(spark, folder)
    shapes = {row["name"]: row["geometry"] for row in p.tables.map_shapes.collect()}
    holders = defaultdict(set)
    for row in p.map_units().where("variant = 'waiver_map'").collect():
        for ring in (ring for polygon in shapes[row["name"]] for ring in polygon):
            for a, b in zip(ring, ring[1:]):
                holders[frozenset([tuple(a), tuple(b)])].add(row["unit"])
    lengths = defaultdict(float)
    for edge, units in holders.items():
        if len(edge) == 2:
            for pair in ((a, b) for a in units for b in units if a < b):
                lengths[pair] += math.dist(*edge)
    rules = {(row["destination_iso3"], row["nationality_iso3"]): row["waiver"] for row in p.requirements().collect()}
    found = jobs.land_border_rules(spark, folder).collect()
    assert {(row["unit_a"], row["unit_b"]): pytest.approx(row["border_length"]) for row in found} == lengths
    assert all((row["a_waives_b"], row["b_waives_a"]) == (rules.get((row["unit_a"], row["unit_b"])), rules.get((row["unit_b"], row["unit_a"]))) for row in found)


def test_corners_are_no_borders(spark):
    """Made-up unit squares: two side by side, one that touches a corner only, in mixed directions."""
    square = lambda x, y, step=1: [[[(x, y), (x + 1.0, y), (x + 1.0, y + 1.0), (x, y + 1.0), (x, y)][::step]]]
    frame = spark.createDataFrame([("A", square(0.0, 0.0)), ("B", square(1.0, 0.0, -1)), ("C", square(2.0, 1.0))], "unit string, geometry array<array<array<struct<x:double,y:double>>>>")
    assert [tuple(row) for row in shared_borders(frame, "unit").collect()] == [("A", "B", 1.0)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_network_by_month(spark, data_root, name):
    folder = f"{data_root}/{name}"
    p = Pipeline(spark, folder)
    months = sorted({row[0].date().replace(day=1) for row in p.classified().select("crawled_at").collect()})
    found = {row["month"]: row for row in jobs.waiver_network_by_month(spark, folder).collect()}
    assert sorted(found) == months
    last, seen = {}, None
    for month in sorted({*months[:2], *months[-2:]}):
        after = date(month.year + month.month // 12, month.month % 12 + 1, 1)
        rules = {(d, n): w for d, n, w in p.requirements_as_of(f"{after} 00:00:00").select("destination_iso3", "nationality_iso3", "waiver").collect() if None not in (d, n, w) and d != n}
        row = found[month]
        waivers = [pair for pair, w in rules.items() if w]
        assert (row["pairs"], row["waivers"], row["reciprocated"]) == (len(rules), len(waivers), sum(rules.get((n, d)) == 1 for d, n in waivers))
        if month == months[0] or seen == months[months.index(month) - 1]:
            assert (row["opened"], row["closed"]) == tuple(sum(last.get(pair) == 1 - w == was for pair, w in rules.items()) for was in (0, 1))
        by_nationality = defaultdict(list)
        for (_, n), w in rules.items():
            by_nationality[n].append(w)
        shares = [sum(w) / len(w) for w in by_nationality.values()]
        apart = sum(abs(a - b) for a in shares for b in shares) / len(shares) ** 2 if shares else 0
        assert row["gini"] == (pytest.approx(apart / (2 * sum(shares) / len(shares))) if waivers else None)
        last, seen = rules, month
