"""Properties the jobs must keep: partitioning does not matter, patches are idempotent,
dissolving keeps area and centroid, degree totals balance, and the likelihood score
is the gradient of the log-likelihood."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from visalytics.operators import selection as M
from visalytics.operators.spatial import area_centroids
from visalytics.plans import maps as map_plans
from visalytics.plans import network as network_plans
from visalytics.plans import requirements as req_plans
from visalytics.plans.pipeline import Pipeline


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.fixture(scope="module")
def pipeline(spark, data_root):
    return Pipeline(spark, f"{data_root}/odd")


def test_dyads_do_not_depend_on_partitioning(pipeline):
    classified, members = pipeline.classified(), pipeline.members()
    base = _rows(req_plans.requirement_dyads(classified, members))
    for n in (1, 7):
        assert _rows(req_plans.requirement_dyads(classified.repartition(n), members)) == base
    assert _rows(req_plans.current_requirements(classified.repartition(5, "notice_id"), members)) == _rows(
        req_plans.current_requirements(classified, members)
    )


def test_patches_are_idempotent_and_keep_rows(pipeline):
    rows = req_plans.drop_excluded(pipeline.classified())
    once = req_plans.apply_dyad_patches(rows)
    twice = req_plans.apply_dyad_patches(once)
    assert once.count() == rows.count()
    assert _rows(once) == _rows(twice)


def test_dissolve_keeps_area_and_centroid(pipeline):
    shapes, units = pipeline.tables.map_shapes, pipeline.map_units()
    dissolved = map_plans.dissolved_map_units(shapes, units).where("variant = 'waiver_map'")
    before = {
        r.unit: (r.area, r.x, r.y)
        for r in area_centroids(map_plans.unit_shapes(shapes, units.where("variant = 'waiver_map'")), ["unit"]).collect()
    }
    after = {
        r.unit: (r.area, r.x, r.y)
        for r in area_centroids(dissolved.select("unit", "geometry"), ["unit"]).collect()
    }
    assert after.keys() == before.keys()
    for unit, (area, x, y) in before.items():
        a2, x2, y2 = after[unit]
        assert a2 == pytest.approx(area, rel=1e-9, abs=1e-9), unit
        if area:
            assert (x2, y2) == pytest.approx((x, y), rel=1e-7, abs=1e-7), unit


def test_degree_totals_balance_on_a_complete_graph(spark):
    codes = ["AAA", "BBB", "CCC", "DDD", "EEE"]
    rnd = np.random.default_rng(4)
    rows = [(d, n, int(rnd.integers(0, 2))) for d, n in itertools.permutations(codes, 2)]
    reqs = spark.createDataFrame(rows, "destination_iso3 string, nationality_iso3 string, waiver int")
    deg = network_plans.waiver_degree_table(reqs).agg(F.sum("outdegree").alias("o"), F.sum("indegree").alias("i")).first()
    assert deg.o == deg.i == sum(w for _, _, w in rows)


def test_tobit_score_is_the_gradient():
    rng = np.random.default_rng(2)
    n = 60
    part = {
        "s": rng.integers(0, 2, n),
        "z_s": rng.normal(size=n),
        "x_s": rng.normal(size=n),
        "y": rng.normal(size=n),
    }
    theta = np.array([0.2, -0.5, 0.1, 0.3, np.log(0.8), 0.4])
    _, score = M._tobit_ll_score(part, theta)
    h = 1e-6
    numeric = []
    for j in range(6):
        up, down = theta.copy(), theta.copy()
        up[j] += h
        down[j] -= h
        numeric.append((M._tobit_ll_score(part, up)[0] - M._tobit_ll_score(part, down)[0]) / (2 * h))
    assert score == pytest.approx(np.array(numeric), rel=1e-5, abs=1e-6)


def test_staged_requirements_equal_the_direct_plan(pipeline):
    direct = req_plans.current_requirements(pipeline.classified(), pipeline.members())
    assert _rows(pipeline.requirements()) == _rows(direct)


def test_passport_rank_brute_force(spark):
    # Requirement rows made up for the test: ties, NULL waivers and a NULL nationality.
    rows = [
        ("D1", "AAA", 1), ("D2", "AAA", 1), ("D3", "AAA", 0),
        ("D1", "BBB", 1), ("D2", "BBB", 1), ("D3", "BBB", None),
        ("D1", "CCC", 0), ("D2", "CCC", None),
        ("D1", "DDD", 1),
        ("D1", None, 1),
    ]
    reqs = spark.createDataFrame(rows, "destination_iso3 string, nationality_iso3 string, waiver int")
    got = {r.nationality_iso3: (r.visa_free, r.listed, r.unknown, r.rank) for r in network_plans.passport_rank(reqs).collect()}
    free = {n: sum(1 for _, m, w in rows if m == n and w == 1) for n in ("AAA", "BBB", "CCC", "DDD")}
    want = {
        n: (
            free[n],
            sum(1 for _, m, _ in rows if m == n),
            sum(1 for _, m, w in rows if m == n and w is None),
            1 + sum(1 for v in free.values() if v > free[n]),
        )
        for n in free
    }
    assert got == want
