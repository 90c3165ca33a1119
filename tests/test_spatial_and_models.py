"""Spatial operators and model fits against brute-force numpy versions on built rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from visalytics.functions.stats import mills_array
from visalytics.operators import selection as M
from visalytics.operators.spatial import GEOMETRY, area_centroids, dissolve


def _ring(*pts):
    closed = list(pts) + [pts[0]]
    return [{"x": float(x), "y": float(y)} for x, y in closed]


def _square(x0, y0, size=1.0, clockwise=False):
    pts = [(x0, y0), (x0 + size, y0), (x0 + size, y0 + size), (x0, y0 + size)]
    return _ring(*(reversed(pts) if clockwise else pts))


def _shoelace(points):
    a = cx = cy = 0.0
    for p, q in zip(points, points[1:]):
        c = p[0] * q[1] - q[0] * p[1]
        a += c
        cx += (p[0] + q[0]) * c
        cy += (p[1] + q[1]) * c
    return a / 2, cx / (3 * a), cy / (3 * a)


@pytest.fixture()
def shapes(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("unit", T.StringType()), T.StructField("geometry", GEOMETRY)])
    rows = [
        # two unit squares side by side, one given clockwise, in two features of unit A
        ("A", [[_square(0, 0)]]),
        ("A", [[_square(1, 0, clockwise=True)]]),
        # a 4x4 square with a 2x2 hole, and a separate triangle, in unit B
        ("B", [[_square(10, 0, 4), _square(11, 1, 2, clockwise=True)], [_ring((20, 0), (22, 0), (20, 3))]]),
        # an empty feature and a degenerate ring
        ("C", []),
        ("C", [[_ring((5, 5), (6, 6))]]),
    ]
    return spark.createDataFrame(rows, schema)


def test_area_centroids_match_shoelace(shapes):
    got = {r.unit: (r.area, r.x, r.y) for r in area_centroids(shapes, ["unit"]).collect()}
    assert got["A"][0] == pytest.approx(2.0)
    assert got["A"][1:] == pytest.approx((1.0, 0.5))
    outer, hole = _shoelace([(10, 0), (14, 0), (14, 4), (10, 4), (10, 0)]), _shoelace(
        [(11, 1), (13, 1), (13, 3), (11, 3), (11, 1)]
    )
    tri = _shoelace([(20, 0), (22, 0), (20, 3), (20, 0)])
    area = outer[0] - hole[0] + tri[0]
    cx = (outer[0] * outer[1] - hole[0] * hole[1] + tri[0] * tri[1]) / area
    cy = (outer[0] * outer[2] - hole[0] * hole[2] + tri[0] * tri[2]) / area
    assert got["B"] == pytest.approx((area, cx, cy))
    assert "C" not in got or got["C"][1] is None


def test_dissolve_removes_inner_borders(shapes):
    got = {r.unit: r for r in dissolve(shapes.where("unit IN ('A', 'B')"), ["unit"]).collect()}
    a = got["A"]
    assert a.n_polygons == 1 and a.n_holes == 0
    assert a.area == pytest.approx(2.0)
    outline = [(p.x, p.y) for p in a.geometry[0][0]]
    edges = {frozenset(e) for e in zip(outline, outline[1:])}
    assert frozenset({(1.0, 0.0), (1.0, 1.0)}) not in edges, "the shared edge is gone"
    assert outline[0] == outline[-1]
    b = got["B"]
    assert b.n_polygons == 2 and b.n_holes == 1
    assert b.area == pytest.approx(16 - 4 + 3)


def _selection_rows(n=400, seed=11):
    rng = np.random.default_rng(seed)
    z = rng.normal(0, 5, n)
    x = rng.lognormal(8, 1, n)
    u = rng.normal(size=(n, 2)) @ np.linalg.cholesky(np.array([[1.0, 0.5], [0.5, 1.0]])).T
    s = (0.3 - 0.2 * z + u[:, 0] > 0).astype(int)
    y = 0.4 - 0.00001 * x + 0.1 * u[:, 1]
    return z, x, s, y


def _brute_probit(z, s):
    X = np.column_stack([np.ones_like(z), z])
    g = np.zeros(2)
    for _ in range(100):
        a = X @ g
        from math import erf

        cdf = np.array([0.5 * (1 + erf(v / math.sqrt(2))) for v in a])
        pdf = np.exp(-0.5 * a * a) / math.sqrt(2 * math.pi)
        w = np.where(s == 1, pdf / cdf, -pdf / (1 - cdf))
        grad = X.T @ w
        h = -(X.T * (w * (w + a))) @ X
        step = np.linalg.solve(h, -grad)
        g = g + step
        if np.max(np.abs(step)) < 1e-12:
            break
    return g


def test_probit_and_two_step_match_brute_force(spark):
    z, x, s, y = _selection_rows()
    # A few odd rows: a missing outcome on an unselected row is fine, a missing z drops the row.
    rows = [(1, int(si), float(zi), float(yi) if si else None, float(xi) if si else None) for si, zi, yi, xi in zip(s, z, y, x)]
    rows += [(1, 1, None, 0.2, 3000.0)]
    frame = spark.createDataFrame(rows, "g int, selected int, polity2 double, rejection_rate double, gdp_pp_pc double")
    prepared, moments = M.prepare(frame, "g", "selected", "polity2", "rejection_rate", "gdp_pp_pc")
    probit = M.fit_probit(prepared, "g", moments)[1]
    want = _brute_probit(z, s)
    assert probit["converged"]
    assert probit["gamma"] == pytest.approx(want, rel=1e-6, abs=1e-9)

    two = M.fit_two_step(prepared, "g", moments, {1: probit})[1]
    sel = s == 1
    lam = mills_array(np.column_stack([np.ones_like(z), z]) @ want)[sel]
    X = np.column_stack([np.ones(sel.sum()), x[sel], lam])
    beta = np.linalg.lstsq(X, y[sel], rcond=None)[0]
    assert two["beta"] == pytest.approx(beta[:2], rel=1e-5, abs=1e-12)
    assert two["beta_lambda"] == pytest.approx(beta[2], rel=1e-5)


def test_group_moments_per_group(spark):
    rows = [(g, 1, float(v), None, float(v) * 2) for g in (1, 2) for v in range(1, 6)]
    df = spark.createDataFrame(rows, "g int, s int, z double, y double, x double")
    m = M.group_moments(df.withColumn("s", F.lit(1)), "g", ["z", "x"])
    for g in (1, 2):
        assert m[g]["n"] == 5
        assert m[g]["m_z"] == pytest.approx(3.0)
        assert m[g]["sd_x"] == pytest.approx(np.std(np.arange(1, 6) * 2.0))
