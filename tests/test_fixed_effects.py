"""Unit and period constants against a least-squares fit with a column for every constant."""

from __future__ import annotations

import numpy as np
import pytest

from visalytics.operators.fixed_effects import fit_fixed_effects
from visalytics.plans.model import rejection_fixed_effects

SCHEMA = "u string, t int, y double, a double, b double"


def _fit(spark, rows):
    return fit_fixed_effects(spark.createDataFrame(rows, SCHEMA), "u", "t", range(2015, 2021), "y", ["a", "b"])


def _with_all_constants(rows):
    """Estimates and clustered errors from the whole matrix of constants and regressors."""
    units, years = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    constants = np.array([[r[0] == u for u in units] + [r[1] == t for t in years] for r in rows], float)
    y, x = np.array([r[2] for r in rows]), np.array([r[3:] for r in rows])
    remains = lambda v: v - constants @ np.linalg.lstsq(constants, v, rcond=None)[0]
    x, y = remains(x), remains(y)
    effects = np.linalg.lstsq(x, y, rcond=None)[0]
    scores = np.array([x[[r[0] == u for r in rows]].T @ (y - x @ effects)[[r[0] == u for r in rows]] for u in units])
    inverse = np.linalg.inv(x.T @ x)
    return effects, np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse))


def test_equals_the_fit_with_every_constant(spark):
    """Unbalanced panel with a missing year, repeated rows, a unit seen once and values of very different size."""
    rng = np.random.default_rng(5)
    rows = []
    for unit in "ABCDEFGH":
        for year in (2015, 2016, 2018, 2019, 2020):
            if rng.random() < 0.75:
                a, b = float(rng.integers(-10, 10)), float(rng.lognormal(9, 1))
                rows.append((unit, year, ord(unit) / 100 + (year - 2015) * 0.03 + 0.01 * a - 2e-6 * b + rng.normal(0, 0.05), a, b))
    rows += [rows[0], rows[0], ("Z", 2018, 0.9, 3.0, 100.0)]
    fit = _fit(spark, rows)
    effects, errors = _with_all_constants(rows)
    assert fit.estimate == pytest.approx(effects, rel=1e-7)
    assert fit.std_error == pytest.approx(errors, rel=1e-7)
    assert (fit.n, fit.units) == (len(rows), len({r[0] for r in rows}))


@pytest.mark.parametrize(
    "b",
    [lambda unit, year: unit * 12345.678, lambda unit, year: year * 1000.1, lambda unit, year: unit * 10.5 + year * 3.3, lambda unit, year: 7.0 * ((unit * year) % 5) + year],
    ids=["fixed in a unit", "same for all units", "sum of both", "follows the other regressor"],
)
def test_effects_that_the_rows_do_not_determine(spark, b):
    rows = [(str(u), t, float((u * t) % 7), float((u * t) % 5), b(u, t)) for u in range(6) for t in range(2015, 2021)]
    assert _fit(spark, rows) == (None, None, 36, 6)


def test_no_rows(spark):
    assert _fit(spark, []) == (None, None, 0, 0)
    frame = spark.createDataFrame([], "country_iso3 string, year int, rejection_rate double, polity2 int, gdp_pp_pc double, selected int")
    assert {tuple(r) for r in rejection_fixed_effects(spark, frame).collect()} == {("polity2", None, None, 0, 0), ("gdp_pp_pc", None, None, 0, 0)}
