"""Least squares with a constant per unit and a constant per period.

Unit constants are removed by taking each unit's means away, so any number of
units costs one aggregation.  What is left, the few periods and regressors, is
solved from sums of products: one small matrix reaches the caller.  A second
pass sums the residuals of each unit for standard errors clustered by unit.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of a regressor's variation that must be left for its effect to count as determined.
LEAST_SHARE = 1e-10


class Fit(NamedTuple):
    estimate: list[float] | None
    std_error: list[float] | None
    n: int
    units: int


def _combine(columns: Sequence[str], weights: Sequence[float]) -> Column:
    return reduce(add, [F.col(c) * F.lit(float(w)) for c, w in zip(columns, weights)])


def fit_fixed_effects(rows: DataFrame, unit: str, period: str, periods: Sequence, outcome: str, regressors: Sequence[str]) -> Fit:
    """Effect of each regressor on ``outcome``, apart from lasting unit differences and common shifts.

    ``rows`` must hold no NULL; repeated rows count as often as they occur.
    ``periods`` lists the values that ``period`` can take.  If the rows do not
    determine all effects, there are neither estimates nor standard errors.
    """
    marks = {f"p{i}": (F.col(period) == p).cast("double") for i, p in enumerate(periods)}
    values = {f"x{i}": F.col(c).cast("double") for i, c in enumerate(regressors)} | {"y": F.col(outcome).cast("double")}
    names, n_marks = [*marks, *values], len(marks)
    plain = rows.select(F.col(unit).alias("unit"), *[c.alias(name) for name, c in (marks | values).items()])
    means = plain.groupBy("unit").agg(*[F.avg(name).alias(f"mean_{name}") for name in names])
    centred = plain.join(means, "unit").select("unit", *[(F.col(name) - F.col(f"mean_{name}")).alias(name) for name in names], *[F.col(name).alias(f"raw_{name}") for name in values])

    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]
    sizes = [F.sum(F.col(f"raw_{name}") ** 2) for name in values]
    n, units, *sums = centred.agg(F.count(F.lit(1)), F.countDistinct("unit"), *products, *sizes).first()
    if not n:
        return Fit(None, None, 0, 0)
    moments = np.zeros((len(names), len(names)))
    moments[np.triu_indices(len(names))] = sums[: len(products)]
    moments += np.triu(moments, 1).T

    # Take the period constants out of the regressors and the outcome.
    shifts = np.linalg.pinv(moments[:n_marks, :n_marks], rcond=1e-10, hermitian=True) @ moments[:n_marks, n_marks:]
    left = moments[n_marks:, n_marks:] - moments[n_marks:, :n_marks] @ shifts
    xx, xy = left[:-1, :-1], left[:-1, -1]
    spread, varied = np.diag(xx), np.diag(moments)[n_marks:-1]
    if not (np.all(varied > 1e-20 * np.array(sums[len(products) : -1])) and np.all(spread > LEAST_SHARE * varied)):
        return Fit(None, None, n, units)
    scale = np.sqrt(spread)
    if not np.linalg.eigvalsh(xx / np.outer(scale, scale))[0] > LEAST_SHARE:
        return Fit(None, None, n, units)
    inverse = np.linalg.inv(xx / np.outer(scale, scale)) / np.outer(scale, scale)
    effects = inverse @ xy

    remains = [_combine(names, [*-shifts[:, i], *np.eye(len(values))[i]]) for i in range(len(values))]
    residual = remains[-1] - reduce(add, [r * F.lit(float(b)) for r, b in zip(remains, effects)])
    k = len(regressors)
    scores = centred.groupBy("unit").agg(*[F.sum(r * residual).alias(f"s{i}") for i, r in enumerate(remains[:-1])])
    meat = np.array(scores.agg(*[F.sum(F.col(f"s{i}") * F.col(f"s{j}")) for i in range(k) for j in range(k)]).first(), float).reshape(k, k)
    errors = np.sqrt(np.diag(inverse @ meat @ inverse))
    return Fit([float(b) for b in effects], [float(e) for e in errors], n, units)
