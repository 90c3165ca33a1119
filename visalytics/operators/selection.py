"""Sample-selection models fitted by distributed sums.

The data never leave the executors: every iteration sends the current
parameters (one small literal map per parameter, keyed by group) and gets
back one row of parameter-sized sums per group.  Several independent fits
(e.g. one per year) run in the same passes, keyed by a group column.

Models (Heckman 1979; Toomet and Henningsen 2008):

* probit of ``s`` on ``z``: P(s = 1) = Φ(γ0 + γ1 z);
* two-step: OLS of ``y`` on (1, x, λ(a)) over selected rows, a = γ'z;
* Tobit-2 maximum likelihood: (γ, β, σ, ρ) jointly, with t = atanh ρ and
  b = a cosh t + u sinh t, u = (y - β'x)/σ, from the best of many values of ρ.

Regressors are standardised inside the fit (income enters unscaled) and the
estimates and their covariance are transformed back.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visalytics.functions import stats as _stats

# Ship the per-partition kernels (and the normal functions they use) with
# the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(_stats)

LOG_SQRT_2PI = 0.5 * math.log(2 * math.pi)
log_ndtr = _stats.log_ndtr_array
mills = _stats.mills_array


class FitError(ValueError):
    """The model cannot be fitted on this data."""


def _param_col(values: dict, group: Column) -> Column:
    """Per-group parameter as a column: a literal map from group to value."""
    items = []
    for k, v in values.items():
        items += [F.lit(k), F.lit(float(v))]
    return F.element_at(F.create_map(*items), group)


def group_moments(df: DataFrame, group: str, cols: Sequence[str], where: dict[str, Column] | None = None) -> dict:
    """Per group: n, n_selected and mean/sd of ``cols`` (over rows given in ``where``)."""
    where = where or {}
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("s")).alias("n_sel")]
    for c in cols:
        cond = where.get(c, F.lit(True))
        aggs += [
            F.avg(F.when(cond, F.col(c))).alias(f"m_{c}"),
            F.stddev_pop(F.when(cond, F.col(c))).alias(f"sd_{c}"),
        ]
    rows = df.groupBy(group).agg(*aggs).collect()
    out = {}
    for r in rows:
        d = r.asDict()
        for c in cols:
            if not d[f"sd_{c}"]:
                d[f"sd_{c}"] = 1.0
            if d[f"m_{c}"] is None:
                d[f"m_{c}"] = 0.0
        out[d[group]] = d
    return out


def _standardised(df: DataFrame, group: str, moments: dict, cols: Sequence[str]) -> DataFrame:
    g = F.col(group)
    out = df
    for c in cols:
        m = _param_col({k: v[f"m_{c}"] for k, v in moments.items()}, g)
        sd = _param_col({k: v[f"sd_{c}"] for k, v in moments.items()}, g)
        out = out.withColumn(f"{c}_s", (F.col(c) - m) / sd)
    return out


# --- probit --------------------------------------------------------------------

def partial_sums(
    df: DataFrame, group: str, kernel: Callable, params: dict, width: int
) -> dict:
    """Sum ``kernel(rows, params[group])`` over all rows of each group.

    Each task reduces its partition to one vector per group with NumPy; Spark
    then adds the vectors per group.  Only parameter-sized sums travel.
    ``df`` has columns ``group``, s, z_s, y, x_s.
    """
    key_type = df.schema[group].dataType
    schema = T.StructType([T.StructField(group, key_type), T.StructField("v", T.ArrayType(T.DoubleType()))])
    arrow_key = {T.IntegerType: pa.int32(), T.LongType: pa.int64()}.get(type(key_type), pa.string())

    def run(batches):
        acc: dict = {}
        for batch in batches:
            cols = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
            keys = cols[group]
            for key in np.unique(keys):
                mask = keys == key
                part = {name: np.asarray(v[mask], dtype=float) for name, v in cols.items() if name != group}
                part["s"] = part["s"].astype(int)
                vec = kernel(part, params[key.item() if hasattr(key, "item") else key])
                acc[key] = acc[key] + vec if key in acc else vec
        out_keys = [k.item() if hasattr(k, "item") else k for k in acc]
        yield pa.RecordBatch.from_arrays(
            [pa.array(out_keys, arrow_key), pa.array([list(map(float, v)) for v in acc.values()], pa.list_(pa.float64()))],
            names=[group, "v"],
        )

    # One row per partition and group comes back in a single job, as in a
    # tree aggregate: the driver adds at most partitions x groups vectors of
    # ``width`` numbers.
    totals: dict = {}
    for r in df.select(group, "s", "z_s", "y", "x_s").mapInArrow(run, schema).collect():
        vec = np.array(r["v"], dtype=float)
        totals[r[group]] = totals[r[group]] + vec if r[group] in totals else vec
    return totals


def _probit_kernel(part: dict, gamma) -> np.ndarray:
    z = part["z_s"]
    q = 2.0 * part["s"] - 1.0
    v = q * (gamma[0] + gamma[1] * z)
    lam = mills(v)
    w = lam * (lam + v)
    return np.array([log_ndtr(v).sum(), (q * lam).sum(), (q * lam * z).sum(), w.sum(), (w * z).sum(), (w * z * z).sum()])


def _probit_sums(df: DataFrame, group: str, gamma: dict) -> dict:
    sums = partial_sums(df, group, _probit_kernel, gamma, 6)
    names = ("ll", "g0", "g1", "h00", "h01", "h11")
    return {k: dict(zip(names, v)) for k, v in sums.items()}


def fit_probit(df: DataFrame, group: str, moments: dict, max_iter: int = 100, tol: float = 1e-10) -> dict:
    """Newton-Raphson with the observed information, per group, on standardised z.

    Returns per group: gamma (original scale), covariance, log-likelihood,
    converged.  ``df`` needs columns ``group``, ``s`` and ``z_s``.
    """
    gamma = {k: np.zeros(2) for k in moments}
    state = {k: {"done": False, "ll": -np.inf, "step": None} for k in moments}
    for _ in range(max_iter):
        active = {k: gamma[k] for k in gamma if not state[k]["done"]}
        if not active:
            break
        sums = _probit_sums(df, group, gamma)
        for k in active:
            r = sums[k]
            ll = r["ll"]
            st = state[k]
            if ll < st["ll"] - 1e-12 and st["step"] is not None:
                st["step"] = st["step"] / 2
                gamma[k] = gamma[k] - st["step"]
                if np.max(np.abs(st["step"])) < tol:
                    st["done"] = True
                continue
            grad = np.array([r["g0"], r["g1"]])
            hess = -np.array([[r["h00"], r["h01"]], [r["h01"], r["h11"]]])
            try:
                step = -np.linalg.solve(hess, grad)
            except np.linalg.LinAlgError:
                st["done"] = True
                st["failed"] = True
                continue
            st.update(ll=ll, hess=hess, grad=grad)
            if np.max(np.abs(step)) < tol or np.max(np.abs(gamma[k])) > 1e6:
                st["done"] = True
                continue
            st["step"] = step
            gamma[k] = gamma[k] + step
    out = {}
    for k, gs in gamma.items():
        st = state[k]
        mz, sz = moments[k]["m_z"], moments[k]["sd_z"]
        A = np.array([[1.0, -mz / sz], [0.0, 1.0 / sz]])
        cov_s = np.linalg.inv(-st["hess"]) if "hess" in st else np.full((2, 2), np.nan)
        converged = st["done"] and not st.get("failed") and np.max(np.abs(gs)) < 1e6
        out[k] = {
            "gamma": A @ gs,
            "gamma_s": gs,
            "cov": A @ cov_s @ A.T,
            "ll": st["ll"],
            "converged": bool(converged),
        }
    return out


# --- two-step -----------------------------------------------------------------

def _ols_kernel(part: dict, gamma) -> np.ndarray:
    sel = part["s"] == 1
    a = gamma[0] + gamma[1] * part["z_s"][sel]
    lam = mills(a)
    X = np.column_stack([np.ones_like(a), part["x_s"][sel], lam])
    y = part["y"][sel]
    return np.concatenate([[float(sel.sum()), (lam * (lam + a)).sum(), (y * y).sum()], X.T @ y, (X.T @ X).ravel()])


def _rss_kernel(part: dict, p) -> np.ndarray:
    gamma, b = p
    sel = part["s"] == 1
    lam = mills(gamma[0] + gamma[1] * part["z_s"][sel])
    r = part["y"][sel] - b[0] - b[1] * part["x_s"][sel] - b[2] * lam
    return np.array([(r * r).sum()])


def fit_two_step(df: DataFrame, group: str, moments: dict, probit: dict) -> dict:
    """OLS of y on (1, x, λ) over selected rows, with σ and ρ, per group."""
    gammas = {k: v["gamma_s"] for k, v in probit.items()}
    sums = partial_sums(df, group, _ols_kernel, gammas, 3 + 3 + 9)
    coefs = {}
    for k, v in sums.items():
        xy, xx = v[3:6], v[6:].reshape(3, 3)
        coefs[k] = np.linalg.lstsq(xx, xy, rcond=None)[0]
    rss = partial_sums(df, group, _rss_kernel, {k: (gammas[k], coefs[k]) for k in coefs}, 1)
    out = {}
    for k, b in coefs.items():
        n1, delta = sums[k][0], sums[k][1]
        mx, sx = moments[k]["m_x"], moments[k]["sd_x"]
        sigma = math.sqrt(rss[k][0] / n1 + b[2] ** 2 * delta / n1)
        out[k] = {
            "beta_s": b[:2],
            "beta": np.array([b[0] - b[1] * mx / sx, b[1] / sx]),
            "beta_lambda": b[2],
            "sigma": sigma,
            "rho": b[2] / sigma,
            "n1": n1,
        }
    return out


# --- Tobit-2 maximum likelihood ----------------------------------------------------

def _tobit_ll_score(part: dict, th) -> tuple[float, np.ndarray]:
    g0, g1, b0, b1, ls, t = th
    s = part["s"] == 1
    z, x, y = part["z_s"], part["x_s"], part["y"]
    a = g0 + g1 * z
    score = np.zeros(6)
    ll = 0.0
    # unselected rows: ln Φ(-a)
    au, zu = a[~s], z[~s]
    if au.size:
        lam_u = mills(-au)
        ll += log_ndtr(-au).sum()
        score[0] -= lam_u.sum()
        score[1] -= (lam_u * zu).sum()
    if s.any():
        as_, zs, xs = a[s], z[s], x[s]
        sigma = math.exp(ls)
        u = (y[s] - b0 - b1 * xs) / sigma
        ch, sh = math.cosh(t), math.sinh(t)
        b = as_ * ch + u * sh
        m = mills(b)
        ll += (log_ndtr(b) - 0.5 * u * u - ls - LOG_SQRT_2PI).sum()
        score[0] += (m * ch).sum()
        score[1] += (m * ch * zs).sum()
        r = (u - m * sh) / sigma
        score[2] += r.sum()
        score[3] += (r * xs).sum()
        score[4] += (u * u - 1 - m * u * sh).sum()
        score[5] += (m * (as_ * sh + u * ch)).sum()
    return ll, score


# --- search over the correlation --------------------------------------------------
#
# For a given correlation the likelihood has one maximum: in the parameters γ,
# β/σ and 1/σ it is concave (Olsen 1982).  Over the correlation it can have
# several, so all values of a grid are maximised in the same passes.

#: Correlations tried: evenly spaced in atanh ρ.
RHO_GRID = np.tanh(np.linspace(-3.5, 3.5, 29))
#: Beyond this atanh ρ the likelihood only rises towards ρ = 1 or -1.
T_EDGE = 7.0


def _profile_kernel(part: dict, points) -> np.ndarray:
    """For each point (ρ, γ0, γ1, β0/σ, β1/σ, 1/σ): log-likelihood, gradient and Hessian for all but ρ."""
    s = part["s"] == 1
    z, x, y = part["z_s"], part["x_s"][s], part["y"][s]
    away = np.column_stack([np.ones_like(z[~s]), z[~s]])
    fit = np.column_stack([np.zeros((len(y), 2)), -np.ones_like(y), -x, y])
    out = []
    for rho, *p in points:
        p = np.array(p)
        scale = 1 / math.sqrt(1 - rho * rho)
        q = -away @ p[:2]
        lam = mills(q)
        ll = log_ndtr(q).sum()
        grad, hess = np.zeros(5), np.zeros((5, 5))
        grad[:2] = -away.T @ lam
        hess[:2, :2] = -(away * (lam * (lam + q))[:, None]).T @ away
        u = fit @ p
        turn = scale * np.column_stack([np.ones_like(y), z[s], rho * fit[:, 2:]])
        b = turn @ p
        lam = mills(b)
        ll += (log_ndtr(b) - 0.5 * u * u + math.log(p[4]) - LOG_SQRT_2PI).sum()
        grad += turn.T @ lam - fit.T @ u
        grad[4] += len(y) / p[4]
        hess -= (turn * (lam * (lam + b))[:, None]).T @ turn + fit.T @ fit
        hess[4, 4] -= len(y) / p[4] ** 2
        out.append(np.concatenate([[ll], grad, hess.ravel()]))
    return np.concatenate(out)


def search_correlation(df: DataFrame, group: str, start: dict, passes: int = 30, tol: float = 1e-6) -> dict:
    """Per group the best point of the likelihood maximised for each correlation of the grid.

    ``start`` and the result hold (γ0, γ1, β0, β1, ln σ, atanh ρ).
    """
    points = {}
    for k, (g0, g1, b0, b1, ls, t) in start.items():
        h = math.exp(-ls)
        rhos = np.append(RHO_GRID, math.tanh(t))
        points[k] = np.column_stack([rhos, np.tile([g0, g1, b0 * h, b1 * h, h], (len(rhos), 1))])
    best = {k: np.full(len(p), -np.inf) for k, p in points.items()}
    kept = {k: p.copy() for k, p in points.items()}
    steps = {k: np.zeros((len(p), 5)) for k, p in points.items()}
    for _ in range(passes):
        sums = partial_sums(df, group, _profile_kernel, points, 31)
        moved = 0.0
        for k, flat in sums.items():
            for i, row in enumerate(flat.reshape(-1, 31)):
                if np.isfinite(row[0]) and row[0] >= best[k][i] - 1e-10:
                    best[k][i], kept[k][i] = row[0], points[k][i]
                    steps[k][i] = np.linalg.lstsq(-row[6:].reshape(5, 5), row[1:6], rcond=None)[0]
                else:
                    steps[k][i] /= 2
                # 1/σ stays positive.
                while kept[k][i, 5] + steps[k][i, 4] <= 0:
                    steps[k][i] /= 2
                points[k][i, 1:] = kept[k][i, 1:] + steps[k][i]
                moved = max(moved, float(np.abs(steps[k][i]).max()))
        if moved < tol:
            break
    out = {}
    for k, p in kept.items():
        rho, g0, g1, c0, c1, h = p[int(np.argmax(best[k]))]
        out[k] = [g0, g1, c0 / h, c1 / h, -math.log(h), math.atanh(rho)]
    return out


_FD_STEP = 1e-5


def _tobit_kernel(part: dict, th) -> np.ndarray:
    """Log-likelihood, score, and the score at ±h along each parameter."""
    th = np.asarray(th, dtype=float)
    ll, score = _tobit_ll_score(part, th)
    pieces = [[ll], score]
    for j in range(6):
        for sign in (1.0, -1.0):
            tj = th.copy()
            tj[j] += sign * _FD_STEP
            pieces.append(_tobit_ll_score(part, tj)[1])
    return np.concatenate(pieces)


def _tobit_pass(df: DataFrame, group: str, theta: dict) -> dict:
    """One pass: log-likelihood, score and (finite-difference) Hessian per group."""
    sums = partial_sums(df, group, _tobit_kernel, theta, 1 + 6 + 72)
    out = {}
    for k, v in sums.items():
        hess = np.zeros((6, 6))
        for j in range(6):
            gp = v[7 + 12 * j: 13 + 12 * j]
            gm = v[13 + 12 * j: 19 + 12 * j]
            hess[:, j] = (gp - gm) / (2 * _FD_STEP)
        out[k] = {"ll": v[0], "grad": v[1:7], "hess": (hess + hess.T) / 2}
    return out


def fit_tobit2(
    df: DataFrame, group: str, moments: dict, start: dict, max_iter: int = 60, tol: float = 1e-9
) -> dict:
    """Newton-Raphson with step halving from ``start`` (standardised parameters)."""
    theta = {k: np.array(v, dtype=float) for k, v in start.items()}
    state = {k: {"done": False, "ll": -np.inf, "step": None, "iters": 0} for k in theta}
    for _ in range(max_iter):
        active = [k for k in theta if not state[k]["done"]]
        if not active:
            break
        res = _tobit_pass(df, group, theta)
        for k in active:
            r, st = res[k], state[k]
            st["iters"] += 1
            if not np.isfinite(r["ll"]) or (r["ll"] < st["ll"] - 1e-9 and st["step"] is not None):
                st["step"] = st["step"] / 2
                theta[k] = theta[k] - st["step"]
                if np.max(np.abs(st["step"])) < tol:
                    st["done"] = True
                continue
            st.update(ll=r["ll"], grad=r["grad"], hess=r["hess"], theta=theta[k].copy())
            hess = r["hess"]
            try:
                eig = np.linalg.eigvalsh(hess)
                # Newton where the likelihood is concave; elsewhere a damped
                # (Levenberg-Marquardt) step, with step halving as the guard.
                mu = 0.0 if np.all(eig < 0) else float(np.max(eig)) + 1e-3 * max(1.0, float(np.max(np.abs(eig))))
                step = np.linalg.solve(-hess + mu * np.eye(6), r["grad"])
            except np.linalg.LinAlgError:
                st["done"] = True
                st["failed"] = True
                continue
            step[5] = float(np.clip(step[5], -2.0, 2.0))
            if np.max(np.abs(step)) < tol:
                st["done"] = True
                continue
            st["step"] = step
            theta[k] = theta[k] + step
    out = {}
    for k in theta:
        st = state[k]
        th = st.get("theta", theta[k])
        mz, sz = moments[k]["m_z"], moments[k]["sd_z"]
        mx, sx = moments[k]["m_x"], moments[k]["sd_x"]
        A = np.eye(6)
        A[0, 1] = -mz / sz
        A[1, 1] = 1 / sz
        A[2, 3] = -mx / sx
        A[3, 3] = 1 / sx
        est = A @ th
        hess = st.get("hess")
        ok = hess is not None and not st.get("failed") and np.all(np.linalg.eigvalsh(hess) < 0)
        cov = A @ np.linalg.inv(-hess) @ A.T if ok else np.full((6, 6), np.nan)
        sigma, rho = math.exp(est[4]), math.tanh(est[5])
        se = np.sqrt(np.diag(cov))
        out[k] = {
            "estimate": [est[0], est[1], est[2], est[3], sigma, rho],
            "std_error": [se[0], se[1], se[2], se[3], sigma * se[4], (1 - rho * rho) * se[5]],
            "ll": st["ll"],
            "converged": bool(st["done"] and ok and abs(est[5]) < T_EDGE and np.max(np.abs(st.get("grad", np.inf))) < 1e-4),
        }
    return out


def prepare(frame: DataFrame, group: str, selected: str, z: str, y: str, x: str) -> tuple[DataFrame, dict]:
    """Rename to (group, s, z, y, x), drop rows the likelihood cannot use, standardise."""
    rows = frame.select(
        F.col(group).alias(group),
        F.col(selected).cast("int").alias("s"),
        F.col(z).cast("double").alias("z"),
        F.col(y).cast("double").alias("y"),
        F.col(x).cast("double").alias("x"),
    )
    rows = rows.where(
        F.col("s").isNotNull() & F.col("z").isNotNull()
        & ((F.col("s") == 0) | (F.col("y").isNotNull() & F.col("x").isNotNull()))
    )
    # The fits pass over these rows once per iteration: cut the lineage so
    # each pass reads the prepared rows instead of re-deriving them.
    rows = rows.checkpoint()
    moments = group_moments(rows, group, ["z", "x"], where={"x": F.col("s") == 1})
    return _standardised(rows, group, moments, ["z", "x"]).checkpoint(), moments
