"""Normal distribution functions as column expressions.

Spark SQL has no ``erf``; the complementary error function is evaluated with
the Chebyshev-fitted formula of Press et al. (Numerical Recipes, 'erfcc'),
whose fractional error is below 1.2e-7 over the whole real line.  It is kept
in log space, so ``log_norm_cdf`` does not underflow in the far tail and the
inverse Mills ratio stays finite.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the erfcc approximation, from the constant term upwards.
_ERFCC = (
    -1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
    0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277,
)
_LOG_HALF = math.log(0.5)
_LOG_SQRT_2PI = 0.5 * math.log(2 * math.pi)


def _log_erfc_nonneg(z: Column) -> Column:
    """ln erfc(z) for z >= 0."""
    t = 1.0 / (1.0 + 0.5 * z)
    poly = F.lit(_ERFCC[-1])
    for c in reversed(_ERFCC[:-1]):
        poly = poly * t + F.lit(c)
    return F.log(t) - z * z + poly


def log_norm_cdf(v: Column) -> Column:
    """ln Φ(v)."""
    z = F.abs(v) / math.sqrt(2.0)
    log_tail = F.lit(_LOG_HALF) + _log_erfc_nonneg(z)  # ln Φ(-|v|)
    return F.when(v <= 0, log_tail).otherwise(F.log1p(-F.exp(log_tail)))


def log_norm_pdf(v: Column) -> Column:
    return -0.5 * v * v - F.lit(_LOG_SQRT_2PI)


def mills(v: Column) -> Column:
    """Inverse Mills ratio λ(v) = φ(v) / Φ(v)."""
    return F.exp(log_norm_pdf(v) - log_norm_cdf(v))


def log_ndtr_array(v):
    """ln Φ(v) for a NumPy array, with the same approximation as ``log_norm_cdf``."""
    import numpy as np

    z = np.abs(v) / math.sqrt(2.0)
    t = 1.0 / (1.0 + 0.5 * z)
    poly = np.full_like(z, _ERFCC[-1])
    for c in reversed(_ERFCC[:-1]):
        poly = poly * t + c
    log_tail = _LOG_HALF + np.log(t) - z * z + poly
    return np.where(v <= 0, log_tail, np.log1p(-np.exp(log_tail)))


def mills_array(v):
    """λ(v) = φ(v) / Φ(v) for a NumPy array."""
    import numpy as np

    return np.exp(-0.5 * v * v - _LOG_SQRT_2PI - log_ndtr_array(v))
