"""Column expressions for beta-distributed scores: moments, shapes and the best of two draws.

A score s in [0, ceiling] is modelled as ceiling * X with X ~ Beta(a, b), the shapes matched
to a mean and a variance. The expected best of two independent draws has a closed form,

    E[max(X1, X2)] = a/(a+b) + g(a) g(b) / (sqrt(pi) (a+b) g(a+b)),   g(x) = Gamma(x + 1/2) / Gamma(x),

so the gain of a double header is a plain column expression, with no sampling. Spark SQL has
no log-gamma, so :func:`log_gamma` shifts its argument up by eight and uses the Stirling
series, accurate to about 1e-12 for arguments above 0.05.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gymcast.config import BETA_SHAPE_FLOOR, SCALED_VARIANCE_FLOOR, VARIANCE_FLOOR

_SHIFT = 8
# Stirling series coefficients of ln Gamma: 1/12, -1/360, 1/1260, -1/1680.
_STIRLING = (1.0 / 12.0, -1.0 / 360.0, 1.0 / 1260.0, -1.0 / 1680.0)
_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)


def log_gamma(x: Column) -> Column:
    """ln Gamma(x) for x > 0."""
    z = x + F.lit(float(_SHIFT))
    inv = F.lit(1.0) / z
    inv2 = inv * inv
    series = inv * (
        F.lit(_STIRLING[0])
        + inv2 * (F.lit(_STIRLING[1]) + inv2 * (F.lit(_STIRLING[2]) + inv2 * F.lit(_STIRLING[3])))
    )
    stirling = (z - F.lit(0.5)) * F.log(z) - z + F.lit(_HALF_LOG_2PI) + series
    prod = x
    for j in range(1, _SHIFT):
        prod = prod * (x + F.lit(float(j)))
    return stirling - F.log(prod)


def log_half_ratio(x: Column) -> Column:
    """ln g(x) = ln Gamma(x + 1/2) - ln Gamma(x)."""
    return log_gamma(x + F.lit(0.5)) - log_gamma(x)


def curve_variance(mean: Column, coef: Column, ceiling: Column) -> Column:
    """coef * (mean - ceiling)^2, floored."""
    return F.greatest(coef * F.pow(mean - ceiling, F.lit(2.0)), F.lit(VARIANCE_FLOOR))


def beta_shapes(mean: Column, variance: Column, ceiling: Column) -> tuple[Column, Column]:
    """Moment-matched (a, b), each floored at 0.1 after matching."""
    u = mean / ceiling
    v = F.greatest(variance / (ceiling * ceiling), F.lit(SCALED_VARIANCE_FLOOR))
    a = u * u * (F.lit(1.0) - u) / v - u
    b = F.when(u <= 0, F.lit(1.0)).otherwise(a / u - a)
    return F.greatest(a, F.lit(BETA_SHAPE_FLOOR)), F.greatest(b, F.lit(BETA_SHAPE_FLOOR))


def expected_max_of_two(a: Column, b: Column) -> Column:
    """E[max] of two independent Beta(a, b) draws."""
    s = a + b
    log_term = log_half_ratio(a) + log_half_ratio(b) - log_half_ratio(s)
    return a / s + F.exp(log_term) / (F.lit(math.sqrt(math.pi)) * s)


def best_of_two_gain(mean: Column, a: Column, b: Column, ceiling: Column) -> Column:
    """ceiling * E[max of two draws] - mean: may be negative near the ceiling."""
    return ceiling * expected_max_of_two(a, b) - mean
