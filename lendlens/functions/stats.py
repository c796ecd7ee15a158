"""Screening statistics as Spark column expressions.

Wilson score interval, pooled two-proportion z-test and rate ratio. The normal
tail probability uses ``erfc`` below; Spark has no built-in error function.
"""

import math

from pyspark.sql import Column, functions as F

Z95 = 1.96

# erfc(x) for x >= 0 is computed as t * exp(-x*x + P(t)) with t = 1 / (1 + x/2).
# P is a degree-14 polynomial in t (coefficients of t**0 .. t**14 below), fitted
# by least squares in a Chebyshev basis against the exact function over
# 0 <= x <= 27. Relative error is below 1e-9 over that range; beyond it the
# result underflows to 0 as the true value does.
ERFC_POLY = [
    -1.2655120323967064, 0.9999967744911038, 0.3750354196600646, 0.08340128850583961,
    -0.09133456440668233, -0.08232229181611281, -0.47897156401378643, 1.6156987182930929,
    -4.3116441068763045, 8.724627197090168, -11.27949113060918, 9.126453601378268,
    -4.537491432619985, 1.2790557808265202, -0.15750165722928086,
]


def erfc_python(x: float) -> float:
    """The same approximation evaluated in Python (used for checks and scalars)."""
    if x < 0:
        return 2.0 - erfc_python(-x)
    t = 1.0 / (1.0 + 0.5 * x)
    h = 0.0
    for a in reversed(ERFC_POLY):
        h = h * t + a
    return t * math.exp(-x * x + h)


def erfc_nonneg(x: Column) -> Column:
    """Complementary error function of a non-negative column."""
    t = F.lit(1.0) / (F.lit(1.0) + x * 0.5)
    h = F.lit(ERFC_POLY[-1])
    for a in reversed(ERFC_POLY[:-1]):
        h = h * t + F.lit(a)
    return t * F.exp(-x * x + h)


def two_sided_p(z: Column) -> Column:
    """Two-sided normal tail probability P(|Z| >= |z|) = erfc(|z| / sqrt 2)."""
    return erfc_nonneg(F.abs(z) / math.sqrt(2.0))


def wilson_interval(k: Column, n: Column, z: float = Z95) -> tuple[Column, Column]:
    """Wilson score interval of k successes in n trials, clamped to [0, 1]."""
    n_d = n.cast("double")
    p = k.cast("double") / n_d
    z2 = z * z
    denom = F.lit(1.0) + F.lit(z2) / n_d
    centre = (p + F.lit(z2) / (n_d * 2.0)) / denom
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n_d + F.lit(z2) / (n_d * n_d * 4.0)) / denom
    ok = n > 0
    low = F.when(ok, F.greatest(F.lit(0.0), centre - half))
    high = F.when(ok, F.least(F.lit(1.0), centre + half))
    return low, high


def pooled_z_p(k1: Column, n1: Column, k0: Column, n0: Column) -> Column:
    """Two-sided p of the pooled two-proportion z-test; null if undefined."""
    n1d, n0d = n1.cast("double"), n0.cast("double")
    pooled = (k1 + k0).cast("double") / (n1d + n0d)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / n1d + F.lit(1.0) / n0d))
    ok = (n1 > 0) & (n0 > 0) & (se > 0)
    z = (k1.cast("double") / n1d - k0.cast("double") / n0d) / se
    return F.when(ok, two_sided_p(z))


def rate_ratio(k1: Column, n1: Column, k0: Column, n0: Column) -> Column:
    """(k1/n1) / (k0/n0); null when any denominator or k0 is zero."""
    ok = (n1 > 0) & (n0 > 0) & (k0 > 0)
    return F.when(ok, (k1.cast("double") / n1.cast("double")) / (k0.cast("double") / n0.cast("double")))


def pct(num: Column, den: Column) -> Column:
    """100 * num / den, null when the denominator is zero or null."""
    return F.when(den != 0, F.lit(100.0) * num.cast("double") / den.cast("double"))


def suppressed_pct(num: Column, den: Column, min_n: int = 10) -> Column:
    """100 * num / den, null when the denominator is below ``min_n``."""
    return F.when(den >= min_n, F.lit(100.0) * num.cast("double") / den.cast("double"))
