"""Column expressions for regression statistics.

All of them work on moment columns (counts, means and centred sums of squares
and cross-products), so they apply equally to fits computed by built-in
``regr_*`` aggregates and to fits rolled up from per-cell moments.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sum of squares this small relative to n * (largest |value|)^2 is rounding
# noise left by subtracting means, so the variable is treated as constant.
CONSTANT_TOLERANCE = 1e-24


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), the regularised incomplete beta function, evaluated on the JVM.

    Uses Apache Commons Math, which ships with Spark. The call is guarded so
    NULL or out-of-domain arguments give NULL instead of an error.
    """
    ok = x.isNotNull() & a.isNotNull() & b.isNotNull() & (a > 0) & (b > 0)
    xc = F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))
    call = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        xc.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")
    return F.when(ok, call)


def t_test_pvalue(r2: Column, n: Column) -> Column:
    """Two-sided p-value of a Pearson correlation: I(1 - r^2; (n-2)/2, 1/2)."""
    return regularized_beta(F.lit(1.0) - r2, (n - 2) / F.lit(2.0), F.lit(0.5))


def f_test_pvalue(ssb: Column, ssw: Column, k: Column, n: Column) -> Column:
    """Upper tail of F(k-1, n-k) at (SSB/(k-1))/(SSW/(n-k)): I(SSW/(SSB+SSW); (n-k)/2, (k-1)/2)."""
    return regularized_beta(ssw / (ssb + ssw), (n - k) / F.lit(2.0), (k - 1) / F.lit(2.0))


def is_constant(ss: Column, n: Column, scale: Column) -> Column:
    """True when a centred sum of squares is zero up to rounding."""
    return ss.isNull() | (ss <= F.lit(CONSTANT_TOLERANCE) * n * F.coalesce(scale * scale, F.lit(0.0)))


def fit_columns(prefix: str, n: Column, mx: Column, my: Column, sxx: Column, syy: Column, sxy: Column,
                xscale: Column, yscale: Column, rules: str = "v2") -> dict[str, Column]:
    """Linear fit of y on x from moments, as named columns ``<prefix>n`` ... ``<prefix>ok``.

    rules="v2": n <= 2 gives r, slope, intercept, r2 = 0 and p = 1; otherwise a
    constant x or y gives r, r2 and p NULL and slope 0.
    rules="v1": n < 2, constant x or constant y make the fit fail (``ok`` false,
    every statistic NULL); n = 2 gives the exact line with p = 0.
    """
    n = F.coalesce(n, F.lit(0)).cast("long")
    xconst = is_constant(sxx, n, xscale)
    yconst = is_constant(syy, n, yscale)
    raw_r = F.least(F.greatest(sxy / F.sqrt(sxx * syy), F.lit(-1.0)), F.lit(1.0))
    raw_slope = sxy / sxx
    if rules == "v2":
        small = n <= 2
        degenerate = xconst | yconst
        r = F.when(small, F.lit(0.0)).when(degenerate, F.lit(None).cast("double")).otherwise(raw_r)
        slope = F.when(small, F.lit(0.0)).when(xconst, F.lit(0.0)).when(yconst, F.lit(0.0)).otherwise(raw_slope)
        intercept = F.when(small, F.lit(0.0)).otherwise(my - slope * mx)
        r2 = F.when(small, F.lit(0.0)).when(degenerate, F.lit(None).cast("double")).otherwise(raw_r * raw_r)
        p = F.when(small, F.lit(1.0)).when(degenerate, F.lit(None).cast("double")).otherwise(
            t_test_pvalue(raw_r * raw_r, n))
        ok = F.lit(True)
    else:
        ok = (n >= 2) & ~xconst & ~yconst
        r = F.when(ok, F.when(n == 2, F.signum(sxy)).otherwise(raw_r))
        slope = F.when(ok, raw_slope)
        intercept = F.when(ok, my - raw_slope * mx)
        r2 = F.when(ok, F.when(n == 2, F.lit(1.0)).otherwise(raw_r * raw_r))
        p = F.when(ok, F.when(n == 2, F.lit(0.0)).otherwise(t_test_pvalue(raw_r * raw_r, n)))
    return {
        f"{prefix}n": n,
        f"{prefix}r": r,
        f"{prefix}slope": slope,
        f"{prefix}intercept": intercept,
        f"{prefix}r2": r2,
        f"{prefix}pval": p,
        f"{prefix}df": n - 2,
        f"{prefix}ok": ok,
    }


def agrees(s: Column, t: Column) -> Column:
    """A level's slope t agrees with the pooled slope s: same sign and not negligible."""
    return F.coalesce((s * t > 0) & (F.abs(t) > F.lit(0.05) * F.abs(s)), F.lit(False))
