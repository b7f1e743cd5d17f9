"""Tail probabilities of the normal, Student t and chi-square distributions as column expressions.

Spark SQL has no ``erf`` or incomplete beta function, so these call the static special functions of
Apache Commons Math, which ships with every Spark distribution, through ``java_method``. They run in
the JVM on the few aggregated rows a test produces; no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _java(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("java_method", F.lit(cls), F.lit(method), *args).cast("double")


def normal_sf(z) -> Column:
    """P(Z >= z) for a standard normal Z: ``erfc(z / sqrt 2) / 2``."""
    zc = _col(z).cast("double")
    return F.when(zc.isNotNull(), _java(_ERF, "erfc", zc / F.lit(2.0 ** 0.5)) / F.lit(2.0))


def normal_cdf(z) -> Column:
    """P(Z <= z) for a standard normal Z."""
    return normal_sf(-_col(z).cast("double"))


def _t_half_tail(t: Column, df: Column) -> Column:
    """P(T >= |t|) = I_x(df/2, 1/2) / 2 with x = df / (df + t^2)."""
    x = df / (df + t * t)
    return _java(_BETA, "regularizedBeta", x, df / F.lit(2.0), F.lit(0.5)) / F.lit(2.0)


def t_cdf(t, df) -> Column:
    """P(T <= t) for Student's t with ``df`` (possibly fractional) degrees of freedom."""
    tc, dfc = _col(t).cast("double"), _col(df).cast("double")
    tail = _t_half_tail(tc, dfc)
    valid = tc.isNotNull() & dfc.isNotNull() & (dfc > 0)
    return F.when(valid & (tc < 0), tail).when(valid, F.lit(1.0) - tail)


def t_sf(t, df) -> Column:
    """P(T >= t) for Student's t."""
    return t_cdf(-_col(t).cast("double"), df)


def chi2_sf_1df(x) -> Column:
    """P(X >= x) for chi-square with one degree of freedom: ``erfc(sqrt(x / 2))``."""
    xc = _col(x).cast("double")
    return F.when(xc >= 0, _java(_ERF, "erfc", F.sqrt(xc / F.lit(2.0))))


def chi2_sf(x, df) -> Column:
    """P(X >= x) for chi-square with ``df`` degrees of freedom."""
    xc, dfc = _col(x).cast("double"), _col(df).cast("double")
    return F.when((xc >= 0) & (dfc > 0), _java(_GAMMA, "regularizedGammaQ", dfc / F.lit(2.0), xc / F.lit(2.0)))
