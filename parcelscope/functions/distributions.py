"""Tail probabilities of Student's t and chi-square distributions as Spark expressions.

Spark SQL has no distribution functions, but its classpath carries Apache Commons Math,
whose regularised incomplete beta and gamma functions give the tails exactly. ``reflect``
calls them row by row inside the JVM. They reject null input, so every call is guarded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); null where any argument is null."""
    ok = x.isNotNull() & a.isNotNull() & b.isNotNull()
    return F.when(ok, _reflect(_BETA, "regularizedBeta", x, a, b))


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Q(a, x) = 1 - P(a, x), the upper regularised incomplete gamma function."""
    ok = a.isNotNull() & x.isNotNull()
    return F.when(ok, _reflect(_GAMMA, "regularizedGammaQ", a, x))


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom.

    Uses P = I_{v/(v+t^2)}(v/2, 1/2); null for null or non-finite t or dof < 1.
    """
    v = dof.cast("double")
    tt = t.cast("double")
    finite = tt.isNotNull() & ~F.isnan(tt) & (F.abs(tt) < F.lit(float("inf")))
    ok = finite & v.isNotNull() & (v >= F.lit(1.0))
    x = v / (v + tt * tt)
    return F.when(ok, regularized_beta(x, v / F.lit(2.0), F.lit(0.5)))


def t_two_sided_p_from_r(r: Column, n: Column) -> Column:
    """Two-sided p of Pearson's r on n - 2 degrees of freedom, 0 when |r| = 1.

    With t^2 = r^2 (n-2) / (1-r^2), v/(v+t^2) = 1 - r^2, so the tail is
    I_{1-r^2}((n-2)/2, 1/2); 1 - r^2 is clamped to [0, 1] against rounding.
    """
    v = (n - F.lit(2)).cast("double")
    x = F.greatest(F.least(F.lit(1.0) - r * r, F.lit(1.0)), F.lit(0.0))
    ok = r.isNotNull() & ~F.isnan(r) & v.isNotNull() & (v >= F.lit(1.0))
    return F.when(ok, regularized_beta(x, v / F.lit(2.0), F.lit(0.5)))


def chi2_upper_p(stat: Column, dof: Column) -> Column:
    """P(X >= stat) for a chi-square variable with ``dof`` degrees of freedom."""
    s = stat.cast("double")
    ok = s.isNotNull() & ~F.isnan(s) & (s >= F.lit(0.0)) & dof.isNotNull() & (dof >= F.lit(1))
    return F.when(ok, regularized_gamma_q(dof.cast("double") / F.lit(2.0), s / F.lit(2.0)))
