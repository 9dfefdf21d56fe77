"""Distribution tails as column expressions.

The special functions come from Apache Commons Math, which ships with Spark,
called through ``reflect`` on the one-row summaries of the tests. A null
argument would raise inside the call, so every call is guarded.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"


def _guard(result: Column, *args: Column) -> Column:
    ok = None
    for a in args:
        cond = a.isNotNull() & ~F.isnan(a)
        ok = cond if ok is None else ok & cond
    return F.when(ok, result)


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), the regularized incomplete beta function."""
    xd, ad, bd = x.cast("double"), a.cast("double"), b.cast("double")
    call = F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), xd, ad, bd).cast("double")
    return _guard(call, xd, ad, bd)


def chi2_upper_tail(stat: Column, dof: Column) -> Column:
    """P(X >= stat) for a chi-square variable with ``dof`` degrees of freedom."""
    k, s = (dof / 2.0).cast("double"), (stat / 2.0).cast("double")
    call = F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), k, s).cast("double")
    return _guard(call, k, s)


def normal_upper_tail(z: Column) -> Column:
    """Q(z) = P(Z >= z) for a standard normal Z."""
    arg = (z / F.lit(math.sqrt(2.0))).cast("double")
    call = F.reflect(F.lit(_ERF), F.lit("erfc"), arg).cast("double") / 2.0
    return _guard(call, arg)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of zero correlation: I_{1-r^2}((n-2)/2, 1/2)."""
    return regularized_beta(F.lit(1.0) - r * r, (n - 2) / 2.0, F.lit(0.5))


def f_test_p_value(r2: Column, n: Column, k: Column) -> Column:
    """p-value of the overall F-test of a least-squares fit with k features."""
    return regularized_beta(F.lit(1.0) - r2, (n - k - 1) / 2.0, k / 2.0)
