"""Upper tails of Student's t and chi-square distributions.

Spark has no t or chi-square CDF, and ``ChiSquareTest`` rounds tiny
p-values to 0.  The tests aggregate their sufficient statistics in Spark;
the resulting single row is passed through a vectorised pandas UDF that
evaluates the tail in log space, so p-values stay accurate down to about
1e-300.

The math lives inside ``_tail_functions`` so the closures are shipped to
executors by value and need no package install on the workers.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _tail_functions():
    import math

    tiny = 1e-300
    eps = 1e-15
    max_iter = 100000

    def beta_cf(a, b, x):
        # Modified Lentz evaluation of the incomplete-beta continued fraction.
        qab, qap, qam = a + b, a + 1.0, a - 1.0
        c, d = 1.0, 1.0 - qab * x / qap
        d = 1.0 / (d if abs(d) > tiny else tiny)
        h = d
        for m in range(1, max_iter):
            m2 = 2 * m
            aa = m * (b - m) * x / ((qam + m2) * (a + m2))
            d = 1.0 + aa * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + aa / c
            c = c if abs(c) > tiny else tiny
            h *= d * c
            aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
            d = 1.0 + aa * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + aa / c
            c = c if abs(c) > tiny else tiny
            delta = d * c
            h *= delta
            if abs(delta - 1.0) < eps:
                break
        return h

    def reg_inc_beta(a, b, x, y):
        """I_x(a, b) with y = 1 - x passed separately for precision."""
        if x <= 0.0:
            return 0.0
        if y <= 0.0:
            return 1.0
        log_front = (a * math.log(x) + b * math.log(y)
                     - (math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)))
        if x < (a + 1.0) / (a + b + 2.0):
            return math.exp(log_front + math.log(beta_cf(a, b, x) / a))
        return 1.0 - math.exp(log_front + math.log(beta_cf(b, a, y) / b))

    def t_two_sided(t, dof):
        """P(|T| > |t|) for Student's t with ``dof`` degrees of freedom."""
        if t is None or dof is None or math.isnan(t) or math.isnan(dof) or dof <= 0:
            return None
        if math.isinf(t):
            return 0.0
        t2 = t * t
        x = dof / (dof + t2)
        y = t2 / (dof + t2)
        return min(1.0, reg_inc_beta(dof / 2.0, 0.5, x, y))

    def chi2_sf(stat, dof):
        """P(X > stat) for chi-square with ``dof`` degrees of freedom."""
        if stat is None or dof is None or math.isnan(stat) or math.isnan(dof) or dof <= 0:
            return None
        a, z = dof / 2.0, stat / 2.0
        if z <= 0.0:
            return 1.0
        log_front = -z + a * math.log(z) - math.lgamma(a)
        if z < a + 1.0:
            # Series for the lower tail; the upper tail is not tiny here.
            ap, term = a, 1.0 / a
            total = term
            for _ in range(max_iter):
                ap += 1.0
                term *= z / ap
                total += term
                if abs(term) < abs(total) * eps:
                    break
            return max(0.0, 1.0 - math.exp(log_front + math.log(total)))
        b = z + 1.0 - a
        c, d = 1.0 / tiny, 1.0 / b
        h = d
        for i in range(1, max_iter):
            an = -i * (i - a)
            b += 2.0
            d = an * d + b
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = b + an / c
            c = c if abs(c) > tiny else tiny
            delta = d * c
            h *= delta
            if abs(delta - 1.0) < eps:
                break
        return math.exp(log_front + math.log(h))

    return t_two_sided, chi2_sf


t_two_sided_pvalue, chi2_sf = _tail_functions()


def _make_udfs():
    t_fn, chi_fn = t_two_sided_pvalue, chi2_sf

    def t_tail(t: pd.Series, dof: pd.Series) -> pd.Series:
        return pd.Series([t_fn(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
                          for a, b in zip(t, dof)], dtype="float64")

    def chi_tail(stat: pd.Series, dof: pd.Series) -> pd.Series:
        return pd.Series([chi_fn(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
                          for a, b in zip(stat, dof)], dtype="float64")

    return F.pandas_udf(t_tail, T.DoubleType()), F.pandas_udf(chi_tail, T.DoubleType())


_T_TAIL_UDF, _CHI_TAIL_UDF = _make_udfs()


def t_two_sided_pvalue_col(t, dof) -> Column:
    """Column of two-sided Student-t p-values."""
    return _T_TAIL_UDF(F.col(t) if isinstance(t, str) else t,
                       (F.col(dof) if isinstance(dof, str) else dof).cast("double"))


def chi2_sf_col(stat, dof) -> Column:
    """Column of chi-square upper-tail probabilities."""
    return _CHI_TAIL_UDF(F.col(stat) if isinstance(stat, str) else stat,
                         (F.col(dof) if isinstance(dof, str) else dof).cast("double"))
