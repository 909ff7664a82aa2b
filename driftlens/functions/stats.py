"""Distribution tails as Spark expressions.

``pyspark.sql.functions`` has no incomplete gamma or erf, so chi-square tails
call the regularised gamma function of Apache Commons Math, a jar that ships
with Spark, through the built-in ``reflect`` expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ks_pvalue(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic two-sided KS p-value (Stephens 1970 small-sample correction).

    lambda = (sqrt(e) + 0.12 + 0.11/sqrt(e)) * D with e = n*m/(n+m);
    p = 2 * sum_{j=1..terms} (-1)^(j-1) exp(-2 j^2 lambda^2), clamped to [0, 1],
    and 1 when lambda < 0.2.
    """
    e = n.cast("double") * m.cast("double") / (n + m).cast("double")
    lam = (F.sqrt(e) + F.lit(0.12) + F.lit(0.11) / F.sqrt(e)) * d
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, j: acc
        + F.pow(F.lit(-1.0), j - 1) * F.exp(F.lit(-2.0) * j * j * lam * lam),
    )
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when(lam < F.lit(0.2), F.lit(1.0)).otherwise(p)


def chi2_sf(x: Column, dof: Column) -> Column:
    """Upper tail P(X >= x) of chi-square with ``dof`` degrees of freedom."""
    q = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        (dof.cast("double") / F.lit(2.0)),
        (x.cast("double") / F.lit(2.0)),
    ).cast("double")
    return (
        F.when(x.isNull() | dof.isNull(), F.lit(None).cast("double"))
        .when(x == F.lit(float("inf")), F.lit(0.0))
        .when(dof <= 0, F.lit(1.0))
        .otherwise(q)
    )
