"""Upper-tail probabilities for the chi-square and normal distributions.

Spark SQL has no ``erfc`` or incomplete gamma function, but Spark ships Apache
Commons Math. Both tails reduce to the regularised upper incomplete gamma
function Q(a, x):

- chi-square with k degrees of freedom: P(X >= x) = Q(k/2, x/2)
- two-sided standard normal: P(|Z| >= z) = erfc(z / sqrt 2) = Q(1/2, z^2/2)

Each test calls these on its handful of result rows only, never per data row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA_CLASS = "org.apache.commons.math3.special.Gamma"


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Q(a, x) via Commons Math; 1 for x <= 0, NULL when a <= 0, an input is NULL or there is no value."""
    call = F.try_reflect(
        F.lit(_GAMMA_CLASS), F.lit("regularizedGammaQ"), a.cast("double"), x.cast("double")
    ).cast("double")
    return (
        F.when(a.isNull() | x.isNull() | (a <= 0), F.lit(None).cast("double"))
        .when(x <= 0, F.lit(1.0))
        .when(call.isNotNull(), F.least(F.greatest(call, F.lit(0.0)), F.lit(1.0)))
    )


def chi2_upper_tail(statistic: Column, dof: Column) -> Column:
    """P(chi-square(dof) >= statistic); 1 when dof is 0."""
    return F.when(dof == 0, F.lit(1.0)).otherwise(
        regularized_gamma_q(dof.cast("double") / 2.0, statistic / 2.0)
    )


def normal_two_sided(z: Column) -> Column:
    """P(|Z| >= z) for a standard normal Z."""
    return regularized_gamma_q(F.lit(0.5), z * z / 2.0)
