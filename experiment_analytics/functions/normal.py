"""Tail probabilities of the normal and chi-square distributions as Spark columns.

Spark has no ``erf`` or distribution functions, and the analyses need p-values far
into the tails (a statistic of 6 must not read as 0). The expressions below are
evaluated by Catalyst with ``aggregate`` over a short ``sequence``, so they run in
the JVM inside whole-stage code generation, with no Python worker.

Normal two-sided tail ``2 * (1 - PHI(z)) = erfc(z / sqrt 2)`` for ``z >= 0``:

- ``z < 3``: the power series ``PHI(z) - 1/2 = phi(z) * (z + z^3/3 + z^5/(3*5) + ...)``;
- ``z >= 3``: the continued fraction ``1 - PHI(z) = phi(z) / (z + 1/(z + 2/(z + 3/(z + ...))))``

(Abramowitz and Stegun, Handbook of Mathematical Functions, 26.2.11 and 26.2.14).
With 80 series terms and 60 fraction terms the relative error against ``erfc`` stays
below 3e-13 for z from 0 to 37; beyond about 37 the tail underflows to 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES_TERMS = 80
FRACTION_TERMS = 60
SWITCH_AT = 3.0
INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)

# Standard normal quantiles used by intervals and power calculations.
Z_975 = 1.959963984540054
Z_80 = 0.8416212335729143


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normal_density(z: Column | str) -> Column:
    z = _col(z)
    return F.exp(-(z * z) / F.lit(2.0)) * F.lit(INV_SQRT_2PI)


def normal_two_sided_p(z: Column | str) -> Column:
    """``2 * (1 - PHI(|z|))``; NULL for a NULL statistic."""
    z = F.abs(_col(z).cast("double"))
    density = normal_density(z)
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(SERIES_TERMS)),
        F.struct(z.alias("term"), z.alias("total")),
        lambda acc, k: F.struct(
            (acc["term"] * z * z / (k * 2 + 1)).alias("term"),
            (acc["total"] + acc["term"] * z * z / (k * 2 + 1)).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    fraction = F.aggregate(
        F.sequence(F.lit(FRACTION_TERMS), F.lit(1), F.lit(-1)),
        F.lit(0.0),
        lambda acc, k: k / (z + acc),
    )
    near = F.lit(1.0) - F.lit(2.0) * density * series
    far = F.lit(2.0) * density / (z + fraction)
    return F.when(z.isNull(), F.lit(None).cast("double")).when(z < F.lit(SWITCH_AT), near).otherwise(far)


def chi_square_upper_tail(x: Column | str, dof: Column | str | int) -> Column:
    """``P(X >= x)`` for X chi-square with ``dof`` degrees of freedom (a positive integer).

    Uses the finite closed forms of the regularised upper gamma function at integer and
    half-integer shape: with ``h = x / 2``,

    - even ``dof``: ``exp(-h) * sum_{i < dof/2} h^i / i!``;
    - odd ``dof``:  ``erfc(sqrt h) + exp(-h) * sum_{1 <= i <= (dof-1)/2} h^(i - 1/2) / Gamma(i + 1/2)``.
    """
    x = _col(x).cast("double")
    dof = F.lit(dof) if isinstance(dof, int) else _col(dof)
    h = x / F.lit(2.0)
    terms = F.floor(dof / F.lit(2)).cast("int")
    even = (dof % 2) == 0
    # Even: terms h^i/i! for i = 0 .. dof/2 - 1, built by t_{i} = t_{i-1} * h / i.
    even_sum = F.aggregate(
        F.sequence(F.lit(1), F.greatest(terms, F.lit(1))),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda acc, i: F.struct(
            (acc["term"] * h / i).alias("term"),
            F.when(i < terms, acc["total"] + acc["term"] * h / i).otherwise(acc["total"]).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    # Odd: t_1 = h^(1/2) / Gamma(3/2), t_{i+1} = t_i * h / (i + 1/2), for i = 1 .. (dof-1)/2.
    first = F.sqrt(h) / F.lit(math.sqrt(math.pi) / 2.0)
    odd_sum = F.aggregate(
        F.sequence(F.lit(1), F.greatest(terms, F.lit(1))),
        F.struct(first.alias("term"), F.lit(0.0).alias("total")),
        lambda acc, i: F.struct(
            (acc["term"] * h / (i + F.lit(0.5))).alias("term"),
            F.when(i <= terms, acc["total"] + acc["term"]).otherwise(acc["total"]).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    odd_tail = normal_two_sided_p(F.sqrt(x)) + F.exp(-h) * odd_sum
    tail = F.when(even, F.exp(-h) * even_sum).otherwise(odd_tail)
    return (F.when(x.isNull() | dof.isNull() | (dof < 1), F.lit(None).cast("double"))
            .when(x <= 0, F.lit(1.0))
            .otherwise(F.least(tail, F.lit(1.0))))


def normal_cdf_table(spark, max_score: float = 8.0, step: float = 0.001):
    """A ``(score decimal(18,3), value double)`` table of the standard normal distribution function
    from 0 to ``max_score``, generated with ``spark.range`` and the tail expression above; a
    stand-in for a stored lookup table. Its size is fixed by ``max_score / step``."""
    n = int(round(max_score / step))
    z = (F.col("id") * F.lit(step)).cast("decimal(18,3)")
    return spark.range(n).select(z.alias("score"),
                                 (F.lit(1.0) - normal_two_sided_p(z.cast("double")) / F.lit(2.0)).alias("value"))
