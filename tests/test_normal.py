"""Tail probabilities against Python's erfc and brute-force integration."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from experiment_analytics.functions.normal import chi_square_upper_tail, normal_two_sided_p
from experiment_analytics.functions.numeric import round_half_away


def _chi2_tail_by_integration(x: float, k: int, steps: int = 200_000) -> float:
    """P(X >= x) = 1 - integral_0^x of the chi-square density, by Simpson's rule on sqrt-spaced grid."""
    if x <= 0:
        return 1.0
    norm = 1.0 / (2 ** (k / 2) * math.gamma(k / 2))

    def density_in_u(u):  # substitute t = u^2 to tame the singularity at 0 for k = 1
        t = u * u
        return 2 * u * norm * t ** (k / 2 - 1) * math.exp(-t / 2) if t > 0 else (2 * norm if k == 1 else 0.0)

    b = math.sqrt(x)
    h = b / steps
    s = density_in_u(0) + density_in_u(b)
    for i in range(1, steps):
        s += (4 if i % 2 else 2) * density_in_u(i * h)
    return 1.0 - s * h / 3


def test_normal_tail_matches_erfc(spark):
    zs = [i / 40 for i in range(0, 40 * 37 + 1)]
    df = spark.createDataFrame([(z,) for z in zs], "z double").select("z", normal_two_sided_p("z").alias("p"))
    for z, p in df.collect():
        exact = math.erfc(z / math.sqrt(2))
        assert math.isclose(p, exact, rel_tol=1e-9, abs_tol=1e-300), (z, p, exact)


def test_normal_tail_is_symmetric_and_null_safe(spark):
    df = spark.createDataFrame([(-1.5,), (1.5,), (None,)], "z double").select(normal_two_sided_p("z").alias("p"))
    a, b, c = [r["p"] for r in df.collect()]
    assert a == b and c is None


def test_chi_square_tail(spark):
    cases = [(x, k) for k in (1, 2, 3, 4, 5, 9, 16) for x in (0.5, 1.0, 3.84, 10.0, 25.0)]
    df = spark.createDataFrame(cases, "x double, k int").select("x", "k", chi_square_upper_tail("x", "k").alias("p"))
    for x, k, p in df.collect():
        expected = math.erfc(math.sqrt(x / 2)) if k == 1 else _chi2_tail_by_integration(x, k)
        assert math.isclose(p, expected, rel_tol=1e-6, abs_tol=1e-9), (x, k, p, expected)


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.00645,), (-2.00645,), (0.00005,), (1.23449,)], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x"), 4)).collect()]
    assert got == [2.0065, -2.0065, 0.0001, 1.2345]
