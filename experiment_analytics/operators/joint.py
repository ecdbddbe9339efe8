"""One test of several metrics at once."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from experiment_analytics.functions.normal import chi_square_upper_tail


def quadratic_form(difference: list[Fraction], spread: list[list[Fraction]]) -> Fraction | None:
    """``d' S^-1 d`` by elimination, or None where ``S`` has no inverse. ``S`` is a covariance matrix:
    where a diagonal element is used up, the whole row is, so no rows need to change places."""
    rest, found = [list(row) for row in spread], Fraction(0)
    d = list(difference)
    for i, row in enumerate(rest):
        if row[i] == 0:
            return None
        found += d[i] ** 2 / row[i]
        for j in range(i + 1, len(rest)):
            factor = rest[j][i] / row[i]
            rest[j] = [a - factor * b for a, b in zip(rest[j], row, strict=True)]
            d[j] -= factor * d[i]
    return found


def _chi_square(k: int):
    """A function of both arms' sizes, sums and sums of products (of integers, so exact) that gives
    the statistic. Rounding would otherwise hide that metrics depend on each other."""
    def statistic(n_c, sums_c, products_c, n_t, sums_t, products_t):
        if n_c < 2 or n_t < 2:
            return None
        difference = [Fraction(int(t), n_t) - Fraction(int(c), n_c) for t, c in zip(sums_t, sums_c, strict=True)]
        spread = [[Fraction(0)] * k for _ in range(k)]
        for n, sums, products in ((n_c, sums_c, products_c), (n_t, sums_t, products_t)):
            for i in range(k):
                for j in range(k):
                    spread[i][j] += Fraction(n * int(products[i * k + j]) - int(sums[i]) * int(sums[j]), n * n * (n - 1))
        found = quadratic_form(difference, spread)
        return None if found is None else float(found)
    return F.udf(statistic, "double")


def joint_difference_test(units: DataFrame, metrics: list[str]) -> DataFrame:
    """One row: the arms' sizes, the difference in means of each integer metric, and the chi-square
    test that all of these differences are zero, which allows for metrics that move together.

    Units without a ``role`` are left out. There is no row if an arm is empty, and no statistic if one
    has a single unit or if a metric follows from the others. Units are summed in one aggregate; only
    its single row meets Python.
    """
    def sums(role: str) -> list[Column]:
        own = F.col("role") == role
        value = {m: F.when(own, F.col(m)).cast("decimal(19,0)") for m in metrics}
        return [F.count_if(own).alias(f"n_{role}"), F.array(*[F.sum(value[m]) for m in metrics]).alias(f"sums_{role}"),
                F.array(*[F.sum(value[a] * value[b]) for a in metrics for b in metrics]).alias(f"products_{role}")]

    row = units.agg(*sums("control"), *sums("treatment")).where("n_control > 0 and n_treatment > 0")
    inputs = [f"{name}_{role}" for role in ("control", "treatment") for name in ("n", "sums", "products")]
    differences = [(F.col("sums_treatment")[i].cast("double") / F.col("n_treatment") - F.col("sums_control")[i].cast("double") / F.col("n_control"))
                   .alias(f"{metric}_difference") for i, metric in enumerate(metrics)]
    found = row.select("n_control", "n_treatment", *differences, _chi_square(len(metrics))(*inputs).alias("chi_square"))
    return found.withColumn("p_value", chi_square_upper_tail("chi_square", len(metrics)))
