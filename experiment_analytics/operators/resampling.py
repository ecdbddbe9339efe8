"""Resampling tests: percentile bootstrap of the lift and a permutation test of the difference.

Both work from the frequency table of per-unit values (one row per arm and distinct
value), never from the units themselves. For integer metrics such as logins per unit
the table is tiny compared with the units, and it is a sufficient statistic:

- a bootstrap resample of an arm's ``n`` units is a multinomial draw of ``n`` over the
  arm's distinct values with probabilities ``count / n``;
- a random relabelling of the pooled units is a multivariate hypergeometric draw of
  ``n_t`` units (the treatment arm) from the pooled counts.

Resamples are split into blocks; each block is one ``applyInPandas`` group holding one
copy of the frequency table and drawing its resamples with numpy, seeded by block, so
the result is reproducible and the work spreads over tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from experiment_analytics.functions.normal import Z_975
from experiment_analytics.session import materialize

CONTROL, TREATMENT = "control", "treatment"


def value_frequencies(units: DataFrame, value: str) -> DataFrame:
    """``role, v, f``: the number of units of each arm with each value."""
    return (units.where(F.col("role").isNotNull())
            .groupBy("role", F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("f")))


def _blocks(freq: DataFrame, total: int, block_size: int) -> DataFrame:
    n_blocks = -(-total // block_size)
    return freq.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))


def bootstrap_means(freq: DataFrame, resamples: int, block_size: int = 250, seed: int = 20140601) -> DataFrame:
    """``role, resample, mean``: the mean of each bootstrap resample of each arm."""
    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("v")  # the order of a shuffle differs between runs
        role = pdf["role"].iloc[0]
        block = int(pdf["block"].iloc[0])
        start = block * block_size
        count = min(block_size, resamples - start)
        values = pdf["v"].to_numpy(dtype=float)
        freqs = pdf["f"].to_numpy(dtype=np.int64)
        n = int(freqs.sum())
        rng = np.random.default_rng([seed, block, 0 if role == CONTROL else 1])
        draws = rng.multinomial(n, freqs / n, size=max(count, 0))
        means = draws @ values / n
        return pd.DataFrame({"role": role, "resample": np.arange(start, start + len(means)), "mean": means})

    return (_blocks(freq, resamples, block_size)
            .groupBy("role", "block").applyInPandas(draw, "role string, resample long, mean double"))


def bootstrap_lift_interval(units: DataFrame, value: str, resamples: int = 2000, level: float = 0.95) -> DataFrame:
    """One row: the observed lift ``mean_t / mean_c - 1``, the percentile interval of the resampled
    lifts (resamples whose control mean is 0 are skipped) and the number of resamples used."""
    freq = materialize(value_frequencies(units, value))
    is_t, is_c = F.col("role") == TREATMENT, F.col("role") == CONTROL
    observed = freq.groupBy().agg(
        (F.try_divide(F.sum(F.when(is_t, F.col("v") * F.col("f"))) / F.sum(F.when(is_t, F.col("f"))),
                      F.sum(F.when(is_c, F.col("v") * F.col("f"))) / F.sum(F.when(is_c, F.col("f"))))
         - 1).alias("lift")).select(F.lit(True).alias("observed"), "lift")
    means = bootstrap_means(freq, resamples)
    by_resample = means.groupBy("resample").agg(F.max(F.when(is_t, F.col("mean"))).alias("t"),
                                                F.max(F.when(is_c, F.col("mean"))).alias("c"))
    lifts = by_resample.where(F.col("c") != 0).select(F.lit(False).alias("observed"),
                                                      (F.col("t") / F.col("c") - 1).alias("lift"))
    alpha = (1 - level) / 2
    resampled = F.when(~F.col("observed"), F.col("lift"))
    return observed.unionByName(lifts).agg(
        F.max(F.when(F.col("observed"), F.col("lift"))).alias("lift"),
        F.percentile(resampled, F.lit(alpha)).alias("ci_low"),
        F.percentile(resampled, F.lit(1 - alpha)).alias("ci_high"),
        F.count_if(~F.col("observed")).alias("resamples"))


def draw_units(rng: np.random.Generator, available: np.ndarray, size: int) -> np.ndarray:
    """How many of ``size`` units drawn without repeats have each value: each unit is taken
    with the same chance, and then as many as are missing or over are added or dropped."""
    taken = rng.binomial(available, size / available.sum())
    over = int(taken.sum()) - size
    pool = taken if over > 0 else available - taken
    picks = rng.choice(int(pool.sum()), abs(over), replace=False, shuffle=False)
    change = np.bincount(np.searchsorted(np.cumsum(pool), picks, side="right"), minlength=len(pool))
    return taken - change if over > 0 else taken + change


def permutation_test(units: DataFrame, value: str, permutations: int = 4000, block_size: int = 500,
                     seed: int = 20140701) -> DataFrame:
    """One row: observed difference in means, number of permutations and the permutation p-value
    ``(1 + #{|difference| >= |observed|}) / (1 + permutations)``."""
    freq = value_frequencies(units, value)
    pooled = freq.groupBy("v").agg(F.sum("f").alias("f"),
                                   F.sum(F.when(F.col("role") == TREATMENT, F.col("f")).otherwise(0)).alias("ft"))

    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("v")  # the order of a shuffle differs between runs
        block = int(pdf["block"].iloc[0])
        start = block * block_size
        count = max(0, min(block_size, permutations - start))
        values = pdf["v"].to_numpy(dtype=float)
        colors = pdf["f"].to_numpy(dtype=np.int64)
        in_t = pdf["ft"].to_numpy(dtype=np.int64)
        n, n_t = int(colors.sum()), int(in_t.sum())
        s, s_t = float(colors @ values), float(in_t @ values)
        observed = s_t / n_t - (s - s_t) / (n - n_t)
        rng = np.random.default_rng([seed, block])
        drawn = np.array([draw_units(rng, colors, n_t) @ values for _ in range(count)])
        diffs = drawn / n_t - (s - drawn) / (n - n_t)
        extreme = np.abs(diffs) >= abs(observed) - 1e-12 * max(1.0, abs(observed))
        return pd.DataFrame({"difference": [observed], "permutations": [count], "extreme": [int(extreme.sum())]})

    counts = (_blocks(pooled, permutations, block_size).groupBy("block")
              .applyInPandas(draw, "difference double, permutations long, extreme long"))
    return counts.agg(F.max("difference").alias("difference"), F.sum("permutations").alias("permutations"),
                      F.sum("extreme").alias("extreme")).select(
        "difference", F.col("permutations").cast("bigint"),
        ((F.col("extreme") + 1) / (F.col("permutations") + 1)).alias("p_value"))


def false_positive_rates(values: DataFrame, splits: int = 4000, z: float = Z_975, block_size: int = 250, seed: int = 20140501) -> DataFrame:
    """Per ``metric`` of at least four units: how often the two-sided 5% test finds a difference
    between two random halves of the same units, where there is none.

    ``values`` has a row per unit and metric. Halves differ in size by at most one unit; they are
    drawn from the number of units with each value, so the work does not grow with the units.
    """
    freq = values.groupBy("metric", F.col("value").cast("double").alias("v")).agg(F.count(F.lit(1)).alias("f"))

    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("v")  # the order of a shuffle differs between runs
        metric, block = pdf["metric"].iloc[0], int(pdf["block"].iloc[0])
        count = min(block_size, splits - block * block_size)
        v, units = pdf["v"].to_numpy(dtype=float), pdf["f"].to_numpy(dtype=np.int64)
        n = int(units.sum())
        rng = np.random.default_rng([seed, block, *metric.encode()])
        found = 0
        for _ in range(count if n >= 4 else 0):
            half = draw_units(rng, units, n // 2)
            stats = []
            for some, size in ((half, n // 2), (units - half, n - n // 2)):
                mean = some @ v / size
                stats.append((mean, some @ (v - mean) ** 2 / (size - 1) / size))
            (m1, v1), (m2, v2) = stats
            found += v1 + v2 > 0 and abs(m1 - m2) > z * np.sqrt(v1 + v2)
        return pd.DataFrame({"metric": [metric], "accounts": [n], "splits": [count], "found": [int(found)]})

    rates = _blocks(freq, splits, block_size).groupBy("metric", "block").applyInPandas(draw, "metric string, accounts long, splits long, found long")
    return rates.groupBy("metric").agg(F.max("accounts").alias("accounts"), F.sum("splits").alias("splits"),
                                       (F.sum("found") / F.sum("splits")).alias("false_positive_rate")).where("accounts >= 4")
