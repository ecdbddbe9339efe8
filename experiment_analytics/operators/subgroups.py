"""Subgroups of units in which a treatment works differently, without fooling oneself.

Units are split at random into two halves. One half chooses the subgroups, the other measures the effect
in each, so that an effect is never measured on the units that made it stand out.

Subgroups come from a tree. A node is split where the effect on the units with one value of one feature
differs most from that on the others, in standard errors, and only if a difference so large is rare
when arms are dealt at random: the same search runs on many redrawn allocations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from experiment_analytics.session import materialize

REDRAWS = 399
LEVEL = 0.05
# A feature value splits a node if it holds at least this share of the units, and the others do too:
# with few units, a single busy account looks like an effect.
SMALLEST_SHARE = 0.2
MAX_DEPTH = 2
CHUNK = 4096


def half_of(account: str = "user_id", seed: int = 20140601) -> Column:
    """``choose`` or ``measure``, with equal chance; all units of an account fall into one half."""
    return F.when(F.pmod(F.xxhash64(F.lit(seed), F.col(account)), F.lit(2)) == 0, "choose").otherwise("measure")


def _has(feature: str, value: str | None) -> Column:
    return F.col(feature).eqNullSafe(F.lit(value).cast("string"))


def _frequent_values(cells: DataFrame, features: list[str], smallest_share: float) -> list[tuple[str, str | None]]:
    """The values that can split a node: at most ``1 / smallest_share`` of each feature."""
    values = cells.select("units", F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features])))
    counts = values.groupBy("feature", "value").agg(F.sum("units").alias("n"))
    share = F.col("n") / F.lit(cells.agg(F.sum("units")).first()[0])
    found = counts.where(share.between(smallest_share, 1 - smallest_share)).select("feature", "value").collect()
    return sorted(((r.feature, r.value) for r in found), key=lambda c: (c[0], c[1] is None, c[1] or ""))


def _contrasts(sums: np.ndarray) -> np.ndarray:
    """Differences of effects in standard errors. ``sums`` has units, sum and sum of squares (last axis)
    by allocation, arm and candidate; the last candidate is the whole node."""
    parts = np.stack([sums[:, :, :-1], sums[:, :, -1:] - sums[:, :, :-1]])  # with the value, without it
    n, s1, s2 = np.moveaxis(parts, -1, 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        means = s1 / n
        spread = np.maximum(s2 - s1 * means, 0) / (n - 1) / n
        effects = means[:, :, 1] - means[:, :, 0]
        difference, error = np.abs(effects[0] - effects[1]), np.sqrt(spread.sum(axis=(0, 2)))
        z = np.where(difference > 1e-9, difference / error, 0.0)
    return np.where((n >= 2).all(axis=(0, 2)), z, 0.0)


def _best_split(cells: DataFrame, features: list[str], redraws: int, level: float, smallest_share: float) -> tuple[str, str | None] | None:
    candidates = _frequent_values(cells, features, smallest_share)
    if not candidates:
        return None
    treated, units = cells.agg(F.sum("treated"), F.sum("units")).first()
    share = treated / units

    def sums_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((redraws + 1, 2, len(candidates) + 1, 3))
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                rows = batch.iloc[start:start + CHUNK]
                n = rows["units"].to_numpy()
                # Each cell has its own seed: the draws don't depend on how cells are spread over tasks.
                drawn = np.stack([np.random.default_rng(seed).binomial(k, share, redraws) for seed, k in zip(rows["seed"], n, strict=True)], axis=1)
                in_treatment = np.vstack([rows["treated"].to_numpy(), drawn]).astype(float)
                members = rows[[f"c{i}" for i in range(len(candidates))]].to_numpy(dtype=float)
                members = np.hstack([members, np.ones((len(rows), 1))])
                value = rows["value"].to_numpy(dtype=float)
                for arm, count in enumerate((n - in_treatment, in_treatment)):
                    for power in range(3):
                        sums[:, arm, :, power] += (count * value ** power) @ members
        if sums.any():  # else this task had no cells
            yield pd.DataFrame({"place": np.arange(sums.size), "total": sums.ravel()})

    marked = cells.select("units", "treated", "value", F.shiftrightunsigned(F.xxhash64(*features, "value"), 1).alias("seed"),
                          *[_has(*candidate).alias(f"c{i}") for i, candidate in enumerate(candidates)])
    # As many sums as there are allocations and candidates, whatever the number of units.
    totals = marked.mapInPandas(sums_of, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    z = _contrasts(totals.sort_values("place")["total"].to_numpy().reshape(redraws + 1, 2, len(candidates) + 1, 3))
    best = int(z[0].argmax())
    as_large = int((z[1:].max(axis=1) >= z[0, best]).sum())
    return candidates[best] if (1 + as_large) / (1 + redraws) <= level else None


def choose_subgroups(units: DataFrame, features: list[str], value: str, *, redraws: int = REDRAWS, level: float = LEVEL,
                     smallest_share: float = SMALLEST_SHARE, max_depth: int = MAX_DEPTH) -> list[Column]:
    """Conditions on ``features`` (strings, NULL is a value) that divide all units into subgroups, learned
    from ``units`` with their ``role``. There is one, always true, if no effect differs.

    Units are counted by features and value first, and every node works on these counts.
    """
    cells = materialize(units.where(F.col("role").isNotNull()).groupBy(*features, F.col(value).alias("value")).agg(
        F.count(F.lit(1)).alias("units"), F.count_if(F.col("role") == "treatment").alias("treated")))

    def grow(condition: Column, depth: int) -> list[Column]:
        split = _best_split(cells.where(condition), features, redraws, level, smallest_share) if depth < max_depth else None
        if split is None:
            return [condition]
        return grow(condition & _has(*split), depth + 1) + grow(condition & ~_has(*split), depth + 1)
    return grow(F.lit(True), 0)


def subgroup_effects(units: DataFrame, features: list[str], value: str, **options) -> DataFrame:
    """Every unit with its ``half``, its ``subgroup`` (from 1), and that subgroup's ``effect`` with its
    ``std_error``: the difference in mean ``value`` between the arms, over the measuring half only. NULL where
    an arm has no unit there (for the error: fewer than two)."""
    halves = materialize(units.where(F.col("role").isNotNull()).withColumn("half", half_of()))
    groups = choose_subgroups(halves.where("half = 'choose'"), features, value, **options)
    number = F.coalesce(*[F.when(condition, F.lit(i)) for i, condition in enumerate(groups, 1)])
    marked = halves.withColumn("subgroup", number)
    own = {role: F.when((F.col("half") == "measure") & (F.col("role") == role), F.col(value)) for role in ("control", "treatment")}
    error = sum(F.try_divide(F.var_samp(v), F.count(v)) for v in own.values())
    effects = marked.groupBy("subgroup").agg((F.avg(own["treatment"]) - F.avg(own["control"])).alias("effect"), F.sqrt(error).alias("std_error"))
    return marked.join(F.broadcast(effects), "subgroup")
