"""Treatment versus control: per-arm moments, the wide comparison and report rows.

Input is a per-unit table with an integer metric ``value``, the unit's ``experiment``,
``experiment_group`` (arm as stored) and ``role`` (``'control'``, ``'treatment'`` or
NULL for arms outside the comparison), plus optional segment columns ``by``.

Per arm we keep the sufficient statistics ``n``, ``sum x`` and ``sum x^2`` as exact
integers, collected by a single grouped aggregate with conditional sums (no self-join,
no cross join, partially combined before its shuffle). The sample variance is
``(n sum x^2 - (sum x)^2) / (n (n - 1))`` with the numerator formed exactly in
decimal arithmetic, so it never goes negative and is NULL for a one-unit arm.

Report formulas, for treatment t and control c with means m, variances v:

- ``treatment_percent = round(n / (n_c + n_t), 4)``; ``average = round(m, 4)``;
  ``stdev = round(sqrt(v), 4)``;
- treatment row: ``rate_difference = round(m_t - m_c, 4)``,
  ``rate_lift = round((m_t - m_c) / m_c, 4)``,
  ``t_stat = round((m_t - m_c) / sqrt(v_t / n_t + v_c / n_c), 4)`` (Welch), all from
  unrounded means; ``p_value`` two-sided normal at ``|round(t_stat, 3)|``;
- control row: 0, 0, 0 and p-value 1.

Rounding is half away from zero. A zero divisor gives NULL instead of an error. A
comparison whose control or treatment arm is empty yields no rows.

The p-value comes either from a lookup table of the normal distribution function
(``score decimal(18,3), value double``; a miss, including a NULL statistic, gives 0)
or from the exact tail (:func:`normal_two_sided_p`; NULL for a NULL statistic).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from experiment_analytics.functions.normal import normal_two_sided_p
from experiment_analytics.functions.numeric import round_half_away

REPORT_COLUMNS = ["experiment", "experiment_group", "users", "treatment_percent", "total", "average",
                  "rate_difference", "rate_lift", "stdev", "t_stat", "p_value"]

ROLES = {"control": "c", "treatment": "t"}


def _exact(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def sample_variance(n: Column, s1: Column, s2: Column) -> Column:
    """Sample variance from exact integer moments; NULL when ``n < 2``."""
    numerator = _exact(n) * _exact(s2) - _exact(s1) * _exact(s1)
    return F.try_divide(numerator.cast("double"), (n * (n - F.lit(1))).cast("double"))


def moment_aggs(value: Column, predicate: Column | None, suffix: str) -> list[Column]:
    v = value.cast("bigint")
    square = v.cast("decimal(19,0)") * v.cast("decimal(19,0)")  # of a machine account may exceed a bigint
    if predicate is None:
        return [F.count(F.lit(1)).alias(f"n_{suffix}"), F.sum(v).alias(f"s1_{suffix}"),
                F.sum(square).alias(f"s2_{suffix}")]
    return [F.count_if(predicate).alias(f"n_{suffix}"), F.sum(F.when(predicate, v)).alias(f"s1_{suffix}"),
            F.sum(F.when(predicate, square)).alias(f"s2_{suffix}")]


def arm_summary(values: DataFrame, by: list[str] | tuple = (), value: str = "value") -> DataFrame:
    """Per-arm ``users, total, average, stdev, variance`` for every arm value present (unrounded)."""
    g = values.groupBy(*by, "experiment", "experiment_group").agg(*moment_aggs(F.col(value), None, "a"))
    var = sample_variance(F.col("n_a"), F.col("s1_a"), F.col("s2_a"))
    return g.select(*by, "experiment", "experiment_group", F.col("n_a").alias("users"),
                    F.col("s1_a").alias("total"), (F.col("s1_a") / F.col("n_a")).alias("average"),
                    F.sqrt(var).alias("stdev"), var.alias("variance"))


def arm_moments(values: DataFrame, by: list[str] | tuple = (), value: str = "value") -> DataFrame:
    """One row per ``by`` group and experiment with both arms' exact moments side by side.

    Groups where either arm has no unit are dropped.
    """
    role = F.col("role")
    aggs = []
    for name, sfx in ROLES.items():
        aggs += moment_aggs(F.col(value), role == F.lit(name), sfx)
        aggs.append(F.max(F.when(role == F.lit(name), F.col("experiment_group"))).alias(f"arm_{sfx}"))
    g = values.where(role.isNotNull()).groupBy(*by, "experiment").agg(*aggs)
    return g.where((F.col("n_c") > 0) & (F.col("n_t") > 0))


def welch_columns(moments: DataFrame) -> DataFrame:
    """Add means, variances, difference, lift and the unrounded Welch statistic."""
    n = {sfx: F.col(f"n_{sfx}") for sfx in ROLES.values()}
    mean = {sfx: F.col(f"s1_{sfx}") / n[sfx] for sfx in ROLES.values()}
    var = {sfx: sample_variance(n[sfx], F.col(f"s1_{sfx}"), F.col(f"s2_{sfx}")) for sfx in ROLES.values()}
    out = moments.withColumns({"m_c": mean["c"], "m_t": mean["t"], "v_c": var["c"], "v_t": var["t"]})
    diff = F.col("m_t") - F.col("m_c")
    se = F.sqrt(F.col("v_t") / F.col("n_t") + F.col("v_c") / F.col("n_c"))
    return out.withColumns({"diff": diff, "lift": F.try_divide(diff, F.col("m_c")),
                            "t_raw": F.try_divide(diff, se)})


def lookup_p(t_stat: Column) -> Column:
    """The lookup key ``|round(t_stat, 3)|`` as ``decimal(18,3)``."""
    return F.abs(F.round(t_stat.try_cast("decimal(28,10)"), 3)).cast("decimal(18,3)")


def compare_wide(values: DataFrame, by: list[str] | tuple = (), value: str = "value",
                 cdf: DataFrame | None = None) -> DataFrame:
    """The comparison as one wide row per ``by`` group and experiment.

    ``cdf`` is the normal distribution lookup table; without it the exact tail is used.
    The lookup table has a fixed size (one row per 0.001 of z), so it is broadcast.
    """
    return wide_from_moments(arm_moments(values, by, value), by, cdf)


def wide_from_moments(moments: DataFrame, by: list[str] | tuple = (), cdf: DataFrame | None = None) -> DataFrame:
    """The wide comparison from both arms' exact moments (``n_*, s1_*, s2_*, arm_*`` for c and t)."""
    w = welch_columns(moments)
    w = w.withColumn("t_stat", round_half_away(F.col("t_raw"), 4))
    if cdf is not None:
        table = F.broadcast(cdf.select(F.col("score").cast("decimal(18,3)").alias("_score"),
                                       F.col("value").alias("_cdf")))
        w = (w.withColumn("_key", lookup_p(F.col("t_stat")))
             .join(table, F.col("_key") == F.col("_score"), "left")
             .withColumn("p_value", F.coalesce(F.lit(2.0) * (F.lit(1.0) - F.col("_cdf")), F.lit(0.0)))
             .drop("_key", "_score", "_cdf"))
    else:
        w = w.withColumn("p_value", normal_two_sided_p(lookup_p(F.col("t_stat")).cast("double")))
    total = F.col("n_c") + F.col("n_t")
    return w.select(
        *by, "experiment",
        F.col("arm_t"), F.col("arm_c"),
        F.col("n_t").alias("test_users"), F.col("n_c").alias("control_users"),
        round_half_away(F.col("n_t") / total, 4).alias("test_percent"),
        round_half_away(F.col("n_c") / total, 4).alias("control_percent"),
        F.col("s1_t").alias("test_total"), F.col("s1_c").alias("control_total"),
        round_half_away(F.col("m_t"), 4).alias("test_average"),
        round_half_away(F.col("m_c"), 4).alias("control_average"),
        round_half_away(F.col("diff"), 4).alias("rate_difference"),
        round_half_away(F.col("lift"), 4).alias("rate_lift"),
        round_half_away(F.sqrt(F.col("v_t")), 4).alias("test_stdev"),
        round_half_away(F.sqrt(F.col("v_c")), 4).alias("control_stdev"),
        "t_stat", "p_value")


WIDE_COLUMNS = ["experiment", "test_users", "control_users", "test_percent", "control_percent", "test_total",
                "control_total", "test_average", "control_average", "rate_difference", "rate_lift",
                "test_stdev", "control_stdev", "t_stat", "p_value"]


def report_rows(wide: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Split each wide comparison into a control row and a treatment row."""
    zero = F.lit(0.0)
    control = F.struct(F.col("arm_c").alias("experiment_group"), F.col("control_users").alias("users"),
                       F.col("control_percent").alias("treatment_percent"), F.col("control_total").alias("total"),
                       F.col("control_average").alias("average"), zero.alias("rate_difference"),
                       zero.alias("rate_lift"), F.col("control_stdev").alias("stdev"), zero.alias("t_stat"),
                       F.lit(1.0).alias("p_value"))
    treatment = F.struct(F.col("arm_t").alias("experiment_group"), F.col("test_users").alias("users"),
                         F.col("test_percent").alias("treatment_percent"), F.col("test_total").alias("total"),
                         F.col("test_average").alias("average"), F.col("rate_difference"),
                         F.col("rate_lift"), F.col("test_stdev").alias("stdev"), F.col("t_stat"),
                         F.col("p_value"))
    rows = wide.select(*by, "experiment", F.inline(F.array(control, treatment)))
    return rows.select(*by, *REPORT_COLUMNS)


def compare_report(values: DataFrame, by: list[str] | tuple = (), value: str = "value",
                   cdf: DataFrame | None = None) -> DataFrame:
    """Report rows (control and treatment) per ``by`` group and experiment."""
    return report_rows(compare_wide(values, by, value, cdf), by)
