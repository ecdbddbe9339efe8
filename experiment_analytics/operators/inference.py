"""Further statistical tests and estimates on per-unit tables.

Inputs are per-unit DataFrames (one row per analysed unit with ``role``); every test
reduces them with grouped aggregates to per-arm (or per-stratum, per-value) rows and
finishes with column arithmetic on those few rows. Frequency tables of metric values
(one row per distinct value) replace sorting units wherever ranks or quantiles are
needed, so no step holds an arm's units in one task.

Unless stated, results are unrounded and undefined values (a zero divisor, a one-unit
arm) are NULL; p-values are two-sided normal tails ``erfc(|z| / sqrt 2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from experiment_analytics.functions.normal import Z_80, Z_975, chi_square_upper_tail, normal_two_sided_p
from experiment_analytics.functions.numeric import month_start
from experiment_analytics.operators.comparison import arm_moments, welch_columns
from experiment_analytics.session import materialize

CONTROL, TREATMENT = "control", "treatment"


def _is(role: str) -> Column:
    return F.col("role") == F.lit(role)


def welch_by(values: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    """Per ``by`` group: arm sizes, means, unrounded Welch statistic and its normal p-value."""
    return welch_of(arm_moments(values, by, value))


def welch_of(moments: DataFrame) -> DataFrame:
    """The same from both arms' moments."""
    return welch_columns(moments).withColumn("p_value", normal_two_sided_p(F.col("t_raw")))


def always_valid_p_values(values: DataFrame, look: str, tau: float, level: float = 0.05,
                          monitor_from: Column | None = None, value: str = "value") -> DataFrame:
    """Per look (e.g. per day of data): the mixture sequential probability ratio test of the
    difference in means, whose p-values stay valid however often the test is looked at.

    With difference d and its variance V = v_t/n_t + v_c/n_c at a look, and a normal mixture
    of effects with standard deviation ``tau`` (fixed before looking, in the metric's units),
    the likelihood ratio is sqrt(V / (V + tau^2)) * exp(d^2 tau^2 / (2 V (V + tau^2))); the
    always-valid p-value is the running minimum over looks of min(1, 1 / ratio). Computed in
    log space. Monitoring starts at the look ``monitor_from``, fixed before looking, or at the
    first one; earlier looks are reported with a NULL always-valid p-value (with a handful of
    units the variance estimate is unsteady, and one such look would fix the minimum). The running
    minimum is a window per experiment over one row per look, so each of its partitions
    holds as many rows as there are looks.
    """
    return always_valid_of(arm_moments(values, [look], value), look, tau, level, monitor_from)


def always_valid_of(moments: DataFrame, look: str, tau: float, level: float = 0.05, monitor_from: Column | None = None) -> DataFrame:
    """The test of :func:`always_valid_p_values` from both arms' moments at each look."""
    w = welch_columns(moments)
    var = F.col("v_t") / F.col("n_t") + F.col("v_c") / F.col("n_c")
    tau2 = F.lit(float(tau) ** 2)
    log_ratio = (F.lit(0.5) * F.log(F.try_divide(var, var + tau2))
                 + F.try_divide(F.col("diff") * F.col("diff") * tau2, F.lit(2.0) * var * (var + tau2)))
    started = F.lit(True) if monitor_from is None else F.col(look) >= monitor_from
    w = w.withColumn("_log_ratio", log_ratio).withColumn(
        "_p_look", F.when(started, F.exp(-F.greatest(F.coalesce(F.col("_log_ratio"), F.lit(0.0)), F.lit(0.0)))))
    so_far = Window.partitionBy("experiment").orderBy(look).rowsBetween(Window.unboundedPreceding,
                                                                        Window.currentRow)
    w = w.withColumn("_p", F.min("_p_look").over(so_far))
    return w.select("experiment", look, F.col("n_c").alias("n_control"), F.col("n_t").alias("n_treatment"),
                    F.col("diff").alias("difference"), F.sqrt(var).alias("std_error"),
                    F.col("_log_ratio").alias("log_likelihood_ratio"),
                    normal_two_sided_p(F.col("t_raw")).alias("fixed_horizon_p"),
                    F.col("_p").alias("always_valid_p"), (F.col("_p") < F.lit(level)).alias("significant"))


def mean_difference_intervals(values: DataFrame, z: float = Z_975) -> DataFrame:
    """Per metric: difference in means, its standard error and a two-sided normal interval."""
    w = welch_columns(arm_moments(values, ["metric"]))
    se = F.sqrt(F.col("v_t") / F.col("n_t") + F.col("v_c") / F.col("n_c"))
    return w.select("metric", F.col("diff").alias("difference"), se.alias("std_error"),
                    (F.col("diff") - F.lit(z) * se).alias("ci_low"), (F.col("diff") + F.lit(z) * se).alias("ci_high"))


def minimum_detectable_effect(values: DataFrame, z_alpha: float = Z_975, z_power: float = Z_80) -> DataFrame:
    """Per metric: the smallest true difference detectable at two-sided 5% with 80% power."""
    w = welch_columns(arm_moments(values, ["metric"]))
    mde = F.lit(z_alpha + z_power) * F.sqrt(F.col("v_t") / F.col("n_t") + F.col("v_c") / F.col("n_c"))
    return w.select("metric", F.col("n_c").alias("n_control"), F.col("n_t").alias("n_treatment"),
                    F.col("m_c").alias("control_mean"), mde.alias("mde"),
                    F.try_divide(mde, F.col("m_c")).alias("relative_mde"))


def both_arms(units: DataFrame, aggs: dict[str, Column], by: list[str] | tuple = ()) -> DataFrame:
    """One row per ``by`` group and experiment with each aggregate computed for both arms
    (suffix ``_c`` / ``_t``) and the arm names ``arm_c`` / ``arm_t``; groups missing an arm
    are dropped."""
    out = []
    for role, sfx in ((CONTROL, "c"), (TREATMENT, "t")):
        out.append(F.max(F.when(_is(role), F.col("experiment_group"))).alias(f"arm_{sfx}"))
        out.append(F.count_if(_is(role)).alias(f"n_{sfx}"))
        for name, expr in aggs.items():
            out.append(expr(_is(role)).alias(f"{name}_{sfx}"))
    keys = [*by] + ([] if "experiment" in by else ["experiment"])
    g = units.where(F.col("role").isNotNull()).groupBy(*keys).agg(*out)
    return g.where((F.col("n_c") > 0) & (F.col("n_t") > 0))


def split_arms(wide: DataFrame, control: list[Column], treatment: list[Column], by: list[str] | tuple = ()) -> DataFrame:
    """Turn one wide row per group into a control row and a treatment row."""
    return wide.select(*by, F.inline(F.array(F.struct(*control), F.struct(*treatment))))


def two_proportion_rows(units: DataFrame, success: Column, success_name: str) -> DataFrame:
    """Per arm: users, successes and rate; the treatment row carries the pooled two-proportion
    z-test of the difference in rates, the control row 0, 0 and p-value 1."""
    w = both_arms(units, {"k": lambda is_arm: F.count_if(is_arm & success)})
    rate_c = F.try_divide(F.col("k_c").cast("double"), F.col("n_c").cast("double"))
    rate_t = F.try_divide(F.col("k_t").cast("double"), F.col("n_t").cast("double"))
    q = (F.col("k_c") + F.col("k_t")) / (F.col("n_c") + F.col("n_t"))
    diff = rate_t - rate_c
    z = F.try_divide(diff, F.sqrt(q * (F.lit(1.0) - q) * (F.lit(1.0) / F.col("n_t") + F.lit(1.0) / F.col("n_c"))))
    w = w.withColumn("_z", z)
    control = [F.col("arm_c").alias("experiment_group"), F.col("n_c").alias("users"),
               F.col("k_c").alias(success_name), rate_c.alias("rate"), F.lit(0.0).alias("difference"),
               F.lit(0.0).alias("z"), F.lit(1.0).alias("p_value")]
    treatment = [F.col("arm_t").alias("experiment_group"), F.col("n_t").alias("users"),
                 F.col("k_t").alias(success_name), rate_t.alias("rate"), diff.alias("difference"),
                 F.col("_z").alias("z"), normal_two_sided_p(F.col("_z")).alias("p_value")]
    return split_arms(w, control, treatment)


def ratio_of_totals(units: DataFrame, num: str, den: str, by: list[str] | tuple = ()) -> DataFrame:
    """Per arm (and ``by`` group): ``sum num / sum den`` with its delta-method variance; the
    treatment row carries the z-test of the difference in ratios, the control row 0, 0 and
    p-value 1."""
    aggs = {
        "sn": lambda a: F.sum(F.when(a, F.col(num))),
        "sd": lambda a: F.sum(F.when(a, F.col(den))),
        "vnn": lambda a: F.var_samp(F.when(a, F.col(num))),
        "vdd": lambda a: F.var_samp(F.when(a, F.col(den))),
        "cnd": lambda a: F.covar_samp(F.when(a, F.col(num)), F.when(a, F.col(den))),
    }
    w = both_arms(units, aggs, by)
    for sfx in ("c", "t"):
        n = F.col(f"n_{sfx}")
        ratio = F.try_divide(F.col(f"sn_{sfx}").cast("double"), F.col(f"sd_{sfx}").cast("double"))
        mean_d = F.col(f"sd_{sfx}") / n
        var = F.try_divide(F.col(f"vnn_{sfx}") - F.lit(2.0) * ratio * F.col(f"cnd_{sfx}")
                           + ratio * ratio * F.col(f"vdd_{sfx}"), n * mean_d * mean_d)
        w = w.withColumn(f"r_{sfx}", ratio).withColumn(f"var_{sfx}", F.when(n >= 2, var))
    diff = F.col("r_t") - F.col("r_c")
    w = w.withColumn("_diff", diff).withColumn("_z", F.try_divide(diff, F.sqrt(F.col("var_t") + F.col("var_c"))))
    control = [F.col("arm_c").alias("experiment_group"), F.col("n_c").alias("users"), F.col("r_c").alias("ratio"),
               F.col("var_c").alias("variance"), F.lit(0.0).alias("difference"), F.lit(0.0).alias("z"),
               F.lit(1.0).alias("p_value")]
    treatment = [F.col("arm_t").alias("experiment_group"), F.col("n_t").alias("users"), F.col("r_t").alias("ratio"),
                 F.col("var_t").alias("variance"), F.col("_diff").alias("difference"), F.col("_z").alias("z"),
                 normal_two_sided_p(F.col("_z")).alias("p_value")]
    return split_arms(w, control, treatment, by)


def cluster_robust_comparison(units: DataFrame, value: str, cluster: str) -> DataFrame:
    """Difference in arm means with a cluster-robust variance per arm:
    ``sum over clusters g of (sum over the arm's units in g of (y - mean))^2 / n^2``.

    Per-cluster sums are aggregated first; each arm's mean (one row per arm) is then
    broadcast back to them, so no arm's units gather in one task.
    """
    u = units.where(F.col("role").isNotNull())
    keys = ["experiment", "role"]
    per_cluster = materialize(u.groupBy(*keys, cluster).agg(F.count(F.lit(1)).alias("ng"), F.sum(value).alias("sg"),
                                                            F.max("experiment_group").alias("arm")))
    arms = per_cluster.groupBy(*keys).agg(F.sum("ng").alias("n"), F.sum("sg").alias("s"),
                                          F.count(F.lit(1)).alias("companies"), F.max("arm").alias("experiment_group"))
    arms = arms.withColumn("m", F.col("s") / F.col("n"))
    # arms holds one row per experiment and arm
    dev = per_cluster.join(F.broadcast(arms.select(*keys, "m")), keys)
    ss = dev.groupBy(*keys).agg(F.sum((F.col("sg") - F.col("ng") * F.col("m")) ** 2).alias("ss"))
    stats = arms.join(ss, keys).withColumn(
        "variance", F.try_divide(F.col("ss"), (F.col("n") * F.col("n")).cast("double")))
    w = both_arms(stats, {
        "users": lambda a: F.sum(F.when(a, F.col("n"))),
        "companies": lambda a: F.sum(F.when(a, F.col("companies"))),
        "avg": lambda a: F.max(F.when(a, F.col("m"))),
        "var": lambda a: F.max(F.when(a, F.col("variance"))),
    })
    diff = F.col("avg_t") - F.col("avg_c")
    w = w.withColumn("_diff", diff).withColumn("_z", F.try_divide(diff, F.sqrt(F.col("var_t") + F.col("var_c"))))
    control = [F.col("arm_c").alias("experiment_group"), F.col("users_c").alias("users"),
               F.col("companies_c").alias("companies"), F.col("avg_c").alias("average"),
               F.col("var_c").alias("variance"), F.lit(0.0).alias("difference"), F.lit(0.0).alias("z"),
               F.lit(1.0).alias("p_value")]
    treatment = [F.col("arm_t").alias("experiment_group"), F.col("users_t").alias("users"),
                 F.col("companies_t").alias("companies"), F.col("avg_t").alias("average"),
                 F.col("var_t").alias("variance"), F.col("_diff").alias("difference"), F.col("_z").alias("z"),
                 normal_two_sided_p(F.col("_z")).alias("p_value")]
    return split_arms(w, control, treatment)


def cuped_comparison(units: DataFrame, y: str, x: str) -> DataFrame:
    """CUPED: compare arms on ``Z = Y - theta (X - mean X)`` with
    ``theta = cov(X, Y) / var(X)`` over both arms (0 when var(X) is 0 or undefined)."""
    u = materialize(units.where(F.col("role").isNotNull()).select("experiment", "experiment_group", "role", x, y))
    pooled = u.groupBy("experiment").agg(
        F.coalesce(F.try_divide(F.covar_samp(x, y), F.var_samp(x)), F.lit(0.0)).alias("theta"),
        F.avg(x).alias("mean_x"))
    # one row per experiment
    adj = u.join(F.broadcast(pooled), "experiment").withColumn(
        "z", F.col(y) - F.col("theta") * (F.col(x) - F.col("mean_x")))
    w = both_arms(adj, {
        "avg": lambda a: F.avg(F.when(a, F.col(y))),
        "zavg": lambda a: F.avg(F.when(a, F.col("z"))),
        "zvar": lambda a: F.var_samp(F.when(a, F.col("z"))),
        "theta": lambda a: F.max(F.col("theta")),
    })
    diff = F.col("zavg_t") - F.col("zavg_c")
    se = F.sqrt(F.col("zvar_t") / F.col("n_t") + F.col("zvar_c") / F.col("n_c"))
    w = w.withColumn("_diff", diff).withColumn("_t", F.try_divide(diff, se))
    common = [F.col("theta_c").alias("theta")]
    control = [F.col("arm_c").alias("experiment_group"), *common, F.col("n_c").alias("users"),
               F.col("avg_c").alias("average"), F.col("zavg_c").alias("adjusted_average"),
               F.sqrt(F.col("zvar_c")).alias("adjusted_stdev"), F.lit(0.0).alias("difference"),
               F.lit(0.0).alias("t_stat"), F.lit(1.0).alias("p_value")]
    treatment = [F.col("arm_t").alias("experiment_group"), *common, F.col("n_t").alias("users"),
                 F.col("avg_t").alias("average"), F.col("zavg_t").alias("adjusted_average"),
                 F.sqrt(F.col("zvar_t")).alias("adjusted_stdev"), F.col("_diff").alias("difference"),
                 F.col("_t").alias("t_stat"), normal_two_sided_p(F.col("_t")).alias("p_value")]
    return split_arms(w, control, treatment)


def post_stratified_difference(values: DataFrame, stratum: str, min_units: int = 2) -> DataFrame:
    """Difference in means estimated within strata and combined by stratum size.

    Only strata where both arms have at least ``min_units`` units count. One row:
    ``strata, difference, std_error, z, p_value``.
    """
    w = welch_columns(arm_moments(values, [stratum]))
    w = w.where((F.col("n_c") >= min_units) & (F.col("n_t") >= min_units))
    size = (F.col("n_c") + F.col("n_t")).cast("double")
    var_s = F.col("v_t") / F.col("n_t") + F.col("v_c") / F.col("n_c")
    agg = (w.groupBy("experiment").agg(F.count(F.lit(1)).alias("strata"), F.sum(size).alias("_n"),
                                       F.sum(size * F.col("diff")).alias("_sd"),
                                       F.sum(size * size * var_s).alias("_sv")))
    diff = F.col("_sd") / F.col("_n")
    se = F.sqrt(F.col("_sv")) / F.col("_n")
    z = F.try_divide(diff, se)
    return agg.select(F.col("strata").cast("bigint"), diff.alias("difference"), se.alias("std_error"),
                      z.alias("z"), normal_two_sided_p(z).alias("p_value"))


def rank_sum_test(values: DataFrame) -> DataFrame:
    """Per metric: Mann-Whitney U of treatment versus control with mid-ranks for ties and the
    tie-corrected normal approximation (no continuity correction).

    Ranks come from the frequency table of values per metric (one row per distinct value
    with both arms' counts), ordered within each metric.
    """
    freq = (values.where(F.col("role").isNotNull())
            .groupBy("metric", "value").agg(F.count_if(_is(CONTROL)).alias("fc"),
                                            F.count_if(_is(TREATMENT)).alias("ft")))
    below = (Window.partitionBy("metric").orderBy("value")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    s = F.col("fc") + F.col("ft")
    ranked = freq.withColumn("_upto", F.sum(s).over(below)).withColumn(
        "_mid", (F.col("_upto") - s).cast("double") + (s + 1) / F.lit(2.0))
    agg = ranked.groupBy("metric").agg(F.sum("fc").alias("n_c"), F.sum("ft").alias("n_t"),
                                       F.sum(F.col("ft") * F.col("_mid")).alias("r_t"),
                                       F.sum(F.pow(s.cast("double"), F.lit(3.0)) - s).alias("ties"))
    n_c, n_t = F.col("n_c").cast("double"), F.col("n_t").cast("double")
    big_n = n_c + n_t
    u = F.col("r_t") - n_t * (n_t + 1) / F.lit(2.0)
    var = n_t * n_c / F.lit(12.0) * ((big_n + 1) - F.try_divide(F.col("ties"), big_n * (big_n - 1)))
    z = F.try_divide(u - n_t * n_c / F.lit(2.0), F.sqrt(var))
    return agg.where((F.col("n_c") > 0) & (F.col("n_t") > 0)).select(
        "metric", F.col("n_c").alias("n_control"), F.col("n_t").alias("n_treatment"), u.alias("u_stat"),
        z.alias("z"), normal_two_sided_p(z).alias("p_value"))


def benjamini_hochberg(tests: DataFrame, key: str, p: str = "p_value", level: float = 0.05) -> DataFrame:
    """Benjamini-Hochberg adjusted p-values over the tests with a non-null p-value.

    ``adjusted_p`` of the i-th smallest of m p-values is ``min over j >= i of m p_(j) / j``,
    capped at 1; tests with a NULL p-value get NULL. The window runs over one row per test
    (e.g. per event name), a set bounded by the catalogue of tests, not by the data.
    """
    tests = materialize(tests)
    counted = tests.where(F.col(p).isNotNull())
    ordered = Window.orderBy(F.col(p), F.col(key))
    m = Window.partitionBy()
    ranked = counted.withColumn("_i", F.row_number().over(ordered)).withColumn("_m", F.count(F.lit(1)).over(m))
    suffix = Window.orderBy(F.col("_i").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    adjusted = ranked.withColumn("_adj", F.least(F.lit(1.0), F.min(F.col("_m") * F.col(p) / F.col("_i")).over(suffix)))
    out = tests.join(adjusted.select(key, "_adj"), key, "left")
    return out.withColumn("adjusted_p", F.col("_adj")).withColumn(
        "significant", F.col("_adj") < F.lit(level)).drop("_adj")


def sample_ratio_mismatch(assignments: DataFrame, specs: DataFrame) -> DataFrame:
    """Per experiment in ``specs``: distinct accounts in control and treatment and the chi-square
    test (1 degree of freedom) of an equal split."""
    s = specs.select("experiment", "control_arm", "treatment_arm")
    # specs has one row per experiment.
    acc = (assignments.select("experiment", "experiment_group", "user_id")
           .join(F.broadcast(s), "experiment")
           .where((F.col("experiment_group") == F.col("control_arm"))
                  | (F.col("experiment_group") == F.col("treatment_arm")))
           .select("experiment", (F.col("experiment_group") == F.col("control_arm")).alias("is_c"), "user_id")
           .distinct())
    g = acc.groupBy("experiment").agg(F.count_if(F.col("is_c")).alias("n_control"),
                                      F.count_if(~F.col("is_c")).alias("n_treatment"))
    nc, nt = F.col("n_control").cast("double"), F.col("n_treatment").cast("double")
    n = (nc + nt) / F.lit(2.0)
    chi = (nc - n) * (nc - n) / n + (nt - n) * (nt - n) / n
    return g.select("experiment", "n_control", "n_treatment", (nt / (nc + nt)).alias("treatment_share"),
                    chi.alias("chi_square"), chi_square_upper_tail(chi, 1).alias("p_value"))


def independence_test(pairs: DataFrame, category: str, arm: str = "experiment_group",
                      control: str = "control_group", treatment: str = "test_group",
                      count_name: str = "categories") -> DataFrame:
    """Pearson chi-square test of independence between ``category`` and the two arms.

    ``pairs`` holds one row per counted unit. Uses ``chi2 = N (sum_i o_ic^2 / (R_i C_c) +
    sum_i o_it^2 / (R_i C_t)) - N``, so one grouped aggregate per category and one global
    aggregate suffice. Degrees of freedom: categories with at least one unit, minus one.
    """
    cats = pairs.groupBy(category).agg(F.count_if(F.col(arm) == control).alias("oc"),
                                       F.count_if(F.col(arm) == treatment).alias("ot"))
    cats = cats.where((F.col("oc") + F.col("ot")) > 0)
    r = (F.col("oc") + F.col("ot")).cast("double")
    agg = cats.agg(F.count(F.lit(1)).alias("k"), F.sum("oc").alias("cc"), F.sum("ot").alias("ct"),
                   F.sum(F.col("oc") * F.col("oc") / r).alias("a"), F.sum(F.col("ot") * F.col("ot") / r).alias("b"))
    n = (F.col("cc") + F.col("ct")).cast("double")
    chi = n * (F.try_divide(F.col("a"), F.col("cc").cast("double"))
               + F.try_divide(F.col("b"), F.col("ct").cast("double"))) - n
    dof = (F.col("k") - 1).cast("bigint")
    return agg.select(F.col("k").cast("bigint").alias(count_name), chi.alias("chi_square"),
                      dof.alias("degrees_of_freedom"), chi_square_upper_tail(chi, dof).alias("p_value"))


def activation_balance_test(assignments: DataFrame, members: DataFrame, experiment: str,
                            control: str = "control_group", treatment: str = "test_group") -> DataFrame:
    """Chi-square test that the arms draw distinct known accounts evenly across activation months
    (accounts without an activation are left out; an account in both arms counts in both)."""
    acc = (assignments.where((F.col("experiment") == experiment)
                             & F.col("experiment_group").isin(control, treatment))
           .select("experiment_group", "user_id").distinct()
           .join(members.where(F.col("activated_at").isNotNull()).select("user_id", "activated_at"), "user_id"))
    pairs = acc.select("experiment_group", month_start("activated_at").alias("month"))
    return independence_test(pairs, "month", control=control, treatment=treatment, count_name="months")
