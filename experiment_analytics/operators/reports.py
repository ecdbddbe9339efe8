"""Experiment reports over the input tables: the analysed units of one experiment
with their metrics, and the treatment-versus-control report of any metric.

The headline metrics are computed together in one pass over the activity log:

- ``logins``: attributed rows named exactly ``login`` (0 allowed);
- ``login_days``: distinct calendar dates of those rows;
- ``messages``: attributed rows named exactly ``send_message``;
- ``attributed_rows``: all attributed rows.

The analysed population is conditional on activity: a unit with no attributed row
is left out, one with attributed rows but none of the metric's events scores 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from experiment_analytics.functions.numeric import cohort_of, ts
from experiment_analytics.operators.attribution import HEADLINE, UnitMetrics, attribute, unit_metrics
from experiment_analytics.operators.comparison import (REPORT_COLUMNS, compare_report, compare_wide, report_rows,
                                                        wide_from_moments)
from experiment_analytics.operators.population import experiment_units, role_of, spec_window_filter, with_spec_columns
from experiment_analytics.session import materialize
from experiment_analytics.sources.tables import Tables
from experiment_analytics.spec import ExperimentSpec

HEADLINE_METRICS = ["logins", "login_days", "messages"]


def existing_only(spec: ExperimentSpec) -> Column:
    """Units activated strictly before the spec's cutoff (NULL activations excluded)."""
    return F.col("activated_at") < ts(spec.cutoff)


def analysed_units(tables: Tables, spec: ExperimentSpec, *, metrics: UnitMetrics = HEADLINE,
                   member_columns: tuple[str, ...] = ("activated_at",), exposure_columns: tuple[str, ...] = (),
                   unit_filter: Column | None = None, normalize: bool = False, strategy: str = "auto") -> DataFrame:
    """One row per analysed unit of ``spec.experiment`` with its metrics and ``role``.

    ``unit_filter`` restricts the units before the activity join (e.g. existing accounts).
    """
    units = experiment_units(tables.assignments, tables.members, spec.experiment, member_columns=member_columns,
                             exposure_columns=exposure_columns)
    if unit_filter is not None:
        units = units.where(unit_filter)
    attributed = attribute(units, tables.activity, end=spec.end, event_type=spec.event_type,
                           normalize=normalize, strategy=strategy)
    per_unit = unit_metrics(attributed, units.columns, metrics)
    return per_unit.withColumn("role", role_of(F.col("experiment_group"), spec.control, spec.treatment))


def metric_report(tables: Tables, spec: ExperimentSpec, metric: str, *, existing: bool = False,
                  exact_p: bool = False, normalize: bool = False) -> DataFrame:
    """Treatment-versus-control report rows of one per-unit metric.

    ``existing`` keeps accounts activated before the cutoff; ``exact_p`` takes the p-value
    from the exact normal tail instead of the lookup table.
    """
    units = analysed_units(tables, spec, unit_filter=existing_only(spec) if existing else None,
                           normalize=normalize)
    values = units.select("experiment", "experiment_group", "role", F.col(metric).alias("value"))
    return compare_report(values, cdf=None if exact_p else tables.normal_cdf)


def metric_comparison_wide(tables: Tables, spec: ExperimentSpec, metric: str) -> DataFrame:
    units = analysed_units(tables, spec)
    values = units.select("experiment", "experiment_group", "role", F.col(metric).alias("value"))
    return compare_wide(values, cdf=tables.normal_cdf).drop("arm_t", "arm_c")


def cohort_metric_report(tables: Tables, spec: ExperimentSpec, metrics: list[str] = HEADLINE_METRICS) -> DataFrame:
    """The report for each metric and account cohort (``existing``, ``new``), from one pass.

    Units with a NULL activation belong to no cohort and are left out.
    """
    units = analysed_units(tables, spec)
    units = units.withColumn("cohort", cohort_of("activated_at", ts(spec.cutoff))).where(F.col("cohort").isNotNull())
    values = units.unpivot(["experiment", "experiment_group", "role", "cohort"], metrics, "metric", "value")
    return compare_report(values, by=["metric", "cohort"], cdf=tables.normal_cdf)


def segment_report(tables: Tables, spec: ExperimentSpec, segment: str, metric: str = "logins",
                   exposure_columns: tuple[str, ...] = (), member_columns: tuple[str, ...] = ("activated_at",),
                   segment_expr: Column | None = None) -> DataFrame:
    """The report of ``metric`` within each value of a unit attribute (NULL its own segment),
    one experiment, so rows are keyed by segment and arm.

    The attribute is an exposure-row column (location, device), a member column
    (language) or ``segment_expr`` over the unit's columns (tenure). Segments with an
    empty arm have no rows.
    """
    units = analysed_units(tables, spec, member_columns=member_columns, exposure_columns=exposure_columns)
    seg = F.col(segment) if segment_expr is None else segment_expr
    values = units.select(seg.alias(segment), "experiment", "experiment_group", "role", F.col(metric).alias("value"))
    return compare_report(values, by=[segment], cdf=tables.normal_cdf).drop("experiment")


# Tenure bands at exposure, in days since activation (upper bound exclusive).
TENURE_SEGMENTS_DAYS = [(30, "under_30d"), (182, "30d_to_182d"), (365, "182d_to_365d")]


def tenure_segment(exposure: Column, activated_at: Column) -> Column:
    """Account tenure at exposure: under 30 days (negative included), under 182, under 365,
    over 365, or ``unknown`` without an activation."""
    micros = F.timestamp_diff("MICROSECOND", activated_at, exposure)
    label = F.when(activated_at.isNull(), F.lit("unknown"))
    for days, name in TENURE_SEGMENTS_DAYS:
        label = label.when(micros < F.lit(days * 86_400_000_000), F.lit(name))
    return label.otherwise(F.lit("over_365d"))


def event_name_reports(tables: Tables, spec: ExperimentSpec) -> DataFrame:
    """The report of the per-unit count of every event name among attributed rows.

    Every analysed unit takes part in every name's comparison, with 0 when it has no
    such row. The zeros are never materialised: per name and arm, ``sum x`` and
    ``sum x^2`` come from the units that have the name, and ``n`` is the arm's number
    of analysed units, joined in from a one-row-per-experiment table. Both come from
    one aggregate of the attributed rows per unit and name.
    """
    units = experiment_units(tables.assignments, tables.members, spec.experiment, member_columns=())
    attributed = attribute(units, tables.activity, end=spec.end, event_type=spec.event_type)
    role = role_of(F.col("experiment_group"), spec.control, spec.treatment)
    unit_keys = ["experiment", "experiment_group", "user_id"]
    per_unit_name = materialize(attributed.withColumn("role", role).where(F.col("role").isNotNull())
                                .groupBy(*unit_keys, "role", "event_name").agg(F.count(F.lit(1)).alias("x")))
    arm_sizes = (per_unit_name.select(*unit_keys, "role").distinct()
                 .groupBy("experiment").agg(F.count_if(F.col("role") == "control").alias("n_c"),
                                            F.count_if(F.col("role") == "treatment").alias("n_t")))
    x = F.col("x")
    square = x.cast("decimal(19,0)") * x.cast("decimal(19,0)")
    sums = (per_unit_name.where(F.col("event_name").isNotNull()).groupBy("event_name", "experiment").agg(
        F.coalesce(F.sum(F.when(F.col("role") == "control", x)), F.lit(0)).alias("s1_c"),
        F.coalesce(F.sum(F.when(F.col("role") == "control", square)), F.lit(0)).alias("s2_c"),
        F.coalesce(F.sum(F.when(F.col("role") == "treatment", x)), F.lit(0)).alias("s1_t"),
        F.coalesce(F.sum(F.when(F.col("role") == "treatment", square)), F.lit(0)).alias("s2_t")))
    # arm_sizes has one row per experiment: safe to broadcast.
    moments = (sums.join(F.broadcast(arm_sizes), "experiment")
               .where((F.col("n_c") > 0) & (F.col("n_t") > 0))
               .withColumn("arm_c", F.lit(spec.control)).withColumn("arm_t", F.lit(spec.treatment)))
    return report_rows(wide_from_moments(moments, ["event_name"], tables.normal_cdf), ["event_name"])


def exposed_units_with(tables: Tables, spec: ExperimentSpec, per_unit: DataFrame, value: str,
                       units: DataFrame) -> DataFrame:
    """All ``units`` with ``value`` from ``per_unit`` (0 where a unit has none) and ``role``."""
    keys = ["experiment", "experiment_group", "user_id"]
    return (units.join(per_unit.select(*keys, value), keys, "left")
            .withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast("bigint"))
            .withColumn("role", role_of(F.col("experiment_group"), spec.control, spec.treatment)))


def intent_to_treat_report(tables: Tables, spec: ExperimentSpec) -> DataFrame:
    """The login report over every exposed known unit; units without activity score 0."""
    units = experiment_units(tables.assignments, tables.members, spec.experiment, member_columns=())
    units = units.where(F.col("treatment_start").isNotNull())
    attributed = attribute(units, tables.activity, end=spec.end, event_type=spec.event_type)
    per_unit = unit_metrics(attributed, ["experiment", "experiment_group", "user_id"],
                            UnitMetrics(counts={"logins": "login"}, days={}))
    values = exposed_units_with(tables, spec, per_unit, "logins", units)
    return compare_report(values.withColumnRenamed("logins", "value"), cdf=tables.normal_cdf)


def pre_exposure_units(tables: Tables, spec: ExperimentSpec, days: int = 28,
                       member_columns: tuple[str, ...] = ()) -> DataFrame:
    """Every unit with a non-null exposure and its logins in the ``days`` before exposure (0 allowed)."""
    units = experiment_units(tables.assignments, tables.members, spec.experiment, member_columns=member_columns)
    units = units.where(F.col("treatment_start").isNotNull())
    windowed = (units.select("experiment", "experiment_group", "user_id", "treatment_start")
                .withColumn("_pre_start", F.col("treatment_start") - F.make_dt_interval(F.lit(days)))
                .withColumn("window_end", F.col("treatment_start")))
    attributed = attribute(windowed, tables.activity, event_type=spec.event_type, start_col="_pre_start")
    per_unit = (attributed.where(F.col("event_name") == F.lit("login"))
                .groupBy("experiment", "experiment_group", "user_id").agg(F.count(F.lit(1)).alias("pre_logins")))
    return exposed_units_with(tables, spec, per_unit, "pre_logins", units)


def pre_exposure_balance(tables: Tables, spec: ExperimentSpec, days: int = 28) -> DataFrame:
    """A/A check: the login report on the ``days`` before each unit's exposure."""
    units = pre_exposure_units(tables, spec, days)
    values = units.select("experiment", "experiment_group", "role", F.col("pre_logins").alias("value"))
    return compare_report(values, cdf=tables.normal_cdf)


def pooled_cap(values: DataFrame, value: str, level: float) -> DataFrame:
    """Per experiment, the smallest value c with at least ``level`` of the units at or below c.

    Works on the frequency table of values (one row per experiment and distinct value,
    far fewer than units), with a running sum in value order.
    """
    freq = values.groupBy("experiment", F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("f"))
    running = Window.partitionBy("experiment").orderBy("v").rowsBetween(Window.unboundedPreceding,
                                                                        Window.currentRow)
    whole = Window.partitionBy("experiment")
    millionths = int(round(level * 1_000_000))
    return (freq.withColumn("cum", F.sum("f").over(running)).withColumn("n", F.sum("f").over(whole))
            .where(F.col("cum") * F.lit(1_000_000) >= F.col("n") * F.lit(millionths))
            .groupBy("experiment").agg(F.min("v").cast("bigint").alias("cap")))


def winsorized_report(tables: Tables, spec: ExperimentSpec, metric: str = "logins", level: float = 0.99) -> DataFrame:
    """The report after capping each unit's value at the pooled ``level`` quantile of both arms."""
    units = materialize(analysed_units(tables, spec).where(F.col("role").isNotNull())
                        .select("experiment", "experiment_group", "role", metric))
    cap = pooled_cap(units, metric, level)
    # one row per experiment
    capped = units.join(F.broadcast(cap), "experiment")
    values = capped.select("experiment", "experiment_group", "role",
                           F.least(F.col(metric), F.col("cap")).alias("value"))
    rows = compare_report(values, cdf=tables.normal_cdf)
    return rows.join(F.broadcast(cap), "experiment").select(
        "experiment", "experiment_group", "cap", *REPORT_COLUMNS[2:])


def population_funnel(tables: Tables, spec: ExperimentSpec) -> DataFrame:
    """Per arm: assignment rows, distinct assigned accounts, known accounts, analysed units and
    analysed units without a login, to show where units leave the reports."""
    rows = (tables.assignments.where((F.col("experiment") == spec.experiment)
                                     & F.col("experiment_group").isNotNull())
            .groupBy("experiment_group", "user_id").agg(F.count(F.lit(1)).alias("rows")))
    known = tables.members.select("user_id", F.lit(True).alias("_known"))
    analysed = analysed_units(tables, spec, member_columns=()).select(
        "experiment_group", "user_id", F.lit(True).alias("_analysed"), (F.col("logins") == 0).alias("_zero"))
    marked = rows.join(known, "user_id", "left").join(analysed, ["experiment_group", "user_id"], "left")
    return marked.groupBy("experiment_group").agg(
        F.sum("rows").cast("bigint").alias("assignment_rows"), F.count(F.lit(1)).alias("assigned_users"),
        F.count_if(F.col("_known")).alias("known_users"), F.count_if(F.col("_analysed")).alias("analysed_users"),
        F.count_if(F.col("_zero")).alias("zero_login_users"))


def arm_in_other_experiment(assignments: DataFrame, experiment: str) -> DataFrame:
    """Per account: its arm in ``experiment`` if it holds exactly one distinct non-null arm there,
    ``'several'`` if more (accounts with none are absent)."""
    held = (assignments.where((F.col("experiment") == experiment) & F.col("experiment_group").isNotNull())
            .groupBy("user_id").agg(F.collect_set("experiment_group").alias("_arms")))
    return held.select("user_id", F.when(F.size("_arms") == 1, F.col("_arms")[0])
                       .otherwise(F.lit("several")).alias("other_arm"))


def pre_post_units(tables: Tables, spec: ExperimentSpec, days: int = 28,
                   member_columns: tuple[str, ...] = (), exposure_columns: tuple[str, ...] = ()) -> DataFrame:
    """Analysed units with their logins after exposure and in the ``days`` before it, from one
    pass over the activity log: rows in ``[exposure - days, end)`` are attributed once and split
    by the exposure time inside the per-unit aggregate."""
    units = experiment_units(tables.assignments, tables.members, spec.experiment, member_columns=member_columns,
                             exposure_columns=exposure_columns)
    units = units.where(F.col("treatment_start").isNotNull())
    windowed = units.withColumn("_pre_start", F.col("treatment_start") - F.make_dt_interval(F.lit(days)))
    rows = attribute(windowed, tables.activity, end=spec.end, event_type=spec.event_type, start_col="_pre_start")
    post = F.col("occurred_at") >= F.col("treatment_start")
    login = F.col("event_name") == F.lit("login")
    per_unit = rows.groupBy(*units.columns).agg(
        F.count_if(post).alias("attributed_rows"), F.count_if(post & login).alias("logins"),
        F.count_if(~post & login).alias("pre_logins"))
    return (per_unit.where(F.col("attributed_rows") > 0)
            .withColumn("role", role_of(F.col("experiment_group"), spec.control, spec.treatment)))


def count_reports_with_zeros(units: DataFrame, rows: DataFrame, by: str, cdf: DataFrame | None) -> DataFrame:
    """Report rows of the per-unit count of each value of ``by`` among ``rows`` (one row per
    attributed event), over every unit in ``units`` (0 where a unit has none).

    ``units`` carries ``experiment, experiment_group, user_id, role``. Sums of counts and of
    squared counts come from the units that have rows; arm sizes come from ``units``; the
    zeros are never materialised.
    """
    keys = ["experiment", "experiment_group", "user_id"]
    per_unit = (rows.where(F.col(by).isNotNull()).groupBy(*keys, by).agg(F.count(F.lit(1)).alias("x"))
                .join(units.select(*keys, "role").where(F.col("role").isNotNull()), keys))
    square = F.col("x").cast("decimal(19,0)") * F.col("x").cast("decimal(19,0)")
    x, is_c, is_t = F.col("x"), F.col("role") == "control", F.col("role") == "treatment"
    sums = per_unit.groupBy(by, "experiment").agg(
        F.coalesce(F.sum(F.when(is_c, x)), F.lit(0)).alias("s1_c"),
        F.coalesce(F.sum(F.when(is_c, square)), F.lit(0)).alias("s2_c"),
        F.coalesce(F.sum(F.when(is_t, x)), F.lit(0)).alias("s1_t"),
        F.coalesce(F.sum(F.when(is_t, square)), F.lit(0)).alias("s2_t"))
    sizes = (units.where(F.col("role").isNotNull()).groupBy("experiment").agg(
        F.count_if(F.col("role") == "control").alias("n_c"), F.count_if(F.col("role") == "treatment").alias("n_t"),
        F.max(F.when(F.col("role") == "control", F.col("experiment_group"))).alias("arm_c"),
        F.max(F.when(F.col("role") == "treatment", F.col("experiment_group"))).alias("arm_t")))
    # sizes holds one row per experiment
    moments = sums.join(F.broadcast(sizes), "experiment").where((F.col("n_c") > 0) & (F.col("n_t") > 0))
    return report_rows(wide_from_moments(moments, [by], cdf), [by])


def guardrail_reports(tables: Tables, event_type: str = "system") -> DataFrame:
    """For every experiment in the specs, the report of each ``event_type`` event name counted per
    exposed known unit in the experiment's window (units without such events count 0), to catch
    harm that engagement metrics do not show (more password resets, more notifications)."""
    units = with_spec_columns(experiment_units(tables.assignments, tables.members, member_columns=()),
                              tables.experiment_specs)
    units = units.where(F.col("treatment_start").isNotNull())
    activity = tables.activity.where(spec_window_filter(tables.experiment_specs, event_type))
    rows = attribute(units, activity, event_type=event_type, columns=("occurred_at", "event_name"))
    report = count_reports_with_zeros(units, rows, "event_name", tables.normal_cdf)
    return report.select("experiment", "event_name", *REPORT_COLUMNS[1:])
