"""The analysis steps as DataFrame functions, one per step of an experiment analysis.

``tables`` is a :class:`~experiment_analytics.sources.tables.Tables` (assignments, members,
activity, optionally normal_cdf and experiment_specs); ``spec`` an
:class:`~experiment_analytics.spec.ExperimentSpec`. Every function is lazy except where a
size check decides the join strategy.

Pipeline: assignments + members -> units -> attributed activity -> per-unit metric -> per-arm
moments -> difference, lift, Welch statistic -> p-value -> report rows -> scorecard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from experiment_analytics.functions.normal import normal_cdf_table, normal_two_sided_p
from experiment_analytics.functions.numeric import cohort_of, round_half_away, ts
from experiment_analytics.operators import cohorts, comparison, reports, scorecards
from experiment_analytics.operators.attribution import UnitMetrics, attribute, unit_metrics
from experiment_analytics.operators.population import experiment_units, role_of
from experiment_analytics.sources.tables import Tables
from experiment_analytics.spec import ExperimentSpec

UNIT_KEYS = ["experiment", "experiment_group", "user_id"]


def activation_cohorts(assignments: DataFrame, users: DataFrame, grain: str = "month",
                       experiment: str | None = None) -> DataFrame:
    """Assignment rows per arm and activation period (``grain``: day, week, month, quarter, year),
    with the treatment and control counts, sorted by period (NULL last)."""
    return cohorts.activation_cohorts(assignments, users, experiment, grain=grain)


def user_cohorts(users: DataFrame, cutoff: str) -> DataFrame:
    """``users`` with ``cohort``: existing before ``cutoff``, new on or after, NULL if never activated."""
    return users.withColumn("cohort", cohort_of("activated_at", ts(cutoff)))


def experiment_population(tables: Tables, spec: ExperimentSpec, cohort: str | None = None) -> DataFrame:
    """Known units of ``spec.experiment`` with ``treatment_start`` and ``activated_at``; optionally one cohort."""
    units = experiment_units(tables.assignments, tables.members, spec.experiment)
    if cohort is not None:
        units = units.where(cohort_of("activated_at", ts(spec.cutoff)) == cohort)
    return units


def attributed_events(population: DataFrame, events: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Each unit's events of ``spec.event_type`` in ``[treatment_start, spec.end)``."""
    return attribute(population, events, end=spec.end, event_type=spec.event_type)


def user_event_counts(attributed: DataFrame, event_name: str) -> DataFrame:
    """Per unit: the number of attributed rows named ``event_name`` (0 if it has only others)."""
    return unit_metrics(attributed, UNIT_KEYS, UnitMetrics(counts={"value": event_name}, days={}))


def user_active_days(attributed: DataFrame, event_name: str) -> DataFrame:
    """Per unit: the number of distinct calendar days with an attributed row named ``event_name``."""
    return unit_metrics(attributed, UNIT_KEYS, UnitMetrics(counts={}, days={"value": event_name}))


def arm_summary(user_metrics: DataFrame) -> DataFrame:
    """Per arm: users, total, average, stdev and variance of ``value``."""
    return comparison.arm_summary(user_metrics)


def with_roles(user_metrics: DataFrame, spec: ExperimentSpec) -> DataFrame:
    return user_metrics.withColumn("role", role_of(F.col("experiment_group"), spec.control, spec.treatment))


def compare_arms(user_metrics: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Both arms' moments on one row per experiment, with means, variances, difference and lift."""
    return comparison.welch_columns(comparison.arm_moments(with_roles(user_metrics, spec)))


def welch_statistic(comparison_row: DataFrame) -> DataFrame:
    """Add ``t_stat``: the Welch statistic rounded half away from zero to 4 places."""
    return comparison_row.withColumn("t_stat", round_half_away(F.col("t_raw"), 4))


def normal_p_value(comparison_row: DataFrame) -> DataFrame:
    """Add ``p_value``: the exact two-sided normal tail at ``|round(t_stat, 3)|`` (NULL for NULL)."""
    key = comparison.lookup_p(F.col("t_stat")).cast("double")
    return comparison_row.withColumn("p_value", normal_two_sided_p(key))


def lookup_p_value(comparison_row: DataFrame, cdf_table: DataFrame | None = None) -> DataFrame:
    """Add ``p_value`` from a ``(score, value)`` table at ``|round(t_stat, 3)|``; a miss gives 0.
    Without a table, one is generated from 0 to 8 in steps of 0.001."""
    table = cdf_table if cdf_table is not None else normal_cdf_table(comparison_row.sparkSession)
    lookup = F.broadcast(table.select(F.col("score").cast("decimal(18,3)").alias("_score"),
                                      F.col("value").alias("_cdf")))
    return (comparison_row.withColumn("_key", comparison.lookup_p(F.col("t_stat")))
            .join(lookup, F.col("_key") == F.col("_score"), "left")
            .withColumn("p_value", F.coalesce(F.lit(2.0) * (F.lit(1.0) - F.col("_cdf")), F.lit(0.0)))
            .drop("_key", "_score", "_cdf"))


def experiment_report(tables: Tables, spec: ExperimentSpec, metric: str,
                      cdf_table: DataFrame | None = None, existing: bool = False) -> DataFrame:
    """Report rows (control and treatment) of a headline metric: ``logins``, ``login_days``,
    ``messages`` or ``attributed_rows``; exact p-values when no lookup table is available."""
    t = tables if cdf_table is None else tables.replace(normal_cdf=cdf_table)
    return reports.metric_report(t, spec, metric, existing=existing, exact_p=t.normal_cdf is None)


def metric_report(user_metrics: DataFrame, spec: ExperimentSpec, cdf_table: DataFrame | None = None) -> DataFrame:
    """Report rows for any per-unit metric ``value`` (one row per unit)."""
    return comparison.compare_report(with_roles(user_metrics, spec), cdf=cdf_table)


def login_report(tables: Tables, spec: ExperimentSpec) -> DataFrame:
    return experiment_report(tables, spec, "logins")


def engaged_days_report(tables: Tables, spec: ExperimentSpec) -> DataFrame:
    return experiment_report(tables, spec, "login_days")


def message_report(tables: Tables, spec: ExperimentSpec) -> DataFrame:
    return experiment_report(tables, spec, "messages", existing=True)


def cohort_report(tables: Tables, spec: ExperimentSpec, metrics: list[str] = reports.HEADLINE_METRICS) -> DataFrame:
    return reports.cohort_metric_report(tables, spec, metrics)


def scorecard(tables: Tables, spec: ExperimentSpec) -> DataFrame:
    """One row per headline metric: control and treatment means, statistic and p-value."""
    return scorecards.headline_scorecard(tables, spec)

