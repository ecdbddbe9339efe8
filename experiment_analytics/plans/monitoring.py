"""Monitoring analyses: data quality of the raw tables, enrolment, balance, and the
publisher test over time. Each is a function of ``(spark, data_dir)`` returning a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from experiment_analytics.operators import cohorts, inference, quality, timeseries
from experiment_analytics.operators.attribution import UnitMetrics, attribute, unit_metrics
from experiment_analytics.operators.comparison import compare_report
from experiment_analytics.operators.population import experiment_units, role_of
from experiment_analytics.operators.reports import analysed_units
from experiment_analytics.sources.tables import load_tables, read_table
from experiment_analytics.spec import PUBLISHER_UPDATE

UNIT_KEYS = ["experiment", "experiment_group", "user_id"]


def activity_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quality profile of the activity log by arrival day."""
    return quality.activity_quality_daily(read_table(spark, data_dir, "activity"),
                                          read_table(spark, data_dir, "members"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late activity rows arrive, per event day."""
    return quality.late_arrival_profile(read_table(spark, data_dir, "activity"))


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 99th and 99.9th percentile of arrival delay per event day."""
    return quality.approx_lateness_quantiles(read_table(spark, data_dir, "activity"))


def approx_daily_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active accounts per day and event type."""
    return quality.approx_daily_active_accounts(read_table(spark, data_dir, "activity"))


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts in assignments or activity that are missing from members."""
    t = load_tables(spark, data_dir)
    return quality.orphan_accounts(t.assignments, t.activity, t.members)


def assignment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts exposed to more than one arm of the same experiment."""
    return quality.assignment_conflicts(read_table(spark, data_dir, "assignments"))


def experiment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts shared by arms of two different experiments."""
    return quality.experiment_overlap(read_table(spark, data_dir, "assignments"))


def exposure_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New accounts exposed per experiment, arm and day, with the running total."""
    return quality.exposure_daily_counts(read_table(spark, data_dir, "assignments"))


def activation_cohorts_by_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts per experiment, arm and activation month, with shares."""
    t = load_tables(spark, data_dir)
    return cohorts.activation_cohorts_by_experiment(t.assignments, t.members)


def arm_cohort_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of existing, new and unknown-cohort accounts in each arm of each experiment."""
    t = load_tables(spark, data_dir)
    return cohorts.arm_cohort_mix(t.assignments, t.members, t.experiment_specs)


def _publisher_units_and_rows(spark: SparkSession, data_dir: str):
    t = load_tables(spark, data_dir)
    spec = PUBLISHER_UPDATE
    units = experiment_units(t.assignments, t.members, spec.experiment, member_columns=())
    rows = attribute(units, t.activity, end=spec.end, event_type=spec.event_type)
    return t, units, rows


def daily_arm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active units, logins, messages and exposed units per arm of the publisher test."""
    _, units, rows = _publisher_units_and_rows(spark, data_dir)
    return timeseries.daily_arm_metrics(rows, units)


def weekly_active_units_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-week active units, attributed rows, logins and messages per arm of the
    publisher test, with rows and logins per active unit: the engagement trend beside the reports."""
    _, _, rows = _publisher_units_and_rows(spark, data_dir)
    return timeseries.weekly_arm_activity(rows)


def weekly_retention_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of units active in each of the four weeks after exposure, per arm."""
    _, units, rows = _publisher_units_and_rows(spark, data_dir)
    return timeseries.weekly_retention(rows, units, PUBLISHER_UPDATE.end)


def novelty_weekly_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test versus control on logins within each week since exposure."""
    spec = PUBLISHER_UPDATE
    _, units, rows = _publisher_units_and_rows(spark, data_dir)
    units = units.withColumn("role", role_of(F.col("experiment_group"), spec.control, spec.treatment))
    values = timeseries.weekly_values(rows, units, spec.end, "login")
    w = inference.welch_by(values, ["week"])
    return w.select(F.col("week").cast("int"), F.col("n_c").alias("n_control"), F.col("n_t").alias("n_treatment"),
                    F.col("m_c").alias("control_average"), F.col("m_t").alias("treatment_average"),
                    F.col("lift").alias("rate_lift"), F.col("t_raw").alias("t_stat"), "p_value")


def _daily_login_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments of logins per unit in both arms of the publisher test, at the start of each day from June 2 to July 1."""
    spec = PUBLISHER_UPDATE
    _, _, rows = _publisher_units_and_rows(spark, data_dir)
    per_day = rows.groupBy(*UNIT_KEYS, F.to_date("occurred_at").alias("day")).agg(
        F.count_if(F.col("event_name") == "login").alias("value"))
    per_day = per_day.withColumn("role", role_of(F.col("experiment_group"), spec.control, spec.treatment))
    return timeseries.as_of_moments(per_day, "2014-06-02", "2014-07-01")


def sequential_daily_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login test as it stood at the end of each day from June 2 to July 1."""
    w = inference.welch_of(_daily_login_moments(spark, data_dir))
    return w.select("as_of", F.col("n_c").alias("n_control"), F.col("n_t").alias("n_treatment"),
                    F.col("m_c").alias("control_average"), F.col("m_t").alias("treatment_average"),
                    F.col("t_raw").alias("t_stat"), "p_value")


def always_valid_daily_monitoring(spark: SparkSession, data_dir: str, tau: float = 0.5,
                                  monitor_from: str = "2014-06-08") -> DataFrame:
    """The daily look at the login test with always-valid p-values (mixture sequential
    probability ratio test, effect scale ``tau`` logins per unit): unlike the fixed-horizon
    p-value of each day, stopping at the first day it falls below 5% keeps the false
    positive rate at 5%. Monitoring starts on ``monitor_from``, a week after launch."""
    moments = _daily_login_moments(spark, data_dir)
    return inference.always_valid_of(moments, "as_of", tau, monitor_from=F.to_date(F.lit(monitor_from))).drop("experiment")


def time_to_first_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from exposure to the first message, per arm."""
    _, units, rows = _publisher_units_and_rows(spark, data_dir)
    per_unit = unit_metrics(rows, UNIT_KEYS + ["treatment_start"],
                            UnitMetrics(counts={"attributed_rows": None}, days={},
                                        firsts={"first_message_at": "send_message"}))
    return timeseries.time_to_first(per_unit, "first_message_at")


def event_mix_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed rows per arm and event name with shares."""
    _, _, rows = _publisher_units_and_rows(spark, data_dir)
    return timeseries.event_mix(rows)


def heavy_user_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty units with the most attributed rows per arm."""
    t = load_tables(spark, data_dir)
    units = analysed_units(t, PUBLISHER_UPDATE, member_columns=())
    return timeseries.top_units(units)


def sessions_per_user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test versus control on sessions (runs of activity without a 30-minute gap) per unit."""
    spec = PUBLISHER_UPDATE
    t, _, rows = _publisher_units_and_rows(spark, data_dir)
    sessions = timeseries.session_counts(rows, UNIT_KEYS)
    values = sessions.select("experiment", "experiment_group", F.col("sessions").alias("value"),
                             role_of(F.col("experiment_group"), spec.control, spec.treatment).alias("role"))
    return compare_report(values, cdf=t.normal_cdf)


def approx_metric_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of logins per unit in each arm."""
    units = analysed_units(load_tables(spark, data_dir), PUBLISHER_UPDATE, member_columns=())
    q = F.percentile_approx("logins", [0.5, 0.9, 0.99], accuracy)
    g = units.groupBy("experiment_group").agg(F.count(F.lit(1)).alias("units"), q.alias("q"))
    return g.select("experiment_group", "units", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"))

