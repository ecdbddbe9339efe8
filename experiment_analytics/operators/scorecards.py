"""Reports and scorecards over several metrics and experiments, each from one pass.

Settings per experiment come from the ``experiment_specs`` table (arms, window end,
event type, activation cutoff) and travel with the units as columns, so every
experiment is analysed in the same job: the activity log is scanned once, joined on
``user_id`` and ``event_type`` with each unit's own window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from experiment_analytics.functions.numeric import ts
from experiment_analytics.operators.attribution import attribute, unit_metrics
from experiment_analytics.operators.comparison import REPORT_COLUMNS, compare_report, compare_wide
from experiment_analytics.operators.population import experiment_units, spec_window_filter, with_spec_columns
from experiment_analytics.operators.inference import ratio_of_totals
from experiment_analytics.operators.reports import HEADLINE_METRICS, analysed_units, existing_only
from experiment_analytics.sources.tables import Tables
from experiment_analytics.spec import ExperimentSpec

# Display names of the headline metrics in the published scorecard.
SCORECARD_NAMES = {
    "logins": "Average Logins",
    "login_days": "Avg. Engaged Days",
    "messages": "Avg. Messages Posted (only existing users)",
}

UNIT_COLUMNS = ["experiment", "experiment_group", "user_id", "role", "activated_at", "cutoff_at"]


def spec_unit_metrics(tables: Tables) -> DataFrame:
    """Headline metrics of every analysed unit of every experiment in ``experiment_specs``."""
    units = with_spec_columns(experiment_units(tables.assignments, tables.members), tables.experiment_specs)
    activity = tables.activity.where(spec_window_filter(tables.experiment_specs))
    attributed = attribute(units, activity)
    return unit_metrics(attributed, UNIT_COLUMNS)


def metric_values(per_unit: DataFrame, metrics: list[str] = HEADLINE_METRICS,
                  existing_only_for: tuple[str, ...] = ("messages",)) -> DataFrame:
    """Long form ``(metric, value)``; the metrics in ``existing_only_for`` keep only accounts
    activated before the experiment's cutoff (all accounts when it has none)."""
    values = per_unit.unpivot(UNIT_COLUMNS, metrics, "metric", "value")
    existing = F.col("cutoff_at").isNull() | (F.col("activated_at") < F.col("cutoff_at"))
    return values.where(~F.col("metric").isin(*existing_only_for) | existing)


def all_experiment_reports(tables: Tables, metrics: list[str] = HEADLINE_METRICS) -> DataFrame:
    """Control and treatment report rows for every experiment and metric."""
    values = metric_values(spec_unit_metrics(tables), metrics)
    rows = compare_report(values, by=["metric"], cdf=tables.normal_cdf)
    return rows.select("experiment", "metric", *REPORT_COLUMNS[1:])


def all_experiments_scorecard(tables: Tables, metrics: list[str] = HEADLINE_METRICS) -> DataFrame:
    """One row per experiment and metric: both arms' averages, statistic and p-value."""
    values = metric_values(spec_unit_metrics(tables), metrics)
    wide = compare_wide(values, by=["metric"], cdf=tables.normal_cdf)
    return wide.select("experiment", "metric", F.col("control_average").alias("control_group"),
                       F.col("test_average").alias("treatment_group"), "t_stat", "p_value")


def headline_scorecard(tables: Tables, spec: ExperimentSpec) -> DataFrame:
    """The three headline metrics of one experiment (messages for existing accounts only),
    from one pass over the activity log, with their display names."""
    units = analysed_units(tables, spec)
    values = units.unpivot(["experiment", "experiment_group", "role", "activated_at"], HEADLINE_METRICS,
                           "metric", "value")
    values = values.where((F.col("metric") != "messages") | (F.col("activated_at") < ts(spec.cutoff)))
    wide = compare_wide(values, by=["metric"], cdf=tables.normal_cdf)
    names = F.create_map(*[x for k, v in SCORECARD_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return wide.select(names[F.col("metric")].alias("metric"), F.col("control_average").alias("control_group"),
                       F.col("test_average").alias("treatment_group"), "t_stat", "p_value")


# Ratio metrics of per-unit counts: (name, numerator, denominator).
RATIO_METRICS = [
    ("messages_per_login", "messages", "logins"),
    ("logins_per_engaged_day", "logins", "login_days"),
    ("messages_per_engaged_day", "messages", "login_days"),
]


def ratio_metric_reports(tables: Tables, ratios: list[tuple[str, str, str]] = RATIO_METRICS) -> DataFrame:
    """Per experiment in ``experiment_specs``, ratio metric and arm: the ratio of totals with its
    delta-method variance and, on the treatment row, the z-test of the difference.

    Every analysed unit counts in ``n``, including units whose denominator is 0, since the
    unit (not the event) is what the arms randomise. The ratios are stacked per unit with
    ``inline`` over the one per-unit table, so the log is read once for all of them.
    """
    per_unit = spec_unit_metrics(tables)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(num).cast("bigint").alias("numerator"),
                 F.col(den).cast("bigint").alias("denominator"))
        for name, num, den in ratios]))
    long = per_unit.select("experiment", "experiment_group", "role", stacked)
    return ratio_of_totals(long, "numerator", "denominator", by=["experiment", "metric"])


def existing_accounts_scorecard(tables: Tables, spec: ExperimentSpec) -> DataFrame:
    """The three headline metrics of one experiment, every one restricted to accounts activated
    before the cutoff; the restriction is applied to the units before the activity join."""
    units = analysed_units(tables, spec, unit_filter=existing_only(spec))
    values = units.unpivot(["experiment", "experiment_group", "role"], HEADLINE_METRICS, "metric", "value")
    wide = compare_wide(values, by=["metric"], cdf=tables.normal_cdf)
    return wide.select("metric", F.col("control_average").alias("control_group"),
                       F.col("test_average").alias("treatment_group"), "t_stat", "p_value")
