"""Jobs that write tables: loading, de-duplication, rollups, metric tables and reports.

Each job has a form taking explicit output paths (``run_*``) and a form of
``(spark, data_dir)`` that returns what it wrote, read back from storage. The latter writes
to ``target``, so that runs can build on each other, or else under a fresh folder of the
shared work area (``spark.checkpoint.dir``).

A rerun of a full load replaces the whole table. A rerun for a run date, day or experiment
replaces exactly that partition, also where it has no rows any more. A failed run leaves no
partial partition because Spark commits a job's files only at its end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from experiment_analytics.functions.numeric import cohort_of, day_of
from experiment_analytics.operators import features, quality, return_times, scorecards
from experiment_analytics.operators.attribution import attribute, unit_metrics
from experiment_analytics.operators.population import experiment_units, spec_window_filter, with_spec_columns
from experiment_analytics.session import materialize, work_dir
from experiment_analytics.sources import ingest, sinks
from experiment_analytics.sources.tables import (ACTIVITY_SCHEMA, ASSIGNMENTS_SCHEMA, MEMBERS_SCHEMA, Tables,
                                                  load_tables, table_path)
from experiment_analytics.spec import PUBLISHER_UPDATE

SCORECARD_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("control_group", T.DoubleType()),
    T.StructField("treatment_group", T.DoubleType()),
    T.StructField("t_stat", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])


def _with(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(fields))


# ---------------------------------------------------------------- loading

def run_ingest_activity(spark: SparkSession, source: str, valid_path: str, quarantine_path: str) -> None:
    valid, bad = ingest.ingest_activity(spark.read.parquet(source))
    sinks.write_partitions(valid, valid_path, ["event_date"])
    sinks.write_partitions(bad, quarantine_path, ["reason"])


def ingest_activity(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the activity log: valid rows into a table partitioned by event date, the rest quarantined."""
    out = target or work_dir(spark, "ingest_activity")
    run_ingest_activity(spark, table_path(data_dir, "activity"), f"{out}/valid", f"{out}/quarantine")
    schema = _with(ACTIVITY_SCHEMA, T.StructField("event_date", T.DateType()))
    return spark.read.schema(schema).parquet(f"{out}/valid")


def run_ingest_assignments(spark: SparkSession, source: str, valid_path: str, quarantine_path: str) -> None:
    valid, bad = ingest.ingest_assignments(spark.read.parquet(source))
    sinks.write_partitions(valid.withColumn("_experiment", F.col("experiment")), valid_path, ["_experiment"])
    sinks.write_partitions(bad, quarantine_path, ["reason"])


def ingest_assignments(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load assignments: usable rows into a table partitioned by experiment, the rest quarantined."""
    out = target or work_dir(spark, "ingest_assignments")
    run_ingest_assignments(spark, table_path(data_dir, "assignments"), f"{out}/valid", f"{out}/quarantine")
    schema = _with(ASSIGNMENTS_SCHEMA, T.StructField("_experiment", T.StringType()))
    return spark.read.schema(schema).parquet(f"{out}/valid").drop("_experiment")


def run_load_members(spark: SparkSession, source: str, target: str, cutoff: str) -> None:
    sinks.write_table(ingest.load_members(spark.read.parquet(source), cutoff), target)


def load_members(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Check and load the account dimension with each account's cohort label."""
    out = target or work_dir(spark, "members")
    run_load_members(spark, table_path(data_dir, "members"), out, PUBLISHER_UPDATE.cutoff)
    return spark.read.schema(_with(MEMBERS_SCHEMA, T.StructField("cohort", T.StringType()))).parquet(out)


# ---------------------------------------------------------------- compaction

def run_dedupe_activity(activity: DataFrame, target: str) -> None:
    """De-duplicate and store by event date, with one shuffle for both."""
    sinks.write_partitions(quality.dedupe_by_date(activity), target, ["occurred_date"], gathered=True)


def dedupe_activity(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One copy of each distinct activity row, stored partitioned by event date."""
    out = target or work_dir(spark, "activity_dedup")
    run_dedupe_activity(load_tables(spark, data_dir).activity, out)
    schema = _with(ACTIVITY_SCHEMA, T.StructField("occurred_date", T.DateType()))
    return spark.read.schema(schema).parquet(out).drop("occurred_date")


def run_activity_daily_rollup(activity: DataFrame, target: str, days: list[str] | None = None) -> None:
    """Write the rollup partitioned by day; with ``days``, recompute and replace only those days."""
    if days is not None:
        activity = activity.where(day_of("occurred_at").isin(*[F.to_date(F.lit(d)) for d in days]))
    rollup = quality.activity_daily_rollup(activity)
    if days is None:
        sinks.write_partitions(rollup, target, ["day"])
    else:
        rollup = materialize(rollup)
        for day in days:
            sinks.replace_partition(rollup, target, "day", day)


ROLLUP_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("event_type", T.StringType()),
    T.StructField("event_name", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("first_at", T.TimestampNTZType()), T.StructField("last_at", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
])


def activity_daily_rollup(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Daily per-account counts of each event type and name, stored partitioned by day."""
    out = target or work_dir(spark, "activity_rollup")
    run_activity_daily_rollup(load_tables(spark, data_dir).activity, out)
    return spark.read.schema(ROLLUP_SCHEMA).parquet(out).select(
        "user_id", "day", "event_type", "event_name", "rows", "first_at", "last_at")


# ---------------------------------------------------------------- metric tables and reports

def user_metric_rows(tables: Tables, experiments: list[str] | None = None) -> DataFrame:
    """Long-form headline metrics, from engagement rows, of every analysed unit of every experiment in the specs
    (every arm as stored), with the unit's cohort by its experiment's cutoff."""
    specs = tables.experiment_specs
    if experiments is not None:
        specs = specs.where(F.col("experiment").isin(*experiments))
    units = with_spec_columns(experiment_units(tables.assignments, tables.members), specs)
    attributed = attribute(units, tables.activity.where(spec_window_filter(specs, "engagement")), event_type="engagement")
    cols = ["experiment", "experiment_group", "user_id", "activated_at", "cutoff_at"]
    per_unit = unit_metrics(attributed, cols).withColumn("cohort", cohort_of("activated_at", F.col("cutoff_at")))
    return (per_unit.unpivot(["experiment", "experiment_group", "user_id", "cohort"],
                             ["logins", "login_days", "messages"], "metric", "value")
            .select("experiment", "experiment_group", "user_id", "cohort", "metric", F.col("value").cast("bigint")))


USER_METRIC_SCHEMA = T.StructType([
    T.StructField("experiment_group", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("cohort", T.StringType()), T.StructField("metric", T.StringType()),
    T.StructField("value", T.LongType()), T.StructField("experiment", T.StringType()),
])


def run_user_metric_table(tables: Tables, target: str, experiments: list[str] | None = None) -> None:
    """Write the metric table partitioned by experiment; with ``experiments``, replace only those."""
    rows = user_metric_rows(tables, experiments)
    if experiments is None:
        sinks.write_partitions(rows, target, ["experiment"])
    else:
        rows = materialize(rows)
        for experiment in experiments:
            sinks.replace_partition(rows, target, "experiment", experiment)


def user_metric_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Per-unit logins, login days and messages of every experiment, stored by experiment."""
    out = target or work_dir(spark, "user_metrics")
    run_user_metric_table(load_tables(spark, data_dir), out)
    return spark.read.schema(USER_METRIC_SCHEMA).parquet(out).select(
        "experiment", "experiment_group", "user_id", "cohort", "metric", "value")


REPORT_FIELDS = [
    T.StructField("experiment", T.StringType()), T.StructField("metric", T.StringType()),
    T.StructField("experiment_group", T.StringType()), T.StructField("users", T.LongType()),
    T.StructField("treatment_percent", T.DoubleType()), T.StructField("total", T.LongType()),
    T.StructField("average", T.DoubleType()), T.StructField("rate_difference", T.DoubleType()),
    T.StructField("rate_lift", T.DoubleType()), T.StructField("stdev", T.DoubleType()),
    T.StructField("t_stat", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
]


def run_nightly_reports(tables: Tables, target: str, run_date: str) -> None:
    """All experiments' reports in one job, stored under ``run_date`` (a rerun replaces that date)."""
    rows = scorecards.all_experiment_reports(tables).withColumn("run_date", F.to_date(F.lit(run_date)))
    sinks.replace_partition(rows, target, "run_date", run_date)


def read_run(spark: SparkSession, target: str, fields: list[T.StructField], run_date: str) -> DataFrame:
    schema = T.StructType(fields + [T.StructField("run_date", T.DateType())])
    return spark.read.schema(schema).parquet(target).where(F.col("run_date") == F.to_date(F.lit(run_date)))


def nightly_experiment_reports(spark: SparkSession, data_dir: str, run_date: str | None = None,
                               target: str | None = None) -> DataFrame:
    """The daily entry point: every experiment's report for the three headline metrics."""
    run_date = run_date or dt.date.today().isoformat()
    out = target or work_dir(spark, "nightly_reports")
    run_nightly_reports(load_tables(spark, data_dir), out, run_date)
    return read_run(spark, out, REPORT_FIELDS, run_date).drop("run_date")


HISTORY_FIELDS = [
    T.StructField("experiment", T.StringType()), T.StructField("metric", T.StringType()),
    T.StructField("control_group", T.DoubleType()), T.StructField("treatment_group", T.DoubleType()),
    T.StructField("t_stat", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
]


def run_scorecard_history(tables: Tables, history: str, run_date: str) -> None:
    """Upsert one run's all-experiment scorecard into the history under ``run_date``: the run's
    rows replace every row of that date and leave other dates untouched."""
    rows = scorecards.all_experiments_scorecard(tables).withColumn("run_date", F.to_date(F.lit(run_date)))
    sinks.replace_partition(rows, history, "run_date", run_date)


def scorecard_history_merge(spark: SparkSession, data_dir: str, run_date: str = "2014-07-01",
                            target: str | None = None) -> DataFrame:
    """Merge today's all-experiment scorecard into the scorecard history and return that date's rows."""
    history = target or work_dir(spark, "scorecard_history")
    run_scorecard_history(load_tables(spark, data_dir), history, run_date)
    rows = read_run(spark, history, HISTORY_FIELDS, run_date)
    return rows.select("run_date", *[f.name for f in HISTORY_FIELDS])


def run_scorecard_csv(tables: Tables, target: str) -> None:
    sinks.write_single_csv(scorecards.headline_scorecard(tables, PUBLISHER_UPDATE), target)


def scorecard_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The publisher test's headline scorecard written as one headed CSV file, read back."""
    out = target or work_dir(spark, "scorecard_csv")
    run_scorecard_csv(load_tables(spark, data_dir), out)
    return sinks.read_csv(spark, out, SCORECARD_SCHEMA)


RETURN_SUMMARY_SCHEMA = "experiment_group string, seconds bigint, returns bigint, day date"


def run_return_summaries(tables: Tables, path: str) -> None:
    """Store one small summary of the return times of each arm and date of the publisher test."""
    spec = PUBLISHER_UPDATE
    units = experiment_units(tables.assignments, tables.members, spec.experiment, member_columns=())
    rows = attribute(units, tables.activity, end=spec.end, event_type=spec.event_type, columns=("occurred_at",))
    returns = return_times.return_times(rows, ["experiment_group", "user_id"])
    sinks.write_partitions(return_times.daily_summaries(returns), path, ["day"])


def return_time_summaries(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """How long accounts stay away between active days, for every range of days in June, from stored daily summaries."""
    out = target or work_dir(spark, "return_summaries")
    run_return_summaries(load_tables(spark, data_dir), out)
    return return_times.range_quantiles(spark.read.schema(RETURN_SUMMARY_SCHEMA).parquet(out), "2014-06-01", "2014-06-30")


def exposure_feature_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One row of features per exposed account, holding only what was known at its exposure, stored by experiment."""
    out = target or work_dir(spark, "exposure_features")
    rows = features.exposure_features(load_tables(spark, data_dir))
    sinks.write_partitions(rows, out, ["experiment"])
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)
