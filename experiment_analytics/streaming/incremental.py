"""Incremental per-unit metric table, updated one arrival day at a time.

Each arrival day's activity (rows whose ``ingested_at`` falls on that date) is counted
per unit and stored as that day's partition ``arrival_day=<day>`` of the delta table,
together with one marker row, in a single job. Spark commits the partition only when
the job succeeds, so a day's partition exists exactly when the day is finished:

- a rerun skips finished days, but for the newest: rows may have arrived for it since, so it
  is counted again and its partition replaced;
- after a stop, the run resumes at the first day without a partition;
- the stored totals per unit are the sums over the day partitions, and a unit's
  ``last_arrival_day`` is the latest day whose delta changed it.

The log meets the units once per run, whatever the number of days: the attributed rows of all
days to merge are stored by arrival day, and each day's job reads only its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from experiment_analytics.functions.numeric import ts
from experiment_analytics.operators.attribution import attribute
from experiment_analytics.operators.population import experiment_units
from experiment_analytics.session import work_dir
from experiment_analytics.sources.sinks import write_partitions
from experiment_analytics.sources.tables import load_tables
from experiment_analytics.spec import PUBLISHER_UPDATE, ExperimentSpec

KEYS = ["experiment_group", "user_id"]
COUNTS = ["attributed_rows", "logins", "messages"]
DELTA_SCHEMA = T.StructType([
    T.StructField("experiment_group", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("attributed_rows", T.LongType()), T.StructField("logins", T.LongType()),
    T.StructField("messages", T.LongType()), T.StructField("marker", T.BooleanType()),
    T.StructField("arrival_day", T.DateType()),
])
ATTRIBUTED_SCHEMA = "experiment_group string, user_id bigint, event_name string, arrival_day date"


def attributed_by_day(spark: SparkSession, path: str, activity: DataFrame, units: DataFrame,
                      spec: ExperimentSpec) -> DataFrame:
    """The attributed rows of ``activity``, stored at ``path`` by arrival day and read back."""
    rows = attribute(units, activity, end=spec.end, event_type=spec.event_type, columns=("event_name", "ingested_at"))
    write_partitions(rows.select(*KEYS, "event_name", F.to_date("ingested_at").alias("arrival_day")), path, ["arrival_day"])
    return spark.read.schema(ATTRIBUTED_SCHEMA).parquet(path)


def day_counts(attributed: DataFrame, day: dt.date) -> DataFrame:
    """Per-unit attributed rows, logins and messages among the rows that arrived on ``day``."""
    name = F.col("event_name")
    return attributed.where(F.col("arrival_day") == F.lit(day)).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("attributed_rows"),
        F.count_if(name == "login").alias("logins"),
        F.count_if(name == "send_message").alias("messages"))


class IncrementalMetricTable:
    """Day partitions of per-unit deltas under ``root/deltas``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.deltas = f"{root}/deltas"

    def _read(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(DELTA_SCHEMA).parquet(self.deltas)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def finished_days(self) -> set[dt.date]:
        df = self._read()
        if df is None:
            return set()
        return {r["arrival_day"] for r in df.where(F.col("marker")).select("arrival_day").distinct().collect()}

    def write_day(self, delta: DataFrame, day: dt.date) -> None:
        """Store ``delta`` and the day's marker as the partition of ``day`` (replacing it)."""
        marker = self.spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                              for f in DELTA_SCHEMA.fields[:5]], F.lit(True).alias("marker"))
        rows = delta.select(*[F.col(f.name).cast(f.dataType) for f in DELTA_SCHEMA.fields[:5]],
                            F.lit(False).alias("marker"))
        (rows.unionByName(marker).withColumn("arrival_day", F.lit(day))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("arrival_day").parquet(self.deltas))

    def current(self) -> DataFrame:
        """The stored totals: one row per unit with its sums and last changing arrival day."""
        df = self._read()
        if df is None:
            return self.spark.createDataFrame([], "experiment_group string, user_id bigint, attributed_rows bigint, "
                                                  "logins bigint, messages bigint, last_arrival_day date")
        return (df.where(~F.col("marker")).groupBy(*KEYS)
                .agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS],
                     F.max("arrival_day").alias("last_arrival_day")))


def arrival_days(activity: DataFrame) -> list[dt.date]:
    """The distinct arrival dates of the log, oldest first (one row per day reaches the driver)."""
    return sorted(r["d"] for r in activity.select(F.to_date("ingested_at").alias("d")).distinct().collect())


def run_incremental(spark: SparkSession, root: str, activity: DataFrame, units: DataFrame,
                    spec: ExperimentSpec) -> DataFrame:
    """Merge every arrival day from the newest stored one on, oldest first, and return the totals.

    Rows arrive in order of time, so days before the newest stored one are complete."""
    store = IncrementalMetricTable(spark, root)
    newest = max(store.finished_days(), default=None)
    if newest is not None:
        activity = activity.where(F.col("ingested_at") >= ts(newest.isoformat()))
    attributed = attributed_by_day(spark, f"{root}/attributed", activity, units, spec)
    for day in arrival_days(activity):
        store.write_day(day_counts(attributed, day), day)
    return store.current()


def incremental_user_metric_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The publisher test's per-unit counts built by merging one arrival day at a time."""
    t = load_tables(spark, data_dir)
    units = experiment_units(t.assignments, t.members, PUBLISHER_UPDATE.experiment, member_columns=())
    return run_incremental(spark, target or work_dir(spark, "incremental_metrics"), t.activity, units, PUBLISHER_UPDATE)
