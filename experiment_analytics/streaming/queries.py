"""Structured Streaming versions of the per-unit and per-day activity counts, and the
exposure registry.

The activity log (or the assignments) is read as a file stream with a declared
schema; rows are attributed to units with a stream-static join against the unit table;
totals live in the checkpointed state store with no watermark, so a row counts in its
own unit or day however late it arrives. Results go to the idempotent upsert sink.

``run_*`` functions start a query and return it; the ``(spark, data_dir)`` forms process
everything available once (``availableNow``) and return the resulting table. Given the same
``target`` again, they go on where the last run ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from experiment_analytics.functions.numeric import day_of, ts
from experiment_analytics.operators.attribution import BROADCAST_MAX_BYTES, row_format_bytes
from experiment_analytics.operators.population import experiment_units
from experiment_analytics.session import work_dir
from experiment_analytics.sources.tables import ACTIVITY_SCHEMA, ASSIGNMENTS_SCHEMA, load_tables, table_path
from experiment_analytics.spec import PUBLISHER_UPDATE, ExperimentSpec
from experiment_analytics.streaming.upsert import batch_writer, latest_rows

# Tasks over which the shuffle join with large unit tables spreads one account's rows.
SALTS = 16

UNIT_COUNTS_SCHEMA = T.StructType([
    T.StructField("experiment_group", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("attributed_rows", T.LongType()), T.StructField("logins", T.LongType()),
    T.StructField("messages", T.LongType()),
])

DAY_COUNTS_SCHEMA = T.StructType([
    T.StructField("experiment_group", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("attributed_rows", T.LongType()), T.StructField("logins", T.LongType()),
    T.StructField("messages", T.LongType()),
])

UNIT_KEYS = ["experiment_group", "user_id"]
DAY_KEYS = ["experiment_group", "day"]
REGISTRY_KEYS = ["experiment", "experiment_group", "user_id"]

REGISTRY_SCHEMA = T.StructType([
    T.StructField("experiment", T.StringType()), T.StructField("experiment_group", T.StringType()),
    T.StructField("user_id", T.LongType()), T.StructField("first_exposure", T.TimestampNTZType()),
    T.StructField("exposures", T.LongType()),
])


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str = "*",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` (or of one file) matching ``file_glob``, in
    arrival order."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern (of one match), the path may also name a single file.
    return reader.parquet(f"{folder[:-1]}[{folder[-1]}]")


def attributed_stream(activity: DataFrame, units: DataFrame, spec: ExperimentSpec,
                      broadcast_max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Streamed activity rows attributed to the (static) units of ``spec``.

    Units of up to ``broadcast_max_bytes`` are sent to every executor. More of them are joined by
    a shuffle, in which each account's rows are spread over :data:`SALTS` tasks: which accounts
    are busy is not known before a stream's rows arrive.
    """
    rows = activity.where((F.col("event_type") == F.lit(spec.event_type)) & (F.col("occurred_at") < ts(spec.end)))
    rows = rows.select("user_id", "occurred_at", "event_name")
    if row_format_bytes(units) <= broadcast_max_bytes:
        joined = rows.join(F.broadcast(units), "user_id")
    else:
        salted = rows.withColumn("_salt", F.pmod(F.xxhash64("occurred_at"), F.lit(SALTS)).cast("int"))
        copies = units.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = salted.join(copies, ["user_id", "_salt"]).drop("_salt")
    return joined.where(F.col("occurred_at") >= F.col("treatment_start"))


def _counts(grouped) -> DataFrame:
    name = F.col("event_name")
    return grouped.agg(F.count(F.lit(1)).alias("attributed_rows"),
                       F.count_if(name == "login").alias("logins"),
                       F.count_if(name == "send_message").alias("messages"))


def _start(df: DataFrame, target: str, checkpoint: str, available_now: bool, keys: list[str]) -> StreamingQuery:
    writer = (df.writeStream.outputMode("update").foreachBatch(batch_writer(target, keys))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_login_counts(activity: DataFrame, units: DataFrame, spec: ExperimentSpec, target: str,
                     checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-unit attributed rows, logins and messages current as activity arrives."""
    counts = _counts(attributed_stream(activity, units, spec).groupBy("experiment_group", "user_id"))
    return _start(counts, target, checkpoint, available_now, UNIT_KEYS)


def run_daily_arm_activity(activity: DataFrame, units: DataFrame, spec: ExperimentSpec, target: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-arm, per-day counts current; late rows update the day they belong to."""
    rows = attributed_stream(activity, units, spec)
    counts = _counts(rows.groupBy("experiment_group", day_of("occurred_at").alias("day")))
    return _start(counts, target, checkpoint, available_now, DAY_KEYS)


def run_exposure_registry(assignments: DataFrame, target: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep each account's first exposure and exposure count per experiment and arm."""
    rows = assignments.where(F.col("experiment_group").isNotNull() & F.col("occurred_at").isNotNull())
    reg = rows.groupBy("experiment", "experiment_group", "user_id").agg(
        F.min("occurred_at").alias("first_exposure"), F.count(F.lit(1)).alias("exposures"))
    return _start(reg, target, checkpoint, available_now, REGISTRY_KEYS)


UNITS_SCHEMA = "experiment_group string, user_id bigint, treatment_start timestamp_ntz"


def unit_snapshot(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """The publisher test's units written once to ``folder`` and read back: every micro-batch
    of the stream-static join reads this small table instead of recomputing the units."""
    t = load_tables(spark, data_dir)
    units = experiment_units(t.assignments, t.members, PUBLISHER_UPDATE.experiment, member_columns=()).select(
        "experiment_group", "user_id", "treatment_start")
    units.write.mode("overwrite").parquet(folder)
    return spark.read.schema(UNITS_SCHEMA).parquet(folder)


def streaming_login_counts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Per-unit login counts of the publisher test kept current from the streamed activity log."""
    out = target or work_dir(spark, "stream_login_counts")
    activity = file_stream(spark, table_path(data_dir, "activity"), ACTIVITY_SCHEMA)
    run_login_counts(activity, unit_snapshot(spark, data_dir, f"{out}/units"), PUBLISHER_UPDATE, f"{out}/table",
                     f"{out}/checkpoint").awaitTermination()
    return latest_rows(spark, f"{out}/table", UNIT_COUNTS_SCHEMA, UNIT_KEYS)


def streaming_daily_arm_activity(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Per-arm daily counts of the publisher test kept current from the streamed activity log."""
    out = target or work_dir(spark, "stream_daily_arm")
    activity = file_stream(spark, table_path(data_dir, "activity"), ACTIVITY_SCHEMA)
    run_daily_arm_activity(activity, unit_snapshot(spark, data_dir, f"{out}/units"), PUBLISHER_UPDATE, f"{out}/table",
                           f"{out}/checkpoint").awaitTermination()
    return latest_rows(spark, f"{out}/table", DAY_COUNTS_SCHEMA, DAY_KEYS)


def streaming_exposure_registry(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Registry of first exposures maintained from the streamed assignments."""
    out = target or work_dir(spark, "stream_registry")
    assignments = file_stream(spark, table_path(data_dir, "assignments"), ASSIGNMENTS_SCHEMA)
    run_exposure_registry(assignments, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return latest_rows(spark, f"{out}/table", REGISTRY_SCHEMA, REGISTRY_KEYS)
