"""First messages after exposure, kept current while exposures and activity both arrive as streams.

Either side may be late, so the join keeps both in its checkpointed state: a message read before its
exposure counts once that arrives. Each distinct exposure time of a unit has its own totals. The earliest
one that has messages is the unit's exposure, because every message after a later exposure also follows
an earlier one. So an exposure that arrives late needs no correction of what was counted before.

Each micro-batch adds its counts in a partition of its own, which a replay replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from experiment_analytics.functions.numeric import ts
from experiment_analytics.session import work_dir
from experiment_analytics.sources.tables import ACTIVITY_SCHEMA, ASSIGNMENTS_SCHEMA, read_table, table_path
from experiment_analytics.spec import PUBLISHER_UPDATE, SEND_MESSAGE, ExperimentSpec
from experiment_analytics.streaming.queries import SALTS, file_stream
from experiment_analytics.streaming.upsert import WHOLE_EVERY, current_partitions, store

EXPOSURE_KEYS = ["experiment_group", "user_id", "exposed_at"]
TOTALS_SCHEMA = T.StructType([
    T.StructField("experiment_group", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("exposed_at", T.TimestampNTZType()), T.StructField("first_message_at", T.TimestampNTZType()),
    T.StructField("messages", T.LongType()),
])


def messages_after_exposures(assignments: DataFrame, activity: DataFrame, members: DataFrame, spec: ExperimentSpec,
                             event_name: str = SEND_MESSAGE) -> DataFrame:
    """Every message paired with every distinct earlier exposure time of its account, arm by arm.

    A busy account's messages are spread over :data:`SALTS` tasks, and its few exposures are copied to each.
    """
    exposures = assignments.where((F.col("experiment") == spec.experiment) & F.col("experiment_group").isNotNull() & (F.col("occurred_at") < ts(spec.end)))
    exposures = exposures.select("experiment_group", "user_id", F.col("occurred_at").alias("exposed_at")).dropDuplicates(EXPOSURE_KEYS)
    exposures = exposures.join(members, "user_id", "left_semi").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    messages = activity.where((F.col("event_type") == spec.event_type) & (F.col("event_name") == event_name) & (F.col("occurred_at") < ts(spec.end)))
    messages = messages.select(F.col("user_id").alias("sender"), "occurred_at", F.pmod(F.xxhash64("occurred_at"), F.lit(SALTS)).cast("int").alias("part"))
    after = (F.col("sender") == F.col("user_id")) & (F.col("part") == F.col("salt")) & (F.col("occurred_at") >= F.col("exposed_at"))
    return messages.join(exposures, after).select(*EXPOSURE_KEYS, "occurred_at")


def _totals(spark: SparkSession, target: str) -> DataFrame:
    return current_partitions(spark, target, TOTALS_SCHEMA).groupBy(*EXPOSURE_KEYS).agg(
        F.min("first_message_at").alias("first_message_at"), F.sum("messages").alias("messages"))


def conversions(spark: SparkSession, target: str) -> DataFrame:
    """The current table: each unit with a message, its exposure, first message and number of messages."""
    latest = _totals(spark, target).groupBy("experiment_group", "user_id").agg(
        F.min(F.struct("exposed_at", "first_message_at", "messages")).alias("unit"))
    return latest.select("experiment_group", "user_id", "unit.*")


def run_message_conversions(assignments: DataFrame, activity: DataFrame, members: DataFrame, spec: ExperimentSpec, target: str,
                            checkpoint: str, available_now: bool = True, whole_every: int = WHOLE_EVERY) -> StreamingQuery:
    """Keep the table at ``target`` current from both streams; :func:`conversions` reads it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        store(batch.groupBy(*EXPOSURE_KEYS).agg(F.min("occurred_at").alias("first_message_at"), F.count(F.lit(1)).alias("messages")),
              target, "changes", batch_id)
        if (batch_id + 1) % whole_every == 0:
            store(_totals(batch.sparkSession, target), target, "whole", batch_id)

    pairs = messages_after_exposures(assignments, activity, members, spec)
    writer = pairs.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def streaming_message_conversions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Each publisher test unit's first message after exposure, from streamed assignments and activity."""
    out = target or work_dir(spark, "stream_conversions")
    assignments, activity = (file_stream(spark, table_path(data_dir, name), schema)
                             for name, schema in (("assignments", ASSIGNMENTS_SCHEMA), ("activity", ACTIVITY_SCHEMA)))
    run_message_conversions(assignments, activity, read_table(spark, data_dir, "members"), PUBLISHER_UPDATE, f"{out}/table",
                            f"{out}/checkpoint").awaitTermination()
    return conversions(spark, f"{out}/table")
