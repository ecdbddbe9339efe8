"""An idempotent keyed upsert sink for streaming aggregations.

A stateful aggregation in ``update`` mode emits, per micro-batch, the keys whose totals
changed, each with its full current value (the state store keeps the totals and is
checkpointed with the query's progress). ``foreachBatch`` writes each micro-batch to
its own partition ``kind=changes/batch_id=<n>``, replacing that partition if the batch is
replayed after a failure, so a restart never counts a row twice.

Every so many batches the current table, one row per key, is stored as
``kind=whole/batch_id=<n>``. Readers take the newest of these and the changes since, so what
they read does not grow with the age of the stream. Older partitions are no longer read and
may be expired by the storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE_EVERY = 100


def store(rows: DataFrame, target: str, kind: str, batch_id: int) -> None:
    """Write ``rows`` as the partition of one micro-batch, replacing what an earlier try left."""
    (rows.withColumns({"kind": F.lit(kind), "batch_id": F.lit(batch_id).cast("bigint")})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("kind", "batch_id").parquet(target))


def batch_writer(target: str, keys: list[str], whole_every: int = WHOLE_EVERY):
    """A ``foreachBatch`` function that upserts rows by ``keys`` into ``target``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        store(batch, target, "changes", batch_id)
        if (batch_id + 1) % whole_every == 0:
            store(latest_rows(batch.sparkSession, target, batch.schema, keys), target, "whole", batch_id)
    return write


def current_partitions(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The rows that make up the current table: the newest whole table and the changes since."""
    full = T.StructType([*schema.fields, T.StructField("kind", T.StringType()), T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(full).parquet(target)
    is_whole, batch = F.col("kind") == "whole", F.col("batch_id")
    newest = rows.where(is_whole).agg(F.max(batch)).first()[0]
    return rows if newest is None else rows.where((is_whole & (batch == newest)) | (~is_whole & (batch > newest)))


def latest_rows(spark: SparkSession, target: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The current table: for each key, its row from the latest batch that emitted it.

    A grouped ``max_by`` over the batch number (partially combined in each task), so a key
    updated in many batches needs no sort of its history.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = (current_partitions(spark, target, schema).groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")))
    return latest.select(*[F.col(f.name) if f.name in keys else F.col(f"_v.{f.name}").alias(f.name)
                           for f in schema.fields])
