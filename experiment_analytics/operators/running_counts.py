"""How many events came before given moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_counts(events: DataFrame, moments: DataFrame, keys: list[str]) -> DataFrame:
    """For each of the ``moments`` (``keys, at``): the events (``keys, at, n``) of the same key ``before`` it,
    and ``until`` it, its own included.

    Counts run over the hours of a key first, then within each hour, so a key with most of the events
    never gathers in one task.
    """
    every = events.select(*keys, "at", F.col("n").cast("long"), F.lit(False).alias("asked")).unionByName(
        moments.select(*keys, "at", F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked")))
    at = every.groupBy(*keys, "at").agg(F.sum("n").alias("n"), F.max("asked").alias("asked")).withColumn("hour", F.date_trunc("hour", "at").cast("timestamp_ntz"))
    hours = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = at.groupBy(*keys, "hour").agg(F.sum("n").alias("n")).select(*keys, "hour", F.coalesce(F.sum("n").over(hours), F.lit(0)).alias("earlier"))
    within = Window.partitionBy(*keys, "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = at.withColumn("so_far", F.sum("n").over(within)).where("asked")
    return so_far.join(earlier, [*keys, "hour"]).select(*keys, "at", (F.col("earlier") + F.col("so_far") - F.col("n")).alias("before"),
                                                        (F.col("earlier") + F.col("so_far")).alias("until"))
