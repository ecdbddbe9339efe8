"""How long units stay away between active days, for any range of days, from small daily summaries.

A *return* belongs to the date on which a unit is active again: the seconds since its last row on its
previous active date. Each arm and date keeps a summary of its returns: up to about ``points`` of their
values, each with the number of returns it stands for. Any range of dates is answered from its summaries
alone, and however many are put together, ranks are off by less than one part in ``points``.

The summaries depend on nothing but the returns, so that a rebuilt one is the same as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from experiment_analytics.functions.numeric import day_of

POINTS = 200
LEVELS = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def return_times(attributed: DataFrame, unit_cols: list[str]) -> DataFrame:
    """``unit_cols, day, seconds`` (rounded down) of every return. Only the first and last row of each
    date count, so repeated rows change nothing and a unit has a row per date, however busy it is."""
    days = attributed.groupBy(*unit_cols, day_of("occurred_at").alias("day")).agg(
        F.min("occurred_at").alias("first_at"), F.max("occurred_at").alias("last_at"))
    before = F.lag("last_at").over(Window.partitionBy(*unit_cols).orderBy("day"))
    return days.withColumn("seconds", F.timestamp_diff("SECOND", before, F.col("first_at"))).where("seconds is not null").select(
        *unit_cols, "day", "seconds")


def daily_summaries(returns: DataFrame, points: int = POINTS) -> DataFrame:
    """``experiment_group, day, seconds, returns``: the summary of each arm and date.

    Returns are counted by value first. A date has no more values than the window has seconds, so its
    ranks can be taken in one task. Values are then cut into runs of ``1 / points`` of the date's returns,
    and the largest value of a run stands for all of it. Up to ``2 * points`` returns are kept as they are.
    """
    date = Window.partitionBy("experiment_group", "day")
    counts = returns.groupBy("experiment_group", "day", "seconds").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(date.orderBy("seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    step = F.greatest(F.floor(F.sum("n").over(date) / points), F.lit(1))
    return counts.withColumn("run", F.floor(before / step)).groupBy("experiment_group", "day", "run").agg(
        F.max("seconds").alias("seconds"), F.sum("n").alias("returns")).drop("run")


def range_quantiles(summaries: DataFrame, first: str, last: str, levels: dict[str, float] = LEVELS) -> DataFrame:
    """Per arm and range of dates within ``first`` to ``last`` that has returns: their number, and for each
    level a return time near that rank. Work grows with the number of dates alone."""
    first, last, one_day = F.to_date(F.lit(first)), F.to_date(F.lit(last)), F.expr("interval 1 day")
    ranges = summaries.where(F.col("day").between(first, last)).withColumn(
        "first_day", F.explode(F.sequence(first, F.col("day"), one_day))).withColumn(
        "last_day", F.explode(F.sequence(F.col("day"), last, one_day)))
    keys = ["experiment_group", "first_day", "last_day"]
    merged = ranges.groupBy(*keys, "seconds").agg(F.sum("returns").alias("n"))
    own = Window.partitionBy(*keys)
    ranked = merged.withColumns({"up_to": F.sum("n").over(own.orderBy("seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
                                 "all": F.sum("n").over(own)})
    return ranked.groupBy(*keys).agg(F.max("all").alias("returns"), *[
        F.min(F.when(F.col("up_to") >= F.col("all") * level, F.col("seconds"))).alias(name) for name, level in levels.items()])
