"""How soon units do something for the first time, when some were not watched long enough to show it.

A unit's *time* runs from its exposure to the event, or to the end of the window if it had none by
then. Such a unit counts as waiting up to its time and says nothing about later days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from experiment_analytics.functions.normal import normal_two_sided_p
from experiment_analytics.functions.numeric import ts
from experiment_analytics.session import materialize

UNIT_KEYS = ["experiment", "experiment_group", "user_id"]
DAY_MICROS = 86_400_000_000
# Times are counted backwards in slices of a minute, so that no task holds all of an arm's units.
SLICE_MICROS = 60_000_000


def waiting_times(units: DataFrame, events: DataFrame, end: str) -> DataFrame:
    """``experiment_group, time, happened`` of every unit exposed before ``end``; ``time`` is in
    microseconds. ``events`` are the attributed rows of the event waited for."""
    firsts = events.groupBy(*UNIT_KEYS).agg(F.min("occurred_at").alias("first_at"))
    watched = units.where(F.col("treatment_start") < ts(end)).join(firsts, UNIT_KEYS, "left")
    until = F.coalesce(F.col("first_at"), ts(end))
    return watched.select("experiment_group", F.timestamp_diff("MICROSECOND", F.col("treatment_start"), until).alias("time"),
                          F.col("first_at").isNotNull().alias("happened"))


def _at_risk(times: DataFrame, arms: dict[str, str]) -> DataFrame:
    """Per distinct time and for each arm: units with that time (``units_*``), events at it
    (``events_*``) and units with at least that time (``risk_*``)."""
    counts = []
    for name, arm in arms.items():
        own = F.col("experiment_group") == arm
        counts += [F.count_if(own).alias(f"units_{name}"), F.count_if(own & F.col("happened")).alias(f"events_{name}")]
    at = materialize(times.where(F.col("experiment_group").isin(*arms.values())).groupBy("time").agg(*counts)
                     .withColumn("slice", F.floor(F.col("time") / SLICE_MICROS)))
    # One row per slice: as many as the window has minutes, however many units there are.
    later = Window.orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    slices = at.groupBy("slice").agg(*[F.sum(f"units_{name}").alias(f"all_{name}") for name in arms])
    slices = slices.select("slice", *[F.coalesce(F.sum(f"all_{name}").over(later), F.lit(0)).alias(f"later_{name}") for name in arms])
    within = Window.partitionBy("slice").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at.join(slices, "slice").withColumns(
        {f"risk_{name}": F.col(f"later_{name}") + F.sum(f"units_{name}").over(within) for name in arms})


def event_curves(times: DataFrame, control: str, treatment: str) -> DataFrame:
    """Per arm and day after exposure, up to the last day that some unit of the arm was watched:
    units still waiting or happening later (``at_risk``), the Kaplan-Meier share that had the event
    by then, and the log-rank test between the arms, which is the same on all rows.

    An arm without units, or watched for less than a day, has no rows. The test is NULL where it has
    no variance: without events, or where only one arm was waiting at each.
    """
    arms = {"c": control, "t": treatment}
    at = materialize(_at_risk(times, arms))

    n, happened = F.col("risk_c") + F.col("risk_t"), F.col("events_c") + F.col("events_t")
    share = F.col("risk_t") / n
    variance = F.when(n > 1, happened * share * (1 - share) * (n - happened) / (n - 1)).otherwise(0.0)
    test = at.where(happened > 0).agg(F.sum(F.col("events_t") - happened * share).alias("excess"), F.sum(variance).alias("variance"))
    test = test.select(F.explode(F.array(F.lit(control), F.lit(treatment))).alias("experiment_group"),
                       F.try_divide("excess", F.sqrt("variance")).alias("z")).withColumn("p_value", normal_two_sided_p("z"))

    per_arm = at.select("time", F.inline(F.array(*[
        F.struct(F.lit(arm).alias("experiment_group"), F.col(f"units_{name}").alias("units"), F.col(f"events_{name}").alias("events"),
                 F.col(f"risk_{name}").alias("risk")) for name, arm in arms.items()]))).where("units > 0")
    # From here on there is a row per arm and day.
    leaving = per_arm.groupBy("experiment_group", F.floor(F.col("time") / DAY_MICROS).cast("int").alias("day")).agg(F.sum("units").alias("units"))
    by_then = F.greatest(F.ceil(F.col("time") / DAY_MICROS), F.lit(1)).cast("int")
    waiting = per_arm.where("events > 0").groupBy("experiment_group", by_then.alias("day")).agg(
        F.product(1 - F.col("events") / F.col("risk")).alias("still"))
    days = leaving.groupBy("experiment_group").agg(F.max("day").alias("last")).where("last >= 1").select(
        "experiment_group", F.explode(F.sequence(F.lit(1), F.col("last"))).alias("day"))
    arm = Window.partitionBy("experiment_group")
    from_now = arm.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = arm.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keys = ["experiment_group", "day"]
    curves = days.join(leaving, keys, "left").join(waiting, keys, "left").select(
        *keys, F.sum(F.coalesce("units", F.lit(0))).over(from_now).alias("at_risk"),
        (1 - F.product(F.coalesce("still", F.lit(1.0))).over(so_far)).alias("share"))
    return curves.join(F.broadcast(test), "experiment_group")
