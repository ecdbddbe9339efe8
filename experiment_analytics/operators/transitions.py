"""Which action follows which within a unit's activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from experiment_analytics.functions.numeric import ts
from experiment_analytics.operators.population import UNIT_KEYS


def action_transitions(attributed: DataFrame, gap_seconds: int = 1800, slice_seconds: int = 3600) -> DataFrame:
    """Per arm and pair of event names: how often the second followed the first within
    ``gap_seconds``, for how many units, and its share of what followed the first.

    Rows of a unit that are equal in time and name are one action. Actions at the same time follow
    each other by name, null last; null is a name of its own.

    A unit's actions are ordered within slices of time, so a busy account's rows spread over many
    tasks. Pairs within a slice are counted at once. Only the first and last action of each slice
    go on to a second ordering, which joins the slices at their seams: at most two rows per unit
    and slice, however many actions there are.
    """
    actions = attributed.select(*UNIT_KEYS, "occurred_at", "event_name").distinct()
    order = [F.col("occurred_at"), F.col("event_name").asc_nulls_last()]
    second = F.timestamp_diff("SECOND", ts("1970-01-01 00:00:00"), F.col("occurred_at"))
    in_slice = Window.partitionBy(*UNIT_KEYS, F.floor(second / slice_seconds)).orderBy(*order)

    def follows(window):
        """The next action, if it is near enough; its name may be null."""
        soon = F.timestamp_diff("MICROSECOND", F.col("occurred_at"), F.lead("occurred_at").over(window)) <= gap_seconds * 1_000_000
        return F.when(soon, F.struct(F.lead("event_name").over(window).alias("name")))

    placed = actions.select("*", follows(in_slice).alias("next"), (F.row_number().over(in_slice) == 1).alias("first"),
                            F.lead("occurred_at").over(in_slice).isNull().alias("last"))
    nothing = F.lit(None)
    pair = F.struct(F.col("next").isNotNull().alias("known"), nothing.cast("timestamp_ntz").alias("occurred_at"), F.lit(False).alias("last"),
                    F.col("event_name"), F.col("next.name").alias("next_event"))
    edge = F.struct((F.col("first") | F.col("last")).alias("known"), F.col("occurred_at"), F.col("last"), F.col("event_name"),
                    nothing.cast("string").alias("next_event"))
    rows = placed.select(*UNIT_KEYS, F.inline(F.array(pair, edge))).where("known")
    counted = rows.groupBy(*UNIT_KEYS, "occurred_at", "last", "event_name", "next_event").agg(F.count("*").alias("times"))

    is_edge = F.col("occurred_at").isNotNull()
    seams = Window.partitionBy(*UNIT_KEYS, is_edge).orderBy(*order)
    joined = counted.select(*UNIT_KEYS, "event_name", "times", F.when(is_edge, F.when(F.col("last"), follows(seams)))
                            .otherwise(F.struct(F.col("next_event").alias("name"))).alias("next")).where("next is not null")
    per_unit = joined.groupBy(*UNIT_KEYS, "event_name", F.col("next.name").alias("next_event")).agg(F.sum("times").alias("times"))
    found = per_unit.groupBy("experiment_group", "event_name", "next_event").agg(
        F.sum("times").cast("bigint").alias("transitions"), F.count("*").alias("units"))
    same_start = Window.partitionBy("experiment_group", "event_name")
    return found.withColumn("share", F.col("transitions") / F.sum("transitions").over(same_start))
