"""Data quality and monitoring of the raw tables.

Every profile here is a grouped aggregate over the log, partially combined in each
task before its shuffle, so a hot account or a flood of identical rows collapses
to a few rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from experiment_analytics.functions.numeric import day_of, seconds_between
from experiment_analytics.operators.attribution import ROWS_PER_TASK

ACTIVITY_COLUMNS = ["user_id", "occurred_at", "event_type", "event_name", "location", "device", "client",
                    "ingested_at"]

TEXT_COLUMNS = ["event_type", "event_name", "location", "device", "client"]

DAY_MICROS = 86_400_000_000

# Parts of the log that are counted to find rows repeated so often that one task should not get all copies.
SLICES = 4096


def activity_quality_daily(activity: DataFrame, members: DataFrame) -> DataFrame:
    """Per arrival day: rows, duplicates beyond the first copy, missing fields, rows of
    unknown accounts, rows arriving more than 24 hours late, non-standard event names.

    Plan: most counts need no more than a sum per day in each task. Distinct rows are counted by
    account, both times and 128 bits of hash of the texts, so the texts are never shuffled. Unknown
    accounts are found among the counts per account and day.
    """
    day = day_of("ingested_at").alias("arrival_day")
    late = F.timestamp_diff("MICROSECOND", F.col("occurred_at"), F.col("ingested_at")) > F.lit(DAY_MICROS)
    odd_name = F.col("event_name").isNotNull() & (F.col("event_name") != F.lower(F.trim(F.col("event_name"))))
    per_day = activity.groupBy(day).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("occurred_at").isNull()).alias("null_occurred_at"),
        F.count_if(F.col("event_type").isNull()).alias("null_event_type"),
        F.count_if(F.col("event_name").isNull()).alias("null_event_name"),
        F.count_if(late).alias("late_rows"),
        F.count_if(odd_name).alias("nonstandard_names"))

    texts = [part for c in TEXT_COLUMNS for part in (F.col(c).isNull(), F.col(c))]  # a hash alone skips nulls
    distinct = (activity.select("user_id", "occurred_at", "ingested_at", F.xxhash64(*texts).alias("hash"),
                                F.xxhash64(F.lit(1), *texts).alias("hash2")).distinct()
                .groupBy(day).agg(F.count(F.lit(1)).alias("distinct_rows")))

    unknown = (activity.groupBy("user_id", day).agg(F.count(F.lit(1)).alias("n"))
               .join(members.select("user_id"), "user_id", "left_anti")
               .groupBy("arrival_day").agg(F.sum("n").alias("unknown_user_rows")))

    parts = per_day.unionByName(distinct, allowMissingColumns=True).unionByName(unknown, allowMissingColumns=True)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("bigint")

    return parts.groupBy("arrival_day").agg(
        total("rows").alias("rows"), (total("rows") - total("distinct_rows")).alias("duplicate_rows"),
        *[total(x).alias(x) for x in ("null_occurred_at", "null_event_type", "null_event_name", "unknown_user_rows",
                                      "late_rows", "nonstandard_names")])


def dedupe_activity(activity: DataFrame) -> DataFrame:
    """One copy of each distinct row (all columns compared, NULL equal to NULL)."""
    return activity.select(*ACTIVITY_COLUMNS).distinct()


def dedupe_by_date(activity: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One copy of each distinct row, with its ``occurred_date``; the rows of a date lie together.

    Equal rows meet in the same shuffle that gathers the dates. Where a row is repeated so often
    that its slice of the log exceeds the others by ``rows_per_task``, the copies in that slice are
    combined before, so they never gather in one task.
    """
    rows = activity.select(*ACTIVITY_COLUMNS)
    place = F.xxhash64("user_id", "occurred_at", "ingested_at")
    slice_of = F.pmod(place, F.lit(SLICES))
    sizes = rows.groupBy(slice_of.alias("slice")).agg(F.count(F.lit(1)).alias("n")).collect()
    usual = 2 * sum(r["n"] for r in sizes) / SLICES
    crowded = [r["slice"] for r in sizes if r["n"] > usual + rows_per_task]
    if crowded:
        rows = rows.where(~slice_of.isin(crowded)).unionByName(dedupe_activity(rows.where(slice_of.isin(crowded))))
    return (rows.withColumns({"occurred_date": day_of("occurred_at"), "_place": place})
            .repartitionByRange("occurred_date", "_place").distinct().drop("_place"))


def late_arrival_profile(activity: DataFrame) -> DataFrame:
    """Per event day: rows and how late they arrived (seconds from occurrence to ingestion)."""
    rows = activity.where(F.col("occurred_at").isNotNull())
    lateness = seconds_between("occurred_at", "ingested_at")
    return rows.groupBy(day_of("occurred_at").alias("event_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lateness > 3600).alias("late_1h"),
        F.count_if(lateness > 86400).alias("late_1d"),
        F.count_if(lateness > 604800).alias("late_7d"),
        F.max(lateness).alias("max_lateness_seconds"),
        F.count_if(day_of("ingested_at") > day_of("occurred_at")).alias("arrived_after_day_end"))


def approx_lateness_quantiles(activity: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per event day: exact row count and approximate median, 99th and 99.9th percentile of
    lateness in seconds (rank error at most rows / ``accuracy``; mergeable sketches)."""
    rows = activity.where(F.col("occurred_at").isNotNull())
    q = F.percentile_approx(seconds_between("occurred_at", "ingested_at"), [0.5, 0.99, 0.999], accuracy)
    out = rows.groupBy(day_of("occurred_at").alias("event_day")).agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select("event_day", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"),
                      F.col("q")[2].alias("p999"))


def approx_daily_active_accounts(activity: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per day and event type: approximate distinct accounts (HLL sketch: exact while a group
    holds few accounts, about 0.8% relative error beyond) and the exact row count."""
    rows = activity.where(F.col("occurred_at").isNotNull())
    out = rows.groupBy(day_of("occurred_at").alias("day"), "event_type").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("active_accounts"),
        F.count(F.lit(1)).alias("rows"))
    return out.select("day", "event_type", F.col("active_accounts").cast("bigint"), "rows")


def activity_daily_rollup(activity: DataFrame) -> DataFrame:
    """Per account, day, event type and name (as stored): rows, first and last time."""
    rows = activity.where(F.col("occurred_at").isNotNull())
    return rows.groupBy("user_id", day_of("occurred_at").alias("day"), "event_type", "event_name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"))


def orphan_accounts(assignments: DataFrame, activity: DataFrame, members: DataFrame) -> DataFrame:
    """Accounts seen in assignments or activity but missing from ``members``, with volumes."""
    a = assignments.groupBy("user_id").agg(F.count(F.lit(1)).alias("assignment_rows"),
                                           F.min("occurred_at").alias("a_min"), F.max("occurred_at").alias("a_max"))
    e = activity.groupBy("user_id").agg(F.count(F.lit(1)).alias("activity_rows"),
                                        F.min("occurred_at").alias("e_min"), F.max("occurred_at").alias("e_max"))
    seen = a.join(e, "user_id", "full").join(members.select("user_id"), "user_id", "left_anti")
    return seen.select("user_id",
                       F.coalesce(F.col("assignment_rows"), F.lit(0)).alias("assignment_rows"),
                       F.coalesce(F.col("activity_rows"), F.lit(0)).alias("activity_rows"),
                       F.least("a_min", "e_min").alias("first_seen"),
                       F.greatest("a_max", "e_max").alias("last_seen"))


def assignment_conflicts(assignments: DataFrame) -> DataFrame:
    """Accounts exposed to two or more distinct arms (compared exactly) of one experiment."""
    rows = assignments.where(F.col("experiment").isNotNull() & F.col("experiment_group").isNotNull())
    g = rows.groupBy("experiment", "user_id").agg(
        F.array_sort(F.collect_set("experiment_group")).alias("arms"),
        F.min("occurred_at").alias("first_exposure"), F.max("occurred_at").alias("last_exposure"),
        F.count(F.lit(1)).alias("assignment_rows"))
    return g.where(F.size("arms") >= 2).select("experiment", "user_id", "arms", "first_exposure",
                                               "last_exposure", "assignment_rows")


def experiment_overlap(assignments: DataFrame) -> DataFrame:
    """Accounts shared by each pair of arms of two different experiments.

    Each account is reduced to the sorted set of arms it holds (partially combined per
    task, so a hot account is a handful of rows before its shuffle); accounts are then
    counted per distinct set, and arm pairs are formed only from those sets, weighted by
    their account counts. No join: the pairs grow with the distinct arm sets that occur,
    not with the accounts.
    """
    held = (assignments.where(F.col("experiment_group").isNotNull())
            .select("user_id", F.struct("experiment", "experiment_group").alias("arm")))
    per_account = held.groupBy("user_id").agg(F.array_sort(F.collect_set("arm")).alias("arms"))
    sets = per_account.groupBy("arms").agg(F.count(F.lit(1)).alias("accounts"))
    pairs = sets.select("accounts", F.explode(F.flatten(F.transform(
        "arms", lambda a: F.transform(F.filter(F.col("arms"), lambda b: a.experiment < b.experiment),
                                      lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("p"))
    return pairs.groupBy(F.col("p.a.experiment").alias("experiment_a"), F.col("p.a.experiment_group").alias("arm_a"),
                         F.col("p.b.experiment").alias("experiment_b"), F.col("p.b.experiment_group").alias("arm_b")
                         ).agg(F.sum("accounts").cast("bigint").alias("shared_accounts"))


def exposure_daily_counts(assignments: DataFrame) -> DataFrame:
    """New accounts first exposed per experiment, arm and day, with the running total."""
    first = (assignments.where(F.col("experiment_group").isNotNull() & F.col("occurred_at").isNotNull())
             .groupBy("experiment", "experiment_group", "user_id").agg(F.min("occurred_at").alias("first")))
    daily = first.groupBy("experiment", "experiment_group", day_of("first").alias("day")).agg(
        F.count(F.lit(1)).alias("new_users"))
    running = (Window.partitionBy("experiment", "experiment_group").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative_users", F.sum("new_users").over(running))
