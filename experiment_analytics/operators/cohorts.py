"""Cohort balance: are arms spread evenly over account age?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from experiment_analytics.functions.numeric import cohort_of, month_start


def period_start(col: str, grain: str) -> Column:
    """First instant of the calendar ``grain`` (day, week from Monday, month, quarter, year)
    holding a ``timestamp_ntz``, as ``timestamp_ntz``; computed on dates, so no zone applies."""
    day = F.to_date(F.col(col))
    return (day if grain == "day" else F.trunc(day, grain)).cast("timestamp_ntz")


def activation_cohorts(assignments: DataFrame, members: DataFrame, experiment: str | None = None,
                       treatment: str = "test_group", control: str = "control_group",
                       grain: str = "month") -> DataFrame:
    """Assignment rows per arm (as stored, NULL its own group) and activation period
    (``grain``, month by default).

    Rows are counted, not accounts. ``test_group`` / ``control_group`` count rows whose arm
    is exactly the treatment / control arm, so one of them is 0 on every row. Sorted by
    period, NULL last. Rows are counted per account and arm before the join to ``members``,
    so an account with very many rows is one row per arm by then.
    """
    rows = assignments if experiment is None else assignments.where(F.col("experiment") == experiment)
    per_account = rows.groupBy("user_id", "experiment_group").agg(F.count(F.lit(1)).alias("_rows"))
    joined = per_account.join(members.select("user_id", "activated_at"), "user_id")
    arm = F.col("experiment_group")
    out = (joined.groupBy("experiment_group", period_start("activated_at", grain).alias("activation_month"))
           .agg(F.sum(F.when(arm == F.lit(treatment), F.col("_rows")).otherwise(0)).cast("bigint").alias("test_group"),
                F.sum(F.when(arm == F.lit(control), F.col("_rows")).otherwise(0)).cast("bigint").alias("control_group")))
    return out.orderBy(F.col("activation_month").asc_nulls_last(), F.col("experiment_group").asc_nulls_last())


def distinct_units(assignments: DataFrame) -> DataFrame:
    """Distinct (experiment, arm, account) with a non-null arm."""
    return (assignments.where(F.col("experiment_group").isNotNull())
            .select("experiment", "experiment_group", "user_id").distinct())


def activation_cohorts_by_experiment(assignments: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct accounts per experiment, arm and activation month, with each month's share of the arm.

    NULL arms and NULL months are groups of their own.
    """
    acc = assignments.select("experiment", "experiment_group", "user_id").distinct()
    joined = acc.join(members.select("user_id", "activated_at"), "user_id")
    g = (joined.groupBy("experiment", "experiment_group", month_start("activated_at").alias("activation_month"))
         .agg(F.count(F.lit(1)).alias("users")))
    arm = Window.partitionBy("experiment", "experiment_group")
    return g.withColumn("share", F.col("users") / F.sum("users").over(arm))


def arm_cohort_mix(assignments: DataFrame, members: DataFrame, specs: DataFrame) -> DataFrame:
    """Share of existing, new and unknown-cohort accounts in each arm, by each experiment's cutoff."""
    acc = distinct_units(assignments).join(members.select("user_id", "activated_at"), "user_id")
    acc = acc.join(F.broadcast(specs.select("experiment", "cutoff_at")), "experiment")
    acc = acc.withColumn("cohort", cohort_of("activated_at", F.col("cutoff_at"), null_label="unknown"))
    g = acc.groupBy("experiment", "experiment_group", "cohort").agg(F.count(F.lit(1)).alias("users"))
    arm = Window.partitionBy("experiment", "experiment_group")
    return g.withColumn("share", F.col("users") / F.sum("users").over(arm))
