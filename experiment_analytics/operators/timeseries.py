"""Time-resolved views of an experiment: days, weeks since exposure, sessions, first events.

Each unit contributes a bounded number of rows to every expansion here (at most four
weeks, at most the days of the analysis window), never all pairs of its rows, and
windows are partitioned by unit and day so that a hot account's rows spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from experiment_analytics.functions.numeric import day_of, seconds_between, ts
from experiment_analytics.operators.comparison import ROLES
from experiment_analytics.operators.order_stats import lower_quantile
from experiment_analytics.session import materialize

UNIT_KEYS = ["experiment", "experiment_group", "user_id"]
WEEK_MICROS = 7 * 86_400_000_000


def daily_arm_metrics(attributed: DataFrame, units: DataFrame) -> DataFrame:
    """Per arm and day with attributed rows: active units, logins, messages, and units
    exposed on or before that day.

    The running count of exposed units comes from a window per arm over one row per
    arm and date (exposure dates and activity days together), not from a range join.
    """
    per_unit_day = attributed.groupBy(*UNIT_KEYS, day_of("occurred_at").alias("day")).agg(
        F.count_if(F.col("event_name") == "login").alias("logins"),
        F.count_if(F.col("event_name") == "send_message").alias("messages"))
    active = per_unit_day.groupBy("experiment_group", "day").agg(
        F.count(F.lit(1)).alias("active_units"), F.sum("logins").alias("logins"), F.sum("messages").alias("messages"))
    exposed = (units.where(F.col("treatment_start").isNotNull())
               .groupBy("experiment_group", day_of("treatment_start").alias("day"))
               .agg(F.count(F.lit(1)).alias("_new")))
    both = active.join(exposed, ["experiment_group", "day"], "full")
    running = Window.partitionBy("experiment_group").orderBy("day").rowsBetween(Window.unboundedPreceding,
                                                                               Window.currentRow)
    both = both.withColumn("exposed_units", F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(running))
    return both.where(F.col("active_units").isNotNull()).select(
        "experiment_group", "day", "active_units", F.col("logins").cast("bigint"),
        F.col("messages").cast("bigint"), F.col("exposed_units").cast("bigint"))


def weekly_arm_activity(attributed: DataFrame) -> DataFrame:
    """Per arm and calendar week (starting Monday) with attributed rows: active units,
    attributed rows, logins, messages, and rows and logins per active unit.

    Two aggregation levels: per unit and week (partially combined before its shuffle, so a
    hot account collapses to one row per task and week), then per arm and week, so the
    distinct count of active units needs no distinct aggregate.
    """
    per_unit_week = attributed.groupBy(*UNIT_KEYS, F.trunc(day_of("occurred_at"), "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_name") == "login").alias("logins"),
        F.count_if(F.col("event_name") == "send_message").alias("messages"))
    weekly = per_unit_week.groupBy("experiment_group", "week_start").agg(
        F.count(F.lit(1)).alias("active_units"), F.sum("rows").cast("bigint").alias("attributed_rows"),
        F.sum("logins").cast("bigint").alias("logins"), F.sum("messages").cast("bigint").alias("messages"))
    units = F.col("active_units").cast("double")
    return weekly.select(
        "experiment_group", "week_start", "active_units", "attributed_rows", "logins", "messages",
        (F.col("attributed_rows") / units).alias("rows_per_active_unit"),
        (F.col("logins") / units).alias("logins_per_active_unit"))


def unit_weeks(units: DataFrame, end: str, weeks: int = 4) -> DataFrame:
    """One row per unit and week k < ``weeks`` whose interval [exposure + 7k, exposure + 7(k+1)) days
    ends by ``end``."""
    k = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week")
    expanded = units.where(F.col("treatment_start").isNotNull()).select(*units.columns, k)
    week_end = F.col("treatment_start") + F.make_dt_interval(days=(F.col("week") + 1) * 7)
    return expanded.where(week_end <= ts(end))


def week_of(occurred: str = "occurred_at", start: str = "treatment_start"):
    return F.floor(F.timestamp_diff("MICROSECOND", F.col(start), F.col(occurred)) / F.lit(WEEK_MICROS)).cast("int")


def weekly_retention(attributed: DataFrame, units: DataFrame, end: str, weeks: int = 4) -> DataFrame:
    """Per arm and week since exposure: eligible units, units with activity that week, and the share."""
    eligible = unit_weeks(units.select(*UNIT_KEYS, "treatment_start"), end, weeks)
    active = (attributed.select(*UNIT_KEYS, week_of().alias("week")).where(F.col("week") < weeks).distinct()
              .withColumn("_active", F.lit(True)))
    marked = eligible.join(active, UNIT_KEYS + ["week"], "left")
    out = marked.groupBy("experiment_group", "week").agg(
        F.count(F.lit(1)).alias("eligible_units"), F.count_if(F.col("_active")).alias("retained_units"))
    return out.withColumn("retention", F.col("retained_units") / F.col("eligible_units"))


def weekly_values(attributed: DataFrame, units: DataFrame, end: str, event_name: str, weeks: int = 4) -> DataFrame:
    """Per eligible unit and week: the count of rows named ``event_name`` that week (0 allowed)."""
    eligible = unit_weeks(units.select(*UNIT_KEYS, "role", "treatment_start"), end, weeks)
    counts = (attributed.where(F.col("event_name") == event_name)
              .groupBy(*UNIT_KEYS, week_of().alias("week")).agg(F.count(F.lit(1)).alias("value")))
    return (eligible.join(counts, UNIT_KEYS + ["week"], "left")
            .withColumn("value", F.coalesce(F.col("value"), F.lit(0)).cast("bigint")))


def as_of_moments(per_unit_day: DataFrame, first_as_of: str, last_as_of: str) -> DataFrame:
    """Both arms' moments as of each date D in [first_as_of, last_as_of], as
    :func:`~experiment_analytics.operators.comparison.arm_moments` gives them: over the units with
    activity before D, of the sum of each unit's daily values on days before D.

    Each unit-day changes its arm's number of units, sum and sum of squares. The changes are summed
    per date, and running totals over the dates give the moments, so no unit is ever repeated per date.
    """
    by_unit = Window.partitionBy(*UNIT_KEYS).orderBy("day")
    total = F.sum("value").over(by_unit.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("decimal(19,0)")
    rows = per_unit_day.where(F.col("role").isNotNull()).withColumns({"total": total, "first": (F.row_number().over(by_unit) == 1).cast("int")})
    as_of = F.greatest(F.date_add(F.col("day"), 1), F.to_date(F.lit(first_as_of)))
    before = F.col("total") - F.col("value")
    changes = {"n": F.col("first"), "s1": F.col("value"), "s2": F.col("total") * F.col("total") - before * before}
    sums = [F.sum(F.when(F.col("role") == role, change).otherwise(0)).alias(f"{name}_{sfx}") for role, sfx in ROLES.items() for name, change in changes.items()]
    arms = [F.max(F.when(F.col("role") == role, F.col("experiment_group"))).alias(f"arm_{sfx}") for role, sfx in ROLES.items()]
    daily = rows.groupBy("experiment", as_of.alias("as_of")).agg(*sums, *arms).where(F.col("as_of") <= F.to_date(F.lit(last_as_of)))

    dates = Window.partitionBy("experiment").orderBy("as_of")
    so_far = dates.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = [F.sum(f"{name}_{sfx}").over(so_far).alias(f"{name}_{sfx}") for sfx in ROLES.values() for name in changes]
    until = F.coalesce(F.date_sub(F.lead("as_of").over(dates), 1), F.to_date(F.lit(last_as_of)))
    held = daily.select("experiment", "as_of", until.alias("until"), *running, *[F.max(f"arm_{sfx}").over(so_far).alias(f"arm_{sfx}") for sfx in ROLES.values()])
    return held.where("n_c > 0 and n_t > 0").withColumn("as_of", F.explode(F.sequence("as_of", "until"))).drop("until")


def session_counts(attributed: DataFrame, unit_cols: list[str], gap_seconds: int = 1800) -> DataFrame:
    """Per unit: the number of sessions, a session being a run of rows with no gap longer than
    ``gap_seconds`` (rows at equal times never start one).

    Time is cut into buckets ``gap_seconds`` wide. Rows of one bucket are less than a gap
    apart, so a session can only start at a unit's first non-empty bucket or at a bucket
    whose first time is more than a gap after the previous non-empty bucket's last time.
    Per (unit, bucket) only the first and last time are kept (partially combined before the
    shuffle, so a hot account collapses to a row per task and bucket); the window then runs
    over a unit's non-empty buckets, at most its time span over the gap, however many rows
    the unit has.
    """
    gap_micros = gap_seconds * 1_000_000
    micros = F.timestamp_diff("MICROSECOND", ts("1970-01-01 00:00:00"), F.col("occurred_at"))
    bucket = micros - F.pmod(micros, F.lit(gap_micros))
    per_bucket = (attributed.where(F.col("occurred_at").isNotNull())
                  .groupBy(*unit_cols, bucket.alias("_bucket"))
                  .agg(F.min("occurred_at").alias("_first"), F.max("occurred_at").alias("_last")))
    prev_last = F.lag("_last").over(Window.partitionBy(*unit_cols).orderBy("_bucket"))
    opens = prev_last.isNull() | (F.timestamp_diff("MICROSECOND", prev_last, F.col("_first")) > gap_micros)
    marked = per_bucket.withColumn("_opens", opens)
    return marked.groupBy(*unit_cols).agg(F.count_if(F.col("_opens")).cast("bigint").alias("sessions"))


def time_to_first(per_unit: DataFrame, first_col: str, start_col: str = "treatment_start") -> DataFrame:
    """Per arm: analysed units, units with the event, mean and lower-median hours from exposure
    to the first event, and units whose first event came within 24 hours."""
    hours = seconds_between(start_col, first_col) / F.lit(3600.0)
    u = materialize(per_unit.select("experiment_group", hours.alias("hours")))
    stats = u.groupBy("experiment_group").agg(
        F.count(F.lit(1)).alias("analysed_units"), F.count(F.col("hours")).alias("messaging_units"),
        F.avg("hours").alias("mean_hours"), F.count_if(F.col("hours") < 24).alias("within_24h"))
    med = lower_quantile(u.where(F.col("hours").isNotNull()), ["experiment_group"], "hours", 0.5)
    return stats.join(med.withColumnRenamed("hours", "median_hours"), "experiment_group", "left").select(
        "experiment_group", "analysed_units", "messaging_units", "mean_hours", "median_hours", "within_24h")


def event_mix(attributed: DataFrame) -> DataFrame:
    """Per arm and event name (as stored, NULL its own name): rows, units with such rows, and
    the share of the arm's attributed rows."""
    per_unit = attributed.groupBy(*UNIT_KEYS, "event_name").agg(F.count(F.lit(1)).alias("c"))
    g = per_unit.groupBy("experiment_group", "event_name").agg(F.sum("c").alias("rows"),
                                                                F.count(F.lit(1)).alias("units"))
    arm = Window.partitionBy("experiment_group")
    return g.select("experiment_group", "event_name", F.col("rows").cast("bigint"), "units",
                    (F.col("rows") / F.sum("rows").over(arm)).alias("share"))


def top_units(per_unit: DataFrame, k: int = 20, buckets: int = 64) -> DataFrame:
    """The ``k`` units per arm with the most attributed rows (ties: smaller user_id), with logins,
    messages and share of the arm's rows.

    Two rounds: the top ``k`` within each of ``buckets`` hash buckets of an arm, then the
    top ``k`` among those at most ``k * buckets`` candidates; the global top ``k`` always
    survives the first round. Spark cuts each map task to its own top ``k`` per window group
    before every shuffle (``WindowGroupLimit``), so no task sorts a whole bucket of units.
    """
    per_unit = materialize(per_unit.select("experiment_group", "user_id", "attributed_rows", "logins", "messages"))
    order = [F.col("attributed_rows").desc(), F.col("user_id").asc()]
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets))
    first = Window.partitionBy("experiment_group", bucket).orderBy(*order)
    candidates = per_unit.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy("experiment_group").orderBy(*order)
    top = candidates.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
    totals = per_unit.groupBy("experiment_group").agg(F.sum("attributed_rows").alias("_arm_rows"))
    return top.join(totals, "experiment_group").select(
        "experiment_group", F.col("rank").cast("int"), "user_id", "attributed_rows", "logins", "messages",
        (F.col("attributed_rows") / F.col("_arm_rows")).alias("share_of_arm"))
