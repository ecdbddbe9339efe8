"""What was known about each unit when it was exposed: features for uplift models, variance reduction and
subgroup analysis that cannot leak the treatment's effect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from experiment_analytics.functions.numeric import day_of
from experiment_analytics.operators.attribution import attribute
from experiment_analytics.operators.population import UNIT_KEYS, experiment_units
from experiment_analytics.operators.running_counts import running_counts
from experiment_analytics.session import materialize
from experiment_analytics.sources.tables import Tables
from experiment_analytics.spec import LOGIN, SEND_MESSAGE

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def known_activity(units: DataFrame, activity: DataFrame, days: int, event_type: str) -> DataFrame:
    """Per unit with such rows: its actions in the ``days`` before exposure that had also arrived by then."""
    windows = units.select(*UNIT_KEYS, (F.col("exposed_at") - F.make_dt_interval(days=F.lit(days))).alias("since"), F.col("exposed_at").alias("window_end"))
    rows = attribute(windows, activity, event_type=event_type, start_col="since", columns=("occurred_at", "event_name", "ingested_at"))
    per_day = rows.where(F.col("ingested_at") < F.col("window_end")).groupBy(*UNIT_KEYS, day_of("occurred_at").alias("day")).agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(F.col("event_name") == LOGIN).alias("logins"),
        F.count_if(F.col("event_name") == SEND_MESSAGE).alias("messages"), F.max("occurred_at").alias("latest"))
    return per_day.groupBy(*UNIT_KEYS).agg(*[F.sum(c).alias(c) for c in ("actions", "logins", "messages")],
                                           F.count(F.lit(1)).alias("active_days"), F.max("latest").alias("latest"))


def exposure_features(tables: Tables, days: int = 28, event_type: str = "engagement") -> DataFrame:
    """One row per exposed unit of every experiment. Activity that happens or arrives at or after the
    exposure changes nothing. Counts of nothing are 0; ``idle_hours`` is then NULL."""
    units = experiment_units(tables.assignments, tables.members, member_columns=("created_at", "company_id"))
    units = materialize(units.where(F.col("treatment_start").isNotNull()).withColumnRenamed("treatment_start", "exposed_at"))
    joined_at = tables.members.select("company_id", F.col("created_at").alias("at"), F.lit(1).alias("n"))
    coworkers = running_counts(joined_at, units.select("company_id", F.col("exposed_at").alias("at")), ["company_id"]).withColumnRenamed("at", "exposed_at")
    # As long as the number of experiments that run on one account.
    seen = (tables.assignments.groupBy("user_id", F.col("experiment").alias("other")).agg(F.min("occurred_at").alias("first"))
            .groupBy("user_id").agg(F.collect_list(F.struct("other", "first")).alias("seen")))
    joined = (units.join(known_activity(units, tables.activity, days, event_type), UNIT_KEYS, "left")
              .join(coworkers, ["company_id", "exposed_at"]).join(seen, "user_id"))

    def since(earlier: str):
        return F.timestamp_diff("MICROSECOND", F.col(earlier), F.col("exposed_at"))
    others = F.filter("seen", lambda x: (x.other != F.col("experiment")) & (x.first < F.col("exposed_at")))
    return joined.select(
        *UNIT_KEYS, "exposed_at", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("actions", "logins", "messages", "active_days")],
        (since("latest") / HOUR_MICROS).alias("idle_hours"), F.floor(since("created_at") / DAY_MICROS).alias("account_days"),
        (F.col("before") - (F.col("created_at") < F.col("exposed_at")).cast("int")).alias("coworkers"), F.size(others).cast("bigint").alias("other_experiments"))
