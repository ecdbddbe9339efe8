"""Whether a unit's actions draw activity from its coworkers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from experiment_analytics.functions.normal import normal_two_sided_p
from experiment_analytics.functions.numeric import ts
from experiment_analytics.operators.running_counts import running_counts
from experiment_analytics.session import materialize

UNIT_KEYS = ["experiment_group", "user_id"]


def coworker_responses(messages: DataFrame, activity: DataFrame, members: DataFrame, event_type: str, minutes: int = 30) -> DataFrame:
    """Per unit with messages (``experiment_group, user_id, company_id, occurred_at``, each once): their number
    and the mean count of its coworkers' rows in the ``minutes`` ``before`` and ``after`` them.

    No message ever meets the rows around it. The rows of each company and of each account are counted up to
    the ends of the intervals, and differences of these counts, less the account's own, give the answer.
    """
    messages = materialize(messages)
    first, last = messages.agg(F.min("occurred_at"), F.max("occurred_at")).first()
    span = F.make_dt_interval(mins=F.lit(minutes))
    rows = activity.where(F.col("event_type") == event_type).select("user_id", "occurred_at")
    if first is not None:  # nothing outside these times counts, so the scan skips it
        rows = rows.where(F.col("occurred_at").between(ts(first.isoformat(sep=" ")) - span, ts(last.isoformat(sep=" ")) + span))
    whose = F.inline(F.array(F.struct(F.lit("company").alias("kind"), F.col("company_id").alias("id")),
                             F.struct(F.lit("account").alias("kind"), F.col("user_id").alias("id"))))
    counted = (rows.groupBy("user_id", "occurred_at").agg(F.count(F.lit(1)).alias("n")).join(members.select("user_id", "company_id"), "user_id")
               .select(F.col("occurred_at").alias("at"), "n", whose))
    asked = messages.select(*UNIT_KEYS, F.posexplode(F.array(F.col("occurred_at") - span, F.col("occurred_at"), F.col("occurred_at") + span))
                            .alias("place", "at"), "company_id").select(*UNIT_KEYS, "place", "at", whose)
    found = asked.join(running_counts(counted, asked, ["kind", "id"]), ["kind", "id", "at"])

    sign = F.when(F.col("kind") == "company", 1).otherwise(-1)
    before = F.when(F.col("place") == 1, F.col("before")).when(F.col("place") == 0, -F.col("before")).otherwise(0)
    after = F.when(F.col("place") == 2, F.col("until")).when(F.col("place") == 1, -F.col("until")).otherwise(0)
    sums = found.groupBy(*UNIT_KEYS).agg(F.count_if((F.col("place") == 1) & (F.col("kind") == "company")).alias("messages"),
                                         F.sum(sign * before).alias("before"), F.sum(sign * after).alias("after"))
    return sums.select(*UNIT_KEYS, "messages", *[(F.col(c) / F.col("messages")).alias(c) for c in ("before", "after")],
                       ((F.col("after") - F.col("before")) / F.col("messages")).alias("response"))


def response_report(units: DataFrame, control: str, treatment: str) -> DataFrame:
    """One row per arm with units: means over them, and the test of the treatment arm's ``response`` against the control's."""
    arms = units.where(F.col("experiment_group").isin(control, treatment)).groupBy("experiment_group").agg(
        F.count(F.lit(1)).alias("users"), F.sum("messages").alias("messages"), *[F.avg(c).alias(c) for c in ("before", "after", "response")],
        F.var_samp("response").alias("variance"))
    # Two rows at most.
    base = arms.where(F.col("experiment_group") == control).select(
        F.lit(treatment).alias("experiment_group"), F.col("response").alias("base"), (F.col("variance") / F.col("users")).alias("base_error"))
    compared = arms.join(base, "experiment_group", "left")
    is_control = F.col("experiment_group") == control
    difference = F.when(is_control, 0.0).otherwise(F.col("response") - F.col("base"))
    error = F.sqrt(F.col("variance") / F.col("users") + F.col("base_error"))
    return compared.select("experiment_group", "users", "messages", "before", "after", "response", difference.alias("difference"),
                           F.when(is_control, 0.0).otherwise(F.try_divide(difference, error)).alias("t_stat")).withColumn(
        "p_value", normal_two_sided_p("t_stat"))
