"""What late activity rows change in figures that were published when an experiment ended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from experiment_analytics.functions.numeric import day_of
from experiment_analytics.operators.attribution import attribute
from experiment_analytics.operators.comparison import compare_wide
from experiment_analytics.operators.population import experiment_units, spec_window_filter, with_spec_columns
from experiment_analytics.operators.reports import HEADLINE_METRICS
from experiment_analytics.operators.scorecards import UNIT_COLUMNS, metric_values
from experiment_analytics.session import materialize
from experiment_analytics.sources.tables import Tables

FIGURES = {"control": "control_average", "treatment": "test_average", "t_stat": "t_stat", "p_value": "p_value"}


def metrics_by_arrival(attributed: DataFrame) -> DataFrame:
    """Per unit the headline metrics over all rows, the same over the rows that arrived before
    ``window_end`` (prefix ``known_``), and ``late_rows``.

    Both versions come from one aggregate per unit and day, so the log is read once.
    """
    known = F.col("ingested_at") < F.col("window_end")
    login, message = F.col("event_name") == "login", F.col("event_name") == "send_message"
    per_day = attributed.groupBy(*UNIT_COLUMNS, day_of("occurred_at").alias("day")).agg(
        F.count("*").alias("rows"), F.count_if(known).alias("known_rows"),
        F.count_if(login).alias("logins"), F.count_if(login & known).alias("known_logins"),
        F.count_if(message).alias("messages"), F.count_if(message & known).alias("known_messages"))
    totals = [F.sum(c).cast("bigint").alias(c) for c in ("known_rows", "logins", "known_logins", "messages", "known_messages")]
    return per_day.groupBy(*UNIT_COLUMNS).agg(
        *totals, F.sum(F.col("rows") - F.col("known_rows")).cast("bigint").alias("late_rows"),
        F.count_if(F.col("logins") > 0).alias("login_days"), F.count_if(F.col("known_logins") > 0).alias("known_login_days"))


def late_data_restatement(tables: Tables, level: float = 0.05) -> DataFrame:
    """The scorecard of every experiment and headline metric as published, from the rows that had
    arrived when the experiment ended, and restated from all rows.

    A unit whose rows all came late is missing from the published version. ``late_rows`` counts the
    late rows of the units that take part in the metric's comparison, and ``conclusion_changed``
    tells whether only one of the versions is significant at ``level``.
    """
    units = with_spec_columns(experiment_units(tables.assignments, tables.members), tables.experiment_specs)
    activity = tables.activity.where(spec_window_filter(tables.experiment_specs))
    attributed = attribute(units, activity, columns=("occurred_at", "event_name", "ingested_at"))
    per_unit = materialize(metrics_by_arrival(attributed).where(F.col("role").isNotNull()))

    restated = per_unit.select(*UNIT_COLUMNS, *HEADLINE_METRICS)
    published = per_unit.where("known_rows > 0").select(*UNIT_COLUMNS, *[F.col(f"known_{m}").alias(m) for m in HEADLINE_METRICS])
    versions = metric_values(restated).withColumn("version", F.lit("restated")).unionByName(
        metric_values(published).withColumn("version", F.lit("published")))
    cards = compare_wide(versions, by=["metric", "version"], cdf=tables.normal_cdf)
    both = cards.groupBy("experiment", "metric").agg(*[
        F.max(F.when(F.col("version") == version, F.col(column))).alias(f"{version}_{name}")
        for version in ("published", "restated") for name, column in FIGURES.items()])

    # Each metric's population has the late rows of its own units: the same number stands in for every metric.
    late = metric_values(per_unit.select(*UNIT_COLUMNS, *[F.col("late_rows").alias(m) for m in HEADLINE_METRICS]))
    late = late.groupBy("experiment", "metric").agg(F.sum("value").alias("late_rows"))
    changed = (F.col("published_p_value") < level) != (F.col("restated_p_value") < level)
    defined = F.col("published_t_stat").isNotNull() & F.col("restated_t_stat").isNotNull()
    return both.join(late, ["experiment", "metric"]).withColumn("conclusion_changed", F.when(defined, changed))
