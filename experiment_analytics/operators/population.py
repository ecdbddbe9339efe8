"""Experiment units: who was exposed to which arm, and when.

A *unit* is one (experiment, arm, account). Its exposure (``treatment_start``) is the
earliest non-null exposure time among its assignment rows, so repeated and duplicate
exposures collapse into one unit, while an account exposed to both arms is a unit in
each. Only accounts present in ``members`` are units; assignments of unknown
accounts are dropped.

Plan shape: the assignment filter on literal values is pushed into the Parquet scan;
assignments are aggregated to units *before* the join with ``members``, so the join
sees one row per unit, never the raw exposure log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from experiment_analytics.functions.numeric import cohort_of, ts

UNIT_KEYS = ["experiment", "experiment_group", "user_id"]


def at_first_exposure(column: str) -> Column:
    """Aggregate: the value of ``column`` on the unit's earliest non-null exposure row; among
    several such rows the smallest non-null value; NULL if there is none."""
    c = F.col(column)
    pick = F.when(F.col("occurred_at").isNotNull(),
                  F.struct(F.col("occurred_at").alias("t"), c.isNull().alias("missing"), c.alias("v")))
    return F.min(pick)["v"]


def experiment_units(assignments: DataFrame, members: DataFrame, experiment: str | None = None,
                     arms: list[str] | None = None, member_columns: tuple[str, ...] = ("activated_at",),
                     exposure_columns: tuple[str, ...] = (), keep_unknown: bool = False) -> DataFrame:
    """One row per unit: ``experiment, experiment_group, user_id, treatment_start`` plus
    the requested ``members`` columns and ``exposure_columns`` of the first exposure row.

    ``experiment`` and ``arms`` restrict the units (NULL arms are never units). With
    ``keep_unknown`` the accounts missing from ``members`` are kept with NULL member columns.
    """
    rows = assignments.where(F.col("experiment_group").isNotNull())
    if experiment is not None:
        rows = rows.where(F.col("experiment") == F.lit(experiment))
    if arms is not None:
        rows = rows.where(F.col("experiment_group").isin(*arms))
    units = rows.groupBy(*UNIT_KEYS).agg(F.min("occurred_at").alias("treatment_start"),
                                         *[at_first_exposure(c).alias(c) for c in exposure_columns])
    known = members.select("user_id", *member_columns)
    return units.join(known, "user_id", "left" if keep_unknown else "inner").select(
        *UNIT_KEYS, "treatment_start", *exposure_columns, *member_columns)


def experiment_population(assignments: DataFrame, members: DataFrame, experiment: str) -> DataFrame:
    """The analysed population of one experiment with each unit's first exposure and activation."""
    return experiment_units(assignments, members, experiment).select(
        "experiment", "experiment_group", "user_id", "treatment_start", "activated_at")


def user_cohort_labels(members: DataFrame, cutoff: str) -> DataFrame:
    """Every account labelled ``existing`` (activated before ``cutoff``), ``new`` (on or after)
    or NULL (never activated)."""
    return members.select("user_id", "activated_at",
                          cohort_of("activated_at", ts(cutoff)).alias("cohort"))


def with_spec_columns(units: DataFrame, specs: DataFrame) -> DataFrame:
    """Attach each experiment's settings (arms, window end, event type, cutoff) to its units.

    ``specs`` is tiny and of fixed size (one row per experiment), so it is broadcast.
    Units of experiments without a spec row are dropped. Adds ``role``: ``control`` or
    ``treatment`` for the spec's arms, NULL otherwise.
    """
    s = specs.select("experiment", "control_arm", "treatment_arm",
                     F.col("ends_at").alias("window_end"), F.col("event_type").alias("window_event_type"),
                     "cutoff_at")
    joined = units.join(F.broadcast(s), "experiment")
    return joined.withColumn("role", role_of(F.col("experiment_group"), F.col("control_arm"),
                                             F.col("treatment_arm")))


def spec_window_filter(specs: DataFrame, event_type: str | None = None) -> Column:
    """A literal filter on activity implied by all experiments' windows together: rows of the
    event types in use that occurred before the latest window end.

    ``specs`` has one row per experiment (a fixed, small table), so its settings are read on
    the driver; the filter then reaches the Parquet scan as pushed predicates.
    """
    rows = specs.select("ends_at", "event_type").collect()
    if not rows:
        return F.lit(False)
    last_end = max(r["ends_at"] for r in rows if r["ends_at"] is not None)
    types = [event_type] if event_type is not None else sorted({r["event_type"] for r in rows if r["event_type"]})
    return (F.col("occurred_at") < F.lit(last_end.isoformat(sep=" ")).cast("timestamp_ntz")) & \
        F.col("event_type").isin(*types)


def role_of(arm: Column, control: Column | str, treatment: Column | str) -> Column:
    control = F.lit(control) if isinstance(control, str) else control
    treatment = F.lit(treatment) if isinstance(treatment, str) else treatment
    return F.when(arm == control, F.lit("control")).when(arm == treatment, F.lit("treatment"))
