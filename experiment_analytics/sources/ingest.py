"""Loading raw tables: schema check, valid rows kept, invalid rows quarantined with a reason.

Valid and quarantined rows are written one after the other; together they are the
input, row for row (duplicates are kept: reports count them).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from experiment_analytics.functions.numeric import cohort_of, day_of, ts
from experiment_analytics.sources.tables import (ACTIVITY_SCHEMA, ASSIGNMENTS_SCHEMA, MEMBERS_SCHEMA,
                                                  check_schema)


def first_null_reason(columns: list[str]) -> Column:
    """``'null_<column>'`` for the first NULL column in ``columns`` order, NULL if none is NULL."""
    reason = F.lit(None).cast("string")
    for c in reversed(columns):
        reason = F.when(F.col(c).isNull(), F.lit(f"null_{c}")).otherwise(reason)
    return reason


def split_valid(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``: rows with all ``required`` columns set, and the others with ``reason``."""
    tagged = df.withColumn("reason", first_null_reason(required))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def ingest_activity(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid activity rows (account and time set) with ``event_date``, and quarantined rows."""
    rows = check_schema(raw, ACTIVITY_SCHEMA, "activity")
    valid, bad = split_valid(rows, ["user_id", "occurred_at"])
    return valid.withColumn("event_date", day_of("occurred_at")), bad


def ingest_assignments(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assignments usable for analysis (account, experiment, arm and time set), and the rest."""
    rows = check_schema(raw, ASSIGNMENTS_SCHEMA, "assignments")
    return split_valid(rows, ["user_id", "experiment", "experiment_group", "occurred_at"])


class DuplicateKey(ValueError):
    """A dimension key is NULL or repeated."""


def check_unique_key(df: DataFrame, key: str) -> None:
    """Fail if ``key`` is NULL or repeated anywhere in ``df`` (one aggregate, one row back)."""
    bad = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col(key).isNull() | (F.col("_n") > 1)).limit(1).collect())
    if bad:
        raise DuplicateKey(f"{key} {bad[0][key]!r} occurs {bad[0]['_n']} times (or is NULL)")


def load_members(raw: DataFrame, cutoff: str) -> DataFrame:
    """The account dimension with each account's cohort relative to ``cutoff``; fails on a NULL
    or repeated ``user_id``."""
    members = check_schema(raw, MEMBERS_SCHEMA, "members")
    check_unique_key(members, "user_id")
    return members.withColumn("cohort", cohort_of("activated_at", ts(cutoff)))
