"""Attribution of activity to experiment units, and per-unit metrics.

A unit's *attributed rows* are its account's activity rows of the chosen event type
with ``treatment_start <= occurred_at < end``. Duplicate rows are all attributed.
Units without attributed rows drop out of the analysed population (an inner join);
units with attributed rows but none of a metric's events score 0.

Join plan (the only place where the large activity log meets the units):

- Literal filters (event type, earliest start, window end) are applied to the activity scan,
  so they reach Parquet as pushed filters; only the needed columns are read.
- The unit table is measured first (one aggregate: earliest start, rows, and the bytes of its
  strings). Up to ``broadcast_max_bytes`` in Spark's row format it is broadcast:
  every activity partition joins locally and the per-unit aggregate is partially
  combined before the only shuffle, so a hot account never meets one task.
- Above that bound the join shuffles on ``user_id``. Spark drops rows of accounts that are in no
  unit before that, by its runtime filters, where the log is large enough. Accounts with more than
  ``rows_per_task`` activity rows in the window (found by an aggregate over the
  log; at most rows/``rows_per_task`` of them, so that list is safe to broadcast) are
  salted: their activity rows are spread over ``ceil(rows / rows_per_task)`` salt
  values and their unit rows are replicated once per salt. The per-unit aggregate
  after the join is partially combined per salt, then merged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from experiment_analytics.functions.numeric import day_of, ts

# Largest unit table (bytes in Spark's row format) sent to every executor.
BROADCAST_MAX_BYTES = 128 * 1024 * 1024
ROWS_PER_TASK = 4_000_000
SALT_SEED = 17


def window_rows(activity: DataFrame, end: str | None = None, event_type: str | None = None,
                normalize: bool = False, columns: tuple[str, ...] = ()) -> DataFrame:
    """Activity rows that can be attributed: ``user_id, occurred_at, event_type, event_name``
    plus ``columns``, restricted by literal window end and event type when given.

    With ``normalize`` the type and name are compared trimmed and lower-cased.
    """
    type_col = F.col("event_type")
    name_col = F.col("event_name")
    if normalize:
        type_col = F.lower(F.trim(type_col))
        name_col = F.lower(F.trim(name_col))
    rows = activity.select("user_id", "occurred_at", type_col.alias("event_type"),
                           name_col.alias("event_name"), *columns)
    rows = rows.where(F.col("occurred_at").isNotNull())
    if end is not None:
        rows = rows.where(F.col("occurred_at") < ts(end))
    if event_type is not None:
        rows = rows.where(F.col("event_type") == F.lit(event_type))
    return rows


def row_format_bytes(df: DataFrame) -> int:
    """Size of ``df`` in Spark's row format, see :func:`_measure`."""
    return _measure(df)[0]


def _measure(df: DataFrame, *more: Column) -> tuple:
    """Size of ``df`` in Spark's row format and the values of ``more`` aggregates, from one job.

    The size is per row 8 bytes of null bits per 64 columns and 8 bytes per column, plus every
    string or binary value's bytes rounded up to a multiple of 8."""
    variable = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    fixed = 8 * ((len(df.columns) + 63) // 64) + 8 * len(df.columns)
    padded = [F.coalesce(F.ceil(F.octet_length(F.col(c)) / 8) * 8, F.lit(0)) for c in variable]
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(sum(padded, F.lit(0)) if padded else F.lit(0)).alias("b"), *more).first()
    return (int(row["n"]) * fixed + int(row["b"] or 0), *row[2:])


def hot_accounts(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Accounts whose rows exceed ``rows_per_task``, with the number of salts to split them.

    The result has at most ``rows.count() / rows_per_task`` rows, whatever the data.
    """
    return (rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > F.lit(rows_per_task))
            .select("user_id", F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int").alias("_salts")))


def attribute(units: DataFrame, activity: DataFrame, *, end: str | None = None,
              event_type: str | None = None, start_col: str = "treatment_start",
              normalize: bool = False, columns: tuple[str, ...] = ("occurred_at", "event_name"),
              strategy: str = "auto", broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
              rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Units joined to their attributed activity rows.

    ``end`` / ``event_type`` given as literals filter the scan; left as None, the units
    must carry ``window_end`` / ``window_event_type`` columns (one window per experiment).
    Returns every unit column plus the activity ``columns``.
    """
    extra = tuple(c for c in columns if c not in ("user_id", "occurred_at", "event_type", "event_name"))
    acts = window_rows(activity, end, event_type, normalize, extra)
    acts = acts.select(*[F.col(c).alias(f"_a_{c}") for c in acts.columns])
    # No row before the first unit's start, or after the last window, can be attributed: these
    # times go into the scan, which then skips the rest of the log.
    last_end = F.lit(None) if end is not None else F.max("window_end")
    size, first_start, last_end = _measure(units, F.min(start_col), last_end)
    if first_start is not None:
        acts = acts.where(F.col("_a_occurred_at") >= ts(first_start.isoformat(sep=" ")))
    if last_end is not None:
        acts = acts.where(F.col("_a_occurred_at") < ts(last_end.isoformat(sep=" ")))
    if strategy == "auto":
        strategy = "broadcast" if size <= broadcast_max_bytes else "shuffle"
    u = units
    keys = [F.col("_a_user_id") == F.col("user_id")]
    if strategy == "shuffle":
        hot = hot_accounts(acts.withColumnRenamed("_a_user_id", "user_id"), rows_per_task)
        acts = (acts.join(F.broadcast(hot.withColumnRenamed("user_id", "_a_user_id")), "_a_user_id", "left")
                .withColumn("_a_salt", F.when(F.col("_salts").isNull(), F.lit(0))
                            .otherwise(F.floor(F.rand(SALT_SEED) * F.col("_salts")).cast("int")))
                .drop("_salts"))
        u = (u.join(F.broadcast(hot), "user_id", "left")
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
             .drop("_salts"))
        keys.append(F.col("_a_salt") == F.col("_salt"))
    elif strategy == "broadcast":
        u = F.broadcast(u)
    else:
        raise ValueError(f"unknown join strategy {strategy!r}")
    cond = keys + [F.col("_a_occurred_at") >= F.col(start_col)]
    if end is None:
        cond.append(F.col("_a_occurred_at") < F.col("window_end"))
    if event_type is None:
        cond.append(F.col("_a_event_type") == F.col("window_event_type"))
    joined = acts.join(u, cond, "inner")
    return joined.select(*[F.col(c) for c in units.columns],
                         *[F.col(f"_a_{c}").alias(c) for c in columns])


@dataclass(frozen=True)
class UnitMetrics:
    """Which per-unit metrics to compute from attributed rows.

    ``counts``: metric -> event name counted (None counts every row);
    ``days``: metric -> event name whose distinct dates are counted;
    ``firsts``: metric -> event name whose earliest time is taken.
    """

    counts: dict = field(default_factory=lambda: {"attributed_rows": None, "logins": "login",
                                                  "messages": "send_message"})
    days: dict = field(default_factory=lambda: {"login_days": "login"})
    firsts: dict = field(default_factory=dict)


HEADLINE = UnitMetrics()


def unit_metrics(attributed: DataFrame, unit_cols: list[str], metrics: UnitMetrics = HEADLINE) -> DataFrame:
    """Per-unit metrics in wide form, one row per unit with attributed rows.

    Two aggregation levels: per unit and calendar day (partially combined before the
    shuffle, keyed by day so one account's rows spread over many reducers), then per
    unit. Distinct days come from the first level, so no distinct aggregate is needed.
    """
    names = sorted({v for v in list(metrics.counts.values()) + list(metrics.days.values()) if v is not None})
    slot = {name: f"_n{i}" for i, name in enumerate(names)}
    name = F.col("event_name")
    first_level = [F.count(F.lit(1)).alias("_rows")]
    first_level += [F.count_if(name == F.lit(n)).alias(slot[n]) for n in names]
    first_level += [F.min(F.when(name == F.lit(n), F.col("occurred_at"))).alias(f"_first_{m}")
                    for m, n in metrics.firsts.items()]
    per_day = attributed.groupBy(*unit_cols, day_of("occurred_at").alias("_day")).agg(*first_level)
    second_level = []
    for metric, event in metrics.counts.items():
        src = "_rows" if event is None else slot[event]
        second_level.append(F.sum(src).cast("bigint").alias(metric))
    for metric, event in metrics.days.items():
        second_level.append(F.count_if(F.col(slot[event]) > 0).cast("bigint").alias(metric))
    for metric in metrics.firsts:
        second_level.append(F.min(f"_first_{metric}").alias(metric))
    return per_day.groupBy(*unit_cols).agg(*second_level)

