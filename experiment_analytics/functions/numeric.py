"""Small column helpers shared by every analysis."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value: str) -> Column:
    """A ``timestamp_ntz`` literal from ``'YYYY-MM-DD[ hh:mm:ss]'``; folds to a constant, so it
    is pushed into Parquet scans like any literal."""
    return F.lit(value).cast("timestamp_ntz")


def round_half_away(col: Column | str, scale: int) -> Column:
    """Round to ``scale`` places, ties away from zero, as a double.

    Rounding goes through ``decimal(28,10)``: the double is first fixed to ten places,
    then rounded half-up on the decimal, so a value printed as ``x.xxxx5`` rounds away
    from zero even when its binary form lies just below the tie.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.round(col.try_cast("decimal(28,10)"), scale).cast("double")


def day_of(col: Column | str) -> Column:
    """Calendar date of a ``timestamp_ntz`` (no zone shift)."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def month_start(col: Column | str) -> Column:
    """First instant of the month of a ``timestamp_ntz``, as ``timestamp_ntz``; NULL stays NULL."""
    col = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(col), "month").cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double, to the microsecond; may be negative."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1_000_000.0)


def cohort_of(activated_at: Column | str, cutoff: Column, null_label: str | None = None) -> Column:
    """``'existing'`` if activated before the cutoff, ``'new'`` on or after it.

    A NULL activation (or cutoff) gets ``null_label``.
    """
    activated_at = F.col(activated_at) if isinstance(activated_at, str) else activated_at
    label = F.when(activated_at < cutoff, F.lit("existing")).when(activated_at >= cutoff, F.lit("new"))
    if null_label is not None:
        label = label.otherwise(F.lit(null_label))
    return label
