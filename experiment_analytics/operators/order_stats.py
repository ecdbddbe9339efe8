"""Exact order statistics per group without gathering a group in one task.

``lower_quantile`` returns, per group, the value at 1-based position ``ceil(q * n)`` of
the group's ascending values (for ``q = 0.5`` the lower median). Two passes:

1. a mergeable quantile sketch (``percentile_approx``) brackets the target position:
   with accuracy ``a`` its answers are within ``n / a`` positions, so the values at
   ``q -/+ 3 / a`` enclose the target;
2. rows below the bracket are only counted; the few rows inside it (about ``6 n / a``, and
   any number of ties) are counted per value, and running counts then find the position.

The sketch and counts are partial aggregates; only distinct bracket values reach a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_quantile(df: DataFrame, group_cols: list[str], value: str, q: float, accuracy: int = 10_000) -> DataFrame:
    """Per group: the value at position ``ceil(q * n)`` (``n`` the group's non-null values)."""
    margin = 3.0 / accuracy
    lo_q, hi_q = max(0.0, q - margin), min(1.0, q + margin)
    vals = df.select(*group_cols, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    sketch = vals.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [lo_q, hi_q], accuracy).alias("_b"))
    sketch = sketch.select(*group_cols, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"),
                           F.ceil(F.col("_n") * F.lit(q)).cast("bigint").alias("_k"))
    sketch = sketch.withColumn("_k", F.greatest(F.col("_k"), F.lit(1)))
    tagged = vals.join(sketch, group_cols)
    below = tagged.where(F.col("_v") < F.col("_lo")).groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_below"))
    inside = tagged.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    inside = inside.join(below, group_cols, "left").withColumn("_below", F.coalesce(F.col("_below"), F.lit(0)))
    by_value = inside.groupBy(*group_cols, "_v", "_below", "_k").agg(F.count(F.lit(1)).alias("_rows"))
    upto = Window.partitionBy(*group_cols).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = by_value.withColumn("_last", F.col("_below") + F.sum("_rows").over(upto))
    reached = (F.col("_last") >= F.col("_k")) & (F.col("_last") - F.col("_rows") < F.col("_k"))
    return last.where(reached).select(*group_cols, F.col("_v").alias(value))
