"""A/B experiment analysis on Spark.

From tables of experiment assignments, accounts (members) and a large activity
log, the library attributes activity to each unit's time in an experiment,
computes per-unit metrics, and compares treatment with control by lift, Welch
statistic and p-value. Every analysis is a lazy DataFrame plan made of Spark's
built-in expressions; the few resampling tests run numpy inside Spark tasks.

Layout:

- ``sources``: declared schemas, checked reads, ingestion with quarantine, sinks.
- ``functions``: column expressions (rounding, normal and chi-square tails).
- ``operators``: the reusable analysis operators (population, attribution,
  per-unit metrics, arm comparison, inference, data quality, time series).
- ``plans``: named analyses over a folder of tables, e.g. ``login_report``.
- ``streaming``: Structured Streaming and incremental versions of the metrics.
"""

from experiment_analytics.spec import ExperimentSpec, PUBLISHER_UPDATE

__all__ = ["ExperimentSpec", "PUBLISHER_UPDATE"]
