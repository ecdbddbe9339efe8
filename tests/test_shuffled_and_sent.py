"""How often the log is shuffled or meets the units, and that the results stay whole."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from experiment_analytics.operators import quality
from experiment_analytics.operators.population import experiment_units
from experiment_analytics.plans import jobs
from experiment_analytics.sources.tables import ACTIVITY_SCHEMA, load_tables
from experiment_analytics.spec import PUBLISHER_UPDATE
from experiment_analytics.streaming import incremental


def _log(spark, copies: int = 1):
    """Rows made up for the test: equal ones, ones that differ only in which text is null, and null times."""
    at, later = dt.datetime(2014, 6, 1, 12), dt.datetime(2014, 6, 3, 12)
    rows = [(1, at, "engagement", "login", None, "x", None, later)] * copies
    rows += [(1, at, "engagement", "login", "x", None, None, later), (1, at, "engagement", "Login ", "x", None, None, later)]
    rows += [(2, None, None, None, None, None, None, later)] * 2 + [(2, at, "engagement", None, None, None, None, at)]
    return spark.createDataFrame(rows, ACTIVITY_SCHEMA)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_units_meet_the_log_once_for_all_days(spark, sf0001, tmp_path, monkeypatch):
    calls, attribute = [], incremental.attribute
    monkeypatch.setattr(incremental, "attribute", lambda *a, **b: calls.append(1) or attribute(*a, **b))
    t = load_tables(spark, sf0001)
    units = experiment_units(t.assignments, t.members, PUBLISHER_UPDATE.experiment, member_columns=())
    days = t.activity.where("ingested_at >= timestamp_ntz'2014-06-10' and ingested_at < timestamp_ntz'2014-06-13'")
    found = incremental.run_incremental(spark, f"{tmp_path}/t", days, units, PUBLISHER_UPDATE)
    whole = attribute(units, days, end=PUBLISHER_UPDATE.end, event_type=PUBLISHER_UPDATE.event_type)
    assert found.agg(F.sum("attributed_rows")).first()[0] == whole.count() > 0
    assert len(calls) == 1


def test_distinct_rows_are_stored_by_date_after_one_shuffle(spark, tmp_path, monkeypatch):
    written, write = [], jobs.sinks.write_partitions
    monkeypatch.setattr(jobs.sinks, "write_partitions", lambda df, *a, **b: written.append(df) or write(df, *a, **b))
    log = _log(spark, copies=50)
    jobs.run_dedupe_activity(log, f"{tmp_path}/t")
    stored = spark.read.schema(ACTIVITY_SCHEMA).parquet(f"{tmp_path}/t").drop("occurred_date")
    assert stored.count() == 5 and stored.exceptAll(log.distinct()).isEmpty()
    plan = _plan(written[0])
    assert plan.count("Exchange ") == 1 and "Exchange rangepartitioning(occurred_date" in plan


def test_a_row_repeated_very_often_is_combined_before(spark):
    log = _log(spark, copies=50)
    found = quality.dedupe_by_date(log, rows_per_task=20)
    assert _plan(found).count("Exchange ") == 2
    assert found.count() == 5 and found.drop("occurred_date").exceptAll(log.distinct()).isEmpty()


def test_daily_quality_shuffles_no_texts(spark):
    members = spark.createDataFrame([(1,)], "user_id long")
    found = quality.activity_quality_daily(_log(spark, copies=3), members)
    assert sorted(map(tuple, found.collect())) == [(dt.date(2014, 6, 1), 1, 0, 0, 0, 1, 1, 0, 0),
                                                   (dt.date(2014, 6, 3), 7, 3, 2, 2, 2, 2, 5, 1)]
    assert not [x for x in _plan(found).splitlines() if "Exchange " in x and "client" in x]
