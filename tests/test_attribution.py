"""The activity join: broadcast and salted shuffle plans agree; plans push filters and avoid
cartesian products and Python evaluation."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from experiment_analytics.operators.attribution import (attribute, hot_accounts, row_format_bytes,
                                                         unit_metrics, window_rows)
from experiment_analytics.operators.population import experiment_units
from experiment_analytics.operators import reports, scorecards
from experiment_analytics.sources.tables import load_tables
from experiment_analytics.spec import PUBLISHER_UPDATE
from tests.conftest import rows_of


def _plan(df, mode: str = "extended") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def _per_unit(spark, data_dir, **kw):
    t = load_tables(spark, data_dir)
    units = experiment_units(t.assignments, t.members, PUBLISHER_UPDATE.experiment, member_columns=())
    rows = attribute(units, t.activity, end=PUBLISHER_UPDATE.end, event_type=PUBLISHER_UPDATE.event_type, **kw)
    return unit_metrics(rows, ["experiment", "experiment_group", "user_id"])


def test_salted_shuffle_join_matches_broadcast_join(spark, sf001):
    broadcast = sorted(rows_of(_per_unit(spark, sf001, strategy="broadcast")))
    salted = _per_unit(spark, sf001, strategy="shuffle", rows_per_task=25)
    assert sorted(rows_of(salted)) == broadcast
    assert "Generate explode(sequence(0" in _plan(salted) or "explode" in _plan(salted)


def test_hot_account_list_is_bounded(spark, sf001):
    rows = window_rows(load_tables(spark, sf001).activity, PUBLISHER_UPDATE.end, "engagement")
    total = rows.count()
    for per_task in (10, 100, 1000):
        hot = rows_of(hot_accounts(rows, per_task))
        assert len(hot) <= total // per_task
        assert all(salts >= 2 for _, salts in hot)


def test_auto_strategy_matches_forced_ones(spark, sf0001):
    auto = sorted(rows_of(_per_unit(spark, sf0001)))
    assert auto == sorted(rows_of(_per_unit(spark, sf0001, strategy="shuffle", rows_per_task=3)))
    assert auto == sorted(rows_of(_per_unit(spark, sf0001, strategy="broadcast")))


def test_row_format_bytes_counts_fixed_slots_and_padded_strings(spark):
    df = spark.createDataFrame([("ab", 1), (None, 2), ("abcdefghi", 3), ("\u00e9", 4)], "s string, n bigint")
    # per row: 8 bytes of null bits and 8 per column; strings padded to 8 bytes (NULL takes none)
    assert row_format_bytes(df) == 4 * (8 + 16) + 8 + 0 + 16 + 8
    assert row_format_bytes(df.where("n > 10")) == 0


def test_auto_strategy_shuffles_above_the_byte_budget(spark, sf0001):
    auto = sorted(rows_of(_per_unit(spark, sf0001)))
    assert auto == sorted(rows_of(_per_unit(spark, sf0001, broadcast_max_bytes=1, rows_per_task=3)))


def test_report_plan_pushes_filters_and_stays_in_the_jvm(spark, sf001):
    df = reports.metric_report(load_tables(spark, sf001), PUBLISHER_UPDATE, "logins")
    df.collect()
    plan = _plan(df)
    explain = _plan(df, "formatted")
    assert "EqualTo(event_type,engagement)" in explain
    assert "LessThan(occurred_at,2014-07-01T00:00)" in explain
    assert "EqualTo(experiment,publisher_update)" in explain
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_scorecard_scans_the_activity_log_once(spark, sf001):
    df = scorecards.headline_scorecard(load_tables(spark, sf001), PUBLISHER_UPDATE)
    plan = _plan(df, "formatted")
    assert plan.count("activity.parquet]") == 1


def test_reads_only_needed_activity_columns(spark, sf001):
    df = reports.metric_report(load_tables(spark, sf001), PUBLISHER_UPDATE, "logins")
    explain = _plan(df, "formatted")
    lines = explain.splitlines()
    at = [i for i, line in enumerate(lines) if "activity.parquet" in line][0]
    schema = [line for line in lines[at:at + 6] if line.startswith("ReadSchema")][0]
    assert "client" not in schema and "ingested_at" not in schema and "location" not in schema


def test_event_type_column_window(spark, sf0001):
    """Per-experiment windows carried as columns give the same units as literal windows."""
    t = load_tables(spark, sf0001)
    by_literal = sorted(rows_of(_per_unit(spark, sf0001).select("experiment_group", "user_id", "logins")))
    units = experiment_units(t.assignments, t.members, PUBLISHER_UPDATE.experiment, member_columns=())
    units = (units.withColumn("window_end", F.lit("2014-07-01").cast("timestamp_ntz"))
             .withColumn("window_event_type", F.lit("engagement")))
    rows = attribute(units, t.activity)
    by_column = unit_metrics(rows, ["experiment", "experiment_group", "user_id"])
    assert sorted(rows_of(by_column.select("experiment_group", "user_id", "logins"))) == by_literal


def test_top_units_limit_each_task_before_the_shuffle(spark, sf001):
    from experiment_analytics.plans import monitoring
    plan = _plan(monitoring.heavy_user_outliers(spark, sf001), "formatted")
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line and "WindowGroupLimit" in lines[i + 1]]
    assert exchanges, plan
