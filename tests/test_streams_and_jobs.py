"""Streaming and incremental jobs equal the batch result and survive restarts; write jobs
replace what they should and nothing else."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from experiment_analytics.operators.attribution import UnitMetrics, attribute, unit_metrics
from experiment_analytics.operators.population import experiment_units
from experiment_analytics.plans import jobs
from experiment_analytics.sources import ingest
from experiment_analytics.sources.tables import ACTIVITY_SCHEMA, ASSIGNMENTS_SCHEMA, SchemaMismatch, load_tables
from experiment_analytics.spec import PUBLISHER_UPDATE
from experiment_analytics.streaming import incremental
from experiment_analytics.streaming import queries as streams
from experiment_analytics.streaming.upsert import batch_writer, current_partitions, latest_rows
from tests.conftest import rows_of

COUNTS = UnitMetrics(counts={"attributed_rows": None, "logins": "login", "messages": "send_message"}, days={})


def _batch_counts(spark, data_dir, activity=None):
    t = load_tables(spark, data_dir)
    units = experiment_units(t.assignments, t.members, PUBLISHER_UPDATE.experiment, member_columns=())
    rows = attribute(units, activity if activity is not None else t.activity, end=PUBLISHER_UPDATE.end,
                     event_type=PUBLISHER_UPDATE.event_type)
    per_unit = unit_metrics(rows, ["experiment_group", "user_id"], COUNTS)
    return sorted(rows_of(per_unit.select("experiment_group", "user_id", "attributed_rows", "logins", "messages")))


@pytest.fixture(scope="module")
def arrival_files(sf0001):
    """The sf0.001 activity log cut into one file per arrival week, written for the test."""
    table = pq.read_table(f"{sf0001}/activity.parquet")
    folder = tempfile.mkdtemp(prefix="run-arrivals-")
    week = pc.floor(pc.divide(pc.cast(pc.cast(table["ingested_at"], "int64"), "double"), 7 * 86400e6))
    weeks = sorted(set(week.to_pylist()))
    paths = []
    for i, w in enumerate(weeks):
        part = table.filter(pc.equal(week, w))
        path = f"{folder}/all/part-{i:03d}.parquet"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(part, path)
        paths.append(path)
    return folder, paths


def _link_files(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        target = f"{folder}/{os.path.basename(p)}"
        if not os.path.exists(target):
            os.link(p, target)


def test_streaming_login_counts_restart(spark, sf0001, arrival_files):
    _, paths = arrival_files
    run = tempfile.mkdtemp(prefix="run-stream-")
    source = f"{run}/source"
    half = len(paths) // 2
    _link_files(paths[:half], source)
    t = load_tables(spark, sf0001)
    units = experiment_units(t.assignments, t.members, PUBLISHER_UPDATE.experiment, member_columns=()).select(
        "experiment_group", "user_id", "treatment_start")

    def run_once():
        stream = streams.file_stream(spark, source, ACTIVITY_SCHEMA, "*.parquet", max_files_per_trigger=2)
        streams.run_login_counts(stream, units, PUBLISHER_UPDATE, f"{run}/table", f"{run}/checkpoint").awaitTermination()
        return sorted(rows_of(latest_rows(spark, f"{run}/table", streams.UNIT_COUNTS_SCHEMA,
                                          ["experiment_group", "user_id"])))

    first = run_once()
    _link_files(paths[half:], source)
    second = run_once()
    third = run_once()
    assert second == _batch_counts(spark, sf0001)
    assert third == second
    assert first != second


def test_upsert_sink_reads_one_row_per_key_after_a_whole_table(spark):
    target = tempfile.mkdtemp(prefix="run-upsert-") + "/table"
    write = batch_writer(target, ["k"], whole_every=3)
    frames = [spark.createDataFrame([(1, n), (n + 2, n)], "k int, v int") for n in range(4)]
    for n in (0, 1, 2, 2):  # the last batch is replayed
        write(frames[n], n)
    assert current_partitions(spark, target, frames[0].schema).count() == 4
    write(frames[3], 3)
    assert sorted(rows_of(latest_rows(spark, target, frames[0].schema, ["k"]))) == [(1, 3), (2, 0), (3, 1), (4, 2), (5, 3)]


def test_a_busy_account_is_spread_in_the_stream_join(spark):
    """Made-up rows: one account with nearly all activity, joined with and without a broadcast."""
    rows = spark.range(5000).select(
        F.when(F.col("id") % 50 == 0, F.col("id")).otherwise(7).alias("user_id"),
        F.timestamp_add("SECOND", F.col("id").cast("int"), F.lit("2014-06-02").cast("timestamp_ntz")).alias("occurred_at"),
        F.lit("engagement").alias("event_type"), F.lit("login").alias("event_name"))
    units = spark.createDataFrame([("test_group", 7), ("control_group", 100)], "experiment_group string, user_id bigint").withColumn(
        "treatment_start", F.lit("2014-06-02 00:01:00").cast("timestamp_ntz"))
    small, large = (streams.attributed_stream(rows, units, PUBLISHER_UPDATE, broadcast_max_bytes=most) for most in (1 << 20, 0))
    assert sorted(rows_of(small.select("user_id", "occurred_at"))) == sorted(rows_of(large.select("user_id", "occurred_at")))
    assert small.count() > 4000


def test_jobs_build_on_their_target(spark, sf0001):
    target = tempfile.mkdtemp(prefix="run-target-") + "/t"
    jobs.scorecard_history_merge(spark, sf0001, "2014-07-01", target)
    jobs.scorecard_history_merge(spark, sf0001, "2014-07-02", target)
    assert spark.read.parquet(target).select("run_date").distinct().count() == 2
    first = sorted(rows_of(streams.streaming_exposure_registry(spark, sf0001, f"{target}-stream")))
    again = sorted(rows_of(streams.streaming_exposure_registry(spark, sf0001, f"{target}-stream")))
    assert first and again == first
    assert len(glob.glob(f"{target}-stream/checkpoint/commits/[0-9]*")) == 1  # nothing was read twice


def test_exposure_registry_matches_batch(spark, sf0001):
    got = sorted(rows_of(streams.streaming_exposure_registry(spark, sf0001)))
    a = load_tables(spark, sf0001).assignments.where(F.col("experiment_group").isNotNull()
                                                     & F.col("occurred_at").isNotNull())
    expected = sorted(rows_of(a.groupBy("experiment", "experiment_group", "user_id").agg(
        F.min("occurred_at"), F.count(F.lit(1)))))
    assert got == expected


def test_incremental_merge_equals_full_recomputation(spark, sf0001):
    activity = load_tables(spark, sf0001).activity.where(
        (F.col("ingested_at") >= F.lit("2014-06-10").cast("timestamp_ntz"))
        & (F.col("ingested_at") < F.lit("2014-06-20").cast("timestamp_ntz")))
    t = load_tables(spark, sf0001)
    units = experiment_units(t.assignments, t.members, PUBLISHER_UPDATE.experiment, member_columns=())
    root = tempfile.mkdtemp(prefix="run-incremental-")
    early = activity.where(F.col("ingested_at") < F.lit("2014-06-15").cast("timestamp_ntz"))
    incremental.run_incremental(spark, root, early, units, PUBLISHER_UPDATE)
    store = incremental.IncrementalMetricTable(spark, root)
    assert len(store.finished_days()) == 5
    full = incremental.run_incremental(spark, root, activity, units, PUBLISHER_UPDATE)
    got = sorted(rows_of(full.select("experiment_group", "user_id", "attributed_rows", "logins", "messages")))
    assert got == _batch_counts(spark, sf0001, activity)
    before = sorted(rows_of(full))
    again = incremental.run_incremental(spark, root, activity, units, PUBLISHER_UPDATE)
    assert sorted(rows_of(again)) == before
    days = {r["last_arrival_day"] for r in again.collect()}
    assert days <= {dt.date(2014, 6, d) for d in range(10, 20)}


def test_scorecard_csv_round_trip(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-csv-") + "/scorecard"
    t = load_tables(spark, sf0001)
    jobs.run_scorecard_csv(t, out)
    jobs.run_scorecard_csv(t, out)
    files = glob.glob(f"{out}/*.csv")
    assert len(files) == 1
    with open(files[0]) as fh:
        assert fh.readline().strip() == "metric,control_group,treatment_group,t_stat,p_value"
    from experiment_analytics.operators.scorecards import headline_scorecard
    from experiment_analytics.sources.sinks import read_csv
    assert sorted(rows_of(read_csv(spark, out, jobs.SCORECARD_SCHEMA))) == \
        sorted(rows_of(headline_scorecard(t, PUBLISHER_UPDATE)))


def test_history_merge_replaces_only_its_date(spark, sf0001):
    history = tempfile.mkdtemp(prefix="run-history-") + "/h"
    t = load_tables(spark, sf0001)
    jobs.run_scorecard_history(t, history, "2014-07-01")
    jobs.run_scorecard_history(t, history, "2014-07-02")
    fewer = t.replace(experiment_specs=t.experiment_specs.where(F.col("experiment") == "publisher_update"))
    jobs.run_scorecard_history(fewer, history, "2014-07-01")
    a = jobs.read_run(spark, history, jobs.HISTORY_FIELDS, "2014-07-01")
    b = jobs.read_run(spark, history, jobs.HISTORY_FIELDS, "2014-07-02")
    assert {r["experiment"] for r in a.collect()} == {"publisher_update"}
    assert len({r["experiment"] for r in b.collect()}) > 1


def test_ingest_quarantine_law(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/../odd/activity.parquet")
    valid, bad = ingest.ingest_activity(raw)
    assert valid.count() + bad.count() == raw.count()
    assert {r["reason"] for r in bad.select("reason").distinct().collect()} <= {"null_occurred_at", "null_user_id"}
    a_raw = spark.read.parquet(f"{sf0001}/../odd/assignments.parquet")
    a_valid, a_bad = ingest.ingest_assignments(a_raw)
    assert a_valid.count() + a_bad.count() == a_raw.count()
    assert a_bad.where(F.col("reason") == "null_experiment_group").count() == \
        a_raw.where(F.col("experiment_group").isNull() & F.col("user_id").isNotNull()
                    & F.col("experiment").isNotNull()).count()


def test_schema_check_rejects_missing_or_mistyped_columns(spark):
    # made-up rows for the test
    missing = spark.createDataFrame([(1, "x")], "user_id bigint, experiment string")
    with pytest.raises(SchemaMismatch):
        ingest.ingest_assignments(missing)
    mistyped = spark.createDataFrame([], ASSIGNMENTS_SCHEMA).withColumn("user_id", F.col("user_id").cast("string"))
    with pytest.raises(SchemaMismatch):
        ingest.ingest_assignments(mistyped)


def test_load_members_rejects_repeated_key(spark, sf0001):
    members = spark.read.parquet(f"{sf0001}/members.parquet")
    with pytest.raises(ingest.DuplicateKey):
        ingest.load_members(members.unionByName(members.limit(1)), PUBLISHER_UPDATE.cutoff)
    assert ingest.load_members(members, PUBLISHER_UPDATE.cutoff).count() == members.count()


def test_user_metric_table_reruns_one_experiment(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-metrics-") + "/m"
    t = load_tables(spark, sf0001)
    jobs.run_user_metric_table(t, out)
    before = spark.read.parquet(out).groupBy("experiment").count().collect()
    jobs.run_user_metric_table(t, out, experiments=["inbox_digest"])
    after = spark.read.parquet(out).groupBy("experiment").count().collect()
    assert sorted(before) == sorted(after)


def test_rollup_rerun_replaces_one_day(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-rollup-") + "/r"
    activity = load_tables(spark, sf0001).activity
    jobs.run_activity_daily_rollup(activity, out)
    total = spark.read.parquet(out).agg(F.sum("rows")).first()[0]
    jobs.run_activity_daily_rollup(activity, out, days=["2014-06-05"])
    assert spark.read.parquet(out).agg(F.sum("rows")).first()[0] == total
    assert total == activity.where(F.col("occurred_at").isNotNull()).count()
