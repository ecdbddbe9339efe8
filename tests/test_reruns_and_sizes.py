"""Reruns with changed input, tables stored as folders, and counts of very large experiments."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from experiment_analytics.operators import inference, resampling
from experiment_analytics.operators.attribution import attribute
from experiment_analytics.operators.comparison import arm_summary
from experiment_analytics.operators.population import experiment_units
from experiment_analytics.plans import jobs
from experiment_analytics.sources import sinks
from experiment_analytics.sources.tables import load_tables
from experiment_analytics.spec import PUBLISHER_UPDATE
from experiment_analytics.streaming import incremental
from experiment_analytics.streaming import queries as streams


def test_full_loads_leave_no_old_partitions(spark, sf0001, tmp_path):
    activity = load_tables(spark, sf0001).activity
    few = activity.where("occurred_at < timestamp_ntz'2014-05-01'")
    few.write.parquet(f"{tmp_path}/few")
    for source in (f"{sf0001}/activity.parquet", f"{tmp_path}/few"):
        jobs.run_ingest_activity(spark, source, f"{tmp_path}/valid", f"{tmp_path}/bad")
    assert spark.read.parquet(f"{tmp_path}/valid").count() == few.count()
    for rows in (activity, few):
        jobs.run_dedupe_activity(rows, f"{tmp_path}/distinct")
        jobs.run_activity_daily_rollup(rows, f"{tmp_path}/rollup")
    assert spark.read.parquet(f"{tmp_path}/distinct").count() == few.distinct().count()
    assert spark.read.parquet(f"{tmp_path}/rollup").agg(F.max("day")).first()[0] < dt.date(2014, 5, 1)


def test_a_named_partition_is_replaced_even_by_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a b"), (2, "c:d"), (3, "e")], "x long, name string")
    sinks.write_partitions(rows, f"{tmp_path}/t", ["name"])
    sinks.replace_partition(rows.limit(0), f"{tmp_path}/t", "name", "a b")
    sinks.replace_partition(rows.withColumn("x", F.lit(9).cast("long")), f"{tmp_path}/t", "name", "c:d")
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/t").collect())) == [(3, "e"), (9, "c:d")]


def test_a_merge_during_a_day_is_completed_later(spark, sf0001, tmp_path):
    t = load_tables(spark, sf0001)
    units = experiment_units(t.assignments, t.members, PUBLISHER_UPDATE.experiment, member_columns=())
    window = t.activity.where("ingested_at >= timestamp_ntz'2014-06-10' and ingested_at < timestamp_ntz'2014-06-14'")
    noon = window.where("ingested_at < timestamp_ntz'2014-06-12 12:00:00'")
    incremental.run_incremental(spark, f"{tmp_path}/a", noon, units, PUBLISHER_UPDATE)
    later = incremental.run_incremental(spark, f"{tmp_path}/a", window, units, PUBLISHER_UPDATE)
    full = incremental.run_incremental(spark, f"{tmp_path}/b", window, units, PUBLISHER_UPDATE)
    assert sorted(later.collect()) == sorted(full.collect()) and full.count() > 0


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name.split(".")[0] in ("members", "experiment_specs", "normal_cdf"):
            os.symlink(f"{sf0001}/{name}", tmp_path / name)
    for name in ("activity", "assignments"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (streams.streaming_login_counts, streams.streaming_exposure_registry):
        rows = sorted(map(str, query(spark, str(tmp_path)).collect()))
        assert rows and rows == sorted(map(str, query(spark, sf0001).collect()))


def test_scan_is_bounded_by_the_earliest_start_and_the_end(spark, sf0001, capsys):
    t = load_tables(spark, sf0001)
    units = experiment_units(t.assignments, t.members, PUBLISHER_UPDATE.experiment, member_columns=())
    attribute(units, t.activity, end=PUBLISHER_UPDATE.end, event_type="engagement").explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line and "EqualTo(event_type" in line)
    assert "GreaterThanOrEqual(occurred_at" in pushed and "LessThan(occurred_at" in pushed


def test_counts_beyond_a_bigint_of_squares(spark):
    rows = [("control", "c", 5_000_000_000), ("control", "c", 1), ("treatment", "t", 7_000_000_000), ("treatment", "t", 3)]
    values = spark.createDataFrame(rows, "role string, experiment_group string, value long").withColumn("experiment", F.lit("e"))
    assert arm_summary(values).where("variance > 1e19").count() == 2
    tied = spark.range(6_000_000).select(F.lit("m").alias("metric"), F.lit(1).cast("long").alias("value"),
                                         F.when(F.col("id") % 2 == 0, "control").otherwise("treatment").alias("role"))
    assert inference.rank_sum_test(tied).first().n_control == 3_000_000


def test_permutations_of_billions_of_units(spark, monkeypatch):
    counts = spark.createDataFrame([("control", 0.0, 2_000_000_000), ("control", 1.0, 1_000_000_000),
                                    ("treatment", 0.0, 1_000_000_000), ("treatment", 1.0, 500_010_000)], "role string, v double, f long")
    monkeypatch.setattr(resampling, "value_frequencies", lambda units, value: counts)
    row = resampling.permutation_test(counts, "v", permutations=200, block_size=100).first()
    assert row.permutations == 200 and 0.5 < row.p_value <= 1
