"""Return times, subgroups and the two-stream conversion table on made-up units and rows."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import random
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from experiment_analytics.operators import return_times, subgroups
from experiment_analytics.plans import jobs
from experiment_analytics.sources.tables import ACTIVITY_SCHEMA, ASSIGNMENTS_SCHEMA
from experiment_analytics.streaming import conversions
from experiment_analytics.streaming.queries import file_stream
from tests.conftest import rows_of
from tests.fixture_data import EVENTS, SPEC, activity_df, assignments_df, members_df, t

JUNE = dt.datetime(2014, 6, 1)


def test_return_times_match_a_plain_loop(spark):
    rng = random.Random(7)
    rows = sorted({(user, JUNE + dt.timedelta(seconds=rng.randrange(12 * 86400), microseconds=rng.choice([0, 1, 999_999])))
                   for user in range(30) for _ in range(rng.choice([1, 4, 40]))})
    expected = [(after[0], after[1].date(), (after[1] - before[1]) // dt.timedelta(seconds=1)) for before, after in itertools.pairwise(rows)
                if before[0] == after[0] and before[1].date() != after[1].date()]
    frame = spark.createDataFrame(rows + rows[::3], "user_id long, occurred_at timestamp_ntz")
    assert sorted(rows_of(return_times.return_times(frame, ["user_id"]))) == sorted(expected)


def test_quantiles_of_merged_days_stay_near_their_rank(spark):
    rng = random.Random(2)
    returns = [("a", (JUNE + dt.timedelta(days=day)).date(), int(rng.paretovariate(0.5)) if day % 2 else rng.choice([60, 90, 5000]))
               for day, n in enumerate([1, 3, 399, 400, 0, 2500, 6000]) for _ in range(n)]
    frame = spark.createDataFrame(returns, "experiment_group string, day date, seconds long")
    summaries = return_times.daily_summaries(frame)
    assert summaries.groupBy("day").count().agg(F.max("count")).first()[0] <= 2 * return_times.POINTS
    got = return_times.range_quantiles(summaries, "2014-06-01", "2014-06-07").collect()
    assert len(got) == 7 * 8 // 2 - 1  # all ranges but the day without returns
    for row in got:
        values = sorted(seconds for _, day, seconds in returns if row.first_day <= day <= row.last_day)
        n = len(values)
        assert row.returns == n and row.p50 <= row.p90 <= row.p99
        for name, level in return_times.LEVELS.items():
            ranks = [i for i, value in enumerate(values, 1) if value == row[name]]
            assert ranks and ranks[0] <= math.ceil((level + 0.01) * n) and ranks[-1] >= math.floor((level - 0.01) * n)


def test_return_summaries_of_the_publisher_test(spark, sf0001):
    target = tempfile.mkdtemp(prefix="run-returns-") + "/t"
    first = sorted(rows_of(jobs.return_time_summaries(spark, sf0001, target)))
    assert first and first == sorted(rows_of(jobs.return_time_summaries(spark, sf0001, target)))


FEATURES = ["device", "country"]


def made_up_units(spark, effect, n=3000):
    """Units with heavy-tailed logins; ``effect`` gives what treatment adds for a device and country."""
    rng = random.Random(11)
    rows = []
    for user in range(n):
        device, country, role = rng.choice(["phone", "laptop", None]), rng.choice(["fr", "de"]), rng.choice(["control", "treatment"])
        logins = min(int(rng.paretovariate(1.5)), 200) + (effect(device, country) if role == "treatment" else 0)
        rows.append((user, role, device, country, logins))
    return spark.createDataFrame(rows, "user_id long, role string, device string, country string, logins long")


@pytest.mark.parametrize("found,effect", [
    (1, lambda device, country: 0), (1, lambda device, country: 3),
    (2, lambda device, country: 6 if device is None else 0), (3, lambda device, country: 9 if (device, country) == ("phone", "fr") else 0)],
    ids=["no effect", "same effect", "without a device", "two features"])
def test_subgroups_are_found_where_the_effect_differs(spark, found, effect):
    rows = subgroups.subgroup_effects(made_up_units(spark, effect), FEATURES, "logins").collect()
    assert len(rows) == 3000 and 1350 < sum(r.half == "choose" for r in rows) < 1650
    groups = collections.defaultdict(set)
    for row in rows:
        groups[row.subgroup].add((row.device, row.country))
    assert len(groups) == found and sum(map(len, groups.values())) == 6  # equal features, equal subgroup
    for number, members in groups.items():
        own = [r for r in rows if r.subgroup == number]
        arms = {role: [r.logins for r in own if r.half == "measure" and r.role == role] for role in ("control", "treatment")}
        difference = statistics.mean(arms["treatment"]) - statistics.mean(arms["control"])
        error = math.sqrt(sum(statistics.variance(v) / len(v) for v in arms.values()))
        assert math.isclose(own[0].effect, difference, rel_tol=1e-9) and math.isclose(own[0].std_error, error, rel_tol=1e-9)
        assert abs(difference - statistics.mean(effect(*m) for m in members)) < 5 * error


def test_subgroups_do_not_see_the_measured_half_or_the_order_of_rows(spark):
    units = made_up_units(spark, lambda device, country: 6 if device is None else 0, 800)
    changed = units.repartition(5).withColumn("logins", F.when(subgroups.half_of() == "measure", F.col("user_id") % 7).otherwise(F.col("logins")))
    one, other = (dict(rows_of(subgroups.subgroup_effects(u, FEATURES, "logins").select("user_id", "subgroup"))) for u in (units, changed))
    assert one == other and len(set(one.values())) == 2


def test_subgroups_of_few_units(spark):
    units = made_up_units(spark, lambda device, country: 0, 3)
    assert {r.subgroup for r in subgroups.subgroup_effects(units, FEATURES, "logins").collect()} == {1}
    assert subgroups.subgroup_effects(units.limit(0), FEATURES, "logins").count() == 0


EXPOSURES = [  # account 1 is exposed again earlier, in a row that comes last; 2 is in both arms; 99 is unknown
    [(1, "exp_a", "control_group", "2014-06-03 10:00:00"), (2, "exp_a", "test_group", "2014-06-02 00:00:00"), (6, "exp_a", "test_group", None)],
    [(1, "exp_a", "control_group", "2014-06-03 10:00:00"), (2, "exp_a", "control_group", "2014-06-05 12:00:00"), (99, "exp_a", "test_group", "2014-06-01 00:00:00")],
    [(1, "exp_a", "control_group", "2014-06-02 10:00:00"), (6, "exp_a", "test_group", "2014-06-06 11:30:00"), (5, "exp_b", "test_group", "2014-06-01 00:00:00")]]
MESSAGES = [
    [(1, "2014-06-02 12:00:00"), (1, "2014-06-03 10:00:00"), (2, "2014-06-05 12:00:00"), (2, "2014-06-05 12:00:00")],
    [(1, "2014-06-02 09:59:59"), (2, "2014-06-04 00:00:00"), (99, "2014-06-04 00:00:00"), (2, "2014-07-01 00:00:00"), (1, None)]]


@pytest.mark.parametrize("order", ["aamma", "mmaaa", "amama"])
def test_conversions_do_not_depend_on_which_stream_is_ahead(spark, order):
    run = tempfile.mkdtemp(prefix="run-conversions-")
    exposures = [assignments_df(spark, rows) for rows in EXPOSURES]
    events = [activity_df(spark, [(user, at, "engagement", "send_message") for user, at in rows]) for rows in MESSAGES] + [activity_df(spark, EVENTS)]
    exposures[0].limit(0).write.parquet(f"{run}/a")
    events[0].limit(0).write.parquet(f"{run}/m")

    def advance():
        streams = (file_stream(spark, f"{run}/{name}", schema) for name, schema in (("a", ASSIGNMENTS_SCHEMA), ("m", ACTIVITY_SCHEMA)))
        conversions.run_message_conversions(*streams, members_df(spark), SPEC, f"{run}/table", f"{run}/checkpoint", whole_every=2).awaitTermination()

    waiting = {"a": exposures, "m": events[:2]}
    for name in order:  # the query stops and restarts between files
        waiting[name].pop(0).coalesce(1).write.mode("append").parquet(f"{run}/{name}")
        advance()
    assert sorted(rows_of(conversions.conversions(spark, f"{run}/table"))) == [
        ("control_group", 1, t("2014-06-02 10:00:00"), t("2014-06-02 12:00:00"), 2),
        ("control_group", 2, t("2014-06-05 12:00:00"), t("2014-06-05 12:00:00"), 2),
        ("test_group", 2, t("2014-06-02 00:00:00"), t("2014-06-04 00:00:00"), 3)]
    events[2].write.mode("append").parquet(f"{run}/m")
    advance()
    got = {(r.experiment_group, r.user_id): r.messages for r in conversions.conversions(spark, f"{run}/table").collect()}
    assert got == {("control_group", 1): 3, ("control_group", 2): 2, ("test_group", 2): 3, ("test_group", 6): 2}
