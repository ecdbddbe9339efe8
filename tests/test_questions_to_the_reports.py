"""Late data, transitions, spillover and calibration against plain computations on made-up tables."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from experiment_analytics.operators import resampling, restatement, scorecards, spillover, transitions
from experiment_analytics.plans import analyses
from experiment_analytics.plans import reference_sql as sql
from tests.conftest import assert_matches_sql, assert_rows_equal, rows_of
from tests.fixture_data import SPEC, assignments_df, fixture_tables, members_df, t

SPECS = ("experiment string, control_arm string, treatment_arm string, starts_at timestamp_ntz, ends_at timestamp_ntz, "
         "cutoff_at timestamp_ntz, event_type string")


def test_late_rows_can_change_a_conclusion(spark):
    specs = spark.createDataFrame([("exp_a", "control_group", "test_group", t("2014-06-01"), t("2014-07-01"), t("2014-06-01"), "engagement")], SPECS)
    tables = fixture_tables(spark).replace(experiment_specs=specs)
    on_time = {r.metric: r for r in restatement.late_data_restatement(tables).collect()}
    assert all(r.late_rows == 0 and r.conclusion_changed is False and r[2:6] == r[6:10] for r in on_time.values())

    # Two more logins of most control accounts, made up, that arrive a week after the end.
    late = tables.activity.where("user_id in (1, 3, 4, 12) and event_name = 'login'").dropDuplicates(["user_id"]).withColumns({
        "occurred_at": F.lit("2014-06-20").cast("timestamp_ntz"), "ingested_at": F.lit("2014-07-08").cast("timestamp_ntz"),
        "copy": F.explode(F.sequence(F.lit(1), F.lit(2)))}).drop("copy")
    more = tables.replace(activity=tables.activity.unionByName(late))
    found = {r.metric: r for r in restatement.late_data_restatement(more).collect()}
    for row in scorecards.all_experiments_scorecard(more).collect():
        assert tuple(found[row.metric])[6:10] == tuple(row)[2:] and tuple(found[row.metric])[2:6] == tuple(on_time[row.metric])[2:6]
    assert found["logins"].late_rows == 8 and found["logins"].conclusion_changed is True
    assert found["messages"].late_rows == 6 and found["messages"].conclusion_changed is False  # account 4 is new


def test_a_version_without_an_arm_is_null(spark):
    specs = spark.createDataFrame([("exp_a", "control_group", "test_group", t("2014-06-01"), t("2014-07-01"), None, "engagement")], SPECS)
    tables = fixture_tables(spark).replace(experiment_specs=specs)
    all_late = tables.replace(activity=tables.activity.withColumn("ingested_at", F.lit("2014-07-01").cast("timestamp_ntz")))
    for row in restatement.late_data_restatement(all_late).collect():
        assert row[2:6] == (None,) * 4 and row.restated_t_stat is not None and row.conclusion_changed is None and row.late_rows > 0


@pytest.mark.parametrize("slice_seconds", [7, 600, 3600])
def test_transitions_match_a_plain_loop(spark, slice_seconds):
    rng = random.Random(1)
    start, rows = dt.datetime(2014, 6, 2), []
    for user in range(40):
        now = start
        for _ in range(2000 if user == 0 else 20):  # one account has most of the rows
            now += dt.timedelta(seconds=rng.choice([0, 0, 1, 5, 300, 1799, 1800, 1801, 7200]), microseconds=rng.choice([0, 0, 1]))
            rows += [("e", "ab"[user % 2], user, now, rng.choice(["login", "send", "open", None, "É"]))] * rng.choice([1, 1, 3])
    pairs, units, starts = collections.Counter(), collections.defaultdict(set), collections.Counter()
    for (arm, user), own in itertools.groupby(sorted(set(rows), key=lambda r: (r[1], r[2], r[3], r[4] is None, (r[4] or "").encode())), lambda r: (r[1], r[2])):
        for one, other in itertools.pairwise(own):
            if other[3] - one[3] <= dt.timedelta(minutes=30):
                pairs[arm, one[4], other[4]] += 1
                starts[arm, one[4]] += 1
                units[arm, one[4], other[4]].add(user)
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "experiment string, experiment_group string, user_id long, occurred_at timestamp_ntz, event_name string")
    got = transitions.action_transitions(frame, slice_seconds=slice_seconds)
    assert_rows_equal(rows_of(got), [(*key, n, len(units[key]), n / starts[key[:2]]) for key, n in pairs.items()])
    assert transitions.action_transitions(frame.limit(0)).count() == 0


def plain_spillover(units, accounts):
    """By arm: slope and clustered error of y on the treated share of coworkers, unit by unit."""
    found = {}
    for arm in {u[1] for u in units}:
        xy = []
        for _, own_arm, user, y in units:
            others = [treated for other, (company, treated) in accounts.items() if other != user and company == accounts[user][0]]
            if own_arm == arm and others:
                xy.append((sum(others) / len(others), y, accounts[user][0]))
        if not xy:
            continue
        mx, my = (sum(p[i] for p in xy) / len(xy) for i in (0, 1))
        s = sum((x - mx) ** 2 for x, _, _ in xy)
        companies = {c for _, _, c in xy}
        if len(xy) < 3 or len(companies) < 2 or s == 0:
            found[arm] = (len(xy), len(companies), None, None, None, None)
            continue
        slope = sum((x - mx) * (y - my) for x, y, _ in xy) / s
        error = math.sqrt(sum(sum((x - mx) * (y - my - slope * (x - mx)) for x, y, c in xy if c == one) ** 2 for one in companies)) / s
        found[arm] = (len(xy), len(companies), slope, error, slope / error, math.erfc(abs(slope / error) / math.sqrt(2)))
    return [(arm, *row) for arm, row in found.items()]


def test_spillover_matches_a_plain_regression(spark):
    rng = random.Random(4)
    company = {user: user % 6 if user else 99 for user in range(60)}  # account 0 is alone in its company
    arms = {user: rng.sample(["control_group", "test_group"], 1 + (user % 10 == 3)) for user in range(60)}  # some are in both arms
    accounts = {user: (company[user], int("test_group" in arms[user])) for user in range(60)}
    units = [("e", arm, user, rng.randrange(20)) for user in range(50) for arm in arms[user]]
    frame = spark.createDataFrame(units, "experiment string, experiment_group string, user_id long, logins long").withColumn("role", F.lit("any"))
    known = spark.createDataFrame([(u, *x) for u, x in accounts.items()], "user_id long, company_id long, treated int")
    assert_rows_equal(rows_of(spillover.coworker_spillover(frame, known)), plain_spillover(units, accounts), rel=1e-8)
    # Two coworkers only, or one company: nothing to fit.
    few = frame.where("user_id in (1, 7, 13)")
    got = spillover.coworker_spillover(few, known.where("company_id = 1")).collect()
    assert got and all(row[3:] == (None,) * 4 for row in got)
    # Equal logins have no slope and no error, so no statistic either.
    for row in spillover.coworker_spillover(frame.withColumn("logins", F.lit(3)), known).collect():
        assert row.slope == row.std_error == 0 and row.z is None and row.p_value is None


def test_exposed_accounts_need_a_time_and_an_arm(spark):
    members = members_df(spark, [(user, "2014-01-01") for user in (1, 2, 3, 4)])
    rows = [(1, "exp_a", "control_group", "2014-06-02"), (1, "exp_a", "test_group", "2014-06-03"), (2, "exp_a", "test_group", None),
            (2, "exp_a", "control_group", "2014-06-02"), (3, "exp_a", "holdout", "2014-06-02"), (4, "exp_b", "test_group", "2014-06-02"), (5, "exp_a", "test_group", "2014-06-02")]
    got = spillover.exposed_accounts(assignments_df(spark, rows), members, SPEC).collect()
    assert sorted((r.user_id, r.treated) for r in got) == [(1, 1), (2, 0)]


def test_spillover_matches_reference_sql(spark, duck, sf001):
    assert_matches_sql(analyses.coworker_spillover_test(spark, sf001).drop("p_value"), duck, sql.COWORKER_SPILLOVER_TEST_SQL, rel=1e-6)


@pytest.mark.parametrize("values", [[0, 0, 1, 1, 5, 9, 9, 30, 2, 2, 2], [0, 0, 0, 0, 0, 0, 1, 1, 1, 1, 1, 1], [3] * 6, [1, 2, 3, 4]])
def test_false_positive_rate_is_near_that_of_all_splits(spark, values):
    def extreme(half):
        parts = [[values[i] for i in half], [v for i, v in enumerate(values) if i not in half]]
        means = [sum(p) / len(p) for p in parts]
        error = sum(sum((v - m) ** 2 for v in p) / (len(p) - 1) / len(p) for p, m in zip(parts, means, strict=True))
        return error > 0 and abs(means[0] - means[1]) > 1.959963984540054 * math.sqrt(error)

    halves = [set(half) for half in itertools.combinations(range(len(values)), len(values) // 2)]
    rate = sum(map(extreme, halves)) / len(halves)
    frame = spark.createDataFrame([("m", v) for v in values] + [("few", 1), ("few", 2), ("few", 3)], "metric string, value long")
    (row,) = resampling.false_positive_rates(frame).collect()
    assert row[:3] == ("m", len(values), 4000)
    assert abs(row.false_positive_rate - rate) <= 4 * math.sqrt(rate * (1 - rate) / 4000) + 1 / 4000


def test_calibration_counts_the_accounts_of_each_metric(spark, duck, sf001):
    expected = duck.execute("""SELECT COUNT(*), COUNT(*) FILTER (WHERE activated_at < TIMESTAMP '2014-06-01') FROM members WHERE user_id IN (
        SELECT user_id FROM activity WHERE event_type = 'engagement' AND occurred_at >= TIMESTAMP '2014-05-01' AND occurred_at < TIMESTAMP '2014-06-01')""").fetchone()
    got = {r.metric: r for r in analyses.false_positive_calibration(spark, sf001).collect()}
    assert (got["logins"].accounts, got["login_days"].accounts, got["messages"].accounts) == (expected[0], *expected)
    assert all(0 <= r.false_positive_rate < 0.2 for r in got.values())
