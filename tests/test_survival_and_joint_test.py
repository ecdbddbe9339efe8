"""Waiting times and the joint test against plain computations on made-up units."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from experiment_analytics.operators import joint, survival
from experiment_analytics.plans import analyses
from experiment_analytics.plans import reference_sql as sql
from tests.conftest import assert_matches_sql, assert_rows_equal, rows_of
from tests.fixture_data import SPEC, assignments_df, fixture_tables

DAY = survival.DAY_MICROS


def plain_curves(times):
    """The curves and the test, event by event."""
    excess = variance = 0.0
    for u in sorted({time for _, time, happened in times if happened}):
        n, d = sum(time >= u for _, time, _ in times), sum(time == u and happened for _, time, happened in times)
        n_t = sum(time >= u and arm == "t" for arm, time, _ in times)
        excess += sum(time == u and happened and arm == "t" for arm, time, happened in times) - d * n_t / n
        variance += d * (n_t / n) * (1 - n_t / n) * (n - d) / (n - 1) if n > 1 else 0
    z = excess / math.sqrt(variance) if variance else None
    rows = []
    for arm in "ct":
        own = [(time, happened) for a, time, happened in times if a == arm]
        k = 1
        while at_risk := sum(time >= k * DAY for time, _ in own):
            still = 1.0
            for u in {time for time, happened in own if happened and time <= k * DAY}:
                still *= 1 - sum(x == (u, True) for x in own) / sum(time >= u for time, _ in own)
            rows.append((arm, k, at_risk, 1 - still, z, None if z is None else math.erfc(abs(z) / math.sqrt(2))))
            k += 1
    return rows


@pytest.mark.parametrize("case", ["ties", "one arm", "no events", "all at once", "short"])
def test_curves_match_a_plain_computation(spark, case):
    rng = random.Random(3)
    choices = [0, 1, 1, 59_999_999, 60_000_000, DAY - 1, DAY, DAY, DAY + 1, 3 * DAY, 9 * DAY + 5]
    times = [(rng.choice("ct"), rng.choice(choices), rng.random() < 0.6) for _ in range(150)]
    if case == "one arm":
        times = [("c", time, happened) for _, time, happened in times]
    elif case == "no events":
        times = [(arm, time, False) for arm, time, _ in times]
    elif case == "all at once":
        times = [(arm, 2 * DAY, True) for arm, _, _ in times]
    elif case == "short":
        times = [(arm, min(time, DAY - 1), happened) for arm, time, happened in times]
    frame = spark.createDataFrame(times + [("other", DAY * 30, True)], "experiment_group string, time long, happened boolean")
    assert_rows_equal(rows_of(survival.event_curves(frame, "c", "t")), plain_curves(times))


def test_curves_of_no_units_are_empty(spark):
    frame = spark.createDataFrame([], "experiment_group string, time long, happened boolean")
    assert survival.event_curves(frame, "c", "t").count() == 0


def test_units_without_the_event_wait_until_the_end(spark):
    assignments = assignments_df(spark, [(1, "exp_a", "control_group", "2014-06-29 12:00:00"), (2, "exp_a", "control_group", None),
                                         (3, "exp_a", "test_group", "2014-07-01 00:00:00"), (5, "exp_a", "test_group", "2014-06-05 09:00:00")])
    units = assignments.selectExpr("experiment", "experiment_group", "user_id", "occurred_at as treatment_start")
    messages = fixture_tables(spark).activity.where("user_id = 5 and event_name = 'send_message'").selectExpr(
        "'exp_a' as experiment", "'test_group' as experiment_group", "user_id", "occurred_at")
    got = sorted(rows_of(survival.waiting_times(units, messages, SPEC.end)))
    assert got == [("control_group", DAY * 3 // 2, False), ("test_group", 0, True)]


def test_first_message_survival_matches_reference_sql(spark, duck, sf001):
    assert_matches_sql(analyses.first_message_survival(spark, sf001).drop("p_value"), duck, sql.FIRST_MESSAGE_SURVIVAL_SQL)


UNITS = "role string, a long, b long, c long"


def test_joint_test_matches_numpy_whichever_arm_comes_first(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        a = int(rng.paretovariate(1.2))
        rows.append((["control", "treatment", None][i % 3], a, min(a, rng.randrange(9)), rng.randrange(4)))
    arms = {role: np.array([r[1:] for r in rows if r[0] == role], dtype=float) for role in ("control", "treatment")}
    d = arms["treatment"].mean(axis=0) - arms["control"].mean(axis=0)
    spread = sum(np.cov(x.T) / len(x) for x in arms.values())
    (got,) = joint.joint_difference_test(spark.createDataFrame(rows, UNITS), ["a", "b", "c"]).collect()
    assert got[:2] == (100, 100) and np.allclose(got[2:5], d) and math.isclose(got.chi_square, d @ np.linalg.solve(spread, d), rel_tol=1e-9)
    h = got.chi_square / 2
    assert math.isclose(got.p_value, math.erfc(math.sqrt(h)) + 2 * math.sqrt(h / math.pi) * math.exp(-h), rel_tol=1e-9)
    assert all(got.chi_square >= d[i] ** 2 / spread[i, i] for i in range(3))
    swapped = [({"control": "treatment", "treatment": "control"}.get(r[0]), *r[1:]) for r in rows]
    assert joint.joint_difference_test(spark.createDataFrame(swapped, UNITS), ["a", "b", "c"]).first().chi_square == got.chi_square


def test_joint_test_without_an_answer(spark):
    both = [("control", 1, 2, 0), ("control", 3, 5, 1), ("control", 4, 1, 1), ("treatment", 2, 2, 5), ("treatment", 7, 3, 0), ("treatment", 7, 9, 3)]
    frame = spark.createDataFrame(both, UNITS)
    dependent = frame.selectExpr("role", "a", "b", "a + 3 * b as c")
    (row,) = joint.joint_difference_test(dependent, ["a", "b", "c"]).collect()
    assert row.chi_square is None and row.p_value is None and row.c_difference is not None
    (row,) = joint.joint_difference_test(frame.where("role = 'control' or a = 2"), ["a", "b", "c"]).collect()
    assert row.n_treatment == 1 and row.chi_square is None
    assert joint.joint_difference_test(frame.where("role = 'control'"), ["a", "b", "c"]).count() == 0
    assert joint.joint_difference_test(frame.limit(0), ["a", "b", "c"]).count() == 0
