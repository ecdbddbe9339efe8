"""Reports on the hand fixture against values worked out by hand, and degenerate variants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from experiment_analytics.operators import reports
from experiment_analytics.operators.cohorts import activation_cohorts
from experiment_analytics.operators.comparison import arm_summary
from tests.conftest import assert_rows_equal, rows_of
from tests.fixture_data import ASSIGNMENTS, SPEC, fixture_tables

R = "exp_a"

EXPECTED = {
    # metric, existing-only: rows (arm, users, treatment_percent, total, average, rate_difference, rate_lift,
    # stdev, t_stat, p_value to 6 places)
    ("logins", False): [("control_group", 5, 0.5556, 5, 1.0, 0.0, 0.0, 0.7071, 0.0, 1.0),
                        ("test_group", 4, 0.4444, 10, 2.5, 1.5, 1.5, 1.2910, 2.0868, 0.036888)],
    ("login_days", False): [("control_group", 5, 0.5556, 4, 0.8, 0.0, 0.0, 0.4472, 0.0, 1.0),
                            ("test_group", 4, 0.4444, 8, 2.0, 1.2, 1.5, 1.1547, 1.9640, 0.049530)],
    ("messages", True): [("control_group", 4, 0.5714, 3, 0.75, 0.0, 0.0, 0.9574, 0.0, 1.0),
                         ("test_group", 3, 0.4286, 7, 2.3333, 1.5833, 2.1111, 1.5275, 1.5779, 0.114566)],
    ("logins", True): [("control_group", 4, 0.5714, 4, 1.0, 0.0, 0.0, 0.8165, 0.0, 1.0),
                       ("test_group", 3, 0.4286, 6, 2.0, 1.0, 1.0, 1.0, 1.4142, 0.157362)],
    ("login_days", True): [("control_group", 4, 0.5714, 3, 0.75, 0.0, 0.0, 0.5, 0.0, 1.0),
                           ("test_group", 3, 0.4286, 5, 1.6667, 0.9167, 1.2222, 1.1547, 1.2875, 0.197746)],
}


def _report(spark, metric, existing, **tables_kw):
    t = fixture_tables(spark, **tables_kw)
    return reports.metric_report(t, SPEC, metric, existing=existing)


def _rounded(rows):
    return [(r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9], round(r[10], 6)) for r in rows]


@pytest.mark.parametrize("metric,existing", list(EXPECTED))
def test_report_matches_hand_computation(spark, metric, existing):
    rows = rows_of(_report(spark, metric, existing))
    assert all(r[0] == R for r in rows)
    assert_rows_equal(_rounded(rows), EXPECTED[(metric, existing)], rel=1e-9, abs_tol=1e-12)


def test_per_unit_values(spark):
    units = reports.analysed_units(fixture_tables(spark), SPEC)
    got = {(r["user_id"]): (r["experiment_group"], r["logins"], r["login_days"], r["messages"])
           for r in units.collect()}
    assert got == {1: ("control_group", 2, 1, 1), 2: ("control_group", 0, 0, 0), 3: ("control_group", 1, 1, 2),
                   4: ("control_group", 1, 1, 1), 12: ("control_group", 1, 1, 0), 5: ("test_group", 3, 3, 2),
                   6: ("test_group", 2, 1, 4), 7: ("test_group", 1, 1, 1), 8: ("test_group", 4, 3, 0)}


def test_cohort_report_has_existing_only(spark):
    rows = rows_of(reports.cohort_metric_report(fixture_tables(spark), SPEC))
    assert {r[1] for r in rows} == {"existing"}
    by_metric = {}
    for r in rows:
        by_metric.setdefault(r[0], []).append(r[3:])
    for metric in ("logins", "login_days", "messages"):
        assert_rows_equal(_rounded([(None, *x) for x in by_metric[metric]]), EXPECTED[(metric, True)])


def test_cohort_table(spark):
    t = fixture_tables(spark)
    got = rows_of(activation_cohorts(t.assignments, t.members))
    def m(s):
        return None if s is None else dt.datetime.fromisoformat(s)
    expected = [("control_group", m("2014-01-01"), 0, 3), ("test_group", m("2014-01-01"), 2, 0),
                ("control_group", m("2014-05-01"), 0, 2), ("test_group", m("2014-05-01"), 2, 0),
                ("control_group", m("2014-06-01"), 0, 1), ("test_group", None, 1, 0)]
    assert_rows_equal(got, expected)
    months = [r[1] for r in got]
    assert months[-1] is None and months[:-1] == sorted(months[:-1])


def _logins(spark, **kw):
    return sorted(rows_of(_report(spark, "logins", False, **kw)))


def test_repeated_assignment_changes_nothing(spark):
    again = ASSIGNMENTS + [(1, "exp_a", "control_group", "2014-06-02 10:00:00"),
                           (1, "exp_a", "control_group", "2014-06-20 10:00:00")]
    assert _logins(spark, assignments=again) == _logins(spark)


def test_one_unit_arm_gives_null_statistic(spark):
    only5 = [a for a in ASSIGNMENTS if not (a[2] == "test_group" and a[0] != 5)]
    test_row = [r for r in _logins(spark, assignments=only5) if r[1] == "test_group"][0]
    assert test_row[8] is None and test_row[9] is None and test_row[10] == 0.0
    exact = reports.metric_report(fixture_tables(spark, assignments=only5), SPEC, "logins", exact_p=True)
    assert [r for r in rows_of(exact) if r[1] == "test_group"][0][10] is None


def test_statistic_beyond_lookup_table_reads_zero(spark):
    test_row = [r for r in _logins(spark, last_score=2.0) if r[1] == "test_group"][0]
    assert test_row[10] == 0.0


def test_zero_control_mean_gives_null_lift(spark):
    only2 = [a for a in ASSIGNMENTS if not (a[2] == "control_group" and a[0] != 2)]
    test_row = [r for r in _logins(spark, assignments=only2) if r[1] == "test_group"][0]
    assert test_row[7] is None and test_row[9] is None


def test_zero_variance_in_both_arms(spark):
    keep = {("control_group", 3), ("control_group", 4), ("test_group", 7), ("test_group", 12)}
    rows = [a for a in ASSIGNMENTS if (a[2], a[0]) in keep or a[1] != "exp_a"]
    rows = [a for a in rows if a[0] != 12] + [(12, "exp_a", "test_group", "2014-06-10 10:00:00")]
    test_row = [r for r in _logins(spark, assignments=rows) if r[1] == "test_group"][0]
    assert test_row[9] is None


def test_third_arm_is_not_reported(spark):
    more = ASSIGNMENTS + [(11, "exp_a", "holdout", "2014-06-02 10:00:00")]
    assert _logins(spark, assignments=more) == _logins(spark)
    units = reports.analysed_units(fixture_tables(spark, assignments=more), SPEC)
    summary = arm_summary(units.select("experiment", "experiment_group", F.col("logins").alias("value")))
    assert {r["experiment_group"] for r in summary.collect()} == {"control_group", "test_group", "holdout"}


def test_empty_arm_gives_no_rows(spark):
    no_test = [a for a in ASSIGNMENTS if a[2] != "test_group"]
    df = _report(spark, "logins", False, assignments=no_test)
    assert df.count() == 0
    assert df.columns == ["experiment", "experiment_group", "users", "treatment_percent", "total", "average",
                          "rate_difference", "rate_lift", "stdev", "t_stat", "p_value"]
    assert _report(spark, "logins", False, events=[]).count() == 0


def test_unknown_and_inactive_units_are_dropped(spark):
    units = {r["user_id"] for r in reports.analysed_units(fixture_tables(spark), SPEC).collect()}
    assert 10 not in units and 9 not in units and 11 not in units


def test_existing_excludes_cutoff_and_never_activated(spark):
    units = reports.analysed_units(fixture_tables(spark), SPEC, unit_filter=reports.existing_only(SPEC))
    assert {r["user_id"] for r in units.collect()} == {1, 2, 3, 12, 5, 6, 7}

