"""The step-by-step API composes to the same reports, and the generated lookup table agrees
with the stored one."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from experiment_analytics import api
from experiment_analytics.functions.normal import normal_cdf_table
from experiment_analytics.sources.tables import load_tables
from experiment_analytics.spec import PUBLISHER_UPDATE
from tests.conftest import assert_rows_equal, rows_of
from tests.fixture_data import SPEC, fixture_tables


def test_steps_compose_to_the_login_report(spark):
    t = fixture_tables(spark)
    population = api.experiment_population(t, SPEC)
    counts = api.user_event_counts(api.attributed_events(population, t.activity, SPEC), "login")
    report = api.metric_report(counts, SPEC, t.normal_cdf)
    assert sorted(rows_of(report)) == sorted(rows_of(api.login_report(t, SPEC)))


def test_step_statistics(spark):
    t = fixture_tables(spark)
    population = api.experiment_population(t, SPEC)
    days = api.user_active_days(api.attributed_events(population, t.activity, SPEC), "login")
    row = api.lookup_p_value(api.welch_statistic(api.compare_arms(days, SPEC)), t.normal_cdf).collect()[0]
    assert row["t_stat"] == 1.964 and math.isclose(row["p_value"], 0.049530, abs_tol=1e-6)
    exact = api.normal_p_value(api.welch_statistic(api.compare_arms(days, SPEC))).collect()[0]
    assert math.isclose(exact["p_value"], math.erfc(1.964 / math.sqrt(2)), rel_tol=1e-9)


def test_generated_table_matches_stored_table(spark, sf0001):
    stored = load_tables(spark, sf0001).normal_cdf
    generated = normal_cdf_table(spark, max_score=5.0)
    joined = stored.join(generated.withColumnRenamed("value", "g"), "score")
    assert joined.count() == stored.count()
    worst = joined.select(F.max(F.abs(F.col("value") - F.col("g")))).first()[0]
    assert worst < 1e-12


def test_report_without_lookup_table_uses_exact_tail(spark, sf0001):
    t = load_tables(spark, sf0001)
    with_table = sorted(rows_of(api.login_report(t, PUBLISHER_UPDATE)))
    without = sorted(rows_of(api.experiment_report(t.replace(normal_cdf=None), PUBLISHER_UPDATE, "logins")))
    for a, b in zip(with_table, without):
        assert a[:10] == b[:10] and abs(a[10] - b[10]) < 1e-9


def test_activation_cohorts_grains(spark):
    t = fixture_tables(spark)
    monthly = rows_of(api.activation_cohorts(t.assignments, t.members))
    yearly = rows_of(api.activation_cohorts(t.assignments, t.members, grain="year"))
    daily = rows_of(api.activation_cohorts(t.assignments, t.members, grain="day"))
    assert sum(r[2] + r[3] for r in monthly) == sum(r[2] + r[3] for r in yearly) == sum(r[2] + r[3] for r in daily)
    assert len(yearly) == 3 and len(daily) >= len(monthly)
    assert_rows_equal([r for r in yearly if r[1] is None], [("test_group", None, 1, 0)])


def test_user_cohorts(spark):
    t = fixture_tables(spark)
    got = {r["user_id"]: r["cohort"] for r in api.user_cohorts(t.members, SPEC.cutoff).collect()}
    assert got[3] == "existing" and got[4] == "new" and got[8] is None
