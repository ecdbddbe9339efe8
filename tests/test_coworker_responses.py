"""Coworkers' activity around messages, against SQL and a plain count on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from experiment_analytics.operators import responses
from experiment_analytics.plans import analyses
from experiment_analytics.plans import reference_sql as sql
from tests.conftest import assert_matches_sql, assert_rows_equal, rows_of


def test_report_matches_reference_sql(spark, duck, sf001):
    assert_matches_sql(analyses.coworker_response_report(spark, sf001).drop("p_value"), duck, sql.COWORKER_RESPONSE_REPORT_SQL)


def test_responses_match_a_plain_count(spark):
    rng = random.Random(6)
    company = {user: user % 3 for user in range(12)}
    # Whole quarters of an hour, so that rows often fall on the ends of an interval.
    rows = [(rng.choice([0, 0, 0, *range(13)]), dt.datetime(2014, 6, 2) + dt.timedelta(minutes=15 * rng.randrange(40))) for _ in range(400)]
    messages = sorted({(["control_group", "test_group"][user % 2], user, company[user], at) for user, at in rows[::9] if user < 11 and user in company})
    half, expected = dt.timedelta(minutes=30), []
    for arm, user in sorted({m[:2] for m in messages}):
        own = [m[3] for m in messages if m[1] == user]
        others = [at for other, at in rows if other != user and company.get(other) == company[user]]
        before, after = (sum(sum(inside(at - t) for at in others) for t in own) / len(own)
                         for inside in (lambda d: -half <= d < dt.timedelta(0), lambda d: dt.timedelta(0) < d <= half))
        expected.append((arm, user, len(own), before, after, after - before))
    activity = spark.createDataFrame(rows, "user_id long, occurred_at timestamp_ntz").withColumn("event_type", F.lit("engagement"))
    members = spark.createDataFrame(list(company.items()), "user_id long, company_id long")
    frame = spark.createDataFrame(messages, "experiment_group string, user_id long, company_id long, occurred_at timestamp_ntz")
    found = responses.coworker_responses(frame, activity, members, "engagement")
    assert_rows_equal(rows_of(found), expected)
    (alone,) = responses.response_report(found.where("experiment_group = 'test_group'"), "control_group", "test_group").collect()
    assert alone.difference is None and alone.t_stat is None and alone.p_value is None
    assert responses.coworker_responses(frame.limit(0), activity, members, "engagement").count() == 0
