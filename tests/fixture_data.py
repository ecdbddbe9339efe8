"""A small hand-made experiment with known answers (made up for the tests).

Accounts 1-12, experiment ``exp_a`` with a control and a test arm, and an activity log
that hits every boundary: rows before and at exposure, the last second of the window
and its end, a NULL time, a wrong event type, duplicate rows, an account activated
exactly at the cutoff, a never-activated account, an unknown account, a late exposure.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

from experiment_analytics.sources.tables import (ACTIVITY_SCHEMA, ASSIGNMENTS_SCHEMA, MEMBERS_SCHEMA,
                                                  NORMAL_CDF_SCHEMA, Tables)
from experiment_analytics.spec import ExperimentSpec

SPEC = ExperimentSpec(experiment="exp_a", end="2014-07-01 00:00:00", cutoff="2014-06-01 00:00:00")


def t(s: str | None) -> dt.datetime | None:
    return None if s is None else dt.datetime.fromisoformat(s)


MEMBERS = [  # user_id, activated_at
    (1, "2014-01-15 09:00:00"), (2, "2014-01-20 09:00:00"), (3, "2014-05-31 23:59:59"),
    (4, "2014-06-01 00:00:00"), (5, "2014-01-05 09:00:00"), (6, "2014-05-10 09:00:00"),
    (7, "2014-05-20 09:00:00"), (8, None), (9, "2014-05-02 09:00:00"), (11, "2014-03-01 09:00:00"),
    (12, "2014-01-25 09:00:00"),
]

ASSIGNMENTS = [  # user_id, experiment, arm, exposure
    (1, "exp_a", "control_group", "2014-06-02 10:00:00"), (2, "exp_a", "control_group", "2014-06-02 10:00:00"),
    (3, "exp_a", "control_group", "2014-06-02 10:00:00"), (4, "exp_a", "control_group", "2014-06-02 10:00:00"),
    (9, "exp_a", "control_group", "2014-06-02 10:00:00"), (12, "exp_a", "control_group", "2014-06-10 10:00:00"),
    (5, "exp_a", "test_group", "2014-06-02 10:00:00"), (6, "exp_a", "test_group", "2014-06-02 10:00:00"),
    (7, "exp_a", "test_group", "2014-06-02 10:00:00"), (8, "exp_a", "test_group", "2014-06-02 10:00:00"),
    (10, "exp_a", "test_group", "2014-06-02 10:00:00"), (1, "exp_b", "test_group", "2014-06-02 10:00:00"),
]

EVENTS = [  # user_id, occurred_at, event_type, event_name
    (1, "2014-06-02 09:59:59", "engagement", "login"), (1, "2014-06-02 10:00:00", "engagement", "login"),
    (1, "2014-06-02 18:00:00", "engagement", "login"), (1, "2014-06-03 08:00:00", "engagement", "send_message"),
    (2, "2014-06-05 08:00:00", "engagement", "home_page"), (2, None, "engagement", "login"),
    (3, "2014-06-10 08:00:00", "engagement", "send_message"), (3, "2014-06-11 08:00:00", "engagement", "send_message"),
    (3, "2014-06-30 23:59:59", "engagement", "login"), (3, "2014-07-01 00:00:00", "engagement", "login"),
    (4, "2014-06-04 08:00:00", "engagement", "login"), (4, "2014-06-04 09:00:00", "engagement", "send_message"),
    (5, "2014-06-03 23:59:59", "engagement", "login"), (5, "2014-06-04 00:00:00", "engagement", "login"),
    (5, "2014-06-05 08:00:00", "engagement", "login"), (5, "2014-06-05 09:00:00", "engagement", "send_message"),
    (5, "2014-06-05 09:00:00", "engagement", "send_message"),
    (6, "2014-06-06 08:00:00", "engagement", "login"), (6, "2014-06-06 09:00:00", "engagement", "login"),
    (6, "2014-06-06 10:00:00", "engagement", "send_message"), (6, "2014-06-06 11:00:00", "engagement", "send_message"),
    (6, "2014-06-06 12:00:00", "engagement", "send_message"), (6, "2014-06-06 13:00:00", "engagement", "send_message"),
    (7, "2014-06-07 08:00:00", "engagement", "login"), (7, "2014-06-07 09:00:00", "engagement", "send_message"),
    (8, "2014-06-08 08:00:00", "engagement", "login"), (8, "2014-06-09 08:00:00", "engagement", "login"),
    (8, "2014-06-09 09:00:00", "engagement", "login"), (8, "2014-06-10 08:00:00", "engagement", "login"),
    (9, "2014-06-05 08:00:00", "other", "login"), (10, "2014-06-05 08:00:00", "engagement", "login"),
    (11, "2014-06-05 08:00:00", "engagement", "login"), (12, "2014-06-05 08:00:00", "engagement", "login"),
    (12, "2014-06-12 08:00:00", "engagement", "login"),
]


def members_df(spark: SparkSession, rows=MEMBERS) -> DataFrame:
    data = [(u, t("2013-06-01 00:00:00"), 1, "english", t(a), "active" if a else "pending") for u, a in rows]
    return spark.createDataFrame(data, MEMBERS_SCHEMA)


def assignments_df(spark: SparkSession, rows=ASSIGNMENTS) -> DataFrame:
    data = [(u, e, g, t(o), "Spain", "laptop") for u, e, g, o in rows]
    return spark.createDataFrame(data, ASSIGNMENTS_SCHEMA)


def activity_df(spark: SparkSession, rows=EVENTS) -> DataFrame:
    data = [(u, t(o), et, en, "Spain", "laptop", "client", t(o) if o else t("2014-06-01 00:00:00"))
            for u, o, et, en in rows]
    return spark.createDataFrame(data, ACTIVITY_SCHEMA)


def normal_cdf_df(spark: SparkSession, last_score: float = 4.999) -> DataFrame:
    from decimal import Decimal
    n = int(round(last_score * 1000)) + 1
    data = [(Decimal(i).scaleb(-3), 0.5 * math.erfc(-(i / 1000) / math.sqrt(2))) for i in range(n)]
    return spark.createDataFrame(data, NORMAL_CDF_SCHEMA)


def fixture_tables(spark: SparkSession, members=MEMBERS, assignments=ASSIGNMENTS, events=EVENTS,
                   last_score: float = 4.999) -> Tables:
    return Tables(members=members_df(spark, members), assignments=assignments_df(spark, assignments),
                  activity=activity_df(spark, events), normal_cdf=normal_cdf_df(spark, last_score))
