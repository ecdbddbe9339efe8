"""Week-by-week lift, the daily sequential look and the onboarding completion test, checked
against brute-force versions on sf0.01: per-unit values from DuckDB (written here,
independently of the Spark plans), statistics with pandas and ``math.erfc``."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

from experiment_analytics.plans import analyses, monitoring

UNITS = """
SELECT a.experiment_group, a.user_id, MIN(a.occurred_at) AS s
FROM assignments a
WHERE a.experiment = '{experiment}' AND a.experiment_group IN ('control_group', 'test_group')
  AND a.occurred_at IS NOT NULL AND a.user_id IN (SELECT user_id FROM members)
GROUP BY ALL
"""


def close(a, b, rel=1e-9, abs_tol=1e-12):
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
        return a is None and (b is None or math.isnan(b))
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)


def welch(c: pd.Series, t: pd.Series):
    diff = t.mean() - c.mean()
    se = math.sqrt(t.var(ddof=1) / len(t) + c.var(ddof=1) / len(c))
    stat = diff / se if se > 0 else None
    return diff, stat, (math.erfc(abs(stat) / math.sqrt(2)) if stat is not None else None)


def test_novelty_weekly_lift(spark, sf001, duck):
    per_week = duck.execute(f"""
        WITH units AS ({UNITS.format(experiment='publisher_update')}),
        weeks AS (
          SELECT u.*, r.k FROM units u, range(0, 400) r(k)
          WHERE u.s + to_days(CAST(7 * (r.k + 1) AS INTEGER)) <= TIMESTAMP '2014-07-01'
        )
        SELECT w.experiment_group, w.k,
               (SELECT COUNT(*) FROM activity e WHERE e.user_id = w.user_id AND e.event_type = 'engagement'
                  AND e.event_name = 'login' AND e.occurred_at >= w.s + to_days(CAST(7 * w.k AS INTEGER))
                  AND e.occurred_at < w.s + to_days(CAST(7 * (w.k + 1) AS INTEGER))) AS v
        FROM weeks w""").fetchdf()
    got = {r["week"]: r for r in monitoring.novelty_weekly_lift(spark, sf001).collect()}
    expected_weeks = 0
    for k, g in per_week.groupby("k"):
        c, t = g[g.experiment_group == "control_group"].v, g[g.experiment_group == "test_group"].v
        if len(c) == 0 or len(t) == 0:
            assert k not in got
            continue
        expected_weeks += 1
        r = got[k]
        _, stat, p = welch(c.astype(float), t.astype(float))
        assert (r["n_control"], r["n_treatment"]) == (len(c), len(t))
        assert close(r["control_average"], c.mean()) and close(r["treatment_average"], t.mean())
        lift = (t.mean() - c.mean()) / c.mean() if c.mean() != 0 else None
        assert close(r["rate_lift"], lift)
        assert close(r["t_stat"], stat, rel=1e-7) and close(r["p_value"], p, rel=1e-6)
    assert len(got) == expected_weeks > 0


def test_onboarding_completion_test(spark, sf001, duck):
    units = duck.execute(f"""
        WITH units AS ({UNITS.format(experiment='onboarding_checklist')})
        SELECT u.experiment_group, EXISTS (
          SELECT 1 FROM activity e WHERE e.user_id = u.user_id AND e.event_type = 'onboarding'
            AND e.event_name = 'finish_setup' AND e.occurred_at >= u.s
            AND e.occurred_at < TIMESTAMP '2014-07-15') AS done
        FROM units u""").fetchdf()
    got = {r["experiment_group"]: r for r in analyses.onboarding_completion_test(spark, sf001).collect()}
    c = units[units.experiment_group == "control_group"].done
    t = units[units.experiment_group == "test_group"].done
    assert (got["control_group"]["users"], got["test_group"]["users"]) == (len(c), len(t))
    assert (got["control_group"]["completed"], got["test_group"]["completed"]) == (c.sum(), t.sum())
    rate_c, rate_t = c.sum() / len(c), t.sum() / len(t)
    q = (c.sum() + t.sum()) / (len(c) + len(t))
    z = (rate_t - rate_c) / math.sqrt(q * (1 - q) * (1 / len(t) + 1 / len(c)))
    assert close(got["control_group"]["rate"], rate_c) and close(got["test_group"]["rate"], rate_t)
    assert close(got["test_group"]["difference"], rate_t - rate_c)
    assert close(got["test_group"]["z"], z) and close(got["test_group"]["p_value"], math.erfc(abs(z) / math.sqrt(2)))
    assert (got["control_group"]["difference"], got["control_group"]["z"], got["control_group"]["p_value"]) == (
        0.0, 0.0, 1.0)


def test_sequential_daily_monitoring(spark, sf001, duck):
    rows = duck.execute(f"""
        WITH units AS ({UNITS.format(experiment='publisher_update')})
        SELECT u.experiment_group, u.user_id, e.occurred_at, e.event_name = 'login' AS is_login
        FROM units u JOIN activity e ON e.user_id = u.user_id AND e.event_type = 'engagement'
         AND e.occurred_at >= u.s AND e.occurred_at < TIMESTAMP '2014-07-01'""").fetchdf()
    rows["is_login"] = rows["is_login"].fillna(False).astype(bool)
    got = {r["as_of"]: r for r in monitoring.sequential_daily_monitoring(spark, sf001).collect()}
    day, expected_days = dt.date(2014, 6, 2), 0
    while day <= dt.date(2014, 7, 1):
        cut = rows[rows.occurred_at < pd.Timestamp(day)]
        per_unit = cut.groupby(["experiment_group", "user_id"]).is_login.sum()
        c = per_unit.get("control_group", pd.Series(dtype=float)).astype(float)
        t = per_unit.get("test_group", pd.Series(dtype=float)).astype(float)
        if len(c) and len(t):
            expected_days += 1
            r = got[day]
            _, stat, p = welch(c, t)
            assert (r["n_control"], r["n_treatment"]) == (len(c), len(t))
            assert close(r["control_average"], c.mean()) and close(r["treatment_average"], t.mean())
            assert close(r["t_stat"], stat, rel=1e-7) and close(r["p_value"], p, rel=1e-6)
        else:
            assert day not in got
        day += dt.timedelta(days=1)
    assert len(got) == expected_days > 0
    report = {r["experiment_group"]: r for r in analyses.login_report(spark, sf001).collect()}
    last = got[dt.date(2014, 7, 1)]
    assert (last["n_control"], last["n_treatment"]) == (report["control_group"]["users"],
                                                        report["test_group"]["users"])
    assert abs(last["t_stat"] - report["test_group"]["t_stat"]) <= 5e-5 + 1e-12


def test_always_valid_daily_monitoring(spark, sf001, duck):
    tau, start = 0.5, dt.date(2014, 6, 8)
    rows = duck.execute(f"""
        WITH units AS ({UNITS.format(experiment='publisher_update')})
        SELECT u.experiment_group, u.user_id, e.occurred_at, e.event_name = 'login' AS is_login
        FROM units u JOIN activity e ON e.user_id = u.user_id AND e.event_type = 'engagement'
         AND e.occurred_at >= u.s AND e.occurred_at < TIMESTAMP '2014-07-01'""").fetchdf()
    rows["is_login"] = rows["is_login"].fillna(False).astype(bool)
    got = {r["as_of"]: r for r in monitoring.always_valid_daily_monitoring(spark, sf001).collect()}
    day, running, seen = dt.date(2014, 6, 2), None, 0
    while day <= dt.date(2014, 7, 1):
        per_unit = rows[rows.occurred_at < pd.Timestamp(day)].groupby(["experiment_group", "user_id"]).is_login.sum()
        c = per_unit.get("control_group", pd.Series(dtype=float)).astype(float)
        t = per_unit.get("test_group", pd.Series(dtype=float)).astype(float)
        if len(c) and len(t):
            seen += 1
            r = got[day]
            d = t.mean() - c.mean()
            v = t.var(ddof=1) / len(t) + c.var(ddof=1) / len(c)
            log_ratio = 0.5 * math.log(v / (v + tau ** 2)) + d * d * tau ** 2 / (2 * v * (v + tau ** 2))
            assert close(r["difference"], d) and close(r["std_error"], math.sqrt(v), rel=1e-7)
            assert close(r["log_likelihood_ratio"], log_ratio, rel=1e-7, abs_tol=1e-9)
            if day >= start:
                p_look = math.exp(-max(log_ratio, 0.0))
                running = p_look if running is None else min(running, p_look)
            if running is None:
                assert r["always_valid_p"] is None and r["significant"] is None
            else:
                assert close(r["always_valid_p"], running, rel=1e-7)
                assert r["significant"] == (running < 0.05)
        day += dt.timedelta(days=1)
    assert len(got) == seen > 0 and running is not None


def test_always_valid_p_values_keep_false_positives_under_daily_peeking(spark):
    from pyspark.sql import functions as F

    from experiment_analytics.operators.inference import always_valid_p_values

    # Made-up A/A experiments: no true effect; 40 more units per arm at each of 20 looks.
    experiments, looks, step = 200, 20, 40
    per_arm = looks * step
    units = spark.range(experiments * 2 * per_arm).select(
        (F.col("id") / (2 * per_arm)).cast("bigint").cast("string").alias("experiment"),
        F.when(F.pmod(F.floor(F.col("id") / per_arm), F.lit(2)) == 0, "control").otherwise("treatment").alias("role"),
        F.pmod(F.col("id"), F.lit(per_arm)).alias("i"),
        F.floor(F.rand(7) * 10).cast("bigint").alias("value"))
    values = units.select("experiment", "role", F.col("role").alias("experiment_group"), "value",
                          F.explode(F.sequence((F.col("i") / step).cast("bigint") + 1, F.lit(looks))).alias("look"))
    out = always_valid_p_values(values, "look", tau=0.5)
    per_exp = out.groupBy("experiment").agg(
        F.max(F.col("significant").cast("int")).alias("always_valid"),
        F.max((F.col("fixed_horizon_p") < 0.05).cast("int")).alias("any_fixed_look"),
        F.count(F.lit(1)).alias("looks")).toPandas()
    assert len(per_exp) == experiments and (per_exp.looks == looks).all()
    assert per_exp.always_valid.sum() <= 0.10 * experiments
    assert per_exp.any_fixed_look.sum() > per_exp.always_valid.sum()
