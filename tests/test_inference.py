"""Statistical queries without reference SQL, checked against brute-force Python on sf0.01.

Per-unit values come from DuckDB (written here, independently of the Spark plans); the
statistics are recomputed with pandas, numpy and ``math.erfc``.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from experiment_analytics.plans import analyses, monitoring
from tests.conftest import rows_of

UNITS_SQL = """
WITH units AS (
  SELECT a.experiment_group, a.user_id, MIN(a.occurred_at) AS start
  FROM assignments a WHERE a.experiment = 'publisher_update' AND a.experiment_group IS NOT NULL
    AND a.user_id IN (SELECT user_id FROM members)
  GROUP BY ALL
)
SELECT u.experiment_group, u.user_id, u.start, m.activated_at, m.company_id,
       COUNT(*) FILTER (WHERE e.event_name = 'login') AS logins,
       COUNT(DISTINCT CASE WHEN e.event_name = 'login' THEN CAST(e.occurred_at AS DATE) END) AS login_days,
       COUNT(*) FILTER (WHERE e.event_name = 'send_message') AS messages,
       (SELECT COUNT(*) FROM activity p WHERE p.user_id = u.user_id AND p.event_type = 'engagement'
          AND p.event_name = 'login' AND p.occurred_at >= u.start - INTERVAL 28 DAY
          AND p.occurred_at < u.start) AS pre_logins
FROM units u JOIN members m ON m.user_id = u.user_id
JOIN activity e ON e.user_id = u.user_id AND e.occurred_at >= u.start
 AND e.occurred_at < TIMESTAMP '2014-07-01' AND e.event_type = 'engagement'
GROUP BY u.experiment_group, u.user_id, u.start, m.activated_at, m.company_id
"""


def round_away(x: float, places: int) -> float:
    """Round half away from zero on the decimal form of ``x``."""
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def p_normal(z):
    return None if z is None or (isinstance(z, float) and math.isnan(z)) else math.erfc(abs(z) / math.sqrt(2))


@pytest.fixture(scope="module")
def units(duck) -> pd.DataFrame:
    df = duck.execute(UNITS_SQL).fetchdf()
    df["role"] = df["experiment_group"].map({"control_group": "c", "test_group": "t"})
    return df


def arms(units):
    return units[units.role == "c"], units[units.role == "t"]


def close(a, b, rel=1e-9, abs_tol=1e-12):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)


def welch(c, t):
    diff = t.mean() - c.mean()
    se = math.sqrt(t.var(ddof=1) / len(t) + c.var(ddof=1) / len(c))
    return diff, diff / se


def test_rank_sum(spark, sf001, units):
    got = {r["metric"]: r for r in analyses.rank_sum_test(spark, sf001).collect()}
    for metric in ("logins", "login_days", "messages"):
        u = units if metric != "messages" else units[units.activated_at < pd.Timestamp("2014-06-01")]
        u = u[u.role.notna()]
        ranks = u[metric].rank(method="average")
        n_t, n_c = (u.role == "t").sum(), (u.role == "c").sum()
        big_n = n_t + n_c
        u_stat = ranks[u.role == "t"].sum() - n_t * (n_t + 1) / 2
        ties = sum(s ** 3 - s for s in u[metric].value_counts())
        z = (u_stat - n_t * n_c / 2) / math.sqrt(n_t * n_c / 12 * ((big_n + 1) - ties / (big_n * (big_n - 1))))
        r = got[metric]
        assert (r["n_control"], r["n_treatment"]) == (n_c, n_t)
        assert close(r["u_stat"], u_stat) and close(r["z"], z) and close(r["p_value"], p_normal(z))


def test_message_conversion(spark, sf001, units):
    rows = {r["experiment_group"]: r for r in analyses.message_conversion_test(spark, sf001).collect()}
    c, t = arms(units)
    kc, kt = (c.messages > 0).sum(), (t.messages > 0).sum()
    q = (kc + kt) / (len(c) + len(t))
    diff = kt / len(t) - kc / len(c)
    z = diff / math.sqrt(q * (1 - q) * (1 / len(t) + 1 / len(c)))
    assert rows["test_group"]["converted"] == kt and rows["control_group"]["converted"] == kc
    assert close(rows["test_group"]["z"], z) and close(rows["test_group"]["p_value"], p_normal(z))
    assert rows["control_group"]["p_value"] == 1.0


def test_messages_per_login_ratio(spark, sf001, units):
    rows = {r["experiment_group"]: r for r in analyses.messages_per_login_ratio(spark, sf001).collect()}
    out = {}
    for role, arm in zip(("control_group", "test_group"), arms(units)):
        m, lg = arm.messages.astype(float), arm.logins.astype(float)
        ratio = m.sum() / lg.sum()
        var = (m.var(ddof=1) - 2 * ratio * np.cov(m, lg, ddof=1)[0, 1] + ratio ** 2 * lg.var(ddof=1)) / (
            len(arm) * lg.mean() ** 2)
        out[role] = (ratio, var)
        assert close(rows[role]["ratio"], ratio) and close(rows[role]["variance"], var, rel=1e-7)
    z = (out["test_group"][0] - out["control_group"][0]) / math.sqrt(out["test_group"][1] + out["control_group"][1])
    assert close(rows["test_group"]["z"], z, rel=1e-7)


ALL_UNITS_SQL = """
WITH units AS (
  SELECT a.experiment, a.experiment_group, a.user_id, MIN(a.occurred_at) AS start
  FROM assignments a WHERE a.experiment_group IS NOT NULL AND a.user_id IN (SELECT user_id FROM members)
  GROUP BY ALL
)
SELECT u.experiment, u.user_id, CASE WHEN u.experiment_group = s.control_arm THEN 'c'
                          WHEN u.experiment_group = s.treatment_arm THEN 't' END AS role,
       COUNT(*) FILTER (WHERE e.event_name = 'login') AS logins,
       COUNT(DISTINCT CASE WHEN e.event_name = 'login' THEN CAST(e.occurred_at AS DATE) END) AS login_days,
       COUNT(*) FILTER (WHERE e.event_name = 'send_message') AS messages
FROM units u JOIN experiment_specs s ON s.experiment = u.experiment
JOIN activity e ON e.user_id = u.user_id AND e.occurred_at >= u.start AND e.occurred_at < s.ends_at
 AND e.event_type = s.event_type
GROUP BY ALL
"""


def test_ratio_metric_reports(spark, sf001, duck):
    per_unit = duck.execute(ALL_UNITS_SQL).fetchdf()
    got = {(r["experiment"], r["metric"], r["experiment_group"]): r
           for r in analyses.ratio_metric_reports(spark, sf001).collect()}
    arm_names = dict(duck.execute("SELECT experiment, control_arm FROM experiment_specs").fetchall())
    arm_names_t = dict(duck.execute("SELECT experiment, treatment_arm FROM experiment_specs").fetchall())
    expected = 0
    for exp, g in per_unit[per_unit.role.notna()].groupby("experiment"):
        if g.role.nunique() < 2:
            continue
        for metric, num, den in [("messages_per_login", "messages", "logins"),
                                 ("logins_per_engaged_day", "logins", "login_days"),
                                 ("messages_per_engaged_day", "messages", "login_days")]:
            res = {}
            for role, arm in (("c", arm_names[exp]), ("t", arm_names_t[exp])):
                a = g[g.role == role]
                x, y = a[num].astype(float), a[den].astype(float)
                ratio = x.sum() / y.sum() if y.sum() else None
                r = got[(exp, metric, arm)]
                assert r["users"] == len(a)
                if ratio is None:
                    assert r["ratio"] is None
                    continue
                if len(a) > 1:
                    var = (x.var(ddof=1) - 2 * ratio * np.cov(x, y, ddof=1)[0, 1] + ratio ** 2 * y.var(ddof=1)) / (
                        len(a) * y.mean() ** 2)
                    assert close(r["variance"], var, rel=1e-7, abs_tol=1e-15)
                    res[role] = (ratio, var)
                assert close(r["ratio"], ratio)
                expected += 1
            if len(res) == 2 and res["t"][1] + res["c"][1] > 0:
                z = (res["t"][0] - res["c"][0]) / math.sqrt(res["t"][1] + res["c"][1])
                assert close(got[(exp, metric, arm_names_t[exp])]["z"], z, rel=1e-7)
    assert expected > 0
    assert len(got) == 2 * 3 * per_unit[per_unit.role.notna()].groupby("experiment").role.nunique().eq(2).sum()


def test_ratio_metric_reports_agree_with_single_ratio(spark, sf001):
    single = {r["experiment_group"]: r for r in analyses.messages_per_login_ratio(spark, sf001).collect()}
    many = {r["experiment_group"]: r for r in analyses.ratio_metric_reports(spark, sf001).collect()
            if r["experiment"] == "publisher_update" and r["metric"] == "messages_per_login"}
    assert single.keys() == many.keys()
    for arm, r in single.items():
        for col in ("users", "ratio", "variance", "difference", "z", "p_value"):
            assert close(many[arm][col], r[col], rel=1e-12)


def test_company_cluster(spark, sf001, units):
    rows = {r["experiment_group"]: r for r in analyses.company_cluster_report(spark, sf001).collect()}
    res = {}
    for role, arm in zip(("control_group", "test_group"), arms(units)):
        m = arm.logins.mean()
        var = ((arm.logins - m).groupby(arm.company_id).sum() ** 2).sum() / len(arm) ** 2
        res[role] = (m, var)
        assert rows[role]["companies"] == arm.company_id.nunique()
        assert close(rows[role]["average"], m) and close(rows[role]["variance"], var, rel=1e-7)
    z = (res["test_group"][0] - res["control_group"][0]) / math.sqrt(res["test_group"][1] + res["control_group"][1])
    assert close(rows["test_group"]["z"], z, rel=1e-7)


def test_cuped(spark, sf001, units):
    rows = {r["experiment_group"]: r for r in analyses.cuped_login_report(spark, sf001).collect()}
    u = units[units.role.notna()].copy()
    x, y = u.pre_logins.astype(float), u.logins.astype(float)
    theta = np.cov(x, y, ddof=1)[0, 1] / x.var(ddof=1) if x.var(ddof=1) > 0 else 0.0
    u["z"] = y - theta * (x - x.mean())
    c, t = u[u.role == "c"], u[u.role == "t"]
    diff, stat = welch(c.z, t.z)
    assert close(rows["test_group"]["theta"], theta, rel=1e-7)
    assert close(rows["test_group"]["adjusted_average"], t.z.mean(), rel=1e-7)
    assert close(rows["test_group"]["t_stat"], stat, rel=1e-7)


def test_post_stratified(spark, sf001, units):
    row = analyses.post_stratified_login_report(spark, sf001).collect()[0]
    u = units[units.role.notna()].copy()
    cut = pd.Timestamp("2014-06-01")
    u["s"] = np.where(u.activated_at.isna(), "unknown", np.where(u.activated_at < cut, "existing", "new"))
    parts = []
    for _, g in u.groupby("s"):
        c, t = g[g.role == "c"].logins, g[g.role == "t"].logins
        if len(c) >= 2 and len(t) >= 2:
            parts.append((len(g), t.mean() - c.mean(), t.var(ddof=1) / len(t) + c.var(ddof=1) / len(c)))
    total = sum(p[0] for p in parts)
    diff = sum(p[0] / total * p[1] for p in parts)
    se = math.sqrt(sum((p[0] / total) ** 2 * p[2] for p in parts))
    assert row["strata"] == len(parts)
    assert close(row["difference"], diff) and close(row["std_error"], se) and close(row["z"], diff / se)


def test_cross_experiment(spark, sf001, duck, units):
    other = duck.execute("""SELECT user_id, CASE WHEN COUNT(DISTINCT experiment_group) = 1
        THEN MIN(experiment_group) ELSE 'several' END AS other_arm FROM assignments
        WHERE experiment = 'inbox_digest' AND experiment_group IS NOT NULL GROUP BY user_id""").fetchdf()
    u = units.merge(other, on="user_id", how="left").fillna({"other_arm": "none"})
    got = {r["other_arm"]: r for r in analyses.cross_experiment_interaction(spark, sf001).collect()}
    expected = 0
    for arm, g in u.groupby("other_arm"):
        c, t = g[g.role == "c"].logins, g[g.role == "t"].logins
        if len(c) and len(t):
            expected += 1
            r = got[arm]
            assert (r["n_control"], r["n_treatment"]) == (len(c), len(t))
            assert close(r["difference"], t.mean() - c.mean())
            if len(c) > 1 and len(t) > 1:
                assert close(r["t_stat"], welch(c, t)[1])
    assert expected == len(got)


def test_mde_and_intervals_agree(spark, sf001):
    ci = {r["metric"]: r for r in analyses.mean_difference_intervals(spark, sf001).collect()}
    mde = {r["metric"]: r for r in analyses.minimum_detectable_effect(spark, sf001).collect()}
    for metric, r in ci.items():
        assert close(mde[metric]["mde"], (1.959963984540054 + 0.8416212335729143) * r["std_error"])


def test_exact_p_differs_from_lookup_only_in_p(spark, sf001):
    lookup = sorted(rows_of(analyses.login_report(spark, sf001)))
    exact = sorted(rows_of(analyses.exact_p_value_report(spark, sf001)))
    for a, b in zip(lookup, exact):
        assert a[:10] == b[:10]
        if a[1] == "test_group":
            z = abs(round_away(b[9], 3))
            assert close(b[10], math.erfc(z / math.sqrt(2)))
            assert abs(a[10] - b[10]) < 1e-9


def test_fdr(spark, sf001):
    rows = rows_of(analyses.event_name_fdr_scorecard(spark, sf001))
    tests = sorted([r for r in rows if r[2] is not None], key=lambda r: (r[2], r[0]))
    m = len(tests)
    adjusted = [min(1.0, min(m * tests[j][2] / (j + 1) for j in range(i, m))) for i in range(m)]
    for r, adj in zip(tests, adjusted):
        assert close(r[2], math.erfc(abs(round_away(r[1], 3)) / math.sqrt(2)))
        assert close(r[3], adj) and r[4] == (adj < 0.05)
    assert all(r[3] is None for r in rows if r[2] is None)


def test_sample_ratio(spark, sf001, duck):
    got = {r["experiment"]: r for r in analyses.sample_ratio_mismatch(spark, sf001).collect()}
    counts = duck.execute("""SELECT a.experiment, COUNT(DISTINCT a.user_id) FILTER (WHERE a.experiment_group = s.control_arm),
        COUNT(DISTINCT a.user_id) FILTER (WHERE a.experiment_group = s.treatment_arm)
        FROM assignments a JOIN experiment_specs s USING (experiment) GROUP BY 1""").fetchall()
    for exp, nc, nt in counts:
        if nc + nt == 0:
            assert exp not in got
            continue
        n = (nc + nt) / 2
        chi = (nc - n) ** 2 / n + (nt - n) ** 2 / n
        assert (got[exp]["n_control"], got[exp]["n_treatment"]) == (nc, nt)
        assert close(got[exp]["chi_square"], chi) and close(got[exp]["p_value"], math.erfc(math.sqrt(chi / 2)))


def test_activation_balance(spark, sf001, duck):
    table = duck.execute("""SELECT DATE_TRUNC('month', m.activated_at) AS month, a.experiment_group, COUNT(*) AS n
        FROM (SELECT DISTINCT experiment_group, user_id FROM assignments WHERE experiment = 'publisher_update'
              AND experiment_group IN ('control_group', 'test_group')) a
        JOIN members m USING (user_id) WHERE m.activated_at IS NOT NULL GROUP BY ALL""").fetchdf()
    obs = table.pivot_table(index="month", columns="experiment_group", values="n", fill_value=0)
    expected = np.outer(obs.sum(axis=1), obs.sum(axis=0)) / obs.values.sum()
    chi = ((obs.values - expected) ** 2 / expected).sum()
    row = analyses.activation_balance_test(spark, sf001).collect()[0]
    assert row["months"] == len(obs) and row["degrees_of_freedom"] == len(obs) - 1
    assert close(row["chi_square"], chi, rel=1e-9)
    from tests.test_normal import _chi2_tail_by_integration
    assert close(row["p_value"], _chi2_tail_by_integration(chi, len(obs) - 1), rel=1e-5)


def test_approx_metric_quantiles_rank_bounds(spark, sf001, units):
    for r in monitoring.approx_metric_quantiles(spark, sf001).collect():
        vals = np.sort(units[units.experiment_group == r["experiment_group"]].logins.to_numpy())
        n = len(vals)
        assert r["units"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo_rank = np.searchsorted(vals, v, "left") + 1
            hi_rank = np.searchsorted(vals, v, "right")
            assert lo_rank <= math.ceil((q + 0.01) * n) and hi_rank >= math.floor((q - 0.01) * n)
        assert r["p50"] <= r["p90"] <= r["p99"]


def test_approx_active_accounts(spark, sf001, duck):
    exact = {(d, t): (n, rows) for d, t, n, rows in duck.execute(
        """SELECT CAST(occurred_at AS DATE), event_type, COUNT(DISTINCT user_id), COUNT(*) FROM activity
           WHERE occurred_at IS NOT NULL GROUP BY ALL""").fetchall()}
    got = monitoring.approx_daily_active_accounts(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, rows = exact[(r["day"], r["event_type"])]
        assert r["rows"] == rows
        assert r["active_accounts"] == n if n < 100 else abs(r["active_accounts"] - n) <= 0.05 * n


def test_approx_lateness_rank_bounds(spark, sf001, duck):
    lat = duck.execute("""SELECT CAST(occurred_at AS DATE) AS d,
        (epoch_us(ingested_at) - epoch_us(occurred_at)) / 1e6 AS s FROM activity WHERE occurred_at IS NOT NULL""").fetchdf()
    groups = {d: np.sort(g.s.to_numpy()) for d, g in lat.groupby("d")}
    for r in monitoring.approx_lateness_quantiles(spark, sf001).collect():
        vals = groups[pd.Timestamp(r["event_day"]).date()] if pd.Timestamp(r["event_day"]).date() in groups \
            else groups[pd.Timestamp(r["event_day"])]
        n = len(vals)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.99, r["p99"]), (0.999, r["p999"])):
            target = math.ceil(q * n)
            lo = np.searchsorted(vals, v, "left") + 1
            hi = np.searchsorted(vals, v, "right")
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_bootstrap_interval(spark, sf001, units):
    row = analyses.bootstrap_lift_interval(spark, sf001).collect()[0]
    c, t = arms(units)
    assert close(row["lift"], t.logins.mean() / c.logins.mean() - 1)
    rng = np.random.default_rng(7)
    cv, tv = c.logins.to_numpy(float), t.logins.to_numpy(float)
    lifts = []
    for _ in range(4000):
        mc = rng.choice(cv, len(cv)).mean()
        if mc != 0:
            lifts.append(rng.choice(tv, len(tv)).mean() / mc - 1)
    lifts = np.array(lifts)
    sd = lifts.std()
    assert row["resamples"] >= 1000
    assert abs(row["ci_low"] - np.percentile(lifts, 2.5)) <= 0.25 * sd
    assert abs(row["ci_high"] - np.percentile(lifts, 97.5)) <= 0.25 * sd


def test_permutation_p(spark, sf001, units):
    row = analyses.permutation_test_p_value(spark, sf001).collect()[0]
    c, t = arms(units)
    pooled = np.concatenate([c.logins.to_numpy(float), t.logins.to_numpy(float)])
    observed = t.logins.mean() - c.logins.mean()
    assert close(row["difference"], observed)
    rng = np.random.default_rng(11)
    hits, perms = 0, 20000
    for _ in range(perms):
        p = rng.permutation(pooled)
        d = p[len(c):].mean() - p[:len(c)].mean()
        hits += abs(d) >= abs(observed) - 1e-12
    p_ref = (1 + hits) / (1 + perms)
    assert row["permutations"] >= 2000
    tol = 3 * math.sqrt(p_ref * (1 - p_ref) / row["permutations"]) + 1 / row["permutations"] + \
        3 * math.sqrt(p_ref * (1 - p_ref) / perms)
    assert abs(row["p_value"] - p_ref) <= tol


def test_device_balance(spark, sf001, duck):
    table = duck.execute("""SELECT device, experiment_group, COUNT(*) AS n FROM (
        SELECT experiment_group, user_id, COALESCE(arg_min(device, (occurred_at, device IS NULL, device)), 'unknown')
               AS device
        FROM assignments WHERE experiment = 'publisher_update'
          AND experiment_group IN ('control_group', 'test_group') AND occurred_at IS NOT NULL
          AND user_id IN (SELECT user_id FROM members)
        GROUP BY ALL) GROUP BY ALL""").fetchdf()
    obs = table.pivot_table(index="device", columns="experiment_group", values="n", fill_value=0)
    expected = np.outer(obs.sum(axis=1), obs.sum(axis=0)) / obs.values.sum()
    chi = ((obs.values - expected) ** 2 / expected).sum()
    row = analyses.device_balance_test(spark, sf001).collect()[0]
    assert row["devices"] == len(obs) and close(row["chi_square"], chi)


def _sessions_brute_force(times, gap_seconds):
    times = sorted(times)
    return 1 + sum((b - a).total_seconds() > gap_seconds for a, b in zip(times, times[1:]))


def test_session_counts_match_brute_force(spark):
    import datetime as dt
    import random

    from experiment_analytics.operators.timeseries import session_counts

    t0 = dt.datetime(2014, 6, 1, 23, 10, 0)
    gap = dt.timedelta(seconds=1800)
    # Made-up activity: edge cases around the gap, bucket boundaries and midnight.
    cases = {
        1: [t0, t0, t0],                                            # equal times: one session
        2: [t0, t0 + gap],                                          # gap of exactly 30 minutes
        3: [t0, t0 + gap + dt.timedelta(microseconds=1)],           # just over: two sessions
        4: [dt.datetime(2014, 6, 1, 23, 59, 59), dt.datetime(2014, 6, 2, 0, 0, 1)],   # across midnight
        5: [dt.datetime(2014, 6, 1, 10, 29, 59), dt.datetime(2014, 6, 1, 10, 30, 1)],  # across a bucket edge
        6: [t0 + dt.timedelta(minutes=29 * k) for k in range(200)],  # a long chain of short gaps
    }
    rng = random.Random(7)
    cases[7] = [t0 + dt.timedelta(seconds=rng.randrange(0, 5 * 86400)) for _ in range(3000)]
    rows = [(u, t) for u, ts_ in cases.items() for t in ts_]
    df = spark.createDataFrame(rows, "user_id bigint, occurred_at timestamp_ntz")
    got = dict(rows_of(session_counts(df, ["user_id"])))
    assert got == {u: _sessions_brute_force(t, 1800) for u, t in cases.items()}
