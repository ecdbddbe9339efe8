"""Reference SQL for the analyses, written for DuckDB over the same tables.

Each constant states in plain SQL what the analysis of the same name returns, with
the input tables registered as views under their own names. The test suite runs the
SQL and the Spark plan on the same data and compares the results. The SQL is written
from the analyses' definitions, independently of the Spark code: no shared fragments
with the plans, straightforward joins and ``COUNT(DISTINCT ...)``.

Rounding goes through ``DECIMAL(28,10)`` as in the Spark code, so ties round half away
from zero in both engines.
"""

from __future__ import annotations


def _r4(x: str) -> str:
    return f"CAST(ROUND(CAST({x} AS DECIMAL(28,10)), 4) AS DOUBLE)"


def _units(experiment: str, extra_filter: str = "") -> str:
    return f"""units AS (
  SELECT a.experiment, a.experiment_group, a.user_id, MIN(a.occurred_at) AS treatment_start,
         m.activated_at
  FROM assignments a JOIN members m ON m.user_id = a.user_id
  WHERE a.experiment = '{experiment}' AND a.experiment_group IS NOT NULL {extra_filter}
  GROUP BY a.experiment, a.experiment_group, a.user_id, m.activated_at
)"""


def _per_unit(end: str, event_type: str = "engagement") -> str:
    return f"""per_unit AS (
  SELECT u.experiment, u.experiment_group, u.user_id, u.activated_at,
         COUNT(*) AS attributed_rows,
         COUNT(*) FILTER (WHERE e.event_name = 'login') AS logins,
         COUNT(DISTINCT CASE WHEN e.event_name = 'login' THEN CAST(e.occurred_at AS DATE) END) AS login_days,
         COUNT(*) FILTER (WHERE e.event_name = 'send_message') AS messages
  FROM units u JOIN activity e
    ON e.user_id = u.user_id AND e.occurred_at >= u.treatment_start
   AND e.occurred_at < TIMESTAMP '{end}' AND e.event_type = '{event_type}'
  GROUP BY u.experiment, u.experiment_group, u.user_id, u.activated_at
)"""


def _report_tail(control: str = "control_group", treatment: str = "test_group", by: str = "",
                 exact_p: bool = False) -> str:
    """Report rows from a CTE ``vals(<by>, experiment, experiment_group, value)``."""
    b = f"{by}, " if by else ""
    join_by = " AND ".join([f"t.{c.strip()} IS NOT DISTINCT FROM c.{c.strip()}" for c in by.split(",") if c.strip()])
    join_by = f" AND {join_by}" if join_by else ""
    tb = ", ".join([f"t.{c.strip()}" for c in by.split(",") if c.strip()])
    tb = f"{tb}, " if tb else ""
    if exact_p:
        p = "r.p_exact"
        lookup = ""
    else:
        p = "COALESCE(2 * (1 - nd.value), 0)"
        lookup = ("LEFT JOIN normal_cdf nd ON nd.score = "
                  "CAST(ABS(ROUND(CAST(r.t4 AS DECIMAL(28,10)), 3)) AS DECIMAL(18,3))")
    return f"""arms AS (
  SELECT {b}experiment, experiment_group, COUNT(*) AS n, CAST(SUM(value) AS BIGINT) AS total,
         AVG(value) AS m, VAR_SAMP(value) AS v
  FROM vals WHERE experiment_group IN ('{control}', '{treatment}')
  GROUP BY {b}experiment, experiment_group
),
cmp AS (
  SELECT {tb}t.experiment, t.n AS n_t, c.n AS n_c, t.total AS s_t, c.total AS s_c, t.m AS m_t, c.m AS m_c,
         t.v AS v_t, c.v AS v_c,
         (t.m - c.m) / NULLIF(SQRT(t.v / t.n + c.v / c.n), 0) AS t_raw
  FROM arms t JOIN arms c ON t.experiment = c.experiment{join_by}
  WHERE t.experiment_group = '{treatment}' AND c.experiment_group = '{control}'
),
r AS (
  SELECT *, {_r4('t_raw')} AS t4 FROM cmp
),
p AS (
  SELECT r.*, {p} AS p FROM r {lookup}
)
SELECT {b}experiment, '{control}' AS experiment_group, n_c AS users, {_r4('n_c::DOUBLE / (n_c + n_t)')} AS treatment_percent,
       s_c AS total, {_r4('m_c')} AS average, 0.0 AS rate_difference, 0.0 AS rate_lift,
       {_r4('SQRT(v_c)')} AS stdev, 0.0 AS t_stat, 1.0 AS p_value
FROM p
UNION ALL
SELECT {b}experiment, '{treatment}', n_t, {_r4('n_t::DOUBLE / (n_c + n_t)')}, s_t, {_r4('m_t')},
       {_r4('m_t - m_c')}, {_r4('(m_t - m_c) / NULLIF(m_c, 0)')}, {_r4('SQRT(v_t)')}, t4, p
FROM p"""


def _metric_report(metric: str, existing: bool = False) -> str:
    extra = "AND m.activated_at < TIMESTAMP '2014-06-01'" if existing else ""
    return f"""WITH {_units('publisher_update', extra)},
{_per_unit('2014-07-01')},
vals AS (SELECT experiment, experiment_group, {metric} AS value FROM per_unit),
{_report_tail()}"""


LOGIN_REPORT_SQL = _metric_report("logins")
ENGAGED_DAYS_REPORT_SQL = _metric_report("login_days")
MESSAGE_REPORT_SQL = _metric_report("messages", existing=True)

EXPERIMENT_POPULATION_SQL = f"""WITH {_units('publisher_update')}
SELECT experiment, experiment_group, user_id, treatment_start, activated_at FROM units"""

ATTRIBUTED_EVENTS_SQL = f"""WITH {_units('publisher_update')}
SELECT u.experiment, u.experiment_group, u.user_id, u.treatment_start, e.occurred_at, e.event_name
FROM units u JOIN activity e
  ON e.user_id = u.user_id AND e.occurred_at >= u.treatment_start
 AND e.occurred_at < TIMESTAMP '2014-07-01' AND e.event_type = 'engagement'"""

ARM_SUMMARY_SQL = f"""WITH {_units('publisher_update')},
{_per_unit('2014-07-01')}
SELECT experiment, experiment_group, COUNT(*) AS users, CAST(SUM(logins) AS BIGINT) AS total,
       AVG(logins) AS average, STDDEV_SAMP(logins) AS stdev, VAR_SAMP(logins) AS variance
FROM per_unit GROUP BY experiment, experiment_group"""

USER_COHORT_LABELS_SQL = """SELECT user_id, activated_at,
  CASE WHEN activated_at < TIMESTAMP '2014-06-01' THEN 'existing'
       WHEN activated_at >= TIMESTAMP '2014-06-01' THEN 'new' END AS cohort
FROM members"""

ACTIVATION_COHORTS_SQL = """SELECT a.experiment_group,
       CAST(DATE_TRUNC('month', m.activated_at) AS TIMESTAMP) AS activation_month,
       CAST(COUNT(*) FILTER (WHERE a.experiment_group = 'test_group') AS BIGINT) AS test_group,
       CAST(COUNT(*) FILTER (WHERE a.experiment_group = 'control_group') AS BIGINT) AS control_group
FROM assignments a JOIN members m ON m.user_id = a.user_id
GROUP BY 1, 2
ORDER BY 2 NULLS LAST"""

LOGIN_COMPARISON_WIDE_SQL = f"""WITH {_units('publisher_update')},
{_per_unit('2014-07-01')},
vals AS (SELECT experiment, experiment_group, logins AS value FROM per_unit),
report AS (WITH {_report_tail()})
SELECT t.experiment, t.users AS test_users, c.users AS control_users,
       t.treatment_percent AS test_percent, c.treatment_percent AS control_percent,
       t.total AS test_total, c.total AS control_total, t.average AS test_average,
       c.average AS control_average, t.rate_difference, t.rate_lift, t.stdev AS test_stdev,
       c.stdev AS control_stdev, t.t_stat, t.p_value
FROM report t JOIN report c ON t.experiment = c.experiment
WHERE t.experiment_group = 'test_group' AND c.experiment_group = 'control_group'"""

COHORT_REPORT_SQL = f"""WITH {_units('publisher_update')},
{_per_unit('2014-07-01')},
labelled AS (
  SELECT *, CASE WHEN activated_at < TIMESTAMP '2014-06-01' THEN 'existing'
                 WHEN activated_at >= TIMESTAMP '2014-06-01' THEN 'new' END AS cohort
  FROM per_unit
),
vals AS (
  SELECT 'logins' AS metric, cohort, experiment, experiment_group, logins AS value FROM labelled WHERE cohort IS NOT NULL
  UNION ALL
  SELECT 'login_days', cohort, experiment, experiment_group, login_days FROM labelled WHERE cohort IS NOT NULL
  UNION ALL
  SELECT 'messages', cohort, experiment, experiment_group, messages FROM labelled WHERE cohort IS NOT NULL
),
{_report_tail(by='metric, cohort')}"""


def _segment_report(segment_sql: str, segment: str) -> str:
    return f"""WITH {_units('publisher_update')},
{_per_unit('2014-07-01')},
seg AS ({segment_sql}),
vals AS (
  SELECT s.{segment}, p.experiment, p.experiment_group, p.logins AS value
  FROM per_unit p JOIN seg s ON s.experiment_group = p.experiment_group AND s.user_id = p.user_id
),
report AS (WITH {_report_tail(by=segment)})
SELECT {segment}, experiment_group, users, treatment_percent, total, average, rate_difference, rate_lift,
       stdev, t_stat, p_value
FROM report"""


def _first_exposure_column(column: str) -> str:
    return f"""SELECT experiment_group, user_id, {column} FROM (
    SELECT experiment_group, user_id, {column},
           ROW_NUMBER() OVER (PARTITION BY experiment_group, user_id
                              ORDER BY occurred_at, {column} NULLS LAST) AS rn
    FROM assignments
    WHERE experiment = 'publisher_update' AND experiment_group IS NOT NULL AND occurred_at IS NOT NULL
  ) WHERE rn = 1"""


LOCATION_SEGMENT_REPORTS_SQL = _segment_report(_first_exposure_column("location"), "location")
DEVICE_SEGMENT_REPORTS_SQL = _segment_report(_first_exposure_column("device"), "device")
LANGUAGE_SEGMENT_REPORTS_SQL = _segment_report(
    "SELECT u.experiment_group, u.user_id, m.language FROM units u JOIN members m ON m.user_id = u.user_id",
    "language")
TENURE_SEGMENT_REPORTS_SQL = _segment_report(
    """SELECT experiment_group, user_id,
         CASE WHEN activated_at IS NULL THEN 'unknown'
              WHEN treatment_start < activated_at + INTERVAL 30 DAY THEN 'under_30d'
              WHEN treatment_start < activated_at + INTERVAL 182 DAY THEN '30d_to_182d'
              WHEN treatment_start < activated_at + INTERVAL 365 DAY THEN '182d_to_365d'
              ELSE 'over_365d' END AS tenure
       FROM units""",
    "tenure")

HOLDOUT_REPORT_SQL = f"""WITH {_units('inbox_digest')},
{_per_unit('2014-06-20')},
vals AS (SELECT experiment, experiment_group, logins AS value FROM per_unit),
{_report_tail(control='holdout')}"""

ENGAGEMENT_EVENT_NORMALIZATION_REPORT_SQL = f"""WITH {_units('publisher_update')},
per_unit AS (
  SELECT u.experiment, u.experiment_group, u.user_id,
         COUNT(*) FILTER (WHERE LOWER(TRIM(e.event_name)) = 'login') AS logins
  FROM units u JOIN activity e
    ON e.user_id = u.user_id AND e.occurred_at >= u.treatment_start
   AND e.occurred_at < TIMESTAMP '2014-07-01' AND LOWER(TRIM(e.event_type)) = 'engagement'
  GROUP BY ALL
),
vals AS (SELECT experiment, experiment_group, logins AS value FROM per_unit),
{_report_tail()}"""

EVENT_NAME_REPORTS_SQL = f"""WITH {_units('publisher_update')},
att AS (
  SELECT u.experiment, u.experiment_group, u.user_id, e.event_name
  FROM units u JOIN activity e
    ON e.user_id = u.user_id AND e.occurred_at >= u.treatment_start
   AND e.occurred_at < TIMESTAMP '2014-07-01' AND e.event_type = 'engagement'
),
analysed AS (SELECT DISTINCT experiment, experiment_group, user_id FROM att),
names AS (SELECT DISTINCT event_name FROM att WHERE event_name IS NOT NULL),
cnt AS (SELECT experiment_group, user_id, event_name, COUNT(*) AS c FROM att GROUP BY ALL),
vals AS (
  SELECT n.event_name, a.experiment, a.experiment_group, COALESCE(c.c, 0) AS value
  FROM analysed a CROSS JOIN names n
  LEFT JOIN cnt c ON c.experiment_group = a.experiment_group AND c.user_id = a.user_id
                 AND c.event_name = n.event_name
),
{_report_tail(by='event_name')}"""

INTENT_TO_TREAT_REPORT_SQL = f"""WITH {_units('publisher_update')},
per_unit AS (
  SELECT u.experiment, u.experiment_group, u.user_id, COUNT(e.user_id) AS logins
  FROM units u LEFT JOIN activity e
    ON e.user_id = u.user_id AND e.occurred_at >= u.treatment_start
   AND e.occurred_at < TIMESTAMP '2014-07-01' AND e.event_type = 'engagement' AND e.event_name = 'login'
  WHERE u.treatment_start IS NOT NULL
  GROUP BY ALL
),
vals AS (SELECT experiment, experiment_group, logins AS value FROM per_unit),
{_report_tail()}"""

PRE_EXPOSURE_BALANCE_SQL = f"""WITH {_units('publisher_update')},
per_unit AS (
  SELECT u.experiment, u.experiment_group, u.user_id, COUNT(e.user_id) AS logins
  FROM units u LEFT JOIN activity e
    ON e.user_id = u.user_id AND e.occurred_at >= u.treatment_start - INTERVAL 28 DAY
   AND e.occurred_at < u.treatment_start AND e.event_type = 'engagement' AND e.event_name = 'login'
  WHERE u.treatment_start IS NOT NULL
  GROUP BY ALL
),
vals AS (SELECT experiment, experiment_group, logins AS value FROM per_unit),
{_report_tail()}"""

WINSORIZED_LOGIN_REPORT_SQL = f"""WITH {_units('publisher_update')},
{_per_unit('2014-07-01')},
pooled AS (SELECT logins AS v FROM per_unit WHERE experiment_group IN ('control_group', 'test_group')),
freq AS (SELECT v, COUNT(*) AS f FROM pooled GROUP BY v),
cum AS (SELECT v, SUM(f) OVER (ORDER BY v) AS c, SUM(f) OVER () AS n FROM freq),
capt AS (SELECT CAST(MIN(v) AS BIGINT) AS cap FROM cum WHERE c * 100 >= 99 * n),
vals AS (SELECT experiment, experiment_group, LEAST(logins, (SELECT cap FROM capt)) AS value FROM per_unit),
report AS (WITH {_report_tail()})
SELECT experiment, experiment_group, (SELECT cap FROM capt) AS cap, users, treatment_percent, total, average,
       rate_difference, rate_lift, stdev, t_stat, p_value
FROM report"""

ALL_EXPERIMENTS_SCORECARD_SQL = f"""WITH units AS (
  SELECT a.experiment, a.experiment_group, a.user_id, MIN(a.occurred_at) AS treatment_start, m.activated_at
  FROM assignments a JOIN members m ON m.user_id = a.user_id
  WHERE a.experiment_group IS NOT NULL
  GROUP BY a.experiment, a.experiment_group, a.user_id, m.activated_at
),
per_unit AS (
  SELECT u.experiment, u.experiment_group, u.user_id, u.activated_at, s.cutoff_at,
         COUNT(*) FILTER (WHERE e.event_name = 'login') AS logins,
         COUNT(DISTINCT CASE WHEN e.event_name = 'login' THEN CAST(e.occurred_at AS DATE) END) AS login_days,
         COUNT(*) FILTER (WHERE e.event_name = 'send_message') AS messages
  FROM units u JOIN experiment_specs s ON s.experiment = u.experiment
  JOIN activity e ON e.user_id = u.user_id AND e.occurred_at >= u.treatment_start
   AND e.occurred_at < s.ends_at AND e.event_type = s.event_type
  GROUP BY ALL
),
vals AS (
  SELECT 'logins' AS metric, experiment, experiment_group, logins AS value FROM per_unit
  UNION ALL SELECT 'login_days', experiment, experiment_group, login_days FROM per_unit
  UNION ALL SELECT 'messages', experiment, experiment_group, messages FROM per_unit
    WHERE cutoff_at IS NULL OR activated_at < cutoff_at
),
report AS (WITH {_report_tail(by='metric')})
SELECT t.experiment, t.metric, c.average AS control_group, t.average AS treatment_group, t.t_stat, t.p_value
FROM report t JOIN report c ON c.experiment = t.experiment AND c.metric = t.metric
WHERE t.experiment_group = 'test_group' AND c.experiment_group = 'control_group'"""


def _attributed(end: str = "2014-07-01", event_type: str = "engagement") -> str:
    return f"""att AS (
  SELECT u.experiment, u.experiment_group, u.user_id, u.treatment_start, e.occurred_at, e.event_name,
         e.ingested_at
  FROM units u JOIN activity e
    ON e.user_id = u.user_id AND e.occurred_at >= u.treatment_start
   AND e.occurred_at < TIMESTAMP '{end}' AND e.event_type = '{event_type}'
)"""


POPULATION_FUNNEL_SQL = f"""WITH {_units('publisher_update')},
{_per_unit('2014-07-01')},
assigned AS (
  SELECT experiment_group, user_id, COUNT(*) AS n FROM assignments
  WHERE experiment = 'publisher_update' AND experiment_group IS NOT NULL GROUP BY ALL
)
SELECT r.experiment_group, CAST(SUM(r.n) AS BIGINT) AS assignment_rows, COUNT(*) AS assigned_users,
       COUNT(*) FILTER (WHERE r.user_id IN (SELECT user_id FROM members)) AS known_users,
       COUNT(p.user_id) AS analysed_users, COUNT(*) FILTER (WHERE p.logins = 0) AS zero_login_users
FROM assigned r LEFT JOIN per_unit p ON p.experiment_group = r.experiment_group AND p.user_id = r.user_id
GROUP BY r.experiment_group"""

ACTIVITY_QUALITY_DAILY_SQL = """WITH g AS (
  SELECT user_id, occurred_at, event_type, event_name, location, device, client, ingested_at, COUNT(*) AS c
  FROM activity GROUP BY ALL
)
SELECT CAST(ingested_at AS DATE) AS arrival_day, CAST(SUM(c) AS BIGINT) AS rows,
       CAST(SUM(c - 1) AS BIGINT) AS duplicate_rows,
       CAST(SUM(CASE WHEN occurred_at IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_occurred_at,
       CAST(SUM(CASE WHEN event_type IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_event_type,
       CAST(SUM(CASE WHEN event_name IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_event_name,
       CAST(SUM(CASE WHEN user_id IN (SELECT user_id FROM members) THEN 0 ELSE c END) AS BIGINT) AS unknown_user_rows,
       CAST(SUM(CASE WHEN occurred_at IS NOT NULL AND ingested_at > occurred_at + INTERVAL 24 HOUR
                     THEN c ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(SUM(CASE WHEN event_name IS NOT NULL AND event_name <> LOWER(TRIM(event_name))
                     THEN c ELSE 0 END) AS BIGINT) AS nonstandard_names
FROM g GROUP BY 1"""

LATE_ARRIVAL_PROFILE_SQL = """WITH r AS (
  SELECT occurred_at, ingested_at, (epoch_us(ingested_at) - epoch_us(occurred_at)) / 1e6 AS lateness
  FROM activity WHERE occurred_at IS NOT NULL
)
SELECT CAST(occurred_at AS DATE) AS event_day, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE lateness > 3600) AS late_1h, COUNT(*) FILTER (WHERE lateness > 86400) AS late_1d,
       COUNT(*) FILTER (WHERE lateness > 604800) AS late_7d, MAX(lateness) AS max_lateness_seconds,
       COUNT(*) FILTER (WHERE CAST(ingested_at AS DATE) > CAST(occurred_at AS DATE)) AS arrived_after_day_end
FROM r GROUP BY 1"""

ORPHAN_ACCOUNTS_SQL = """WITH a AS (
  SELECT user_id, COUNT(*) AS n, MIN(occurred_at) AS mn, MAX(occurred_at) AS mx FROM assignments GROUP BY 1
),
e AS (SELECT user_id, COUNT(*) AS n, MIN(occurred_at) AS mn, MAX(occurred_at) AS mx FROM activity GROUP BY 1),
ids AS (SELECT user_id FROM a UNION SELECT user_id FROM e)
SELECT i.user_id, COALESCE(a.n, 0) AS assignment_rows, COALESCE(e.n, 0) AS activity_rows,
       CASE WHEN a.mn IS NULL THEN e.mn WHEN e.mn IS NULL THEN a.mn ELSE LEAST(a.mn, e.mn) END AS first_seen,
       CASE WHEN a.mx IS NULL THEN e.mx WHEN e.mx IS NULL THEN a.mx ELSE GREATEST(a.mx, e.mx) END AS last_seen
FROM ids i LEFT JOIN a ON a.user_id = i.user_id LEFT JOIN e ON e.user_id = i.user_id
WHERE i.user_id NOT IN (SELECT user_id FROM members)"""

ASSIGNMENT_CONFLICTS_SQL = """SELECT experiment, user_id, list_sort(list(DISTINCT experiment_group)) AS arms,
       MIN(occurred_at) AS first_exposure, MAX(occurred_at) AS last_exposure, COUNT(*) AS assignment_rows
FROM assignments WHERE experiment IS NOT NULL AND experiment_group IS NOT NULL
GROUP BY experiment, user_id HAVING COUNT(DISTINCT experiment_group) >= 2"""

EXPERIMENT_OVERLAP_SQL = """WITH h AS (
  SELECT DISTINCT experiment, experiment_group, user_id FROM assignments WHERE experiment_group IS NOT NULL
)
SELECT a.experiment AS experiment_a, a.experiment_group AS arm_a, b.experiment AS experiment_b,
       b.experiment_group AS arm_b, COUNT(DISTINCT a.user_id) AS shared_accounts
FROM h a JOIN h b ON a.user_id = b.user_id AND a.experiment < b.experiment
GROUP BY 1, 2, 3, 4"""

EXPOSURE_DAILY_COUNTS_SQL = """WITH f AS (
  SELECT experiment, experiment_group, user_id, MIN(occurred_at) AS first FROM assignments
  WHERE experiment_group IS NOT NULL AND occurred_at IS NOT NULL GROUP BY ALL
),
d AS (SELECT experiment, experiment_group, CAST(first AS DATE) AS day, COUNT(*) AS new_users FROM f GROUP BY ALL)
SELECT experiment, experiment_group, day, new_users,
       CAST(SUM(new_users) OVER (PARTITION BY experiment, experiment_group ORDER BY day) AS BIGINT) AS cumulative_users
FROM d"""

ACTIVATION_COHORTS_BY_EXPERIMENT_SQL = """WITH acc AS (
  SELECT DISTINCT a.experiment, a.experiment_group, a.user_id,
         CAST(DATE_TRUNC('month', m.activated_at) AS TIMESTAMP) AS activation_month
  FROM assignments a JOIN members m ON m.user_id = a.user_id
),
g AS (SELECT experiment, experiment_group, activation_month, COUNT(*) AS users FROM acc GROUP BY ALL)
SELECT experiment, experiment_group, activation_month, users,
       users / SUM(users) OVER (PARTITION BY experiment, experiment_group) AS share
FROM g"""

ARM_COHORT_MIX_SQL = """WITH acc AS (
  SELECT DISTINCT experiment, experiment_group, user_id FROM assignments WHERE experiment_group IS NOT NULL
),
j AS (
  SELECT acc.experiment, acc.experiment_group, acc.user_id,
         CASE WHEN m.activated_at IS NULL OR s.cutoff_at IS NULL THEN 'unknown'
              WHEN m.activated_at < s.cutoff_at THEN 'existing' ELSE 'new' END AS cohort
  FROM acc JOIN members m ON m.user_id = acc.user_id JOIN experiment_specs s ON s.experiment = acc.experiment
),
g AS (SELECT experiment, experiment_group, cohort, COUNT(*) AS users FROM j GROUP BY ALL)
SELECT experiment, experiment_group, cohort, users,
       users / SUM(users) OVER (PARTITION BY experiment, experiment_group) AS share
FROM g"""

DAILY_ARM_METRICS_SQL = f"""WITH {_units('publisher_update')},
{_attributed()},
active AS (
  SELECT experiment_group, CAST(occurred_at AS DATE) AS day, COUNT(DISTINCT user_id) AS active_units,
         COUNT(*) FILTER (WHERE event_name = 'login') AS logins,
         COUNT(*) FILTER (WHERE event_name = 'send_message') AS messages
  FROM att GROUP BY ALL
)
SELECT a.experiment_group, a.day, a.active_units, a.logins, a.messages,
       (SELECT COUNT(*) FROM units u WHERE u.experiment_group = a.experiment_group
          AND CAST(u.treatment_start AS DATE) <= a.day) AS exposed_units
FROM active a"""

WEEKLY_RETENTION_BY_ARM_SQL = f"""WITH {_units('publisher_update')},
w AS (
  SELECT u.experiment_group, u.user_id, u.treatment_start, CAST(r.k AS INTEGER) AS week
  FROM units u CROSS JOIN range(0, 4) r(k)
  WHERE u.treatment_start IS NOT NULL
    AND u.treatment_start + INTERVAL (7 * (r.k + 1)) DAY <= TIMESTAMP '2014-07-01'
),
m AS (
  SELECT w.*, EXISTS (
    SELECT 1 FROM activity e WHERE e.user_id = w.user_id AND e.event_type = 'engagement'
      AND e.occurred_at >= w.treatment_start + INTERVAL (7 * w.week) DAY
      AND e.occurred_at < w.treatment_start + INTERVAL (7 * (w.week + 1)) DAY) AS retained
  FROM w
)
SELECT experiment_group, week, COUNT(*) AS eligible_units, COUNT(*) FILTER (WHERE retained) AS retained_units,
       COUNT(*) FILTER (WHERE retained) / COUNT(*) AS retention
FROM m GROUP BY ALL"""

EVENT_MIX_BY_ARM_SQL = f"""WITH {_units('publisher_update')},
{_attributed()},
g AS (
  SELECT experiment_group, event_name, COUNT(*) AS rows, COUNT(DISTINCT user_id) AS units FROM att GROUP BY ALL
)
SELECT experiment_group, event_name, rows, units, rows / SUM(rows) OVER (PARTITION BY experiment_group) AS share
FROM g"""

HEAVY_USER_OUTLIERS_SQL = f"""WITH {_units('publisher_update')},
{_per_unit('2014-07-01')},
r AS (
  SELECT experiment_group,
         CAST(ROW_NUMBER() OVER (PARTITION BY experiment_group ORDER BY attributed_rows DESC, user_id) AS INTEGER)
           AS rank,
         user_id, attributed_rows, logins, messages,
         attributed_rows / SUM(attributed_rows) OVER (PARTITION BY experiment_group) AS share_of_arm
  FROM per_unit
)
SELECT * FROM r WHERE rank <= 20"""

SESSIONS_PER_USER_REPORT_SQL = f"""WITH {_units('publisher_update')},
{_attributed()},
lagged AS (
  SELECT *, LAG(occurred_at) OVER (PARTITION BY experiment_group, user_id ORDER BY occurred_at) AS prev FROM att
),
sessions AS (
  SELECT experiment, experiment_group, user_id,
         COUNT(*) FILTER (WHERE prev IS NULL OR occurred_at > prev + INTERVAL 30 MINUTE) AS n
  FROM lagged GROUP BY ALL
),
vals AS (SELECT experiment, experiment_group, n AS value FROM sessions),
{_report_tail()}"""

TIME_TO_FIRST_MESSAGE_SQL = f"""WITH {_units('publisher_update')},
{_attributed()},
per_unit AS (
  SELECT experiment_group, user_id, treatment_start,
         MIN(occurred_at) FILTER (WHERE event_name = 'send_message') AS first_message
  FROM att GROUP BY ALL
),
h AS (
  SELECT experiment_group, (epoch_us(first_message) - epoch_us(treatment_start)) / 1e6 / 3600.0 AS hours
  FROM per_unit
),
ranked AS (
  SELECT experiment_group, hours, ROW_NUMBER() OVER (PARTITION BY experiment_group ORDER BY hours) AS rn,
         COUNT(*) OVER (PARTITION BY experiment_group) AS n
  FROM h WHERE hours IS NOT NULL
)
SELECT p.experiment_group, COUNT(*) AS analysed_units, COUNT(hours) AS messaging_units,
       AVG(hours) AS mean_hours,
       (SELECT r.hours FROM ranked r WHERE r.experiment_group = p.experiment_group
          AND r.rn = CAST(CEIL(r.n / 2.0) AS BIGINT)) AS median_hours,
       COUNT(*) FILTER (WHERE hours < 24) AS within_24h
FROM h p GROUP BY p.experiment_group"""


def _headline_arms() -> str:
    return f"""{_units('publisher_update')},
{_per_unit('2014-07-01')},
vals AS (
  SELECT 'logins' AS metric, experiment_group, logins AS v FROM per_unit
  UNION ALL SELECT 'login_days', experiment_group, login_days FROM per_unit
  UNION ALL SELECT 'messages', experiment_group, messages FROM per_unit
    WHERE activated_at < TIMESTAMP '2014-06-01'
),
arms AS (
  SELECT metric, experiment_group, COUNT(*) AS n, AVG(v) AS m, VAR_SAMP(v) AS var
  FROM vals WHERE experiment_group IN ('control_group', 'test_group') GROUP BY ALL
),
cmp AS (
  SELECT t.metric, t.n AS n_t, c.n AS n_c, t.m AS m_t, c.m AS m_c,
         t.m - c.m AS difference, SQRT(t.var / t.n + c.var / c.n) AS se
  FROM arms t JOIN arms c ON c.metric = t.metric
  WHERE t.experiment_group = 'test_group' AND c.experiment_group = 'control_group'
)"""


MEAN_DIFFERENCE_INTERVALS_SQL = f"""WITH {_headline_arms()}
SELECT metric, difference, se AS std_error, difference - 1.959963984540054 * se AS ci_low,
       difference + 1.959963984540054 * se AS ci_high
FROM cmp"""

MINIMUM_DETECTABLE_EFFECT_SQL = f"""WITH {_headline_arms()}
SELECT metric, n_c AS n_control, n_t AS n_treatment, m_c AS control_mean,
       (1.959963984540054 + 0.8416212335729143) * se AS mde,
       (1.959963984540054 + 0.8416212335729143) * se / NULLIF(m_c, 0) AS relative_mde
FROM cmp"""

DEDUPE_ACTIVITY_SQL = "SELECT DISTINCT * FROM activity"

ACTIVITY_DAILY_ROLLUP_SQL = """SELECT user_id, CAST(occurred_at AS DATE) AS day, event_type, event_name,
       COUNT(*) AS rows, MIN(occurred_at) AS first_at, MAX(occurred_at) AS last_at
FROM activity WHERE occurred_at IS NOT NULL GROUP BY ALL"""

LOAD_MEMBERS_SQL = """SELECT *, CASE WHEN activated_at < TIMESTAMP '2014-06-01' THEN 'existing'
                     WHEN activated_at >= TIMESTAMP '2014-06-01' THEN 'new' END AS cohort
FROM members"""

INGEST_ACTIVITY_SQL = """SELECT *, CAST(occurred_at AS DATE) AS event_date FROM activity
WHERE user_id IS NOT NULL AND occurred_at IS NOT NULL"""

INGEST_ASSIGNMENTS_SQL = """SELECT * FROM assignments
WHERE user_id IS NOT NULL AND experiment IS NOT NULL AND experiment_group IS NOT NULL AND occurred_at IS NOT NULL"""

_ALL_EXPERIMENT_UNITS = """units AS (
  SELECT a.experiment, a.experiment_group, a.user_id, MIN(a.occurred_at) AS treatment_start, m.activated_at
  FROM assignments a JOIN members m ON m.user_id = a.user_id
  WHERE a.experiment_group IS NOT NULL
  GROUP BY a.experiment, a.experiment_group, a.user_id, m.activated_at
),
per_unit AS (
  SELECT u.experiment, u.experiment_group, u.user_id, u.activated_at, s.cutoff_at,
         s.control_arm, s.treatment_arm,
         COUNT(*) FILTER (WHERE e.event_name = 'login') AS logins,
         COUNT(DISTINCT CASE WHEN e.event_name = 'login' THEN CAST(e.occurred_at AS DATE) END) AS login_days,
         COUNT(*) FILTER (WHERE e.event_name = 'send_message') AS messages
  FROM units u JOIN experiment_specs s ON s.experiment = u.experiment
  JOIN activity e ON e.user_id = u.user_id AND e.occurred_at >= u.treatment_start
   AND e.occurred_at < s.ends_at AND e.event_type = s.event_type
  GROUP BY ALL
)"""

USER_METRIC_TABLE_SQL = f"""WITH {_ALL_EXPERIMENT_UNITS.replace("e.event_type = s.event_type", "e.event_type = 'engagement'")},
labelled AS (
  SELECT *, CASE WHEN activated_at < cutoff_at THEN 'existing' WHEN activated_at >= cutoff_at THEN 'new' END AS cohort
  FROM per_unit
)
SELECT experiment, experiment_group, user_id, cohort, 'logins' AS metric, logins AS value FROM labelled
UNION ALL SELECT experiment, experiment_group, user_id, cohort, 'login_days', login_days FROM labelled
UNION ALL SELECT experiment, experiment_group, user_id, cohort, 'messages', messages FROM labelled"""

NIGHTLY_EXPERIMENT_REPORTS_SQL = f"""WITH {_ALL_EXPERIMENT_UNITS},
role_vals AS (
  SELECT 'logins' AS metric, experiment, experiment_group, control_arm, treatment_arm, logins AS value FROM per_unit
  UNION ALL SELECT 'login_days', experiment, experiment_group, control_arm, treatment_arm, login_days FROM per_unit
  UNION ALL SELECT 'messages', experiment, experiment_group, control_arm, treatment_arm, messages FROM per_unit
    WHERE cutoff_at IS NULL OR activated_at < cutoff_at
),
vals AS (
  SELECT metric, experiment,
         CASE WHEN experiment_group = control_arm THEN 'control_group'
              WHEN experiment_group = treatment_arm THEN 'test_group' END AS experiment_group, value
  FROM role_vals
),
report AS (WITH {_report_tail(by='metric')})
SELECT experiment, metric, experiment_group, users, treatment_percent, total, average, rate_difference, rate_lift,
       stdev, t_stat, p_value
FROM report"""

SCORECARD_CSV_SQL = f"""WITH {_units('publisher_update')},
{_per_unit('2014-07-01')},
vals AS (
  SELECT 'Average Logins' AS metric, experiment, experiment_group, logins AS value FROM per_unit
  UNION ALL SELECT 'Avg. Engaged Days', experiment, experiment_group, login_days FROM per_unit
  UNION ALL SELECT 'Avg. Messages Posted (only existing users)', experiment, experiment_group, messages
    FROM per_unit WHERE activated_at < TIMESTAMP '2014-06-01'
),
report AS (WITH {_report_tail(by='metric')})
SELECT t.metric, c.average AS control_group, t.average AS treatment_group, t.t_stat, t.p_value
FROM report t JOIN report c ON c.metric = t.metric
WHERE t.experiment_group = 'test_group' AND c.experiment_group = 'control_group'"""

SCORECARD_HISTORY_MERGE_SQL = f"""SELECT DATE '2014-07-01' AS run_date, * FROM ({ALL_EXPERIMENTS_SCORECARD_SQL})"""

STREAMING_LOGIN_COUNTS_SQL = f"""WITH {_units('publisher_update')},
{_per_unit('2014-07-01')}
SELECT experiment_group, user_id, attributed_rows, logins, messages FROM per_unit"""

STREAMING_DAILY_ARM_ACTIVITY_SQL = f"""WITH {_units('publisher_update')},
{_attributed()}
SELECT experiment_group, CAST(occurred_at AS DATE) AS day, COUNT(*) AS attributed_rows,
       COUNT(*) FILTER (WHERE event_name = 'login') AS logins,
       COUNT(*) FILTER (WHERE event_name = 'send_message') AS messages
FROM att GROUP BY ALL"""

STREAMING_EXPOSURE_REGISTRY_SQL = """SELECT experiment, experiment_group, user_id, MIN(occurred_at) AS first_exposure,
       COUNT(*) AS exposures
FROM assignments WHERE experiment_group IS NOT NULL AND occurred_at IS NOT NULL GROUP BY ALL"""

INCREMENTAL_USER_METRIC_MERGE_SQL = f"""WITH {_units('publisher_update')},
{_attributed()}
SELECT experiment_group, user_id, COUNT(*) AS attributed_rows,
       COUNT(*) FILTER (WHERE event_name = 'login') AS logins,
       COUNT(*) FILTER (WHERE event_name = 'send_message') AS messages,
       MAX(CAST(ingested_at AS DATE)) AS last_arrival_day
FROM att GROUP BY ALL"""

ACTIVATION_MONTH_SEGMENT_REPORTS_SQL = _segment_report(
    """SELECT experiment_group, user_id, CAST(DATE_TRUNC('month', activated_at) AS TIMESTAMP) AS activation_month
       FROM units""",
    "activation_month")

GUARDRAIL_SCORECARD_SQL = f"""WITH units AS (
  SELECT a.experiment, a.experiment_group, a.user_id, MIN(a.occurred_at) AS start
  FROM assignments a JOIN members m ON m.user_id = a.user_id
  WHERE a.experiment_group IS NOT NULL GROUP BY ALL
),
su AS (
  SELECT u.*, s.ends_at FROM units u JOIN experiment_specs s ON s.experiment = u.experiment
  WHERE u.start IS NOT NULL AND u.experiment_group IN (s.control_arm, s.treatment_arm)
),
att AS (
  SELECT su.experiment, su.experiment_group, su.user_id, e.event_name
  FROM su JOIN activity e ON e.user_id = su.user_id AND e.occurred_at >= su.start
   AND e.occurred_at < su.ends_at AND e.event_type = 'system'
),
names AS (SELECT DISTINCT experiment, event_name FROM att WHERE event_name IS NOT NULL),
cnt AS (SELECT experiment, experiment_group, user_id, event_name, COUNT(*) AS c FROM att GROUP BY ALL),
vals AS (
  SELECT n.event_name, su.experiment, su.experiment_group, COALESCE(c.c, 0) AS value
  FROM su JOIN names n ON n.experiment = su.experiment
  LEFT JOIN cnt c ON c.experiment = su.experiment AND c.experiment_group = su.experiment_group
                 AND c.user_id = su.user_id AND c.event_name = n.event_name
),
report AS (WITH {_report_tail(by='event_name')})
SELECT experiment, event_name, experiment_group, users, treatment_percent, total, average, rate_difference,
       rate_lift, stdev, t_stat, p_value
FROM report"""

EXISTING_ACCOUNTS_SCORECARD_SQL = f"""WITH {_units('publisher_update', "AND m.activated_at < TIMESTAMP '2014-06-01'")},
{_per_unit('2014-07-01')},
vals AS (
  SELECT 'logins' AS metric, experiment, experiment_group, logins AS value FROM per_unit
  UNION ALL SELECT 'login_days', experiment, experiment_group, login_days FROM per_unit
  UNION ALL SELECT 'messages', experiment, experiment_group, messages FROM per_unit
),
report AS (WITH {_report_tail(by='metric')})
SELECT t.metric, c.average AS control_group, t.average AS treatment_group, t.t_stat, t.p_value
FROM report t JOIN report c ON c.metric = t.metric
WHERE t.experiment_group = 'test_group' AND c.experiment_group = 'control_group'"""

WEEKLY_ACTIVE_UNITS_BY_ARM_SQL = f"""WITH {_units('publisher_update')},
{_attributed()}
SELECT experiment_group, CAST(DATE_TRUNC('week', occurred_at) AS DATE) AS week_start,
       COUNT(DISTINCT user_id) AS active_units, COUNT(*) AS attributed_rows,
       COUNT(*) FILTER (WHERE event_name = 'login') AS logins,
       COUNT(*) FILTER (WHERE event_name = 'send_message') AS messages,
       COUNT(*)::DOUBLE / COUNT(DISTINCT user_id) AS rows_per_active_unit,
       (COUNT(*) FILTER (WHERE event_name = 'login'))::DOUBLE / COUNT(DISTINCT user_id) AS logins_per_active_unit
FROM att GROUP BY ALL"""

_PUBLISHED_SCORECARD_SQL = ALL_EXPERIMENTS_SCORECARD_SQL.replace(
    "e.event_type = s.event_type", "e.event_type = s.event_type AND e.ingested_at < s.ends_at")

LATE_DATA_RESTATEMENT_SQL = f"""WITH restated AS ({ALL_EXPERIMENTS_SCORECARD_SQL}),
published AS ({_PUBLISHED_SCORECARD_SQL}),
units AS (
  SELECT a.experiment, a.experiment_group, a.user_id, MIN(a.occurred_at) AS treatment_start, m.activated_at
  FROM assignments a JOIN members m ON m.user_id = a.user_id
  WHERE a.experiment_group IS NOT NULL GROUP BY ALL
),
rows AS (
  SELECT u.experiment, e.ingested_at >= s.ends_at AS is_late, s.cutoff_at IS NULL OR u.activated_at < s.cutoff_at AS existing
  FROM units u JOIN experiment_specs s ON s.experiment = u.experiment AND u.experiment_group IN (s.control_arm, s.treatment_arm)
  JOIN activity e ON e.user_id = u.user_id AND e.occurred_at >= u.treatment_start
   AND e.occurred_at < s.ends_at AND e.event_type = s.event_type
),
late AS (
  SELECT experiment, COUNT(*) FILTER (WHERE is_late) AS everyone, COUNT(*) FILTER (WHERE is_late AND existing) AS existing
  FROM rows GROUP BY experiment
)
SELECT r.experiment, r.metric, p.control_group, p.treatment_group, p.t_stat, p.p_value, r.control_group, r.treatment_group, r.t_stat, r.p_value,
       CASE WHEN r.metric = 'messages' THEN l.existing ELSE l.everyone END,
       CASE WHEN p.t_stat IS NOT NULL AND r.t_stat IS NOT NULL THEN (p.p_value < 0.05) <> (r.p_value < 0.05) END
FROM restated r LEFT JOIN published p ON p.experiment = r.experiment AND p.metric = r.metric
JOIN late l ON l.experiment = r.experiment"""

ACTION_TRANSITIONS_BY_ARM_SQL = f"""WITH {_units('publisher_update')},
{_attributed()},
actions AS (SELECT DISTINCT experiment_group, user_id, occurred_at, event_name FROM att),
followed AS (
  SELECT experiment_group, user_id, event_name, LEAD(event_name) OVER w AS next_event,
         LEAD(occurred_at) OVER w - occurred_at <= INTERVAL 30 MINUTE AS soon
  FROM actions WINDOW w AS (PARTITION BY experiment_group, user_id ORDER BY occurred_at, event_name NULLS LAST)
),
counts AS (
  SELECT experiment_group, event_name, next_event, COUNT(*) AS transitions, COUNT(DISTINCT user_id) AS units
  FROM followed WHERE soon GROUP BY ALL
)
SELECT *, transitions / SUM(transitions) OVER (PARTITION BY experiment_group, event_name) AS share FROM counts"""

# The p-value is left out: it follows from z, and the SQL dialect has no normal tail.
COWORKER_SPILLOVER_TEST_SQL = f"""WITH {_units('publisher_update')},
{_per_unit('2014-07-01')},
accounts AS (
  SELECT a.user_id, m.company_id, MAX(CAST(a.experiment_group = 'test_group' AS INT)) AS treated
  FROM assignments a JOIN members m ON m.user_id = a.user_id
  WHERE a.experiment = 'publisher_update' AND a.experiment_group IN ('control_group', 'test_group') AND a.occurred_at IS NOT NULL
  GROUP BY ALL
),
peers AS (
  SELECT user_id, company_id, COUNT(*) OVER c - 1 AS others, SUM(treated) OVER c - treated AS treated_others
  FROM accounts WINDOW c AS (PARTITION BY company_id)
),
xy AS (
  SELECT u.experiment_group, p.company_id, treated_others / others AS x, CAST(u.logins AS DOUBLE) AS y
  FROM per_unit u JOIN peers p ON p.user_id = u.user_id
  WHERE others > 0 AND u.experiment_group IN ('control_group', 'test_group')
),
fit AS (
  SELECT experiment_group, COUNT(*) AS users, COUNT(DISTINCT company_id) AS companies, AVG(x) AS mx, AVG(y) AS my,
         REGR_SXX(y, x) AS s, REGR_SLOPE(y, x) AS slope, MIN(x) = MAX(x) OR COUNT(*) < 3 OR COUNT(DISTINCT company_id) < 2 AS undefined
  FROM xy GROUP BY experiment_group
),
scores AS (
  SELECT xy.experiment_group, company_id, SUM((x - mx) * (y - my - slope * (x - mx))) AS score
  FROM xy JOIN fit USING (experiment_group) GROUP BY ALL
),
errors AS (
  SELECT experiment_group, SQRT(SUM(score * score)) / ANY_VALUE(s) AS std_error FROM scores JOIN fit USING (experiment_group) GROUP BY experiment_group
)
SELECT experiment_group, users, companies, CASE WHEN NOT undefined THEN slope END AS slope, CASE WHEN NOT undefined THEN std_error END AS std_error,
       CASE WHEN NOT undefined THEN slope / NULLIF(std_error, 0) END AS z
FROM fit JOIN errors USING (experiment_group)"""

# Without the p-value, as above.
FIRST_MESSAGE_SURVIVAL_SQL = f"""WITH {_units('publisher_update')},
times AS (
  SELECT u.experiment_group AS arm, EPOCH_US(COALESCE(MIN(e.occurred_at), TIMESTAMP '2014-07-01')) - EPOCH_US(u.treatment_start) AS waited,
         COUNT(e.occurred_at) > 0 AS happened
  FROM units u LEFT JOIN activity e ON e.user_id = u.user_id AND e.occurred_at >= u.treatment_start AND e.occurred_at < TIMESTAMP '2014-07-01'
   AND e.event_type = 'engagement' AND e.event_name = 'send_message'
  WHERE u.treatment_start < TIMESTAMP '2014-07-01' AND u.experiment_group IN ('control_group', 'test_group')
  GROUP BY u.experiment_group, u.user_id, u.treatment_start
),
moments AS (SELECT DISTINCT waited AS u FROM times WHERE happened),
risk AS (
  SELECT u, COUNT(*) AS n, COUNT(*) FILTER (WHERE arm = 'test_group') AS n_t, COUNT(*) FILTER (WHERE happened AND waited = u) AS d,
         COUNT(*) FILTER (WHERE happened AND waited = u AND arm = 'test_group') AS d_t
  FROM moments JOIN times ON waited >= u GROUP BY u
),
test AS (
  SELECT SUM(d_t - d * n_t / n) / SQRT(NULLIF(SUM(CASE WHEN n > 1 THEN d * (n_t / n) * (1 - n_t / n) * (n - d) / (n - 1) ELSE 0 END), 0)) AS z FROM risk
),
steps AS (
  SELECT arm, u, 1 - CASE WHEN arm = 'test_group' THEN d_t / n_t ELSE (d - d_t) / (n - n_t) END AS still
  FROM risk, (SELECT DISTINCT arm FROM times) WHERE CASE WHEN arm = 'test_group' THEN d_t ELSE d - d_t END > 0
),
days AS (
  SELECT arm, k, COUNT(*) AS at_risk FROM times, RANGE(1, 1000) AS r(k) WHERE waited >= k * 86400000000 GROUP BY arm, k
)
SELECT arm AS experiment_group, CAST(k AS INT) AS day, at_risk,
       1 - COALESCE((SELECT PRODUCT(still) FROM steps s WHERE s.arm = days.arm AND s.u <= days.k * 86400000000), 1) AS messaged_share, z
FROM days, test"""

STREAMING_MESSAGE_CONVERSIONS_SQL = f"""WITH {_units('publisher_update')},
{_attributed()}
SELECT experiment_group, user_id, treatment_start AS exposed_at, MIN(occurred_at) AS first_message_at, COUNT(*) AS messages
FROM att WHERE event_name = 'send_message' GROUP BY ALL"""

EXPOSURE_FEATURE_TABLE_SQL = """WITH units AS (
  SELECT a.experiment, a.experiment_group, a.user_id, MIN(a.occurred_at) AS exposed_at, m.created_at, m.company_id
  FROM assignments a JOIN members m ON m.user_id = a.user_id
  WHERE a.experiment_group IS NOT NULL AND a.occurred_at IS NOT NULL GROUP BY ALL
),
known AS (
  SELECT u.experiment, u.experiment_group, u.user_id, COUNT(*) AS actions, COUNT(*) FILTER (WHERE event_name = 'login') AS logins,
         COUNT(*) FILTER (WHERE event_name = 'send_message') AS messages, COUNT(DISTINCT CAST(e.occurred_at AS DATE)) AS active_days, MAX(e.occurred_at) AS latest
  FROM units u JOIN activity e ON e.user_id = u.user_id AND e.event_type = 'engagement' AND e.occurred_at < u.exposed_at
   AND e.occurred_at >= u.exposed_at - INTERVAL 28 DAY AND e.ingested_at < u.exposed_at
  GROUP BY ALL
),
colleagues AS (
  SELECT u.experiment, u.experiment_group, u.user_id, COUNT(*) AS coworkers
  FROM units u JOIN members m ON m.company_id = u.company_id AND m.user_id <> u.user_id AND m.created_at < u.exposed_at GROUP BY ALL
),
others AS (
  SELECT u.experiment, u.experiment_group, u.user_id, COUNT(DISTINCT a.experiment) AS other_experiments
  FROM units u JOIN assignments a ON a.user_id = u.user_id AND a.experiment <> u.experiment AND a.occurred_at < u.exposed_at GROUP BY ALL
)
SELECT experiment, experiment_group, user_id, exposed_at, COALESCE(actions, 0), COALESCE(logins, 0), COALESCE(messages, 0), COALESCE(active_days, 0),
       (EPOCH_US(exposed_at) - EPOCH_US(latest)) / 3600000000 AS idle_hours,
       CAST(FLOOR((EPOCH_US(exposed_at) - EPOCH_US(created_at)) / 86400000000) AS BIGINT) AS account_days,
       COALESCE(coworkers, 0), COALESCE(other_experiments, 0)
FROM units LEFT JOIN known USING (experiment, experiment_group, user_id)
LEFT JOIN colleagues USING (experiment, experiment_group, user_id) LEFT JOIN others USING (experiment, experiment_group, user_id)"""

# Without the p-value, as above.
COWORKER_RESPONSE_REPORT_SQL = f"""WITH {_units('publisher_update')},
{_attributed()},
messages AS (
  SELECT DISTINCT experiment_group, user_id, company_id, occurred_at AS t FROM att JOIN members USING (user_id)
  WHERE event_name = 'send_message' AND experiment_group IN ('control_group', 'test_group')
),
others AS (SELECT user_id AS other, company_id, occurred_at FROM activity JOIN members USING (user_id) WHERE event_type = 'engagement'),
counts AS (
  SELECT experiment_group, user_id, t, COUNT(*) FILTER (WHERE occurred_at > t) AS after, COUNT(*) FILTER (WHERE occurred_at < t) AS before
  FROM messages m LEFT JOIN others o ON o.company_id = m.company_id AND other <> user_id
   AND occurred_at >= t - INTERVAL 30 MINUTE AND occurred_at <= t + INTERVAL 30 MINUTE
  GROUP BY ALL
),
per_user AS (SELECT experiment_group, user_id, COUNT(*) AS n, AVG(before) AS before, AVG(after) AS after FROM counts GROUP BY ALL),
arms AS (
  SELECT experiment_group, COUNT(*) AS users, SUM(n) AS messages, AVG(before) AS before, AVG(after) AS after, AVG(after - before) AS response,
         VAR_SAMP(after - before) / COUNT(*) AS error
  FROM per_user GROUP BY ALL
)
SELECT a.experiment_group, a.users, a.messages, a.before, a.after, a.response,
       CASE WHEN a.experiment_group = 'control_group' THEN 0 ELSE a.response - c.response END AS difference,
       CASE WHEN a.experiment_group = 'control_group' THEN 0 ELSE (a.response - c.response) / NULLIF(SQRT(a.error + c.error), 0) END AS t_stat
FROM arms a LEFT JOIN arms c ON c.experiment_group = 'control_group'"""
