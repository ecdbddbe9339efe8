"""Named analyses of the publisher redesign test, each a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``. Every function returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from experiment_analytics.functions.normal import normal_two_sided_p
from experiment_analytics.functions.numeric import cohort_of, month_start, ts
from experiment_analytics.operators import (inference, joint, reports, resampling, responses, restatement, scorecards, spillover, subgroups, survival,
                                            transitions, uplift)
from experiment_analytics.operators.attribution import attribute, unit_metrics, window_rows
from experiment_analytics.operators.cohorts import activation_cohorts as _activation_cohorts
from experiment_analytics.operators.comparison import arm_summary as _arm_summary
from experiment_analytics.operators.population import experiment_population as _experiment_population
from experiment_analytics.operators.population import experiment_units, role_of
from experiment_analytics.operators.population import user_cohort_labels as _user_cohort_labels
from experiment_analytics.session import materialize
from experiment_analytics.sources.tables import load_tables, read_table
from experiment_analytics.spec import INBOX_DIGEST_HOLDOUT, ONBOARDING_CHECKLIST, PUBLISHER_UPDATE, SEND_MESSAGE


def login_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test versus control on logins per analysed unit of the publisher test."""
    return reports.metric_report(load_tables(spark, data_dir), PUBLISHER_UPDATE, "logins")


def engaged_days_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test versus control on distinct login days per analysed unit."""
    return reports.metric_report(load_tables(spark, data_dir), PUBLISHER_UPDATE, "login_days")


def message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test versus control on messages sent per analysed existing account."""
    return reports.metric_report(load_tables(spark, data_dir), PUBLISHER_UPDATE, "messages", existing=True)


def exact_p_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login report with the exact two-sided normal tail as p-value."""
    return reports.metric_report(load_tables(spark, data_dir), PUBLISHER_UPDATE, "logins", exact_p=True)


def login_comparison_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both arms' login figures side by side on one row."""
    return reports.metric_comparison_wide(load_tables(spark, data_dir), PUBLISHER_UPDATE, "logins")


def cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of each headline metric within the existing and the new accounts."""
    return reports.cohort_metric_report(load_tables(spark, data_dir), PUBLISHER_UPDATE)


def arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments of logins per analysed unit for every arm value present."""
    t = load_tables(spark, data_dir)
    units = reports.analysed_units(t, PUBLISHER_UPDATE)
    return _arm_summary(units.select("experiment", "experiment_group", F.col("logins").alias("value")))


def experiment_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known accounts of the publisher test per arm, with first exposure and activation."""
    t = load_tables(spark, data_dir)
    return _experiment_population(t.assignments, t.members, PUBLISHER_UPDATE.experiment)


def attributed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's engagement rows between its exposure and the window end."""
    t = load_tables(spark, data_dir)
    spec = PUBLISHER_UPDATE
    units = experiment_units(t.assignments, t.members, spec.experiment, member_columns=())
    rows = attribute(units, t.activity, end=spec.end, event_type=spec.event_type)
    return rows.select("experiment", "experiment_group", "user_id", "treatment_start", "occurred_at", "event_name")


def user_cohort_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account labelled existing, new or NULL relative to the June 1 cutoff."""
    return _user_cohort_labels(read_table(spark, data_dir, "members"), PUBLISHER_UPDATE.cutoff)


def activation_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment rows per arm and activation month, across all experiments."""
    t = load_tables(spark, data_dir)
    return _activation_cohorts(t.assignments, t.members)


def event_name_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of every engagement event name's count per unit."""
    return reports.event_name_reports(load_tables(spark, data_dir), PUBLISHER_UPDATE)


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The digest test's arm against its holdout on logins, in the digest test's own window."""
    return reports.metric_report(load_tables(spark, data_dir), INBOX_DIGEST_HOLDOUT, "logins")


def engagement_event_normalization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login report with event types and names trimmed and lower-cased before matching."""
    return reports.metric_report(load_tables(spark, data_dir), PUBLISHER_UPDATE, "logins", normalize=True)


def location_segment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login report within each country recorded at a unit's first exposure."""
    return reports.segment_report(load_tables(spark, data_dir), PUBLISHER_UPDATE, "location",
                                  exposure_columns=("location",))


def device_segment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login report within each device class recorded at a unit's first exposure."""
    return reports.segment_report(load_tables(spark, data_dir), PUBLISHER_UPDATE, "device",
                                  exposure_columns=("device",))


def language_segment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login report within each account language."""
    return reports.segment_report(load_tables(spark, data_dir), PUBLISHER_UPDATE, "language",
                                  member_columns=("language",))


def tenure_segment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login report by account tenure at exposure."""
    return reports.segment_report(
        load_tables(spark, data_dir), PUBLISHER_UPDATE, "tenure",
        segment_expr=reports.tenure_segment(F.col("treatment_start"), F.col("activated_at")))


def intent_to_treat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login report over every exposed known unit, inactive units counting as 0."""
    return reports.intent_to_treat_report(load_tables(spark, data_dir), PUBLISHER_UPDATE)


def pre_exposure_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """A/A check on logins in the 28 days before each unit's exposure."""
    return reports.pre_exposure_balance(load_tables(spark, data_dir), PUBLISHER_UPDATE)


def winsorized_login_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login report with per-unit counts capped at the pooled 99th percentile."""
    return reports.winsorized_report(load_tables(spark, data_dir), PUBLISHER_UPDATE)


def all_experiments_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both arms' means, statistic and p-value per experiment and headline metric."""
    return scorecards.all_experiments_scorecard(load_tables(spark, data_dir))


def population_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned, known, analysed and zero-login accounts per arm of the publisher test."""
    return reports.population_funnel(load_tables(spark, data_dir), PUBLISHER_UPDATE)


def cross_experiment_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login effect split by the arm the same account holds in the concurrent digest test."""
    t = load_tables(spark, data_dir)
    units = reports.analysed_units(t, PUBLISHER_UPDATE, member_columns=())
    other = reports.arm_in_other_experiment(t.assignments, INBOX_DIGEST_HOLDOUT.experiment)
    units = units.join(other, "user_id", "left").withColumn("other_arm", F.coalesce("other_arm", F.lit("none")))
    w = inference.welch_by(units.withColumnRenamed("logins", "value"), ["other_arm"])
    return w.select("other_arm", F.col("n_c").alias("n_control"), F.col("n_t").alias("n_treatment"),
                    F.col("m_c").alias("control_average"), F.col("m_t").alias("treatment_average"),
                    F.col("diff").alias("difference"), F.col("t_raw").alias("t_stat"), "p_value")


def post_stratified_login_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login effect within existing, new and unknown-activation strata, combined by size."""
    t = load_tables(spark, data_dir)
    units = reports.analysed_units(t, PUBLISHER_UPDATE)
    stratum = cohort_of("activated_at", ts(PUBLISHER_UPDATE.cutoff), null_label="unknown")
    values = units.select("experiment", "experiment_group", "role", stratum.alias("stratum"),
                          F.col("logins").alias("value"))
    return inference.post_stratified_difference(values, "stratum")


def _headline_values(t, spec=PUBLISHER_UPDATE) -> DataFrame:
    """Per-unit headline values in long form: logins and login days of every analysed unit,
    messages of the existing accounts only."""
    units = reports.analysed_units(t, spec)
    values = units.unpivot(["experiment", "experiment_group", "role", "activated_at"],
                           reports.HEADLINE_METRICS, "metric", "value")
    return values.where((F.col("metric") != "messages") | (F.col("activated_at") < ts(spec.cutoff)))


def mean_difference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% intervals for the difference in means of the three headline metrics."""
    return inference.mean_difference_intervals(_headline_values(load_tables(spark, data_dir)))


def minimum_detectable_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest detectable difference per headline metric at 5% two-sided and 80% power."""
    return inference.minimum_detectable_effect(_headline_values(load_tables(spark, data_dir)))


def rank_sum_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney comparison of the arms for the three headline metrics."""
    return inference.rank_sum_test(_headline_values(load_tables(spark, data_dir)))


def message_conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of analysed units that sent a message, test versus control."""
    units = reports.analysed_units(load_tables(spark, data_dir), PUBLISHER_UPDATE, member_columns=())
    return inference.two_proportion_rows(units, F.col("messages") > 0, "converted")


def messages_per_login_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per login as a ratio of totals per arm, with a delta-method z-test."""
    units = reports.analysed_units(load_tables(spark, data_dir), PUBLISHER_UPDATE, member_columns=())
    return inference.ratio_of_totals(units, "messages", "logins")


def company_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login comparison with company-clustered standard errors."""
    units = reports.analysed_units(load_tables(spark, data_dir), PUBLISHER_UPDATE, member_columns=("company_id",))
    return inference.cluster_robust_comparison(units, "logins", "company_id")


def cuped_login_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login comparison adjusted by each unit's logins in the 28 days before exposure."""
    units = reports.pre_post_units(load_tables(spark, data_dir), PUBLISHER_UPDATE)
    return inference.cuped_comparison(units, "logins", "pre_logins")


def event_name_fdr_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment effect on every event name with Benjamini-Hochberg adjusted p-values."""
    rows = reports.event_name_reports(load_tables(spark, data_dir), PUBLISHER_UPDATE)
    tests = rows.where(F.col("experiment_group") == PUBLISHER_UPDATE.treatment).select(
        "event_name", "t_stat",
        normal_two_sided_p(F.round(F.col("t_stat").try_cast("decimal(28,10)"), 3).cast("double")).alias("p_value"))
    return inference.benjamini_hochberg(tests, "event_name").select(
        "event_name", "t_stat", "p_value", "adjusted_p", "significant")


def sample_ratio_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of an equal control/treatment split per experiment."""
    t = load_tables(spark, data_dir)
    return inference.sample_ratio_mismatch(t.assignments, t.experiment_specs)


def activation_balance_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test that the publisher test's arms draw evenly across activation months."""
    t = load_tables(spark, data_dir)
    return inference.activation_balance_test(t.assignments, t.members, PUBLISHER_UPDATE.experiment)


def onboarding_completion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of exposed new accounts finishing setup in the onboarding test, test versus control."""
    t = load_tables(spark, data_dir)
    spec = ONBOARDING_CHECKLIST
    units = experiment_units(t.assignments, t.members, spec.experiment, member_columns=())
    done = (attribute(units.where(F.col("treatment_start").isNotNull()), t.activity, end=spec.end,
                      event_type=spec.event_type)
            .where(F.col("event_name") == "finish_setup")
            .select("experiment", "experiment_group", "user_id").distinct().withColumn("_done", F.lit(True)))
    marked = (units.join(done, ["experiment", "experiment_group", "user_id"], "left")
              .withColumn("role", role_of(F.col("experiment_group"), spec.control, spec.treatment)))
    return inference.two_proportion_rows(marked, F.col("_done"), "completed")


def _login_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.analysed_units(load_tables(spark, data_dir), PUBLISHER_UPDATE, member_columns=())


def bootstrap_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile bootstrap 95% interval of the relative lift in logins per unit."""
    return resampling.bootstrap_lift_interval(_login_units(spark, data_dir), "logins")


def permutation_test_p_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomisation test of the difference in mean logins per unit."""
    return resampling.permutation_test(_login_units(spark, data_dir), "logins")


def uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected login uplift of every analysed unit from a two-model regression fitted on the
    units of each arm (features: pre-period logins, tenure, language, device, country)."""
    units = reports.pre_post_units(load_tables(spark, data_dir), PUBLISHER_UPDATE,
                                   member_columns=("activated_at", "language"),
                                   exposure_columns=("device", "location"))
    units = materialize(units.where(F.col("role").isNotNull()))  # fitting and scoring read it many times
    return uplift.score_uplift(units, uplift.fit_uplift(units, "logins"))


def device_balance_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test that the publisher test's arms draw analysed-population candidates evenly
    across the device class recorded at first exposure (NULL devices form their own class)."""
    t = load_tables(spark, data_dir)
    spec = PUBLISHER_UPDATE
    units = experiment_units(t.assignments, t.members, spec.experiment, arms=[spec.control, spec.treatment],
                             member_columns=(), exposure_columns=("device",))
    pairs = units.select("experiment_group", F.coalesce(F.col("device"), F.lit("unknown")).alias("device"))
    return inference.independence_test(pairs, "device", control=spec.control, treatment=spec.treatment,
                                       count_name="devices")


def activation_month_segment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login report within each activation-month cohort (NULL for never-activated accounts)."""
    return reports.segment_report(load_tables(spark, data_dir), PUBLISHER_UPDATE, "activation_month",
                                  segment_expr=month_start("activated_at"))


def guardrail_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every experiment's treatment effect on each system event name per exposed unit."""
    return reports.guardrail_reports(load_tables(spark, data_dir))


def ratio_metric_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every experiment's ratio metrics (messages per login, logins and messages per engaged
    day) as ratios of totals per arm with delta-method z-tests, from one activity scan."""
    return scorecards.ratio_metric_reports(load_tables(spark, data_dir))


def existing_accounts_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The publisher test's three headline metrics, all restricted to existing accounts."""
    return scorecards.existing_accounts_scorecard(load_tables(spark, data_dir), PUBLISHER_UPDATE)


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every experiment's scorecard as published at its end, and restated once late rows are in."""
    return restatement.late_data_restatement(load_tables(spark, data_dir))


def action_transitions_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which action follows which within half an hour, in each arm of the publisher test."""
    t = load_tables(spark, data_dir)
    spec = PUBLISHER_UPDATE
    units = experiment_units(t.assignments, t.members, spec.experiment, member_columns=())
    return transitions.action_transitions(attribute(units, t.activity, end=spec.end, event_type=spec.event_type))


def coworker_spillover_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether accounts log in more when more of their coworkers got the new publisher."""
    t = load_tables(spark, data_dir)
    units = reports.analysed_units(t, PUBLISHER_UPDATE, member_columns=())
    return spillover.coworker_spillover(units, spillover.exposed_accounts(t.assignments, t.members, PUBLISHER_UPDATE))


def false_positive_calibration(spark: SparkSession, data_dir: str, start: str = "2014-05-01 00:00:00", end: str = "2014-06-01 00:00:00") -> DataFrame:
    """How often the 5% test finds a difference between random halves of the accounts that were
    active in the month before the publisher test."""
    t = load_tables(spark, data_dir)
    rows = window_rows(t.activity, end, PUBLISHER_UPDATE.event_type).where(F.col("occurred_at") >= ts(start))
    accounts = unit_metrics(rows, ["user_id"]).join(t.members.select("user_id", "activated_at"), "user_id")
    values = accounts.unpivot(["activated_at"], reports.HEADLINE_METRICS, "metric", "value")
    return resampling.false_positive_rates(values.where((F.col("metric") != "messages") | (F.col("activated_at") < ts(PUBLISHER_UPDATE.cutoff))))


def first_message_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each arm that has sent a first message by each day after exposure, with a test between
    the arms. Accounts exposed late count for the days they were watched."""
    t = load_tables(spark, data_dir)
    spec = PUBLISHER_UPDATE
    units = experiment_units(t.assignments, t.members, spec.experiment, [spec.control, spec.treatment], member_columns=())
    messages = attribute(units, t.activity.where(F.col("event_name") == SEND_MESSAGE), end=spec.end, event_type=spec.event_type)
    curves = survival.event_curves(survival.waiting_times(units, messages, spec.end), spec.control, spec.treatment)
    return curves.withColumnRenamed("share", "messaged_share")


def joint_engagement_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """One test that the new publisher changes none of logins, login days and messages of existing accounts."""
    spec = PUBLISHER_UPDATE
    units = reports.analysed_units(load_tables(spark, data_dir), spec, unit_filter=reports.existing_only(spec))
    return joint.joint_difference_test(units, reports.HEADLINE_METRICS)


def honest_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account subgroups in which the new publisher changes logins differently, chosen on one half of
    the accounts and measured on the other."""
    units = reports.analysed_units(load_tables(spark, data_dir), PUBLISHER_UPDATE, member_columns=("activated_at", "language"),
                                   exposure_columns=("device", "location"))
    units = units.withColumn("tenure", reports.tenure_segment(F.col("treatment_start"), F.col("activated_at")))
    features = ["device", "location", "language", "tenure"]
    return subgroups.subgroup_effects(units, features, "logins").select(
        "experiment_group", "user_id", "logins", *features, "half", "subgroup", "effect", "std_error")


def coworker_response_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether messages written with the new publisher draw more activity from coworkers in the next half hour."""
    t = load_tables(spark, data_dir)
    spec = PUBLISHER_UPDATE
    units = experiment_units(t.assignments, t.members, spec.experiment, [spec.control, spec.treatment], member_columns=("company_id",))
    messages = attribute(units, t.activity.where(F.col("event_name") == SEND_MESSAGE), end=spec.end, event_type=spec.event_type)
    messages = messages.select("experiment_group", "user_id", "company_id", "occurred_at").distinct()
    return responses.response_report(responses.coworker_responses(messages, t.activity, t.members, spec.event_type), spec.control, spec.treatment)
