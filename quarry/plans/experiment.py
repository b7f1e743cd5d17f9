"""Experiment jobs over ``experiment_events``: log validation, arm checks, funnels, revenue metrics,
significance tests, the bootstrap and the scorecard.

Unless a job says otherwise it analyses one experiment, ``onboarding_redesign_q2``, with arms
``control`` and ``test`` taken from the ``group`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import bootstrap, experiments, funnels, quality, revenue
from quarry.operators.quantiles import exact_quantiles
from quarry.plans.common import load, store
from quarry.session import single_row

EXPERIMENT = "onboarding_redesign_q2"
CONTROL, TREATMENT = "control", "test"
CATEGORY_COLUMNS = ("ab_test", "group", "country_code", "platform", "event_name", "risk_level")
USER_TIME_KEYS = ("user_id", "first_ts", "first_dt", "event_ts")
ALPHA = 0.05


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    (log,) = load(spark, data_dir, "experiment_events")
    return log


def _experiment(spark: SparkSession, data_dir: str, name: str = EXPERIMENT) -> DataFrame:
    return _log(spark, data_dir).where(F.col("ab_test") == F.lit(name))


# Validation of the log.

def experiment_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and implicit duplicate rows of the whole experiment log."""
    return quality.duplicate_report(_log(spark, data_dir), {"row": None, "user_time": list(USER_TIME_KEYS)})


def experiment_domain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the category columns with row and user counts and time coverage."""
    return quality.domain_report(_log(spark, data_dir), CATEGORY_COLUMNS, "user_id", "event_ts",
                                 overall_label="user_id")


def experiment_log_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicates, arm sizes, overlap, split test and coverage per experiment, in one report."""
    return experiments.experiment_log_checks(_log(spark, data_dir))


def arm_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per experiment and arm."""
    return experiments.arm_sizes(_log(spark, data_dir))


def arm_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users present in more than one arm of the same experiment."""
    return experiments.arm_overlap(_log(spark, data_dir))


def sample_ratio_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided z-test that control holds half of the experiment's users."""
    return experiments.sample_ratio_ztest(_experiment(spark, data_dir))


def sample_ratio_chisq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square check of the split against equal arms."""
    return experiments.sample_ratio_chisq(_experiment(spark, data_dir))


# Funnels and conversions.

def funnel_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach of the eight steps per arm."""
    return funnels.funnel_by_arm(_experiment(spark, data_dir), spark)


def funnel_by_risk_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-deposit reach per arm for users who bought an asset of each risk level."""
    return funnels.funnel_by_cohort(_experiment(spark, data_dir))


def step_conversion_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration to first deposit, and first to second deposit, per arm."""
    return funnels.step_conversion(_experiment(spark, data_dir))


def proportion_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each conversion has enough successes and failures per arm for a z-test."""
    return funnels.proportion_adequacy(funnels.step_conversion(_experiment(spark, data_dir)))


def _conversion_counts(conversions: DataFrame) -> DataFrame:
    return conversions.groupBy("base_event", "goal_event").agg(
        *[F.max(F.when(F.col("arm") == F.lit(label), F.col(src))).alias(f"{dst}_{tag}")
          for tag, label in (("control", CONTROL), ("test", TREATMENT))
          for src, dst in (("base_users", "n"), ("converted", "k"))])


def _proportion_tests(log: DataFrame) -> DataFrame:
    counts = _conversion_counts(funnels.step_conversion(log)).fillna(0, subset=["n_control", "n_test",
                                                                                  "k_control", "k_test"])
    return experiments.proportion_ztest(counts, alternative="less", alpha=ALPHA)


def proportion_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled z-test per conversion that control converts less than test."""
    return _proportion_tests(_experiment(spark, data_dir)).select(
        "base_event", "goal_event", "n_control", "n_test", "k_control", "k_test", "z", "p_value", "significant")


def _cohort_tests(log: DataFrame) -> DataFrame:
    counts = funnels.cohort_conversion_counts(log).where((F.col("n_control") > 0) & (F.col("n_test") > 0))
    return experiments.proportion_ztest(counts, alternative="less", alpha=ALPHA)


def cohort_ztests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per risk cohort, z-test of second-deposit conversion among first depositors."""
    return _cohort_tests(_experiment(spark, data_dir)).select(
        "risk_level", "n_control", "n_test", "k_control", "k_test",
        (F.col("k_control") / F.col("n_control")).alias("rate_control"),
        (F.col("k_test") / F.col("n_test")).alias("rate_test"), "z", "p_value")


# Revenue metrics and tests.

def user_deposit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total deposits per arm and user, 0 for users who never deposit."""
    return revenue.user_totals(_experiment(spark, data_dir), by=["group"]) \
        .select(F.col("group").alias("arm"), "user_id", "total")


def arpu_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per user in each arm."""
    return revenue.arpu(_experiment(spark, data_dir))


def arppu_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per paying user in each arm."""
    return revenue.arppu(_experiment(spark, data_dir))


def _totals_test(totals: DataFrame, welch: bool = False) -> DataFrame:
    moments = experiments.sample_moments(totals, "total", "group", CONTROL, TREATMENT)
    test = experiments.welch_ttest if welch else experiments.student_ttest
    return test(moments, alternative="less", alpha=ALPHA)


def _arpu_test(log: DataFrame, welch: bool = False) -> DataFrame:
    return _totals_test(revenue.user_totals(log, by=["group"]), welch)


def _arppu_test(log: DataFrame) -> DataFrame:
    return _totals_test(revenue.payer_totals(log))


_TEST_COLUMNS = ("n_a", "n_b", "mean_a", "mean_b", "t", "df", "p_value", "significant")


def arpu_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled t-test that control ARPU is below test ARPU."""
    return _arpu_test(_experiment(spark, data_dir)).select(*_TEST_COLUMNS)


def arppu_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled t-test that control ARPPU is below test ARPPU."""
    return _arppu_test(_experiment(spark, data_dir)).select(*_TEST_COLUMNS)


def arpu_welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unequal-variance variant of the ARPU test."""
    return _arpu_test(_experiment(spark, data_dir), welch=True).select("n_a", "n_b", "t", "df", "p_value",
                                                                       "significant")


def cumulative_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARPU to date per arm for every observed event date."""
    return revenue.cumulative_arpu(_experiment(spark, data_dir))


def cumulative_pvalue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ARPU t-test recomputed on data to date, for every observed event date."""
    return revenue.cumulative_ttest(_experiment(spark, data_dir))


def cumulative_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both step conversions per arm on data to date, for every observed event date."""
    return funnels.cumulative_conversion(_experiment(spark, data_dir))


def cumulative_proportion_pvalue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The z-test of both step conversions recomputed on data to date, for every observed event date."""
    def of(arm: str, column: str, name: str):
        return F.coalesce(F.max(F.when(F.col("arm") == F.lit(arm), F.col(column))), F.lit(0)).alias(name)

    counts = cumulative_conversion(spark, data_dir).groupBy("event_date", "base_event", "goal_event").agg(
        of(CONTROL, "base_users", "n_control"), of(TREATMENT, "base_users", "n_test"),
        of(CONTROL, "converted", "k_control"), of(TREATMENT, "converted", "k_test"))
    return experiments.proportion_ztest(counts, alternative="less").drop("significant")


def daily_arm_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users, payers and deposit revenue per enrolment date and arm."""
    return funnels.daily_arm_activity(_experiment(spark, data_dir))


# Metric names of the two step conversions.
CONVERSION_METRICS = {
    ("registration", "first_deposit"): "registration_to_first_deposit",
    ("first_deposit", "second_deposit"): "first_to_second_deposit",
}


def _conversion_metric():
    expr = None
    for (base, goal), name in CONVERSION_METRICS.items():
        cond = (F.col("base_event") == F.lit(base)) & (F.col("goal_event") == F.lit(goal))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _metric_values(log: DataFrame) -> DataFrame:
    arpu = revenue.arpu(log).select(F.lit("arpu").alias("metric"), "arm", F.col("arpu").alias("value"))
    arppu = revenue.arppu(log).select(F.lit("arppu").alias("metric"), "arm", F.col("arppu").alias("value"))
    conv = funnels.step_conversion(log).select(_conversion_metric().alias("metric"), "arm",
                                               F.col("rate").alias("value"))
    # one row without an arm keeps a metric that no user qualifies for
    names = log.sparkSession.createDataFrame(
        [(name, None, None) for name in ("arpu", "arppu", *CONVERSION_METRICS.values())],
        "metric string, arm string, value double")
    return names.unionByName(arpu).unionByName(arppu).unionByName(conv)


def metric_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute and relative lift of test over control for ARPU, ARPPU and both conversions."""
    return experiments.metric_lift(_metric_values(_experiment(spark, data_dir)), control=CONTROL, treatment=TREATMENT)


def scorecard_frame(log: DataFrame) -> DataFrame:
    """Value per arm, lift, p-value and verdict of the four metrics, with the split check."""
    lift = experiments.metric_lift(_metric_values(log), control=CONTROL, treatment=TREATMENT)
    p_arpu = _arpu_test(log).select(F.lit("arpu").alias("metric"), "p_value")
    p_arppu = _arppu_test(log).select(F.lit("arppu").alias("metric"), "p_value")
    p_conv = _proportion_tests(log).select(_conversion_metric().alias("metric"), "p_value")
    pvalues = p_arpu.unionByName(p_arppu).unionByName(p_conv)
    split_ok = single_row(experiments.sample_ratio_ztest(log).select(
        (F.col("p_value") >= F.lit(ALPHA)).alias("split_ok")))["split_ok"]
    return lift.join(pvalues, "metric", "left").select(
        "metric", "control", "test", "abs_lift", "rel_lift_pct", "p_value",
        (F.col("p_value") < F.lit(ALPHA)).alias("significant"), F.lit(split_ok).cast("boolean").alias("split_ok"))


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the experiment log, then build and store the scorecard.

    The validation report is stored first; a failed split is flagged on every scorecard row and
    does not stop the report.
    """
    store(spark, experiments.experiment_log_checks(_log(spark, data_dir)), "experiment_log_checks")
    # the metrics and tests read these columns many times
    log = store(spark, _experiment(spark, data_dir).select("group", "user_id", "event_name", "amount"), "experiment_log")
    return store(spark, scorecard_frame(log), "experiment_scorecard")


def corrected_experiment_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment's p-values, for all metrics and risk cohorts, corrected for their number."""
    log = store(spark, _experiment(spark, data_dir).select("group", "user_id", "event_name", "amount", "risk_level"),
                "experiment_log")
    metrics = scorecard_frame(log).select(F.col("metric").alias("test"), "p_value")
    cohorts = _cohort_tests(log).select(F.concat(F.lit("second_deposit_"), "risk_level").alias("test"), "p_value")
    return experiments.holm_correction(metrics.unionByName(cohorts), alpha=ALPHA)


def arpu_sequential_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ARPU difference on every date, by a test that stays valid however often the team looks."""
    return revenue.sequential_test(_experiment(spark, data_dir), control=CONTROL, treatment=TREATMENT, alpha=ALPHA)


def segment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment's effect on ARPU in each country and on each platform, and whether it differs between them."""
    return experiments.segment_effects(_experiment(spark, data_dir), ("country_code", "platform"), control=CONTROL, treatment=TREATMENT)


# Payer quantiles and the bootstrap.

def _positive_payer_totals(log: DataFrame) -> DataFrame:
    paid = log.where(F.col("amount") > 0)
    return revenue.user_totals(paid, by=["group"]).select(F.col("group").alias("arm"), "user_id", "total")


def payer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of total deposits per paying user in each arm."""
    totals = _positive_payer_totals(_experiment(spark, data_dir))
    q = exact_quantiles(totals, "total", [0.25, 0.5, 0.75], by=["arm"], names=["q25", "q50", "q75"])
    return q.select("arm", F.col("n").alias("payers"), "q25", "q50", "q75")


def bootstrap_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """1000 bootstrap replicates of the test-minus-control payer-total quartiles."""
    totals = _positive_payer_totals(_experiment(spark, data_dir))
    return bootstrap.bootstrap_replicates(totals, replicates=1000, seed=42, control=CONTROL, treatment=TREATMENT)


def bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% bootstrap intervals of the quartile differences and whether they exclude zero."""
    totals = _positive_payer_totals(_experiment(spark, data_dir))
    reps = bootstrap.bootstrap_replicates(totals, replicates=1000, seed=42, control=CONTROL, treatment=TREATMENT)
    reps = store(spark, reps, "bootstrap_replicates")
    observed = bootstrap.observed_differences(totals, control=CONTROL, treatment=TREATMENT)
    return bootstrap.bootstrap_interval(reps, observed, level=0.95)
