"""Experiment analysis: arm sizes and overlap, sample-ratio checks, two-sample t-tests, proportion
z-tests and lifts.

Every test reduces the full table to counts and moments in one aggregation, then evaluates the
statistic and its tail probability as column expressions on that one row. Samples are chosen by
arm label, never by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.stats import chi2_sf, chi2_sf_1df, normal_cdf, normal_sf, t_cdf, t_sf


def arm_sizes(log: DataFrame, experiment: str = "ab_test", arm: str = "group", user: str = "user_id") -> DataFrame:
    """Distinct users per experiment and arm; a user in two arms counts in each."""
    return log.groupBy(experiment, arm).agg(F.count_distinct(user).alias("users")) \
        .select(experiment, F.col(arm).alias("arm"), "users")


def arm_overlap(log: DataFrame, experiment: str = "ab_test", arm: str = "group", user: str = "user_id") -> DataFrame:
    """Users seen in more than one arm of the same experiment, with their arm and row counts."""
    per_user = log.groupBy(experiment, user).agg(F.count_distinct(arm).alias("arms"),
                                                 F.count(F.lit(1)).alias("rows"))
    return per_user.where(F.col("arms") > 1)


def _two_arm_counts(log: DataFrame, arm: str, user: str, control: str, treatment: str) -> DataFrame:
    return log.agg(
        F.count_distinct(user).alias("n"),
        F.count_distinct(F.when(F.col(arm) == F.lit(control), F.col(user))).alias("control"),
        F.count_distinct(F.when(F.col(arm) == F.lit(treatment), F.col(user))).alias("test"),
    )


def sample_ratio_ztest(log: DataFrame, arm: str = "group", user: str = "user_id", control: str = "control",
                       expected: float = 0.5) -> DataFrame:
    """Two-sided one-sample z-test that the control arm holds ``expected`` of all distinct users.

    The variance uses the observed share. ``z`` and ``p_value`` are NULL when the share is 0 or 1.
    """
    counts = log.agg(F.count_distinct(user).alias("n"),
                     F.count_distinct(F.when(F.col(arm) == F.lit(control), F.col(user))).alias("control"))
    share = F.try_divide(F.col("control").cast("double"), F.col("n").cast("double"))
    z = F.when((F.col("share") > 0) & (F.col("share") < 1),
               (F.col("share") - F.lit(expected))
               / F.sqrt(F.col("share") * (F.lit(1.0) - F.col("share")) / F.col("n")))
    return counts.withColumn("share", share).withColumn("z", z).select(
        "n", "control", "share", "z", (F.lit(2.0) * normal_sf(F.abs(F.col("z")))).alias("p_value"))


def sample_ratio_chisq(log: DataFrame, arm: str = "group", user: str = "user_id", control: str = "control",
                       treatment: str = "test") -> DataFrame:
    """Chi-square goodness-of-fit of the two arms' distinct users against an equal split (1 df)."""
    counts = log.agg(
        F.count_distinct(F.when(F.col(arm) == F.lit(control), F.col(user))).alias("control"),
        F.count_distinct(F.when(F.col(arm) == F.lit(treatment), F.col(user))).alias("test"),
    )
    e = (F.col("control") + F.col("test")).cast("double") / F.lit(2.0)
    chi2 = F.when(e > 0, (F.pow(F.col("control") - e, 2) + F.pow(F.col("test") - e, 2)) / e)
    return counts.withColumn("chi2", chi2).select("control", "test", "chi2", chi2_sf_1df("chi2").alias("p_value"))


def sample_moments(df: DataFrame, value: str, group: str, a: str, b: str) -> DataFrame:
    """One row of count, mean and sample variance of ``value`` for the rows of group ``a`` and ``b``."""
    out = []
    for tag, label in (("a", a), ("b", b)):
        v = F.when(F.col(group) == F.lit(label), F.col(value).cast("double"))
        out += [F.count(v).alias(f"n_{tag}"), F.avg(v).alias(f"mean_{tag}"), F.var_samp(v).alias(f"var_{tag}")]
    return df.agg(*out)


def _tail(stat: Column, dist_df: Column | None, alternative: str, normal: bool = False) -> Column:
    if alternative == "less":
        return normal_cdf(stat) if normal else t_cdf(stat, dist_df)
    if alternative == "greater":
        return normal_sf(stat) if normal else t_sf(stat, dist_df)
    if alternative == "two-sided":
        upper = normal_sf(F.abs(stat)) if normal else t_sf(F.abs(stat), dist_df)
        return F.least(F.lit(1.0), F.lit(2.0) * upper)
    raise ValueError("alternative must be 'less', 'greater' or 'two-sided'")


def student_ttest(moments: DataFrame, alternative: str, alpha: float = 0.05) -> DataFrame:
    """Pooled-variance two-sample t-test on a row from :func:`sample_moments`.

    ``df = n_a + n_b - 2``; ``t``, ``p_value`` and ``significant`` are NULL when ``df < 1`` or the
    standard error is 0 (or undefined).
    """
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    dof = na + nb - F.lit(2.0)
    va, vb = F.coalesce(F.col("var_a"), F.lit(0.0)), F.coalesce(F.col("var_b"), F.lit(0.0))
    pooled = ((na - 1) * va + (nb - 1) * vb) / dof
    se = F.sqrt(pooled * (F.lit(1.0) / na + F.lit(1.0) / nb))
    ok = (dof >= 1) & (na > 0) & (nb > 0) & (se > 0)
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / se)
    out = moments.withColumn("df", dof).withColumn("t", t)
    out = out.withColumn("p_value", F.when(F.col("t").isNotNull(), _tail(F.col("t"), F.col("df"), alternative)))
    return out.withColumn("significant", F.col("p_value") < F.lit(alpha))


def welch_ttest(moments: DataFrame, alternative: str, alpha: float = 0.05) -> DataFrame:
    """Unequal-variance (Welch) t-test on a row from :func:`sample_moments`.

    Statistic, Welch-Satterthwaite ``df``, ``p_value`` and ``significant`` are NULL when a sample
    has fewer than two rows or the standard error is 0.
    """
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    sa, sb = F.col("var_a") / na, F.col("var_b") / nb
    se2 = sa + sb
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & (se2 > 0)
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(se2))
    dof = F.when(ok, se2 * se2 / (sa * sa / (na - 1) + sb * sb / (nb - 1)))
    out = moments.withColumn("t", t).withColumn("df", dof)
    out = out.withColumn("p_value", F.when(F.col("t").isNotNull(), _tail(F.col("t"), F.col("df"), alternative)))
    return out.withColumn("significant", F.col("p_value") < F.lit(alpha))


def proportion_ztest(counts: DataFrame, alternative: str, alpha: float = 0.05) -> DataFrame:
    """Pooled two-sample z-test of proportions on columns ``n_control, n_test, k_control, k_test``.

    No continuity correction. ``z``, ``p_value`` and ``significant`` are NULL when an arm is empty
    or the pooled share is 0 or 1.
    """
    na, nb = F.col("n_control").cast("double"), F.col("n_test").cast("double")
    ka, kb = F.col("k_control").cast("double"), F.col("k_test").cast("double")
    p = F.try_divide(ka + kb, na + nb)
    ok = (na > 0) & (nb > 0) & (p > 0) & (p < 1)
    se = F.sqrt(p * (F.lit(1.0) - p) * (F.lit(1.0) / na + F.lit(1.0) / nb))
    z = F.when(ok, (ka / na - kb / nb) / se)
    out = counts.withColumn("z", z)
    out = out.withColumn("p_value", F.when(F.col("z").isNotNull(), _tail(F.col("z"), None, alternative, normal=True)))
    return out.withColumn("significant", F.col("p_value") < F.lit(alpha))


def holm_correction(tests: DataFrame, p_value: str = "p_value", alpha: float = 0.05) -> DataFrame:
    """``tests`` with ``corrected_p`` and ``significant``, by Holm's method for one family of tests.

    With m p-values, the i-th smallest is multiplied by m - i + 1, and none gets less than a smaller one. Tests
    without a p-value stay, uncorrected, and don't count. ``tests`` has one row per test, so one task orders them.
    """
    known = F.col(p_value).isNotNull()
    rising = Window.orderBy(F.col(p_value).asc_nulls_last())
    times = F.sum(known.cast("int")).over(Window.partitionBy()) - F.row_number().over(rising) + 1
    scaled = tests.withColumn("_scaled", F.when(known, F.least(F.lit(1.0), times * F.col(p_value))))
    # equal p-values are peers in this window and get the same result
    corrected = F.when(known, F.max("_scaled").over(rising.rangeBetween(Window.unboundedPreceding, 0)))
    return scaled.withColumn("corrected_p", corrected).withColumn("significant", F.col("corrected_p") < alpha).drop("_scaled")


def segment_effects(log: DataFrame, dimensions: Sequence[str], arm: str = "group", user: str = "user_id", amount: str = "amount",
                    control: str = "control", treatment: str = "test") -> DataFrame:
    """Effect on revenue per user in each segment, and whether a dimension's segments differ (Cochran's Q test).

    One row per dimension and value. A user seen with several values counts in each. ``same_effect_p`` is small if the
    effects of a dimension differ by more than chance; NULL with fewer than two usable segments.
    """
    each = log.select(arm, user, amount, F.inline(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value")) for name in dimensions])))
    # a first sum per user combines on the map side, so a very active user is no hot key
    totals = each.groupBy("dimension", "value", arm, user).agg(F.coalesce(F.sum(amount), F.lit(0.0)).alias("total"))
    columns = []
    for name, label in (("control", control), ("test", treatment)):
        total = F.when(F.col(arm) == F.lit(label), F.col("total"))
        columns += [F.count(total).alias(f"users_{name}"), F.avg(total).alias(f"arpu_{name}"), F.var_samp(total).alias(f"_v_{name}")]
    enough = (F.col("users_control") > 1) & (F.col("users_test") > 1)
    error = F.sqrt(F.col("_v_control") / F.col("users_control") + F.col("_v_test") / F.col("users_test"))
    found = totals.groupBy("dimension", "value").agg(*columns).withColumn(
        "diff", F.col("arpu_test") - F.col("arpu_control")).withColumn("std_error", F.when(enough, error))
    own = Window.partitionBy("dimension")
    weighted = found.withColumn("_w", F.when(F.col("std_error") > 0, 1 / (F.col("std_error") * F.col("std_error"))))
    mean = F.try_divide(F.sum(F.col("_w") * F.col("diff")).over(own), F.sum("_w").over(own))
    apart = weighted.withColumn("_apart", F.col("diff") - mean)
    q = F.sum(F.col("_w") * F.col("_apart") * F.col("_apart")).over(own)
    tested = apart.withColumn("_q", q).withColumn("_k", F.count("_w").over(own))
    return tested.withColumn("same_effect_p", F.when(F.col("_k") > 1, chi2_sf("_q", F.col("_k") - 1))).select(
        "dimension", "value", "users_control", "users_test", "arpu_control", "arpu_test", "diff", "std_error", "same_effect_p")


def metric_lift(values: DataFrame, metric: str = "metric", arm: str = "arm", value: str = "value",
                control: str = "control", treatment: str = "test") -> DataFrame:
    """Absolute and relative change of ``treatment`` against ``control`` per metric.

    ``values`` is long: one row per (metric, arm). ``rel_lift_pct`` is NULL when the control value
    is 0 or NULL; any result is NULL when an arm lacks the metric.
    """
    wide = values.groupBy(metric).agg(
        F.max(F.when(F.col(arm) == F.lit(control), F.col(value))).cast("double").alias("control"),
        F.max(F.when(F.col(arm) == F.lit(treatment), F.col(value))).cast("double").alias("test"),
    )
    diff = F.col("test") - F.col("control")
    return wide.select(
        F.col(metric).alias("metric"), "control", "test", diff.alias("abs_lift"),
        F.when(F.col("control") != 0, F.lit(100.0) * diff / F.col("control")).alias("rel_lift_pct"),
    )


def experiment_log_checks(log: DataFrame, experiment: str = "ab_test", arm: str = "group", user: str = "user_id",
                          time: str = "event_ts", control: str = "control", treatment: str = "test",
                          alpha: float = 0.05) -> DataFrame:
    """One validation row per experiment: duplicates, arm sizes, overlap, split test and coverage.

    A failed split is reported as ``split_ok = false``; it does not stop anything downstream.
    """
    distinct_rows = log.distinct().groupBy(experiment).agg(F.count(F.lit(1)).alias("_distinct_rows"))
    per_user = log.groupBy(experiment, user).agg(
        F.max(F.col(arm) == F.lit(control)).alias("_in_c"), F.max(F.col(arm) == F.lit(treatment)).alias("_in_t"))
    users = per_user.groupBy(experiment).agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("_in_c")).alias("control_users"),
        F.count_if(F.col("_in_t")).alias("test_users"),
        F.count_if(F.col("_in_c") & F.col("_in_t")).alias("overlap_users"))
    rows = log.groupBy(experiment).agg(F.count(F.lit(1)).alias("rows"), F.min(time).alias("first_event"),
                                       F.max(time).alias("last_event"))
    out = rows.join(distinct_rows, experiment).join(users, experiment)
    share = F.col("control_users").cast("double") / F.col("users").cast("double")
    z = F.when((share > 0) & (share < 1), (share - F.lit(0.5)) / F.sqrt(share * (F.lit(1.0) - share) / F.col("users")))
    out = out.withColumn("_z", z).withColumn("srm_p_value", F.lit(2.0) * normal_sf(F.abs(F.col("_z"))))
    return out.select(
        experiment, "rows", (F.col("rows") - F.col("_distinct_rows")).alias("surplus_rows"), "users",
        "control_users", "test_users", "overlap_users", "first_event", "last_event", "srm_p_value",
        (F.col("srm_p_value") >= F.lit(alpha)).alias("split_ok"),
    )


def long_values(df: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str = "metric",
                value: str = "value") -> DataFrame:
    """Stack ``columns`` into (name, value) rows next to ``keys``."""
    return df.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])))
