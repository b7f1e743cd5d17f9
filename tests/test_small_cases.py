"""Small hand-made inputs with known answers, including NULLs, ties and empty groups."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions import expressions as X
from quarry.functions import stats as S
from quarry.operators import distributions, experiments, funnels, market, quality, revenue
from quarry.operators.quantiles import exact_quantiles, refine_brackets

D = dt.date


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def values(spark, xs, name="x", dtype="double"):
    return spark.createDataFrame([(x,) for x in xs], f"{name} {dtype}")


def test_discrete_and_interpolated_percentiles(spark):
    df = values(spark, [float(i) for i in range(1, 101)])
    r = one(exact_quantiles(df, "x", [0.99], kind="disc", names=["p"]))
    assert r.p == 99.0
    r = one(exact_quantiles(df, "x", [0.99], kind="cont", names=["p"]))
    assert r.p == pytest.approx(99.01)


def test_discrete_percentile_uses_exact_share(spark):
    # 7 of 1..100 is the smallest value whose share reaches 0.07 exactly.
    df = values(spark, [float(i) for i in range(1, 101)])
    assert one(exact_quantiles(df, "x", [0.07], kind="disc", names=["p"])).p == 7.0


def test_sketch_path_and_fallback_are_exact(spark):
    df = spark.range(0, 50_000).select((F.col("id") % 3).alias("g"),
                                        (F.pmod(F.xxhash64("id"), F.lit(997)) / 7.0).alias("x"))
    probs = [0.0, 0.01, 0.5, 0.99, 1.0]
    expected = {r.g: r for r in df.groupBy("g").agg(
        *[F.percentile("x", p).alias(f"q{i}") for i, p in enumerate(probs)]).collect()}
    for accuracy in (20_000, 20):
        got = exact_quantiles(df, "x", probs, by=["g"], accuracy=accuracy, small_group_rows=0).collect()
        for r in got:
            for i in range(len(probs)):
                assert r[f"q{i}"] == pytest.approx(expected[r.g][f"q{i}"], rel=1e-12)


def test_refined_brackets_are_exact(spark):
    # Groups of thousands of rows with few ties, sketched coarsely so that refinement has work to do.
    df = spark.range(0, 60_000).select((F.col("id") % 4).alias("g"),
                                        (F.pmod(F.xxhash64("id"), F.lit(100_003)) / 3.0).alias("x"))
    probs = [0.01, 0.25, 0.5, 0.99]
    rows = df.toPandas()
    for kind in ("disc", "cont"):
        got = exact_quantiles(df, "x", probs, by=["g"], kind=kind, accuracy=50, small_group_rows=100,
                              refine_rows=1000).toPandas().set_index("g")
        for g, grp in rows.groupby("g"):
            xs = np.sort(grp["x"].to_numpy())
            for i, p in enumerate(probs):
                want = xs[max(int(np.ceil(p * len(xs))), 1) - 1] if kind == "disc" else np.percentile(xs, p * 100)
                assert got.loc[g, f"q{i}"] == pytest.approx(want, abs=1e-9)


def test_refinement_narrows_a_bracket_around_its_rank(spark):
    data = spark.range(0, 200_000).select(F.lit(0).alias("g"), F.col("id").cast("double").alias("_x"),
                                          F.lit(1).cast("long").alias("_w"))
    targets = spark.createDataFrame([(0, 200_000, 0, 100_000, 100_000, 0.0, 90_000.0, 110_000.0)],
                                    "g int, _n long, _q int, _k1 long, _k2 long, _frac double, _lo double, _hi double")
    r = one(refine_brackets(data, targets, ["g"], min_rows=1000, accuracy=10_000))
    assert r._lo <= 99_999.0 <= r._hi
    assert r._hi - r._lo < 200


def test_null_group_is_its_own_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), (1, 10.0)], "g long, x double")
    got = {r.g: r.q0 for r in exact_quantiles(df, "x", [0.5], by=["g"]).collect()}
    assert got == {None: 2.0, 1: 10.0}


def test_trim_strict_bounds_and_upper_quantile(spark):
    df = values(spark, [float(i) for i in range(1, 101)] + [None])
    kept = quality.trim_percentile_bounds(df, [quality.TrimRule("x", upper=0.99, keep_null=True)])
    xs = [r.x for r in kept.collect()]
    assert sorted(x for x in xs if x is not None) == [float(i) for i in range(1, 99)] and None in xs
    dropped_null = quality.trim_percentile_bounds(df, [quality.TrimRule("x", upper=0.99, keep_null=False)])
    assert None not in [r.x for r in dropped_null.collect()]
    kept = [r.x for r in quality.trim_upper_quantile(df, "x", 0.99).collect()]
    assert sorted(x for x in kept if x is not None) == [float(i) for i in range(1, 100)] and None in kept


def test_describe_quartiles(spark):
    r = one(distributions.describe(values(spark, [1.0, 2.0, 3.0, 4.0]), "x", names=["q25", "q50", "q75"]))
    assert (r.q25, r.q50) == (1.75, 2.5)
    empty = one(distributions.describe(values(spark, [None]), "x"))
    assert empty.n == 0 and empty.mean is None


def test_duplicate_report_treats_nulls_as_equal(spark):
    df = values(spark, [1, 1, 1, None, None], "k", "long")
    r = one(quality.duplicate_report(df, {"k": ["k"]}))
    assert (r.surplus_rows, r.rows_in_duplicated_groups) == (3, 5)


def test_dedup_keeps_first_in_export_order(spark):
    df = spark.createDataFrame([(0, "A", 7, 1.0), (1, "B", 7, 2.0)], "row_no long, city string, puid long, hours double")
    assert [tuple(r) for r in quality.dedup_keep_first(df, ["puid"], "row_no").collect()] == [(0, "A", 7, 1.0)]


def test_fences_outliers_and_whiskers(spark):
    df = values(spark, [1.0, 2.0, 3.0, 4.0, 100.0])
    r = one(distributions.iqr_outliers(df, "x"))
    assert (r.low, r.high, r.outliers, r.share_pct) == (1.0, 7.0, 1, 20.0)
    b = one(distributions.box_stats(df, "x"))
    assert (b.lower_whisker, b.upper_whisker, b.below, b.above) == (1.0, 4.0, 0, 1)


def test_histogram_bins_and_constant_column(spark):
    df = values(spark, [float(i) for i in range(0, 11)] + [None])
    rows = sorted(distributions.histogram(df, "x", 5).collect(), key=lambda r: r.bin)
    assert [r.rows for r in rows] == [2, 2, 2, 2, 3]
    assert rows[0].lo == 0.0 and rows[-1].hi == 10.0
    const = sorted(distributions.histogram(values(spark, [5.0, 5.0]), "x", 3).collect(), key=lambda r: r.bin)
    assert [(r.lo, r.hi, r.rows) for r in const] == [(5.0, 5.0, 2), (5.0, 5.0, 0), (5.0, 5.0, 0)]


def test_kde_integrates_to_about_one(spark):
    import numpy as np
    xs = [float(v) for v in np.random.default_rng(3).normal(10, 2, 400)]
    rows = sorted(distributions.kde_curve(values(spark, xs), "x", points=200).collect(), key=lambda r: r.point)
    grid = np.array([r.x for r in rows])
    dens = np.array([r.density for r in rows])
    assert np.trapezoid(dens, grid) == pytest.approx(1.0, abs=0.05)
    assert distributions.kde_curve(values(spark, [1.0]), "x").count() == 0


def test_band_labels(spark):
    df = values(spark, [None, 0.0, 30.0, 30.5, 31.0, 180.0, 181.0], "d")
    out = [r.b for r in df.select(X.bucket_ranges("d", market.EXPOSURE_BANDS, "active", "longer").alias("b")).collect()]
    assert out == ["active", "longer", "до месяца", "longer", "до трех месяцев", "до полугода", "longer"]


def test_integer_percent_truncates(spark):
    r = one(spark.range(1).select(X.integer_percent(F.lit(2), F.lit(3)).alias("p"), X.integer_percent(F.lit(1), F.lit(0)).alias("z")))
    assert (r.p, r.z) == (66, None)


def _listings(spark, rows):
    schema = ("id long, city string, type string, region string, band string, first_day_exposition date, "
              "days_exposition double, last_price double, price_per_m2 double, total_area double")
    return spark.createDataFrame(rows, schema)


def test_seasonality_needs_both_kinds_of_event(spark):
    one_listing = _listings(spark, [(1, "X", "город", "ЛенОбл", "до месяца", D(2018, 12, 20), 30.0, 1.0, 1.0, 1.0)])
    assert market.monthly_seasonality(one_listing).count() == 0
    two = _listings(spark, [(1, "X", "город", "ЛенОбл", "до месяца", D(2018, 12, 20), 30.0, 1.0, 1.0, 1.0),
                            (2, "X", "город", "ЛенОбл", "до месяца", D(2018, 1, 5), 400.0, 1.0, 1.0, 1.0)])
    rows = {r.month: r for r in market.monthly_seasonality(two).collect()}
    assert set(rows) == {1} and rows[1].published == 1 and rows[1].removed == 1 and rows[1].month_name == "Январь"


def test_ranking_thresholds(spark):
    rows = []
    rows += [(i, "A", "город", "ЛенОбл", "x", D(2018, 1, 1), None, 1.0, 1.0, 1.0) for i in range(49)]
    rows += [(100 + i, "B", "город", "ЛенОбл", "x", D(2018, 1, 1), 10.0 if i == 0 else None, 1.0, 1.0, 1.0) for i in range(50)]
    rows += [(200 + i, "C", "город", "ЛенОбл", "x", D(2018, 1, 1), None, 1.0, 1.0, 1.0) for i in range(50)]
    ranked = market.location_ranking(_listings(spark, rows)).collect()
    assert [r.city for r in ranked] == ["B"]


def _log(spark, rows):
    schema = ("user_id string, group string, event_name string, event_ts timestamp_ntz, amount double, "
              "risk_level string")
    return spark.createDataFrame(rows, schema)


T0 = dt.datetime(2025, 6, 9, 12, 0)


def test_first_touch_skips_null_attribute(spark):
    log = _log(spark, [("u", "control", "asset_purchase", T0, None, None),
                       ("u", "control", "asset_purchase", T0 + dt.timedelta(hours=1), None, "high")])
    assert [r.risk_level for r in funnels.first_touch_conversion(log).collect()] == ["high"]


def test_funnel_absent_step_and_rates(spark):
    steps = ("s1", "s2", "s3")
    rows = [(f"u{i}", "a", "s1", T0, None, None) for i in range(2)] + [(f"u{i}", "a", "s2", T0, None, None) for i in range(3)]
    out = sorted(funnels.funnel(_log(spark, rows), spark, steps=steps).collect(), key=lambda r: r.step_no)
    assert [(r.users, r.pct_of_first) for r in out] == [(2, 100.0), (3, 150.0), (None, None)]
    arm = sorted(funnels.funnel_by_arm(_log(spark, rows), spark, steps=steps).collect(), key=lambda r: r.step_no)
    assert [(r.users, r.pct_of_first) for r in arm] == [(2, 100.0), (3, 150.0), (0, 0.0)]


def test_arpu_and_arppu(spark):
    log = _log(spark, [("a", "control", "first_deposit", T0, 10.0, None), ("a", "control", "second_deposit", T0, 20.0, None),
                       ("b", "control", "first_deposit", T0, None, None), ("c", "control", "app_open", T0, None, None)])
    assert one(revenue.arpu(log)).arpu == 10.0
    two = _log(spark, [("a", "control", "first_deposit", T0, 10.0, None), ("a", "control", "second_deposit", T0, 20.0, None),
                       ("b", "control", "app_open", T0, None, None)])
    assert one(revenue.arpu(two)).arpu == 15.0
    assert one(revenue.arppu(two)).arppu == 30.0


def test_cohorts_overlap_but_first_touch_does_not(spark):
    log = _log(spark, [("u", "control", "asset_purchase", T0, None, "low"),
                       ("u", "control", "asset_purchase", T0 + dt.timedelta(hours=1), None, "high"),
                       ("u", "control", "install / open_web", T0, None, None)])
    cohorts = {r.risk_level: r.first_step_users for r in funnels.funnel_by_cohort(log).collect()}
    assert cohorts == {"low": 1, "medium": 0, "high": 1}
    assert [r.risk_level for r in funnels.first_touch_conversion(log).collect()] == ["low"]


def test_cumulative_arpu_carries_a_quiet_arm(spark):
    d2 = T0 + dt.timedelta(days=1)
    log = _log(spark, [("a", "control", "first_deposit", T0, 10.0, None),
                       ("b", "test", "first_deposit", T0, 4.0, None), ("b", "test", "second_deposit", d2, 6.0, None)])
    rows = {(r.event_date, r.arm): r.arpu for r in revenue.cumulative_arpu(log).collect()}
    assert rows[(d2.date(), "control")] == rows[(T0.date(), "control")] == 10.0
    assert rows[(d2.date(), "test")] == 10.0


def test_sample_ratio_tests(spark):
    rows = [(f"u{i}", "control" if i < 60 else "test", "x", T0, None, None) for i in range(100)]
    z = one(experiments.sample_ratio_ztest(_log(spark, rows)))
    assert z.z == pytest.approx(2.041241, abs=1e-6) and z.p_value == pytest.approx(0.041227, abs=1e-6)
    c = one(experiments.sample_ratio_chisq(_log(spark, rows)))
    assert c.chi2 == pytest.approx(4.0) and c.p_value == pytest.approx(0.045500, abs=1e-6)


def _samples(spark, a, b):
    return spark.createDataFrame([("a", float(v)) for v in a] + [("b", float(v)) for v in b], "g string, v double")


def test_welch_and_student(spark):
    m = experiments.sample_moments(_samples(spark, range(1, 6), range(2, 13, 2)), "v", "g", "a", "b")
    w = one(experiments.welch_ttest(m, "less"))
    assert (w.t, w.df, w.p_value) == pytest.approx((-2.376354, 6.972256, 0.024642), abs=1e-6)
    s = one(experiments.student_ttest(m, "less"))
    assert (s.t, s.df, s.p_value) == pytest.approx((-2.215647, 9.0, 0.026973), abs=1e-6)
    assert s.significant is True


def test_undefined_tests_are_null(spark):
    m = experiments.sample_moments(_samples(spark, [1.0, 2.0], []), "v", "g", "a", "b")
    assert one(experiments.welch_ttest(m, "less")).p_value is None
    assert one(experiments.student_ttest(m, "less")).significant is None
    flat = experiments.sample_moments(_samples(spark, [1.0, 1.0], [1.0, 1.0]), "v", "g", "a", "b")
    assert one(experiments.student_ttest(flat, "less")).t is None
    counts = spark.createDataFrame([(0, 10, 0, 5)], "n_control long, n_test long, k_control long, k_test long")
    assert one(experiments.proportion_ztest(counts, "less")).z is None


def test_swapping_samples_negates_t(spark):
    df = _samples(spark, [1.0, 4.0, 2.0, 8.0], [3.0, 9.0, 5.0])
    ab = one(experiments.student_ttest(experiments.sample_moments(df, "v", "g", "a", "b"), "two-sided"))
    ba = one(experiments.student_ttest(experiments.sample_moments(df, "v", "g", "b", "a"), "two-sided"))
    assert ab.t == pytest.approx(-ba.t) and ab.p_value == pytest.approx(ba.p_value)


def test_proportion_ztest_and_adequacy(spark):
    counts = spark.createDataFrame([(100, 100, 30, 45)], "n_control long, n_test long, k_control long, k_test long")
    r = one(experiments.proportion_ztest(counts, "less"))
    assert r.z == pytest.approx(-2.190890, abs=1e-6) and r.p_value == pytest.approx(0.014230, abs=1e-6)
    conv = spark.createDataFrame([("a", "b", "x", 100, 10), ("a", "b", "y", 100, 11)],
                                 "base_event string, goal_event string, arm string, base_users long, converted long")
    assert [r.adequate for r in funnels.proportion_adequacy(conv).orderBy("arm").collect()] == [False, True]


def test_t_and_normal_tails(spark):
    r = one(spark.range(1).select(S.t_sf(F.lit(1.0), F.lit(1.0)).alias("a"),
                                  S.t_sf(F.lit(2.228138852), F.lit(10.0)).alias("b"),
                                  S.normal_sf(F.lit(1.959963985)).alias("c"),
                                  S.chi2_sf_1df(F.lit(3.841458821)).alias("d")))
    assert (r.a, r.b, r.c, r.d) == pytest.approx((0.25, 0.025, 0.025, 0.05), abs=1e-8)


def test_metric_lift_by_label(spark):
    vals = spark.createDataFrame([("m", "test", 12.0), ("m", "control", 10.0), ("z", "control", 0.0), ("z", "test", 1.0)],
                                 "metric string, arm string, value double")
    got = {r.metric: r for r in experiments.metric_lift(vals).collect()}
    assert got["m"].abs_lift == 2.0 and got["m"].rel_lift_pct == pytest.approx(20.0)
    assert got["z"].rel_lift_pct is None


def test_quantiles_stay_exact_without_broadcast(spark, monkeypatch):
    import quarry.operators.quantiles as Q

    monkeypatch.setattr(Q, "BROADCAST_MAX_ROWS", 1)
    df = spark.range(0, 5_000).select((F.col("id") % 7).alias("g"), (F.col("id") * 13 % 1009).cast("double").alias("x"))
    probs = [0.1, 0.5, 0.9]
    expected = {r.g: r for r in df.groupBy("g").agg(
        *[F.percentile("x", p).alias(f"q{i}") for i, p in enumerate(probs)]).collect()}
    for r in exact_quantiles(df, "x", probs, by=["g"]).collect():
        for i in range(len(probs)):
            assert r[f"q{i}"] == pytest.approx(expected[r.g][f"q{i}"], rel=1e-12)


def test_broadcast_only_below_the_row_bound(spark):
    from quarry.session import broadcast_if_small

    # Spark's own size-based broadcast is turned off so that only the explicit mark is seen.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    stats = spark.range(0, 50).select((F.col("id") % 10).alias("k"), F.col("id").alias("v"))
    rows = spark.range(0, 1000).select((F.col("id") % 10).alias("k"))
    small = rows.join(broadcast_if_small(stats, max_rows=100), "k")
    large = rows.join(broadcast_if_small(stats, max_rows=10), "k")
    try:
        small_plan = small._jdf.queryExecution().executedPlan().toString()
        large_plan = large._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastExchange" in small_plan
    assert "BroadcastExchange" not in large_plan
    assert small.count() == large.count() == 5000


def test_domain_report_counts_nulls_repeats_and_an_empty_table(spark):
    at = [dt.datetime(2025, 1, day) for day in range(1, 7)]
    log = spark.createDataFrame([
        ("u1", "RU", "web", at[1]), ("u1", "RU", "web", at[1]), ("u1", None, "web", at[4]), ("u2", "RU", "", at[2]),
        (None, "RU", "app", at[5]), (None, None, "app", None),
    ], "user string, country string, platform string, ts timestamp_ntz")

    def report(df):
        return {tuple(r) for r in quality.domain_report(df, ["country", "platform"], "user", "ts", "all").collect()}

    assert report(log) == {
        ("country", "RU", 4, 2, at[1], at[5]), ("country", None, 2, 1, at[4], at[4]),
        ("platform", "web", 3, 1, at[1], at[4]), ("platform", "", 1, 1, at[2], at[2]),
        ("platform", "app", 2, 0, at[5], at[5]), ("all", None, 6, 2, at[1], at[5]),
    }
    assert report(log.limit(0)) == {("all", None, 0, 0, None, None)}


def test_domain_report_keeps_the_overall_row_apart_from_a_column_of_that_name(spark):
    log = spark.createDataFrame([("u1", 1), ("u1", 2), (None, 3)], "user string, ts int")
    report = quality.domain_report(log, ["user"], "user", "ts", overall_label="user")
    assert sorted(map(tuple, report.collect()), key=str) == [
        ("user", "u1", 2, 1, 1, 2), ("user", None, 1, 0, 3, 3), ("user", None, 3, 1, 1, 3)]
    assert quality.domain_report(log, ["user"], "user", "ts").count() == 2
