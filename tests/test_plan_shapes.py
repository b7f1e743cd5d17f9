"""The jobs' physical plans stay in the JVM, push filters and projections to the scan, and never
collect rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from jobs import job

SOME_JOBS = ("exposure_segments", "arpu_ttest", "reading_city_ttest", "step_funnel", "daily_trip_mart",
             "cumulative_pvalue", "area_quantiles_by_place", "bootstrap_replicates", "cohort_ztests")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SOME_JOBS)
def test_no_python_udf_in_plan(spark, sf001, name):
    plan = _plan(job(name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_experiment_filter_and_projection_reach_the_scan(spark, sf001):
    plan = _plan(job("arpu_by_arm")(spark, sf001))
    assert "PushedFilters: [IsNotNull(ab_test), EqualTo(ab_test,onboarding_redesign_q2)]" in plan
    assert "ReadSchema: struct<user_id:string,amount:double,ab_test:string,group:string>" in plan


def test_lookups_are_broadcast(spark, sf001):
    plan = _plan(job("exposure_segments")(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_bootstrap_shuffles_users_but_no_draws(spark, sf001):
    from quarry.operators import bootstrap
    from quarry.plans import experiment

    totals = experiment._positive_payer_totals(experiment._experiment(spark, sf001))
    users = totals.count()
    ranks = bootstrap.resampled_ranks(totals.groupBy("arm").agg(F.count("*").alias("_n")), "arm", (0.25, 0.5, 0.75), 100, 42)
    assert ranks.count() == 100 * 2 * 3 < users * 100
    plan = _plan(bootstrap.bootstrap_replicates(totals, replicates=100))
    assert "Generate explode" not in plan and "sequence" not in plan  # nothing is multiplied by the replicates


def test_trim_bounds_reach_the_scan(spark, sf001):
    plan = _plan(job("listing_outlier_trim")(spark, sf001))
    assert "PushedFilters: [IsNotNull(total_area), LessThan(total_area," in plan
    assert "Or(IsNull(rooms),LessThan(rooms," in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("name", ["event_domain_report", "experiment_domain_report"])
def test_domain_report_does_not_shuffle_users_for_every_value(spark, sf001, name):
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", _plan(job(name)(spark, sf001)))
    assert any("user" in k for k in keys)
    assert not any("user" in k and "value" in k for k in keys)


@pytest.mark.parametrize("name", ["event_domain_report", "experiment_domain_report"])
def test_domain_report_shuffles_users_once_for_all_its_rows(spark, sf001, name):
    plan = _plan(job(name)(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning\(user_id", plan)) == 1
    assert plan.count("FileScan") == 2  # the users, and the rows with their times
