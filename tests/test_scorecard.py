"""The scorecard repeats, row by row, what the lift, test and split-check jobs report on their own."""

from __future__ import annotations

import math

import pytest

from quarry.plans import experiment

CONVERSIONS = {("registration", "first_deposit"): "registration_to_first_deposit",
               ("first_deposit", "second_deposit"): "first_to_second_deposit"}


def _same(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return a is None and b is None
    return a == pytest.approx(b, rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scorecard_matches_its_parts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    card = {r.metric: r for r in experiment.experiment_scorecard(spark, data_dir).collect()}
    lift = {r.metric: r for r in experiment.metric_lift(spark, data_dir).collect()}
    pvalues = {"arpu": experiment.arpu_ttest(spark, data_dir).collect()[0].p_value,
               "arppu": experiment.arppu_ttest(spark, data_dir).collect()[0].p_value}
    for r in experiment.proportion_ztest(spark, data_dir).collect():
        pvalues[CONVERSIONS[(r.base_event, r.goal_event)]] = r.p_value
    split = experiment.sample_ratio_ztest(spark, data_dir).collect()[0].p_value
    split_ok = None if split is None else split >= 0.05

    assert set(card) == set(lift) == {"arpu", "arppu", *CONVERSIONS.values()}
    for metric, row in card.items():
        for col in ("control", "test", "abs_lift", "rel_lift_pct"):
            assert _same(row[col], lift[metric][col]), (metric, col)
        assert _same(row.p_value, pvalues[metric]), metric
        assert row.significant == (None if row.p_value is None else row.p_value < 0.05)
        assert row.split_ok == split_ok
