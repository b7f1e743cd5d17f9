"""Correction for several tests, the sequential test and effects by segment, on figures worked out by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quarry.operators import experiments, revenue
from quarry.plans import experiment
from quarry.sources.tables import read_table


def test_holm_correction_by_hand(spark):
    tests = spark.createDataFrame([("a", 0.01), ("b", 0.04), ("c", 0.03), ("d", None), ("e", 0.03), ("f", 0.9)],
                                  "test string, p_value double")
    got = {r["test"]: (r["corrected_p"], r["significant"]) for r in experiments.holm_correction(tests).collect()}
    # five p-values: 5 x 0.01, then 4 x 0.03 for both of 0.03, 2 x 0.04 is less than that, and 0.9
    assert {k: v and round(v, 12) for k, (v, _) in got.items()} == {"a": 0.05, "b": 0.12, "c": 0.12, "d": None, "e": 0.12, "f": 0.9}
    assert got["d"][1] is None and not any(s for _, s in got.values())


def test_corrected_tests_are_those_of_the_reports(spark, sf001):
    got = {r["test"]: r for r in experiment.corrected_experiment_tests(spark, sf001).collect()}
    want = {r["metric"]: r["p_value"] for r in experiment.experiment_scorecard(spark, sf001).collect()}
    want |= {f"second_deposit_{r['risk_level']}": r["p_value"] for r in experiment.cohort_ztests(spark, sf001).collect()}
    assert {test: row["p_value"] for test, row in got.items()} == pytest.approx(want)
    known = sorted(p for p in want.values() if p is not None)
    for row in got.values():
        if row["p_value"] is not None:
            before = [min(1.0, (len(known) - i) * p) for i, p in enumerate(known) if p <= row["p_value"]]
            assert row["corrected_p"] == pytest.approx(max(before)) and row["significant"] == (max(before) < 0.05)


def test_sequential_p_value_never_rises(spark, sf001):
    rows = sorted(experiment.arpu_sequential_test(spark, sf001).collect())
    values = [row["p_value"] for row in rows]
    assert values == sorted(values, reverse=True) and values[0] == 1.0 and rows[0]["n_control"] == 0


def test_segment_effects_equal_numpy(spark, sf001):
    log = read_table(spark, sf001, "experiment_events").toPandas()
    log = log[log["ab_test"] == experiment.EXPERIMENT]
    got = experiment.segment_effects(spark, sf001).toPandas()
    assert len(got) == log["country_code"].nunique() + log["platform"].nunique()
    for dimension, rows in got.groupby("dimension"):
        diffs, errors = [], []
        for row in rows.itertuples():
            own = log[log[dimension] == row.value]
            arms = [own[own["group"] == arm].groupby("user_id")["amount"].sum() for arm in ("control", "test")]
            assert (row.users_control, row.users_test) == tuple(map(len, arms))
            diffs.append(arms[1].mean() - arms[0].mean())
            errors.append(math.sqrt(sum(a.var(ddof=1) / len(a) for a in arms)))
            assert row.diff == pytest.approx(diffs[-1]) and row.std_error == pytest.approx(errors[-1])
        weights = 1 / np.array(errors) ** 2
        q = float((weights * (diffs - np.average(diffs, weights=weights)) ** 2).sum())
        # the chi-square tail has a closed form for 1 and for 3 degrees of freedom
        tail = math.erfc(math.sqrt(q / 2)) + (math.sqrt(2 * q / math.pi) * math.exp(-q / 2) if len(rows) == 4 else 0.0)
        assert rows["same_effect_p"].to_numpy() == pytest.approx(tail)


def test_segments_of_one_arm_have_no_effect(spark):
    log = spark.createDataFrame([("control", "u", 1.0, "BR"), ("control", "v", None, "BR")], "`group` string, user_id string, amount double, c string")
    row = experiments.segment_effects(log, ["c"]).first()
    assert (row["users_test"], row["arpu_control"], row["arpu_test"], row["diff"], row["same_effect_p"]) == (0, 0.5, None, None, None)
    assert revenue.user_totals(log, by=["group"]).count() == 2
