"""The test of months against a brute-force ranking."""

from __future__ import annotations

import math
import random

from quarry.operators.seasons import seasonal_price_test


def _h(values):
    """Kruskal-Wallis statistic of (month, value) pairs by its textbook formula."""
    n, ordered = len(values), sorted(v for _, v in values)
    rank = {v: (2 * ordered.index(v) + ordered.count(v) + 1) / 2 for v in set(ordered)}
    months = {m: [rank[v] for k, v in values if k == m] for m, _ in values}
    h = 12 / (n * (n + 1)) * sum(sum(r) ** 2 / len(r) for r in months.values()) - 3 * (n + 1)
    return h / (1 - sum(ordered.count(v) ** 3 - ordered.count(v) for v in rank) / (n ** 3 - n))


def test_months_are_compared_by_rank(spark):
    rng = random.Random(5)
    rows = [(float(rng.randint(1, 40) + 9 * (m == 7)), 50.0, True, m) for m in (2, 7, 11) for _ in range(50)]
    rows += [(None, 40.0, True, 3), (10.0, 30.0, False, 5), (12.0, None, False, 5)]
    events = spark.createDataFrame(rows, "price_per_m2 double, total_area double, _pub boolean, month int")
    got = {(r["side"], r["measure"]): r for r in seasonal_price_test(events).collect()}
    price = got["published", "price_per_m2"]
    expected = _h([(m, p) for p, _, pub, m in rows if pub and p is not None])
    assert (price["n"], price["df"]) == (150, 2)
    assert math.isclose(price["h"], expected, rel_tol=1e-9)
    assert math.isclose(price["p_value"], math.exp(-expected / 2), rel_tol=1e-9)
    assert math.isclose(price["effect"], expected / 149, rel_tol=1e-9) and price["significant"] == (price["p_value"] < 0.05)
    assert got["published", "total_area"]["df"] == 3 and got["published", "total_area"]["h"] is not None
    assert (got["removed", "price_per_m2"]["n"], got["removed", "price_per_m2"]["h"]) == (2, None)
    assert seasonal_price_test(events.where("month = 2")).where("h IS NULL AND significant IS NULL").count() == 4
    assert seasonal_price_test(events.limit(0)).where("n = 0 AND p_value IS NULL").count() == 4
