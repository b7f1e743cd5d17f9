"""Distribution summaries: describe, Tukey fences, box-plot numbers, histograms, kernel density
curves and approximate quantiles. They return the numbers a chart would plot."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.quantiles import exact_quantiles
from quarry.session import broadcast_if_small


_ALL = "_all"


def _keyed(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Group keys for ``by``; an ungrouped summary uses one constant key, so every step is keyed."""
    if by:
        return df, list(by)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def _attach(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join per-group statistics (one row per group) back to the rows; broadcast when few groups."""
    renamed = stats.select(*[F.col(k).alias(f"_s_{k}") for k in by], *[c for c in stats.columns if c not in by])
    cond = None
    for k in by:
        term = df[k].eqNullSafe(renamed[f"_s_{k}"])
        cond = term if cond is None else cond & term
    return df.join(broadcast_if_small(renamed), cond, "inner").drop(*[f"_s_{k}" for k in by])


def describe(df: DataFrame, column: str, by: Sequence[str] = (), percentiles: Sequence[float] = (0.25, 0.5, 0.75),
             names: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, interpolated quantiles and max of ``column`` per group.

    Quantiles are exact and interpolated at rank ``p(n-1)``. A group with no value has ``n = 0``
    and NULL statistics; with no ``by`` the result always has one row.
    """
    out_by = list(by)
    names = list(names or [f"p{round(p * 100):02d}" for p in percentiles])
    c = F.col(column)
    stats = [F.count(c).alias("n"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
             F.min(c).cast("double").alias("min"), F.max(c).cast("double").alias("max")]
    # A global aggregate has one row even over no input; the constant key then joins the quantiles.
    moments = df.groupBy(*out_by).agg(*stats) if out_by else df.agg(*stats).withColumn(_ALL, F.lit(0))
    df, by = _keyed(df, out_by)
    q = exact_quantiles(df, column, percentiles, by=by, names=names).drop("n")
    joined = moments.join(q, [moments[k].eqNullSafe(q[k]) for k in by], "left") \
        .select(*[moments[k] for k in by], *[c for c in moments.columns if c not in by], *names)
    return joined.select(*out_by, "n", "mean", "std", "min", *names, "max")


def iqr_outliers(df: DataFrame, column: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Tukey fences clamped to the observed range, with the count and share above the upper fence.

    ``low = max(q1 - k*iqr, min)``, ``high = min(q3 + k*iqr, max)``; ``outliers`` counts values
    strictly above ``high`` and ``share_pct`` is their percentage of ``n``, to 2 places.
    """
    out_by = list(by)
    df, by = _keyed(df, out_by)
    c = F.col(column)
    q = exact_quantiles(df, column, [0.25, 0.75], by=by, names=["q1", "q3"])
    rng = df.where(c.isNotNull()).groupBy(*by).agg(F.min(c).cast("double").alias("_min"),
                                                     F.max(c).cast("double").alias("_max"))
    stats = q.join(rng, [q[k].eqNullSafe(rng[k]) for k in by], "inner") \
        .select(*[q[k] for k in by], "n", "q1", "q3", "_min", "_max")
    stats = stats.withColumn("iqr", F.col("q3") - F.col("q1")) \
        .withColumn("low", F.greatest(F.col("q1") - F.lit(k) * F.col("iqr"), F.col("_min"))) \
        .withColumn("high", F.least(F.col("q3") + F.lit(k) * F.col("iqr"), F.col("_max")))
    counted = _attach(df.where(c.isNotNull()).select(*by, c.cast("double").alias("_v")),
                      stats.select(*by, "high"), by) \
        .groupBy(*by).agg(F.count_if(F.col("_v") > F.col("high")).alias("outliers"))
    out = stats.join(counted, [stats[k].eqNullSafe(counted[k]) for k in by], "left") \
        .select(*[stats[k] for k in by], *[c for c in stats.columns if c not in by], "outliers")
    return out.select(
        *out_by, "n", "q1", "q3", "iqr", "low", "high", F.coalesce("outliers", F.lit(0)).alias("outliers"),
        F.round(F.try_divide(F.col("outliers") * F.lit(100.0), F.col("n").cast("double")), 2).alias("share_pct"),
    )


def box_stats(df: DataFrame, column: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Box-plot numbers: quartiles, whiskers at the furthest observations inside the fences, and the
    counts beyond each whisker."""
    out_by = list(by)
    df, by = _keyed(df, out_by)
    c = F.col(column)
    q = exact_quantiles(df, column, [0.25, 0.5, 0.75], by=by, names=["q1", "median", "q3"])
    fences = q.withColumn("_lf", F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))) \
              .withColumn("_uf", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))
    vals = df.where(c.isNotNull()).select(*by, c.cast("double").alias("_v"))
    whiskers = _attach(vals, fences.select(*by, "_lf", "_uf"), by).groupBy(*by).agg(
        F.min(F.when(F.col("_v") >= F.col("_lf"), F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= F.col("_uf"), F.col("_v"))).alias("upper_whisker"),
        # a value is beyond a whisker exactly when it is beyond the fence
        F.count_if(F.col("_v") < F.col("_lf")).alias("below"),
        F.count_if(F.col("_v") > F.col("_uf")).alias("above"),
    )
    out = fences.join(whiskers, [fences[k].eqNullSafe(whiskers[k]) for k in by], "left").select(
        *[fences[k] for k in by], *[c for c in fences.columns if c not in by],
        *[c for c in whiskers.columns if c not in by])
    return out.select(*out_by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "below", "above")


def histogram(df: DataFrame, column: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width bin counts from each group's min to max, including empty bins.

    Bin ``b`` covers ``[lo, hi)``; the last bin also holds the maximum. When min equals max every
    value falls in bin 1 and every bin has ``lo = hi``. NULL values are skipped, so counts sum to
    the non-null count. Output: ``by, bin, lo, hi, rows``.
    """
    out_by = list(by)
    df, by = _keyed(df, out_by)
    c = F.col(column)
    vals = df.where(c.isNotNull()).select(*by, c.cast("double").alias("_v"))
    rng = vals.groupBy(*by).agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    width = (F.col("_max") - F.col("_min")) / F.lit(float(bins))
    edges = rng.withColumn("_width", width)

    def lo_of(b):
        return F.col("_min") + (b - F.lit(1)).cast("double") * F.col("_width")

    def hi_of(b):
        return F.when(b >= F.lit(bins), F.col("_max")).otherwise(F.col("_min") + b.cast("double") * F.col("_width"))

    assigned = _attach(vals, edges, by)
    guess = F.when(F.col("_width") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("_v") - F.col("_min")) / F.col("_width")).cast("int") + F.lit(1), F.lit(bins)))
    assigned = assigned.withColumn("_b0", guess)
    b0 = F.col("_b0")
    fixed = (F.when(F.col("_width") == 0, F.lit(1))
             .when((b0 > 1) & (F.col("_v") < lo_of(b0)), b0 - 1)
             .when((b0 < bins) & (F.col("_v") >= hi_of(b0)), b0 + 1)
             .otherwise(b0))
    counts = assigned.select(*by, fixed.alias("bin")).groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("rows"))
    spine = edges.select(*by, "_min", "_max", "_width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    spine = spine.select(
        *by, "bin",
        F.when(F.col("_width") == 0, F.col("_min")).otherwise(lo_of(F.col("bin"))).alias("lo"),
        F.when(F.col("_width") == 0, F.col("_min")).otherwise(hi_of(F.col("bin"))).alias("hi"),
    )
    cond = [spine[k].eqNullSafe(counts[k]) for k in by] + [spine["bin"] == counts["bin"]]
    return spine.join(counts, cond, "left").select(
        *[spine[k] for k in out_by], spine["bin"].cast("int").alias("bin"), "lo", "hi",
        F.coalesce(counts["rows"], F.lit(0)).cast("long").alias("rows"))


def kde_curve(df: DataFrame, column: str, by: Sequence[str] = (), points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points from min to max.

    Bandwidth follows Scott's rule, ``h = std * n^(-1/5)``. Each distinct value contributes to every
    grid point of its group, weighted by its count; contributions are summed with map-side combining,
    so the cost is linear in distinct values times points and no group is gathered in one place. Groups with ``n < 2`` or ``h = 0`` give
    no rows. Output: ``by, point, x, density``.
    """
    out_by = list(by)
    df, by = _keyed(df, out_by)
    c = F.col(column)
    vals = df.where(c.isNotNull()).select(*by, c.cast("double").alias("_v"))
    stats = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_s"),
                                  F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))) \
        .where((F.col("_n") >= 2) & (F.col("_h") > 0))
    step = (F.col("_max") - F.col("_min")) / F.lit(float(points - 1))
    grid = stats.select(*by, "_n", "_h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                        "_min", step.alias("_step"))
    grid = grid.withColumn("x", F.col("_min") + F.col("point").cast("double") * F.col("_step")).drop("_min", "_step")
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    contrib = _attach(vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_m")), grid, by)
    z = (F.col("x") - F.col("_v")) / F.col("_h")
    dens = contrib.groupBy(*by, "point", "x", "_n", "_h").agg(F.sum(F.col("_m") * F.exp(F.lit(-0.5) * z * z)).alias("_k"))
    return dens.select(*out_by, F.col("point").cast("int").alias("point"), "x",
                       (F.col("_k") * F.lit(norm) / (F.col("_n") * F.col("_h"))).alias("density"))


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float], by: Sequence[str] = (),
                     names: Sequence[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles in one pass with a mergeable sketch, plus the exact count.

    Each returned value is an observed value whose rank is within ``n / accuracy`` of the target.
    Memory per group is bounded by the sketch size whatever the group's size.
    """
    by = list(by)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    c = F.col(column).cast("double")
    agg = df.where(c.isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(c, list(probs), accuracy).alias("_q"))
    return agg.select(*by, "n", *[F.element_at("_q", i + 1).alias(nm) for i, nm in enumerate(names)])
