"""Exact quantiles that stay distributed when one group holds most of the rows.

Spark's exact ``percentile`` keeps every value of a group in one aggregation buffer, so a group
holding a third of a 100 TB table would have to fit in one task. This module computes the same
exact answers in three distributed steps:

1. One aggregation per group gives the count and a quantile sketch (``percentile_approx``). The
   sketch brackets each target rank between two observed values.
2. Rows below the bracket are only counted; rows inside it are reduced to (value, count) pairs.
   Both steps use map-side partial aggregation, so a hot group is spread over all tasks.
3. A running count over the few bracketed values picks the exact value at each target rank.

Small groups skip the sketch and bracket their whole range. A bracket that misses its rank (the
sketch's error bound makes this a safeguard, not an expected case) is recomputed over the whole
range, so the answer is always exact.

Two definitions are offered, matching SQL:

* ``disc``: the smallest observed value whose cumulative share is at least ``p``
  (``percentile_disc``), i.e. the value at 1-based rank ``ceil(p * n)``.
* ``cont``: linear interpolation at 0-based rank ``p * (n - 1)`` (``percentile_cont``, ``median``,
  NumPy's default).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import BROADCAST_MAX_ROWS, materialize

DEFAULT_ACCURACY = 20_000
SMALL_GROUP_ROWS = 100_000
REFINE_GROUP_ROWS = 50_000_000
REFINE_GRID = 1000
_NEG_INF = float("-inf")
_POS_INF = float("inf")
_ALL = "_all"


def _decimal(p: float) -> Column:
    return F.lit(repr(float(p))).cast("decimal(24,12)")


def _kinds(kind, count: int) -> list[str]:
    return [kind] * count if isinstance(kind, str) else list(kind)


def _target_ranks(n: Column, p: float, kind: str) -> tuple[Column, Column, Column]:
    """1-based ranks (k1, k2) and interpolation weight of ``k2`` for probability ``p``."""
    if kind == "disc":
        k = F.greatest(F.ceil(_decimal(p) * n).cast("long"), F.lit(1).cast("long"))
        return k, k, F.lit(0.0)
    if kind != "cont":
        raise ValueError(f"unknown quantile kind {kind!r}")
    h = _decimal(p) * (n - F.lit(1))
    low = F.floor(h).cast("long")
    k1 = low + F.lit(1)
    k2 = F.least(k1 + F.lit(1), n.cast("long"))
    frac = (h - low).cast("double")
    return k1, k2, frac


def select_ranks(data: DataFrame, targets: DataFrame, keys: Sequence[str], broadcast: bool = True) -> DataFrame:
    """Exact values at target ranks, using per-target brackets.

    ``data`` has ``keys``, ``_x`` (double, non-null) and ``_w`` (positive long weight).
    ``targets`` has ``keys``, ``_q`` (target index), ``_k1``, ``_k2`` (1-based weighted ranks),
    ``_frac`` and a bracket ``_lo``/``_hi``. Returns ``keys, _q, _value, _valid``; ``_valid`` is
    false when the bracket did not contain both ranks.

    ``targets`` has one row per group and target, and is broadcast when ``broadcast`` is set (the
    caller has checked its size). Keys: at least one; an ungrouped caller adds a constant key.
    """
    keys = list(keys)
    renamed = targets.select(*[F.col(k).alias(f"_t_{k}") for k in keys],
                             "_q", "_k1", "_k2", "_frac", "_lo", "_hi")
    cond = None
    for k in keys:
        term = data[k].eqNullSafe(renamed[f"_t_{k}"])
        cond = term if cond is None else cond & term
    joined = data.join(F.broadcast(renamed) if broadcast else renamed, cond, "inner")
    carried = ["_q", "_k1", "_k2", "_frac"]
    classified = (
        joined.where(F.col("_x") <= F.col("_hi"))
        .select(*[F.col(k) for k in keys], *carried,
                F.when(F.col("_x") >= F.col("_lo"), F.col("_x")).alias("_cx"), "_w")
        .groupBy(*keys, *carried, "_cx").agg(F.sum("_w").alias("_c"))
    )
    running = Window.partitionBy(*keys, "_q").orderBy(F.col("_cx").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_cum = classified.withColumn("_cum", F.sum("_c").over(running))
    picked = with_cum.groupBy(*keys, *carried).agg(
        F.coalesce(F.sum(F.when(F.col("_cx").isNull(), F.col("_c"))), F.lit(0)).alias("_below"),
        F.sum("_c").alias("_total"),
        F.min(F.when(F.col("_cx").isNotNull() & (F.col("_cum") >= F.col("_k1")), F.col("_cx"))).alias("_v1"),
        F.min(F.when(F.col("_cx").isNotNull() & (F.col("_cum") >= F.col("_k2")), F.col("_cx"))).alias("_v2"),
    )
    valid = (F.col("_below") < F.col("_k1")) & (F.col("_total") >= F.col("_k2")) & F.col("_v1").isNotNull()
    value = F.when(F.col("_frac") == 0, F.col("_v1")).otherwise(
        F.col("_v1") + F.col("_frac") * (F.col("_v2") - F.col("_v1")))
    return picked.select(*keys, "_q", value.alias("_value"), valid.alias("_valid"))


def refine_brackets(data: DataFrame, targets: DataFrame, keys: Sequence[str], min_rows: int,
                    accuracy: int = DEFAULT_ACCURACY, grid: int = REFINE_GRID) -> DataFrame:
    """Narrow the brackets of groups above ``min_rows`` rows with a sketch of the rows inside them.

    One pass over those groups counts the rows below each bracket and sketches the rows inside it
    on a grid of ``grid + 1`` probabilities. The target ranks, taken relative to the bracket, then
    fall between two grid points one step apart, which shrinks the bracket about ``grid / 2``-fold.
    The counts and sketches combine map-side, so a hot group is spread over all tasks. A refined
    bracket that misses is caught by the validity check of :func:`select_ranks` like any other.
    Returns ``targets`` with ``_lo``/``_hi`` replaced where refined.
    """
    keys = list(keys)
    big = targets.where(F.col("_n") > F.lit(min_rows)).select(
        *[F.col(k).alias(f"_t_{k}") for k in keys], "_q", "_lo", "_hi")
    cond = None
    for k in keys:
        term = data[k].eqNullSafe(big[f"_t_{k}"])
        cond = term if cond is None else cond & term
    joined = data.join(F.broadcast(big), cond, "inner")
    inside = (F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi"))
    sketches = joined.groupBy(*[F.col(f"_t_{k}").alias(f"_s_{k}") for k in keys], F.col("_q").alias("_s_q")).agg(
        F.sum(F.when(F.col("_x") < F.col("_lo"), F.col("_w")).otherwise(F.lit(0))).alias("_rb"),
        F.sum(F.when(inside, F.col("_w")).otherwise(F.lit(0))).alias("_ri"),
        F.percentile_approx(F.when(inside, F.col("_x")), [i / grid for i in range(grid + 1)], accuracy).alias("_g"),
    )
    cond = [targets[k].eqNullSafe(sketches[f"_s_{k}"]) for k in keys] + [targets["_q"] == sketches["_s_q"]]
    both = targets.join(sketches, cond, "left").select(
        *keys, "_q", "_n", "_k1", "_k2", "_frac", "_lo", "_hi", "_rb", "_ri", "_g")
    margin = F.lit(2.0 / accuracy)
    r1 = (F.col("_k1") - F.col("_rb")).cast("double") / F.col("_ri").cast("double")
    r2 = (F.col("_k2") - F.col("_rb")).cast("double") / F.col("_ri").cast("double")
    lo_idx = F.floor((r1 - margin) * F.lit(grid)).cast("int") - F.lit(1)
    hi_idx = F.ceil((r2 + margin) * F.lit(grid)).cast("int") + F.lit(1)
    usable = F.col("_g").isNotNull() & (F.col("_ri") > 0) & (F.col("_k1") > F.col("_rb"))
    new_lo = F.when(usable & (lo_idx >= 0), F.element_at("_g", lo_idx + 1)).otherwise(F.col("_lo"))
    new_hi = F.when(usable & (hi_idx <= grid), F.element_at("_g", hi_idx + 1)).otherwise(F.col("_hi"))
    return both.select(*keys, "_n", "_q", "_k1", "_k2", "_frac", new_lo.alias("_lo"), new_hi.alias("_hi"))


def _with_fallback(data: DataFrame, targets: DataFrame, keys: Sequence[str], broadcast: bool = True) -> DataFrame:
    """:func:`select_ranks`, recomputing any missed bracket over the whole range of its group.

    The first pass is saved (one row per group and target), so it runs once; the whole-range
    pass runs only when some bracket actually missed.
    """
    first = materialize(select_ranks(data, targets, keys, broadcast))
    missed = first.where(~F.col("_valid")).select(*keys, "_q")
    if not missed.limit(1).take(1):
        return first.select(*keys, "_q", "_value")
    retry_targets = (
        targets.join(missed, [targets[k].eqNullSafe(missed[k]) for k in keys] + [targets["_q"] == missed["_q"]],
                     "left_semi")
        .withColumn("_lo", F.lit(_NEG_INF)).withColumn("_hi", F.lit(_POS_INF))
    )
    retry = select_ranks(data, retry_targets, keys, broadcast)
    return first.where(F.col("_valid")).unionByName(retry).select(*keys, "_q", "_value")


def exact_quantiles(df: DataFrame, value: str | Column, probs: Sequence[float], by: Sequence[str] = (),
                    kind: str | Sequence[str] = "cont", names: Sequence[str] | None = None,
                    accuracy: int = DEFAULT_ACCURACY, small_group_rows: int = SMALL_GROUP_ROWS,
                    refine_rows: int | None = REFINE_GROUP_ROWS) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``by``, one output column per probability.

    Groups above ``refine_rows`` rows get their brackets narrowed by :func:`refine_brackets`
    before the exact pass, so the values ordered per group and target stay few (``None`` turns
    this off).

    NULL values are ignored; groups whose values are all NULL do not appear. NULL group keys form
    a group of their own. ``kind`` is ``"cont"`` (interpolated) or ``"disc"`` (observed value), or
    a list with one kind per probability.
    Output columns: ``by`` and ``names`` (default ``q0, q1, ...``), all doubles, plus ``n``.
    """
    by = list(by)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    x = (F.col(value) if isinstance(value, str) else value).cast("double")
    keys = by or [_ALL]
    data = (df.select(*by, x.alias("_x")) if by else df.select(F.lit(0).alias(_ALL), x.alias("_x"))) \
        .where(F.col("_x").isNotNull()).withColumn("_w", F.lit(1).cast("long"))

    margin = 4.0 / accuracy
    sketch_probs: list[float] = []
    for p in probs:
        sketch_probs += [max(p - margin, 0.0), min(p + margin, 1.0)]
    stats = materialize(data.groupBy(*keys).agg(
        F.count("*").alias("_n"),
        F.percentile_approx("_x", sketch_probs, accuracy).alias("_sk"),
    ))
    small = F.col("_n") <= F.lit(small_group_rows)
    rows = []
    for i, (p, kd) in enumerate(zip(probs, _kinds(kind, len(probs)))):
        k1, k2, frac = _target_ranks(F.col("_n"), p, kd)
        lo = F.when(small, F.lit(_NEG_INF)).otherwise(F.element_at("_sk", 2 * i + 1))
        hi = F.when(small, F.lit(_POS_INF)).otherwise(F.element_at("_sk", 2 * i + 2))
        rows.append(F.struct(F.lit(i).alias("_q"), k1.alias("_k1"), k2.alias("_k2"),
                             frac.alias("_frac"), lo.alias("_lo"), hi.alias("_hi")))
    targets = stats.select(*keys, "_n", F.inline(F.array(*rows)))
    if refine_rows is not None and stats.where(F.col("_n") > F.lit(refine_rows)).limit(1).take(1):
        targets = materialize(refine_brackets(data, targets, keys, refine_rows, accuracy))
    few_groups = stats.limit(BROADCAST_MAX_ROWS + 1).count() * len(probs) <= BROADCAST_MAX_ROWS
    picked = _with_fallback(data, targets, keys, broadcast=few_groups)
    wide = picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_q") == i, F.col("_value"))).alias(nm) for i, nm in enumerate(names)])
    counts = stats.select(*keys, F.col("_n").alias("n"))
    cond = [counts[k].eqNullSafe(wide[k]) for k in keys]
    return counts.join(wide, cond, "inner").select(*[counts[k] for k in by], "n", *names)
