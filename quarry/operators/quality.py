"""Data-quality operators: column profiles, duplicate counts, first-row deduplication, value domains
and percentile trims."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.quantiles import exact_quantiles
from quarry.session import single_row


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: Spark SQL type name, row count, non-null count and fill rate, in one pass.

    Output: ``column_name, data_type, rows, non_null, fill_rate``.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.col("_rows").alias("rows"), F.inline(rows)).select(
        "column_name", "data_type", "rows", "non_null",
        F.try_divide(F.col("non_null").cast("double"), F.col("rows").cast("double")).alias("fill_rate"),
    )


def duplicate_report(df: DataFrame, key_sets: Mapping[str, Sequence[str] | None]) -> DataFrame:
    """Count duplicates under several definitions of "the same row".

    ``key_sets`` maps a label to the columns compared (``None`` compares every column). Rows equal
    on those columns form a group, NULL equal to NULL. Per label: ``surplus_rows`` (rows minus
    groups, what ``drop_duplicates`` would remove) and ``rows_in_duplicated_groups`` (rows in groups
    of two or more). Each label is one aggregation with map-side combining, so a heavily repeated
    key is collapsed before the shuffle.
    """
    parts = []
    for label, keys in key_sets.items():
        cols = [F.col(f"`{c}`") for c in (keys if keys is not None else df.columns)]
        groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
            F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long")
            .alias("rows_in_duplicated_groups"),
        ).select(F.lit(label).alias("key_set"), "surplus_rows", "rows_in_duplicated_groups"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep, for each key, the row with the smallest ``order`` value (its first row in file order).

    ``order`` must be unique, like a saved export index. Implemented as a ``min`` over a struct that
    leads with ``order``: a hash aggregation with map-side combining, no sort and no window.
    """
    others = [c for c in df.columns if c not in keys and c != order]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    picked = df.groupBy(*keys).agg(first)
    return picked.select(*[F.col(c) for c in keys], F.col("_first.*")).select(*df.columns)


def domain_report(df: DataFrame, columns: Sequence[str], user: str, time: str,
                  overall_label: str | None = None) -> DataFrame:
    """Values of category columns with their row count, distinct users and time coverage.

    One row per (column, value), NULL being a value of its own. With ``overall_label`` (for example
    the user column's name) one more row covers the whole table with value NULL. To count users, the
    values seen with each user are gathered first, so a user is shuffled once and not for every value.
    This suits categories, where the distinct values of one user are few.
    Output: ``column_name, value, rows, users, first_event, last_event``.
    """
    def cell(position: int, value: Column) -> Column:
        # Told apart by position, as the overall label may be the name of a column too.
        return F.struct(F.lit(position).alias("_column"), value.cast("string").alias("value"))

    names, cells, overall = [*columns], [cell(i, F.col(f"`{c}`")) for i, c in enumerate(columns)], []
    if overall_label is not None:
        names, overall = [*columns, overall_label], [cell(len(columns), F.lit(None))]

    rows = df.select(F.inline(F.array(*cells, *overall)), F.col(time).alias("_time"),
                     F.lit(1).alias("rows"), F.lit(0).alias("users"))
    seen = df.where(F.col(user).isNotNull()).groupBy(user).agg(
        F.concat(*[F.collect_set(c) for c in cells], *[F.array(c) for c in overall]).alias("_seen"))
    counted = rows.unionByName(seen.select(F.inline("_seen"), F.lit(1).alias("users")), allowMissingColumns=True)
    if overall:  # an empty table has this row too
        none = df.sparkSession.range(1).select(F.inline(F.array(*overall)), F.lit(0).alias("rows"), F.lit(0).alias("users"))
        counted = counted.unionByName(none, allowMissingColumns=True)
    return counted.groupBy("_column", "value").agg(
        F.sum("rows").alias("rows"), F.sum("users").alias("users"),
        F.min("_time").alias("first_event"), F.max("_time").alias("last_event"),
    ).select(F.array(*[F.lit(n) for n in names])[F.col("_column")].alias("column_name"),
             "value", "rows", "users", "first_event", "last_event")


@dataclass(frozen=True)
class TrimRule:
    """Keep rows whose ``column`` lies strictly inside percentile bounds of the whole table.

    ``lower``/``upper`` are probabilities of discrete percentiles (``None`` for no bound);
    ``keep_null`` says whether a NULL value passes.
    """

    column: str
    upper: float | None = 0.99
    lower: float | None = None
    keep_null: bool = True


def percentile_bounds(df: DataFrame, rules: Sequence[TrimRule]) -> DataFrame:
    """One row with the discrete percentile bounds of every rule, from a single distributed pass."""
    probs = sorted({p for r in rules for p in (r.lower, r.upper) if p is not None})
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(r.column).alias("_col"), F.col(r.column).cast("double").alias("_v")) for r in rules
    ])))
    names = [f"_p{i}" for i in range(len(probs))]
    q = exact_quantiles(stacked, "_v", probs, by=["_col"], kind="disc", names=names)
    bounds = []
    for r in rules:
        for side, p in (("lo", r.lower), ("hi", r.upper)):
            if p is not None:
                nm = names[probs.index(p)]
                bounds.append(F.max(F.when(F.col("_col") == r.column, F.col(nm))).alias(f"_{side}_{r.column}"))
    return q.agg(*bounds)


def trim_percentile_bounds(df: DataFrame, rules: Sequence[TrimRule]) -> DataFrame:
    """Drop rows outside strict, discrete percentile bounds computed over the whole input.

    The bounds are one aggregate row; it is fetched to the driver and the rules become a single
    filter on constants, which Spark can push into the file scan. Rows tied with a bound are
    dropped, as the comparisons are strict.
    """
    bounds = single_row(percentile_bounds(df, rules))
    cond = None
    for r in rules:
        c = F.col(r.column)
        inside = None
        if r.upper is not None:
            inside = _strictly_below(c, bounds[f"_hi_{r.column}"])
        if r.lower is not None:
            low = _strictly_above(c, bounds[f"_lo_{r.column}"])
            inside = low if inside is None else inside & low
        term = (c.isNull() | inside) if r.keep_null else (c.isNotNull() & inside)
        cond = term if cond is None else cond & term
    return df.where(cond)


def _strictly_below(c: Column, bound: float | None) -> Column:
    # No bound (a column without values) keeps nothing, as a comparison with NULL would.
    return c < F.lit(bound) if bound is not None else F.lit(False)


def _strictly_above(c: Column, bound: float | None) -> Column:
    return c > F.lit(bound) if bound is not None else F.lit(False)


def trim_upper_quantile(df: DataFrame, column: str, p: float = 0.99) -> DataFrame:
    """Keep rows whose ``column`` is NULL or at most its interpolated ``p`` quantile over the input.

    The bound is fetched to the driver as one number and applied as a constant filter.
    """
    bound = single_row(exact_quantiles(df, column, [p], kind="cont", names=["_bound"]))["_bound"]
    c = F.col(column)
    if bound is None:
        return df.where(c.isNull())
    return df.where(c.isNull() | (c <= F.lit(bound)))
