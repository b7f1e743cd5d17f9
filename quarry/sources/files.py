"""File sources other than parquet, and small inline tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             index_column: str | None = None) -> DataFrame:
    """Read headered CSV files that were staged on shared storage.

    With ``schema`` the columns are typed as declared, and a header that differs or a value that can't be parsed
    fails the read; otherwise types are inferred, which costs an extra pass. Quotes are doubled inside quoted
    values, which may hold line breaks, so each file is read by one task: stage a large log as many files. An
    empty value is NULL and a quoted empty one an empty string. Exports written with a saved row index have a
    blank first header; Spark names it ``_c0`` and ``index_column`` renames it, so that export order survives.
    """
    reader = (spark.read.option("header", True).option("mode", "FAILFAST").option("enforceSchema", False)
              .option("multiLine", True).option("lineSep", "\n").option("quote", '"').option("escape", '"')
              .option("nullValue", "\0").option("emptyValue", ""))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.withColumnRenamed("_c0", index_column) if index_column and "_c0" in df.columns else df


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn floating-point NaN into NULL, so that aggregates and comparisons skip it.

    In Spark NaN is not NULL and sorts above every number, which would shift quantiles and extremes.
    """
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    targets = [c for c in (columns or floating) if c in floating]
    if not targets:
        return df
    return df.withColumns({c: F.when(F.isnan(c), F.lit(None)).otherwise(F.col(c)) for c in targets})


def inline_table(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType | str) -> DataFrame:
    """A small literal table, such as an ordered list of funnel steps."""
    return spark.createDataFrame([tuple(r) for r in rows], schema)
