"""Intermediate tables of the corpus jobs, kept in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame

from quarry.session import run_folder

# the (session, folder) of each table stored since the innermost :func:`concluded` began
_passing: ContextVar[list | None] = ContextVar("passing", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared work folder, and read back from there.

    It is computed once however often it is read, and a lost executor takes none of it along.
    """
    path = run_folder(df.sparkSession, name)
    if _passing.get() is not None:
        _passing.get().append((df.sparkSession, path))
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def concluded(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """The table that ``make`` returns, stored; the tables stored on the way to it are removed.

    Nothing else that comes out of ``make`` may read them later.
    """
    own: list = []
    outer = _passing.set(own)
    try:
        try:
            df = make()
        finally:
            _passing.reset(outer)
        return stored(df, name)
    finally:
        for spark, path in own:  # each of them was named and written by ``stored`` just now
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
