"""Work on whole texts in small slices of Arrow batches, so that a worker never holds many as Python objects."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 1_000_000


def give_back() -> None:
    """Return freed memory to the system at the end of a task; workers live on, and their executor pays for it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc keeps what small arrays used
    if trim:
        trim(0)


def lists(values: np.ndarray | pa.Array, lengths: Iterable[int]) -> pa.ListArray:
    """Consecutive stretches of ``values`` as one list each."""
    offsets = np.concatenate(([0], np.cumsum(np.fromiter(lengths, np.int64)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values))


def slices(batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices with about ``size`` bytes in their first column."""
    for batch in batches:
        column = batch.column(0)
        if pa.types.is_nested(column.type):  # of such rows, only their mean size is known
            lengths = np.full(len(column), column.get_total_buffer_size() // max(len(column), 1))
        else:
            lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths.astype(np.int64) + 1) // size
        cuts = (np.flatnonzero(np.diff(part)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def map_slices(rows: DataFrame, work_col: str, keep_cols: list[str], new: dict[str, pa.DataType],
               work: Callable[[pa.Array], list[pa.Array]], size: int = SLICE_BYTES) -> DataFrame:
    """The columns ``keep_cols`` of ``rows`` with those of ``new`` (name: type), which ``work`` makes from slices of ``work_col``.

    ``keep_cols`` that have the name of a new column are left out.
    """
    kept = [name for name in keep_cols if name not in new]
    # columns go by number on the way, as their names may clash
    plain = rows.select(*[F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate([work_col, *kept])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size):
            columns = [*part.columns[1:], *work(part.column(0))]
            yield pa.RecordBatch.from_arrays(columns, names=[f"c{i}" for i in range(len(columns))])
        part = columns = None  # else the last batch stays in the worker's memory
        give_back()

    types = [*(field.dataType for field in plain.schema.fields[1:]), *map(from_arrow_type, new.values())]
    schema = T.StructType([T.StructField(f"c{i}", kind) for i, kind in enumerate(types)])
    return plain.mapInArrow(run, schema).toDF(*kept, *new)
