"""Readers and writers: declared schemas, parquet and CSV scans, partitioned table sinks."""

from quarry.sources.tables import SCHEMAS, read_table, table_path
from quarry.sources.files import scan_csv, nan_to_null, inline_table
from quarry.sources.sinks import write_table, overwrite_partitions, require_input

__all__ = [
    "SCHEMAS", "read_table", "table_path", "scan_csv", "nan_to_null", "inline_table",
    "write_table", "overwrite_partitions", "require_input",
]
