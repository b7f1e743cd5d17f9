"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<job>.sql`` file beside the job modules states, in DuckDB's dialect, what the job of the
same name returns when the raw tables are registered as views under their own names. Jobs whose
result is approximate or random by design (sketch quantiles, distinct-count estimates, the
bootstrap) have no reference SQL; they are checked against their error bounds instead.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def oracle_queries() -> dict[str, str]:
    """Job name to reference SQL, for every job that has one."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}


def register_tables(connection, data_dir: str, names) -> None:
    """Register the raw parquet tables of ``data_dir`` as DuckDB views under their own names."""
    for name in names:
        path = f"{data_dir.rstrip('/')}/{name}.parquet"
        connection.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
