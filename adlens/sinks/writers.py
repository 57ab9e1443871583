"""Output formats used by the jobs.

Reports are appended, so a rerun appends again; derived tables (caches,
stores, profiles, quarantines) are written to a new location and never
overwrite an existing one, which leaves the previous version untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

PARQUET_COMPRESSION = "snappy"


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a relational table over JDBC (created on first write)."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def append_table(df: DataFrame, table: str) -> None:
    """Append rows to a table of the session catalog (created on first write)."""
    df.write.mode("append").format("parquet").saveAsTable(table)


def append_report(df: DataFrame, destination: str, properties: dict[str, str] | None = None) -> None:
    """Append a report to ``jdbc:...#table`` over JDBC, or to a catalog table by name."""
    if destination.startswith("jdbc:"):
        url, _, table = destination.rpartition("#")
        if not url or not table:
            raise ValueError("a JDBC destination is written 'jdbc:<url>#<table>'")
        append_jdbc(df, url, table, properties)
    else:
        append_table(df, destination)


def write_new_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Snappy Parquet to a path that must not exist yet."""
    w = df.write.mode("errorifexists").option("compression", PARQUET_COMPRESSION)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_partitioned_json(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """JSON files in one folder per key value, nested in key order.

    Rows are first hash-partitioned by the keys so that each folder is
    written by one task and holds one file.
    """
    df.repartition(*keys).write.mode("errorifexists").partitionBy(*keys).json(path)
