"""Spreading under-partitioned inputs before heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks for each partition of a table whose rows become many times larger.
TASKS_PER_PARTITION = 8


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the session's parallelism when the input has fewer partitions.

    A table stored as a few large unsplittable files scans in a few tasks, and
    all per-row work before the first shuffle (tag building, explode, partial
    aggregation) then runs on those few threads. Inputs already split into at
    least as many partitions as the cluster has cores are returned unchanged,
    so a large table pays no extra shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def in_small_tasks(table: DataFrame) -> DataFrame:
    """Deal the rows of a stored table into several tasks per input partition.

    For work that turns each row into many wide ones and sums them before the first shuffle: the sums that a
    task holds in memory then stay small, however large the files are. Rows are dealt by their place
    in the table, so that equal rows do not meet in one task.
    """
    target = max(table.sparkSession.sparkContext.defaultParallelism, TASKS_PER_PARTITION * table.rdd.getNumPartitions())
    return table.repartition(target, F.monotonically_increasing_id())
