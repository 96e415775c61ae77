"""Shuffle partition sizing based on row counts.

Adaptive query execution sizes partitions by compressed bytes and never exceeds the session's shuffle partition count.
IDs compress to a few bytes per row but take about a hundred in an aggregation's hash table, so an aggregation with
nearly as many groups as rows is better partitioned by row count.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 400_000


def estimate_num_partitions(*tables: DataFrame) -> int:
    """Return a partition count for the stored tables that targets ``ROWS_PER_TASK``, with at least one per core."""
    num_cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(num_cores, ceil(sum(table.count() for table in tables) / ROWS_PER_TASK))
