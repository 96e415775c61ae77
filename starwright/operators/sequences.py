"""Table-wide surrogate keys and running totals without a single-partition sort.

Rows are range-partitioned, sorted and checkpointed, which freezes the sampled partition boundaries.
One aggregate row per partition is then used to compute each partition's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.session import materialize

_RANGE = "_range"
_POSITION = "_position"
_POSITION_MASK = (
    1 << 33
) - 1  # ``monotonically_increasing_id`` stores the per-partition row index in its low 33 bits.


def assign_surrogate_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    after: int = 0,
    where: Column | None = None,
) -> DataFrame:
    """Assign consecutive integers from ``after + 1`` to rows without a ``key``, in ``order_by`` order.

    Rows that don't match ``where`` get no key. Rows with an existing key keep it and are not sorted,
    which avoids shuffling them on a reload. ``order_by`` should uniquely identify each row so that keys
    don't depend on the input partitioning. The result is materialized, so it is cheap to count and write.
    """
    if key in df.columns:
        df = materialize(df)
        newly_keyed = assign_surrogate_keys(
            df.filter(F.isnull(key)).drop(key), key, order_by, after, where
        )
        return df.filter(F.isnotnull(key)).unionByName(newly_keyed)
    needs_key = F.lit(True) if where is None else where.eqNullSafe(True)
    partitioned = _range_partition_and_sort(df, order_by, first=needs_key)
    (counts,) = _aggregate_per_range(partitioned, F.count_if(needs_key))
    new_key = _get_range_offset(counts, "bigint") + F.col(_POSITION) + F.lit(after + 1)
    return partitioned.withColumn(key, F.when(needs_key, new_key)).drop(
        _RANGE, _POSITION
    )


def rank_with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amount_column: str,
    rank_column: str,
    total_column: str,
) -> DataFrame:
    """Add a 1-based rank and an inclusive running total of ``amount_column``, which must be an exact numeric type."""
    partitioned = _range_partition_and_sort(df, order_by)
    amount = F.coalesce(amount_column, F.lit(0))
    counts, sums = _aggregate_per_range(partitioned, F.count("*"), F.sum(amount))
    running_window = (
        Window.partitionBy(_RANGE)
        .orderBy(_POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = partitioned.withColumn(
        total_column, F.sum(amount).over(running_window)
    )
    return partitioned.withColumns(
        {
            rank_column: _get_range_offset(counts, "bigint") + F.col(_POSITION) + 1,
            total_column: _get_range_offset(
                sums, dict(partitioned.dtypes)[total_column]
            )
            + F.col(total_column),
        }
    ).drop(_RANGE, _POSITION)


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], first: Column | None = None
) -> DataFrame:
    """Add each row's range partition ID and 0-based position. Rows matching ``first`` sort first in their partition."""
    sort_columns = order_by if first is None else [first.desc(), *order_by]
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*sort_columns)
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return materialize(
        ordered.withColumns({_RANGE: F.spark_partition_id(), _POSITION: position})
    )


def _aggregate_per_range(
    partitioned: DataFrame, *aggregates: Column
) -> list[list[int | Decimal]]:
    """Collect each aggregate's per-partition values, in partition order."""
    by_partition = {
        row[0]: row[1:]
        for row in partitioned.groupBy(_RANGE).agg(*aggregates).collect()
    }
    ordered = [
        by_partition.get(partition_id, [0] * len(aggregates))
        for partition_id in range(max(by_partition, default=0) + 1)
    ]
    return [list(values) for values in zip(*ordered)]


def _get_range_offset(values: Sequence[int | Decimal], data_type: str) -> Column:
    offsets = ",".join(str(offset) for offset in accumulate(values, initial=0))
    return F.split(F.lit(offsets), ",").cast(f"array<{data_type}>")[F.col(_RANGE)]
