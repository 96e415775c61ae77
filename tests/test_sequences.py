import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starwright.operators.sequences import (
    assign_surrogate_keys,
    rank_with_running_total,
)
from starwright.plans.reporting import to_dataframe
from tests.support import (
    UNSCALABLE_PLAN_PATTERN,
    get_executed_plan,
    collect_sorted_rows,
)


@pytest.mark.parametrize("partitions", [1, 13])
def test_surrogate_keys_are_consecutive_and_ordered_regardless_of_partitioning(
    spark, at_scale, partitions
):
    ids = [*random.Random(1).sample(range(-1000, 100_000), 3000), 2**62, -(2**62)]
    df = to_dataframe(spark, [(id_,) for id_ in ids], "id bigint").repartition(
        partitions
    )
    keyed_df = assign_surrogate_keys(df, "key", ["id"], after=2**33)
    assert collect_sorted_rows(keyed_df) == [
        (id_, 2**33 + rank) for rank, id_ in enumerate(sorted(ids), 1)
    ]
    assert keyed_df.select(F.spark_partition_id()).distinct().count() > 1


def test_already_keyed_and_excluded_rows_do_not_consume_surrogate_keys(spark, at_scale):
    rng = random.Random(2)
    records = [
        (id_, rng.choice([None, None, -id_]), rng.choice([True, True, False, None]))
        for id_ in range(500)
    ]
    df = to_dataframe(spark, records, "id bigint, key bigint, wanted boolean")
    new_keys = iter(range(11, 1000))
    expected = [
        (id_, next(new_keys) if key is None and is_eligible else key, is_eligible)
        for id_, key, is_eligible in records
    ]
    assert (
        collect_sorted_rows(
            assign_surrogate_keys(df, "key", ["id"], after=10, where=F.col("wanted"))
        )
        == expected
    )


def test_assign_surrogate_keys_handles_empty_input(spark):
    assert (
        collect_sorted_rows(assign_surrogate_keys(spark.range(0), "key", ["id"])) == []
    )


def test_running_total_accumulates_across_range_partitions(spark, at_scale):
    rng = random.Random(3)
    records = [
        (id_, rng.choice([None, Decimal(rng.randrange(-500, 500)) / 100]))
        for id_ in range(1000)
    ]
    df = to_dataframe(spark, records, "id bigint, amount decimal(20,2)")
    ranked_df = rank_with_running_total(df, [F.desc("id")], "amount", "place", "total")
    expected_totals = accumulate(amount or 0 for _, amount in reversed(records))
    assert collect_sorted_rows(ranked_df, "place", "total") == list(
        enumerate(expected_totals, 1)
    )
    assert not UNSCALABLE_PLAN_PATTERN.search(get_executed_plan(ranked_df))

    single_partition_df = df.select(F.sum("amount").over(Window.orderBy(F.desc("id"))))
    single_partition_df.collect()
    assert UNSCALABLE_PLAN_PATTERN.search(get_executed_plan(single_partition_df))
