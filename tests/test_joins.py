import pytest
from pyspark.sql import functions as F

from starwright.operators.joins import (
    flatten_snowflake,
    lookup_join,
    union_by_name,
    unseen,
    update_by_key,
)
from starwright.plans.reporting import to_dataframe
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, how):
    df = to_dataframe(
        spark,
        [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, "d")],
        "id bigint, name string",
    )
    lookup_df = to_dataframe(
        spark, [(1, 10), (2, 20), (2, 21), (None, 0)], "id bigint, value int"
    )
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, "id", how)
    ) == collect_sorted_rows(df.join(lookup_df, "id", how))


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark, at_scale, how):
    skewed_key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 5000)
    df = spark.range(120_000, numPartitions=16).select(
        skewed_key.alias("key"), F.xxhash64("id").alias("payload")
    )
    lookup_df = (
        spark.range(10_000)
        .groupBy((F.col("id") % 5000).alias("key"))
        .agg(F.max("id").alias("latest"))
    )

    def uses_skew_join(joined_df):
        aggregated_df = joined_df.groupBy("key").agg(
            *[F.max(name) for name in joined_df.columns[1:]]
        )
        assert len(aggregated_df.collect()) == 5000
        return "skew=true" in get_executed_plan(aggregated_df)

    assert uses_skew_join(lookup_join(df, lookup_df, "key", how))
    assert not uses_skew_join(df.join(lookup_df, "key", how))


def test_flatten_snowflake_keeps_rows_with_missing_parents(spark):
    tracks_df = to_dataframe(
        spark, [(1, 10), (2, 11), (3, 99), (4, None)], "track bigint, album bigint"
    )
    albums_df = to_dataframe(
        spark, [(10, 100), (11, 999)], "album bigint, artist bigint"
    )
    artists_df = to_dataframe(spark, [(100, "x")], "artist bigint, name string")
    flattened_df = flatten_snowflake(
        tracks_df, [(albums_df, "album"), (artists_df, "artist")]
    )
    assert collect_sorted_rows(flattened_df) == [
        (1, 10, 100, "x"),
        (2, 11, 999, None),
        (3, 99, None, None),
        (4, None, None, None),
    ]


@pytest.mark.parametrize("ids", [[950, 999, 1000, None], [-1, 0], [None], []])
def test_unseen_matches_plain_anti_join(spark, ids):
    incoming_df = to_dataframe(spark, [(id_,) for id_ in ids], "id bigint")
    existing_df = spark.range(1000)
    assert collect_sorted_rows(
        unseen(incoming_df, existing_df, ["id"])
    ) == collect_sorted_rows(incoming_df.join(existing_df, "id", "anti"))


def test_union_by_name_preserves_duplicates_and_fills_missing_columns(spark):
    left_df = to_dataframe(spark, [(1, 2)], "a int, b int")
    right_df = to_dataframe(spark, [(2,)], "b int")
    assert collect_sorted_rows(union_by_name([left_df, right_df, left_df])) == [
        (None, 2),
        (1, 2),
        (1, 2),
    ]


def test_update_by_key_updates_all_matching_rows_and_can_set_null(spark):
    df = to_dataframe(
        spark, [(1, 5), (1, None), (2, 5), (3, 5), (None, 5)], "id bigint, price int"
    )
    changes_df = to_dataframe(
        spark,
        [(1, 9), (1, 9), (2, None), (77, 1), (None, 1)],
        "id bigint, price bigint",
    )
    updated_df = update_by_key(df, changes_df, "id")
    assert updated_df.dtypes == df.dtypes
    assert collect_sorted_rows(updated_df) == [
        (None, 5),
        (1, 9),
        (1, 9),
        (2, None),
        (3, 5),
    ]
    assert collect_sorted_rows(
        update_by_key(updated_df, changes_df, "id")
    ) == collect_sorted_rows(updated_df)


def test_update_by_key_rejects_unknown_columns(spark):
    with pytest.raises(ValueError, match="prize"):
        update_by_key(
            to_dataframe(spark, [], "id bigint, price int"),
            to_dataframe(spark, [], "id bigint, prize int"),
            "id",
        )
