"""Test the snapshot and versioning operators against reference implementations that process loads sequentially."""

from datetime import date, datetime
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starwright.functions.dates import timestamp_ntz_literal
from starwright.operators.snapshots import (
    build_change_feed,
    expand_snapshots,
    keep_first,
    get_latest_per_key,
    get_load_times,
    compress_snapshots,
)
from starwright.operators.versions import (
    OPEN_END_DATE,
    apply_versions,
    build_new_versions,
    upsert_loads,
)
from starwright.plans.reporting import to_dataframe
from starwright.schema import LOAD_TIMESTAMP
from tests.support import get_executed_plan, sort_rows, collect_sorted_rows

LOAD_TIMESTAMPS = [
    datetime(2024, 1, 1, 8),
    datetime(2024, 1, 1, 9, 0, 0, 5),
    datetime(2024, 2, 1),
    datetime(2024, 3, 1),
]
SCHEMA = f"id bigint, name string, price int, {LOAD_TIMESTAMP} timestamp_ntz"
VERSION_COLUMNS = ["id", "name", "price", "start_date", "end_date", "is_active"]

names = st.sampled_from([None, "", "～", "😀"])
prices = st.sampled_from([None, 1, 2])
histories = st.lists(
    st.tuples(st.integers(0, 4), names, prices, st.sampled_from(LOAD_TIMESTAMPS)),
    min_size=10,
    max_size=30,
)
few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def expected_snapshots(history):
    """Build one snapshot per load, deduplicating each id by keeping its greatest (name, price)."""
    snapshots = {load_ts: {} for load_ts in sorted({row[-1] for row in history})}
    for id_, name, price, load_ts in sort_rows(history):
        snapshots[load_ts][id_] = (name, price)
    return snapshots


def make_loads_df(spark, history):
    rows = [
        (id_, *values, load_ts)
        for load_ts, snapshot in expected_snapshots(history).items()
        for id_, values in snapshot.items()
    ]
    return to_dataframe(spark, rows, SCHEMA)


@few_examples
@given(history=histories)
def test_latest_per_key_uses_last_load_and_breaks_ties_by_greatest_values(
    spark, history
):
    expected = {
        id_: (id_, *snapshot[id_], load_ts)
        for load_ts, snapshot in expected_snapshots(history).items()
        for id_ in snapshot
    }
    df = to_dataframe(spark, history, SCHEMA).repartition(3)
    assert collect_sorted_rows(get_latest_per_key(df, ["id"])) == sort_rows(
        expected.values()
    )
    assert collect_sorted_rows(get_latest_per_key(df, ["id"], ["price"])) == sort_rows(
        (row[0], row[2]) for row in expected.values()
    )


def test_deduplication_prefers_non_null_load_timestamp(spark):
    df = to_dataframe(
        spark, [(1, "z", 9, None), (1, "a", 1, LOAD_TIMESTAMPS[0])], SCHEMA
    )
    assert collect_sorted_rows(get_latest_per_key(df, ["id"], ["name"])) == [(1, "a")]
    assert collect_sorted_rows(keep_first(df, ["id"], [LOAD_TIMESTAMP]), "name") == [
        ("a",)
    ]


def test_latest_per_key_prunes_unused_columns(spark, tmp_path):
    to_dataframe(spark, [(1, "a", 1, LOAD_TIMESTAMPS[0])], SCHEMA).write.parquet(
        str(tmp_path / "rows")
    )
    assert "price" not in get_executed_plan(
        get_latest_per_key(spark.read.parquet(str(tmp_path / "rows")), ["id"], ["name"])
    )


@few_examples
@given(history=histories)
def test_applying_change_feed_reproduces_next_snapshot(spark, history):
    df = to_dataframe(spark, history, SCHEMA)
    snapshots = expected_snapshots(history)
    feed = build_change_feed(df, "id", get_load_times(df)).collect()
    assert all(change[LOAD_TIMESTAMP] > min(snapshots) for change in feed)
    for previous_ts, current_ts in pairwise(snapshots):
        state = dict(snapshots[previous_ts])
        for change in (
            change for change in feed if change[LOAD_TIMESTAMP] == current_ts
        ):
            old = state.pop(change.id, None)
            new = (change.name, change.price)
            assert {
                "insert": old is None,
                "update": old not in (None, new),
                "delete": old == new,
            }[change.change]
            if change.change != "delete":
                state[change.id] = new
        assert state == snapshots[current_ts]


@few_examples
@given(history=histories)
def test_compressed_intervals_are_maximal_and_expand_to_distinct_rows(spark, history):
    df = to_dataframe(spark, history, SCHEMA)
    load_times = get_load_times(df)
    intervals_df = compress_snapshots(df, load_times)
    assert collect_sorted_rows(expand_snapshots(intervals_df, load_times)) == sort_rows(
        set(history)
    )
    assert not set(
        collect_sorted_rows(intervals_df, "id", "name", "price", "next_load")
    ) & set(history)


@few_examples
@given(history=histories, split=st.sampled_from(LOAD_TIMESTAMPS))
def test_scd2_versions_match_sequential_merges(spark, history, split):
    expected, active = [], {}
    for load_ts, snapshot in expected_snapshots(history).items():
        for id_, (name, price) in snapshot.items():
            if id_ not in active or active[id_][2] != price:
                if id_ in active:
                    active[id_][4:] = [load_ts.date(), 0]
                active[id_] = [id_, name, price, load_ts.date(), OPEN_END_DATE, 1]
                expected.append(active[id_])

    loads_df = make_loads_df(spark, history)
    is_before_split = F.col(LOAD_TIMESTAMP) < timestamp_ntz_literal(split)
    dim_df = build_new_versions(
        loads_df.filter(is_before_split), "id", ["price"]
    ).select(*VERSION_COLUMNS)
    new_versions_df = build_new_versions(
        loads_df.filter(~is_before_split),
        "id",
        ["price"],
        dim_df.filter("is_active = 1"),
    )
    assert collect_sorted_rows(
        apply_versions(dim_df, new_versions_df, "id")
    ) == sort_rows(map(tuple, expected))


def test_apply_versions_rejects_change_predating_active_version(spark):
    dim_df = build_new_versions(
        to_dataframe(spark, [(1, "a", 1, LOAD_TIMESTAMPS[2])], SCHEMA), "id", ["price"]
    ).select(*VERSION_COLUMNS)
    new_versions_df = build_new_versions(
        to_dataframe(spark, [(1, "a", 2, LOAD_TIMESTAMPS[0])], SCHEMA),
        "id",
        ["price"],
        dim_df,
    )
    assert collect_sorted_rows(new_versions_df, "start_date") == [(date(2024, 1, 1),)]
    with pytest.raises(
        SparkRuntimeException, match="predates the active version of id 1"
    ):
        apply_versions(dim_df, new_versions_df, "id").collect()


@few_examples
@given(history=histories, split=st.sampled_from(LOAD_TIMESTAMPS))
def test_upsert_loads_matches_sequential_upserts_with_replayed_loads(
    spark, history, split
):
    expected = {}
    for load_ts, snapshot in expected_snapshots(history).items():
        for id_, values in snapshot.items():
            if id_ not in expected:
                expected[id_] = (id_, *values, load_ts, 0, load_ts)
            elif expected[id_][1:3] != values:
                expected[id_] = (
                    id_,
                    *values,
                    expected[id_][3],
                    expected[id_][4] + 1,
                    load_ts,
                )

    target_schema = "id bigint, name string, price int, first_loaded timestamp_ntz, revisions int, last_changed timestamp_ntz"
    loads_df = make_loads_df(spark, history)
    target_df = upsert_loads(
        to_dataframe(spark, [], target_schema),
        loads_df.filter(F.col(LOAD_TIMESTAMP) < timestamp_ntz_literal(split)),
        "id",
    )
    assert collect_sorted_rows(upsert_loads(target_df, loads_df, "id")) == sort_rows(
        expected.values()
    )
