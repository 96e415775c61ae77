"""Streaming dimension loads that use the target table as their only state.

Both tables are hash-partitioned into slices by natural key. A micro-batch reads only the slices containing its keys
and rewrites only those it changes. ``buckets`` is fixed at table creation, so size it for expected growth.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starwright.model import MONEY, VALIDITY_FIELDS, ids, texts
from starwright.operators.joins import lookup_join, union_by_name
from starwright.operators.sequences import assign_surrogate_keys
from starwright.operators.snapshots import get_latest_per_key
from starwright.operators.versions import apply_versions, build_new_versions
from starwright.plans.customers import EMPLOYEE_COLUMNS
from starwright.plans.dimensions import get_active_versions
from starwright.plans.extracts import (
    Extracts,
    latest,
    open_extracts,
    per_load,
    read_renamed,
    get_renamed_fields,
    filter_loaded_after,
)
from starwright.plans.tracks import TRACKED_COLUMNS
from starwright.schema import LOAD_TIMESTAMP, Field, TableSpec, bucket_of
from starwright.session import materialize
from starwright.sources.catalog import Layer, Table
from starwright.sources.tables import Tables
from starwright.streaming.arrivals import create_stream_writer
from starwright.streaming.playback import replay_out_of_order, replay_in_load_order

BUCKETS = 16

LIVE_CUSTOMERS = TableSpec(
    "dim_customer_live",
    [
        *ids("tk_customer"),
        *get_renamed_fields("web_customer"),
        *texts(*EMPLOYEE_COLUMNS),
    ],
    key=["tk_customer"],
    slice_by=bucket_of("nk_customer_id", BUCKETS),
).stamped()
PRICE_HISTORY = TableSpec(
    "track_price_history",
    [
        *ids("nk_track_id"),
        Field("version_no", "int"),
        Field("track_name"),
        Field("track_unitprice", MONEY),
        Field("previous_price", MONEY),
        *VALIDITY_FIELDS,
    ],
    key=["nk_track_id", "version_no"],
    slice_by=bucket_of("nk_track_id", BUCKETS),
).stamped()


def upsert_customer_batch(table: Table, batch: DataFrame, employees: DataFrame) -> None:
    """Upsert a micro-batch, keeping the latest row per customer so that late data never overwrites newer data.

    The dimension stores every source column and the load timestamp, which is enough to determine the latest row.
    """
    incoming_df = read_renamed({"web_customer": batch}, "web_customer")
    existing_df = table.read(table.slices_of(incoming_df))
    batch_keys_df = incoming_df.select("nk_customer_id").distinct()
    candidates_df = union_by_name(
        [incoming_df, existing_df.join(batch_keys_df, "nk_customer_id", "semi")]
    )
    row = F.struct(*incoming_df.columns)
    existing_aggs = [
        F.max("tk_customer").alias("tk_customer"),
        F.max(F.when(F.isnotnull("tk_customer"), row)).alias("stored"),
    ]
    latest_df = get_latest_per_key(
        candidates_df, ["nk_customer_id"], incoming_df.columns[1:], also=existing_aggs
    )
    changed_df = lookup_join(
        latest_df.filter(~row.eqNullSafe(F.col("stored"))).drop("stored"),
        employees,
        "nk_employee_id",
    )
    last_key = table.reserved_key() or table.last_key()
    changed_df = assign_surrogate_keys(
        changed_df, "tk_customer", ["nk_customer_id"], after=last_key
    )
    if max_key_by_slice := dict(
        changed_df.groupBy(table.slice).max("tk_customer").collect()
    ):
        table.reserve_keys(max(last_key, *max_key_by_slice.values()))
        table.overwrite_slices(
            union_by_name(
                [changed_df, existing_df.join(changed_df, "nk_customer_id", "anti")]
            ),
            max_key_by_slice,
        )


def customer_writer(
    customers: DataFrame, ods: Tables, warehouse: Layer, buckets: int = BUCKETS
) -> DataStreamWriter:
    """Create a writer that upserts ``web_customer`` rows into the customer dimension. Rows may arrive out of order."""
    table = warehouse.ensure(
        replace(LIVE_CUSTOMERS, slice_by=bucket_of("nk_customer_id", buckets))
    )
    employees = materialize(latest(ods, "employee", EMPLOYEE_COLUMNS))
    writer = create_stream_writer(customers, warehouse, LIVE_CUSTOMERS)
    return writer.foreachBatch(
        lambda batch, _: upsert_customer_batch(table, batch, employees)
    )


def merge_track_batch(table: Table, batch: DataFrame) -> None:
    """Merge a micro-batch of complete loads into the SCD Type 2 history, skipping loads already applied."""
    existing_df = table.read(table.slices_of(read_renamed({"track": batch}, "track")))
    active_df, (high_water_mark,) = (
        get_active_versions(existing_df),
        existing_df.agg(F.max(LOAD_TIMESTAMP)).first(),
    )
    incoming_df = per_load(
        filter_loaded_after({"track": batch}, high_water_mark),
        "track",
        ["track_name", *TRACKED_COLUMNS],
    )
    version_offsets_df = active_df.select(
        "nk_track_id", F.col("version_no").alias("earlier_versions")
    )
    new_versions_df = materialize(
        build_new_versions(incoming_df, "nk_track_id", TRACKED_COLUMNS, active_df)
        .join(version_offsets_df, "nk_track_id", "left")
        .withColumn(
            "version_no", F.col("version_no") + F.zeroifnull("earlier_versions")
        )
        .withColumn("previous_price", F.col("previous.track_unitprice"))
    )
    table.overwrite_slices(
        apply_versions(existing_df, new_versions_df, "nk_track_id"),
        table.slices_of(new_versions_df),
    )


def track_history_writer(
    tracks: DataFrame, warehouse: Layer, buckets: int = BUCKETS
) -> DataStreamWriter:
    """Create a writer for the SCD Type 2 price history. ``track`` snapshots must arrive complete and in order."""
    table = warehouse.ensure(
        replace(PRICE_HISTORY, slice_by=bucket_of("nk_track_id", buckets))
    )
    return create_stream_writer(tracks, warehouse, PRICE_HISTORY).foreachBatch(
        lambda batch, _: merge_track_batch(table, batch)
    )


def stream_dim_customer(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Stream all customer rows out of order, across a restart, and return the final dimension."""
    tables = open_extracts(spark, extracts)
    warehouse = Layer.scratch(spark)
    replay_out_of_order(
        tables,
        "web_customer",
        warehouse,
        partial(customer_writer, ods=tables, warehouse=warehouse),
    )
    attributes = [
        "first_name",
        "last_name",
        "city",
        "country",
        "email",
        "nk_employee_id",
        "employee_last_name",
    ]
    return warehouse[LIVE_CUSTOMERS.name].select(
        "nk_customer_id", "tk_customer", *attributes, LOAD_TIMESTAMP
    )


def stream_track_history(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Stream the track snapshots in order, restarting between batches, and return every price version."""
    tables = open_extracts(spark, extracts)
    warehouse = Layer.scratch(spark)
    replay_in_load_order(
        tables, ["track"], warehouse, partial(track_history_writer, warehouse=warehouse)
    )
    return warehouse[PRICE_HISTORY.name].drop(LOAD_TIMESTAMP)
