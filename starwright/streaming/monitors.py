"""Streaming store metrics: hourly revenue and counts of orphan invoice lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starwright.functions.dates import hour_start, weekday_name
from starwright.functions.money import REVENUE_TYPE
from starwright.model import MONEY, STORE, ids
from starwright.operators.joins import union_by_name
from starwright.plans.extracts import Extracts, first_seen, open_extracts
from starwright.schema import LOAD_TIMESTAMP, Field, TableSpec, month_of
from starwright.session import materialize
from starwright.sources.catalog import Layer, Table
from starwright.sources.tables import Tables
from starwright.streaming.arrivals import BATCH_ID, create_stream_writer
from starwright.streaming.playback import replay_out_of_order

RECEIPTS = TableSpec(
    "store_receipts",
    [*ids("invoice_id"), Field("invoice_date", "timestamp_ntz"), Field("total", MONEY)],
    slice_by=month_of("invoice_date"),
)
HOURLY_REVENUE = TableSpec(
    "hourly_store_takings",
    [
        Field("hour_start", "timestamp_ntz"),
        Field("weekday"),
        Field("receipts", "bigint"),
        Field("takings", REVENUE_TYPE),
        Field("largest", MONEY),
        *ids(BATCH_ID),
    ],
)
_PROBLEMS = ["no_track", "unknown_track", "early_track"]
ORPHAN_COUNTS = TableSpec(
    "store_orphan_counts",
    [
        Field(LOAD_TIMESTAMP, "timestamp_ntz"),
        *[Field(name, "bigint") for name in ("lines", *_PROBLEMS)],
        Field("warning", "boolean"),
        *ids(BATCH_ID),
    ],
)


def _is_batch_applied(totals: Table, batch_id: int) -> bool:
    """Check the last batch ID, which is written with the running totals, so no batch is applied twice."""
    last_batch_id = totals.greatest(BATCH_ID)
    return last_batch_id is not None and batch_id <= last_batch_id


def add_takings(batch: DataFrame, batch_id: int, warehouse: Layer) -> None:
    """Deduplicate a micro-batch's receipts and upsert the hourly revenue aggregates.

    A receipt is a non-null invoice ID, timestamp and total. Duplicates can arrive arbitrarily late,
    so receipts are stored in a table rather than in unbounded streaming state.
    Only the batch's months are read and only its hours are recomputed, so replays are idempotent.
    """
    receipts_table = warehouse.ensure(RECEIPTS)
    hourly_table = warehouse.ensure(HOURLY_REVENUE)
    incoming_df = (
        batch.select("invoice_id", "invoice_date", F.col("total").try_cast(MONEY))
        .dropna()
        .distinct()
    )
    if not (months := receipts_table.slices_of(incoming_df)):
        return
    receipts_table.append(
        incoming_df.join(receipts_table.read(months), incoming_df.columns, "anti")
    )
    hour = hour_start(F.col("invoice_date")).alias("hour_start")
    aggregations = [
        F.count("*").alias("receipts"),
        F.sum("total").alias("takings"),
        F.max("total").alias("largest"),
    ]
    affected_hours_df = incoming_df.select(hour).distinct()
    updates_df = (
        receipts_table.read(months)
        .groupBy(hour)
        .agg(*aggregations)
        .join(affected_hours_df, "hour_start", "semi")
    )
    updates_df = updates_df.withColumns(
        {"weekday": weekday_name("hour_start"), BATCH_ID: F.lit(batch_id)}
    )
    hourly_table.overwrite(
        union_by_name(
            [
                updates_df,
                hourly_table.read().join(affected_hours_df, "hour_start", "anti"),
            ]
        )
    )


def takings_writer(invoices: DataFrame, warehouse: Layer) -> DataStreamWriter:
    """Build a writer that updates hourly revenue from possibly duplicated, out-of-order ``store_invoice`` rows."""
    warehouse.ensure(HOURLY_REVENUE)
    return create_stream_writer(invoices, warehouse, HOURLY_REVENUE).foreachBatch(
        partial(add_takings, warehouse=warehouse)
    )


def add_orphan_counts(
    batch: DataFrame, batch_id: int, catalogue: DataFrame, warehouse: Layer
) -> None:
    """Increment each extract's counts of lines whose track is null, unknown, or ``catalogued`` after that extract."""
    counts_table = warehouse.ensure(ORPHAN_COUNTS)
    if _is_batch_applied(counts_table, batch_id):
        return
    track_counts_df = batch.groupBy(
        LOAD_TIMESTAMP, F.col("track_id").alias("nk_track_id")
    ).agg(F.count("*").alias("lines"))
    conditions = [
        F.isnull("nk_track_id"),
        F.isnotnull("nk_track_id") & F.isnull("catalogued"),
        F.col("catalogued") > F.col(LOAD_TIMESTAMP),
    ]
    batch_counts_df = track_counts_df.join(
        catalogue, "nk_track_id", "left"
    ).withColumns(
        {
            name: F.when(condition, F.col("lines")).otherwise(0)
            for name, condition in zip(_PROBLEMS, conditions)
        }
    )
    counts_table.overwrite(
        union_by_name([counts_table.read(), batch_counts_df])
        .groupBy(LOAD_TIMESTAMP)
        .agg(*[F.sum(name).alias(name) for name in ("lines", *_PROBLEMS)])
        .withColumns({"warning": F.greatest(*_PROBLEMS) > 0, BATCH_ID: F.lit(batch_id)})
    )


def orphan_writer(lines: DataFrame, ods: Tables, warehouse: Layer) -> DataStreamWriter:
    """Build a writer that updates orphan counts per micro-batch of possibly out-of-order ``store_invoice_line`` rows."""
    warehouse.ensure(ORPHAN_COUNTS)
    process_batch = partial(
        add_orphan_counts,
        catalogue=materialize(first_seen(ods, "track", "catalogued")),
        warehouse=warehouse,
    )
    return create_stream_writer(lines, warehouse, ORPHAN_COUNTS).foreachBatch(
        process_batch
    )


def stream_hourly_store_takings(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Replay store invoices out of order, across a restart, and return revenue per clock hour."""
    tables = open_extracts(spark, extracts)
    warehouse = Layer.scratch(spark)
    replay_out_of_order(
        tables, STORE.invoices, warehouse, partial(takings_writer, warehouse=warehouse)
    )
    return warehouse[HOURLY_REVENUE.name].drop(BATCH_ID)


def stream_orphan_monitor(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Replay store invoice lines out of order and return the orphan line counts for each extract."""
    tables = open_extracts(spark, extracts)
    warehouse = Layer.scratch(spark)
    replay_out_of_order(
        tables,
        STORE.lines,
        warehouse,
        partial(orphan_writer, ods=tables, warehouse=warehouse),
    )
    return warehouse[ORPHAN_COUNTS.name].drop(BATCH_ID)
