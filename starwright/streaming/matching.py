"""Join the streams of store invoice lines and invoices, where either side can arrive first.

Rows are buffered in a table partitioned by batch ID, and each micro-batch is matched using batch joins.
Spark's stream-stream join would keep months of lines in state stores, and could neither split a
skewed invoice key across tasks nor deduplicate before the shuffle.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starwright.model import STORE, ids
from starwright.operators.joins import lookup_join, union_by_name
from starwright.plans.extracts import Extracts, open_extracts
from starwright.schema import LOAD_TIMESTAMP, Field, TableSpec
from starwright.sources.catalog import Layer, Table
from starwright.streaming.arrivals import BATCH_ID, create_stream_writer
from starwright.streaming.playback import replay_in_load_order

MAX_GAP = timedelta(days=130)
"""Maximum absolute difference between the load timestamps of a line and its invoice."""

_FIELDS = [
    *ids("invoice_line_id", "invoice_id"),
    Field("line_at", "timestamp_ntz"),
    Field("invoice_at", "timestamp_ntz"),
    *ids(BATCH_ID),
]
# A buffered row has either line_at or invoice_at set; a matched row has both.
PENDING_ROWS = TableSpec("store_rows_waiting", _FIELDS, partition_by=BATCH_ID)
MATCHES = TableSpec("store_line_matches", _FIELDS, partition_by=BATCH_ID)


def match_writer(
    invoices: DataFrame, lines: DataFrame, ods: Layer, max_gap: timedelta = MAX_GAP
) -> DataStreamWriter:
    """Create a writer that stores every line-invoice match. Each stream must arrive in load timestamp order."""
    streams = [
        lines.select(
            "invoice_line_id", "invoice_id", F.col(LOAD_TIMESTAMP).alias("line_at")
        ).dropna(),
        invoices.select(
            "invoice_id", F.col(LOAD_TIMESTAMP).alias("invoice_at")
        ).dropna(),
    ]
    ods.ensure(MATCHES)
    writer = create_stream_writer(union_by_name(streams), ods, MATCHES)
    return writer.foreachBatch(partial(match_batch, ods=ods, max_gap=max_gap))


def match_batch(
    batch: DataFrame, batch_id: int, ods: Layer, max_gap: timedelta = MAX_GAP
) -> None:
    """Join new lines to all buffered invoices and new invoices to earlier lines, then write the matches."""
    buffer_table = ods.ensure(PENDING_ROWS)
    _evict_expired_batches(buffer_table, batch_id, max_gap)
    incoming_df = buffer_table.overwrite_partition(batch.distinct(), batch_id)
    previous_df = buffer_table.read().filter(F.col(BATCH_ID) < batch_id)

    def match_lines(
        line_source_df: DataFrame, invoice_source_df: DataFrame
    ) -> DataFrame:
        lines = line_source_df.filter(F.isnotnull("line_at")).drop(
            "invoice_at", BATCH_ID
        )
        invoices = invoice_source_df.filter(F.isnotnull("invoice_at")).select(
            "invoice_id", "invoice_at"
        )
        within_max_gap = F.abs(F.col("invoice_at") - F.col("line_at")) <= F.lit(max_gap)
        return lookup_join(lines, invoices, "invoice_id", "inner", where=within_max_gap)

    matched_df = union_by_name(
        [
            match_lines(incoming_df, buffer_table.read()),
            match_lines(previous_df, incoming_df),
        ]
    )
    ods.ensure(MATCHES).overwrite_partition(matched_df, batch_id)


def _evict_expired_batches(
    buffer_table: Table, batch_id: int, max_gap: timedelta
) -> None:
    """Drop buffered batches that are more than ``max_gap`` behind the high-water marks of both streams.

    Only completed batches advance the high-water marks, so a replayed batch still finds all its matches.
    """
    completed_df = buffer_table.read().filter(F.col(BATCH_ID) < batch_id)
    batch_stats = (
        completed_df.groupBy(BATCH_ID)
        .agg(F.max("line_at"), F.max("invoice_at"))
        .collect()
    )
    high_water_marks = [
        max(filter(None, (row[index] for row in batch_stats)), default=None)
        for index in (1, 2)
    ]
    if None in high_water_marks:
        return
    for buffered_batch_id, *max_timestamps in batch_stats:
        if max(filter(None, max_timestamps)) + max_gap < min(high_water_marks):
            buffer_table.drop_partition(buffered_batch_id)


def stream_header_line_join(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Stream both store tables and return each line's first match time and whether it arrived before its invoice."""
    tables = open_extracts(spark, extracts)
    ods = Layer.scratch(spark, "ods")
    replay_in_load_order(
        tables, [STORE.invoices, STORE.lines], ods, partial(match_writer, ods=ods)
    )
    return (
        ods[MATCHES.name]
        .groupBy("invoice_line_id", "invoice_id")
        .agg(
            F.min(F.greatest("line_at", "invoice_at")).alias("matched_at"),
            F.min("line_at").alias("line_at"),
            F.min("invoice_at").alias("invoice_at"),
        )
        .withColumn("waited", F.col("invoice_at") > F.col("line_at"))
    )
