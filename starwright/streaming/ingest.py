"""Streaming ingestion into the operational data store (ODS)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starwright.functions.money import revenue
from starwright.model import WEB
from starwright.plans.extracts import Extracts, open_extracts
from starwright.plans.operational import ensure_history_table
from starwright.schema import LOAD_TIMESTAMP
from starwright.sources.catalog import Layer
from starwright.streaming.arrivals import create_stream_writer
from starwright.streaming.playback import replay_out_of_order


def ingest_writer(rows: DataFrame, ods: Layer, name: str) -> DataStreamWriter:
    """Create a writer that appends timestamped rows to an ODS table, unchanged and exactly once.

    Spark's file sink logs the files of each committed batch, and readers see only those files. Use
    ``Layer.refreshed`` to read the latest batches. The stream must be the table's only writer, and a table
    already populated by batch loads is rejected.
    """
    table = ensure_history_table(ods, name, rows, streamed=True)
    return (
        create_stream_writer(rows, ods, table.spec)
        .format("parquet")
        .partitionBy(LOAD_TIMESTAMP)
        .option("path", table.location)
    )


def stream_ods_ingest(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Stream web invoice lines into the ODS across a restart and return the totals per load."""
    ods = Layer.scratch(spark, "ods")
    replay_out_of_order(
        open_extracts(spark, extracts),
        WEB.lines,
        ods,
        partial(ingest_writer, ods=ods, name=WEB.lines),
    )
    return (
        ods.refreshed(WEB.lines)
        .groupBy(LOAD_TIMESTAMP)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("invoice_line_id").alias("distinct_ids"),
            F.zeroifnull(F.sum("quantity")).alias("units"),
            revenue("unit_price").alias("price_sum"),
        )
    )
