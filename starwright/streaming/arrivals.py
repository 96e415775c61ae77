"""Helpers for streaming from a landing folder and running streaming queries from a scheduler."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starwright.model import SOURCE_TABLES
from starwright.schema import TableSpec
from starwright.sources.catalog import Layer

BATCH_ID = "batch_id"
"""Column holding the ID of the micro-batch that wrote each row."""


def read_landing_stream(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source table, including its load timestamp, from the Parquet files in ``<landing_dir>/<name>``."""
    reader = spark.readStream.schema(SOURCE_TABLES[name].stamped().ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files over a week older than the newest one, which would drop late-arriving data.
    return reader.option("maxFileAge", "36500d").parquet(f"{landing_dir}/{name}")


def create_stream_writer(
    stream_df: DataFrame, layer: Layer, target_spec: TableSpec
) -> DataStreamWriter:
    """Create a stream writer that stores its checkpoint in the target table's layer."""
    return stream_df.writeStream.option(
        "checkpointLocation", f"{layer.folder}/_progress/{target_spec.name}"
    )


def drain(writer: DataStreamWriter) -> None:
    """Process all data available since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_one_batch(writer: DataStreamWriter) -> None:
    """Process the next micro-batch, then stop even if more data is pending."""
    query = writer.trigger(processingTime="36500 days").start()
    try:
        while query.lastProgress is None and not query.awaitTermination(0.05):
            if query.status["message"] == "Waiting for next trigger":
                break
    finally:
        query.stop()
