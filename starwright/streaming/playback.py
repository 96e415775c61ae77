"""Replay historical data through a streaming job to backfill its tables or test restart recovery."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starwright.functions.dates import timestamp_ntz_literal
from starwright.operators.snapshots import get_load_times
from starwright.schema import LOAD_TIMESTAMP
from starwright.sources.catalog import Layer
from starwright.sources.tables import Tables
from starwright.streaming.arrivals import drain, read_landing_stream, run_one_batch

BATCHES = 3


def replay_out_of_order(
    history: Tables,
    name: str,
    layer: Layer,
    writer_factory: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = BATCHES,
) -> None:
    """Repartition a table into landing files, stream one micro-batch, then restart the query to process the rest."""
    spark = layer.spark
    landing_dir = f"{layer.folder}/landing"
    files_per_batch = ceil(spark.sparkContext.defaultParallelism / num_batches)
    history[name].repartition(num_batches * files_per_batch).write.parquet(
        f"{landing_dir}/{name}"
    )
    for run in (run_one_batch, drain):
        run(
            writer_factory(
                read_landing_stream(spark, landing_dir, name, files_per_batch)
            )
        )


def replay_in_load_order(
    history: Tables,
    names: Sequence[str],
    layer: Layer,
    writer_factory: Callable[..., DataStreamWriter],
    num_batches: int = BATCHES,
) -> None:
    """Land the tables in batches of complete loads, oldest first, restarting the streaming query after each batch."""
    spark = layer.spark
    landing_dir = f"{layer.folder}/landing"
    load_times = get_load_times(*[history[name] for name in names])
    boundaries = sorted(
        {len(load_times) * i // num_batches for i in range(num_batches + 1)}
    )
    batch_filters = [
        F.col(LOAD_TIMESTAMP).between(
            timestamp_ntz_literal(load_times[start]),
            timestamp_ntz_literal(load_times[end - 1]),
        )
        for start, end in pairwise(boundaries)
    ]
    for batch_filter in batch_filters or [F.lit(False)]:
        for name in names:
            history[name].filter(batch_filter).write.parquet(
                f"{landing_dir}/{name}", mode="append"
            )
        drain(
            writer_factory(
                *[read_landing_stream(spark, landing_dir, name) for name in names]
            )
        )
