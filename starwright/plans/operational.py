"""Load the operational data store (ODS), which holds staged rows with their load timestamp.

Web tables retain every snapshot, one partition per load. Store tables retain only the latest extract.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from starwright.functions.dates import timestamp_ntz_literal
from starwright.model import STORE_TABLES, WEB_TABLES
from starwright.operators.joins import update_by_key
from starwright.plans.reporting import Counts, log_counts
from starwright.schema import LOAD_TIMESTAMP, TableSpec
from starwright.session import run_concurrently, list_folder
from starwright.sources.catalog import Layer, Table, overwrite_together
from starwright.sources.tables import Tables

_STREAM_LOG = "_spark_metadata"


def stamped(rows: DataFrame, run_time: datetime) -> DataFrame:
    """Add the load timestamp column, set to ``run_time``."""
    return rows.withColumn(LOAD_TIMESTAMP, timestamp_ntz_literal(run_time))


def ensure_history_table(
    ods: Layer, name: str, template: DataFrame, streamed: bool = False
) -> Table:
    """Return the snapshot history table, creating it or adding missing columns from the schema of ``template``.

    Readers of a ``streamed`` table see only the files in the streaming metadata log. Mixing streaming and
    batch writes would silently hide rows, so requesting the other write mode raises ``ValueError``.
    """
    spec = TableSpec.of(
        name, template.drop(LOAD_TIMESTAMP), partition_by=LOAD_TIMESTAMP
    ).stamped()
    is_new, table = name not in ods, ods.ensure(spec)
    if is_new:
        return table
    has_stream_log = _STREAM_LOG in list_folder(ods.spark, table.location)
    if has_stream_log != streamed and (has_stream_log or not table.is_empty()):
        raise ValueError(
            f"{table.name} is written by {'a stream' if has_stream_log else 'batch loads'} only"
        )
    table.add_columns(spec.fields)
    return table


def import_history(
    history: Tables, ods: Layer, table_names: Iterable[str] = tuple(WEB_TABLES)
) -> None:
    """Overwrite ODS tables with snapshots that already have load timestamps, e.g. when migrating from another system."""

    def copy_table(name: str) -> None:
        ensure_history_table(ods, name, history[name]).overwrite(history[name])

    run_concurrently(
        ods.spark, {name: partial(copy_table, name) for name in table_names}
    )


def append_snapshot(
    staging: Tables,
    ods: Layer,
    run_time: datetime,
    table_names: Iterable[str] = tuple(WEB_TABLES),
) -> dict[str, Counts]:
    """Append each staged table to its history table, using ``run_time`` as the shared load timestamp.

    Each table's snapshot is published atomically, and tables that already have it are skipped,
    so an interrupted load can be resumed by rerunning with the same ``run_time``.
    """

    def append_table(name: str) -> Counts:
        table = ensure_history_table(ods, name, staging[name])
        if table.has_partition(run_time):
            return log_counts(table.name, {"loaded": 0})
        return log_counts(
            table.name,
            {"loaded": table.overwrite_partition(staging[name], run_time).count()},
        )

    return run_concurrently(
        ods.spark, {name: partial(append_table, name) for name in table_names}
    )


def replace_snapshot(
    staging: Tables,
    ods: Layer,
    run_time: datetime,
    table_names: Iterable[str] = tuple(STORE_TABLES),
) -> dict[str, Counts]:
    """Overwrite ODS tables with the staged rows, using ``run_time`` as the shared load timestamp."""
    tables = {
        name: ods.ensure(TableSpec.of(name, staging[name]).stamped())
        for name in table_names
    }
    overwrite_together(
        ods.spark,
        {table: stamped(staging[name], run_time) for name, table in tables.items()},
    )

    def count_rows(name: str) -> Counts:
        return log_counts(
            tables[name].name, dict.fromkeys(("extracted", "loaded"), ods[name].count())
        )

    return run_concurrently(
        ods.spark, {name: partial(count_rows, name) for name in tables}
    )


def update_history(ods: Layer, name: str, changes: DataFrame, key: str) -> DataFrame:
    """Apply ``changes``, such as new track prices, to every snapshot, preserving load timestamps.

    Returns the updated table contents. A failed update loses no rows and is safe to retry.
    """
    table = ensure_history_table(ods, name, ods[name])
    return table.overwrite(update_by_key(table.read(), changes, key))
