"""Views of the timestamped source tables: point-in-time filters, latest rows and warehouse column names."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import timestamp_ntz_literal
from starwright.model import SOURCE_TABLES, STORE_TABLES
from starwright.operators.snapshots import (
    drop_superseded,
    get_latest_per_key,
    get_latest_load_time,
    deduplicate_per_load,
)
from starwright.schema import LOAD_TIMESTAMP, Field
from starwright.sources.tables import (
    LazyTables,
    Tables,
    filter_tables,
    read_parquet_folder,
)

# Source-to-warehouse column mappings: natural keys for all tables, then table-specific attributes.
_NATURAL_KEYS = {
    "artist_id": "nk_artist_id",
    "album_id": "nk_album_id",
    "track_id": "nk_track_id",
    "genre_id": "nk_genre_id",
    "media_type_id": "nk_mediatype_id",
    "playlist_id": "nk_playlist_id",
    "employee_id": "nk_employee_id",
    "support_rep_id": "nk_employee_id",
    "customer_id": "nk_customer_id",
    "invoice_id": "nk_invoice_id",
    "invoice_line_id": "nk_invoice_line_id",
}
_ATTRIBUTES = {
    "track": {"unit_price": "track_unitprice"},
    "employee": {
        "first_name": "employee_first_name",
        "last_name": "employee_last_name",
        "title": "employee_title",
    },
}
_TIMESTAMPED_SPECS = {name: spec.stamped() for name, spec in SOURCE_TABLES.items()}

Extracts = str | PathLike | Tables
"""A directory of timestamped source tables, or any collection of such tables, such as an ODS layer."""


def open_extracts(spark: SparkSession, extracts: Extracts) -> Tables:
    """Return the timestamped source tables, reading ``<name>.parquet`` if given a directory."""
    return (
        read_parquet_folder(spark, str(extracts), _TIMESTAMPED_SPECS)
        if isinstance(extracts, str | PathLike)
        else extracts
    )


def get_legacy_star(tables: Tables) -> Tables:
    """Return the legacy loader's star schema tables, stored with the extracts as ``old_<name>``."""
    return LazyTables(lambda name: tables[f"old_{name}"])


def filter_loaded_before(tables: Tables, cutoff: date | datetime) -> Tables:
    """Filter the tables to rows loaded strictly before ``cutoff``."""
    return filter_tables(tables, F.col(LOAD_TIMESTAMP) < timestamp_ntz_literal(cutoff))


def filter_loaded_through(tables: Tables, cutoff: datetime) -> Tables:
    """Filter the tables to rows loaded at or before ``cutoff``."""
    return filter_tables(tables, F.col(LOAD_TIMESTAMP) <= timestamp_ntz_literal(cutoff))


def filter_loaded_after(tables: Tables, cutoff: datetime | None) -> Tables:
    """Filter the tables to rows loaded after ``cutoff``, or return all rows if it is ``None``."""
    return (
        tables
        if cutoff is None
        else filter_tables(
            tables, F.col(LOAD_TIMESTAMP) > timestamp_ntz_literal(cutoff)
        )
    )


def filter_loaded_at(tables: Tables, load_time: datetime) -> Tables:
    """Filter the tables to rows loaded exactly at ``load_time``."""
    return filter_tables(
        tables, F.col(LOAD_TIMESTAMP) == timestamp_ntz_literal(load_time)
    )


def get_current_source(tables: Tables) -> Tables:
    """Return each web table's latest load and the latest store extract, without the load timestamp."""

    def read_latest_snapshot(name: str) -> DataFrame:
        batch_tables = STORE_TABLES if name in STORE_TABLES else [name]
        latest_load_time = get_latest_load_time(
            *[tables[table_name] for table_name in batch_tables]
        )
        return (
            tables[name]
            .filter(F.col(LOAD_TIMESTAMP) == latest_load_time)
            .drop(LOAD_TIMESTAMP)
        )

    return LazyTables(read_latest_snapshot)


def read_renamed(tables: Tables, name: str) -> DataFrame:
    """Read all rows of a table, using warehouse column names."""
    df = tables[name]
    return df.toDF(*[_to_warehouse_column_name(name, column) for column in df.columns])


def get_renamed_fields(name: str) -> list[Field]:
    """Return a source table's schema fields, using warehouse column names."""
    return [
        replace(field, name=_to_warehouse_column_name(name, field.name))
        for field in SOURCE_TABLES[name].fields
    ]


def get_natural_key(name: str) -> list[str]:
    """Return a source table's natural key columns, using warehouse column names."""
    return [
        _to_warehouse_column_name(name, column) for column in SOURCE_TABLES[name].key
    ]


def read_keyed_rows(tables: Tables, name: str) -> DataFrame:
    """Read the rows whose first natural key column is not null, using warehouse column names."""
    return read_renamed(tables, name).filter(F.isnotnull(get_natural_key(name)[0]))


def latest(
    tables: Tables, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest row per natural key, optionally limited to the key and ``columns``."""
    return get_latest_per_key(
        read_keyed_rows(tables, name), get_natural_key(name), columns
    )


def get_latest_prefiltered(
    tables: Tables,
    name: str,
    columns: Sequence[str] | None = None,
    since: Column | None = None,
) -> DataFrame:
    """Compute ``latest`` for a large table with one key column, scanning keys to prune old rows before the shuffle."""
    (key,) = get_natural_key(name)
    return get_latest_per_key(
        drop_superseded(read_keyed_rows(tables, name), key, since), [key], columns
    )


def per_load(
    tables: Tables, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate by natural key and load timestamp, optionally limiting the other columns to ``columns``."""
    return deduplicate_per_load(
        read_keyed_rows(tables, name), get_natural_key(name), columns
    )


def first_seen(tables: Tables, name: str, alias: str) -> DataFrame:
    """Return each natural key with its earliest load timestamp as ``alias``."""
    return (
        read_keyed_rows(tables, name)
        .groupBy(*get_natural_key(name))
        .agg(F.min(LOAD_TIMESTAMP).alias(alias))
    )


def _to_warehouse_column_name(table: str, column: str) -> str:
    return (_NATURAL_KEYS | _ATTRIBUTES.get(table, {})).get(
        column.lower(), column.lower()
    )
