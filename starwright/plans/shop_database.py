"""Read the shop's source databases, which use CamelCase table and column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.timestamps import parse_timestamp
from starwright.model import SOURCE_TABLES
from starwright.operators.joins import union_by_name
from starwright.schema import Field, conform
from starwright.sources.tables import LazyTables, Tables

# Maps model table names to database table names. The web and store databases use the same invoice table names.
TABLE_NAMES = {
    "artist": "Artist",
    "album": "Album",
    "track": "Track",
    "employee": "Employee",
    "web_customer": "Customer",
    "playlist": "Playlist",
    "playlist_track": "PlaylistTrack",
    "web_invoice": "Invoice",
    "web_invoice_line": "InvoiceLine",
    "store_invoice": "Invoice",
    "store_invoice_line": "InvoiceLine",
}
CODE_LISTS = {"genre": "Genre", "media_type": "MediaType"}

# Columns whose model and database names differ by more than case and underscores.
COLUMN_NAMES = {
    "artist_name": "Name",
    "album_title": "Title",
    "track_name": "Name",
    "track_milliseconds": "Milliseconds",
    "track_bytes": "Bytes",
    "state_prov": "State",
    "playlist_name": "Name",
}


def read_shop_source(database: Tables) -> Tables:
    """Read the source tables from the web or store database, conformed to their declared schemas.

    Missing columns are filled with nulls and extra columns are appended unchanged. String invoice dates
    are parsed once here to keep the facts and date dimension consistent; unparseable values fail the load.
    """

    def read_table(name: str) -> DataFrame:
        rows = (
            _read_code_lists(database)
            if name == "track_code"
            else database[TABLE_NAMES[name]]
        )
        spec = SOURCE_TABLES[name]
        column_mapping = {
            COLUMN_NAMES.get(column, column).replace("_", "").lower(): column
            for column in spec.columns
        }
        rows = rows.toDF(
            *[column_mapping.get(column.lower(), column) for column in rows.columns]
        )
        if ("invoice_date", "string") in rows.dtypes:
            rows = rows.withColumn(
                "invoice_date", parse_timestamp(F.col("invoice_date"), strict=True)
            )
        extra_fields = [
            Field(column, dtype)
            for column, dtype in rows.dtypes
            if column not in spec.columns
        ]
        return conform(rows, [*spec.fields, *extra_fields])

    return LazyTables(read_table)


def _read_code_lists(database: Tables) -> DataFrame:
    return union_by_name(
        database[table]
        .select(f"{table}Id", F.lit(kind), "Name")
        .toDF("code_id", "code_kind", "code_name")
        for kind, table in CODE_LISTS.items()
    )
