"""Denormalized sales export for dashboard tools."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.model import CHANNEL, MONEY, ids, texts
from starwright.operators.joins import flatten_snowflake, lookup_join
from starwright.plans.extracts import Extracts, latest, open_extracts
from starwright.plans.sales import LINE_ID, get_invoiced_lines
from starwright.schema import Field, TableSpec
from starwright.session import get_shared_folder
from starwright.sources.delimited import DelimitedFiles
from starwright.sources.tables import Tables

SALES_EXTRACT = TableSpec(
    "sales_extract",
    [
        Field(CHANNEL),
        *ids(LINE_ID),
        Field("date_", "date"),
        Field("year_", "int"),
        Field("quantity", "int"),
        *texts("track_name", "album_title", "artist_name", "customer_country"),
        Field("amount", MONEY),
    ],
)


def export_sales(ods: Tables, folder: str) -> DataFrame:
    """Overwrite the export in ``folder`` with sales from both channels and read it back as a DataFrame."""
    lookups = [
        (latest(ods, "album", ["album_title", "nk_artist_id"]), "nk_album_id"),
        (latest(ods, "artist", ["artist_name"]), "nk_artist_id"),
    ]
    tracks = flatten_snowflake(
        latest(ods, "track", ["track_name", "nk_album_id"]), lookups
    )
    sales = lookup_join(
        get_invoiced_lines(ods, customer=["country"]), tracks, "nk_track_id", "inner"
    )
    sales = sales.withColumns(
        {"year_": F.year("date_"), "customer_country": F.col("country")}
    )
    return DelimitedFiles(sales.sparkSession, folder, SALES_EXTRACT).overwrite(sales)


def export_sales_extract(
    spark: SparkSession, extracts: Extracts, folder: str | None = None
) -> DataFrame:
    """Export one line of delimited text per sale, by default to a new shared folder, and read the export back."""
    return export_sales(
        open_extracts(spark, extracts),
        folder or f"{get_shared_folder(spark)}/export_{uuid.uuid4().hex}",
    )
