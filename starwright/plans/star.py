"""Queries over a stored star schema: fact-to-dimension joins and control totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.money import revenue
from starwright.model import (
    BRIDGE,
    CHANNEL,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PLAYLIST,
    DIM_TRACK,
    FACT_SALES,
    WAREHOUSE_TABLES,
    WEB,
    Channel,
)
from starwright.operators.joins import lookup_join, union_by_name
from starwright.sources.tables import Tables


def in_channel(channel: Channel) -> Column:
    """Return a predicate matching the channel's facts. Legacy facts with a null channel count as web sales."""
    return F.coalesce(CHANNEL, F.lit(WEB.name)) == channel.name


def join_fact_dimensions(
    warehouse: Tables,
    track: Sequence[str] = (),
    customer: Sequence[str] = (),
    day: Sequence[str] = (),
) -> DataFrame:
    """Enrich all stored facts with the requested track, customer and date dimension attributes."""
    facts = warehouse[FACT_SALES.name]
    if track:
        facts = lookup_join(
            facts, warehouse[DIM_TRACK.name].select("tk_track", *track), "tk_track"
        )
    if customer:
        facts = lookup_join(
            facts,
            warehouse[DIM_CUSTOMER.name].select("tk_customer", *customer),
            "tk_customer",
        )
    if day:
        facts = lookup_join(
            facts,
            warehouse[DIM_DATE.name].select(F.col("invoice_date").alias("date_"), *day),
            "date_",
        )
    return facts


def count_playlists_per_version(warehouse: Tables) -> DataFrame:
    """Count ``playlists`` per track version in the bridge, ignoring playlists missing from the dimension."""
    valid_links = lookup_join(
        warehouse[BRIDGE.name], warehouse[DIM_PLAYLIST.name], "nk_playlist_id", "semi"
    )
    return valid_links.groupBy("tk_track").agg(F.count("*").alias("playlists"))


def summarize_version_usage(warehouse: Tables) -> DataFrame:
    """Return each track version's price, validity period, and counts of referencing bridge rows and web facts."""
    bridge_counts = (
        warehouse[BRIDGE.name]
        .groupBy("tk_track")
        .agg(F.count("*").alias("bridge_rows"))
    )
    web_fact_counts = (
        warehouse[FACT_SALES.name]
        .filter(in_channel(WEB))
        .groupBy("tk_track")
        .agg(F.count("*").alias("web_facts"))
    )
    return (
        warehouse[DIM_TRACK.name]
        .select(
            "tk_track",
            "nk_track_id",
            "track_unitprice",
            "start_date",
            "end_date",
            "is_active",
        )
        .join(bridge_counts, "tk_track", "left")
        .join(web_fact_counts, "tk_track", "left")
        .fillna(0, ["bridge_rows", "web_facts"])
    )


def compute_daily_control_totals(warehouse: Tables) -> DataFrame:
    """Compute the fact count, distinct customers, distinct tracks and revenue per channel and day."""
    return (
        join_fact_dimensions(warehouse, track=["nk_track_id"])
        .groupBy(CHANNEL, "date_")
        .agg(
            F.count("*").alias("facts"),
            F.count_distinct("tk_customer").alias("customers"),
            F.count_distinct("nk_track_id").alias("tracks"),
            revenue().alias("revenue"),
        )
    )


def check_table_health(warehouse: Tables) -> DataFrame:
    """Return each table's ``row_count`` and its count of rows with an orphaned track or customer key (``dangling``)."""

    def check_table(name: str) -> DataFrame:
        df, is_orphan = warehouse[name], F.lit(False)
        for dimension in (DIM_TRACK, DIM_CUSTOMER):
            (key,) = dimension.key
            if key in df.columns and name != dimension.name:
                match_flag = f"_has_{key}"
                df = lookup_join(
                    df,
                    warehouse[dimension.name].select(
                        key, F.lit(True).alias(match_flag)
                    ),
                    key,
                )
                is_orphan |= F.isnull(match_flag)
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(is_orphan).alias("dangling"),
        )

    return union_by_name(check_table(name) for name in WAREHOUSE_TABLES)


def row_checksum(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash. ``xxhash64`` skips nulls, so each column's null flag is hashed as well."""
    return F.xxhash64(*columns, *[F.isnull(column) for column in columns])


def compute_table_fingerprints(warehouse: Tables) -> DataFrame:
    """Compute each table's ``row_count``, maximum surrogate key and a ``checksum`` of all its values.

    The checksum is independent of row order and file layout, so it can be used to compare two copies of a warehouse.
    """

    def compute_fingerprint(name: str) -> DataFrame:
        spec = WAREHOUSE_TABLES[name]
        surrogate_key = (
            F.col(spec.key[0])
            if spec.key[0].startswith("tk_")
            else F.lit(None).cast("bigint")
        )
        return warehouse[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.max(surrogate_key).alias("greatest_key"),
            F.zeroifnull(F.bit_xor(row_checksum(spec.columns))).alias("checksum"),
        )

    return union_by_name(compute_fingerprint(name) for name in WAREHOUSE_TABLES)
