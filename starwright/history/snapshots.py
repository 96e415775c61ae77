"""Derive current state, change feeds and validity periods from a history of full snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.model import WEB
from starwright.operators import snapshots
from starwright.plans.extracts import Extracts, open_extracts, read_renamed
from starwright.plans.reporting import to_dataframe
from starwright.schema import LOAD_TIMESTAMP, TableSpec
from starwright.sources.catalog import Layer, overwrite_together


def latest_per_key(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the latest record for each web invoice, its first load time, and whether it was deleted at the source."""
    invoices = open_extracts(spark, extracts)[WEB.invoices]
    current = snapshots.get_latest_per_key(
        invoices, ["invoice_id"], also=[F.min(LOAD_TIMESTAMP).alias("first_seen")]
    )
    return current.withColumn(
        "deleted", F.col(LOAD_TIMESTAMP) < snapshots.get_latest_load_time(invoices)
    )


def snapshot_change_feed(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the inserts, updates and deletes of web invoice lines between consecutive snapshots."""
    lines = open_extracts(spark, extracts)[WEB.lines]
    return snapshots.build_change_feed(
        lines, "invoice_line_id", snapshots.get_load_times(lines)
    )


def compact_history(history: DataFrame, archive: Layer, name: str) -> DataFrame:
    """Write a table's snapshots to ``name``, one row per validity period, and its load times to ``<name>_loads``."""
    load_times = snapshots.get_load_times(history)
    dfs_by_table = {
        name: snapshots.compress_snapshots(history, load_times).drop("next_load"),
        f"{name}_loads": to_dataframe(
            archive.spark,
            [(ts,) for ts in load_times],
            f"{LOAD_TIMESTAMP} timestamp_ntz",
        ),
    }
    targets = {
        archive.ensure(TableSpec.of(table_name, df)): df
        for table_name, df in dfs_by_table.items()
    }
    overwrite_together(archive.spark, targets)
    return archive[name]


def restore_history(archive: Layer, name: str) -> DataFrame:
    """Reconstruct the distinct rows of every snapshot archived by ``compact_history``."""
    return snapshots.expand_snapshots(
        archive[name], snapshots.get_load_times(archive[f"{name}_loads"])
    )


def compact_ods_history(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Compact the web invoice history to one row per validity period and return the stored table."""
    return compact_history(
        open_extracts(spark, extracts)[WEB.invoices],
        Layer.scratch(spark, "archive"),
        WEB.invoices,
    )


def bridge_membership_history(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return when each track was added to and removed from each playlist. A re-added track gets a new row."""
    memberships = read_renamed(open_extracts(spark, extracts), "playlist_track")
    return snapshots.compress_snapshots(
        memberships, snapshots.get_load_times(memberships)
    ).select(
        "nk_playlist_id",
        "nk_track_id",
        F.col("first_load").alias("added_at"),
        F.col("next_load").alias("removed_at"),
        F.isnull("next_load").cast("int").alias("is_active"),
    )
