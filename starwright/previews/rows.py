"""Previews of the steps that read, timestamp and deduplicate rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.defaults import RUN_TIME
from starwright.model import STORE, WEB
from starwright.plans.extracts import (
    Extracts,
    get_current_source,
    latest,
    get_natural_key,
    open_extracts,
    read_renamed,
)
from starwright.plans.operational import stamped
from starwright.schema import LOAD_TIMESTAMP


def scan_table(
    spark: SparkSession, extracts: Extracts, table: str = WEB.lines
) -> DataFrame:
    """Return all rows and columns that staging would read from a source table."""
    return get_current_source(open_extracts(spark, extracts))[table]


def stamp_load(
    spark: SparkSession,
    extracts: Extracts,
    table: str = WEB.lines,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return the rows that a load at ``run_time`` would write to the operational data store."""
    return stamped(scan_table(spark, extracts, table), run_time)


def project_columns(
    spark: SparkSession, extracts: Extracts, table: str = "track"
) -> DataFrame:
    """Return a table's full history with columns renamed to their warehouse names."""
    return read_renamed(open_extracts(spark, extracts), table)


def sort_by_keys(
    spark: SparkSession, extracts: Extracts, table: str = "playlist"
) -> DataFrame:
    """Sort a table's full history by natural key and load timestamp, nulls last, to show how each record changed."""
    sort_order = [
        F.asc_nulls_last(name) for name in (*get_natural_key(table), LOAD_TIMESTAMP)
    ]
    return project_columns(spark, extracts, table).orderBy(*sort_order)


def dedup_keep_last(
    spark: SparkSession, extracts: Extracts, table: str = STORE.lines
) -> DataFrame:
    """Deduplicate a table as the loads do, keeping the latest row for each id."""
    return latest(open_extracts(spark, extracts), table)
