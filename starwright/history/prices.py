"""Track price history and point-in-time sales analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.labels import differing_fields
from starwright.functions.money import revenue
from starwright.model import DIM_TRACK, WEB
from starwright.operators.joins import lookup_join
from starwright.operators.snapshots import get_latest_load_time, deduplicate_per_load
from starwright.operators.versions import classify_changes, compare_to_current
from starwright.plans.extracts import Extracts, open_extracts
from starwright.plans.sales import get_invoiced_lines
from starwright.plans.tracks import backfill_tracks, build_price_versions
from starwright.schema import LOAD_TIMESTAMP
from starwright.sources.catalog import Layer

TRACK_ID = "nk_track_id"


def scd2_backfill(
    spark: SparkSession, extracts: Extracts, read_parents: bool = False
) -> DataFrame:
    """Backfill the track dimension's full price history and return its versions, omitting parent name columns."""
    warehouse = Layer.scratch(spark)
    backfill_tracks(open_extracts(spark, extracts), warehouse, read_parents)
    attributes = ["track_name", "nk_album_id", "nk_genre_id", "track_unitprice"]
    return warehouse[DIM_TRACK.name].select(
        "tk_track", TRACK_ID, *attributes, "start_date", "end_date", "is_active"
    )


def point_in_time_keys(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Join each web sale to the track version valid on its date, and compare the price paid with the list price.

    Sales with a null date, or dated before the track's first load, match the first version.
    """
    tables = open_extracts(spark, extracts)
    versions = build_price_versions(tables)
    sale_date = F.col("date_")
    is_first_version = F.col("version_no") == 1
    has_started = is_first_version | (F.col("start_date") <= sale_date)
    has_not_ended = (
        (F.col("is_active") == 1) | sale_date.isNull() | (sale_date < F.col("end_date"))
    )
    sales = lookup_join(
        get_invoiced_lines(tables, [WEB]),
        versions,
        TRACK_ID,
        "inner",
        where=has_started & has_not_ended,
    )
    return sales.select(
        "nk_invoice_line_id",
        TRACK_ID,
        "date_",
        "version_no",
        F.col("track_unitprice").alias("list_price"),
        "unit_price",
        (F.col("unit_price") - F.col("track_unitprice")).alias("price_gap"),
    )


def price_change_impact(
    spark: SparkSession, extracts: Extracts, days: int = 28
) -> DataFrame:
    """Aggregate a track's web sales over ``days`` before and after each price change, whose date counts as after."""
    tables = open_extracts(spark, extracts)
    changes = (
        build_price_versions(tables)
        .filter(F.col("change") == "changed")
        .select(
            TRACK_ID,
            F.col(LOAD_TIMESTAMP).alias("changed_at"),
            F.col("previous.track_unitprice").alias("old_price"),
            F.col("track_unitprice").alias("new_price"),
        )
    )
    # Pre-aggregate to limit join skew: even a popular track has only one row per day.
    daily_sales = get_invoiced_lines(tables, [WEB]).groupBy(TRACK_ID, "date_")
    daily_sales = daily_sales.agg(
        F.count("*").alias("lines"), revenue().alias("revenue")
    )

    day_offset = F.datediff("date_", F.col("changed_at").cast("date"))
    metrics = []
    for period, in_period in {
        "before": day_offset < 0,
        "after": day_offset >= 0,
    }.items():
        metrics.append(
            F.zeroifnull(F.sum(F.when(in_period, F.col("lines")))).alias(
                f"lines_{period}"
            )
        )
        metrics.append(
            revenue(F.when(in_period, F.col("revenue"))).alias(f"revenue_{period}")
        )
    join_condition = (F.col(TRACK_ID) == F.col("sold_track")) & day_offset.between(
        -days, days - 1
    )
    joined = changes.join(
        daily_sales.withColumnRenamed(TRACK_ID, "sold_track"), join_condition, "left"
    )
    return joined.groupBy(*changes.columns).agg(*metrics)


def track_dimension_drift(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Find active track versions that are stale because the merge ignores deletes and non-price updates.

    ``stale_columns`` lists the source columns that have changed since the version was created.
    """
    tracks = open_extracts(spark, extracts)["track"]
    untracked_columns = [
        name
        for name in tracks.columns
        if name not in ("track_id", "unit_price", LOAD_TIMESTAMP)
    ]
    compared = compare_to_current(
        deduplicate_per_load(tracks, ["track_id"]), "track_id", ["unit_price"]
    )
    row = F.struct(LOAD_TIMESTAMP, *untracked_columns)
    active_and_latest = (
        classify_changes(compared, ["unit_price"])
        .groupBy("track_id")
        .agg(
            F.max(F.when(F.col("change") != "unchanged", row)).alias("active"),
            F.max(row).alias("last"),
        )
    )
    return active_and_latest.select(
        F.col("track_id").alias(TRACK_ID),
        F.col("active")[LOAD_TIMESTAMP].cast("date").alias("start_date"),
        (F.col("last")[LOAD_TIMESTAMP] < get_latest_load_time(tracks)).alias("deleted"),
        differing_fields(F.col("active"), F.col("last"), untracked_columns).alias(
            "stale_columns"
        ),
    ).filter(F.col("deleted") | (F.col("stale_columns") != ""))
