"""Previews of the steps that build the track and customer dimensions and the bridge table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.defaults import EARLIER_RUN_DATE
from starwright.model import DIM_TRACK
from starwright.operators import versions
from starwright.operators.joins import lookup_join
from starwright.plans.customers import get_current_customers
from starwright.plans.dimensions import get_active_versions
from starwright.plans.extracts import (
    Extracts,
    latest,
    open_extracts,
    per_load,
    filter_loaded_before,
)
from starwright.plans.playlists import all_links
from starwright.plans.tracks import (
    TRACKED_COLUMNS,
    get_current_tracks,
    build_price_versions,
)
from starwright.schema import LOAD_TIMESTAMP

TRACK_ID = "nk_track_id"


def flatten_snowflake(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the track dimension's input: each track joined to its album, artist, genre and media type."""
    tracks = get_current_tracks(open_extracts(spark, extracts))
    return tracks.select(
        *[name for name in DIM_TRACK.columns if name in tracks.columns]
    )


def enrich_left(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the customer dimension's input: each customer enriched with their support employee."""
    return get_current_customers(open_extracts(spark, extracts))


def compare_to_current(
    spark: SparkSession, extracts: Extracts, last_run: date = EARLIER_RUN_DATE
) -> DataFrame:
    """Return each track's latest price, its active price as of ``last_run``, and the ``change`` a merge would detect."""
    tables = open_extracts(spark, extracts)
    active_tracks = latest(
        filter_loaded_before(tables, last_run), "track", TRACKED_COLUMNS
    )
    compared = versions.compare_to_current(
        latest(tables, "track", [LOAD_TIMESTAMP, *TRACKED_COLUMNS]),
        TRACK_ID,
        TRACKED_COLUMNS,
        active_tracks,
    )
    active_price = F.col("previous.track_unitprice").alias("active_price")
    return versions.classify_changes(compared, TRACKED_COLUMNS).select(
        TRACK_ID, "track_unitprice", active_price, "change"
    )


def classify_changes(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Count the tracks in each load by price change type: ``new``, ``changed`` or ``unchanged``."""
    prices = per_load(open_extracts(spark, extracts), "track", TRACKED_COLUMNS)
    classified = versions.classify_changes(
        versions.compare_to_current(prices, TRACK_ID, TRACKED_COLUMNS), TRACKED_COLUMNS
    )
    return classified.groupBy(LOAD_TIMESTAMP, "change").agg(
        F.count("*").alias("tracks")
    )


def filter_equals(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the active version of each track, with its current price and effective date."""
    active_versions = get_active_versions(
        build_price_versions(open_extracts(spark, extracts))
    )
    return active_versions.select(
        TRACK_ID, "version_no", "track_unitprice", "start_date"
    )


def expand_versions(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the bridge rows by natural key, pairing each playlist with every price version of its tracks."""
    tables = open_extracts(spark, extracts)
    links = lookup_join(
        all_links(tables), build_price_versions(tables), TRACK_ID, "inner"
    )
    return links.select("nk_playlist_id", TRACK_ID, "version_no", "is_active")
