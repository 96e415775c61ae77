"""The track dimension: SCD Type 2 on price, with album, artist, genre and media type denormalized."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.defaults import EARLIER_RUN_DATE, RUN_DATE
from starwright.model import DIM_TRACK
from starwright.operators.joins import flatten_snowflake, lookup_join
from starwright.operators.versions import build_new_versions, compute_validity_periods
from starwright.plans.dimensions import (
    merge_loads,
    merge_snapshot,
    get_stored_attributes,
)
from starwright.plans.extracts import (
    Extracts,
    latest,
    get_latest_prefiltered,
    open_extracts,
    per_load,
    filter_loaded_before,
)
from starwright.plans.reporting import Counts
from starwright.schema import LOAD_TIMESTAMP
from starwright.sources.catalog import Layer
from starwright.sources.tables import Tables

TRACKED_COLUMNS = ["track_unitprice"]
"""Only a price change creates a new version; other changes reach the dimension with the next price change."""

_PARENT_COLUMNS = {
    "nk_album_id": ["album_title", "nk_artist_id"],
    "nk_artist_id": ["artist_name"],
    "nk_genre_id": ["genre_name"],
    "nk_mediatype_id": ["mediatype_name"],
}

RowSelector = Callable[[Tables, str, Sequence[str]], DataFrame]
"""A function that selects rows from a table's history: ``latest`` or ``per_load``."""


def _get_code_list(
    ods: Tables, select_rows: RowSelector, kind: str, key: str, name: str
) -> DataFrame:
    codes = select_rows(ods, "track_code", ["code_name"]).filter(
        F.col("code_kind") == kind
    )
    return codes.drop("code_kind").withColumnsRenamed(
        {"code_id": key, "code_name": name}
    )


def get_genres(ods: Tables, select_rows: RowSelector = latest) -> DataFrame:
    """Return the id and name of each genre."""
    return _get_code_list(ods, select_rows, "genre", "nk_genre_id", "genre_name")


def get_track_parents(
    ods: Tables, select_rows: RowSelector = latest
) -> list[tuple[DataFrame, str]]:
    """Return the parent tables of ``track`` with their join keys, in join order."""
    return [
        (select_rows(ods, "album", ["album_title", "nk_artist_id"]), "nk_album_id"),
        (select_rows(ods, "artist", ["artist_name"]), "nk_artist_id"),
        (get_genres(ods, select_rows), "nk_genre_id"),
        (
            _get_code_list(
                ods, select_rows, "media_type", "nk_mediatype_id", "mediatype_name"
            ),
            "nk_mediatype_id",
        ),
    ]


def get_stored_parents(dimension: DataFrame) -> list[tuple[DataFrame, str]]:
    """Return parent tables and join keys like ``get_track_parents``, but derived from the stored dimension."""
    return [
        (get_stored_attributes(dimension, key, columns, "tk_track"), key)
        for key, columns in _PARENT_COLUMNS.items()
    ]


def get_current_tracks(
    ods: Tables, parents: Sequence[tuple[DataFrame, str]] | None = None
) -> DataFrame:
    """Return the latest row per track, joined to ``parents`` (by default, the parent tables in ``ods``)."""
    return _join_parent_names(
        latest(ods, "track").drop(LOAD_TIMESTAMP),
        get_track_parents(ods) if parents is None else parents,
    )


def _join_parent_names(
    tracks: DataFrame, parents: Sequence[tuple[DataFrame, str]]
) -> DataFrame:
    tracks = flatten_snowflake(tracks, parents)
    return (
        tracks.withColumn("album_name", F.col("album_title"))
        if "album_title" in tracks.columns
        else tracks
    )


def join_parent_names_as_of_load(tracks: DataFrame, history: Tables) -> DataFrame:
    """Add parent names from ``history`` using a point-in-time join on each track row's load timestamp."""
    is_valid_at_load = (F.col("valid_from") <= F.col(LOAD_TIMESTAMP)) & ~(
        F.col("valid_until") <= F.col(LOAD_TIMESTAMP)
    ).eqNullSafe(True)
    for parent, key in get_track_parents(history, per_load):
        parent_versions = compute_validity_periods(
            parent, key, _PARENT_COLUMNS[key], "valid"
        )
        tracks = lookup_join(tracks, parent_versions, key, where=is_valid_at_load).drop(
            "valid_from", "valid_until"
        )
    return tracks.withColumn("album_name", F.col("album_title"))


def build_price_versions(ods: Tables) -> DataFrame:
    """Build each track's price history across all loads as numbered versions with validity periods."""
    return build_new_versions(
        per_load(ods, "track", TRACKED_COLUMNS), "nk_track_id", TRACKED_COLUMNS
    )


def load_tracks(
    ods: Tables, warehouse: Layer, run_date: date, read_parents: bool = True
) -> Counts:
    """Insert a version for each new or repriced track and expire the superseded versions.

    If ``read_parents`` is false, only ``track`` is read and new versions reuse the parent names already in the dimension.
    """
    table = warehouse.ensure(DIM_TRACK)
    if read_parents:
        parents = get_track_parents(ods)
    else:
        parents = [] if table.is_empty() else get_stored_parents(table.read())
    tracks = get_latest_prefiltered(ods, "track")
    return merge_snapshot(
        table,
        tracks,
        "nk_track_id",
        TRACKED_COLUMNS,
        run_date,
        partial(_join_parent_names, parents=parents),
    )


def backfill_tracks(
    history: Tables, warehouse: Layer, read_parents: bool = True
) -> Counts:
    """Backfill versions from all loads in one pass, equivalent to merging each load in order.

    If ``read_parents`` is false, only ``track`` is read. This is enough for price analysis but omits the parent names.
    """
    tracks = per_load(history, "track")
    incoming = join_parent_names_as_of_load(tracks, history) if read_parents else tracks
    return merge_loads(
        warehouse.ensure(DIM_TRACK), incoming, "nk_track_id", TRACKED_COLUMNS
    )


def scd2_initial(
    spark: SparkSession, extracts: Extracts, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the initial load of the track dimension and return it, with one version per track."""
    warehouse = Layer.scratch(spark)
    load_tracks(open_extracts(spark, extracts), warehouse, run_date)
    return warehouse[DIM_TRACK.name]


def scd2_merge(
    spark: SparkSession,
    extracts: Extracts,
    first_run: date = EARLIER_RUN_DATE,
    second_run: date = RUN_DATE,
) -> DataFrame:
    """Load the track dimension as of ``first_run``, merge all later rows into it, and return its versions."""
    tables = open_extracts(spark, extracts)
    warehouse = Layer.scratch(spark)
    load_tracks(filter_loaded_before(tables, first_run), warehouse, first_run)
    load_tracks(tables, warehouse, second_run)
    name_columns = [
        "track_name",
        "album_title",
        "artist_name",
        "genre_name",
        "mediatype_name",
    ]
    return warehouse[DIM_TRACK.name].select(
        "tk_track",
        "nk_track_id",
        *name_columns,
        "track_unitprice",
        "start_date",
        "end_date",
        "is_active",
    )
