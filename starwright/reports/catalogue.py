"""Revenue reports by track, artist and playlist across both channels.

Invoice lines are aggregated per track before joining the catalogue, so popular tracks do not skew the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.money import as_revenue, revenue
from starwright.operators.joins import lookup_join
from starwright.operators.sequences import rank_with_running_total
from starwright.plans.extracts import Extracts, latest, open_extracts
from starwright.plans.playlists import all_links
from starwright.plans.sales import get_invoiced_lines
from starwright.sources.tables import Tables


def top_tracks_by_genre(
    spark: SparkSession, extracts: Extracts, top_n: int = 10
) -> DataFrame:
    """Return the top tracks by revenue for each genre and year, breaking ties by lowest track id.

    Spark limits each task's rows to the ``top_n`` per group before the ranking shuffle.
    """
    tables = open_extracts(spark, extracts)
    dated_lines = get_invoiced_lines(tables).filter(F.isnotnull("date_"))
    totals = dated_lines.groupBy(F.year("date_").alias("year_"), "nk_track_id").agg(
        revenue().alias("revenue")
    )
    enriched = totals.join(
        latest(tables, "track", ["track_name", "nk_genre_id"]), "nk_track_id"
    )
    rank_window = Window.partitionBy("year_", "nk_genre_id").orderBy(
        F.desc("revenue"), "nk_track_id"
    )
    ranked = enriched.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return ranked.select(
        "year_", "nk_genre_id", "place", "nk_track_id", "track_name", "revenue"
    )


def artist_revenue_ranking(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Rank all artists with sales by revenue, with a running total to show revenue concentration."""
    tables = open_extracts(spark, extracts)
    per_track = _sum_amount_per_track(tables).join(
        latest(tables, "track", ["nk_album_id"]), "nk_track_id"
    )
    per_artist = (
        lookup_join(
            per_track,
            latest(tables, "album", ["nk_artist_id"]).dropna(),
            "nk_album_id",
            "inner",
        )
        .groupBy("nk_artist_id")
        .agg(F.count("*").alias("tracks"), revenue().alias("revenue"))
        .join(latest(tables, "artist", ["artist_name"]), "nk_artist_id", "left")
    )
    ranked = rank_with_running_total(
        per_artist, [F.desc("revenue"), "nk_artist_id"], "revenue", "place", "so_far"
    )
    running_revenue = as_revenue("so_far").alias("running_revenue")
    return ranked.select(
        "nk_artist_id", "artist_name", "tracks", "revenue", "place", running_revenue
    )


def playlist_revenue(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return revenue per playlist, joined through the playlist-track bridge.

    ``revenue`` counts a track's full revenue for each playlist that contains it. ``allocated_revenue``
    splits it evenly across those playlists, so it can be summed without double counting.
    """
    tables = open_extracts(spark, extracts)
    playlists = latest(tables, "playlist", ["playlist_name"])
    playlist_tracks = lookup_join(
        all_links(tables), playlists, "nk_playlist_id", "semi"
    )
    tracks = (
        playlist_tracks.groupBy("nk_track_id")
        .agg(F.count("*").alias("links"))
        .join(latest(tables, "track", []), "nk_track_id", "semi")
        .join(_sum_amount_per_track(tables), "nk_track_id", "left")
    )
    totals = (
        lookup_join(playlist_tracks, tracks, "nk_track_id", "inner")
        .groupBy("nk_playlist_id")
        .agg(
            F.count("*").alias("tracks"),
            revenue().alias("revenue"),
            F.sum(F.col("amount").cast("double") / F.col("links")).alias(
                "allocated_revenue"
            ),
        )
    )
    return playlists.join(totals, "nk_playlist_id", "left").fillna(
        0, ["tracks", "revenue", "allocated_revenue"]
    )


def _sum_amount_per_track(tables: Tables) -> DataFrame:
    return (
        get_invoiced_lines(tables).groupBy("nk_track_id").agg(revenue().alias("amount"))
    )
