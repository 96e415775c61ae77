"""Analysis of the playlist-track graph as of the latest load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.graphs import bipartite_pagerank
from starwright.operators.overlaps import find_similar_pairs
from starwright.plans.extracts import Extracts, open_extracts
from starwright.plans.playlists import current_links


def track_playlist_rank(
    spark: SparkSession, extracts: Extracts, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each track's PageRank centrality. The scores of all tracks and playlists sum to 1."""
    scores_df = bipartite_pagerank(
        current_links(open_extracts(spark, extracts)),
        "nk_track_id",
        damping,
        iterations,
    )
    return scores_df.withColumnRenamed("degree", "playlists")


def similar_playlists(
    spark: SparkSession, extracts: Extracts, threshold: float = 0.7
) -> DataFrame:
    """Return all playlist pairs that share at least ``threshold`` of their tracks and so double-count revenue."""
    pairs_df = find_similar_pairs(
        current_links(open_extracts(spark, extracts)), threshold
    )
    return pairs_df.select("set_a", "set_b", "shared", "similarity").toDF(
        "playlist_a", "playlist_b", "shared_tracks", "similarity"
    )
