"""Imputation of a track's genre from the genres of related tracks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.joins import lookup_join
from starwright.plans.extracts import Extracts, latest, open_extracts
from starwright.session import materialize

TRACK_ID = "nk_track_id"
GENRE_ID = "nk_genre_id"
FEATURE_COLUMNS = ["nk_album_id", "nk_artist_id", "composer"]


def impute_track_genre(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Predict a genre and confidence for every track, to fill missing genres and detect likely mislabels.

    The track's album, artist and composer each vote for the most frequent genre among their *other*
    tracks, weighted by that genre's share. A track with no votes falls back to the catalogue's most
    frequent genre. A track's own genre never affects its prediction.
    """
    tables = open_extracts(spark, extracts)
    tracks = latest(tables, "track", ["nk_album_id", GENRE_ID, "composer"])
    tracks = materialize(
        lookup_join(tracks, latest(tables, "album", ["nk_artist_id"]), "nk_album_id")
    )

    feature_keys = [
        F.concat(F.lit(f"{name} "), F.nullif(F.col(name).cast("string"), F.lit("")))
        for name in FEATURE_COLUMNS
    ]
    track_features = tracks.select(
        TRACK_ID, GENRE_ID, F.explode(F.array(feature_keys)).alias("clue")
    ).filter(F.isnotnull("clue"))
    votes = (
        lookup_join(
            track_features, _count_genres_by_feature(track_features), "clue", "inner"
        )
        .select(TRACK_ID, _leave_one_out_vote().alias("vote"))
        .dropna()
    )

    global_counts = (
        _count_genres_by_feature(tracks.withColumn("clue", F.lit("catalogue")))
        .select("tally")
        .scalar()
    )
    return (
        tracks.join(_select_top_genres(votes), TRACK_ID, "left")
        .withColumn("tally", global_counts)
        .withColumn("prediction", F.coalesce("winner", _leave_one_out_vote()))
        .select(TRACK_ID, GENRE_ID, "prediction.*")
        .withColumnsRenamed({"genre": "predicted_genre_id", "share": "confidence"})
    )


def _select_top_genres(votes: DataFrame) -> DataFrame:
    """Select each track's ``winner``. Votes combine as independent evidence; competing genres reduce its share."""
    support = votes.groupBy(TRACK_ID, "vote.genre").agg(
        F.sum(-F.log1p(-F.col("vote.share"))).alias("support")
    )
    max_support = F.max("support")
    top_genre = F.struct(
        F.min(F.struct(-F.col("support").cast("decimal(12,9)"), "genre"))[
            "genre"
        ].alias("genre"),
        (-F.expm1(-max_support) * max_support / F.sum("support")).alias("share"),
    )
    return support.groupBy(TRACK_ID).agg(top_genre.alias("winner"))


def _count_genres_by_feature(track_features: DataFrame) -> DataFrame:
    """Return a ``tally`` per feature value (``clue``): its labelled track count and its top two genres.

    Leaving one track out can only promote the runner-up, so the top two are enough for any vote.
    Counts are pre-aggregated, so each feature value's group has one row per genre.
    """
    counts = (
        track_features.filter(F.isnotnull(GENRE_ID))
        .groupBy("clue", GENRE_ID)
        .agg(F.count("*").alias("tracks"))
    )
    entry = F.struct(
        (-F.col("tracks")).alias("minus_tracks"), F.col(GENRE_ID).alias("genre")
    )
    top_genres = F.slice(F.sort_array(F.collect_list(entry)), 1, 2)
    genre_stats = F.struct(F.sum("tracks").alias("tracks"), top_genres.alias("leaders"))
    return counts.groupBy("clue").agg(genre_stats.alias("tally"))


def _leave_one_out_vote() -> Column:
    """Return the top ``genre`` in ``tally`` and its ``share``, excluding this track; null if no other has a genre.

    The share is smoothed by adding one to the denominator, so small samples never give full confidence.
    """

    def exclude_current_track(entry: Column) -> Column:
        is_own_genre = entry["genre"].eqNullSafe(F.col(GENRE_ID))
        return entry.withField(
            "minus_tracks", entry["minus_tracks"] + is_own_genre.cast("int")
        )

    top_genre = F.array_min(F.transform("tally.leaders", exclude_current_track))
    share = -top_genre["minus_tracks"] / (
        F.col("tally.tracks") - F.isnotnull(GENRE_ID).cast("int") + 1
    )
    return F.when(
        top_genre["minus_tracks"] < 0,
        F.struct(top_genre["genre"].alias("genre"), share.alias("share")),
    )
