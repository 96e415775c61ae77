"""Track recommendations for web customers.

The model assumes that a customer first picks a genre, based on their purchase history smoothed with a global
prior, and then a track in that genre in proportion to its buyer count. The top recommendations are therefore the
most popular unpurchased tracks in a few categories (``shelf``): the customer's genres and the whole catalogue.
Only those candidates are scored, which gives the exact top-k without cross joining customers and tracks.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.defaults import TRAINING_CUTOFF
from starwright.model import WEB
from starwright.operators.joins import lookup_join
from starwright.operators.sequences import assign_surrogate_keys
from starwright.plans.extracts import Extracts, open_extracts
from starwright.plans.sales import get_sales
from starwright.session import materialize

CUSTOMER_ID = "nk_customer_id"
TRACK_ID = "nk_track_id"
CATALOGUE = "catalogue"

PRIOR_WEIGHTS = (1, 3, 10, 30, 100, 1000, 100_000)
"""Candidate weights for the global prior, as an equivalent number of a customer's own purchases."""

VALIDATION_WINDOW = timedelta(days=180)
"""The prior weight is tuned to best predict the genres purchased in this period before the cutoff."""


def recommend_tracks(
    spark: SparkSession,
    extracts: Extracts,
    cutoff: date = TRAINING_CUTOFF,
    offers: int = 10,
) -> DataFrame:
    """Return the top ``offers`` unpurchased tracks for each customer with web sales before the cutoff.

    ``score`` is the modelled probability that the customer's next purchase is that track.
    """
    sales = get_sales(
        open_extracts(spark, extracts), [WEB], track=["nk_genre_id"]
    ).filter(F.col("date_") < cutoff)
    genre = F.concat_ws(" ", F.lit("genre"), "nk_genre_id").alias("genre")
    purchases = materialize(
        sales.groupBy(CUSTOMER_ID, TRACK_ID, genre).agg(F.min("date_").alias("date_"))
    )

    ranked_tracks = _rank_tracks_by_category(purchases)
    ranked_purchases = lookup_join(
        purchases.drop("genre"),
        ranked_tracks.select(TRACK_ID, "shelf", "slot"),
        TRACK_ID,
        "inner",
    )
    preferences = materialize(
        _aggregate_preferences(
            ranked_purchases, ranked_tracks, cutoff - VALIDATION_WINDOW
        )
    )
    total_purchases = max(purchases.count(), 1)
    prior_weight = _fit_prior_weight(preferences, total_purchases)

    candidates = lookup_join(
        _find_candidate_ranks(ranked_purchases, preferences, offers),
        ranked_tracks,
        "slot",
        "inner",
    )
    candidates = candidates.select(
        CUSTOMER_ID, TRACK_ID, "bought_in_all", F.col("genre").alias("shelf"), "buyers"
    ).distinct()
    affinities = preferences.select(
        CUSTOMER_ID,
        "shelf",
        (F.col("bought") / F.col("shelf_purchases")).alias("liking"),
    )
    score = (
        F.col("buyers")
        * (F.zeroifnull("liking") + prior_weight / total_purchases)
        / (F.col("bought_in_all") + prior_weight)
    )
    rank_window = Window.partitionBy(CUSTOMER_ID).orderBy(F.desc("score"), TRACK_ID)
    return (
        lookup_join(candidates, affinities, [CUSTOMER_ID, "shelf"])
        .withColumn("score", score)
        .select(
            CUSTOMER_ID,
            F.row_number().over(rank_window).alias("place"),
            TRACK_ID,
            "score",
        )
        .filter(F.col("place") <= offers)
    )


def _rank_tracks_by_category(purchases: DataFrame) -> DataFrame:
    """List each track under its genre and the whole catalogue, with ``slot`` in popularity order per category."""
    tracks = purchases.groupBy(TRACK_ID, "genre").agg(F.count("*").alias("buyers"))
    track_categories = tracks.withColumn(
        "shelf", F.explode(F.array("genre", F.lit(CATALOGUE)))
    )
    return assign_surrogate_keys(
        track_categories, "slot", ["shelf", F.desc("buyers"), TRACK_ID]
    )


def _aggregate_preferences(
    ranked_purchases: DataFrame, ranked_tracks: DataFrame, validation_start: date
) -> DataFrame:
    """Count all and pre-validation purchases per customer and category, adding customer totals and rank ranges."""
    category_stats = ranked_tracks.groupBy("shelf").agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        F.sum("buyers").alias("shelf_purchases"),
    )
    counts = ranked_purchases.groupBy(CUSTOMER_ID, "shelf").agg(
        F.count("*").alias("bought"),
        F.count_if(F.col("date_") < validation_start).alias("early"),
    )
    # The catalogue category contains all of a customer's purchases, so the maximum count is their total.
    customer_totals = {
        f"{name}_in_all": F.max(name).over(Window.partitionBy(CUSTOMER_ID))
        for name in ("bought", "early")
    }
    return lookup_join(
        counts.withColumns(customer_totals), category_stats, "shelf", "inner"
    )


def _fit_prior_weight(preferences: DataFrame, total_purchases: int) -> int:
    """Return the prior weight that maximises the likelihood of the validation genres given earlier purchases."""
    prior = F.col("shelf_purchases") / total_purchases
    probabilities = [
        (F.col("early") + weight * prior) / (F.col("early_in_all") + weight)
        for weight in PRIOR_WEIGHTS
    ]
    log_likelihood_exprs = [
        F.zeroifnull(F.sum((F.col("bought") - F.col("early")) * F.log(probability)))
        for probability in probabilities
    ]
    log_likelihoods = (
        preferences.filter((F.col("shelf") != CATALOGUE) & (F.col("early_in_all") > 0))
        .agg(*log_likelihood_exprs)
        .first()
    )
    return max(zip(log_likelihoods, PRIOR_WEIGHTS))[1]


def _find_candidate_ranks(
    ranked_purchases: DataFrame, preferences: DataFrame, offers: int
) -> DataFrame:
    """Return candidate ranks that include the top ``offers`` unpurchased tracks in each of a customer's categories.

    Each of those is within ``offers`` ranks of the top of the category or of a purchased track near the top.
    No row therefore explodes into more than ``offers`` rows, however many tracks a customer has purchased.
    """
    top_purchases = lookup_join(
        ranked_purchases, preferences, [CUSTOMER_ID, "shelf"], "inner"
    )
    top_purchases = top_purchases.filter(
        F.col("slot") < F.col("first_slot") + F.col("bought") + offers
    )
    anchors = preferences.withColumn("slot", F.col("first_slot") - 1).unionByName(
        top_purchases.select(*preferences.columns, "slot")
    )
    candidates = anchors.withColumn(
        "slot", F.explode(F.sequence(F.col("slot") + 1, F.col("slot") + offers))
    )
    return candidates.filter(F.col("slot") <= F.col("last_slot")).join(
        ranked_purchases, [CUSTOMER_ID, "slot"], "anti"
    )
