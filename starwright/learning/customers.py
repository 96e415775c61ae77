"""Segmentation and repeat purchase prediction for web customers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.defaults import TRAINING_CUTOFF
from starwright.functions.money import revenue
from starwright.learning.linear import feature_vector, linear_score, log_scale
from starwright.model import WEB
from starwright.plans.extracts import Extracts, open_extracts
from starwright.plans.sales import get_dated_sales
from starwright.session import materialize
from starwright.sources.tables import Tables

CUSTOMER_ID = "nk_customer_id"
SEED = 7


def web_invoices_with_sales(tables: Tables) -> DataFrame:
    """Return the customer, date and sales ``amount`` of each dated web invoice that has sales."""
    return (
        get_dated_sales(tables, [WEB])
        .groupBy("nk_invoice_id", CUSTOMER_ID, "date_")
        .agg(revenue().alias("amount"))
    )


def segment_customers(
    spark: SparkSession, extracts: Extracts, segments: int = 5
) -> DataFrame:
    """Cluster web buyers with k-means on log-scaled, standardised recency, invoice count and revenue (RFM).

    Recency is measured from the latest sale overall. Segments are numbered from 0 by ascending revenue.
    """
    invoices = web_invoices_with_sales(open_extracts(spark, extracts))
    buyers = materialize(
        invoices.groupBy(CUSTOMER_ID).agg(
            F.max("date_").alias("last_day"),
            F.count("*").alias("invoices"),
            revenue().alias("revenue"),
        )
    )
    (last_sale_date,) = buyers.agg(F.max("last_day")).first()
    recency = F.datediff(F.lit(last_sale_date).cast("date"), "last_day").alias(
        "recency_days"
    )
    buyers = buyers.select(CUSTOMER_ID, recency, "invoices", "revenue")
    if last_sale_date is None:
        return buyers.withColumn("segment", F.lit(0))

    features = _standardise_features(
        buyers, [log_scale(name) for name in ("recency_days", "invoices", "revenue")]
    )
    centroids = sorted(
        _fit_centroids(buyers, features, segments), key=lambda centroid: centroid[-1]
    )
    distances = F.array(
        [
            sum((value - float(coord)) ** 2 for value, coord in zip(features, centroid))
            for centroid in centroids
        ]
    )
    return buyers.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _fit_centroids(
    df: DataFrame, features: Sequence[Column], segments: int
) -> list[Sequence[float]]:
    """Fit k-means centroids. MLlib cannot fit ``segments`` or fewer distinct points, so those are returned as is."""
    points = df.select(*features).distinct().take(segments + 1)
    if len(points) <= segments:
        return points
    model = KMeans(k=segments, seed=SEED, maxIter=100, tol=0.005).fit(
        df.select(feature_vector(features))
    )
    return model.clusterCenters()


def _standardise_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale the features to mean 0 and variance 1 over ``df``; a constant feature becomes 0."""
    moments = df.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]


def predict_repeat_purchase(
    spark: SparkSession,
    extracts: Extracts,
    cutoff: date = TRAINING_CUTOFF,
    horizon_days: int = 180,
) -> DataFrame:
    """Return each web buyer's ``probability`` of buying again within ``horizon_days`` of the cutoff, and the outcome.

    A logistic regression is trained on features as of one horizon earlier, so its labels are known
    by the cutoff. If the training data doesn't contain both classes, the prediction uses recency alone.
    """
    horizon = timedelta(horizon_days)
    histories = materialize(
        web_invoices_with_sales(open_extracts(spark, extracts))
        .groupBy(CUSTOMER_ID)
        .agg(
            _aggregate_purchase_history(cutoff - horizon, horizon).alias("then"),
            _aggregate_purchase_history(cutoff, horizon).alias("now"),
        )
    )
    examples, customers = (
        histories.select(CUSTOMER_ID, f"{period}.*").filter("invoices > 0")
        for period in ("then", "now")
    )

    if examples.select("bought_again").distinct().count() == 2:
        features = [
            log_scale(name)
            for name in ("recency_days", "tenure_days", "invoices", "recent_invoices")
        ]
        training = examples.select(
            feature_vector(features),
            F.col("bought_again").cast("double").alias("label"),
        )
        log_odds = linear_score(
            LogisticRegression(regParam=0.001, tol=1e-5).fit(training), features
        )
    else:
        log_odds = F.log(horizon_days / F.col("recency_days"))
    probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
    return customers.select(
        CUSTOMER_ID, "recency_days", "invoices", "bought_again", probability
    )


def _aggregate_purchase_history(cutoff: date, horizon: timedelta) -> Column:
    """Aggregate a customer's invoices into pre-cutoff features and a label for buying again within the horizon."""
    invoice_date = F.col("date_")
    prior_date = F.when(invoice_date < cutoff, invoice_date)
    return F.struct(
        F.datediff(F.lit(cutoff), F.max(prior_date)).alias("recency_days"),
        F.datediff(F.lit(cutoff), F.min(prior_date)).alias("tenure_days"),
        F.count(prior_date).alias("invoices"),
        F.count_if(prior_date >= cutoff - horizon).alias("recent_invoices"),
        F.bool_or((invoice_date >= cutoff) & (invoice_date < cutoff + horizon)).alias(
            "bought_again"
        ),
    )
