"""Anomaly detection for invoices within each sales channel.

Uses the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012). It suits near-constant
features, such as a difference that is almost always zero, where z-scores break down.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.model import CHANNEL, CHANNELS, Channel
from starwright.operators.joins import lookup_join, union_by_name
from starwright.plans.extracts import Extracts, latest, open_extracts
from starwright.plans.sales import INVOICE_COLUMNS, LINE_COLUMNS
from starwright.session import run_concurrently, materialize
from starwright.sources.tables import Tables

MISSING = -999
"""Sentinel bin for null feature values."""

MAGNITUDES = ("lines", "total", "quantity")
"""Features that are binned on a log2 scale."""

Histograms = dict[str, dict[int, int]]
"""Invoice counts by feature and bin. A feature has at most a few hundred bins, regardless of the data."""


def score_unusual_invoices(
    spark: SparkSession, extracts: Extracts, flagged_share: float = 0.01
) -> DataFrame:
    """Score the latest row of every invoice against the others in its channel; 0 is the least anomalous.

    ``reason`` names the most anomalous feature, and about ``flagged_share`` of each channel is ``flagged``.
    """
    tables = open_extracts(spark, extracts)

    def score_channel(channel: Channel) -> DataFrame:
        invoice_features = materialize(build_invoice_features(tables, channel))
        scored = score_invoices(invoice_features, fit_histograms(invoice_features))
        threshold = scored.agg(F.percentile_approx("score", 1 - flagged_share)).scalar()
        return scored.select(
            F.lit(channel.name).alias(CHANNEL),
            "*",
            (F.col("score") > threshold).alias("flagged"),
        )

    return union_by_name(
        run_concurrently(
            spark, {channel: partial(score_channel, channel) for channel in CHANNELS}
        ).values()
    )


def build_invoice_features(tables: Tables, channel: Channel) -> DataFrame:
    """Return each invoice with its total, its line count and ``traits``, a struct of binned features."""
    price = F.col("unit_price")
    quantity = F.col("quantity")
    tracks = latest(tables, "track", ["track_unitprice"]).withColumn(
        "catalogued", F.lit(True)
    )
    line_stats = (
        lookup_join(latest(tables, channel.lines, LINE_COLUMNS), tracks, "nk_track_id")
        .groupBy("nk_invoice_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum(price * quantity).alias("lines_total"),
            F.avg(F.abs(quantity.cast("double"))).alias("units_per_line"),
            F.avg((quantity < 0).cast("int")).alias("returned_share"),
            F.avg(F.isnull("catalogued").cast("int")).alias("unknown_share"),
            F.avg((price < F.col("track_unitprice")).cast("int")).alias(
                "discounted_share"
            ),
        )
    )
    customers = latest(tables, "web_customer", []).withColumn("registered", F.lit(True))
    invoices = latest(tables, channel.invoices, [*INVOICE_COLUMNS, "total"]).join(
        line_stats, "nk_invoice_id", "left"
    )
    total_diff = (F.col("total") - F.zeroifnull("lines_total")).cast("double")
    relative_diff = F.try_divide(
        F.abs(total_diff), F.greatest(F.abs("total"), F.abs("lines_total"))
    )
    # Normalise the features, or one long invoice or one bad value would be an outlier in all of them at once.
    line_count = F.coalesce("lines", F.lit(1))
    features = {
        "lines": _log_bin(F.col("lines")),
        "total": _log_bin(F.col("total") / line_count),
        "gap_to_lines": F.signum(total_diff) * F.zeroifnull(F.ceil(4 * relative_diff)),
        "quantity": _log_bin(F.rint(F.coalesce("units_per_line", F.lit(1)))),
        "returns": _quarter_bin("returned_share"),
        "unknown_tracks": _quarter_bin("unknown_share"),
        "discounts": _quarter_bin("discounted_share"),
        "unknown_customer": F.isnull("registered"),
        "hour": F.hour("invoice_date"),
        "weekday": F.weekday("invoice_date"),
    }
    bins = [
        F.coalesce(value.cast("int"), F.lit(MISSING)).alias(name)
        for name, value in features.items()
    ]
    return lookup_join(invoices, customers, "nk_customer_id").select(
        "nk_invoice_id",
        "total",
        F.zeroifnull("lines").alias("lines"),
        F.struct(*bins).alias("traits"),
    )


def fit_histograms(invoice_features: DataFrame) -> Histograms:
    """Count the invoices in each bin of each feature."""
    counts = (
        invoice_features.select("traits.*")
        .unpivot([], None, "trait", "bin")
        .groupBy("trait", "bin")
        .count()
    )
    histograms = defaultdict(dict)
    for feature, bin_, invoice_count in sorted(counts.collect()):
        histograms[feature][bin_] = invoice_count
    return histograms


def score_invoices(invoice_features: DataFrame, histograms: Histograms) -> DataFrame:
    """Replace ``traits`` with a ``score`` and its main ``reason``, for training invoices or new ones.

    Each feature contributes the log ratio of its modal bin's count to its own bin's count. An unseen
    bin gets a pseudocount of 0.5, and a magnitude that is a thousand times the mode is treated as
    at least a thousand times rarer.
    """
    feature_scores = {None: F.lit(0.0)}
    for feature, counts in histograms.items():
        bin_, modal_bin = F.col("traits")[feature], max(counts, key=counts.get)
        score_by_bin = F.map_from_arrays(
            F.lit(list(counts)),
            F.lit([log(counts[modal_bin] / count) for count in counts.values()]),
        )
        feature_scores[feature] = F.coalesce(
            F.try_element_at(score_by_bin, bin_), F.lit(log(2 * counts[modal_bin]))
        )
        if feature in MAGNITUDES and modal_bin != MISSING:
            feature_scores[feature] = F.greatest(
                feature_scores[feature],
                F.when(bin_ != MISSING, F.abs(bin_ - modal_bin) * log(2)),
            )
    named_scores = [
        F.struct(score, F.lit(feature).cast("string").alias("trait"))
        for feature, score in feature_scores.items()
    ]
    scored = invoice_features.withColumn("score", sum(feature_scores.values()))
    return scored.withColumn(
        "reason",
        F.when(F.col("score") > 0, F.array_max(F.array(named_scores))["trait"]),
    ).drop("traits")


def _log_bin(value: Column) -> Column:
    """Return the signed log2 bin of ``value``; zero has its own bin."""
    return F.signum(value) * F.ceil(F.log2(1 + F.abs(value.cast("double"))))


def _quarter_bin(share_column: str) -> Column:
    return F.rint(4 * F.zeroifnull(share_column))
