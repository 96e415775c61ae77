"""Market basket analysis of tracks that are purchased together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.model import WEB
from starwright.operators.overlaps import find_pairs_by_overlap
from starwright.plans.extracts import Extracts, open_extracts
from starwright.plans.sales import get_sales
from starwright.session import materialize


def track_copurchase_pairs(
    spark: SparkSession, extracts: Extracts, min_baskets: int = 3
) -> DataFrame:
    """Return the track pairs that co-occur on at least ``min_baskets`` web invoices, regardless of invoice size.

    ``lift`` is the ratio of observed co-occurrences to those expected if the tracks were bought independently.
    """
    sales_df = get_sales(open_extracts(spark, extracts), [WEB])
    baskets_df = materialize(sales_df.select("nk_track_id", "nk_invoice_id").distinct())
    basket_count = baskets_df.agg(F.count_distinct("nk_invoice_id")).scalar()
    pairs_df = find_pairs_by_overlap(baskets_df, min_baskets).select(
        "set_a", "set_b", "shared", "size_a", "size_b"
    )
    lift = (
        F.col("shared").cast("double")
        * basket_count
        / (F.col("size_a").cast("double") * F.col("size_b"))
    )
    return pairs_df.withColumn("lift", lift).toDF(
        "track_a", "track_b", "together", "baskets_a", "baskets_b", "lift"
    )
