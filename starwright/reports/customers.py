"""Customer reports: purchases by channel and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.dates import month_start
from starwright.functions.money import revenue
from starwright.model import CHANNEL, STORE, WEB
from starwright.plans.extracts import Extracts, latest, open_extracts
from starwright.plans.sales import get_dated_sales, get_sales, estimate_sales_partitions

_TRACK_KIND = "track"


def customer_channel_summary(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return each customer's invoice count per channel, first and last purchase dates, distinct tracks and revenue.

    Customers with no purchases are included.
    """
    tables = open_extracts(spark, extracts)
    purchase_summary = (
        _get_distinct_invoices_and_tracks(
            get_sales(tables), estimate_sales_partitions(tables)
        )
        .groupBy("nk_customer_id")
        .agg(
            _count_ids_of_kind(WEB.name).alias("web_invoices"),
            _count_ids_of_kind(STORE.name).alias("store_invoices"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            _count_ids_of_kind(_TRACK_KIND).alias("tracks"),
            revenue().alias("revenue"),
        )
    )
    invoice_cols = ["web_invoices", "store_invoices"]
    on_web, in_store = (F.col(name) > 0 for name in invoice_cols)
    channels = (
        F.when(on_web & in_store, "both")
        .when(on_web, WEB.name)
        .when(in_store, STORE.name)
        .otherwise("none")
    )
    return (
        latest(tables, "web_customer", [])
        .join(purchase_summary, "nk_customer_id", "left")
        .fillna(0, [*invoice_cols, "tracks", "revenue"])
        .select(
            "nk_customer_id",
            *invoice_cols,
            channels.alias("channels"),
            "first_day",
            "last_day",
            "tracks",
            "revenue",
        )
    )


def _get_distinct_invoices_and_tracks(
    sales: DataFrame, num_partitions: int
) -> DataFrame:
    """Return each customer's distinct tracks and invoices, keyed by ``kind`` and ``id``.

    Invoice rows use their channel as ``kind`` and include the date range and amount. Repartitioning by key
    replaces distinct aggregates, which would hold all of these values in the tasks of the last join.
    """
    key = ["nk_customer_id", "kind", "id"]
    stack_expr = f"stack(2, {CHANNEL}, nk_invoice_id, date_, amount, '{_TRACK_KIND}', nk_track_id, NULL, NULL)"
    items = sales.selectExpr(
        "nk_customer_id", f"{stack_expr} AS (kind, id, date_, amount)"
    ).repartition(num_partitions, *key)
    date_bounds = [F.min("date_").alias("first_day"), F.max("date_").alias("last_day")]
    return items.groupBy(*key).agg(*date_bounds, F.sum("amount").alias("amount"))


def _count_ids_of_kind(kind: str) -> Column:
    """Return an aggregate expression that counts the non-null ids of the given kind."""
    return F.count(F.when(F.col("kind") == kind, F.col("id")))


def cohort_retention(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return monthly active customers and revenue per cohort, defined by month of first purchase."""
    monthly = get_dated_sales(open_extracts(spark, extracts)).groupBy(
        "nk_customer_id", month_start("date_").alias("month")
    )
    monthly = monthly.agg(revenue().alias("amount"))
    months_since = (
        12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    )
    cohort_activity = (
        monthly.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("nk_customer_id"))
        )
        .groupBy("cohort", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), revenue().alias("revenue"))
    )
    # Every customer in a cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_activity.select(
        "cohort",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
    )
