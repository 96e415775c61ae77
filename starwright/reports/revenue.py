"""Revenue reports by time period, genre and geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.dates import month_start, weekday_name
from starwright.functions.money import REVENUE_TYPE, revenue
from starwright.model import CHANNEL, STORE, WEB
from starwright.operators.joins import lookup_join, union_by_name
from starwright.plans.extracts import Extracts, open_extracts
from starwright.plans.sales import get_dated_sales, get_sales
from starwright.plans.tracks import get_genres

DAYS_IN_52_WEEKS = 364


def revenue_by_month_genre_channel(
    spark: SparkSession, extracts: Extracts
) -> DataFrame:
    """Return sales count, units and revenue per channel, month and genre, including null dates and unknown genres."""
    tables = open_extracts(spark, extracts)
    totals = (
        get_sales(tables, track=["nk_genre_id"])
        .groupBy(CHANNEL, month_start("date_").alias("month"), "nk_genre_id")
        .agg(
            F.count("*").alias("lines"),
            F.zeroifnull(F.sum("quantity")).alias("units"),
            revenue().alias("revenue"),
        )
    )
    enriched = lookup_join(totals, get_genres(tables), "nk_genre_id")
    return enriched.select(
        CHANNEL, "month", "nk_genre_id", "genre_name", "lines", "units", "revenue"
    )


def revenue_geography_rollup(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Roll up web revenue, store revenue and distinct customers by billing city and country, with a grand total.

    ``level`` distinguishes subtotal rows from rows whose city or country is null.
    """
    geo_cols = ["billing_country", "billing_city"]
    channel_by_col = {"web_revenue": WEB, "store_revenue": STORE}
    per_customer = (
        get_sales(open_extracts(spark, extracts), invoice=geo_cols)
        .groupBy(*geo_cols, "nk_customer_id")
        .agg(
            *[
                revenue(F.when(F.col(CHANNEL) == channel.name, F.col("amount"))).alias(
                    name
                )
                for name, channel in channel_by_col.items()
            ]
        )
    )
    level = F.when(F.grouping("billing_country") == 1, "all").when(
        F.grouping("billing_city") == 1, "country"
    )
    revenue_aggs = [revenue(name).alias(name) for name in channel_by_col]
    rollup = per_customer.rollup(*geo_cols).agg(
        level.otherwise("city").alias("level"),
        *revenue_aggs,
        F.count_distinct("nk_customer_id").alias("customers"),
    )
    # A rollup over empty input has no grand total, so union a row of zeros to guarantee one.
    return (
        union_by_name([rollup, spark.sql("SELECT 'all' AS level, 0L AS customers")])
        .groupBy("level", *geo_cols)
        .agg(*revenue_aggs, F.sum("customers").alias("customers"))
    )


def daily_revenue_trend(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return daily revenue per channel with trailing 7-day, year-to-date and same-weekday prior-year revenue.

    Sales are aggregated first, so the window functions process one row per channel and day.
    """
    daily = (
        get_dated_sales(open_extracts(spark, extracts))
        .groupBy(CHANNEL, "date_")
        .agg(revenue().alias("revenue"))
    )
    day_window = Window.partitionBy(CHANNEL).orderBy(F.unix_date("date_"))
    windows = {
        "revenue_7d": day_window.rangeBetween(-6, 0),
        "revenue_ytd": Window.partitionBy(CHANNEL, F.year("date_")).orderBy("date_"),
        "revenue_last_year": day_window.rangeBetween(
            -DAYS_IN_52_WEEKS, -DAYS_IN_52_WEEKS
        ),
    }
    window_sums = [
        F.sum("revenue").over(window).cast(REVENUE_TYPE).alias(name)
        for name, window in windows.items()
    ]
    return daily.select(
        CHANNEL,
        "date_",
        weekday_name("date_").alias("weekday"),
        "revenue",
        *window_sums,
    )
