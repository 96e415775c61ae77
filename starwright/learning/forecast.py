"""Top-down forecast of daily web revenue per genre.

A single genre's daily series is too noisy to estimate level or seasonality, so total revenue is forecast and
then allocated to genres by their recent share. The half-lives for both the total and the shares are chosen by
backtesting within the training period: stable sales are averaged over months, and sales that just grew over days.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.defaults import FORECAST_START
from starwright.functions.money import as_revenue, revenue
from starwright.learning.smoothing import HALF_LIVES, forecast_days
from starwright.model import WEB
from starwright.plans.extracts import Extracts, open_extracts
from starwright.plans.sales import get_dated_sales
from starwright.session import materialize

GENRE_ID = "nk_genre_id"
HOLDOUT_DAYS = (7, 14, 28)


def forecast_genre_revenue(
    spark: SparkSession,
    extracts: Extracts,
    start: date = FORECAST_START,
    days: int = 28,
) -> DataFrame:
    """Return each genre's ``forecast`` and ``actual`` for the ``days`` from ``start``, trained on all earlier sales."""
    sales = get_dated_sales(
        open_extracts(spark, extracts), [WEB], track=[GENRE_ID]
    ).filter(F.isnotnull(GENRE_ID))
    daily = materialize(
        sales.groupBy(GENRE_ID, "date_").agg(
            revenue().alias("actual"), F.count("*").alias("lines")
        )
    )
    measures = {
        "earned": F.col("actual").cast("double"),
        "age": F.datediff(F.lit(start), "date_"),
    }
    history = daily.filter(F.col("date_") < start).withColumns(measures)
    total_forecast = F.lit(forecast_days(_daily_totals(history), days).tolist())
    forecast_dates = F.posexplode(
        F.sequence(F.lit(start), F.lit(start + timedelta(days - 1)))
    ).alias("ahead", "date_")
    forecast = F.col("share") * total_forecast[F.col("ahead")]
    return (
        _genre_shares(history)
        .select("*", forecast_dates)
        .join(daily, [GENRE_ID, "date_"], "left")
        .select(
            GENRE_ID,
            "date_",
            as_revenue("actual").alias("actual"),
            forecast.alias("forecast"),
        )
    )


def _daily_totals(history: DataFrame) -> np.ndarray:
    """Collect total revenue since the first sale: one value per calendar day, regardless of sales volume."""
    revenue_by_age = (
        history.groupBy("age").agg(F.sum("earned").alias("earned")).toArrow()
    )
    ages = revenue_by_age["age"].to_numpy()
    totals = np.zeros(ages.max(initial=0))
    totals[-ages] = revenue_by_age["earned"].to_numpy()
    return totals


def _genre_shares(history: DataFrame) -> DataFrame:
    """Estimate each genre's recent revenue ``share``. Days are weighted by sales count, so one typo cannot dominate."""
    day_window = Window.partitionBy("date_")
    trial_window = Window.partitionBy("half_life", "held_back")
    is_holdout = F.col("age") <= F.col("held_back")
    decayed_contribution = F.when(
        ~is_holdout, F.col("part") * F.pow(0.5, F.col("age") / F.col("half_life"))
    )
    contributions = (
        history.withColumn(
            "part",
            F.sum("lines").over(day_window)
            * F.try_divide("earned", F.sum(F.abs("earned")).over(day_window)),
        )
        .withColumn("half_life", F.explode(F.lit(list(HALF_LIVES))))
        .withColumn("held_back", F.explode(F.lit([0, *HOLDOUT_DAYS])))
        .groupBy(GENRE_ID, "half_life", "held_back")
        .agg(
            F.sum(decayed_contribution).alias("share"),
            F.sum(F.when(is_holdout, F.col("part"))).alias("outcome"),
        )
    )
    share_columns = ("share", "outcome")
    shares = materialize(
        contributions.withColumns(
            {
                name: F.zeroifnull(
                    F.try_divide(name, F.sum(F.abs(name)).over(trial_window))
                )
                for name in share_columns
            }
        )
    )
    errors = (
        shares.filter("held_back > 0")
        .groupBy("half_life")
        .agg(F.sum((F.col("share") - F.col("outcome")) ** 2))
    )
    _, best_half_life = min(
        [(error, half_life) for half_life, error in errors.collect()],
        default=(0, HALF_LIVES[-1]),
    )
    return shares.filter(
        (F.col("held_back") == 0) & (F.col("half_life") == best_half_life)
    ).select(GENRE_ID, "share")
