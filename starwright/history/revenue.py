"""Revenue restatements caused by late-arriving rows and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.dates import month_start
from starwright.functions.money import REVENUE_TYPE, revenue
from starwright.history.timeline import runs_within, sale_periods
from starwright.model import WEB
from starwright.operators.snapshots import get_load_times
from starwright.plans.extracts import Extracts, open_extracts


def revenue_restatement(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Compute monthly web revenue as of each load, and the change from the previously reported value."""
    tables = open_extracts(spark, extracts)
    by_period = (
        sale_periods(tables, WEB)
        .filter(F.isnotnull("date_"))
        .groupBy(month_start("date_").alias("month"), "valid_from", "valid_until")
        .agg(F.count("*").alias("lines"), revenue().alias("revenue"))
    )
    by_load = (
        by_period.withColumn(
            "known_at", F.explode(runs_within(get_load_times(tables[WEB.lines])))
        )
        .groupBy("known_at", "month")
        .agg(F.sum("lines").alias("lines"), revenue("revenue").alias("revenue"))
    )
    previous_revenue = F.lag("revenue").over(
        Window.partitionBy("month").orderBy("known_at")
    )
    return by_load.withColumn(
        "restated_by", (F.col("revenue") - previous_revenue).cast(REVENUE_TYPE)
    )
