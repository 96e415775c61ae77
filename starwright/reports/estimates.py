"""Approximate distinct counts and quantiles computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import month_start
from starwright.model import CHANNEL, CHANNELS
from starwright.operators.joins import union_by_name
from starwright.plans.extracts import Extracts, latest, open_extracts
from starwright.plans.sales import get_dated_sales
from starwright.schema import Field, TableSpec
from starwright.sources.catalog import Layer
from starwright.sources.tables import Tables

SKETCH_BITS = 14
"""A buyer sketch has 2 ** 14 registers: about 16 KB, for a standard error of 0.8%."""

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000
"""A quantile's rank error is at most the number of invoices divided by this value."""

BUYER_SKETCHES = TableSpec(
    "buyer_sketches",
    [
        Field(CHANNEL),
        Field("month", "date"),
        Field("lines", "bigint"),
        Field("sketch", "binary"),
    ],
    key=[CHANNEL, "month"],
)


def store_buyer_sketches(ods: Tables, warehouse: Layer) -> DataFrame:
    """Store the sales count and a HyperLogLog sketch of customer ids per channel and month."""
    grouped = get_dated_sales(ods).groupBy(CHANNEL, month_start("date_").alias("month"))
    sketches = grouped.agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg("nk_customer_id", SKETCH_BITS).alias("sketch"),
    )
    return warehouse.ensure(BUYER_SKETCHES).overwrite(sketches)


def combine_buyer_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into sales counts and estimated distinct buyers per channel and month.

    Totals across channels have channel ``all``; totals across months have a null month.
    """
    cube = sketches.cube(CHANNEL, "month").agg(
        F.sum("lines").alias("lines"), F.hll_union_agg("sketch").alias("sketch")
    )
    estimates = cube.withColumn("buyers", F.hll_sketch_estimate("sketch"))
    # A cube over empty input has no grand total, so union a row of zeros to guarantee one.
    return (
        union_by_name(
            [estimates, sketches.sparkSession.sql("SELECT 0L AS lines, 0L AS buyers")]
        )
        .groupBy(F.coalesce(CHANNEL, F.lit("all")).alias(CHANNEL), "month")
        .agg(F.sum("lines").alias("lines"), F.sum("buyers").alias("buyers"))
    )


def approx_distinct_buyers(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Estimate distinct buyers per channel and month, computing totals from the stored sketches only."""
    return combine_buyer_sketches(
        store_buyer_sketches(open_extracts(spark, extracts), Layer.scratch(spark))
    )


def approx_invoice_quantiles(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the exact count, min and max and the approximate percentiles of invoice totals per channel and year."""
    tables = open_extracts(spark, extracts)
    invoices = union_by_name(
        latest(tables, channel.invoices, ["invoice_date", "total"]).withColumn(
            CHANNEL, F.lit(channel.name)
        )
        for channel in CHANNELS
    )
    quantiles = F.percentile_approx(
        "total", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        invoices.dropna()
        .groupBy(CHANNEL, F.year("invoice_date").alias("year_"))
        .agg(
            F.count("*").alias("invoices"),
            F.min("total").alias("smallest"),
            F.max("total").alias("largest"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
