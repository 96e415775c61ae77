"""Previews of the steps that build the date dimension from invoice timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions import dates
from starwright.functions.timestamps import render_timestamp
from starwright.model import STORE, WEB
from starwright.operators.snapshots import keep_first
from starwright.plans.dates import build_date_rows
from starwright.plans.extracts import Extracts, latest, open_extracts
from starwright.plans.sales import build_measure_columns
from starwright.schema import LOAD_TIMESTAMP


def distinct_values(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the distinct web invoice timestamps across all loads, including null."""
    return (
        open_extracts(spark, extracts)[WEB.invoices].select("invoice_date").distinct()
    )


def to_calendar_date(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return each web invoice with the calendar date assigned to its facts."""
    invoices = latest(open_extracts(spark, extracts), WEB.invoices, ["invoice_date"])
    return invoices.withColumn("date_", build_measure_columns()["date_"])


def calendar_parts(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Extract the day of month, month, year, hour and weekday from each distinct web invoice timestamp."""
    return distinct_values(spark, extracts).withColumns(
        dates.date_attributes(F.col("invoice_date"))
    )


def weekday_name(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Count web invoices per weekday. Invoices without a date are grouped under null."""
    by_weekday = to_calendar_date(spark, extracts).groupBy(
        dates.weekday_name("date_").alias("weekday")
    )
    return by_weekday.agg(F.count("*").alias("invoices"))


def dedup_keep_first(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return each day's earliest web invoice across all loads, which determines the hour in the date dimension."""
    invoices = open_extracts(spark, extracts)[WEB.invoices].filter(
        F.isnotnull("invoice_date")
    )
    dated_invoices = invoices.select(
        build_measure_columns()["date_"].alias("date_"), "invoice_date", "invoice_id"
    )
    return keep_first(dated_invoices, ["date_"], ["invoice_date"])


def anti_join_new(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the date dimension rows for dates that appear in store invoices but not in web invoices."""
    tables = open_extracts(spark, extracts)
    return build_date_rows(tables[STORE.invoices]).join(
        build_date_rows(tables[WEB.invoices]), "invoice_date", "anti"
    )


def format_load_time(
    spark: SparkSession, extracts: Extracts, table: str = WEB.lines
) -> DataFrame:
    """Return a table's row count per load, with the run time and run date formatted as command arguments."""
    loads = (
        open_extracts(spark, extracts)[table]
        .groupBy(LOAD_TIMESTAMP)
        .agg(F.count("*").alias("row_count"))
    )
    load_timestamp = F.col(LOAD_TIMESTAMP)
    return loads.withColumns(
        {
            "run_time": render_timestamp(load_timestamp),
            "run_date": load_timestamp.cast("date").cast("string"),
        }
    )
