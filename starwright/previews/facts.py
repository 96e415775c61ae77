"""Previews of the steps that transform invoice lines into facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.defaults import EARLIER_RUN_DATE
from starwright.functions import money
from starwright.model import CHANNEL, CHANNELS, STORE, WEB, Channel
from starwright.operators import joins
from starwright.operators.sequences import assign_surrogate_keys
from starwright.plans.extracts import (
    Extracts,
    latest,
    open_extracts,
    read_renamed,
    filter_loaded_before,
)
from starwright.plans.facts import HEADER_COLUMNS, filter_unloaded_lines
from starwright.plans.sales import (
    INVOICE_COLUMNS,
    LINE_COLUMNS,
    LINE_ID,
    get_accepted_lines,
    get_sales,
)


def tag_constants(
    spark: SparkSession, extracts: Extracts, channel: Channel = STORE
) -> DataFrame:
    """Return all of a channel's invoice line rows, tagged with the channel name."""
    return read_renamed(open_extracts(spark, extracts), channel.lines).withColumn(
        CHANNEL, F.lit(channel.name)
    )


def union_by_name(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Union the invoice line rows of both channels, keeping duplicates."""
    return joins.union_by_name(
        tag_constants(spark, extracts, channel) for channel in CHANNELS
    )


def line_amount(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Compute the amount of every invoice line row in both channels. The amount is null on overflow."""
    lines = union_by_name(spark, extracts)
    return lines.select(
        CHANNEL, LINE_ID, "unit_price", "quantity", money.line_amount().alias("amount")
    )


def join_header_lines(
    spark: SparkSession, extracts: Extracts, channel: Channel = WEB
) -> DataFrame:
    """Inner join lines to their invoice headers, adding the customer, timestamp and billing address."""
    tables = open_extracts(spark, extracts)
    lines = latest(tables, channel.lines, LINE_COLUMNS)
    invoices = latest(tables, channel.invoices, HEADER_COLUMNS)
    return joins.lookup_join(lines, invoices, "nk_invoice_id", "inner")


def resolve_surrogate_keys(
    spark: SparkSession, extracts: Extracts, channel: Channel = STORE
) -> DataFrame:
    """Return each sale's track and customer natural keys with the surrogate keys an initial load would assign."""
    tables = open_extracts(spark, extracts)
    accepted_lines = get_accepted_lines(
        latest(tables, channel.lines, LINE_COLUMNS),
        latest(tables, channel.invoices, INVOICE_COLUMNS),
        assign_surrogate_keys(latest(tables, "track", []), "tk_track", ["nk_track_id"]),
        assign_surrogate_keys(
            latest(tables, "web_customer", []), "tk_customer", ["nk_customer_id"]
        ),
    )
    return accepted_lines.select(
        LINE_ID, "nk_track_id", "tk_track", "nk_customer_id", "tk_customer"
    )


def anti_join_scoped(
    spark: SparkSession,
    extracts: Extracts,
    channel: Channel = STORE,
    last_run: date = EARLIER_RUN_DATE,
) -> DataFrame:
    """Return the candidate lines for the channel's next load, assuming all sales known before ``last_run`` are loaded.

    The anti join is scoped to the channel, so the same line id in another channel doesn't count as loaded.
    """
    tables = open_extracts(spark, extracts)
    return filter_unloaded_lines(
        latest(tables, channel.lines, LINE_COLUMNS),
        get_sales(filter_loaded_before(tables, last_run)),
        channel,
    )
