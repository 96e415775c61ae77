"""Derive sales from invoice lines. A line is a valid sale if its invoice, track and customer all exist.

Customers are looked up per invoice rather than per line. Loads join tracks before invoices
to keep the billing columns out of the track join's shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.money import line_amount
from starwright.model import CHANNEL, CHANNELS, FACT_SALES, Channel
from starwright.operators.joins import lookup_join, union_by_name
from starwright.operators.sizing import estimate_num_partitions
from starwright.plans.extracts import latest, read_renamed
from starwright.plans.star import join_fact_dimensions, in_channel
from starwright.sources.tables import Tables

ACCEPTED = "accepted"
LINE_ID = "nk_invoice_line_id"
LINE_COLUMNS = ["nk_invoice_id", "nk_track_id", "unit_price", "quantity"]
INVOICE_COLUMNS = ["nk_customer_id", "invoice_date"]
BILLING_COLUMNS = [
    "billing_address",
    "billing_city",
    "billing_country",
    "billing_postal_code",
]


@dataclass(frozen=True)
class StoredSales:
    """An ODS and its star schema, passed to a report in place of the extracts.

    The report then reads the fact table instead of recomputing sales, so it also includes
    older store channel sales that the ODS no longer retains.
    """

    ods: Tables
    warehouse: Tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.ods[name]


def build_measure_columns() -> dict[str, Column]:
    """Return the sale date and amount expressions for a line joined to its invoice, using the price paid."""
    return {"date_": F.col("invoice_date").cast("date"), "amount": line_amount()}


def get_invoiced_lines(
    tables: Tables,
    channels: Sequence[Channel] = CHANNELS,
    invoice: Sequence[str] = (),
    customer: Sequence[str] = (),
) -> DataFrame:
    """Like ``get_sales``, but without the track lookup, for callers that join tracks after aggregating."""
    customers = latest(tables, "web_customer", customer)

    def get_channel_lines(channel: Channel) -> DataFrame:
        if isinstance(tables, StoredSales):
            facts = join_fact_dimensions(
                tables.warehouse, ["nk_track_id"], ["nk_customer_id", *customer]
            )
            return facts.filter(in_channel(channel))
        invoices = latest(tables, channel.invoices, [*INVOICE_COLUMNS, *invoice])
        return _join_invoices(
            latest(tables, channel.lines, LINE_COLUMNS), invoices, customers
        )

    return union_by_name(
        get_channel_lines(channel).withColumn(CHANNEL, F.lit(channel.name))
        for channel in channels
    )


def get_sales(
    tables: Tables,
    channels: Sequence[Channel] = CHANNELS,
    invoice: Sequence[str] = (),
    track: Sequence[str] = (),
    customer: Sequence[str] = (),
) -> DataFrame:
    """Return one row per sale from the latest records, with channel, natural keys, date, price, quantity and amount.

    ``invoice``, ``track`` and ``customer`` list additional columns to include from those tables.
    """
    lines = get_invoiced_lines(tables, channels, invoice, customer)
    return _join_known_members(lines, latest(tables, "track", track), "nk_track_id")


def estimate_sales_partitions(tables: Tables) -> int:
    """Estimate the number of shuffle partitions for all sales from the size of the underlying tables."""
    if isinstance(tables, StoredSales):
        return estimate_num_partitions(tables.warehouse[FACT_SALES.name])
    return estimate_num_partitions(*[tables[channel.lines] for channel in CHANNELS])


def get_dated_sales(
    tables: Tables, channels: Sequence[Channel] = CHANNELS, **columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``get_sales`` with a non-null invoice date."""
    return get_sales(tables, channels, **columns).filter(F.isnotnull("date_"))


def get_accepted_lines(
    lines: DataFrame,
    invoices: DataFrame,
    tracks: DataFrame,
    customers: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the valid sales lines joined to their invoices, using ``within`` as additional join keys."""
    return _join_invoices(
        _join_known_members(lines, tracks, "nk_track_id"), invoices, customers, within
    )


def resolve_lines(
    lines: DataFrame,
    invoices: DataFrame,
    tracks: DataFrame,
    customers: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Like ``get_accepted_lines``, but keep every line and set ``outcome`` to ``accepted`` or the rejection reason."""
    invoices = lookup_join(
        invoices, customers.withColumn("_customer", F.lit(True)), "nk_customer_id"
    )
    lines = lookup_join(lines, tracks.withColumn("_track", F.lit(True)), "nk_track_id")
    joined = lookup_join(
        lines, invoices.withColumn("_invoice", F.lit(True)), ["nk_invoice_id", *within]
    )
    outcome = (
        F.when(F.isnull("_invoice"), "no_invoice")
        .when(F.isnull("_track") & F.isnull("_customer"), "unknown_both")
        .when(F.isnull("_track"), "unknown_track")
        .when(F.isnull("_customer"), "unknown_customer")
        .otherwise(ACCEPTED)
    )
    return joined.withColumns({**build_measure_columns(), "outcome": outcome}).drop(
        "_invoice", "_track", "_customer"
    )


def is_accepted() -> Column:
    """Return a predicate matching resolved lines that are valid sales."""
    return F.col("outcome") == ACCEPTED


def get_lines_without_id(tables: Tables, channel: Channel) -> DataFrame:
    """Return rows with a null line ID, tagged with outcome ``no_id``. They cannot be loaded idempotently."""
    lines = read_renamed(tables, channel.lines).filter(F.isnull("nk_invoice_line_id"))
    return lines.withColumns({"amount": line_amount(), "outcome": F.lit("no_id")})


def _join_invoices(
    lines: DataFrame,
    invoices: DataFrame,
    customers: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    invoices = _join_known_members(invoices, customers, "nk_customer_id")
    return lookup_join(
        lines, invoices, ["nk_invoice_id", *within], "inner"
    ).withColumns(build_measure_columns())


def _join_known_members(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Inner join to ``dimension``. If it has only the key, a semi join tells the optimizer there is no fan-out."""
    return lookup_join(
        rows, dimension, key, "semi" if dimension.columns == [key] else "inner"
    )
