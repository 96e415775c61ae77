"""Validity periods during which each invoice line counted as a sale, across the load history.

A point-in-time join per load would repeat all the work for every load. Instead, each row gets the
validity period in which it was the latest version, and the periods are joined once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.model import Channel
from starwright.operators.joins import lookup_join
from starwright.operators.snapshots import build_load_time_array
from starwright.operators.versions import compute_validity_periods
from starwright.plans.extracts import first_seen, per_load
from starwright.plans.sales import (
    INVOICE_COLUMNS,
    LINE_COLUMNS,
    LINE_ID,
    build_measure_columns,
)
from starwright.sources.tables import Tables


def sale_periods(
    tables: Tables, channel: Channel, lines: DataFrame | None = None
) -> DataFrame:
    """Return one row per line and period in which it was a sale with unchanged values.

    A period runs from ``valid_from`` (inclusive) to ``valid_until`` (exclusive, null while still open).
    If given, ``lines`` replaces the channel's line table and must have one row per id and load.
    """
    if lines is None:
        lines = per_load(tables, channel.lines, LINE_COLUMNS)
    lines = compute_validity_periods(lines, LINE_ID, LINE_COLUMNS, "line")
    lines = lookup_join(
        lines, first_seen(tables, "track", "track_from"), "nk_track_id", "inner"
    )
    invoices = per_load(tables, channel.invoices, INVOICE_COLUMNS)
    invoices = compute_validity_periods(
        invoices, "nk_invoice_id", INVOICE_COLUMNS, "invoice"
    )
    invoices = lookup_join(
        invoices,
        first_seen(tables, "web_customer", "customer_from"),
        "nk_customer_id",
        "inner",
    )
    overlap = {
        "valid_from": F.greatest(
            "line_from", "invoice_from", "track_from", "customer_from"
        ),
        "valid_until": F.least("line_until", "invoice_until"),
    }
    periods = lookup_join(lines, invoices, "nk_invoice_id", "inner").withColumns(
        {**build_measure_columns(), **overlap}
    )
    return periods.filter(holds_at(F.col("valid_from"))).select(
        LINE_ID, *LINE_COLUMNS, "nk_customer_id", *build_measure_columns(), *overlap
    )


def holds_at(moment: Column) -> Column:
    """Return a predicate that is true when the validity period contains ``moment``."""
    return (F.col("valid_from") <= moment) & (
        F.isnull("valid_until") | (moment < F.col("valid_until"))
    )


def runs_within(run_times: Sequence[datetime]) -> Column:
    """Return an array of the ``run_times`` that fall within the validity period."""
    return F.filter(build_load_time_array(run_times), holds_at)
