"""Maintain a permanent mapping from natural keys to surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.model import WEB, ids
from starwright.operators import sequences
from starwright.plans.extracts import Extracts, read_keyed_rows, open_extracts
from starwright.schema import LOAD_TIMESTAMP, Field, TableSpec
from starwright.sources.catalog import Layer, Table

LINE_KEYS = TableSpec(
    "sales_keys",
    [*ids("nk_invoice_line_id", "tk_sales"), Field("first_loaded", "timestamp_ntz")],
    key=["tk_sales"],
)


def assign_new_keys(table: Table, rows: DataFrame, natural_key: str) -> None:
    """Append the next surrogate keys for unmapped IDs in ``rows``, ordered by first load time, then by ID."""
    first_seen = rows.groupBy(natural_key).agg(
        F.min(LOAD_TIMESTAMP).alias("first_loaded")
    )
    new_ids = first_seen.join(table.read(), natural_key, "anti")
    order_by = ["first_loaded", natural_key]
    table.append(
        sequences.assign_surrogate_keys(
            new_ids, table.spec.key[0], order_by, after=table.last_key()
        )
    )


def assign_surrogate_keys(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Assign consecutive keys starting at 1 to web invoice lines in load order, and return the key mapping."""
    table = Layer.scratch(spark).ensure(LINE_KEYS)
    assign_new_keys(
        table,
        read_keyed_rows(open_extracts(spark, extracts), WEB.lines),
        "nk_invoice_line_id",
    )
    return table.read()
