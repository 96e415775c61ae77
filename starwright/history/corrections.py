"""Apply resent corrections to store facts. The star schema's insert-only load ignores them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.defaults import RUN_DATE
from starwright.model import MONEY, STORE, ids
from starwright.operators.versions import AUDIT_FIELDS, upsert_loads
from starwright.plans.extracts import Extracts, latest, open_extracts, per_load
from starwright.plans.facts import (
    has_fact_dimensions,
    load_fact_dimensions,
    merge_sales,
)
from starwright.plans.sales import (
    INVOICE_COLUMNS,
    LINE_COLUMNS,
    LINE_ID,
    get_accepted_lines,
)
from starwright.schema import LOAD_TIMESTAMP, Field, TableSpec
from starwright.sources.catalog import Layer
from starwright.sources.tables import Tables

_VALUE_FIELDS = [
    *ids("nk_invoice_id", "nk_track_id", "nk_customer_id"),
    Field("unit_price", MONEY),
    Field("quantity", "int"),
    Field("date_", "date"),
]
CORRECTED_SALES = TableSpec(
    "fact_store_corrected",
    [*ids(LINE_ID), *_VALUE_FIELDS, *AUDIT_FIELDS],
    key=[LINE_ID],
)


def merge_corrections(extracts: Tables, warehouse: Layer) -> DataFrame:
    """Upsert the sales from one or more store extracts and return the stored facts.

    A line is skipped unless its invoice is in the same extract and its track and customer exist.
    Merging the same extract again is a no-op. If the layer contains a star schema, the sales are
    also upserted into its fact table.
    """
    accepted_lines = get_accepted_lines(
        per_load(extracts, STORE.lines, LINE_COLUMNS),
        per_load(extracts, STORE.invoices, INVOICE_COLUMNS),
        latest(extracts, "track", []),
        latest(extracts, "web_customer", []),
        within=[LOAD_TIMESTAMP],
    )
    fact_table = warehouse.ensure(CORRECTED_SALES)
    incoming = accepted_lines.select(
        LINE_ID, LOAD_TIMESTAMP, *[field.name for field in _VALUE_FIELDS]
    )
    merged = fact_table.overwrite(upsert_loads(fact_table.read(), incoming, LINE_ID))
    if has_fact_dimensions(warehouse):
        merge_sales(
            merged.join(incoming, LINE_ID, "semi"), extracts, warehouse, correct=True
        )
    return merged


def store_corrections_merge(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Merge all store extracts into a star schema with no existing facts, counting revisions per sale."""
    tables = open_extracts(spark, extracts)
    warehouse = Layer.scratch(spark)
    load_fact_dimensions(tables, warehouse, RUN_DATE)
    return merge_corrections(tables, warehouse)
