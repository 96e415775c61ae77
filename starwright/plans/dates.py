"""The date dimension: one row for each day that has an invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.dates import date_attributes
from starwright.model import DIM_DATE, STORE, WEB
from starwright.plans.extracts import Extracts, open_extracts
from starwright.plans.reporting import Counts, log_counts
from starwright.schema import LOAD_TIMESTAMP
from starwright.session import materialize
from starwright.sources.catalog import Layer
from starwright.sources.tables import Tables


def build_date_rows(invoices: DataFrame, by_extract: bool = False) -> DataFrame:
    """Build date dimension rows from ``invoices``; ``hour_`` is the hour of each day's earliest invoice.

    If ``by_extract`` is true, the hour comes from the first extract containing that date, matching
    the result of loading the extracts sequentially.
    """
    dates = (
        invoices.filter(F.isnotnull("invoice_date"))
        .groupBy(
            F.col("invoice_date").cast("date").alias("_day"),
            *([LOAD_TIMESTAMP] if by_extract else []),
        )
        .agg(F.min("invoice_date").alias("invoice_date"))
    )
    if by_extract:
        dates = dates.groupBy("_day").agg(
            F.min_by("invoice_date", LOAD_TIMESTAMP).alias("invoice_date")
        )
    attributes = date_attributes(F.col("invoice_date"))
    return dates.select(
        F.col("_day").alias("invoice_date"),
        *[column.alias(name) for name, column in attributes.items()],
    )


def load_dates(ods: Tables, warehouse: Layer, keep_other_days: bool = True) -> Counts:
    """Rebuild the web invoice dates. Other dates are kept by default because other channels' facts reference them."""
    table = warehouse.ensure(DIM_DATE)
    dates = build_date_rows(ods[WEB.invoices])
    if keep_other_days and not table.is_empty():
        dates = _add_missing_stored_dates(dates, table.read())
    return log_counts(table.name, {"loaded": table.overwrite(dates).count()})


def _add_missing_stored_dates(dates: DataFrame, existing: DataFrame) -> DataFrame:
    """Append existing rows missing from ``dates``. Avoids an anti join, which would scan the invoices twice."""
    combined = dates.withColumn("_fresh", F.lit(True)).unionByName(
        existing.withColumn("_fresh", F.lit(False))
    )
    is_rebuilt = F.bool_or("_fresh").over(Window.partitionBy("invoice_date"))
    return (
        combined.withColumn("_rebuilt", is_rebuilt)
        .filter("_fresh OR NOT _rebuilt")
        .drop("_fresh", "_rebuilt")
    )


def add_new_dates(
    invoices: DataFrame, warehouse: Layer, by_extract: bool = False
) -> Counts:
    """Append invoice dates that are not yet in the dimension. Existing rows are never updated."""
    table = warehouse.ensure(DIM_DATE)
    new_dates = materialize(
        build_date_rows(invoices, by_extract).join(table.read(), "invoice_date", "anti")
    )
    inserted_count = new_dates.count()
    if inserted_count:
        table.append(new_dates)
    return log_counts(table.name, {"inserted": inserted_count})


def dim_date(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Rebuild the date dimension from the web invoices of every load, and return it."""
    warehouse = Layer.scratch(spark)
    load_dates(open_extracts(spark, extracts), warehouse, keep_other_days=False)
    return warehouse[DIM_DATE.name]


def dim_date_incremental(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Build the date dimension from web invoices, append dates with only store sales, and return it."""
    tables = open_extracts(spark, extracts)
    warehouse = Layer.scratch(spark)
    load_dates(tables, warehouse)
    add_new_dates(tables[STORE.invoices], warehouse)
    return warehouse[DIM_DATE.name]
