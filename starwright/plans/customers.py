"""The customer dimension: each customer's latest details and support employee."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.model import DIM_CUSTOMER
from starwright.operators.joins import lookup_join
from starwright.plans.dimensions import overwrite_members, get_stored_attributes
from starwright.plans.extracts import (
    Extracts,
    latest,
    get_latest_prefiltered,
    open_extracts,
)
from starwright.plans.reporting import Counts, log_counts
from starwright.session import written
from starwright.sources.catalog import Layer, Table
from starwright.sources.tables import Tables

EMPLOYEE_COLUMNS = ["employee_first_name", "employee_last_name", "employee_title"]


def get_current_customers(ods: Tables, details: DataFrame | None = None) -> DataFrame:
    """Return each customer's dimension attributes. Employee columns are null if the support employee is unknown."""
    details = get_customer_details(ods) if details is None else details
    return lookup_join(
        details, latest(ods, "employee", EMPLOYEE_COLUMNS), "nk_employee_id"
    )


def load_customers(
    ods: Tables,
    warehouse: Layer,
    read_employees: bool = True,
    details: DataFrame | None = None,
) -> Counts:
    """Upsert all customers, preserving surrogate keys so that facts from every channel stay valid.

    If ``read_employees`` is false, only ``web_customer`` is read and the stored employee names are reused.
    Pass ``details`` to reuse an existing result of ``get_customer_details``.
    """
    table = warehouse.ensure(DIM_CUSTOMER)
    details = get_customer_details(ods) if details is None else details
    customers = (
        get_current_customers(ods, details)
        if read_employees
        else _add_stored_employee_names(details, table)
    )
    return log_counts(
        table.name,
        {"loaded": overwrite_members(table, customers, "nk_customer_id").count()},
    )


def get_customer_details(ods: Tables) -> DataFrame:
    """Return one row per customer with all dimension attributes except ``EMPLOYEE_COLUMNS``."""
    customers = get_latest_prefiltered(ods, "web_customer").withColumnRenamed(
        "address", "address_line"
    )
    return customers.select(
        *[name for name in DIM_CUSTOMER.columns[1:] if name not in EMPLOYEE_COLUMNS]
    )


def _add_stored_employee_names(customers: DataFrame, table: Table) -> DataFrame:
    """Add employee names from each customer's stored row, or from other customers' rows if new or reassigned."""
    if table.is_empty():
        return customers
    existing = table.read()
    employee_names = F.struct(*EMPLOYEE_COLUMNS)
    employees = written(
        get_stored_attributes(
            existing, "nk_employee_id", EMPLOYEE_COLUMNS, "tk_customer"
        )
    )
    previous_assignments = existing.select(
        "nk_customer_id",
        F.col("nk_employee_id").alias("was"),
        employee_names.alias("own"),
    )
    enriched = lookup_join(
        customers.join(previous_assignments, "nk_customer_id", "left"),
        employees,
        "nk_employee_id",
    )
    enriched = enriched.withColumn(
        "own",
        F.when(F.col("was") == F.col("nk_employee_id"), F.col("own")).otherwise(
            employee_names
        ),
    )
    return enriched.drop(*EMPLOYEE_COLUMNS).select("*", "own.*").drop("own", "was")


def dim_customer(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Build the customer dimension from scratch and return it."""
    warehouse = Layer.scratch(spark)
    load_customers(open_extracts(spark, extracts), warehouse)
    return warehouse[DIM_CUSTOMER.name]
