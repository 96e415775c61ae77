"""Customer dimensions with change tracking: SCD Type 2 address history and audit columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.model import VALIDITY_FIELDS, ids, texts
from starwright.operators.versions import (
    AUDIT_FIELDS,
    window_by_load,
    build_new_versions,
)
from starwright.plans.dimensions import upsert_members
from starwright.plans.extracts import (
    Extracts,
    open_extracts,
    per_load,
    get_renamed_fields,
)
from starwright.schema import Field, TableSpec
from starwright.sources.catalog import Layer
from starwright.sources.tables import Tables

CUSTOMER_ID = "nk_customer_id"
ADDRESS_COLUMNS = ["address", "city", "state_prov", "country", "postal_code"]
SCD1_COLUMNS = ["last_name", "email"]

ADDRESS_HISTORY = TableSpec(
    "dim_customer_address",
    [
        *ids(CUSTOMER_ID),
        Field("version_no", "int"),
        *texts(*ADDRESS_COLUMNS, *SCD1_COLUMNS),
        *VALIDITY_FIELDS,
    ],
    key=[CUSTOMER_ID, "version_no"],
)
AUDITED_CUSTOMERS = TableSpec(
    "dim_customer_audited",
    [*ids("tk_customer"), *get_renamed_fields("web_customer"), *AUDIT_FIELDS],
    key=["tk_customer"],
)


def load_address_history(ods: Tables, warehouse: Layer) -> DataFrame:
    """Rebuild the SCD Type 2 address history. Every version has the current last name and email (Type 1)."""
    all_loads_window = window_by_load(CUSTOMER_ID).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    customers = per_load(ods, "web_customer", [*ADDRESS_COLUMNS, *SCD1_COLUMNS])
    customers = customers.withColumns(
        {name: F.last(name).over(all_loads_window) for name in SCD1_COLUMNS}
    )
    return warehouse.ensure(ADDRESS_HISTORY).overwrite(
        build_new_versions(customers, CUSTOMER_ID, ADDRESS_COLUMNS)
    )


def upsert_customers(ods: Tables, warehouse: Layer) -> DataFrame:
    """Upsert the customer snapshots in ``ods``, recording when each customer was first loaded and last changed."""
    return upsert_members(
        warehouse.ensure(AUDITED_CUSTOMERS), per_load(ods, "web_customer"), CUSTOMER_ID
    )


def customer_address_history(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Build the SCD Type 2 history of customer addresses and return the stored table."""
    return load_address_history(open_extracts(spark, extracts), Layer.scratch(spark))


def dim_customer_upsert(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Upsert all customer snapshots into an empty dimension in load order, keeping surrogate keys stable."""
    dimension = upsert_customers(open_extracts(spark, extracts), Layer.scratch(spark))
    attributes = ["last_name", "city", "country", "email", "nk_employee_id"]
    return dimension.select(
        CUSTOMER_ID, "tk_customer", *attributes, "first_loaded", "last_changed"
    )
