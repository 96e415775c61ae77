"""Integrity checks for the stored star schema, covering constraints that Parquet does not enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.defaults import RUN_DATE
from starwright.model import (
    BRIDGE,
    CHANNEL,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_TRACK,
    FACT_SALES,
    WAREHOUSE_TABLES,
)
from starwright.operators.joins import union_by_name
from starwright.operators.versions import OPEN_END_DATE
from starwright.plans.extracts import Extracts, open_extracts
from starwright.plans.warehouse import add_channel, build_star
from starwright.quality.reconciliation import ForeignKey, audit_foreign_keys
from starwright.sources.catalog import Layer
from starwright.sources.tables import Tables

UNIQUE_KEYS = [
    *[(name, spec.key) for name, spec in WAREHOUSE_TABLES.items()],
    (DIM_CUSTOMER.name, ["nk_customer_id"]),
    (FACT_SALES.name, [CHANNEL, "nk_invoice_line_id"]),
]
SURROGATE_FOREIGN_KEYS = [
    ForeignKey(BRIDGE.name, "tk_track", DIM_TRACK.name, "tk_track"),
    ForeignKey(FACT_SALES.name, "tk_track", DIM_TRACK.name, "tk_track"),
    ForeignKey(FACT_SALES.name, "tk_customer", DIM_CUSTOMER.name, "tk_customer"),
]
DATE_FOREIGN_KEYS = [
    ForeignKey(FACT_SALES.name, "date_", DIM_DATE.name, "invoice_date")
]


def check_star(warehouse: Tables) -> DataFrame:
    """Return one row per table and ``rule``, with the number of rows or keys ``checked`` and of ``violations``.

    Checks that keys are unique, that fact and bridge rows reference existing dimension rows, and that
    each track's SCD Type 2 versions have no gaps or overlaps, with only the latest one active.
    """
    foreign_key_results = union_by_name(
        audit_foreign_keys(warehouse, keys)
        for keys in (SURROGATE_FOREIGN_KEYS, DATE_FOREIGN_KEYS)
    ).select(
        "table_name",
        F.concat(F.lit("known "), "column_name").alias("rule"),
        F.col("row_count").alias("checked"),
        F.col("dangling_rows").alias("violations"),
    )
    uniqueness_results = [
        _evaluate_rule(
            name,
            f"unique {','.join(key)}",
            warehouse[name].groupBy(*key).count(),
            F.col("count") > 1,
        )
        for name, key in UNIQUE_KEYS
    ]
    next_start = F.lead("start_date").over(
        Window.partitionBy("nk_track_id").orderBy("start_date", "tk_track")
    )
    is_valid_version = (
        (F.col("start_date") <= F.col("end_date"))
        & (F.col("end_date") == F.coalesce(next_start, F.lit(OPEN_END_DATE)))
        & (F.col("is_active") == next_start.isNull().cast("int"))
    )
    versions = warehouse[DIM_TRACK.name].select(
        is_valid_version.eqNullSafe(True).alias("chained")
    )
    version_results = _evaluate_rule(
        DIM_TRACK.name, "chained versions", versions, ~F.col("chained")
    )
    return union_by_name([*uniqueness_results, foreign_key_results, version_results])


def _evaluate_rule(
    table: str, rule: str, df: DataFrame, is_violation: Column
) -> DataFrame:
    metrics = df.agg(F.lit(table), F.lit(rule), F.count("*"), F.count_if(is_violation))
    return metrics.toDF("table_name", "rule", "checked", "violations")


def audit_warehouse(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Build the star schema for both channels and run all integrity checks on the stored tables."""
    tables = open_extracts(spark, extracts)
    warehouse = Layer.scratch(spark)
    build_star(tables, warehouse, RUN_DATE)
    add_channel(warehouse, tables)
    return check_star(warehouse)
