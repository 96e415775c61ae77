"""Control totals computed from stored layers to verify that a load did not lose or alter data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.model import WAREHOUSE_TABLES, WEB_TABLES
from starwright.operators.joins import union_by_name
from starwright.plans.reporting import to_dataframe
from starwright.schema import LOAD_TIMESTAMP, quoted
from starwright.session import run_concurrently
from starwright.sources.catalog import Layer
from starwright.sources.tables import Tables


def audit_staging(
    source: Tables, staging: Layer, table_names: Iterable[str] = tuple(WEB_TABLES)
) -> DataFrame:
    """Return each table's source row count with its counts of staged rows, distinct ids, nulls and text characters."""
    table_names = list(table_names)
    extracted = union_by_name(
        source[name].select(F.lit(name).alias("table_name")) for name in table_names
    )
    extracted = extracted.groupBy("table_name").agg(
        F.count("*").alias("rows_extracted")
    )
    staged = _compute_control_totals(staging, table_names).withColumnRenamed(
        "row_count", "rows_staged"
    )
    all_tables = to_dataframe(
        staging.spark, [(name,) for name in table_names], "table_name string"
    )
    return (
        all_tables.join(extracted, "table_name", "left")
        .join(staged, "table_name", "left")
        .fillna(0)
    )


def audit_snapshots(
    ods: Tables, table_names: Iterable[str] = tuple(WEB_TABLES)
) -> DataFrame:
    """Count the rows, distinct ids and nulls in every snapshot in the operational data store."""
    return _compute_control_totals(ods, table_names, [LOAD_TIMESTAMP]).drop(
        "text_chars"
    )


def get_table_inventory(
    layer: Layer, table_names: Iterable[str] = tuple(WAREHOUSE_TABLES)
) -> DataFrame:
    """Return the current column and row counts of each table."""
    row_counts = run_concurrently(
        layer.spark, {name: layer[name].count for name in table_names}
    )
    inventory = [
        (name, len(layer[name].columns), row_count)
        for name, row_count in row_counts.items()
    ]
    return to_dataframe(
        layer.spark, inventory, "table_name string, column_count int, row_count bigint"
    )


def _compute_control_totals(
    tables: Tables, table_names: Iterable[str], group_by: Iterable[str] = ()
) -> DataFrame:
    """Compute control totals for all tables in a single aggregation, using each table's first column as its id."""

    def compute_row_metrics(name: str) -> DataFrame:
        df = tables[name]
        null_exprs = [f"int({quoted(column)} IS NULL)" for column in df.columns]
        length_exprs = [
            f"nvl(length({quoted(column)}), 0)"
            for column, dtype in df.dtypes
            if dtype == "string"
        ]
        return df.select(
            F.lit(name).alias("table_name"),
            *group_by,
            df[0].alias("id"),
            F.expr(" + ".join(null_exprs)).alias("nulls"),
            F.expr(" + ".join(["0L", *length_exprs])).alias("chars"),
        )

    return (
        union_by_name(compute_row_metrics(name) for name in table_names)
        .groupBy("table_name", *group_by)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.sum("nulls").alias("null_cells"),
            F.sum("chars").alias("text_chars"),
        )
    )
