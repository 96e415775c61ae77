"""An incrementally maintained summary table of daily web revenue.

Each input has a change log stored next to the summary, holding only the columns that revenue depends on and the
rows that changed them. A refresh reads the new snapshots, logs their changes, re-aggregates the affected groups
and overwrites the months whose metrics changed. Every step is idempotent, so an interrupted refresh can be rerun.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.defaults import EARLIER_RUN_DATE
from starwright.functions.money import REVENUE_TYPE, as_revenue, revenue
from starwright.model import WEB
from starwright.operators.joins import lookup_join, union_by_name
from starwright.operators.snapshots import get_latest_per_key
from starwright.plans.extracts import (
    Extracts,
    latest,
    get_natural_key,
    open_extracts,
    filter_loaded_after,
    filter_loaded_before,
)
from starwright.plans.sales import (
    INVOICE_COLUMNS,
    LINE_COLUMNS,
    get_accepted_lines,
    get_sales,
)
from starwright.schema import LOAD_TIMESTAMP, Field, TableSpec, month_of
from starwright.session import run_concurrently, materialize
from starwright.sources.catalog import Layer
from starwright.sources.tables import Tables

DAILY_REVENUE = TableSpec(
    "daily_revenue",
    [
        Field("date_", "date"),
        Field("billing_country"),
        Field("lines", "bigint"),
        Field("revenue", REVENUE_TYPE),
    ],
    key=["date_", "billing_country"],
    slice_by=month_of("date_"),
)

_INPUT_COLUMNS = {
    WEB.lines: LINE_COLUMNS,
    WEB.invoices: [*INVOICE_COLUMNS, "billing_country"],
    "track": [],
    "web_customer": [],
}
_FINISHED = "refreshes"
_READ_THROUGH = "read_through"


def daily_revenue(ods: Tables) -> DataFrame:
    """Compute the web sales count and revenue per day and billing country from scratch."""
    return _aggregate_revenue(get_sales(ods, [WEB], invoice=["billing_country"]))


def refresh_daily_revenue(ods: Tables, warehouse: Layer) -> DataFrame:
    """Merge new loads into the summary table and return every group with the ``action`` taken.

    Each table's loads must arrive complete and in load timestamp order.
    """
    summary = warehouse.ensure(DAILY_REVENUE)
    refresh = int(summary.note(_FINISHED) or 0) + 1
    append_log = partial(_append_change_log, ods, warehouse, refresh)
    change_logs = run_concurrently(
        warehouse.spark, {name: partial(append_log, name) for name in _INPUT_COLUMNS}
    )
    affected_groups = materialize(_find_affected_groups(change_logs, refresh))

    metrics = F.struct("lines", "revenue")
    merge_inputs = [
        summary.read().withColumn("old", metrics),
        _aggregate_revenue(
            _get_sales_for_groups(affected_groups, change_logs)
        ).withColumn("new", metrics),
        affected_groups.withColumn("touched", F.lit(True)),
    ]
    new_metrics = F.when(F.max("touched"), F.max("new")).otherwise(F.max("old"))
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("kept")
    )
    merged = materialize(
        union_by_name(merge_inputs)
        .groupBy(*DAILY_REVENUE.key)
        .agg(F.max("old").alias("old"), new_metrics.alias("new"))
        .filter(F.isnotnull("old") | F.isnotnull("new"))
        .withColumns(
            {
                "lines": F.zeroifnull("new.lines"),
                "revenue": as_revenue("new.revenue"),
                "action": action,
            }
        )
        .drop("old", "new")
    )
    summary.overwrite_slices(
        merged.filter("action != 'deleted'"),
        summary.slices_of(merged.filter("action != 'kept'")),
    )
    summary.keep_note(_FINISHED, refresh)
    return merged


def _append_change_log(
    ods: Tables, warehouse: Layer, refresh: int, name: str
) -> DataFrame:
    """Append new or changed rows loaded after the watermark to a table's change log, and return the log."""
    key = get_natural_key(name)
    columns = _INPUT_COLUMNS[name]

    def get_latest_rows(loads: Tables) -> DataFrame:
        return latest(loads, name, [*columns, LOAD_TIMESTAMP]).withColumn(
            "refresh", F.lit(refresh)
        )

    change_log = warehouse.ensure(
        TableSpec.of(f"{DAILY_REVENUE.name}_{name}", get_latest_rows(ods))
    )
    new_loads = filter_loaded_after(ods, change_log.time_note(_READ_THROUGH))
    if new_watermark := new_loads[name].agg(F.max(LOAD_TIMESTAMP)).first()[0]:
        changes = get_latest_rows(new_loads)
        values = F.struct(*key, *columns)
        if not change_log.is_empty():
            existing = get_latest_per_key(change_log.read(), key, columns).select(
                *key, values.alias("known")
            )
            changes = changes.join(existing, key, "left").filter(
                ~values.eqNullSafe(F.col("known"))
            )
        change_log.append(changes)
        change_log.keep_note(_READ_THROUGH, new_watermark)
    return change_log.read()


def _find_affected_groups(change_logs: Tables, refresh: int) -> DataFrame:
    """Return every group that ever contained a changed line or invoice, or one with a new track or customer."""
    lines = change_logs[WEB.lines]
    invoices = change_logs[WEB.invoices]

    def get_affected_invoice_ids(df: DataFrame, name: str) -> DataFrame:
        changed_keys = (
            change_logs[name]
            .filter(F.col("refresh") >= refresh)
            .select(*get_natural_key(name))
        )
        return lookup_join(df, changed_keys, get_natural_key(name), "semi").select(
            "nk_invoice_id"
        )

    if refresh > 1:
        dependencies = [
            (lines, WEB.lines),
            (lines, "track"),
            (invoices, WEB.invoices),
            (invoices, "web_customer"),
        ]
        affected_ids = union_by_name(
            get_affected_invoice_ids(*dependency) for dependency in dependencies
        ).distinct()
        invoices = invoices.join(affected_ids, "nk_invoice_id", "semi")
    return invoices.select(
        F.col("invoice_date").cast("date").alias("date_"), "billing_country"
    ).distinct()


def _get_sales_for_groups(groups: DataFrame, change_logs: Tables) -> DataFrame:
    current = {
        name: get_latest_per_key(change_logs[name], get_natural_key(name), columns)
        for name, columns in _INPUT_COLUMNS.items()
    }
    group_key = F.struct(F.col("invoice_date").cast("date"), "billing_country")
    target_groups = groups.select(F.struct(*DAILY_REVENUE.key).alias("group"))
    invoices = lookup_join(
        current[WEB.invoices].withColumn("group", group_key),
        target_groups,
        "group",
        "semi",
    )
    lines = lookup_join(
        current[WEB.lines], invoices.select("nk_invoice_id"), "nk_invoice_id", "semi"
    )
    return get_accepted_lines(
        lines, invoices, current["track"], current["web_customer"]
    )


def _aggregate_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*DAILY_REVENUE.key).agg(
        F.count("*").alias("lines"), revenue().alias("revenue")
    )


def daily_revenue_refresh(
    spark: SparkSession, extracts: Extracts, first_run: date = EARLIER_RUN_DATE
) -> DataFrame:
    """Build the daily summary as of ``first_run``, refresh it with all later loads, and return the merge result."""
    tables = open_extracts(spark, extracts)
    warehouse = Layer.scratch(spark)
    refresh_daily_revenue(filter_loaded_before(tables, first_run), warehouse)
    return refresh_daily_revenue(tables, warehouse)
