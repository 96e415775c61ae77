"""Compaction of the operational data store (ODS), which keeps build cost independent of the number of loads.

Every web load appends a full snapshot, and a build depends on all of them. The latest row per key can be
computed incrementally from the previous result and the new rows, so each snapshot is read only once.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.defaults import EARLIER_RUN_DATE
from starwright.functions.dates import timestamp_ntz_literal
from starwright.model import WEB, WEB_TABLES
from starwright.operators.joins import union_by_name
from starwright.operators.snapshots import keep_first, get_latest_per_key
from starwright.plans.extracts import Extracts, open_extracts, filter_loaded_before
from starwright.schema import LOAD_TIMESTAMP, conform
from starwright.session import run_concurrently
from starwright.sources.catalog import Layer
from starwright.sources.tables import Tables

_WATERMARK_PROPERTY = "read_through"


def compact_new_loads(
    ods: Tables, compacted_layer: Layer, late_load_time: datetime | None = None
) -> None:
    """Merge new web snapshots into ``compacted_layer``; ``build_star`` gives the same result from it as from ``ods``.

    Keeps the latest row per key, plus each day's earliest invoice for the date dimension. Snapshots at or before
    the watermark are skipped, except the one at ``late_load_time``, which may have arrived late.
    """

    def compact_table(name: str) -> None:
        table = compacted_layer.ensure(WEB_TABLES[name].stamped())
        history = ods[name]
        if watermark := table.time_note(_WATERMARK_PROPERTY):
            is_late = (
                F.col(LOAD_TIMESTAMP) == timestamp_ntz_literal(late_load_time)
                if late_load_time
                else F.lit(False)
            )
            new_rows = history.filter(
                (F.col(LOAD_TIMESTAMP) > timestamp_ntz_literal(watermark)) | is_late
            )
            if new_rows.isEmpty():
                return
            history = union_by_name([table.read(), new_rows])
        history = conform(history, table.spec.fields)
        latest_rows = get_latest_per_key(history, table.spec.key)
        table.overwrite(
            _add_earliest_daily_invoices(latest_rows, history)
            if name == WEB.invoices
            else latest_rows
        )
        if load_time := late_load_time or table.greatest(LOAD_TIMESTAMP):
            table.keep_note(_WATERMARK_PROPERTY, max(load_time, watermark or load_time))

    run_concurrently(
        compacted_layer.spark,
        {name: partial(compact_table, name) for name in WEB_TABLES},
    )


def _add_earliest_daily_invoices(
    latest_rows: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Append each day's earliest invoice. This may duplicate a latest row, which downstream loads tolerate."""
    with_day = invoices.withColumn("day", F.col("invoice_date").cast("date")).filter(
        F.isnotnull("day")
    )
    return latest_rows.unionByName(
        keep_first(with_day, ["day"], ["invoice_date", LOAD_TIMESTAMP]).drop("day")
    )


def condense_ods(
    spark: SparkSession, extracts: Extracts, first_run: date = EARLIER_RUN_DATE
) -> DataFrame:
    """Compact the loads before ``first_run``, merge in the rest, and count the retained rows per table and load."""
    tables = open_extracts(spark, extracts)
    compacted_layer = Layer.scratch(spark, "condensed")
    compact_new_loads(filter_loaded_before(tables, first_run), compacted_layer)
    compact_new_loads(tables, compacted_layer)
    retained_rows = union_by_name(
        compacted_layer[name].select(F.lit(name).alias("table_name"), LOAD_TIMESTAMP)
        for name in WEB_TABLES
    )
    return retained_rows.groupBy(*retained_rows.columns).agg(
        F.count("*").alias("rows_kept")
    )
