"""Migrate and repair a legacy star schema, preserving its surrogate keys and price history.

Rows keep their original values until the final write: repairs add a rejection ``reason`` or a ``new_<column>``.
Integrity checks use only the key columns. Their results are persisted with ``written`` so that Spark has accurate
size statistics and broadcasts the small ones instead of shuffling full rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.model import (
    BRIDGE,
    CHANNEL,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PLAYLIST,
    DIM_TRACK,
    FACT_SALES,
    WEB,
)
from starwright.operators.joins import lookup_join, union_by_name
from starwright.operators.versions import OPEN_END_DATE
from starwright.plans.dates import add_new_dates
from starwright.plans.extracts import Extracts, get_legacy_star, open_extracts
from starwright.plans.playlists import load_playlists
from starwright.plans.reporting import Counts, log_counts
from starwright.plans.sales import LINE_ID
from starwright.plans.star import join_fact_dimensions, count_playlists_per_version
from starwright.plans.warehouse import require_empty
from starwright.schema import Field, TableSpec, conform
from starwright.session import run_concurrently, materialize, written
from starwright.sources.catalog import Layer
from starwright.sources.tables import Tables


def migrate_star(legacy: Tables, ods: Tables, warehouse: Layer) -> dict[str, Counts]:
    """Populate an empty ``warehouse`` with repaired copies of the ``legacy`` tables, leaving the originals unchanged.

    Playlists come from ``ods`` and dates from the facts. Rejected rows are written in full, with their ``reason``, to
    ``quarantined_<table>``. Later loads continue from the maximum legacy key, even if its row was rejected. Returns
    per-table counts of ``kept`` (unchanged), ``changed`` and ``dropped`` rows.
    """
    require_empty(warehouse, "a migration")
    write = partial(_write_migrated_table, warehouse)
    customers = materialize(
        _repair_customers(_reject_duplicate_keys(legacy, DIM_CUSTOMER))
    )
    dimension_tasks = {
        DIM_PLAYLIST.name: partial(load_playlists, ods, warehouse),
        DIM_TRACK.name: partial(
            write, DIM_TRACK, _repair_tracks(_reject_duplicate_keys(legacy, DIM_TRACK))
        ),
        DIM_CUSTOMER.name: partial(write, DIM_CUSTOMER, customers),
    }
    counts = run_concurrently(warehouse.spark, dimension_tasks)
    bridge_rows = _deduplicate_with_counts(conform(legacy[BRIDGE.name], BRIDGE.fields))
    dependent_tasks = {
        BRIDGE.name: partial(write, BRIDGE, _repair_bridge(bridge_rows, warehouse)),
        FACT_SALES.name: partial(
            write,
            FACT_SALES,
            _repair_facts(
                _reject_duplicate_keys(legacy, FACT_SALES), customers, warehouse
            ),
        ),
    }
    counts |= run_concurrently(warehouse.spark, dependent_tasks)
    dates = warehouse[FACT_SALES.name].select(
        F.col("date_").cast("timestamp_ntz").alias("invoice_date")
    )
    return counts | {DIM_DATE.name: add_new_dates(dates, warehouse)}


def _deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, adding the occurrence count as ``copies`` and a null rejection ``reason``."""
    return rows.groupBy(*rows.columns).agg(
        F.count("*").alias("copies"), F.lit(None).cast("string").alias("reason")
    )


def _mark_rejected(rows: DataFrame, condition: Column, reason: str) -> DataFrame:
    return rows.withColumn("reason", F.coalesce("reason", F.when(condition, reason)))


def _add_best_per_key(
    rows: DataFrame, key: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Add a ``best`` column with ``agg_expr`` computed over each key's non-rejected rows."""
    best_per_key = (
        rows.filter(F.isnull("reason")).groupBy(*key).agg(agg_expr.alias("best"))
    )
    return lookup_join(rows, best_per_key, key)


def _reject_duplicate_keys(legacy: Tables, spec: TableSpec) -> DataFrame:
    """Deduplicate with counts and reject all but the maximum row per key, comparing only duplicate or null keys."""
    rows, (key,), row_struct = (
        conform(legacy[spec.name], spec.fields),
        spec.key,
        F.struct(*spec.columns),
    )
    keyed_rows = rows.filter(F.isnotnull(key))
    duplicate_keys = written(
        keyed_rows.groupBy(key).count().filter("count > 1").select(key)
    )
    candidates = _deduplicate_with_counts(
        lookup_join(keyed_rows, duplicate_keys, key, "semi").unionByName(
            rows.filter(F.isnull(key))
        )
    )
    candidates = _mark_rejected(
        _add_best_per_key(candidates, [key], F.max(row_struct)),
        ~row_struct.eqNullSafe(F.col("best")),
        "repeated_key",
    )
    unique_rows = lookup_join(keyed_rows, duplicate_keys, key, "anti").withColumn(
        "copies", F.lit(1)
    )
    return union_by_name([unique_rows, written(candidates.drop("best"))])


def _reject_orphans(
    rows: DataFrame, dimension: DataFrame, key: str, reason: str
) -> DataFrame:
    rows = lookup_join(rows, dimension.select(key, F.lit(True).alias("known")), key)
    return _mark_rejected(rows, F.isnull("known"), reason).drop("known")


def _repair_tracks(rows: DataFrame) -> DataFrame:
    version_window = Window.partitionBy("nk_track_id", "reason").orderBy(
        "start_date", "tk_track"
    )
    next_start = F.lead("start_date").over(version_window)
    end_date = F.coalesce(next_start, F.lit(OPEN_END_DATE))
    is_active = next_start.isNull().cast("int")
    return rows.withColumns({"new_end_date": end_date, "new_is_active": is_active})


def _repair_customers(rows: DataFrame) -> DataFrame:
    rows = _add_best_per_key(rows, ["nk_customer_id"], F.max("tk_customer"))
    return _mark_rejected(
        rows, F.col("tk_customer") != F.col("best"), "second_customer_key"
    )


def _repair_bridge(rows: DataFrame, warehouse: Tables) -> DataFrame:
    rows = _reject_orphans(
        rows, warehouse[DIM_PLAYLIST.name], "nk_playlist_id", "unknown_playlist"
    )
    return _reject_orphans(rows, warehouse[DIM_TRACK.name], "tk_track", "unknown_track")


def _repair_facts(
    rows: DataFrame, customers: DataFrame, warehouse: Tables
) -> DataFrame:
    channel = F.coalesce(CHANNEL, F.lit(WEB.name))
    keys = rows.select(
        "tk_sales", "tk_track", "tk_customer", channel.alias(CHANNEL), LINE_ID, "reason"
    )
    rows = lookup_join(
        rows,
        _find_invalid_facts(keys.filter(F.isnull("reason")), customers, warehouse),
        "tk_sales",
    )
    customer_key = F.coalesce("moved_to", "tk_customer")
    reason = F.coalesce("reason", "fault")
    repaired_columns = {
        "new_tk_customer": customer_key,
        f"new_{CHANNEL}": channel,
        "reason": reason,
    }
    return rows.withColumns(repaired_columns).drop("moved_to", "fault")


def _find_invalid_facts(
    keys: DataFrame, customers: DataFrame, warehouse: Tables
) -> DataFrame:
    """Return the ``tk_sales`` of facts with a rejection reason (``fault``) or remapped customer key (``moved_to``)."""
    customer_key_map = customers.filter(
        "reason IS DISTINCT FROM 'repeated_key'"
    ).selectExpr("tk_customer", "best AS moved_to")
    keys = _reject_orphans(keys, warehouse[DIM_TRACK.name], "tk_track", "unknown_track")
    keys = _mark_rejected(
        lookup_join(keys, customer_key_map, "tk_customer"),
        F.isnull("moved_to"),
        "unknown_customer",
    )
    line_key = [CHANNEL, LINE_ID]
    remapped_key = F.nullif("moved_to", "tk_customer").alias("moved_to")
    keys = written(keys.select("tk_sales", *line_key, "reason", remapped_key))
    line_counts = (
        keys.filter(F.isnull("reason"))
        .groupBy(*line_key)
        .agg(F.min("tk_sales").alias("best"), F.count("*").alias("n"))
    )
    keys = lookup_join(keys, written(line_counts.filter("n > 1").drop("n")), line_key)
    keys = _mark_rejected(keys, F.col("tk_sales") != F.col("best"), "repeated_line")
    invalid_facts = keys.filter(F.isnotnull("reason") | F.isnotnull("moved_to"))
    return written(invalid_facts.selectExpr("tk_sales", "reason AS fault", "moved_to"))


def _write_migrated_table(warehouse: Layer, spec: TableSpec, rows: DataFrame) -> Counts:
    rows, is_valid, table = (
        materialize(rows),
        F.isnull("reason"),
        warehouse.ensure(spec),
    )
    rejected_count = (F.col("copies") - is_valid.cast("int")).cast("int")
    reasons = F.explode(
        F.array_repeat(F.coalesce("reason", F.lit("repeated_row")), rejected_count)
    ).alias("reason")
    quarantine_spec = TableSpec(
        f"quarantined_{spec.name}", [*spec.fields, Field("reason")]
    )
    warehouse.replace(quarantine_spec, rows.select(*spec.columns, reasons))
    repaired_columns = [
        F.col(f"new_{name}" if f"new_{name}" in rows.columns else name).alias(name)
        for name in spec.columns
    ]
    is_unchanged = F.struct(*repaired_columns).eqNullSafe(F.struct(*spec.columns))
    count_exprs = [
        F.count_if(is_valid & is_unchanged),
        F.count_if(is_valid & ~is_unchanged),
        F.zeroifnull(F.sum(rejected_count)),
    ]
    last_key, *counts = rows.agg(F.max(spec.key[0]), *count_exprs).first()
    if spec != BRIDGE:
        table.reserve_keys(max(last_key or 0, 0))
    valid_rows = rows.filter(is_valid).select(*repaired_columns)
    table.overwrite(
        valid_rows.repartitionByRange(CHANNEL, "date_", "tk_sales")
        if spec == FACT_SALES
        else valid_rows
    )
    return log_counts(table.name, dict(zip(("kept", "changed", "dropped"), counts)))


def migrate_warehouse(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Migrate the ``old_`` tables to a new star schema and return the facts with their dimension attributes."""
    tables = open_extracts(spark, extracts)
    warehouse = Layer.scratch(spark)
    migrate_star(get_legacy_star(tables), tables, warehouse)
    version_columns = ["nk_track_id", "start_date", "end_date", "is_active"]
    versions = warehouse[DIM_TRACK.name].select("tk_track", *version_columns)
    facts = join_fact_dimensions(
        warehouse, customer=["nk_customer_id"], day=["weekday"]
    )
    fact_columns = [
        "tk_sales",
        CHANNEL,
        LINE_ID,
        "tk_track",
        "tk_customer",
        "date_",
        "amount",
    ]
    return lookup_join(
        facts,
        versions.join(count_playlists_per_version(warehouse), "tk_track", "left"),
        "tk_track",
    ).select(
        *fact_columns,
        "nk_customer_id",
        *version_columns,
        F.zeroifnull("playlists").alias("playlists"),
        "weekday",
    )
