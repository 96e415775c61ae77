"""Queue store lines with a late-arriving invoice, track or customer, and retry them on every run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.defaults import RUN_DATE
from starwright.functions.dates import timestamp_ntz_literal
from starwright.history.timeline import runs_within, sale_periods
from starwright.model import STORE, ids
from starwright.operators.joins import union_by_name, unseen
from starwright.operators.snapshots import (
    get_latest_per_key,
    get_load_times,
    build_load_time_array,
)
from starwright.plans.extracts import (
    Extracts,
    latest,
    open_extracts,
    per_load,
    get_renamed_fields,
    filter_loaded_after,
    filter_loaded_through,
)
from starwright.plans.facts import (
    has_fact_dimensions,
    load_fact_dimensions,
    merge_sales,
)
from starwright.plans.sales import INVOICE_COLUMNS, LINE_COLUMNS, LINE_ID, resolve_lines
from starwright.schema import LOAD_TIMESTAMP, Field, TableSpec
from starwright.session import materialize
from starwright.sources.catalog import Layer, Table
from starwright.sources.tables import Tables

_RETRY_FIELDS = [
    *get_renamed_fields(STORE.lines),
    Field("first_seen", "timestamp_ntz"),
    Field("attempts", "int"),
]
LOADED_LINES = TableSpec(
    "store_lines_loaded",
    [
        *_RETRY_FIELDS,
        *ids("nk_customer_id"),
        Field("date_", "date"),
        Field("loaded_at", "timestamp_ntz"),
    ],
    key=[LINE_ID],
)
PENDING_LINES = TableSpec(
    "store_lines_parked",
    [*_RETRY_FIELDS, Field("outcome"), Field("last_tried", "timestamp_ntz")],
    key=[LINE_ID],
)


def retry_lines(tables: Tables, warehouse: Layer) -> None:
    """Process all outstanding runs, one per store extract, in a single pass.

    Each run reads rows loaded up to its run time, and processes the pending lines along with its own
    extract. Loaded lines are written before the pending table is overwritten, so a failure loses no data.
    If the layer contains a star schema, loaded lines missing from its fact table are inserted.
    """
    loaded_table = warehouse.ensure(LOADED_LINES)
    _process_due_runs(tables, loaded_table, warehouse.ensure(PENDING_LINES))
    if has_fact_dimensions(warehouse):
        merge_sales(loaded_table.read(), tables, warehouse, correct=False)


def _process_due_runs(
    tables: Tables, loaded_table: Table, pending_table: Table
) -> None:
    new_extracts = filter_loaded_after(tables, pending_table.greatest("last_tried"))
    run_times = get_load_times(new_extracts[STORE.invoices], new_extracts[STORE.lines])
    if not run_times:
        return
    backlog = (
        pending_table.read()
        .drop("outcome")
        .withColumnRenamed("last_tried", LOAD_TIMESTAMP)
    )
    pending = unseen(
        union_by_name([backlog, per_load(new_extracts, STORE.lines)]),
        loaded_table.read(),
        [LINE_ID],
    )
    results = materialize(
        _evaluate_pending_lines(
            pending, filter_loaded_through(tables, run_times[-1]), run_times
        )
    )
    loaded_table.append(
        results.filter(F.isnotnull("sale")).select(
            LINE_ID, "first_seen", "attempts", "sale.*"
        )
    )
    pending_table.overwrite(
        results.filter(F.isnull("sale")).withColumn(
            "last_tried", timestamp_ntz_literal(run_times[-1])
        )
    )


def _evaluate_pending_lines(
    pending: DataFrame, tables: Tables, run_times: Sequence[datetime]
) -> DataFrame:
    """Return each line's ``sale`` as of its first successful run, if any, and its ``outcome`` in the last run."""
    first_sales = (
        sale_periods(tables, STORE, pending)
        .withColumn("loaded_at", F.get(runs_within(run_times), 0))
        .filter(F.isnotnull("loaded_at"))
        .groupBy(LINE_ID)
        .agg(
            F.min(
                F.struct("loaded_at", *LINE_COLUMNS, "nk_customer_id", "date_")
            ).alias("sale")
        )
    )
    retry_aggs = [
        F.min(F.coalesce("first_seen", LOAD_TIMESTAMP)).alias("first_seen"),
        F.zeroifnull(F.max("attempts")).alias("attempts"),
    ]
    last_attempt = resolve_lines(
        get_latest_per_key(pending, [LINE_ID], LINE_COLUMNS, also=retry_aggs).join(
            first_sales, LINE_ID, "left"
        ),
        latest(tables, STORE.invoices, INVOICE_COLUMNS),
        latest(tables, "track", []),
        latest(tables, "web_customer", []),
    )
    first_run = F.greatest(
        F.array_position(build_load_time_array(run_times), F.col("first_seen")),
        F.lit(1),
    )
    final_run = F.coalesce(
        F.array_position(build_load_time_array(run_times), F.col("sale.loaded_at")),
        F.lit(len(run_times)),
    )
    with_attempts = last_attempt.withColumn(
        "attempts", F.col("attempts") + final_run - first_run + 1
    )
    return with_attempts.replace("unknown_both", "unknown_track", "outcome")


def retry_status(warehouse: Tables) -> DataFrame:
    """Return the attempt count, latest outcome and load time of every line seen so far."""
    loaded = warehouse[LOADED_LINES.name].withColumn("outcome", F.lit("loaded"))
    lines = union_by_name([loaded, warehouse[PENDING_LINES.name]])
    return lines.select(LINE_ID, "first_seen", "attempts", "outcome", "loaded_at")


def late_dimension_retry(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Process every store extract, retrying unmatched lines, and return each line's final status."""
    tables = open_extracts(spark, extracts)
    warehouse = Layer.scratch(spark)
    load_fact_dimensions(tables, warehouse, RUN_DATE)
    retry_lines(tables, warehouse)
    return retry_status(warehouse)
