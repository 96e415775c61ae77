"""Rebuild a lost warehouse, including surrogate keys, from the timestamped history of both sources.

The result is equivalent to running ``build_star`` after every web load and ``add_channel`` after every
store extract in chronological order, with web loads first on ties. It is computed in a fixed
number of passes, because rerunning those loads would scan the full history once per load.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.history.timeline import holds_at, sale_periods
from starwright.model import CHANNEL, DIM_CUSTOMER, DIM_TRACK, STORE, WEB
from starwright.operators.joins import union_by_name
from starwright.operators.sequences import assign_surrogate_keys
from starwright.operators.snapshots import keep_first
from starwright.operators.versions import window_by_load, build_new_versions
from starwright.plans.customers import get_current_customers
from starwright.plans.dates import add_new_dates, load_dates
from starwright.plans.dimensions import get_version_sort_order
from starwright.plans.extracts import (
    Extracts,
    first_seen,
    latest,
    open_extracts,
    per_load,
)
from starwright.plans.facts import (
    HEADER_COLUMNS,
    to_fact_rows,
    get_surrogate_key_maps,
    get_or_create_fact_table,
)
from starwright.plans.playlists import load_bridge, load_playlists
from starwright.plans.sales import LINE_COLUMNS, LINE_ID, get_accepted_lines
from starwright.plans.star import compute_table_fingerprints
from starwright.plans.tracks import TRACKED_COLUMNS, join_parent_names_as_of_load
from starwright.plans.warehouse import require_empty
from starwright.schema import LOAD_TIMESTAMP
from starwright.session import run_concurrently
from starwright.sources.catalog import Layer
from starwright.sources.tables import Tables


def replay_history(history: Tables, warehouse: Layer) -> None:
    """Populate an empty warehouse with the six tables that the loads in ``history`` would have produced."""
    require_empty(warehouse, "a replay")
    steps = (_replay_tracks, _replay_customers, _replay_dates, load_playlists)
    results = run_concurrently(
        warehouse.spark, {step: partial(step, history, warehouse) for step in steps}
    )
    replay_facts = partial(
        _replay_facts,
        versions=results[_replay_tracks],
        customers=results[_replay_customers],
    )
    run_concurrently(
        warehouse.spark,
        {
            step: partial(step, history, warehouse)
            for step in (load_bridge, replay_facts)
        },
    )


def _replay_dates(history: Tables, warehouse: Layer) -> None:
    load_dates(history, warehouse)
    add_new_dates(history[STORE.invoices], warehouse, by_extract=True)


def _replay_tracks(history: Tables, warehouse: Layer) -> DataFrame:
    """Write each track version with parent names as of its load, and return each surrogate key's validity period."""
    versions = join_parent_names_as_of_load(
        build_new_versions(per_load(history, "track"), "nk_track_id", TRACKED_COLUMNS),
        history,
    )
    versions = assign_surrogate_keys(
        versions, "tk_track", get_version_sort_order("nk_track_id")
    )
    warehouse.ensure(DIM_TRACK).overwrite(versions)
    valid_until = (
        F.lead(LOAD_TIMESTAMP).over(window_by_load("nk_track_id")).alias("valid_until")
    )
    return versions.select(
        "nk_track_id",
        "tk_track",
        F.col(LOAD_TIMESTAMP).alias("valid_from"),
        valid_until,
    )


def _replay_customers(history: Tables, warehouse: Layer) -> DataFrame:
    """Write customers with surrogate keys assigned in first-load order, and return each key's first load time."""
    customers = get_current_customers(history).join(
        first_seen(history, "web_customer", "known_from"), "nk_customer_id"
    )
    customers = assign_surrogate_keys(
        customers, "tk_customer", ["known_from", "nk_customer_id"]
    )
    warehouse.ensure(DIM_CUSTOMER).overwrite(customers)
    return customers.select("nk_customer_id", "tk_customer", "known_from")


def _replay_facts(
    history: Tables, warehouse: Layer, versions: DataFrame, customers: DataFrame
) -> None:
    """Assign surrogate keys to all historical fact inserts in load order, then write the rows that are still active."""
    inserts = union_by_name(
        [
            _build_web_fact_rows(history),
            _build_store_fact_rows(history, versions, customers),
        ]
    )
    inserts = assign_surrogate_keys(
        inserts, "tk_sales", [LOAD_TIMESTAMP, F.col(CHANNEL) != WEB.name, LINE_ID]
    )

    active_lines = inserts.filter("lasts").select(LINE_ID, "tk_sales", *LINE_COLUMNS)
    web_sales = get_accepted_lines(
        active_lines,
        latest(history, WEB.invoices, HEADER_COLUMNS),
        *get_surrogate_key_maps(warehouse),
    )
    store_sales = inserts.filter(F.col(CHANNEL) == STORE.name)
    fact_table = get_or_create_fact_table(warehouse)
    fact_table.reserve_keys(inserts.count())
    fact_table.overwrite(
        union_by_name([to_fact_rows(web_sales, WEB), to_fact_rows(store_sales, STORE)])
    )


def _build_web_fact_rows(history: Tables) -> DataFrame:
    """Return one row per fact insert of a web line, with its latest values and whether it is still active.

    A line that was removed and later reinserted gets a new surrogate key; the old key is never reused.
    """
    line_window = Window.partitionBy(LINE_ID).orderBy("valid_from")
    is_contiguous = (
        F.lag("valid_until").over(line_window).eqNullSafe(F.col("valid_from"))
    )
    return (
        sale_periods(history, WEB)
        .withColumn("entered", F.when(~is_contiguous, F.col("valid_from")))
        .withColumn(LOAD_TIMESTAMP, F.max("entered").over(line_window))
        .groupBy(LINE_ID, LOAD_TIMESTAMP)
        .agg(
            F.max_by(
                F.struct(*LINE_COLUMNS, F.isnull("valid_until").alias("lasts")),
                "valid_from",
            ).alias("last")
        )
        .select(LINE_ID, LOAD_TIMESTAMP, "last.*", F.lit(WEB.name).alias(CHANNEL))
    )


def _build_store_fact_rows(
    history: Tables, versions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each store line from the first extract in which it was accepted, with surrogate keys as of that load."""
    lines = per_load(history, STORE.lines, LINE_COLUMNS)
    invoices = per_load(history, STORE.invoices, HEADER_COLUMNS)
    sales = get_accepted_lines(
        lines, invoices, versions, customers, within=[LOAD_TIMESTAMP]
    )
    sales = sales.filter(
        holds_at(F.col(LOAD_TIMESTAMP)) & (F.col("known_from") <= F.col(LOAD_TIMESTAMP))
    )
    first_sales = keep_first(
        sales.drop("valid_from", "valid_until", "known_from"),
        [LINE_ID],
        [LOAD_TIMESTAMP],
    )
    return first_sales.withColumn(CHANNEL, F.lit(STORE.name))


def replay_warehouse_history(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Rebuild the warehouse from every web load and store extract, and return each table's fingerprint."""
    warehouse = Layer.scratch(spark)
    replay_history(open_extracts(spark, extracts), warehouse)
    return compute_table_fingerprints(warehouse)
