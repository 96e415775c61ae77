"""End-to-end jobs that load a new warehouse and return a view of the result."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.defaults import EARLIER_RUN_DATE, RUN_DATE, RUN_TIME
from starwright.model import CHANNEL, DIM_TRACK
from starwright.operators.joins import lookup_join
from starwright.plans.extracts import (
    Extracts,
    get_current_source,
    open_extracts,
    filter_loaded_before,
)
from starwright.plans.facts import load_fact_dimensions, get_or_create_fact_table
from starwright.plans.reporting import Counts
from starwright.plans.sales import LINE_ID
from starwright.plans.star import (
    compute_daily_control_totals,
    join_fact_dimensions,
    count_playlists_per_version,
    check_table_health,
)
from starwright.plans.warehouse import (
    Layers,
    add_channel,
    build_star,
    load_all,
    reload_web,
)
from starwright.session import materialize
from starwright.sources.catalog import Layer


def build_warehouse(
    spark: SparkSession, extracts: Extracts, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the web star schema from scratch and return the facts enriched from the other five tables."""
    warehouse = Layer.scratch(spark)
    build_star(open_extracts(spark, extracts), warehouse, run_date)
    facts = join_fact_dimensions(
        warehouse,
        track=["nk_track_id", "artist_name", "genre_name"],
        customer=["nk_customer_id", "employee_last_name"],
        day=["weekday"],
    )
    keys = [LINE_ID, "nk_track_id", "nk_customer_id", "tk_track", "tk_customer"]
    attributes = ["date_", "weekday", "artist_name", "genre_name", "employee_last_name"]
    return lookup_join(
        facts, count_playlists_per_version(warehouse), "tk_track"
    ).select(*keys, *attributes, F.zeroifnull("playlists").alias("playlists"), "amount")


def integrate_channel(
    spark: SparkSession, extracts: Extracts, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the web facts, add the store channel, and return the facts for both channels."""
    tables = open_extracts(spark, extracts)
    warehouse = Layer.scratch(spark)
    load_fact_dimensions(tables, warehouse, run_date)
    reload_web(warehouse, tables)
    add_channel(warehouse, tables)
    keys = [CHANNEL, LINE_ID, "tk_sales", "nk_invoice_id", "tk_track", "tk_customer"]
    return join_fact_dimensions(warehouse, day=["weekday"]).select(
        *keys, "date_", "weekday", "billing_country", "quantity", "unit_price", "amount"
    )


def source_to_warehouse(
    spark: SparkSession, extracts: Extracts, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the latest rows from both sources through every layer and return the daily control totals."""
    source = get_current_source(open_extracts(spark, extracts))
    layers = Layers.scratch(spark)
    load_all(source, source, layers, run_time)
    return compute_daily_control_totals(layers.warehouse)


def reload_web_channel(
    spark: SparkSession, extracts: Extracts, first_run: date = EARLIER_RUN_DATE
) -> DataFrame:
    """Load the early web sales (run 1), add the store sales (run 2), then fully reload the web channel (run 3).

    Returns each final fact with the run that first loaded it and ``tk_before``, its surrogate key before
    the reload, to show that the remaining facts in both channels kept their keys.
    """
    tables = open_extracts(spark, extracts)
    warehouse = Layer.scratch(spark)
    facts = get_or_create_fact_table(warehouse)
    load_fact_dimensions(tables, warehouse, first_run)

    reload_web(warehouse, filter_loaded_before(tables, first_run))
    run_1_last_key = facts.last_key()
    add_channel(warehouse, tables, last_key=run_1_last_key)
    run_2_last_key = facts.last_key()
    previous_keys = materialize(
        facts.read().select(CHANNEL, LINE_ID, F.col("tk_sales").alias("tk_before"))
    )
    reload_web(warehouse, tables, last_key=run_2_last_key)

    key = F.col("tk_sales")
    run_number = (
        F.when(key <= run_1_last_key, 1)
        .when(key <= run_2_last_key, 2)
        .otherwise(3)
        .alias("first_run")
    )
    return (
        join_fact_dimensions(
            warehouse, track=["nk_track_id"], customer=["nk_customer_id"]
        )
        .join(previous_keys, [LINE_ID, CHANNEL], "left")
        .select(
            CHANNEL,
            LINE_ID,
            "nk_track_id",
            "nk_customer_id",
            "quantity",
            "date_",
            run_number,
            key,
            "tk_before",
        )
    )


class BuildInterrupted(Exception):
    """Raised to simulate a build failure between two table loads."""


def resume_interrupted_load(
    spark: SparkSession,
    extracts: Extracts,
    first_run: date = EARLIER_RUN_DATE,
    second_run: date = RUN_DATE,
) -> DataFrame:
    """Simulate failure recovery: build once, interrupt the next build after the track dimension loads, then rerun it.

    Returns each table's row count and orphaned foreign keys, which match those of an uninterrupted build.
    """
    tables = open_extracts(spark, extracts)
    warehouse = Layer.scratch(spark)

    def stop_after_tracks(table: str, counts: Counts) -> None:
        if table == DIM_TRACK.name:
            raise BuildInterrupted(f"stopped after {table}: {dict(counts)}")

    build_star(filter_loaded_before(tables, first_run), warehouse, first_run)
    with suppress(BuildInterrupted):
        build_star(tables, warehouse, second_run, on_loaded=stop_after_tracks)
    build_star(tables, warehouse, second_run)
    return check_table_health(warehouse)
