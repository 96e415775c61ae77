"""Test that jobs processing multiple loads in a single pass match incremental, load-by-load runs."""

import pytest

from starwright.history.corrections import merge_corrections, store_corrections_merge
from starwright.history.replay import replay_warehouse_history
from starwright.history.retries import (
    PENDING_LINES,
    late_dimension_retry,
    retry_lines,
    retry_status,
)
from starwright.history.snapshots import compact_history, restore_history
from starwright.history.summary import daily_revenue, refresh_daily_revenue
from starwright.model import STORE_TABLES, WAREHOUSE_TABLES
from starwright.plans.extracts import (
    open_extracts,
    filter_loaded_at,
    filter_loaded_through,
)
from starwright.session import materialize
from tests.awkward import STORE_LOADS, WEB_LOADS
from tests.shop import FEB, JAN, MAR, customer, invoice, line, track
from tests.support import list_data_files, collect_sorted_rows, source_tables


def test_replaying_empty_history_creates_empty_warehouse_tables(spark, empty):
    assert collect_sorted_rows(replay_warehouse_history(spark, empty)) == [
        (name, 0, None, 0) for name in sorted(WAREHOUSE_TABLES)
    ]


def test_retries_resume_from_stored_lines_after_failure_between_table_writes(
    spark, layer, awkward
):
    tables = open_extracts(spark, awkward)
    pending_table = layer.ensure(PENDING_LINES)
    for load_ts in (STORE_LOADS[0], STORE_LOADS[2]):
        retry_lines(filter_loaded_through(tables, load_ts), layer)
    pending_before_df = materialize(pending_table.read())
    retry_lines(filter_loaded_through(tables, STORE_LOADS[3]), layer)
    pending_table.overwrite(pending_before_df)
    for _ in range(2):
        retry_lines(tables, layer)
    assert collect_sorted_rows(retry_status(layer)) == collect_sorted_rows(
        late_dimension_retry(spark, awkward)
    )


def test_merge_corrections_is_incremental_and_idempotent(spark, layer, awkward):
    tables = open_extracts(spark, awkward)
    for load_ts in [*STORE_LOADS, STORE_LOADS[-1], STORE_LOADS[1]]:
        extract = {
            name: filter_loaded_at(tables, load_ts)[name] for name in STORE_TABLES
        }
        facts_df = merge_corrections(
            {
                **extract,
                "track": tables["track"],
                "web_customer": tables["web_customer"],
            },
            layer,
        )
    assert collect_sorted_rows(facts_df) == collect_sorted_rows(
        store_corrections_merge(spark, awkward)
    )


def test_incremental_summary_refresh_matches_full_rebuild(spark, layer, awkward):
    tables = open_extracts(spark, awkward)

    def refresh(ods):
        return {row.action for row in refresh_daily_revenue(ods, layer).collect()}

    assert refresh(filter_loaded_through(tables, WEB_LOADS[2])) == {"inserted"}
    assert refresh(tables) == {"inserted", "updated", "deleted", "kept"}
    assert refresh(tables) == {"kept"}
    assert collect_sorted_rows(layer["daily_revenue"]) == collect_sorted_rows(
        daily_revenue(tables)
    )


def test_invoice_correction_rewrites_only_affected_partitions_without_prior_loads(
    spark, layer, stop_at
):
    invoices = [
        invoice(1, invoice_date=JAN),
        invoice(2, invoice_date=FEB),
        invoice(3, invoice_date=None),
    ]
    lines = [line(id_, invoice_id=id_) for id_ in (1, 2, 3)]
    corrections = [invoice(1, FEB, invoice_date=JAN), invoice(2, FEB, invoice_date=MAR)]
    tables = source_tables(
        spark,
        track=[track(1)],
        web_customer=[customer(1)],
        web_invoice=invoices + corrections,
        web_invoice_line=lines,
    )
    refresh_daily_revenue(filter_loaded_at(tables, JAN), layer)
    files_before = list_data_files(layer["daily_revenue"])
    with stop_at("ADD PARTITION"):
        refresh_daily_revenue(filter_loaded_at(tables, FEB), layer)
    refresh_daily_revenue(filter_loaded_at(tables, FEB), layer)
    rewritten_partitions = {
        file.split("/")[-2]
        for file in list_data_files(layer["daily_revenue"]) ^ files_before
    }
    assert rewritten_partitions == {"slice_=2024-02", "slice_=2024-03"}
    assert collect_sorted_rows(layer["daily_revenue"]) == collect_sorted_rows(
        daily_revenue(tables)
    )


def test_compacted_history_restores_all_distinct_rows(spark, layer, awkward):
    invoices_df = open_extracts(spark, awkward)["web_invoice"]
    assert (
        compact_history(invoices_df, layer, "invoices").count()
        < invoices_df.distinct().count()
    )
    assert collect_sorted_rows(
        restore_history(layer, "invoices")
    ) == collect_sorted_rows(invoices_df.distinct())
