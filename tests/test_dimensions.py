from datetime import date, datetime

from starwright.history.customers import upsert_customers
from starwright.model import DIM_TRACK
from starwright.operators.versions import OPEN_END_DATE
from starwright.plans.customers import load_customers
from starwright.plans.dates import add_new_dates, load_dates
from starwright.plans.dimensions import merge_loads
from starwright.plans.extracts import read_keyed_rows, per_load, filter_loaded_at
from starwright.plans.keys import LINE_KEYS, assign_new_keys
from starwright.plans.tracks import TRACKED_COLUMNS, load_tracks
from tests.shop import FEB, JAN, MAR, customer, invoice, line, track
from tests.support import collect_sorted_rows, source_table, source_tables


def test_scd2_merge_extends_backfill_with_same_day_changes(spark, layer):
    history = [track(1), track(1, FEB, "0.49"), track(1, FEB.replace(hour=9), "1.29")]
    merge_loads(
        layer.ensure(DIM_TRACK),
        per_load(source_tables(spark, track=history), "track"),
        "nk_track_id",
        TRACKED_COLUMNS,
    )
    load_tracks(
        source_tables(spark, track=[*history, track(1, MAR)]), layer, MAR.date()
    )
    jan, feb, mar = JAN.date(), FEB.date(), MAR.date()
    expected = [
        (1, jan, feb, 0),
        (2, feb, feb, 0),
        (3, feb, mar, 0),
        (4, mar, OPEN_END_DATE, 1),
    ]
    assert (
        collect_sorted_rows(
            layer["dim_track"], "tk_track", "start_date", "end_date", "is_active"
        )
        == expected
    )


def test_existing_customers_keep_surrogate_keys_even_if_missing_from_source(
    spark, layer
):
    load_customers(
        source_tables(
            spark, web_customer=[customer(5, city="Old"), customer(6, city="Stays")]
        ),
        layer,
    )
    load_customers(
        source_tables(spark, web_customer=[customer(5, FEB), customer(1, FEB)]), layer
    )
    expected = [(1, 5, None), (2, 6, "Stays"), (3, 1, None)]
    assert (
        collect_sorted_rows(
            layer["dim_customer"], "tk_customer", "nk_customer_id", "city"
        )
        == expected
    )


def test_customer_upserts_are_incremental_and_idempotent(spark, layer):
    history = [
        customer(5),
        customer(6),
        customer(5, FEB, fax="1"),
        customer(1, FEB),
        customer(5, MAR, fax="1"),
    ]
    tables = source_tables(spark, web_customer=history)
    for load_time in (JAN, FEB, MAR, MAR):
        dimension_df = upsert_customers(filter_loaded_at(tables, load_time), layer)
    expected = [(1, 5, JAN, FEB), (2, 6, JAN, JAN), (3, 1, FEB, FEB)]
    assert (
        collect_sorted_rows(
            dimension_df,
            "tk_customer",
            "nk_customer_id",
            "first_loaded",
            "last_changed",
        )
        == expected
    )


def test_assigns_surrogate_keys_incrementally_across_runs(spark, layer):
    lines = [line(8), line(8), line(5), line(1, FEB), line(8, MAR), line(2, MAR)]
    tables = source_tables(spark, web_invoice_line=lines)
    key_table = layer.ensure(LINE_KEYS)
    for load_time in (JAN, FEB, MAR):
        assign_new_keys(
            key_table,
            read_keyed_rows(filter_loaded_at(tables, load_time), "web_invoice_line"),
            "nk_invoice_line_id",
        )
    assert collect_sorted_rows(key_table.read()) == [
        (1, 3, FEB),
        (2, 4, MAR),
        (5, 1, JAN),
        (8, 2, JAN),
    ]


def test_date_uses_earliest_hour_and_is_not_overwritten_by_later_channels(spark, layer):
    def make_invoices(*day_hours):
        return [
            invoice(1, invoice_date=day_hour and datetime(2024, 1, *day_hour))
            for day_hour in day_hours
        ]

    web_tables = source_tables(spark, web_invoice=make_invoices((5, 15), (5, 9), None))
    store_df = source_table(
        spark, "store_invoice", make_invoices((5, 7), (6, 11), None)
    )
    load_dates(web_tables, layer)
    assert [add_new_dates(store_df, layer)["inserted"] for _ in range(2)] == [1, 0]
    load_dates(web_tables, layer)
    expected = [
        (date(2024, 1, 5), 5, 1, 2024, 9, "Friday"),
        (date(2024, 1, 6), 6, 1, 2024, 11, "Saturday"),
    ]
    assert collect_sorted_rows(layer["dim_date"]) == expected
    load_dates(web_tables, layer, keep_other_days=False)
    assert collect_sorted_rows(layer["dim_date"]) == expected[:1]
