from datetime import date

import pytest

from starwright.model import CHANNEL, DIM_DATE
from starwright.plans.dates import load_dates
from starwright.plans.facts import append_facts, load_fact_dimensions, reload_facts
from starwright.plans.reporting import to_dataframe
from starwright.plans.runs import reload_web_channel
from starwright.sources.catalog import Table
from tests.shop import FEB, JAN, MAR, SALE_TIMESTAMP, customer, invoice, line, track
from tests.support import (
    with_scan_counter,
    collect_sorted_rows,
    source_table,
    source_tables,
)


@pytest.fixture
def keyed(spark, layer):
    """Return a warehouse with one track and one customer loaded into its dimensions."""
    load_fact_dimensions(
        source_tables(spark, track=[track(1)], web_customer=[customer(1)]),
        layer,
        JAN.date(),
    )
    return layer


def test_reload_does_not_scan_lines_for_latest_load_timestamp(spark, keyed):
    lines_df, line_scans = with_scan_counter(
        source_table(spark, "web_invoice_line", [line(1), line(1, FEB), line(2)])
    )
    invoices_df, invoice_scans = with_scan_counter(
        source_table(spark, "web_invoice", [invoice(1), invoice(1, FEB)])
    )
    assert reload_facts(
        {"web_invoice_line": lines_df, "web_invoice": invoices_df}, keyed
    ) == {"accepted": 2}
    # Three scans each: IDs, latest rows, and either null IDs (lines) or the latest load timestamp (invoices).
    assert (line_scans.value, invoice_scans.value) == (3, 3)


@pytest.mark.parametrize("stamps", [[JAN], [MAR], [None], []])
def test_reload_uses_latest_lines_regardless_of_invoice_load_timestamp(
    spark, keyed, stamps
):
    lines = [
        line(1, None, quantity=9),
        line(1),
        line(1, FEB, quantity=2),
        line(2),
        line(2),
        line(None),
    ]
    tables = source_tables(
        spark,
        web_invoice=[invoice(1, load_ts) for load_ts in stamps],
        web_invoice_line=lines,
    )
    assert reload_facts(tables, keyed) == {
        "accepted" if stamps else "no_invoice": 2,
        "no_id": 1,
    }
    assert collect_sorted_rows(
        keyed["fact_sales"], "nk_invoice_line_id", "quantity"
    ) == ([(1, 2), (2, 1)] if stamps else [])


def test_load_dates_rebuilds_days_in_single_scan_and_preserves_other_rows(spark, layer):
    unaffected_rows = [(None, 1), (date(2020, 1, 1), 2), (date(2020, 1, 1), 2)]
    existing_rows = [
        *unaffected_rows,
        (SALE_TIMESTAMP.date(), 3),
        (SALE_TIMESTAMP.date(), 23),
    ]
    layer.replace(
        DIM_DATE, to_dataframe(spark, existing_rows, "invoice_date date, hour_ int")
    )
    load_dates(source_tables(spark), layer)
    assert (
        collect_sorted_rows(layer["dim_date"], "invoice_date", "hour_") == existing_rows
    )

    records = [invoice(1), invoice(1), invoice(2, invoice_date=None)]
    invoices_df, scans = with_scan_counter(source_table(spark, "web_invoice", records))
    load_dates({"web_invoice": invoices_df}, layer)
    assert collect_sorted_rows(layer["dim_date"], "invoice_date", "hour_") == [
        *unaffected_rows,
        (SALE_TIMESTAMP.date(), SALE_TIMESTAMP.hour),
    ]
    assert scans.value == 1


def test_append_facts_skips_comparison_scan_for_new_channel(spark, keyed):
    tables = source_tables(
        spark,
        web_invoice=[invoice(1)],
        web_invoice_line=[line(1)],
        store_invoice=[invoice(1)],
    )
    lines_df = source_table(
        spark,
        "store_invoice_line",
        [line(1), line(1), line(2, track_id=None), line(None)],
    )
    tables["store_invoice_line"], scans = with_scan_counter(lines_df)
    reload_facts(tables, keyed)
    assert append_facts(tables, keyed) == {
        "accepted": 1,
        "unknown_track": 1,
        "no_id": 1,
    }
    assert scans.value == 2
    assert append_facts(tables, keyed) == {"unknown_track": 1, "no_id": 1}


def test_last_fact_key_is_looked_up_once_per_run(spark, monkeypatch):
    tables = source_tables(
        spark,
        track=[track(1)],
        web_customer=[customer(1)],
        web_invoice=[invoice(1)],
        web_invoice_line=[
            line(1),
            line(1),
            line(5),
            line(5, MAR, track_id=None),
            line(2, MAR),
        ],
        store_invoice=[invoice(1, invoice_date=None)],
        store_invoice_line=[line(1), line(1), line(None)],
    )
    queried_tables = []
    original_last_key = Table.last_key

    def spy_last_key(table):
        queried_tables.append(table.spec.name)
        return original_last_key(table)

    monkeypatch.setattr(Table, "last_key", spy_last_key)
    facts_df = reload_web_channel(spark, tables)
    assert collect_sorted_rows(
        facts_df, "tk_sales", CHANNEL, "nk_invoice_line_id", "first_run", "tk_before"
    ) == [
        (1, "web", 1, 1, 1),
        (3, "magasin", 1, 2, 3),
        (4, "web", 2, 3, None),
    ]
    assert queried_tables.count("fact_sales") == 3
