from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starwright.model import CHANNEL, FACT_SALES
from starwright.operators.snapshots import get_load_times
from starwright.plans.extracts import open_extracts, filter_loaded_at
from starwright.plans.facts import (
    append_extracts,
    append_facts,
    load_fact_dimensions,
    reload_facts,
)
from starwright.plans.reporting import to_dataframe
from starwright.quality.star import audit_warehouse
from starwright.sources.catalog import SLICE, Layer
from tests.shop import FEB, JAN, MAR, SALE_TIMESTAMP, customer, invoice, line, track
from tests.support import (
    list_data_files,
    collect_sorted_rows,
    source_table,
    source_tables,
)

KEYS = ["tk_sales", CHANNEL, "nk_invoice_line_id"]


@pytest.fixture
def shop(spark, layer):
    """Load dimensions for one track, one customer and one invoice per channel; return a source table factory."""
    tables = source_tables(
        spark,
        track=[track(1)],
        web_customer=[customer(1)],
        web_invoice=[invoice(1)],
        store_invoice=[invoice(1)],
        store_invoice_line=[line(1)],
    )
    load_fact_dimensions(tables, layer, JAN.date())
    return lambda *lines: {
        **tables,
        "web_invoice_line": source_table(spark, "web_invoice_line", lines),
    }


def test_web_reload_preserves_store_facts_and_keys_without_key_reuse(layer, shop):
    reload_facts(shop(line(1), line(5)), layer)
    append_facts(shop(), layer)
    reload_facts(shop(line(1), line(2), line(5, quantity=2)), layer)
    assert collect_sorted_rows(layer["fact_sales"], *KEYS, "amount", "unit_price") == [
        (1, "web", 1, Decimal("0.99"), Decimal("0.99")),
        (2, "web", 5, Decimal("1.98"), Decimal("0.99")),
        (3, "magasin", 1, Decimal("0.99"), None),
        (4, "web", 2, Decimal("0.99"), Decimal("0.99")),
    ]
    reload_facts(shop(), layer)
    assert collect_sorted_rows(layer["fact_sales"], *KEYS) == [(3, "magasin", 1)]
    reload_facts(shop(line(9)), layer, keep_other_channels=False)
    assert collect_sorted_rows(layer["fact_sales"], *KEYS) == [(5, "web", 9)]


def test_reload_rewrites_only_changed_month_partitions(spark, layer, shop):
    def reload(*dates):
        invoices = [invoice(id_, invoice_date=date) for id_, date in enumerate(dates)]
        ods = shop(*[line(id_, invoice_id=id_) for id_ in range(len(dates))])
        reload_facts(
            ods | {"web_invoice": source_table(spark, "web_invoice", invoices)}, layer
        )
        return list_data_files(layer["fact_sales"])

    initial_files = reload(JAN, FEB, None)
    assert reload(JAN, FEB, None) == initial_files
    assert {file.split("/")[-2] for file in reload(JAN, MAR, None) ^ initial_files} == {
        "slice_=2024-02",
        "slice_=2024-03",
    }
    assert collect_sorted_rows(layer["fact_sales"], "tk_sales", "date_") == [
        (1, JAN.date()),
        (2, MAR.date()),
        (3, None),
    ]


def test_reload_counts_each_line_once(layer, shop):
    invalid_lines = [line(2, invoice_id=7), line(3, track_id=None), line(None)]
    lines = [line(1), line(1, FEB), line(4, quantity=2**31 - 1), *invalid_lines]
    expected = {
        "accepted": 2,
        "overflowing_amount": 1,
        "no_invoice": 1,
        "unknown_track": 1,
        "no_id": 1,
    }
    assert reload_facts(shop(*lines), layer) == expected


def test_evolves_legacy_fact_schema_and_treats_existing_rows_as_web(spark, layer, shop):
    legacy_spec = replace(FACT_SALES, fields=FACT_SALES.fields[:-2], partition_by=None)
    layer.replace(
        legacy_spec,
        to_dataframe(spark, [(40, 1)], "tk_sales bigint, nk_invoice_line_id bigint"),
    )
    append_facts(shop(), layer)
    assert collect_sorted_rows(layer["fact_sales"], *KEYS) == [
        (40, None, 1),
        (41, "magasin", 1),
    ]
    reload_facts(shop(line(1), line(2)), layer)
    assert collect_sorted_rows(layer["fact_sales"], *KEYS) == [
        (40, "web", 1),
        (41, "magasin", 1),
        (42, "web", 2),
    ]


def test_append_raises_on_corrupt_fact_files(layer, shop):
    append_facts(shop(), layer)
    for file in layer["fact_sales"].inputFiles():
        Path(file.removeprefix("file:")).write_bytes(
            b"corrupted on purpose for the test"
        )
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        append_facts(shop(), layer)


def test_append_raises_on_missing_partition_directory(spark, layer, shop, tmp_path):
    append_facts(shop(), layer)
    partition = f"{layer.qualify('fact_sales')} PARTITION ({CHANNEL} = 'magasin', {SLICE} = '{SALE_TIMESTAMP:%Y-%m}')"
    spark.sql(f"ALTER TABLE {partition} SET LOCATION '{tmp_path / 'nowhere'}'")
    with pytest.raises(FileNotFoundError, match="has lost its folder"):
        append_facts(shop(), layer)


def test_backlog_load_matches_sequential_loads(spark, layer, awkward):
    tables = open_extracts(spark, awkward)
    sequential_layer = Layer.scratch(spark)
    for warehouse in (layer, sequential_layer):
        load_fact_dimensions(tables, warehouse, JAN.date())
    load_times = get_load_times(tables["store_invoice_line"])
    expected = {
        load_time: append_facts(filter_loaded_at(tables, load_time), sequential_layer)
        for load_time in load_times
    }
    assert append_extracts(tables, layer) == expected
    assert not any(
        counts["accepted"] for counts in append_extracts(tables, layer).values()
    )
    assert collect_sorted_rows(layer["fact_sales"]) == collect_sorted_rows(
        sequential_layer["fact_sales"]
    )


def test_star_schema_passes_audit(spark, awkward):
    assert {row.violations for row in audit_warehouse(spark, awkward).collect()} == {0}
