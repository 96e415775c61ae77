"""Tests for staging, the operational data store (ODS) and the shop database schema mapping."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starwright.model import SOURCE_TABLES, STORE, STORE_STAGING
from starwright.plans.extracts import open_extracts
from starwright.plans.operational import (
    append_snapshot,
    import_history,
    replace_snapshot,
    update_history,
)
from starwright.plans.reporting import to_dataframe
from starwright.plans.shop_database import read_shop_source
from starwright.plans.staging import ExtractRefused, stage_tables, stage_validated
from starwright.quality.layers import audit_snapshots, audit_staging
from starwright.quality.rules import stage_with_quarantine
from starwright.schema import LOAD_TIMESTAMP
from starwright.sources.catalog import Layer
from starwright.sources.tables import LazyTables
from tests.shop import FEB, JAN, invoice, line, track
from tests.support import sort_rows, collect_sorted_rows, source_table, source_tables


def test_staging_overwrites_schema_and_rows_and_preserves_duplicates(spark, layer):
    stage_tables(
        {"a": to_dataframe(spark, [(1, 2, 3)], "x int, y int, z int")}, layer, ["a"]
    )
    source = {
        "a": to_dataframe(
            spark, [(1, "😀 "), (1, "😀 "), (2, None)], "id bigint, name string"
        ),
        "b": spark.range(0),
    }
    assert stage_tables(source, layer, source) == {
        "a": {"loaded": 3},
        "b": {"loaded": 0},
    }
    assert collect_sorted_rows(layer["a"]) == collect_sorted_rows(source["a"])
    assert collect_sorted_rows(audit_staging(source, layer, source)) == [
        ("a", 3, 3, 2, 1, 4),
        ("b", 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("invoices", "lines", "complaint"),
    [
        ([invoice(2)], [line(2), line(2)], "invoice_line_id duplicate_key x2"),
        ([invoice(2)], [line(None)], "invoice_line_id null_required x1"),
        (
            [invoice(2, billing_postal_code="1234567890 ")],
            [line(2)],
            "billing_postal_code too_long x1",
        ),
        (
            [invoice(2, total=Decimal("100000000.00"))],
            [line(2)],
            "total out_of_range x1",
        ),
    ],
)
def test_invalid_row_rejects_extract_and_leaves_both_tables_unchanged(
    spark, layer, invoices, lines, complaint
):
    valid_tables = source_tables(
        spark,
        store_invoice=[invoice(1, billing_postal_code="😀" * 10)],
        store_invoice_line=[line(1)],
    )
    stage_validated(valid_tables, layer)
    with pytest.raises(ExtractRefused, match=complaint):
        stage_validated(
            source_tables(spark, store_invoice=invoices, store_invoice_line=lines),
            layer,
        )
    assert (
        collect_sorted_rows(layer[STORE.invoices], "invoice_id")
        == collect_sorted_rows(layer[STORE.lines], "invoice_line_id")
        == [(1,)]
    )
    assert dict(layer[STORE.invoices].dtypes)["total"] == "decimal(10,2)"


def test_source_change_between_reads_does_not_stage_invalid_rows(spark, layer):
    read_results = iter([[line(1)], [line(1), line(1)]])
    source = LazyTables(
        lambda name: source_table(
            spark, name, next(read_results) if name == STORE.lines else []
        )
    )
    stage_validated(source, layer)
    assert collect_sorted_rows(layer[STORE.lines], "invoice_line_id") == [(1,)]


def test_union_of_staged_and_quarantined_rows_equals_input(spark, layer, awkward):
    tables = open_extracts(spark, awkward)
    quarantine = Layer.scratch(spark)
    stage_with_quarantine(tables, layer, quarantine)
    for name in STORE_STAGING:
        staged_rows = collect_sorted_rows(layer[name])
        quarantined_rows = collect_sorted_rows(quarantine[name].drop("reasons"))
        assert staged_rows and quarantined_rows
        assert sort_rows(staged_rows + quarantined_rows) == collect_sorted_rows(
            tables[name]
        )


def test_interrupted_snapshot_load_resumes_without_duplicates(spark, layer):
    staging = {"a": spark.range(2), "b": spark.range(3)}
    load_ts = datetime(2024, 3, 10, 2, 30, 0, 120)
    with pytest.raises(KeyError):
        append_snapshot({"a": staging["a"]}, layer, load_ts, ["a", "b"])
    assert append_snapshot(staging, layer, load_ts, staging) == {
        "a": {"loaded": 0},
        "b": {"loaded": 3},
    }
    append_snapshot(
        {"a": spark.range(1).selectExpr("id", "'x' AS added")}, layer, FEB, ["a"]
    )
    expected = [("a", FEB, 1, 1, 0), ("a", load_ts, 2, 2, 2), ("b", load_ts, 3, 3, 0)]
    assert collect_sorted_rows(audit_snapshots(layer, staging)) == expected


def test_replace_snapshot_keeps_only_latest_extract(spark, layer):
    replace_snapshot({"a": spark.range(5), "b": spark.range(5)}, layer, JAN, ["a", "b"])
    counts = replace_snapshot(
        {"a": spark.range(1), "b": spark.range(0)}, layer, FEB, ["a", "b"]
    )
    assert counts == {
        "a": {"extracted": 1, "loaded": 1},
        "b": {"extracted": 0, "loaded": 0},
    }
    assert (collect_sorted_rows(layer["a"]), collect_sorted_rows(layer["b"])) == (
        [(0, FEB)],
        [],
    )


def test_price_updates_apply_to_all_snapshots_and_conflicts_are_rejected(spark, layer):
    import_history(
        source_tables(spark, track=[track(1), track(1, FEB, None), track(2)]),
        layer,
        ["track"],
    )
    schema = "track_id bigint, unit_price string"
    update_history(
        layer, "track", to_dataframe(spark, [(1, "0.49")], schema), "track_id"
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="conflicting changes for track_id 2"
    ):
        update_history(
            layer,
            "track",
            to_dataframe(spark, [(2, "0.10"), (2, "0.20")], schema),
            "track_id",
        )
    expected = [
        (1, Decimal("0.49"), JAN),
        (1, Decimal("0.49"), FEB),
        (2, Decimal("0.99"), JAN),
    ]
    assert (
        collect_sorted_rows(layer["track"], "track_id", "unit_price", LOAD_TIMESTAMP)
        == expected
    )


def test_read_shop_source_maps_to_declared_table_and_column_names(spark):
    source = read_shop_source(
        {
            "Genre": to_dataframe(spark, [(1, "Jazz")], "GenreId int, Name string"),
            "MediaType": to_dataframe(
                spark, [(1, "Tape")], "MediaTypeId int, Name string"
            ),
            "Album": to_dataframe(
                spark,
                [("x", "Blue", 2, 1)],
                "Label string, TITLE string, ArtistId int, AlbumId int",
            ),
            "Invoice": to_dataframe(
                spark,
                [(1, "13/05/2024"), (2, "03/05/2024")],
                "InvoiceId int, InvoiceDate string",
            ),
        }
    )
    assert collect_sorted_rows(source["track_code"]) == [
        (1, "genre", "Jazz"),
        (1, "media_type", "Tape"),
    ]
    assert source["album"].first().asDict() == {
        "album_id": 1,
        "album_title": "Blue",
        "artist_id": 2,
        "Label": "x",
    }
    assert source["store_invoice"].columns == SOURCE_TABLES["store_invoice"].columns
    assert collect_sorted_rows(source["web_invoice"], "invoice_date") == [
        (datetime(2024, 3, 5),),
        (datetime(2024, 5, 13),),
    ]
