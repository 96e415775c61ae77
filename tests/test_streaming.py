from datetime import timedelta
from decimal import Decimal
from functools import partial

import pytest

from starwright.crosscheck import get_job_sql
from starwright.model import STORE, WEB
from starwright.plans.customers import EMPLOYEE_COLUMNS
from starwright.plans.extracts import first_seen, latest, open_extracts
from starwright.plans.operational import append_snapshot
from starwright.schema import LOAD_TIMESTAMP
from starwright.session import materialize
from starwright.streaming.arrivals import drain, read_landing_stream, run_one_batch
from starwright.streaming.dimensions import (
    LIVE_CUSTOMERS,
    PRICE_HISTORY,
    merge_track_batch,
    stream_dim_customer,
    stream_track_history,
    track_history_writer,
    upsert_customer_batch,
)
from starwright.streaming.ingest import ingest_writer
from starwright.streaming.matching import (
    MATCHES,
    PENDING_ROWS,
    match_batch,
    match_writer,
)
from starwright.streaming.monitors import (
    HOURLY_REVENUE,
    ORPHAN_COUNTS,
    add_orphan_counts,
    add_takings,
)
from starwright.streaming.playback import replay_in_load_order
from tests.shop import FEB, JAN, MAR, SALE_TIMESTAMP, customer, invoice, line, track
from tests.support import (
    assert_same_table,
    list_data_files,
    query_table,
    collect_sorted_rows,
    run_sql,
    source_table,
    source_tables,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends source table rows to the landing folder as a single Parquet file."""
    return (
        lambda name, *rows: source_table(spark, name, rows)
        .coalesce(1)
        .write.parquet(str(tmp_path / name), "append")
    )


def test_partial_ingestion_resumes_without_data_loss_or_duplicates(
    spark, layer, tmp_path, deliver
):
    for load_ts in (JAN, FEB, MAR):
        deliver(WEB.lines, line(1, load_ts), line(1, load_ts))
    row_counts = []
    for run_stream in (run_one_batch, drain, drain, run_one_batch):
        run_stream(
            ingest_writer(
                read_landing_stream(spark, str(tmp_path), WEB.lines, files_per_batch=1),
                layer,
                "lines",
            )
        )
        row_counts.append(layer.refreshed("lines").count())
    assert row_counts == [2, 6, 6, 6]


def test_table_rejects_mixed_streaming_and_batch_writes(
    spark, layer, tmp_path, deliver
):
    staged_tables = {
        name: source_table(spark, WEB.lines, [line(1)]).drop(LOAD_TIMESTAMP)
        for name in ("loaded", "streamed")
    }
    deliver(WEB.lines, line(2, FEB))
    append_snapshot(staged_tables, layer, JAN, ["loaded"])
    drain(
        ingest_writer(
            read_landing_stream(spark, str(tmp_path), WEB.lines), layer, "streamed"
        )
    )
    with pytest.raises(ValueError, match="written by batch loads only"):
        ingest_writer(
            read_landing_stream(spark, str(tmp_path), WEB.lines), layer, "loaded"
        )
    with pytest.raises(ValueError, match="written by a stream only"):
        append_snapshot(staged_tables, layer, MAR, ["streamed"])
    assert layer["loaded"].count() == layer.refreshed("streamed").count() == 1


@pytest.mark.parametrize("name", ["web_customer", "track"])
def test_merge_rewrites_only_changed_buckets(spark, layer, name):
    upsert = partial(
        upsert_customer_batch,
        employees=latest(source_tables(spark), "employee", EMPLOYEE_COLUMNS),
    )
    spec, merge, make_row, changed_row = {
        "web_customer": (LIVE_CUSTOMERS, upsert, customer, customer(7, FEB)),
        "track": (PRICE_HISTORY, merge_track_batch, track, track(7, FEB, "0.49")),
    }[name]
    table = layer.ensure(spec)
    initial_rows = [make_row(id_) for id_ in range(50)]
    files = []
    for batch in (initial_rows, initial_rows, [changed_row]):
        merge(table, source_table(spark, name, batch))
        files.append(list_data_files(table.read()))
    assert (
        files[1] == files[0]
        and len(files[0]) > 10
        and len(files[2] - files[1]) == len(files[1] - files[2]) == 1
    )


def test_late_arriving_customer_rows_do_not_change_values_or_surrogate_keys(
    spark, layer
):
    table = layer.ensure(LIVE_CUSTOMERS)
    employees_df = latest(source_tables(spark), "employee", EMPLOYEE_COLUMNS)
    late_rows = [
        customer(5, JAN, city="Older"),
        customer(5, FEB, city="Lesser"),
        customer(1),
    ]
    for batch in ([customer(5, FEB, city="Newer")], late_rows, late_rows):
        upsert_customer_batch(
            table, source_table(spark, "web_customer", batch), employees_df
        )
    assert collect_sorted_rows(
        table.read(), "tk_customer", "nk_customer_id", "city"
    ) == [(1, 5, "Newer"), (2, 1, None)]


def test_stream_dim_customer_returns_latest_records_with_contiguous_surrogate_keys(
    spark, awkward
):
    expected_sql = """
        SELECT customer_id AS nk_customer_id, c.first_name, c.last_name, city, country, email,
            support_rep_id AS nk_employee_id, e.last_name AS employee_last_name, c.date_integration
        FROM latest_customer c LEFT JOIN latest_employee e ON employee_id = support_rep_id
    """
    actual = stream_dim_customer(spark, awkward).toArrow()
    assert_same_table(
        actual.drop_columns("tk_customer"), query_table(expected_sql, awkward)
    )
    assert sorted(actual["tk_customer"].to_pylist()) == list(range(1, len(actual) + 1))


@pytest.mark.parametrize("batches", [1, 5])
def test_price_history_does_not_depend_on_batching(spark, layer, awkward, batches):
    job = partial(track_history_writer, warehouse=layer)
    replay_in_load_order(open_extracts(spark, awkward), ["track"], layer, job, batches)
    assert_same_table(
        layer[PRICE_HISTORY.name].drop(LOAD_TIMESTAMP).toArrow(),
        run_sql(get_job_sql(stream_track_history), awkward),
    )


def test_replaying_multi_load_batch_does_not_duplicate_versions(spark, layer):
    table = layer.ensure(PRICE_HISTORY)
    batch_df = source_table(spark, "track", [track(1), track(1, FEB, "0.49")])
    for _ in range(2):
        merge_track_batch(table, batch_df)
    assert collect_sorted_rows(table.read(), "version_no", "is_active") == [
        (1, 0),
        (2, 1),
    ]


def test_hourly_revenue_deduplicates_invoices_across_resends_replays_and_partial_failure(
    spark, layer
):
    first_batch_df = source_table(
        spark, STORE.invoices, [invoice(1), invoice(1), invoice(None)]
    )
    second_batch_df = source_table(
        spark, STORE.invoices, [invoice(1, MAR), invoice(1, MAR, total=Decimal("2.00"))]
    )
    add_takings(first_batch_df, 0, layer)
    layer.drop(HOURLY_REVENUE.name)
    for batch_df, batch_id in [
        (first_batch_df, 0),
        (second_batch_df, 1),
        (second_batch_df, 1),
    ]:
        add_takings(batch_df, batch_id, layer)
    assert collect_sorted_rows(layer[HOURLY_REVENUE.name]) == [
        (SALE_TIMESTAMP, "Tuesday", 2, Decimal("2.99"), Decimal("2.00"), 1)
    ]


def test_orphan_counts_are_published_per_batch_and_ignore_replays(spark, layer):
    ods = source_tables(spark, track=[track(1), track(2, FEB)])
    batch_df = source_table(
        spark, STORE.lines, [line(1, track_id=track_id) for track_id in (1, 2, 3, None)]
    )
    published_counts = []
    for batch_id in (0, 0, 1):
        add_orphan_counts(
            batch_df, batch_id, first_seen(ods, "track", "catalogued"), layer
        )
        published_counts += collect_sorted_rows(
            layer[ORPHAN_COUNTS.name],
            "lines",
            "no_track",
            "unknown_track",
            "early_track",
        )
    assert published_counts == [(4, 1, 1, 1), (4, 1, 1, 1), (8, 2, 2, 2)]


def test_stream_join_matches_within_130_days_in_both_directions_and_evicts_expired_state(
    spark, layer, tmp_path, deliver
):
    def run_stream():
        invoices_df, lines_df = (
            read_landing_stream(spark, str(tmp_path), name)
            for name in (STORE.invoices, STORE.lines)
        )
        drain(match_writer(invoices_df, lines_df, layer))

    cutoff_ts = JAN + timedelta(days=130)
    late_ts = cutoff_ts + timedelta(microseconds=1)
    far_future_ts = JAN + timedelta(days=999)
    deliver(STORE.invoices, invoice(1), invoice(1), invoice(2), invoice(None))
    deliver(STORE.lines, line(3, invoice_id=3), line(4, invoice_id=4), line(None))
    run_stream()
    deliver(
        STORE.invoices,
        invoice(3, cutoff_ts),
        invoice(4, late_ts),
        invoice(9, far_future_ts),
    )
    deliver(
        STORE.lines,
        line(1, cutoff_ts),
        line(2, late_ts, invoice_id=2),
        line(8, far_future_ts, invoice_id=8),
    )
    run_stream()
    replay_df = materialize(
        layer[PENDING_ROWS.name].filter("batch_id = 1").drop("batch_id")
    )
    match_batch(replay_df, 1, layer)
    deliver(STORE.invoices, invoice(8, far_future_ts))
    run_stream()
    expected = [
        (1, 1, cutoff_ts, JAN, 1),
        (3, 3, JAN, cutoff_ts, 1),
        (8, 8, far_future_ts, far_future_ts, 2),
    ]
    assert collect_sorted_rows(layer[MATCHES.name]) == expected
    assert collect_sorted_rows(
        layer[PENDING_ROWS.name].select("batch_id").distinct()
    ) == [(1,), (2,)]
