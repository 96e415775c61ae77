from decimal import Decimal

from starwright.operators import sizing
from starwright.reports.customers import customer_channel_summary
from tests.shop import FEB, JAN, customer, invoice, line, track
from tests.support import collect_sorted_rows, get_shuffle_partitionings, source_tables


def test_distinct_purchase_partitions_scale_with_line_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1)
    tables = source_tables(
        spark,
        track=[track(1), track(2)],
        web_customer=[customer(1), customer(2)],
        web_invoice=[invoice(1, invoice_date=FEB), invoice(2, invoice_date=None)],
        web_invoice_line=[
            line(id_, invoice_id=1 + id_ % 2, track_id=1 + id_ % 2) for id_ in range(99)
        ],
        store_invoice=[invoice(1, invoice_date=JAN)],
        store_invoice_line=[line(1)],
    )
    summary_df = customer_channel_summary(spark, tables)
    num_partitions = max(100, spark.sparkContext.defaultParallelism)
    assert any(
        f", {num_partitions}), REPARTITION_BY_NUM" in partitioning
        for partitioning in get_shuffle_partitionings(summary_df, "nk_customer_id")
    )
    assert collect_sorted_rows(summary_df) == [
        (1, 2, 1, "both", JAN.date(), FEB.date(), 2, Decimal("99.00")),
        (2, 0, 0, "none", None, None, 0, Decimal("0.00")),
    ]
