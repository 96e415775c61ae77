from starwright.operators import sizing
from starwright.quality.profiles import load_counts
from tests.shop import JAN, line
from tests.support import collect_sorted_rows, get_shuffle_partitionings, source_tables


def test_load_counts_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2)
    lines = [
        *map(line, range(100)),
        *[line(0)] * 50,
        *[line(1, quantity=quantity) for quantity in range(2, 52)],
    ]
    counts_df = load_counts(spark, source_tables(spark, web_invoice_line=lines))
    num_partitions = max(100, spark.sparkContext.defaultParallelism)
    assert [
        f", {num_partitions}), REPARTITION_BY_NUM" in partitioning
        for partitioning in get_shuffle_partitionings(counts_df, "invoice_line_id")
    ] == [True] * 2
    assert collect_sorted_rows(counts_df.filter("NOT missing")) == [
        ("web_invoice_line", JAN, 200, 100, 50, 1, False, None)
    ]
