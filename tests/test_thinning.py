import random

import pytest
from pyspark.sql import functions as F

from starwright.operators import snapshots
from starwright.operators.snapshots import drop_superseded
from starwright.plans.extracts import latest, get_latest_prefiltered
from starwright.schema import LOAD_TIMESTAMP
from tests.shop import FEB, JAN, MAR, line
from tests.support import collect_sorted_rows, get_shuffle_partitionings, source_table

INVOICE_LINE_TABLE = "web_invoice_line"


def test_superseded_rows_are_dropped_without_being_shuffled(spark):
    ids_by_load = {JAN: [1, 2, 3], FEB: [1, 2], MAR: [1, 1, 4]}
    history_df = source_table(
        spark,
        INVOICE_LINE_TABLE,
        [line(id_, load_ts) for load_ts, ids in ids_by_load.items() for id_ in ids],
    )
    filtered_df = drop_superseded(history_df, "invoice_line_id")
    assert get_shuffle_partitionings(filtered_df, "quantity") == []
    assert collect_sorted_rows(filtered_df, "invoice_line_id", LOAD_TIMESTAMP) == [
        (1, MAR),
        (1, MAR),
        (2, JAN),
        (2, FEB),
        (3, JAN),
        (4, MAR),
    ]


@pytest.mark.parametrize("words", [1, snapshots.BITMAP_WORDS])
@pytest.mark.parametrize("stamps", [[JAN, FEB, MAR, None], [None]])
def test_prefilter_preserves_latest_rows_regardless_of_bitmap_saturation(
    spark, monkeypatch, words, stamps
):
    monkeypatch.setattr(snapshots, "BITMAP_WORDS", words)
    rng = random.Random(4)
    ids = [*range(-130, 130), 2**63 - 1, -(2**63), None]
    lines = [
        line(id_, rng.choice(stamps), quantity=rng.randrange(9)) for id_ in ids * 3
    ]
    tables = {INVOICE_LINE_TABLE: source_table(spark, INVOICE_LINE_TABLE, lines)}
    assert collect_sorted_rows(
        get_latest_prefiltered(tables, INVOICE_LINE_TABLE)
    ) == collect_sorted_rows(latest(tables, INVOICE_LINE_TABLE))


@pytest.mark.parametrize(
    "since", [None, "2000-01-01", FEB.isoformat(), MAR.isoformat(), "2030-01-01"]
)
def test_prefilter_preserves_latest_rows_for_any_cutoff_timestamp(spark, since):
    rng = random.Random(5)
    ids = [*range(-130, 130), None]
    lines = [
        line(id_, rng.choice([JAN, FEB, MAR, None]), quantity=rng.randrange(9))
        for id_ in ids * 3
    ]
    tables = {INVOICE_LINE_TABLE: source_table(spark, INVOICE_LINE_TABLE, lines)}
    actual_df = get_latest_prefiltered(
        tables, INVOICE_LINE_TABLE, since=F.lit(since).cast("timestamp_ntz")
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        latest(tables, INVOICE_LINE_TABLE)
    )
