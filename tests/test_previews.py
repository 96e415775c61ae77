from starwright.model import STORE
from starwright.previews.rows import sort_by_keys
from tests.shop import FEB, JAN, line
from tests.support import source_tables


def test_history_is_sorted_by_id_and_load_timestamp_with_nulls_last(spark):
    expected = [(-1, FEB), (2, JAN), (2, FEB), (2, None), (10, JAN), (None, JAN)]
    tables = source_tables(
        spark,
        store_invoice_line=[line(*expected[index]) for index in (3, 5, 0, 4, 2, 1)],
    )
    rows = sort_by_keys(spark, tables, STORE.lines).collect()
    assert [(row.nk_invoice_line_id, row.date_integration) for row in rows] == expected
