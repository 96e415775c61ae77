"""Compare approximate aggregates with exact results."""

import pandas as pd
import pytest

from starwright.model import SOURCE_TABLES
from starwright.quality.profiles import profile_source_columns
from starwright.reports.estimates import (
    QUANTILES,
    approx_distinct_buyers,
    approx_invoice_quantiles,
)
from starwright.schema import LOAD_TIMESTAMP
from tests.support import data_folder, query_pandas, query_table


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return (
        data_folder("sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def close_to(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def test_buyer_estimates_are_within_tolerance_for_all_grouping_sets(spark, folder):
    exact_sql = """
        SELECT coalesce(canal_vente, 'all') AS channel, month, count(*) AS lines, count(DISTINCT customer_id) AS buyers
        FROM (SELECT *, date_trunc('month', date_)::DATE AS month FROM sales WHERE date_ IS NOT NULL)
        GROUP BY CUBE (canal_vente, month)
    """
    expected = {
        (row["channel"], row["month"]): (row["lines"], close_to(row["buyers"]))
        for row in query_table(exact_sql, folder).to_pylist()
    }
    assert {
        tuple(row[:2]): tuple(row[2:])
        for row in approx_distinct_buyers(spark, folder).collect()
    } == expected


def test_invoice_quantiles_are_within_rank_tolerance(spark, folder):
    exact_sql = """
        SELECT canal_vente, year(invoice_date) AS year_, list(total ORDER BY total) AS totals
        FROM latest_invoice WHERE total IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL
    """
    groups = {
        (row["canal_vente"], row["year_"]): row["totals"]
        for row in query_table(exact_sql, folder).to_pylist()
    }
    actual = {
        (row.canal_vente, row.year_): row
        for row in approx_invoice_quantiles(spark, folder).collect()
    }
    assert actual.keys() == groups.keys()
    for group, totals in groups.items():
        row, count = actual[group], len(totals)
        assert (row.invoices, row.smallest, row.largest) == (
            count,
            totals[0],
            totals[-1],
        )
        for name, quantile in QUANTILES.items():
            allowed_totals = [
                total
                for rank, total in enumerate(totals, 1)
                if abs(rank - quantile * count) <= 0.002 * count + 1
            ]
            assert row[name] in allowed_totals


def test_profiles_match_pandas(spark, folder):
    expected = {}
    for name, spec in SOURCE_TABLES.items():
        for load_time, batch in query_pandas(f"FROM {name}", folder).groupby(
            LOAD_TIMESTAMP
        ):
            for column in spec.fields:
                values = batch[column.name].dropna()
                lengths = (
                    [len(text) for text in values] if column.type == "string" else None
                )
                string_stats = (
                    (None, None)
                    if lengths is None
                    else (lengths.count(0), max(lengths, default=None))
                )
                stats = (
                    len(batch),
                    len(batch) - len(values),
                    *string_stats,
                    close_to(values.nunique()),
                )
                expected[name, pd.Timestamp(load_time).to_pydatetime(), column.name] = (
                    stats
                )
    assert {
        tuple(row[:3]): tuple(row[3:])
        for row in profile_source_columns(spark, folder).collect()
    } == expected
