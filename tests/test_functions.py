from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starwright.functions.dates import (
    date_attributes,
    hour_start,
    timestamp_ntz_literal,
    weekday_name,
)
from starwright.functions.money import line_amount, revenue
from starwright.functions.timestamps import parse_timestamp, render_timestamp
from starwright.plans.reporting import to_dataframe

DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 15)

VALID_TIMESTAMPS = {
    "2024-03-05": datetime(2024, 3, 5),
    "2024-03-05 09:37": datetime(2024, 3, 5, 9, 37),
    "2024-03-10T2:30:15": DST_GAP_TIMESTAMP,
    "  03/05/2024 ": datetime(2024, 3, 5),
    "12/1/2024": datetime(2024, 12, 1),
    "13/05/2024 8:15": datetime(2024, 5, 13, 8, 15),
    "2/29/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    "0001-01-02": datetime(1, 1, 2),
    "1582-10-10": datetime(1582, 10, 10),
}
# Synthetic, intentionally malformed timestamp strings.
INVALID_TIMESTAMPS = [
    *[
        "",
        "junk",
        "2024-3-5",
        "2023-02-29",
        "0000-01-01",
        "1/1/0000",
        "13/13/2024",
        "0/5/2024",
        "03/05/24",
    ],
    *[
        "03/05/2024T8:15",
        "2024-03-05 24:00",
        "2024-03-05 8:5",
        "2024-03-05 08:15:60",
        "2024-03-05  8:15",
    ],
    *[
        "2024-03-05 08:15:00.5",
        "2024-03-05\n",
        "\t2024-03-05",
        "٢٠٢٤-03-05",
        "2024-03-05T",
    ],
]


def test_parse_timestamp_detects_format_per_row(spark):
    df = to_dataframe(
        spark,
        [(text,) for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS, None]],
        "text string",
    )
    actual = dict(
        df.select("text", render_timestamp(parse_timestamp(F.col("text")))).collect()
    )
    assert actual == dict.fromkeys([*INVALID_TIMESTAMPS, None]) | {
        text: str(ts) for text, ts in VALID_TIMESTAMPS.items()
    }


def test_strict_parsing_accepts_null_but_raises_on_invalid_input(spark):
    def parse(*texts):
        df = to_dataframe(spark, [(text,) for text in texts], "text string")
        return [
            row[0]
            for row in df.select(parse_timestamp(F.col("text"), strict=True)).collect()
        ]

    assert parse("2024-03-05", None) == [datetime(2024, 3, 5), None]
    with pytest.raises(SparkRuntimeException, match="unreadable timestamp: 'junk'"):
        parse("junk")


def test_ntz_timestamps_are_unaffected_by_dst(spark):
    ts = timestamp_ntz_literal(DST_GAP_TIMESTAMP)
    df = spark.range(1).select(hour_start(ts), *date_attributes(ts).values())
    assert tuple(df.first()) == (datetime(2024, 3, 10, 2), 10, 3, 2024, 2, "Sunday")


def test_weekday_name_is_null_for_null_date(spark):
    days_df = spark.range(2).select(
        F.when(F.col("id") == 1, timestamp_ntz_literal(DST_GAP_TIMESTAMP)).alias("day")
    )
    assert [row[0] for row in days_df.select(weekday_name("day")).collect()] == [
        None,
        "Sunday",
    ]


def test_amounts_are_exact_and_overflow_to_null(spark):
    max_amount = Decimal("99999999.99")
    records = [
        (Decimal("0.10"), 3),
        (Decimal("0.99"), -1),
        (max_amount, 1),
        (max_amount, 2),
        (None, 1),
    ]
    lines_df = to_dataframe(
        spark, records, "unit_price decimal(10,2), quantity int"
    ).select(line_amount().alias("amount"))
    assert [row.amount for row in lines_df.collect()] == [
        Decimal("0.30"),
        Decimal("-0.99"),
        max_amount,
        None,
        None,
    ]
    assert lines_df.agg(revenue()).first()[0] == Decimal("99999999.30")
    assert lines_df.filter("amount IS NULL").agg(revenue()).first()[0] == 0
