"""Generate small source tables with a high rate of edge cases and data quality issues.

All data is synthetic, including the contact details and the deliberately malformed text.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starwright.model import (
    BRIDGE,
    DIM_CUSTOMER,
    DIM_TRACK,
    FACT_SALES,
    SOURCE_TABLES,
    STORE_TABLES,
)
from starwright.schema import LOAD_TIMESTAMP, Field, TableSpec

# Two loads share a date, two are exactly 130 days apart, one has microseconds, one is exactly on the
# cutoff of the two-run jobs, and one falls in New York's daylight saving time gap.
WEB_LOADS = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 9, 4, 8, 0, 0, 120),
    datetime(2023, 9, 4, 15),
    datetime(2024, 2, 1),
    datetime(2024, 7, 1, 8),
]
STORE_LOADS = [
    datetime(2023, 2, 1, 6),
    datetime(2023, 6, 11, 6),
    datetime(2023, 9, 4, 15),
    datetime(2024, 1, 12, 15, 0, 1),
    datetime(2024, 4, 1, 6),
    datetime(2024, 7, 8, 6),
]
VALID_STORE_LOADS = [STORE_LOADS[1], STORE_LOADS[-1]]

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    'say "hi", ok',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "é",
    "～",
    "😀",
    "Жук",
]
SIGN_UP_TIMESTAMPS = [
    *[
        "2024-03-05",
        "2024-03-10 2:30",
        "2024-03-05T09:37:01",
        " 03/05/2024 ",
        "13/5/2024 8:15",
        "0001-01-01",
    ],
    *[
        "1582-10-10",
        "0000-01-01",
        "2023-02-29",
        "03/05/2024T8:15",
        "2024-03-05 24:00",
        "2024-3-5",
        "",
        "n/a",
    ],
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
}
_ID_COUNTS = {
    "artist_id": 5,
    "album_id": 8,
    "track_id": 25,
    "code_id": 3,
    "genre_id": 4,
    "media_type_id": 4,
    "employee_id": 12,
    "reports_to": 12,
    "support_rep_id": 12,
    "customer_id": 30,
    "playlist_id": 8,
    "invoice_id": 70,
    "invoice_line_id": 400,
}


def write_tables(output_dir: Path, seed: int | None) -> str:
    """Write all source tables and a legacy star schema to ``output_dir``. Tables are empty if ``seed`` is None."""
    rng = random.Random(seed)
    for name, spec in SOURCE_TABLES.items():
        records = [] if seed is None else _generate_history(rng, name)
        schema = pa.schema(
            [
                (column.name, _ARROW_TYPES[column.type])
                for column in spec.stamped().fields
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    for spec, num_rows in [
        (DIM_TRACK, 70),
        (DIM_CUSTOMER, 70),
        (BRIDGE, 200),
        (FACT_SALES, 900),
    ]:
        records = [] if seed is None else _generate_corrupt_rows(rng, spec, num_rows)
        schema = pa.schema(
            [(column.name, _ARROW_TYPES[column.type]) for column in spec.fields]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            output_dir / f"old_{spec.name}.parquet",
        )
    return str(output_dir)


def _generate_corrupt_rows(
    rng: random.Random, spec: TableSpec, num_rows: int
) -> list[dict]:
    """Generate legacy star schema rows with duplicate, conflicting and orphaned keys."""
    non_nullable = {
        spec.columns[0],
        "nk_track_id",
        "nk_customer_id",
        "nk_invoice_line_id",
        "start_date",
    }
    choices = {
        "tk_sales": range(2**33, 2**33 + 2000),
        "tk_track": range(40),
        "tk_customer": range(40),
    }
    choices |= dict.fromkeys(
        ["amount", "track_unitprice"], [Decimal("0.99"), Decimal("0.49")]
    )
    choices |= {
        "canal_vente": ["web", "magasin"],
        **{f"nk_{name}": _get_id_pool(name) for name in _ID_COUNTS},
    }

    def sample_value(column: Field) -> object:
        if column.name not in non_nullable and rng.random() < 0.1:
            return None
        if column.type == "date":
            return date(2023, 1, 1) + timedelta(days=7 * rng.randrange(5))
        return (
            rng.choice(choices[column.name])
            if column.name in choices
            else _generate_value(rng, column)
        )

    rows = [
        {column.name: sample_value(column) for column in spec.fields}
        for _ in range(num_rows)
    ]
    return rows + rng.choices(rows, k=num_rows // 10)


def _get_id_pool(column: str) -> list[int]:
    return [-3, 0, 2**40, *range(2400, 2397 + _ID_COUNTS[column])]


def _generate_history(rng: random.Random, name: str) -> list[dict]:
    """Generate a table's load history with updates, deletes, reinserts, duplicates and conflicting rows."""
    spec = SOURCE_TABLES[name]
    fields = {column.name: column for column in spec.fields}
    mutable_columns = [
        column
        for column in spec.columns
        if column not in spec.key or name in STORE_TABLES
    ]
    ids = _get_id_pool(spec.key[0]) * (
        20 if name == "playlist_track" else len(spec.key)
    )
    rows = [
        {
            **{key: _generate_value(rng, column) for key, column in fields.items()},
            spec.key[0]: id_,
        }
        for id_ in ids
    ]

    def mutate_row(row: dict) -> dict:
        if not mutable_columns:
            return row
        column = rng.choice(mutable_columns)
        return {
            **row,
            column: (
                None if rng.random() < 0.3 else _generate_value(rng, fields[column])
            ),
        }

    records = []
    for load_time in STORE_LOADS if name in STORE_TABLES else WEB_LOADS:
        rows = [mutate_row(row) if rng.random() < 0.35 else row for row in rows]
        load_rows = [row for row in rows if rng.random() < 0.65]
        if name in STORE_TABLES and load_time in VALID_STORE_LOADS:
            load_rows = list(
                {
                    row[spec.key[0]]: row for row in load_rows if _is_valid_row(row)
                }.values()
            )
        elif rng.random() < 0.1:
            continue
        else:
            load_rows += [
                rng.choice([row, mutate_row(row)])
                for row in load_rows
                if rng.random() < 0.15
            ]
        records += [{**row, LOAD_TIMESTAMP: load_time} for row in load_rows]
    rng.shuffle(records)
    return records


def _is_valid_row(row: dict) -> bool:
    within_length_limit = all(
        len(value) <= 10 for value in row.values() if isinstance(value, str)
    )
    return (
        within_length_limit and None not in row.values() and row.get("total", 0) < 10**8
    )


def _generate_value(rng: random.Random, column: Field) -> object:
    name = column.name
    if name in _ID_COUNTS:
        hot_key, unknown_key = 2400, 999
        return rng.choices(
            [rng.choice(_get_id_pool(name)), hot_key, unknown_key], weights=[75, 20, 5]
        )[0]
    if name == "invoice_date":
        random_timestamp = datetime(2023, 1, 1) + timedelta(
            days=7 * rng.randrange(80), minutes=rng.randrange(3000)
        )
        return rng.choices(
            [random_timestamp, datetime(2024, 3, 10, 2, 15), rng.choice(WEB_LOADS)],
            weights=[8, 1, 1],
        )[0]
    choices = {
        "code_kind": ["genre", "media_type"],
        "signed_up": SIGN_UP_TIMESTAMPS,
        "quantity": [1, 1, 1, 2, 0, -1, 2_000_000_000],
        "unit_price": [
            Decimal(price)
            for price in ("0.99", "0.99", "0.49", "1.29", "0.00", "99999999.99")
        ],
        "total": [
            Decimal(total) for total in ("0.99", "1.98", "-1.00", "0.00", "99999999.99")
        ],
        "email": [
            "n/a",
            *[
                template.format(n)
                for n in range(12)
                for template in ("p{}@example.test", " P{}@Example.test")
            ],
        ],
        "phone": [
            "12",
            *[
                template.format(n)
                for n in range(10, 30)
                for template in ("555-01{}", "(555) 01 {}")
            ],
        ],
    }.get(
        name,
        (
            [*EDGE_CASE_STRINGS, "x" * rng.choice([10, 11, 41, 71, 221])]
            if column.type == "string"
            else [0, 1, 2**31 - 1]
        ),
    )
    if column.type == "decimal(14,2)":
        choices.append(Decimal("100000000.00"))
    return rng.choice(choices)
