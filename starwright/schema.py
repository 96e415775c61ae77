"""Table schemas: columns, defaults and constraints that Parquet cannot enforce."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

LOAD_TIMESTAMP = "date_integration"
"""Name of the audit column that records when a row was loaded."""

NOW = "localtimestamp()"
"""Default expression that fills a column with the run timestamp when a batch omits it."""


def quoted(identifier: str) -> str:
    """Quote and escape a column, table or namespace name for use in Spark SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def month_of(column: str) -> str:
    """Return a ``slice_by`` expression for the month of a date or timestamp: e.g. ``2024-05``, or ``undated`` if null."""
    return f"coalesce(left(string(date({quoted(column)})), 7), 'undated')"


def bucket_of(column: str, num_buckets: int) -> str:
    """Return a ``slice_by`` expression that assigns a key to a hash bucket."""
    return f"pmod(xxhash64({quoted(column)}), {num_buckets:d})"


@dataclass(frozen=True)
class Field:
    """A column definition. ``type`` and ``default`` are Spark SQL; ``width`` is measured in code points."""

    name: str
    type: str = "string"
    required: bool = False
    width: int | None = None
    default: str | None = None

    @property
    def ddl(self) -> str:
        return f"{quoted(self.name)} {self.type}"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and storage layout.

    ``slice_by`` is a low-cardinality, non-null Spark SQL expression, such as a month or a hash bucket.
    It divides the table, or each partition, into slices that can be read and overwritten independently.
    """

    name: str
    fields: Sequence[Field]
    key: Sequence[str] = ()
    partition_by: str | None = None
    slice_by: str | None = None

    @classmethod
    def of(cls, name: str, df: DataFrame, **layout) -> TableSpec:
        """Create a table spec from the schema of ``df``."""
        return cls(
            name,
            [Field(column, data_type) for column, data_type in df.dtypes],
            **layout,
        )

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(column.ddl for column in self.fields)

    def stamped(self) -> TableSpec:
        """Return a copy of this spec with the load timestamp column appended."""
        return replace(
            self,
            fields=[*self.fields, Field(LOAD_TIMESTAMP, "timestamp_ntz", default=NOW)],
        )


def conform(
    df: DataFrame, fields: Sequence[Field], run_time: datetime | None = None
) -> DataFrame:
    """Select and cast the columns of ``df`` to the declared schema, matching names case-insensitively.

    Missing columns are filled with their default, or null if they have none. Existing nulls are preserved.
    Undeclared columns are dropped.
    """
    source_cols = {name.lower(): quoted(name) for name in df.columns}

    def get_value_expr(column: Field) -> str:
        if column.name.lower() in source_cols:
            return source_cols[column.name.lower()]
        if column.default == NOW and run_time is not None:
            return f"'{run_time.isoformat()}'"
        return column.default or "NULL"

    return df.selectExpr(
        *[
            f"CAST({get_value_expr(column)} AS {column.type}) AS {quoted(column.name)}"
            for column in fields
        ]
    )
