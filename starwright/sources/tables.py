"""Read-only collections of named tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession

from starwright.schema import TableSpec


class Tables(Protocol):
    """A lookup from table name to DataFrame, such as a folder, a layer, a database or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class LazyTables:
    """A table collection that calls a loader function on every access."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._read = loader

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)


def read_parquet_folder(
    spark: SparkSession, folder: str, specs: Mapping[str, TableSpec] | None = None
) -> Tables:
    """Lazily read tables from ``<folder>/<name>.parquet``, inferring the schema of those without a spec.

    Each table's files are listed only once, so all readers see a consistent snapshot.
    """

    def read_table(name: str) -> DataFrame:
        reader = (
            spark.read.schema(specs[name].ddl)
            if specs and name in specs
            else spark.read
        )
        return reader.parquet(f"{folder}/{name}.parquet")

    return LazyTables(cache(read_table))


def filter_tables(tables: Tables, condition: Column) -> Tables:
    """Return a view of ``tables`` with each table filtered by ``condition``."""
    return LazyTables(lambda name: tables[name].filter(condition))
