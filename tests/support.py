"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import inspect
import io
import os
import pkgutil
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from importlib import import_module
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

import starwright
from starwright.crosscheck import get_job_sql, with_common_definitions
from starwright.model import SOURCE_TABLES
from starwright.plans.reporting import to_dataframe

# Matches joins without a join key, row-at-a-time Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|Sort .*\n(?:.*Stage.*\n)?.*SinglePartition"
)


def data_folder(name: str) -> str:
    """Return the path to the named folder of sample extracts."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def source_table(
    spark: SparkSession, name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Build a source table with a load timestamp column. Columns missing from a record are null."""
    spec = SOURCE_TABLES[name].stamped()
    return to_dataframe(
        spark,
        [tuple(record.get(column) for column in spec.columns) for record in records],
        spec.ddl,
    )


def source_tables(
    spark: SparkSession, **records: Iterable[Mapping]
) -> dict[str, DataFrame]:
    """Build all source tables, leaving unspecified tables empty."""
    return {
        name: source_table(spark, name, records.get(name, [])) for name in SOURCE_TABLES
    }


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a single-partition copy of ``df`` and an accumulator that counts scans of that copy."""
    spark = df.sparkSession
    scan_count = spark.sparkContext.accumulator(0)

    def record_scan(partition: Iterable) -> Iterable:
        scan_count.add(1)
        return partition

    rdd = spark.sparkContext.parallelize(df.collect(), 1).mapPartitions(record_scan)
    return spark.createDataFrame(rdd, df.schema), scan_count


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def list_data_files(df: DataFrame) -> set[str]:
    """Return the paths of the data files containing a stored table's rows."""
    return {path for (path,) in df.select("_metadata.file_path").collect()}


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(query: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(query).to_arrow_table()


def query_table(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query with the shared cross-check definitions in scope."""
    return run_sql(with_common_definitions(query), folder)


def query_pandas(query: str, folder: str) -> pd.DataFrame:
    return query_table(query, folder).to_pandas()


def assert_matches_sql(spark: SparkSession, job: Callable, folder: str) -> None:
    """Assert that the job's schema and rows match its reference SQL and its plan has no unscalable operators."""
    result_df = job(spark, folder)
    assert_same_table(result_df.toArrow(), run_sql(get_job_sql(job), folder))
    assert not UNSCALABLE_PLAN_PATTERN.findall(get_executed_plan(result_df))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floating-point values only."""
    unexpected = sort_rows((Counter(actual) - Counter(expected)).elements())
    missing = sort_rows((Counter(expected) - Counter(actual)).elements())
    assert len(unexpected) == len(
        missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
            for v in expected_row
        )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_partitionings(df: DataFrame, column: str) -> list[str]:
    """Return the partitioning of each planned shuffle that includes ``column``. Call before any action on ``df``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", plan.getvalue())
    return [
        partitioning
        for columns, partitioning in exchanges
        if re.search(rf"\b{column}#", columns)
    ]


def discover_jobs() -> list[Callable]:
    """Find all job entry points: functions that take ``spark`` and ``extracts`` and return a DataFrame."""
    modules = [
        import_module(info.name)
        for info in pkgutil.walk_packages(starwright.__path__, "starwright.")
    ]
    return [
        function
        for module in modules
        for _, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "extracts"]
        and function.__annotations__["return"] == "DataFrame"
    ]
