"""Validate rows against a table spec: key uniqueness, required columns, widths and ranges."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import lookup_join
from starwright.schema import TableSpec

DUPLICATE_KEY = "duplicate_key"
VALUE_RULES = ("null_required", "out_of_range", "too_long")


def build_value_checks(spec: TableSpec) -> dict[tuple[str, str], Column]:
    """Map each column and row-level rule to a condition that is true when the rule is violated."""
    checks = {}
    for column in spec.fields:
        value = F.col(column.name)
        if column.required:
            checks[column.name, "null_required"] = value.isNull()
        if column.type != "string":
            checks[column.name, "out_of_range"] = (
                value.isNotNull() & value.try_cast(column.type).isNull()
            )
        if column.width is not None:
            checks[column.name, "too_long"] = value.isNotNull() & (
                F.length(value) > column.width
            )
    return checks


def count_violations(
    df: DataFrame, spec: TableSpec, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the violations of all rules in a single scan, grouped by ``group_cols``.

    Returns ``row_count``, ``bad_rows`` and ``violations``, an array with the ``column_name``, ``rule``
    and number of ``violations`` of each violated rule. Every row with a duplicate key is a violation.
    """
    checks = build_value_checks(spec)
    key_counts_df = df.groupBy(*group_cols, *spec.key).agg(
        F.count("*").alias("_rows"),
        F.count_if(_any_of(checks.values())).alias("_bad"),
        *[
            F.count_if(failed).alias(f"_broken_{index}")
            for index, failed in enumerate(checks.values())
        ],
    )
    is_duplicate = _has_key(spec) & (F.col("_rows") > 1)
    totals = {check: F.sum(f"_broken_{index}") for index, check in enumerate(checks)}
    totals[",".join(spec.key), DUPLICATE_KEY] = F.sum(
        F.when(is_duplicate, F.col("_rows"))
    )
    entries = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            total.alias("violations"),
        )
        for (column, rule), total in totals.items()
    ]
    return key_counts_df.groupBy(*group_cols).agg(
        F.zeroifnull(F.sum("_rows")).alias("row_count"),
        F.zeroifnull(
            F.sum(F.when(is_duplicate, F.col("_rows")).otherwise(F.col("_bad")))
        ).alias("bad_rows"),
        F.filter(F.array(*entries), lambda entry: entry["violations"] > 0).alias(
            "violations"
        ),
    )


def flag_violations(
    df: DataFrame, spec: TableSpec, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add one boolean column per rule, named after the rule, that is true when the row violates it."""
    checks = build_value_checks(spec)
    flags = {
        rule: _any_of(failed for (_, name), failed in checks.items() if name == rule)
        for rule in VALUE_RULES
    }
    if not spec.key:
        return df.withColumns({DUPLICATE_KEY: F.lit(False), **flags})
    key_cols = [*spec.key, *group_cols]
    duplicates_df = (
        df.groupBy(*key_cols)
        .agg((F.count("*") > 1).alias(DUPLICATE_KEY))
        .filter(DUPLICATE_KEY)
    )
    return lookup_join(df, duplicates_df, key_cols).withColumns(
        {DUPLICATE_KEY: F.isnotnull(DUPLICATE_KEY), **flags}
    )


def _has_key(spec: TableSpec) -> Column:
    return ~_any_of(F.isnull(name) for name in spec.key) if spec.key else F.lit(False)


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))
