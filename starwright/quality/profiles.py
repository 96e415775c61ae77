"""Per-load profiling of the sources, to detect data quality issues before they reach the warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.model import CHANNELS, SOURCE_TABLES, WEB_TABLES
from starwright.operators.joins import union_by_name
from starwright.operators.sizing import estimate_num_partitions
from starwright.plans.extracts import Extracts, open_extracts
from starwright.schema import LOAD_TIMESTAMP, quoted
from starwright.session import run_concurrently

SKETCH_BITS = 13
"""Each HyperLogLog sketch has 2 ** 13 registers, for a standard error of about 1.2%."""

JOIN_KEYS = [
    *[(channel.lines, "track_id") for channel in CHANNELS],
    *[(channel.invoices, "customer_id") for channel in CHANNELS],
]


def load_counts(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Count rows, distinct ids, exact duplicates and ids with conflicting rows per web table and load.

    A table that is ``missing`` from a load indicates a partial load. ``row_change`` is the
    difference in row count from the table's previous non-empty load.
    """
    tables = open_extracts(spark, extracts)

    def count_per_id(name: str) -> DataFrame:
        per_id = _count_rows_and_variants(
            tables[name], [LOAD_TIMESTAMP, *WEB_TABLES[name].key]
        )
        return per_id.select(
            F.lit(name).alias("table_name"), LOAD_TIMESTAMP, "rows", "variants"
        )

    metrics = {
        "row_count": F.sum("rows"),
        "distinct_ids": F.count("*"),
        "repeated_rows": F.sum("rows") - F.sum("variants"),
        "conflicting_ids": F.count_if(F.col("variants") > 1),
    }
    counts_by_table = run_concurrently(
        spark, {name: partial(count_per_id, name) for name in WEB_TABLES}
    )
    table_loads = union_by_name(counts_by_table.values()).groupBy(
        "table_name", LOAD_TIMESTAMP
    )
    table_loads = table_loads.agg(
        F.struct(*[metric.alias(name) for name, metric in metrics.items()]).alias(
            "figures"
        )
    )
    metrics_by_table = F.map_from_entries(
        F.collect_list(F.struct("table_name", "figures"))
    )
    loads = table_loads.groupBy(LOAD_TIMESTAMP).agg(metrics_by_table.alias("found"))

    table_metrics = F.try_element_at("found", F.col("table_name"))
    metric_columns = [F.zeroifnull(table_metrics[name]).alias(name) for name in metrics]
    report = loads.withColumn("table_name", F.explode(F.lit(list(WEB_TABLES))))
    report = report.select(
        "table_name",
        LOAD_TIMESTAMP,
        *metric_columns,
        table_metrics.isNull().alias("missing"),
    )
    row_count = F.nullifzero("row_count")
    prior_loads_window = (
        Window.partitionBy("table_name")
        .orderBy(LOAD_TIMESTAMP)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return report.withColumn(
        "row_change",
        row_count - F.last(row_count, ignorenulls=True).over(prior_loads_window),
    )


def _count_rows_and_variants(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Count total ``rows`` and distinct rows (``variants``) per key, keeping partition sizes bounded.

    ``_share`` is a salt derived from the row hash: duplicates stay together, while a hot key's variants spread across partitions.
    """
    num_partitions = estimate_num_partitions(df)
    salted = df.withColumn(
        "_share", F.pmod(F.xxhash64(*df.columns), num_partitions)
    ).repartition(num_partitions, *key_columns, "_share")
    distinct_rows = salted.groupBy(*salted.columns).agg(F.count("*").alias("copies"))
    partial_counts = distinct_rows.groupBy(*key_columns, "_share").agg(
        F.sum("copies").alias("rows"), F.count("*").alias("variants")
    )
    per_key = (
        partial_counts.drop("_share")
        .repartition(num_partitions, *key_columns)
        .groupBy(*key_columns)
    )
    return per_key.agg(F.sum("rows").alias("rows"), F.sum("variants").alias("variants"))


def profile_columns(history: DataFrame) -> DataFrame:
    """Profile each column per load in one scan: row, null, empty string and approximate distinct counts, and max length."""

    def build_column_profile(column: str, dtype: str) -> Column:
        column_sql = quoted(column)
        is_string = dtype == "string"
        # Hash the values first, because HLL sketches skip empty strings and support few data types.
        sketch = f"hll_sketch_agg(if({column_sql} IS NULL, NULL, xxhash64({column_sql})), {SKETCH_BITS})"
        return F.struct(
            F.lit(column).alias("column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({column_sql} IS NULL) AS null_rows"),
            F.expr(
                f"count_if({column_sql} = '')" if is_string else "bigint(NULL)"
            ).alias("empty_rows"),
            F.expr(f"max(length({column_sql}))" if is_string else "int(NULL)").alias(
                "max_length"
            ),
            F.expr(f"hll_sketch_estimate({sketch}) AS distinct_values"),
        )

    profiles = F.array(
        [
            build_column_profile(column, dtype)
            for column, dtype in history.dtypes
            if column != LOAD_TIMESTAMP
        ]
    )
    return (
        history.groupBy(LOAD_TIMESTAMP)
        .agg(profiles.alias("columns"))
        .select(LOAD_TIMESTAMP, F.inline("columns"))
    )


def profile_source_columns(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Profile every source column per load, to spot drift in nulls, lengths and cardinality."""
    tables = open_extracts(spark, extracts)
    return union_by_name(
        profile_columns(tables[name]).select(F.lit(name).alias("table_name"), "*")
        for name in SOURCE_TABLES
    )


def heavy_hitter_keys(
    spark: SparkSession, extracts: Extracts, percent: float = 1
) -> DataFrame:
    """Find the track and customer ids that account for at least ``percent`` of a sales table's non-null keys.

    Each task aggregates its own rows before the shuffle, so ``estimated_rows`` is an exact count.
    """
    tables = open_extracts(spark, extracts)
    key_values = union_by_name(
        tables[name].select(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("key_value"),
        )
        for name, column in JOIN_KEYS
    )
    counts = (
        key_values.dropna()
        .groupBy(*key_values.columns)
        .agg(F.count("*").alias("estimated_rows"))
    )
    totals = counts.groupBy("table_name", "column_name").agg(
        F.sum("estimated_rows").alias("total_rows")
    )
    # Safe to broadcast: there is one total per join key column, regardless of table size.
    counts_with_totals = counts.join(F.broadcast(totals), ["table_name", "column_name"])
    return counts_with_totals.filter(
        F.col("estimated_rows") * 100 >= F.col("total_rows") * percent
    )
