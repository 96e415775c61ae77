"""Cross-table checks: line-to-invoice reconciliation and referential integrity."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.money import revenue
from starwright.model import CHANNEL, CHANNELS, Channel
from starwright.operators.joins import union_by_name
from starwright.plans.extracts import Extracts, latest, open_extracts
from starwright.plans.reporting import to_dataframe
from starwright.plans.sales import (
    INVOICE_COLUMNS,
    LINE_COLUMNS,
    LINE_ID,
    is_accepted,
    resolve_lines,
    get_lines_without_id,
)
from starwright.sources.tables import Tables

EXACT_TOTAL_TYPE = "decimal(32,2)"


class ForeignKey(NamedTuple):
    """A constraint that ``table.column`` references ``target.target_column`` in rows matching the SQL ``condition``."""

    table: str
    column: str
    target: str
    target_column: str
    condition: str = "true"


FOREIGN_KEYS = [
    ForeignKey("album", "artist_id", "artist", "artist_id"),
    ForeignKey("track", "album_id", "album", "album_id"),
    ForeignKey("track", "genre_id", "track_code", "code_id", "code_kind = 'genre'"),
    ForeignKey(
        "track", "media_type_id", "track_code", "code_id", "code_kind = 'media_type'"
    ),
    ForeignKey("employee", "reports_to", "employee", "employee_id"),
    ForeignKey("web_customer", "support_rep_id", "employee", "employee_id"),
    ForeignKey("playlist_track", "playlist_id", "playlist", "playlist_id"),
    ForeignKey("playlist_track", "track_id", "track", "track_id"),
    *[
        ForeignKey(channel.invoices, "customer_id", "web_customer", "customer_id")
        for channel in CHANNELS
    ],
    *[
        ForeignKey(channel.lines, "invoice_id", channel.invoices, "invoice_id")
        for channel in CHANNELS
    ],
    *[
        ForeignKey(channel.lines, "track_id", "track", "track_id")
        for channel in CHANNELS
    ],
]


def get_line_outcomes(tables: Tables) -> DataFrame:
    """Return the deduplicated invoice lines of both channels with their load ``outcome``, based on the latest rows."""
    tracks = latest(tables, "track", [])
    customers = latest(tables, "web_customer", [])

    def get_channel_outcomes(channel: Channel) -> DataFrame:
        lines = latest(tables, channel.lines, LINE_COLUMNS)
        invoices = latest(tables, channel.invoices, INVOICE_COLUMNS)
        resolved = resolve_lines(lines, invoices, tracks, customers)
        return union_by_name(
            [resolved, get_lines_without_id(tables, channel)]
        ).withColumn(CHANNEL, F.lit(channel.name))

    return union_by_name(get_channel_outcomes(channel) for channel in CHANNELS)


def reconcile_orphans(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Summarize invoice line counts and revenue by channel and outcome (accepted, or the rejection reason)."""
    outcomes = get_line_outcomes(open_extracts(spark, extracts)).groupBy(
        CHANNEL, "outcome"
    )
    return outcomes.agg(F.count("*").alias("lines"), revenue().alias("revenue"))


def rejected_sales(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """List the rejected lines that ``reconcile_orphans`` summarizes, with the ids needed to investigate them."""
    rejected = get_line_outcomes(open_extracts(spark, extracts)).filter(~is_accepted())
    keys = [LINE_ID, "nk_invoice_id", "nk_track_id", "nk_customer_id"]
    return rejected.select(CHANNEL, *keys, "date_", "amount", "outcome")


def invoice_total_reconciliation(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Find the invoices whose charged total differs from the exact sum of their lines, based on the latest rows.

    ``problem`` is the first match among ``no_invoice``, ``no_lines``, ``incomplete`` (a null
    total, price or quantity) and ``mismatch``.
    """
    tables = open_extracts(spark, extracts)
    line_amount = F.col("unit_price") * F.col("quantity")
    problem = (
        F.when(F.isnull("invoiced"), "no_invoice")
        .when(F.isnull("lines"), "no_lines")
        .when(F.isnull("total") | F.col("unpriced"), "incomplete")
        .when(F.col("total") != F.col("lines_total"), "mismatch")
    )
    lines_total = F.zeroifnull("lines_total").cast(EXACT_TOTAL_TYPE)

    def reconcile_channel(channel: Channel) -> DataFrame:
        invoices = latest(tables, channel.invoices, ["total"]).withColumn(
            "invoiced", F.lit(True)
        )
        aggregated_lines = (
            latest(tables, channel.lines, LINE_COLUMNS)
            .filter(F.isnotnull("nk_invoice_id"))
            .groupBy("nk_invoice_id")
            .agg(
                F.count("*").alias("lines"),
                F.sum(line_amount).alias("lines_total"),
                F.bool_or(line_amount.isNull()).alias("unpriced"),
            )
        )
        return invoices.join(aggregated_lines, "nk_invoice_id", "full").select(
            F.lit(channel.name).alias(CHANNEL),
            F.col("nk_invoice_id").alias("invoice_id"),
            problem.alias("problem"),
            F.col("total").cast("decimal(14,2)"),
            F.zeroifnull("lines").alias("lines"),
            lines_total.alias("lines_total"),
            (F.col("total") - lines_total).cast(EXACT_TOTAL_TYPE).alias("difference"),
        )

    return union_by_name(reconcile_channel(channel) for channel in CHANNELS).filter(
        F.isnotnull("problem")
    )


def audit_foreign_keys(tables: Tables, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Count total rows, null rows, orphaned rows and distinct orphaned values for each foreign key.

    Referencing and referenced values are unioned and aggregated together, which avoids a join
    that a hot key could skew. All keys must have the same data type.
    """

    def tag_key_values(
        fk_index: int, df: DataFrame, column: str, ref_count: int
    ) -> DataFrame:
        return df.select(
            F.lit(fk_index).alias("number"),
            F.col(column).alias("value"),
            F.lit(ref_count).alias("uses"),
        )

    key_values = []
    for fk_index, fk in enumerate(foreign_keys):
        key_values.append(
            tag_key_values(fk_index, tables[fk.table], fk.column, ref_count=1)
        )
        key_values.append(
            tag_key_values(
                fk_index,
                tables[fk.target].filter(fk.condition),
                fk.target_column,
                ref_count=0,
            )
        )
    by_value = union_by_name(key_values).groupBy("number", "value")
    by_value = by_value.agg(
        F.sum("uses").alias("rows"), (F.min("uses") == 0).alias("has_target")
    )

    is_orphan = F.isnotnull("value") & ~F.col("has_target")
    metrics = by_value.groupBy("number").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(F.isnull("value"), F.col("rows"))).alias("null_rows"),
        F.sum(F.when(is_orphan, F.col("rows"))).alias("dangling_rows"),
        F.count_if(is_orphan).alias("dangling_values"),
    )
    fk_rows = [
        (fk_index, fk.table, fk.column) for fk_index, fk in enumerate(foreign_keys)
    ]
    all_foreign_keys = to_dataframe(
        metrics.sparkSession,
        fk_rows,
        "number int, table_name string, column_name string",
    )
    return all_foreign_keys.join(metrics, "number", "left").drop("number").fillna(0)


def referential_integrity_audit(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Count null and orphaned foreign keys for every relationship in the sources, across all loads."""
    return audit_foreign_keys(open_extracts(spark, extracts), FOREIGN_KEYS)
