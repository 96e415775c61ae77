"""Row validation against declared constraints, with valid rows staged and invalid rows quarantined."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.labels import matching_labels
from starwright.functions.timestamps import parse_timestamp, render_timestamp
from starwright.model import (
    DIM_CUSTOMER,
    DIM_PLAYLIST,
    DIM_TRACK,
    FACT_SALES,
    STORE,
    STORE_STAGING,
    WEB,
)
from starwright.operators.constraints import (
    DUPLICATE_KEY,
    VALUE_RULES,
    count_violations,
    flag_violations,
)
from starwright.operators.joins import lookup_join, union_by_name
from starwright.plans.extracts import Extracts, latest, get_natural_key, open_extracts
from starwright.schema import LOAD_TIMESTAMP, TableSpec
from starwright.sources.catalog import Layer, overwrite_together
from starwright.sources.tables import Tables

# The target warehouse table for each source table's string columns, and the source names of renamed columns.
_TEXT_TARGETS = {
    "artist": DIM_TRACK,
    "album": DIM_TRACK,
    "track": DIM_TRACK,
    "playlist": DIM_PLAYLIST,
    "web_customer": DIM_CUSTOMER,
    WEB.invoices: FACT_SALES,
}
_SOURCE_NAMES = {"address_line": "address"}


def check_constraints(
    spark: SparkSession,
    extracts: Extracts,
    specs: Mapping[str, TableSpec] = STORE_STAGING,
) -> DataFrame:
    """Count the rows per extract that violate each declared key, not-null, length and range constraint."""
    tables = open_extracts(spark, extracts)
    violation_counts = union_by_name(
        count_violations(tables[name], spec, [LOAD_TIMESTAMP]).withColumn(
            "table_name", F.lit(name)
        )
        for name, spec in specs.items()
    )
    return violation_counts.select("table_name", LOAD_TIMESTAMP, F.inline("violations"))


def validate_store_rows(extracts: Tables) -> dict[str, DataFrame]:
    """Return both store tables with a ``reasons`` column listing each row's violated staging rules alphabetically.

    A line is also flagged ``no_invoice`` unless the same extract contains a valid row for its invoice.
    """
    rules = [DUPLICATE_KEY, *VALUE_RULES]

    def add_reasons(df: DataFrame, rule_names: list[str]) -> DataFrame:
        reasons = matching_labels({name: F.col(name) for name in sorted(rule_names)})
        return df.withColumn("reasons", reasons).drop(*rule_names)

    flagged = {
        name: flag_violations(extracts[name], spec, [LOAD_TIMESTAMP])
        for name, spec in STORE_STAGING.items()
    }
    invoices = add_reasons(flagged[STORE.invoices], rules)
    valid_invoices = invoices.filter(F.col("reasons") == "").select(
        "invoice_id", LOAD_TIMESTAMP, F.lit(False).alias("no_invoice")
    )
    lines = lookup_join(
        flagged[STORE.lines], valid_invoices, ["invoice_id", LOAD_TIMESTAMP]
    ).fillna(True, ["no_invoice"])
    return {
        STORE.invoices: invoices,
        STORE.lines: add_reasons(lines, [*rules, "no_invoice"]),
    }


def stage_with_quarantine(extracts: Tables, staging: Layer, quarantine: Layer) -> None:
    """Stage the valid rows of any number of store extracts, and quarantine invalid rows in full with their reasons."""
    outputs = {}
    for name, df in validate_store_rows(extracts).items():
        outputs[staging.ensure(STORE_STAGING[name].stamped())] = df.filter(
            F.col("reasons") == ""
        )
        outputs[quarantine.ensure(TableSpec.of(name, df))] = df.filter(
            F.col("reasons") != ""
        )
    overwrite_together(staging.spark, outputs)


def quarantine_store_rows(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Stage the store's valid rows instead of rejecting entire extracts, and list the quarantined rows."""
    quarantine = Layer.scratch(spark, "quarantine")
    stage_with_quarantine(
        open_extracts(spark, extracts), Layer.scratch(spark, "staging"), quarantine
    )
    return union_by_name(
        quarantine[name].select(
            F.lit(name).alias("table_name"),
            LOAD_TIMESTAMP,
            F.col(spec.key[0]).alias("row_id"),
            "reasons",
        )
        for name, spec in STORE_STAGING.items()
    )


def check_warehouse_widths(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """List the values in the latest web rows that exceed the width of their target warehouse column."""
    tables = open_extracts(spark, extracts)

    def find_width_violations(name: str, target: TableSpec) -> DataFrame:
        widths = {
            _SOURCE_NAMES.get(column.name, column.name): column.width
            for column in target.fields
        }
        columns_to_check = [
            column for column in tables[name].columns if widths.get(column)
        ]
        length_structs = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(widths[column]).alias("allowed"),
                F.length(column).alias("actual"),
            )
            for column in columns_to_check
        ]
        id_columns = [
            F.lit(name).alias("table_name"),
            F.col(get_natural_key(name)[0]).alias("row_id"),
        ]
        lengths = latest(tables, name, columns_to_check).select(
            *id_columns, F.inline(F.array(length_structs))
        )
        return lengths.filter(F.col("actual") > F.col("allowed"))

    return union_by_name(
        find_width_violations(name, target) for name, target in _TEXT_TARGETS.items()
    )


def normalize_timestamps(
    spark: SparkSession, extracts: Extracts, strict: bool = False
) -> DataFrame:
    """Parse customer sign-up timestamps, which legacy systems wrote in several formats.

    ``status`` is ``ok``, ``missing`` or ``invalid``. If ``strict`` is true, an invalid value fails the job instead.
    """
    customers = open_extracts(spark, extracts)["web_customer"].select(
        "customer_id", LOAD_TIMESTAMP, "signed_up"
    )
    status = (
        F.when(F.isnull("signed_up"), "missing")
        .when(F.isnull("parsed"), "invalid")
        .otherwise("ok")
    )
    parsed = customers.withColumn("parsed", parse_timestamp(F.col("signed_up"), strict))
    return parsed.withColumns(
        {"rendered": render_timestamp(F.col("parsed")), "status": status}
    )
