"""Load the staging layer, which holds only the latest extract from each source."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from starwright.model import STORE_STAGING, WEB_TABLES
from starwright.operators.constraints import count_violations
from starwright.operators.snapshots import get_load_times
from starwright.plans.extracts import Extracts, open_extracts, filter_loaded_at
from starwright.plans.reporting import Counts, to_dataframe, log, log_counts
from starwright.schema import LOAD_TIMESTAMP, TableSpec
from starwright.session import run_concurrently, materialize
from starwright.sources.catalog import Layer, overwrite_together
from starwright.sources.tables import Tables


class ExtractRefused(ValueError):
    """Raised when an extract violates staging constraints. ``findings`` maps tables to ``count_violations`` results."""

    def __init__(self, findings: Mapping[str, Row]):
        self.findings = findings
        messages = [
            f"{table}.{violation.column_name} {violation.rule} x{violation.violations}"
            for table, finding in findings.items()
            for violation in finding.violations
        ]
        super().__init__(f"extract refused: {', '.join(messages)}")


def stage_tables(
    source: Tables, staging: Layer, table_names: Iterable[str] = tuple(WEB_TABLES)
) -> dict[str, Counts]:
    """Copy source tables into staging unchanged, overwriting each table's schema and data."""

    def stage_table(name: str) -> Counts:
        rows = source[name]
        table = staging.replace(TableSpec.of(name, rows), rows)
        return log_counts(table.name, {"loaded": table.read().count()})

    return run_concurrently(
        staging.spark, {name: partial(stage_table, name) for name in table_names}
    )


def stage_validated(
    source: Tables, staging: Layer, specs: Mapping[str, TableSpec] = STORE_STAGING
) -> dict[str, Row]:
    """Validate an extract and overwrite the declared staging tables only if every row passes.

    Returns the ``count_violations`` result for each table. Any invalid row raises
    ``ExtractRefused`` and leaves all tables unchanged. The source is materialized once,
    so the rows written are exactly the rows validated.
    """
    tables = {name: staging.ensure(spec) for name, spec in specs.items()}
    source = run_concurrently(
        staging.spark, {name: partial(materialize, source[name]) for name in specs}
    )
    checks = {
        name: count_violations(source[name], spec).first for name, spec in specs.items()
    }
    findings = run_concurrently(staging.spark, checks)
    if any(finding.bad_rows for finding in findings.values()):
        raise ExtractRefused(findings)
    overwrite_together(
        staging.spark, {table: source[name] for name, table in tables.items()}
    )
    for name, table in tables.items():
        log_counts(table.name, {"loaded": findings[name].row_count})
    return findings


def stage_typed(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Validate and load each store extract into typed staging, oldest first, and return an audit log.

    The result has one row per extract and table: the extracted and invalid row counts, whether
    the extract was accepted, and the staging row count after the attempt.
    """
    tables = open_extracts(spark, extracts)
    staging = Layer.scratch(spark, "staging")
    audit_records = []
    for load_time in get_load_times(*[tables[name] for name in STORE_STAGING]):
        try:
            findings, accepted = (
                stage_validated(filter_loaded_at(tables, load_time), staging),
                True,
            )
        except ExtractRefused as error:
            log.info("%s: %s", load_time, error)
            findings, accepted = error.findings, False
        staged_counts = run_concurrently(
            spark, {name: staging[name].count for name in findings}
        )
        audit_records += [
            (
                load_time,
                name,
                finding.row_count,
                finding.bad_rows,
                accepted,
                staged_counts[name],
            )
            for name, finding in findings.items()
        ]
    schema = (
        f"{LOAD_TIMESTAMP} timestamp_ntz, table_name string, rows_extracted bigint, bad_rows bigint, "
        "accepted boolean, rows_staged bigint"
    )
    return to_dataframe(spark, audit_records, schema)
