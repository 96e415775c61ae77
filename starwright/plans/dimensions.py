"""Generic loaders for dimension tables. The surrogate key is the key declared in the table's spec."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import timestamp_ntz_literal
from starwright.operators.joins import union_by_name
from starwright.operators.sequences import assign_surrogate_keys
from starwright.operators.versions import (
    apply_versions,
    build_new_versions,
    upsert_loads,
)
from starwright.plans.reporting import Counts, log_counts
from starwright.schema import LOAD_TIMESTAMP
from starwright.session import written
from starwright.sources.catalog import Table

Enricher = Callable[[DataFrame], DataFrame]
"""A transform that adds untracked attributes without adding or removing rows."""


def get_active_versions(dimension: DataFrame) -> DataFrame:
    """Return the active version of each dimension member."""
    return dimension.filter(F.col("is_active") == 1)


def get_stored_attributes(
    dimension: DataFrame, key: str, columns: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Reconstruct a parent table, taking each ``key``'s ``columns`` from the row with the highest surrogate key."""
    latest_attributes = F.max_by(F.struct(*columns), surrogate_key).alias("newest")
    return dimension.groupBy(key).agg(latest_attributes).select(key, "newest.*")


def get_version_sort_order(key: str) -> list[Column | str]:
    """Return the surrogate key assignment order: by load, new members before changed ones, then by natural key."""
    return [LOAD_TIMESTAMP, F.col("change") == "changed", key]


def merge_snapshot(
    table: Table,
    snapshot: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    run_date: date,
    enrich: Enricher | None = None,
) -> Counts:
    """Merge a snapshot with one row per ``key`` into an SCD Type 2 dimension, effective on ``run_date``."""
    return merge_loads(
        table,
        snapshot.withColumn(LOAD_TIMESTAMP, timestamp_ntz_literal(run_date)),
        key,
        tracked_columns,
        enrich,
    )


def merge_loads(
    table: Table,
    incoming: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    enrich: Enricher | None = None,
) -> Counts:
    """Merge timestamped snapshots into an SCD Type 2 dimension, each effective on its load date.

    Closed and new versions are committed in one write, which is skipped if nothing changed.
    ``enrich`` is applied only to new versions, so its joins don't process unchanged members.
    """
    existing = table.read()
    is_first_load = table.is_empty()
    new_versions = build_new_versions(
        incoming,
        key,
        tracked_columns,
        None if is_first_load else get_active_versions(existing),
    )
    new_versions = enrich(new_versions) if enrich else new_versions
    new_versions = assign_surrogate_keys(
        new_versions,
        table.spec.key[0],
        get_version_sort_order(key),
        after=table.last_key(),
    )
    inserted_count, closed_count = new_versions.agg(
        F.count("*"), F.count_if(F.col("change") == "changed")
    ).first()
    if inserted_count:
        table.overwrite(
            new_versions
            if is_first_load
            else apply_versions(existing, written(new_versions), key)
        )
    return log_counts(table.name, {"inserted": inserted_count, "closed": closed_count})


def overwrite_members(table: Table, members: DataFrame, key: str) -> DataFrame:
    """Upsert ``members`` (SCD Type 1) and return the stored dimension.

    Existing members keep their surrogate keys and are retained even if absent, since facts may reference them.
    """
    surrogate_key = table.spec.key[0]
    if table.is_empty():
        return table.overwrite(
            assign_surrogate_keys(members, surrogate_key, [key], after=table.last_key())
        )
    existing = table.read()
    members = members.join(existing.select(key, surrogate_key), key, "left")
    members = assign_surrogate_keys(
        members, surrogate_key, [key], after=table.last_key()
    )
    return table.overwrite(
        union_by_name([members, existing.join(members, key, "anti")])
    )


def upsert_members(table: Table, incoming: DataFrame, key: str) -> DataFrame:
    """Upsert timestamped snapshots (SCD Type 1 with audit columns) and return the stored dimension.

    New members get surrogate keys in order of their first load, then natural key.
    """
    merged = upsert_loads(table.read(), incoming, key)
    keyed = assign_surrogate_keys(
        merged, table.spec.key[0], ["first_loaded", key], after=table.last_key()
    )
    return table.overwrite(keyed)
