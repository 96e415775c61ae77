"""Slowly changing dimension (SCD) operators.

``incoming`` must have one row per key and load timestamp. It may contain any number of loads, which
are processed in a single pass with the same result as merging them sequentially. Windows are
partitioned by key, so their size depends on the number of loads rather than the table size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starwright.operators.joins import union_by_name
from starwright.schema import LOAD_TIMESTAMP, Field

OPEN_END_DATE = date(2099, 12, 31)
"""Sentinel end date for active versions."""

AUDIT_FIELDS = [
    Field("first_loaded", "timestamp_ntz"),
    Field("revisions", "int"),
    Field("last_changed", "timestamp_ntz"),
]


def window_by_load(key: str) -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by ascending load timestamp."""
    return Window.partitionBy(key).orderBy(LOAD_TIMESTAMP)


def compare_to_current(
    incoming: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    current: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous``: the tracked values from the key's prior load, falling back to ``current``; null for new keys."""
    tracked_values = F.struct(*tracked_columns)
    previous_values = F.lag(tracked_values).over(window_by_load(key))
    if current is None:
        return incoming.withColumn("previous", previous_values)
    joined = incoming.join(
        current.select(key, tracked_values.alias("previous")), key, "left"
    )
    return joined.withColumn("previous", F.coalesce(previous_values, "previous"))


def classify_changes(compared: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
    """Add ``change`` (``new``, ``changed`` or ``unchanged``) using a null-safe comparison."""
    is_unchanged = F.struct(*tracked_columns).eqNullSafe(F.col("previous"))
    change_type = (
        F.when(F.isnull("previous"), "new")
        .when(is_unchanged, "unchanged")
        .otherwise("changed")
    )
    return compared.withColumn("change", change_type)


def filter_changed_rows(
    incoming: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    current: DataFrame | None = None,
) -> DataFrame:
    """Return rows with a new key or changed tracked values, adding ``previous`` and ``change``."""
    classified = classify_changes(
        compare_to_current(incoming, key, tracked_columns, current), tracked_columns
    )
    return classified.filter(F.col("change") != "unchanged")


def compute_validity_periods(
    incoming: DataFrame, key: str, tracked_columns: Sequence[str], prefix: str
) -> DataFrame:
    """Return each version of a key, valid from the load that added it (``<prefix>_from``) until the next change.

    ``<prefix>_until`` is exclusive, and null for the latest version.
    """
    return filter_changed_rows(incoming, key, tracked_columns).select(
        key,
        *tracked_columns,
        F.col(LOAD_TIMESTAMP).alias(f"{prefix}_from"),
        F.lead(LOAD_TIMESTAMP).over(window_by_load(key)).alias(f"{prefix}_until"),
    )


def build_new_versions(
    incoming: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    active_versions: DataFrame | None = None,
) -> DataFrame:
    """Build new SCD Type 2 versions by comparing ``incoming`` with ``active_versions``.

    A version is valid on [``start_date``, ``end_date``), which is empty if it was superseded on its
    first day. ``version_no`` numbers the versions created by this call for each key. Changes to
    untracked columns and keys missing from a load do not create versions.
    """
    start_date = F.col(LOAD_TIMESTAMP).cast("date")
    next_start_date = F.lead(start_date).over(window_by_load(key))
    return filter_changed_rows(
        incoming, key, tracked_columns, active_versions
    ).withColumns(
        {
            "version_no": F.row_number().over(window_by_load(key)),
            "start_date": start_date,
            "end_date": F.coalesce(next_start_date, F.lit(OPEN_END_DATE)),
            "is_active": next_start_date.isNull().cast("int"),
        }
    )


def apply_versions(
    dimension: DataFrame, new_versions: DataFrame, key: str
) -> DataFrame:
    """Return the full SCD Type 2 ``dimension`` with superseded versions closed and ``new_versions`` appended.

    The job fails if a version's end date would precede its start date.
    """
    close_dates = new_versions.groupBy(key).agg(F.min("start_date").alias("_closed_on"))
    close_date = F.col("_closed_on")
    should_close = (F.col("is_active") == 1) & close_date.isNotNull()
    backdated_error = F.raise_error(
        F.concat(F.lit(f"change predates the active version of {key} "), F.col(key))
    )
    end_date = F.when(close_date < F.col("start_date"), backdated_error).otherwise(
        close_date
    )
    existing_versions = dimension.join(close_dates, key, "left").withColumns(
        {
            "end_date": F.when(should_close, end_date).otherwise(F.col("end_date")),
            "is_active": F.when(should_close, 0).otherwise(F.col("is_active")),
        }
    )
    return union_by_name([existing_versions, new_versions]).select(*dimension.columns)


def upsert_loads(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Upsert each key's latest values into ``existing`` (SCD Type 1) and return the full result.

    ``existing`` has the columns of ``incoming`` except the load timestamp, plus ``AUDIT_FIELDS``: the
    insert time, number of updates and last change time. Any other columns, such as a surrogate key,
    are preserved, and are null for new keys. Loads at or before a key's last change are skipped,
    which makes the upsert idempotent.
    """
    value_columns = [
        name for name in incoming.columns if name not in (key, LOAD_TIMESTAMP)
    ]
    audit_columns = [field.name for field in AUDIT_FIELDS]
    passthrough_columns = [
        name
        for name in existing.columns
        if name not in (key, *value_columns, *audit_columns)
    ]

    history = union_by_name(
        [existing.withColumn(LOAD_TIMESTAMP, F.col("last_changed")), incoming]
    )
    history = history.withColumn(
        "_applied", F.max("last_changed").over(Window.partitionBy(key))
    )
    is_existing = F.col("last_changed").isNotNull()
    history = history.filter(
        is_existing | F.isnull("_applied") | (F.col(LOAD_TIMESTAMP) > F.col("_applied"))
    )

    revisions = F.coalesce("revisions", (F.col("change") == "changed").cast("int"))
    merged = (
        filter_changed_rows(history, key, value_columns)
        .groupBy(key)
        .agg(
            F.max_by(F.struct(*value_columns), LOAD_TIMESTAMP).alias("_values"),
            F.min(F.coalesce("first_loaded", LOAD_TIMESTAMP)).alias("first_loaded"),
            F.sum(revisions).cast("int").alias("revisions"),
            F.max(LOAD_TIMESTAMP).alias("last_changed"),
            *[F.max(name).alias(name) for name in passthrough_columns],
        )
    )
    return merged.select("*", "_values.*").select(*existing.columns)
