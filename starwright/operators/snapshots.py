"""Operators for history tables that store one timestamped snapshot per load.

Deduplication uses an aggregate rather than a window. With partial aggregation, each task shuffles
at most one row per key, regardless of how many duplicates the table contains.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.labels import differing_fields
from starwright.operators.joins import union_by_name
from starwright.schema import LOAD_TIMESTAMP, quoted

BITMAP_WORDS = 1 << 19
"""Maximum number of 64-bit words that ``drop_superseded`` broadcasts, regardless of table size."""


def keep_last(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by`` and then the other columns in schema order, nulls first.

    ``columns`` selects the output columns. Columns that follow the last selected one in the sort order
    cannot affect the result, so they are not read. ``also`` adds aggregates over all rows of each key.
    """
    value_columns = [name for name in df.columns if name not in key]
    output_columns = value_columns if columns is None else list(columns)
    if not output_columns and not also:
        return df.select(*key).distinct()
    sort_columns = [
        *order_by,
        *[name for name in value_columns if name not in order_by],
    ]
    required_columns = sort_columns[
        : max((sort_columns.index(name) + 1 for name in output_columns), default=0)
    ]
    last_rows = df.groupBy(*key).agg(
        F.expr(f"max(struct({', '.join(map(quoted, required_columns))})) AS _row"),
        *also,
    )
    aggregate_columns = last_rows.columns[len(key) + 1 :]
    return last_rows.selectExpr(
        *map(quoted, key),
        *[f"_row.{quoted(name)}" for name in output_columns],
        *map(quoted, aggregate_columns),
    )


def keep_first(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order_by``, nulls last, using the other columns as tiebreakers."""
    value_columns = [name for name in df.columns if name not in key]
    sort_columns = [F.struct(F.isnull(name), name) for name in order_by]
    first_rows = df.groupBy(*key).agg(
        F.min(F.struct(*sort_columns, F.struct(*value_columns).alias("row"))).alias(
            "_first"
        )
    )
    return first_rows.select(*key, "_first.row.*")


def get_latest_per_key(
    history: DataFrame,
    key: Sequence[str],
    columns: Sequence[str] | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the most recently loaded row per key, including keys that are missing from later loads."""
    return keep_last(history, key, [LOAD_TIMESTAMP], columns, also)


def drop_superseded(
    history: DataFrame, key: str, since: Column | None = None
) -> DataFrame:
    """Prune older rows of the integer keys present in the latest load, without shuffling those rows.

    Keys missing from that load keep all their rows, so each key's latest row is always retained. Missing keys are
    broadcast as a bounded-size bitmap, 64 consecutive keys per word. Keys that collide with them keep their rows too.

    If ``since`` is given, rows at or after that timestamp are treated as the latest load, saving the scan to find it.
    Latest rows are retained for any timestamp; one that doesn't match the latest load just prunes fewer rows.
    """
    word_index = F.shiftright(key, 6)
    bit_mask = F.expr(f"shiftleft(1L, int({quoted(key)} & 63))")
    is_latest = (
        F.col(LOAD_TIMESTAMP).eqNullSafe(get_latest_load_time(history))
        if since is None
        else F.col(LOAD_TIMESTAMP) >= since
    )
    with_bits = history.withColumns(
        {"_word": word_index, "_bit": bit_mask, "_newest": is_latest}
    )
    missing_mask = (
        F.bit_or("_bit")
        .bitwiseXOR(F.bit_or(F.expr("if(_newest, _bit, 0L)")))
        .alias("_absent")
    )
    bucket = F.pmod(F.xxhash64("_word"), BITMAP_WORDS)
    words = with_bits.groupBy("_word").agg(missing_mask).filter("_absent != 0")
    bitmap = words.groupBy(bucket.alias("_place")).agg(
        F.bit_or("_absent").alias("_absent")
    )
    with_bitmap = with_bits.withColumn("_place", bucket).join(
        F.broadcast(bitmap), "_place", "left"
    )
    return with_bitmap.filter(
        "_newest OR _bit IS NULL OR (_absent & _bit) != 0"
    ).select(*map(quoted, history.columns))


def deduplicate_per_load(
    history: DataFrame, key: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per key and load, keeping the duplicate that sorts last."""
    return keep_last(history, [*key, LOAD_TIMESTAMP], columns=columns)


def get_latest_load_time(*histories: DataFrame) -> Column:
    """Return the latest load timestamp across the tables, as a scalar subquery that allows partition pruning."""
    return (
        union_by_name(history.select(LOAD_TIMESTAMP) for history in histories)
        .agg(F.max(LOAD_TIMESTAMP))
        .scalar()
    )


def get_load_times(*histories: DataFrame) -> list[datetime]:
    """Return the distinct load timestamps across the tables, oldest first: one value per loader run."""
    load_times = union_by_name(
        history.select(LOAD_TIMESTAMP) for history in histories
    ).distinct()
    return sorted(row[LOAD_TIMESTAMP] for row in load_times.collect())


def build_load_time_array(load_times: Sequence[datetime]) -> Column:
    """Build an array literal of load timestamps, so a row's load index can be looked up without a join."""
    iso_strings = (
        F.split(F.lit(",".join(load_time.isoformat() for load_time in load_times)), ",")
        if load_times
        else F.array()
    )
    return iso_strings.cast("array<timestamp_ntz>")


def compress_snapshots(history: DataFrame, load_times: Sequence[datetime]) -> DataFrame:
    """Collapse identical rows into one row per maximal run of consecutive loads (gaps and islands).

    Adds ``first_load`` and ``last_load`` (both inclusive), the run length ``loads``, and ``next_load``,
    the first load after the run. Requires one shuffle; each group collects at most one entry per load.
    """
    load_time_array = build_load_time_array(load_times)
    value_columns = [name for name in history.columns if name != LOAD_TIMESTAMP]
    load_index = (F.array_position(load_time_array, F.col(LOAD_TIMESTAMP)) - 1).cast(
        "int"
    )
    grouped = history.groupBy(*value_columns).agg(
        F.sort_array(F.collect_set(load_index)).alias("_held")
    )
    run_starts = F.filter(
        "_held", lambda load, index: ~F.get("_held", index - 1).eqNullSafe(load - 1)
    )
    run_ends = F.filter(
        "_held", lambda load, index: ~F.get("_held", index + 1).eqNullSafe(load + 1)
    )
    first_index = F.col("_first")
    last_index = F.col("_last")
    return grouped.select(
        *value_columns,
        F.inline(F.arrays_zip(run_starts, run_ends)).alias("_first", "_last"),
    ).select(
        *value_columns,
        F.get(load_time_array, first_index).alias("first_load"),
        F.get(load_time_array, last_index).alias("last_load"),
        (last_index - first_index + 1).alias("loads"),
        F.get(load_time_array, last_index + 1).alias("next_load"),
    )


def expand_snapshots(
    compressed: DataFrame, load_times: Sequence[datetime]
) -> DataFrame:
    """Restore the distinct rows of every snapshot from the output of ``compress_snapshots``."""
    loads_in_run = F.filter(
        build_load_time_array(load_times),
        lambda load_time: load_time.between(F.col("first_load"), F.col("last_load")),
    )
    return compressed.withColumn(LOAD_TIMESTAMP, F.explode(loads_in_run)).drop(
        "first_load", "last_load", "loads", "next_load"
    )


def build_change_feed(
    history: DataFrame, key: str, load_times: Sequence[datetime]
) -> DataFrame:
    """Derive the inserts, updates and deletes between consecutive full snapshots in ``load_times``.

    Inserts and updates carry the new values, and deletes carry the old ones. Updates also list their
    ``changed_columns``. A single window over each key's loads avoids a join per pair of snapshots.
    """
    value_columns = [
        name for name in history.columns if name not in (key, LOAD_TIMESTAMP)
    ]
    load_time_array = build_load_time_array(load_times)
    load_index = (
        F.array_position(load_time_array, F.col(LOAD_TIMESTAMP)).cast("int") - 1
    )
    load_window = Window.partitionBy(key).orderBy(LOAD_TIMESTAMP)
    with_adjacent_loads = deduplicate_per_load(history, [key]).withColumns(
        {
            "_load_before": F.get(load_time_array, load_index - 1),
            "_load_after": F.get(load_time_array, load_index + 1),
            "_seen_before": F.lag(LOAD_TIMESTAMP).over(load_window),
            "_seen_after": F.lead(LOAD_TIMESTAMP).over(load_window),
            "_earlier": F.lag(F.struct(*value_columns)).over(load_window),
        }
    )
    changed_columns = differing_fields(
        F.struct(*value_columns), F.col("_earlier"), value_columns
    )
    is_insert = ~F.col("_load_before").eqNullSafe(F.col("_seen_before"))
    is_update = ~is_insert & F.isnotnull("_earlier") & (changed_columns != "")
    is_delete = ~F.col("_load_after").eqNullSafe(F.col("_seen_after"))
    upsert_event = [
        F.col(LOAD_TIMESTAMP),
        F.when(is_insert, "insert").when(is_update, "update"),
        F.when(is_update, changed_columns),
    ]
    delete_event = [F.col("_load_after"), F.when(is_delete, "delete"), F.lit(None)]
    events = F.stack(F.lit(2), *upsert_event, *delete_event).alias(
        LOAD_TIMESTAMP, "change", "changed_columns"
    )
    feed = (
        with_adjacent_loads.filter(is_insert | is_update | is_delete)
        .select(key, *value_columns, events)
        .filter(F.isnotnull("change"))
    )
    return feed.select(key, LOAD_TIMESTAMP, "change", *value_columns, "changed_columns")
