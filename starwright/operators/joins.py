"""Join helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.schema import quoted


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with one or a few rows per key.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``, and ``where`` is an additional join condition.
    Null keys never match.

    Spark broadcasts ``lookup_df`` if its size is below the broadcast threshold. Otherwise adaptive query
    execution (AQE) splits a skewed partition across tasks, but only if neither of the join's shuffles
    is shared with an upstream or downstream aggregation, such as the deduplication of a dimension.
    Joining on ``greatest(key, key)``, which equals the key but is a different expression to the
    planner, prevents the shuffles from being shared.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_their_{key}" for key in join_keys}
    key_pairs = [(quoted(key), quoted(alias)) for key, alias in key_aliases.items()]
    keys_match = F.expr(
        " AND ".join(f"greatest({a}, {a}) = greatest({b}, {b})" for a, b in key_pairs)
    )
    condition = keys_match if where is None else keys_match & where
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def flatten_snowflake(
    base_df: DataFrame, parents: Iterable[tuple[DataFrame, str]]
) -> DataFrame:
    """Left join each parent table to ``base_df`` on its join key, which may come from an earlier parent.

    A missing parent produces nulls and never drops a row.
    """
    return reduce(lambda df, parent: lookup_join(df, *parent), parents, base_df)


def unseen(df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing_df``.

    Existing rows below the minimum incoming value of the first key column cannot match. That filter is
    pushed down to the scan, so when ids increase over time a small delta reads only the recent files.
    """
    min_key = df.agg(F.min(key_cols[0])).scalar()
    return df.join(
        existing_df.filter(F.col(key_cols[0]) >= min_key), list(key_cols), "anti"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def update_by_key(df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Update the rows that match on ``key`` with the non-key columns of ``updates_df``, including null values.

    Unmatched updates are ignored. Conflicting updates for the same key fail the job.
    """
    dtypes = dict(df.dtypes)
    update_cols = [name for name in updates_df.columns if name != key]
    if unknown_cols := [name for name in update_cols if name not in dtypes]:
        raise ValueError(f"cannot update columns that the table lacks: {unknown_cols}")
    values = F.struct(
        *[F.col(name).cast(dtypes[name]).alias(name) for name in update_cols]
    )
    conflict_error = F.raise_error(
        F.concat(F.lit(f"conflicting changes for {key} "), F.col(key).cast("string"))
    )
    validated_values = F.when(F.min(values) == F.max(values), F.max(values)).otherwise(
        conflict_error
    )
    deduplicated_df = (
        updates_df.dropna(subset=[key]).groupBy(key).agg(validated_values.alias("_new"))
    )
    new_values = F.col("_new")
    exprs = {
        name: F.when(new_values.isNotNull(), new_values[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return lookup_join(df, deduplicated_df, key).withColumns(exprs).drop("_new")
