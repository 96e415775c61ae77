"""Expressions that list the conditions a row meets as comma-separated labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Concatenate the labels whose condition is true, in the given order. Return an empty string if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )


def differing_fields(left: Column, right: Column, fields: Sequence[str]) -> Column:
    """Concatenate the names of the fields that differ between two structs, using null-safe equality."""
    return matching_labels(
        {name: ~left[name].eqNullSafe(right[name]) for name in fields}
    )
