"""Row count logging and reporting helpers for loads."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger("starwright")

Counts = Counter[str]
"""Row counts by outcome, such as ``loaded`` or ``unknown_track``. Missing outcomes default to 0."""


def log_counts(table_name: str, counts: Mapping[str, int]) -> Counts:
    """Log a load's row counts for a table and return them as a ``Counter``."""
    log.info(
        "%s: %s",
        table_name,
        ", ".join(f"{outcome}={count}" for outcome, count in counts.items())
        or "no rows",
    )
    return Counter(counts)


def to_dataframe(
    spark: SparkSession, records: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small report DataFrame. Arrow transfers the records to the JVM without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    values = {
        name: [record[position] for record in records]
        for position, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(values), struct_type)
