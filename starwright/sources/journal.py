"""A journal of a table's catalog changes, stored with its data so the table can be recovered if the catalog is lost."""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import SparkSession

from starwright.schema import Field, TableSpec
from starwright.session import list_folder, write_text

FOLDER_NAME = "_journal"


@dataclass(frozen=True)
class Change:
    """An update to a catalog entry. Declaring or dropping a table supersedes all earlier changes.

    ``partitions`` maps paths such as ``kind=a`` to their new location, or to ``None`` if they are dropped.
    """

    declared: TableSpec | None = None
    dropped: bool = False
    location: str | None = None
    partitions: dict[str, str | None] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Change:
        values = json.loads(text)
        if spec := values["declared"]:
            values["declared"] = TableSpec(
                **spec | {"fields": [Field(**column) for column in spec["fields"]]}
            )
        return cls(**values)

    def then(self, later: Change) -> Change:
        """Merge this change with a later one, which takes precedence."""
        if later.declared or later.dropped:
            return later
        partitions = self.partitions | later.partitions
        if later.location:
            partitions = {path: folder for path, folder in partitions.items() if folder}
        return Change(
            self.declared,
            False,
            later.location or self.location,
            partitions,
            self.notes | later.notes,
        )


def generate_unique_name() -> str:
    """Generate a unique file or folder name that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def record_change(spark: SparkSession, table_root: str, change: Change) -> None:
    """Append a change to the journal under ``table_root``."""
    write_text(
        spark,
        f"{table_root}/{FOLDER_NAME}/{generate_unique_name()}.json",
        change.to_json(),
    )


def replay_journal(spark: SparkSession, table_root: str) -> Change:
    """Merge all journal entries, in order, into a single change."""
    folder = f"{table_root}/{FOLDER_NAME}"
    if not list_folder(spark, folder):
        return Change()
    entries = (
        spark.read.text(f"{folder}/*.json")
        .select("_metadata.file_name", "value")
        .collect()
    )
    return reduce(
        Change.then, [Change.from_json(text) for _, text in sorted(entries)], Change()
    )
