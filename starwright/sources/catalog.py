"""Warehouse layers as namespaces of external tables in the Spark catalog.

Parquet has no transactions, and an in-place overwrite deletes the old rows before the new ones
exist. Overwrites therefore always write to a new folder and commit it with ``ALTER TABLE ... SET LOCATION``.
This lets a load read the table it is replacing, and a failed load leaves the table unchanged.
This module never deletes files: see ``Table.superseded_folders``. Concurrent writers to the same
table are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import datetime
from functools import cached_property, partial
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.schema import NOW, Field, TableSpec, conform, quoted
from starwright.session import (
    run_concurrently,
    resolve_hadoop_path,
    list_folder,
    get_shared_folder,
)
from starwright.sources import journal
from starwright.sources.journal import Change

SLICE = "slice_"
"""Partition column for a table's ``slice_by`` value. SQL can filter on it; this module's readers drop it."""

_PROPERTY_PREFIX = "starwright."
_LAST_KEY = "last_key"
_UNFINISHED = "unfinished"
_DECLARATION = "declaration"
_SLICE_BY = "slice_by"


class UnregisteredDataError(RuntimeError):
    """Raised when a table's folder contains data that is not registered in the catalog."""


class Layer:
    """A catalog namespace, created if missing, whose tables are stored under ``folder``."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark = spark
        self.name = name
        file_system, path = resolve_hadoop_path(spark, folder)
        self.folder = file_system.makeQualified(path).toString()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {_to_sql_literal(self.folder)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str = "warehouse") -> Layer:
        """Create an empty, uniquely named layer in the cluster's shared folder."""
        name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        return cls(spark, name, f"{get_shared_folder(spark)}/{name}")

    def __getitem__(self, table_name: str) -> DataFrame:
        return self.spark.table(self.qualify(table_name)).drop(SLICE)

    def __contains__(self, table_name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualify(table_name))

    def refreshed(self, table_name: str) -> DataFrame:
        """Refresh and read a table, picking up rows written by other sessions or streams since the last read."""
        self.spark.catalog.refreshTable(self.qualify(table_name))
        return self[table_name]

    def qualify(self, table_name: str) -> str:
        """Return the table's qualified Spark SQL name."""
        return f"{quoted(self.name)}.{quoted(table_name)}"

    def ensure(self, spec: TableSpec) -> Table:
        """Get or create the table for ``spec``, completing any interrupted commit first.

        Raises ``UnregisteredDataError`` rather than creating an empty table over existing data. Call ``adopt`` or
        ``drop`` to resolve it.
        """
        table = Table(self, spec)
        if spec.name in self:
            table.reopen()
        elif (
            list_folder(self.spark, table.root)
            and not journal.replay_journal(self.spark, table.root).dropped
        ):
            raise UnregisteredDataError(
                f"{table.root} holds data, but the catalog has no {table.name}; adopt it or drop it"
            )
        else:
            table.declare(Change(spec, location=table.new_folder()))
        return table

    def adopt(self) -> list[str]:
        """Register the folder's unregistered tables at their last committed state and return their names."""
        unregistered = [
            name
            for name in list_folder(self.spark, self.folder)
            if name.isidentifier() and name not in self
        ]
        states = {
            name: journal.replay_journal(self.spark, f"{self.folder}/{name}")
            for name in unregistered
        }
        recoverable = {name: state for name, state in states.items() if state.declared}
        for state in recoverable.values():
            discovered = _discover_partitions(
                self.spark, state.location, _get_partition_columns(state.declared)
            )
            Table(self, state.declared).declare(
                replace(state, partitions=discovered | state.partitions)
            )
        return list(recoverable)

    def replace(self, spec: TableSpec, df: DataFrame) -> Table:
        """Create or replace a table with the schema of ``spec`` and the rows of ``df``.

        The catalog entry is dropped and recreated only if the schema changes. If the run fails between those two
        steps, ``adopt`` recovers the table.
        """
        table = Table(self, spec)
        if spec.name in self and table.note(_DECLARATION) == _build_table_ddl(spec):
            table.overwrite(df)
        else:
            table.declare(
                replace(
                    table.write(conform(df, spec.fields), _get_partition_columns(spec)),
                    declared=spec,
                )
            )
        return table

    def drop(self, table_name: str) -> None:
        """Drop a table from the catalog if it exists and mark it as dropped in the journal. Its files remain."""
        journal.record_change(
            self.spark, f"{self.folder}/{table_name}", Change(dropped=True)
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualify(table_name)}")


class Table:
    """An external Parquet table. Writes resolve columns by name and preserve the existing schema."""

    def __init__(self, layer: Layer, spec: TableSpec):
        self.spark = layer.spark
        self.spec = spec
        self.name = layer.qualify(spec.name)
        self.root = f"{layer.folder}/{spec.name}"

    def read(self, slices: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally pruning partitions to the given ``slices``."""
        df = self.spark.table(self.name)
        is_full_scan = slices is None or not self.spec.slice_by
        return (df if is_full_scan else df.filter(F.col(SLICE).isin(*slices))).drop(
            SLICE
        )

    def is_empty(self) -> bool:
        """Return whether the table has no rows. Raises if the table is unreadable."""
        return self._was_never_written() or self.read().isEmpty()

    @property
    def location(self) -> str:
        """The table location registered in the catalog."""
        return self._describe()["location"]

    @cached_property
    def partition_columns(self) -> list[str]:
        """The partition columns in the catalog. A table that predates its spec may have fewer than the spec."""
        return self._describe().get("partition_columns", [])

    @property
    def slice(self) -> Column:
        """The expression for a row's slice value. A table created without ``slice_by`` has a single slice."""
        return F.expr(self.spec.slice_by or "'all'").cast("string")

    def slices_of(self, df: DataFrame) -> list[str]:
        """Return the distinct slice values of ``df``."""
        return [value for (value,) in df.select(self.slice).distinct().collect()]

    def add_columns(self, fields: Sequence[Field]) -> list[str]:
        """Add missing columns, matched case-insensitively, and return their names. Data files are not rewritten."""
        existing_columns = {name.lower() for name in self.read().columns}
        missing = [
            column for column in fields if column.name.lower() not in existing_columns
        ]
        if missing:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(column.ddl for column in missing)})"
            )
            state = journal.replay_journal(self.spark, self.root)
            if state.declared:
                evolved_spec = replace(
                    state.declared, fields=[*state.declared.fields, *missing]
                )
                journal.record_change(
                    self.spark, self.root, replace(state, declared=evolved_spec)
                )
                self._apply(
                    Change(notes={_DECLARATION: _build_table_ddl(evolved_spec)})
                )
        return [column.name for column in missing]

    def append(self, df: DataFrame, run_time: datetime | None = None) -> None:
        """Append ``df``, filling missing columns with their declared default or null."""
        conformed_df = conform(df, self._stored_fields(), run_time)
        self._with_slice(conformed_df, self.partition_columns).write.insertInto(
            self.name
        )
        self.spark.catalog.refreshTable(self.name)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and return its new contents. ``df`` may be derived from this table."""
        self.commit(self.prepare(df))
        return self.read()

    def overwrite_partition(self, df: DataFrame, value: object) -> DataFrame:
        """Overwrite or add one partition of an unsliced table, even if ``df`` is empty, and return its contents."""
        (column,) = self.partition_columns
        fields = [field for field in self._stored_fields() if field.name != column]
        self.commit(
            Change(
                partitions={self._path(value): self.write(conform(df, fields)).location}
            )
        )
        return self.read().filter(F.col(column) == _format_partition_value(value))

    def overwrite_slices(
        self, df: DataFrame, slices: Collection[str], *partition: object
    ) -> None:
        """Overwrite only the given slices of the table, or of one ``partition``, with the matching rows of ``df``."""
        if not slices:
            return
        if self.spec.slice_by:
            slices_df = (
                conform(df, self._stored_fields())
                .filter(self.slice.isin(*slices))
                .withColumn(SLICE, self.slice)
            )
            locations = self.write(
                slices_df.hint("rebalance", SLICE), self.partition_columns
            ).partitions
            # Keep empty slices registered: if one were dropped, the next append would expose its old folder again.
            paths = [self._path(*partition, value) for value in slices]
            self.commit(
                Change(
                    partitions={
                        path: locations.get(path) or self.new_folder() for path in paths
                    }
                )
            )
        elif partition:
            self.overwrite_partition(df, *partition)
        else:
            self.overwrite(df)

    def drop_partition(self, value: object) -> None:
        """Drop a partition from the table."""
        self.commit(Change(partitions={self._path(value): None}))

    def has_partition(self, value: object) -> bool:
        """Return whether a partition with this value is registered in the catalog."""
        return bool(self.partitions(self._path(value)))

    def partitions(self, partition_filter: str = "") -> set[str]:
        """Return the paths of the registered partitions, such as ``kind=a``."""
        rows = self.spark.sql(
            f"SHOW PARTITIONS {self.name} {_build_partition_clause(partition_filter)}"
        ).collect()
        return {_normalize_partition_path(path) for (path,) in rows}

    def prepare(self, df: DataFrame) -> Change:
        """Stage a full overwrite without exposing it to readers, and return the change to commit."""
        change = self.write(conform(df, self._stored_fields()), self.partition_columns)
        existing_partitions = self.partitions() if self.partition_columns else ()
        return replace(
            change, partitions=dict.fromkeys(existing_partitions) | change.partitions
        )

    def commit(self, change: Change) -> None:
        """Apply a change to the catalog and record it in the journal.

        A multi-partition change is first saved as a table property, so ``Layer.ensure`` can resume it after a failure.
        """
        is_multi_partition = len(change.partitions) > 1
        if is_multi_partition:
            self._apply(Change(notes={_UNFINISHED: change.to_json()}))
        self._apply(change)
        journal.record_change(self.spark, self.root, change)
        if is_multi_partition:
            self._apply(Change(notes={_UNFINISHED: ""}))

    def declare(self, state: Change) -> None:
        """Create or recreate the catalog entry. It includes constant defaults, so they also apply to SQL inserts."""
        journal.record_change(self.spark, self.root, state)
        ddl = _build_table_ddl(state.declared)
        if self.spark.catalog.tableExists(self.name):
            self.spark.sql(f"DROP TABLE {self.name}")
        properties = _build_properties_clause(
            state.notes | {_DECLARATION: ddl, _SLICE_BY: state.declared.slice_by or ""}
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} {ddl} LOCATION {_to_sql_literal(state.location)} {properties}"
        )
        self._apply(Change(partitions=state.partitions))

    def reopen(self) -> None:
        """Load the ``slice_by`` expression the table was created with and complete any interrupted commit."""
        properties = self._notes()
        self.spec = replace(self.spec, slice_by=properties.get(_SLICE_BY) or None)
        if pending_json := properties.get(_UNFINISHED):
            self.commit(Change.from_json(pending_json))

    def note(self, name: str) -> str | None:
        """Return a table property, or ``None`` if it is unset."""
        return self._notes().get(name)

    def time_note(self, name: str) -> datetime | None:
        """Return a table property parsed as a timestamp, or ``None`` if it is unset."""
        value = self.note(name)
        return datetime.fromisoformat(value) if value else None

    def keep_note(self, name: str, value: object) -> None:
        """Set a table property for later loads to read."""
        self.commit(Change(notes={name: str(value)}))

    def greatest(self, column: str) -> object | None:
        """Return the maximum value of a column, or ``None`` if it has no values."""
        return (
            None
            if self._was_never_written()
            else self.read().agg(F.max(column)).first()[0]
        )

    def last_key(self) -> int:
        """Return the highest surrogate key assigned so far, or 0 if there is none.

        Raises if a data folder is missing: Spark would read it as empty, causing keys to be reused.
        """
        if self._was_never_written():
            return self.reserved_key()
        max_keys = (
            self.spark.table(self.name)
            .groupBy(*self.partition_columns)
            .max(self.spec.key[0])
            .collect()
        )
        empty_partitions = (
            self.partitions() - {self._path(*row[:-1]) for row in max_keys}
            if self.partition_columns
            else ()
        )
        for folder in self._folders_of(empty_partitions):
            self._require(folder)
        return max([self.reserved_key(), *[row[-1] or 0 for row in max_keys]])

    def reserved_key(self) -> int:
        """Return the high-water mark saved by ``reserve_keys`` without scanning the table."""
        return int(self.note(_LAST_KEY) or 0)

    def reserve_keys(self, last_key: int) -> None:
        """Save the surrogate key high-water mark before a load that may delete rows, so keys are never reused."""
        if last_key:
            self.keep_note(_LAST_KEY, last_key)

    def superseded_folders(self) -> list[str]:
        """List the folders of old table versions and failed loads, oldest first, for a retention policy to expire.

        Folders committed through another catalog are excluded. Call this only while no load is
        running: folders that are still being written are listed too.
        """
        changes = [journal.replay_journal(self.spark, self.root)]
        changes += [Change.from_json(text) for text in [self.note(_UNFINISHED)] if text]
        active = self._folders_of(
            ["", *(self.partitions() if self.partition_columns else ())]
        )
        active += [
            folder
            for change in changes
            for folder in (change.location, *change.partitions.values())
            if folder
        ]
        in_use = {
            journal.FOLDER_NAME,
            *[part for folder in active for part in folder.split("/")],
        }
        return [
            f"{self.root}/{name}"
            for name in list_folder(self.spark, self.root)
            if name not in in_use
        ]

    def new_folder(self) -> str:
        """Create an empty folder for a new table version. Folder names sort chronologically."""
        folder = f"{self.root}/{journal.generate_unique_name()}"
        file_system, path = resolve_hadoop_path(self.spark, folder)
        file_system.mkdirs(path)
        return folder

    def write(self, df: DataFrame, partition_columns: Sequence[str] = ()) -> Change:
        """Write ``df`` to a new folder without conforming it, and return a change with its location and partitions."""
        folder = f"{self.root}/{journal.generate_unique_name()}"
        self._with_slice(df, partition_columns).write.parquet(
            folder, partitionBy=list(partition_columns)
        )
        return Change(
            location=folder,
            partitions=_discover_partitions(self.spark, folder, partition_columns),
        )

    def _apply(self, change: Change) -> None:
        actions = []
        if change.partitions:
            existing = (
                self.partitions(*change.partitions)
                if len(change.partitions) == 1
                else self.partitions()
            )
            add_clauses = []
            for path, folder in change.partitions.items():
                clause = _build_partition_clause(path)
                if path in existing:
                    actions.append(
                        f"{clause} SET LOCATION {_to_sql_literal(folder)}"
                        if folder
                        else f"DROP {clause}"
                    )
                elif folder:
                    add_clauses.append(f"{clause} LOCATION {_to_sql_literal(folder)}")
            actions += [f"ADD {' '.join(add_clauses)}"] if add_clauses else []
        actions += (
            [f"SET LOCATION {_to_sql_literal(change.location)}"]
            if change.location
            else []
        )
        actions += (
            [f"SET {_build_properties_clause(change.notes)}"] if change.notes else []
        )
        for action in actions:
            self.spark.sql(f"ALTER TABLE {self.name} {action}")

    def _with_slice(self, df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
        return (
            df.withColumn(SLICE, self.slice)
            if SLICE in partition_columns and SLICE not in df.columns
            else df
        )

    def _path(self, *values: object) -> str:
        pairs = zip(self.partition_columns, values)
        return "/".join(
            f"{column}={quote(_format_partition_value(value), safe='')}"
            for column, value in pairs
        )

    def _describe(self, partition: str = "") -> dict:
        statement = f"DESCRIBE EXTENDED {self.name} {_build_partition_clause(partition)} AS JSON"
        return json.loads(self.spark.sql(statement).collect()[0][0])

    def _notes(self) -> dict[str, str]:
        properties = self._describe().get("table_properties", {})
        return {
            name.removeprefix(_PROPERTY_PREFIX): value
            for name, value in properties.items()
        }

    def _folders_of(self, partitions: Iterable[str]) -> list[str]:
        return [self._describe(path)["location"] for path in partitions]

    def _require(self, folder: str) -> None:
        file_system, path = resolve_hadoop_path(self.spark, folder)
        if not file_system.exists(path):
            raise FileNotFoundError(f"{self.name} has lost its folder {folder}")

    def _was_never_written(self) -> bool:
        """Detect a new table from catalog metadata and one file listing, saving several Spark jobs on first load."""
        folder = self.location
        self._require(folder)
        file_system, path = resolve_hadoop_path(self.spark, folder)
        return not len(file_system.listStatus(path)) and not (
            self.partition_columns and self.partitions()
        )

    def _stored_fields(self) -> list[Field]:
        defaults = {column.name.lower(): column.default for column in self.spec.fields}
        return [
            Field(name, dtype, default=defaults.get(name.lower()))
            for name, dtype in self.read().dtypes
        ]


def overwrite_together(
    spark: SparkSession, dfs_by_table: Mapping[Table, DataFrame]
) -> None:
    """Overwrite several unpartitioned tables, staging all writes before committing any.

    If a commit fails, the tables already committed are rolled back.
    """
    changes = run_concurrently(
        spark, {table: partial(table.prepare, df) for table, df in dfs_by_table.items()}
    )
    with ExitStack() as rollback:
        for table, change in changes.items():
            previous_state = Change(location=table.location)
            table.commit(change)
            rollback.callback(table.commit, previous_state)
        rollback.pop_all()


def _get_partition_columns(spec: TableSpec) -> list[str]:
    return [column for column in (spec.partition_by, spec.slice_by and SLICE) if column]


def _discover_partitions(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> dict[str, str]:
    paths = [""] if columns else []
    for _ in columns:
        paths = [
            f"{path}/{name}"
            for path in paths
            for name in list_folder(spark, folder + path)
            if "=" in name
        ]
    return {_normalize_partition_path(path[1:]): folder + path for path in paths}


def _build_table_ddl(spec: TableSpec) -> str:
    columns = [
        (
            column.ddl
            if column.default in (None, NOW)
            else f"{column.ddl} DEFAULT {column.default}"
        )
        for column in [*spec.fields, *([Field(SLICE)] if spec.slice_by else [])]
    ]
    partitioning = ", ".join(map(quoted, _get_partition_columns(spec)))
    return f"({', '.join(columns)}) USING parquet" + (
        f" PARTITIONED BY ({partitioning})" if partitioning else ""
    )


def _build_properties_clause(properties: Mapping[str, str]) -> str:
    pairs = [
        f"{_to_sql_literal(_PROPERTY_PREFIX + name)} = {_to_sql_literal(value)}"
        for name, value in properties.items()
    ]
    return f"TBLPROPERTIES ({', '.join(pairs)})"


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_partition_value(value: object) -> str:
    """Format a partition value as Spark does, without trailing zeros in fractional seconds."""
    return (
        str(value).rstrip("0")
        if isinstance(value, datetime) and value.microsecond
        else str(value)
    )


def _parse_partition_path(path: str) -> list[tuple[str, str]]:
    return [
        (column, unquote(value))
        for column, value in (part.split("=", 1) for part in path.split("/"))
    ]


def _normalize_partition_path(path: str) -> str:
    """Normalize the escaping in a partition path so that paths to the same partition compare equal."""
    return "/".join(
        f"{column}={quote(value, safe='')}"
        for column, value in _parse_partition_path(path)
    )


def _build_partition_clause(path: str) -> str:
    pairs = (
        [
            f"{quoted(column)} = {_to_sql_literal(value)}"
            for column, value in _parse_partition_path(path)
        ]
        if path
        else []
    )
    return f"PARTITION ({', '.join(pairs)})" if pairs else ""
