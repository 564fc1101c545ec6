"""Atomic writes to plain Parquet tables.

Spark cannot overwrite a path it is reading, and a failed job must leave its tables unchanged. Each job therefore
writes to new directories, then commits them together with its progress markers in one small pointer file::

    <root>/_pointer/00000007.json
    <root>/hourly/write=<id>/part=2026-03-30/*.parquet

Files are never overwritten or deleted, so running readers see a consistent snapshot. Jobs may run concurrently,
but only one at a time may replace a given partition.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.errors import EmptyLoadError, LoadError
from skyledger.schemas import DATE, STRING, columns
from skyledger.session import configure_task_sizes, create_local_df
from skyledger.sources.folders import Folder
from skyledger.sources.pointer import (
    StateUpdate,
    StatePointer,
    WarehouseState,
    TableFiles,
)
from skyledger.sources.tables import UNPARTITIONED, Partitioning, Table

# Each task writes one file per partition. Above this partition count, a shuffle is cheaper than the small files.
_SMALL_PARTITION_COUNT = 12


@dataclasses.dataclass(frozen=True)
class StagedWrite:
    """Schema and partition directories of data that has been written but not yet committed to a table."""

    schema: StructType
    folders: dict[str, str]

    @property
    def dtypes(self) -> list[tuple[str, str]]:
        """Column names and types, in the same format as ``DataFrame.dtypes``."""
        return [(field.name, field.dataType.simpleString()) for field in self.schema]

    def split(self, partition: str) -> tuple[StagedWrite, StagedWrite]:
        """Split into two staged writes: the first excludes ``partition`` and the second contains only it."""
        other_dirs = {
            name: folder for name, folder in self.folders.items() if name != partition
        }
        matching_dirs = {
            name: folder for name, folder in self.folders.items() if name == partition
        }
        return StagedWrite(self.schema, other_dirs), StagedWrite(
            self.schema, matching_dirs
        )


class Warehouse:
    """Manages the tables under a root directory. Concurrent jobs must each use their own instance."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        configure_task_sizes(spark)
        self.spark = spark
        self.folder = Folder(spark, root)
        self._pointer = StatePointer(self.folder)
        self._base: WarehouseState | None = None
        self._changes: list[StateUpdate] = []

    def reopen(self) -> Warehouse:
        """Return a new instance for the same root, independent of any open transaction on this one."""
        return Warehouse(self.spark, self.folder.root)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Atomically commit the block's writes and progress markers. Nested blocks join the outer transaction."""
        if self._base is not None:
            yield
            return
        self._base = self._state()
        try:
            yield
            if self._changes:
                self._pointer.switch(self._changes)
        finally:
            self._base, self._changes = None, []

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._pointer.read()[0]

    def tables(self) -> list[Table]:
        """Return the stored definitions of all existing tables."""
        manifests = sorted(self._state().tables.items())
        return [
            Table(
                name,
                StructType.fromJson(manifest.schema),
                Partitioning(*manifest.partition_by),
            )
            for name, manifest in manifests
        ]

    def files(self, table: Table) -> TableFiles:
        """Return the table's manifest, or an empty one if the table does not exist."""
        return self._state().tables.get(table.name) or _empty_table_files(table)

    def as_stored(self, table: Table) -> Table:
        """Return ``table`` with its stored partitioning, or unchanged if it has no written partitions."""
        manifest = self.files(table)
        return (
            dataclasses.replace(
                table, partition_by=Partitioning(*manifest.partition_by)
            )
            if manifest.folders
            else table
        )

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created, registered over external data or written to."""
        return table.name in self._state().tables

    def partitions(self, table: Table) -> list[str]:
        """Return the sorted names of the table's written partitions."""
        return sorted(self.write_counts(table))

    def last_written(self, table: Table) -> list[str]:
        """Return the partitions that received rows in the table's most recent write."""
        return sorted(self.files(table).latest)

    def write_counts(self, table: Table) -> dict[str, int]:
        """Return the number of write directories in each written partition."""
        return {
            name: len(folders)
            for name, folders in self.files(table).folders.items()
            if folders
        }

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a progress marker that a job committed with its data, or ``default`` if it is not set."""
        return self._state().marks.get(name, default)

    def set_mark(self, name: str, value: Any) -> None:
        """Set a job's progress marker to any JSON-serializable value."""
        self._change(
            lambda state: WarehouseState(state.tables, state.marks | {name: value})
        )

    def create(self, table: Table) -> None:
        """Create the table, or truncate it if it exists."""
        self._change_files(table, lambda _: _empty_table_files(table))

    def adopt(self, table: Table, path: str) -> None:
        """Register external Parquet data as the table's initial contents. The files are never copied or modified."""
        manifest = dataclasses.replace(
            _empty_table_files(table), adopted=Folder(self.spark, path).root
        )
        self._change_files(table, lambda _: manifest)

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or only the given partitions. Return an empty DataFrame if the table does not exist."""
        manifest = self.files(table)
        selected_partitions = [
            name
            for name in manifest.folders
            if partitions is None or name in partitions
        ]
        folders = [
            folder for name in selected_partitions for folder in manifest.folders[name]
        ]
        if not manifest.adopted:
            return self._scan(table.schema, folders)
        external_df = self.spark.read.schema(table.schema).parquet(manifest.adopted)
        if partitions is not None:
            external_df = external_df.filter(
                table.in_partitions(set(partitions) - set(manifest.folders))
            )
        elif manifest.folders:
            external_df = external_df.filter(~table.in_partitions(manifest.folders))
        return (
            external_df.union(self._scan(table.schema, folders))
            if folders
            else external_df
        )

    def read_partitioned(self, table: Table) -> DataFrame:
        """Read the table with its ``part`` column, so that filters on it benefit from partition pruning."""
        manifest = self.files(table)
        data_dirs = [
            folder for folders in manifest.folders.values() for folder in folders
        ]
        table = self.as_stored(table)
        if not data_dirs:
            return self.read(table).withColumn("part", table.partition)
        schema = columns(
            table.schema,
            write=STRING,
            part=DATE if table.partition_by.grain else STRING,
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder.path(table.name)
        )
        df = reader.parquet(*map(self.folder.path, data_dirs))
        if not manifest.adopted:
            return df.drop("write")
        external_df = (
            self.spark.read.schema(table.schema)
            .parquet(manifest.adopted)
            .filter(~table.in_partitions(manifest.folders))
        )
        return df.drop("write").union(external_df.withColumn("part", table.partition))

    def read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read a subset of the data directories listed by ``files``."""
        return self._scan(table.schema, folders)

    def read_with_actions(self, table: Table) -> DataFrame:
        """Read the table with each row's ``action`` from the latest upsert, or 'kept' in unaffected partitions."""
        df = self.read(
            dataclasses.replace(table, schema=columns(table.schema, action=STRING))
        )
        is_rewritten = table.in_partitions(self.last_written(table))
        return df.withColumn(
            "action", F.when(is_rewritten, F.col("action")).otherwise("kept")
        )

    def draft(self, table: Table, df: DataFrame, partition_expr: Column) -> StagedWrite:
        """Stage ``df`` partitioned by ``partition_expr``, without a shuffle. The data is not yet visible to readers.

        ``replace`` can commit all or part of a staged write to any table, so one pass can populate several tables.
        """
        return StagedWrite(
            df.schema, self._write_parts(table, df.withColumn("part", partition_expr))
        )

    def replace(
        self,
        table: Table,
        data: DataFrame | StagedWrite,
        partitions: Collection[str] | None = None,
        *,
        allow_empty: bool = True,
        clustered: bool = False,
    ) -> DataFrame:
        """Overwrite the table, or only the given partitions, and return ``data`` as read back from disk.

        Columns outside the table schema are also written, for the caller's reporting; ``read`` omits them.
        Set ``clustered`` to skip the shuffle when each task's rows already span only a few partitions.
        """
        with self.transaction():
            partition_dirs = self._write(table, data, partitions, clustered)
            if not partition_dirs and not allow_empty:
                raise EmptyLoadError(
                    f"No rows for table {table.name}; it keeps its old rows."
                )
            if partitions is None:
                self._change_files(
                    table, lambda _: _empty_table_files(table).extended(partition_dirs)
                )
            else:
                replaced = set(partitions)
                self._change_files(
                    table,
                    lambda manifest: manifest.emptied(replaced).extended(
                        partition_dirs
                    ),
                )
        extra_cols = {
            field.name: field.dataType
            for field in data.schema
            if field.name not in table.schema.names
        }
        return self._scan(columns(table.schema, **extra_cols), partition_dirs.values())

    def append(self, table: Table, df: DataFrame, partitions: Collection[str]) -> None:
        """Append rows to the given partitions without reading or rewriting existing data."""
        with self.transaction():
            if self.files(table).adopted:
                raise LoadError(
                    f"Table {table.name} still reads adopted files; replace it before appending to it."
                )
            partition_dirs = self._write(table, df, partitions, clustered=False)
            self._change_files(
                table, lambda manifest: manifest.extended(partition_dirs)
            )

    def upsert(
        self,
        table: Table,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Overwrite the affected partitions with ``merge_fn(existing_df, incoming_df)`` and return their rows.

        Pass ``partitions`` if they are already known, to avoid an extra scan of ``incoming_df``.
        """
        if partitions is None:
            partitions = table.partitions_of(incoming_df)
        with self.transaction():
            return self.replace(
                table, merge_fn(self.read(table, partitions), incoming_df), partitions
            )

    def _state(self) -> WarehouseState:
        return (
            self._pointer.read()[1]
            if self._base is None
            else self._base.updated(self._changes)
        )

    def _change(self, update: StateUpdate) -> None:
        with self.transaction():
            self._changes.append(update)

    def _change_files(
        self, table: Table, update_manifest: Callable[[TableFiles], TableFiles]
    ) -> None:
        def update_state(state: WarehouseState) -> WarehouseState:
            manifest = update_manifest(
                state.tables.get(table.name) or _empty_table_files(table)
            )
            manifest = dataclasses.replace(
                manifest, partition_by=list(table.partition_by)
            )
            return WarehouseState(state.tables | {table.name: manifest}, state.marks)

        self._change(update_state)

    def _write(
        self,
        table: Table,
        data: DataFrame | StagedWrite,
        partitions: Collection[str] | None,
        clustered: bool,
    ) -> dict[str, str]:
        """Stage the data without committing it and return the directory of each written partition."""
        table.check_columns(data)
        if (
            partitions is not None
            and (stored_spec := self.as_stored(table).partition_by)
            != table.partition_by
        ):
            raise LoadError(
                f"Table {table.name} is partitioned by {stored_spec}; replace it as a whole."
            )
        if isinstance(data, StagedWrite):
            partition_dirs = {
                name: self._claim(table, folder)
                for name, folder in data.folders.items()
            }
        else:
            data = data.withColumn("part", table.partition)
            has_few_partitions = table.partition_by == UNPARTITIONED or (
                partitions is not None and len(partitions) <= _SMALL_PARTITION_COUNT
            )
            partition_dirs = self._write_parts(
                table,
                (
                    data
                    if has_few_partitions or clustered
                    else data.hint("rebalance", "part")
                ),
            )
        if partitions is not None and (
            unexpected_partitions := sorted(set(partition_dirs) - set(partitions))
        ):
            raise LoadError(
                f"Rows for table {table.name} fall outside the given partitions: {unexpected_partitions}."
            )
        return partition_dirs

    def _write_parts(self, table: Table, df: DataFrame) -> dict[str, str]:
        write_dir = f"{table.name}/write={uuid.uuid4().hex}"
        # Default to zstd: history tables consist mostly of hex IDs, which Snappy (Spark's default) cannot compress.
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        try:
            df.write.partitionBy("part").parquet(
                self.folder.path(write_dir), compression=codec
            )
        except (PySparkException, Py4JJavaError) as error:
            raise LoadError(
                f"Writing table {table.name} failed; it keeps its old rows."
            ) from error
        return self._partitions_in(write_dir)

    def _claim(self, table: Table, folder: str) -> str:
        """Move a staged directory under the table's directory, unless it is already there."""
        target_dir = f"{table.name}/{folder.partition('/')[2]}"
        if target_dir != folder:
            try:
                self.folder.publish(folder, target_dir)
            except (OSError, Py4JJavaError) as error:
                raise LoadError(
                    f"Writing table {table.name} failed; it keeps its old rows."
                ) from error
        return target_dir

    def _partitions_in(self, write_dir: str) -> dict[str, str]:
        names = [
            name for name in self.folder.names(write_dir) if name.startswith("part=")
        ]
        return {name.removeprefix("part="): f"{write_dir}/{name}" for name in names}

    def _scan(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self.folder.path, folders))


def _empty_table_files(table: Table) -> TableFiles:
    return TableFiles(table.schema.jsonValue(), list(table.partition_by))
