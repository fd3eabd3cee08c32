"""Versioned Parquet tables with snapshot isolation for concurrent readers.

Spark cannot update a Parquet table in place, and a failed overwrite destroys the table. Each job
therefore writes to a new folder and then publishes a small manifest listing the folders that make
up the new version::

    <root>/charts.parquet               initial data, from before any job ran
    <root>/charts/load=<id>/            plain, immutable Parquet files
    <root>/charts/_versions/1.json      manifest for version 1

Readers use the latest version, so they never see an incomplete or failed load. Files are never
overwritten or deleted, and the initial files are assumed to be immutable too.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlens.operators.totals import union_tables
from lendlens.sources.files import Folder, stored_bytes
from lendlens.sources.scratch import create_scratch_folder
from lendlens.tables import FACT_COLUMNS, FACT_TABLES, Table

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Transform = Callable[[DataFrame], DataFrame]


class ConcurrentModificationError(RuntimeError):
    """Raised when another job modified the table first. Nothing was published; it is safe to retry."""


class Facts(NamedTuple):
    """The two fact tables: closed periods and the latest year-to-date load."""

    history: DataFrame
    current: DataFrame


@dataclass(frozen=True)
class Version:
    """A published snapshot of a table. Version 0 represents its initial data."""

    number: int = 0
    columns: dict | None = None
    folders: list[str] = field(default_factory=list)
    keeps_initial: bool = False
    replaced_partitions: list[str] = field(default_factory=list)
    tag: str | None = None

    def extended(
        self,
        schema: StructType,
        new_folders: list[str],
        replaced: set[str],
        tag: str | None,
    ) -> Version:
        """Return the next version, dropping the `replaced` partitions and adding `new_folders`."""
        retained = [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) not in replaced
        ]
        excluded = (
            sorted(replaced.union(self.replaced_partitions))
            if self.keeps_initial
            else []
        )
        return Version(
            self.number + 1,
            schema.jsonValue(),
            retained + new_folders,
            self.keeps_initial,
            excluded,
            tag,
        )

    def only(self, folders: Sequence[str]) -> Version:
        """Return this version restricted to `folders`, so reads avoid listing the other folders."""
        return Version(self.number, self.columns, list(folders))

    def folders_of(self, partitions: Collection) -> list[str]:
        """Return the folders that jobs have written for these partition values, oldest first."""
        partition_names = set(map(_partition_name, partitions))
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partition_names
        ]


def read_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read Parquet files with an explicit schema to avoid reading footers for schema inference."""
    return _select_columns(spark.read.schema(schema).parquet(location), schema.names)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that Catalyst prunes from any plan that uses it."""
    return spark.range(1).filter(F.lit(False)).to(schema.toNullable())


class Warehouse:
    """The versioned tables under `root`. Unmodified tables are read from `parent`, if given."""

    def __init__(self, spark: SparkSession, root: str, parent: Warehouse | None = None):
        self.spark = spark
        self.root = Folder(spark, str(root))
        self.parent = parent

    def sandbox(self) -> Warehouse:
        """Create a temporary warehouse that inherits these tables without modifying them."""
        return Warehouse(self.spark, create_scratch_folder(self.spark), parent=self)

    def facts(self) -> Facts:
        """Read both fact tables, excluding any metadata columns added by jobs."""
        return Facts(
            *(_select_columns(self.read(table), FACT_COLUMNS) for table in FACT_TABLES)
        )

    def all_facts(self) -> DataFrame:
        """Return the union of both fact tables."""
        return union_tables(self.facts())

    def read(self, table: Table, version: Version | None = None) -> DataFrame:
        """Read a snapshot of the table, by default the latest. Later writes do not affect it."""
        version = version or self.version(table)
        scans = self.scans(table, version)
        return (
            union_tables(scans)
            if scans
            else empty_dataframe(self.spark, self._columns(table, version))
        )

    def read_or_empty(self, table: Table, like: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with `like`'s schema if no job has written it."""
        return (
            self.read(table)
            if self.version(table).number
            else empty_dataframe(self.spark, like.schema)
        )

    def scans(self, table: Table, version: Version | None = None) -> list[DataFrame]:
        """Return the file scans that make up the table. Each exposes Spark's `_metadata` column."""
        version = version or self.version(table)
        scans = self._initial_scans(table, version) if version.keeps_initial else []
        if version.folders:
            schema = self._columns(table, version)
            reader = self.spark.read.schema(schema).option(
                "basePath", self.root.path(table.name)
            )
            paths = [self.root.path(folder) for folder in version.folders]
            scans.append(_select_columns(reader.parquet(*paths), schema.names))
        return scans

    def version(self, table: Table) -> Version:
        """Return the table's latest version."""
        number = _count_existing(lambda n: self.root.exists(_version_file(table, n)))
        if number:
            return Version(
                **json.loads(self.root.read_text(_version_file(table, number)))
            )
        return Version(keeps_initial=table.schema is not None)

    def partitions(self, table: Table) -> list[str]:
        """List the partition values written by jobs as sorted strings, without scanning any data."""
        return sorted(set(map(_parse_partition_value, self.version(table).folders)))

    def replace(
        self,
        table: Table,
        df: DataFrame,
        *,
        after: Version | None = None,
        check: Callable[[DataFrame], None] | None = None,
        tag: str | None = None,
    ) -> None:
        """Replace the entire table with `df`.

        Raises `ConcurrentModificationError` if `after` is no longer the latest version.
        `check` validates the written data before it is published, and may raise to reject it.
        `tag` is stored with the new version, for example to record the source batch.
        """
        after = after or self.version(table)
        folders = self.write_load(table, df)
        version = Version(after.number + 1, df.schema.jsonValue(), folders, tag=tag)
        if check:
            check(self.read(table, version))
        self._publish(table, version)

    def update(
        self, table: Table, transform: Transform, like: DataFrame | None = None
    ) -> None:
        """Replace the table with the result of `transform`, retrying on concurrent modification.

        If `like` is given, a table that no job has written yet starts empty with its schema.
        """
        while True:
            version = self.version(table)
            existing = (
                self.read(table, version)
                if like is None
                else self.read_or_empty(table, like)
            )
            with suppress(ConcurrentModificationError):
                return self.replace(table, transform(existing), after=version)

    def append(self, table: Table, df: DataFrame, *, tag: str | None = None) -> None:
        """Append `df` to the table."""
        after = self.version(table)
        df = _conform_to_schema(df, table, after)
        self._publish(
            table, after.extended(df.schema, self.write_load(table, df), set(), tag)
        )

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        emptied: Collection = (),
        *,
        after: Version | None = None,
        tag: str | None = None,
    ) -> None:
        """Replace the partitions present in `df` or listed in `emptied`, without rewriting others."""
        after = after or self.version(table)
        df = _conform_to_schema(df, table, after)
        new_folders = self.write_load(table, df)
        replaced = {
            *map(_partition_name, emptied),
            *map(_parse_partition_value, new_folders),
        }
        self._publish(table, after.extended(df.schema, new_folders, replaced, tag))

    def rewrite(
        self, table: Table, after: Version, folders: Sequence[str], transform: Transform
    ) -> None:
        """Rewrite `folders` by applying `transform` to their rows. `after` must be the latest version."""
        new_folders = self.write_load(
            table, transform(self.read(table, after.only(folders)))
        )
        retained = [folder for folder in after.folders if folder not in folders]
        self._publish(
            table,
            replace(after, number=after.number + 1, folders=retained + new_folders),
        )

    def derived(self, table: Table, source: Table, transform: Transform) -> DataFrame:
        """Return `transform(source)`, materialized as `table` and refreshed only if `source` changed."""
        version_numbers = self._version_numbers(source)
        source_df = self.read(source)
        tag = f"{source.name} version {version_numbers} of {stored_bytes(source_df)} bytes"
        if self.version(table).tag != tag:
            self.replace(table, transform(source_df), tag=tag)
        return self.read(table)

    def write_load(self, table: Table, df: DataFrame) -> list[str]:
        """Stage `df` as a new, unpublished load and return the folders written."""
        load = f"{table.name}/load=x{uuid4().hex}"
        partition_cols = (
            [table.partition_by, *table.subfolders] if table.partition_by else None
        )
        df.write.parquet(self.root.path(load), partitionBy=partition_cols)
        return (
            self.root.glob(f"{load}/{table.partition_by}=*")
            if table.partition_by
            else [load]
        )

    def unused_loads(self) -> list[str]:
        """List loads not referenced by any table's latest version: superseded, failed or in progress."""
        loads = self.root.glob("*/load=*")
        tables = {Table(load.split("/")[0]) for load in loads}
        folders = [folder for table in tables for folder in self.version(table).folders]
        referenced_loads = {"/".join(folder.split("/")[:2]) for folder in folders}
        return [self.root.path(load) for load in loads if load not in referenced_loads]

    def _version_numbers(self, table: Table) -> list[int]:
        inherited = self.parent._version_numbers(table) if self.parent else []
        return [*inherited, self.version(table).number]

    def _columns(self, table: Table, version: Version) -> StructType:
        if not version.number and table.schema is None:
            raise LookupError(
                f"no job has written {table.name} in {self.root.location}"
            )
        return StructType.fromJson(version.columns) if version.number else table.schema

    def _initial_scans(self, table: Table, version: Version) -> list[DataFrame]:
        if self.parent:
            scans = self.parent.scans(table)
        else:
            scans = [
                read_parquet(
                    self.spark, self.root.path(f"{table.name}.parquet"), table.schema
                )
            ]
        if version.replaced_partitions:
            value = F.coalesce(
                F.col(table.partition_by).cast("string"), F.lit(_NULL_PARTITION)
            )
            scans = [
                scan.filter(~value.isin(version.replaced_partitions)) for scan in scans
            ]
        return (
            [_select_columns(scan, table.schema.names) for scan in scans]
            if version.number
            else scans
        )

    def _publish(self, table: Table, version: Version) -> None:
        try:
            self.root.create(
                _version_file(table, version.number), json.dumps(asdict(version))
            )
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"{table.name} was changed by another job"
            ) from error


def _select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in the given order, since file scans put partition columns last."""
    return df if df.columns == list(columns) else df.selectExpr(*columns)


def _version_file(table: Table, number: int) -> str:
    return f"{table.name}/_versions/{number}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _partition_name(value: object) -> str:
    return _NULL_PARTITION if value is None else str(value)


def _conform_to_schema(df: DataFrame, table: Table, version: Version) -> DataFrame:
    """Conform `df` to the table's schema, so new and existing files can be read together."""
    schema = StructType.fromJson(version.columns) if version.number else table.schema
    return df.to(schema.toNullable()) if schema else df


def _count_existing(exists: Callable[[int], bool]) -> int:
    """Return the last of a gapless sequence 1, 2, 3, ... (0 if empty), probing instead of listing."""
    last_found, step = 0, 1
    while step:
        if exists(last_found + step):
            last_found, step = last_found + step, step * 2
        else:
            step //= 2
    return last_found
