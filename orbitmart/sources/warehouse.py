"""Named Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist, and is not atomic
across tables. Instead, every write goes to a new directory, and a small versioned manifest lists
the directories of each table. Changes become visible to readers only when the manifest is
committed, so a job that fails before then leaves the tables unchanged and can safely be rerun.
"""

import json
import threading
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakValueDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orbitmart.operators.rows import conform_to_schema
from orbitmart.session import configure, new_scratch_path
from orbitmart.sources.folders import Folder, SubfolderAllocator

_MANIFEST_FOLDER = "_manifests"
# Hive-style naming lets Spark read partitioned directories from several loads as one table.
_LOAD_FOLDER_PREFIX = "load=v"
_WRITE_LOCKS: WeakValueDictionary = WeakValueDictionary()


class MissingTableError(LookupError):
    """Raised when a table does not exist in the warehouse."""


class Snapshot:
    """A point-in-time view of the warehouse's tables."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict):
        self.spark = spark
        self._folder = folder
        self._tables = dict(manifest["tables"])
        self._scans: dict[tuple, DataFrame] = {}
        # Per-stream progress, committed atomically with the stream's changes.
        self.streams = dict(manifest["streams"])

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def read(self, table: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally pruning to the given partitions before listing any files."""
        paths = self._entry(table)["paths"]
        if partitions is not None:
            paths = [
                path for path in paths if _parse_partition_value(path) in partitions
            ]
        return self._scan(table, paths)

    def folders(self, table: str) -> list[str]:
        """Return the directories that contain a table's data files."""
        return [self._locate(path) for path in self._entry(table)["paths"]]

    def properties(self, table: str) -> dict:
        """Return the table properties set by the job that wrote it."""
        return self._entry(table)["properties"]

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise MissingTableError(
                f"There is no table {table} in {self._folder.location}."
            )
        return self._tables[table]

    def _scan(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Return a memoized scan. Directories are immutable, so each set is listed only once."""
        cache_key = (json.dumps(self._tables[table]["schema"]), *paths)
        if cache_key not in self._scans:
            self._scans[cache_key] = self._list(table, paths)
        return self._scans[cache_key]

    def _list(self, table: str, paths: Sequence[str]) -> DataFrame:
        entry = self._tables[table]
        schema = StructType.fromJson(entry["schema"])
        reader = self.spark.read.schema(schema)
        if not (entry["partition_by"] and paths):
            return reader.parquet(*map(self._locate, paths))
        reader = reader.option("basePath", self._locate(table))
        return reader.parquet(*map(self._locate, paths)).select(schema.names)

    def _locate(self, path: str) -> str:
        return path if ":" in path else f"{self._folder.location}/{path}"


class Load(Snapshot):
    """A write transaction that commits atomically. Reads include its own uncommitted changes.

    Threads may share a load as long as they write to different tables.
    """

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict):
        super().__init__(spark, folder, manifest)
        self._written = SubfolderAllocator(folder)

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or replace a table and read it back. Partition values must be non-null integers."""
        paths = self._write(table, df, partition_by)
        return self._define(table, df.schema, paths, partition_by)

    def declare(self, table: str, schema: StructType) -> DataFrame:
        """Create an empty table with the given schema, replacing any existing table."""
        return self._define(table, schema, [], None)

    def adopt(self, table: str, path: str, schema: StructType) -> DataFrame:
        """Register existing Parquet files as a table. The files are never copied or modified."""
        return self._define(table, schema, [Folder(self.spark, path).location], None)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        replacing: Collection[int] = (),
        add_columns: bool = False,
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the appended rows as stored.

        Partitions listed in ``replacing`` are overwritten. Columns are matched by name and cast to
        the table's types; missing columns are filled with nulls. Unknown columns raise an error
        unless ``add_columns`` enables schema evolution, which leaves them null in existing rows.
        """
        if table not in self:
            return self.replace(table, df, partition_by)
        entry = self._tables[table]
        schema, retained_paths = StructType.fromJson(entry["schema"]), entry["paths"]
        if add_columns:
            new_fields = [
                field for field in df.schema if field.name not in schema.names
            ]
            schema = StructType([*schema, *new_fields])
        if replacing:
            retained_paths = [
                path
                for path in retained_paths
                if _parse_partition_value(path) not in replacing
            ]
        new_paths = self._write(
            table, conform_to_schema(df, schema), entry["partition_by"]
        )
        self._tables[table] = entry | {
            "schema": schema.jsonValue(),
            "paths": retained_paths + new_paths,
        }
        return self._scan(table, new_paths)

    def drop(self, *tables: str) -> None:
        """Drop the given tables if they exist, without deleting their data files."""
        for table in tables:
            self._tables.pop(table, None)

    def set_properties(self, table: str, **properties) -> None:
        """Set JSON-serializable table properties, which persist until the table is replaced."""
        merged_properties = self.properties(table) | properties
        self._tables[table] = self._tables[table] | {"properties": merged_properties}

    def _write(self, table: str, df: DataFrame, partition_by: str | None) -> list[str]:
        if not table.isidentifier() or table.startswith("_"):
            raise ValueError(f"{table!r} is not a plain table name.")
        folder = self._written.add(f"{table}/{_LOAD_FOLDER_PREFIX}")
        df.write.parquet(self._locate(folder), partitionBy=partition_by)
        if not partition_by:
            return [folder]
        return [
            f"{folder}/{name}"
            for name in sorted(self._folder.names(folder))
            if "=" in name
        ]

    def _define(
        self, table: str, schema: StructType, paths: list[str], partition_by: str | None
    ) -> DataFrame:
        self._tables[table] = {
            "schema": schema.jsonValue(),
            "partition_by": partition_by,
            "paths": paths,
            "properties": {},
        }
        return self.read(table)


class Warehouse:
    """A directory of named tables. Supports one writing application at a time and many readers."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure(spark)
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        self._turn = _WRITE_LOCKS.setdefault(self.location, threading.RLock())
        manifest_files = [
            name
            for name in self._folder.names(_MANIFEST_FOLDER)
            if name.endswith(".json")
        ]
        self._version = max(
            (int(name.removesuffix(".json")) for name in manifest_files), default=0
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, for consistent reads across tables."""
        return Snapshot(self.spark, self._folder, self._latest()[1])

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest snapshot. Later loads do not affect the result."""
        return self.snapshot().read(table)

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Open a transaction that commits when the block exits and rolls back on an exception.

        Loads within an application, such as micro-batches of several streams, are serialized.
        """
        with self._turn:
            version, manifest = self._latest()
            load = Load(self.spark, self._folder, manifest)
            try:
                yield load
            except Exception:
                load._written.discard()
                raise
            manifest = {"tables": load._tables, "streams": load.streams}
            self._folder.create_text(_manifest_name(version + 1), json.dumps(manifest))

    def unused_folders(self) -> list[str]:
        """List orphaned directories left by replaced tables and uncommitted loads.

        They are not deleted automatically, because a reader or a running load may still need them.
        """
        tables = self._latest()[1]["tables"]
        paths = [path for entry in tables.values() for path in entry["paths"]]
        referenced_folders = {"/".join(path.split("/")[:2]) for path in paths}
        all_folders = {
            f"{table}/{name}"
            for table in self._folder.names(".")
            for name in self._folder.names(table)
            if name.startswith(_LOAD_FOLDER_PREFIX)
        }
        return [
            f"{self.location}/{folder}"
            for folder in sorted(all_folders - referenced_folders)
        ]

    def _latest(self) -> tuple[int, dict]:
        version = self._version
        while self._folder.exists(_manifest_name(version + 1)):
            version += 1
        self._version = version
        if version == 0:
            return 0, {"tables": {}, "streams": {}}
        return version, json.loads(self._folder.read_text(_manifest_name(version)))


def _manifest_name(version: int) -> str:
    return f"{_MANIFEST_FOLDER}/{version:010d}.json"


def _parse_partition_value(path: str) -> int:
    return int(path.rpartition("=")[2])
