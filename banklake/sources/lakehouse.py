"""Lakehouse storage layers: Parquet tables under one root, registered in the Spark catalog.

A table is replaced by writing a new ``version=N`` directory and then adding a small commit file to it.
Readers use the latest committed version, so a job that fails midway leaves the previous version intact
and never exposes a partial write. Nothing is overwritten or deleted; ``superseded`` lists the
directories that a retention policy may remove.

Each commit also records the versions of its source tables, so a table is detected as stale as soon as
any upstream table changes.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import cache
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from banklake.errors import (
    CatalogConflictError,
    DuplicateKeyError,
    MissingInputError,
    StaleTableError,
)
from banklake.functions.rules import literal
from banklake.operators.columns import aggregate_by
from banklake.session import concurrently
from banklake.sources.files import FileSystemClient
from banklake.sources.glossary import COLUMN_COMMENTS
from banklake.sources.raw import SCHEMAS, RawData
from banklake.sources.scratch import SCRATCH_LAKE, ScratchDirectory

LAYERS = ("bronze", "silver", "sdx", "gold", "meta")
DERIVED_LAYERS = LAYERS[1:]

COMMIT_FILE = "_commit.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Table property identifying the version that is fully registered in the catalog.
VERSION_PROPERTY = "banklake.version"
# Session config key and default: the maximum input size for which a write is rebalanced by partition.
GATHER_BYTES_SETTING = ("spark.banklake.gatherBytes", 64 * 2**20)
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Table:
    """A table's location and physical layout.

    ``partition_by`` lists string columns, comma-separated from coarsest to finest. Reads can prune on
    any of them, and partitions can be overwritten by values of the last. ``sort_by`` sorts rows within
    each file, so that filters on it skip row groups. ``unique`` is a unique key that is validated before
    each commit. ``sources`` are the stored tables that this table is derived from.
    """

    layer: str
    name: str
    comment: str = ""
    partition_by: str | None = None
    sort_by: str | None = None
    unique: str | None = None
    sources: tuple[Table, ...] = field(default=(), compare=False, repr=False)

    def made_from(self, *sources: Table) -> Table:
        return replace(self, sources=sources)

    @property
    def partition_columns(self) -> list[str]:
        return self.partition_by.split(", ") if self.partition_by else []

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


@dataclass(frozen=True)
class Commit:
    """A committed table version: its schema, per-partition versions, custom metadata and source table versions."""

    table: Table
    version: int
    schema: StructType
    partitions: Mapping[str, int] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)
    source_versions: Mapping[str, int] = field(default_factory=dict)

    def folders(self) -> list[str]:
        """Return the data directories, relative to the table directory."""
        paths = [
            f"version={version}/{partition}"
            for partition, version in sorted(self.partitions.items())
        ]
        return paths or [f"version={self.version}"]

    def partition_versions(self) -> dict[str | None, int]:
        """Map each value of the innermost partition column to the version that last wrote it."""
        return {
            _parse_partition_value(partition): version
            for partition, version in self.partitions.items()
        }

    def to_json(self) -> str:
        table = asdict(self.table.made_from())
        return json.dumps(
            {**vars(self), "table": table, "schema": self.schema.jsonValue()}
        )

    @classmethod
    def from_json(cls, text: str) -> Commit:
        data = json.loads(text)
        return cls(
            **{
                **data,
                "table": Table(**data["table"]),
                "schema": StructType.fromJson(data["schema"]),
            }
        )


def _parse_partition_value(folder: str) -> str | None:
    value = unquote(folder.rpartition("=")[2])
    return None if value == NULL_PARTITION else value


class Lakehouse:
    """The five layers under ``root``, registered in the catalog as databases named ``<prefix><layer>``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.prefix = prefix
        self.files = FileSystemClient(spark, root)
        self.root = self.files.root
        self._created_layers: set[str] = set()
        self._opened: dict[tuple[str, int], DataFrame] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty scratch lakehouse in the cluster's shared directory."""
        scratch_dir = ScratchDirectory(spark, SCRATCH_LAKE)
        return cls(spark, scratch_dir.path, prefix=f"{scratch_dir.name}_")

    def catalog_name(self, table: Table) -> str:
        """Return the table's qualified name for Spark SQL."""
        return f"`{self.prefix}{table.layer}`.`{table.name}`"

    def create_layers(self, layers: Iterable[str] = LAYERS) -> None:
        """Create each layer's directory and database if they do not exist."""
        for layer in layers:
            if layer not in self._created_layers:
                layer_dir = f"{self.root}/{layer}"
                self.files.make_folder(layer_dir)
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS `{self.prefix}{layer}` LOCATION {literal(layer_dir)}"
                )
                self._created_layers.add(layer)

    def register_bronze(self, raw: RawData, names: Iterable[str]) -> None:
        """Register raw files as external tables in the bronze layer, without copying them."""
        for name in names:
            table = Table("bronze", name)
            self._require_own_name(table)
            self._create_external(
                table,
                f"({SCHEMAS[name]}) USING parquet LOCATION {literal(raw.path(name))}",
            )

    def current(self, table: Table) -> Commit | None:
        """Return the table's latest commit, or ``None`` if it has none."""
        for version in reversed(self._versions(table)):
            path = f"{self._folder(table)}/version={version}/{COMMIT_FILE}"
            if self.files.exists(path):
                return Commit.from_json(self.files.read_text(path))
        return None

    def exists(self, table: Table) -> bool:
        """Return whether the table has a committed version."""
        return self.current(table) is not None

    def notes(self, table: Table) -> Mapping[str, object]:
        """Return the latest commit's custom metadata, or an empty mapping if there is no commit."""
        commit = self.current(table)
        return commit.notes if commit else {}

    def outdated(self, tables: Iterable[Table]) -> list[Table]:
        """Return the tables that are missing, or stale because a direct or transitive source has changed."""

        @cache
        def get_version_if_fresh(name: str) -> int | None:
            commit = self.current(Table(*name.split(".")))
            if commit is None:
                return 0
            fresh = all(
                get_version_if_fresh(source) == version
                for source, version in commit.source_versions.items()
            )
            return commit.version if fresh else None

        return [table for table in tables if not get_version_if_fresh(str(table))]

    def up_to_date(self, table: Table) -> DataFrame:
        """Return the table for read-only consumers, raising ``StaleTableError`` if it is stale."""
        df = self[table]
        if self.outdated([table]):
            raise StaleTableError(
                f"{table} is older than its sources; the release check renews it"
            )
        return df

    def require(self, tables: Iterable[Table]) -> None:
        """Raise ``MissingInputError`` listing any of the tables that do not exist."""
        missing = [str(table) for table in tables if not self.exists(table)]
        if missing:
            raise MissingInputError(
                f"tables not built yet under {self.root}: {', '.join(missing)}"
            )

    def tables(self, layers: Iterable[str] = DERIVED_LAYERS) -> list[Table]:
        """List the committed tables in the given layers."""
        candidates = (
            Table(layer, name)
            for layer in layers
            for name in self.files.names(f"{self.root}/{layer}")
        )
        return [commit.table for commit in map(self.current, candidates) if commit]

    def __getitem__(self, table: Table) -> DataFrame:
        """Read the table's latest committed version."""
        commit = self.current(table)
        if commit is None:
            raise MissingInputError(f"table not built yet under {self.root}: {table}")
        return self._open(commit)

    def write(
        self,
        table: Table,
        df: DataFrame,
        *,
        only_partitions: Collection[str | None] | None = None,
        amends: bool = False,
        notes: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the committed version as a DataFrame.

        With ``only_partitions``, only those values of the innermost partition column are replaced, or
        dropped if they have no rows; all other partitions are left untouched. Such a write, like one with
        ``amends`` set, inherits the previous commit's ``notes`` and source versions, so a stale table stays stale.
        """
        self._require_own_name(table)
        previous = (
            self.current(table) if amends or only_partitions is not None else None
        )
        if previous:
            notes = {**previous.notes, **(notes or {})}
            source_versions = previous.source_versions
        else:
            source_versions = {
                str(source): getattr(self.current(source), "version", 0)
                for source in table.sources
            }
        version = max(self._versions(table), default=0) + 1
        version_dir = f"{self._folder(table)}/version={version}"
        retained = {}
        if previous and only_partitions is not None:
            existing = previous.partitions.items()
            replaced = set(only_partitions)
            retained = {
                name: ver
                for name, ver in existing
                if _parse_partition_value(name) not in replaced
            }
        self._write_files(table, df, version_dir, retained)
        partitions = retained | dict.fromkeys(
            self._partitions_in(table, version_dir), version
        )
        commit = Commit(
            table, version, df.schema, partitions, notes or {}, source_versions
        )
        if table.unique:
            _check_unique(table, self._open(commit))
        self.files.write_new_text(f"{version_dir}/{COMMIT_FILE}", commit.to_json())
        self._register(commit)
        return self._open(commit)

    def write_all(self, tables: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Write independent tables concurrently, so that small writes do not leave the cluster idle."""
        return concurrently(
            self.spark, lambda table: self.write(table, tables[table]), tables
        )

    def analyze(self, tables: Iterable[Table]) -> None:
        """Compute table statistics (size and row count) in the catalog, for the query planner and for users."""
        statements = [
            f"ANALYZE TABLE {self.catalog_name(table)} COMPUTE STATISTICS"
            for table in tables
        ]
        concurrently(self.spark, self.spark.sql, statements)

    def attach(self, layers: Iterable[str] = DERIVED_LAYERS) -> None:
        """Register stored tables whose catalog entry is missing (e.g. without a metastore) or out of date."""
        for commit in map(self.current, self.tables(layers)):
            name = self.catalog_name(commit.table)
            properties = {}
            if self.spark.catalog.tableExists(name):
                properties = dict(
                    self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
                )
            if properties.get(VERSION_PROPERTY) != self._location(commit):
                self._require_own_name(commit.table)
                self._register(commit)

    def superseded(self, table: Table) -> list[str]:
        """List older or abandoned version and partition directories that the latest commit does not reference."""
        commit = self.current(table)
        obsolete = []
        for version in (
            version
            for version in self._versions(table)
            if commit and version < commit.version
        ):
            version_dir = f"{self._folder(table)}/version={version}"
            if version in commit.partitions.values():
                partitions = self._partitions_in(commit.table, version_dir)
                obsolete += [
                    f"{version_dir}/{name}"
                    for name in partitions
                    if commit.partitions.get(name) != version
                ]
            else:
                obsolete.append(version_dir)
        return obsolete

    def _location(self, commit: Commit) -> str:
        return f"{self._folder(commit.table)}/version={commit.version}"

    def _partitions_in(self, table: Table, folder: str) -> list[str]:
        """List a version's leaf partition directories, relative to the version directory."""
        paths = self.files.names(folder) if table.partition_by else []
        for _ in table.partition_columns[1:]:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in self.files.names(f"{folder}/{path}")
            ]
        return paths

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def _versions(self, table: Table) -> list[int]:
        names = self.files.names(self._folder(table))
        return sorted(
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        )

    def _reads_little(self, df: DataFrame, retained: Iterable[str]) -> bool:
        """Return whether the input file size, excluding retained partitions, is within the rebalance threshold."""
        key, default = GATHER_BYTES_SETTING
        limit = int(self.spark.conf.get(key, str(default)))
        excluded = tuple(f"/{partition}" for partition in retained)
        input_files = (
            file
            for file in df.inputFiles()
            if not unquote(posixpath.dirname(file)).endswith(excluded)
        )
        return all(
            total_bytes <= limit
            for total_bytes in accumulate(map(self.files.size, input_files))
        )

    def _write_files(
        self, table: Table, df: DataFrame, folder: str, retained: Iterable[str]
    ) -> None:
        """Write the Parquet files. Large inputs are not shuffled: each task writes a file per partition it holds."""
        partition_columns = table.partition_columns
        if partition_columns and self._reads_little(df, retained):
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df = df.hint("rebalance", *partition_columns)
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_columns, table.sort_by)
        df.write.partitionBy(*partition_columns).parquet(
            folder, compression=COMPRESSION
        )

    def _open(self, commit: Commit) -> DataFrame:
        """Read a table version. Versions are immutable, so their files are listed only once."""
        table_dir = self._folder(commit.table)
        if (table_dir, commit.version) not in self._opened:
            schema = StructType([*commit.schema, StructField("version", IntegerType())])
            reader = self.spark.read.schema(schema).option("basePath", table_dir)
            df = reader.parquet(
                *(f"{table_dir}/{subdir}" for subdir in commit.folders())
            )
            self._opened[table_dir, commit.version] = df.selectExpr(
                *(f"`{name}`" for name in commit.schema.names)
            )
        return self._opened[table_dir, commit.version]

    def _register(self, commit: Commit) -> None:
        """Register a table version in the catalog, including its table and column comments."""
        table = commit.table
        base = self._folder(commit.table)
        columns = ", ".join(map(_build_column_definition, commit.schema))
        partitioning = (
            f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
        )
        location = literal(self._location(commit))
        self._create_external(
            table,
            f"({columns}) USING parquet {partitioning} COMMENT {literal(table.comment)} LOCATION {location}",
        )
        partitions = [
            f"PARTITION ({_build_partition_clause(table, name)}) LOCATION {literal(f'{base}/version={version}/{name}')}"
            for name, version in commit.partitions.items()
        ]
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name(table)} ADD {' '.join(partitions)}"
            )
        self.spark.sql(
            f"ALTER TABLE {self.catalog_name(table)} SET TBLPROPERTIES ({VERSION_PROPERTY} = {location})"
        )

    def _require_own_name(self, table: Table) -> None:
        """Raise if the name conflicts with a view or managed table, since replacing it would lose data."""
        catalog = self.spark.catalog
        name = self.catalog_name(table)
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "EXTERNAL":
            raise CatalogConflictError(
                f"{name} already exists and is not one of the lakehouse's external tables"
            )

    def _create_external(self, table: Table, definition: str) -> None:
        """Create or replace an external table in the catalog. Dropping an external table leaves its files intact."""
        self.create_layers([table.layer])
        self.spark.sql(f"DROP TABLE IF EXISTS {self.catalog_name(table)}")
        self.spark.sql(f"CREATE TABLE {self.catalog_name(table)} {definition}")


def _build_partition_clause(table: Table, folder: str) -> str:
    values = map(_parse_partition_value, folder.split("/"))
    return ", ".join(
        f"{column} = {literal(value)}"
        for column, value in zip(table.partition_columns, values)
    )


def _build_column_definition(column: StructField) -> str:
    comment = (
        f" COMMENT {literal(COLUMN_COMMENTS[column.name])}"
        if column.name in COLUMN_COMMENTS
        else ""
    )
    return f"`{column.name}` {column.dataType.simpleString()}{comment}"


def _check_unique(table: Table, df: DataFrame) -> None:
    violations = (
        aggregate_by(df, [table.unique], _rows="count(*)")
        .filter(f"_rows > 1 OR {table.unique} IS NULL")
        .take(5)
    )
    if violations:
        raise DuplicateKeyError(
            f"{table}.{table.unique} is null or repeated: {[row[0] for row in violations]}"
        )
