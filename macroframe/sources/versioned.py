"""Atomic writes to a plain directory of Parquet or CSV files.

An interrupted in-place overwrite leaves inconsistent data, or none. Instead, each write goes to a new
``version=N`` subdirectory and becomes visible only once its commit file exists. That file lists the
subdirectories that make up the table. Uncommitted writes are never read, and a DataFrame keeps reading
the snapshot it was created from. A table supports only one writer at a time.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count, dropwhile, groupby, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from macroframe.functions.text import json_object
from macroframe.parallelism import skew_join
from macroframe.session import create_small_df
from macroframe.sources.files import Folder, row_group_options

VERSION = "version"
COMMIT_FILE = "_commit.json"

# Upserts are merged on read and each one slows reads down, so compact the table after this many.
MAX_UPSERTS = 32


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed to the table since it was opened."""


@dataclass
class Commit:
    """Manifest of a table version. ``upserts`` maps each upsert directory to the key used to supersede older rows."""

    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    upserts: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class VersionedTable:
    """A table with atomic writes. Columns are resolved by name on write.

    ``schema`` defaults to the stored schema or, for a new table, to that of the first write. Each write
    returns the written rows, read back from storage. Extra keyword arguments are stored as ``notes``,
    metadata committed atomically with the rows that jobs use to track their progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: str | None = None,
        file_format: str = "parquet",
        long_rows: bool = False,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._format = file_format
        self._options = row_group_options(long_rows)
        self._written: set[str] = set()
        self._version = next(filter(self._is_committed, self._versions()), None)
        self._commit = self._read_commit(self._version) if self._version else Commit()
        if schema:
            self._commit.schema = StructType.fromDDL(schema).jsonValue()

    @property
    def exists(self) -> bool:
        return self._version is not None

    @property
    def notes(self) -> dict:
        return dict(self._commit.notes)

    @property
    def paths(self) -> list[str]:
        """The data directories of the current snapshot."""
        return [self._folder / name for name in self._commit.folders]

    def read(self) -> DataFrame:
        df = self._scan(self._commit.folders)
        upserts = self._commit.upserts
        for key_cols, folders in groupby(sorted(upserts, key=upserts.get), upserts.get):
            latest_versions_df = (
                self._scan(list(folders))
                .groupBy(key_cols)
                .agg(F.max(VERSION).alias("_newest"))
            )
            is_current = col(VERSION) >= coalesce("_newest", lit(0))
            df = (
                skew_join(df, latest_versions_df, key_cols, "left")
                .filter(is_current)
                .drop("_newest")
            )
        return df.select(self._schema().names)

    def create(self) -> "VersionedTable":
        """Create an empty table if it does not already exist."""
        if not self.exists:
            self._publish(self._next_version(), [], {}, {})
        return self

    def replace(self, df: DataFrame, **notes) -> DataFrame:
        """Overwrite the table with ``df``."""
        version = self._write(df)
        return self._publish(version, [version], {}, notes)

    def replace_if_changed(self, df: DataFrame) -> DataFrame:
        """Overwrite the table only if its rows differ from ``df``, so reruns do not write a redundant version."""
        is_unchanged = self.exists and fingerprint(
            df.select(self._schema().names)
        ) == fingerprint(self.read())
        return self.read() if is_unchanged else self.replace(df)

    def append(self, df: DataFrame, **notes) -> DataFrame:
        version = self._write(df)
        return self._publish(
            version, [*self._commit.folders, version], self._commit.upserts, notes
        )

    def upsert(self, df: DataFrame, by: Sequence[str], **notes) -> DataFrame:
        """Upsert ``df``, superseding all stored rows with a matching non-null key. Only ``df`` is written."""
        if not self._commit.folders:
            return self.replace(df, **notes)
        if len(self._commit.upserts) >= MAX_UPSERTS:
            self.compact()
        version = self._write(df)
        upserts = self._commit.upserts | {version: list(by)}
        return self._publish(version, [*self._commit.folders, version], upserts, notes)

    def replace_partitions(self, df: DataFrame, **notes) -> DataFrame:
        """Overwrite the partitions present in ``df``, leaving the files of other partitions untouched."""
        if self._commit.upserts:
            self.compact()
        version = self._write(df)
        new_partitions = self._partitions(version)
        retained_folders = [
            folder
            for name in self._commit.folders
            for partition, folder in self._partitions(name).items()
            if partition not in new_partitions
        ]
        return self._publish(
            version, [*retained_folders, *new_partitions.values()], {}, notes
        )

    def compact(self) -> None:
        """Rewrite the table as a single version."""
        self.replace(self.read())

    def superseded(self) -> list[str]:
        """List unreferenced version directories, for removal by a retention policy or an operator."""
        referenced_versions = self._needed()
        return [
            self._folder / name
            for name in self._versions()
            if name not in referenced_versions
        ]

    def discard_superseded(self) -> None:
        """Delete superseded versions written by this instance. Files from earlier runs are never deleted."""
        for name in self._written - self._needed():
            self._folder.remove(name)
            self._written.remove(name)

    def _needed(self) -> set[str]:
        return {
            self._version,
            *(name.partition("/")[0] for name in self._commit.folders),
        }

    def _schema(self) -> StructType:
        if self._commit.schema is None:
            raise FileNotFoundError(f"there is no table at {self._folder.path}")
        return StructType.fromJson(self._commit.schema)

    def _partitions(self, folder: str) -> dict[str, str]:
        """Map each partition in ``folder`` to its relative path. ``folder`` may itself be a partition directory."""
        version, _, partition = folder.partition("/")
        names = (
            [partition]
            if partition
            else self._folder.names(f"{self._partition_by}=", version)
        )
        return {name: f"{version}/{name}" for name in names}

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = StructType(
            [*self._schema().fields, StructField(VERSION, IntegerType())]
        )
        if not folders:
            return create_small_df(self._spark, [], schema)
        reader = self._spark.read.schema(schema).options(
            basePath=self._folder.path, mode="FAILFAST"
        )
        return reader.load([self._folder / name for name in folders], self._format)

    def _write(self, df: DataFrame) -> str:
        self._commit.schema = self._commit.schema or df.schema.toNullable().jsonValue()
        version = self._next_version()
        aligned_df = df.select(self._schema().names).to(self._schema())
        aligned_df.write.save(
            self._folder / version,
            self._format,
            partitionBy=self._partition_by,
            **self._options,
        )
        self._written.add(version)
        return version

    def _publish(
        self, version: str, folders: list[str], upserts: dict, notes: dict
    ) -> DataFrame:
        if any(
            map(self._is_committed, takewhile(self._folder.has, self._later_versions()))
        ):
            raise ConcurrentWriteError(
                f"{self._folder.path} has changed since it was opened"
            )
        commit = Commit(self._commit.schema, folders, upserts, self.notes | notes)
        self._folder.publish_text(
            f"{version}/{COMMIT_FILE}", json.dumps(asdict(commit))
        )
        self._commit, self._version = commit, version
        return self._scan([version] if folders else []).select(self._schema().names)

    def _versions(self) -> list[str]:
        """List all version directories, committed or not, newest first."""
        return sorted(
            self._folder.names(f"{VERSION}="), key=_version_number, reverse=True
        )

    def _later_versions(self) -> Iterator[str]:
        """Generate version names after the current one. Writes probe these to avoid listing a long history."""
        start = _version_number(self._version) + 1 if self._version else 1
        return (f"{VERSION}={number}" for number in count(start))

    def _next_version(self) -> str:
        return next(dropwhile(self._folder.has, self._later_versions()))

    def _is_committed(self, version: str) -> bool:
        return self._folder.has(f"{version}/{COMMIT_FILE}")

    def _read_commit(self, version: str) -> Commit:
        return Commit(**json.loads(self._folder.read_text(f"{version}/{COMMIT_FILE}")))


def _version_number(name: str) -> int:
    return int(name.removeprefix(f"{VERSION}="))


def overwrite_table(df: DataFrame, location: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` under ``location`` with ``df`` and return the stored rows."""
    return VersionedTable(
        df.sparkSession, f"{location}/{name}", df.schema.toNullable().toDDL()
    ).replace(df)


def quarantine(df: DataFrame, location: str, name: str) -> None:
    """Append rejected rows and their reasons to a quarantine table, skipping rows stored by earlier runs."""
    table = VersionedTable(
        df.sparkSession, f"{location}/quarantine/{name}", df.schema.toNullable().toDDL()
    )
    table.append(df.subtract(table.read()) if table.exists else df)


def fingerprint(df: DataFrame) -> tuple:
    """Return an order-independent checksum of ``df``: the row count and the sum of the row hashes."""
    return tuple(
        df.select(
            F.count("*"), F.sum(xxhash64(json_object("*")).cast("decimal(20)"))
        ).first()
    )
