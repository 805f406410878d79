"""Versioned Parquet tables with atomic commits, for use without a table format.

Each load is written to a staging directory, given a constant-size commit marker, and renamed to the partition
``_version=N``. A version is therefore a range of plain Parquet partitions. Files are never overwritten or deleted.
This requires a file system with atomic directory renames, such as HDFS; otherwise use a ``CatalogTable``.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.files import Folder
from skyledger.operators.records import conform_to_schema
from skyledger.session import rebind_to_session, fork_session

VERSION = "_version"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 32


class LoadId(NamedTuple):
    """Idempotency key for a load. Sequence numbers must increase for each writer."""

    writer: str
    sequence: int = 0


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already replaced the same rows. Nothing is committed."""


@dataclass(frozen=True)
class CommitMarker:
    """Table metadata as of a commit. Loads before ``first_live`` are superseded, and their owner may delete them.

    ``last_loads`` maps each writer to its latest sequence number, with the most recent writer last.
    """

    version: int
    columns: dict
    partition_column: str | None
    first_live: int = 0
    last_loads: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    def includes(self, load_id: LoadId | None) -> bool:
        """Return whether the load has already been committed."""
        return (
            load_id is not None
            and self.last_loads.get(load_id.writer, -1) >= load_id.sequence
        )


class StagedLoad(NamedTuple):
    """A load that is written but not yet committed. ``replaces`` is the last version it supersedes."""

    folder: str
    schema: StructType
    replaces: int | None


class VersionedTable:
    """A versioned Parquet table at ``path``. Version 0 is the empty table, and each load increments the version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._newest_seen: int | None = None

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._folder.exists(f"{VERSION}=0")

    def create_if_absent(
        self, schema: StructType, partition_column: str | None = None
    ) -> "VersionedTable":
        """Create an empty table. An existing table is left unchanged, even if its schema differs."""
        if not self.exists():
            self._commit(
                _new_staging_path(),
                CommitMarker(0, schema.toNullable().jsonValue(), partition_column),
            )
        return self

    def marker(self, version: int | None = None) -> CommitMarker:
        """Read the commit marker for ``version`` (default: latest)."""
        marker_path = f"{VERSION}={self.newest_version() if version is None else version}/_load.json"
        if not self._folder.exists(marker_path):
            raise LookupError(
                f"There is no version {version or 0} of a table at {self.path}."
            )
        return CommitMarker(**json.loads(self._folder.read_text(marker_path)))

    def newest_version(self) -> int:
        """Return the latest version, which equals the number of committed loads."""
        if self._newest_seen is None:
            versions = [
                name.partition("=")[2]
                for name in self._folder.names()
                if name.startswith(f"{VERSION}=")
            ]
            self._newest_seen = max(map(int, versions), default=0)
        while self._folder.exists(f"{VERSION}={self._newest_seen + 1}"):
            self._newest_seen += 1
        return self._newest_seen

    def read(self, version: int | None = None, after: int = 0) -> DataFrame:
        """Read the table as of ``version`` (default: latest), keeping only rows committed after version ``after``."""
        return self.history(version, after).drop(VERSION)

    def history(self, version: int | None = None, after: int = 0) -> DataFrame:
        """Return the same rows as ``read``, with the ``_version`` in which each was committed."""
        marker = self.marker(version)
        versions = range(max(marker.first_live, after + 1), marker.version + 1)
        schema = marker.schema.add(VERSION, "integer")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return conform_to_schema(
            reader.parquet(*[f"{self.path}/{VERSION}={v}" for v in versions]), schema
        )

    def read_stream(self) -> DataFrame:
        """Stream appended rows, without the partition column. Replace commits are skipped."""
        marker = self.marker()
        schema = StructType(
            [
                column
                for column in marker.schema
                if column.name != marker.partition_column
            ]
        )
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self.path}/{VERSION}=*/_kind=append")

    def stage(
        self,
        rows: DataFrame,
        replaces: int | None = None,
        schema: StructType | None = None,
    ) -> StagedLoad:
        """Write rows to a staging directory hidden from readers. ``schema``, if given, becomes the table's on commit."""
        marker = self.marker()
        operation = "append" if replaces is None else "replace"
        staged = StagedLoad(
            _new_staging_path(), (schema or marker.schema).toNullable(), replaces
        )
        output_path = f"{self.path}/{staged.folder}/_kind={operation}"
        rows = conform_to_schema(rows, staged.schema)
        writer = unsorted_writer(rows) if marker.partition_column else rows.write
        writer.parquet(output_path, partitionBy=marker.partition_column)
        return staged

    def read_staged(self, staged: StagedLoad) -> DataFrame:
        """Read a staged load. The result is only valid until the load is published."""
        return conform_to_schema(
            self.spark.read.schema(staged.schema).parquet(
                f"{self.path}/{staged.folder}"
            ),
            staged.schema,
        )

    def publish(self, staged: StagedLoad, load_id: LoadId | None = None) -> None:
        """Commit a staged load as the next version, preserving concurrent appends."""
        base = self.marker()
        if (
            staged.replaces is not None
            and self.marker(staged.replaces).first_live != base.first_live
        ):
            raise ConcurrentWriteError(
                f"Another writer has replaced the same rows of {self.path}."
            )
        first_live = base.first_live if staged.replaces is None else staged.replaces + 1
        other_loads = {
            writer: seq
            for writer, seq in base.last_loads.items()
            if not load_id or writer != load_id.writer
        }
        last_loads = other_loads | dict([load_id] if load_id else [])
        marker = CommitMarker(
            base.version + 1,
            staged.schema.jsonValue(),
            base.partition_column,
            first_live,
            last_loads,
        )
        self._commit(staged.folder, marker)

    def append(
        self,
        rows: DataFrame,
        load_id: LoadId | None = None,
        schema: StructType | None = None,
    ) -> None:
        """Append rows atomically, matching columns by name and filling missing columns with nulls.

        Pass a wider ``schema`` to evolve the table schema. New columns are null for previously loaded rows.
        """
        if not self.marker().includes(load_id):
            self.publish(self.stage(rows, schema=schema), load_id)

    def replace(
        self,
        transform: Callable[[DataFrame], DataFrame],
        schema: StructType | None = None,
    ) -> None:
        """Replace the table's rows with the result of applying ``transform`` to them."""
        version = self.newest_version()
        self.publish(self.stage(transform(self.read(version)), version, schema))

    def _commit(self, staging_dir: str, marker: CommitMarker) -> None:
        Folder(self.spark, f"{self.path}/{staging_dir}").add_text(
            "_load.json", json.dumps(asdict(marker))
        )
        self._folder.rename(staging_dir, f"{VERSION}={marker.version}")


def _new_staging_path() -> str:
    return f"_staging/{uuid4().hex}"


def unsorted_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer whose tasks keep one file open per partition, avoiding Spark's in-memory sort before writing.

    A task that reaches the open file limit (configurable per session) falls back to sorting its remaining rows.
    """
    return _with_max_open_files(rows, _get_max_open_files(rows.sparkSession)).write


def with_ordered_writes(rows: DataFrame) -> DataFrame:
    """Disable concurrent file writers to preserve row order. The partition column must be the leading sort key."""
    return _with_max_open_files(rows, "0")


def _get_max_open_files(spark: SparkSession) -> str:
    return spark.conf.get(_OPEN_FILES_SETTING, str(_OPEN_FILES))


def _with_max_open_files(rows: DataFrame, limit: str) -> DataFrame:
    return rebind_to_session(
        fork_session(rows.sparkSession, {_OPEN_FILES_SETTING: limit}), rows
    )


def _repartition_if_needed(rows: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance by the partition column if any task would reach the open file limit and fall back to sorting."""
    files_per_task = (
        rows.select(F.spark_partition_id().alias("_task"), partition_column)
        .distinct()
        .groupBy("_task")
        .count()
    )
    tasks_at_limit = files_per_task.filter(
        F.col("count") >= int(_get_max_open_files(rows.sparkSession))
    )
    return (
        rows if tasks_at_limit.isEmpty() else rows.hint("rebalance", partition_column)
    )


def store(rows: DataFrame, path: str, partition_column: str | None = None) -> DataFrame:
    """Replace the contents of the table at ``path`` with ``rows``, creating it if needed, and read it back."""
    table = VersionedTable(rows.sparkSession, path).create_if_absent(
        rows.schema, partition_column
    )
    table.replace(lambda _: rows, rows.schema)
    return table.read()


def seed_table(
    rows: DataFrame,
    path: str,
    partition_column: str | None = None,
    shuffled: bool = False,
) -> VersionedTable:
    """Seed the table at ``path`` with ``rows`` and return it. Only the first call writes data.

    The partition column is scanned first to check whether the write needs a repartition to keep memory bounded.
    Set ``shuffled`` to skip this scan when a shuffle has already split the rows into small partitions.
    """
    table = VersionedTable(rows.sparkSession, path).create_if_absent(
        rows.schema, partition_column
    )
    if not table.marker().includes(load_id := LoadId("seed")):
        table.append(
            (
                _repartition_if_needed(rows, partition_column)
                if partition_column and not shuffled
                else rows
            ),
            load_id,
        )
    return table
