"""Versioned Parquet tables for jobs that must be safe to interrupt and rerun.

Spark writes each change to a hidden staging directory, which is then renamed to ``table_version=N``. The rename is
the commit: writes are atomic, nothing is modified in place, and when two writers race for the same version, one
fails and retries. Like a streaming checkpoint, this requires a file system with atomic directory renames.
"""

import json
import logging
import math
import random
import time
import uuid
from bisect import bisect_right
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache, wraps
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructType

from tillroll.sources import files

log = logging.getLogger(__name__)

VERSION = "table_version"
MAX_RETRIES = 5
FIRST_RETRY_SECONDS = 0.25
# Within this interval of the last version check, probe for the next version instead of listing the table again.
RELIST_AFTER_SECONDS = 300
FOLDERS_PER_SHELF = 1000
_STORAGE_DIR = "shelf"
_VERSION_FILE = "_version.json"
_STAGING_DIR = "_draft"
# Hex keys make up most of silver's size. Snappy cannot compress them, while zstd halves them even at its fastest level.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}


class WriteConflict(RuntimeError):
    """Raised when a concurrent writer modified the table after this writer read it."""


class SourceOffset(NamedTuple):
    """The position up to which a table has consumed a source, committed atomically with the data."""

    source: str
    position: int


@dataclass(frozen=True)
class VersionMetadata:
    """Commit metadata stored with each version. A snapshot consists of the ``base`` version plus its ``changes``."""

    schema: dict
    number: int = 0
    origin: int = 0  # Version of the last overwrite.
    base: int = 0  # Version of the last overwrite or full compaction.
    first_change: int = 1
    last_write: int = (
        0  # Last version that added rows (compactions do not); write_before is the previous one.
    )
    write_before: int = 0
    marks: dict[str, int] = field(default_factory=dict)
    last_batch: int | None = None
    dropped_partitions: Sequence[int] = ()
    written_at: float = 0.0

    @property
    def changes(self) -> range:
        return range(self.first_change, self.number + 1)

    def includes(self, mark: SourceOffset | None) -> bool:
        """Return whether the given source offset has already been committed."""
        return (
            mark is not None
            and mark.source in self.marks
            and mark.position <= self.marks[mark.source]
        )


def retry_on_conflict(write: Callable) -> Callable:
    """Decorate a read-modify-write function to retry on ``WriteConflict``, with exponential backoff and jitter."""

    @wraps(write)
    def wrapper(*args, **kwargs):
        for attempt in range(MAX_RETRIES):
            try:
                return write(*args, **kwargs)
            except WriteConflict as conflict:
                log.warning("%s; trying again", conflict)
                time.sleep(FIRST_RETRY_SECONDS * 2**attempt * random.uniform(0.5, 1.5))
        return write(*args, **kwargs)

    return wrapper


class Table:
    """A versioned table that supports appends and overwrites.

    ``schema`` is the table's schema before its first write, and ``key`` is the sort key for compaction.
    With ``counts_batches``, each version's metadata tracks the highest ``batch_id`` so far. ``shelved`` is for tables
    that retain every version: it groups versions into subdirectories of 1,000 to limit directory size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = "",
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        counts_batches: bool = False,
        shelved: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.counts_batches = counts_batches
        self.shelved = shelved
        self._unwritten = VersionMetadata(
            (StructType.fromDDL(schema) if schema else StructType()).jsonValue()
        )
        self._version = lru_cache(maxsize=128)(self._read_note)
        self._last_look = (-math.inf, 0)
        self._written: set[int] = set()

    def latest(self) -> VersionMetadata:
        """Return the latest committed version, or version 0 if nothing has been written."""
        checked_at, number = self._last_look
        if time.monotonic() - checked_at > RELIST_AFTER_SECONDS:
            number = next(self._numbers(), 0)
        while files.exists(self.spark, self._folder(number + 1)):
            number += 1
        self._last_look = (time.monotonic(), number)
        return self._version(number)

    def exists(self) -> bool:
        return self.latest().number > 0

    def position_in(self, source: "Table") -> int:
        """Return the last version of ``source`` that this table has consumed, or 0 if none."""
        return self.latest().marks.get(source.name, 0)

    def read(self, snapshot: VersionMetadata | None = None) -> DataFrame:
        """Read the table. For a read-modify-write, pass the snapshot that the write will be based on."""
        return self.stored(snapshot).drop(VERSION)

    def stored(self, snapshot: VersionMetadata | None = None) -> DataFrame:
        """Return the rows of the base and change versions, each with the ``table_version`` that wrote it."""
        snapshot = snapshot or self.latest()
        return self._scan(
            [snapshot.base, *snapshot.changes] if snapshot.base else snapshot.changes,
            snapshot,
        )

    def added(
        self, after_version: int, snapshot: VersionMetadata, numbered: bool = False
    ) -> DataFrame:
        """Return the rows added since ``after_version``, including ``table_version`` if ``numbered`` is set."""
        if after_version == 0 and snapshot.base:
            df = self.read(snapshot).withColumn(VERSION, lit(snapshot.number))
        elif after_version < snapshot.origin:
            raise ValueError(
                f"{self.name} was overwritten after version {after_version}; rebuild the tables that follow it"
            )
        else:
            df = self._scan(list(self.writes_after(after_version, snapshot)), snapshot)
        return df if numbered else df.drop(VERSION)

    def writes_after(
        self, after_version: int, snapshot: VersionMetadata
    ) -> Iterator[int]:
        """Yield the version numbers after ``after_version`` that added rows, newest first."""
        number = snapshot.last_write
        while number > after_version:
            yield number
            number = self._version(number).write_before

    @retry_on_conflict
    def append(self, df: DataFrame, mark: SourceOffset | None = None) -> None:
        """Append rows unless ``mark`` is already committed. New columns extend the schema and are null in old rows."""
        self.write(df, self.latest(), mark)

    @retry_on_conflict
    def overwrite(self, df: DataFrame, mark: SourceOffset | None = None) -> None:
        """Replace the table's data, schema and source offsets."""
        self.write(df, replace(self.latest(), marks={}), mark, whole=True)

    @retry_on_conflict
    def follow(
        self,
        source: "Table",
        transform: Callable[[DataFrame], DataFrame],
        numbered: bool = False,
    ) -> None:
        """Transform the rows added to ``source`` since the last call and append the result exactly once."""
        snapshot = self.latest()
        source_snapshot = source.latest()
        position = snapshot.marks.get(source.name, 0)
        if source_snapshot.last_write > position:
            self.write(
                transform(source.added(position, source_snapshot, numbered)),
                snapshot,
                SourceOffset(source.name, source_snapshot.number),
            )

    def write(
        self,
        df: DataFrame,
        snapshot: VersionMetadata,
        mark: SourceOffset | None = None,
        whole: bool = False,
        *,
        batches: Collection[int | None] | None = None,
        apart: Sequence[DataFrame] = (),
    ) -> None:
        """Commit rows on top of ``snapshot``, or raise ``WriteConflict`` if it is no longer the latest version.

        With ``counts_batches``, the rows are read back to find the highest batch ID, unless ``batches`` supplies it.
        ``apart`` holds additional DataFrames with the same columns, written separately but in the same commit.
        """
        if snapshot.includes(mark):
            return
        number = snapshot.number + 1
        if whole:
            version = VersionMetadata(
                df.schema.jsonValue(),
                origin=number,
                base=number,
                first_change=number + 1,
            )
        else:
            version = replace(
                snapshot,
                schema=_merge_schemas(snapshot.schema, df.schema),
                write_before=snapshot.last_write,
            )
        offsets = (
            {**snapshot.marks, mark.source: mark.position} if mark else snapshot.marks
        )
        self._publish(
            df,
            replace(version, number=number, last_write=number, marks=offsets),
            batches,
            apart,
        )

    def rewrite(
        self, snapshot: VersionMetadata, rows_per_file: int, whole: bool
    ) -> None:
        """Compact the changes into one version clustered by key. With ``whole``, compact everything into a new base."""
        number = snapshot.number + 1
        sort_columns = list(dict.fromkeys([*self.partition_by, *self.key]))
        source_df = (
            self.stored(snapshot) if whole else self._scan(snapshot.changes, snapshot)
        )
        compacted_df = (
            self.read(snapshot) if whole else self._condense(source_df).drop(VERSION)
        )
        layout = (
            {"base": number, "first_change": number + 1}
            if whole
            else {"first_change": number}
        )
        clustered_df = compacted_df.repartitionByRange(
            source_df.count() // rows_per_file + 1, *sort_columns
        ).sortWithinPartitions(*sort_columns)
        self._publish(
            clustered_df,
            replace(snapshot, number=number, **layout),
            batches=[snapshot.last_batch],
        )

    def expire(self, retain_hours: float) -> list[str]:
        """Delete version directories that have been superseded for longer than the retention period.

        The period must outlast every other reader, downstream consumer and writer of the table. Only directories
        written by this instance are deleted. The other expired paths are returned for external cleanup.
        """
        cutoff_version = self._aged(retain_hours)
        superseded = (
            (n, self._folder(n))
            for n in self._numbers()
            if n < cutoff_version.first_change and n != cutoff_version.base
        )
        return self._release(superseded) + self._abandoned_drafts(cutoff_version.number)

    @retry_on_conflict
    def drop_partitions(self, values: Collection[int]) -> list[str]:
        """Commit the given partition values as dropped, then clean up their directories as ``expire`` does."""
        snapshot = self.latest()
        partition_dirs = {f"{self.partition_by[0]}={value}" for value in values}
        if not partition_dirs:
            return []
        dropped = sorted({*snapshot.dropped_partitions, *values})
        self._publish(
            None,
            replace(snapshot, number=snapshot.number + 1, dropped_partitions=dropped),
        )
        return self._release(
            (number, f"{self._folder(number)}/{name}")
            for number in self._numbers()
            for name in files.children(self.spark, self._folder(number))
            if name in partition_dirs
        )

    def _condense(self, changes_df: DataFrame) -> DataFrame:
        """Return a possibly smaller set of changes that has the same effect when applied to the base."""
        return changes_df

    def _aged(self, hours: float) -> VersionMetadata:
        """Return the latest version that is at least ``hours`` old."""
        numbers = [0, *sorted(self._numbers())]
        cutoff_time = time.time() - hours * 3600
        cutoff_index = bisect_right(
            numbers,
            cutoff_time,
            lo=1,
            key=lambda number: self._version(number).written_at,
        )
        return self._version(numbers[cutoff_index - 1])

    def _release(self, version_paths: Iterable[tuple[int, str]]) -> list[str]:
        skipped_paths = []
        for number, path in version_paths:
            if number in self._written:
                files.remove_folder(self.spark, path)
            else:
                skipped_paths.append(path)
        return skipped_paths

    def _abandoned_drafts(self, max_version: int) -> list[str]:
        """List staging directories orphaned by killed runs, for versions that other writers have since committed."""
        staging_dirs = (
            name
            for name in files.children(self.spark, self.path)
            if name.startswith(f"{_STAGING_DIR}-")
        )
        return [
            f"{self.path}/{name}"
            for name in staging_dirs
            if int(name.split("-")[1]) <= max_version
        ]

    def _folder(self, number: int) -> str:
        group_dir = (
            f"/{_STORAGE_DIR}={number // FOLDERS_PER_SHELF}" if self.shelved else ""
        )
        return f"{self.path}{group_dir}/{VERSION}={number}"

    def _numbers(self) -> Iterator[int]:
        """Iterate over all stored version numbers, newest first."""
        if not self.shelved:
            return iter(files.list_partition_numbers(self.spark, self.path, VERSION))
        group_dirs = (
            f"{self.path}/{_STORAGE_DIR}={group}"
            for group in files.list_partition_numbers(
                self.spark, self.path, _STORAGE_DIR
            )
        )
        return (
            number
            for group_dir in group_dirs
            for number in files.list_partition_numbers(self.spark, group_dir, VERSION)
        )

    def _read_note(self, number: int) -> VersionMetadata:
        if number == 0:
            return self._unwritten
        return VersionMetadata(
            **json.loads(
                files.read_text(self.spark, f"{self._folder(number)}/{_VERSION_FILE}")
            )
        )

    def _scan(self, numbers: Sequence[int], version: VersionMetadata) -> DataFrame:
        schema = (
            StructType.fromJson(version.schema).add(VERSION, LongType()).toNullable()
        )
        if not numbers:
            return (
                self.spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*map(self._folder, numbers)).to(schema)
        dropped = list(version.dropped_partitions)
        return df.filter(~col(self.partition_by[0]).isin(dropped)) if dropped else df

    def _publish(
        self,
        df: DataFrame | None,
        version: VersionMetadata,
        batches: Collection[int | None] | None = None,
        apart: Sequence[DataFrame] = (),
    ) -> None:
        """Commit a version's data and metadata. If ``df`` is None, the commit is metadata-only."""
        staging_name = f"{_STAGING_DIR}-{version.number}-{uuid.uuid4().hex}"
        staging_path = f"{self.path}/{staging_name}"
        target_path = self._folder(version.number)
        try:
            if df is not None:
                version = self._fill(
                    staging_path,
                    [df, *(extra_df.to(df.schema) for extra_df in apart)],
                    version,
                    batches,
                )
            files.write_text(
                self.spark,
                f"{staging_path}/{_VERSION_FILE}",
                json.dumps(asdict(version) | {"written_at": time.time()}),
            )
            files.make_folder(self.spark, target_path.rpartition("/")[0])
            committed = self.latest().number < version.number and files.rename(
                self.spark, staging_path, target_path
            )
            # If the target was created concurrently, the rename does not fail: it moves the staging directory inside it.
            if committed and files.exists(self.spark, f"{target_path}/{staging_name}"):
                committed, staging_path = False, f"{target_path}/{staging_name}"
            if not committed:
                raise WriteConflict(
                    f"another writer committed version {version.number} of {self.name}"
                )
        finally:
            files.remove_folder(self.spark, staging_path)
        self._written.add(version.number)
        self._last_look = (time.monotonic(), version.number)

    def _fill(
        self,
        staging_path: str,
        dfs: Sequence[DataFrame],
        version: VersionMetadata,
        batches: Collection[int | None] | None,
    ) -> VersionMetadata:
        for df in dfs:
            df.write.options(**_PARQUET_OPTIONS).partitionBy(
                *self.partition_by
            ).parquet(staging_path, mode="append")
        if not self.counts_batches:
            return version
        if batches is None:
            batches = [self._highest_batch(staging_path)]
        batch_ids = (
            batch_id
            for batch_id in (version.last_batch, *batches)
            if batch_id is not None
        )
        return replace(version, last_batch=max(batch_ids, default=None))

    def _highest_batch(self, staging_path: str) -> int | None:
        data_paths = [
            f"{staging_path}/{name}"
            for name in files.children(self.spark, staging_path)
            if not name.startswith(("_", "."))
        ]
        if not data_paths:
            return None
        return (
            self.spark.read.schema("batch_id bigint")
            .parquet(*data_paths)
            .agg(F.max("batch_id"))
            .first()[0]
        )


def _merge_schemas(stored_schema: dict, incoming_schema: StructType) -> dict:
    columns = {
        column.name: column
        for column in StructType.fromJson(stored_schema).toNullable()
    }
    for column in incoming_schema.toNullable():
        stored_type = columns.setdefault(column.name, column).dataType
        if stored_type != column.dataType:
            raise TypeError(
                f"{column.name} is stored as {stored_type.simpleString()}, not {column.dataType.simpleString()}"
            )
    return StructType(list(columns.values())).jsonValue()
