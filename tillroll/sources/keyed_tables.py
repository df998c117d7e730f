"""Merge-on-read tables with one row per key, where a merge appends only the changed rows.

Late corrections can affect years of data. Rewriting every affected partition would rewrite most of a table on
each batch. Instead, new rows are appended and merged with the existing ones at read time, until a compaction
persists the merged rows. Most rows in a merge have no matching key, so key hashes are compared first and only
candidate matches are shuffled.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.types import StructType

from tillroll.operators import changes, matching
from tillroll.operators.fold import keep_latest
from tillroll.runtime import cached
from tillroll.sources.tables import (
    VERSION,
    SourceOffset,
    Table,
    VersionMetadata,
    retry_on_conflict,
)

_EXPIRED_FOLDER = "expired folder"
_EXPIRED_BATCH = "expired batch"
# A partition with at least this fraction of a merge's rows is large enough to justify one file per task.
_LARGE_PARTITION_SHARE = 0.05
# Up to this many rows (about 64 MB of sales lines), sorting by partition is cheaper than one write per partition.
_MAX_SORTED_ROWS = 200_000


class FeedExpired(LookupError):
    """Raised when a reader requests changes that are older than the retention period."""


class KeyedTable(Table):
    """A table that is updated by appending deltas. ``combine`` reduces them to one row per key.

    ``combine`` must be associative and preserve the table's columns; it may order rows by ``table_version``.
    Rows passed to ``overwrite`` must already be combined. In each partition column, all rows with the same key
    must have the same value or null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        counts_batches: bool = False,
    ):
        super().__init__(spark, path, schema, key, partition_by, counts_batches)
        self.combine = combine

    def read(self, version: VersionMetadata | None = None) -> DataFrame:
        """Return one row per key as of the given version, or the latest version by default."""
        version = version or self.latest()
        return self._combined(self.stored(version), version)

    def lookup(
        self, lookup_df: DataFrame, version: VersionMetadata | None = None
    ) -> DataFrame:
        """Return the current rows for the keys in ``lookup_df``."""
        version = version or self.latest()
        return self._combined(self.stored_for(lookup_df, version), version)

    def stored_for(self, lookup_df: DataFrame, version: VersionMetadata) -> DataFrame:
        """Return the stored, unmerged rows for the keys in ``lookup_df``.

        Unrelated partitions are pruned, and only rows with a matching key hash are shuffled.
        """
        stats = self._tally(lookup_df)
        stored_df = self._stored_in(self._partition_sizes(stats), version)
        candidates_df = matching.build_key_filter(
            lookup_df, self._typed_key(version), sum(row.size for row in stats)
        ).among(stored_df)
        keys_df = lookup_df.selectExpr(
            *(f"{name} AS wanted_{name}" for name in self.key)
        )
        return candidates_df.join(
            keys_df,
            expr(" AND ".join(f"{name} <=> wanted_{name}" for name in self.key)),
            "left_semi",
        )

    def write(
        self,
        df: DataFrame,
        version: VersionMetadata,
        mark: SourceOffset | None = None,
        whole: bool = False,
        **options,
    ) -> None:
        """Write like ``Table.write``, but rebalance incremental writes by partition to avoid small files."""
        super().write(
            df if whole else self._by_partition(df), version, mark, whole, **options
        )

    def _by_partition(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _tally(self, df: DataFrame, *extra_aggs: Column) -> list[Row]:
        """Collect the row count (``size``) and any extra aggregates for each table partition in ``df``."""
        return (
            df.groupBy(*self.partition_by)
            .agg(F.count("*").alias("size"), *extra_aggs)
            .collect()
        )

    def _partition_sizes(self, stats: Sequence[Row]) -> dict[str, dict]:
        """Return the row count for each non-null value of each partition column."""
        sizes = {name: Counter() for name in self.partition_by}
        for row in stats:
            for name in self.partition_by:
                if row[name] is not None:
                    sizes[name][row[name]] += row.size
        return sizes

    def _stored_in(
        self, partitions: dict[str, dict], version: VersionMetadata
    ) -> DataFrame:
        df = self.stored(version)
        for name, sizes in partitions.items():
            df = df.filter(col(name).isin(list(sizes)) | isnull(name))
        return df

    def _typed_key(self, version: VersionMetadata) -> list[Column]:
        stored_schema = StructType.fromJson(version.schema)
        return [col(name).cast(stored_schema[name].dataType) for name in self.key]

    def _condense(self, deltas_df: DataFrame) -> DataFrame:
        return self.combine(deltas_df)

    def _combined(self, df: DataFrame, version: VersionMetadata) -> DataFrame:
        combined_df = self.combine(df) if version.changes else df
        return combined_df.selectExpr(*(name for name in df.columns if name != VERSION))


class UpsertTable(KeyedTable):
    """A keyed table with upsert semantics and a change feed. Keys must not be null.

    Upserts and deletes append change feed records, and the current rows are the row images that no later change
    has superseded. The table and its feed therefore share one write and are always consistent. ``step`` is the
    sequence column that orders the changes within a write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        step: str,
        partition_by: Sequence[str] = (),
        counts_batches: bool = False,
    ):
        feed_schema = f"{schema}, change_type string"
        super().__init__(
            spark,
            path,
            feed_schema,
            key,
            self._newest_images,
            partition_by,
            counts_batches,
        )
        self.step = step

    def read(self, version: VersionMetadata | None = None) -> DataFrame:
        """Return one row per key as of the given version, or the latest version by default."""
        version = version or self.latest()
        order_expr = f"struct({VERSION}, {self.step})"
        new_df = changes.new_images(self.stored(version))
        old_df = changes.old_images(self._scan(version.changes, version))
        retraction_count = old_df.count() if version.changes else 0
        if not retraction_count:
            return new_df.drop(VERSION)
        key_filter = matching.KeyHashFilter(
            matching.pack_hashes(matching.key_hashes(old_df, self.key)),
            self.key,
            at_most=retraction_count,
        )
        retractions_df = old_df.selectExpr(
            *(f"{name} AS gone_{name}" for name in self.key), f"{order_expr} AS gone_at"
        )
        is_superseded = expr(
            " AND ".join(
                [
                    *(f"{name} = gone_{name}" for name in self.key),
                    f"{order_expr} < gone_at",
                ]
            )
        )
        current_df = key_filter.among(new_df).join(
            retractions_df, is_superseded, "left_anti"
        )
        return key_filter.others(new_df).unionByName(current_df).drop(VERSION)

    def count(self) -> int:
        """Count the current rows. Each old image retracts exactly one row, so the key columns need not be read."""
        return changes.signed(self.stored()).agg(F.sum("sign")).first()[0] or 0

    def feed(self, from_batch: int | None = None) -> DataFrame:
        """Return the changes from ``from_batch`` onward, or all unexpired changes by default.

        Earlier folders are not scanned. The table must have ``counts_batches`` enabled. Raises ``FeedExpired``
        rather than returning an incomplete feed.
        """
        version = self.latest()
        last_expired_batch = version.marks.get(_EXPIRED_BATCH, -(2**63))
        start_batch = last_expired_batch + 1 if from_batch is None else from_batch
        if start_batch <= last_expired_batch:
            raise FeedExpired(
                f"the changes of {self.name} up to batch {last_expired_batch} have expired"
            )

        def has_requested_batches(version_number: int) -> bool:
            last_batch = self._version(version_number).last_batch
            return last_batch is not None and last_batch >= start_batch

        folders = takewhile(
            has_requested_batches,
            self.writes_after(version.marks.get(_EXPIRED_FOLDER, 0), version),
        )
        return (
            self._scan(list(folders), version)
            .filter(col("batch_id") >= start_batch)
            .drop(VERSION)
        )

    def writes_after(
        self, after_version: int, version: VersionMetadata
    ) -> Iterator[int]:
        for version_number in super().writes_after(after_version, version):
            if version.includes(SourceOffset(_EXPIRED_FOLDER, version_number)):
                raise FeedExpired(
                    f"changes of {self.name} have expired unread; rebuild the tables that follow it"
                )
            yield version_number

    def overwrite(self, df: DataFrame, mark: SourceOffset | None = None) -> None:
        """Replace the table's contents with ``df``. Keys must be unique."""
        super().overwrite(changes.as_inserts(df), mark)

    @retry_on_conflict
    def upsert(
        self, df: DataFrame, mark: SourceOffset | None = None, only_later: bool = False
    ) -> None:
        """Update rows with matching keys and insert the rest, creating the table if needed. Keys must be unique.

        With ``only_later``, a row is ignored unless its ``step`` value is greater than that of the existing row.
        """
        version = self.latest()
        if version.number == 0:
            self.write(changes.as_inserts(df), version, mark, whole=True)
        elif not version.includes(mark):
            with cached(df, eager=False):
                self._merge(
                    df,
                    version,
                    mark,
                    partial(changes.upsert_feed, only_later=only_later),
                )

    @retry_on_conflict
    def upsert_in_steps(self, df: DataFrame, mark: SourceOffset | None = None) -> None:
        """Upsert a cached DataFrame in ``step`` order in a single write. Keys must be unique within each step."""
        version = self.latest()
        if not version.includes(mark):
            self._merge(df, version, mark, changes.stepwise_feed, in_steps=True)

    @retry_on_conflict
    def expire(self, retain_hours: float) -> list[str]:
        """Mark changes older than the retention period as expired, then release superseded folders for cleanup."""
        version = self.latest()
        cutoff_version = self._aged(retain_hours)
        if (
            cutoff_version.last_write > version.marks.get(_EXPIRED_FOLDER, 0)
            and cutoff_version.origin == version.origin
        ):
            expiry_offsets = {
                _EXPIRED_FOLDER: cutoff_version.last_write,
                _EXPIRED_BATCH: cutoff_version.last_batch,
            }
            offsets = version.marks | {
                name: offset
                for name, offset in expiry_offsets.items()
                if offset is not None
            }
            self._publish(
                None, replace(version, number=version.number + 1, marks=offsets)
            )
        return super().expire(retain_hours)

    def _merge(
        self,
        source_df: DataFrame,
        version: VersionMetadata,
        mark: SourceOffset | None,
        build_feed: Callable,
        in_steps: bool = False,
    ) -> None:
        """Append the change records for a cached DataFrame. Inserts into large partitions are not shuffled.

        A task that may write to several partitions first sorts all its rows. To avoid that sort, a large merge
        writes each of its large partitions separately.
        """
        stats = self._tally(source_df, _column_bounds(self.step).alias("steps"))
        row_count = sum(row.size for row in stats)
        steps = {step for row in stats for step in row.steps}
        partitions = self._partition_sizes(stats)
        key = self._typed_key(version)
        target_df = changes.drop_preimages(self._stored_in(partitions, version))
        with ExitStack() as stack:
            matched_hashes, candidates_df = stack.enter_context(
                matching.shared_hashes(target_df, source_df, key, row_count)
            )
            if in_steps and len(steps) > 1:
                matched_hashes = matched_hashes.union(
                    matching.find_duplicate_hashes(matching.key_hashes(source_df, key))
                )
            key_filter = matching.KeyHashFilter(
                stack.enter_context(
                    cached(matching.pack_hashes(matched_hashes), eager=False)
                ),
                key,
            )
            feed_df = build_feed(
                self._combined(key_filter.among(candidates_df), version),
                key_filter.among(source_df),
                self.key,
                self.step,
            )
            inserts_df = changes.as_inserts(key_filter.others(source_df))
            is_large_partition = _in_large_partition(partitions)
            rebalanced_df = self._by_partition(
                feed_df.unionByName(inserts_df.filter(~is_large_partition))
            )
            batches = steps if self.step == "batch_id" else None
            if partitions and row_count > _MAX_SORTED_ROWS:
                Table.write(
                    self,
                    rebalanced_df,
                    version,
                    mark,
                    batches=batches,
                    apart=_split_large_partitions(inserts_df, partitions),
                )
            else:
                Table.write(
                    self,
                    rebalanced_df.unionByName(inserts_df.filter(is_large_partition)),
                    version,
                    mark,
                    batches=batches,
                )

    def _newest_images(self, df: DataFrame) -> DataFrame:
        latest_df = keep_latest(
            df.filter(col("change_type") != changes.UPDATE_PREIMAGE),
            self.key,
            [VERSION, self.step],
        )
        return changes.new_images(latest_df)

    def _condense(self, feed_df: DataFrame) -> DataFrame:
        """Reduce the feed to net changes per key, keeping the old images that retract rows in the base data."""
        return changes.net_changes(feed_df, self.key, [VERSION, self.step])


def _column_bounds(column: str) -> Column:
    """Aggregate a column into an array of its minimum and maximum, plus null if it contains any nulls."""
    bounds = f"min({column}), max({column})"
    return expr(
        f"IF(count({column}) < count(*), array({bounds}, NULL), array({bounds}))"
    )


def _in_large_partition(partitions: dict[str, dict]) -> Column:
    """Return a predicate that is true for rows in a large partition. It never evaluates to null."""
    is_large = lit(True)
    for name, sizes in partitions.items():
        is_large &= col(name).isin(_find_large_partitions(sizes))
    return is_large.eqNullSafe(True)


def _split_large_partitions(
    df: DataFrame, partitions: dict[str, dict]
) -> list[DataFrame]:
    """Return one DataFrame per large partition, with literal partition values so that the writer skips its sort."""
    partition_dfs = [df]
    for name, sizes in partitions.items():
        values = [lit(value) for value in _find_large_partitions(sizes)]
        partition_dfs = [
            part.filter(col(name) == value).withColumn(name, value)
            for part in partition_dfs
            for value in values
        ]
    return partition_dfs


def _find_large_partitions(sizes: dict) -> list:
    min_rows = _LARGE_PARTITION_SHARE * sum(sizes.values())
    return [value for value, size in sizes.items() if size >= min_rows]
