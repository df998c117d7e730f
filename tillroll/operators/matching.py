"""Pre-filter a large table to the rows a join or aggregation can affect, so only those are shuffled.

Keys are compared by hash. This allows false positives but no false negatives, so the exact join or aggregation
that follows gives the same result as it would on the full table.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    shiftright,
    xxhash64,
)

from tillroll.runtime import cached

# Hashes are packed into this many buckets, at four bytes per hash. Broadcasting one row per hash would take sixty.
NUM_BUCKETS = 1 << 18
MAX_BROADCAST_HASHES = 24_000_000


def key_hashes(rows: DataFrame, key: Sequence[str | Column]) -> DataFrame:
    """Return the ``key_hash`` of each row. Equal keys only produce the same hash if their data types match."""
    return rows.select(xxhash64(*key).alias("key_hash"))


def find_duplicate_hashes(hashes: DataFrame) -> DataFrame:
    """Return the hashes that occur more than once."""
    return hashes.groupBy("key_hash").count().filter("count > 1").drop("count")


def pack_hashes(hashes: DataFrame) -> DataFrame:
    """Pack hashes into buckets of 32-bit fingerprints, the format that ``KeyHashFilter`` expects."""
    bucket_id, fingerprint = _halves(col("key_hash"))
    return (
        hashes.repartition(bucket_id)
        .groupBy(bucket_id.alias("hash_list"))
        .agg(collect_set(fingerprint).alias("hash_rests"))
    )


class KeyHashFilter:
    """Splits rows by whether their key hash is in a set built by ``pack_hashes``.

    The hashes are counted unless the caller passes an upper bound as ``at_most``. If there are too many to
    broadcast, every row is treated as a possible match.
    """

    def __init__(
        self,
        buckets: DataFrame,
        key: Sequence[str | Column],
        at_most: int | None = None,
    ):
        if at_most is None:
            at_most = buckets.agg(F.sum(F.size("hash_rests"))).first()[0] or 0
        self._lists = broadcast(buckets) if at_most <= MAX_BROADCAST_HASHES else None
        bucket_id, fingerprint = _halves(xxhash64(*key))
        self._is_listed = (col("hash_list") == bucket_id) & array_contains(
            "hash_rests", fingerprint
        )

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows that may match one of the keys."""
        return (
            rows
            if self._lists is None
            else rows.join(self._lists, self._is_listed, "left_semi")
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the remaining rows, which definitely match none of the keys."""
        return (
            rows.limit(0)
            if self._lists is None
            else rows.join(self._lists, self._is_listed, "left_anti")
        )


@contextmanager
def shared_hashes(
    table: DataFrame, batch: DataFrame, key: Sequence[str | Column], batch_size: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the hashes of table keys that may also be in the batch, and a subset of the table with all their rows.

    Matching rows are cached until the context exits, so the table is scanned once. For a batch too large to
    broadcast, the hashes are shuffled instead, nothing is cached and the subset is the whole table.
    """
    batch_hashes = key_hashes(batch, key)
    if batch_size > MAX_BROADCAST_HASHES:
        yield key_hashes(table, key).join(batch_hashes, "key_hash", "left_semi"), table
    else:
        with cached(
            KeyHashFilter(pack_hashes(batch_hashes), key, at_most=batch_size).among(
                table
            ),
            eager=False,
        ) as matches:
            yield key_hashes(matches, key), matches


def build_key_filter(
    rows: DataFrame, key: Sequence[str | Column], size: int
) -> KeyHashFilter:
    """Build a filter from the keys of ``size`` rows. Above the broadcast limit, the distinct hashes are counted."""
    return KeyHashFilter(
        pack_hashes(key_hashes(rows, key)),
        key,
        at_most=size if size <= MAX_BROADCAST_HASHES else None,
    )


@contextmanager
def repeats_in(rows: DataFrame, key: Sequence[str]) -> Iterator[KeyHashFilter]:
    """Yield a filter for the keys that may have duplicates. Its hashes are cached until the context exits."""
    with cached(
        pack_hashes(find_duplicate_hashes(key_hashes(rows, key))), eager=False
    ) as buckets:
        yield KeyHashFilter(buckets, key)


def _halves(key_hash: Column) -> tuple[Column, Column]:
    return key_hash.bitwiseAND(NUM_BUCKETS - 1), shiftright(key_hash, 32).cast("int")
