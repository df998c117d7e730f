"""Host-level aggregation for hosts whose pages are split into sections.

Each section emits values under 64-bit keys. The keys are split into as many partitions as the host has sections, so a
partition is about the size of one section's output. They are shuffled as packed arrays, as there can be a key per word.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

_PARTITION_FIELDS = dict.fromkeys(("host", "sections", "section", "part"), pa.int64())
_MESSAGE_SCHEMA = pa.schema(
    _PARTITION_FIELDS
    | {"topic": pa.string(), "size": pa.int64(), "packed": pa.binary()}
)


class Tally(NamedTuple):
    """Parallel arrays of keys and non-negative values."""

    keys: np.ndarray = np.empty(0, np.uint64)
    values: np.ndarray = np.empty(0, np.int64)

    def totals(self, combine: np.ufunc = np.add) -> "Tally":
        """Reduce the values by key and return the result sorted by key."""
        order = np.argsort(self.keys)
        keys = self.keys[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        return Tally(keys[starts], combine.reduceat(self.values[order], starts))

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Look up ``keys``, returning 0 for missing ones. The tally must be sorted and reduced, as by ``totals``."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        indices = np.minimum(self.keys.searchsorted(keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], 0)

    def select(self, indexer: np.ndarray) -> "Tally":
        return Tally(self.keys[indexer], self.values[indexer])


# Host totals by topic, limited to those that differ from the section's own partial values.
TotalsByTopic = Mapping[str, Tally]
# The topic whose values hold the state (``note``) that a section saved in an earlier step.
STATE_TOPIC = "note"


class PartialAggregate(NamedTuple):
    """A section's partial totals (one value per key, sorted by key), plus state for its own later steps."""

    tally: Tally
    note: np.ndarray = np.empty(0, np.int64)


def concat_tallies(tallies: Iterable[Tally]) -> Tally:
    return Tally(*map(np.concatenate, zip(Tally(), *tallies, strict=True)))


def restore_keys(by_place: Tally, original_keys: np.ndarray, n_sections: int) -> Tally:
    """Map position-keyed (``by_place``) totals back to the keys that the section emitted."""
    order, starts = _partition_keys(original_keys, n_sections)
    ranks, partition_ids = np.divmod(by_place.keys.astype(np.int64), n_sections)
    return Tally(
        original_keys[order[starts[partition_ids] + ranks]], by_place.values
    ).totals()


class HostSections:
    """Rows grouped by ``host`` and ``section``. ``sections`` is the section count, or null for an unsplit host.

    All steps reuse the single shuffle that groups the rows by section.
    """

    def __init__(self, df: DataFrame):
        self.grouped = df.groupBy("host", "section")
        self.replies: dict[str, DataFrame] = {}

    def apply(
        self,
        function: Callable[[pa.Table, TotalsByTopic], pa.Table],
        schema: StructType,
        input_topics: Sequence[str],
    ) -> DataFrame:
        """Apply ``function`` to each section's rows and the totals that it received for ``input_topics``."""
        if not input_topics:
            return self.grouped.applyInArrow(lambda rows: function(rows, {}), schema)
        topic_replies = reduce(
            DataFrame.union, (self.replies[topic] for topic in input_topics)
        )
        cogrouped = self.grouped.cogroup(topic_replies.groupBy("host", "section"))
        return cogrouped.applyInArrow(
            lambda rows, replies: function(rows, _aggregate_replies(replies)), schema
        )

    def share(
        self,
        topic: str,
        compute_partial: Callable[[pa.Table, TotalsByTopic], PartialAggregate],
        input_topics: Sequence[str] = (),
        combine: np.ufunc = np.add,
        by_place: bool = False,
    ) -> None:
        """Merge the partial aggregates of each split host and publish the totals under ``topic`` for later steps.

        With ``by_place``, totals are keyed by position in the section's output, which is far more compact than the key.
        """

        def emit_partials(rows: pa.Table, host_totals: TotalsByTopic) -> pa.Table:
            header = {
                name: rows[name][0].as_py() for name in ("host", "sections", "section")
            } | {"topic": topic}
            n_sections = header["sections"]
            section = header["section"]
            if n_sections is None:
                return _MESSAGE_SCHEMA.empty_table()
            partial, state = compute_partial(rows, host_totals)
            order, starts = _partition_keys(partial.keys, n_sections)
            partitions = enumerate(np.split(order, starts[1:]))
            messages = [
                (header | {"part": partition_id}, partial.select(indices))
                for partition_id, indices in partitions
            ]
            state_tally = Tally(
                _first_partition_keys(len(state), n_sections, section), state
            )
            return _lists(
                [
                    *messages,
                    (header | {"part": section, "topic": STATE_TOPIC}, state_tally),
                ]
            )

        def merge_partials(partition: pa.Table) -> pa.Table:
            messages = [(row, _unpack_tally(row)) for row in partition.to_pylist()]
            totals = concat_tallies(
                partial for row, partial in messages if row["topic"] != STATE_TOPIC
            ).totals(combine)

            def get_changed_totals(row: dict, partial: Tally) -> Tally:
                values = totals.of(partial.keys)
                keys = (
                    _first_partition_keys(len(values), row["sections"], row["part"])
                    if by_place
                    else partial.keys
                )
                return Tally(keys, values).select(values != partial.values)

            return _lists(
                (
                    row,
                    (
                        partial
                        if row["topic"] == STATE_TOPIC
                        else get_changed_totals(row, partial)
                    ),
                )
                for row, partial in messages
            )

        schema = from_arrow_schema(_MESSAGE_SCHEMA)
        self.replies[topic] = (
            self.apply(emit_partials, schema, input_topics)
            .groupBy("host", "part")
            .applyInArrow(merge_partials, schema)
        )


def _partition_keys(keys: np.ndarray, n_sections: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that group sorted keys by partition, and each partition's start offset in that order."""
    partition_ids = (keys % n_sections).astype(np.min_scalar_type(n_sections))
    sizes = np.bincount(partition_ids, minlength=n_sections)
    return np.argsort(partition_ids, kind="stable"), np.cumsum(sizes) - sizes


def _first_partition_keys(count: int, n_sections: int, partition_id: int) -> np.ndarray:
    """Return the ``count`` smallest keys that map to a partition."""
    return np.arange(count, dtype=np.uint64) * n_sections + partition_id


def _aggregate_replies(replies: pa.Table) -> TotalsByTopic:
    rows = replies.to_pylist()
    topics = {row["topic"] for row in rows}
    return {
        topic: concat_tallies(
            _unpack_tally(row) for row in rows if row["topic"] == topic
        ).totals()
        for topic in topics
    }


def _lists(messages: Iterable[tuple[dict, Tally]]) -> pa.Table:
    rows = [
        header | _packed(tally, header["sections"])
        for header, tally in messages
        if len(tally.keys)
    ]
    return pa.Table.from_pylist(rows, _MESSAGE_SCHEMA)


def _packed(tally: Tally, n_sections: int) -> dict:
    """Compress a partition's delta-encoded sorted keys and its values, byte-shuffling them as most bytes are zero."""
    deltas = np.diff(tally.keys // n_sections, prepend=np.uint64(0))
    byte_planes = (
        np.column_stack([deltas, tally.values.astype(np.uint64)])
        .view(np.uint8)
        .T.copy()
        .tobytes()
    )
    # The low-order delta bytes have high entropy. Give them their own frame so the rest still compresses well.
    split_at = len(deltas) * (int(deltas.mean() / 2).bit_length() // 8)
    frames = (
        pa.compress(frame, "zstd", asbytes=True)
        for frame in (byte_planes[:split_at], byte_planes[split_at:])
        if frame
    )
    return {"size": len(byte_planes), "packed": b"".join(frames)}


def _unpack_tally(row: dict) -> Tally:
    byte_planes = np.frombuffer(
        pa.decompress(row["packed"], row["size"], "zstd"), np.uint8
    ).reshape(16, -1)
    deltas, values = byte_planes.T.copy().view(np.uint64).T
    return Tally(
        np.cumsum(deltas) * row["sections"] + row["part"], values.astype(np.int64)
    )
