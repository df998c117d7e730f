"""Extract the main text of web pages by removing boilerplate shared across a host's pages.

Each page becomes a token stream: the words of each block, wrapped in tags for the block's layout slot. A host's streams
are concatenated, and a suffix array finds long substrings that occur on multiple distinct pages. Blocks covered by
these repeats are boilerplate; unique blocks are kept. Repetition cannot identify reader comments or the menu of a
single-page host, so content that the markup places outside the article is also removed.
"""

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from tillroll.llm.columns import encode_utf8, with_struct_fields
from tillroll.llm.hashing import hash_words, hash_ngrams
from tillroll.llm.html_blocks import ARTICLE, UNMARKED, Block, extract_blocks
from tillroll.llm.sections import (
    STATE_TOPIC,
    PartialAggregate,
    HostSections,
    Tally,
    TotalsByTopic,
    restore_keys,
)
from tillroll.llm.steps import broadcast_if_small
from tillroll.llm.suffix_array import compute_repeat_frequencies
from tillroll.llm.urls import extract_host
from tillroll.llm.workers import map_to_struct
from tillroll.runtime import materialize

# A repeated block is boilerplate if this fraction of its slot's words is repeated, or it is on this fraction of pages.
TEMPLATE_SLOT_SHARE = 0.8
TEMPLATE_PAGE_SHARE = 0.5
# Articles quote and copy each other, so article blocks must appear on nearly all pages and meet a minimum page count.
ARTICLE_PAGE_SHARE = 0.9
ARTICLE_MIN_PAGES = 8

# Topics for the aggregates exchanged between a host's sections.
_COPIES = "copies"
_SHORT_HASHES = "short hashes"
_SUBSTRINGS = "substrings"
_SIZES = "sizes"
# Size of a host's short hash space per byte of HTML, chosen to keep collisions rare.
_SHORT_HASHES_PER_BYTE = 4
# Keys for a host's statistics. The first two are base offsets to which a 32-bit slot is added.
_WORDS = 0
_REPEATED_WORDS = 1 << 32
_PAGES = 2 << 32


def extract_main_texts(
    pages: DataFrame,
    min_tokens: int = 6,
    section_pages: int = 256,
    section_bytes: int = 1 << 23,
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_chars`` for each row of ``pages`` (page_id, url, html).

    Blocks are joined with newlines, in page order. ``repeated_blocks`` counts those removed as repeats of at least
    ``min_tokens`` tokens, and ``marked_blocks`` counts those removed based on markup alone.

    A host with more than ``section_pages`` pages or ``section_bytes`` of HTML is hash-partitioned by page_id and url
    into sections of that size, each with its own suffix array, so task size does not grow with host size. Pages per
    substring, words per slot and the page count are aggregated over the whole host, so results do not depend on these
    two limits. Across sections, pages and substrings are compared by hash. A substring's full hash is sent only if
    another section has the same short hash.

    Null HTML yields empty text, and pages without a host are grouped as one host. Pages with identical blocks count as
    one page, but duplicate input rows each produce an output row. Other columns are ignored.
    """
    pages_with_host = pages.select(
        "page_id", "url", "html", xxhash64(extract_host(col("url"))).alias("host")
    )
    host_bytes = coalesce(F.sum(octet_length("html")), lit(0))
    sections_needed = greatest(F.count("*") / section_pages, host_bytes / section_bytes)
    large_hosts = (
        pages_with_host.groupBy("host")
        .agg(ceil(sections_needed).alias("sections"), host_bytes.alias("host_bytes"))
        .filter("sections > 1")
    )
    parsed = with_struct_fields(
        pages_with_host,
        map_to_struct(
            encode_utf8(col("html")), _parse_and_pack, "digest long, blocks binary"
        ),
    ).drop("html")
    section_id = pmod(xxhash64("page_id", "url"), coalesce("sections", lit(1)))
    sectioned_pages = parsed.join(
        broadcast_if_small(materialize(large_hosts, "hosts")), "host", "left"
    ).withColumn("section", section_id)

    def extract_section(rows: pa.Table, told: TotalsByTopic) -> pa.Table:
        blocks = [_unpack_blocks(packed) for packed in rows["blocks"].to_pylist()]
        boilerplate_flags = detect_boilerplate(blocks, min_tokens, told)
        texts, repeated_counts, marked_counts = zip(
            *map(_build_main_text, blocks, boilerplate_flags), strict=True
        )
        counts = {
            "n_chars": [len(text) for text in texts],
            "repeated_blocks": repeated_counts,
            "marked_blocks": marked_counts,
        }
        return pa.table(
            {"page_id": rows["page_id"], "url": rows["url"], "text": texts} | counts
        )

    result_schema = StructType.fromDDL(
        "text string, n_chars long, repeated_blocks long, marked_blocks long"
    )
    sections = HostSections(sectioned_pages)
    sections.share(_COPIES, _emit_page_digests, combine=np.minimum)
    sections.share(
        _SHORT_HASHES, partial(_emit_short_hashes, min_tokens), by_place=True
    )
    sections.share(
        _SUBSTRINGS,
        partial(_emit_substring_counts, min_tokens),
        [_COPIES, _SHORT_HASHES],
        by_place=True,
    )
    sections.share(
        _SIZES,
        partial(_emit_slot_stats, min_tokens),
        [_COPIES, _SHORT_HASHES, _SUBSTRINGS],
    )
    return sections.apply(
        extract_section,
        StructType([*pages_with_host.schema[:2], *result_schema]),
        [_COPIES, _SIZES],
    )


def detect_boilerplate(
    pages: Sequence[Sequence[Block]], min_tokens: int, told: TotalsByTopic | None = None
) -> list[list[bool]]:
    """Flag the blocks in one host's pages that repetition identifies as part of the host's template.

    If the pages are only one section of the host, ``told`` holds the host-level totals and their block frequencies.
    """
    told, digests = told or {}, [_hash_page(blocks) for blocks in pages]
    distinct_pages = dict(zip(digests, pages, strict=True))
    if STATE_TOPIC in told:
        cached_counts = iter(told[STATE_TOPIC].values.tolist())
        block_frequencies = {
            digest: list(islice(cached_counts, len(distinct_pages[digest])))
            for digest in sorted(distinct_pages)
        }
    else:
        block_frequencies = _compute_block_frequencies(
            distinct_pages, _build_token_streams(distinct_pages), min_tokens, Tally()
        )
    host_stats = zip(
        *(array.tolist() for array in told.get(_SIZES, Tally())), strict=True
    )
    stats = dict(_compute_slot_stats(distinct_pages, block_frequencies, told)) | dict(
        host_stats
    )

    def is_template(block: Block, count: int) -> bool:
        slot, zone, _ = block
        if zone == ARTICLE:
            return count >= max(ARTICLE_MIN_PAGES, ARTICLE_PAGE_SHARE * stats[_PAGES])
        is_repeated_slot = (
            stats[_REPEATED_WORDS + slot] >= TEMPLATE_SLOT_SHARE * stats[_WORDS + slot]
        )
        return is_repeated_slot or count > TEMPLATE_PAGE_SHARE * stats[_PAGES]

    def flag_blocks(blocks: Sequence[Block], counts: list[int]) -> list[bool]:
        # A page with no unique block duplicates other pages, so treat its least frequent blocks as its content.
        min_count = min(counts, default=1)
        return [
            count > min_count and is_template(block, count)
            for block, count in zip(blocks, counts, strict=True)
        ]

    return [
        flag_blocks(blocks, block_frequencies[digest])
        for digest, blocks in zip(digests, pages, strict=True)
    ]


def _compute_block_frequencies(
    pages: Mapping[int, Sequence[Block]],
    streams: Sequence[np.ndarray],
    min_tokens: int,
    host_counts: Tally,
) -> dict[int, list[int]]:
    """Count how many of the host's pages contain each block of the given distinct pages."""
    token_frequencies = compute_repeat_frequencies(streams, min_tokens, host_counts)
    return dict(
        zip(
            pages,
            map(_count_pages_per_block, pages.values(), token_frequencies),
            strict=True,
        )
    )


def _compute_slot_stats(
    pages: Mapping[int, Sequence[Block]],
    block_frequencies: Mapping[int, list[int]],
    told: TotalsByTopic,
) -> Counter:
    """Compute these distinct pages' contribution to the host's page count and per-slot total and repeated words."""
    stats = Counter()
    for (digest, blocks), weight in zip(
        pages.items(), _compute_page_weights(pages, told), strict=True
    ):
        stats[_PAGES] += weight
        for (slot, _, text), count in zip(
            blocks, block_frequencies[digest], strict=True
        ):
            word_count = weight * _count_words(text)
            stats[_WORDS + slot] += word_count
            stats[_REPEATED_WORDS + slot] += word_count * (count > 1)
    return stats


def _compute_page_weights(digests: Iterable[int], told: TotalsByTopic) -> list[int]:
    """Return 1 for each page counted by this section, and 0 for duplicates counted by an earlier section."""
    duplicates = set(told.get(_COPIES, Tally()).keys.tolist())
    return [int(digest not in duplicates) for digest in digests]


def _emit_page_digests(rows: pa.Table, _: TotalsByTopic) -> PartialAggregate:
    return PartialAggregate(
        Tally(
            rows["digest"].to_numpy().view(np.uint64), rows["section"].to_numpy()
        ).totals(np.minimum)
    )


def _emit_short_hashes(
    min_tokens: int, rows: pa.Table, _: TotalsByTopic
) -> PartialAggregate:
    substring_hashes = _hash_substrings(
        _build_token_streams(_get_distinct_pages(rows)), min_tokens
    )
    short_hashes = _deduplicate_sorted(
        _shorten_hashes(np.sort(np.concatenate(substring_hashes)), rows)
    )
    return PartialAggregate(Tally(short_hashes, np.ones(len(short_hashes), np.int64)))


def _emit_substring_counts(
    min_tokens: int, rows: pa.Table, told: TotalsByTopic
) -> PartialAggregate:
    pages = _get_distinct_pages(rows)
    substring_hashes = _hash_substrings(_build_token_streams(pages), min_tokens)
    weighted_hashes = zip(
        substring_hashes, _compute_page_weights(pages, told), strict=True
    )
    sorted_hashes = np.sort(
        np.concatenate(
            [
                _deduplicate_sorted(np.sort(hashes)) if weight else hashes[:0]
                for hashes, weight in weighted_hashes
            ]
        )
    )
    keys = _find_shared_candidates(substring_hashes, rows, told)
    return PartialAggregate(
        Tally(
            keys,
            sorted_hashes.searchsorted(keys, "right")
            - sorted_hashes.searchsorted(keys),
        )
    )


def _emit_slot_stats(
    min_tokens: int, rows: pa.Table, told: TotalsByTopic
) -> PartialAggregate:
    """Emit the section's slot statistics, saving block frequencies as state to avoid rebuilding the suffix array."""
    pages = _get_distinct_pages(rows)
    streams = _build_token_streams(pages)
    candidates = _find_shared_candidates(
        _hash_substrings(streams, min_tokens), rows, told
    )
    host_counts = restore_keys(
        told.get(_SUBSTRINGS, Tally()), candidates, rows["sections"][0].as_py()
    )
    block_frequencies = _compute_block_frequencies(
        pages, streams, min_tokens, host_counts
    )
    stats = _compute_slot_stats(pages, block_frequencies, told)
    counts = np.fromiter(
        chain.from_iterable(block_frequencies[digest] for digest in sorted(pages)),
        np.int64,
    )
    return PartialAggregate(
        Tally(
            np.fromiter(stats, np.uint64), np.fromiter(stats.values(), np.int64)
        ).totals(),
        counts,
    )


def _hash_substrings(streams: Sequence[np.ndarray], length: int) -> list[np.ndarray]:
    """Return the n-gram hashes of each stream, computed in a single ``hash_ngrams`` call."""
    hashes = np.split(
        hash_ngrams(np.concatenate(streams), length),
        np.cumsum([*map(len, streams)])[:-1],
    )
    return [
        chunk[: max(len(stream) - length + 1, 0)]
        for chunk, stream in zip(hashes, streams, strict=True)
    ]


def _find_shared_candidates(
    substring_hashes: Sequence[np.ndarray], rows: pa.Table, told: TotalsByTopic
) -> np.ndarray:
    """Return the section's sorted, distinct substring hashes whose short hash also occurs in another section."""
    hashes = _deduplicate_sorted(np.sort(np.concatenate(substring_hashes)))
    short_hashes = _shorten_hashes(hashes, rows)
    shared_counts = restore_keys(
        told.get(_SHORT_HASHES, Tally()),
        _deduplicate_sorted(short_hashes),
        rows["sections"][0].as_py(),
    )
    return hashes[shared_counts.of(short_hashes) > 0]


def _shorten_hashes(hashes: np.ndarray, rows: pa.Table) -> np.ndarray:
    """Scale hashes down to the host's short hash space, preserving their order."""
    return hashes // np.uint64(
        (2**64 - 1) // (_SHORT_HASHES_PER_BYTE * rows["host_bytes"][0].as_py() + 1)
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _get_distinct_pages(rows: pa.Table) -> dict[int, list[Block]]:
    packed_by_digest = dict(
        zip(rows["digest"].to_pylist(), rows["blocks"].to_pylist(), strict=True)
    )
    return {
        digest: _unpack_blocks(packed) for digest, packed in packed_by_digest.items()
    }


def _parse_and_pack(html: bytes) -> tuple[int, bytes]:
    blocks = extract_blocks(html.decode())
    payload = json.dumps(
        list(zip(*blocks, strict=True)), ensure_ascii=False, separators=(",", ":")
    ).encode()
    return _hash_page(blocks), len(payload).to_bytes(4, "big") + pa.Codec(
        "zstd", 3
    ).compress(payload, asbytes=True)


def _unpack_blocks(packed: bytes) -> list[Block]:
    payload = pa.decompress(
        packed[4:], int.from_bytes(packed[:4], "big"), "zstd", asbytes=True
    )
    return list(zip(*json.loads(payload), strict=True))


def _count_words(text: str) -> int:
    return text.count(" ") + 1


def _encode_tagged_text(blocks: Sequence[Block]) -> bytes:
    return " ".join(f"<{slot}> {text} </{slot}>" for slot, _, text in blocks).encode()


def _hash_page(blocks: Sequence[Block]) -> int:
    """Hash a page's token stream to a value that fits in a signed long."""
    return xxh3_64_intdigest(_encode_tagged_text(blocks)) >> 1


def _build_token_streams(pages: Mapping[int, Sequence[Block]]) -> list[np.ndarray]:
    return hash_words([_encode_tagged_text(blocks) for blocks in pages.values()])


def _count_pages_per_block(
    blocks: Sequence[Block], pages_per_token: np.ndarray
) -> list[int]:
    """Return each block's page frequency: the highest page count reached by more than half of its words."""
    counts = []
    start = 1
    token_frequencies = pages_per_token.tolist()
    for _, _, text in blocks:
        word_count = _count_words(text)
        counts.append(
            sorted(token_frequencies[start : start + word_count])[(word_count - 1) // 2]
        )
        start += word_count + 2
    return counts


def _build_main_text(
    blocks: Sequence[Block], is_boilerplate: list[bool]
) -> tuple[str, int, int]:
    content_blocks = [
        block
        for block, is_flagged in zip(blocks, is_boilerplate, strict=True)
        if not is_flagged
    ]
    best_zone = max([UNMARKED, *(zone for _, zone, _ in content_blocks)])
    main_texts = [text for _, zone, text in content_blocks if zone == best_zone]
    return (
        "\n".join(main_texts),
        len(blocks) - len(content_blocks),
        len(content_blocks) - len(main_texts),
    )
