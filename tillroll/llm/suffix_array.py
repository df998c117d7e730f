"""Suffix arrays over streams of token hashes, for finding substrings shared by multiple streams."""

from collections.abc import Sequence

import numpy as np

from tillroll.llm.hashing import hash_ngrams
from tillroll.llm.sections import Tally


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes, using prefix doubling on those that are still tied."""
    size = len(tokens)
    order = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    keys = tokens
    prefix_len = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied], keys = order[tied][key_order], keys[key_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[order[tied]] = (
            np.maximum.accumulate(np.where(is_group_start, tied, 0)) + 1
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        starts = order[tied]
        keys = ranks[starts] * (size + 1) + ranks[np.minimum(starts + prefix_len, size)]
        prefix_len = 2 * prefix_len
    return order


def compute_repeat_frequencies(
    streams: Sequence[np.ndarray], length: int, global_counts: Tally = Tally()
) -> list[np.ndarray]:
    """For each token of each stream, return the maximum number of streams sharing an n-gram that covers the token.

    N-grams have ``length`` tokens. Longer repeats consist of them, so are fully covered. Tokens in no repeat get 1.
    ``global_counts`` holds total counts for n-grams that also occur outside ``streams``, keyed by ``hash_ngrams``.
    """
    # Append a unique separator to each stream so that repeats cannot cross stream boundaries.
    tokens = np.concatenate(
        [
            np.append(stream, np.uint64(stream_id))
            for stream_id, stream in enumerate(streams)
        ]
    )
    sizes = np.array([len(stream) + 1 for stream in streams])
    suffix_array = build_suffix_array(tokens)

    matches = np.arange(1, len(suffix_array))
    for offset in range(length):
        previous, current = (
            tokens.take(suffix_array[ranks] + offset, mode="clip")
            for ranks in (matches - 1, matches)
        )
        matches = matches[previous == current]
    is_interval_start = np.ones(len(suffix_array), bool)
    is_interval_start[matches] = False
    interval_ids = np.cumsum(is_interval_start) - 1

    pair_keys = np.sort(
        interval_ids * len(streams)
        + np.repeat(np.arange(len(streams)), sizes)[suffix_array]
    )
    stream_counts = np.bincount(
        pair_keys[np.append(True, pair_keys[1:] != pair_keys[:-1])] // len(streams)
    )
    ngram_freqs = np.empty(len(suffix_array), np.int64)
    ngram_freqs[suffix_array] = stream_counts[interval_ids]
    if len(global_counts.keys):
        counts = global_counts.of(hash_ngrams(tokens, length))
        ngram_freqs[: len(counts)] = np.maximum(ngram_freqs[: len(counts)], counts)
    max_freqs = ngram_freqs.copy()
    for offset in range(1, length):
        np.maximum(max_freqs[offset:], ngram_freqs[:-offset], out=max_freqs[offset:])
    return [
        stream_freqs[:-1] for stream_freqs in np.split(max_freqs, np.cumsum(sizes)[:-1])
    ]
