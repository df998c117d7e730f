"""64-bit token and n-gram hashes that are deterministic across processes."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_tokens(tokens: Sequence[bytes | str]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def hash_words(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Hash the space-separated words of each text. Hashing is vectorized for words of up to 16 bytes."""
    data = b" ".join([b"", *texts, b" " * 16])
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    head = uint64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip")
    tail = uint64_view[starts + 8] & _BYTE_MASKS.take(lengths - 8, mode="clip")
    hashes = _mix_bits(_mix_bits(head + lengths.astype(np.uint64) * MULTIPLIER) + tail)
    long_indices = np.flatnonzero(lengths > 16)
    hashes[long_indices] = hash_tokens(
        [
            data[start:end]
            for start, end in zip(
                starts[long_indices].tolist(), ends[long_indices].tolist(), strict=True
            )
        ]
    )
    return np.split(
        hashes, starts.searchsorted(np.cumsum([len(text) + 1 for text in texts]))
    )[:-1]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each value in place. The mapping is bijective, so it introduces no collisions."""
    for shift in (32, 29):
        values ^= values >> np.uint64(shift)
        values *= MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine token hashes into one hash for each window of ``n`` consecutive tokens."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count]
    for offset in range(1, n):
        combined = (combined ^ (combined >> np.uint64(29))) * MULTIPLIER + hashes[
            offset : offset + count
        ]
    return combined
