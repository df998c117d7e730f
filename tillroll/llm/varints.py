"""Byte-aligned variable-length encoding of 32-bit integers (Stream VByte; Lemire, Kurz and Rupp, 2018).

Each integer takes one to four little-endian data bytes. Its length is stored separately in two bits of a control byte,
starting from the lowest two. A table lookup on the control bytes then locates all data bytes without branching.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# For each control byte, a mask of which of the 16 bytes of its four integers are stored.
STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def control_size(count: int) -> int:
    return (count + 3) // 4


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned integers and return the control bytes and the data bytes."""
    numbers = np.ascontiguousarray(numbers, "<u4")
    extra_bytes = np.zeros(4 * control_size(len(numbers)), np.uint8)
    for limit in (1 << 8, 1 << 16, 1 << 24):
        extra_bytes[: len(numbers)] += numbers >= limit
    control = (
        extra_bytes[0::4]
        | extra_bytes[1::4] << 2
        | extra_bytes[2::4] << 4
        | extra_bytes[3::4] << 6
    )
    return (
        control.tobytes(),
        numbers.view(np.uint8)
        .take(_stored_byte_indices(control, len(numbers)))
        .tobytes(),
    )


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    numbers = np.zeros(count, "<u4")
    numbers.view(np.uint8)[
        _stored_byte_indices(np.frombuffer(control, np.uint8), count)
    ] = np.frombuffer(data, np.uint8)
    return numbers


def _stored_byte_indices(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(STORED_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count])
