"""Variable-byte encoding of unsigned 32-bit integers in one to four bytes each, with lengths stored separately.

This is Stream VByte (Lemire, Kurz and Rupp 2018). A control byte holds the lengths of four integers, two bits each,
lowest bits first. All control bytes come first, followed by the little-endian data bytes; the last group of four is
zero-padded. No byte depends on the previous one, so one table lookup per control byte decodes a whole array.
"""

import numpy as np

_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1

# For each control byte, a mask of which of the 16 bytes of its four integers are stored.
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def _group_count(count: int) -> int:
    return (count + 3) // 4


def pack(numbers: np.ndarray) -> bytes:
    padded = np.zeros((_group_count(len(numbers)), 4), "<u4")
    padded.ravel()[: len(numbers)] = numbers
    codes = (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return (
        control.tobytes()
        + padded.ravel()
        .view(np.uint8)[_BYTE_MASKS.take(control, axis=0).ravel()]
        .tobytes()
    )


def unpack(packed: bytes | memoryview, count: int) -> np.ndarray:
    control, data = np.split(np.frombuffer(packed, np.uint8), [_group_count(count)])
    padded = np.zeros(16 * len(control), np.uint8)
    padded[_BYTE_MASKS.take(control, axis=0).ravel()] = data
    return padded.view("<u4")[:count]
