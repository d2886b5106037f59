"""Stream VByte: byte-aligned encoding of 32-bit integers, with lengths stored separately from the data.

Each integer takes one to four little-endian data bytes. A control byte stores the lengths (minus one) of four
integers as 2-bit fields, starting from the least significant bits. Decoding is therefore branchless: a lookup table
maps each control byte to a mask of which of its four integers' 16 bytes are present in the data.
See Lemire, Kurz and Rupp, "Stream VByte: faster byte-oriented integer compression" (2018).
"""

import numpy as np

SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None, None] >> SHIFTS[:, None]) % 4
).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit integers as control bytes and data bytes."""
    values = values.astype("<u4")
    extra_bytes = np.zeros(control_size(len(values)) * 4, np.uint8)
    for bits in (8, 16, 24):
        extra_bytes[: len(values)] += values >= 1 << bits
    control = np.bitwise_or.reduce(
        [extra_bytes[i::4] << shift for i, shift in enumerate(SHIFTS)]
    )
    return control, values.view(np.uint8)[_byte_mask(control, len(values))]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` integers from the control and data bytes produced by ``encode``."""
    buffer = np.zeros(count * 4, np.uint8)
    buffer[_byte_mask(control, count)] = data
    return buffer.view("<u4")


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` integers."""
    return (count + 3) // 4


def _byte_mask(control: np.ndarray, count: int) -> np.ndarray:
    return BYTE_MASKS.take(control, axis=0).ravel()[: count * 4]
