"""Pack unsigned integers at a fixed width of 1 to 32 bits, least significant bit first.

A group of eight values is always byte-aligned, so each of the eight positions in a group can be
vectorised across all groups.
"""

from __future__ import annotations

import numpy as np

# At these widths the packed form is a plain array of little-endian integers.
_MACHINE_WIDTHS = (8, 16, 32)


def required_bits(vocabulary_size: int) -> int:
    """Return the minimum bit width that fits every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(values: np.ndarray, bits: int) -> bytes:
    """Pack the values into ``ceil(len(values) * bits / 8)`` bytes."""
    if not 1 <= bits <= 32:
        raise ValueError("A width must be from 1 to 32 bits.")
    if len(values) and not 0 <= int(values.min()) <= int(values.max()) < 1 << bits:
        raise ValueError(f"A value does not fit in {bits} bits.")
    if bits in _MACHINE_WIDTHS:
        return values.astype(f"<u{bits // 8}").tobytes()
    groups = np.zeros((-(-len(values) // 8), bits), np.uint8)
    for position in range(8):
        byte_offset, shift = divmod(position * bits, 8)
        shifted = values[position::8].astype(np.uint64) << shift
        for byte in range(-(-(shift + bits) // 8)):
            groups[: len(shifted), byte_offset + byte] |= (shifted >> 8 * byte).astype(
                np.uint8
            )
    return groups.ravel()[: -(-len(values) * bits // 8)].tobytes()


def unpack(data: bytes | memoryview, bits: int, start: int, count: int) -> np.ndarray:
    """Unpack ``count`` values from index ``start`` as uint32, reading only the bytes needed."""
    first_group, skipped = divmod(start, 8)
    n_groups = -(-(skipped + count) // 8)
    packed = np.frombuffer(data, np.uint8)[
        first_group * bits : (first_group + n_groups) * bits
    ]
    if start < 0 or 8 * len(packed) < (skipped + count) * bits:
        raise ValueError("The packed data does not hold the values asked for.")
    if bits in _MACHINE_WIDTHS:
        return packed.view(f"<u{bits // 8}")[skipped : skipped + count].astype("<u4")
    padded = np.concatenate([packed, np.zeros(bits + 8, np.uint8)])
    values = np.empty((n_groups, 8), "<u4")
    for position in range(8):
        byte_offset, shift = divmod(position * bits, 8)
        words = np.ndarray(n_groups, "<u8", padded, offset=byte_offset, strides=bits)
        values[:, position] = (words >> shift) & ((1 << bits) - 1)
    return values.ravel()[skipped : skipped + count]
