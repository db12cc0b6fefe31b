"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 256, as deltas from the block minimum. The block layout is:

    minimum     4 bytes, little-endian
    width       1 byte: bit width of the delta at the chosen percentile
    exceptions  1 byte: number of deltas that exceed the bit width
    rest size   1 byte: bytes needed for the high bits of the largest exception
    bit planes  32 bytes per bit of width, least significant first: that bit of every delta
    positions   1 byte per exception
    high bits   the bits of each exception above the bit width, little-endian
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from offblock.llm.support.words import lengths_to_offsets

BLOCK_SIZE = 256

# An exception costs about two bytes, so saving one bit per value pays for up to one exception in 16 values.
PERCENTILE = 95

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("rest_size", "u1")]
)
_BIT_PLANE_BYTES = BLOCK_SIZE // 8


def encode_blocks(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array and return its bytes and block sizes. The last block is padded with the last value."""
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), mode="edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    ordered = np.sort(deltas, axis=1)
    widths = _bit_lengths(ordered[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1])
    max_packable = ((1 << widths) - 1).astype(np.uint32)
    block_ids, positions = np.divmod(
        np.flatnonzero(deltas > max_packable[:, None]), BLOCK_SIZE
    )
    counts = np.bincount(block_ids, minlength=len(blocks))
    high_sizes = (_bit_lengths(ordered[:, -1]) - widths + 7) // 8
    headers["width"], headers["exceptions"], headers["rest_size"] = (
        widths,
        counts,
        high_sizes,
    )

    block_sizes = (
        _HEADER.itemsize + _BIT_PLANE_BYTES * widths + counts * (1 + high_sizes)
    )
    starts = lengths_to_offsets(block_sizes)[:-1]
    data = np.zeros(block_sizes.sum(), np.uint8)
    _sliding_windows(data, _HEADER.itemsize)[starts] = headers.view(np.uint8).reshape(
        len(blocks), -1
    )
    for bit in range(widths.max()):
        plane = np.packbits(deltas & (1 << bit) != 0, axis=1)
        mask = widths > bit
        _sliding_windows(data, _BIT_PLANE_BYTES)[
            starts[mask] + _HEADER.itemsize + _BIT_PLANE_BYTES * bit
        ] = plane[mask]
    _, position_offsets, high_offsets = _locate_exceptions(headers, starts)
    data[position_offsets] = positions
    high_bits = deltas[block_ids, positions] >> widths[block_ids]
    for byte in range(high_sizes.max()):
        mask = high_sizes[block_ids] > byte
        data[high_offsets[mask] + byte] = high_bits[mask] >> 8 * byte & 0xFF
    return data, block_sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets in `starts`, which must not be empty."""
    headers = _sliding_windows(data, _HEADER.itemsize)[starts].view(_HEADER).ravel()
    deltas = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for bit in reversed(range(headers["width"].max())):
        plane = np.zeros((len(starts), _BIT_PLANE_BYTES), np.uint8)
        mask = headers["width"] > bit
        plane[mask] = _sliding_windows(data, _BIT_PLANE_BYTES)[
            starts[mask] + _HEADER.itemsize + _BIT_PLANE_BYTES * bit
        ]
        deltas <<= 1
        deltas |= np.unpackbits(plane).reshape(-1, BLOCK_SIZE)
    block_ids, position_offsets, high_offsets = _locate_exceptions(headers, starts)
    high_bits = np.zeros(len(block_ids), np.uint32)
    for byte in range(headers["rest_size"].max()):
        mask = headers["rest_size"][block_ids] > byte
        high_bits[mask] |= data[high_offsets[mask] + byte].astype(np.uint32) << 8 * byte
    deltas[block_ids, data[position_offsets]] |= (
        high_bits << headers["width"][block_ids]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _sliding_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose row i is `data[i : i + length]`."""
    return sliding_window_view(data, length, writeable=data.flags.writeable)


def _locate_exceptions(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each exception's block index and the byte offsets of its position and its high bits."""
    counts = headers["exceptions"].astype(np.int64)
    block_ids = np.repeat(np.arange(len(headers)), counts)
    ordinals = np.arange(len(block_ids)) - lengths_to_offsets(counts)[block_ids]
    offsets = (
        starts + _HEADER.itemsize + _BIT_PLANE_BYTES * headers["width"].astype(np.int64)
    )[block_ids]
    return (
        block_ids,
        offsets + ordinals,
        offsets + counts[block_ids] + ordinals * headers["rest_size"][block_ids],
    )
