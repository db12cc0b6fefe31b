"""Split a batch of texts into words and word shingles, represented as 64-bit hashes."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest


def byte_class(members: bytes) -> np.ndarray:
    """Return a boolean lookup table marking which byte values are in `members`."""
    return np.isin(np.arange(256), list(members))


WHITE_SPACE = byte_class(b" \t\n\v\f\r")

# The increment and multipliers of the SplitMix64 generator.
_SEED = 0x9E3779B97F4A7C15
_MULTIPLIER = 0xBF58476D1CE4E5B9
_LAST_MULTIPLIER = 0x94D049BB133111EB

# Spans up to this length use vectorized hashing, eight bytes at a time.
_SHORT_SPAN_BYTES = 32
_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Text i has words `offsets[i]:offsets[i + 1]`. `starts` and `ends` are byte offsets in the concatenated texts."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. This is the inverse of `text_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def lookup_bytes(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute `table[data]` for a table of 256 bytes or booleans, without upcasting `data` to an index array."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Split texts into hashed words, lowercasing ASCII letters."""
    data, offsets = text_bytes(texts)
    in_word = lookup_bytes(~separators, data)
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = in_word[1:] & in_word[:-1]
    mid_word[offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
    return Words(
        hash_spans(data.tobytes().lower(), starts, ends),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of `data[start:end]` for each span."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix(
        lengths, uint64_view[starts] & _PREFIX_MASKS.take(lengths, mode="clip")
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        chunks = uint64_view[starts[pending] + offset] & _PREFIX_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix(hashes[pending], chunks)
        pending = pending[remaining > 8]
    hashes[pending] = [
        xxh3_64_intdigest(data[a:b])
        for a, b in zip(starts[pending], ends[pending], strict=True)
    ]
    return hashes


def mix(*columns: np.ndarray) -> np.ndarray:
    """Combine 64-bit columns into one well-distributed hash per row. Column order matters."""
    state = np.full(len(columns[0]), _SEED, np.uint64)
    shifted = np.empty_like(state)
    for column in columns:
        state += column.view(np.uint64)
        state *= _MULTIPLIER
        state ^= np.right_shift(state, 32, out=shifted)
    state *= _LAST_MULTIPLIER
    state ^= np.right_shift(state, 29, out=shifted)
    return state


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive words."""
    n_windows = max(len(hashes) - width + 1, 0)
    return mix(*(hashes[shift : shift + n_windows] for shift in range(width)))


def shingles(words: Words, width: int) -> list[np.ndarray]:
    """Return each text's shingles in order. A text under `width` words has one shingle, or none if it has no words."""
    window_hashes = hash_windows(words.hashes, width)

    def get_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start >= width:
            return window_hashes[start : stop - width + 1]
        return hash_windows(words.hashes[start:stop], max(stop - start, 1))

    return [
        get_shingles(start, stop) for start, stop in pairwise(words.offsets.tolist())
    ]


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. ASCII letters are case-insensitive."""
    return [distinct(hashes) for hashes in shingles(split_words(texts), width)]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. Several times faster than `np.unique` on short arrays."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
