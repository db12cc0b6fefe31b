"""Per-worker cache of token ids, to avoid re-encoding repeated words."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offblock.llm.support.words import (
    WHITE_SPACE,
    as_strings,
    byte_class,
    lookup_bytes,
    lengths_to_offsets,
    text_bytes,
)

# The standard pre-tokenisation regex for byte-level vocabularies. A token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CACHED_WORDS = 2**20

_LETTER = byte_class(string.ascii_letters.encode())
_PUNCTUATION = byte_class(string.punctuation.encode())
# Includes the UTF-8 lead bytes of all non-ASCII whitespace characters.
_PERHAPS_SPACE = WHITE_SPACE | byte_class(b"\xc2\xe1\xe2\xe3")


def build_id_lists(
    ids: np.ndarray | list[int], lengths: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), pa.array(ids, pa.int32())
    )


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class WordCache:
    """Caching wrapper for any string encoder that splits on `SPLIT_PATTERN`. Token ids are unchanged.

    Texts are split only where the pattern would split regardless of context: before the last
    whitespace character preceding a word, and between a letter and punctuation.
    """

    def __init__(self, encode: Callable[[list[str]], pa.ListArray]) -> None:
        self._encode = encode
        self._words = pa.array([], pa.large_string())
        self._ids = build_id_lists([], [])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = lookup_bytes(WHITE_SPACE, data[:-1]) & lookup_bytes(
            ~_PERHAPS_SPACE, data[1:]
        )
        # Ignore the lookahead at a text's last byte, since it reads into the next text.
        is_boundary[offsets - 1] = False
        is_boundary[1:-1] |= lookup_bytes(_LETTER, data[:-1]) & lookup_bytes(
            _PUNCTUATION, data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = as_strings(data, boundaries).dictionary_encode()
        return concat_lists(
            self._look_up(words.dictionary).take(words.indices),
            np.searchsorted(boundaries, offsets),
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._words, self._ids = (
                self._words[: CACHED_WORDS // 2],
                self._ids[: CACHED_WORDS // 2],
            )
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        if len(cache_misses := words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(cache_misses)
            )
            ids = pa.concat_arrays([self._ids, self._encode(cache_misses.to_pylist())])
            self._words, self._ids = pa.concat_arrays([self._words, cache_misses]), ids
        return self._ids.take(cache_indices)
