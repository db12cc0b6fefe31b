"""Document-level text statistics, transformed to be approximately Gaussian.

Counts and lengths are log-transformed, and ratios are square-root-transformed. No statistic uses a
word list, so they work for any language with space-separated words. Each text is smoothed as if a
few ordinary words were added to it, so that very short texts do not get extreme values by chance.
"""

import string

import numpy as np
import pyarrow as pa

from offblock.llm.support.words import (
    WHITE_SPACE,
    byte_class,
    distinct,
    offsets_to_parent_indices,
    shingles,
    split_words,
    text_bytes,
)

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "doubled_words",
    "word_variety",
    "repeated_phrases",
)

_BYTE_CLASSES = {
    "space": WHITE_SPACE,
    # A non-ASCII character counts as one lowercase letter.
    "small": byte_class(string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100))),
    "continuation": byte_class(bytes(range(0x80, 0xC0))),
    "capital": byte_class(string.ascii_uppercase.encode()),
    "digit": byte_class(string.digits.encode()),
    "punctuation": byte_class(b".,;:?'\"-()"),
    "symbol": np.full(256, True),
}
_BYTE_TO_CLASS = np.argmax(list(_BYTE_CLASSES.values()), axis=0).astype(np.uint8)

_SHORT_WORD_BYTES, _PHRASE_WORDS = 3, 4
_PLAIN_WORDS, _PLAIN_WORD_LENGTH = 15, 5


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in `STATISTICS`."""
    data, offsets = text_bytes(texts)
    class_counts = np.bincount(
        offsets_to_parent_indices(offsets) * len(_BYTE_CLASSES)
        + _BYTE_TO_CLASS.take(data),
        minlength=len(texts) * len(_BYTE_CLASSES),
    )
    char_counts = dict(
        zip(_BYTE_CLASSES, class_counts.reshape(-1, len(_BYTE_CLASSES)).T, strict=True)
    )
    n_visible_chars = (
        np.diff(offsets) - char_counts["space"] - char_counts["continuation"]
    )

    words = split_words(texts)
    text_indices = offsets_to_parent_indices(words.offsets)
    n_words = np.diff(words.offsets)
    is_short = words.ends - words.starts <= _SHORT_WORD_BYTES
    is_doubled = (words.hashes[1:] == words.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    n_distinct_words, n_distinct_phrases = (
        np.array([len(distinct(hashes)) for hashes in shingles(words, width)])
        for width in (1, _PHRASE_WORDS)
    )
    n_phrases = np.maximum(n_words - _PHRASE_WORDS + 1, n_words > 0)
    n_padded_words = n_words + _PLAIN_WORDS

    def transform_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.sqrt(count / np.maximum(total, 1) * n_words / n_padded_words)

    features = {
        "words": np.log(n_padded_words),
        "word_length": np.log(
            (n_visible_chars + _PLAIN_WORDS * _PLAIN_WORD_LENGTH) / n_padded_words
        ),
        "capitals": transform_ratio(
            char_counts["capital"], char_counts["capital"] + char_counts["small"]
        ),
        "digits": transform_ratio(char_counts["digit"], n_visible_chars),
        "punctuation": transform_ratio(char_counts["punctuation"], n_visible_chars),
        "symbols": transform_ratio(char_counts["symbol"], n_visible_chars),
        "short_words": transform_ratio(
            np.bincount(text_indices[is_short], minlength=len(texts)), n_words
        ),
        "doubled_words": transform_ratio(
            np.bincount(text_indices[1:][is_doubled], minlength=len(texts)), n_words
        ),
        "word_variety": np.log1p(n_distinct_words) / np.log1p(np.maximum(n_words, 1)),
        "repeated_phrases": transform_ratio(n_phrases - n_distinct_phrases, n_phrases),
    }
    return np.column_stack([features[name] for name in STATISTICS])
