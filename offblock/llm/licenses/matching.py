"""Match text passages to licence templates by TF-IDF cosine similarity.

Terms used by fewer licences get higher weights, and terms used by none get the highest. Computing IDF
from the templates lets licence names and versions outweigh shared boilerplate, and makes each file's
result independent of the other files in the scan.

Candidate passages are single lines and runs of lines. A notice can also share a line with other text,
so wherever a text shares a shingle with a template, the aligned template-length window is a candidate too.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from offblock.llm.licenses.templates import RESERVED, TEMPLATES
from offblock.llm.support.tasks import Columns, map_texts, iter_equal_runs
from offblock.llm.support.words import (
    Words,
    byte_class,
    distinct,
    offsets_to_parent_indices,
    split_words,
    text_bytes,
    hash_windows,
)

MIN_SIMILARITY = 0.7

_SEPARATORS = byte_class((string.punctuation + string.whitespace).encode())

# A line or window is a candidate if template terms make up at least this fraction of its squared weight.
_NOTICE_SHARE = 0.4
# Maximum number of unrelated words, such as names and addresses, between two lines of the same notice.
_GAP_WORDS = 20
# Number of consecutive words in a phrase (shingle).
_PHRASE_WORDS = 3


class Match(NamedTuple):
    """A passage's nearest template, with the total weight of their shared terms and the passage's word offsets."""

    license: str
    similarity: float
    evidence: float
    first: int
    stop: int


class TemplateIndex:
    """L2-normalised TF-IDF vectors of the templates, with a row for each term in their vocabulary."""

    def __init__(self, templates: Mapping[str, Sequence[str]]) -> None:
        self.licenses = [name for name, texts in templates.items() for _ in texts]
        words = split_words(
            pa.array([text for texts in templates.values() for text in texts]),
            separators=_SEPARATORS,
        )
        codes, terms = pd.factorize(words.hashes)
        term_counts = np.stack(
            [
                np.bincount(template_codes, minlength=len(terms) + 1)
                for template_codes in np.split(codes, words.offsets[1:-1])
            ]
        )
        licenses_per_term = (
            pd.DataFrame(term_counts > 0).groupby(self.licenses).any().sum().to_numpy()
        )
        # The last row (index -1) represents all out-of-vocabulary terms.
        self.terms = pd.Index(terms)
        self.idf = 1 + np.log((1 + len(templates)) / (1 + licenses_per_term))
        vectors = np.log1p(term_counts) * self.idf
        self.vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).T
        self.longest = int(np.diff(words.offsets).max())
        shingles = hash_windows(words.hashes, _PHRASE_WORDS)
        template_indices = offsets_to_parent_indices(words.offsets)[: len(shingles)]
        shingle_offsets = np.arange(len(shingles)) - words.offsets[template_indices]
        lengths = np.diff(words.offsets)[template_indices]
        shingles_df = pd.DataFrame(
            {"phrase": shingles, "before": shingle_offsets, "length": lengths}
        )
        self.phrases = shingles_df[
            shingle_offsets + _PHRASE_WORDS <= lengths
        ].drop_duplicates()

    def windows_in(self, words: Words) -> np.ndarray:
        """Return the (start, stop) word spans covered by aligning templates with texts on shared shingles."""
        shingles = pd.Series(
            hash_windows(words.hashes, _PHRASE_WORDS), name="phrase"
        ).rename_axis("place")
        shared_shingles = (
            shingles[shingles.isin(self.phrases["phrase"])]
            .reset_index()
            .merge(self.phrases)
        )
        positions, shingle_offsets, lengths = (
            shared_shingles[["place", "before", "length"]].to_numpy(np.int64).T
        )
        text_indices = np.searchsorted(words.offsets, positions, side="right") - 1
        text_starts = words.offsets[text_indices]
        text_ends = words.offsets[text_indices + 1]
        span_starts = np.maximum(
            np.minimum(positions - shingle_offsets, text_ends - lengths), text_starts
        )
        spans = np.column_stack(
            [span_starts, np.minimum(span_starts + lengths, text_ends)]
        )
        return np.unique(spans[positions + _PHRASE_WORDS <= text_ends], axis=0)

    def nearest(
        self, hashes: np.ndarray, term_ids: np.ndarray, start: int, stop: int
    ) -> Match:
        """Return the best template match for a word span, reading only the rows for terms in the span."""
        _, positions, term_counts = np.unique(
            hashes[start:stop], return_index=True, return_counts=True
        )
        span_term_ids = term_ids[start + positions]
        weights = np.log1p(term_counts) * self.idf[span_term_ids]
        rows = self.vectors[span_term_ids]
        similarities = weights @ rows / np.linalg.norm(weights)
        best_index = int(similarities.argmax())
        evidence = self.idf[span_term_ids][rows[:, best_index] > 0].sum()
        return Match(
            self.licenses[best_index],
            min(float(similarities[best_index]), 1.0),
            float(evidence),
            start,
            stop,
        )


def match_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns of each row, plus the `license` detected in its text, `similarity` and `notice`.

    A notice may appear anywhere in the text, on one or more lines, with or without comment markers. If several
    match, the one with the highest similarity-weighted evidence is chosen, with ties going to the earliest.
    "All rights reserved" is used only as a fallback. Texts with no notice, including null and empty texts, get nulls.
    Duplicate rows get identical results, empty input gives empty output, and new columns replace `keep` columns
    of the same name.
    """
    index = TemplateIndex(templates)
    match_schema = "license string, similarity double, notice string"
    return map_texts(
        files,
        lambda texts: _find_best_matches(texts, index, min_similarity),
        match_schema,
        keep,
    )


def _find_best_matches(
    texts: pa.Array, index: TemplateIndex, min_similarity: float
) -> Columns:
    data, _ = text_bytes(texts)
    words = split_words(texts, separators=_SEPARATORS)
    term_ids = index.terms.get_indexer(words.hashes)
    line_numbers = np.searchsorted(np.flatnonzero(data == ord("\n")), words.starts)
    line_offsets = distinct(
        np.concatenate([np.flatnonzero(np.diff(line_numbers)) + 1, words.offsets])
    )
    squared_idf = np.square(index.idf[term_ids])
    line_scores = np.add.reduceat(
        squared_idf * (term_ids >= 0), line_offsets[:-1]
    ) / np.add.reduceat(squared_idf, line_offsets[:-1])
    starts = line_offsets[:-1][line_scores >= _NOTICE_SHARE]
    stops = line_offsets[1:][line_scores >= _NOTICE_SHARE]
    text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    starts_paragraph = line_numbers[starts] - line_numbers[starts - 1] > 1

    spans_by_text = defaultdict(set)
    for run_start, run_stop in iter_equal_runs(text_indices):
        line_bounds = (
            starts[run_start:run_stop].tolist(),
            stops[run_start:run_stop].tolist(),
        )
        spans_by_text[text_indices[run_start]].update(
            _iter_candidate_passages(
                *line_bounds, starts_paragraph[run_start:run_stop], 2 * index.longest
            )
        )
    for start, stop in index.windows_in(words).tolist():
        if (
            squared_idf[start:stop] @ (term_ids[start:stop] >= 0)
            >= _NOTICE_SHARE * squared_idf[start:stop].sum()
        ):
            spans_by_text[words.offsets.searchsorted(start, side="right") - 1].add(
                (start, stop)
            )

    results = [(None, None, None)] * len(texts)
    for text_index, spans in spans_by_text.items():
        matches = (
            index.nearest(words.hashes, term_ids, *span) for span in sorted(spans)
        )
        # Require more evidence than any single term provides, however distinctive: "mit" is also a German word.
        valid_matches = [
            match
            for match in matches
            if match.similarity >= min_similarity and match.evidence > index.idf[-1]
        ]
        if valid_matches:
            best_match = max(
                valid_matches,
                key=lambda match: (
                    match.license != RESERVED,
                    match.evidence * match.similarity,
                ),
            )
            notice = (
                data[words.starts[best_match.first] : words.ends[best_match.stop - 1]]
                .tobytes()
                .decode()
            )
            results[text_index] = best_match.license, best_match.similarity, notice
    return list(zip(*results, strict=True))


def _iter_candidate_passages(
    starts: list[int], stops: list[int], starts_paragraph: np.ndarray, max_words: int
) -> Iterator[tuple[int, int]]:
    """Yield each line's span, plus growing multi-line spans from lines that start a paragraph or follow a gap."""
    follows_gap = [
        True,
        *(
            start - stop > _GAP_WORDS
            for stop, start in zip(stops, starts[1:], strict=False)
        ),
    ]
    for line, start in enumerate(starts):
        yield start, stops[line]
        if starts_paragraph[line] or follows_gap[line]:
            for end_line in range(line + 1, len(starts)):
                if follows_gap[end_line] or stops[end_line] - start > max_words:
                    break
                yield start, stops[end_line]
