"""Encode texts as token ids so that a multi-pass job tokenizes them only once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame

from offblock.llm.katz.vocabulary import FIRST_HASH
from offblock.llm.support.tasks import Columns, map_slices

_UNRANKED = -1


def encode_text_slices(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Encode each slice of keyed texts as one row, with its token count in `tokens`."""

    def encode(batch: pa.RecordBatch) -> Columns:
        (token_ids,), lengths = vocabulary.value.grams(batch["text"], 1)
        is_ranked = token_ids < FIRST_HASH
        ranks = zstandard.compress(
            np.where(is_ranked, token_ids, _UNRANKED).astype("<i4").tobytes(), 1
        )
        return (
            [len(token_ids)],
            [batch["key"].to_numpy()],
            [lengths],
            [ranks],
            [token_ids[~is_ranked]],
        )

    schema = "tokens long, keys array<long>, lengths array<long>, ranks binary, hashes array<long>"
    return map_slices(texts, encode, schema)


def decoded(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of text keys and token ids for each slice from `encode_text_slices`."""
    for batch in batches:
        for _, keys, lengths, ranks, hashes in zip(*batch.columns, strict=True):
            token_ids = np.frombuffer(
                zstandard.decompress(ranks.as_py()), "<i4"
            ).astype(np.int64)
            token_ids[token_ids == _UNRANKED] = hashes.values.to_numpy()
            yield np.repeat(
                keys.values.to_numpy(), lengths.values.to_numpy()
            ), token_ids


def get_ngrams_at(
    token_ids: np.ndarray, positions: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the n-grams ending at `positions` as columns, last token first. Texts are left-padded with end tokens."""
    end_id = token_ids[-1]
    columns = [token_ids[positions], token_ids[positions - 1]]
    while len(columns) < order:
        columns.append(
            np.where(
                columns[-1] == end_id,
                end_id,
                token_ids.take(positions - len(columns), mode="wrap"),
            )
        )
    return columns
