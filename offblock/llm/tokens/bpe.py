"""Byte-level BPE encoding and decoding of a corpus. Neither requires a shuffle."""

import base64
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from os import PathLike
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.support.tasks import map_column, map_texts
from offblock.llm.support.words import as_strings, lengths_to_offsets, text_bytes
from offblock.llm.tokens.merging import MergeTable
from offblock.llm.tokens.word_cache import SPLIT_PATTERN, WordCache, concat_lists


@dataclass(frozen=True)
class BytePairEncoding:
    """A BPE vocabulary (one base64 token and its rank per line) and its pre-tokenization regex."""

    rank_lines: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(
        cls, path: str | PathLike, pattern: str = SPLIT_PATTERN
    ) -> "BytePairEncoding":
        """Read a `.tiktoken` file. The file only needs to exist on the calling machine."""
        return cls(Path(path).read_bytes(), pattern)

    def ranks(self) -> dict[bytes, int]:
        fields = self.rank_lines.split()
        return dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )

    def encode(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the `keep` columns and the token `ids` of each row's full text.

        Special tokens are encoded as ordinary text. When ranks tie, the leftmost pair merges
        first. Null or empty text gives no ids, duplicate rows are all encoded, empty input gives
        empty output, and an `ids` column in `keep` is overwritten.
        """
        return map_texts(
            docs, lambda texts: [_build_encoder(self)(texts)], "ids array<int>", keep
        )

    def decode(
        self, encoded_df: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the `keep` columns and a binary `decoded` column built from each row's token `ids`.

        The bytes are valid UTF-8 if the ids encode a complete text. Null `ids` decode to empty
        bytes, and an out-of-vocabulary id fails the job.
        """
        ids = F.coalesce("ids", F.array().cast("array<int>"))
        return map_column(
            encoded_df,
            ids,
            lambda id_lists: [_decode(id_lists, _tokens(self))],
            "decoded binary",
            keep,
        )


@lru_cache(maxsize=2)
def _build_encoder(encoding: BytePairEncoding) -> Callable[[pa.Array], pa.ListArray]:
    merge_table = MergeTable(encoding.ranks())
    split_regex = regex.compile(encoding.pattern)

    def encode(texts: list[str]) -> pa.ListArray:
        pieces, offsets = [], [0]
        for text in texts:
            pieces += [
                piece.encode()
                for match in split_regex.finditer(text)
                if (piece := match[0])
            ]
            offsets.append(len(pieces))
        return concat_lists(merge_table.encode(pieces), offsets)

    return (
        WordCache(encode).encode
        if encoding.pattern == SPLIT_PATTERN
        else lambda texts: encode(texts.to_pylist())
    )


@lru_cache(maxsize=2)
def _tokens(encoding: BytePairEncoding) -> pa.Array:
    tokens_by_rank = {rank: token for token, rank in encoding.ranks().items()}
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.large_binary(),
    )


def _decode(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    data, offsets = text_bytes(tokens.take(id_lists.flatten()))
    return as_strings(
        data, offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
    ).view(pa.large_binary())
