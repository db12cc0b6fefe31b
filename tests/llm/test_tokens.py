"""Test token IDs against reference libraries, and lossless round trips through bytes and files."""

import random
import zlib
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from offblock.llm import queries
from offblock.llm.support.words import lengths_to_offsets
from offblock.llm.tables import tokenizer_file
from offblock.llm.tokens import (
    BytePairEncoding,
    TokenFile,
    read_token_files,
    word_cache,
    write_token_files,
)
from offblock.llm.tokens.file_format import TokenFileWriter
from offblock.llm.tokens.merging import MergeTable
from offblock.llm.tokens.pfor import decode_blocks, encode_blocks
from offblock.llm.tokens.word_cache import WordCache
from tests.building import read_rows
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, documents_from_texts

_WHITESPACE_CHARS = (
    " \t\n\r\v\f\x1c\x85\N{NO-BREAK SPACE}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
)
_FRAGMENTS = [
    *"aZé漢7²'.!-_\N{COMBINING ACUTE ACCENT}\N{PILE OF POO}\x00",
    *_WHITESPACE_CHARS,
    "'s",
    "'ll",
    " the",
    "  ",
]
EDGE_CASE_TEXTS = [
    *("".join(random.Random(n).choices(_FRAGMENTS, k=n % 30)) for n in range(1500)),
    "one <|endoftext|> two",
    "a" * 20_001,
    " " * 300 + "ab" * 500,
]


def build_reference_encoding(encoding: BytePairEncoding) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=encoding.pattern,
        mergeable_ranks=encoding.ranks(),
        special_tokens={},
    )


@pytest.fixture(scope="module")
def encoding() -> BytePairEncoding:
    return BytePairEncoding.from_file(tokenizer_file(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def plain_ids(encoding):
    return build_reference_encoding(encoding).encode_ordinary


@pytest.mark.parametrize("pattern", [word_cache.SPLIT_PATTERN, r"(\S+)\s*|\s+"])
def test_token_ids_match_tiktoken_and_round_trip(spark, encoding, pattern):
    encoding = BytePairEncoding(encoding.rank_lines, pattern)
    decoded_df = encoding.decode(
        encoding.encode(documents_from_texts(spark, EDGE_CASE_TEXTS)),
        keep=["doc_id", "ids"],
    )
    reference_encode = build_reference_encoding(encoding).encode_ordinary
    assert collect_sorted(decoded_df) == [
        (i, reference_encode(text), text.encode())
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.lists(st.text("ab", min_size=1), max_size=5),
)
def test_merge_table_merges_leftmost_lowest_rank_pair_first(tokens, texts):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([n]) for n in range(256)), *map(str.encode, tokens)]
        )
    }

    def reference_merge(piece: bytes) -> list[int]:
        parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
        while pairs := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            _, index = min(pairs)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [ranks[part] for part in parts]

    pieces = [text.encode() * repeats for text in texts for repeats in (1, 23)]
    assert MergeTable(ranks).encode(pieces).to_pylist() == list(
        map(reference_merge, pieces)
    )


def test_cache_overflow_does_not_change_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(word_cache, "CACHED_WORDS", 50)
    cache = WordCache(
        lambda words: pa.array(map(plain_ids, words), pa.list_(pa.int32()))
    )
    for start in range(0, 600, 40):
        texts = EDGE_CASE_TEXTS[start : start + 60]
        assert cache.encode(pa.array(texts)).to_pylist() == list(map(plain_ids, texts))


def test_query_checksums_match_reference_token_ids(spark, small_dir, plain_ids):
    expected_encoded = []
    expected_stored = []
    offset = 0
    for doc_id, text in sorted(
        (doc["doc_id"], doc["text"]) for doc in read_rows(small_dir, "documents")
    ):
        ids = plain_ids(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected_encoded.append((doc_id, len(ids), *digests))
        expected_stored.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        offset += len(ids) + 1
    assert collect_sorted(queries.bpe_round_trip(spark, small_dir)) == expected_encoded
    assert (
        collect_sorted(queries.token_file_contents(spark, small_dir)) == expected_stored
    )


def test_encode_handles_edge_case_rows_and_empty_input(
    odd_docs, no_docs, encoding, plain_ids
):
    encoded_df = encoding.encode(odd_docs, keep=odd_docs.columns)
    assert encoded_df.columns == [*odd_docs.drop("ids").columns, "ids"]
    expected = sort_rows(
        (doc_id, plain_ids(text or ""), (text or "").encode())
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert (
        collect_sorted(encoding.decode(encoded_df, keep=["doc_id", "ids"])) == expected
    )
    assert encoding.decode(encoding.encode(no_docs)).collect() == []


def test_null_ids_decode_to_empty_bytes(spark, encoding):
    ids_df = spark.sql("VALUES (1, NULL), (2, array(64, NULL, 65)) AS t(doc_id, ids)")
    assert collect_sorted(encoding.decode(ids_df)) == [(1, b""), (2, b"ab")]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2**32 - 1), st.integers(1, 200)), min_size=1),
    st.integers(1, 100),
)
def test_pfor_blocks_round_trip(runs, percentile):
    values = np.repeat(*np.array(runs).T)
    data, sizes = encode_blocks(values, percentile)
    assert (
        decode_blocks(data, lengths_to_offsets(sizes)[:-1])[: len(values)].tolist()
        == values.tolist()
    )


def test_pfor_stores_outlier_as_exception_without_increasing_bit_width():
    values = 1000 + np.arange(256) % 2
    values[6] = 1000 + 0x3FE
    header = b"\xe8\x03\x00\x00\x01\x01\x02"
    bit_plane = b"\x55" * 32
    exceptions = b"\x06\xff\x01"
    assert encode_blocks(values)[0].tobytes() == header + bit_plane + exceptions


def test_token_file_uses_index_for_range_reads():
    ids = np.random.default_rng(0).integers(50_000, size=1000)
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream)
    writer.add(pa.array([None, 7]), np.array([1, 299]), ids[:300])
    writer.add(pa.array([8]), np.array([700]), ids[300:])
    writer.finish()
    content = stream.getvalue().to_pybytes()
    # Deliberately corrupt the first block: reads of later ranges must not depend on it.
    token_file = TokenFile(pa.BufferReader(b"\xff" * 100 + content[100:]))
    assert (token_file.doc_ids.to_pylist(), token_file.offsets.tolist()) == (
        [None, 7, 8],
        [0, 1, 300, 1000],
    )
    for start, stop in (256, 257), (511, 513), (300, 1000), (1000, 1000):
        assert token_file.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="not written to its end"):
        TokenFile(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_sharded_token_files_match_reference_ids_in_order(
    spark, tmp_path, configure, name
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        }
    )
    output_dir = str(tmp_path / "token files é")
    shuffled_df = documents_from_texts(spark, EDGE_CASE_TEXTS).repartition(3)
    write_token_files(
        shuffled_df, output_dir, tokenizer_file(name), end_id=70_000, file_tokens=3000
    )
    assert len(list(Path(output_dir).glob("*.pfor"))) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    # Simulate a partial file left by a task that failed mid-write.
    Path(output_dir, "tokens-00000000-000000-0.pfor").write_bytes(b"unfinished")

    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    tokenizer.encode_special_tokens = True
    expected_ids = [
        [*encoded.ids, 70_000]
        for encoded in tokenizer.encode_batch(EDGE_CASE_TEXTS, add_special_tokens=False)
    ]
    offsets = lengths_to_offsets(list(map(len, expected_ids)))
    assert collect_sorted(read_token_files(spark, output_dir)) == [
        (i, offsets[i], len(ids), ids) for i, ids in enumerate(expected_ids)
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(shuffled_df, output_dir, tokenizer_file(name), end_id=2)


def test_write_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, no_docs, tmp_path, plain_ids
):
    for name, docs_df in ("odd", odd_docs), ("empty", no_docs):
        write_token_files(
            docs_df,
            f"{tmp_path}/{name}",
            tokenizer_file(queries.TOKENIZER_FILE),
            end_id=2,
        )
    actual = collect_sorted(
        read_token_files(spark, f"{tmp_path}/odd"), "start", "doc_id", "ids"
    )
    expected = sort_rows(
        (doc_id, [*plain_ids(text or ""), 2]) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert [row[1] for row in actual] == [row[0] for row in expected]
    assert sort_rows(row[1:] for row in actual) == expected
    assert read_token_files(spark, f"{tmp_path}/empty").collect() == []
