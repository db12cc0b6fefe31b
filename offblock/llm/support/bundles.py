"""Utilities for shuffling one small record per word of a corpus.

As individual Spark rows, these records would be several times larger than the corpus. Instead,
records from a slice of texts that target the same shard are compressed into one row, a bundle.

A large corpus has so many shards that a slice has barely one record per shard. In that case bundles
target ranges of shards, and are unpacked and repacked for narrower ranges at each shuffle stage.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.support.tasks import Columns, map_partitions, iter_equal_runs

RECORDS_PER_SHARD = 2**20
# Enough parallelism to keep a small cluster busy on a small corpus.
MIN_SHARDS = 64
# Maximum fan-out per stage, which leaves a few hundred records in each bundle.
FAN_OUT = 1024

# Supported byte widths for stored values.
_SIZES = (1, 2, 3, 4, 8)
# These bytes compress through entropy coding, so spend as little time as possible on match finding.
_COMPRESSION = zstandard.ZstdCompressionParameters.from_level(
    1, hash_log=6, min_match=7
)

# An array of shard ids followed by the record columns, all 64-bit.
type Records = Sequence[np.ndarray]
type _Source = Callable[[Iterator[pa.RecordBatch]], Iterable[Records]]


def required_shard_count(n_records: int) -> int:
    """Return the number of shards needed for each shard to fit in task memory."""
    return max(MIN_SHARDS, -(-n_records // RECORDS_PER_SHARD))


def bundle_by_shard(
    rows: DataFrame, extract_records: _Source, shards: int
) -> DataFrame:
    """Apply `extract_records` to each partition and return the records as (`shard`, `bundle`) rows.

    Needs no shuffle for up to `FAN_OUT` shards, and one shuffle for each additional factor of `FAN_OUT`.
    """
    widths = _range_widths(shards)
    bundles_df = _pack_bundles(rows, extract_records, widths[0])
    for width, next_width in pairwise(widths):
        # Salt each range with one `lane` per shard. A retried task may pack its records
        # differently, so derive the salt from the partition id rather than the bundle.
        salted_df = bundles_df.withColumn("lane", F.spark_partition_id() % width)
        bundles_df = _pack_bundles(
            salted_df.repartition("shard", "lane").sortWithinPartitions("shard"),
            _unpack_bundles,
            next_width,
        )
    return bundles_df


def bundle(shards: np.ndarray, *columns: np.ndarray) -> Columns:
    """Group records by shard and return the shard ids with one compressed bundle for each."""
    shards = shards.astype(np.min_scalar_type(shards.max(initial=0)))
    order = np.argsort(shards, kind="stable")
    shards, records = shards[order], np.stack(
        [column.view(np.uint64)[order] for column in columns]
    )
    runs = list(iter_equal_runs(shards))
    compressor = zstandard.ZstdCompressor(compression_params=_COMPRESSION)
    return [int(shards[start]) for start, _ in runs], [
        _pack(records[:, a:b], compressor) for a, b in runs
    ]


def group_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    """Yield an iterator of rows for each shard. The partition must be sorted by shard."""
    chunks = (
        batch.slice(start, 64)
        for batch in batches
        for start in range(0, len(batch), 64)
    )
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    return (group for _, group in groupby(rows, itemgetter("shard")))


def unbundle(rows: Iterable[dict]) -> np.ndarray:
    """Unpack the bundles in `rows` and return the record columns as signed integers."""
    decompressor = zstandard.ZstdDecompressor()
    return np.concatenate(
        [_unpack(row["bundle"], decompressor) for row in rows], axis=1
    )


def _range_widths(shards: int) -> list[int]:
    """Return the number of shards a bundle covers at each stage. The final width is always one."""
    n_stages = max(math.ceil(math.log2(shards) / math.log2(FAN_OUT)), 1)
    fan_out = math.ceil(shards ** (1 / n_stages))
    return [fan_out**stage for stage in reversed(range(n_stages))]


def _pack_bundles(rows: DataFrame, extract_records: _Source, width: int) -> DataFrame:
    """Bundle records by ranges of `width` shards. If `width` exceeds one, each record also stores its shard id."""

    def pack(records: Records) -> Columns:
        return bundle(records[0] // width, *records) if width > 1 else bundle(*records)

    return map_partitions(
        rows,
        lambda batches: map(pack, extract_records(batches)),
        "shard int, bundle binary",
    )


def _unpack_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
    """Yield the records of each shard range in chunks of about `RECORDS_PER_SHARD`."""
    decompressor = zstandard.ZstdDecompressor()
    for rows in group_by_shard(batches):
        buffer, n_records = [], 0
        for row in rows:
            if n_records >= RECORDS_PER_SHARD:
                yield np.concatenate(buffer, axis=1)
                buffer, n_records = [], 0
            buffer.append(_unpack(row["bundle"], decompressor))
            n_records += buffer[-1].shape[1]
        yield np.concatenate(buffer, axis=1)


def _pack(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Group values by byte width and compress each byte plane of each group as a separate block."""
    values = records.astype("<u8").ravel()
    size_classes = sum((values >= 256**size).view(np.uint8) for size in _SIZES[:-1])
    sections = [np.array(records.shape, "<u4"), size_classes]
    for size_class, size in enumerate(_SIZES):
        sections.extend(
            values.compress(size_classes == size_class)
            .view(np.uint8)
            .reshape(-1, 8)
            .T[:size]
            .copy()
        )
    stream, chunks = compressor.compressobj(), []
    for section in sections:
        chunks += stream.compress(section), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])


def _unpack(packed: bytes, decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
    data = np.frombuffer(decompressor.decompressobj().decompress(packed), np.uint8)
    n_columns, n_records = data[:8].view("<u4").tolist()
    size_classes, data = np.split(data[8:], [n_columns * n_records])
    values = np.empty(len(size_classes), np.int64)
    for size_class, size in enumerate(_SIZES):
        indices = np.flatnonzero(size_classes == size_class)
        planes, data = np.split(data, [size * len(indices)])
        padded = np.zeros((len(indices), 8), np.uint8)
        for byte, plane in enumerate(planes.reshape(size, -1)):
            padded[:, byte] = plane
        values[indices] = padded.view("<i8").ravel()
    return values.reshape(n_columns, n_records)
