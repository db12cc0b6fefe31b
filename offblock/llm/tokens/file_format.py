"""A token file format that gives training jobs random access without Spark.

    blocks       the concatenated token ids of all documents, encoded as described in the `pfor` module
    block index  8 bytes per entry: the start offset of each block, then the end offset of the last block
    documents    17 bytes each: the document id, the cumulative token count, and a validity flag (0 for a null id)
    trailer      8 bytes each: the block count, the document count, and the magic bytes `PFORTOK1`

All numbers are little-endian.
"""

import numpy as np
import pyarrow as pa

from offblock.llm.support.words import lengths_to_offsets
from offblock.llm.tokens.pfor import (
    BLOCK_SIZE,
    PERCENTILE,
    decode_blocks,
    encode_blocks,
)

_MAGIC = b"PFORTOK1"
_START = np.dtype("<i8")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("end", "<i8"), ("has_id", "?")])
_TRAILER = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("magic", "S8")])


class TokenFileWriter:
    """Streams documents to a token file, keeping only the indexes and the last partial block in memory."""

    def __init__(self, stream: pa.NativeFile, percentile: float = PERCENTILE) -> None:
        self.n_tokens = self.n_documents = 0
        self._stream = stream
        self._percentile = percentile
        self._waiting = np.empty(0, np.uint32)
        self._block_sizes = [np.empty(0, np.int64)]
        self._documents = [np.empty(0, _DOCUMENT)]

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and concatenated token ids."""
        documents = np.empty(len(doc_ids), _DOCUMENT)
        documents["doc_id"], documents["has_id"] = (
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
        )
        documents["end"] = self.n_tokens + lengths_to_offsets(lengths)[1:]
        self._documents.append(documents)
        self.n_tokens, self.n_documents = self.n_tokens + len(
            token_ids
        ), self.n_documents + len(doc_ids)
        self._waiting = np.concatenate([self._waiting, token_ids.astype(np.uint32)])
        self._write_blocks(len(self._waiting) // BLOCK_SIZE * BLOCK_SIZE)

    def finish(self) -> None:
        self._write_blocks(len(self._waiting))
        block_offsets = lengths_to_offsets(np.concatenate(self._block_sizes)).astype(
            _START
        )
        trailer = np.array((len(block_offsets) - 1, self.n_documents, _MAGIC), _TRAILER)
        for section in block_offsets, *self._documents, trailer:
            self._stream.write(section.tobytes())

    def _write_blocks(self, n_tokens: int) -> None:
        if n_tokens:
            data, sizes = encode_blocks(self._waiting[:n_tokens], self._percentile)
            self._stream.write(data)
            self._block_sizes.append(sizes)
            self._waiting = self._waiting[n_tokens:]


class TokenFile:
    """A token file reader. Document `doc_ids[i]` spans token positions `offsets[i]:offsets[i + 1]`."""

    def __init__(self, file: pa.NativeFile) -> None:
        position = file.size()
        if (
            position < _TRAILER.itemsize
            or file.read_at(len(_MAGIC), position - len(_MAGIC)) != _MAGIC
        ):
            raise ValueError("not a token file, or one that was not written to its end")

        def read_from_end(count: int, dtype: np.dtype) -> np.ndarray:
            nonlocal position
            position -= count * dtype.itemsize
            return np.frombuffer(file.read_at(count * dtype.itemsize, position), dtype)

        n_blocks, n_documents, _ = read_from_end(1, _TRAILER).item()
        documents = read_from_end(n_documents, _DOCUMENT)
        self._file, self._starts = file, read_from_end(n_blocks + 1, _START)
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.offsets = np.concatenate([[0], documents["end"]])

    def __len__(self) -> int:
        return int(self.offsets[-1])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions `start:stop`, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"ids {start} to {stop} lie outside a file of {len(self)}")
        if start == stop:
            return np.empty(0, np.uint32)
        block_offsets = self._starts[start // BLOCK_SIZE : (stop - 1) // BLOCK_SIZE + 2]
        data = np.frombuffer(
            self._file.read_at(block_offsets[-1] - block_offsets[0], block_offsets[0]),
            np.uint8,
        )
        return decode_blocks(data, block_offsets[:-1] - block_offsets[0])[
            start % BLOCK_SIZE :
        ][: stop - start]
