"""Byte-pair encoding (BPE) merges using a segment tree over the byte positions of a piece.

Each leaf stores `rank * num_leaves + position`, where `rank` is the merge rank of the token starting
at that position and the next token. Internal nodes store the minimum of their children, so the root
identifies the leftmost merge with the lowest rank. A merge updates three leaves, so a piece of n bytes
takes O(n log n) time. Short pieces are common, so they are vectorised with one tree per array row.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from offblock.llm.tokens.word_cache import build_id_lists

_SHORT_BYTES = 64

# Sentinels for a position with no token and for a leaf with no valid merge.
_GONE, _NO_MERGE = -1, 2**62


class MergeTable:
    """Lookup table of the valid BPE merges for a vocabulary. A token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pair_index = pd.Index(list(self._pairs), dtype=np.int64)
        self._pair_ranks = np.array([*self._pairs.values(), _GONE])

    def encode(self, pieces: list[bytes]) -> pa.ListArray:
        """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
        vocab_ids = np.array(
            [self._ranks.get(piece, _GONE) for piece in pieces], np.int64
        )
        sizes = np.array(
            [1 << (len(piece) - 1).bit_length() for piece in pieces], np.int64
        ) * (vocab_ids == _GONE)
        matched_ids = vocab_ids[sizes == 0]
        encoded = [build_id_lists(matched_ids, np.ones(len(matched_ids), int))]
        for size in np.unique(sizes[sizes > 0]).tolist():
            bucket = [pieces[index] for index in np.flatnonzero(sizes == size).tolist()]
            if size <= _SHORT_BYTES:
                encoded.append(self._merge_together(bucket, size))
            else:
                encoded.append(
                    pa.array(
                        [self._merge_alone(piece, size) for piece in bucket],
                        encoded[0].type,
                    )
                )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(sizes, kind="stable"))
        )

    def _merge_alone(self, piece: bytes, num_leaves: int) -> list[int]:
        ids = [*self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(), _GONE]
        prev_pos = list(range(-1, len(piece)))
        next_pos = list(range(1, len(piece) + 1))
        tree = [_NO_MERGE] * (2 * num_leaves)

        def update_tree(pos: int) -> None:
            rank = self._pairs.get(ids[pos] << 32 | ids[next_pos[pos]])
            node = num_leaves + pos
            value = _NO_MERGE if rank is None else rank * num_leaves + pos
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node = node // 2

        for pos in range(len(piece)):
            update_tree(pos)
        while tree[1] != _NO_MERGE:
            rank, pos = divmod(tree[1], num_leaves)
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = rank, _GONE
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in right_pos, pos, max(prev_pos[pos], 0):
                update_tree(changed_pos)
        return [token_id for token_id in ids if token_id != _GONE]

    def _merge_together(self, pieces: list[bytes], num_leaves: int) -> pa.ListArray:
        positions = np.arange(num_leaves + 1)
        ids = np.full((len(pieces), num_leaves + 1), _GONE)
        lengths = np.fromiter(map(len, pieces), np.int64)
        ids[positions < lengths[:, None]] = self._byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        prev_pos, next_pos = (
            np.tile((positions + step).astype(np.int16), (len(pieces), 1))
            for step in (-1, 1)
        )

        def compute_leaves(
            left: np.ndarray, right: np.ndarray, pos: np.ndarray
        ) -> np.ndarray:
            ranks = self._pair_ranks[
                self._pair_index.get_indexer((left << 32 | right).ravel())
            ].reshape(left.shape)
            return np.where(ranks == _GONE, _NO_MERGE, ranks * num_leaves + pos)

        def update_trees(rows: np.ndarray, pos: np.ndarray) -> None:
            node = num_leaves + pos
            trees[rows, node] = value = compute_leaves(
                ids[rows, pos], ids[rows, next_pos[rows, pos]], pos
            )
            for _ in range(num_leaves.bit_length() - 1):
                value = np.minimum(value, trees[rows, node ^ 1])
                node = node >> 1
                trees[rows, node] = value

        trees = np.empty((len(pieces), 2 * num_leaves), np.int64)
        trees[:, num_leaves:] = compute_leaves(ids[:, :-1], ids[:, 1:], positions[:-1])
        for node in range(num_leaves - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        rows = np.arange(len(pieces))
        while len(rows := rows[trees[rows, 1] != _NO_MERGE]):
            rank, pos = np.divmod(trees[rows, 1], num_leaves)
            right_pos = next_pos[rows, pos]
            ids[rows, pos], ids[rows, right_pos] = rank, _GONE
            next_pos[rows, pos], prev_pos[rows, next_pos[rows, right_pos]] = (
                next_pos[rows, right_pos],
                pos,
            )
            for changed_pos in right_pos, pos, np.maximum(prev_pos[rows, pos], 0):
                update_trees(rows, changed_pos)
        return build_id_lists(ids[ids != _GONE], (ids != _GONE).sum(axis=1))
