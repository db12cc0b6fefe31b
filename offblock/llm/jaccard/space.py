"""Shingle sets as points in a metric space, with an in-memory similarity join for a single task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from offblock.llm.support.words import lengths_to_offsets

NUM_PIVOTS = 16

# Prevents floating-point rounding from excluding a point at the edge of a window.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Similarity:
    """Match threshold: a Jaccard similarity of at least `percent` percent over shingles of `words` words."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be above 0 and at most 100"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between similar documents."""
        return 1 - self.percent / 100

    def links(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_sizes >= self.percent * union_sizes


class Points:
    """Non-empty shingle sets, stored as bitsets over the shingles that occur in more than one set."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(shingles) for shingles in sets])
        codes, _ = pd.factorize(np.concatenate(sets))
        is_shared = np.bincount(codes) > 1
        n_bits = int(is_shared.sum()) // 64 * 64 + 64
        # Shingles unique to one set all map to an extra trailing bit, which is dropped before packing.
        positions = np.where(is_shared, np.cumsum(is_shared) - 1, n_bits)[codes]
        self._bits = np.empty((len(sets), n_bits // 64), np.uint64)
        for bits, set_positions in zip(
            self._bits,
            np.split(positions, lengths_to_offsets(self.sizes)[1:-1]),
            strict=True,
        ):
            mask = np.zeros(n_bits + 1, bool)
            mask[set_positions] = True
            bits[:] = np.packbits(mask[:-1]).view(np.uint64)

    def overlaps(
        self, members: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes, with one row per member and one column per pivot."""
        bits = self._bits[members]
        intersection_sizes = np.stack(
            [
                np.bitwise_count(bits & self._bits[p]).sum(axis=1, dtype=np.int64)
                for p in pivots
            ],
            axis=1,
        )
        intersection_sizes = np.where(
            members[:, None] == pivots, self.sizes[pivots], intersection_sizes
        )
        return (
            intersection_sizes,
            self.sizes[members, None] + self.sizes[pivots] - intersection_sizes,
        )


def assign_voronoi_cells(
    distances: np.ndarray, pivot_distances: np.ndarray, radius: float
) -> np.ndarray:
    """Return a point-by-cell membership mask from point-to-pivot and pivot-to-pivot distances.

    A pivot close to an earlier one is skipped, since its whole cell would be boundary. A point's primary
    cell is that of its nearest pivot. By the triangle inequality, it can be within the radius of a point
    in another cell only if that cell's pivot is at most two radii further away. It is replicated only to
    such cells that precede its primary cell, which is enough for every similar pair to share a cell.
    """
    selected_pivots: list[int] = []
    for pivot, distance_row in enumerate(pivot_distances):
        if (distance_row[selected_pivots] > radius + 1 / 2).all():
            selected_pivots.append(pivot)
    distances = distances[:, selected_pivots]
    in_window = (
        distances <= distances.min(axis=1, keepdims=True) + 2 * radius + _TOLERANCE
    )
    return in_window & (
        np.arange(distances.shape[1]) <= distances.argmin(axis=1, keepdims=True)
    )


def join_points(
    points: Points, similarity: Similarity, spanning: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield edges as arrays of left indices, right indices and similarities. Duplicate edges are possible.

    Each step compares a few pivots with all points in a region, then partitions the remaining points into
    cells if that saves comparisons. With `spanning`, edges only connect each point to the first point of its
    connected component, similarities are NaN, and no pivots are chosen from a region's largest component.
    """
    components = np.arange(len(points.sizes))
    regions = [np.random.default_rng(0).permutation(len(components))]
    while regions:
        members = regions.pop()
        if len(members) < 2:
            continue
        is_eligible = components[members] != np.bincount(components[members]).argmax()
        pivots = np.flatnonzero(is_eligible)[:NUM_PIVOTS]
        if not len(pivots):
            continue
        intersection_sizes, union_sizes = points.overlaps(members, members[pivots])
        is_similar = similarity.links(intersection_sizes, union_sizes)
        if spanning:
            for neighbours in is_similar.T:
                components_to_merge = components[members[neighbours]]
                components[np.isin(components, components_to_merge, kind="table")] = (
                    components_to_merge.min()
                )
        else:
            is_similar[pivots, np.arange(len(pivots))] = False
            rows, columns = np.nonzero(is_similar)
            yield members[rows], members[pivots[columns]], (
                intersection_sizes / union_sizes
            )[is_similar]
        remaining, distances = (
            np.delete(np.arange(len(members)), pivots),
            1 - intersection_sizes / union_sizes,
        )
        cells = assign_voronoi_cells(
            distances[remaining], distances[pivots], similarity.radius
        )
        if np.square(cells.sum(axis=0)).sum() < len(remaining) ** 2:
            regions += [members[remaining[cell]] for cell in cells.T]
        else:
            regions.append(members[remaining])
    non_roots = np.flatnonzero(components != np.arange(len(components)))
    yield non_roots, components[non_roots], np.full(len(non_roots), np.nan)
