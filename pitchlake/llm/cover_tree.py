"""Cover trees over a block of vectors, and a dual-tree traversal that finds similar pairs between two blocks.

Distances are chord distances between unit vectors, so a cosine similarity of c is a distance of ``sqrt(2 - 2c)``.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from typing import Self

import numpy as np

from pitchlake.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)

# Exceeds the rounding error in a sum of chord distances. Bounds are widened by it so they never decide borderline pairs.
DISTANCE_TOLERANCE = 1e-5

_BORDERLINE_TOLERANCE = 1e-9
_PAIR_BATCH_SIZE = 2**18
_MIN_MATMUL_PAIRS = 256
_NET_BATCH_SIZE = 256

NodePairs = tuple[np.ndarray, np.ndarray]


def chord_distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to near unit length by a power of two, which is exact, so squaring cannot over- or underflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length."""
    scaled = rescale(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_epsilon_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point a centre within ``radius``. Centres are more than ``radius`` apart and include point 0."""
    centres = np.full(len(points), -1)
    while len(batch := np.flatnonzero(centres < 0)[:_NET_BATCH_SIZE]):
        for point, in_radius in zip(
            batch, points[batch] @ points.T >= 1 - radius**2 / 2
        ):
            if centres[point] < 0:
                centres[in_radius & (centres < 0)] = point
                centres[point] = point
    return centres


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree rooted at node 0.

    Node n covers the points ``starts[n]:stops[n]``, all within ``radii[n]`` of the first. Its children are the
    ``fanouts[n]`` nodes starting at ``first_children[n]``. A single-point node is a leaf.
    """

    ids: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    fanouts: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray, scale: float
    ) -> Self:
        """Build nested epsilon-nets with radii of ``scale`` times powers of two, skipping levels with no split."""
        points = normalize_vectors(vectors)
        order = np.arange(len(ids))
        queue, nodes = [(0, len(ids))], []
        for start, stop in queue:
            first_child, radius = len(queue), 0.0
            if stop - start > 1:
                members = points[order[start:stop]]
                radius = float(chord_distance((members @ members[0]).min()))
                if radius > DISTANCE_TOLERANCE:
                    centres = _build_epsilon_net(
                        members,
                        scale * 2.0 ** math.floor(math.log2(0.99 * radius / scale)),
                    )
                else:
                    centres = np.arange(len(members))
                order[start:stop] = order[start:stop][
                    np.argsort(centres, kind="stable")
                ]
                offsets = (
                    start + sizes_to_offsets(np.unique(centres, return_counts=True)[1])
                ).tolist()
                queue.extend(zip(offsets, offsets[1:]))
            nodes.append((start, stop, radius, first_child, len(queue) - first_child))
        return cls(
            ids[order],
            weights[order],
            rescale(vectors)[order],
            *map(np.array, zip(*nodes)),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a tree produced by ``to_bytes``."""
        arrays = dict(np.load(io.BytesIO(data)))
        return cls(**arrays | {"vectors": arrays["vectors"].astype(np.float64)})

    def to_bytes(self) -> bytes:
        """Serialize the tree, downcasting its vectors to float32 when that is lossless."""
        arrays = {field.name: getattr(self, field.name) for field in fields(self)}
        if np.array_equal(downcast := self.vectors.astype(np.float32), self.vectors):
            arrays["vectors"] = downcast
        np.savez(buffer := io.BytesIO(), **arrays)
        return buffer.getvalue()

    @cached_property
    def centres(self) -> np.ndarray:
        """The unit vector of each node's first point."""
        return normalize_vectors(self.vectors)[self.starts]

    @cached_property
    def node_weights(self) -> np.ndarray:
        """The total weight of each node's points."""
        prefix_sums = sizes_to_offsets(self.weights)
        return prefix_sums[self.stops] - prefix_sums[self.starts]


@dataclass(frozen=True)
class DualTreeTraversal:
    """Traverses two trees together, pruning or accepting a whole node pair as soon as its distance bounds allow."""

    left: CoverTree
    right: CoverTree
    threshold: float

    def __iter__(self) -> Iterator[NodePairs]:
        """Yield node pairs that cover, exactly once, each point pair whose cosine is at least the threshold."""
        root = np.zeros(1, np.int64)
        return self._visit(root, root, self._cosines(root, root))

    def _visit(
        self, a: np.ndarray, b: np.ndarray, cosines: np.ndarray
    ) -> Iterator[NodePairs]:
        both_leaves = (self.left.fanouts[a] == 0) & (self.right.fanouts[b] == 0)
        borderline = both_leaves & (
            np.abs(cosines - self.threshold) < _BORDERLINE_TOLERANCE
        )
        cosines[borderline] = [
            self._exact_cosine(*pair) for pair in zip(a[borderline], b[borderline])
        ]
        excess = chord_distance(cosines) - chord_distance(self.threshold)
        radius_sum = self.left.radii[a] + self.right.radii[b] + DISTANCE_TOLERANCE
        accepted = np.where(
            both_leaves, cosines >= self.threshold, excess + radius_sum <= 0
        )
        if accepted.any():
            yield a[accepted], b[accepted]
        undecided = ~accepted & ~both_leaves & (excess <= radius_sum)
        for children in self._children(a[undecided], b[undecided]):
            yield from self._visit(*children)

    def _children(
        self, a: np.ndarray, b: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Expand the coarser node of each pair, or both nodes if they are at the same level."""
        a_first, a_count = self._opened(self.left, a, self.right.radii[b])
        b_first, b_count = self._opened(self.right, b, self.left.radii[a])
        sizes = a_count * b_count
        for pair in np.flatnonzero(sizes >= _MIN_MATMUL_PAIRS):
            siblings = a_first[pair] + np.arange(a_count[pair]), b_first[
                pair
            ] + np.arange(b_count[pair])
            yield from self._survivors(*siblings)
        small_pairs = np.flatnonzero(sizes < _MIN_MATMUL_PAIRS)
        batch_ids = (
            np.cumsum(sizes[small_pairs])
            * self.left.vectors.shape[1]
            // _PAIR_BATCH_SIZE
        )
        for batch_id in np.unique(batch_ids):
            batch = small_pairs[batch_ids == batch_id]
            pairs = batch[sizes_to_parent_indices(sizes[batch])]
            row, column = np.divmod(concat_ranges(0, sizes[batch]), b_count[pairs])
            children = a_first[pairs] + row, b_first[pairs] + column
            yield *children, self._cosines(*children)

    @staticmethod
    def _opened(
        tree: CoverTree, nodes: np.ndarray, other_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        should_expand = (tree.fanouts[nodes] > 0) & (
            2 * tree.radii[nodes] >= other_radii
        )
        return np.where(should_expand, tree.first_children[nodes], nodes), np.where(
            should_expand, tree.fanouts[nodes], 1
        )

    def _survivors(
        self, a: np.ndarray, b: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Prune the cross product of two large sets of sibling nodes using matrix multiplication.

        A distance is at most u + v when ``cosine + u * v + v * v / 2 >= 1 - u * u / 2``, so appending two
        coordinates includes the radii in the dot product.
        """
        u = chord_distance(self.threshold) + DISTANCE_TOLERANCE + self.left.radii[a]
        v = self.right.radii[b]
        rows = np.column_stack([self.left.centres[a], u, np.ones(len(a))])
        columns = np.column_stack([self.right.centres[b], v, v * v / 2]).T
        for batch in np.array_split(
            np.arange(len(a)), math.ceil(len(a) * len(b) / _PAIR_BATCH_SIZE)
        ):
            products = rows[batch] @ columns
            candidates = np.flatnonzero(products >= (1 - u[batch] ** 2 / 2)[:, None])
            row = batch[candidates // len(b)]
            column = candidates % len(b)
            yield a[row], b[column], products.ravel()[candidates] - (
                u[row] + v[column] / 2
            ) * v[column]

    def _cosines(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", self.left.centres[a], self.right.centres[b])

    def _exact_cosine(self, a: int, b: int) -> float:
        x = self.left.vectors[self.left.starts[a]]
        y = self.right.vectors[self.right.starts[b]]
        return math.fsum(x * y) / math.sqrt(math.fsum(x * x) * math.fsum(y * y))
