"""Route a block of rows through a decision tree using bitmaps.

The rows at each node are stored as a bitmap, so evaluating a node takes a few bitwise operations on one bit per row.
Branches that no row in the block reaches are skipped.
"""

from __future__ import annotations

from collections.abc import Container, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from slotcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Internal node -> (feature index, threshold). Values <= threshold go left. Node n has children 2n and 2n + 1.
Splits = Mapping[int, tuple[int, float]]
# (splits, leaf values).
Tree = tuple[Splits, Mapping[int, float]]

# Large enough to amortize NumPy call overhead, and small enough to fit in the CPU cache.
ROWS_PER_BLOCK = 100_000

_MAX_LOOKUP_DEPTH = 12
_MAX_CACHED_SPLITS = 2_048


class Router:
    """Routes one block's rows through trees, caching split results for reuse across nodes and trees."""

    def __init__(self, columns: Sequence[np.ndarray]) -> None:
        self._columns = columns
        self._count = len(columns[0])
        self._tests = {}

    def values(
        self, splits: Splits, leaves: Mapping[int, float], dtype: np.dtype = np.float64
    ) -> np.ndarray:
        """Return the leaf value for each row."""
        depth = max(leaves).bit_length() - 1
        return _lookup_leaf_values(self._paths(splits, depth)[0], depth, leaves, dtype)

    def reaching(
        self, splits: Splits, leaves: Sequence[int], weight_index: int | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the indices of the rows that reach the given non-root leaves, and each row's index into ``leaves``.

        Rows with a 0 in the column at ``weight_index`` are excluded.
        """
        depth = max(leaves).bit_length() - 1
        index_by_leaf = {leaf: i for i, leaf in enumerate(leaves)}
        paths, matched_mask = self._paths(splits, depth, index_by_leaf, weight_index)
        row_indices = np.flatnonzero(
            np.unpackbits(matched_mask, count=self._count).view(bool)
        )
        return row_indices, _lookup_leaf_values(
            paths.take(row_indices),
            depth,
            index_by_leaf,
            np.min_scalar_type(len(leaves)),
        )

    def _paths(
        self,
        splits: Splits,
        depth: int,
        target_nodes: Container[int] = (),
        weight_index: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's path from the root, and a bitmap of the rows that reach any of the ``target_nodes``.

        Paths are encoded as one bit per level, with 1 for the right branch, and are zero-padded below a leaf.
        """
        paths = np.zeros(self._count, np.min_scalar_type((1 << depth) - 1))
        root_mask = (
            np.packbits(np.ones(self._count, bool))
            if weight_index is None
            else self._above((weight_index, 0))
        )
        level = {1: root_mask}
        matched_mask = np.zeros_like(root_mask)
        for child_depth in range(1, depth + 1):
            path_bits = np.zeros_like(root_mask)
            next_level = {}
            for node, node_mask in level.items():
                right_mask = node_mask & self._above(splits[node])
                path_bits |= right_mask
                for child in (2 * node, 2 * node + 1):
                    if child in target_nodes:
                        matched_mask |= (
                            right_mask if child & 1 else node_mask ^ right_mask
                        )
                    elif child_depth < depth and child in splits:
                        if np.count_nonzero(
                            child_mask := (
                                right_mask if child & 1 else node_mask ^ right_mask
                            )
                        ):
                            next_level[child] = child_mask
            paths += paths
            paths += np.unpackbits(path_bits, count=self._count)
            level = next_level
        return paths, matched_mask

    def _above(self, split: tuple[int, float]) -> np.ndarray:
        if (mask := self._tests.get(split)) is None:
            mask = np.packbits(self._columns[split[0]] > split[1])
            if len(self._tests) < _MAX_CACHED_SPLITS:
                self._tests[split] = mask
        return mask


def _lookup_leaf_values(
    paths: np.ndarray, depth: int, leaves: Mapping[int, float], dtype: np.dtype
) -> np.ndarray:
    """Look up the leaf value for each encoded path. Leaves that no path reaches may be omitted from ``leaves``."""
    starts = np.array(
        [(leaf << depth + 1 - leaf.bit_length()) - (1 << depth) for leaf in leaves]
    )
    order = starts.argsort()
    starts = starts[order]
    values = np.array(list(leaves.values()), dtype)[order]
    if depth > _MAX_LOOKUP_DEPTH:
        return values[starts.searchsorted(paths.astype(np.int64))]
    starts[0] = 0
    return values.repeat(np.diff(starts, append=1 << depth)).take(paths)


def iter_blocks(
    batches: Iterator[pa.RecordBatch], rows_per_block: int = ROWS_PER_BLOCK
) -> Iterator[pa.Table]:
    """Combine record batches into tables of roughly ``rows_per_block`` rows, preserving row order."""
    for first_batch in batches:
        buffer = [first_batch]
        while (
            sum(map(len, buffer)) < rows_per_block
            and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
        yield pa.Table.from_batches(buffer)
