"""Per-example residuals of a boosted model, cached and aggregated on the executors.

Training scans the examples once per level of every tree. They are therefore cached as blocks of bit-packed columns,
about 14 bytes per example, and each pass is a single Spark job with no query planning. Only aggregates are collected
to the driver.
"""

from __future__ import annotations

import gc
import math
import operator
import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from copy import copy
from functools import cache, partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame

from slotcast.models.growing import HistogramFn
from slotcast.models.packing import Layout, LazyUnpackedColumns, pack_columns
from slotcast.models.routing import ROWS_PER_BLOCK, Router, Splits, Tree, iter_blocks
from slotcast.session import register_pickle_by_value
from slotcast.sources.storage import working_tables

register_pickle_by_value(__name__)

# Builds a tree from histograms and returns it with its reduction in squared error.
_GrowTreeFn = Callable[[HistogramFn], tuple[Tree, float]]
# (target partition ID, layout, packed bins and weights, residuals).
_Block = tuple[int, Layout, list[bytes], bytes]
# A bitmap of the non-empty histogram cells, followed by the weights and sums of those cells.
_SparseHistograms = tuple[np.ndarray, np.ndarray, np.ndarray]
# A tree's current splits and the leaves to compute histograms for.
_HistogramRequest = tuple[Splits, Sequence[int]]
_Sums = TypeVar("_Sums")

_BLOCK_SCHEMA = (
    "task int, layout array<array<long>>, words array<binary>, residuals binary"
)
_LEAST_EXAMPLES_PER_TASK = 300_000
_MOST_EXAMPLES_PER_TASK = 4_000_000
_MAX_SORTED_EXAMPLES = 1_000_000
_SUMS_PER_MERGE = 64
# Checkpoint the residuals to shared storage after this many trees, to limit recomputation if an executor is lost.
_TREES_PER_STORE = 40
# Adjacent features share one lookup per example as long as their joint histogram has at most this many cells.
_MAX_JOINT_CELLS = 1 << 14
_MAX_GC_OBJECTS = 20_000
_REUSED_BYTES = 16 << 20


class Residuals:
    """Residuals of ``count`` binned examples with a ``weight`` column, initialized to ``label``. Close after use."""

    def __init__(
        self, examples_df: DataFrame, features: Sequence[str], count: int
    ) -> None:
        self._spark = examples_df.sparkSession
        num_cores = self._spark.sparkContext.defaultParallelism
        target_tasks = num_cores * math.ceil(
            count / (num_cores * _MOST_EXAMPLES_PER_TASK)
        )
        self._tasks = max(1, min(target_tasks, count // _LEAST_EXAMPLES_PER_TASK))
        self._storage = ExitStack()
        self._cached = []
        self._trees = 0
        selected_df = examples_df.select(*features, "weight", "label")
        self._read(
            selected_df.mapInArrow(partial(_pack_blocks, self._tasks), _BLOCK_SCHEMA)
        )

    def fit_trees(self, count: int, grow_tree: _GrowTreeFn) -> list[tuple[Tree, float]]:
        """Fit ``count`` trees sequentially, updating the residuals after each.

        If the deduplicated examples fit in one partition, there are no partial aggregates to merge between passes,
        so all trees are fitted in a single job.
        """
        if self._tasks == 1:
            (fitted_trees,) = self._parts(_fit_trees, (count, grow_tree), operator.add)
            self.subtract(*(tree for tree, _ in fitted_trees))
            return fitted_trees
        fitted_trees = []
        for _ in range(count):
            fitted_trees.append(grow_tree(self.histograms))
            self.subtract(fitted_trees[-1][0])
        return fitted_trees

    def subtract(self, *trees: Tree) -> None:
        """Subtract the trees' predictions from the residuals."""
        updated_rdd = self._blocks.mapPartitions(partial(_update_residuals, trees))
        self._trees += len(trees)
        if self._trees < _TREES_PER_STORE:
            self._cache(updated_rdd)
            return
        self._trees = 0
        with self._storage.pop_all():
            checkpoint = self._storage.enter_context(
                working_tables(self._spark, "residuals", free_shuffles=False)
            )
            self._read(
                checkpoint(self._spark.createDataFrame(updated_rdd, _BLOCK_SCHEMA))
            )

    def histograms(
        self, splits: Splits, nodes: Sequence[int], bounds: np.ndarray
    ) -> np.ndarray:
        """Compute the total weight and weighted residual sum per feature bin for each leaf in ``nodes``.

        The bins of feature ``i`` occupy ``bounds[i]:bounds[i + 1]`` on the last axis.
        """
        partials = self._parts(
            _compute_histograms,
            (splits, nodes, np.diff(bounds).tolist()),
            _merge_histograms,
        )
        return _sum_histograms_by_node(partials, len(nodes), bounds[-1])

    def resampled(self, seeds: Sequence[Sequence[int]]) -> Residuals:
        """Return a copy with one bootstrap sample per seed, for ``sample_histograms``. Close it after use.

        Each source row is drawn Poisson(1) times, so all rows aggregated into an example must have the same label.
        """
        samples = copy(self)
        samples._storage, samples._cached = ExitStack(), []
        samples._cache(self._blocks.map(partial(_bootstrap_block, seeds)))
        return samples

    def sample_histograms(
        self, requests: Sequence[_HistogramRequest], bounds: np.ndarray
    ) -> list[np.ndarray]:
        """Compute ``histograms`` for each bootstrap sample's request in one pass. A request may have no leaves."""
        partials = self._parts(
            _compute_sample_histograms,
            (requests, np.diff(bounds).tolist()),
            _merge_sample_histograms,
        )
        return [
            _sum_histograms_by_node(sample_partials, len(nodes), bounds[-1])
            for sample_partials, (_, nodes) in zip(zip(*partials), requests)
        ]

    def squared_errors(self, trees: Sequence[Tree]) -> np.ndarray:
        """Return the weighted sum of squared errors after each successive tree, without updating the residuals."""
        return sum(self._parts(_compute_squared_errors, (trees,), operator.add))

    def close(self) -> None:
        """Unpersist the cached blocks and release the checkpoint storage."""
        while self._cached:
            self._cached.pop().unpersist()
        self._storage.close()

    def _read(self, blocks: DataFrame) -> None:
        """Repartition the blocks by task ID and cache them. Partitioning by file split would be heavily skewed."""
        self._cache(blocks.repartitionById(self._tasks, "task").rdd.map(tuple))

    def _cache(self, blocks: RDD) -> None:
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._cached.append(blocks)

    def _parts(
        self,
        aggregate_fn: Callable[..., _Sums],
        args: tuple,
        merge_fn: Callable[..., _Sums],
    ) -> list[_Sums]:
        """Collect the partial aggregate of each partition, or tree-reduce them into one if there are many."""
        serialized_fn = _serialize_function(aggregate_fn)
        partials_rdd = self._blocks.mapPartitionsWithIndex(
            lambda _, blocks: [pickle.loads(serialized_fn)(*args, blocks)]
        )
        if self._tasks <= _SUMS_PER_MERGE:
            partials = partials_rdd.collect()
        else:
            partials = [
                partials_rdd.treeReduce(
                    merge_fn, math.ceil(math.log(self._tasks, _SUMS_PER_MERGE))
                )
            ]
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return partials


@cache
def _serialize_function(function: Callable) -> bytes:
    return cloudpickle.dumps(function)


def _tune_worker_memory() -> None:
    """Reduce garbage collection and allocation overhead, which can cost more than the pass itself.

    Garbage collection runs after every task and would rescan all objects from imported libraries unless they are
    frozen. The allocator also requests new memory from the OS for every block until a large array has been freed.
    """
    if len(gc.get_objects()) > _MAX_GC_OBJECTS:
        gc.freeze()
    np.empty(_REUSED_BYTES, np.uint8)


def _iter_sorted_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    """Yield columnar blocks of examples sorted by the last feature, so that each block reaches few tree nodes."""
    for table in iter_blocks(batches, _MAX_SORTED_EXAMPLES):
        columns = [column.to_numpy() for column in table.columns]
        last_feature = columns[-3]
        order = last_feature.astype(np.min_scalar_type(last_feature.max())).argsort(
            kind="stable"
        )
        for row_indices in np.array_split(
            order, math.ceil(len(order) / ROWS_PER_BLOCK)
        ):
            yield [column.take(row_indices) for column in columns]


def _pack_blocks(
    num_tasks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_index, (*int_columns, labels) in enumerate(
        _iter_sorted_blocks(batches), TaskContext.get().partitionId()
    ):
        layout, words = pack_columns(int_columns)
        task_id = pa.array([block_index % num_tasks], pa.int32())
        yield pa.record_batch(
            {
                "task": task_id,
                "layout": [layout],
                "words": [words],
                "residuals": [labels.tobytes()],
            }
        )


def _unpack_block(
    block: _Block, places: np.ndarray | None = None
) -> tuple[LazyUnpackedColumns, np.ndarray]:
    """Return the block's columns (feature bins followed by weights) and its residuals."""
    residuals = np.frombuffer(block[3])
    return LazyUnpackedColumns(*block[1:3], len(residuals), places), (
        residuals if places is None else residuals.take(places)
    )


def _update_residuals(
    trees: Sequence[Tree], blocks: Iterable[_Block]
) -> Iterator[_Block]:
    _tune_worker_memory()
    for block in blocks:
        bins, residuals = _unpack_block(block)
        router = Router(bins)
        for tree in trees:
            residuals = residuals - router.values(*tree)
        yield *block[:3], residuals.tobytes()


def _fit_trees(
    count: int, grow_tree: _GrowTreeFn, blocks: Iterable[_Block]
) -> list[tuple[Tree, float]]:
    def compute_local_histograms(
        splits: Splits, nodes: Sequence[int], bounds: np.ndarray
    ) -> np.ndarray:
        return _sum_histograms_by_node(
            [_compute_histograms(splits, nodes, np.diff(bounds).tolist(), blocks)],
            len(nodes),
            bounds[-1],
        )

    blocks, fitted_trees = list(blocks), []
    for _ in range(count):
        fitted_trees.append(grow_tree(compute_local_histograms))
        blocks = list(_update_residuals([fitted_trees[-1][0]], blocks))
    return fitted_trees


def _bootstrap_block(seeds: Sequence[Sequence[int]], block: _Block) -> _Block:
    """Draw one column of bootstrap weights per seed.

    The RNG is also seeded with the block's content, so task retries are deterministic.
    """
    (*bins, weights), _ = _unpack_block(block)
    fingerprint = [
        *(min_value for *_, min_value in block[1]),
        *map(zlib.crc32, (*block[2], block[3])),
    ]
    sample_weights = [
        np.random.default_rng([*seed, *fingerprint]).poisson(weights) for seed in seeds
    ]
    return block[0], *pack_columns([*bins, *sample_weights]), block[3]


def _compute_histograms(
    splits: Splits,
    nodes: Sequence[int],
    bin_counts: list[int],
    blocks: Iterable[_Block],
) -> _SparseHistograms:
    return _compute_sample_histograms([(splits, nodes)], bin_counts, blocks)[0]


def _compute_sample_histograms(
    requests: Sequence[_HistogramRequest],
    bin_counts: list[int],
    blocks: Iterable[_Block],
) -> list[_SparseHistograms]:
    _tune_worker_memory()
    accumulators = [
        _HistogramAccumulator(*request, bin_counts, weight_index)
        for weight_index, request in enumerate(requests, len(bin_counts))
    ]
    for block in blocks:
        router = Router(_unpack_block(block)[0])
        for accumulator in accumulators:
            if accumulator.nodes:
                accumulator.add(block, router)
    return [accumulator.histograms() for accumulator in accumulators]


class _HistogramAccumulator:
    """Accumulates one task's histograms for selected leaves of a tree. ``weight`` is the weight column's index."""

    def __init__(
        self, splits: Splits, nodes: Sequence[int], bin_counts: list[int], weight: int
    ) -> None:
        self.splits = splits
        self.nodes = nodes
        self.sizes = bin_counts
        self.weight = weight
        self.groups = _group_features(
            bin_counts, _MAX_JOINT_CELLS // len(nodes) if nodes else 0
        )
        self.joints = [
            np.zeros((len(nodes), *(bin_counts[feature] for feature in group)), complex)
            for group in self.groups
        ]

    def add(self, block: _Block, router: Router) -> None:
        """Add a block, encoding each weight and weighted residual as one complex number to halve the lookups."""
        row_indices, leaf_indices = (
            router.reaching(self.splits, self.nodes, self.weight)
            if self.splits
            else (None, 0)
        )
        bins, residuals = _unpack_block(block, row_indices)
        if not len(residuals):
            return
        terms = np.empty(len(residuals), complex)
        terms.real = bins[self.weight]
        np.multiply(bins[self.weight], residuals, out=terms.imag)
        for group, joint_histogram in zip(self.groups, self.joints):
            cell_indices = np.full(
                len(terms), leaf_indices, np.min_scalar_type(joint_histogram.size)
            )
            for feature in group:
                cell_indices *= self.sizes[feature]
                cell_indices += bins[feature]
            np.add.at(joint_histogram.reshape(-1), cell_indices.astype(np.intp), terms)

    def histograms(self) -> _SparseHistograms:
        return _to_sparse(
            np.concatenate(
                [
                    marginal
                    for joint in self.joints
                    for marginal in _iter_marginal_histograms(joint)
                ],
                axis=1,
            ).ravel()
        )


def _group_features(bin_counts: list[int], max_cells: int) -> list[list[int]]:
    groups, num_cells = [], math.inf
    for feature, num_bins in enumerate(bin_counts):
        num_cells *= num_bins
        if num_cells > max_cells:
            groups.append([])
            num_cells = num_bins
        groups[-1].append(feature)
    return groups


def _iter_marginal_histograms(joint_histogram: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each feature's marginal from a joint histogram with a node axis followed by one axis per feature."""
    while joint_histogram.ndim > 2:
        yield joint_histogram.reshape(*joint_histogram.shape[:2], -1).sum(axis=2)
        joint_histogram = joint_histogram.sum(axis=1)
    yield joint_histogram


def _to_sparse(dense: np.ndarray) -> _SparseHistograms:
    is_nonempty = dense.real > 0
    weights = dense.real[is_nonempty]
    return (
        np.packbits(is_nonempty),
        weights.astype(np.min_scalar_type(int(weights.max(initial=0)))),
        dense.imag[is_nonempty],
    )


def _sum_to_dense(partials: Sequence[_SparseHistograms]) -> np.ndarray:
    """Sum sparse histograms into a dense array, zero-padded to a multiple of eight cells."""
    total = np.zeros(8 * len(partials[0][0]), complex)
    for bitmap, weights, sums in partials:
        total[np.flatnonzero(np.unpackbits(bitmap).view(bool))] += weights + 1j * sums
    return total


def _sum_histograms_by_node(
    partials: Sequence[_SparseHistograms], nodes: int, num_bins: int
) -> np.ndarray:
    sums = _sum_to_dense(partials)[: nodes * num_bins].reshape(nodes, num_bins)
    return np.stack([sums.real, sums.imag], axis=1)


def _merge_histograms(*partials: _SparseHistograms) -> _SparseHistograms:
    return _to_sparse(_sum_to_dense(partials))


def _merge_sample_histograms(
    *partials: list[_SparseHistograms],
) -> list[_SparseHistograms]:
    return list(map(_merge_histograms, *partials))


def _compute_squared_errors(
    trees: Sequence[Tree], blocks: Iterable[_Block]
) -> np.ndarray:
    _tune_worker_memory()
    errors = np.zeros(len(trees))
    for bins, residuals in map(_unpack_block, blocks):
        router = Router(bins)
        weights = bins[-1].astype(float)
        for i, tree in enumerate(trees):
            residuals = residuals - router.values(*tree)
            errors[i] += (weights * residuals**2).sum()
    return errors
