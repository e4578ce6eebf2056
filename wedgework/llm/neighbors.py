"""Approximate nearest neighbour search by inner product, with empirically calibrated recall.

A k-means tree is fitted on a sample, and every vector is assigned to a leaf. Adjacent leaves are packed into *cells*
of bounded size, and oversized leaves are split across cells. Each query traverses the tree in best-bin-first order and
is routed to the cells of the leaves it visits. A task keeps one cell's vectors in memory and streams its queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.llm.corpus import bounded_sample
from wedgework.llm.kmeans_tree import KMeansTree
from wedgework.llm.words import lengths_to_offsets, mix64, expand_ranges
from wedgework.plans.checkpoints import Sized, store
from wedgework.plans.groups import empty_frame
from wedgework.plans.joins import task_count

# Maximum vector components held in memory per task or when fitting the tree (32 MB as doubles).
MAX_COMPONENTS = 1 << 22
QUERIES_AT_ONCE, ROWS_AT_ONCE = 1024, 1024
TRAVERSAL_BATCH_SIZE = 32
# Rounding error in a matrix product varies by position, so scores this close to the top-k cutoff are recomputed.
ROUNDING_TOLERANCE = 1e-9

ROUTED_SCHEMA = "cell int, is_query boolean, vec_id bigint, embedding array<double>, leaves array<int>"
SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double, leaf int"


class Calibration(NamedTuple):
    """The number of leaves to visit per query, and the resulting recall against brute force on calibration queries."""

    leaf_visits: int
    calibrated_recall: float


@dataclass(frozen=True)
class SearchSettings:
    """The tree is fitted on at most ``sample_rows`` vectors, and calibrated on at most ``calibration_queries``."""

    k: int = 20
    target_recall: float = 0.95
    branching: int = 32
    leaf_size: int = 32
    sample_rows: int = 32_768
    calibration_queries: int = 256
    seed: int = 42

    def __post_init__(self):
        if (
            min(
                self.k,
                self.branching - 1,
                self.leaf_size,
                self.sample_rows,
                self.calibration_queries,
            )
            < 1
        ):
            raise ValueError(
                "branching must be at least 2, and the other counts at least 1"
            )
        if not 0 < self.target_recall <= 1:
            raise ValueError("target_recall must be above 0 and at most 1")


def nearest_neighbors(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find the approximate top ``k`` neighbours of each query.

    Output columns: ``query_id, rank, vec_id, score, leaf_visits, calibrated_recall``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and
    always gets ``k`` results if that many exist. ``score`` is the double-precision inner product, with ties broken by
    ascending ``vec_id``. Rows are dropped if the id or vector is null, or if the vector is zero or has a null or
    non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. The result is empty if either input is empty.
    """
    valid_vectors = _prepare_vectors(vectors)
    valid_queries = _prepare_vectors(queries)
    if not valid_vectors.n_rows or not valid_queries.n_rows:
        schema = "query_id bigint, rank int, vec_id bigint, score double, leaf_visits int, calibrated_recall double"
        return empty_frame(vectors.sparkSession, schema)
    index = _VectorIndex(
        valid_vectors,
        max(valid_vectors.metrics["width"], valid_queries.metrics["width"]),
        settings,
    )
    calibration = index.calibrate(valid_queries)
    neighbors = index.search(valid_queries, calibration.leaf_visits).select(
        "query_id", "rank", "vec_id", "score"
    )
    return neighbors.withColumns(
        {name: F.lit(value) for name, value in calibration._asdict().items()}
    )


def _prepare_vectors(vectors: DataFrame) -> Sized:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
    )
    valid = typed.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return store(
        valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding")),
        width="max(size(embedding))",
    )


class _CellLayout(NamedTuple):
    """The row count, first cell and number of cells for each tree node."""

    sizes: np.ndarray
    first_cell: np.ndarray
    n_cells: np.ndarray

    @classmethod
    def of(cls, tree: KMeansTree, sizes: np.ndarray, cell_capacity: int) -> _CellLayout:
        first_cell = np.zeros_like(sizes)
        n_cells = -(-sizes // cell_capacity)
        n_allocated, remaining = 0, 0
        for leaf in tree.leaves():
            if sizes[leaf] > remaining:
                n_allocated = n_allocated + n_cells[leaf]
                remaining = cell_capacity
            first_cell[leaf], remaining = n_allocated - n_cells[leaf], max(
                remaining - sizes[leaf], 0
            )
        return cls(sizes, first_cell, n_cells)


class _VectorIndex:
    """A distributed index that assigns each vector to a leaf and a cell."""

    def __init__(self, vectors: Sized, width: int, settings: SearchSettings):
        self._width, self._settings = width, settings
        max_rows = max(MAX_COMPONENTS // width, 1)
        _, sample = _collect_sample(
            bounded_sample(vectors, "vec_id", min(settings.sample_rows, max_rows)),
            width,
        )
        tree = KMeansTree.fit(
            sample, settings.branching, settings.leaf_size, settings.seed
        )

        def assign_leaf(embeddings: pa.Array) -> pa.Array:
            return pa.array(tree.leaf_of(_to_matrix(embeddings, width)))

        assigned = store(
            vectors.frame.withColumn(
                "leaf", F.arrow_udf(assign_leaf, "int")("embedding")
            )
        ).frame
        sizes = np.zeros(len(tree.children), np.int64)
        leaf_counts = assigned.groupBy("leaf").count().toArrow()
        sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        n_cores = assigned.sparkSession.sparkContext.defaultParallelism
        self._tree = tree
        self._layout = _CellLayout.of(
            tree, sizes, min(max_rows, vectors.n_rows // n_cores + 1)
        )
        self._rows = assigned.mapInArrow(
            partial(_route_rows, layout=self._layout), ROUTED_SCHEMA
        )

    def calibrate(self, queries: Sized) -> Calibration:
        """Increase leaf visits until the sample's mean recall minus two standard errors reaches the target."""
        sample = store(
            bounded_sample(queries, "vec_id", self._settings.calibration_queries)
        )
        n_leaves = len(self._tree.leaves())
        ground_truth = (
            self.search(sample, n_leaves)
            .groupBy("query_id")
            .agg(F.collect_list("leaf"))
        )
        true_leaves = dict(ground_truth.collect())
        if not true_leaves:
            return Calibration(n_leaves, 1.0)

        visits_needed = []
        for query_id, query in zip(*_collect_sample(sample.frame, self._width)):
            if query_id in true_leaves:
                leaf_ranks = {
                    leaf: rank
                    for rank, leaf in enumerate(self._tree.best_bins(query), 1)
                }
                visits_needed.append(
                    np.array([leaf_ranks[leaf] for leaf in true_leaves[query_id]])
                )
        visits = 1
        while True:
            recalls = np.array([np.mean(needed <= visits) for needed in visits_needed])
            if (
                recalls.mean() - 2 * recalls.std() / np.sqrt(len(recalls))
                >= self._settings.target_recall
            ):
                return Calibration(visits, float(recalls.mean()))
            visits = min(visits + visits // 8 + 1, n_leaves)

    def search(self, queries: Sized, visits: int) -> DataFrame:
        """Return each query's top ``k`` vectors from its first ``visits`` leaves. Visiting all is brute force."""
        k, width = self._settings.k, self._width
        route = partial(
            _route_queries,
            tree=self._tree,
            layout=self._layout,
            visits=visits,
            min_rows=k + 1,
        )
        partitioned = queries.frame.repartition(
            task_count(self._rows.sparkSession, queries.n_rows * visits), "vec_id"
        )
        routed = self._rows.union(partitioned.mapInArrow(route, ROUTED_SCHEMA))
        n_cells = int((self._layout.first_cell + self._layout.n_cells).max())
        by_cell = routed.repartitionById(n_cells, "cell").sortWithinPartitions(
            "cell", "is_query"
        )
        scored = by_cell.mapInArrow(
            partial(_search_ivf_cells, k=k, width=width), SCORED_SCHEMA
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return scored.withColumn("rank", rank).where(F.col("rank") <= k)


def _collect_sample(sample: DataFrame, width: int) -> tuple[list[int], np.ndarray]:
    table = sample.toArrow()
    return table["vec_id"].to_pylist(), _to_matrix(
        table["embedding"].combine_chunks(), width
    )


def _to_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), width))
    matrix[np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix


def _make_routed_batch(
    batch: pa.RecordBatch,
    cells: np.ndarray,
    is_query: bool,
    leaves: np.ndarray,
    offsets: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "cell": cells.astype(np.int32),
            "is_query": pa.repeat(is_query, len(cells)),
            "vec_id": batch["vec_id"],
            "embedding": batch["embedding"],
            "leaves": pa.ListArray.from_arrays(
                offsets.astype(np.int32), leaves.astype(np.int32)
            ),
        }
    )


def _route_rows(
    batches: Iterator[pa.RecordBatch], layout: _CellLayout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaves = batch["leaf"].to_numpy()
        salt = (mix64(batch["vec_id"].to_numpy().astype(np.uint64)) >> 1).astype(
            np.int64
        ) % layout.n_cells[leaves]
        yield _make_routed_batch(
            batch,
            layout.first_cell[leaves] + salt,
            False,
            leaves,
            np.arange(len(batch) + 1),
        )


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    tree: KMeansTree,
    layout: _CellLayout,
    visits: int,
    min_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per (query, cell) pair, listing the leaves to visit in that cell."""
    sizes = layout.sizes.tolist()

    def select_leaves(query: np.ndarray) -> list[int]:
        visited, n_rows = [], 0
        for leaf in tree.best_bins(query):
            visited.append(leaf)
            n_rows += sizes[leaf]
            if len(visited) >= visits and n_rows >= min_rows:
                break
        return visited

    for batch in batches:
        for start in range(0, len(batch), TRAVERSAL_BATCH_SIZE):
            chunk = batch[start : start + TRAVERSAL_BATCH_SIZE]
            probes = [
                select_leaves(query)
                for query in _to_matrix(chunk["embedding"], tree.centers.shape[1])
            ]
            leaves = np.concatenate(probes)
            rows = np.repeat(
                np.arange(len(chunk)), [len(visited) for visited in probes]
            )
            n_cells = layout.n_cells[leaves]
            routing_keys = expand_ranges(layout.first_cell[leaves], n_cells) * len(
                chunk
            ) + np.repeat(rows, n_cells)
            unique_keys, n_leaves = np.unique(routing_keys, return_counts=True)
            cells, rows = np.divmod(unique_keys, len(chunk))
            leaves = np.repeat(leaves, n_cells)[np.argsort(routing_keys)]
            yield _make_routed_batch(
                chunk.take(rows), cells, True, leaves, lengths_to_offsets(n_leaves)
            )


def _search_ivf_cells(
    batches: Iterator[pa.RecordBatch], k: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Search each cell. Input must be sorted by cell, with vectors before queries. A cell may lack either."""
    for _, cell_runs in groupby(
        _split_by_cell_and_type(batches), key=lambda run: run["cell"][0]
    ):
        cell = None
        for is_query, runs in groupby(
            cell_runs, key=lambda run: run["is_query"][0].as_py()
        ):
            if not is_query:
                cell = _CellIndex(pa.concat_batches(runs), k, width)
            elif cell:
                for run in runs:
                    for start in range(0, len(run), QUERIES_AT_ONCE):
                        yield cell.search(run[start : start + QUERIES_AT_ONCE])


def _split_by_cell_and_type(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_keys = 2 * batch["cell"].to_numpy().astype(np.int64) + batch[
            "is_query"
        ].to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(group_keys, prepend=-1)).tolist(), len(batch)]
        ):
            yield batch[start:end]


class _CellIndex:
    """An in-memory index of one cell's vectors, sorted by leaf."""

    def __init__(self, batch: pa.RecordBatch, k: int, width: int):
        ids = batch["vec_id"].to_numpy()
        leaves = batch["leaves"].flatten().to_numpy()
        vectors = _to_matrix(batch["embedding"], width)
        # Among duplicate vectors, only the k + 1 with the smallest ids can appear in any query's top k.
        group_ids = np.unique(
            vectors.view(f"V{vectors.itemsize * width}").ravel(), return_inverse=True
        )[1]
        order = np.lexsort((ids, group_ids, leaves))
        order = order[_rank_in_run(group_ids[order]) <= k]
        self._ids = ids[order]
        self._leaves = leaves[order]
        self._vectors = vectors[order]
        self._k = k
        self._longest = np.linalg.norm(self._vectors, axis=1).max()

    def search(self, query_batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = query_batch["vec_id"].to_numpy()
        queries = _to_matrix(query_batch["embedding"], self._vectors.shape[1])
        tolerance = ROUNDING_TOLERANCE * self._longest * np.linalg.norm(queries, axis=1)
        top_k = np.full((len(ids), self._k), -np.inf)
        pairs = [np.zeros((2, 0), np.int64)]
        n_pairs = 0
        for leaf_queries, rows in self._visits(query_batch["leaves"]):
            scores = queries[leaf_queries] @ self._vectors[rows].T
            scores[ids[leaf_queries, None] == self._ids[rows]] = -np.inf
            top_k[leaf_queries] = np.partition(
                np.hstack([top_k[leaf_queries], scores]), -self._k
            )[:, -self._k :]
            local_idx, row_idx = np.nonzero(
                scores > (top_k[leaf_queries, 0] - tolerance[leaf_queries])[:, None]
            )
            pairs.append(np.stack([leaf_queries[local_idx], rows.start + row_idx]))
            n_pairs += len(row_idx)
            if n_pairs > QUERIES_AT_ONCE * ROWS_AT_ONCE:
                pairs = [self._best_pairs(queries, np.hstack(pairs))[0]]
                n_pairs = 0
        (query_idx, row_idx), scores = self._best_pairs(queries, np.hstack(pairs))
        hits = {
            "query_id": ids[query_idx],
            "vec_id": self._ids[row_idx],
            "score": scores,
            "leaf": self._leaves[row_idx],
        }
        return pa.record_batch(hits)

    def _visits(self, leaves: pa.Array) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield the indices of the queries visiting each leaf, paired with bounded-size slices of that leaf's rows."""
        leaf_ids = leaves.flatten().to_numpy()
        query_idx = leaves.value_parent_indices().to_numpy()
        order = np.argsort(leaf_ids)
        unique_leaves, offsets = np.unique(leaf_ids[order], return_index=True)
        for leaf, leaf_queries in zip(
            unique_leaves, np.split(query_idx[order], offsets[1:])
        ):
            first, end = np.searchsorted(self._leaves, [leaf, leaf + 1])
            for start in range(first, end, ROWS_AT_ONCE):
                yield leaf_queries, slice(start, min(start + ROWS_AT_ONCE, end))

    def _best_pairs(
        self, queries: np.ndarray, pairs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rescore (query, row) pairs and keep each query's top ``k``. A fixed summation order keeps ties exact."""
        query_idx, row_idx = pairs
        scores = np.zeros(len(row_idx))
        for query_components, vector_components in zip(queries.T, self._vectors.T):
            scores += query_components[query_idx] * vector_components[row_idx]
        order = np.lexsort((self._ids[row_idx], -scores, query_idx))
        order = order[_rank_in_run(query_idx[order]) < self._k]
        return pairs[:, order], scores[order]


def _rank_in_run(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values. Values must be non-negative."""
    positions = np.arange(len(values))
    return positions - np.maximum.accumulate(
        positions * (np.diff(values, prepend=-1) != 0)
    )
