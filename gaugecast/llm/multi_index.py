"""Approximate nearest neighbours with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each vector are quantised separately, and each pair of centroids defines a cell. A query probes cells
in order of summed distance until it has enough candidates, which are then reranked by exact distance.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugecast.llm.rows import sample_at_most, deduplicate_by_id
from gaugecast.llm.vectors import to_padded_matrix, is_valid_vector
from gaugecast.operators.lookup import broadcast_if_small
from gaugecast.scratch import materialize
from gaugecast.session import get_shuffle_partitions

# Maximum centroids per half. This bounds the array of cell sizes that is sent to every task.
MAX_CENTROIDS = 1024
_ENTRIES_PER_CELL = 4
_KMEANS_ITERATIONS = 12
_SHARD_ROWS = (256, 32_768)
_QUERIES_PER_TASK = 4096
_ROWS_PER_MATMUL = 128
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, cell int, score double"


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vectors. Cell `i * size + j` pairs centroids `i` and `j`."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, size: int, seed: int) -> "Codebooks":
        """Run k-means on each half of the sample's distinct vectors."""
        distinct = np.random.default_rng(seed).permutation(np.unique(sample, axis=0))
        return cls(
            *(_fit_kmeans(half, size) for half in np.array_split(distinct, 2, axis=1))
        )

    @property
    def size(self) -> int:
        """The number of centroids per half."""
        return len(self.first)

    @property
    def dimensions(self) -> int:
        """The dimensionality of the vectors."""
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = np.array_split(vectors, 2, axis=1)
        return _assign_centroids(first, self.first) * self.size + _assign_centroids(
            second, self.second
        )

    def half_distances(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half of a vector to that half's centroids."""
        first, second = np.array_split(vector, 2)
        return ((self.first - first) ** 2).sum(axis=1), (
            (self.second - second) ** 2
        ).sum(axis=1)

    def traverse(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cells in ascending order of summed distance. The heap holds only the search frontier."""
        first, second = (
            sorted(zip(half.tolist(), range(self.size)))
            for half in self.half_distances(vector)
        )
        size = self.size
        frontier = [(first[0][0] + second[0][0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield first[row][1] * size + second[column][1]
            if column + 1 < size:
                heapq.heappush(
                    frontier, (first[row][0] + second[column + 1][0], row, column + 1)
                )
            if column == 0 and row + 1 < size:
                heapq.heappush(frontier, (first[row + 1][0] + second[0][0], row + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """All valid vectors with their cell ids, materialized in scratch space, and the entry count of every cell."""

    codebooks: Codebooks
    entries: DataFrame
    cell_sizes: np.ndarray

    @classmethod
    def build(
        cls, vectors_df: DataFrame, sample_rows: int = 32_768, seed: int = 0
    ) -> "MultiIndex":
        """Fit the codebooks on at most `sample_rows` vectors, then index all valid vectors.

        A vector is excluded if it is null, empty or zero, has a null or non-finite component, or does not have the
        most common length. Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
        Empty input gives an index that returns no results.
        """
        valid_df = _filter_valid_vectors(vectors_df)
        length_counts_df = valid_df.groupBy(F.size("embedding").alias("length")).count()
        length, num_rows = length_counts_df.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        valid_df = valid_df.filter(F.size("embedding") == length)
        sample = sample_at_most(valid_df, "vec_id", sample_rows, seed).toArrow()[
            "embedding"
        ]
        num_centroids = min(
            math.isqrt(num_rows // _ENTRIES_PER_CELL) + 1, MAX_CENTROIDS
        )
        codebooks = Codebooks.fit(
            to_padded_matrix(sample) if num_rows else np.ones((1, length)),
            num_centroids,
            seed,
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "cell",
                    pa.array(
                        codebooks.cells(to_padded_matrix(batch["embedding"])),
                        pa.int32(),
                    ),
                )

        entries_df = materialize(
            valid_df.mapInArrow(
                assign_cells, valid_df.withColumn("cell", F.lit(0)).schema
            )
        )
        cell_counts = entries_df.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.size**2, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(codebooks, entries_df, cell_sizes)

    def search(self, queries_df: DataFrame, k: int, num_candidates: int) -> DataFrame:
        """Return each query's top `k` entries, probing its nearest cells in full until they cover `num_candidates`.

        Queries have the same schema and validation as indexed rows, and never match their own id. Returns `query_id`,
        a 1-based `rank`, `vec_id` and the Euclidean distance as `score`. Ties are broken by the smaller `vec_id`.

        To handle skew, cells are concatenated and split into equal shards, so a large cell spans several. A shard
        probed by many queries is replicated across tasks. Neither side is broadcast or collected.
        """
        spark = queries_df.sparkSession
        shard_rows = int(
            np.clip(
                self.cell_sizes.sum() // get_shuffle_partitions(spark), *_SHARD_ROWS
            )
        )
        probes_df = materialize(
            self._visits(
                self._fitting(queries_df), max(num_candidates, k + 1), shard_rows
            )
        )
        replica_counts_df = broadcast_if_small(
            probes_df.groupBy("shard").agg(
                F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("lanes")
            )
        )
        salted_probes_df = probes_df.join(replica_counts_df, "shard").withColumn(
            "lane", F.pmod(F.xxhash64("vec_id"), "lanes")
        )
        replicated_entries_df = (
            self.entries.withColumn("shard", self._shard(shard_rows))
            .join(replica_counts_df.toDF("shard", "copies"), "shard")
            .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        )

        def rerank(queries: pa.Table, entries: pa.Table) -> pa.Table:
            return _search_top_k(queries, entries, k)

        cogrouped = salted_probes_df.groupBy("shard", "lane").cogroup(
            replicated_entries_df.groupBy("shard", "lane")
        )
        return _best(cogrouped.applyInArrow(rerank, _SEARCH_RESULT_SCHEMA), k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def candidates_for_recall(
        self, k: int, recall: float, max_sample_queries: int = 256, seed: int = 1
    ) -> int:
        """Estimate how many candidates a search needs to reach the target `recall` at `k`.

        The ground truth comes from a brute-force search for at most `max_sample_queries` sampled entries.
        """
        sample_queries = sample_at_most(
            self.entries, "vec_id", max_sample_queries, seed
        ).toArrow()

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _search_top_k(
                    sample_queries, pa.table(batch), k
                ).to_batches()

        ground_truth_df = _best(
            self.entries.mapInArrow(search_brute_force, _SEARCH_RESULT_SCHEMA), k
        )
        true_cells = dict(
            ground_truth_df.groupBy("query_id").agg(F.collect_list("cell")).collect()
        )
        preceding_counts = []
        for query_id, vector in zip(
            sample_queries["vec_id"].to_pylist(),
            to_padded_matrix(sample_queries["embedding"]),
        ):
            distances = np.add.outer(*self.codebooks.half_distances(vector)).ravel()
            preceding_counts += [
                self.cell_sizes @ (distances < distances[cell])
                for cell in true_cells.get(query_id, [])
            ]
        return int(np.quantile(preceding_counts or [0], recall, method="higher")) + 1

    def _fitting(self, queries_df: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries_df).filter(
            F.size("embedding") == self.codebooks.dimensions
        )

    def _shard(self, shard_rows: int) -> Column:
        sizes = self.cell_sizes

        @F.arrow_udf("long")
        def assign_shard(cell: pa.Array, salt: pa.Array) -> pa.Array:
            cell = cell.to_numpy()
            return pa.array(
                ((np.cumsum(sizes) - sizes)[cell] + salt.to_numpy() % sizes[cell])
                // shard_rows
            )

        return assign_shard("cell", F.xxhash64("vec_id"))

    def _visits(
        self, queries_df: DataFrame, num_candidates: int, shard_rows: int
    ) -> DataFrame:
        """Return one row per query and shard, with the cells to probe in that shard."""
        codebooks = self.codebooks
        cell_sizes = self.cell_sizes

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sizes = cell_sizes.tolist()
            ends = np.cumsum(cell_sizes).tolist()

            def get_cells_by_shard(vector: np.ndarray) -> dict[int, list[int]]:
                cells_by_shard = {}
                remaining = min(num_candidates, ends[-1])
                for cell in filter(sizes.__getitem__, codebooks.traverse(vector)):
                    for shard in range(
                        (ends[cell] - sizes[cell]) // shard_rows,
                        (ends[cell] - 1) // shard_rows + 1,
                    ):
                        cells_by_shard.setdefault(shard, []).append(cell)
                    if (remaining := remaining - sizes[cell]) <= 0:
                        break
                return cells_by_shard

            for batch in batches:
                for chunk in pa.table(batch).to_batches(_ROWS_PER_MATMUL):
                    routes = [
                        get_cells_by_shard(vector)
                        for vector in to_padded_matrix(chunk["embedding"])
                    ]
                    shards = pa.array(
                        [shard for route in routes for shard in route], pa.int64()
                    )
                    cells = pa.array(
                        [cells for route in routes for cells in route.values()],
                        pa.list_(pa.int32()),
                    )
                    exploded = chunk.take(
                        np.repeat(
                            np.arange(len(chunk)), [len(route) for route in routes]
                        )
                    )
                    yield exploded.append_column("shard", shards).append_column(
                        "cells", cells
                    )

        routing_columns = {
            "shard": F.lit(None).cast("long"),
            "cells": F.lit(None).cast("array<int>"),
        }
        return queries_df.mapInArrow(
            route_queries, queries_df.withColumns(routing_columns).schema
        )


def find_nearest_neighbours(
    vectors_df: DataFrame, queries_df: DataFrame, k: int = 10, recall: float = 0.98
) -> DataFrame:
    """Index the vectors, tune the candidate count for the target `recall`, and run the search. See `MultiIndex`."""
    index = MultiIndex.build(vectors_df)
    return index.search(queries_df, k, index.candidates_for_recall(k, recall))


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    deduplicated_df = deduplicate_by_id(
        vectors_df.select(F.col("vec_id").cast("long"), "embedding"), "vec_id"
    )
    return deduplicated_df.filter(is_valid_vector(F.col("embedding")))


def _best(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates_df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _assign_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (centroids**2).sum(axis=1)
    chunks = np.array_split(points, len(points) // _ROWS_PER_MATMUL + 1)
    return np.concatenate(
        [(squared_norms - 2 * chunk @ centroids.T).argmin(axis=1) for chunk in chunks]
    )


def _fit_kmeans(points: np.ndarray, size: int) -> np.ndarray:
    """Run a fixed number of Lloyd iterations.

    Unconverged centroids raise the candidate count rather than lowering recall, since the count is tuned afterwards.
    """
    centroids = points[:size].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _assign_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids


def _search_top_k(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest entries, restricted to its `cells` if that column is present.

    A matrix product prefilters the candidates, with a tolerance for rounding error. Exact distances are computed only
    for those that remain.
    """
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    points = to_padded_matrix(entries["embedding"])
    query_ids = queries["vec_id"].to_numpy()
    vectors = to_padded_matrix(queries["embedding"])
    probed_cells = (
        queries["cells"].to_numpy() if "cells" in queries.column_names else None
    )
    squared_norms = (points**2).sum(axis=1)
    query_indices, entry_indices, scores = [], [], []
    for start in range(0, len(vectors) if len(points) else 0, _ROWS_PER_MATMUL):
        for query_idx, dot_products in enumerate(
            vectors[start : start + _ROWS_PER_MATMUL] @ points.T, start
        ):
            not_self = ids != query_ids[query_idx]
            candidates = np.flatnonzero(
                not_self
                if probed_cells is None
                else not_self & np.isin(cells, probed_cells[query_idx])
            )
            if len(candidates) > k:
                approx_scores = squared_norms[candidates] - 2 * dot_products[candidates]
                tolerance = 1e-10 * (
                    squared_norms[candidates] + vectors[query_idx] @ vectors[query_idx]
                )
                candidates = candidates[
                    approx_scores - tolerance
                    <= np.partition(approx_scores + tolerance, k - 1)[k - 1]
                ]
            distances = np.sqrt(
                ((points[candidates] - vectors[query_idx]) ** 2).sum(axis=1)
            )
            top_k = np.lexsort((ids[candidates], distances))[:k]
            query_indices += [query_idx] * len(top_k)
            entry_indices += candidates[top_k].tolist()
            scores += distances[top_k].tolist()
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "vec_id": ids[entry_indices],
            "cell": cells[entry_indices],
            "score": np.array(scores, float),
        }
    )
