"""Near-duplicate vector detection with sorted random-projection LSH (Charikar, 2002).

Each pass assigns every vector a key made of the sign bits of 64 random projections. Similar vectors tend to share a
long key prefix, so they end up close together once the keys are sorted. Each vector is compared with a sliding window
of the vectors after it, and the matching pairs are unioned across all passes. Windows are prefiltered on short
signatures, so a vector is only shuffled into a pass if it has a candidate match there.

Vectors that share a direction have many key bits in common, so a run of keys with the same prefix can exceed the
window size. Such runs are searched exhaustively, which makes recall independent of the vector distribution.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.components import union_edges
from gaugecast.llm.linking import (
    BLOCK_ROWS,
    EDGE_SCHEMA,
    SimilarityMetric,
    find_exact_duplicates,
    cluster_candidates,
    drop_exact_duplicates,
    build_spanning_edges,
)
from gaugecast.llm.rows import fingerprint, deduplicate_by_id, add_exclusive_prefix_sum
from gaugecast.llm.vectors import to_padded_matrix, is_valid_vector
from gaugecast.operators.lookup import broadcast_if_small
from gaugecast.scratch import materialize

_KEY_BITS = 64
# Number of additional keys that make up a signature. All passes share the same signature.
_SIGNATURE_KEYS = 2
_WINDOWS_PER_CHUNK = 64
_ROUNDING_TOLERANCE = 1e-12


def cosine_classes(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: Sequence[str] = (),
    window: int = 32,
    recall: float = 0.9999,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with equal `within` columns and a double-precision cosine similarity of at least `threshold`.

    Returns one row per vector with `vec_id`, `n_links` (number of directly linked vectors), `component_id` (smallest
    id in its connected component) and `kept` (whether it has that id). The window does not cap the number of links:
    all vectors connected by the passes, and dense clusters that overflow a window, are then compared exactly. A pair
    at the threshold is found with probability at least `recall`. This also holds for vectors that share a direction,
    but the cost is quadratic in their number.

    A vector has no links if it is null, empty or zero, has a null or non-finite component, or has a null in `within`.
    Vectors of different lengths are never linked. Rows with a null id are dropped, rows are deduplicated by id, other
    columns are ignored, and empty input gives an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "threshold must lie in (0, 1], recall in (0, 1), and the window must be positive"
        )
    vector = F.col("embedding")
    is_comparable = reduce(
        Column.__and__,
        (F.col(name).isNotNull() for name in within),
        is_valid_vector(vector),
    )
    scope = F.xxhash64(*within, F.size(vector))
    fingerprinted = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        scope.alias("scope"),
        F.when(is_comparable, fingerprint(scope, vector)).alias("fingerprint"),
        (8 * F.size(vector)).alias("bytes"),
        vector.alias("content"),
    )
    items = materialize(deduplicate_by_id(fingerprinted, "id"))
    duplicates = find_exact_duplicates(items)
    unique_items = drop_exact_duplicates(items, duplicates)
    max_scope_size = (
        unique_items.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    )
    # Allocate a tenth of the false-negative budget (1 - recall) to the prefilter, and the rest to the passes.
    miss_rate = (1 - recall) / 10
    keys, signatures = _compute_lsh_hashes(
        unique_items,
        passes_for_recall(max_scope_size, threshold, window, recall + miss_rate),
        seed,
    )
    lag_thresholds = _cosine_thresholds_by_lag(threshold, window)
    window_edges = _compare_windows(
        _filter_window_candidates(
            _rank_keys(keys, signatures), lag_thresholds, miss_rate
        ),
        items,
        lag_thresholds,
    )
    runs = _find_long_prefix_runs(
        keys, math.floor(_prefix_bits(max_scope_size, window)), window
    )
    candidates = window_edges.union(
        _build_run_edges(runs, signatures, max_hamming_distance(threshold, miss_rate))
    )
    return cluster_candidates(
        duplicates,
        candidates,
        items.select("id", "content"),
        cosine_similarity(threshold),
    ).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        (F.col("id") == F.col("class_id")).alias("kept"),
    )


def cosine_similarity(threshold: float) -> SimilarityMetric:
    """Build the cosine similarity metric. Centroids use the median direction, which is robust to outliers."""

    def compute_centroid(vectors: pa.Array) -> bytes:
        median = np.median(_l2_normalize(vectors), axis=0)
        return (median / (np.linalg.norm(median) or 1)).tobytes()

    def similarity_to_centroid(vectors: pa.Array, centroid: bytes) -> np.ndarray:
        return _l2_normalize(vectors) @ np.frombuffer(centroid)

    return SimilarityMetric(
        _pairwise_cosine,
        compute_centroid,
        similarity_to_centroid,
        threshold,
        halfway=math.cos(math.acos(threshold) / 2),
    )


def passes_for_recall(rows: int, threshold: float, window: int, recall: float) -> int:
    """Return the number of passes needed to find a pair at the threshold with probability `recall`.

    A pair is compared whenever its keys share a prefix, either in a window or in the run of keys with that prefix.
    """
    miss_rate = 1 - (1 - math.acos(threshold) / math.pi) ** _prefix_bits(rows, window)
    return math.ceil(math.log(1 - recall) / math.log(miss_rate)) if miss_rate else 1


def max_hamming_distance(cosine: float, miss_rate: float) -> int:
    """Return a bound on the signature Hamming distance at `cosine`, exceeded with probability at most `miss_rate`."""
    bits = _SIGNATURE_KEYS * _KEY_BITS
    flip_prob = math.acos(cosine) / math.pi
    pmf = [
        math.comb(bits, count) * flip_prob**count * (1 - flip_prob) ** (bits - count)
        for count in range(bits + 1)
    ]
    return int(np.searchsorted(np.cumsum(pmf), 1 - miss_rate))


def _prefix_bits(rows: int, window: int) -> float:
    """Return the prefix length that gives one window of uniform keys per bucket, plus two bits to allow for skew."""
    return math.log2(max(rows / window, 1)) + 2


def _cosine_thresholds_by_lag(threshold: float, window: int) -> np.ndarray:
    """Return the minimum cosine needed to connect two vectors at each lag from 1 to `window`.

    Two vectors with a common match are at most twice the threshold angle apart. If the two ends of a window are that
    close, matches may lie outside it, so the ends are connected too and their whole cluster is compared exactly.
    """
    overflow_threshold = math.cos(min(2 * math.acos(threshold), math.pi / 2))
    return np.array([threshold] * (window - 1) + [overflow_threshold])


def _compute_lsh_hashes(
    unique_items: DataFrame, num_passes: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the keys (`id`, `scope`, `pass`, `key`) and the signatures (`id`, `signature`)."""
    num_keys = _SIGNATURE_KEYS + num_passes

    @F.arrow_udf("array<long>")
    def compute_keys(vectors: pa.Array) -> pa.Array:
        matrix = _rescale_vectors(vectors)
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (matrix.shape[1], num_keys, _KEY_BITS)
        )
        packed = np.hstack(
            [
                np.packbits(matrix @ hyperplanes[:, i] > 0, axis=1)
                for i in range(num_keys)
            ]
        )
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * num_keys
        return pa.ListArray.from_arrays(
            offsets, packed.view(">i8").astype(np.int64).ravel()
        )

    hashed = materialize(
        unique_items.select("id", "scope", compute_keys("content").alias("keys"))
    )
    keys = hashed.select(
        "id", "scope", F.posexplode(F.slice("keys", 1, num_passes)).alias("pass", "key")
    )
    return keys, hashed.select(
        "id", F.slice("keys", num_passes + 1, _SIGNATURE_KEYS).alias("signature")
    )


def _rank_keys(keys: DataFrame, signatures: DataFrame) -> DataFrame:
    """Rank the keys of all passes without shuffling their vectors. Returns `id`, `place` (the rank) and `signature`."""
    ranked = add_exclusive_prefix_sum(
        keys, ["pass", "scope", "key", "id"], F.lit(1), "place"
    ).select("id", "place")
    return ranked.join(signatures, "id")


def _filter_window_candidates(
    ranked: DataFrame, wanted: np.ndarray, miss_rate: float
) -> DataFrame:
    """Split the ranked keys into chunks that overlap by one window, and keep the rows with a candidate match."""
    window = len(wanted)
    max_distances = [max_hamming_distance(cosine, miss_rate) for cosine in wanted]

    def filter_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("place")
        signatures = _signature_matrix(chunk)
        is_candidate = np.zeros(len(chunk), bool)
        for lag, max_distance in enumerate(max_distances, 1):
            is_close = (
                np.bitwise_count(signatures[:-lag] ^ signatures[lag:]).sum(axis=1)
                <= max_distance
            )
            is_candidate[:-lag] |= is_close
            is_candidate[lag:] |= is_close
        return chunk.select(["stretch", "place", "id"]).filter(is_candidate)

    chunk_size = window * _WINDOWS_PER_CHUNK
    last_chunk = F.floor(F.col("place") / chunk_size)
    first_chunk = F.floor(F.greatest(F.col("place") - window, F.lit(0)) / chunk_size)
    chunks = ranked.withColumn(
        "stretch", F.explode(F.sequence(first_chunk, last_chunk))
    ).groupBy("stretch")
    return chunks.applyInArrow(filter_chunk, "stretch long, place long, id long")


def _compare_windows(
    likely: DataFrame, items: DataFrame, wanted: np.ndarray
) -> DataFrame:
    """Join the candidates to their vectors, and connect pairs within a window that meet the cosine threshold."""
    window = len(wanted)

    def compare_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("place")
        ranks = chunk["place"].to_numpy()
        scopes = chunk["scope"].to_numpy()
        unit_vectors = _l2_normalize(chunk["content"])
        ids, node_indices = np.unique(chunk["id"].to_numpy(), return_inverse=True)
        roots = np.arange(len(ids))
        for step in range(1, window + 1):
            lags = ranks[step:] - ranks[:-step]
            cosines = np.einsum("ij,ij->i", unit_vectors[:-step], unit_vectors[step:])
            in_window = np.flatnonzero(
                (lags <= window) & (scopes[:-step] == scopes[step:])
            )
            matches = in_window[
                cosines[in_window] >= wanted[lags[in_window] - 1] - _ROUNDING_TOLERANCE
            ]
            roots = union_edges(
                roots, node_indices[matches], node_indices[matches + step]
            )
        return pa.table(build_spanning_edges(ids, roots))

    with_vectors = likely.join(items.select("id", "scope", "content"), "id")
    return with_vectors.groupBy("stretch").applyInArrow(compare_chunk, EDGE_SCHEMA)


def _find_long_prefix_runs(keys: DataFrame, prefix_bits: int, window: int) -> DataFrame:
    """Return each `id` in an equal-prefix `run` too long for one window, with the run's `size` and `first` id."""
    run_id = F.xxhash64(
        "pass", "scope", F.shiftrightunsigned("key", _KEY_BITS - prefix_bits)
    )
    members = keys.select("id", run_id.alias("run"))
    run_sizes = members.groupBy("run").agg(
        F.count("*").alias("size"), F.min("id").alias("first")
    )
    return members.join(
        broadcast_if_small(run_sizes.filter(F.col("size") > window + 1)), "run"
    )


def _build_run_edges(
    runs: DataFrame, signatures: DataFrame, max_distance: int
) -> DataFrame:
    """Build candidate edges between members of a run whose signatures differ in at most `max_distance` bits.

    A run too large for one task is connected without filtering. Its members are then compared once in the tiled exact
    comparison, rather than once per pass.
    """

    def connect_similar(run: pa.Table) -> pa.Table:
        distances = sum(
            np.bitwise_count(key[:, None] ^ key) for key in _signature_matrix(run).T
        )
        roots = union_edges(
            np.arange(len(run)), *np.nonzero(np.triu(distances <= max_distance, 1))
        )
        return pa.table(build_spanning_edges(run["id"].to_numpy(), roots))

    fits_in_task = F.col("size") <= BLOCK_ROWS
    small_runs = runs.filter(fits_in_task).select("run", "id").join(signatures, "id")
    return (
        small_runs.groupBy("run")
        .applyInArrow(connect_similar, EDGE_SCHEMA)
        .union(runs.filter(~fits_in_task).select("id", "first"))
    )


def _signature_matrix(rows: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(rows["signature"])
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, _SIGNATURE_KEYS)
    )


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two, which preserves cosines and prevents overflow when squaring."""
    matrix = to_padded_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = _rescale_vectors(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pairwise_cosine(vectors: pa.Array, first: slice, second: slice) -> np.ndarray:
    matrix = _rescale_vectors(vectors)
    norms = np.linalg.norm(matrix, axis=1)
    return matrix[first] @ matrix[second].T / np.outer(norms[first], norms[second])
