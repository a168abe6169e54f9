"""Jaccard similarity self-join on word shingles using the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Each shingle set is embedded as 128 MinHash values (tokens); the fraction on which two sets agree estimates their
similarity. A bucket of sets is split by sampling a few token positions and grouping the sets by their token at each
position. Large buckets are split recursively with their own samples, and small ones are compared by brute force.
The search is repeated until a pair at the threshold is found with the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.components import union_edges
from gaugecast.llm.linking import (
    EDGE_SCHEMA,
    SimilarityMetric,
    find_exact_duplicates,
    cluster_candidates,
    drop_exact_duplicates,
    build_spanning_edges,
)
from gaugecast.llm.rows import (
    limit_arrow_batch_size,
    fingerprint,
    deduplicate_by_id,
    sanitize_text,
    rebatch_by_key,
)
from gaugecast.llm.words import (
    to_binary_array,
    to_bytes_and_offsets,
    offsets_to_segment_ids,
    chunk_by_bytes,
    split_words,
)
from gaugecast.operators.lookup import broadcast_if_small
from gaugecast.scratch import materialize, materialize_and_count

NUM_MINHASHES = 128
_SHINGLES_PER_MATMUL = 2048


@dataclass(frozen=True)
class SearchEffort:
    """Search parameters: positions sampled per bucket, number of runs, and minimum matching tokens for a candidate."""

    fan_out: int
    runs: int
    equal_tokens: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> "SearchEffort":
        """Choose enough runs to find a pair exactly at the threshold with probability `recall`, at any depth."""
        if not (0.3 <= threshold <= 1 and 0 < recall <= 0.99999):
            raise ValueError(
                "threshold must lie in [0.3, 1] and recall in (0, 0.99999]"
            )
        matches = np.arange(NUM_MINHASHES + 1)
        binomial_coeffs = np.array(
            [math.comb(NUM_MINHASHES, k) for k in matches], float
        )
        pmf = (
            binomial_coeffs
            * threshold**matches
            * (1 - threshold) ** (NUM_MINHASHES - matches)
        )
        min_matches = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 4, "right"))
        # Sample enough positions that even the least similar candidates share more than one child bucket on average.
        fan_out = math.ceil(1.25 * NUM_MINHASHES / min_matches)
        # The paths shared by a pair form a branching process; this iteration converges to its extinction probability.
        miss_prob = np.zeros(NUM_MINHASHES + 1)
        for _ in range(NUM_MINHASHES):
            miss_prob = (1 - matches / NUM_MINHASHES * (1 - miss_prob)) ** fan_out
        miss_prob[:min_matches] = 1
        return cls(
            fan_out,
            next(runs for runs in count(1) if pmf @ miss_prob**runs <= 1 - recall),
            min_matches,
        )


def cluster_by_jaccard(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    bucket_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster documents by linking pairs whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per document: `doc_id`, `class_id` (smallest ID in its connected component), `n_links` (number of
    directly linked documents, including exact duplicates) and `kept` (whether `doc_id` equals `class_id`). Every link
    is verified on the full texts. `recall` is the probability of finding a pair at the threshold; it is higher for
    more similar pairs.

    Text is lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words forms one shingle.
    Empty and blank texts are duplicates of each other, and null texts match nothing. Rows with a null ID are dropped,
    rows are deduplicated by ID, other columns are ignored, and empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    search_params = SearchEffort.for_recall(threshold, recall)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        F.make_valid_utf8("text").alias("content"),
    )
    texts = deduplicate_by_id(texts, "id")
    text = F.col("content")
    sketches = materialize(
        texts.select(
            "id",
            F.when(
                text.isNotNull(),
                fingerprint(F.when(text.rlike(r"\S"), text).otherwise("")),
            ).alias("fingerprint"),
            F.octet_length(text).alias("bytes"),
            _minhash_sketch(sanitize_text("content"), shingle_words, seed).alias(
                "sketch"
            ),
        )
    )
    duplicates = find_exact_duplicates(sketches)
    small_buckets, dense_edges = _split_into_buckets(
        drop_exact_duplicates(sketches, duplicates), search_params, bucket_size
    )
    candidates = _compare_in_buckets(
        small_buckets, sketches, search_params.equal_tokens
    ).union(dense_edges)
    return cluster_candidates(
        duplicates, candidates, texts, jaccard_similarity(threshold, shingle_words)
    ).select(
        F.col("id").alias("doc_id"),
        "class_id",
        "n_links",
        (F.col("id") == F.col("class_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep the row with the smallest ID in each cluster from `cluster_by_jaccard`, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id")
    duplicate_ids = broadcast_if_small(
        cluster_by_jaccard(docs, **options).filter(~F.col("kept")).select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def jaccard_similarity(threshold: float, shingle_words: int) -> SimilarityMetric:
    """Build a Jaccard metric over shingle sets. A group's centroid is the set of shingles in most of its texts."""
    funcs = (
        partial(func, shingle_words=shingle_words)
        for func in (_pairwise_jaccard, _majority_shingles, _jaccard_with_set)
    )
    return SimilarityMetric(*funcs, threshold, halfway=(1 + threshold) / 2)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    return split_words(pc.utf8_lower(texts)).shingles(shingle_words)


def _minhash_sketch(text: Column, shingle_words: int, seed: int) -> Column:
    """Compute a MinHash sketch with four bytes per token for bucketing and a one-byte digest of each for comparison."""
    multipliers, increments = np.random.default_rng(seed).integers(
        0, 2**32, (2, NUM_MINHASHES), np.uint32
    )

    def compute_minhashes(texts: pa.Array) -> np.ndarray:
        hashes, offsets = _hash_shingles(texts, shingle_words)
        hashes = hashes.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        tokens = np.zeros((len(texts), NUM_MINHASHES), np.uint32)
        for position, (multiplier, increment) in enumerate(
            zip(multipliers | 1, increments)
        ):
            tokens[non_empty, position] = np.minimum.reduceat(
                hashes * multiplier + increment, offsets[non_empty]
            )
        return tokens.ravel()

    @F.arrow_udf("tokens binary, digest binary")
    def sketch(texts: pa.Array) -> pa.Array:
        tokens = np.concatenate(
            [compute_minhashes(chunk) for chunk in chunk_by_bytes(texts)]
        )
        offsets = np.arange(len(texts) + 1) * NUM_MINHASHES
        fields = [
            to_binary_array(tokens, offsets),
            to_binary_array(tokens.astype(np.uint8), offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["tokens", "digest"])

    return sketch(text)


def _split_into_buckets(
    sketches: DataFrame, params: SearchEffort, bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split buckets breadth-first for all runs. Return the members of small buckets and the edges of dense buckets.

    A bucket is dense if it retains so much of its parent that splitting no longer reduces the number of pairs. All of
    its members become candidates, so they are compared only once regardless of how many runs reach the bucket.
    """
    size = F.col("size")
    is_small = size <= bucket_size
    is_dense = ~is_small & (size * math.sqrt(params.fan_out) >= F.col("parent_size"))
    needs_split = ~is_small & ~is_dense
    root_fields = F.array().cast("array<long>").alias("taken"), F.lit(math.inf).alias(
        "size"
    )
    roots = [
        F.struct(F.lit(run).alias("bucket"), *root_fields) for run in range(params.runs)
    ]
    frontier = sketches.select("id", "sketch.tokens", F.array(*roots).alias("paths"))
    levels = []
    for depth in count():
        frontier = materialize(frontier)
        children = _expand_buckets(frontier, depth, params.fan_out)
        sizes = (
            children.groupBy("bucket")
            .agg(F.count("*").alias("size"), F.min("id").alias("other"))
            .filter(size > 1)
        )
        level, num_pending = materialize_and_count(
            children.join(broadcast_if_small(sizes), "bucket"), needs_split
        )
        levels.append(level)
        if not num_pending:
            break
        paths = (
            level.filter(needs_split)
            .groupBy("id")
            .agg(F.collect_list(F.struct("bucket", "taken", size)).alias("paths"))
        )
        frontier = frontier.drop("paths").join(broadcast_if_small(paths), "id")
    members = reduce(DataFrame.union, levels)
    return members.filter(is_small).select("bucket", "id"), members.filter(
        is_dense
    ).select("id", "other")


def _expand_buckets(frontier: DataFrame, depth: int, fan_out: int) -> DataFrame:
    """Extend each path into child buckets, keyed by the tokens at `fan_out` unused positions sampled per bucket."""
    start = F.pmod(F.xxhash64("bucket"), F.lit(NUM_MINHASHES))
    odd_stride = 2 * F.pmod(F.xxhash64("bucket", F.lit(1)), F.lit(NUM_MINHASHES)) + 1
    sampled_positions = F.array(
        *(
            (start + step * odd_stride) % NUM_MINHASHES
            for step in range(depth + fan_out)
        )
    )
    position = F.col("position")
    return (
        frontier.select("id", "tokens", F.inline("paths"))
        .withColumn(
            "position",
            F.explode(F.slice(F.array_except(sampled_positions, "taken"), 1, fan_out)),
        )
        .select(
            "id",
            F.xxhash64(
                "bucket",
                position,
                F.substring("tokens", 4 * position.cast("int") + 1, 4),
            ).alias("bucket"),
            F.array_append("taken", position).alias("taken"),
            F.col("size").cast("double").alias("parent_size"),
        )
    )


def _compare_in_buckets(
    members: DataFrame, sketches: DataFrame, min_matches: int
) -> DataFrame:
    """Compare sketches pairwise within each small bucket, connecting those with at least `min_matches` equal tokens."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "bucket"):
            buckets = table["bucket"].to_numpy()
            digests = to_bytes_and_offsets(table["digest"])[0].reshape(
                -1, NUM_MINHASHES
            )
            rows = roots = np.arange(len(table))
            remaining_in_bucket = np.searchsorted(buckets, buckets, "right") - rows - 1
            for lag in range(1, remaining_in_bucket.max() + 1):
                rows = rows[remaining_in_bucket[rows] >= lag]
                unlinked = rows[roots[rows] != roots[rows + lag]]
                similar = unlinked[
                    (digests[unlinked] == digests[unlinked + lag]).sum(
                        axis=1, dtype=np.uint8
                    )
                    >= min_matches
                ]
                roots = union_edges(roots, similar, similar + lag)
            yield build_spanning_edges(table["id"].to_numpy(), roots)

    member_digests = members.join(sketches.select("id", "sketch.digest"), "id")
    return (
        member_digests.repartition("bucket")
        .sortWithinPartitions("bucket", "id")
        .mapInArrow(compare, EDGE_SCHEMA)
    )


def _shingle_occurrences(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique shingle hashes and the sorted, distinct (shingle index, text index) pairs as two arrays."""
    hashes, offsets = _hash_shingles(texts, shingle_words)
    unique_hashes, shingle_idx = np.unique(hashes, return_inverse=True)
    pair_keys = np.sort(shingle_idx * len(texts) + offsets_to_segment_ids(offsets))
    return unique_hashes, *np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(texts)
    )


def _majority_shingles(texts: pa.Array, shingle_words: int) -> bytes:
    unique_hashes, shingle_idx, _ = _shingle_occurrences(texts, shingle_words)
    return unique_hashes[2 * np.bincount(shingle_idx) > len(texts)].tobytes()


def _jaccard_with_set(texts: pa.Array, packed: bytes, shingle_words: int) -> np.ndarray:
    unique_hashes, shingle_idx, text_idx = _shingle_occurrences(texts, shingle_words)
    reference = np.frombuffer(packed, unique_hashes.dtype)
    intersection = np.bincount(
        text_idx,
        np.isin(unique_hashes, reference, assume_unique=True)[shingle_idx],
        len(texts),
    )
    return intersection / np.maximum(
        np.bincount(text_idx, minlength=len(texts)) + len(reference) - intersection, 1
    )


def _pairwise_jaccard(
    texts: pa.Array, first: slice, second: slice, shingle_words: int
) -> np.ndarray:
    """Compute pairwise Jaccard similarity by multiplying incidence matrices. Only shared shingles need a column."""
    _, shingle_idx, text_idx = _shingle_occurrences(texts, shingle_words)
    set_sizes = np.bincount(text_idx, minlength=len(texts))

    is_shared = np.bincount(shingle_idx) > 1
    text_idx = text_idx[is_shared[shingle_idx]]
    col_idx = (np.cumsum(is_shared) - 1)[shingle_idx[is_shared[shingle_idx]]]
    num_columns = int(is_shared.sum())
    intersection = np.zeros((len(set_sizes[first]), len(set_sizes[second])))
    for start in range(0, num_columns, _SHINGLES_PER_MATMUL):
        width = min(_SHINGLES_PER_MATMUL, num_columns - start)
        block = slice(*np.searchsorted(col_idx, [start, start + width]))
        incidence = np.zeros((len(texts), width), np.float32)
        incidence[text_idx[block], col_idx[block] - start] = 1
        intersection += incidence[first] @ incidence[second].T
    return intersection / (set_sizes[first, None] + set_sizes[second] - intersection)
