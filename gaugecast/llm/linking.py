"""Verify candidate links between texts or vectors, and compute exact link counts and clusters.

Exact duplicates are first collapsed to one canonical item. A candidate search then connects canonical items that may
be similar, and each connected component is verified exactly. Pairs exist only in a similarity matrix within a task,
which emits one count and one edge per item, so n near-duplicates never produce O(n^2) rows. Dense components also
avoid O(n^2) comparisons: members within half the distance threshold of the center form the core, and are all linked
by the triangle inequality.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.components import connected_components, union_edges
from gaugecast.operators.lookup import broadcast_if_small
from gaugecast.scratch import materialize
from gaugecast.session import get_shuffle_partitions

EDGE_SCHEMA = "id long, other long"

# A group that exceeds either limit is split into blocks, and each pair of blocks (a tile) is compared separately.
BLOCK_ROWS = 1024
BLOCK_BYTES = 4 << 20

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityMetric:
    """Similarity functions and the minimum similarity, `threshold`, at which two items are linked.

    `between` takes an array of contents and two slices of it, and returns their pairwise similarity matrix.
    `centre` computes a serialized center for an array of contents, and `to_centre` returns each item's similarity to it.
    Two items whose similarity to the same center is at least `halfway` are guaranteed to meet `threshold`.
    """

    between: Callable[[pa.Array, slice, slice], np.ndarray]
    centre: Callable[[pa.Array], bytes]
    to_centre: Callable[[pa.Array, bytes], np.ndarray]
    threshold: float
    halfway: float


def find_exact_duplicates(items: DataFrame) -> DataFrame:
    """Map (`id`, `fingerprint`, `bytes`) rows to (`id`, `bytes`, `original`, `copies`).

    `original` is the canonical id: the smallest with the same fingerprint. Items with a null fingerprint are unique.
    """
    duplicate_groups = (
        items.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return materialize(
        items.join(broadcast_if_small(duplicate_groups), "fingerprint", "left").select(
            "id",
            "bytes",
            F.coalesce("original", "id").alias("original"),
            F.coalesce("copies", F.lit(1)).alias("copies"),
        )
    )


def drop_exact_duplicates(items: DataFrame, duplicate_map: DataFrame) -> DataFrame:
    """Return the items for the candidate search: the one with the smallest id for each non-null fingerprint."""
    duplicate_ids = broadcast_if_small(
        duplicate_map.filter(F.col("id") != F.col("original")).select("id")
    )
    return items.filter(F.col("fingerprint").isNotNull()).join(
        duplicate_ids, "id", "left_anti"
    )


def build_spanning_edges(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Encode the components found in one task as an edge from each non-root item to its root."""
    non_roots = np.flatnonzero(ids != ids[roots])
    return pa.record_batch({"id": ids[non_roots], "other": ids[roots[non_roots]]})


def cluster_candidates(
    duplicate_map: DataFrame,
    candidates: DataFrame,
    contents: DataFrame,
    metric: SimilarityMetric,
) -> DataFrame:
    """Return (`id`, `n_links`, `class_id`) for every row of `duplicate_map`, the output of `find_exact_duplicates`.

    `candidates` holds edges between canonical items, and `contents` holds each `id` and the `content` to compare.
    """
    groups = (
        connected_components(candidates)
        .join(duplicate_map, "id")
        .select("id", "component", "copies", "bytes")
    )
    groups = _flag_core_members(materialize(groups), contents, metric)
    verified_edges = materialize(_verify_candidate_groups(groups, contents, metric))
    clusters = connected_components(verified_edges.select("id", "other"))
    link_counts = (
        verified_edges.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(clusters, "id")
    )
    return duplicate_map.join(
        broadcast_if_small(link_counts.withColumnRenamed("id", "original")),
        "original",
        "left",
    ).select(
        "id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "original").alias("class_id"),
    )


def _required_block_count(is_member: Column) -> Column:
    row_count = F.count_if(is_member)
    total_bytes = F.sum(F.when(is_member, F.col("bytes")))
    return F.least(
        F.ceil(F.greatest(row_count / BLOCK_ROWS, total_bytes / BLOCK_BYTES)), row_count
    )


def _flag_core_members(
    groups: DataFrame, contents: DataFrame, metric: SimilarityMetric
) -> DataFrame:
    """Add the `in_core` flag. Groups that fit in a single block do not need a core.

    The center is estimated from a sample of about one block. A poor estimate adds comparisons but never changes a link.
    """

    def compute_center(group_sample: pa.Table) -> pa.Table:
        center = metric.centre(group_sample["content"].combine_chunks())
        return pa.table(
            {"component": group_sample["component"][:1], "centre": [center]}
        )

    def select_core_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_group_boundary = np.diff(batch["component"].to_numpy()) != 0
            is_size_boundary = (
                np.diff(np.cumsum(batch["bytes"].to_numpy()) // BLOCK_BYTES) != 0
            )
            for row_indices in np.split(
                np.arange(len(batch)),
                np.flatnonzero(is_group_boundary | is_size_boundary) + 1,
            ):
                chunk = batch.slice(row_indices[0], len(row_indices))
                similarities = metric.to_centre(
                    chunk["content"], chunk["centre"][0].as_py()
                )
                yield chunk.select(["id"]).filter(
                    similarities >= metric.halfway + _ROUNDING_TOLERANCE
                )

    block_counts = groups.groupBy("component").agg(
        _required_block_count(F.lit(True)).alias("blocks")
    )
    large_groups = broadcast_if_small(block_counts.filter(F.col("blocks") > 1))
    if large_groups.isEmpty():
        return groups.withColumn("in_core", F.lit(False))
    members = materialize(
        contents.join(broadcast_if_small(groups.join(large_groups, "component")), "id")
    )
    sampled_members = members.filter(
        (F.col("id") == F.col("component")) | (F.pmod(F.xxhash64("id"), "blocks") == 0)
    )
    centers = sampled_members.groupBy("component").applyInArrow(
        compute_center, "component long, centre binary"
    )
    with_centers = members.join(
        broadcast_if_small(centers), "component"
    ).sortWithinPartitions("component")
    core_members = broadcast_if_small(
        with_centers.mapInArrow(select_core_ids, "id long").withColumn(
            "in_core", F.lit(True)
        )
    )
    return groups.join(core_members, "id", "left").fillna({"in_core": False})


def _verify_candidate_groups(
    groups: DataFrame, contents: DataFrame, metric: SimilarityMetric
) -> DataFrame:
    """Return verified edges with partial `links` counts. Core blocks have negative ids and skip core-to-core checks."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("in_second", "ascending"), ("id", "ascending")])
        ids = tile["id"].to_numpy()
        weights = tile["copies"].to_numpy()
        first_block = slice(0, int(np.count_nonzero(~tile["in_second"].to_numpy())))
        is_diagonal = tile["first"][0] == tile["second"][0]
        second_block = (
            first_block if is_diagonal else slice(first_block.stop, len(tile))
        )
        is_linked = (
            metric.between(tile["content"].combine_chunks(), first_block, second_block)
            >= metric.threshold
        )
        left, right = np.nonzero(np.triu(is_linked, 1) if is_diagonal else is_linked)
        right = right + second_block.start
        link_counts = np.bincount(left, weights[right], len(ids)) + np.bincount(
            right, weights[left], len(ids)
        )
        roots = union_edges(np.arange(len(ids)), left, right)
        return pa.table(
            {"id": ids, "other": ids[roots], "links": link_counts.astype(np.int64)}
        ).filter(link_counts > 0)

    in_core = F.col("in_core")
    group_stats = groups.groupBy("component").agg(
        _required_block_count(in_core).alias("core_blocks"),
        _required_block_count(~in_core).alias("outer_blocks"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_size"),
        F.min(F.when(in_core, F.col("id"))).alias("core_id"),
    )
    salt = F.xxhash64("id")
    block_id = F.when(in_core, -1 - F.pmod(salt, "core_blocks")).otherwise(
        F.pmod(salt, "outer_blocks")
    )
    block_assignments = broadcast_if_small(
        groups.join(broadcast_if_small(group_stats), "component").withColumn(
            "block", block_id
        )
    )
    partner_blocks = F.sequence(
        F.when(in_core, 0).otherwise(-F.col("core_blocks")), F.col("outer_blocks") - 1
    )
    tiles = (
        contents.join(block_assignments.filter(F.col("outer_blocks") > 0), "id")
        .withColumn("partner", F.explode(partner_blocks))
        .select(
            "component",
            F.least("block", "partner").alias("first"),
            F.greatest("block", "partner").alias("second"),
            (F.col("block") > F.col("partner")).alias("in_second"),
            "id",
            "copies",
            "content",
        )
    )
    # Fix the partition count: near-duplicates compress so well that AQE would coalesce many costly tiles into one task.
    repartitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "component", "first", "second"
    )
    tile_edges = repartitioned.groupBy("component", "first", "second").applyInArrow(
        verify_tile, f"{EDGE_SCHEMA}, links long"
    )
    core_edges = block_assignments.filter(in_core).select(
        "id", "core_id", (F.col("core_size") - F.col("copies")).alias("links")
    )
    return tile_edges.union(core_edges.filter(F.col("links") > 0))
