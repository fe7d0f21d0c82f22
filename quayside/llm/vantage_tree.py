"""Find all pairs of 64-bit fingerprints within a Hamming distance, using vantage-point trees (Yianilos, 1993).

Each node splits fingerprints by their distance to its vantage point. By the triangle inequality, those distances
differ by at most ``radius`` for two fingerprints within ``radius`` of each other. Extending the inner branch that far
past the boundary therefore puts every matching pair entirely in one branch, so branches never need to be compared.

The top levels of the tree partition fingerprints into overlapping shards, and each shard's task builds its subtree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import prepare_workers
from quayside.operators.components import merge_roots

# The top-level tree is fitted on this many fingerprints per shard, capped at MAX_SAMPLE in total. The sample affects
# only how balanced the shards are, never which pairs are found.
SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 1 << 19

_LEAF_SIZE = 192
_VANTAGE_CANDIDATES = 4
_DISTANCES_PER_BATCH = 1 << 20

_IndexPairs = tuple[np.ndarray, np.ndarray]


class _Split(NamedTuple):
    vantage: int
    boundary: int
    inner: np.ndarray
    outer: np.ndarray


def find_near_pairs(
    fingerprints: DataFrame,
    radius: int,
    *,
    shard_size: int = 50_000,
    spanning: bool = False,
) -> DataFrame:
    """Return all pairs of fingerprints that differ in at most ``radius`` bits, with ``left < right``.

    ``fingerprints`` must have one column of distinct, non-null bigints and is scanned three times. With ``spanning``,
    each shard returns only a spanning forest with the same connected components, which keeps dense clusters cheap.
    """
    prepare_workers(fingerprints.sparkSession)
    points = fingerprints.toDF("point")
    num_points = points.count()
    sample_size = min(MAX_SAMPLE, num_points * SAMPLE_PER_SHARD // shard_size)
    sample = (
        points.filter(F.pmod(F.xxhash64("point"), max(num_points, 1)) < sample_size)
        .toArrow()["point"]
        .to_numpy()
    )
    broadcast_tree = points.sparkSession.sparkContext.broadcast(
        _fit_top_tree(np.sort(sample).view(np.uint64), radius)
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_ids, routed_points in _route_to_shards(
                broadcast_tree.value, batch["point"].to_numpy().view(np.uint64), radius
            ):
                yield pa.record_batch(
                    {"shard": shard_ids, "point": routed_points.view(np.int64)}
                )

    def search_shard(shard: pa.Table) -> pa.Table:
        shard_points = np.sort(shard["point"].to_numpy())
        pairs = _search_near_pairs(shard_points.view(np.uint64), radius)
        left, right = (
            _get_spanning_pairs(pairs, len(shard_points))
            if spanning
            else map(np.concatenate, zip(*pairs, strict=True))
        )
        return pa.table({"left": shard_points[left], "right": shard_points[right]})

    shards = points.mapInArrow(assign_shards, "shard bigint, point bigint").groupBy(
        "shard"
    )
    return shards.applyInArrow(search_shard, "left bigint, right bigint").distinct()


def _find_best_split(
    points: np.ndarray, radius: int, rng: np.random.Generator
) -> _Split | None:
    """Split at the boundary that minimises pairwise comparisons, or return None if the points are too close to split."""
    for _ in range(_VANTAGE_CANDIDATES):
        vantage = points[rng.integers(len(points))]
        distances = np.bitwise_count(points ^ vantage)
        distance_cdf = np.bincount(distances, minlength=65 + radius).cumsum() / len(
            points
        )
        split_costs = distance_cdf[radius:] ** 2 + (1 - distance_cdf[:65]) ** 2
        boundary = int(split_costs.argmin())
        if split_costs[boundary] < 0.98:
            return _Split(
                vantage, boundary, distances <= boundary + radius, distances > boundary
            )
    return None


def _fit_top_tree(sample: np.ndarray, radius: int) -> np.ndarray:
    """Build the top-level tree as a node array. ``inner`` is 0 for a leaf (shard); the outer child is ``inner + 1``."""
    rng = np.random.default_rng(0)
    nodes, stack = [(0, 0, 0)], [(0, sample)]
    while stack:
        node_id, points = stack.pop()
        if len(points) > SAMPLE_PER_SHARD and (
            split := _find_best_split(points, radius, rng)
        ):
            nodes[node_id] = split.vantage, split.boundary, len(nodes)
            stack += [
                (len(nodes), points[split.inner]),
                (len(nodes) + 1, points[split.outer]),
            ]
            nodes += [(0, 0, 0)] * 2
    return np.array(
        nodes, [("vantage", np.uint64), ("boundary", np.int16), ("inner", np.int64)]
    )


def _route_to_shards(
    tree: np.ndarray, points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(shard_ids, points)`` for the points that reach a leaf at each level of the tree."""
    node_ids = np.zeros(len(points), np.int64)
    while len(points):
        nodes = tree[node_ids]
        is_leaf = nodes["inner"] == 0
        yield node_ids[is_leaf], points[is_leaf]
        margins = np.bitwise_count(points ^ nodes["vantage"]) - nodes["boundary"]
        inner_mask = ~is_leaf & (margins <= radius)
        outer_mask = ~is_leaf & (margins > 0)
        node_ids = np.concatenate(
            [nodes["inner"][inner_mask], nodes["inner"][outer_mask] + 1]
        )
        points = np.concatenate([points[inner_mask], points[outer_mask]])


def _search_near_pairs(points: np.ndarray, radius: int) -> Iterator[_IndexPairs]:
    """Yield index pairs of points within ``radius``, smaller index first. Leaves overlap, so duplicates are possible."""
    rng = np.random.default_rng(0)
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        values = points[indices]
        if len(indices) > _LEAF_SIZE and (
            split := _find_best_split(values, radius, rng)
        ):
            stack += [indices[split.inner], indices[split.outer]]
            continue
        batch_size = max(1, _DISTANCES_PER_BATCH // len(indices))
        for start in range(0, len(indices), batch_size):
            left, right = np.nonzero(
                np.bitwise_count(
                    values[start : start + batch_size, None] ^ values[start:]
                )
                <= radius
            )
            yield indices[start + left[left < right]], indices[
                start + right[left < right]
            ]


def _get_spanning_pairs(pairs: Iterable[_IndexPairs], num_points: int) -> _IndexPairs:
    """Return a ``(root, index)`` pair for each non-root index, where the root is its component's smallest index."""
    roots = np.arange(num_points)
    for batch in batched(pairs, 128):
        roots = merge_roots(roots, *map(np.concatenate, zip(*batch, strict=True)))
    non_roots = np.flatnonzero(roots != np.arange(num_points))
    return roots[non_roots], non_roots
