"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in
the length of a chain, and the edge count never increases. After each iteration, every task also contracts the edges
in its own partition, which eliminates most of the iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import join_lookup
from quayside.session import checkpoint


def find_connected_components(
    edges_df: DataFrame, *, batches_per_contraction: int = 100
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component. Roots get no row of their own.

    ``edges_df`` must have two non-null columns of the same type. Each task holds ``batches_per_contraction`` Arrow
    batches of edges in memory at a time, regardless of partition size.
    """
    src_col, dst_col = edges_df.columns
    edges = edges_df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    while True:
        # A retried task may chunk its input differently, so checkpoint before a shuffle can mix output across attempts.
        edges = checkpoint(
            _contract_edges(edges.hint("rebalance", "root"), batches_per_contraction)
        ).distinct()
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left`` with ``right`` in memory and return the updated ``roots``, each index's smallest connected index."""
    roots, left, right = roots.copy(), roots[left], roots[right]
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = join_lookup(edges, min_neighbours, ["root"], "left")
    return joined.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return join_lookup(edges, min_neighbours, ["node"]).select(
        new_node.alias("node"), F.col("smallest").alias("root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the edges form disjoint stars, i.e. every ``node`` appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()


def _contract_edges(edges: DataFrame, batches_per_chunk: int) -> DataFrame:
    """Replace each chunk of edges with star graphs that have the same connected components."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            endpoints = pa.concat_arrays(
                [batch[side] for side in ("node", "root") for batch in chunk]
            )
            nodes = pc.unique(endpoints).sort()
            left, right = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            roots = merge_roots(np.arange(len(nodes)), left, right)
            leaves = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"node": nodes.take(leaves), "root": nodes.take(roots[leaves])}
            )

    return edges.mapInArrow(contract_partition, edges.schema.toNullable())
