"""Connected components of a graph with 64-bit node ids, computed by iterative contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from waitmart.operators.joins import join_groups
from waitmart.sources.scratch import checkpointed

EDGES_PER_CHUNK = 500_000


def connected_components(edges: DataFrame, chunk: int = EDGES_PER_CHUNK) -> DataFrame:
    """Return each ``node`` in the edge list (``a``, ``b``) with the ``root`` of its component.

    Tasks contract each component within a chunk of edges to a local root. Local roots that share a
    node form a smaller graph, which is processed recursively. Root selection is reseeded on every
    pass, so even a long chain needs only a logarithmic number of passes. Edges are never grouped
    by node, and each task processes one chunk at a time.
    """
    return _find_roots(checkpointed(edges.select("a", "b")), chunk, seed=0)


def _find_roots(edges: DataFrame, chunk: int, seed: int) -> DataFrame:
    num_partitions = math.ceil(edges.count() / chunk) or 1
    contract = partial(_contract_edges, chunk=chunk, seed=seed)
    local_roots = checkpointed(
        edges.coalesce(num_partitions).mapInArrow(
            contract, "node long, local_root long"
        )
    )
    nodes = checkpointed(
        local_roots.groupBy("node").agg(
            F.min("local_root").alias("root"), count("*").alias("group_size")
        )
    )
    shared_nodes = nodes.filter("group_size > 1")
    if shared_nodes.isEmpty():
        return nodes.select("node", "root")

    contracted_edges = (
        join_groups(local_roots, shared_nodes, ["node"], "local_root")
        .filter("local_root <> root")
        .select(col("local_root").alias("a"), col("root").alias("b"))
        .distinct()
    )
    final_roots = _find_roots(checkpointed(contracted_edges), chunk, seed + 1).toDF(
        "root", "final_root"
    )
    group_sizes = nodes.groupBy("root").agg(count("*").alias("group_size"))
    root_mapping = checkpointed(final_roots.join(group_sizes, "root"))
    mapped_nodes = join_groups(
        nodes.select("node", "root"), root_mapping, ["root"], "node", "left"
    )
    return checkpointed(
        mapped_nodes.select("node", coalesce("final_root", "root").alias("root"))
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], chunk: int, seed: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer = np.empty((0, 2), np.int64)
    for batch in batches:
        edge_buffer = np.concatenate(
            [edge_buffer, np.column_stack([batch["a"], batch["b"]])]
        )
        while len(edge_buffer) >= chunk:
            yield _find_local_roots(edge_buffer[:chunk], seed)
            edge_buffer = edge_buffer[chunk:]
    if len(edge_buffer):
        yield _find_local_roots(edge_buffer, seed)


def _find_local_roots(edges: np.ndarray, seed: int) -> pa.RecordBatch:
    """Find each node's root using vectorized union-find.

    Links each tree to its lowest-hash neighbour and compresses paths until no edge spans two trees.
    """
    endpoints = edges.ravel()
    _, first_indices, inverse = np.unique(
        _hash_nodes(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    parent = np.arange(len(first_indices))
    pairs = inverse.reshape(-1, 2)
    while len(pairs := pairs[pairs[:, 0] != pairs[:, 1]]):
        np.minimum.at(parent, pairs.max(axis=1), pairs.min(axis=1))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        pairs = parent[pairs]
    return pa.record_batch({"node": nodes, "local_root": nodes[parent]})


def _hash_nodes(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash node ids with the bijective SplitMix64 finaliser, so all tasks prefer the same roots."""
    hashes = nodes.view(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    hashes = (hashes ^ hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> 31
