"""Near-duplicate detection with SimHash, using a grid index over per-segment popcounts.

Flipping one bit changes one segment's popcount by one, so the Manhattan distance between two
popcount vectors never exceeds the Hamming distance between their fingerprints. Each fingerprint is
assigned to every grid cell within half the maximum distance of its vector. Any two near-duplicates
therefore share a cell, where their exact Hamming distance is checked.
"""

import math
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    transform,
)

from waitmart.llm.batches import map_texts
from waitmart.llm.components import connected_components
from waitmart.llm.documents import keep_rows_by_key, row_key
from waitmart.llm.expressions import let
from waitmart.operators.joins import join_groups, left_join_lookups
from waitmart.sources.scratch import checkpointed

BITS = 64
HASH_SEED = 42
# If a cell holds more fingerprints than this, they are compared on a finer grid instead.
CELL_CAPACITY = 64
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the ``text`` column as a signed long.

    Text is lower-cased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text shorter than a shingle is
    treated as one shingle. Null texts and texts without words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return map_texts(partial(_compute_fingerprints, width=shingle_words), "long")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = 16,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` per document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component (null if all its ids are null).
    Null, empty and blank texts share fingerprint zero. Texts are never truncated, duplicate rows
    are preserved, and other columns are ignored.
    """
    fingerprinted = _fingerprint_documents(documents, shingle_words)
    clustered = _cluster_fingerprints(fingerprinted, max_distance, segments)
    components = checkpointed(
        clustered.groupBy("root").agg(
            F.min("row_key.doc_id").alias("component_id"),
            F.sum("copies").alias("component_size"),
            count("*").alias("group_size"),
        )
    )
    labels = join_groups(clustered, components, ["root"], "fingerprint").select(
        "fingerprint",
        "component_id",
        "component_size",
        col("copies").alias("group_size"),
    )
    labelled = join_groups(
        fingerprinted, checkpointed(labels), ["fingerprint"], "row_key"
    )
    return labelled.select(
        "row_key.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = 16,
) -> DataFrame:
    """Deduplicate each of the ``near_duplicate_groups`` to one full row, with the smallest id."""
    clustered = _cluster_fingerprints(
        _fingerprint_documents(documents, shingle_words), max_distance, segments
    )
    return keep_rows_by_key(
        documents, clustered.groupBy("root").agg(F.min("row_key").alias("row_key"))
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int = 16,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return near-duplicate edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges yield the same connected components as all pairs within ``max_distance`` would.
    Oversized cells are reprocessed recursively with twice as many segments. At one bit per segment,
    a cell holds only one fingerprint's neighbours, so cell sizes stay bounded and no link is lost.
    The result does not depend on ``segments``, but 32 saves a pass above roughly a billion
    fingerprints. The cost grows steeply with ``max_distance``.
    """
    if BITS % segments or max_distance < 0:
        raise ValueError(
            f"segments must divide {BITS}, and the distance must not be negative"
        )
    cell_columns = _explode_neighbour_cells(
        col("fingerprint"), segments, math.ceil(max_distance / 2)
    )
    assignments = fingerprints.select("fingerprint", *cell_columns).select(
        "fingerprint", (col("home") + col("step")).alias("cell")
    )
    cell_sizes = assignments.groupBy("cell").agg(count("*").alias("size"))
    # Most assignments are to singleton cells; drop them to avoid shuffling them again.
    shared_cells = checkpointed(cell_sizes.filter("size > 1"))
    candidates = left_join_lookups(
        assignments, "fingerprint", (shared_cells, ["cell"])
    ).dropna()
    is_oversized = (col("size") > capacity) & lit(segments < BITS)
    edges = (
        candidates.filter(~is_oversized)
        .groupBy("cell")
        .agg(collect_list("fingerprint").alias("visitors"))
        .select(inline(_verified_edges(col("visitors"), max_distance)))
        .filter("a <> b")
    )
    if not shared_cells.filter(is_oversized).isEmpty():
        overflow = candidates.filter(is_oversized).select("fingerprint").distinct()
        overflow_edges = find_near_duplicate_edges(
            checkpointed(overflow), max_distance, 2 * segments, capacity
        )
        edges = edges.union(overflow_edges)
    return edges.distinct()


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    return checkpointed(
        documents.select(
            row_key().alias("row_key"), fingerprint(shingle_words).alias("fingerprint")
        )
    )


def _cluster_fingerprints(
    fingerprinted: DataFrame, max_distance: int, segments: int
) -> DataFrame:
    """Return the minimum ``row_key``, ``copies`` count and component ``root`` per fingerprint."""
    distinct_fingerprints = checkpointed(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("row_key").alias("row_key"), count("*").alias("copies")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance, segments)
    )
    with_roots = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return checkpointed(with_roots.withColumn("root", coalesce("root", "fingerprint")))


def _explode_neighbour_cells(
    simhash: Column, segments: int, radius: int
) -> tuple[Column, Column]:
    """Return a fingerprint's ``home`` cell and the exploded offsets (``step``) within ``radius``.

    A cell id is the sum of the segment popcounts, each weighted by a large per-axis multiplier.
    Id collisions only cause extra comparisons.
    """
    width = BITS // segments
    multipliers = [
        xxhash.xxh64_intdigest(bytes([axis])) >> 9 for axis in range(segments)
    ]
    mask = -1 if width == BITS else 2**width - 1
    home_cell = sum(
        bit_count(shiftrightunsigned(simhash, axis * width).bitwiseAND(mask))
        * lit(multiplier)
        for axis, multiplier in enumerate(multipliers)
    )
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * multiplier
            for offset in offsets
            for multiplier in multipliers
            for sign in (-1, 1)
        }
    return home_cell.alias("home"), explode(
        lit(np.array(sorted(offsets), np.int64))
    ).alias("step")


def _verified_edges(candidates: Column, max_distance: int) -> Column:
    """Link each candidate to each neighbour's smallest neighbour, reducing cliques to stars."""

    def is_within_distance(left: Column, right: Column) -> Column:
        return bit_count(left.bitwiseXOR(right)) <= max_distance

    with_hubs = transform(
        candidates,
        lambda simhash: struct(
            simhash.alias("bits"),
            array_min(
                F.filter(candidates, lambda other: is_within_distance(simhash, other))
            ).alias("hub"),
        ),
    )

    def build_edges(simhash: Column, nodes: Column) -> Column:
        hubs = array_distinct(
            F.filter(nodes, lambda node: is_within_distance(simhash, node.bits)).hub
        )
        return transform(hubs, lambda hub: struct(simhash.alias("a"), hub.alias("b")))

    return let(
        with_hubs,
        lambda nodes: flatten(
            transform(candidates, lambda simhash: build_edges(simhash, nodes))
        ),
    )


def _compute_fingerprints(texts: list[bytes], width: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(texts):
        words = text.lower().split()
        shifted_words = (
            islice(words, offset, None) for offset in range(min(width, len(words)))
        )
        hashes = map(
            xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
        )
        bit_weights = np.zeros(BITS, np.int64)
        while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            hash_bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
                -1, BITS
            )
            bit_weights += 2 * hash_bits.sum(axis=0, dtype=np.uint16).astype(
                np.int64
            ) - len(hash_bits)
        majority_bits[row] = bit_weights > 0
    return pa.array(np.packbits(majority_bits).view(">i8").astype(np.int64))
