"""Document fingerprinting with closed syncmers, using only built-in Spark functions.

A k-mer (``k`` consecutive code points) is a closed syncmer if its first or last s-mer has the
smallest hash of all its s-mers. Selection is context-independent, so a passage has the same anchors
wherever it appears. About 2 in ``k - s + 1`` k-mers are selected, and every passage of
``2k - s - 1`` code points contains at least one.

Positions are evaluated as columns rather than in lambdas so that Spark can use code generation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    greatest,
    least,
    lit,
    lpad,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from waitmart.llm.documents import null_to_empty
from waitmart.llm.expressions import BYTES_PER_CODE_POINT, to_code_points, let
from waitmart.operators.joins import join_groups, left_join_lookups
from waitmart.sources.scratch import checkpointed

# Texts are split into overlapping chunks, each covering this many k-mer positions.
# With over 100 columns, Spark splits the generated code for a chunk into many small methods. With
# fewer, it generates a single method that is too large for the JVM to compile.
CHUNK_LENGTH = 128
_HASH_DIGITS = 16


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer extractor with k-mer (anchor) length ``k`` and s-mer length ``s``.

    Methods read ``text`` and identify output rows by ``keys``, ignoring other columns. Null texts
    are treated as empty, texts are never truncated, and duplicate rows are preserved.
    """

    k: int = 16
    s: int = 5

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("0 < s < k is required")

    def anchors(
        self, documents: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return one row per syncmer, with its zero-based code point ``position`` and ``hash``.

        Ties qualify, so every k-mer in a run of one character is an anchor. Requires no shuffle.
        """
        kmers = self._stretches(documents, keys).select(
            *_internal_key_names(keys),
            "strip",
            posexplode_outer("hashes").alias("offset", "hash"),
        )
        position = col("strip") * CHUNK_LENGTH + col("offset")
        return kmers.filter(col("hash").isNotNull()).select(
            *_restore_key_names(keys), position.alias("position"), "hash"
        )

    def hash_sets(
        self, documents: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return each row's distinct anchor ``hashes`` in ascending order.

        Falls back to the hash of the whole text if it has no anchors.
        """
        # The collect aggregation sorts each task's rows with their keys, so keep one row per chunk.
        chunks = self._stretches(documents, keys).withColumn(
            "hashes", array_distinct("hashes")
        )
        deduplicated = (
            chunks.groupBy(*_internal_key_names(keys), "text_hash")
            .agg(
                array_distinct(flatten(collect_set("hashes"))).alias("hashes"),
                count_if(col("strip") == 0).alias("copies"),
            )
            .withColumn("hashes", array_compact("hashes"))
        )
        hashes = when(size("hashes") > 0, sort_array("hashes"))
        with_duplicates = deduplicated.withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        )
        return with_duplicates.select(
            *_restore_key_names(keys),
            hashes.otherwise(array("text_hash")).alias("hashes"),
        )

    def fingerprints(
        self, documents: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return each row's ``fingerprint``: its ``hashes`` concatenated as hex.

        The fingerprint grows with the text, so a shared passage yields a shared hash at any length.
        """
        hashed = self.hash_sets(documents, keys).toDF(
            *_internal_key_names(keys), "hashes"
        )
        return hashed.select(
            *_restore_key_names(keys), encode_fingerprint("hashes").alias("fingerprint")
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the ``jaccard_similarity`` of the anchor hashes in two fingerprints."""
        return jaccard_similarity(
            *(
                regexp_extract_all(fingerprint, lit(f".{{{_HASH_DIGITS}}}"), 0)
                for fingerprint in (left, right)
            )
        )

    def _stretches(self, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per chunk (``strip``) with its k-mer ``hashes``, null for non-anchors."""

        def split_into_chunks(code_points: Column) -> Column:
            last_start = greatest(_code_point_length(code_points) - self.k, lit(0))
            starts = sequence(lit(0), last_start, lit(CHUNK_LENGTH))
            return transform(
                starts,
                lambda start: _code_point_substring(
                    code_points, start, CHUNK_LENGTH + self.k - 1
                ),
            )

        # Spark evaluates a common subexpression once per row, but copies a bare column on each use.
        max_smer_offset = self.k - self.s
        code_points = _code_point_substring(col("points"), 0, CHUNK_LENGTH + self.k - 1)
        chunks = documents.select(
            *(
                col(key).alias(name)
                for key, name in zip(keys, _internal_key_names(keys))
            ),
            xxhash64(null_to_empty()).alias("text_hash"),
            null_to_empty().alias("text"),
        ).select(
            "*",
            posexplode(let(to_code_points(col("text")), split_into_chunks)).alias(
                "strip", "points"
            ),
        )
        smer_names = [
            f"inner_{start}" for start in range(CHUNK_LENGTH + max_smer_offset)
        ]
        hashed = chunks.withColumns(
            {
                name: xxhash64(_code_point_substring(code_points, start, self.s))
                for start, name in enumerate(smer_names)
            }
        )
        smer_columns = [*map(col, smer_names)]
        length = _code_point_length(code_points)

        def hash_if_anchor(offset: int) -> Column:
            smer_hashes = smer_columns[offset : offset + max_smer_offset + 1]
            is_in_bounds = length >= offset + self.k
            is_closed = least(smer_hashes[0], smer_hashes[-1]) == least(*smer_hashes)
            return when(
                is_in_bounds & is_closed,
                xxhash64(_code_point_substring(code_points, offset, self.k)),
            )

        hashes = array(*map(hash_if_anchor, range(CHUNK_LENGTH)))
        return hashed.select(
            *_internal_key_names(keys), "text_hash", "strip", hashes.alias("hashes")
        )


def encode_fingerprint(hashes: Column | str) -> Column:
    """Encode a set of hashes as one string, with 16 hex digits per hash."""
    return array_join(transform(hashes, _to_padded_hex), "")


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the intersection over union of two sets: 1 if equal, null if either is null."""
    return let(
        array_size(array_intersect(left, right)),
        lambda intersection_size: (
            try_divide(
                intersection_size,
                array_size(left) + array_size(right) - intersection_size,
            )
        ),
    )


def locate_passages(
    documents: DataFrame,
    passages: DataFrame,
    min_anchors: int = 4,
    syncmers: Syncmers = Syncmers(),
) -> DataFrame:
    """Find where documents quote from ``passages`` (``passage_id``, ``text``).

    All anchors of a quotation have the same ``shift``: document position minus passage position.
    For each document, passage and shift with at least ``min_anchors`` matches, return the anchor
    count and the ``start`` and ``end`` of the matched span in the document. An anchor repeated in
    a passage uses only its first position, and duplicate rows count once. Matches for very common
    anchors are spread across tasks to avoid skew.
    """
    passage_anchors = checkpointed(
        syncmers.anchors(passages, ["passage_id"])
        .groupBy("passage_id", "hash")
        .agg(F.min("position").alias("origin"))
    )
    # Filter first so that only anchors that occur in a passage are shuffled.
    passage_hashes = passage_anchors.select(
        "hash", lit(True).alias("is_wanted")
    ).distinct()
    flagged_anchors = left_join_lookups(
        syncmers.anchors(documents), "doc_id", (passage_hashes, ["hash"])
    )
    matched_anchors = checkpointed(flagged_anchors.filter("is_wanted"))
    group_sizes = matched_anchors.groupBy("hash").agg(count("*").alias("group_size"))
    anchor_location = struct("doc_id", "position")
    matches = join_groups(
        matched_anchors,
        checkpointed(passage_anchors.join(group_sizes, "hash")),
        ["hash"],
        anchor_location,
    )
    return (
        matches.groupBy(
            "doc_id", "passage_id", (col("position") - col("origin")).alias("shift")
        )
        .agg(
            F.min("position").alias("start"),
            (F.max("position") + syncmers.k).alias("end"),
            count_distinct("position").alias("anchors"),
        )
        .filter(col("anchors") >= min_anchors)
    )


def _internal_key_names(keys: Sequence[str]) -> list[str]:
    """Return aliases for the key columns that cannot collide with intermediate columns."""
    return [f"key_{index}" for index in range(len(keys))]


def _restore_key_names(keys: Sequence[str]) -> list[Column]:
    return [col(name).alias(key) for key, name in zip(keys, _internal_key_names(keys))]


def _code_point_length(code_points: Column) -> Column:
    return (F.length(code_points) / BYTES_PER_CODE_POINT).cast("int")


def _code_point_substring(
    code_points: Column, start: Column | int, length: int
) -> Column:
    return substring(
        code_points, start * BYTES_PER_CODE_POINT + 1, length * BYTES_PER_CODE_POINT
    )


def _to_padded_hex(value: Column) -> Column:
    return lpad(F.hex(value), _HASH_DIGITS, "0")
