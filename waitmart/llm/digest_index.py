"""Exact deduplication against a persistent index of all previously seen texts.

The index is a Parquet table bucketed and sorted by digest. Each batch is reduced to one row per
digest and repartitioned to match the buckets. This avoids shuffling the index, which eventually
grows much larger than any batch.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
)

from waitmart.llm.documents import keep_rows_by_key, null_to_empty, row_key
from waitmart.operators.joins import join_groups
from waitmart.sources.files import Folder
from waitmart.sources.scratch import checkpointed

_LAYOUT_FILE = "layout.json"
_ENTRIES_FOLDER = "entries"
_WHITE_SPACE = " \t\n\v\f\r"


def text_digest(text: Column | str = "text") -> Column:
    """Return the 32-byte SHA-256 of a text with ASCII whitespace removed; null counts as empty."""
    normalized = null_to_empty(text)
    for char in _WHITE_SPACE:
        normalized = replace(normalized, lit(char))
    return unhex(sha2(normalized, 256))


class DigestIndex:
    """Digest index at ``location``, created if missing. Concurrent writers are not supported.

    A new index uses ``buckets`` buckets, defaulting to the number of shuffle partitions. An
    existing index keeps its original bucket count.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self._spark = spark
        self._folder = Folder(spark, location)
        if not self._folder.exists(_LAYOUT_FILE):
            layout = {
                "buckets": buckets
                or int(spark.conf.get("spark.sql.shuffle.partitions"))
            }
            self._folder.create_text(_LAYOUT_FILE, json.dumps(layout))
        with self._folder.lines(_LAYOUT_FILE) as lines:
            self.buckets: int = json.loads("".join(lines))["buckets"]

    def add(self, documents: DataFrame, batch: str) -> DataFrame:
        """Index a batch's unseen texts and return a deduplication result for each row.

        Returns ``doc_id``, ``keep_id`` (id of the text's canonical row), ``group_size`` (rows with
        that text in this batch), ``kept``, ``digest`` and ``row_key``. Texts are compared in full,
        ignoring whitespace, so null, empty and blank texts are all equal.

        Rows from earlier batches take precedence. Within a batch, the canonical row has the most
        code points, then the smallest id (nulls last); if it is duplicated, exactly one copy is
        kept. Other columns are ignored, and an empty batch is a no-op. Rerunning a batch under the
        same name is idempotent: it returns the same results and completes any interrupted run.
        """
        digests = checkpointed(
            documents.select(
                row_key().alias("row_key"),
                text_digest().alias("digest"),
                length(null_to_empty()).alias("n_chars"),
                monotonically_increasing_id().alias("serial"),
            )
        )
        canonical_rows = self._claim(digests, batch)
        return join_groups(digests, canonical_rows, ["digest"], "serial").select(
            "row_key.doc_id",
            "keep_id",
            "group_size",
            (col("is_new") & (col("serial") == col("best.serial"))).alias("kept"),
            "digest",
            "row_key",
        )

    def drop_seen(self, documents: DataFrame, batch: str) -> DataFrame:
        """Index a batch with ``add`` and return the deduplicated rows with all their columns."""
        return keep_rows_by_key(documents, self.add(documents, batch).filter("kept"))

    def compacted(self, location: str, buckets: int | None = None) -> "DigestIndex":
        """Write a compacted copy of the index to a new location, with one file per bucket.

        Each batch adds a file to every bucket, so small files accumulate over time.
        """
        new_index = DigestIndex(self._spark, location, buckets or self.buckets)
        with self.table() as source, new_index.table() as target:
            new_index._append_unseen(self._spark.table(source), target)
        return new_index

    @contextmanager
    def table(self) -> Iterator[str]:
        """Temporarily register the index as a table and yield its name.

        Spark only reads bucketing metadata from the catalog.
        """
        name = f"digest_index_{uuid.uuid4().hex}"
        path = (
            self._folder.path_of(_ENTRIES_FOLDER)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self._spark.sql(f"""
            CREATE TABLE {name} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'
        """)
        try:
            yield name
        finally:
            # The table is external, so dropping it does not delete the data files.
            self._spark.sql(f"DROP TABLE {name}")

    def _claim(self, digests: DataFrame, batch: str) -> DataFrame:
        """Append the top-ranked row per unseen digest, then look up each digest's canonical row."""
        sort_key = struct((-col("n_chars")).alias("shortness"), "row_key", "serial")
        groups = checkpointed(
            digests.groupBy("digest").agg(
                F.min(sort_key).alias("best"), count("*").alias("group_size")
            )
        )
        best_id = col("best.row_key.doc_id")
        with self.table() as table:
            candidates = groups.select(
                "digest", best_id.alias("keep_id"), lit(batch).alias("batch")
            )
            self._append_unseen(candidates, table)
            canonical_rows = groups.join(
                self._spark.table(table).hint("merge"), "digest"
            )
            is_new = (col("batch") == batch) & best_id.eqNullSafe(col("keep_id"))
            return checkpointed(
                canonical_rows.withColumn("is_new", is_new).drop("batch")
            )

    def _append_unseen(self, entries: DataFrame, table: str) -> None:
        bucketed = entries.repartition(self.buckets, "digest")
        new_entries = bucketed.join(
            self._spark.table(table).hint("merge"), "digest", "anti"
        )
        new_entries.write.insertInto(table)
