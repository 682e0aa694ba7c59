"""Queries that run the operators with production settings on the tables of a corpus folder.

The folder contains ``documents.parquet`` and, where needed, ``labels.parquet`` or ``pages.parquet``.
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from waitmart.llm import byte_bpe, mixing, pii, revisits, simhash, toxicity, warc
from waitmart.llm.digest_index import DigestIndex
from waitmart.llm.documents import null_to_empty, read_table, read_document_texts
from waitmart.llm.token_counts import with_token_counts
from waitmart.sources.scratch import new_scratch_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKEN_LIMIT = 2048
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC files, read them back, and return one row per record."""
    captures_df = read_table(spark, folder, "pages").select(
        col("page_id").alias("capture_id"),
        "url",
        lit(None).alias("fetched_at"),
        col("html").alias("payload"),
    )
    output = output or new_scratch_path(spark, "archives")
    warc.write_archives(
        revisits.deduplicate(revisits.build_response_records(captures_df)), output
    )
    return revisits.resolve_revisits(warc.read_archives(spark, output)).select(
        col("capture_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_id").alias("refers_to"),
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return with_token_counts(read_document_texts(spark, folder), tokenizer_path).select(
        "doc_id",
        octet_length(null_to_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def encoding_checksums(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return checksums of its token ids and decoded bytes."""
    codec = byte_bpe.ByteBpe(resolve_tokenizer_path(ENCODING_RANKS, tokenizer_dir))
    return byte_bpe.encode_and_decode(read_document_texts(spark, folder), codec).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(
    spark: SparkSession, folder: str, index: str | None = None
) -> DataFrame:
    """Add the documents to a digest index (a new one by default) and flag which ones are kept."""
    digest_index = DigestIndex(spark, index or new_scratch_path(spark, "digest-index"))
    return digest_index.add(read_document_texts(spark, folder), batch=folder).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(
        read_document_texts(spark, folder), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def mixing_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in a mixture weighted by the square root of source size."""
    documents_df = read_table(spark, folder, "documents").select("doc_id", "source")
    return mixing.schedule_mixture(
        documents_df, mixing.compute_temperature_weights(documents_df)
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return PII spans per document as ``kind:start:end``, with base-kind counts and checksum."""
    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.with_pii_spans(read_document_texts(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        col("spans.score").alias("scores"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    _, scores_df = toxicity.fit_and_score(
        read_document_texts(spark, folder), training_labels(spark, folder)
    )
    return scores_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "gain",
    )


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels in the training split."""
    return read_table(spark, folder, "labels").filter(~is_held_out())


def is_held_out() -> Column:
    """Check whether a ``doc_id`` is in the deterministic 25% split held out for evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name
