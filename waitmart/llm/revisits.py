"""Deduplicate web crawl payloads by replacing duplicates with WARC revisit records.

A capture has an integer ``capture_id``, a ``url``, a ``fetched_at`` time and a binary ``payload``.
Only headers are shuffled by digest, so a heavily duplicated payload does not cause skew.
Payloads are shuffled only if the duplicate keys are too many to broadcast, and then only once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    expr,
    format_string,
    isnotnull,
    length,
    lit,
    lpad,
    md5,
    nullif,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_micros,
    when,
    xxhash64,
)

from waitmart.llm.warc import read_archives, write_archives
from waitmart.operators.joins import materialize_and_broadcast_if_small, join_groups
from waitmart.sources.scratch import checkpointed

_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REFERENCE_COLUMNS = {
    "refers_to": "record_id",
    "refers_to_url": "url",
    "refers_to_date": "date",
}


def build_response_records(captures: DataFrame) -> DataFrame:
    """Build one response record for each HTML page capture, including duplicates.

    A null payload becomes empty, a null or empty URL becomes ``about:blank``, and a null timestamp
    becomes the Unix epoch. Control characters are stripped from URLs, and other columns are ignored.
    """
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    url = replace(regexp_replace("url", r"\p{Cntrl}", ""), lit(" "), lit("%20"))
    fetched_at = coalesce(
        col("fetched_at").cast("timestamp"), timestamp_seconds(lit(0))
    )
    fetched_at_utc = timestamp_add(
        "MICROSECOND", unix_micros(fetched_at), expr("TIMESTAMP_NTZ '1970'")
    )
    records_df = captures.select(
        lit("response").alias("record_type"),
        regexp_replace(fetched_at_utc.cast("string"), "(.*) (.*)", "$1T$2Z").alias(
            "date"
        ),
        coalesce(nullif(url, lit("")), lit("about:blank")).alias("url"),
        col("capture_id").cast("long"),
        sha1(payload).alias("payload_digest"),
        *(lit(None).cast("string").alias(name) for name in _REFERENCE_COLUMNS),
        format_string(_HTTP_HEADER_TEMPLATE, length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )
    return _with_deterministic_id(
        records_df.withColumn("payload_digest", _hex_to_base32("payload_digest"))
    )


def deduplicate(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Keep one response per payload of at least ``min_bytes`` and convert the rest to revisits.

    The response with the largest capture id is kept, along with rows that have the same id and
    payload; null ids sort lowest. Existing revisits are updated to refer to it, or keep their
    reference if no response has their payload. Empty and very large payloads are not special-cased.
    """
    records = _with_deterministic_id(records).withColumn(
        "row_key",
        struct("capture_id", xxhash64("record_type", "payload").alias("content_hash")),
    )
    headers_df = checkpointed(
        records.withColumn("size", length("payload")).drop("payload")
    )
    candidate = struct("capture_id", "record_id", "url", "date")
    groups_df = headers_df.groupBy("payload_digest").agg(
        F.max(when(_is_response(), candidate)).alias("original"),
        count("*").alias("group_size"),
    )
    duplicate_groups_df = checkpointed(groups_df.filter("group_size > 1"))
    joined_df = join_groups(
        headers_df, duplicate_groups_df, ["payload_digest"], "record_id", "left"
    )

    is_duplicate = (
        isnotnull("original")
        & (col("size") >= min_bytes)
        & ~col("capture_id").eqNullSafe(col("original.capture_id"))
    )
    revisits_df = checkpointed(
        joined_df.filter(~_is_response() | is_duplicate)
        .withColumns(
            {
                "record_type": lit("revisit"),
                **{
                    name: coalesce(f"original.{field}", name)
                    for name, field in _REFERENCE_COLUMNS.items()
                },
            }
        )
        .drop("original", "group_size", "size")
    )
    responses_df = records.join(
        materialize_and_broadcast_if_small(revisits_df.select("row_key")),
        "row_key",
        "anti",
    )
    return responses_df.unionByName(
        _with_deterministic_id(revisits_df), allowMissingColumns=True
    ).drop("row_key")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the headers of all records, with ``payload_bytes`` and each revisit's ``original_id``.

    A revisit is joined to the response it refers to or, without a reference, to the response with
    the same digest and the largest capture id. Both columns are null if no response matches.
    """
    sized_df = records.withColumn("payload_bytes", length("payload").cast("long"))
    headers_df = checkpointed(sized_df.drop("payload", "http_head"))
    responses_df = headers_df.filter(_is_response())
    revisits_df = (
        headers_df.filter(~_is_response())
        .drop("payload_bytes")
        .withColumn("target", coalesce("refers_to", "payload_digest"))
    )
    keyed_responses_df = responses_df.withColumn(
        "target", explode(array("record_id", "payload_digest"))
    )
    response_lookup_df = keyed_responses_df.groupBy("target").agg(
        F.max("capture_id").alias("original_id"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    revisit_counts_df = revisits_df.groupBy("target").agg(
        count("*").alias("group_size")
    )
    originals_df = checkpointed(
        revisit_counts_df.join(response_lookup_df, "target", "left")
    )
    resolved_df = join_groups(
        revisits_df, originals_df, ["target"], "record_id", "left"
    )
    return responses_df.unionByName(
        resolved_df.drop("target", "group_size"), allowMissingColumns=True
    )


def rewrite_archives(
    spark: SparkSession, source_dir: str, target_dir: str, min_bytes: int = 0
) -> DataFrame:
    """Deduplicate the archives in ``source_dir`` into ``target_dir`` and return the manifest."""
    return write_archives(
        deduplicate(read_archives(spark, source_dir), min_bytes), target_dir
    )


def _is_response() -> Column:
    return col("record_type") == "response"


def _with_deterministic_id(records: DataFrame) -> DataFrame:
    """Set ``record_id`` to a name-based UUID, so that references stay valid across task retries."""
    name = concat_ws(" ", "record_type", "capture_id", "url", "date", "payload_digest")
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return records.withColumn(
        "record_id",
        regexp_replace(md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"),
    )


def _hex_to_base32(sha1_hex: str) -> Column:
    chunks = (conv(substring(sha1_hex, start, 10), 16, 32) for start in (1, 11, 21, 31))
    digits = concat(*(lpad(chunk, 8, "0") for chunk in chunks))
    return translate(digits, _BASE32_DIGITS, _BASE32_ALPHABET)
