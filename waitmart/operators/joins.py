"""Join helpers that choose a join strategy based on the size of the smaller side."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    getbit,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from waitmart.session import run_concurrently
from waitmart.sources.scratch import checkpointed

# Maximum total size of the derived tables broadcast by a single call.
BROADCAST_BYTES = 64 * 1024 * 1024
# Maximum number of 64-bit words (one per row) in a Bloom filter, regardless of the key count.
FILTER_WORDS = 2**21

Lookup = tuple[DataFrame, Sequence[str]]


def materialize_and_broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Checkpoint a derived DataFrame and, if it is small, broadcast it to avoid a shuffle.

    Spark greatly overestimates the size of derived DataFrames, so it would shuffle the large side
    of a join before discovering that a broadcast join was possible.
    """
    materialized = checkpointed(frame)
    return (
        broadcast(materialized)
        if _estimate_size_bytes(materialized) <= BROADCAST_BYTES
        else materialized
    )


def left_join_lookups(rows: DataFrame, row_id: str, *lookups: Lookup) -> DataFrame:
    """Left-join staged lookup tables, each unique on its join key, to possibly skewed ``rows``.

    Lookups are broadcast smallest first until the broadcast budget runs out. For the rest, a Bloom
    filter is broadcast and only the rows that pass it are shuffled. Those rows are checkpointed, so
    the shuffle runs once however often the result is used.
    """
    sizes = run_concurrently(
        rows.sparkSession,
        (partial(_estimate_size_bytes, lookup_df) for lookup_df, _ in lookups),
    )
    remaining_bytes = BROADCAST_BYTES
    large_lookups = []
    for size, (lookup_df, key) in sorted(zip(sizes, lookups), key=lambda pair: pair[0]):
        if (remaining_bytes := remaining_bytes - size) >= 0:
            rows = rows.join(broadcast(lookup_df), list(key), "left")
        else:
            large_lookups.append((lookup_df, list(key)))
    if not large_lookups:
        return rows

    flagged = flag_possible_matches(rows, *large_lookups)
    joined = candidates = checkpointed(flagged.filter("may_match"))
    for lookup_df, key in large_lookups:
        key_counts = candidates.groupBy(*key).agg(count("*").alias("group_size"))
        groups = checkpointed(key_counts.join(lookup_df, key, "left"))
        joined = join_groups(joined, groups, key, row_id, "left").drop("group_size")
    unmatched = flagged.filter("NOT may_match")
    return (
        checkpointed(joined)
        .unionByName(unmatched, allowMissingColumns=True)
        .drop("may_match")
    )


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: Sequence[str],
    deal_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``groups``, salting hot keys based on the row counts in ``group_size``.

    Rows whose group exceeds the average bucket size are salted by a hash of ``deal_by``, and the
    matching ``groups`` rows are replicated for each salt. Only a few keys per shuffle partition can
    be hot, which bounds the broadcast. ``groups`` is read three times, so checkpoint it first.
    """
    num_buckets = get_salt_bucket_count(rows.sparkSession)
    rows_per_bucket = (
        groups.agg(ceil(F.sum("group_size") / num_buckets)).first()[0] or 1
    )
    key_hash = xxhash64(*key)
    hot_keys = (
        groups.filter(col("group_size") > rows_per_bucket)
        .groupBy(key_hash.alias("key_hash"))
        .agg(ceil(F.max("group_size") / rows_per_bucket).cast("int").alias("salts"))
    )

    def add_salt(frame: DataFrame, salt: Column) -> DataFrame:
        joined = frame.withColumn("key_hash", key_hash).join(
            broadcast(hot_keys), "key_hash", "left"
        )
        return joined.withColumn("salt", salt).drop("key_hash", "salts")

    num_salts = col("salts")
    salted_rows = add_salt(
        rows, when(num_salts.isNull(), 0).otherwise(pmod(F.hash(deal_by), num_salts))
    )
    replicated_groups = add_salt(
        groups, explode(sequence(lit(0), zeroifnull(num_salts - 1)))
    )
    return salted_rows.join(replicated_groups, [*key, "salt"], how).drop("salt")


def flag_key_matches(
    rows: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: whether the row's key is in ``lookup_df``, whose keys must be unique."""
    joined = rows.join(lookup_df.select(key, lit(True).alias(flag_col)), key, "left")
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def flag_possible_matches(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Add ``may_match`` without shuffling ``rows``.

    It is true for every row whose key is in any lookup, with a few false positives.
    """
    flagged = rows.withColumn("may_match", lit(False))
    for lookup_df, key in lookups:
        flagged = _mark_possible_matches(flagged, lookup_df, key)
    return flagged


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets: several per shuffle partition, as hashing is uneven."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(frame: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size as its values cast to strings, plus 16 bytes each."""
    row_bytes = octet_length(struct("*").cast("string")) + 16 * len(frame.columns)
    return frame.agg(F.sum(row_bytes)).first()[0] or 0


def _mark_possible_matches(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Set ``may_match`` on rows that pass a single-hash Bloom filter of the lookup's keys.

    There may be a few false positives, but no false negatives.
    """
    bit_index = pmod(xxhash64(*key), lit(64 * FILTER_WORDS))
    word_index = shiftright(bit_index, 6).alias("word")
    bit_offset = (bit_index % 64).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    bloom_filter = lookup_df.groupBy(word_index).agg(bit_or(mask).alias("bits"))
    is_set = getbit(zeroifnull("bits"), bit_offset) == 1
    probed = rows.select("*", word_index).join(broadcast(bloom_filter), "word", "left")
    return probed.withColumn("may_match", col("may_match") | is_set).drop(
        "word", "bits"
    )
