"""Deduplication and duplicate key detection using aggregations.

A window partitioned by the key would send all rows of a hot key to one task, whereas partial
aggregation reduces them to one row per task before the shuffle. Fact keys are nearly all unique and
gain nothing from this, so facts are first prefiltered by counting 64-bit hashes of their keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, xxhash64

from waitmart.operators.joins import flag_possible_matches
from waitmart.sources.schemas import FACT_KEY
from waitmart.sources.scratch import checkpointed


def get_first_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str | Column],
    columns: Sequence[str],
) -> DataFrame:
    """Return one row per key, taking all ``columns`` from its first row, including nulls."""
    first_row = min_by(struct(*columns), struct(*order_by))
    return (
        df.groupBy(*key_cols).agg(first_row.alias("first")).select(*key_cols, "first.*")
    )


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return the duplicate keys, each with its minimum ``order_col`` as ``first_of_key``.

    As with a unique index, a key containing a null is never considered a duplicate.
    """
    return (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.min(order_col).alias("first_of_key"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )


def flag_possible_duplicates(facts: DataFrame, num_partitions: int) -> DataFrame:
    """Add ``may_repeat``: true for every row with a duplicate fact key, with few false positives.

    Only key hashes are shuffled, into ``num_partitions`` partitions, so row order does not matter.
    """
    hashed_df = facts.withColumn("key_digest", xxhash64(*FACT_KEY))
    key_hashes_df = hashed_df.select("key_digest").repartition(
        num_partitions, "key_digest"
    )
    duplicate_hashes_df = checkpointed(
        key_hashes_df.groupBy("key_digest").count().filter("count > 1").drop("count")
    )
    flagged_df = flag_possible_matches(hashed_df, (duplicate_hashes_df, ["key_digest"]))
    return flagged_df.select(*facts.columns, col("may_match").alias("may_repeat"))


def repeated_fact_keys(facts: DataFrame, counted_in: str | None = None) -> DataFrame:
    """Return the duplicate fact keys with ``duplicate_count`` and ``first_of_key``.

    Null commissioners compare as equal. For a large table, filter on ``may_repeat`` first.
    For pre-aggregated input, ``counted_in`` names the column holding each row's fact count. Such
    rows have no fact IDs, so ``first_of_key`` is omitted.
    """
    if counted_in:
        aggregates = [F.sum(counted_in).alias("duplicate_count")]
    else:
        aggregates = [
            count("*").alias("duplicate_count"),
            F.min("fact_id").alias("first_of_key"),
        ]
    return facts.groupBy(*FACT_KEY).agg(*aggregates).filter(col("duplicate_count") > 1)


def is_duplicate(order_col: str) -> Column:
    """Return whether a row follows the first row for its key. Join ``first_of_key`` beforehand."""
    return coalesce(col(order_col) > col("first_of_key"), lit(False))
