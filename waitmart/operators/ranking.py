"""Exact ranking without shuffling all rows into a single partition.

A rank is 1 plus the number of rows with a strictly higher score, so ties share a rank.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, rank, row_number, when

from waitmart.operators.joins import get_salt_bucket_count


def top_n_per_group(
    df: DataFrame,
    score: Column,
    rank_col: str,
    *,
    key: str,
    places: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return and rank the top ``places`` rows per group, ordered by descending score, then ``key``.

    Each task keeps only its local top N before the shuffle. Ranking only the retained rows is
    exact, because a row's rank depends only on rows with a higher score.
    """
    sort_order = (score.desc(), col(key))
    group_window = Window.partitionBy(*within)
    if within:
        numbered_df = df.withColumn(
            "place", row_number().over(group_window.orderBy(*sort_order))
        )
        top_df = numbered_df.filter(col("place") <= places).drop("place")
    else:
        top_df = df.orderBy(*sort_order).limit(places)
    return top_df.withColumn(rank_col, rank().over(group_window.orderBy(score.desc())))


def with_overall_ranks(df: DataFrame, key: str, **scores: Column) -> DataFrame:
    """Add a global rank column for each non-null score, named after its keyword argument.

    Scores are split at approximate quantiles into buckets of similar size. A row's rank is its rank
    within its bucket plus the row count of all higher buckets, so the approximation affects only
    partition balance. Each cut point gets its own bucket to handle skew: a very frequent score is
    isolated in one, and since its rows all tie, they can be salted by ``key`` across tasks.

    ``df`` is scanned several times, so pass a checkpointed DataFrame.
    """
    num_buckets = get_salt_bucket_count(df.sparkSession)
    scored_df = df.withColumns(
        {name: score.cast("double") for name, score in scores.items()}
    )
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    cut_points = scored_df.approxQuantile(list(scores), quantiles, 0.25 / num_buckets)
    bucketed_df = Bucketizer(
        splitsArray=[_get_bucket_boundaries(points) for points in cut_points],
        inputCols=list(scores),
        outputCols=[f"{name}_slice" for name in scores],
    ).transform(scored_df)

    ranked_df = bucketed_df
    for name in scores:
        bucket_col = f"{name}_slice"
        rank_offset = F.sum("size").over(Window.orderBy(desc(bucket_col))) - col("size")
        offsets_df = (
            bucketed_df.groupBy(bucket_col)
            .agg(
                count("*").alias("size"), (F.min(name) == F.max(name)).alias("all_tie")
            )
            .select(bucket_col, "all_tie", rank_offset.alias("above"))
        )
        salt = when(col("all_tie"), col(key))
        rank_in_bucket = rank().over(
            Window.partitionBy(bucket_col, salt).orderBy(desc(name))
        )
        ranked_df = (
            # Safe to broadcast: a few rows per shuffle partition, regardless of input size.
            ranked_df.join(broadcast(offsets_df), bucket_col)
            .withColumn(name, (col("above") + rank_in_bucket).cast("int"))
            .drop(bucket_col, "all_tie", "above")
        )
    return ranked_df


def _get_bucket_boundaries(cut_points: list[float]) -> list[float]:
    points = cut_points or [0.0]
    return sorted(
        {-math.inf, *points, *(math.nextafter(p, math.inf) for p in points), math.inf}
    )
