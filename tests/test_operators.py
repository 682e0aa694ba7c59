import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from tests.comparing import collect_sorted_rows
from waitmart.operators import evaluation, joins
from waitmart.operators.ranking import top_n_per_group, with_overall_ranks
from waitmart.operators.repeats import (
    get_first_row_per_key,
    is_duplicate,
    find_duplicate_keys,
)
from waitmart.session import create_small_df


def reference_rank(score, scores) -> int:
    return 1 + sum(other > score for other in scores)


@pytest.mark.parametrize(
    "scores",
    [
        [random.Random(n).choice([0, 0, 7, n, -n, n / 7]) for n in range(1500)],
        [3] * 200,
        [1],
        [],
    ],
    ids=["hot values", "all equal", "one row", "no rows"],
)
def test_overall_ranks_match_reference(spark, scores):
    df = create_small_df(
        spark, enumerate(map(float, scores)), "id int, score double"
    ).repartition(5)
    ranked_df = with_overall_ranks(df, "id", high=col("score"), low=-col("score"))
    negated = [-score for score in scores]
    assert collect_sorted_rows(ranked_df, "id", "high", "low") == [
        (n, reference_rank(score, scores), reference_rank(-score, negated))
        for n, score in enumerate(scores)
    ]


def test_skewed_scores_are_ranked_across_partitions(spark, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(20_000).withColumn("score", greatest(col("id") - 16_000, lit(0)))
    ranked_df = with_overall_ranks(df, "id", rank=col("score"))
    partition_sizes_df = ranked_df.groupBy(spark_partition_id()).agg(
        count_if(col("rank") > 0)
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 6_000


@pytest.mark.parametrize("within", [[], ["team"]])
def test_top_n_breaks_ties_at_cutoff_by_key(spark, within):
    scores = [("t", "d", 5), ("t", "b", 5), ("t", "e", 9), ("t", "a", 1), ("t", "c", 5)]
    df = create_small_df(
        spark, scores, "team string, name string, score int"
    ).repartition(3)
    top_df = top_n_per_group(
        df, col("score"), "rank", key="name", places=3, within=within
    )
    assert collect_sorted_rows(top_df, "rank", "name") == [(1, "e"), (2, "b"), (2, "c")]


def test_first_row_per_key_preserves_nulls(spark):
    rows = [("k", 2, "later", "x"), ("k", 1, None, "y")]
    df = create_small_df(spark, rows, "key string, n int, a string, b string")
    assert collect_sorted_rows(
        get_first_row_per_key(df, ["key"], ["n"], ["a", "b"])
    ) == [("k", None, "y")]


def test_duplicates_exclude_first_occurrence_and_null_keys(spark):
    rows = [
        (3, "a", "x"),
        (1, "a", "x"),
        (2, "a", "x"),
        (4, "a", None),
        (5, "a", None),
        (6, "b", "x"),
    ]
    df = create_small_df(spark, rows, "n int, left string, right string")
    key_cols = ["left", "right"]
    joined_df = joins.left_join_lookups(
        df, "n", (find_duplicate_keys(df, key_cols, "n"), key_cols)
    )
    assert collect_sorted_rows(joined_df.filter(is_duplicate("n")), "n") == [(2,), (3,)]
    assert joined_df.count() == len(rows)


def test_large_lookup_join_spreads_hot_and_null_keys_across_partitions(
    spark, configured, without_broadcasts
):
    configured({"spark.sql.adaptive.enabled": "false"})
    id_col = col("id")
    join_key = when(id_col < 10_000, id_col).when(id_col < 20_000, 4)
    lookup_df = spark.range(0, 10_000, 2).select(
        id_col.alias("key"), (id_col + 1).alias("found")
    )
    joined_df = joins.left_join_lookups(
        spark.range(30_000).withColumn("key", join_key), "id", (lookup_df, ["key"])
    )
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(30_000))
    expected = dict(lookup_df.collect())
    assert all(row.found == expected.get(row.key) for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 7_500


def test_lookups_share_broadcast_size_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 3000)
    shuffle_joins = []
    original_join_groups = joins.join_groups

    def spy_join_groups(df, groups_df, *args):
        shuffle_joins.append((groups_df.columns[-1], df.count()))
        return original_join_groups(df, groups_df, *args)

    def make_lookup(name: str, width: int):
        return spark.range(2).withColumn(name, lit("x" * width)), ["id"]

    monkeypatch.setattr(joins, "join_groups", spy_join_groups)
    joined_df = joins.left_join_lookups(
        spark.range(1000), "id", make_lookup("wider", 1001), make_lookup("wide", 1000)
    )
    assert (
        collect_sorted_rows(joined_df.dropna(), "id") == [(0,), (1,)]
        and joined_df.count() == 1000
    )
    assert shuffle_joins == [("wider", 2)]


def test_saturated_bloom_filter_does_not_change_results(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    df = spark.range(3000).withColumn("key", expr("if(id < 2000, id, null)"))
    lookup_df = spark.range(0, 2000, 2).selectExpr("id AS key", "true AS found")
    joined_df = joins.left_join_lookups(df, "id", (lookup_df, ["key"]))
    assert Counter(row.found for row in joined_df.collect()) == {True: 1000, None: 2000}


def test_join_groups_spreads_hot_key_without_dropping_rows(spark, configured):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(9000).select("id", expr("if(id % 2 = 0, -1, id)").alias("key"))
    groups_df = df.groupBy("key").agg(count("*").alias("group_size")).filter("key <> 1")
    joined_df = joins.join_groups(df, groups_df, ["key"], "id", "left")
    rows = joined_df.select(
        "id", "group_size", spark_partition_id().alias("task")
    ).collect()
    assert Counter(row.group_size for row in rows) == {4500: 4500, 1: 4499, None: 1}
    assert max(Counter(row.task for row in rows).values()) < 2500


def test_class_scores_are_zero_for_unpredicted_class(spark):
    predictions_df = create_small_df(
        spark, [(0, 0), (0, 0), (0, 0), (1, 0)], "actual int, predicted int"
    )
    report_df = evaluation.class_report(
        evaluation.confusion_counts(predictions_df, "actual", "predicted"),
        ("no", "yes"),
    )
    assert [tuple(row) for row in report_df.collect()] == [
        ("no", 0.75, 1.0, pytest.approx(6 / 7), 3),
        ("yes", 0.0, 0.0, 0.0, 1),
        ("macro avg", 0.375, 0.5, pytest.approx(3 / 7), 4),
        ("weighted avg", 0.5625, 0.75, pytest.approx(9 / 14), 4),
    ]
