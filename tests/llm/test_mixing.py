import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import length

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import get_physical_plan, table, with_conflicting_columns
from waitmart.llm import queries
from waitmart.llm.mixing import (
    MAX_PERIOD,
    mix,
    schedule_mixture,
    compute_temperature_weights,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def corpus(spark, sizes: dict, partitions: int = 3):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return table(
        spark,
        [(n, "text", source) for n, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
        partitions,
    )


def reference_schedule(weights: dict[str, int], num_slots: int) -> list[tuple]:
    """Return the earliest-deadline-first schedule as (slot, source, block, release, deadline)."""
    block_counts, schedule = Counter(), []
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    for slot in range(num_slots):
        deadline, source, release = min(
            (
                math.ceil((block_counts[name] + 1) / share),
                name,
                math.floor(block_counts[name] / share),
            )
            for name, share in shares.items()
            if block_counts[name] / share < slot + 1
        )
        schedule.append((slot, source, block_counts[source], release, deadline))
        block_counts[source] += 1
    return schedule


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 1},
        {"a": 2, "b": 2, "c": 2},
        {"a": 7, "b": 5, "c": 3, "d": 1},
        {"hot": 12, **dict.fromkeys("abcdefgh", 1)},
    ],
    ids=["alone", "tied", "uneven", "hot"],
)
def test_schedule_is_earliest_deadline_first_and_within_one_block_of_target(
    spark, weights
):
    num_slots = 3 * sum(weights.values())
    docs_df = corpus(
        spark, {source: 3 * 4 * weight for source, weight in weights.items()}
    )
    rows = schedule_mixture(docs_df, weights, block_size=4).collect()
    blocks = sorted({(r.slot, r.source, r.block, r.release, r.deadline) for r in rows})
    assert blocks == reference_schedule(weights, num_slots)
    assert all(row.target_share == 3 * weights[row.source] / num_slots for row in rows)
    assert sorted(row.position for row in rows if row.selected) == list(
        range(4 * num_slots)
    )
    block_counts = Counter()
    for slot, source, *_ in blocks:
        block_counts[source] += 1
        target_counts = {
            name: Fraction(3 * weight * (slot + 1), num_slots)
            for name, weight in weights.items()
        }
        assert all(
            abs(block_counts[name] - target_counts[name]) < 1 for name in weights
        )


def test_mix_stops_when_exhausted_weight_exceeds_shortfall(spark):
    docs_df = corpus(spark, {"big": 100, "small": 18, "tiny": 1})
    weights = {"big": 10, "small": 9, "tiny": 1}

    def count_selected_by_source(shortfall: float) -> Counter:
        mixed_df = mix(docs_df, weights, block_size=1, shortfall=shortfall)
        return Counter(row.source for row in mixed_df.collect())

    assert count_selected_by_source(0.05) == {"big": 21, "small": 18, "tiny": 1}
    assert count_selected_by_source(0) == {"big": 20, "small": 18, "tiny": 1}
    assert count_selected_by_source(1) == {"big": 100, "small": 18, "tiny": 1}


def test_mix_continues_after_small_source_is_exhausted(spark):
    sizes = {"a": 1600, "b": 400, "tiny": 4}
    docs_df = corpus(spark, sizes)
    mixed_df = mix(docs_df, compute_temperature_weights(docs_df), block_size=1)
    sources = [row.source for row in mixed_df.collect()]
    assert Counter(sources) == sizes
    assert Counter(sources[300:900]) == pytest.approx({"a": 400, "b": 200}, abs=2)


def test_null_and_unlisted_sources_are_pooled_or_excluded(spark):
    docs_df = corpus(spark, {"a": 4, "b": 2, None: 2})
    pooled_df = schedule_mixture(docs_df, {"a": 1, None: 1}, block_size=1).filter(
        "selected"
    )
    assert [row.source == "a" for row in pooled_df.orderBy("position").collect()] == [
        True,
        False,
    ] * 4
    excluded_df = schedule_mixture(docs_df, {"a": 1, "b": 0}).filter(
        "source IS DISTINCT FROM 'a'"
    )
    assert (
        collect_sorted_rows(excluded_df, "position", "selected") == [(None, False)] * 4
    )


def test_zero_weight_source_is_not_pooled(spark):
    mixed_df = mix(
        corpus(spark, {"a": 2, "b": 2, "c": 2}), {"a": 1, "b": 0, None: 1}, block_size=1
    )
    assert [row.source for row in mixed_df.collect()] == ["a", "c", "a", "c"]


def test_blocks_support_custom_size_expression(spark):
    rows = [(n, "x" * 10, "long") for n in range(4)] + [
        (n, None, "short") for n in range(4, 44)
    ]
    mixed_df = mix(
        table(spark, rows, DOCUMENTS_SCHEMA),
        {"long": 1, "short": 1},
        length("text"),
        block_size=10,
    )
    assert [row.source for row in mixed_df.collect()] == (["long"] + ["short"] * 10) * 4


def test_order_depends_on_seed_but_not_partitioning(spark, configured):
    sizes = {"hot": 600, "cold": 300}
    weights = {"hot": 2, "cold": 1}
    baseline = mix(corpus(spark, sizes), weights).collect()
    configured(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert mix(corpus(spark, sizes, partitions=7), weights).collect() == baseline
    assert mix(corpus(spark, sizes), weights, seed=1).collect() != baseline


def test_shuffles_rows_with_null_ids(spark):
    docs_df = table(
        spark, [(None, f"text {n}", "s") for n in range(200)], DOCUMENTS_SCHEMA
    )
    first, second = (mix(docs_df, {"s": 1}, seed=seed).collect() for seed in (0, 1))
    assert first != second
    assert Counter(first) == Counter(second) == Counter(docs_df.collect())


def test_edge_case_rows_get_unique_positions_and_preserve_columns(spark):
    rows = [
        (1, "a", "s"),
        (1, "a", "s"),
        (None, None, "s"),
        (None, "", "s"),
        (2, "x" * 10**6, "s"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)).selectExpr(
        "*", "'mine' AS slot"
    )
    assert collect_sorted_rows(schedule_mixture(docs_df, {"s": 1}), "position") == [
        (n,) for n in range(5)
    ]
    assert collect_sorted_rows(mix(docs_df, {"s": 1})) == collect_sorted_rows(docs_df)


def test_handles_empty_input_and_empty_weights(spark):
    empty_df = corpus(spark, {})
    assert compute_temperature_weights(empty_df) == {}
    assert mix(empty_df, {}).collect() == mix(empty_df, {"a": 1}).collect() == []
    assert collect_sorted_rows(
        schedule_mixture(corpus(spark, {"a": 1}), {}), "selected"
    ) == [(False,)]


def test_temperature_weights_pool_small_sources(spark):
    docs_df = corpus(spark, {"a": 64, "b": 36, "c": 1, "d": 1, None: 16})
    assert compute_temperature_weights(docs_df, resolution=10) == {
        "a": 4,
        "b": 3,
        None: 3,
    }


def test_each_pooled_source_stays_within_one_block_of_target_share(spark):
    sizes = {None: 36, "": 16, **{f"s{n}": 4 if n % 3 else 9 for n in range(1200)}}
    docs_df = corpus(spark, {"big": 50, **sizes})
    rows = schedule_mixture(docs_df, {"big": 1, None: 1}, block_size=1).collect()
    assert len({row.position for row in rows}) == len(rows) == 50 + sum(sizes.values())
    assert all(row.release <= row.slot < row.deadline for row in rows)
    pooled_rows = [row for row in rows if row.source != "big"]
    assert {(row.source, row.block) for row in pooled_rows} == {
        (source, block) for source, size in sizes.items() for block in range(size)
    }
    total_weight = sum(map(math.sqrt, sizes.values()))
    for row in pooled_rows:
        share = 2 * row.target_share
        pool_slot = row.slot // 2
        assert share == pytest.approx(
            math.sqrt(sizes[row.source]) / total_weight, rel=0.03
        )
        assert pool_slot * share - 1 < row.block < (pool_slot + 1) * share


def test_exhausted_pooled_source_counts_towards_shortfall(spark):
    docs_df = corpus(spark, {"a": 36, "b": 4})
    mixed_df = mix(docs_df, {None: 1}, block_size=1, shortfall=0.1)
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 14, "b": 4}


@pytest.mark.parametrize("weights", [{"a": 0.5}, {"a": -1}, {"a": MAX_PERIOD + 1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        schedule_mixture(corpus(spark, {"a": 1}), weights)


def test_query_schedules_every_document_without_python_udfs(spark, sample):
    result_df = queries.mixing_schedule(spark, sample)
    doc_count = spark.read.parquet(f"{sample}/documents.parquet").count()
    assert (
        result_df.select("position").dropna().distinct().count()
        == result_df.count()
        == doc_count
    )
    assert result_df.filter("slot < release OR slot >= deadline").isEmpty()
    assert "Python" not in get_physical_plan(result_df)
