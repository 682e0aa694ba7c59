import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    get_physical_plan,
    prose,
    table,
    with_conflicting_columns,
)
from tests.llm.test_simhash import signed
from waitmart.llm.syncmers import CHUNK_LENGTH, Syncmers, locate_passages


def reference_hash(text: str) -> int:
    return signed(xxhash.xxh64_intdigest(text.encode("utf-32-be"), 42))


def reference_anchors(
    text: str | None, k: int = 16, s: int = 5
) -> list[tuple[int, int]]:
    text, anchors = text or "", []
    for start in range(len(text) - k + 1):
        smer_hashes = [
            reference_hash(text[i : i + s]) for i in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append((start, reference_hash(text[start : start + k])))
    return anchors


def plain_fingerprint(text: str | None) -> str:
    anchor_hashes = sorted({value for _, value in reference_anchors(text)})
    text_hash = xxhash.xxh64_intdigest((text or "").encode(), 42)
    return "".join(f"{value % 2**64:016X}" for value in anchor_hashes or [text_hash])


def compute_similarities(spark, pairs) -> list[float]:
    left_df, right_df = (
        Syncmers().fingerprints(make_documents_df(spark, texts)).toDF("doc_id", name)
        for name, texts in zip("ab", zip(*pairs))
    )
    return collect_by_doc_id(
        left_df.join(right_df, "doc_id").withColumn(
            "near", Syncmers().likeness("a", "b")
        ),
        "near",
    )


def reference_jaccard(left: str, right: str) -> float:
    left_hashes, right_hashes = (
        {value for _, value in reference_anchors(text)} for text in (left, right)
    )
    return len(left_hashes & right_hashes) / len(left_hashes | right_hashes)


@pytest.mark.parametrize(("k", "s"), [(16, 5), (3, 2), (6, 1)])
def test_anchors_match_reference(spark, k, s):
    long_text = prose(1, 4000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        *(long_text[:length] for length in range(2 * CHUNK_LENGTH + k + 2)),
    ]
    assert collect_sorted_rows(
        Syncmers(k, s).anchors(make_documents_df(spark, texts))
    ) == [
        (doc_id, *anchor)
        for doc_id, text in enumerate(texts)
        for anchor in reference_anchors(text, k, s)
    ]


def test_fingerprint_contains_all_anchor_hashes(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 30), prose(2, 3000)]
    result_df = Syncmers().fingerprints(make_documents_df(spark, texts))
    assert collect_by_doc_id(result_df, "fingerprint") == [
        *map(plain_fingerprint, texts)
    ]


def test_similarity_is_jaccard_index_of_anchors(spark):
    short_text = prose(1, 40)
    long_text = prose(2, 3000)
    pairs = [
        (short_text, short_text[:150] + prose(3, 15)),
        (long_text, long_text[:9000] + prose(4, 1500)),
        (long_text, prose(5)),
    ]
    *related_scores, unrelated_score = compute_similarities(spark, pairs)
    assert related_scores == [reference_jaccard(*pair) for pair in pairs[:2]]
    assert unrelated_score < 0.05


def test_long_texts_sharing_short_passage_have_nonzero_similarity(spark):
    passage = prose(3)[: 2 * 16 - 5 - 1]
    pair = (prose(1, 4000) + passage, passage + prose(2, 4000).upper())
    assert compute_similarities(spark, [pair])[0] == reference_jaccard(*pair) > 0


def test_texts_without_anchors_fall_back_to_exact_match(spark):
    assert compute_similarities(
        spark, [(None, ""), ("ab", "ab"), ("ab", "ac"), ("", prose(1))]
    ) == [1, 1, 0, 0]
    null_fingerprint = lit(None).cast("string")
    assert (
        spark.range(1)
        .select(Syncmers().likeness(null_fingerprint, lit("0" * 8)))
        .first()[0]
        is None
    )


def test_long_texts_are_not_truncated(spark):
    prefix = "ba " * 200_000
    assert (
        compute_similarities(spark, [(prefix + prose(1), prefix + prose(2))])[0] < 0.1
    )


def test_fingerprinting_preserves_rows_without_python_udf(spark):
    documents = [(None, prose(1)), (None, prose(1)), (1, "a"), (1, "b")]
    df = with_conflicting_columns(table(spark, documents)).selectExpr(
        "*", "7 AS offset"
    )
    result_df = Syncmers().fingerprints(df, ["doc_id", "offset"])
    expected = [(doc_id, 7, plain_fingerprint(text)) for doc_id, text in documents]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)
    assert "Python" not in get_physical_plan(result_df)
    assert Syncmers().fingerprints(df.limit(0)).collect() == []


def test_aggregation_input_has_far_fewer_rows_than_anchors(spark, configured):
    configured({"spark.sql.adaptive.enabled": "false"})
    text = prose(1, 3000)
    hash_sets_df = Syncmers().hash_sets(make_documents_df(spark, [text]))
    hash_sets_df.collect()

    plan_node = hash_sets_df._jdf.queryExecution().executedPlan()
    while "Aggregate" in plan_node.toString() or not plan_node.metrics().contains(
        "numOutputRows"
    ):
        plan_node = plan_node.children().head()
    assert (
        0
        < plan_node.metrics().apply("numOutputRows").value()
        < len(reference_anchors(text)) / 10
    )


def test_fingerprints_handle_nulls_and_duplicates_at_chunk_boundaries(spark):
    boundary_texts = (
        prose(1, 200)[: end + offset]
        for end in (0, CHUNK_LENGTH, 2 * CHUNK_LENGTH)
        for offset in (15, 16, 17)
    )
    texts = [None, "", "a" * 3 * CHUNK_LENGTH, *boundary_texts]
    documents = [(doc_id, text) for doc_id in (None, 1, 1) for text in texts]
    actual = Syncmers().fingerprints(table(spark, documents)).collect()
    expected = [(doc_id, plain_fingerprint(text)) for doc_id, text in documents]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_locates_passages_at_any_offset(spark):
    passage = prose(1, 60)
    prefix = prose(2, 50) + "\N{ROCKET}"
    documents_df = table(
        spark,
        [
            (1, f"{prefix}{passage} {passage}"),
            (2, prose(3)),
            (3, None),
            (4, passage),
            (4, passage),
        ],
    )
    passages_df = table(
        spark, [(9, passage), (8, None)], "passage_id long, text string"
    )
    anchor_positions = [position for position, _ in reference_anchors(passage)]
    assert collect_sorted_rows(locate_passages(documents_df, passages_df)) == [
        (
            doc_id,
            9,
            offset,
            offset + anchor_positions[0],
            offset + anchor_positions[-1] + 16,
            len(anchor_positions),
        )
        for doc_id, offset in [(1, len(prefix)), (1, len(prefix + passage) + 1), (4, 0)]
    ]


def test_salted_join_matches_skewed_anchor_to_every_passage(spark):
    documents_df = table(spark, [(doc_id, "-" * 17) for doc_id in range(100)])
    passages_df = table(
        spark, [(1, "-" * 16), (2, "-" * 16)], "passage_id long, text string"
    )
    matches_df = locate_passages(documents_df, passages_df, min_anchors=1)
    assert "salt" in get_physical_plan(matches_df)
    assert collect_sorted_rows(matches_df) == [
        (doc_id, passage_id, offset, offset, offset + 16, 1)
        for doc_id in range(100)
        for passage_id in (1, 2)
        for offset in (0, 1)
    ]


def test_smers_must_be_shorter_than_kmers():
    with pytest.raises(ValueError):
        Syncmers(k=5, s=5)
