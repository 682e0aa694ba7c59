import random
import re
from itertools import combinations, product

import pytest
import xxhash

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    prose,
    stored,
    table,
    with_conflicting_columns,
)
from tests.llm.test_helpers import reference_components
from waitmart.llm import queries, simhash


def reference_fingerprint(text: str | None, width: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + width]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def find_close_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def generate_random_walk_fingerprints() -> set[int]:
    rng = random.Random(7)
    fingerprints = {0, 1, 3, 2**63, 2**64 - 1, 2**64 - 2}
    for _ in range(40):
        bits = rng.getrandbits(64)
        for _ in range(12):
            fingerprints.add(
                bits := bits
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    return set(map(signed, fingerprints))


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark, width):
    texts = [*EDGE_CASE_TEXTS, "A b C d", prose(1, 70_000), "same " * 140_000]
    result_df = make_documents_df(spark, texts).withColumn(
        "bits", simhash.fingerprint(width)
    )
    assert collect_by_doc_id(result_df, "bits") == [
        signed(reference_fingerprint(text, width)) for text in texts
    ]


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 16), (1, 8), (2, 16), (2, 1), (2, 64), (3, 8)]
)
def test_connected_components_match_brute_force(spark, distance, segments):
    fingerprints = generate_random_walk_fingerprints()
    df = table(spark, [(value,) for value in fingerprints], "fingerprint long")
    edges = collect_sorted_rows(
        simhash.find_near_duplicate_edges(df, distance, segments)
    )
    assert reference_components(edges) == reference_components(
        find_close_pairs(fingerprints, distance)
    )


def test_splitting_oversized_cell_preserves_connectivity(spark):
    # All fingerprints have the same popcount in each segment, so they share one grid cell.
    candidates = [
        a | b << 4 | c << 8 | d << 12
        for a, b, c, d in product((3, 5, 6, 9, 10, 12), repeat=4)
    ]
    fingerprints = random.Random(1).sample(candidates, 150)
    df = table(spark, [(value,) for value in fingerprints], "fingerprint long")
    edges = collect_sorted_rows(simhash.find_near_duplicate_edges(df, 2, capacity=4))
    assert reference_components(edges) == reference_components(
        find_close_pairs(fingerprints, 2)
    )


def test_clique_is_connected_with_far_fewer_edges_than_pairs(spark):
    df = table(spark, [(signed(1 << bit),) for bit in range(64)], "fingerprint long")
    edges = collect_sorted_rows(simhash.find_near_duplicate_edges(df, 2))
    assert [len(component) for component in reference_components(edges)] == [64]
    assert len(edges) < 64 * 63 / 2 / 3


def test_deduplication_handles_blank_texts_duplicate_rows_and_null_ids(spark):
    long_text = prose(1, 3000)
    unrelated_text = prose(2)
    rows = [
        (5, long_text),
        (3, long_text + " ba"),
        (3, long_text + " ba"),
        (None, long_text.replace("ba", "BA")),
        (9, None),
        (8, " \n"),
        (7, ""),
        (None, unrelated_text),
    ]
    groups_df = simhash.near_duplicate_groups(
        with_conflicting_columns(table(spark, rows))
    )
    assert collect_sorted_rows(
        groups_df, "doc_id", "component_id", "component_size"
    ) == [
        (None, None, 1),
        (None, 3, 4),
        (3, 3, 4),
        (3, 3, 4),
        (5, 3, 4),
        (7, 7, 3),
        (8, 7, 3),
        (9, 7, 3),
    ]
    documents_df = with_conflicting_columns(table(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, unrelated_text),
        (3, long_text + " ba"),
        (7, ""),
    ]


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(table(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, sample):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in stored(sample, "documents")
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(component), len(component))
        for component in reference_components(edges)
        for doc_id in component
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, sample)) == expected
