import random
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, struct

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import table, with_conflicting_columns
from waitmart.llm.batches import slice_by_size
from waitmart.llm.components import connected_components
from waitmart.llm.documents import (
    drop_rows_by_key,
    keep_rows_by_key,
    row_key,
    with_struct_fields,
)
from waitmart.llm.expressions import prefix_scan


def reference_components(edges) -> set[frozenset]:
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def generate_random_edges(num_edges: int, id_bound: int) -> list[tuple[int, int]]:
    rng = random.Random(num_edges)
    return [
        (rng.randrange(-id_bound, id_bound), rng.randrange(id_bound))
        for _ in range(num_edges)
    ]


@pytest.mark.parametrize(
    ("edges", "chunk"),
    [
        ([], 10),
        ([(1, 1), (2, 3), (3, 2), (-(2**63), 2**63 - 1)], 10),
        (list(pairwise(range(2000))), 10_000),
        (list(pairwise(range(200))), 40),
        ([(0, leaf) for leaf in range(1, 300)], 40),
        (generate_random_edges(300, 200), 60),
    ],
    ids=["none", "odd", "chain", "cut chain", "cut star", "cut random"],
)
def test_connected_components_match_reference(spark, edges, chunk):
    assignments = collect_sorted_rows(
        connected_components(table(spark, edges, "a long, b long"), chunk)
    )
    assert len(assignments) == len(dict(assignments))
    assert reference_components(assignments) == reference_components(edges)


def test_prefix_scan_computes_running_totals_for_any_length(spark):
    arrays = [list(range(1, size + 1)) for size in range(20)]
    df = table(spark, [(values,) for values in arrays], "values array<int>")
    totals_df = df.select(prefix_scan(col("values"), lambda a, b: a + b))
    assert collect_sorted_rows(totals_df) == [
        (list(accumulate(values)),) for values in arrays
    ]


def test_slices_cover_every_value_once():
    values = pa.array([3, 9, 0, 25, 1, None, 4])
    batches = [batch.to_pylist() for batch in slice_by_size(values, values, budget=10)]
    assert batches == [[3], [9, 0], [25, 1, None], [4]]


def test_row_key_filters_handle_null_and_duplicate_ids(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "w"),
        (1, "b", "y"),
        (None, "c", None),
        (None, None, "z"),
    ]
    docs_df = table(spark, rows, "doc_id long, text string, note string")
    keys_df = (
        docs_df.filter("text IN ('a', 'c')")
        .select(row_key().alias("row_key"))
        .distinct()
    )
    assert collect_sorted_rows(keep_rows_by_key(docs_df, keys_df)) == [
        (None, "c", None),
        (1, "a", "w"),
    ]
    assert collect_sorted_rows(drop_rows_by_key(docs_df, keys_df)) == [
        (None, None, "z"),
        (1, "b", "y"),
    ]


def test_with_struct_fields_replaces_only_columns_with_matching_names(spark):
    df = with_conflicting_columns(table(spark, [(1, "a")]))
    result = with_struct_fields(df, struct(lit(7).alias("SIZE"))).first().asDict()
    expected = {
        name: value for name, value in df.first().asDict().items() if name != "size"
    }
    assert result == expected | {"SIZE": 7}
