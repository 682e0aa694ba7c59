"""Check corpus queries that have a SQL equivalent on sample, edge-case and empty data."""

import pytest

from tests.comparing import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus
from waitmart.llm import queries, queries_sql


@pytest.fixture
def odd_corpus(tmp_path) -> str:
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *["hot"] * 40, "h o t"]
    pages = [
        (page_id, "http://example.org/", text) for page_id, text in enumerate(texts)
    ]
    return write_corpus(tmp_path, documents=enumerate(texts), pages=pages)


@pytest.fixture
def no_corpus(tmp_path) -> str:
    return write_corpus(tmp_path)


@pytest.mark.parametrize("corpus", ["sample", "odd_corpus", "no_corpus"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.exact_duplicates,
            queries_sql.EXACT_DUPLICATES,
            id="exact_duplicates",
        ),
        pytest.param(
            queries.archived_pages, queries_sql.ARCHIVED_PAGES, id="archived_pages"
        ),
    ],
)
def test_query_matches_reference_sql(spark, request, query, sql, corpus):
    folder = request.getfixturevalue(corpus)
    assert_matches_sql(query(spark, folder), sql, folder)
