from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    stored,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_toxicity import insulting, make_training_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
STAGE_PARAMS = [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES]


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    documents, labels = make_training_rows()
    long_text = prose(1000, 5000)
    injected_docs = [
        (1000, insulting(999)),
        (1001, long_text),
        (1002, f" {long_text}"),
        (1003, f"{long_text} ba"),
    ]
    rows = [
        (*row, "hot" if row[0] % 5 else "cold") for row in documents + injected_docs
    ]
    output_dir = tmp_path / "output"
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows, labels), str(output_dir)
    )

    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = (
        [row["doc_id"] for row in stored(output_dir, name)]
        for name, _ in corpus_pipeline.STAGES
    )
    assert sorted(non_toxic_ids) == [*range(60, len(documents)), 1001, 1002, 1003]
    assert set(non_toxic_ids) - set(exact_dedup_ids) == {1001}
    assert set(exact_dedup_ids) - set(near_dedup_ids) == {1003}
    assert sorted(encoded_ids) == sorted(mixed_ids) == sorted(near_dedup_ids)
    sources = [row["source"] for row in stored(output_dir, "source_mixing")]
    source_counts = Counter(sources[: len(sources) - sources[::-1].index("cold")])
    assert source_counts["hot"] == pytest.approx(2 * source_counts["cold"], abs=24)
    assert result_df.filter("NOT lossless OR n_tokens <> size(token_ids)").isEmpty()


@pytest.mark.parametrize("stage", STAGE_PARAMS)
def test_stage_handles_edge_case_rows_and_preserves_columns(spark, tmp_path, stage):
    long_row = (50, prose(1, 200_000), None)
    rows = [
        *((n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
        long_row,
        long_row,
        (None, "no id", None),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    result_df = stage(
        spark, docs_df, write_corpus(tmp_path, labels=[(1, 0), (None, None)])
    )
    id_counts = Counter(row.doc_id for row in result_df.collect())
    is_dedup_stage = stage in (
        corpus_pipeline.drop_copies,
        corpus_pipeline.drop_near_copies,
    )
    assert (id_counts[50], id_counts[None], sum(id_counts[n] for n in range(4))) == (
        (1, 1, 1) if is_dedup_stage else (2, 1, 4)
    )
    if stage is corpus_pipeline.encode:
        assert collect_sorted_rows(result_df.select("lossless", "row").distinct()) == [
            (True, "mine")
        ]
    else:
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.exceptAll(docs_df).isEmpty()
        )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_resumes_from_last_committed_table(spark, tmp_path):
    resume_dir = tmp_path / "stopped"
    output_dir = tmp_path / "output"
    table(spark, [(7, "kept", "s")], DOCUMENTS_SCHEMA).write.parquet(
        f"{resume_dir}/simhash_near_dedup.parquet"
    )
    # Simulate a partially written, uncommitted table.
    (resume_dir / "source_mixing.parquet").mkdir()
    (resume_dir / "source_mixing.parquet" / "part-0.parquet").write_bytes(b"PAR1")

    corpus_dir = write_corpus(tmp_path, [(7, "kept", "s"), (8, "dropped earlier", "s")])
    result_df = corpus_pipeline.run(
        spark, corpus_dir, str(output_dir), resume=str(resume_dir)
    )
    assert collect_sorted_rows(result_df, "doc_id", "lossless") == [(7, True)]
    assert sorted(path.stem for path in output_dir.iterdir()) == [
        "byte_bpe",
        "source_mixing",
    ]
