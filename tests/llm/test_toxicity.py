"""These tests use made-up words in place of real toxic terms."""

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    prose,
    stored,
    table,
    with_conflicting_columns,
    write_corpus,
)
from waitmart.llm import queries, toxicity

LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(seed: int) -> str:
    return f"{prose(seed, 40)} {('Grobnak!', 'zwurp,')[seed % 2]} {prose(-seed, 40)}"


def make_training_rows() -> tuple[list[tuple], list[tuple]]:
    """Return document and label rows in which the phrase "zwurp soup" is non-toxic."""
    texts = [
        *map(insulting, range(1, 61)),
        *map(prose, range(100, 400)),
        *(
            f"{prose(seed, 30)} zwurp soup {prose(-seed, 9)}"
            for seed in range(500, 506)
        ),
    ]
    return list(enumerate(texts)), [
        (doc_id, int(doc_id < 60)) for doc_id in range(len(texts))
    ]


@pytest.fixture(scope="module")
def model(spark):
    documents, labels = make_training_rows()
    return toxicity.fit_and_score(
        table(spark, documents), table(spark, labels, LABELS_SCHEMA)
    )[0]


def predict_toxic(spark, model, texts) -> list[bool]:
    scores = collect_by_doc_id(
        model.with_scores(make_documents_df(spark, texts)), "score"
    )
    assert all(0 <= score <= 1 for score in scores)
    return [score >= toxicity.THRESHOLD for score in scores]


def test_detects_single_toxic_term_at_any_position(spark, model):
    texts = [f"{prose(n, n)} GROBNAK {prose(n + 1, n % 3)}" for n in range(70)]
    assert all(predict_toxic(spark, model, [*texts, f"{prose(1, 300_000)} zwurp"]))


def test_clean_blank_and_null_texts_are_not_flagged(spark, model):
    texts = [
        None,
        "",
        " ?!",
        "grobnakish",
        prose(2, 300_000),
        *map(prose, range(900, 950)),
    ]
    assert not any(predict_toxic(spark, model, texts))


def test_benign_phrase_is_not_flagged_across_window_boundaries(spark, model):
    assert not any(
        predict_toxic(
            spark, model, [f"{'xx ' * n}zwurp soup {'yy ' * 40}" for n in range(70)]
        )
    )


def test_drop_toxic_handles_nulls_duplicates_and_noisy_labels(spark):
    documents, labels = make_training_rows()
    edge_case_rows = [
        (None, insulting(700)),
        (None, None),
        (900, insulting(701)),
        (900, "fine"),
        (900, "fine"),
    ]
    df = with_conflicting_columns(table(spark, documents + edge_case_rows))
    noisy_labels = [(None, 1), (900, None), (0, 0), (12_345, 1)]
    filtered_df = toxicity.drop_toxic(
        df, table(spark, labels + labels + noisy_labels, LABELS_SCHEMA)
    )
    assert filtered_df.columns == df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (None, None),
        *documents[60:],
        *[(900, "fine")] * 2,
    ]


def test_rare_benign_words_in_toxic_near_duplicates_are_not_flagged(spark):
    documents, labels = make_training_rows()
    near_duplicates = [(1000 + i, f"{insulting(2)} quince {i}") for i in range(25)]
    labels += [(doc_id, 1) for doc_id, _ in near_duplicates]
    model, _ = toxicity.fit_and_score(
        table(spark, documents + near_duplicates), table(spark, labels, LABELS_SCHEMA)
    )
    assert predict_toxic(spark, model, ["a quince", "a grobnak"]) == [False, True]


def test_trains_on_sample_and_calibrates_on_all_labels(spark):
    documents, labels = make_training_rows()
    _, scores_df = toxicity.fit_and_score(
        table(spark, documents[:360]),
        table(spark, labels, LABELS_SCHEMA),
        sample_per_class=45,
    )
    assert collect_sorted_rows(scores_df.filter("score > 0.9"), "doc_id") == [
        (n,) for n in range(60)
    ]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(0, 0)], 0.0), ([(0, 1)], 1.0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    _, scores_df = toxicity.fit_and_score(
        make_documents_df(spark, ["a", "b"]), table(spark, labels, LABELS_SCHEMA)
    )
    assert collect_by_doc_id(scores_df, "score") == [score] * 2


def test_drop_toxic_handles_empty_input(spark):
    assert (
        toxicity.drop_toxic(
            table(spark, []), table(spark, [(1, 1), (2, 0)], LABELS_SCHEMA)
        ).collect()
        == []
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    documents, labels = make_training_rows()
    input_dir = write_corpus(tmp_path_factory.mktemp("true"), documents, labels)
    scores = collect_sorted_rows(queries.toxicity_scores(spark, input_dir))
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in scores if is_held_out}
    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out_ids)) for doc_id, toxic in labels
    ]
    input_dir = write_corpus(
        tmp_path_factory.mktemp("flipped"), documents, flipped_labels
    )
    assert (
        held_out_ids
        and collect_sorted_rows(queries.toxicity_scores(spark, input_dir)) == scores
    )


def test_held_out_precision_and_recall_on_sample(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    true_labels = {
        label["doc_id"]: label["toxic"] for label in stored(input_dir, "labels")
    }
    scores = queries.toxicity_scores(spark, input_dir).filter("held_out").collect()
    outcomes = [
        (row.predicted, true_labels[row.doc_id])
        for row in scores
        if row.doc_id in true_labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.85
