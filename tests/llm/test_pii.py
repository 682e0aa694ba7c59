"""All addresses, accounts and numbers in these tests are synthetic or published examples."""

import hashlib
import random
import re

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    get_physical_plan,
    stored,
)
from waitmart.llm import pii, queries


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and total % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts, **options) -> list[list]:
    return collect_by_doc_id(
        pii.with_pii_spans(make_documents_df(spark, texts), **options), "spans"
    )


def test_base_recognizer_spans_match_reference(spark):
    rng = random.Random(5)
    fragments = [
        *"@.._-- +()a7",
        "\N{ROCKET}",
        "é",
        "\n",
        "255",
        "256",
        "0001",
        "a@b.c",
        "1.2.3.4",
        "+44 20",
        "4111 1111 1111 1111",
        "4222222222222",
        "7946 0958",
        " version ",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3000)
    ]
    actual = collect_spans(spark, texts, recognizers=pii.BASE_RECOGNIZERS)
    assert [[span[:3] for span in spans] for spans in actual] == [
        *map(plain_spans, texts)
    ]


def test_handles_long_repetitive_texts_and_many_matches(spark):
    repetitive_texts = [
        "a" * 500_000,
        "7" * 500_000,
        "1 " * 250_000,
        "+1" + " " * 500_000,
        "a@b" + ".c" * 200_000,
    ]
    *actual, ip_spans = collect_spans(
        spark, [*repetitive_texts, "é 10.0.0.1 " * 30_000]
    )
    assert [[span[:3] for span in spans] for spans in actual] == [[]] * 4 + [
        [("email", 0, 400_003)]
    ]
    assert [span.start for span in ip_spans] == list(range(2, 330_000, 11))


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        ("card", "4111-1111-1111-1111", "4111-1111-1111-1112"),
        ("iban", "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32"),
        ("iban", "NL91ABNA0417164300", "NL91ABNA0417164301"),
        ("patient_number", "patient 943 476 5919", "patient 943 476 5918"),
        ("ssn", "SSN: 123-45-6789", "SSN: 666-45-6789"),
        ("local_phone", "call (020) 7946 0958", "call 12 345 678"),
    ],
)
def test_validators_accept_valid_and_reject_invalid_matches(
    spark, kind, valid, invalid
):
    valid_spans, invalid_spans = collect_spans(spark, [valid, invalid])
    assert kind in [span.kind for span in valid_spans]
    assert kind not in [span.kind for span in invalid_spans]


def test_context_words_adjust_score(spark):
    padding = " " * pii.CONTEXT_CHARS
    texts = [
        "10.0.0.1",
        "Server 10.0.0.1",
        "10.0.0.1 release",
        f"server{padding}10.0.0.1",
        "observer 10.0.0.1",
    ]
    assert [spans[0].score for spans in collect_spans(spark, texts)] == [
        0.75,
        1.0,
        0.5,
        0.75,
        0.75,
    ]
    low_confidence_texts = [
        "123-45-6789",
        "123-45-6789 (social security)",
        "ssn order 123-45-6789",
    ]
    assert [*map(len, collect_spans(spark, low_confidence_texts))] == [0, 1, 0]


def test_context_window_extends_past_adjacent_matches(spark):
    # These numbers are synthetic test data.
    emoji_prefix = "\N{ROCKET}" * 50
    expected_by_text = {
        "SSN: 123-45-6789, 234-56-7890": "SSN: <SSN>, <SSN>",
        f"{emoji_prefix} 123-45-6789, 234-56-7890 (SSN)": f"{emoji_prefix} <SSN>, <SSN> (SSN)",
        "call 020 7946 0958, 020 7946 0959": "call <LOCAL_PHONE>, <LOCAL_PHONE>",
        "patient 943 476 5919, 943 476 5919": "patient <PATIENT_NUMBER>, <PATIENT_NUMBER>",
        "SSN: " + "123-45-6789, " * 4: "SSN: " + "<SSN>, " * 3 + "123-45-6789, ",
    }
    assert collect_by_doc_id(
        pii.redact(make_documents_df(spark, [*expected_by_text])), "text"
    ) == [*expected_by_text.values()]


def test_international_phone_is_not_also_detected_as_local(spark):
    assert [
        span.kind for span in collect_spans(spark, ["call +1 (317) 555-0108"])[0]
    ] == ["phone"]


def test_redaction_merges_overlapping_spans(spark):
    bom = "\N{BYTE ORDER MARK}"
    texts = [
        f"{bom}\N{ROCKET} a@b.test, 10.0.0.1é",
        "x 10.0.0.1@b.test y",
        "clean",
        "",
        None,
    ]
    assert collect_by_doc_id(pii.redact(make_documents_df(spark, texts)), "text") == [
        f"{bom}\N{ROCKET} <EMAIL>, <IP>é",
        "x <IP> y",
        "clean",
        "",
        None,
    ]


def test_detection_preserves_rows_without_shuffle_or_python_udf(spark):
    df = spark.range(2).selectExpr(
        "null AS doc_id", "concat('a@b.', id * 0) AS text", "1 AS spans"
    )
    result_df = pii.with_pii_spans(df)
    assert collect_sorted_rows(result_df, "spans.kind") == [(["email"],)] * 2
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "Python" not in get_physical_plan(result_df)
    assert pii.with_pii_spans(df.limit(0)).collect() == []


def test_personal_data_query_matches_reference_on_sample(spark, sample):
    def build_expected_row(document: dict) -> tuple:
        spans = plain_spans(document["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return (
            document["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = sorted(map(build_expected_row, stored(sample, "documents")))
    assert (
        collect_sorted_rows(queries.personal_data(spark, sample).drop("scores"))
        == expected
    )
