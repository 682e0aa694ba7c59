"""Detect and redact personally identifiable information (PII), using only built-in functions.

For each kind of PII, a regular expression finds candidate spans, a validator (a checksum where the
kind has one) confirms them, and nearby context words raise or lower their score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    format_string,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from waitmart.llm.documents import null_to_empty
from waitmart.llm.expressions import to_code_points, let, slice_code_points, prefix_scan

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.25
MIN_SCORE = 0.5


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII. Context words are given as regex alternations."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting_words: str
    opposing_words: str


def _digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _weighted_digit_sum(
    match: Column, term: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``term(digit, position)`` over the digits, with position zero at the rightmost digit."""
    digits = split(reverse(_digits(match)), "").cast("array<int>")
    return aggregate(
        transform(digits, term), lit(0), lambda total, value: total + value
    )


def _passes_luhn(match: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    has_valid_length = length(_digits(match)).between(13, 19)
    return when(
        has_valid_length, _weighted_digit_sum(match, luhn_term) % 10 == 0
    ).otherwise(False)


def _passes_mod_11(match: Column) -> Column:
    return (
        _weighted_digit_sum(match, lambda digit, position: digit * (position + 1)) % 11
        == 0
    )


def _passes_mod_97(match: Column) -> Column:
    """Check the IBAN checksum: rotate left by four, map A-Z to 10-35, and expect 1 modulo 97."""
    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)$", "$2$1")
    values = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))
    return 1 == aggregate(
        values,
        lit(0),
        lambda remainder, value: (
            (remainder * when(value < 10, 10).otherwise(100) + value) % 97
        ),
    )


def _has_valid_octets(match: Column) -> Column:
    octet_pattern = "^0*(?:1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])$"
    return forall(split(match, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


def _standalone_number_pattern(number_pattern: str) -> str:
    """Wrap a pattern so that it does not match inside a longer number or a word."""
    return rf"(?=[0-9(])(?<![\w+(.-])(?<![0-9)] ){number_pattern}(?!\w|[ .-][0-9])"


# These score high enough to pass in any context. The possessive quantifiers and lookbehinds don't
# change the matches; they keep the search linear and avoid stack overflows on long alphanumeric runs.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        0.9,
        "e-?mail|mailto|contact|write",
        "example|placeholder",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _has_valid_octets,
        0.75,
        "ip|address|host|server|client|login",
        "version|release|section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        _passes_luhn,
        0.8,
        "card|credit|debit|visa|mastercard|payment",
        "isbn|imei|serial|tracking",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: length(_digits(match)).between(9, 15),
        0.75,
        "(?:tele)?phone|tel|call|mobile|fax",
        "sum|total|offset",
    ),
)
# Except for the IBAN, these resemble many other numbers and require a supporting context word.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        _passes_mod_97,
        0.7,
        "iban|account|bank|transfer",
        "serial|licen[cs]e|product",
    ),
    Recognizer(
        "ssn",
        _standalone_number_pattern("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _is_valid_ssn,
        0.35,
        "ssn|social security|taxpayer",
        "order|invoice|part",
    ),
    Recognizer(
        "patient_number",
        _standalone_number_pattern("(?:[0-9]{3}[ -]?){2}[0-9]{4}"),
        _passes_mod_11,
        0.35,
        "patient|hospital|health|referral",
        "order|invoice|isbn",
    ),
    Recognizer(
        "local_phone",
        _standalone_number_pattern(r"\(?[0-9]{2,5}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}"),
        lambda match: length(_digits(match)).between(9, 11),
        0.3,
        "(?:tele)?phone|tel|call|mobile|fax",
        "order|invoice|isbn",
    ),
)
RECOGNIZERS = BASE_RECOGNIZERS + EXTRA_RECOGNIZERS


def with_pii_spans(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of each match in the full text.

    Offsets are zero-based code point indices, end exclusive. Spans are in recognizer order, then
    sorted by start. The spans of one kind are its leftmost non-overlapping matches, excluding
    invalid ones; spans of different kinds may overlap. Null and empty texts have no spans. Requires
    no shuffle, and preserves duplicate rows and all columns except an existing ``spans``.
    """
    return documents.withColumn("spans", find_spans("text", recognizers, min_score))


def redact(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, preserving nulls.

    Overlapping spans are merged into one placeholder, named after the span that starts first.
    """
    text = col("text")
    sorted_spans = sort_array(
        transform(
            find_spans(text, recognizers, min_score),
            lambda span: struct(
                *(span[name].alias(name) for name in ("start", "end", "kind"))
            ),
        )
    )
    return documents.withColumn(
        "text",
        let(
            sorted_spans,
            lambda spans: (
                when(size(spans) > 0, _mask_spans(text, spans)).otherwise(text)
            ),
        ),
    )


def find_spans(
    text: Column | str, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    """Find the PII spans in any text column, as described in ``with_pii_spans``."""
    candidates = concat(
        *(
            _find_recognizer_spans(null_to_empty(text), recognizer)
            for recognizer in recognizers
        )
    )
    return F.filter(candidates, lambda span: span.score >= min_score)


def _find_recognizer_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one span per regex match, with null for each match that fails validation.

    Spark returns the matched text but not its offset, so end offsets are computed as a prefix sum
    of the lengths of the matches and the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column, code_points: Column) -> Column:
        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return transform(
            prefix_scan(lengths, lambda a, b: a + b),
            lambda end, i: when(
                recognizer.is_valid(matches[i]),
                struct(
                    lit(recognizer.kind).alias("kind"),
                    (end - length(matches[i])).alias("start"),
                    end.alias("end"),
                    _score_span(
                        recognizer, code_points, end - length(matches[i]), end
                    ).alias("score"),
                ),
            ),
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern),
            lambda gaps: (
                let(
                    to_code_points(text),
                    lambda code_points: build_spans(matches, gaps, code_points),
                )
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans)


def _score_span(
    recognizer: Recognizer, code_points: Column, start: Column, end: Column
) -> Column:
    """Adjust the base score by the context on both sides, which may extend past other matches."""
    left_context = slice_code_points(
        code_points, greatest(start - CONTEXT_CHARS, lit(0)), start
    )
    context = concat_ws(
        " ", left_context, slice_code_points(code_points, end, end + CONTEXT_CHARS)
    )

    def context_contains(words: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

    bonus = CONTEXT_BONUS * context_contains(recognizer.supporting_words)
    penalty = CONTEXT_PENALTY * context_contains(recognizer.opposing_words)
    return F.round(least(recognizer.score + bonus - penalty, lit(1.0)), 2)


def _mask_spans(text: Column, spans: Column) -> Column:
    def rebuild_text(code_points: Column, max_ends: Column) -> Column:
        segments = transform(
            spans,
            lambda span, i: when(
                span.start >= max_ends[i],
                concat(
                    slice_code_points(code_points, max_ends[i], span.start),
                    format_string("<%s>", upper(span.kind)),
                ),
            ),
        )
        suffix = slice_code_points(code_points, element_at(max_ends, -1), length(text))
        return concat(array_join(segments, ""), suffix)

    running_max = prefix_scan(array_prepend(spans.end, 0), greatest)
    return let(
        to_code_points(text),
        lambda code_points: let(
            running_max, lambda ends: rebuild_text(code_points, ends)
        ),
    )
