"""Test token counting and byte-level BPE against the ``tokenizers`` and ``tiktoken`` libraries."""

import base64
import hashlib
import json
import random
import struct
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    get_physical_plan,
    prose,
    stored,
    table,
)
from waitmart.llm import byte_bpe, queries
from waitmart.llm.merging import GONE, merge_in_place
from waitmart.llm.queries import (
    COUNTING_TOKENIZER,
    ENCODING_RANKS,
    resolve_tokenizer_path,
)
from waitmart.llm.token_counts import TokenCounter, with_token_counts

LONG_TEXTS = [
    prose(1, 200_000),
    "ab" * 100_000,
    " " * 5000 + "x",
    prose(2, 900).replace(" ", ""),
]
EDGE_CASE_TEXT_STRATEGY = (
    st.text("aeinst' 1\n\té!<|>Σ\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}")
    | st.text()
)


def load_reference_counter(file: str):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(file)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def load_reference_encoder(file: str):
    lines = map(bytes.split, resolve_tokenizer_path(file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        file, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def generate_unicode_coverage_texts() -> list[str]:
    """Return texts covering all characters known to ``regex``, even those too new for the tokenizer libraries."""
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    assigned_chars = regex.findall(r"[^\p{Cn}\p{Co}\p{Cs}]", characters)
    return [
        "".join(f"A{char}'s {char}1." for char in assigned_chars[start : start + 500])
        for start in range(0, len(assigned_chars), 500)
    ]


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.ByteBpe(resolve_tokenizer_path(ENCODING_RANKS))


def test_equal_ranks_merge_left_to_right():
    rules = [{0: 0}, {0: 1}, {}], [1, 2]
    symbols = [0] * 5
    assert merge_in_place(symbols, *rules) == 3
    assert symbols == [1, GONE, 2, GONE, GONE]
    assert merge_in_place([], *rules) == merge_in_place([0], *rules) == 0


@pytest.mark.parametrize("file", [COUNTING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_counts_match_reference_for_arbitrary_text(file):
    counter = TokenCounter(resolve_tokenizer_path(file).read_text("utf-8"))
    reference_counter = load_reference_counter(file)

    @given(EDGE_CASE_TEXT_STRATEGY)
    @settings(max_examples=500, deadline=None, database=None)
    def check(text):
        assert counter.count(text) == reference_counter(text)

    check()
    assert [*map(counter.count, EDGE_CASE_TEXTS[1:])] == [
        *map(reference_counter, EDGE_CASE_TEXTS[1:])
    ]


def test_token_counts_match_reference_for_all_unicode_characters():
    counter = TokenCounter(
        resolve_tokenizer_path(COUNTING_TOKENIZER).read_text("utf-8")
    )
    texts = generate_unicode_coverage_texts()
    assert [*map(counter.count, texts)] == [
        *map(load_reference_counter(COUNTING_TOKENIZER), texts)
    ]


def test_counts_edge_case_and_long_texts_without_truncation(spark):
    texts = EDGE_CASE_TEXTS + LONG_TEXTS
    counts_df = with_token_counts(
        make_documents_df(spark, texts), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == [
        *map(load_reference_counter(COUNTING_TOKENIZER), texts)
    ]


def test_counting_preserves_duplicates_and_null_ids_and_overwrites_output_column(spark):
    df = table(
        spark, [(None, "a b", "old")] * 2, "doc_id long, text string, n_tokens string"
    )
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    assert (
        collect_sorted_rows(with_token_counts(df, tokenizer_path))
        == [(None, "a b", 2)] * 2
    )
    assert with_token_counts(df.limit(0), tokenizer_path).count() == 0


@pytest.mark.parametrize(
    ("part", "change"),
    [
        ("model", {"dropout": 0.1}),
        ("pre_tokenizer", {"add_prefix_space": True}),
    ],
)
def test_counter_rejects_unsupported_tokenizer_config(part, change):
    config = json.loads(resolve_tokenizer_path("byte_bpe_50k.json").read_text("utf-8"))
    config[part] |= change
    with pytest.raises(ValueError, match="can be counted"):
        TokenCounter(json.dumps(config))


def test_token_counts_query_matches_reference_on_sample(spark, sample):
    reference_counter = load_reference_counter(COUNTING_TOKENIZER)
    sizes = [
        (d["doc_id"], len(d["text"].encode()), reference_counter(d["text"]))
        for d in stored(sample, "documents")
    ]
    expected = sorted((*size, size[2] > 2048) for size in sizes)
    assert collect_sorted_rows(queries.token_counts(spark, sample)) == expected


@pytest.mark.parametrize("file", [ENCODING_RANKS, "byte_bpe_50k.tiktoken"])
def test_token_ids_match_reference_and_round_trip(file):
    bpe = byte_bpe.ByteBpe(resolve_tokenizer_path(file))
    reference_encoder = load_reference_encoder(file)

    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=6))
    @settings(max_examples=150, deadline=None, database=None)
    def check(texts):
        ids = bpe.encode([text.encode() for text in texts])
        assert ids.to_pylist() == [*map(reference_encoder, texts)]
        assert [data.decode() for data in bpe.decode(ids).to_pylist()] == texts

    check()


def test_token_ids_match_reference_for_all_unicode_characters(codec):
    texts = generate_unicode_coverage_texts()
    actual = codec.encode([text.encode() for text in texts]).to_pylist()
    expected = map(load_reference_encoder(ENCODING_RANKS), texts)
    assert [
        text[1] for text, *ids in zip(texts, actual, expected) if ids[0] != ids[1]
    ] == []


def test_replaces_invalid_bytes_without_affecting_new_unicode_characters(codec):
    # Synthetic input that is deliberately invalid UTF-8.
    invalid_utf8 = b"\xff\xe2" + "a\U000323b0's".encode()
    expected = load_reference_encoder(ENCODING_RANKS)(
        invalid_utf8.decode(errors="replace")
    )
    assert codec.encode([invalid_utf8]).to_pylist() == [expected]


def test_token_ids_match_reference_at_bucket_boundaries(codec):
    rng = random.Random(0)
    lengths = [
        width + offset for width in byte_bpe.BUCKET_WIDTHS for offset in (-1, 0, 1)
    ]
    texts = [
        "".join(rng.choices(letters, k=n))
        for n in lengths
        for letters in ("a", "aeinst")
    ]
    actual = codec.encode([text.encode() for text in texts]).to_pylist()
    assert actual == [*map(load_reference_encoder(ENCODING_RANKS), texts)]


def test_edge_case_and_long_texts_round_trip(spark, codec):
    texts = EDGE_CASE_TEXTS + LONG_TEXTS
    result_df = byte_bpe.decode(
        byte_bpe.encode(make_documents_df(spark, texts), codec), codec
    )
    rows = result_df.orderBy("doc_id").collect()
    assert [row.token_ids for row in rows] == [
        *map(load_reference_encoder(ENCODING_RANKS), texts)
    ]
    assert [bytes(row.decoded).decode() for row in rows] == [
        text or "" for text in texts
    ]


def test_decoding_handles_nulls_unknown_ids_and_partial_characters(spark, codec):
    lead_byte_token_id = codec.encode([b"\xc3\x80\xc3\x81"]).values[0].as_py()
    token_id_lists = [None, [], [None], [-1], [10**6], [lead_byte_token_id]]
    df = table(
        spark, list(enumerate(token_id_lists)), "doc_id long, token_ids array<int>"
    )
    *edge_case_results, partial_bytes = collect_by_doc_id(
        byte_bpe.decode(df, codec), "decoded"
    )
    assert edge_case_results == [b"", b"", None, None, None]
    assert partial_bytes.startswith(b"\xc3")
    assert len(codec.decode(pa.array([], pa.list_(pa.int32())))) == 0


def test_encoding_preserves_duplicates_and_null_ids_without_shuffle(spark, codec):
    df = spark.range(2).selectExpr(
        "null AS doc_id", "'a' AS text", "1 AS decoded", "2 AS row"
    )
    result_df = byte_bpe.encode_and_decode(df, codec)
    assert (
        collect_sorted_rows(result_df, "row", "token_ids", "decoded")
        == [(2, [64], b"a")] * 2
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert get_physical_plan(result_df).count("over_texts(") == 1
    assert byte_bpe.encode_and_decode(df.limit(0), codec).collect() == []


def test_encoding_checksums_query_matches_reference_on_sample(spark, sample):
    reference_encoder = load_reference_encoder(ENCODING_RANKS)

    def build_expected_row(document: dict) -> tuple:
        ids = reference_encoder(document["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), document["text"].encode()
        return (
            document["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    expected = sorted(map(build_expected_row, stored(sample, "documents")))
    assert collect_sorted_rows(queries.encoding_checksums(spark, sample)) == expected
