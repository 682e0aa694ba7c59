import gzip
import random
import re
import zlib
from datetime import UTC, datetime

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import table, with_conflicting_columns
from waitmart.llm.revisits import (
    deduplicate,
    resolve_revisits,
    build_response_records,
    rewrite_archives,
)
from waitmart.llm.warc import read_archives, write_archives

CAPTURES_SCHEMA = "capture_id long, url string, fetched_at timestamp, payload binary"
NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
RESOLVED_COLUMNS = ("capture_id", "record_type", "original_id", "payload_bytes")


def make_response_records(spark, payloads: list[tuple]):
    rows = [
        (id_, f"http://example.org/{id_}", NOON, payload) for id_, payload in payloads
    ]
    return build_response_records(
        with_conflicting_columns(table(spark, rows, CAPTURES_SCHEMA))
    )


def write_and_read_archives(spark, records_df, folder):
    write_archives(records_df, str(folder))
    return read_archives(spark, str(folder))


def make_raw_warc_record(
    record_type: str, record_id: str, block: bytes, extra_headers: str = ""
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:x:{record_id}>\r\n{extra_headers}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_round_trip_preserves_arbitrary_payloads(spark, tmp_path):
    warc_like_payload = (
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nHTTP/1.1 200\r\n\r\n"
    )
    payloads = [
        b"",
        warc_like_payload,
        bytes(range(256)),
        random.Random(0).randbytes(6_000_000),
    ]
    input_df = make_response_records(spark, list(enumerate(payloads)))
    result_df = write_and_read_archives(spark, input_df, tmp_path / "a folder [1] 100%")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        input_df, *result_df.columns
    )


def test_deduplicate_keeps_payload_on_largest_capture_id(spark, tmp_path):
    payloads = [
        (1, b"a"),
        (7, b"a"),
        (None, b"a"),
        (2, None),
        (3, b""),
        (4, b"solo"),
        (1, b"bb"),
    ]
    records_df = write_and_read_archives(
        spark, deduplicate(make_response_records(spark, payloads)), tmp_path
    )
    assert collect_sorted_rows(resolve_revisits(records_df), *RESOLVED_COLUMNS) == [
        (None, "revisit", 7, 1),
        (1, "response", None, 2),
        (1, "revisit", 7, 1),
        (2, "revisit", 3, 0),
        (3, "response", None, 0),
        (4, "response", None, 4),
        (7, "response", None, 1),
    ]


def test_small_payloads_and_duplicate_original_rows_remain_responses(
    spark, without_broadcasts
):
    payloads = [
        (1, b"ab"),
        (2, b"ab"),
        (3, b"abc"),
        (3, b"abc"),
        (4, b"abc"),
        (4, b"abc"),
    ]
    assert collect_sorted_rows(
        resolve_revisits(
            deduplicate(make_response_records(spark, payloads), min_bytes=3)
        ),
        *RESOLVED_COLUMNS,
    ) == [
        (1, "response", None, 2),
        (2, "response", None, 2),
        *[(3, "revisit", 4, 3)] * 2,
        *[(4, "response", None, 3)] * 2,
    ]


def test_revisit_has_standard_headers_and_no_payload(spark, tmp_path, configured):
    configured({"spark.sql.session.timeZone": "Asia/Tokyo"})
    write_archives(
        deduplicate(make_response_records(spark, [(1, b"body"), (2, b"body")])),
        str(tmp_path),
    )
    texts = [
        gzip.decompress(file.read_bytes()).decode()
        for file in tmp_path.glob("*.warc.gz")
    ]
    response, revisit = sorted(text[text.rindex("WARC/1.1\r") :] for text in texts)
    response_id, revisit_id = (
        re.search("WARC-Record-ID: (.*)\r", text)[1] for text in (response, revisit)
    )
    assert response_id != revisit_id
    assert {
        "WARC/1.1",
        "WARC-Type: revisit",
        "WARC-Date: 2025-03-01T12:00:00Z",
        f"WARC-Refers-To: {response_id}",
        "WARC-Refers-To-Target-URI: http://example.org/2",
        "WARC-Refers-To-Date: 2025-03-01T12:00:00Z",
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
    } <= set(revisit.splitlines())
    assert response.endswith("\r\n\r\nbody\r\n\r\n") and "body" not in revisit


def test_defaults_null_headers_and_prevents_header_injection(spark, tmp_path):
    rows = [
        (1, None, None, b"a"),
        (2, "http://example.org/é x\r\nWARC-Type: revisit", NOON, b"b"),
    ]
    records_df = write_and_read_archives(
        spark, build_response_records(table(spark, rows, CAPTURES_SCHEMA)), tmp_path
    )
    assert collect_sorted_rows(records_df, "record_type", "url", "date") == [
        ("response", "about:blank", "1970-01-01T00:00:00Z"),
        (
            "response",
            "http://example.org/é%20xWARC-Type:%20revisit",
            "2025-03-01T12:00:00Z",
        ),
    ]


def test_files_roll_over_and_each_record_is_a_gzip_member(spark, tmp_path):
    records_df = make_response_records(
        spark, [(n, bytes([n]) * 50) for n in range(20)]
    ).coalesce(1)
    manifest = write_archives(records_df, str(tmp_path), file_bytes=1000).collect()
    assert len(manifest) > 3 and sum(file.records for file in manifest) == 20
    for file in manifest:
        remaining = (tmp_path / file.name).read_bytes()
        assert len(remaining) == file.bytes
        for record_type in [b"warcinfo", *[b"response"] * file.records]:
            decompressor = zlib.decompressobj(wbits=31)
            assert re.findall(
                rb"WARC-Type: (\w+)", decompressor.decompress(remaining)
            ) == [record_type]
            remaining = decompressor.unused_data
        assert not remaining


def test_ignores_orphaned_file_from_failed_attempt(spark, tmp_path):
    (tmp_path / "lost.warc.gz").write_bytes(
        gzip.compress(make_raw_warc_record("response", "a", b"x"))
    )
    assert collect_sorted_rows(
        write_and_read_archives(
            spark, make_response_records(spark, [(1, b"a")]), tmp_path
        ),
        "capture_id",
    ) == [(1,)]


def test_deduplicates_external_archives_and_resolves_revisits(spark, tmp_path):
    source_dir = tmp_path / "source"
    target_dir = str(tmp_path / "target")
    source_dir.mkdir()
    http_head = b"HTTP/1.1 200 OK\r\nServer: made-up\r\n\r\n"
    abc_digest_header = (
        "WARC-Payload-Digest:\r\n sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n"
    )
    (source_dir / "one.warc").write_bytes(
        b"".join(
            [
                make_raw_warc_record("warcinfo", "i", b"software: none"),
                make_raw_warc_record("response", "a", http_head + b"abc"),
                make_raw_warc_record("revisit", "b", http_head, abc_digest_header),
                make_raw_warc_record(
                    "revisit", "c", http_head, "WARC-Payload-Digest: sha1:ELSEWHERE\r\n"
                ),
            ]
        )
    )
    (source_dir / "two.warc.gz").write_bytes(
        gzip.compress(make_raw_warc_record("response", "d", http_head + b"abc"))
    )
    rewrite_archives(spark, str(source_dir), target_dir)
    records_df = read_archives(spark, target_dir)
    assert collect_sorted_rows(records_df.select("http_head").distinct()) == [
        (http_head,)
    ]
    assert collect_sorted_rows(
        resolve_revisits(records_df), "record_type", "payload_bytes"
    ) == [
        ("response", 3),
        ("revisit", None),
        ("revisit", 3),
        ("revisit", 3),
    ]


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    # Intentionally truncate the record.
    (tmp_path / "cut.warc").write_bytes(
        make_raw_warc_record("response", "a", b"0123456789")[:-8]
    )
    with pytest.raises(Exception, match="cut.warc.*cut short"):
        read_archives(spark, str(tmp_path)).collect()


def test_archives_are_never_overwritten(spark, tmp_path):
    write_archives(make_response_records(spark, []), str(tmp_path))
    with pytest.raises(Exception, match="already exists"):
        write_archives(make_response_records(spark, [(1, b"a")]), str(tmp_path))
