"""Tests for the archive jobs' output tables. The malformed lines are synthetic test data."""

import pytest

from tests.building import FEB, JAN, make_fact, write_tables
from tests.comparing import collect_sorted_rows
from waitmart.plans import archive
from waitmart.sources.store import TableStore

HEADER_LINE = "Period,Provider Org Code,RTT Part Type,Treatment Function Code"


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    files = {
        "good-full-extract.csv": (
            f'\ufeff"Gt 104 Weeks",{HEADER_LINE},Gt 00 To 01 Weeks',
            [
                '2,RTT-January-2026,007,"In, complete",S1,"3.0"',
                "",
                "2,RTT-January-2026,007",
                '2,RTT-January-2026,007,"Open,S1,3',
                "2,RTT-January-2026,NA,Open,S1,3",
                "2,Someday,007,Open,S1,3",
                "2,RTT-January-2026,007,Open,C_999,3",
                "2,RTT-February-2026,007,Open,S1,3",
            ],
        ),
        "old-full-extract.csv": (
            f"{HEADER_LINE},Gt 52 Weeks,Gt 1 Year",
            [
                "RTT-March-2025,007,Open,S1,4,5",
                "RTT-March-2025,007,Open,C_999,4,5",
            ],
        ),
    }
    return write_tables(
        tmp_path_factory.mktemp("archive"),
        fact_waits=[make_fact(FEB, "P1", 0, 1)],
        archive_files=[(name, header) for name, (header, _) in files.items()],
        archive_lines=[
            {"file_name": name, "line_text": line}
            for name, (_, lines) in files.items()
            for line in lines
        ],
    )


def test_csv_read_keeps_codes_as_strings_and_quarantines_malformed_lines(
    spark, source, tmp_path
):
    lines_df = archive.csv_read_by_header(spark, source, tmp_path)
    columns = (
        "line_id",
        "provider_org_code",
        "provider_org_name",
        "rtt_part_type",
        "filled_band_cells",
    )
    assert collect_sorted_rows(lines_df, *columns)[:2] == [
        (1, "007", None, "In, complete", 2),
        (3, None, None, None, None),
    ]
    assert collect_sorted_rows(
        TableStore(spark, tmp_path).read("malformed_lines"), "line_id", "line_text"
    ) == [
        (3, "2,RTT-January-2026,007"),
        (4, '2,RTT-January-2026,007,"Open,S1,3'),
    ]


def test_header_drift_counts_patients_in_unmatched_columns(spark, source):
    assert collect_sorted_rows(
        archive.band_header_drift(spark, source).filter("issue != 'missing'")
    ) == [
        ("old-full-extract.csv", "unknown", "52 plus weeks", 4),
        ("old-full-extract.csv", "unparsable", "Gt 1 Year", 5),
    ]


def test_backfill_is_idempotent_and_records_rejected_lines_and_files(
    spark, source, tmp_path
):
    for _ in range(2):
        archive.archive_backfill(spark, source, output=tmp_path)
    store = TableStore(spark, tmp_path)
    assert collect_sorted_rows(store.read("staged_facts")) == [
        (1, 1, JAN, "007", None, "S1", "In, complete", 3),
        (1, 105, JAN, "007", None, "S1", "In, complete", 2),
    ]
    assert collect_sorted_rows(store.read("set_aside_lines"), "line_id", "reason") == [
        (3, "malformed_line"),
        (4, "malformed_line"),
        (5, "missing_field"),
        (6, "unreadable_period"),
    ]
    assert collect_sorted_rows(store.read("refused_files")) == [
        ("old-full-extract.csv", ["Gt 52 Weeks", "Gt 1 Year"])
    ]


@pytest.mark.parametrize(
    ("bands", "names"),
    [
        (
            '"Gt 00 To 01 Weeks" SUM 1,Gt 01 To 02 Weeks',
            ["Gt 00 To 01 Weeks SUM 1", "Gt 01 To 02 Weeks"],
        ),
        (
            'Gt 00 To 01 Weeks,"Gt 01 To 02 Weeks" ',
            ["Gt 00 To 01 Weeks", "Gt 01 To 02 Weeks "],
        ),
        (
            'Gt 0 To 1 Weeks "a,b","Gt 1 To 2 Weeks, open',
            ["Gt 0 To 1 Weeks a,b", "Gt 1 To 2 Weeks, open"],
        ),
    ],
)
def test_stray_quotes_in_header_do_not_drop_bands_or_lines(
    spark, tmp_path, bands, names
):
    file_name = "a-full-extract.csv"
    input_dir = write_tables(
        tmp_path,
        archive_files=[(file_name, f"{HEADER_LINE},{bands}")],
        archive_lines=[(1, file_name, "RTT-January-2026,P1,Open,S1,3,4")],
    )
    bands_df = archive.week_bands_from_headers(spark, input_dir)
    assert collect_sorted_rows(
        bands_df, "header_position", "source_column", "band_id"
    ) == [
        (5, names[0], 1),
        (6, names[1], 2),
    ]
    assert collect_sorted_rows(
        archive.csv_read_by_header(spark, input_dir), "filled_band_cells"
    ) == [(2,)]
    assert archive.band_header_drift(spark, input_dir).count() == 103
    assert collect_sorted_rows(
        archive.archive_backfill(spark, input_dir), "patient_count"
    ) == [(3,), (4,)]


def test_parses_week_bands_from_every_header_line(spark, tmp_path):
    header = "\ufeffGt 017 To 18 Weeks x,gt 1 Weeks,Gt Flag,,Gt 18 Weeks,Gt 104 Weeks,Gt 1 Year"
    input_dir = write_tables(
        tmp_path, archive_files=[("any.csv", header), ("none.csv", None)]
    )
    assert collect_sorted_rows(
        archive.week_bands_from_headers(spark, input_dir).drop("file_name")
    ) == [
        (1, "Gt 017 To 18 Weeks x", "17 to 18 weeks", 17, 18, False, 18),
        (5, "Gt 18 Weeks", "18 plus weeks", 18, None, True, None),
        (6, "Gt 104 Weeks", "104 plus weeks", 104, None, True, 105),
        (7, "Gt 1 Year", None, None, None, None, None),
    ]
