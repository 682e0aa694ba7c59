"""Tests for pre-load checks, with hand-computed expectations and synthetic data errors."""

import pytest

from tests.building import (
    APR,
    HEADERS,
    JUN,
    MAR,
    MAY,
    make_csv_lines,
    make_extract_row,
    make_fact,
    get_file_mtimes,
    make_locality,
    provider,
    write_file,
    write_tables,
)
from tests.comparing import collect_sorted_rows
from waitmart.plans import deliveries
from waitmart.plans.raw_checks import check_raw_folder
from waitmart.plans.regions import region_reload_impact
from waitmart.sources.landing import read_landed
from waitmart.sources.schemas import EXTRACT_HEADERS
from waitmart.sources.store import TableStore

APRIL_FILE = "2026-04-full-extract.csv"
MAY_FILE = "2026-05-full-extract.csv"
TOTAL_ROW_FIELDS = {"treatment_function_code": "C_999"}
NULL_COMMISSIONER_FIELDS = {"commissioner_org_code": None}


@pytest.fixture
def landed(tmp_path):
    def write_landed_tables(*rows: dict, **tables: list) -> str:
        tables.setdefault("fact_waits", [make_fact(APR, "P1", 0, 40)])
        return write_tables(tmp_path / "landed", extract_rows=list(rows), **tables)

    return write_landed_tables


def test_inventory_takes_period_from_first_row_of_each_file(spark, landed):
    source = landed(
        make_extract_row(APR, "P1", {}, row_id=9, period_text="may-2026"),
        make_extract_row(APR, "P1", {}, **TOTAL_ROW_FIELDS),
        make_extract_row(APR, "P1", {}, period_text="RTT-MAY-2026"),
        make_extract_row(MAY, "P1", {}, period_text=None),
        make_extract_row(MAY, "P1", {}),
        make_extract_row(JUN, "P1", {}, file_name="X-FULL-EXTRACT.CSV"),
    )
    assert collect_sorted_rows(deliveries.extract_file_inventory(spark, source)) == [
        (APRIL_FILE, True, APR, 3, 2, 0, True),
        (MAY_FILE, True, None, 2, 1, 1, False),
        ("X-FULL-EXTRACT.CSV", False, JUN, 1, 1, 0, False),
    ]


def test_key_conflicts_compare_counts_per_band(spark, landed):
    source = landed(
        make_extract_row(
            MAY, "SAME", {0: 5, 1: "00", 104: "2.5"}, **NULL_COMMISSIONER_FIELDS
        ),
        make_extract_row(
            MAY,
            "SAME",
            {0: " 05.0"},
            file_name="b-full-extract.csv",
            **NULL_COMMISSIONER_FIELDS,
        ),
        make_extract_row(MAY, "MOVED", {0: 5}),
        make_extract_row(MAY, "MOVED", {1: 5}),
        make_extract_row(MAY, "TENFOLD", {104: 1}),
        make_extract_row(MAY, "TENFOLD", {104: 10}),
        make_extract_row(MAY, "ONCE", {}),
        make_extract_row(MAY, "ONCE", {}, file_name="draft.csv"),
        make_extract_row(JUN, "ONCE", {}),
        *[make_extract_row(MAY, "ONCE", {}, **TOTAL_ROW_FIELDS)] * 2,
    )
    conflicts = deliveries.extract_key_conflicts(spark, source)
    assert collect_sorted_rows(
        conflicts.drop("period_date", "treatment_function_code", "rtt_part_type")
    ) == [
        ("MOVED", "C1", 2, 1, 3, True),
        ("SAME", None, 2, 2, 1, False),
        ("TENFOLD", "C1", 2, 1, 5, True),
    ]


def test_total_row_removal_halves_patient_count_of_valid_file(spark, landed):
    source = landed(
        make_extract_row(APR, "P1", {0: 1, 104: "2.0", 5: "-1"}),
        make_extract_row(APR, "P1", {1: 3}, treatment_function_code=None),
        make_extract_row(APR, "P1", {0: 1, 1: 3, 104: 2}, **TOTAL_ROW_FIELDS),
        make_extract_row(MAY, "P1", {7: 4}, **TOTAL_ROW_FIELDS),
    )
    assert collect_sorted_rows(deliveries.total_row_removal(spark, source)) == [
        (APRIL_FILE, 3, 1, 12, 6, 2.0),
        (MAY_FILE, 1, 1, 4, 0, None),
    ]


def test_total_rows_must_reconcile_in_every_band(spark, landed):
    source = landed(
        *[make_extract_row(MAY, "SOUND", {40: 2}, **NULL_COMMISSIONER_FIELDS)] * 2,
        make_extract_row(
            MAY, "SOUND", {40: 4}, **NULL_COMMISSIONER_FIELDS, **TOTAL_ROW_FIELDS
        ),
        make_extract_row(MAY, "SWAPPED", {0: 1, 99: 2}),
        make_extract_row(MAY, "SWAPPED", {0: 2, 99: 1}, **TOTAL_ROW_FIELDS),
        make_extract_row(MAY, "BARE", {}),
        make_extract_row(MAY, "ALONE", {3: 6}, **TOTAL_ROW_FIELDS),
    )
    issues = deliveries.total_row_reconciliation(spark, source)
    assert collect_sorted_rows(
        issues.drop("file_name", "commissioner_org_code", "rtt_part_type")
    ) == [
        ("ALONE", "no_detail", 6, 0, 1),
        ("BARE", "no_total", 0, 0, 0),
        ("SWAPPED", "mismatch", 3, 3, 2),
    ]


def test_attribute_drift_uses_first_row_of_latest_month(spark, landed):
    source = landed(
        make_extract_row(APR, "P1", {}, provider_org_name="Long ago"),
        make_extract_row(MAY, "P1", {}, provider_org_name=None),
        make_extract_row(
            MAY, "P1", {}, provider_org_name="Renamed", provider_parent_name=None
        ),
        make_extract_row(MAY, "P1", {}, provider_org_name="Further down"),
        make_extract_row(
            JUN, "P1", {}, provider_org_name="In a total", **TOTAL_ROW_FIELDS
        ),
        make_extract_row(
            MAY, "P2", {}, provider_parent_org_code=None, provider_parent_name=None
        ),
        make_extract_row(MAY, "NEW", {}),
        dim_providers=[provider("P1"), provider("P2", None)],
    )
    assert collect_sorted_rows(deliveries.provider_attribute_drift(spark, source)) == [
        ("P1", "name", MAY, "Hospital P1", "Renamed"),
        ("P1", "parent_name", MAY, "Board B1", None),
    ]


def test_region_reload_impact_reports_reassignments_and_ignores_renames(spark, landed):
    source = landed(
        dim_providers=[provider(f"P{n}", f"B{n}") for n in range(1, 5)]
        + [provider("P5", None)],
        dim_icb_region_map=[(f"B{n}", "Board", "R1") for n in range(1, 4)],
        region_lookup=[
            make_locality("B1", "R9", icb_name=None),
            make_locality("B1", "R1", region_name="Renamed"),
            make_locality("B2", "R2"),
            make_locality("B2", "R1"),
            make_locality("B4", "R2"),
        ],
        fact_waits=[
            make_fact(APR, "P2", 1, 5),
            make_fact(APR, "P2", 900, 2),
            make_fact(MAR, "P3", 1, 9),
        ],
    )
    assert collect_sorted_rows(region_reload_impact(spark, source)) == [
        ("P2", "B2", "R1", "R2", "moved", 7),
        ("P3", "B3", "R1", None, "lost", 0),
        ("P4", "B4", None, "R2", "gained", 0),
    ]


def test_latest_redelivery_diff_sums_duplicate_keys_on_both_sides(spark, landed):
    revised_file_fields = {"file_name": "revised-full-extract.csv"}
    source = landed(
        make_extract_row(APR, "P1", {0: 999}),
        *[
            make_extract_row(
                APR,
                "P1",
                {0: 2, 1: 1},
                **NULL_COMMISSIONER_FIELDS,
                **revised_file_fields,
            )
        ]
        * 2,
        make_extract_row(APR, "P1", {0: 50}, **TOTAL_ROW_FIELDS, **revised_file_fields),
        make_extract_row(MAR, "P1", {0: 60}, **revised_file_fields),
        make_extract_row(MAY, "P1", {0: 70}),
        fact_waits=[
            make_fact(APR, "P1", 0, 1, commissioner_code=None),
            make_fact(APR, "P1", 0, 3, commissioner_code=None),
            make_fact(APR, "P2", 20, 6),
            make_fact(APR, "P2", 900, 6),
            make_fact(MAR, "P1", 0, 8),
        ],
    )
    assert collect_sorted_rows(deliveries.redelivered_month_diff(spark, source)) == [
        (APR, "P1", None, "S1", "Incomplete", 2, 0, 2),
        (APR, "P2", "C1", "S1", "Incomplete", 21, 6, 0),
    ]


def test_rejection_summary_covers_only_files_in_next_load(spark, landed):
    source = landed(
        make_extract_row(MAY, "P1", {0: 1}),
        make_extract_row(MAY, "P1", {0: 2, 9: 3}),
        make_extract_row(MAY, "P1", {}),
        *[make_extract_row(MAY, "P1", {0: 4}, **NULL_COMMISSIONER_FIELDS)] * 2,
        make_extract_row(MAY, None, {0: 8}, **TOTAL_ROW_FIELDS),
        make_extract_row(MAY, None, {5: 6}),
        make_extract_row(JUN, "P1", {0: 7}, file_name=MAY_FILE),
        make_extract_row(APR, None, {0: 9}),
    )
    assert collect_sorted_rows(deliveries.load_rejection_summary(spark, source)) == [
        (MAY_FILE, MAY, "missing_field", 1, 6),
        (MAY_FILE, MAY, "not_of_month", 1, 7),
        (MAY_FILE, MAY, "repeated_key", 2, 5),
    ]


def test_checks_match_for_raw_files_and_landed_rows(
    spark, landed, tmp_path, configured
):
    configured(
        {
            "spark.sql.files.maxPartitionBytes": "6000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    may_rows = [
        make_extract_row(
            MAY,
            f"N{n // 9}",
            {0: n, 1: "2.5" if n % 7 else 0},
            rtt_part_type="x" * (n % 2 * 30 + 1),
        )
        for n in range(90)
    ]
    april_rows = [
        make_extract_row(APR, "P1", {0: 1}, provider_org_name=None),
        may_rows[0] | {"file_name": APRIL_FILE},
    ]
    landed_dir = landed(*april_rows, *may_rows)
    raw = tmp_path / "raw"
    write_file(
        raw / APRIL_FILE, make_csv_lines(april_rows, dict(reversed(HEADERS.items())))
    )
    write_file(raw / MAY_FILE / "9.csv", make_csv_lines(may_rows[:50]))
    write_file(raw / MAY_FILE / "10.csv", make_csv_lines(may_rows[50:]))

    def run_checks(source) -> list[list[tuple]]:
        return [
            collect_sorted_rows(df.drop("row_id", "first_row_id"))
            for df in (
                deliveries.extract_file_inventory(spark, source, landed_dir),
                deliveries.extract_row_validation(spark, source),
                deliveries.extract_key_conflicts(spark, source),
                deliveries.load_rejection_summary(spark, source, landed_dir),
            )
        ]

    raw_results = run_checks(str(raw))
    assert all(raw_results) and raw_results == run_checks(landed_dir)
    with pytest.raises(FileNotFoundError, match="neither"):
        deliveries.extract_key_conflicts(spark, str(tmp_path))


def test_check_raw_folder_lands_rows_and_reports_issues_per_file(
    spark, landed, tmp_path
):
    warehouse = landed()
    raw = tmp_path / "raw"
    output = tmp_path / "out"
    header, *lines = make_csv_lines(
        [
            make_extract_row(MAY, "P1", {0: 1, 1: "1,204", 2: "NA"}),
            make_extract_row(MAY, "P1", {0: 2}),
            make_extract_row(MAY, "ELEVEN_LONG", {}, **TOTAL_ROW_FIELDS),
            make_extract_row(JUN, "P2", {}),
        ]
    )
    write_file(raw / "_may-full-extract.csv", [header, "RTT-June-2026,cut", "", *lines])
    legacy_headers = EXTRACT_HEADERS | {
        "gt_00_to_01_weeks": "Gt 52 Weeks",
        "gt_01_to_02_weeks": "Gt 52 Weeks",
    }
    write_file(
        raw / "old-full-extract.csv",
        make_csv_lines([make_extract_row(APR, "P1", {0: "*", 1: "*"})], legacy_headers),
    )
    (raw / "binary-full-extract.csv").write_bytes(b'\xff\xfe\x00,"\n\x80\n')
    (raw / "empty-full-extract.csv").touch()
    (raw / "notes.txt").touch()

    mtimes_before = get_file_mtimes(warehouse)
    for _ in range(2):
        assert collect_sorted_rows(check_raw_folder(spark, raw, warehouse, output)) == [
            ("_may-full-extract.csv", MAY, False, 4, 1, 0, 1, 1, 2),
            ("binary-full-extract.csv", None, False, 0, 1, 0, 0, 0, 0),
            ("empty-full-extract.csv", None, False, 0, 0, 0, 0, 0, 0),
            ("old-full-extract.csv", APR, True, 1, 0, 1, 1, 0, 0),
        ]
    assert get_file_mtimes(warehouse) == mtimes_before
    store = TableStore(spark, output)
    assert (
        store.read("extract_rows").dtypes
        == read_landed(spark, warehouse, "extract_rows").dtypes
    )
    assert collect_sorted_rows(store.read("passed_over_files")) == [("notes.txt",)]
    assert ("RTT-June-2026,cut",) in collect_sorted_rows(
        store.read("malformed_lines"), "line_text"
    )
    assert collect_sorted_rows(store.read("unknown_band_headers")) == [
        ("old-full-extract.csv", "Gt 52 Weeks")
    ]
    assert collect_sorted_rows(store.read("rejections"), "reason") == [
        ("not_of_month",),
        ("repeated_key",),
    ]
    assert collect_sorted_rows(
        store.read("key_conflicts"), "provider_org_code", "counts_differ"
    ) == [("P1", True)]
    assert store.read("total_row_issues").count() == 4
