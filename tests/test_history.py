"""Tests for the history jobs, with hand-computed expectations and synthetic data errors."""

import pytest

from tests.building import (
    APR,
    FEB,
    HEADERS,
    JAN,
    JUN,
    MAR,
    MAY,
    append_rows,
    make_csv_lines,
    make_extract_row,
    make_fact,
    get_file_mtimes,
    write_file,
    write_tables,
)
from tests.comparing import collect_sorted_rows
from waitmart.plans import history
from waitmart.plans.exploration import national_breach_trend
from waitmart.plans.quality import fact_constraint_enforcement
from waitmart.sources.schemas import EXTRACT_HEADERS
from waitmart.sources.store import TableStore
from waitmart.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(tmp_path) -> str:
    facts = [
        make_fact(APR, "P1", 3, 40),
        make_fact(APR, "P1", 60, 2),
        make_fact(APR, "P1", 104, 1),
    ]
    return write_tables(tmp_path / "warehouse", fact_waits=facts)


def test_backfill_publishes_dimensions_and_facts_atomically_and_idempotently(
    spark, tmp_path, warehouse, monkeypatch
):
    raw = tmp_path / "raw"
    unnamed_commissioner = {
        "commissioner_org_code": "C9",
        "commissioner_org_name": None,
    }
    write_file(
        raw / "a-full-extract.csv",
        [
            *make_csv_lines(
                [
                    make_extract_row(JAN, "NAMELESS", {0: 9}, provider_org_name="NA"),
                    make_extract_row(FEB, "OLD", {0: 1, 20: 3}, **unnamed_commissioner),
                    make_extract_row(APR, "STORED", {0: 8}),
                ]
            ),
            "cut",
        ],
    )
    write_file(
        raw / "b-full-extract.csv",
        make_csv_lines(
            [
                make_extract_row(FEB, "OLD", {0: 7}, **unnamed_commissioner),
                make_extract_row(
                    JAN,
                    "OLD",
                    {0: 5},
                    provider_org_name="Later",
                    treatment_function_code="S9",
                ),
            ]
        ),
    )
    coarse_headers = EXTRACT_HEADERS | {"gt_00_to_01_weeks": "Gt 52 Weeks"}
    write_file(
        raw / "c-full-extract.csv",
        make_csv_lines([make_extract_row(MAR, "P1", {0: 6})], coarse_headers),
    )

    def fail_publish(_store):
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "publish", fail_publish)
        history.archive_backfill_publish(spark, raw, warehouse)
    assert Warehouse(spark, warehouse).read("dim_providers").count() == 3

    assert collect_sorted_rows(
        history.archive_backfill_publish(spark, raw, warehouse)
    ) == [
        (JAN, 1, 5, 0, 0, 1),
        (FEB, 2, 4, 1, 1, 0),
        (APR, 3, 43, 0, 0, 0),
    ]
    facts_before = collect_sorted_rows(Warehouse(spark, warehouse).read("fact_waits"))
    history.archive_backfill_publish(spark, raw, warehouse)
    store = Warehouse(spark, warehouse)
    assert collect_sorted_rows(store.read("fact_waits")) == facts_before
    assert collect_sorted_rows(
        store.read("dim_providers").dropna(), "provider_name"
    ) == [("Hospital OLD",)]
    assert ("UNKNOWN OR UNSPECIFIED COMMISSIONER",) in collect_sorted_rows(
        store.read("dim_commissioners"), "commissioner_name"
    )
    assert collect_sorted_rows(
        store.read("unpublished_facts"), "reason", "patient_count"
    ) == [
        ("missing_name", 9),
        ("repeated_key", 7),
    ]
    assert collect_sorted_rows(store.read("refused_files")) == [
        ("c-full-extract.csv", ["Gt 52 Weeks"])
    ]
    assert collect_sorted_rows(store.read("set_aside_lines"), "line_text") == [("cut",)]
    assert fact_constraint_enforcement(spark, warehouse).isEmpty()
    assert collect_sorted_rows(
        national_breach_trend(spark, warehouse), "period_date"
    ) == [(JAN,), (FEB,), (APR,)]


def test_all_months_map_to_bands_common_to_included_files(spark, tmp_path, warehouse):
    def write_extract(name: str, month, *band_headers: str) -> None:
        headers = EXTRACT_HEADERS | dict(
            zip(list(HEADERS)[len(EXTRACT_HEADERS) :], band_headers)
        )
        row = make_extract_row(
            month, "OLD", {index: index + 1 for index in range(len(band_headers))}
        )
        write_file(
            tmp_path / "raw" / f"{name}-full-extract.csv",
            [*make_csv_lines([row], headers), "cut"],
        )

    write_extract(
        "a",
        JAN,
        "Gt 1 To 18 Weeks",
        "Gt 18 To 52 Weeks",
        "Gt 52 Weeks",
        "Gt 052 Weeks",
        "Gt 1 Year",
    )
    write_extract(
        "b",
        FEB,
        "Gt 18 To 26 Weeks",
        "Gt 26 To 52 Weeks",
        "Gt 52 To 200 Weeks",
        "Gt 99999999999 Weeks",
    )
    write_extract("stored", APR, "Gt 5 Weeks")
    mtimes_before = get_file_mtimes(warehouse)

    assert collect_sorted_rows(
        history.common_band_history(
            spark, tmp_path / "raw", warehouse, tmp_path / "out"
        )
    ) == [
        (JAN, "OLD", 0, 18, 1),
        (JAN, "OLD", 18, 52, 2),
        (JAN, "OLD", 52, None, 3),
        (FEB, "OLD", 18, 52, 3),
        (FEB, "OLD", 52, None, 7),
        (APR, "P1", 0, 18, 40),
        (APR, "P1", 52, None, 3),
    ]
    store = TableStore(spark, tmp_path / "out")
    assert {
        (None, "17 to 18 weeks", 0, 18),
        ("b-full-extract.csv", "26 to 52 weeks", 18, 52),
    } <= set(collect_sorted_rows(store.read("band_mapping")))
    assert collect_sorted_rows(
        store.read("unreadable_band_headers"), "source_column"
    ) == [("Gt 1 Year",)]
    assert store.read("set_aside_lines").count() == 3
    assert get_file_mtimes(warehouse) == mtimes_before


def test_provider_history_includes_late_arriving_month(spark, tmp_path):
    def make_provider_row(month, name: str, **overrides) -> dict:
        return make_extract_row(month, "P1", {}, provider_org_name=name, **overrides)

    def build_versions() -> list[tuple]:
        history_df = history.provider_history_build(spark, source, tmp_path / "out")
        return collect_sorted_rows(
            history_df.drop("provider_code", "provider_parent_name")
        )

    source = write_tables(
        tmp_path / "source",
        extract_rows=[
            make_provider_row(JAN, "Old"),
            make_provider_row(JAN, "Further down"),
            make_provider_row(APR, "Old"),
            make_provider_row(MAY, "Old", provider_parent_org_code=None),
            make_provider_row(MAR, "Draft", file_name="draft.csv"),
            make_provider_row(JUN, "Old", provider_parent_org_code=None),
            make_provider_row(MAR, None),
        ],
    )
    assert build_versions() == [(1, "Old", "B1", JAN, MAY), (2, "Old", None, MAY, None)]
    append_rows(source, "extract_rows", [make_provider_row(FEB, "Briefly", row_id=99)])
    assert build_versions() == [
        (1, "Old", "B1", JAN, FEB),
        (2, "Briefly", "B1", FEB, APR),
        (3, "Old", "B1", APR, MAY),
        (4, "Old", None, MAY, None),
    ]
