"""Tests for loading CSV extracts. All data errors in the files are synthetic."""

import csv

import pytest
from pyspark.sql.functions import col

from tests.building import (
    APR,
    FEB,
    HEADERS,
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
from waitmart.plans import loading
from waitmart.plans.quality import check_month_volume
from waitmart.plans.reports import national_breach_rate
from waitmart.sources.extracts import CsvExtracts
from waitmart.sources.landing import CsvDialect, read_landed
from waitmart.sources.schemas import EXTRACT_HEADERS, STAR_TABLES
from waitmart.sources.warehouse import Warehouse

FACT_COLUMNS = ("period_date", "provider_code", "band_id", "patient_count")
STORED_FACTS = [(MAR, "P1", 1, 30), (APR, "P1", 1, 40)]


@pytest.fixture
def warehouse(tmp_path) -> str:
    facts = [make_fact(MAR, "P1", 0, 30), make_fact(APR, "P1", 0, 40)]
    return write_tables(tmp_path / "warehouse", fact_waits=facts)


@pytest.fixture
def raw(tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    return folder


def stored(spark, warehouse: str, table: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(Warehouse(spark, warehouse).read(table), *columns)


class FailingFactWriter(Warehouse):
    """Simulate a partial write by raising after storing only the first band's facts."""

    def store_facts(self, facts, months):
        super().store_facts(facts.filter(col("band_id") == 1), months)
        raise ConnectionError("stopped")


def test_reports_status_per_file_and_loads_only_new_months(spark, raw, warehouse):
    files = {
        "a-full-extract.csv": [make_extract_row(APR, "P1", {0: 1})],
        "b [1] 100%-full-extract.csv": [
            make_extract_row(MAY, "P1", {0: 2, 1: 0, 104: "3.0"})
        ],
        "c-full-extract.csv": [make_extract_row(MAY, "P1", {0: 4})],
        "d-full-extract.csv": [
            make_extract_row(JUN, "P1", {0: 5}, period_text="?"),
            make_extract_row(JUN, "P1", {0: 6}),
        ],
        "e-full-extract.csv": [],
        "f-provisional.csv": [make_extract_row(JUN, "P1", {0: 7})],
    }
    for name, rows in files.items():
        write_file(raw / name, make_csv_lines(rows))
    (raw / "g-full-extract.csv").touch()

    report = loading.load_folder(spark, raw, warehouse)
    assert collect_sorted_rows(
        report, "file_name", "period_date", "status", "fact_rows"
    ) == [
        ("a-full-extract.csv", APR, "skipped", 0),
        ("b [1] 100%-full-extract.csv", MAY, "loaded", 2),
        ("c-full-extract.csv", MAY, "repeated", 0),
        ("d-full-extract.csv", None, "unreadable", 0),
        ("e-full-extract.csv", None, "unreadable", 0),
        ("g-full-extract.csv", None, "unreadable", 0),
    ]
    assert stored(spark, warehouse, "fact_waits", *FACT_COLUMNS) == [
        *STORED_FACTS,
        (MAY, "P1", 1, 2),
        (MAY, "P1", 105, 3),
    ]
    assert stored(spark, warehouse, "load_log", "period_date", "fact_rows") == [
        (MAY, 2)
    ]

    mtimes_before = get_file_mtimes(warehouse)
    assert (
        loading.load_folder(spark, raw, warehouse).filter("status = 'loaded'").isEmpty()
    )
    assert get_file_mtimes(warehouse) == mtimes_before


@pytest.mark.parametrize(
    "faulty",
    [
        make_csv_lines([make_extract_row(MAY, "P1", {0: 0})]),
        make_csv_lines(
            [make_extract_row(MAY, "P1", {0: 5})],
            HEADERS | {"rtt_part_type": "RTT Prat Type"},
        ),
    ],
    ids=["no patients", "misspelt header"],
)
def test_file_with_no_facts_is_reloaded_after_correction(spark, raw, warehouse, faulty):
    def run_load() -> list[tuple]:
        return collect_sorted_rows(
            loading.load_folder(spark, raw, warehouse), "status", "fact_rows"
        )

    write_file(raw / "may-full-extract.csv", faulty)
    assert run_load() == [("loaded", 0)]
    assert collect_sorted_rows(
        national_breach_rate(spark, warehouse), "total_patients"
    ) == [(40,)]

    write_file(
        raw / "may-full-extract.csv",
        make_csv_lines([make_extract_row(MAY, "P1", {0: 5})]),
    )
    assert (run_load(), run_load()) == ([("loaded", 1)], [("skipped", 0)])
    assert stored(spark, warehouse, "fact_waits", *FACT_COLUMNS) == [
        *STORED_FACTS,
        (MAY, "P1", 1, 5),
    ]
    assert stored(spark, warehouse, "rejected_rows") == []


def test_loads_paths_that_spark_treats_as_hidden(spark, raw, warehouse):
    write_file(
        raw / "_may-full-extract.csv",
        make_csv_lines([make_extract_row(MAY, "P1", {0: 5})]),
    )
    write_file(
        raw / ".jun-full-extract.csv" / "1.csv",
        make_csv_lines([make_extract_row(JUN, "P1", {0: 6})]),
    )
    assert collect_sorted_rows(
        loading.load_folder(spark, raw, warehouse), "file_name", "fact_rows"
    ) == [
        (".jun-full-extract.csv", 1),
        ("_may-full-extract.csv", 1),
    ]


def test_load_log_counts_unparseable_cells_in_accepted_rows(spark, raw, warehouse):
    row = make_extract_row(MAY, "P1", {0: "1,204", 1: "2.5", 2: "NA", 3: 4, 4: "2.5"})
    write_file(raw / "may-full-extract.csv", make_csv_lines([row, row]))
    loading.load_folder(spark, raw, warehouse)
    count_columns = ("fact_rows", "rejected_rows", "bad_cells")
    assert stored(spark, warehouse, "load_log", *count_columns) == [(1, 1, 3)]


@pytest.mark.parametrize("tallied_months", [0, 12])
def test_invalid_and_total_rows_are_counted_per_source_file(
    spark, raw, warehouse, monkeypatch, tallied_months
):
    monkeypatch.setattr("waitmart.sources.warehouse.TALLIED_MONTHS", tallied_months)
    # Synthetic rows with data quality issues.
    write_file(
        raw / "a-full-extract.csv",
        make_csv_lines(
            [
                *[make_extract_row(MAY, "P1", {0: 2, 1: "x", 2: 3})] * 2,
                *[make_extract_row(MAY, "P1", {0: 10}, commissioner_org_code=None)] * 2,
                make_extract_row(MAY, None, {0: "x"}),
                make_extract_row(MAY, "P1", {0: "x"}, treatment_function_code="C_999"),
            ]
        ),
    )
    write_file(
        raw / "b-full-extract.csv", make_csv_lines([make_extract_row(JUN, "P1", {})])
    )
    loading.load_folder(spark, raw, warehouse)

    log_columns = (
        "period_date",
        "rows_read",
        "total_rows",
        "rejected_rows",
        "fact_rows",
        "bad_cells",
    )
    store = Warehouse(spark, warehouse)
    assert collect_sorted_rows(store.read("load_log"), *log_columns) == [
        (MAY, 6, 1, 2, 4, 1),
        (JUN, 1, 0, 0, 0, 0),
    ]
    assert [store.recorded_months().get(month) for month in (MAY, JUN)] == [
        (4, 25),
        None,
    ]
    assert [(store.notes["last_fact_id"],)] == collect_sorted_rows(
        store.read("fact_waits"), "fact_id"
    )[-1:]


def test_reports_row_counts_for_file_with_only_total_rows(spark, raw, tmp_path):
    total_rows = [
        make_extract_row(MAY, "P1", {0: 1}, treatment_function_code="C_999")
    ] * 2
    write_file(
        raw / "may-full-extract.csv", make_csv_lines(total_rows, EXTRACT_HEADERS)
    )
    report = loading.load_folder(spark, raw, tmp_path / "new")
    counts = collect_sorted_rows(
        report, "rows_read", "total_rows", "rejected_rows", "fact_rows"
    )
    assert counts == [(2, 2, 0, 0)]


def test_externally_appended_facts_are_visible_to_reports_and_loads(
    spark, raw, warehouse
):
    write_file(
        raw / "may-full-extract.csv",
        make_csv_lines([make_extract_row(MAY, "P1", {0: 5})]),
    )
    loading.load_folder(spark, raw, warehouse)
    late_facts = [
        make_fact(month, "P2", 0, 7, fact_id=2**40 + month.month)
        for month in (APR, MAY, JUN)
    ]
    append_rows(warehouse, "fact_waits", late_facts)

    assert collect_sorted_rows(
        check_month_volume(spark, warehouse), "period_date", "total_patients"
    ) == [
        (MAR, 30),
        (APR, 47),
        (MAY, 12),
        (JUN, 7),
    ]
    assert collect_sorted_rows(
        national_breach_rate(spark, warehouse), "total_patients"
    ) == [(7,)]
    write_file(
        raw / "jun-full-extract.csv",
        make_csv_lines([make_extract_row(JUN, "P1", {0: 1})]),
    )
    write_file(
        raw / "feb-full-extract.csv",
        make_csv_lines([make_extract_row(FEB, "P1", {0: 1})]),
    )
    assert collect_sorted_rows(
        loading.load_folder(spark, raw, warehouse), "period_date", "status"
    ) == [
        (FEB, "loaded"),
        (MAY, "skipped"),
        (JUN, "skipped"),
    ]
    assert Warehouse(spark, warehouse).recorded_months()[MAY] == (2, 12)
    assert (
        stored(spark, warehouse, "fact_waits", "fact_id", "period_date")[-1][1] == FEB
    )


def test_redelivery_with_single_changed_cell_is_stored(spark, warehouse, tmp_path):
    for patient_count in (7, 9):
        rows = [make_extract_row(APR, "P1", {0: patient_count})]
        source = write_tables(tmp_path / f"delivery-{patient_count}", extract_rows=rows)
        report = loading.redelivered_month_replace(spark, source, warehouse)
        assert collect_sorted_rows(report.filter("replaced"), "patients_after") == [
            (patient_count,)
        ]
        assert stored(spark, warehouse, "fact_waits", *FACT_COLUMNS)[1:] == [
            (APR, "P1", 1, patient_count)
        ]


def test_loading_empty_folder_is_noop(spark, raw, warehouse):
    mtimes_before = get_file_mtimes(warehouse)
    assert loading.load_folder(spark, raw, warehouse).isEmpty()
    assert get_file_mtimes(warehouse) == mtimes_before


def test_rejected_rows_are_quarantined_with_reason(spark, raw, warehouse):
    lines = make_csv_lines(
        [
            make_extract_row(MAY, "P1", {0: 1}, provider_org_name=None),
            make_extract_row(MAY, "P1", {0: 2}),
            make_extract_row(MAY, "P1", {0: 3}),
            make_extract_row(JUN, "P2", {0: 4}),
            make_extract_row(MAY, "P1", {0: 5}, treatment_function_code="NULL"),
            make_extract_row(JUN, "P1", {0: 6}, treatment_function_code="C_999"),
            make_extract_row(MAY, "P1", {0: 7}, commissioner_org_code=None),
            make_extract_row(MAY, "P1", {0: 8}, commissioner_org_code=None),
        ]
    )
    write_file(
        raw / "may-full-extract.csv", [*lines, "", "RTT-May-2026,cut", lines[2] + ",9"]
    )

    report = loading.load_folder(spark, raw, warehouse)
    count_columns = ("rows_read", "total_rows", "rejected_rows", "fact_rows")
    assert collect_sorted_rows(report, *count_columns) == [(10, 1, 6, 3)]
    first_cell = col("cells")["0 to 1 weeks"]
    assert stored(
        spark, warehouse, "rejected_rows", "reason", first_cell, "malformed_line"
    ) == [
        ("malformed_line", None, "RTT-May-2026,cut"),
        ("malformed_line", "2", lines[2] + ",9"),
        ("missing_field", "1", None),
        ("missing_field", "5", None),
        ("not_of_month", "4", None),
        ("repeated_key", "3", None),
    ]
    assert stored(spark, warehouse, "fact_waits", "patient_count") == [
        (2,),
        (7,),
        (8,),
        (30,),
        (40,),
    ]


def test_each_file_is_parsed_with_its_own_header(spark, raw, warehouse):
    edge_case_fields = {
        "provider_org_name": ' St "Ann", é\\',
        "commissioner_org_code": "007",
        "remark": "a, b",
    }
    reordered_headers = dict(reversed(HEADERS.items())) | {
        "remark": "Remarks, `if` any.",
        "again": "Period",
    }
    write_file(
        raw / "may-full-extract.csv",
        make_csv_lines(
            [make_extract_row(MAY, "N1", {0: 1, 5: 2}, **edge_case_fields)],
            reordered_headers,
            csv.QUOTE_ALL,
        ),
    )
    alternate_headers = EXTRACT_HEADERS | {
        "gt_05_to_06_weeks": "Gt 5 To 6 Weeks SUM 1",
        "gt_00_to_01_weeks": "Gt 52 Weeks",
        "gt_01_to_02_weeks": "Gt 1 Year",
        "remark": "Remarks, `if` any.",
    }
    june_lines = make_csv_lines(
        [make_extract_row(JUN, "N1", {0: 3, 1: 4, 5: 5})], alternate_headers
    )
    write_file(raw / "next-full-extract.csv", june_lines, "utf-8")

    loading.load_folder(spark, raw, warehouse)
    assert stored(spark, warehouse, "fact_waits", *FACT_COLUMNS)[2:] == [
        (MAY, "N1", 1, 1),
        (MAY, "N1", 6, 2),
        (JUN, "N1", 6, 5),
    ]
    assert stored(
        spark, warehouse, "unmatched_cells", "band_label", "patient_count"
    ) == [
        ("52 plus weeks", 3),
        ("Gt 1 Year", 4),
    ]
    assert ("N1", edge_case_fields["provider_org_name"]) in stored(
        spark, warehouse, "dim_providers", "provider_code", "provider_name"
    )
    assert ("007", None) in stored(
        spark,
        warehouse,
        "dim_commissioners",
        "commissioner_code",
        "commissioner_parent_code",
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize(
    ("multi_line", "name"), [(True, "two\nlines"), (False, "one, line")]
)
def test_parses_quoted_fields_and_headers_after_byte_order_mark(
    spark, raw, warehouse, quoting, multi_line, name
):
    rows = [make_extract_row(MAY, "N1", {0: 1}, provider_org_name=name)]
    write_file(raw / "may-full-extract.csv", make_csv_lines(rows, quoting=quoting))
    loading.load_folder(spark, raw, warehouse, CsvDialect(multi_line=multi_line))
    assert (name,) in stored(spark, warehouse, "dim_providers", "provider_name")


@pytest.mark.parametrize("months_per_step", [1, 12])
def test_new_dimension_members_use_first_row_and_existing_members_are_unchanged(
    spark, raw, warehouse, months_per_step
):
    write_file(
        raw / "1-full-extract.csv",
        make_csv_lines(
            [
                make_extract_row(
                    JUN,
                    "N1",
                    {0: 1},
                    provider_parent_org_code=None,
                    commissioner_org_code="C9",
                    commissioner_org_name=None,
                ),
                make_extract_row(
                    JUN,
                    "N1",
                    {0: 1},
                    provider_org_name="Later",
                    treatment_function_code="S9",
                ),
                make_extract_row(
                    JUN,
                    "P1",
                    {0: 1},
                    provider_org_name="Renamed",
                    commissioner_org_code="C9",
                ),
                make_extract_row(MAY, "REJECTED", {0: 1}),
            ]
        ),
    )
    write_file(
        raw / "2-full-extract.csv",
        make_csv_lines(
            [
                make_extract_row(MAY, "N1", {0: 1}, provider_org_name="Earlier month"),
                make_extract_row(MAY, "N2", {}),
            ]
        ),
    )

    extracts = CsvExtracts(spark, raw)
    report = loading.load_new_months(
        Warehouse(spark, warehouse), extracts, months_per_step
    )
    count_columns = ("new_providers", "new_commissioners", "new_treatment_functions")
    assert collect_sorted_rows(report, "period_date", *count_columns) == [
        (MAY, 1, 0, 0),
        (JUN, 1, 1, 1),
    ]
    columns = ("provider_name", "provider_parent_code", col("created_at").isNotNull())
    assert stored(spark, warehouse, "dim_providers", *columns)[:3] == [
        ("Hospital N1", None, True),
        ("Hospital N2", "B1", True),
        ("Hospital P1", "B1", False),
    ]
    commissioners = dict(
        stored(
            spark,
            warehouse,
            "dim_commissioners",
            "commissioner_code",
            "commissioner_name",
        )
    )
    assert commissioners["C9"] == "UNKNOWN OR UNSPECIFIED COMMISSIONER"


@pytest.mark.parametrize("parts", [1, 12])
def test_row_order_is_preserved_across_splits_and_part_files(
    spark, raw, warehouse, configured, parts
):
    configured(
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rows = [make_extract_row(MAY, f"N{n // 75}", {0: n + 1}) for n in range(600)]
    if parts == 1:
        write_file(raw / "may-full-extract.csv", make_csv_lines(rows))
    else:
        for part in range(parts):
            lines = make_csv_lines(rows[50 * part : 50 * (part + 1)])
            write_file(raw / "may-full-extract.csv" / f"part-{part}.csv", lines)

    loading.load_folder(spark, raw, warehouse)
    assert stored(spark, warehouse, "fact_waits", *FACT_COLUMNS)[2:] == [
        (MAY, f"N{n}", 1, 75 * n + 1) for n in range(8)
    ]


@pytest.mark.parametrize("extra_header", ["", "_metadata", "malformed_line", " Année "])
def test_tolerates_extra_columns_and_crlf_line_endings(spark, raw, extra_header):
    lines = make_csv_lines(
        [make_extract_row(MAY, "P1", {104: 2})], {"extra": extra_header} | HEADERS
    )
    write_file(raw / "may-full-extract.csv", [f"{line}\r" for line in lines])
    extracts = CsvExtracts(spark, raw)
    extract_df = extracts.rows(extracts.files())
    assert collect_sorted_rows(extract_df, col("cells")[104], "malformed_line") == [
        ("2", None)
    ]


def test_file_name_partition_directory_loads_as_extract(spark, raw, warehouse):
    lines = make_csv_lines([make_extract_row(MAY, "P1", {0: 1})])
    write_file(raw / "file_name=5%2F26-full-extract.csv" / "part-0.csv", lines[:1])
    write_file(raw / "file_name=5%2F26-full-extract.csv" / "part-1.csv", lines)
    report = loading.load_folder(spark, raw, warehouse)
    assert collect_sorted_rows(report, "file_name", "fact_rows") == [
        ("5/26-full-extract.csv", 1)
    ]


def test_load_fails_on_part_files_with_mismatched_headers(spark, raw, warehouse):
    rows = [make_extract_row(MAY, "P1", {0: 1})]
    write_file(raw / "may-full-extract.csv" / "part-1.csv", make_csv_lines(rows))
    reordered_lines = make_csv_lines(rows, dict(reversed(HEADERS.items())))
    write_file(raw / "may-full-extract.csv" / "part-2.csv", reordered_lines)
    with pytest.raises(Exception, match="part-2.csv"):
        loading.load_folder(spark, raw, warehouse)
    assert stored(spark, warehouse, "fact_waits", *FACT_COLUMNS) == STORED_FACTS


def test_partially_written_month_is_not_visible_and_retry_completes_it(
    spark, raw, warehouse
):
    write_file(
        raw / "may-full-extract.csv",
        make_csv_lines([make_extract_row(MAY, "N1", {0: 1, 1: 2})]),
    )
    with pytest.raises(ConnectionError):
        loading.load_new_months(
            FailingFactWriter(spark, warehouse), CsvExtracts(spark, raw)
        )
    tables_with_orphan_dirs = {
        path.split("/")[-2] for path in Warehouse(spark, warehouse).unused_folders()
    }
    assert {"dim_providers", "fact_waits"} <= tables_with_orphan_dirs
    assert stored(spark, warehouse, "fact_waits", *FACT_COLUMNS) == STORED_FACTS

    report = loading.load_folder(spark, raw, warehouse)
    assert collect_sorted_rows(report, "status", "new_providers") == [("loaded", 1)]
    assert stored(spark, warehouse, "fact_waits", *FACT_COLUMNS) == [
        *STORED_FACTS,
        (MAY, "N1", 1, 1),
        (MAY, "N1", 2, 2),
    ]
    assert stored(spark, warehouse, "dim_providers", "provider_code") == [
        ("N1",),
        ("P1",),
        ("P2",),
        ("P3",),
    ]


def test_latest_redelivery_replaces_its_month(spark, raw, warehouse):
    write_file(
        raw / "apr-1-full-extract.csv",
        make_csv_lines([make_extract_row(APR, "P1", {0: 1})]),
    )
    write_file(
        raw / "apr-2-full-extract.csv",
        make_csv_lines([make_extract_row(APR, "N1", {0: 2, 1: 3})] * 2),
    )
    write_file(
        raw / "may-full-extract.csv",
        make_csv_lines([make_extract_row(MAY, "P1", {0: 4})]),
    )

    def replace_months(warehouse_cls=Warehouse):
        return loading.replace_redelivered_months(
            warehouse_cls(spark, warehouse), CsvExtracts(spark, raw)
        )

    with pytest.raises(ConnectionError):
        replace_months(FailingFactWriter)
    assert stored(spark, warehouse, "fact_waits", *FACT_COLUMNS) == STORED_FACTS

    assert collect_sorted_rows(replace_months()) == [
        (MAR, False, 1, 1, 30, 30),
        (APR, True, 1, 2, 40, 5),
    ]
    assert stored(spark, warehouse, "fact_waits", *FACT_COLUMNS) == [
        STORED_FACTS[0],
        (APR, "N1", 1, 2),
        (APR, "N1", 2, 3),
    ]
    assert stored(spark, warehouse, "rejected_rows", "reason") == [("repeated_key",)]
    assert ("N1",) in stored(spark, warehouse, "dim_providers", "provider_code")

    facts_before = stored(spark, warehouse, "fact_waits", *FACT_COLUMNS)
    assert collect_sorted_rows(replace_months())[1] == (APR, True, 2, 2, 5, 5)
    assert stored(spark, warehouse, "fact_waits", *FACT_COLUMNS) == facts_before

    write_file(
        raw / "apr-2-full-extract.csv",
        make_csv_lines([make_extract_row(APR, "N1", {})]),
    )
    assert collect_sorted_rows(replace_months())[1] == (APR, True, 2, 0, 5, 0)
    assert stored(spark, warehouse, "fact_waits", *FACT_COLUMNS) == STORED_FACTS[:1]
    assert stored(spark, warehouse, "rejected_rows") == []


def test_initial_build_creates_all_tables_with_referential_integrity(
    spark, awkward, tmp_path
):
    loading.first_warehouse_build(spark, awkward, tmp_path)
    store = Warehouse(spark, tmp_path)
    for table, schema_ddl in STAR_TABLES.items():
        assert (
            ", ".join(" ".join(column) for column in store.read(table).dtypes)
            == schema_ddl
        )
    facts = store.read("fact_waits")
    for table in (
        "dim_providers",
        "dim_commissioners",
        "dim_treatment_functions",
        "dim_weeks_bands",
    ):
        dimension = store.read(table)
        join_key = dimension.columns[0]
        assert (
            facts.dropna(subset=join_key)
            .join(dimension, join_key, "left_anti")
            .isEmpty()
        )
    assert (
        facts.count()
        == facts.dropna(subset="created_at").select("fact_id").distinct().count()
    )
    bands = collect_sorted_rows(store.read("dim_weeks_bands"))
    assert bands[17:19] == [
        (18, "17 to 18 weeks", 17, 18, False),
        (19, "18 to 19 weeks", 18, 19, True),
    ]
    assert bands[-1] == (105, "104 plus weeks", 104, None, True)
    with pytest.raises(FileExistsError):
        loading.first_warehouse_build(spark, awkward, tmp_path)


@pytest.mark.parametrize("job", ["build", "load in steps"])
def test_new_warehouse_includes_bands_from_all_files(spark, raw, tmp_path, empty, job):
    single_band_headers = EXTRACT_HEADERS | {"gt_00_to_01_weeks": "Gt 00 To 01 Weeks"}
    for name, month, headers in [("1", MAY, single_band_headers), ("2", JUN, HEADERS)]:
        lines = make_csv_lines([make_extract_row(month, "P1", {0: 1, 104: 2})], headers)
        write_file(raw / f"{name}-full-extract.csv", lines)
    store = Warehouse(spark, tmp_path / "new")
    extracts = CsvExtracts(spark, raw)
    if job == "build":
        loading.build_warehouse(
            store, extracts, read_landed(spark, empty, "region_lookup")
        )
    else:
        loading.load_new_months(store, extracts, months_per_step=1)
    assert stored(spark, tmp_path / "new", "fact_waits", *FACT_COLUMNS) == [
        (MAY, "P1", 1, 1),
        (JUN, "P1", 1, 1),
        (JUN, "P1", 105, 2),
    ]
    assert "unmatched_cells" not in store.tables


def test_tolerates_text_after_closing_quote_in_header(spark, raw, warehouse):
    header, line = make_csv_lines([make_extract_row(MAY, "P1", {0: 5})])
    header = header.replace("Gt 00 To 01 Weeks", '"Gt 00 To 01 Weeks" SUM 1')
    write_file(raw / "may-full-extract.csv", [header, line])
    assert collect_sorted_rows(
        loading.load_folder(spark, raw, warehouse), "fact_rows"
    ) == [(1,)]


def test_initial_load_assigns_band_ids_in_header_order(spark, raw, tmp_path):
    headers = EXTRACT_HEADERS | {
        "gt_104_weeks": "Gt 18 Weeks",
        "gt_00_to_01_weeks": "Gt 0 To 18 Weeks",
    }
    write_file(
        raw / "may-full-extract.csv",
        make_csv_lines([make_extract_row(MAY, "P1", {0: 1, 104: 2})], headers),
    )
    loading.load_folder(spark, raw, tmp_path / "new")
    assert stored(spark, tmp_path / "new", "dim_weeks_bands") == [
        (1, "18 plus weeks", 18, None, True),
        (2, "0 to 18 weeks", 0, 18, False),
    ]
    assert stored(spark, tmp_path / "new", "fact_waits", *FACT_COLUMNS) == [
        (MAY, "P1", 1, 2),
        (MAY, "P1", 2, 1),
    ]


@pytest.mark.parametrize(
    ("insert_new", "table"),
    [
        (loading.providers_insert_new, "dim_providers"),
        (loading.commissioners_insert_new, "dim_commissioners"),
        (loading.treatment_functions_insert_new, "dim_treatment_functions"),
    ],
)
def test_inserting_new_dimension_members_is_idempotent(
    spark, tmp_path, insert_new, table
):
    row = make_extract_row(
        MAY, "NEW", {}, commissioner_org_code="NEW", treatment_function_code="NEW"
    )
    folder = write_tables(tmp_path, extract_rows=[row])
    initial_mtimes = get_file_mtimes(folder)
    assert insert_new(spark, folder).filter("is_new").count() == 1
    assert get_file_mtimes(folder) == initial_mtimes

    assert insert_new(spark, folder, folder).filter("is_new").count() == 1
    assert [row[0] for row in stored(spark, folder, table) if row[-1]] == ["NEW"]
    mtimes_after_insert = get_file_mtimes(folder)
    assert insert_new(spark, folder, folder).filter("is_new").isEmpty()
    assert get_file_mtimes(folder) == mtimes_after_insert
