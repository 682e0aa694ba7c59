"""End-to-end tests of the region reload, monthly refresh and CLI using files on disk."""

import csv
from pathlib import Path

import pytest

from tests.building import (
    APR,
    FEB,
    MAR,
    MAY,
    append_rows,
    band,
    csv_line,
    make_csv_lines,
    make_extract_row,
    make_fact,
    make_locality,
    make_waiting_list,
    write_file,
    write_tables,
)
from tests.comparing import collect_sorted_rows
from waitmart.cli import main, discover_queries
from waitmart.plans.breakdowns import region_breach_trend
from waitmart.plans.quality import (
    check_duplicate_facts,
    check_month_volume,
    check_orphan_keys,
)
from waitmart.plans.refresh import refresh
from waitmart.plans.regions import reload_lookup_file
from waitmart.settings import Settings
from waitmart.sources.schemas import LOOKUP_COLUMNS
from waitmart.sources.store import TableStore
from waitmart.sources.warehouse import Warehouse

WEST = 'West, "Côte"'


def make_lookup_lines(rows: dict[int, dict]) -> list[str]:
    records = (
        [(row | {"object_id": n}).get(c) for c in LOOKUP_COLUMNS]
        for n, row in rows.items()
    )
    return [csv_line("ABCDEFGHIJ"), *map(csv_line, records)]


@pytest.fixture
def settings_file(tmp_path) -> str:
    write_file(
        tmp_path / "raw" / "may-full-extract.csv",
        make_csv_lines(
            [
                make_extract_row(MAY, "P1", {0: 75, 18: 25}),
                make_extract_row(MAY, "NEW", {0: 100}, provider_parent_org_code="GONE"),
            ]
        ),
    )
    write_file(
        tmp_path / "lookup.csv",
        make_lookup_lines(
            {
                10: make_locality("B1", "R8"),
                9: make_locality("B1", "R7", region_name=WEST),
                1: make_locality("B1", None),
                11: make_locality("GONE", "R7"),
                12: make_locality("IDLE", "R8"),
            }
        ),
    )
    paths = {
        "raw_folder": "raw",
        "lookup_file": "lookup.csv",
        "warehouse": "warehouse",
        "output": "out",
    }
    lines = [
        "[paths]",
        *(f'{key} = "{tmp_path / name}"' for key, name in paths.items()),
    ]
    return write_file(
        tmp_path / "settings.toml", [*lines, "[csv]", 'missing = ["", "-"]'], "utf-8"
    )


@pytest.fixture
def settings(settings_file) -> Settings:
    settings = Settings.from_file(settings_file)
    facts = [*make_waiting_list(APR, "P1", 10, 5), *make_waiting_list(APR, "P2", 7, 0)]
    write_tables(settings.warehouse, fact_waits=facts)
    return settings


def test_reload_replaces_both_region_tables_and_reports_coverage(spark, settings):
    for _ in range(2):
        icb_df = reload_lookup_file(spark, settings.lookup_file, settings.warehouse)
        assert collect_sorted_rows(icb_df.drop("icb_name")) == [
            ("B1", "R7", WEST, 1),
            ("GONE", "R7", WEST, 1),
            ("IDLE", "R8", "Region R8", 0),
        ]
    warehouse = Warehouse(spark, settings.warehouse)
    assert collect_sorted_rows(warehouse.read("dim_regions")) == [
        ("R7", WEST),
        ("R8", "Region R8"),
    ]
    assert collect_sorted_rows(warehouse.read("region_match_coverage")) == [(3, 2)]
    assert collect_sorted_rows(warehouse.read("unmatched_parent_sample")) == [
        ("B2", "Board B2")
    ]


def test_lookup_schema_mismatch_leaves_regions_unchanged(spark, settings, tmp_path):
    invalid_file = write_file(tmp_path / "broken.csv", ["A,B", "B1,R1"])
    with pytest.raises(Exception, match="broken.csv"):
        reload_lookup_file(spark, invalid_file, settings.warehouse)
    assert Warehouse(spark, settings.warehouse).read("dim_regions").count() == 2


def test_refresh_builds_regional_report_and_is_idempotent(spark, settings):
    for _ in range(2):
        assert collect_sorted_rows(refresh(spark, settings)) == [
            (APR, WEST, 10, 5, 50.0),
            (MAY, WEST, 200, 25, 12.5),
        ]
    output = TableStore(spark, settings.output)
    assert collect_sorted_rows(
        output.read("month_volume"), "period_date", "fact_rows"
    ) == [(APR, 4), (MAY, 3)]
    assert collect_sorted_rows(output.read("check_results").filter("NOT passed")) == [
        ("providers_without_region", 1, False)
    ]
    assert output.read("region_breach_trend").count() == 2


@pytest.mark.parametrize("codes_twice", [False, True])
def test_refresh_matches_standalone_queries_on_invalid_facts(
    spark, settings, codes_twice
):
    # Synthetic invalid rows for this test.
    append_rows(
        settings.warehouse, "dim_weeks_bands", [(201, "unflagged", 200, 201, None)]
    )
    append_rows(
        settings.warehouse,
        "fact_waits",
        [
            *[make_fact(FEB, "P1", 500, 1, fact_id=7)] * 2,
            *[make_fact(APR, "P1", 18, 2, commissioner_code=None)] * 3,
            *[make_fact(APR, None, 0, 4, treatment_function_code=None, band_id=None)]
            * 2,
            make_fact(MAR, "P1", 18, None),
            make_fact(MAR, "P1", 500, 8),
            make_fact(APR, "P1", 200, 16, treatment_function_code="GONE"),
        ],
    )
    if codes_twice:
        append_rows(settings.warehouse, "dim_weeks_bands", [band(18)])
        append_rows(settings.warehouse, "dim_treatment_functions", [("S1", "Eyes")])
    refresh(spark, settings)

    output = TableStore(spark, settings.output)
    standalone_queries = {
        "region_breach_trend": region_breach_trend,
        "duplicate_facts": check_duplicate_facts,
        "orphan_keys": check_orphan_keys,
        **({} if codes_twice else {"month_volume": check_month_volume}),
    }
    for table, query in standalone_queries.items():
        assert collect_sorted_rows(output.read(table)) == collect_sorted_rows(
            query(spark, settings.warehouse)
        )
    assert collect_sorted_rows(output.read("duplicate_facts"), "duplicate_count") == [
        (2,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(output.read("region_breach_trend"), "period_date") == [
        (MAR,),
        (APR,),
        (MAY,),
    ]


def test_refresh_warns_on_file_without_facts_and_loads_corrected_file(
    spark, settings, caplog
):
    may_file = Path(settings.raw_folder) / "may-full-extract.csv"
    valid_content = may_file.read_bytes()
    may_file.write_bytes(valid_content.replace(b"RTT Part Type", b"RTT Prat Type"))
    assert collect_sorted_rows(refresh(spark, settings), "period_date") == [(APR,)]
    assert "may-full-extract.csv gives no facts" in caplog.text
    may_file.write_bytes(valid_content)
    assert collect_sorted_rows(refresh(spark, settings), "period_date") == [
        (APR,),
        (MAY,),
    ]


@pytest.mark.usefixtures("spark")
def test_cli_builds_queries_and_exports(settings_file, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    output = str(tmp_path / "out")
    for arguments, expected_text in [
        (["build", settings_file], "dim_icb_region_map"),
        (["check", settings_file], "may-full-extract.csv"),
        (["load", settings_file], "skipped"),
        (["replace", settings_file], "2026-05-01"),
        (
            ["run", "provider_breach_leaderboard", warehouse, "--min-patients", "1"],
            "Hospital NEW",
        ),
        (
            ["run", "analysis_report_run", warehouse, "--output", output],
            "icb_breach_rates",
        ),
        (["sql", warehouse, "SELECT sum(patient_count) FROM fact_waits"], "|200 "),
        (["list"], "stream_monthly_load"),
    ]:
        assert main(arguments) == 0
        assert expected_text in capsys.readouterr().out

    export_dir = tmp_path / "export"
    main(
        [
            "show",
            output,
            "region_breach_rates",
            "--export",
            str(export_dir),
            "--format",
            "csv",
        ]
    )
    with next(export_dir.glob("*.csv")).open(encoding="utf-8") as csv_file:
        assert list(csv.reader(csv_file))[1] == [WEST, "200", "25", "12.5"]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["run", "nothing", "somewhere"], "there is no query nothing"),
        (
            ["run", "national_breach_rate", "somewhere", "--output", "x"],
            "takes no output",
        ),
        (
            ["run", "extract_unpivot", "somewhere", "--as-of", "2026-01-01"],
            "takes no as_of",
        ),
        (["run", "national_breach_rate", "somewhere"], "there is no table fact_waits"),
    ],
)
@pytest.mark.usefixtures("spark")
def test_cli_reports_invalid_arguments(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err


def test_catalogue_lists_every_query():
    catalogue = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name for name in discover_queries() if f"| `{name}` |" not in catalogue
    ] == []
