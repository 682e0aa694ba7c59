"""Small edge-case tables generated with a fixed seed.

All data is synthetic, and many strings are intentionally malformed.
"""

import csv
import random
from datetime import UTC, date, datetime

from tests.building import (
    APR,
    FEB,
    HEADERS,
    JAN,
    JUN,
    MAR,
    MAY,
    band,
    make_csv_lines,
    make_extract_row,
    make_fact,
    make_locality,
    make_waiting_list,
    write_tables,
)
from waitmart.sources.schemas import EXTRACT_HEADERS

# The last two codes sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_CODES = [
    "",
    "007",
    "7",
    "p01",
    "P01 ",
    "NA",
    'P"1',
    "P,1",
    "P\\",
    "Ａ",
    "\U0001f3e5",
]
PROVIDERS = [*(f"P{i:02d}" for i in range(30)), *EDGE_CASE_CODES]
COMMISSIONERS = ["C1", "C2", "007", "7", "", "NEW", None, None]
SPECIALTIES = ["S1", "S1", "S2", "S3", "UNLISTED"]
WEEKS = [0, 1, 5, 17, 18, 30, 51, 52, 103, 104]
CELLS = [
    "0",
    "00",
    "0.0",
    "5",
    "5.0",
    "05",
    " 7",
    "12 ",
    "999999999",
    "1000000000",
    "-1",
    "+1",
    "2.5",
    "5.00",
    "5.",
    "1e2",
    "1,204",
    "\t3",
    "٣",
    "",
    " ",
    "NA",
    "nan",
    "*",
]
PERIODS = [
    None,
    "",
    "May-2026",
    "RTT-JUNE-2026",
    "rtt-May-2026",
    "RTT-Jun-2026",
    "RTT-May-26",
    " RTT-May-2026",
    "RTT-RTT-May-2026",
    "RTT-April-2026",
]
NAMES = [None, "", "NULL", ' St "Ann", é ', "\U0001f3e5" * 150, "n" * 151]


def write_edge_case_tables(folder, seed: int = 1) -> str:
    rng = random.Random(seed)
    parent_orgs = [
        ("B1", "Board 1"),
        ("B2", "Board 2"),
        ("B3", "Board 1"),
        ("B4", None),
        ("B5", "Board 5"),
        ("B1", "BOARD 1"),
        ("B2", "Board 2"),
        ("GONE", "Merged"),
        ("GONE", None),
        (None, None),
    ]
    archive_files, archive_lines = _generate_archive(rng)
    return write_tables(
        folder,
        fact_waits=_generate_facts(rng),
        dim_weeks_bands=[
            (200, *band(5)[1:]),
            *(band(w) for w in range(105) if w != 30),
        ],
        dim_providers=[
            (code, f"Hospital {code}", *parent_orgs[i % len(parent_orgs)])
            for i, code in enumerate([*PROVIDERS[2:], "IDLE", "ZERO"])
        ],
        dim_commissioners=[
            ("C1", "Payer"),
            ("C2", "Payer"),
            ("007", "Bond"),
            ("", "Blank"),
        ],
        dim_treatment_functions=[
            ("S1", "Eyes"),
            ("S2", "Ears"),
            ("S3", "Eyes"),
            ("S0", "None"),
        ],
        dim_icb_region_map=[(f"B{i}", "Board", f"R{i}") for i in range(1, 6)],
        dim_regions=[("R1", "North"), ("R2", "South"), ("R3", "North"), ("R4", "")],
        region_lookup=_assign_ids_and_shuffle(
            rng,
            "object_id",
            [
                make_locality("B1", None),
                make_locality("B1", "R2", region_name='Côte, "Sud"'),
                make_locality("B1", "R1"),
                make_locality("B2", "R2"),
                make_locality("B3", "R9", icb_name=None),
                make_locality("GONE", "R7", region_name=""),
                make_locality(None, "R8"),
                make_locality("B4", "NA", icb_name="two\nlines"),
            ],
        ),
        extract_rows=_generate_extract_rows(rng),
        archive_files=archive_files,
        archive_lines=archive_lines,
    )


def _assign_ids_and_shuffle(
    rng: random.Random, id_column: str, rows: list[dict]
) -> list[dict]:
    """Assign non-contiguous ids, then shuffle so that storage order differs from id order."""
    rows_with_ids = [{**row, id_column: 7 * i - 20} for i, row in enumerate(rows)]
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def _generate_facts(rng: random.Random) -> list[dict]:
    load_times = [
        None,
        datetime(2026, 5, 1, 23, 59, tzinfo=UTC),
        datetime(2026, 5, 2, tzinfo=UTC),
    ]
    months = [date(2025, 10, 1), date(2025, 12, 1), JAN, date(2026, 1, 31), FEB, APR]
    facts = [
        make_fact(
            month,
            code,
            rng.choice(WEEKS),
            rng.choice([0, 1, 25, 50, 100, 333, -3]),
            commissioner_code=rng.choice(COMMISSIONERS),
            treatment_function_code=rng.choice(SPECIALTIES),
            rtt_part_type=rng.choice(["Incomplete", "Closed"]),
            created_at=rng.choice(load_times),
        )
        for month in months
        for code in rng.sample(PROVIDERS[8:] + PROVIDERS[:2], 31)
        for _ in range(rng.choice([1, 8, 8, 20]))
    ]
    facts += rng.sample(facts, 60) * 2
    for scale, code in enumerate(PROVIDERS[2:8], start=1):
        facts += make_waiting_list(FEB, code, 800 * scale, 799 * scale)
        facts += make_waiting_list(APR, code, 400 * scale, 399 * scale)
    facts += make_waiting_list(
        APR, "ZERO", 0, 0, treatment_function_code="S0", rtt_part_type="Empty"
    )
    facts += make_waiting_list(date(2025, 8, 1), "P10", 0, 0)
    facts += [
        make_fact(date(2025, 9, 1), "P10", 30, 500),
        make_fact(JAN, "P11", -3, 1),
        make_fact(JAN, "P11", 199, 9),
    ] * 2
    facts += [make_fact(JAN, "P12", 60, 2**31 - 1)] * 3
    return _assign_ids_and_shuffle(rng, "fact_id", facts)


def _generate_month_rows(rng: random.Random, month: date, num_rows: int) -> list[dict]:
    rows = []
    for _ in range(num_rows):
        row = make_extract_row(
            month,
            rng.choice(
                [
                    "P00",
                    "P01",
                    "P02",
                    "P03",
                    *EDGE_CASE_CODES[:5],
                    rng.choice(EDGE_CASE_CODES),
                ]
            ),
            {
                weeks: rng.choice(CELLS)
                for weeks in rng.sample(WEEKS, rng.choice([0, 1, 6]))
            },
            commissioner_org_code=rng.choice(COMMISSIONERS),
            treatment_function_code=rng.choice(
                [*SPECIALTIES, "C_999", "C_999", "c_999"]
            ),
            provider_parent_org_code=rng.choice(
                ["B1", "B2", "GONE", None, "ELEVEN_LONG"]
            ),
        )
        if rows and rng.random() < 0.15:
            row["period_text"] = rng.choice(PERIODS)
        if rng.random() < 0.5:
            row[rng.choice(list(EXTRACT_HEADERS)[1:])] = rng.choice(NAMES)
        rows.append(row)
    return rows + rng.sample(rows, num_rows // 10)


def _generate_extract_rows(rng: random.Random) -> list[dict]:
    files = [
        ("2026-05-full-extract.csv", MAY),
        ("2026-06 [b] 100%-full-extract.csv", JUN),
        ("2026-06 [a] 100%-full-extract.csv", JUN),
        ("late-full-extract.csv", MAR),
        ("2026-04-full-extract.csv", APR),
        ("2026-04-revised-full-extract.csv", APR),
        ("2026-05-FULL-EXTRACT.CSV", MAY),
    ]
    rows = [
        make_extract_row(
            MAY, "P01", {1: 1}, file_name="0-full-extract.csv", period_text=None
        )
    ]
    rows += [make_extract_row(MAY, "P01", {1: 2}, file_name="0-full-extract.csv")]
    rows += [
        make_extract_row(month, "P01", {1: 3}, rtt_part_type=None)
        for month in (FEB, date(2026, 7, 1))
    ]
    for day, (name, month) in enumerate(files, start=1):
        file_metadata = {
            "file_name": name,
            "landed_at": datetime(2026, 8, day, tzinfo=UTC),
        }
        rows += [row | file_metadata for row in _generate_month_rows(rng, month, 120)]
    rows += [
        make_extract_row(MAY, "P\n1", {5: "5\n", 1: 4}),
        make_extract_row(MAY, "P02", {1: 1}, period_text="May-2026\n"),
    ]
    return _assign_ids_and_shuffle(rng, "row_id", rows)


def _generate_archive(rng: random.Random) -> tuple[list[tuple], list[dict]]:
    known_headers = {
        column: header
        for column, header in HEADERS.items()
        if not header.startswith("Gt 30")
    }
    minimal_headers = {
        column: HEADERS[column] for column in [*EXTRACT_HEADERS, "gt_05_to_06_weeks"]
    }
    layouts = {
        "plain": known_headers,
        "reversed": dict(reversed(known_headers.items())),
        "unknown-band": HEADERS,
        "suffixes": minimal_headers
        | {"gt_00_to_01_weeks": "Gt 0 To 001 Weeks, all", "x": "Gt Flag", "y": ""},
        "doubled": minimal_headers
        | {"gt_01_to_02_weeks": "Gt 5 To 6 Weeks", "file_name": "Period"},
        "unparsable": minimal_headers
        | {"gt_01_to_02_weeks": "Gt 1 Year", "gt_00_to_01_weeks": "Gt 1 Year"},
        "short": {
            column: minimal_headers[column]
            for column in minimal_headers
            if not column.startswith("commissioner")
        },
        "no-bands": dict(EXTRACT_HEADERS),
    }
    files = [
        ("no-header-full-extract.csv", None),
        ("no-lines-full-extract.csv", "Gt 52 Weeks"),
    ]
    files.append(
        (
            "quotes-full-extract.csv",
            '"Gt 0 To 1 Weeks" x,"Gt 1 To 2 Weeks ""y""","Gt 3, 4',
        )
    )
    line_rows = [
        {"file_name": name, "line_text": "a,b"}
        for name in (files[0][0], "stray-full-extract.csv")
    ]
    for name, headers in [
        *((f"{n}-full-extract.csv", h) for n, h in layouts.items()),
        ("other.csv", minimal_headers),
    ]:
        rows = _generate_month_rows(rng, MAR, 50)
        header, *lines = make_csv_lines(
            rows, headers, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        files.append((name, rng.choice(["", "\ufeff"]) + header))
        lines += [
            "",
            " ",
            header,
            lines[0][:40],
            lines[1] + ",9",
            lines[2] + '"',
            '"a"b' + lines[3],
        ]
        line_rows += [{"file_name": name, "line_text": line} for line in lines]
    return files, _assign_ids_and_shuffle(rng, "line_id", line_rows)
