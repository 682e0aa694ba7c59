"""Builders for small test tables and files. All codes and names in the tests are synthetic."""

import csv
import io
import uuid
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from waitmart.sources.schemas import (
    EXTRACT_HEADERS,
    LANDED_BAND_COLUMNS,
    LANDED_TABLES,
    STAR_TABLES,
)

TABLES = {**STAR_TABLES, **LANDED_TABLES}
JAN, FEB, MAR, APR, MAY, JUN = (date(2026, month, 1) for month in range(1, 7))

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ID_COLUMNS = ("fact_id", "row_id", "line_id", "object_id")


def append_rows(folder, table_name: str, rows: list) -> None:
    """Append dict or tuple rows to a table as a new Parquet file. Ids default to the row number."""
    column_types = dict(column.split() for column in TABLES[table_name].split(", "))
    row_dicts = (
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    )
    records = [
        dict.fromkeys(_ID_COLUMNS, i) | row for i, row in enumerate(row_dicts, start=1)
    ]
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(folder, **tables: list) -> str:
    """Write all tables. Omitted dimensions get default rows; other omitted tables are empty."""
    for table_name in TABLES:
        append_rows(
            folder, table_name, {**DEFAULT_DIMENSIONS, **tables}.get(table_name, [])
        )
    return str(folder)


def band(weeks: int) -> tuple:
    if weeks == 104:
        return 105, "104 plus weeks", 104, None, True
    return weeks + 1, f"{weeks} to {weeks + 1} weeks", weeks, weeks + 1, weeks >= 18


def provider(code: str, parent_code: str | None = "B1") -> tuple:
    return code, f"Hospital {code}", parent_code, parent_code and f"Board {parent_code}"


DEFAULT_DIMENSIONS = {
    "dim_weeks_bands": [band(weeks) for weeks in range(105)],
    "dim_providers": [provider("P1"), provider("P2", "B2"), provider("P3", "GONE")],
    "dim_commissioners": [("C1", "Payer C1"), ("C2", "Payer C2")],
    "dim_treatment_functions": [("S1", "Eyes"), ("S2", "Ears")],
    "dim_icb_region_map": [("B1", "Board B1", "R1"), ("B2", "Board B2", "R2")],
    "dim_regions": [("R1", "North"), ("R2", "South")],
}


def make_fact(
    month: date, provider_code: str, weeks: int, patients: int, **overrides
) -> dict:
    return {
        "period_date": month,
        "provider_code": provider_code,
        "commissioner_code": "C1",
        "treatment_function_code": "S1",
        "rtt_part_type": "Incomplete",
        "band_id": weeks + 1,
        "patient_count": patients,
        **overrides,
    }


def make_waiting_list(
    month: date, provider_code: str, total: int, breaches: int, **overrides
) -> list:
    """Build two fact rows, one on each side of the 18-week threshold."""
    return [
        make_fact(month, provider_code, 17, total - breaches, **overrides),
        make_fact(month, provider_code, 18, breaches, **overrides),
    ]


def make_extract_row(
    month: date, provider_code: str | None, band_values: dict, **overrides
) -> dict:
    """Build a landed full-extract row. ``band_values`` maps weeks waited to raw cell values."""
    return {
        "file_name": f"{month:%Y-%m}-full-extract.csv",
        "landed_at": datetime(2026, 8, 1, tzinfo=UTC),
        "period_text": f"RTT-{month:%B-%Y}",
        "provider_parent_org_code": "B1",
        "provider_parent_name": "Board B1",
        "provider_org_code": provider_code,
        "provider_org_name": f"Hospital {provider_code}",
        "commissioner_org_code": "C1",
        "commissioner_org_name": "Payer C1",
        "rtt_part_type": "Incomplete",
        "treatment_function_code": "S1",
        "treatment_function_name": "Eyes",
        **{
            LANDED_BAND_COLUMNS[weeks]: str(value)
            for weeks, value in band_values.items()
        },
        **overrides,
    }


HEADERS = {
    **EXTRACT_HEADERS,
    **{c: c.replace("_", " ").title() for c in LANDED_BAND_COLUMNS},
}


def csv_line(fields, quoting=csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_csv_lines(
    rows: list[dict], headers: dict = HEADERS, quoting=csv.QUOTE_MINIMAL
) -> list[str]:
    """Serialize extract rows as CSV lines, header first. ``headers`` maps columns to headers."""
    records = [
        headers.values(),
        *([row.get(column) for column in headers] for row in rows),
    ]
    return [csv_line(record, quoting) for record in records]


def write_file(path: Path, lines: list[str], encoding: str = "utf-8-sig") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding=encoding)
    return str(path)


def make_locality(icb: str | None, region: str | None, **overrides) -> dict:
    """Build a region lookup row."""
    return {
        "icb_code": icb,
        "icb_name": f"Board {icb}",
        "region_code": region,
        "region_name": f"Region {region}",
        **overrides,
    }


def get_file_mtimes(folder) -> dict[Path, int]:
    """Return the mtime of every file under ``folder``, to verify that a job modified nothing."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
