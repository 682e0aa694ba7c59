"""Schemas for the warehouse tables and raw source data."""

STAR_TABLES = {
    "fact_waits": (
        "fact_id bigint, period_date date, provider_code string, commissioner_code string, "
        "treatment_function_code string, rtt_part_type string, band_id bigint, "
        "patient_count int, created_at timestamp"
    ),
    "dim_providers": (
        "provider_code string, provider_name string, provider_parent_code string, "
        "provider_parent_name string, created_at timestamp"
    ),
    "dim_commissioners": (
        "commissioner_code string, commissioner_name string, commissioner_parent_code string, "
        "commissioner_parent_name string, created_at timestamp"
    ),
    "dim_treatment_functions": (
        "treatment_function_code string, treatment_function_name string, created_at timestamp"
    ),
    "dim_weeks_bands": (
        "band_id bigint, band_label string, band_lower smallint, band_upper smallint, "
        "breach_flag boolean"
    ),
    "dim_regions": "region_code string, region_name string",
    "dim_icb_region_map": "icb_code string, icb_name string, region_code string",
}

# Natural keys for a waiting list within a month and for a fact row.
LIST_KEY = (
    "provider_code",
    "commissioner_code",
    "treatment_function_code",
    "rtt_part_type",
)
FACT_KEY = ("period_date", *LIST_KEY, "band_id")

# Maps an extract's string columns to their CSV headers, in the usual file order.
EXTRACT_HEADERS = {
    "period_text": "Period",
    "provider_parent_org_code": "Provider Parent Org Code",
    "provider_parent_name": "Provider Parent Name",
    "provider_org_code": "Provider Org Code",
    "provider_org_name": "Provider Org Name",
    "commissioner_parent_org_code": "Commissioner Parent Org Code",
    "commissioner_parent_name": "Commissioner Parent Name",
    "commissioner_org_code": "Commissioner Org Code",
    "commissioner_org_name": "Commissioner Org Name",
    "rtt_part_type": "RTT Part Type",
    "treatment_function_code": "Treatment Function Code",
    "treatment_function_name": "Treatment Function Name",
}
# The extract columns that map to LIST_KEY, in the same order.
EXTRACT_LIST_KEY = (
    "provider_org_code",
    "commissioner_org_code",
    "treatment_function_code",
    "rtt_part_type",
)

# Lower bound of the open-ended band. Landed extracts have one column per week below it.
OPEN_BAND_WEEKS = 104
LANDED_BAND_COLUMNS = (
    *(f"gt_{week:02d}_to_{week + 1:02d}_weeks" for week in range(OPEN_BAND_WEEKS)),
    f"gt_{OPEN_BAND_WEEKS}_weeks",
)
LANDED_EXTRACT_SCHEMA = (
    "row_id bigint, file_name string, landed_at timestamp, "
    + ", ".join(f"{name} string" for name in (*EXTRACT_HEADERS, *LANDED_BAND_COLUMNS))
)

# The ten columns of the region lookup file, in file order.
LOOKUP_COLUMNS = (
    "sub_icb_stat_code",
    "sub_icb_code",
    "sub_icb_name",
    "icb_stat_code",
    "icb_code",
    "icb_name",
    "region_stat_code",
    "region_code",
    "region_name",
    "object_id",
)

LANDED_TABLES = {
    "extract_rows": LANDED_EXTRACT_SCHEMA,
    "archive_files": "file_name string, header_line string",
    "archive_lines": "line_id bigint, file_name string, line_text string",
    "region_lookup": ", ".join(
        f"{name} {'bigint' if name == 'object_id' else 'string'}"
        for name in LOOKUP_COLUMNS
    ),
}
