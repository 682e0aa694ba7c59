"""DuckDB SQL equivalents of the warehouse loads."""

from waitmart.plans.common_sql import (
    BAND_IDS,
    CELLS,
    DATED_ROWS,
    IS_DETAIL,
    IS_FULL_EXTRACT,
    NEW_ICB_MAP,
    NEW_REGIONS,
)

FULL_EXTRACTS = f"""(
    SELECT file_name, first(period_date ORDER BY row_id) AS period_date, min(landed_at) AS arrival
    FROM {DATED_ROWS} WHERE {IS_FULL_EXTRACT} GROUP BY file_name)"""
IS_STORED = "period_date IN (SELECT period_date FROM fact_waits)"
REDELIVERIES = f"""
    SELECT max(file_name) AS file_name, period_date FROM {FULL_EXTRACTS}
    WHERE {IS_STORED} GROUP BY period_date"""


def first_files_sql(condition: str, order_by: str = "file_name") -> str:
    """Build a query for the first file per month that matches ``condition``."""
    return f"""
    SELECT first(file_name ORDER BY {order_by}) AS file_name, period_date FROM {FULL_EXTRACTS}
    WHERE period_date IS NOT NULL AND {condition} GROUP BY period_date"""


def load_ctes(files_query: str) -> str:
    """Build the CTEs for ``loaded`` files, their ``accepted`` rows and those rows' ``cells``."""
    return f"""
    WITH loaded AS ({files_query}), accepted AS (
        SELECT COLUMNS(lambda name: NOT starts_with(name, 'gt_'))
        FROM {DATED_ROWS} SEMI JOIN loaded USING (file_name, period_date)
        WHERE treatment_function_code <> 'C_999' AND treatment_function_name IS NOT NULL
          AND provider_org_code IS NOT NULL AND provider_org_name IS NOT NULL
          AND rtt_part_type IS NOT NULL
        QUALIFY commissioner_org_code IS NULL OR 1 = row_number() OVER (
            PARTITION BY file_name, provider_org_code, commissioner_org_code,
                         treatment_function_code, rtt_part_type ORDER BY row_id)
    ), cells AS (
        SELECT file_name, period_date, provider_org_code AS provider_code, band_label, patient_count
        FROM accepted JOIN {CELLS} USING (row_id) WHERE patient_count > 0
    )"""


def _dimension_merge_sql(table: str, key: str, source_exprs: list[str]) -> str:
    code, name, *_ = source_exprs
    return f"""
    SELECT * EXCLUDE (created_at), false AS is_new FROM {table}
    UNION ALL
    SELECT {', '.join(source_exprs)}, true FROM extract_rows
    WHERE {IS_FULL_EXTRACT} AND {IS_DETAIL} AND {code} IS NOT NULL AND {name} IS NOT NULL
      AND {code} NOT IN (SELECT {key} FROM {table})
    QUALIFY row_number() OVER (PARTITION BY {code} ORDER BY file_name, row_id) = 1"""


FIRST_WAREHOUSE_BUILD = f"""{load_ctes(first_files_sql('true'))}
SELECT 'fact_waits' AS table_name, count(*) AS row_count FROM cells
UNION ALL SELECT 'dim_providers', count(DISTINCT provider_org_code) FROM accepted
UNION ALL SELECT 'dim_commissioners', count(DISTINCT commissioner_org_code) FROM accepted
UNION ALL SELECT 'dim_treatment_functions', count(DISTINCT treatment_function_code) FROM accepted
UNION ALL SELECT 'dim_weeks_bands', count(*) FROM (DESCRIBE extract_rows)
          WHERE starts_with(column_name, 'gt_')
UNION ALL SELECT 'dim_regions', count(*) FROM {NEW_REGIONS}
UNION ALL SELECT 'dim_icb_region_map', count(*) FROM {NEW_ICB_MAP}"""

REDELIVERED_MONTH_REPLACE = f"""{load_ctes(REDELIVERIES)},
delivered AS (
    SELECT period_date, count(*) AS fact_rows, sum(patient_count)::BIGINT AS patients
    FROM cells JOIN {BAND_IDS} USING (band_label) GROUP BY period_date
), stored AS (
    SELECT period_date, count(*) AS rows_before, sum(patient_count)::BIGINT AS patients_before
    FROM fact_waits GROUP BY period_date
)
SELECT period_date, file_name IS NOT NULL AS replaced,
       rows_before, if(replaced, coalesce(fact_rows, 0), rows_before) AS rows_after,
       patients_before, if(replaced, coalesce(patients, 0), patients_before) AS patients_after
FROM stored LEFT JOIN loaded USING (period_date) LEFT JOIN delivered USING (period_date)"""

PROVIDERS_INSERT_NEW = _dimension_merge_sql(
    "dim_providers",
    "provider_code",
    [
        "provider_org_code",
        "provider_org_name",
        "provider_parent_org_code",
        "provider_parent_name",
    ],
)

COMMISSIONERS_INSERT_NEW = _dimension_merge_sql(
    "dim_commissioners",
    "commissioner_code",
    [
        "commissioner_org_code",
        "coalesce(commissioner_org_name, 'UNKNOWN OR UNSPECIFIED COMMISSIONER')",
        "commissioner_parent_org_code",
        "commissioner_parent_name",
    ],
)

TREATMENT_FUNCTIONS_INSERT_NEW = _dimension_merge_sql(
    "dim_treatment_functions",
    "treatment_function_code",
    [
        "treatment_function_code",
        "treatment_function_name",
    ],
)
