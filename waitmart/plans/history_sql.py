"""The history jobs in DuckDB SQL."""

from waitmart.plans.archive_sql import PARSED
from waitmart.plans.common_sql import (
    DATED_ROWS,
    IS_DETAIL,
    IS_FULL_EXTRACT,
    TOTAL_PATIENTS,
    count,
    month,
)

_KEPT = f"""{PARSED}, kept AS (
    SELECT * FROM (
        SELECT file_name, records.*, {month('period_text')} AS period_date
        FROM records JOIN lines USING (line_id))
    WHERE period_date IS NOT NULL AND period_date NOT IN (SELECT period_date FROM fact_waits)
      AND treatment_function_code <> 'C_999' AND provider_org_code || rtt_part_type IS NOT NULL
), first_bands AS (
    SELECT * FROM bands WHERE band_label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name, band_label ORDER BY header_position) = 1
), cells AS (
    SELECT line_id, low, {count('content')} AS patient_count
    FROM contents JOIN first_bands USING (file_name, header_position)
)"""


def _new_code_count_sql(source_col: str, table: str, key: str) -> str:
    return f"""(SELECT count(*) FROM (
        SELECT first(period_date ORDER BY file_name, line_id) AS first_month FROM accepted
        WHERE {source_col} IS NOT NULL AND {source_col} NOT IN (SELECT {key} FROM {table}) GROUP BY {source_col}
    ) WHERE first_month = period_date)"""


ARCHIVE_BACKFILL_PUBLISH = f"""{_KEPT}, accepted AS (
    SELECT * FROM kept
    WHERE file_name NOT IN (SELECT file_name FROM bands WHERE band_id IS NULL)
      AND provider_org_name || treatment_function_name IS NOT NULL
    QUALIFY commissioner_org_code IS NULL OR 1 = row_number() OVER (
        PARTITION BY period_date, provider_org_code, commissioner_org_code,
                     treatment_function_code, rtt_part_type ORDER BY file_name, line_id)
), months AS (
    SELECT period_date, count(*) AS fact_rows, {TOTAL_PATIENTS} FROM (
        SELECT period_date, patient_count FROM fact_waits
        UNION ALL
        SELECT period_date, patient_count FROM accepted JOIN cells USING (line_id)
        WHERE patient_count > 0)
    GROUP BY period_date
)
SELECT *,
       {_new_code_count_sql('provider_org_code', 'dim_providers', 'provider_code')} AS new_providers,
       {_new_code_count_sql('commissioner_org_code', 'dim_commissioners', 'commissioner_code')}
           AS new_commissioners,
       {_new_code_count_sql('treatment_function_code', 'dim_treatment_functions', 'treatment_function_code')}
           AS new_treatment_functions
FROM months"""

COMMON_BAND_HISTORY = f"""{_KEPT}, used AS (
    SELECT list(low) AS starts FROM first_bands SEMI JOIN kept USING (file_name) GROUP BY file_name
), common AS (
    SELECT band_lower, lead(band_lower) OVER (ORDER BY band_lower) AS band_upper FROM (
        SELECT 0 AS band_lower
        UNION
        SELECT band_lower FROM dim_weeks_bands
        WHERE NOT EXISTS (SELECT 1 FROM used WHERE NOT list_contains(starts, band_lower)))
), waits AS (
    SELECT period_date, provider_code, band_lower AS low, patient_count
    FROM fact_waits JOIN dim_weeks_bands USING (band_id)
    UNION ALL
    SELECT period_date, provider_org_code, low, patient_count FROM kept JOIN cells USING (line_id)
), moved AS (
    SELECT *,
           coalesce((SELECT max(band_lower) FROM common WHERE band_lower <= low), 0) AS band_lower
    FROM waits
)
SELECT period_date, provider_code, band_lower, band_upper, sum(patient_count)::BIGINT AS patients
FROM moved JOIN common USING (band_lower) GROUP BY ALL HAVING patients > 0"""

PROVIDER_HISTORY_BUILD = f"""
WITH states AS (
    SELECT provider_org_code AS provider_code, provider_org_name AS provider_name,
           provider_parent_org_code AS provider_parent_code, provider_parent_name,
           period_date AS valid_from
    FROM {DATED_ROWS}
    WHERE {IS_FULL_EXTRACT} AND {IS_DETAIL} AND period_date IS NOT NULL
      AND provider_org_code || provider_org_name IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY provider_org_code, period_date ORDER BY file_name, row_id)
), changes AS (
    SELECT * FROM states WINDOW in_time AS (PARTITION BY provider_code ORDER BY valid_from)
    QUALIFY provider_name IS DISTINCT FROM lag(provider_name) OVER in_time
         OR provider_parent_code IS DISTINCT FROM lag(provider_parent_code) OVER in_time
         OR provider_parent_name IS DISTINCT FROM lag(provider_parent_name) OVER in_time
)
SELECT provider_code, (row_number() OVER in_turn)::INT AS version, * EXCLUDE (provider_code),
       lead(valid_from) OVER in_turn AS valid_to
FROM changes WINDOW in_turn AS (PARTITION BY provider_code ORDER BY valid_from)"""
