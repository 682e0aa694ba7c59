"""Data quality checks on landed extracts, in DuckDB SQL."""

from waitmart.plans.common_sql import (
    BAND_IDS,
    CELLS,
    DATED_ROWS,
    IS_DETAIL,
    IS_FULL_EXTRACT,
    WAITS,
)
from waitmart.plans.loading_sql import (
    IS_STORED,
    REDELIVERIES,
    first_files_sql,
    load_ctes,
)

EXTRACT_FILE_INVENTORY = f"""
WITH files AS (
    SELECT file_name, {IS_FULL_EXTRACT} AS matches_pattern,
           first(r.period_date ORDER BY row_id) AS period_date, count(*) AS row_count,
           count(DISTINCT r.period_date) AS distinct_months,
           count(*) FILTER (r.period_date IS NULL) AS unreadable_rows
    FROM {DATED_ROWS} r GROUP BY file_name
)
SELECT *, coalesce({IS_STORED}, false) AS already_loaded FROM files"""

EXTRACT_UNPIVOT = f"""
SELECT row_id, band_label, period_date, provider_org_code AS provider_code,
       commissioner_org_code AS commissioner_code, treatment_function_code, rtt_part_type, band_id,
       patient_count
FROM {DATED_ROWS} JOIN {CELLS} USING (row_id) LEFT JOIN {BAND_IDS} USING (band_label)
WHERE {IS_DETAIL} AND patient_count > 0"""

EXTRACT_ROW_VALIDATION = f"""
WITH fields AS (
    SELECT row_id, field, content
    FROM extract_rows UNPIVOT INCLUDE NULLS (
        content FOR field IN (COLUMNS('^(provider|commissioner|treatment|rtt)_')))
), offences(row_id, rule) AS (
    SELECT row_id, 'unreadable_period' FROM {DATED_ROWS} WHERE period_date IS NULL
    UNION ALL
    SELECT row_id, 'missing_field' FROM fields
    WHERE content IS NULL AND regexp_matches(field, '^(provider_org|treatment|rtt)_')
    UNION ALL
    SELECT row_id, 'too_long' FROM fields
    WHERE length(content)
        > CASE right(field, 4) WHEN 'code' THEN 10 WHEN 'name' THEN 150 WHEN 'type' THEN 30 END
    UNION ALL
    SELECT row_id, 'bad_count' FROM {CELLS}
    WHERE patient_count IS NULL AND cell NOT IN ('NA', 'N/A', 'NULL', 'null', 'NaN')
)
SELECT row_id, rule, file_name, count(*)::INT AS field_count
FROM offences JOIN extract_rows USING (row_id) GROUP BY ALL"""

EXTRACT_KEY_CONFLICTS = f"""
WITH contents AS (
    SELECT row_id, string_agg(band_label || '=' || patient_count ORDER BY band_label) AS counts
    FROM {CELLS} WHERE patient_count > 0 GROUP BY row_id
)
SELECT period_date, provider_org_code, commissioner_org_code, treatment_function_code,
       rtt_part_type, count(*) AS row_count, count(DISTINCT file_name) AS file_count,
       min(row_id) AS first_row_id, count(DISTINCT coalesce(counts, '')) > 1 AS counts_differ
FROM {DATED_ROWS} LEFT JOIN contents USING (row_id)
WHERE {IS_FULL_EXTRACT} AND {IS_DETAIL} AND period_date IS NOT NULL
GROUP BY ALL HAVING row_count > 1"""

TOTAL_ROW_REMOVAL = f"""
WITH sums AS (SELECT row_id, sum(patient_count) AS patients FROM {CELLS} GROUP BY row_id)
SELECT file_name, count(*) AS rows_read, count(*) FILTER (NOT ({IS_DETAIL})) AS total_rows,
       coalesce(sum(patients), 0)::BIGINT AS patients_with_totals,
       coalesce(sum(patients) FILTER ({IS_DETAIL}), 0)::BIGINT AS patients_without_totals,
       patients_with_totals / nullif(patients_without_totals, 0) AS inflation_factor
FROM extract_rows LEFT JOIN sums USING (row_id) GROUP BY file_name"""

TOTAL_ROW_RECONCILIATION = f"""
WITH bands AS (
    SELECT file_name, provider_org_code, commissioner_org_code, rtt_part_type, band_label,
           bool_and({IS_DETAIL}) AS only_details, bool_and(NOT ({IS_DETAIL})) AS only_totals,
           coalesce(sum(patient_count) FILTER (NOT ({IS_DETAIL})), 0) AS stated,
           coalesce(sum(patient_count) FILTER ({IS_DETAIL}), 0) AS summed
    FROM extract_rows LEFT JOIN {CELLS} USING (row_id) GROUP BY ALL
)
SELECT file_name, provider_org_code, commissioner_org_code, rtt_part_type,
       CASE WHEN bool_and(only_details) THEN 'no_total' WHEN bool_and(only_totals) THEN 'no_detail'
            WHEN bool_or(stated <> summed) THEN 'mismatch' END AS issue,
       sum(stated)::BIGINT AS total_row_patients, sum(summed)::BIGINT AS detail_patients,
       (count(*) FILTER (stated <> summed))::INT AS bands_differing
FROM bands GROUP BY ALL HAVING issue IS NOT NULL"""

PROVIDER_ATTRIBUTE_DRIFT = f"""
WITH newest AS (
    SELECT * FROM {DATED_ROWS}
    WHERE {IS_FULL_EXTRACT} AND {IS_DETAIL} AND provider_org_name IS NOT NULL
      AND period_date IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY provider_org_code ORDER BY period_date DESC, file_name, row_id) = 1
), compared AS (
    SELECT provider_code, unnest(['name', 'parent_code', 'parent_name']) AS attribute, period_date,
           unnest([provider_name, provider_parent_code, p.provider_parent_name]) AS stored_value,
           unnest([provider_org_name, provider_parent_org_code, n.provider_parent_name])
               AS delivered_value
    FROM dim_providers p JOIN newest n ON provider_code = provider_org_code
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM delivered_value"""

LOAD_REJECTION_SUMMARY = f"""{load_ctes(first_files_sql(f'NOT {IS_STORED}'))},
sums AS (SELECT row_id, sum(patient_count) AS patients FROM {CELLS} GROUP BY row_id)
SELECT file_name, loaded.period_date,
       CASE WHEN r.period_date IS DISTINCT FROM loaded.period_date THEN 'not_of_month'
            WHEN provider_org_code || provider_org_name || treatment_function_code
                 || treatment_function_name || rtt_part_type IS NULL THEN 'missing_field'
            ELSE 'repeated_key' END AS reason,
       count(*) AS rejected_rows, coalesce(sum(patients), 0)::BIGINT AS rejected_patients
FROM {DATED_ROWS} r JOIN loaded USING (file_name) LEFT JOIN sums USING (row_id)
WHERE {IS_DETAIL} AND row_id NOT IN (SELECT row_id FROM accepted) GROUP BY ALL"""

REDELIVERED_MONTH_DIFF = f"""
WITH revised AS ({REDELIVERIES}), sides AS (
    SELECT *, true AS is_stored FROM {WAITS} SEMI JOIN revised USING (period_date)
    UNION ALL BY NAME
    SELECT long_rows.*, false AS is_stored
    FROM ({EXTRACT_UNPIVOT}) long_rows
    JOIN extract_rows USING (row_id) JOIN revised USING (file_name, period_date)
    WHERE band_id IS NOT NULL
)
SELECT period_date, provider_code, commissioner_code, treatment_function_code, rtt_part_type,
       band_id, sum(if(is_stored, patient_count, 0))::BIGINT AS stored_patients,
       sum(if(is_stored, 0, patient_count))::BIGINT AS delivered_patients
FROM sides GROUP BY ALL HAVING stored_patients <> delivered_patients"""
