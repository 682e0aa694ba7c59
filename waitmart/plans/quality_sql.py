"""DuckDB SQL equivalents of the data quality checks."""

from waitmart.plans.common_sql import (
    BREACHING_PATIENTS,
    ROUNDED_BREACH_RATE,
    TOTAL_PATIENTS,
    WAITS,
)

_FACT_KEY = "period_date, provider_code, commissioner_code, treatment_function_code, rtt_part_type, band_id"
UNKNOWN_PROVIDER = "provider_code NOT IN (SELECT provider_code FROM dim_providers)"
UNKNOWN_COMMISSIONER = """commissioner_code IS NOT NULL
    AND commissioner_code NOT IN (SELECT commissioner_code FROM dim_commissioners)"""
UNKNOWN_SPECIALTY = """treatment_function_code
    NOT IN (SELECT treatment_function_code FROM dim_treatment_functions)"""
UNKNOWN_BAND = "band_id NOT IN (SELECT band_id FROM dim_weeks_bands)"

CHECK_MONTH_VOLUME = f"""
SELECT period_date, count(*) AS fact_rows, count(DISTINCT provider_code) AS distinct_providers,
       {TOTAL_PATIENTS}
FROM fact_waits GROUP BY period_date ORDER BY period_date"""

CHECK_MONTH_COVERAGE = """
SELECT count(DISTINCT period_date) AS months_loaded, min(period_date) AS earliest_month,
       max(period_date) AS latest_month,
       (date_diff('month', earliest_month, latest_month) + 1)::INT AS months_expected_if_no_gap
FROM fact_waits"""

CHECK_ORPHAN_KEYS = f"""
SELECT 'orphaned provider_code' AS issue, count(*) AS row_count
FROM fact_waits WHERE {UNKNOWN_PROVIDER}
UNION ALL
SELECT 'orphaned treatment_function_code', count(*) FROM fact_waits WHERE {UNKNOWN_SPECIALTY}
UNION ALL
SELECT 'orphaned band_id', count(*) FROM fact_waits WHERE {UNKNOWN_BAND}"""

CHECK_ORPHAN_COMMISSIONERS = f"""
SELECT commissioner_code, count(*) AS fact_rows, min(period_date) AS first_month,
       max(period_date) AS last_month
FROM fact_waits WHERE {UNKNOWN_COMMISSIONER} GROUP BY commissioner_code"""

CHECK_DUPLICATE_FACTS = f"""
SELECT {_FACT_KEY}, count(*) AS duplicate_count
FROM fact_waits GROUP BY ALL HAVING duplicate_count > 1"""

CHECK_PROVIDERS_WITHOUT_REGION = """
SELECT * EXCLUDE (created_at) FROM dim_providers
WHERE provider_parent_code IS NOT NULL
  AND provider_parent_code NOT IN (SELECT icb_code FROM dim_icb_region_map)"""

CHECK_MONTHLY_RATE_RANGE = f"""
SELECT period_date, {ROUNDED_BREACH_RATE}, coalesce(breach_rate_pct BETWEEN 10 AND 60, false) AS in_range
FROM (SELECT period_date, {TOTAL_PATIENTS}, {BREACHING_PATIENTS} FROM {WAITS} GROUP BY period_date)
ORDER BY period_date"""

REGION_MATCH_COVERAGE = """
SELECT count(*) AS total_providers, count(icb_code) AS matched_providers
FROM dim_providers LEFT JOIN dim_icb_region_map ON provider_parent_code = icb_code"""

UNMATCHED_PARENT_SAMPLE = f"""
SELECT DISTINCT provider_parent_code, provider_parent_name FROM ({CHECK_PROVIDERS_WITHOUT_REGION})
ORDER BY provider_parent_code, provider_parent_name NULLS LAST LIMIT 10"""

QUALITY_CHECK_RUN = f"""
WITH volumes AS (
    SELECT fact_rows, median(fact_rows) OVER () AS usual FROM ({CHECK_MONTH_VOLUME})
), checks(check_name, findings) AS (
    SELECT 'month_volume', count(*) FROM volumes WHERE 10 * abs(fact_rows - usual) > 3 * usual
    UNION ALL
    SELECT 'month_coverage', coalesce(months_expected_if_no_gap - months_loaded, 0)
    FROM ({CHECK_MONTH_COVERAGE})
    UNION ALL SELECT 'orphan_keys', sum(row_count)::BIGINT FROM ({CHECK_ORPHAN_KEYS})
    UNION ALL SELECT 'duplicate_facts', count(*) FROM ({CHECK_DUPLICATE_FACTS})
    UNION ALL SELECT 'providers_without_region', count(*) FROM ({CHECK_PROVIDERS_WITHOUT_REGION})
    UNION ALL SELECT 'rate_range', count(*) FROM ({CHECK_MONTHLY_RATE_RANGE}) WHERE NOT in_range
)
SELECT *, findings = 0 AS passed FROM checks"""

FACT_CONSTRAINT_ENFORCEMENT = f"""
WITH judged AS (
    SELECT fact_id, period_date, patient_count, CASE
        WHEN {UNKNOWN_PROVIDER} THEN 'unknown_provider'
        WHEN {UNKNOWN_COMMISSIONER} THEN 'unknown_commissioner'
        WHEN {UNKNOWN_SPECIALTY} THEN 'unknown_treatment_function'
        WHEN {UNKNOWN_BAND} THEN 'unknown_band'
        WHEN commissioner_code IS NOT NULL
         AND row_number() OVER (PARTITION BY {_FACT_KEY} ORDER BY fact_id) > 1 THEN 'repeated_key'
    END AS reason
    FROM fact_waits
)
SELECT * FROM judged WHERE reason IS NOT NULL"""
