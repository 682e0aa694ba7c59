"""DuckDB SQL reference implementations of the provider comparison queries."""

from waitmart.plans.common_sql import (
    BREACHING_PATIENTS,
    LATEST_WAITS,
    LONG_WAITERS,
    BREACH_RATE,
    ROUNDED_BREACH_RATE,
    TOTAL_PATIENTS,
)

LONG_WAIT_BURDEN = f"""
WITH providers AS (
    SELECT provider_code, {TOTAL_PATIENTS}, {LONG_WAITERS}
    FROM {LATEST_WAITS} JOIN dim_providers USING (provider_code)
    GROUP BY provider_code HAVING total_patients >= 100
)
SELECT *, rank() OVER (ORDER BY patients_52plus_weeks / total_patients DESC)::INT AS share_rank,
       rank() OVER (ORDER BY patients_52plus_weeks DESC)::INT AS count_rank,
       100 * patients_52plus_weeks / nullif(sum(patients_52plus_weeks) OVER (), 0)
           AS pct_of_all_long_waiters
FROM providers"""

WORST_PROVIDERS_PER_SPECIALTY = f"""
WITH ranked AS (
    SELECT treatment_function_code, provider_code, provider_name, {TOTAL_PATIENTS}, {BREACHING_PATIENTS},
           {ROUNDED_BREACH_RATE},
           rank() OVER (PARTITION BY treatment_function_code ORDER BY {BREACH_RATE} DESC)::INT
               AS breach_rank
    FROM {LATEST_WAITS}
    JOIN dim_providers USING (provider_code)
    JOIN dim_treatment_functions USING (treatment_function_code)
    GROUP BY treatment_function_code, provider_code, provider_name HAVING total_patients >= 100
)
SELECT * FROM ranked QUALIFY row_number()
    OVER (PARTITION BY treatment_function_code ORDER BY breach_rank, provider_code) <= 20"""

SPECIALTY_ADJUSTED_RATES = f"""
WITH specialties AS (
    SELECT treatment_function_code, coalesce({BREACH_RATE}, 0) / 100 AS fraction
    FROM {LATEST_WAITS} GROUP BY ALL
)
SELECT provider_code, {TOTAL_PATIENTS}, {BREACHING_PATIENTS}, sum(patient_count * fraction) AS expected_breaching,
       breaching_patients / nullif(expected_breaching, 0) AS observed_to_expected
FROM {LATEST_WAITS}
JOIN specialties USING (treatment_function_code)
JOIN dim_providers USING (provider_code)
GROUP BY provider_code HAVING total_patients >= 100"""
