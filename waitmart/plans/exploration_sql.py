"""The chart tables in DuckDB SQL."""

from waitmart.plans.common_sql import (
    LATEST_WAITS,
    PROVIDER_REGIONS,
    BREACH_RATE,
    TOTAL_PATIENTS,
    WAITS,
)

_CORRELATION = """CASE WHEN count(DISTINCT total_patients) > 1
    AND count(DISTINCT breach_rate_pct) > 1 THEN corr(total_patients, breach_rate_pct) END"""

NATIONAL_BREACH_TREND = f"""
SELECT period_date, {BREACH_RATE} AS breach_rate_pct FROM {WAITS} GROUP BY ALL ORDER BY period_date"""

REGION_COMPARISON = f"""
WITH regions AS (
    SELECT region_name, {BREACH_RATE} AS breach_rate_pct
    FROM {LATEST_WAITS} JOIN {PROVIDER_REGIONS} USING (provider_code) GROUP BY region_name
)
SELECT *, breach_rate_pct - (SELECT min(breach_rate_pct) FROM regions) AS gap_to_best_pct
FROM regions ORDER BY breach_rate_pct DESC NULLS LAST"""

SPECIALTY_COMPARISON = f"""
SELECT treatment_function_name, {BREACH_RATE} AS breach_rate_pct, {TOTAL_PATIENTS}
FROM {LATEST_WAITS} JOIN dim_treatment_functions USING (treatment_function_code)
GROUP BY treatment_function_name ORDER BY breach_rate_pct DESC NULLS LAST"""

PROVIDER_SIZE_AND_RATE = f"""
SELECT provider_code, {TOTAL_PATIENTS}, {BREACH_RATE} AS breach_rate_pct
FROM {LATEST_WAITS} JOIN dim_providers USING (provider_code)
GROUP BY provider_code HAVING total_patients >= 100"""

SIZE_RATE_CORRELATION = f"""
SELECT count(*) AS provider_count, {_CORRELATION} AS correlation FROM ({PROVIDER_SIZE_AND_RATE})"""

EXPLORATION_RUN = "\nUNION ALL\n".join(
    f"""SELECT '{breakdown}' AS breakdown, count(*) AS group_count,
           first({label_col}::VARCHAR ORDER BY breach_rate_pct, {label_col}) AS lowest_label,
           min(breach_rate_pct) AS lowest_pct,
           first({label_col}::VARCHAR ORDER BY breach_rate_pct DESC, {label_col}) AS highest_label,
           max(breach_rate_pct) AS highest_pct, {correlation_sql}::DOUBLE AS size_correlation
    FROM ({rates_sql}) WHERE breach_rate_pct IS NOT NULL"""
    for breakdown, rates_sql, label_col, correlation_sql in [
        ("month", NATIONAL_BREACH_TREND, "period_date", "NULL"),
        ("region", REGION_COMPARISON, "region_name", "NULL"),
        ("specialty", SPECIALTY_COMPARISON, "treatment_function_name", "NULL"),
        ("provider", PROVIDER_SIZE_AND_RATE, "provider_code", _CORRELATION),
    ]
)
