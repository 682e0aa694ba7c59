"""DuckDB SQL for the standard reports."""

from waitmart.plans.common_sql import (
    BREACHING_PATIENTS,
    LATEST_WAITS,
    LONG_WAITERS,
    PROVIDER_REGIONS,
    BREACH_RATE,
    ROUNDED_BREACH_RATE,
    TOTAL_PATIENTS,
    WAITS,
    rounded_pct,
)

NATIONAL_BREACH_RATE = f"SELECT {BREACHING_PATIENTS}, {TOTAL_PATIENTS}, {ROUNDED_BREACH_RATE} FROM {LATEST_WAITS}"

PROVIDER_BREACH_LEADERBOARD = f"""
SELECT provider_code, provider_name, {TOTAL_PATIENTS}, {BREACHING_PATIENTS}, {ROUNDED_BREACH_RATE},
       rank() OVER (ORDER BY {BREACH_RATE} DESC)::INT AS breach_rank
FROM {LATEST_WAITS} JOIN dim_providers USING (provider_code)
GROUP BY provider_code, provider_name HAVING total_patients >= 100
ORDER BY breach_rank, provider_code LIMIT 20"""

SPECIALTY_BREACH_LEADERBOARD = f"""
SELECT treatment_function_code, treatment_function_name, {TOTAL_PATIENTS}, {BREACHING_PATIENTS}, {ROUNDED_BREACH_RATE},
       rank() OVER (ORDER BY {BREACH_RATE} DESC NULLS LAST)::INT AS breach_rank
FROM {LATEST_WAITS} JOIN dim_treatment_functions USING (treatment_function_code)
GROUP BY treatment_function_code, treatment_function_name ORDER BY breach_rank"""

ICB_BREACH_RATES = f"""
SELECT provider_parent_name AS integrated_care_board, {TOTAL_PATIENTS}, {BREACHING_PATIENTS}, {ROUNDED_BREACH_RATE}
FROM {LATEST_WAITS} JOIN dim_providers USING (provider_code)
WHERE provider_parent_name IS NOT NULL
GROUP BY provider_parent_name ORDER BY breach_rate_pct DESC NULLS LAST"""

PROVIDER_MONTHLY_CHANGE = f"""
WITH months AS (
    SELECT provider_code, provider_name, period_date, {TOTAL_PATIENTS}, {BREACHING_PATIENTS}, {ROUNDED_BREACH_RATE}
    FROM {WAITS} JOIN dim_providers USING (provider_code)
    GROUP BY provider_code, provider_name, period_date
), compared AS (
    SELECT provider_code, provider_name, period_date, breach_rate_pct,
           lag(breach_rate_pct) OVER (PARTITION BY provider_code ORDER BY period_date)
               AS prior_month_breach_rate_pct
    FROM months
)
SELECT *, round(breach_rate_pct - prior_month_breach_rate_pct, 2) AS change_in_breach_rate_pct
FROM compared WHERE prior_month_breach_rate_pct IS NOT NULL ORDER BY provider_code, period_date"""

NATIONAL_ROLLING_BREACH_RATE = f"""
WITH months AS (
    SELECT period_date, {TOTAL_PATIENTS}, {BREACHING_PATIENTS}, {BREACH_RATE} AS rate FROM {WAITS} GROUP BY period_date
)
SELECT period_date, {ROUNDED_BREACH_RATE},
       round((avg(rate) OVER (ORDER BY period_date ROWS 2 PRECEDING))::DECIMAL(30, 11), 2)::DOUBLE
           AS rolling_3month_avg_breach_rate_pct
FROM months ORDER BY period_date"""

LONG_WAIT_LEADERBOARD = f"""
WITH providers AS (
    SELECT provider_code, provider_name, {TOTAL_PATIENTS}, {LONG_WAITERS}
    FROM {LATEST_WAITS} JOIN dim_providers USING (provider_code)
    GROUP BY provider_code, provider_name HAVING total_patients >= 100
)
SELECT *, {rounded_pct('patients_52plus_weeks', 'total_patients')} AS pct_waiting_52plus_weeks,
       rank() OVER (ORDER BY patients_52plus_weeks / total_patients DESC)::INT AS long_wait_rank
FROM providers ORDER BY long_wait_rank, provider_code LIMIT 20"""

REGION_BREACH_RATES = f"""
SELECT region_name, {TOTAL_PATIENTS}, {BREACHING_PATIENTS}, {ROUNDED_BREACH_RATE}
FROM {LATEST_WAITS} JOIN {PROVIDER_REGIONS} USING (provider_code)
GROUP BY region_name ORDER BY breach_rate_pct DESC NULLS LAST"""

ANALYSIS_REPORT_RUN = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({query})"
    for name, query in {
        "national_breach_rate": NATIONAL_BREACH_RATE,
        "provider_breach_leaderboard": PROVIDER_BREACH_LEADERBOARD,
        "specialty_breach_leaderboard": SPECIALTY_BREACH_LEADERBOARD,
        "icb_breach_rates": ICB_BREACH_RATES,
        "provider_monthly_change": PROVIDER_MONTHLY_CHANGE,
        "national_rolling_breach_rate": NATIONAL_ROLLING_BREACH_RATE,
        "long_wait_leaderboard": LONG_WAIT_LEADERBOARD,
        "region_breach_rates": REGION_BREACH_RATES,
    }.items()
)
