"""DuckDB SQL queries for the provider trend reports."""

from waitmart.plans.common_sql import (
    BREACHING_PATIENTS,
    BREACH_RATE,
    ROUNDED_BREACH_RATE,
    TOTAL_PATIENTS,
    WAITS,
)

PROVIDER_REPORTING_GAPS = """
WITH reported AS (
    SELECT DISTINCT provider_code, date_trunc('month', period_date)::DATE AS period_date
    FROM fact_waits
), missing(provider_code, missing_month) AS (
    SELECT provider_code,
           unnest(generate_series(min(period_date), max(period_date), INTERVAL 1 MONTH))::DATE
    FROM reported GROUP BY provider_code
    EXCEPT SELECT * FROM reported
)
SELECT *, missing_month NOT IN (SELECT period_date FROM reported) AS whole_month_missing
FROM missing"""

PROVIDER_VOLUME_JUMPS = f"""
WITH compared AS (
    SELECT provider_code, period_date, lag(period_date) OVER history AS prior_period_date,
           total_patients, lag(total_patients) OVER history AS prior_total_patients
    FROM (SELECT provider_code, period_date, {TOTAL_PATIENTS} FROM fact_waits GROUP BY ALL)
    WINDOW history AS (PARTITION BY provider_code ORDER BY period_date)
)
SELECT *, CASE WHEN total_patients < prior_total_patients / 2 THEN 'drop'
               WHEN total_patients > prior_total_patients * 2 THEN 'rise' END AS direction
FROM compared
WHERE direction IS NOT NULL AND (total_patients >= 100 OR prior_total_patients >= 100)"""

PROVIDER_SPECIALTY_TREND = f"""
WITH lists AS (
    SELECT provider_code, treatment_function_code,
           date_trunc('month', period_date)::DATE AS period_date, {TOTAL_PATIENTS}, {BREACH_RATE} AS breach_rate_pct
    FROM {WAITS} GROUP BY ALL HAVING total_patients > 0
)
SELECT own.*,
       max(near.breach_rate_pct) FILTER (near.period_date = own.period_date - INTERVAL 1 MONTH)
           AS prior_month_breach_rate_pct,
       avg(near.breach_rate_pct) AS rolling_3month_avg_breach_rate_pct,
       count(*)::INT AS months_averaged
FROM lists own JOIN lists near USING (provider_code, treatment_function_code)
WHERE date_diff('month', near.period_date, own.period_date) BETWEEN 0 AND 2
GROUP BY ALL"""

LEADERBOARD_HISTORY = f"""
WITH ranked AS (
    SELECT period_date, provider_code, {TOTAL_PATIENTS}, {BREACHING_PATIENTS}, {ROUNDED_BREACH_RATE},
           rank() OVER (PARTITION BY period_date ORDER BY {BREACH_RATE} DESC)::INT AS breach_rank
    FROM {WAITS} JOIN dim_providers USING (provider_code)
    GROUP BY period_date, provider_code HAVING total_patients >= 100
), months AS (
    SELECT period_date, lag(period_date) OVER (ORDER BY period_date) AS prior_month
    FROM fact_waits GROUP BY period_date
), leaders AS (
    SELECT * FROM ranked JOIN months USING (period_date)
    QUALIFY row_number() OVER (PARTITION BY period_date ORDER BY breach_rank, provider_code) <= 20
)
SELECT l.period_date, l.provider_code, l.breach_rate_pct, l.breach_rank, r.breach_rank AS prior_rank
FROM leaders l
LEFT JOIN ranked r ON r.provider_code = l.provider_code AND r.period_date = l.prior_month"""

WAITING_LIST_FLOW = f"""
WITH lists AS (
    SELECT provider_code, treatment_function_code, band_lower::INT AS weeks, patient_count,
           date_trunc('month', period_date)::DATE AS first_day
    FROM {WAITS}
), later AS (
    SELECT provider_code, treatment_function_code, first_day AS period_date, weeks < 4 AS is_new,
           weeks AS cohort, sum(patient_count) AS closing
    FROM lists GROUP BY ALL
), earlier AS (
    SELECT provider_code, treatment_function_code,
           (first_day + INTERVAL 1 MONTH)::DATE AS period_date, false AS is_new,
           least(weeks + 4, last_band) AS cohort, sum(patient_count) AS opening
    FROM (SELECT *, (SELECT max(band_lower) FROM dim_weeks_bands) AS last_band FROM lists)
    GROUP BY ALL
), cohorts AS (
    SELECT *, coalesce(closing, 0) - coalesce(opening, 0) AS growth FROM earlier
    FULL JOIN later USING (provider_code, treatment_function_code, period_date, is_new, cohort)
)
SELECT provider_code, treatment_function_code, period_date,
       sum(opening)::BIGINT AS opening_patients,
       sum(if(is_new, closing, 0))::BIGINT AS joined_patients,
       sum(if(is_new, 0, greatest(-growth, 0)))::BIGINT AS left_patients,
       sum(if(is_new, 0, greatest(growth, 0)))::BIGINT AS unexplained_patients,
       sum(closing)::BIGINT AS closing_patients
FROM cohorts GROUP BY ALL HAVING count(opening) > 0 AND count(closing) > 0"""
