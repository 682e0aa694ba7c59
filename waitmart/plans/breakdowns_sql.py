"""DuckDB SQL reference implementations of the breakdown queries."""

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

PART_TYPE_BREACH_RATES = f"""
WITH parts AS (
    SELECT period_date, rtt_part_type, {TOTAL_PATIENTS}, {BREACHING_PATIENTS} FROM {WAITS} GROUP BY ALL
), months AS (
    SELECT period_date, sum(patient_count) AS month_total FROM {WAITS} GROUP BY ALL
)
SELECT parts.*, {ROUNDED_BREACH_RATE}, {rounded_pct('total_patients', 'month_total')} AS share_of_month_pct
FROM parts JOIN months USING (period_date)"""

COMMISSIONER_BREACH_RATES = f"""
SELECT commissioner_code, commissioner_name, count(DISTINCT provider_code) AS provider_count,
       {TOTAL_PATIENTS}, {BREACHING_PATIENTS}, {ROUNDED_BREACH_RATE}
FROM {LATEST_WAITS} LEFT JOIN dim_commissioners USING (commissioner_code)
GROUP BY commissioner_code, commissioner_name"""

REGION_BREACH_TREND = f"""
SELECT period_date, region_name, {TOTAL_PATIENTS}, {BREACHING_PATIENTS}, {ROUNDED_BREACH_RATE}
FROM {WAITS} JOIN {PROVIDER_REGIONS} USING (provider_code) GROUP BY period_date, region_name"""

BREACH_RATE_CHANGE_BY_SPECIALTY = f"""
WITH lists AS (
    SELECT period_date AS listed, treatment_function_code, {BREACH_RATE} AS rate,
           sum(patient_count) / sum(sum(patient_count)) OVER (PARTITION BY period_date) AS weight
    FROM {WAITS} GROUP BY period_date, treatment_function_code HAVING sum(patient_count) > 0
), steps AS (
    SELECT listed AS period_date, lag(listed) OVER (ORDER BY listed) AS prior_period_date
    FROM lists GROUP BY listed QUALIFY prior_period_date IS NOT NULL
), sides AS (
    SELECT *, if(listed = period_date, 1, -1) AS side
    FROM steps JOIN lists ON listed IN (period_date, prior_period_date)
)
SELECT period_date, prior_period_date, treatment_function_code,
       if(count(*) = 2, sum(side * rate) * avg(weight), 0) AS rate_effect_pct,
       sum(side * weight) * avg(rate) AS mix_effect_pct
FROM sides GROUP BY ALL"""

WAIT_BAND_DISTRIBUTION = f"""
WITH counts AS (
    SELECT period_date, band_id, {TOTAL_PATIENTS} FROM {WAITS} GROUP BY ALL
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT period_date) FROM counts)) AS period_date
    FROM dim_weeks_bands
), running AS (
    SELECT period_date, band_label, band_lower::INT AS band_lower,
           coalesce(total_patients, 0) AS patients,
           (sum(patients) OVER (PARTITION BY period_date ORDER BY grid.band_lower, band_id))::BIGINT
               AS cumulative_patients
    FROM grid LEFT JOIN counts USING (period_date, band_id)
)
SELECT *, 100 * cumulative_patients / nullif(sum(patients) OVER (PARTITION BY period_date), 0)
              AS cumulative_pct
FROM running"""

PROVIDER_WAIT_PERCENTILES = f"""
WITH running AS (
    SELECT provider_code, period_date, band_lower::INT AS weeks, patient_count,
           sum(patient_count) OVER (one_list ORDER BY band_lower) AS so_far,
           sum(patient_count) OVER one_list AS everyone
    FROM {WAITS} JOIN dim_providers USING (provider_code) WHERE patient_count > 0
    WINDOW one_list AS (PARTITION BY provider_code, period_date)
)
SELECT provider_code, period_date, {TOTAL_PATIENTS},
       min(weeks) FILTER (2 * so_far >= everyone) AS median_weeks,
       min(weeks) FILTER (10 * so_far >= 9 * everyone) AS p90_weeks, max(weeks) AS longest_weeks
FROM running GROUP BY ALL HAVING total_patients >= 100"""

DASHBOARD_SUMMARY_TABLE = f"""
SELECT period_date,
       ['region_specialty', 'region', 'specialty', 'national']
           [grouping(region_name, treatment_function_code) + 1] AS level,
       region_name, treatment_function_code, {TOTAL_PATIENTS}, {BREACHING_PATIENTS}, {LONG_WAITERS}, {ROUNDED_BREACH_RATE}
FROM {WAITS} LEFT JOIN {PROVIDER_REGIONS} USING (provider_code)
GROUP BY period_date, CUBE (region_name, treatment_function_code)"""
