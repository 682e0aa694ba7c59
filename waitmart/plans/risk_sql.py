"""DuckDB SQL for the risk model inputs."""

from waitmart.plans.common_sql import (
    PROVIDER_REGIONS,
    BREACH_RATE,
    TOTAL_PATIENTS,
    WAITS,
)


def _panel_sql(month_expr: str) -> str:
    return f"""
    SELECT provider_code, provider_name, {month_expr} AS period_date, region_name, {TOTAL_PATIENTS},
           {BREACH_RATE} AS breach_rate_pct
    FROM {WAITS} JOIN {PROVIDER_REGIONS} USING (provider_code)
    GROUP BY ALL HAVING total_patients >= 100"""


_LABEL = "(round(breach_rate_pct - avg(breach_rate_pct) OVER (PARTITION BY period_date), 11) > 0)"

PROVIDER_MONTH_PANEL = _panel_sql("period_date")

_FEATURES_SQL = f"""
SELECT provider_code, period_date, region_name, breach_rate_pct,
       lag(breach_rate_pct) OVER history AS prior_month_breach_rate_pct,
       avg(breach_rate_pct) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS avg_breach_rate_to_date,
       ln(total_patients) AS log_total_patients, {_LABEL}::INT AS is_high_risk,
       CASE WHEN row_number() OVER history = 1 THEN NULL
            WHEN period_date = max(period_date) OVER () THEN 'test' ELSE 'train' END AS data_set
FROM ({PROVIDER_MONTH_PANEL})
WINDOW history AS (PARTITION BY provider_code ORDER BY period_date)"""

RISK_FEATURES = (
    f"SELECT * EXCLUDE (data_set) FROM ({_FEATURES_SQL}) WHERE data_set IS NOT NULL"
)

RISK_SPLIT_SUMMARY = f"WITH featured AS ({_FEATURES_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS data_set, count(*) AS row_count,
           count(DISTINCT provider_code) AS provider_count,
           count(*) FILTER (is_high_risk = 1) AS high_risk_rows,
           min(period_date) AS first_month, max(period_date) AS last_month
    FROM featured WHERE '{name}' IN ('panel', featured.data_set)"""
    for name in ("panel", "train", "test")
)

RISK_DESIGN_MATRIX = f"""
WITH featured AS (
    SELECT * FROM ({_FEATURES_SQL}) WHERE data_set IS NOT NULL
), with_levels AS (
    SELECT *, unnest((SELECT list(DISTINCT region_name) FROM featured WHERE data_set = 'train'))
                  AS region
    FROM featured
), cells AS (
    SELECT provider_code, period_date, feature, data_set, raw
    FROM featured UNPIVOT (raw FOR feature IN (
        prior_month_breach_rate_pct, avg_breach_rate_to_date, log_total_patients))
    UNION ALL
    SELECT provider_code, period_date, 'region_' || region, data_set, (region = region_name)::INT
    FROM with_levels
), moments AS (
    SELECT feature, avg(raw) AS mean, stddev_pop(raw) AS deviation
    FROM cells WHERE data_set = 'train' GROUP BY feature
)
SELECT provider_code, period_date, feature, data_set,
       (raw - mean) / if(deviation > 1e-9, deviation, 1) AS scaled_value
FROM cells JOIN moments USING (feature)"""

HIGH_RISK_STREAKS = f"""
WITH panel AS ({_panel_sql("date_trunc('month', period_date)::DATE")}
), risky AS (
    SELECT provider_code, period_date FROM panel QUALIFY {_LABEL}
), firsts(provider_code, first_month) AS (
    SELECT * FROM risky
    EXCEPT SELECT provider_code, (period_date + INTERVAL 1 MONTH)::DATE FROM risky
), lasts AS (
    SELECT * FROM risky
    EXCEPT SELECT provider_code, (period_date - INTERVAL 1 MONTH)::DATE FROM risky
)
SELECT provider_code, first_month, min(period_date) AS last_month,
       (date_diff('month', first_month, last_month) + 1)::INT AS month_count,
       last_month = (SELECT max(period_date) FROM panel) AS ongoing
FROM firsts JOIN lasts USING (provider_code)
WHERE period_date >= first_month GROUP BY provider_code, first_month"""
