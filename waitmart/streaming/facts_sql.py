"""DuckDB SQL for the expected streaming aggregates once all facts have arrived."""

from waitmart.plans.breakdowns_sql import REGION_BREACH_TREND
from waitmart.plans.common_sql import (
    BREACHING_PATIENTS,
    LONG_WAITERS,
    ROUNDED_BREACH_RATE,
    TOTAL_PATIENTS,
    WAITS,
)
from waitmart.plans.quality_sql import UNKNOWN_BAND, UNKNOWN_PROVIDER, UNKNOWN_SPECIALTY

STREAM_REGION_BREACH_RATES = REGION_BREACH_TREND

STREAM_PROVIDER_LATEST_STATUS = f"""
SELECT provider_code, period_date, {TOTAL_PATIENTS}, {BREACHING_PATIENTS}, {LONG_WAITERS}, {ROUNDED_BREACH_RATE}
FROM {WAITS} GROUP BY provider_code, period_date
QUALIFY period_date = max(period_date) OVER (PARTITION BY provider_code)"""

STREAM_LOAD_MONITOR = f"""
SELECT period_date, make_timestamp(epoch_us(created_at))::DATE AS load_day, count(*) AS fact_rows,
       {TOTAL_PATIENTS},
       count(*) FILTER ({UNKNOWN_PROVIDER} OR {UNKNOWN_SPECIALTY} OR {UNKNOWN_BAND}) AS orphan_rows
FROM fact_waits GROUP BY period_date, load_day"""
