"""DuckDB SQL for the region reload impact report."""

from waitmart.plans.common_sql import IS_LATEST, NEW_ICB_MAP, TOTAL_PATIENTS

REGION_RELOAD_IMPACT = f"""
WITH latest AS (SELECT provider_code, {TOTAL_PATIENTS} FROM fact_waits WHERE {IS_LATEST} GROUP BY ALL)
SELECT provider_code, provider_parent_code,
       stored.region_code AS old_region_code, fresh.region_code AS new_region_code,
       CASE WHEN old_region_code IS NULL THEN 'gained' WHEN new_region_code IS NULL THEN 'lost'
            ELSE 'moved' END AS change_type,
       coalesce(total_patients, 0) AS latest_patients
FROM dim_providers
LEFT JOIN dim_icb_region_map stored ON stored.icb_code = provider_parent_code
LEFT JOIN {NEW_ICB_MAP} fresh ON fresh.icb_code = provider_parent_code
LEFT JOIN latest USING (provider_code)
WHERE stored.region_code IS DISTINCT FROM fresh.region_code"""
