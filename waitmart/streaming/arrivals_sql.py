"""DuckDB SQL for the expected result of the streaming load once all extracts have arrived."""

from waitmart.plans.common_sql import BAND_IDS, TOTAL_PATIENTS
from waitmart.plans.loading_sql import IS_STORED, first_files_sql, load_ctes

STREAM_MONTHLY_LOAD = f"""{load_ctes(first_files_sql(f'NOT {IS_STORED}', 'arrival, file_name'))}
SELECT period_date, provider_code, count(*) AS fact_rows, {TOTAL_PATIENTS}
FROM cells JOIN {BAND_IDS} USING (band_label) GROUP BY ALL"""
