"""DuckDB SQL fragments shared by the ``*_sql`` modules."""


def rounded_pct(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage, rounded half-up to two decimal places."""
    hundredths = f"(abs({numerator})::HUGEINT * 20000 + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"(sign({numerator}) * sign({denominator}) * ({hundredths}))::DOUBLE / 100"


def month(period_text: str) -> str:
    """Return SQL that parses a period string into its month's start date, or null if invalid."""
    month_names = "January|February|March|April|May|June|July|August|September|October|November|December"
    return f"""CASE WHEN regexp_full_match({period_text}, '(RTT-)?(?i:{month_names})-[0-9]{{4}}')
        THEN try_strptime(replace({period_text}, 'RTT-', ''), '%B-%Y')::DATE END"""


def count(cell: str) -> str:
    """Return SQL that parses a band cell into an integer count, or null if invalid."""
    return rf"TRY_CAST(regexp_extract({cell}, '^ *([0-9]{{1,9}})(\.0)? *$', 1) AS INT)"


TOTAL_PATIENTS = "sum(patient_count)::BIGINT AS total_patients"
BREACHING_PATIENTS = (
    "sum(if(breach_flag, patient_count, 0))::BIGINT AS breaching_patients"
)
LONG_WAITERS = (
    "sum(if(band_lower >= 52, patient_count, 0))::BIGINT AS patients_52plus_weeks"
)
BREACH_RATE = "100 * sum(if(breach_flag, patient_count, 0))::DOUBLE / nullif(sum(patient_count), 0)"
ROUNDED_BREACH_RATE = (
    f"{rounded_pct('breaching_patients', 'total_patients')} AS breach_rate_pct"
)

IS_LATEST = "period_date = (SELECT max(period_date) FROM fact_waits)"
WAITS = "(SELECT * FROM fact_waits JOIN dim_weeks_bands USING (band_id))"
LATEST_WAITS = f"(SELECT * FROM {WAITS} WHERE {IS_LATEST})"
PROVIDER_REGIONS = """(
    SELECT provider_code, provider_name, region_name
    FROM dim_providers
    JOIN dim_icb_region_map ON provider_parent_code = icb_code
    JOIN dim_regions USING (region_code))"""

IS_FULL_EXTRACT = "ends_with(file_name, '-full-extract.csv')"
IS_DETAIL = "treatment_function_code IS DISTINCT FROM 'C_999'"
DATED_ROWS = f"(SELECT *, {month('period_text')} AS period_date FROM extract_rows)"
BAND_IDS = "(SELECT band_label, min(band_id) AS band_id FROM dim_weeks_bands GROUP BY band_label)"
CELLS = rf"""(
    SELECT row_id, cell, {count('cell')} AS patient_count,
           regexp_replace(
               regexp_replace(band_column, '^gt_0*([0-9]+)_to_0*([0-9]+)_weeks$', '\1 to \2 weeks'),
               '^gt_0*([0-9]+)_weeks$', '\1 plus weeks') AS band_label
    FROM extract_rows UNPIVOT (cell FOR band_column IN (COLUMNS('^gt_'))))"""

_COMPLETE_LOOKUP = """region_lookup WHERE icb_code IS NOT NULL AND icb_name IS NOT NULL
    AND region_code IS NOT NULL AND region_name IS NOT NULL"""
NEW_ICB_MAP = f"""(
    SELECT icb_code, icb_name, region_code FROM {_COMPLETE_LOOKUP}
    QUALIFY row_number() OVER (PARTITION BY icb_code ORDER BY object_id) = 1)"""
NEW_REGIONS = f"""(
    SELECT region_code, region_name FROM {_COMPLETE_LOOKUP}
    QUALIFY row_number() OVER (PARTITION BY region_code ORDER BY object_id) = 1)"""
