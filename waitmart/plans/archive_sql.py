"""DuckDB SQL reference implementations of the archive queries."""

from waitmart.plans.common_sql import BAND_IDS, IS_FULL_EXTRACT, count, month
from waitmart.sources.schemas import EXTRACT_HEADERS

_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'


def _fields(line: str) -> str:
    return f"""CASE WHEN regexp_full_match(',' || {line}, '(?:,{_FIELD})*') THEN [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || {line}, ',{_FIELD}', 1)] END"""


_HEADERS = """[
    if(regexp_full_match(h, '"(?:[^"]|"")*"'), replace(h[2:-2], '""', '"'), replace(h, '"', ''))
    FOR h IN regexp_extract_all(
        ',' || regexp_replace(header_line, '^' || chr(65279), ''), ',((?:"[^"]*"?|[^,"]+)*)', 1)]"""

_TEXTS = ", ".join(
    f"first(content ORDER BY header_position) FILTER (header = '{header}') AS {field}"
    for field, header in EXTRACT_HEADERS.items()
)

PARSED = f"""
WITH files AS (
    SELECT file_name, {_HEADERS} AS headers FROM archive_files
), headers AS (
    SELECT file_name, unnest(headers) AS header,
           generate_subscripts(headers, 1)::INT AS header_position
    FROM files
), bounds AS (
    SELECT *,
           TRY_CAST(regexp_extract(header, '^Gt ([0-9]+)( To [0-9]+)? Weeks', 1) AS INT) AS low,
           TRY_CAST(regexp_extract(header, '^Gt [0-9]+ To ([0-9]+) Weeks', 1) AS INT) AS high,
           low || coalesce(' to ' || high, ' plus') || ' weeks' AS band_label
    FROM headers WHERE regexp_matches(header, '^Gt [0-9]')
), bands AS (
    SELECT bounds.*, band_id FROM bounds LEFT JOIN {BAND_IDS} USING (band_label)
), lines AS (
    SELECT line_id, file_name, headers, {_fields('line_text')} AS fields,
           coalesce(len(fields) = len(headers), false) AS well_formed
    FROM archive_lines JOIN files USING (file_name) WHERE {IS_FULL_EXTRACT} AND line_text <> ''
), contents AS (
    SELECT line_id, file_name, unnest(headers) AS header,
           generate_subscripts(fields, 1) AS header_position,
           unnest([if(f IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), NULL, f) FOR f IN fields])
               AS content
    FROM lines WHERE well_formed
), records AS (
    SELECT line_id, {_TEXTS},
           (count(content) FILTER (regexp_matches(header, '^Gt [0-9]')))::INT AS filled_band_cells
    FROM contents GROUP BY line_id
)"""

CSV_READ_BY_HEADER = f"""{PARSED}
SELECT line_id, file_name, well_formed, records.* EXCLUDE (line_id)
FROM lines LEFT JOIN records USING (line_id)"""

WEEK_BANDS_FROM_HEADERS = f"""{PARSED}
SELECT file_name, header_position, header AS source_column, band_label, low AS band_lower,
       high AS band_upper, low >= 18 AS breach_flag, band_id
FROM bands"""

BAND_HEADER_DRIFT = f"""{PARSED}, column_sums AS (
    SELECT file_name, header_position, sum({count('content')}) AS patients
    FROM contents JOIN records USING (line_id)
    WHERE treatment_function_code IS DISTINCT FROM 'C_999' GROUP BY ALL
), lacking AS (
    SELECT file_name, unnest((SELECT list(band_label) FROM dim_weeks_bands)) AS band FROM files
    EXCEPT SELECT file_name, band_label FROM bands
)
SELECT file_name, if(band_label IS NULL, 'unparsable', 'unknown') AS issue,
       coalesce(band_label, header) AS band, coalesce(sum(patients), 0)::BIGINT AS patients
FROM bands LEFT JOIN column_sums USING (file_name, header_position)
WHERE band_id IS NULL AND {IS_FULL_EXTRACT} GROUP BY ALL
UNION ALL
SELECT file_name, 'missing', band, 0 FROM lacking WHERE {IS_FULL_EXTRACT}"""

ARCHIVE_BACKFILL = f"""{PARSED}, usable_bands AS (
    SELECT file_name, band_id, min(header_position) AS header_position FROM bands
    WHERE file_name NOT IN (SELECT file_name FROM bands WHERE band_id IS NULL) GROUP BY ALL
), long_rows AS (
    SELECT line_id, band_id, {month('period_text')} AS period_date,
           provider_org_code AS provider_code, commissioner_org_code AS commissioner_code,
           treatment_function_code, rtt_part_type, {count('content')} AS patient_count
    FROM contents JOIN usable_bands USING (file_name, header_position) JOIN records USING (line_id)
)
SELECT * FROM long_rows
WHERE period_date IS NOT NULL AND period_date NOT IN (SELECT period_date FROM fact_waits)
  AND provider_code IS NOT NULL AND rtt_part_type IS NOT NULL
  AND treatment_function_code <> 'C_999' AND patient_count > 0"""
