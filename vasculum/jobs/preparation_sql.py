"""DuckDB reference queries for the expected output of the preparation jobs."""

from vasculum.jobs.shared_sql import (
    DECIMAL_PATTERN,
    SPECIMEN_CTES,
    TRIP_CTES,
    parse_integer,
)

REPAIRED_OCCURRENCES = f"WITH {SPECIMEN_CTES} FROM specimens"

REPAIRED_TRIP_SUMMARIES = f"""
WITH {TRIP_CTES}
SELECT *, CASE WHEN cluster_stage1_id IS NULL THEN 'missing'
               WHEN count(*) OVER (PARTITION BY cluster_stage1_id) > 1 THEN 'repeated' ELSE 'ok' END AS key_status
FROM summaries"""

_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^"\t][^\t]*|)\t'

PARSED_LINES = f"""
WITH split AS (
    SELECT line_id, line,
           [nullif(CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
            for raw in regexp_extract_all(line || chr(9), '{_FIELD_PATTERN}', 1)] AS texts
    FROM occurrence_lines),
judged AS (
    SELECT line_id,
           CASE WHEN coalesce(line, '') = '' THEN 'blank'
                WHEN split_part(line, chr(9), 1) = 'gbifid' THEN 'header'
                WHEN NOT regexp_full_match(line || chr(9), '(?:{_FIELD_PATTERN})+') THEN 'bad_quoting'
                WHEN len(texts) > 14 THEN 'too_long'
                WHEN {parse_integer("texts[1]")} IS NULL THEN 'bad_id'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN texts END AS f
    FROM split)
SELECT line_id, status, {parse_integer("f[1]")} AS gbifid, {parse_integer("f[2]")} AS cluster_stage1_id,
       f[3] AS recordedby, f[4] AS recordedby_first_familyname, f[5] AS recordnumber_mainnumber, f[6] AS eventdate,
       {parse_integer("f[7]")} AS year, f[8] AS countrycode, f[9] AS locality,
       CASE WHEN regexp_full_match(f[10], {DECIMAL_PATTERN}) THEN TRY_CAST(f[10] AS DOUBLE) END AS decimallatitude,
       CASE WHEN regexp_full_match(f[11], {DECIMAL_PATTERN}) THEN TRY_CAST(f[11] AS DOUBLE) END AS decimallongitude,
       CASE lower(f[12]) WHEN 'true' THEN true WHEN 'false' THEN false END AS hascoordinate,
       f[13] AS scientificname, f[14] AS datasetkey
FROM judged"""
