"""DuckDB reference queries for the expected output of the data quality reports."""

from vasculum.jobs.shared_sql import IS_CLUSTERED, SPECIMEN_CTES, SURNAME, TRIP_CTES

_FLAG_COLUMNS = "eventdate_eligible, recordnumber_eligible, recordedby_eligible"

FLAG_DISTRIBUTION = f"""
SELECT flag, flag_value, count(*) AS row_count
FROM occurrences UNPIVOT (flag_value FOR flag IN ({_FLAG_COLUMNS})) GROUP BY ALL"""

FLAG_COMBINATIONS = f"""
SELECT {_FLAG_COLUMNS}, count(*) AS row_count, row_number() OVER (ORDER BY count(*) DESC, {_FLAG_COLUMNS}) AS position
FROM occurrences WHERE COLUMNS('_eligible$') IS NOT NULL GROUP BY {_FLAG_COLUMNS}"""

ELIGIBILITY = f"""
SELECT {_FLAG_COLUMNS}, count(*) AS row_count,
       row_number() OVER (ORDER BY eventdate_eligible NULLS FIRST, recordnumber_eligible NULLS FIRST,
                                   recordedby_eligible NULLS FIRST) AS position
FROM occurrences GROUP BY {_FLAG_COLUMNS}"""

CLUSTERING_STATUS = f"""
WITH {SPECIMEN_CTES}
SELECT {_FLAG_COLUMNS},
       CASE WHEN eventdate_eligible IS FALSE AND recordnumber_eligible IS FALSE AND recordedby_eligible IS FALSE
              THEN 'n/a'
            WHEN cluster_stage1_id = -1 THEN 'noise'
            WHEN cluster_stage1_id >= 0 THEN 'clustered' ELSE 'n/a' END AS status,
       count(*) AS row_count
FROM specimens GROUP BY ALL"""

FACET_COUNTS = f"WITH {SPECIMEN_CTES}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{facet}' AS facet, CAST({facet} AS VARCHAR) AS facet_value, {facet} IS NULL AS is_missing,
               count(*) AS row_count FROM specimens GROUP BY {facet}"""
    for facet in ("cluster_stage1_id", "countrycode", "datasetkey", "year", SURNAME)
)

_KEY_QUERIES = {
    "specimen_id": "SELECT gbifid FROM occurrences",
    "catalog_number": "SELECT catalognumber FROM occurrences",
    "trip_id": "SELECT cluster_stage1_id FROM summaries",
    "profile_id": "SELECT coalesce(orcid, wikidata) FROM profiles",
    "wikidata_id": "SELECT wikidata FROM profiles",
    "event_key": "SELECT event_key FROM facts WHERE event_key IS NOT NULL",
}

KEY_AUDIT = f"WITH {SPECIMEN_CTES}, {TRIP_CTES}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{key_name}' AS key_name, count(*) AS total_rows, count(*) - count(value) AS null_rows,
               count(DISTINCT value) AS distinct_keys, count(DISTINCT value) FILTER (copies > 1) AS repeated_keys,
               count(value) FILTER (copies > 1) AS repeated_rows
        FROM (SELECT value, count(*) OVER (PARTITION BY value) AS copies FROM ({query}) listed(value))"""
    for key_name, query in _KEY_QUERIES.items()
)

SUMMARY_DRIFT = f"""
WITH {SPECIMEN_CTES}, {TRIP_CTES},
actual AS (
    SELECT cluster_stage1_id, count(gbifid) AS actual_records,
           min(year) AS actual_year_min, max(year) AS actual_year_max
    FROM (SELECT cluster_stage1_id FROM specimens UNION SELECT cluster_stage1_id FROM summaries)
    LEFT JOIN specimens USING (cluster_stage1_id) WHERE {IS_CLUSTERED} GROUP BY ALL),
compared AS (
    SELECT a.cluster_stage1_id,
           CASE WHEN NOT EXISTS (FROM summaries WHERE summaries.cluster_stage1_id = a.cluster_stage1_id)
                  THEN 'no_summary'
                WHEN s.cluster_stage1_id IS NULL THEN 'repeated_summary'
                WHEN actual_records = 0 THEN 'no_specimens'
                WHEN num_records IS DISTINCT FROM actual_records THEN 'count_differs'
                WHEN year_min IS DISTINCT FROM actual_year_min OR year_max IS DISTINCT FROM actual_year_max
                  THEN 'years_differ' END AS finding,
           num_records AS stated_records, actual_records, year_min AS stated_year_min, actual_year_min,
           year_max AS stated_year_max, actual_year_max
    FROM actual a LEFT JOIN sound s ON s.cluster_stage1_id = a.cluster_stage1_id)
FROM compared WHERE finding IS NOT NULL"""
