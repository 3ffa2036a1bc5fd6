"""DuckDB reference queries for the expected output of the key-building and matching jobs."""

from vasculum.jobs.shared_sql import SPECIMEN_CTES, edit_distance, tokens

EVENT_KEYS = f"""
WITH {SPECIMEN_CTES}
SELECT gbifid, event_key AS reconciliation_backend_key FROM facts WHERE event_key IS NOT NULL"""

COLLECTOR_DAY_KEYS = f"""
WITH {SPECIMEN_CTES}
SELECT cluster_stage1_id, surname || ' ' || eventdate AS reconciliation_backend_key
FROM facts WHERE trip IS NOT NULL AND reconciliation_backend_key IS NOT NULL"""

FIRST_PER_EVENT_KEY = f"""
SELECT reconciliation_backend_key, min(gbifid) AS gbifid, count(*) AS specimens FROM ({EVENT_KEYS}) GROUP BY ALL"""

RECONCILED_EVENTS = f"""
WITH keyed AS (
    SELECT gbifid, reconciliation_backend_key AS name, {tokens("reconciliation_backend_key")} AS held
    FROM ({EVENT_KEYS})),
asked AS (
    SELECT request_id, max_results, {tokens("query_text")} AS words FROM lookup_requests WHERE service = 'reconcile'),
candidates AS (
    SELECT request_id, max_results, gbifid, name, array_to_string(words, ' ') AS a, array_to_string(held, ' ') AS b
    FROM asked JOIN (SELECT *, unnest(list_distinct(held)) AS word FROM keyed) ON word = words[1]
    WHERE list_has_all(held, words)),
scored AS (
    SELECT *, greatest(length(a), length(b)) AS n, 100 * (n - {edit_distance("a", "b")}) // n AS score FROM candidates)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, gbifid) AS position, gbifid, name,
       'collectingEvent' AS candidate_type, score, a = b AS is_match,
       'https://specimens.example/occurrence/' || gbifid AS url
FROM scored QUALIFY position <= least(coalesce(max_results, 5), 5)"""

NOISE_TRIP_SUGGESTIONS = f"""
WITH {SPECIMEN_CTES},
best AS (
    SELECT reconciliation_backend_key, cluster_stage1_id AS suggested_trip_id, count(*) AS supporting_specimens,
           count(*) OVER (PARTITION BY reconciliation_backend_key) AS candidate_trips
    FROM ({COLLECTOR_DAY_KEYS}) GROUP BY reconciliation_backend_key, cluster_stage1_id
    QUALIFY row_number() OVER (PARTITION BY reconciliation_backend_key ORDER BY count(*) DESC, cluster_stage1_id) = 1)
SELECT gbifid, suggested_trip_id, supporting_specimens, candidate_trips
FROM facts JOIN best ON reconciliation_backend_key = surname || ' ' || eventdate WHERE trip IS NULL"""

KEY_LAYOUTS = f"""
WITH {SPECIMEN_CTES},
keyed AS (
    SELECT layout, trip, key, arg_min(trip, gbifid) OVER same_key AS first_trip,
           count(*) OVER same_key AS holders, count(DISTINCT trip) OVER same_key AS trips
    FROM (SELECT gbifid, trip, unnest(['rb_rn_yr', 'rb_rn', 'rb_day']) AS layout,
                 unnest([event_key, surname || ' ' || main_number, surname || ' ' || eventdate]) AS key
          FROM facts WHERE trip IS NOT NULL)
    WINDOW same_key AS (PARTITION BY layout, key))
SELECT layout, count(key) AS keyed_specimens, count(trip) - count(key) AS unkeyed_specimens,
       count(DISTINCT key) AS distinct_keys, count(DISTINCT key) FILTER (holders > 1) AS shared_keys,
       count(DISTINCT key) FILTER (trips > 1) AS ambiguous_keys,
       count(key) FILTER (trip <> first_trip) AS misdirected_specimens
FROM (VALUES ('rb_rn_yr'), ('rb_rn'), ('rb_day')) layouts(layout) LEFT JOIN keyed USING (layout) GROUP BY layout"""
