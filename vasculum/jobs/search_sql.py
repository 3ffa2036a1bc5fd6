"""DuckDB reference queries for the expected output of the search jobs."""

from vasculum.jobs.shared_sql import SURNAME, TRIP_CTES, tokens

_SPECIMEN_TOKENS = f"(SELECT gbifid, {tokens('locality')} || {tokens('recordedby')} AS held FROM occurrences)"
_TRIP_TOKENS = f"""(
    SELECT cluster_stage1_id, {SURNAME},
           {tokens("habitat")} || {tokens("itinerary")} || {tokens("collecting_areas")} AS held FROM sound)"""


def _build_search_join(service: str, tokens_subquery: str) -> str:
    return f"""
(SELECT DISTINCT query_text, {tokens("query_text")} AS words FROM lookup_requests WHERE service = '{service}')
JOIN (SELECT *, unnest(list_distinct(held)) AS word FROM {tokens_subquery}) ON word = words[1] WHERE list_has_all(held, words)"""


VOCABULARY = f"""
WITH {TRIP_CTES}
SELECT source, token, count(DISTINCT id) AS row_count, count(*) AS mention_count
FROM (SELECT 'occ' AS source, gbifid AS id, unnest(held) AS token FROM {_SPECIMEN_TOKENS}
      UNION ALL SELECT 'cluster', cluster_stage1_id, unnest(held) FROM {_TRIP_TOKENS})
GROUP BY ALL"""

SPECIMEN_MATCHES = f"SELECT query_text, gbifid FROM {_build_search_join('search_specimens', _SPECIMEN_TOKENS)}"

TRIP_MATCHES = f"""
WITH {TRIP_CTES}
SELECT query_text, cluster_stage1_id, {SURNAME} FROM {_build_search_join("search_trips", _TRIP_TOKENS)}"""
