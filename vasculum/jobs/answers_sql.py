"""DuckDB reference query for the request log job."""

from vasculum.jobs.attribution_sql import ATTRIBUTED_SPECIMENS, TRIP_CONSENSUS
from vasculum.jobs.lookups_sql import (
    LOCATED_SPECIMENS,
    SPECIMENS_OF_TRIPS,
    ACTIVE_TRIPS,
)
from vasculum.jobs.matching_sql import RECONCILED_EVENTS
from vasculum.jobs.search_sql import SPECIMEN_MATCHES, TRIP_MATCHES
from vasculum.jobs.shared_sql import parse_integer

ANSWER_SUMMARIES = f"""
WITH specimen_results AS (
    SELECT request_id, gbifid, gbifid AS rank FROM ({LOCATED_SPECIMENS})
    UNION ALL SELECT request_id, gbifid, position FROM ({RECONCILED_EVENTS})
    UNION ALL SELECT request_id, gbifid, gbifid FROM lookup_requests JOIN ({SPECIMEN_MATCHES}) USING (query_text)
              WHERE service = 'search_specimens'
    UNION ALL SELECT request_id, gbifid, gbifid
              FROM lookup_requests JOIN ({SPECIMENS_OF_TRIPS}) ON cluster_stage1_id = {parse_integer("cluster_id")}
              WHERE service = 'trip'),
trip_results AS (
    SELECT request_id, cluster_stage1_id FROM lookup_requests JOIN ({TRIP_MATCHES}) USING (query_text)
    WHERE service = 'search_trips'
    UNION ALL SELECT request_id, cluster_stage1_id FROM lookup_requests JOIN ({ACTIVE_TRIPS}) USING (year)
              WHERE service = 'who_was_there'),
results AS (
    SELECT request_id, gbifid AS id, rank, profile_id AS person
    FROM specimen_results JOIN ({ATTRIBUTED_SPECIMENS}) USING (gbifid)
    UNION ALL SELECT request_id, cluster_stage1_id, cluster_stage1_id, profile_object
              FROM trip_results LEFT JOIN ({TRIP_CONSENSUS}) USING (cluster_stage1_id))
SELECT request_id, service, count(id) AS result_count, arg_min(id, rank) AS first_id, arg_max(id, rank) AS last_id,
       count(person) AS attributed_results
FROM lookup_requests LEFT JOIN results USING (request_id) GROUP BY ALL"""
