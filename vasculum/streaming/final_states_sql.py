"""DuckDB reference queries for the expected state of each stream's table after all input has been processed."""

from vasculum.jobs.matching_sql import RECONCILED_EVENTS
from vasculum.jobs.shared_sql import (
    ATTRIBUTION_CTES,
    IS_CLUSTERED,
    SURNAME,
    VERIFICATION_CTES,
    extract_person_id,
    main_number,
    build_verification_ctes,
)
from vasculum.jobs.updates_sql import CURRENT_CLAIMS, MERGED_SPECIMENS, IS_VALID_CHANGE

VERIFIED_CLAIMS = (
    f"WITH {VERIFICATION_CTES} SELECT gbifid, object, cluster_stage1_id FROM verified"
)

SPECIMEN_ATTRIBUTIONS = f"""
WITH {build_verification_ctes(f"({CURRENT_CLAIMS})")}
SELECT gbifid, count(*) AS claim_count, CASE WHEN count(*) = 1 THEN min(object) END AS profile_id
FROM verified GROUP BY gbifid"""

TRIP_VERDICTS = f"""
WITH {ATTRIBUTION_CTES}
SELECT cluster_stage1_id, count(*) AS evidence_rows,
       count(DISTINCT object) AS people, count(DISTINCT surname) AS surnames,
       profile_object, CASE WHEN profile_object IS NULL THEN 'conflict' ELSE 'attributed' END AS status
FROM evidence LEFT JOIN trip_people USING (cluster_stage1_id) GROUP BY ALL"""

EVENT_KEYS = f"""
SELECT gbifid,
       {SURNAME} || ' ' || {main_number("recordnumber_mainnumber")} || ' ' || year AS reconciliation_backend_key,
       line_id
FROM ({MERGED_SPECIMENS}) WHERE {IS_CLUSTERED} AND reconciliation_backend_key IS NOT NULL"""

ANSWERS = f"""
WITH found AS ({RECONCILED_EVENTS})
SELECT request_id, (SELECT count(*) FROM found WHERE found.request_id = r.request_id) AS candidates,
       gbifid, score, coalesce(is_match, false) AS is_match
FROM lookup_requests r LEFT JOIN (FROM found WHERE position = 1) USING (request_id) WHERE service = 'reconcile'"""

DAILY_ACTIVITY = f"""
SELECT CAST(changed_at AS DATE) AS activity_date, {extract_person_id("object")} AS object,
       count(DISTINCT change_id) FILTER (change_kind = 'add') AS added,
       count(DISTINCT change_id) FILTER (change_kind = 'remove') AS removed
FROM claim_changes WHERE {IS_VALID_CHANGE} AND received_at <= changed_at + INTERVAL 168 HOURS GROUP BY 1, 2"""
