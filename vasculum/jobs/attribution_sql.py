"""DuckDB reference queries for the attribution jobs."""

from vasculum.jobs.shared_sql import (
    ATTRIBUTION_CTES,
    HAS_COORDINATES,
    IS_CLUSTERED,
    SURNAME,
    TRIP_CTES,
    VERIFICATION_CTES,
    names_match,
    extract_person_id,
)

ATTRIBUTED_SPECIMENS = (
    f"WITH {VERIFICATION_CTES} FROM specimens LEFT JOIN specimen_people USING (gbifid)"
)

ATTRIBUTED_TRIPS = f"""
WITH {ATTRIBUTION_CTES}, {TRIP_CTES}
SELECT summaries.*, profile_object FROM summaries LEFT JOIN trip_people USING (cluster_stage1_id)"""

CLAIM_EVIDENCE = f"""
WITH {ATTRIBUTION_CTES}
SELECT gbifid, cluster_stage1_id, surname AS {SURNAME}, object, family, given
FROM verified JOIN people USING (object)"""

TRIP_CONSENSUS = f"""
WITH {ATTRIBUTION_CTES}
SELECT DISTINCT ON (cluster_stage1_id) cluster_stage1_id, profile_object, spelling AS {SURNAME}, family, given
FROM trip_people JOIN people ON object = profile_object WHERE {names_match("spelling", "family")}
ORDER BY given IS NULL, family, given"""

TRIP_CONFLICTS = f"""
WITH {ATTRIBUTION_CTES}
SELECT cluster_stage1_id,
       list_sort(list(DISTINCT object)) AS objects,
       list_sort(list(DISTINCT family), 'ASC', 'NULLS FIRST') AS families,
       list_sort(list(DISTINCT given), 'ASC', 'NULLS FIRST') AS givens,
       list_sort(list(DISTINCT surname)) AS surnames
FROM evidence JOIN people USING (object) ANTI JOIN trip_people USING (cluster_stage1_id) GROUP BY ALL"""

CLAIM_MULTIPLICITY = f"""
WITH {VERIFICATION_CTES}
SELECT gbifid, count(*) AS claim_count, count(DISTINCT object) AS people,
       CASE WHEN count(*) = 1 THEN 'single' ELSE 'multiple' END AS multiplicity
FROM verified GROUP BY gbifid"""

CLAIM_PROPOSALS = f"""
WITH {ATTRIBUTION_CTES}
SELECT gbifid, cluster_stage1_id, profile_object AS profile, {names_match(SURNAME, "spelling")} AS surname_agrees,
       (SELECT count(*) FROM collector_claims c WHERE c.gbifid = s.gbifid) AS unverified_claims
FROM specimens s JOIN trip_people USING (cluster_stage1_id) WHERE gbifid NOT IN (SELECT gbifid FROM verified)"""

PUBLISHER_AGREEMENT = f"""
WITH {VERIFICATION_CTES},
compared AS (
    SELECT datasetkey, profile_id,
           theirs = profile_id OR EXISTS (FROM profiles WHERE orcid = theirs AND wikidata = profile_id)
                               OR EXISTS (FROM profiles WHERE wikidata = theirs AND orcid = profile_id) AS same
    FROM (SELECT *, {extract_person_id("recordedbyid")} AS theirs FROM specimens WHERE recordedbyid IS NOT NULL)
    LEFT JOIN specimen_people USING (gbifid))
SELECT datasetkey, count(*) AS supplied, count(*) FILTER (same) AS same_person,
       count(profile_id) FILTER (NOT same) AS other_person, count(*) FILTER (profile_id IS NULL) AS unattributed
FROM compared GROUP BY datasetkey"""

_FUNNEL_STAGES = {
    "collector_claims": "collector_claims",
    "in_download": "collector_claims SEMI JOIN occurrences USING (gbifid)",
    "verified": "verified",
    "single_claim": "verified SEMI JOIN specimen_people USING (gbifid)",
    "trip_evidence": "evidence",
    "trip_consensus": "evidence SEMI JOIN trip_people USING (cluster_stage1_id)",
}

ATTRIBUTION_FUNNEL = f"WITH {ATTRIBUTION_CTES}\n" + "\nUNION ALL\n".join(
    f"""SELECT CAST({stage_no} AS BIGINT) AS stage_no, '{stage}' AS stage, count(*) AS claim_rows,
               count(DISTINCT gbifid) AS specimens, count(DISTINCT object) AS people FROM {relation}"""
    for stage_no, (stage, relation) in enumerate(_FUNNEL_STAGES.items(), start=1)
)

TRIP_CLAIM_COVERAGE = f"""
WITH {VERIFICATION_CTES}
SELECT cluster_stage1_id, count(*) AS specimens, count(*) FILTER (isincluster) AS linked_specimens,
       count(*) FILTER (gbifid IN (SELECT gbifid FROM collector_claims)) AS claimed_specimens,
       count(*) FILTER (gbifid IN (SELECT gbifid FROM verified)) AS verified_specimens,
       100 * linked_specimens / count(*) AS linked_pct, 100 * count(v.gbifid) / count(*) AS verified_pct
FROM specimens LEFT JOIN (SELECT DISTINCT gbifid FROM verified) v USING (gbifid)
WHERE {IS_CLUSTERED} GROUP BY cluster_stage1_id"""

COVERAGE_ROLLUP = f"""
WITH {VERIFICATION_CTES}
SELECT CASE grouping(countrycode, decade) WHEN 0 THEN 'decade' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       countrycode, decade, count(*) AS specimens, count(trip) AS in_trip, count(profile_id) AS attributed,
       count(*) FILTER ({HAS_COORDINATES}) AS located, count(DISTINCT trip) AS trips
FROM (SELECT *, year - (year % 10 + 10) % 10 AS decade FROM facts) LEFT JOIN specimen_people USING (gbifid)
GROUP BY ROLLUP (countrycode, decade)"""
