"""DuckDB reference queries for the expected output of the lookup jobs."""

from vasculum.jobs.shared_sql import (
    ATTRIBUTION_CTES,
    SPECIMEN_CTES,
    SURNAME,
    TRIP_CTES,
    edit_distance,
    main_number,
    parse_integer,
)

LOCATED_SPECIMENS = f"""
WITH {SPECIMEN_CTES}
SELECT request_id,
       '{{"href":"https://specimens.example/occurrence/' || gbifid || '","label":' || gbifid || '}}' AS link,
       gbifid, scientificname, eventdate, locality, recordedby, recordnumber
FROM lookup_requests r JOIN facts f
  ON surname = collector_surname AND main_number = {main_number("record_number")} AND f.year = r.year
WHERE service = 'locate'"""

NEAR_MISSES = f"""
WITH {SPECIMEN_CTES},
pairs AS (
    SELECT request_id, gbifid, lower(trim(collector_surname, ' ')) AS a, lower(trim(surname, ' ')) AS b,
           CAST(f.year AS HUGEINT) - r.year AS apart
    FROM lookup_requests r JOIN facts f ON main_number = {main_number("record_number")}
    WHERE service = 'locate' AND abs(apart) <= 1 AND request_id NOT IN (SELECT request_id FROM ({LOCATED_SPECIMENS})))
SELECT request_id, gbifid, {edit_distance("a", "b")} AS name_distance, CAST(apart AS BIGINT) AS year_difference
FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL AND name_distance <= 1"""

ACTIVE_TRIPS = f"""
WITH {TRIP_CTES}
SELECT year, '{{"href":"/cluster/' || cluster_stage1_id || '","label":' || cluster_stage1_id || '}}' AS link,
       cluster_stage1_id, {SURNAME}, year_min, year_max
FROM (SELECT DISTINCT year FROM lookup_requests WHERE service = 'who_was_there')
JOIN sound ON year BETWEEN year_min AND year_max"""

COLLECTORS_BY_YEAR = f"""
WITH {ATTRIBUTION_CTES}, {TRIP_CTES}
SELECT year, {SURNAME}, profile_object, count(*) AS trips, CAST(sum(coalesce(num_records, 0)) AS BIGINT) AS records
FROM (SELECT DISTINCT year FROM occurrences) JOIN sound ON year BETWEEN year_min AND year_max
LEFT JOIN trip_people USING (cluster_stage1_id) GROUP BY ALL"""

SPECIMENS_OF_TRIPS = f"""
WITH {SPECIMEN_CTES}
SELECT cluster_stage1_id, gbifid, scientificname, recordedby, recordnumber, eventdate, locality, times_requested
FROM specimens JOIN (SELECT {parse_integer("cluster_id")} AS cluster_stage1_id, count(*) AS times_requested
                     FROM lookup_requests WHERE service = 'trip' GROUP BY ALL) USING (cluster_stage1_id)"""

SPECIMEN_DETAILS = f"""
WITH {SPECIMEN_CTES}
SELECT gbifid, 'https://specimens.example/occurrence/' || gbifid AS url,
       scientificname, recordedby, eventdate, locality, countrycode, basisofrecord, institutionid, datasetkey,
       decimallatitude, decimallongitude, cluster_stage1_id,
       coalesce(cluster_stage1_id > -1, false) AS in_trip,
       CASE WHEN in_trip THEN '/cluster/' || cluster_stage1_id END AS trip_url
FROM specimens"""
