"""DuckDB reference queries for the trip jobs."""

from vasculum.jobs.shared_sql import (
    ATTRIBUTION_CTES,
    HAS_COORDINATES,
    IS_CLUSTERED,
    SPECIMEN_CTES,
    SURNAME,
    TRIP_CTES,
    build_components_cte,
    distance_km,
)

TRIP_REPORT = f"""
WITH {ATTRIBUTION_CTES}, {TRIP_CTES}
SELECT cluster_stage1_id, {SURNAME}, year_min, year_max, num_records, habitat, itinerary, collecting_areas, placenames,
       regional_units, hascoordinate_count, hascoordinate_pct, profile_object,
       'https://people.example/' || profile_object AS profile_url, coalesce(listed, 0) AS listed_specimens,
       coalesce(mapped, 0) AS mapped_specimens, coalesce(datasets, 0) AS contributing_datasets
FROM sound LEFT JOIN trip_people USING (cluster_stage1_id)
LEFT JOIN (SELECT cluster_stage1_id, count(*) AS listed, count(*) FILTER ({HAS_COORDINATES}) AS mapped,
                  count(DISTINCT datasetkey) AS datasets FROM specimens GROUP BY ALL) USING (cluster_stage1_id)"""

TRIP_LABELS = f"""
WITH {TRIP_CTES}
SELECT cluster_stage1_id,
       {SURNAME} || ' in ' || year_min || coalesce('\N{EN DASH}' || nullif(year_max, year_min), '') AS label,
       '/cluster/' || cluster_stage1_id AS url, coalesce(num_records > 50, false) AS is_large
FROM sound"""

ITINERARIES = f"""
WITH {SPECIMEN_CTES}
SELECT cluster_stage1_id,
       row_number() OVER (PARTITION BY cluster_stage1_id ORDER BY eventdate NULLS FIRST, gbifid) AS position,
       gbifid, locality, eventdate, hascoordinate
FROM specimens WHERE {IS_CLUSTERED}"""

NUMBER_GAPS = f"""
WITH {SPECIMEN_CTES}
SELECT cluster_stage1_id, lag(serial) OVER (PARTITION BY cluster_stage1_id ORDER BY serial) + 1 AS first_missing,
       serial - 1 AS last_missing, serial - first_missing AS missing_count
FROM (SELECT DISTINCT cluster_stage1_id, serial FROM facts WHERE {IS_CLUSTERED} AND serial IS NOT NULL)
QUALIFY missing_count > 0"""

JOURNEYS = f"""
WITH RECURSIVE {TRIP_CTES},
spans AS (
    SELECT cluster_stage1_id AS node, {SURNAME} AS surname,
           eventdate_day_offset_min AS begins, eventdate_day_offset_max AS ends
    FROM sound WHERE surname IS NOT NULL AND begins <= ends),
links AS (
    SELECT x.node AS a, y.node AS b FROM spans x JOIN spans y USING (surname)
    WHERE greatest(x.begins, y.begins) <= CAST(least(x.ends, y.ends) AS HUGEINT) + 7),
{build_components_cte("spans", "links")}
SELECT node AS cluster_stage1_id, label AS journey_id, count(*) OVER journey AS journey_trips,
       min(begins) OVER journey AS first_day, max(ends) OVER journey AS last_day
FROM spans JOIN lowest USING (node) WINDOW journey AS (PARTITION BY label)"""

TRIP_PROFILE_SUGGESTIONS = f"""
WITH {ATTRIBUTION_CTES}, {TRIP_CTES},
dated AS (
    SELECT cluster_stage1_id AS id, {SURNAME} AS surname, eventdate_day_offset_min AS begins, profile_object
    FROM sound LEFT JOIN trip_people USING (cluster_stage1_id) WHERE begins IS NOT NULL)
SELECT trip.id AS cluster_stage1_id, donor.profile_object AS suggested_profile, donor.id AS donor_trip_id,
       abs(trip.begins - donor.begins) AS days_apart,
       count(DISTINCT donor.profile_object) OVER (PARTITION BY trip.id) AS namesakes
FROM dated trip JOIN dated donor USING (surname) WHERE trip.profile_object IS NULL AND donor.profile_object IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip.id ORDER BY days_apart, donor.id) = 1"""

NOISE_GROUPS = f"""
WITH RECURSIVE {SPECIMEN_CTES},
noise AS (
    SELECT gbifid AS node, surname, eventdate_day_offset AS dated, serial FROM facts
    WHERE cluster_stage1_id = -1 AND surname IS NOT NULL AND dated IS NOT NULL AND serial IS NOT NULL),
neighbours AS (
    SELECT x.node AS a, y.node AS b FROM noise x JOIN noise y USING (surname)
    WHERE abs(CAST(x.dated AS HUGEINT) - y.dated) <= 7 AND abs(x.serial - y.serial) <= 20),
{build_components_cte("noise", "neighbours")}
SELECT node AS gbifid, label AS group_id, count(*) OVER members AS group_size,
       min(dated) OVER members AS first_day, max(dated) OVER members AS last_day
FROM noise JOIN lowest USING (node) WINDOW members AS (PARTITION BY label)"""

REBUILT_SUMMARIES = f"""
WITH {SPECIMEN_CTES}, {TRIP_CTES},
commonest AS (
    SELECT trip, surname FROM facts WHERE surname IS NOT NULL GROUP BY trip, surname
    QUALIFY row_number() OVER (PARTITION BY trip ORDER BY count(*) DESC, surname) = 1),
figures AS (
    SELECT trip, count(*) AS num_records, count(DISTINCT recordedby) AS recordedby_unique,
           count(DISTINCT recordnumber) AS recordnumber_unique, count(DISTINCT eventdate) AS eventdate_unique,
           min(eventdate_day_offset) AS eventdate_day_offset_min, max(eventdate_day_offset) AS eventdate_day_offset_max,
           min(year) AS year_min, max(year) AS year_max, count(DISTINCT countrycode) AS countrycode_unique,
           eventdate_day_offset_max - eventdate_day_offset_min + 1 AS duration_days,
           count(*) FILTER (hascoordinate) AS hascoordinate_count,
           100 * hascoordinate_count / num_records AS hascoordinate_pct,
           100 * count(DISTINCT eventdate_day_offset) / duration_days AS days_active_pct
    FROM facts WHERE trip IS NOT NULL GROUP BY trip)
SELECT trip AS cluster_stage1_id, surname AS {SURNAME}, figures.* EXCLUDE (trip),
       habitat, itinerary, collecting_areas, placenames, regional_units
FROM figures LEFT JOIN commonest USING (trip) LEFT JOIN sound ON sound.cluster_stage1_id = trip"""

ENCOUNTERS = f"""
WITH {SPECIMEN_CTES},
points AS (
    SELECT gbifid, trip, surname, decimallatitude AS y, decimallongitude AS x, eventdate_day_offset AS day
    FROM facts WHERE usable AND trip IS NOT NULL)
SELECT a.trip AS trip_a, b.trip AS trip_b,
       count(DISTINCT a.gbifid) AS specimens_a, count(DISTINCT b.gbifid) AS specimens_b,
       min({distance_km("a.y", "a.x", "b.y", "b.x")}) AS nearest_km,
       min(least(a.day, b.day)) AS first_day, max(greatest(a.day, b.day)) AS last_day,
       bool_or((a.surname = b.surname) IS TRUE) AS same_surname
FROM points a JOIN points b ON b.day BETWEEN CAST(a.day AS HUGEINT) - 30 AND CAST(a.day AS HUGEINT) + 30
WHERE a.trip < b.trip AND {distance_km("a.y", "a.x", "b.y", "b.x")} <= 10 GROUP BY ALL"""
