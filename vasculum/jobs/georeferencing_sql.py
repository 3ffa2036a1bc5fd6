"""DuckDB reference queries for the georeferencing jobs."""

from vasculum.jobs.shared_sql import SPECIMEN_CTES, distance_km, tokens

IMPUTED_COORDINATES = f"""
WITH {SPECIMEN_CTES},
choices AS (
    SELECT gbifid,
           CASE WHEN usable THEN 'specimen' WHEN by_event IS NOT NULL THEN 'collecting_event'
                WHEN by_day IS NOT NULL THEN 'collector_day' ELSE 'none' END AS coordinate_source,
           CASE WHEN usable THEN gbifid ELSE coalesce(by_event, by_day) END AS donor_gbifid
    FROM facts
    LEFT JOIN (SELECT trip, event_key, min(gbifid) AS by_event FROM facts WHERE usable GROUP BY ALL)
        USING (trip, event_key)
    LEFT JOIN (SELECT trip, surname, eventdate_day_offset, min(gbifid) AS by_day FROM facts WHERE usable GROUP BY ALL)
        USING (trip, surname, eventdate_day_offset))
SELECT choices.*, decimallatitude AS latitude, decimallongitude AS longitude
FROM choices LEFT JOIN occurrences donor ON donor.gbifid = donor_gbifid"""

_LOCALITY_KEY_CTES = f"""{SPECIMEN_CTES},
worded AS (
    SELECT *, array_to_string({tokens("locality")}, ' ') AS locality_key FROM facts
    WHERE countrycode IS NOT NULL AND locality_key <> '')"""

WORKLIST = f"""
WITH {_LOCALITY_KEY_CTES}
SELECT countrycode, locality_key, count(*) FILTER (NOT usable) AS unlocated, count(*) FILTER (usable) AS located,
       count(DISTINCT datasetkey) FILTER (NOT usable) AS datasets, count(DISTINCT trip) FILTER (NOT usable) AS trips,
       row_number() OVER (PARTITION BY countrycode ORDER BY unlocated DESC, locality_key) AS position
FROM worded GROUP BY countrycode, locality_key HAVING unlocated > 0"""

# All matches that meet the similarity threshold. The job returns one of them for each locality without coordinates.
ALL_SIMILAR_LOCALITIES = f"""
WITH {_LOCALITY_KEY_CTES},
localities AS (
    SELECT countrycode, locality_key, min(gbifid) FILTER (usable) AS donor_gbifid,
           list_distinct(string_split(locality_key, ' ')) AS words
    FROM worded GROUP BY countrycode, locality_key)
SELECT countrycode, x.locality_key, y.locality_key AS matched_locality_key,
       len(list_intersect(x.words, y.words)) / len(list_distinct(x.words || y.words)) AS similarity, y.donor_gbifid
FROM localities x JOIN localities y USING (countrycode)
WHERE x.donor_gbifid IS NULL AND y.donor_gbifid IS NOT NULL AND similarity >= 0.7"""

GAZETTEER = f"""
WITH {_LOCALITY_KEY_CTES},
centres AS (
    SELECT countrycode, locality_key, count(*) AS point_count,
           list_sort(list(decimallatitude))[(point_count + 1) // 2] AS latitude,
           list_sort(list(decimallongitude))[(point_count + 1) // 2] AS longitude
    FROM worded WHERE usable GROUP BY countrycode, locality_key),
measured AS (
    SELECT centres.*, datasetkey, {distance_km("decimallatitude", "decimallongitude", "latitude", "longitude")} AS km
    FROM worded JOIN centres USING (countrycode, locality_key) WHERE usable)
SELECT countrycode, locality_key, point_count, latitude, longitude,
       list_sort(list(km))[(point_count + 1) // 2] AS spread_km, count(*) FILTER (km <= 10) AS agreeing_points,
       count(DISTINCT datasetkey) FILTER (km <= 10) AS agreeing_datasets
FROM measured GROUP BY countrycode, locality_key, point_count, latitude, longitude"""
