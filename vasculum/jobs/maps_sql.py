"""DuckDB reference queries for the expected output of the map jobs."""

from vasculum.jobs.shared_sql import (
    HAS_COORDINATES,
    COORDINATES_IN_RANGE,
    IS_CLUSTERED,
    SPECIMEN_CTES,
)

TRIP_POINTS = f"""
WITH {SPECIMEN_CTES}
SELECT cluster_stage1_id, gbifid, decimallatitude, decimallongitude,
       concat(surname, ' - ', main_number, ' (GBIF ID: ', gbifid, ')') AS label
FROM facts WHERE {IS_CLUSTERED} AND {HAS_COORDINATES}"""

TRIP_EXTENTS = f"""
WITH {SPECIMEN_CTES}
SELECT cluster_stage1_id, count(*) FILTER (mapped) AS point_count,
       min(decimallatitude) FILTER (mapped) AS min_latitude, max(decimallatitude) FILTER (mapped) AS max_latitude,
       min(decimallongitude) FILTER (mapped) AS min_longitude, max(decimallongitude) FILTER (mapped) AS max_longitude
FROM (SELECT *, {HAS_COORDINATES} AS mapped FROM specimens) WHERE {IS_CLUSTERED} GROUP BY cluster_stage1_id"""

GRID_MARKERS = f"""
WITH {SPECIMEN_CTES}
SELECT zoom, CAST(floor(decimallongitude / size) AS BIGINT) AS cell_x,
       CAST(floor(decimallatitude / size) AS BIGINT) AS cell_y,
       count(*) AS specimens, count(DISTINCT trip) AS trips,
       avg(decimallatitude) AS marker_latitude, avg(decimallongitude) AS marker_longitude
FROM (SELECT *, unnest(range(1, 4)) AS zoom, unnest([8, 1, 0.125]) AS size FROM facts) WHERE {COORDINATES_IN_RANGE} GROUP BY ALL"""

COORDINATE_OUTLIERS = f"""
WITH {SPECIMEN_CTES},
points AS (
    SELECT gbifid, cluster_stage1_id, decimallatitude AS y, decimallongitude AS x FROM specimens
    WHERE {IS_CLUSTERED} AND {COORDINATES_IN_RANGE}),
centres AS (
    SELECT cluster_stage1_id, list_sort(list(y))[(count(*) + 1) // 2] AS centre_latitude,
           list_sort(list(x))[(count(*) + 1) // 2] AS centre_longitude
    FROM points GROUP BY cluster_stage1_id HAVING count(*) >= 5)
SELECT gbifid, cluster_stage1_id, centre_latitude, centre_longitude,
       2 * 6371 * asin(least(1, sqrt(sin(radians(y - centre_latitude) / 2) ^ 2
           + cos(radians(y)) * cos(radians(centre_latitude))
             * sin(radians(x - centre_longitude) / 2) ^ 2))) AS distance_km
FROM points JOIN centres USING (cluster_stage1_id) WHERE distance_km > 200"""
