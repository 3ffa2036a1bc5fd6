"""DuckDB reference queries for the expected output of the linked-table jobs."""

from vasculum.jobs.datasets_sql import DATASET_TABLE
from vasculum.jobs.shared_sql import ATTRIBUTION_CTES, SURNAME, TRIP_CTES, names_match

LINKED_TABLE_CTES = f"""{ATTRIBUTION_CTES}, {TRIP_CTES},
occ AS (FROM specimens LEFT JOIN specimen_people USING (gbifid)),
cluster AS (SELECT sound.*, profile_object FROM sound LEFT JOIN trip_people USING (cluster_stage1_id)),
profile AS (FROM people QUALIFY count(*) OVER (PARTITION BY object) = 1),
dataset AS ({DATASET_TABLE}),
reconcile_rb_rn_yr AS (SELECT gbifid, event_key AS reconciliation_backend_key FROM facts WHERE event_key IS NOT NULL)"""

_HAS_ORPHAN_TRIP_KEY = "cluster_stage1_id IS NOT NULL AND cluster_stage1_id NOT IN (SELECT cluster_stage1_id FROM cluster)"
_HAS_ORPHAN_DATASET_KEY = (
    "datasetkey IS NOT NULL AND datasetkey NOT IN (SELECT datasetkey FROM dataset)"
)
_HAS_ORPHAN_PROFILE_KEY = (
    "profile_object IS NOT NULL AND profile_object NOT IN (SELECT object FROM profile)"
)

LINKED_TABLE_COUNTS = f"""
WITH {LINKED_TABLE_CTES}
SELECT 'occ' AS table_name, count(*) AS published_rows, 0 AS quarantined_rows, count(profile_id) AS attributed_rows,
       count(*) FILTER ({_HAS_ORPHAN_TRIP_KEY} OR {_HAS_ORPHAN_DATASET_KEY}) AS orphan_rows FROM occ
UNION ALL
SELECT 'cluster', count(*), (SELECT count(*) FROM summaries) - count(*), count(profile_object),
       count(*) FILTER ({_HAS_ORPHAN_PROFILE_KEY}) FROM cluster
UNION ALL SELECT 'profile', count(*), (SELECT count(*) FROM people) - count(*), 0, 0 FROM profile
UNION ALL SELECT 'dataset', count(*), 0, 0, 0 FROM dataset
UNION ALL SELECT 'reconcile_rb_rn_yr', count(event_key), 0, 0, 0 FROM facts"""

EDITION_COUNTS = f"""
WITH {ATTRIBUTION_CTES}, {TRIP_CTES},
claimed AS (SELECT verified.*, countrycode FROM verified JOIN occurrences USING (gbifid)),
settled AS (
    SELECT countrycode, cluster_stage1_id, true AS has_person
    FROM (SELECT countrycode, cluster_stage1_id, min(object) AS person, min(surname) AS spelling FROM claimed
          GROUP BY ALL HAVING count(DISTINCT object) = 1 AND count(DISTINCT surname) = 1)
    WHERE EXISTS (FROM people WHERE object = person AND {names_match("spelling", "family")}))
SELECT countrycode, count(*) AS specimens,
       (SELECT count(*) FROM claimed c WHERE c.countrycode = f.countrycode) AS verified_claims,
       (SELECT count(DISTINCT object) FROM claimed c WHERE c.countrycode = f.countrycode) AS people,
       count(profile_id) AS attributed_specimens, count(DISTINCT trip) AS trips,
       count(DISTINCT trip) FILTER (is_sound) AS published_trips,
       count(DISTINCT trip) FILTER (is_sound AND has_person) AS attributed_trips,
       count(event_key) AS event_keys, count(DISTINCT datasetkey) AS datasets
FROM facts f LEFT JOIN specimen_people USING (gbifid) LEFT JOIN settled USING (countrycode, cluster_stage1_id)
LEFT JOIN (SELECT cluster_stage1_id, true AS is_sound FROM sound) USING (cluster_stage1_id)
WHERE countrycode IS NOT NULL GROUP BY countrycode"""

EXPANDED_SPECIMENS = f"""
WITH {LINKED_TABLE_CTES}
SELECT gbifid, scientificname, profile_id, cluster_stage1_id, cluster.{SURNAME} AS trip_surname, year_min, year_max,
       num_records, profile_object, family, given, datasetkey, name AS dataset_name, license, source_url
FROM occ LEFT JOIN cluster USING (cluster_stage1_id) LEFT JOIN profile ON object = profile_object
LEFT JOIN dataset USING (datasetkey)"""

ORPHAN_REFERENCES = f"""
WITH {LINKED_TABLE_CTES}
SELECT 'occ_to_cluster' AS relation, CAST(cluster_stage1_id AS VARCHAR) AS missing_key, count(*) AS row_count
FROM occ WHERE {_HAS_ORPHAN_TRIP_KEY} GROUP BY ALL
UNION ALL SELECT 'cluster_to_profile', profile_object, count(*) FROM cluster WHERE {_HAS_ORPHAN_PROFILE_KEY} GROUP BY ALL
UNION ALL SELECT 'occ_to_dataset', datasetkey, count(*) FROM occ WHERE {_HAS_ORPHAN_DATASET_KEY} GROUP BY ALL"""
