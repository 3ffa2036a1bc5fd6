"""DuckDB reference queries for the duplicate detection jobs."""

from vasculum.jobs.shared_sql import (
    SPECIMEN_CTES,
    VERIFICATION_CTES,
    build_components_cte,
)

SHARED_GATHERINGS = f"""
WITH {SPECIMEN_CTES}
SELECT cluster_stage1_id, event_key, count(*) AS specimens, count(DISTINCT datasetkey) AS datasets,
       count(*) FILTER (usable) AS located_specimens,
       list_sort(list_distinct(list(scientificname))) AS scientific_names,
       count(DISTINCT scientificname) > 1 AS names_conflict
FROM facts WHERE event_key IS NOT NULL GROUP BY cluster_stage1_id, event_key HAVING datasets > 1"""

DATASET_OVERLAP = f"""
WITH {SPECIMEN_CTES},
holdings AS (SELECT trip, event_key, datasetkey, bool_or(usable) AS located FROM facts GROUP BY ALL)
SELECT a.datasetkey AS dataset_a, b.datasetkey AS dataset_b, count(*) AS shared_gatherings,
       count(DISTINCT trip) AS shared_trips, count(*) FILTER (a.located AND NOT b.located) AS a_can_give,
       count(*) FILTER (b.located AND NOT a.located) AS b_can_give
FROM holdings a JOIN holdings b USING (trip, event_key) WHERE a.datasetkey < b.datasetkey GROUP BY ALL"""

_LINK_CTES = """
citations AS (
    SELECT citing.gbifid AS a, cited.gbifid AS b
    FROM (SELECT gbifid, trim(unnest(string_split(othercatalognumbers, ';')), ' ') AS piece FROM occurrences) citing
    JOIN (FROM occurrences QUALIFY count(*) OVER (PARTITION BY catalognumber) = 1) cited ON piece = catalognumber
    WHERE piece <> ''),
links AS (
    SELECT a, b FROM citations UNION SELECT b, a FROM citations
    UNION SELECT x.gbifid, y.gbifid FROM facts x JOIN facts y USING (trip, event_key))"""

DUPLICATE_GROUPS = f"""
WITH RECURSIVE {SPECIMEN_CTES}, {_LINK_CTES},
{build_components_cte("(SELECT gbifid AS node FROM occurrences)", "links")}
SELECT gbifid, label AS group_id, count(*) OVER copies AS group_size,
       count(DISTINCT datasetkey) OVER copies AS group_datasets
FROM occurrences JOIN lowest ON node = gbifid WINDOW copies AS (PARTITION BY label)"""

PROPAGATED_ATTRIBUTIONS = f"""
WITH RECURSIVE {VERIFICATION_CTES}, {_LINK_CTES},
reached(gbifid, steps, persons) USING KEY (gbifid) AS (
    SELECT gbifid, CAST(0 AS BIGINT), [profile_id] FROM specimen_people
    UNION ALL
    SELECT b, min(steps) + 1, list_distinct(flatten(list(persons))) FROM reached JOIN links ON a = gbifid
    WHERE b NOT IN (SELECT gbifid FROM recurring.reached) GROUP BY b)
SELECT gbifid, steps, len(persons) AS people, CASE WHEN len(persons) = 1 THEN persons[1] END AS suggested_profile
FROM reached WHERE steps > 0"""
