"""DuckDB reference queries for the expected output of the people jobs."""

from vasculum.jobs.shared_sql import (
    ATTRIBUTION_CTES,
    FETCHED_NAMES_CTE,
    ORCID_PATTERN,
    SPECIMEN_CTES,
    VERIFICATION_CTES,
    build_components_cte,
    edit_distance,
    join_profile_names,
    tokens,
)

PROFILE_TABLE = f"WITH {ATTRIBUTION_CTES} FROM people"

NAMED_CLAIMS = f"""
WITH {ATTRIBUTION_CTES}
SELECT role, gbifid, object, family, given, has_profile, was_filled FROM {join_profile_names("role_claims")}
WHERE gbifid IN (SELECT gbifid FROM occurrences)"""

INCOMPLETE_ORCIDS = f"""
WITH {VERIFICATION_CTES}
SELECT object AS orcid, bool_or(family IS NULL) AS lacks_family, bool_or(given IS NULL) AS lacks_given
FROM (SELECT DISTINCT object FROM verified) LEFT JOIN profiles ON profiles.orcid = object
WHERE regexp_full_match(object, {ORCID_PATTERN}) GROUP BY object HAVING lacks_family OR lacks_given"""

REGISTRY_NAMES = f"WITH {FETCHED_NAMES_CTE} FROM fetched"

TOP_FAMILY_NAMES = f"""
WITH {ATTRIBUTION_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, family) AS position, family, count(*) AS claim_count
FROM {join_profile_names("verified")} WHERE family IS NOT NULL GROUP BY family QUALIFY position <= 20"""

FIRST_CLAIMS = f"""
WITH {VERIFICATION_CTES}
SELECT object, row_number() OVER (PARTITION BY object ORDER BY gbifid) AS position, gbifid, recordedby, eventdate
FROM verified JOIN occurrences USING (gbifid) QUALIFY position <= 20"""

COLLECTOR_SUMMARY = f"""
WITH {ATTRIBUTION_CTES}
SELECT object, family, given, count(DISTINCT cluster_stage1_id) AS trips, count(DISTINCT gbifid) AS specimens,
       list_sort(list(DISTINCT surname)) AS surnames
FROM people JOIN evidence USING (object) WHERE family IS NOT NULL AND given IS NOT NULL GROUP BY ALL"""

TEAM_NETWORKS = f"""
WITH RECURSIVE members AS (
    SELECT DISTINCT gbifid, lower(trim(piece, ' ')) AS node
    FROM (SELECT gbifid, unnest(string_split(recordedby_team_familynames, ';')) AS piece FROM occurrences)
    WHERE node <> ''),
collectors AS (SELECT node, count(*) AS specimens FROM members GROUP BY node),
pairs AS (SELECT DISTINCT x.node AS a, y.node AS b FROM members x JOIN members y USING (gbifid) WHERE a <> b),
{build_components_cte("collectors", "pairs")}
SELECT node AS collector, specimens, (SELECT count(*) FROM pairs WHERE a = node) AS partners,
       label AS network_id, count(*) OVER (PARTITION BY label) AS network_size
FROM collectors JOIN lowest USING (node)"""

UNIFIED_NAMES = f"""
WITH RECURSIVE {SPECIMEN_CTES},
labels AS (SELECT surname, trip, array_to_string({tokens("surname")}, ' ') AS plain FROM facts),
names AS (SELECT surname AS node, plain, count(*) AS specimens FROM labels WHERE surname IS NOT NULL GROUP BY ALL),
in_trips AS (SELECT DISTINCT * FROM labels WHERE length(plain) >= 4),
links AS (
    SELECT x.node AS a, y.node AS b FROM names x JOIN names y USING (plain) WHERE plain <> ''
    UNION SELECT x.surname, y.surname FROM in_trips x JOIN in_trips y USING (trip)
          WHERE {edit_distance("x.plain", "y.plain")} = 1),
{build_components_cte("names", "links")}
SELECT node AS surname, specimens,
       first(node) OVER (PARTITION BY label ORDER BY specimens DESC, node) AS standard_surname,
       count(*) OVER (PARTITION BY label) AS spellings,
       CAST(sum(specimens) OVER (PARTITION BY label) AS BIGINT) AS group_specimens
FROM names JOIN lowest USING (node)"""
