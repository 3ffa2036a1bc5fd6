"""DuckDB reference queries for the jobs that merge deliveries and claim changes."""

from vasculum.jobs.preparation_sql import PARSED_LINES
from vasculum.jobs.publishing_sql import LINKED_TABLE_CTES
from vasculum.jobs.shared_sql import SPECIMEN_CTES, SURNAME, build_attribution_ctes

_DELIVERY_COLUMNS = f"""gbifid, cluster_stage1_id, recordedby, {SURNAME}, recordnumber_mainnumber, eventdate, year,
    countrycode, locality, decimallatitude, decimallongitude, hascoordinate, scientificname, datasetkey"""

IS_VALID_CHANGE = """change_kind IN ('add', 'remove') AND changed_at IS NOT NULL
    AND subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL"""

MERGED_SPECIMENS = f"""
WITH {SPECIMEN_CTES},
winners AS (
    SELECT {_DELIVERY_COLUMNS}, line_id FROM ({PARSED_LINES}) JOIN occurrence_lines USING (line_id) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY gbifid ORDER BY exported_at DESC, line_id DESC) = 1),
differing AS (SELECT {_DELIVERY_COLUMNS} FROM winners EXCEPT SELECT {_DELIVERY_COLUMNS} FROM specimens)
SELECT {_DELIVERY_COLUMNS},
       CASE WHEN gbifid NOT IN (SELECT gbifid FROM specimens) THEN 'inserted'
            WHEN gbifid IN (SELECT gbifid FROM differing) THEN 'updated' ELSE 'unchanged' END AS outcome,
       line_id
FROM winners
UNION ALL SELECT {_DELIVERY_COLUMNS}, 'unchanged', NULL FROM specimens ANTI JOIN winners USING (gbifid)"""

CURRENT_CLAIMS = f"""
WITH deciding AS (
    FROM claim_changes WHERE {IS_VALID_CHANGE}
    QUALIFY row_number() OVER (PARTITION BY subject, predicate, object ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT subject, predicate, object, change_id FROM deciding WHERE change_kind = 'add'
UNION ALL SELECT subject, predicate, object, NULL FROM claims ANTI JOIN deciding USING (subject, predicate, object)"""


def _build_attributions_subquery(claims_table: str, profile_alias: str) -> str:
    return f"""(
WITH {build_attribution_ctes(claims_table)}
SELECT 'specimen' AS level, gbifid AS id, profile_id AS {profile_alias} FROM specimen_people
UNION ALL SELECT 'trip', cluster_stage1_id, profile_object FROM trip_people)"""


CHANGED_ATTRIBUTIONS = f"""
SELECT level, id, old_profile, new_profile,
       CASE WHEN old_profile IS NULL THEN 'gained' WHEN new_profile IS NULL THEN 'lost' ELSE 'changed' END AS outcome
FROM {_build_attributions_subquery("claims", "old_profile")}
FULL JOIN {_build_attributions_subquery(f"({CURRENT_CLAIMS})", "new_profile")} USING (level, id)
WHERE old_profile IS DISTINCT FROM new_profile"""

_TABLE_KEYS = {
    "occ": "gbifid",
    "cluster": "cluster_stage1_id",
    "profile": "object",
    "dataset": "datasetkey",
    "reconcile_rb_rn_yr": "gbifid",
}
_PUBLISHED_VALUES = f"WITH {LINKED_TABLE_CTES} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS row_key,
               unnest(json_keys(to_json(t))) AS field, unnest(json_extract_string(to_json(t), '$.*')) AS value
        FROM {table} t""" for table, key in _TABLE_KEYS.items()
)

CHANGED_LINKED_ROWS = f"""
WITH merged AS MATERIALIZED (
    SELECT m.* EXCLUDE (outcome, line_id) REPLACE (CAST(m.cluster_stage1_id AS VARCHAR) AS cluster_stage1_id),
           o.* EXCLUDE ({_DELIVERY_COLUMNS})
    FROM ({MERGED_SPECIMENS}) m LEFT JOIN occurrences o USING (gbifid)),
current_claims AS MATERIALIZED ({CURRENT_CLAIMS}),
earlier AS ({_PUBLISHED_VALUES}),
later AS (WITH occurrences AS (FROM merged), claims AS (FROM current_claims) FROM ({_PUBLISHED_VALUES}))
SELECT table_name, row_key,
       CASE WHEN count(earlier.field) = 0 THEN 'inserted' WHEN count(later.field) = 0 THEN 'deleted'
            ELSE 'updated' END AS outcome,
       CASE WHEN outcome = 'updated' THEN list(field ORDER BY field) ELSE [] END AS changed_columns
FROM earlier FULL JOIN later USING (table_name, row_key, field)
WHERE earlier.value IS DISTINCT FROM later.value GROUP BY table_name, row_key"""
