"""Shared SQL expressions and CTEs for the DuckDB queries."""

SURNAME = "recordedby_first_familyname"
IS_CLUSTERED = "cluster_stage1_id <> -1"
HAS_COORDINATES = (
    "coalesce(NOT isnan(decimallatitude) AND NOT isnan(decimallongitude), false)"
)
COORDINATES_IN_RANGE = (
    "decimallatitude BETWEEN -90 AND 90 AND decimallongitude BETWEEN -180 AND 180"
)
ORCID_PATTERN = "'[0-9X]{4}-[0-9X]{4}-[0-9X]{4}-[0-9X]{4}'"
DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def parse_integer(expr: str) -> str:
    """Build SQL that parses a decimal string as BIGINT, or NULL if rounding would change its significant digits."""
    rounded = f"TRY_CAST(TRY_CAST(trim({expr}) AS DECIMAL(38, 0)) AS BIGINT)"
    digits = f"trim(replace(regexp_extract({expr}, '[0-9.]+'), '.', ''), '0')"
    return f"""CASE WHEN regexp_full_match({expr}, {DECIMAL_PATTERN})
                     AND {digits} = trim(CAST({rounded} AS VARCHAR), '-0') THEN {rounded} END"""


def main_number(expr: str) -> str:
    return rf"regexp_replace({expr}, '^([0-9]+)\.0$', '\1')"


def tokens(expr: str) -> str:
    normalized = f"translate(lower(coalesce({expr}, '')), 'àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ', 'aaaaaaceeeeiiiinoooooouuuuyy')"
    return rf"regexp_extract_all({normalized}, '[\p{{L}}\p{{N}}]+')"


def names_match(left: str, right: str) -> str:
    def split_name(name: str) -> str:
        stripped = f"regexp_replace({name}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"
        return f"string_split(regexp_replace(lower({stripped}), '[-{_WHITESPACE_CHARS}]+', '-', 'g'), '-')"

    return f"coalesce(list_has_any({split_name(left)}, {split_name(right)}), false)"


def extract_person_id(expr: str) -> str:
    return f"replace(replace({expr}, 'https://orcid.example/', ''), 'http://wikidata.example/entity/', '')"


def extract_json_string(path: str) -> str:
    return (
        f"CASE WHEN json_valid(payload) THEN json_extract_string(payload, '{path}') END"
    )


def edit_distance(left: str, right: str) -> str:
    """Build SQL for the character-level Levenshtein distance.

    DuckDB counts bytes, so each character is first mapped to a single-byte code.
    """
    alphabet = (
        f"list_sort(list_distinct(regexp_extract_all({left} || {right}, '(?s).')))"
    )

    def encode_single_byte(expr: str) -> str:
        characters = f"regexp_extract_all({expr}, '(?s).')"
        return f"coalesce(array_to_string([chr(list_position({alphabet}, c)) for c in {characters}], ''), '')"

    return f"levenshtein({encode_single_byte(left)}, {encode_single_byte(right)})"


def distance_km(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> str:
    delta_lat = f"radians({other_latitude} - {latitude})"
    delta_lon = f"radians({other_longitude} - {longitude})"
    cos_product = f"cos(radians({latitude})) * cos(radians({other_latitude}))"
    return f"2 * 6371 * asin(least(1, sqrt(sin({delta_lat} / 2) ** 2 + {cos_product} * sin({delta_lon} / 2) ** 2)))"


SPECIMEN_CTES = f"""
specimens AS (SELECT * REPLACE ({parse_integer("cluster_stage1_id")} AS cluster_stage1_id) FROM occurrences),
facts AS (
    SELECT *,
           {SURNAME} AS surname,
           nullif(cluster_stage1_id, -1) AS trip,
           {main_number("recordnumber_mainnumber")} AS main_number,
           CASE WHEN regexp_full_match(main_number, '[0-9]{{1,18}}') THEN CAST(main_number AS BIGINT) END AS serial,
           CASE WHEN {IS_CLUSTERED} THEN surname || ' ' || main_number || ' ' || year END AS event_key,
           coalesce({COORDINATES_IN_RANGE} AND NOT (decimallatitude = 0 AND decimallongitude = 0)
                    AND hasgeospatialissues IS NOT TRUE, false) AS usable
    FROM specimens)"""

TRIP_CTES = f"""
summaries AS (SELECT * REPLACE ({parse_integer("cluster_stage1_id")} AS cluster_stage1_id) FROM trip_summaries),
sound AS (
    SELECT * FROM summaries WHERE cluster_stage1_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY cluster_stage1_id) = 1)"""

FETCHED_NAMES_CTE = f"""
fetched AS (
    SELECT id, {extract_json_string('$.name."family-name".value')} AS family, {extract_json_string('$.name."given-names".value')} AS given
    FROM person_payloads)"""


def role_claims(claims_table: str = "claims") -> str:
    return f"""
role_claims AS (
    SELECT *, {parse_integer("subject")} AS gbifid
    FROM (SELECT role,
                 replace(subject, 'https://specimens.example/occurrence/', '') AS subject,
                 replace(predicate, 'http://terms.example/dwc/iri/', '') AS predicate,
                 {extract_person_id("object")} AS object
          FROM {claims_table} JOIN (VALUES ('recordedBy'), ('identifiedBy')) roles(role) ON contains(predicate, role))),
collector_claims AS (SELECT * FROM role_claims WHERE role = 'recordedBy')"""


def build_verification_ctes(claims_table: str = "claims") -> str:
    return f"""{SPECIMEN_CTES}, {role_claims(claims_table)},
verified AS (
    SELECT gbifid, predicate, object, cluster_stage1_id, {SURNAME} AS surname
    FROM collector_claims JOIN specimens USING (gbifid) JOIN profiles ON object = coalesce(orcid, wikidata)
    WHERE {names_match(SURNAME, "family")}),
specimen_people AS (SELECT gbifid, min(object) AS profile_id FROM verified GROUP BY gbifid HAVING count(*) = 1)"""


def join_profile_names(relation: str) -> str:
    """Build a subquery that left-joins ``relation`` to profiles on ``object``, with one row per match.

    Missing names are filled from the registry.
    """
    return f"""(
    SELECT c.*, coalesce(p.family, f.family) AS family, coalesce(p.given, f.given) AS given,
           p.id IS NOT NULL AS has_profile,
           (p.family IS NULL AND f.family IS NOT NULL) OR (p.given IS NULL AND f.given IS NOT NULL) AS was_filled
    FROM {relation} c
    LEFT JOIN (SELECT wikidata AS id, true AS by_wikidata, family, given FROM profiles
               UNION ALL SELECT orcid, false, family, given FROM profiles) p
           ON p.id = c.object AND p.by_wikidata = starts_with(c.object, 'Q')
    LEFT JOIN fetched f ON f.id = c.object AND regexp_full_match(f.id, {ORCID_PATTERN}))"""


def build_attribution_ctes(claims_table: str = "claims") -> str:
    return f"""{build_verification_ctes(claims_table)}, {FETCHED_NAMES_CTE},
people AS (SELECT DISTINCT object, family, given FROM {join_profile_names("(SELECT DISTINCT object FROM verified)")}),
evidence AS (SELECT * FROM verified WHERE {IS_CLUSTERED}),
trip_people AS (
    SELECT cluster_stage1_id, person AS profile_object, spelling
    FROM (SELECT cluster_stage1_id, min(object) AS person, min(surname) AS spelling FROM evidence
          GROUP BY cluster_stage1_id HAVING count(DISTINCT object) = 1 AND count(DISTINCT surname) = 1)
    WHERE EXISTS (FROM people WHERE object = person AND {names_match("spelling", "family")}))"""


VERIFICATION_CTES = build_verification_ctes()
ATTRIBUTION_CTES = build_attribution_ctes()


def build_provenance_subquery(payloads_table: str) -> str:
    return f"""(
    SELECT id,
           CASE WHEN licence = 'http://licences.example/by-nc/4.0/legalcode' THEN 'CC BY-NC 4.0' END AS license,
           CASE WHEN license IS NOT NULL THEN licence END AS license_url,
           'https://doi.example/' || doi AS source_url,
           name
    FROM (SELECT id, {extract_json_string("$.license")} AS licence, {extract_json_string("$.doi")} AS doi, {extract_json_string("$.title")} AS name
          FROM {payloads_table}))"""


def build_components_cte(nodes: str, edges: str) -> str:
    """Build a recursive CTE that labels each ``node`` with the minimum node in its connected component.

    Edges ``(a, b)`` must be listed in both directions.
    """
    return f"""
lowest(node, label) USING KEY (node) AS (
    SELECT node, node FROM {nodes}
    UNION ALL
    SELECT e.b, min(changed.label)
    FROM lowest changed JOIN {edges} e ON e.a = changed.node JOIN recurring.lowest known ON known.node = e.b
    WHERE changed.label < known.label GROUP BY e.b)"""
