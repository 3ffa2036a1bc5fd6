"""DuckDB reference queries for the claim jobs."""

from vasculum.jobs.shared_sql import (
    ORCID_PATTERN,
    SURNAME,
    VERIFICATION_CTES,
    names_match,
    role_claims,
)

CLAIMS_BY_ROLE = f"WITH {role_claims()} FROM role_claims"

VERIFIED_CLAIMS = f"""
WITH {VERIFICATION_CTES}
SELECT gbifid AS subject, predicate, object, true AS family_name_agreement FROM verified"""

IDENTIFIER_CLAIMS = f"""
WITH {role_claims()}
SELECT gbifid AS subject, predicate, object FROM role_claims
WHERE role = 'identifiedBy' AND gbifid IN (SELECT gbifid FROM occurrences)"""

NAME_AGREEMENT = f"""
WITH {role_claims()}
SELECT object, family, {SURNAME}, {names_match(SURNAME, "family")} AS family_name_agreement, count(*) AS claims
FROM collector_claims JOIN occurrences USING (gbifid)
JOIN (SELECT DISTINCT coalesce(orcid, wikidata) AS object, family FROM profiles) USING (object) GROUP BY ALL"""

REJECTED_CLAIMS = f"""
WITH {VERIFICATION_CTES}
SELECT subject, object,
       CASE WHEN c.gbifid IS NULL THEN 'bad_subject'
            WHEN s.gbifid IS NULL THEN 'not_in_download'
            WHEN NOT EXISTS (FROM profiles WHERE coalesce(orcid, wikidata) = object)
              THEN CASE WHEN EXISTS (FROM profiles WHERE wikidata = object) THEN 'secondary_id' ELSE 'no_profile' END
            WHEN {SURNAME} IS NULL
              OR NOT EXISTS (FROM profiles WHERE coalesce(orcid, wikidata) = object AND family IS NOT NULL)
              THEN 'missing_name'
            ELSE 'name_mismatch' END AS reason
FROM collector_claims c LEFT JOIN specimens s ON s.gbifid = c.gbifid
WHERE NOT EXISTS (FROM verified v WHERE v.gbifid = c.gbifid AND v.object = c.object)"""

PERSON_ID_CLASSES = f"""
WITH {role_claims()}
SELECT object,
       CASE WHEN starts_with(object, 'Q') THEN 'wikidata'
            WHEN regexp_full_match(object, {ORCID_PATTERN}) THEN 'orcid' ELSE 'other' END AS scheme,
       count(*) FILTER (role = 'recordedBy') AS collector_claims,
       count(*) FILTER (role = 'identifiedBy') AS identifier_claims
FROM role_claims WHERE object IS NOT NULL GROUP BY object"""
