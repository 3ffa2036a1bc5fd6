"""Normalize and verify public claims about who collected or identified a specimen."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit

from vasculum.addresses import DEFAULT_URL_PREFIXES, Addresses
from vasculum.columns import SURNAME
from vasculum.functions.evaluation import prevent_inlining
from vasculum.functions.identifiers import extract_person_id, id_scheme, remove_prefixes
from vasculum.functions.numbers import whole_number
from vasculum.functions.text import tokenize_name, names_match
from vasculum.scaling.joins import join_hot, join_salted

COLLECTOR = "recordedBy"
IDENTIFIER = "identifiedBy"
ROLES = (COLLECTOR, IDENTIFIER)


def normalize_claims(
    claims: DataFrame, url_prefixes: Addresses = DEFAULT_URL_PREFIXES
) -> DataFrame:
    """Strip URL prefixes from subject, predicate and object, and parse the subject into an integer ``gbifid``."""
    stripped = claims.withColumns(
        {
            "subject": remove_prefixes("subject", url_prefixes.specimen),
            "predicate": remove_prefixes("predicate", url_prefixes.term),
            "object": extract_person_id("object", url_prefixes),
        }
    )
    return stripped.withColumn("gbifid", prevent_inlining(whole_number("subject")))


def filter_claims_by_role(
    claims: DataFrame, role: str, url_prefixes: Addresses = DEFAULT_URL_PREFIXES
) -> DataFrame:
    """Return normalized claims whose predicate contains ``role`` (case-sensitive)."""
    return normalize_claims(
        claims.filter(col("predicate").contains(role)), url_prefixes
    )


def assign_claim_roles(
    claims: DataFrame, url_prefixes: Addresses = DEFAULT_URL_PREFIXES
) -> DataFrame:
    """Return normalized collector and identifier claims with their ``role``. A claim matching both appears twice."""
    role_claims = claims.withColumn("role", explode(lit(list(ROLES)))).filter(
        "contains(predicate, role)"
    )
    return normalize_claims(role_claims, url_prefixes).select(
        "role", "subject", "predicate", "object", "gbifid"
    )


def filter_claims_by_specimens(claims: DataFrame, specimens: DataFrame) -> DataFrame:
    """Keep normalized claims whose ``gbifid`` appears in ``specimens``."""
    return join_hot(claims, specimens.select("gbifid"), "gbifid", "left_semi")


def with_profile_key(profiles: DataFrame) -> DataFrame:
    """Add ``object``, the join key used for verification: the ORCID, falling back to the Wikidata ID."""
    return profiles.withColumn("object", coalesce("orcid", "wikidata"))


def join_on_matching_name(
    df: DataFrame, profiles: DataFrame, join_fn: Callable[..., DataFrame] = join_hot
) -> DataFrame:
    """Return each row of ``df`` once per profile with the same ``object`` and a ``family`` matching its surname.

    Names match when they share a token. Including the token in the join key, rather than filtering after the
    join, avoids generating non-matching pairs. Pairs sharing several tokens are deduplicated on the smallest one.
    """
    left = df.withColumn("_parts", tokenize_name(SURNAME)).selectExpr(
        "*", "explode_outer(_parts) AS _part"
    )
    right = profiles.select(
        "object", tokenize_name("family").alias("_family_parts")
    ).selectExpr("*", "explode_outer(_family_parts) AS _part")
    token_matches = join_fn(left, right, ["object", "_part"])
    deduplicated = token_matches.filter(
        "size(_parts) = 1 OR _part = array_min(array_intersect(_parts, _family_parts))"
    )
    return deduplicated.select(df.columns)


def join_claims_to_specimens(claims: DataFrame, specimens: DataFrame) -> DataFrame:
    """Inner join normalized claims to specimens on ``gbifid``."""
    return join_hot(claims, specimens, "gbifid")


def verify_claims(
    claims: DataFrame, specimens: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Keep collector claims where the profile's family name matches the surname on the specimen label.

    The result includes both claim and specimen columns. Duplicate claims are preserved, and duplicate
    profiles produce duplicate output rows.
    """
    return join_on_matching_name(
        join_claims_to_specimens(claims, specimens),
        with_profile_key(profiles),
        join_salted,
    )


def count_verified(
    claims: DataFrame,
    specimens: DataFrame,
    profiles: DataFrame,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Count verified claims by person, surname and the specimen columns in ``group_by``.

    Claims are pre-aggregated so that high-volume collectors do not skew the profile join. Duplicate
    profiles produce duplicate output rows.
    """
    claim_counts = (
        join_claims_to_specimens(claims, specimens)
        .groupBy(*group_by, "object", SURNAME)
        .agg(expr("count(*) AS claims"))
    )
    return join_on_matching_name(claim_counts, with_profile_key(profiles))


def compare_names(
    claims: DataFrame, specimens: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Pair each person's family name with each surname on their claimed specimens and flag whether they match."""
    claim_counts = (
        join_claims_to_specimens(claims, specimens.select("gbifid", SURNAME))
        .groupBy("object", SURNAME)
        .count()
    )
    family_names = with_profile_key(profiles).select("object", "family").distinct()
    return join_hot(claim_counts, family_names, "object").select(
        "object",
        "family",
        SURNAME,
        names_match(SURNAME, "family").alias("family_name_agreement"),
        col("count").alias("claims"),
    )


def find_rejected_claims(
    claims: DataFrame, specimens: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return collector claims that fail verification, each with the first applicable ``reason``."""
    specimen_surnames = specimens.selectExpr("gbifid", SURNAME, "true AS in_download")
    verified_keys = (
        count_verified(claims, specimen_surnames, profiles)
        .selectExpr("object", SURNAME)
        .distinct()
    )
    profile_ids = (
        with_profile_key(profiles)
        .selectExpr(
            "stack(2, object, true, family IS NOT NULL, wikidata, false, false) AS (object, main, named)"
        )
        .groupBy("object")
        .agg(expr("bool_or(main) AS is_main_id"), expr("bool_or(named) AS has_family"))
    )
    rejected = join_hot(
        join_hot(claims, specimen_surnames, "gbifid", "left"),
        verified_keys,
        ["object", SURNAME],
        "left_anti",
    )
    return join_hot(rejected, profile_ids, "object", "left").selectExpr(
        "subject",
        "object",
        f"""CASE WHEN gbifid IS NULL THEN 'bad_subject'
                 WHEN in_download IS NULL THEN 'not_in_download'
                 WHEN NOT is_main_id THEN 'secondary_id'
                 WHEN is_main_id IS NULL THEN 'no_profile'
                 WHEN {SURNAME} IS NULL OR NOT has_family THEN 'missing_name'
                 ELSE 'name_mismatch' END AS reason""",
    )


def classify_ids(role_claims: DataFrame) -> DataFrame:
    """Return each claimed person ID with its identifier scheme and claim count per role."""
    claim_counts = (
        role_claims.filter("object IS NOT NULL")
        .groupBy("object")
        .agg(
            expr(f"count_if(role = '{COLLECTOR}') AS collector_claims"),
            expr(f"count_if(role = '{IDENTIFIER}') AS identifier_claims"),
        )
    )
    return claim_counts.select(
        "object",
        id_scheme("object").alias("scheme"),
        "collector_claims",
        "identifier_claims",
    )
