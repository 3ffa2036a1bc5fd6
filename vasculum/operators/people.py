"""Resolve person names from profiles and the person registry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number

from vasculum.functions.identifiers import is_orcid, is_wikidata
from vasculum.functions.payloads import parse_payload
from vasculum.scaling.joins import join_hot
from vasculum.scaling.ordered import top_n_per_group

_PERSON_SCHEMA = "name: struct<`family-name`: struct<value: string>, `given-names`: struct<value: string>>"


def parse_registry_names(payloads: DataFrame) -> DataFrame:
    """Parse ``family`` and ``given`` names from stored registry responses, returning null where parsing fails."""
    parsed = payloads.select(
        "id", parse_payload("payload", _PERSON_SCHEMA).alias("person")
    )
    return parsed.selectExpr(
        "id",
        "person.name.`family-name`.value AS family",
        "person.name.`given-names`.value AS given",
    )


def get_profile_names(profiles: DataFrame) -> DataFrame:
    """Return profile names keyed by ORCID and Wikidata ID as ``object``. IDs in the wrong column are dropped."""
    by_id = profiles.selectExpr(
        "stack(2, orcid, false, wikidata, true) AS (object, in_wikidata)",
        "family",
        "given",
    )
    return by_id.filter(is_wikidata("object") == col("in_wikidata")).drop("in_wikidata")


def build_name_directory(profiles: DataFrame, payloads: DataFrame) -> DataFrame:
    """Build a name lookup by person ID: one row per profile, or one from the registry if there is no profile.

    For ORCIDs, the registry fills in null family or given names but never overwrites existing values.
    """
    profile_names = get_profile_names(profiles)
    registry_names = parse_registry_names(payloads.filter(is_orcid("id"))).toDF(
        "object", "fetched_family", "fetched_given"
    )
    enriched = join_hot(profile_names, registry_names, "object", "left").withColumn(
        "has_profile", lit(True)
    )
    registry_only = registry_names.join(
        profile_names.select("object").distinct(), "object", "left_anti"
    )
    return enriched.unionByName(registry_only, allowMissingColumns=True).selectExpr(
        "object",
        "coalesce(family, fetched_family) AS family",
        "coalesce(given, fetched_given) AS given",
        "has_profile IS TRUE AS has_profile",
        """(family IS NULL AND fetched_family IS NOT NULL) OR (given IS NULL AND fetched_given IS NOT NULL)
           AS was_filled""",
    )


def with_names(claims: DataFrame, directory: DataFrame) -> DataFrame:
    """Left join person names onto claims. Unmatched claims are kept with null names."""
    return join_hot(claims, directory, "object", "left").fillna(
        False, ["has_profile", "was_filled"]
    )


def build_people_table(
    verified_claims: DataFrame, directory: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct names of people with verified claims, per combination of ``group_columns``."""
    names = directory.select("object", "family", "given").distinct()
    person_ids = verified_claims.select(*group_columns, "object").distinct()
    return person_ids.join(names, "object", "left").select(
        *group_columns, "object", "family", "given"
    )


def find_orcids_missing_names(
    verified_claims: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Find verified ORCIDs that have no profile, or a profile with a null family or given name."""
    null_flags = profiles.groupBy("orcid").agg(
        expr("bool_or(family IS NULL) AS lacks_family"),
        expr("bool_or(given IS NULL) AS lacks_given"),
    )
    orcids = (
        verified_claims.selectExpr("object AS orcid")
        .filter(is_orcid("orcid"))
        .distinct()
    )
    return (
        orcids.join(null_flags, "orcid", "left")
        .fillna(True)
        .filter("lacks_family OR lacks_given")
    )


def rank_family_names(
    claim_counts: DataFrame, directory: DataFrame, limit: int
) -> DataFrame:
    """Rank the top family names by ``claims``, summing the counts of people who share a family name."""
    joined = join_hot(
        claim_counts,
        directory.filter("family IS NOT NULL").groupBy("object", "family").count(),
        "object",
    )
    order_by = (desc("claim_count"), "family")
    top = (
        joined.groupBy("family")
        .agg(expr("sum(claims * count) AS claim_count"))
        .orderBy(*order_by)
        .limit(limit)
    )
    position = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return top.select(position.alias("position"), "family", "claim_count")


def get_first_claims(verified_claims: DataFrame, limit: int) -> DataFrame:
    """Return each person's first ``limit`` verified claims, ordered by specimen ID, with their ``position``."""
    return top_n_per_group(verified_claims, ["object"], ["gbifid"], limit)
