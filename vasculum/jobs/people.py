"""Jobs for person profiles, collector names and collector networks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vasculum.columns import SURNAME
from vasculum.operators import people, spellings
from vasculum.operators.attribution import summarise_collectors, trip_evidence
from vasculum.operators.claims import filter_claims_by_specimens
from vasculum.operators.cleaning import filter_by_values
from vasculum.operators.teams import build_team_networks
from vasculum.plans.collection import Collection, Source
from vasculum.reporting import report
from vasculum.sources.formats import TSV
from vasculum.sources.scratch import materialize
from vasculum.sources.stored import store


def build_profile_table(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Build the table of people with verified claims, filling in missing names from the person registry."""
    collection = Collection.of(spark, source)
    verified_person_ids = collection.verified_counts().select("object").distinct()
    profiles = materialize(people.with_names(verified_person_ids, collection.directory))
    is_name_missing = "family IS NULL OR given IS NULL"
    metrics = profiles.agg(
        expr("count(DISTINCT object) AS people"),
        expr(
            f"count(DISTINCT IF(was_filled OR {is_name_missing}, object, NULL)) AS lacked_a_name"
        ),
        expr(
            f"count(DISTINCT IF({is_name_missing}, object, NULL)) AS still_lack_a_name"
        ),
    )
    report("build_profile_table", **metrics.first().asDict())
    return store(profiles.select("object", "family", "given").distinct(), output, TSV)


def name_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Add person names to all collector and identifier claims on known specimens, including unverified claims."""
    collection = Collection.of(spark, source)
    named_claims = people.with_names(
        filter_claims_by_specimens(collection.role_claims, collection.occurrences),
        collection.directory,
    )
    return named_claims.select(
        "role", "gbifid", "object", "family", "given", "has_profile", "was_filled"
    )


def incomplete_orcids(spark: SparkSession, source: Source) -> DataFrame:
    """List the ORCIDs whose missing names must be fetched from the person registry."""
    collection = Collection.of(spark, source)
    return people.find_orcids_missing_names(
        collection.verified_counts(), collection.profiles
    )


def extract_person_names(spark: SparkSession, source: Source) -> DataFrame:
    """Parse family and given names from stored person registry responses."""
    return people.parse_registry_names(
        Collection.of(spark, source).inputs.read("person_payloads")
    )


def top_family_names(
    spark: SparkSession, source: Source, *, limit: int = 20
) -> DataFrame:
    """Find the family names with the most verified claims."""
    collection = Collection.of(spark, source)
    return people.rank_family_names(
        collection.verified_counts(), collection.directory, limit
    )


def profile_first_claims(
    spark: SparkSession,
    source: Source,
    *,
    limit: int = 20,
    person_ids: Sequence[str] | None = None,
) -> DataFrame:
    """List each person's first ``limit`` verified claims for spot checks, optionally filtered by ``person_ids``."""
    collection = Collection.of(spark, source)
    verified_claims = collection.verified_on(
        collection.occurrences.select("gbifid", SURNAME, "recordedby", "eventdate")
    )
    first_claims = people.get_first_claims(
        filter_by_values(verified_claims, "object", person_ids), limit
    )
    return first_claims.select(
        "object", "position", "gbifid", "recordedby", "eventdate"
    )


def collector_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each person's trips, specimens and the surname spellings on their labels."""
    collection = Collection.of(spark, source)
    return summarise_collectors(
        trip_evidence(collection.verified_with_trip), collection.names
    )


def collector_team_networks(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of the collector collaboration graph."""
    return build_team_networks(Collection.of(spark, source).occurrences)


def unify_collector_names(spark: SparkSession, source: Source) -> DataFrame:
    """Map surname variants that differ by case, punctuation, accents or a typo to a canonical spelling."""
    return spellings.unify_spellings(Collection.of(spark, source).specimens)
