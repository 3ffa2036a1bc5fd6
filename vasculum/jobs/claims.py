"""Jobs that parse, filter and verify claims from the public claim dump."""

from pyspark.sql import DataFrame, SparkSession

from vasculum.columns import SURNAME
from vasculum.operators import claims
from vasculum.plans.collection import Collection, Source
from vasculum.reporting import MetricsCollector
from vasculum.sources.formats import GZIP_CSV, TSV
from vasculum.sources.stored import StoredTable, store


def split_claims_by_role(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write the dump's collector and identifier claims as gzip CSV partitioned by role, with id prefixes removed."""
    return StoredTable(spark, output).replace(
        Collection.of(spark, source).role_claims, GZIP_CSV, partition_by=["role"]
    )


def verify_collector_claims(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Keep collector claims on known specimens where the profile's family name matches the label surname."""
    collection = Collection.of(spark, source)
    metrics = MetricsCollector()
    raw_claims = metrics.count(collection.claim_dump, "claims")
    collector_claims = metrics.count(
        claims.filter_claims_by_role(
            raw_claims, claims.COLLECTOR, collection.addresses
        ),
        "collector_claims",
    )
    label_surnames = collection.occurrences.select("gbifid", SURNAME)
    matched_claims = metrics.count(
        claims.join_claims_to_specimens(collector_claims, label_surnames), "in_download"
    )
    verified_claims = metrics.count(
        claims.join_on_matching_name(
            matched_claims, claims.with_profile_key(collection.profiles)
        ),
        "verified",
    )
    columns = (
        "gbifid AS subject",
        "predicate",
        "object",
        "true AS family_name_agreement",
    )
    stored = store(verified_claims.selectExpr(*columns), output, TSV)
    metrics.report("verify_collector_claims")
    return stored


def scope_identifier_claims(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Keep identifier claims on known specimens without checking names, as the identifier may not be the collector."""
    collection = Collection.of(spark, source)
    identifier_claims = claims.filter_claims_by_role(
        collection.claim_dump, claims.IDENTIFIER, collection.addresses
    )
    matched_claims = claims.filter_claims_by_specimens(
        identifier_claims, collection.occurrences
    )
    return store(
        matched_claims.selectExpr("gbifid AS subject", "predicate", "object"),
        output,
        TSV,
    )


def flag_name_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pair of profile name and label surname compared during verification, with a match flag."""
    collection = Collection.of(spark, source)
    return claims.compare_names(
        collection.collector_claims, collection.occurrences, collection.profiles
    )


def claim_rejections(spark: SparkSession, source: Source) -> DataFrame:
    """Return the collector claims that failed verification, each with its rejection reason."""
    collection = Collection.of(spark, source)
    return claims.find_rejected_claims(
        collection.collector_claims, collection.occurrences, collection.profiles
    )


def classify_person_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each person id in the dump by scheme and count its claims."""
    return claims.classify_ids(Collection.of(spark, source).role_claims)
