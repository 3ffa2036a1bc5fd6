"""Jobs that attribute specimens and trips to collectors and report attribution coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from vasculum.columns import SURNAME, TRIP_ID
from vasculum.operators import attribution, coverage
from vasculum.plans.collection import Collection, Source
from vasculum.plans.concurrency import run_concurrently
from vasculum.reporting import MetricsCollector, report
from vasculum.scaling.joins import join_hot
from vasculum.sources.formats import TSV
from vasculum.sources.scratch import materialize
from vasculum.sources.stored import store


def attribute_specimens(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Assign a collector to each specimen that has exactly one verified claim."""
    collection = Collection.of(spark, source)
    metrics = MetricsCollector()
    attributed = metrics.measure(
        collection.specimens.drop("profile_id").join(
            attribution.count_specimen_claims(collection.verified), "gbifid", "left"
        ),
        specimens=count("*"),
        with_one_claim=expr("count_if(claim_count = 1)"),
        with_several_claims=expr("count_if(claim_count > 1)"),
    )
    stored = store(attributed.drop("claim_count"), output, TSV)
    metrics.report("attribute_specimens")
    return stored


def attribute_trips(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Add the consensus collector to each trip summary, based on the trip's verified claims."""
    collection = Collection.of(spark, source)
    metrics = MetricsCollector()
    trip_votes = materialize(
        metrics.count(attribution.aggregate_trip_votes(collection.evidence), "trips")
    )
    consensus = attribution.confirm_trip_votes(trip_votes, collection.names)
    attributed = attribution.with_trip_person(collection.summaries, consensus)
    consensus_counts = consensus.selectExpr(
        "count(*)", "count(DISTINCT profile_object)"
    )
    stored, (trip_count, person_count) = run_concurrently(
        spark, lambda: store(attributed, output, TSV), consensus_counts.first
    )
    report(
        "attribute_trips",
        attributed_trips=trip_count,
        people=person_count,
        conflicting_trips=metrics.figures()["trips"] - trip_count,
    )
    return stored


def claim_evidence(spark: SparkSession, source: Source) -> DataFrame:
    """Return each verified claim with the specimen's trip id and collector surname, and the profile's names."""
    collection = Collection.of(spark, source)
    names = collection.names.select("object", "family", "given").distinct()
    claims_with_names = join_hot(collection.verified_with_trip, names, "object", "left")
    return claims_with_names.select(
        "gbifid", TRIP_ID, SURNAME, "object", "family", "given"
    )


def trip_consensus(spark: SparkSession, source: Source) -> DataFrame:
    """List attributed trips with their consensus collector's names, including trips without a summary."""
    collection = Collection.of(spark, source)
    return attribution.with_consensus_names(collection.consensus, collection.names)


def trip_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List trips that have conflicting claims, with the candidate collectors and name spellings."""
    collection = Collection.of(spark, source)
    return attribution.conflicting_trips(collection.evidence, collection.names)


def claim_multiplicity(spark: SparkSession, source: Source) -> DataFrame:
    """Classify specimens by whether they have one or multiple verified claims."""
    return attribution.classify_claim_multiplicity(
        Collection.of(spark, source).verified
    )


def new_claim_proposals(spark: SparkSession, source: Source) -> DataFrame:
    """List the collector claims that trip attribution would add to those already verified."""
    collection = Collection.of(spark, source).verify_once()
    return attribution.propose_claims(
        collection.specimens,
        collection.collector_claims,
        collection.verified,
        collection.consensus,
    )


def publisher_id_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Compare attributions with publisher-supplied collector ids for each dataset."""
    collection = Collection.of(spark, source)
    with_collector_id = collection.occurrences.filter("recordedbyid IS NOT NULL")
    attributed = attribution.with_specimen_person(
        with_collector_id,
        collection.verified_on(with_collector_id.select("gbifid", SURNAME)),
    )
    return attribution.compute_publisher_agreement(
        attributed, collection.profiles, collection.addresses
    )


def attribution_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the claims, specimens and people remaining after each attribution stage."""
    collection = Collection.of(spark, source).verify_once()
    return coverage.compute_attribution_funnel(
        collection.collector_claims,
        collection.occurrences,
        collection.verified_with_trip,
        collection.consensus,
    )


def trip_claim_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report how many of each trip's specimens are claimed, verified and linked to related records."""
    collection = Collection.of(spark, source)
    return coverage.compute_claim_coverage(
        collection.specimens, collection.collector_claims, collection.verified
    )


def coverage_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Report trip, attribution and coordinate coverage by country and decade, with subtotals."""
    return coverage.compute_coverage_by_country(
        Collection.of(spark, source).attributed_specimens
    )
