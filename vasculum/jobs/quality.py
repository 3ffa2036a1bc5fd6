"""Data quality reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from vasculum.columns import MATCH_KEY, SURNAME, TRIP_ID
from vasculum.operators import quality
from vasculum.operators.claims import with_profile_key
from vasculum.operators.keys import event_keys
from vasculum.plans.collection import Collection, Source

FACETS = (TRIP_ID, "countrycode", "datasetkey", "year", SURNAME)


def flag_distribution(
    spark: SparkSession, source: Source, *, suffix: str = quality.FLAG_SUFFIX
) -> DataFrame:
    """Count the true and false values of every column whose name ends in ``suffix``."""
    return quality.count_flag_values(
        Collection.of(spark, source).inputs.read("occurrences", required=()), suffix
    )


def flag_combinations(
    spark: SparkSession, source: Source, *, suffix: str = quality.FLAG_SUFFIX
) -> DataFrame:
    """Count each combination of flag values, most frequent first."""
    return quality.count_flag_combinations(
        Collection.of(spark, source).inputs.read("occurrences", required=()), suffix
    )


def eligibility_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count specimens by whether their date, record number and collector are eligible for trip clustering."""
    return quality.count_eligibility(Collection.of(spark, source).occurrences)


def clustering_status_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count specimens by eligibility flags and trip clustering status."""
    return quality.count_clustering_status(Collection.of(spark, source).specimens)


def facet_counts(
    spark: SparkSession,
    source: Source,
    *,
    facets: Sequence[str] = FACETS,
    where: str | Column | None = None
) -> DataFrame:
    """Count specimens per facet value, optionally filtered by the ``where`` condition."""
    specimens = Collection.of(spark, source).specimens
    return quality.count_facets(
        specimens if where is None else specimens.filter(where), facets
    )


def key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and duplicate values in each key column."""
    collection = Collection.of(spark, source)
    return quality.audit_keys(
        {
            "specimen_id": collection.occurrences.select("gbifid"),
            "catalog_number": collection.occurrences.select("catalognumber"),
            "trip_id": collection.summaries.select(TRIP_ID),
            "profile_id": with_profile_key(collection.profiles).select("object"),
            "wikidata_id": collection.profiles.select("wikidata"),
            "event_key": event_keys(collection.specimens).select(MATCH_KEY),
        }
    )


def trip_summary_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find trips whose source summary is inconsistent with their specimen records."""
    collection = Collection.of(spark, source)
    return quality.detect_summary_drift(collection.specimens, collection.summaries)
