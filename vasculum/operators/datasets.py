"""Source dataset metadata for specimens, including licences and citations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, expr, lit, try_element_at, when

from vasculum.addresses import DEFAULT_URL_PREFIXES, Addresses
from vasculum.columns import TRIP_ID, quoted
from vasculum.functions.identifiers import url
from vasculum.functions.payloads import parse_payload
from vasculum.operators.cleaning import filter_clustered_rows
from vasculum.scaling.joins import join_hot


def parse_provenance(
    payloads: DataFrame, url_prefixes: Addresses = DEFAULT_URL_PREFIXES
) -> DataFrame:
    """Extract the licence, citation URL and name from each stored dataset or download payload.

    Both licence columns are null if the licence has no configured label.
    """
    licence_labels = create_map(
        *(lit(text) for pair in url_prefixes.licence_labels.items() for text in pair)
    )
    licence_label = try_element_at(
        licence_labels.cast("map<string, string>"), "answer.license"
    )
    parsed_payload = parse_payload(
        "payload", "title: string, doi: string, license: string"
    )
    return payloads.select("id", parsed_payload.alias("answer")).select(
        "id",
        licence_label.alias("license"),
        when(licence_label.isNotNull(), col("answer.license")).alias("license_url"),
        url(url_prefixes.doi, "answer.doi").alias("source_url"),
        expr("answer.title AS name"),
    )


def get_dataset_keys(
    specimens: DataFrame, column: str = "datasetkey", within: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct non-null dataset keys per ``within`` group, as ``datasetkey``."""
    return (
        specimens.selectExpr(*within, f"{quoted(column)} AS datasetkey")
        .filter("datasetkey IS NOT NULL")
        .distinct()
    )


def dataset_table(
    specimens: DataFrame,
    registry: DataFrame,
    column: str = "datasetkey",
    within: Sequence[str] = (),
) -> DataFrame:
    """Join referenced datasets to their ``parse_provenance`` metadata, keeping those missing from the registry."""
    dataset_metadata = registry.withColumnRenamed("id", "datasetkey")
    return get_dataset_keys(specimens, column, within).join(
        dataset_metadata, "datasetkey", "left"
    )


def count_dataset_contributions(
    specimens: DataFrame,
    registry: DataFrame,
    url_prefixes: Addresses = DEFAULT_URL_PREFIXES,
) -> DataFrame:
    """Count specimens per trip and dataset."""
    clustered_specimens = filter_clustered_rows(specimens).filter(
        "datasetkey IS NOT NULL"
    )
    specimen_counts = clustered_specimens.groupBy(TRIP_ID, "datasetkey").agg(
        expr("count(*) AS record_count")
    )
    counts_with_names = join_hot(
        specimen_counts,
        registry.selectExpr("id AS datasetkey", "name"),
        "datasetkey",
        "left",
    )
    return counts_with_names.select(
        TRIP_ID,
        "datasetkey",
        "name",
        url(url_prefixes.dataset, "datasetkey").alias("url"),
        "record_count",
    )
