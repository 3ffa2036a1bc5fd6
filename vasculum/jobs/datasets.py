"""Jobs that derive licence and citation metadata for datasets and downloads."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from vasculum.columns import TRIP_ID
from vasculum.operators import datasets
from vasculum.operators.cleaning import filter_by_values
from vasculum.plans.collection import Collection, Source
from vasculum.reporting import MetricsCollector, log
from vasculum.sources import files
from vasculum.sources.formats import TSV
from vasculum.sources.schemas import InputError
from vasculum.sources.stored import store


def build_dataset_table(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    dataset_column: str = "datasetkey",
    licence_labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build a table with the name, citation link and licence of each dataset referenced by the occurrences."""
    collection = Collection.of(spark, source)
    metrics = MetricsCollector()
    addresses = collection.addresses
    if licence_labels is not None:
        addresses = replace(addresses, licence_labels=licence_labels)
    registry = datasets.parse_provenance(
        collection.inputs.read("dataset_payloads"), addresses
    )
    occurrences = collection.inputs.read("occurrences", required=[dataset_column])
    dataset_metadata = metrics.measure(
        datasets.dataset_table(occurrences, registry, dataset_column),
        datasets=count("*"),
        failed_lookups=expr("count_if(coalesce(name, source_url, license) IS NULL)"),
    )
    stored = store(dataset_metadata, output, TSV)
    if failed_lookups := metrics.report("build_dataset_table")["failed_lookups"]:
        log.warning(
            "the registry has no usable answer for %d datasets, which keep only their key",
            failed_lookups,
        )
    return stored


def download_provenance(
    spark: SparkSession,
    source: Source,
    *,
    download_id: str | None = None,
    metadata: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Derive the licence and citation link to use when publishing data built from each download.

    With ``download_id``, that download's values are also merged into the contents of the JSON file ``metadata``,
    and the merged document is written to the new file ``output``.
    """
    collection = Collection.of(spark, source)
    provenance = datasets.parse_provenance(
        collection.inputs.read("download_payloads"), collection.addresses
    )
    downloads = provenance.withColumnRenamed("id", "download_id").drop("name")
    if any((download_id, metadata, output)):
        if not all((download_id, metadata, output)):
            raise ValueError("download_id, metadata and output must be given together")
        merged = add_provenance(
            json.loads(files.read_text(spark, metadata)), downloads, download_id
        )
        files.create_text(
            spark, output, json.dumps(merged, indent=2, ensure_ascii=False) + "\n"
        )
    return downloads


def add_provenance(
    document: Mapping[str, object], downloads: DataFrame, download_id: str
) -> dict[str, object]:
    """Return a copy of a metadata document updated with one download's non-null values, preserving other fields."""
    download = (
        downloads.filter(col("download_id") == download_id).drop("download_id").first()
    )
    if download is None:
        raise InputError(f"no stored description of download {download_id}")
    return {
        **document,
        **{
            name: value
            for name, value in download.asDict().items()
            if value is not None
        },
    }


def dataset_contributions(
    spark: SparkSession, source: Source, *, trip_ids: Sequence[int] | None = None
) -> DataFrame:
    """Count the records each dataset contributes to each trip."""
    collection = Collection.of(spark, source)
    specimens = filter_by_values(collection.specimens, TRIP_ID, trip_ids)
    return datasets.count_dataset_contributions(
        specimens, collection.dataset_registry, collection.addresses
    )
