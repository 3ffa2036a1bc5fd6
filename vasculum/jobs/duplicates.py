"""Jobs that find duplicate specimens of the same collecting event across collections."""

from pyspark.sql import DataFrame, SparkSession

from vasculum.operators import duplicates
from vasculum.plans.collection import Collection, Source


def duplicate_events(spark: SparkSession, source: Source) -> DataFrame:
    """Find collecting events that appear in multiple datasets and flag conflicts between their duplicates."""
    return duplicates.shared_gatherings(Collection.of(spark, source).specimens)


def dataset_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Find dataset pairs that share collecting events, and count the events each could georeference for the other."""
    return duplicates.find_overlapping_datasets(Collection.of(spark, source).specimens)


def duplicate_specimen_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group duplicate specimens linked by shared collecting events or catalogue number references."""
    return duplicates.find_duplicate_groups(Collection.of(spark, source).specimens)


def spread_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Propagate attributions along duplicate links to unattributed specimens, recording the hop count."""
    return duplicates.propagate_attributions(
        Collection.of(spark, source).attributed_specimens
    )
