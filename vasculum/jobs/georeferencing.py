"""Jobs that georeference specimens with missing coordinates."""

from pyspark.sql import DataFrame, SparkSession

from vasculum.operators import places
from vasculum.plans.collection import Collection, Source
from vasculum.sources.stored import store


def borrow_coordinates(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing coordinates from duplicates, or from specimens with the same collector and day."""
    return places.impute_coordinates(Collection.of(spark, source).specimens)


def georeferencing_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each country's localities by the number of specimens that need georeferencing."""
    return places.rank_localities(Collection.of(spark, source).specimens)


def similar_located_localities(
    spark: SparkSession, source: Source, *, min_similarity: float = 0.7
) -> DataFrame:
    """Match each locality without coordinates to a georeferenced locality by text similarity."""
    return places.match_similar_localities(
        Collection.of(spark, source).occurrences, min_similarity
    )


def build_gazetteer(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    agree_within_km: float = 10
) -> DataFrame:
    """Aggregate coordinates across collections into one median point per locality, with spread and support counts."""
    return store(
        places.gazetteer(Collection.of(spark, source).occurrences, agree_within_km),
        output,
    )
