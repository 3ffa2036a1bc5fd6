"""Full-text search over specimens and trips.

``index`` is the output path of ``build_search_index``; if omitted, the text columns are scanned directly.
``built`` is the output path of a previous build whose tables are read instead of the raw inputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vasculum.columns import SURNAME, TRIP_ID
from vasculum.operators import search
from vasculum.plans.collection import Source
from vasculum.plans.published import open_collection
from vasculum.scaling.joins import join_hot
from vasculum.sources.stored import StoredTable, range_partition


def build_search_index(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    built: str | None = None
) -> DataFrame:
    """Write an inverted index of specimens and trips, sorted by token, and return its vocabulary."""
    collection = open_collection(spark, source, built)
    specimen_postings = search.build_postings(
        collection.occurrences, "gbifid", search.SPECIMEN_TEXT_COLUMNS
    )
    trip_postings = search.build_postings(
        collection.trips, TRIP_ID, search.TRIP_TEXT_COLUMNS
    )
    postings = specimen_postings.selectExpr("'occ' AS source", "*").union(
        trip_postings.selectExpr("'cluster'", "*")
    )
    estimated_token_count = search.estimate_word_count(
        collection.occurrences, search.SPECIMEN_TEXT_COLUMNS
    )
    estimated_token_count += search.estimate_word_count(
        collection.trips, search.TRIP_TEXT_COLUMNS
    )
    partitioned_postings = range_partition(
        postings, "source", "token", "row_id", expected_rows=estimated_token_count
    )
    return search.build_vocabulary(
        StoredTable(spark, output).replace(
            partitioned_postings, partition_by=["source"]
        )
    )


def search_occurrences(
    spark: SparkSession,
    source: Source,
    *,
    query: str | None = None,
    index: str | None = None,
    built: str | None = None
) -> DataFrame:
    """Run the search requests, or a single ``query``, against specimen localities and collector names."""
    collection = open_collection(spark, source, built)
    requests = collection.requests("search_specimens", query_text=query)
    if index:
        tokens = _read_index_tokens(index, "occ", requests)
    else:
        tokens = search.explode_tokens(
            collection.occurrences, "gbifid", search.SPECIMEN_TEXT_COLUMNS
        )
    return search.search(tokens, requests).toDF("query_text", "gbifid")


def search_trips(
    spark: SparkSession,
    source: Source,
    *,
    query: str | None = None,
    index: str | None = None,
    built: str | None = None
) -> DataFrame:
    """Run the search requests, or a single ``query``, against trip habitats, itineraries and areas."""
    collection = open_collection(spark, source, built)
    requests = collection.requests("search_trips", query_text=query)
    if index:
        tokens = _read_index_tokens(index, "cluster", requests)
    else:
        tokens = search.explode_tokens(
            collection.trips, TRIP_ID, search.TRIP_TEXT_COLUMNS
        )
    matches = search.search(tokens, requests).toDF("query_text", TRIP_ID)
    return join_hot(matches, collection.trips, TRIP_ID).select(
        "query_text", TRIP_ID, SURNAME
    )


def _read_index_tokens(index: str, source: str, requests: DataFrame) -> DataFrame:
    return search.prune_index(
        StoredTable(requests.sparkSession, index)
        .read()
        .filter(col("source") == source),
        requests,
    )
