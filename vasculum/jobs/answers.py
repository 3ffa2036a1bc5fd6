"""Jobs that serve a request log from the published tables."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, when

from vasculum.columns import TRIP_ID
from vasculum.functions.numbers import whole_number
from vasculum.operators import lookups, search
from vasculum.operators.attribution import trip_claims
from vasculum.operators.reconcile import KeyIndex, reconcile
from vasculum.operators.trips import describe_trips, localities
from vasculum.plans.collection import Collection, Source
from vasculum.plans.concurrency import run_concurrently
from vasculum.plans.linked_tables import build
from vasculum.plans.published import PublishedCollection
from vasculum.scaling.joins import join_hot, prune_for_join
from vasculum.sources.exports import write_trip_exports
from vasculum.sources.schemas import SCHEMAS
from vasculum.sources.scratch import materialize
from vasculum.sources.stored import (
    StoredTable,
    range_partition,
    resolve_output_folder,
    store,
)

# Results are computed and stored once per query key, and reused by all requests with that key.
_QUERY_KEY_COLUMNS = ["service", "question"]


def answer_request_log(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    built: str | None = None,
    request: Mapping[str, object] | None = None,
) -> DataFrame:
    """Serve requests for all six services using only the published tables, and return one summary row per request.

    The tables are read from ``built`` if given, otherwise they are first built under ``output``. Pass ``request``,
    such as ``{"service": "trip", "cluster_id": "191"}``, to serve it instead of the stored requests. Use
    ``fetch_request_results`` to read a request's full results. Also writes ``trip_reports``, ``trip_localities``
    and ``trip_claims`` for the requested trips.
    """
    collection = Collection.of(spark, source)
    folder = resolve_output_folder(spark, output)
    if not built:
        build(collection, built := f"{folder}/tables")
    published = PublishedCollection(collection, built)
    requests = (
        _create_request_df(spark, request)
        if request
        else collection.inputs.read("lookup_requests")
    )
    keyed_requests = store(
        range_partition(
            requests.withColumn("question", _build_query_key()), "request_id"
        ),
        f"{folder}/requests",
    )

    [requested_services] = (
        keyed_requests.filter(col("service").isin(*_SERVICE_HANDLERS))
        .agg(collect_set("service"))
        .first()
    )
    service_tasks = (
        partial(_results, published, keyed_requests, service)
        for service in requested_services or _SERVICE_HANDLERS
    )
    _, *service_results = run_concurrently(
        spark,
        partial(_export_requested_trips, published, keyed_requests, folder),
        *service_tasks,
    )
    results = store(
        range_partition(
            reduce(DataFrame.union, service_results), *_QUERY_KEY_COLUMNS, "rank"
        ),
        f"{folder}/results",
    )

    summaries = results.groupBy(_QUERY_KEY_COLUMNS).agg(
        expr("count(*) AS result_count"),
        expr("min_by(id, rank) AS first_id"),
        expr("max_by(id, rank) AS last_id"),
        expr("count(person) AS attributed_results"),
    )
    request_summaries = join_hot(
        keyed_requests, summaries, _QUERY_KEY_COLUMNS, "left"
    ).select("request_id", "service", *summaries.columns[2:])
    return request_summaries.fillna(0, ["result_count", "attributed_results"])


def fetch_request_results(
    spark: SparkSession, folder: str, request_id: int
) -> DataFrame:
    """Read one request's ``id`` and ``person`` results in rank order from the ``output`` of ``answer_request_log``."""
    request = (
        StoredTable(spark, f"{folder}/requests")
        .read()
        .filter(col("request_id") == request_id)
        .first()
    )
    if request is None:
        raise KeyError(f"request {request_id} was not answered in {folder}")
    results = StoredTable(spark, f"{folder}/results").read()
    request_results = results.filter(
        (col("service") == request.service) & (col("question") == request.question)
    )
    return request_results.sort("rank").select("id", "person")


def _create_request_df(spark: SparkSession, request: Mapping[str, object]) -> DataFrame:
    values = {"request_id": 0, **request}
    columns = [
        lit(values.get(name)).cast(data_type).alias(name)
        for name, data_type in SCHEMAS["lookup_requests"].types.items()
    ]
    return spark.range(0, 1, 1, 1).select(columns)


def _build_query_key() -> Column:
    service = col("service")
    return (
        when(service.isin("search_specimens", "search_trips"), col("query_text"))
        .when(service == "who_was_there", col("year").cast("string"))
        .when(service == "trip", whole_number("cluster_id").cast("string"))
        .otherwise(col("request_id").cast("string"))
    )


def _serve_locate(published: PublishedCollection, requests: DataFrame) -> DataFrame:
    return lookups.locate_specimens(published.specimens, requests).withColumnRenamed(
        "request_id", "question"
    )


def _serve_reconcile(published: PublishedCollection, requests: DataFrame) -> DataFrame:
    return reconcile(KeyIndex(published.event_keys), requests).withColumnRenamed(
        "request_id", "question"
    )


def _serve_specimen_search(
    published: PublishedCollection, requests: DataFrame
) -> DataFrame:
    return search.search(
        search.prune_index(published.word_index("occ"), requests), requests
    ).toDF("question", "gbifid")


def _serve_trip_search(
    published: PublishedCollection, requests: DataFrame
) -> DataFrame:
    return search.search(
        search.prune_index(published.word_index("cluster"), requests), requests
    ).toDF("question", TRIP_ID)


def _serve_active_trips(
    published: PublishedCollection, requests: DataFrame
) -> DataFrame:
    return lookups.find_trips_in_years(published.trips, requests).withColumnRenamed(
        "year", "question"
    )


def _serve_trip_specimens(
    published: PublishedCollection, requests: DataFrame
) -> DataFrame:
    specimens = prune_for_join(published.specimens, _get_requested_trip_ids(requests))
    return lookups.find_trip_specimens(specimens, requests).withColumnRenamed(
        TRIP_ID, "question"
    )


def _get_requested_trip_ids(requests: DataFrame) -> DataFrame:
    return (
        requests.filter("service = 'trip'")
        .select(whole_number("cluster_id").alias(TRIP_ID))
        .distinct()
    )


_SERVICE_HANDLERS = {
    "locate": _serve_locate,
    "reconcile": _serve_reconcile,
    "search_specimens": _serve_specimen_search,
    "search_trips": _serve_trip_search,
    "who_was_there": _serve_active_trips,
    "trip": _serve_trip_specimens,
}


def _results(
    published: PublishedCollection, asked: DataFrame, service: str
) -> DataFrame:
    """Compute one service's results: the specimen or trip ``id``, its attributed ``person`` and a ``rank`` sort key."""
    matches = _SERVICE_HANDLERS[service](
        published, asked.filter(col("service") == service)
    )
    if "gbifid" in matches.columns:
        join_key = "gbifid"
        attributions = published.specimens.select("gbifid", "profile_id")
    else:
        join_key = TRIP_ID
        attributions = published.trips.select(TRIP_ID, "profile_object")
    rank_column = "position" if "position" in matches.columns else join_key
    attributed = join_hot(
        matches, attributions.toDF(join_key, "person").dropna(), join_key, "left"
    )
    return materialize(
        attributed.selectExpr(
            f"'{service}' AS service",
            "string(question)",
            f"{rank_column} AS rank",
            f"{join_key} AS id",
            "person",
        )
    )


def _export_requested_trips(
    published: PublishedCollection, asked: DataFrame, folder: str
) -> None:
    trip_ids = materialize(_get_requested_trip_ids(asked))
    specimens, trips = (
        join_hot(prune_for_join(df, trip_ids), trip_ids, TRIP_ID, "left_semi")
        for df in (published.specimens, published.trips)
    )
    run_concurrently(
        published.spark,
        lambda: store(
            describe_trips(trips, specimens, published.addresses),
            f"{folder}/trip_reports",
        ),
        lambda: write_trip_exports(localities(specimens), f"{folder}/trip_localities"),
        lambda: write_trip_exports(
            trip_claims(specimens, published.consensus), f"{folder}/trip_claims"
        ),
    )
