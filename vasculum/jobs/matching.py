"""Jobs that build match keys and reconcile external records against them."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vasculum.columns import MATCH_KEY, TRIP_ID, quoted
from vasculum.operators import keys
from vasculum.operators.cleaning import repair_ids
from vasculum.operators.reconcile import KeyIndex, reconcile
from vasculum.plans.collection import Collection, Source
from vasculum.plans.concurrency import run_concurrently
from vasculum.plans.published import open_collection
from vasculum.sources.formats import TSV
from vasculum.sources.scratch import materialize
from vasculum.sources.stored import resolve_output_folder, store


def build_event_keys(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    fields: Sequence[str] = keys.EVENT_FIELDS,
    separator: str = " ",
    id_column: str = "gbifid",
    output_id_column: str | None = None,
    trip_column: str = TRIP_ID,
    key_column: str = MATCH_KEY,
    one_per_key: bool = False,
) -> DataFrame:
    """Build the collecting-event keys (surname, number, year) used to match external records.

    ``one_per_key`` deduplicates by key, keeping the lowest ``gbifid`` (or ``id_column`` if that column is absent).
    """
    occurrences = Collection.of(spark, source).inputs.read(
        "occurrences", required=[id_column, trip_column, *fields]
    )
    order_column = "gbifid" if "gbifid" in occurrences.columns else id_column
    id_columns = [quoted(id_column), quoted(order_column)]
    key_table = keys.build_key_table(
        repair_ids(occurrences, trip_column),
        fields,
        id_columns,
        separator,
        trip_column=trip_column,
    )
    key_table = key_table.toDF("target", "gbifid", MATCH_KEY)
    match_keys = (
        keys.get_first_target_per_key(key_table, "target") if one_per_key else key_table
    ).select("target", MATCH_KEY)
    return store(
        match_keys.toDF(output_id_column or id_column, key_column), output, TSV
    )


def build_collector_day_keys(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    one_per_key: bool = False,
) -> DataFrame:
    """Build match keys that map a collector surname and date to a trip.

    The output has one row per specimen. ``one_per_key`` deduplicates by key, keeping the lowest specimen ID.
    """
    return store(
        keys.collector_day_keys(Collection.of(spark, source).specimens, one_per_key),
        output,
        TSV,
    )


def first_per_event_key(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Build the key table with one representative specimen per collecting-event key."""
    return store(
        keys.get_first_specimen_per_key(
            keys.event_keys(Collection.of(spark, source).specimens)
        ),
        output,
        TSV,
    )


def compare_key_layouts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    layouts: Mapping[str, Mapping] | None = None,
) -> DataFrame:
    """Write a deduplicated key table for each layout and report how often its keys resolve to the wrong trip.

    ``layouts`` maps each layout name to its ``fields`` and optional ``separator``, ``target`` and ``key_column``.
    """
    collection = Collection.of(spark, source)
    output_folder = resolve_output_folder(spark, output)
    key_layouts = (
        {name: keys.KeyLayout(**config) for name, config in layouts.items()}
        if layouts
        else keys.LAYOUTS
    )
    for layout in key_layouts.values():
        collection.inputs.require("occurrences", [*layout.fields, layout.target])
    specimens = collection.specimens

    def write_and_evaluate_layout(name: str, layout: keys.KeyLayout) -> DataFrame:
        key_stats = materialize(keys.describe_keys(specimens, layout))
        key_table = (
            key_stats.filter("key IS NOT NULL")
            .select("target", "key")
            .toDF(layout.target, layout.key_column)
        )
        store(key_table, f"{output_folder}/{name}", TSV)
        return keys.compute_layout_metrics(key_stats).select(
            lit(name).alias("layout"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *(
                partial(write_and_evaluate_layout, *entry)
                for entry in key_layouts.items()
            ),
        ),
    )


def reconcile_events(
    spark: SparkSession,
    source: Source,
    *,
    query: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Match each requested collecting-event citation, or a single ``query``, to at most five specimens.

    ``built`` is the output path of a previous build to read the keys from.
    """
    collection = open_collection(spark, source, built)
    requests = collection.requests("reconcile", query_text=query, max_results=None)
    return reconcile(KeyIndex(collection.event_keys), requests, collection.addresses)


def place_stray_specimens(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest trips for unclustered specimens by matching on collector-day keys."""
    return keys.match_unclustered_to_trips(Collection.of(spark, source).specimens)
