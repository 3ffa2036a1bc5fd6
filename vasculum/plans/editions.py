"""Build and read per-country editions of the linked tables.

A full build processes all countries in one pass, with the country as an extra grouping key, and writes to
``all``, partitioned by country. A single-country rebuild writes to its own folder, which takes precedence
until the next full build.
"""

from collections.abc import Mapping
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit, when

from vasculum.columns import SURNAME, TRIP_ID
from vasculum.operators.cleaning import filter_clustered_rows, valid_trip_id
from vasculum.plans.collection import Collection
from vasculum.plans.concurrency import run_concurrently
from vasculum.plans.linked_tables import (
    TABLES,
    VERIFIED,
    LinkedTables,
    check_inputs,
    draft_tables,
    range_partition_specimens,
)
from vasculum.scaling.joins import join_hot
from vasculum.sources.scratch import materialize
from vasculum.sources.stored import StoredTable

COUNTRY = "countrycode"
_SUBFOLDER = "edition"


def build_editions(
    collection: Collection, folder: str, country: str | None = None
) -> DataFrame:
    """Build the edition for one country, or for all, and return one row of counts per country."""
    spark = collection.spark
    check_inputs(collection)
    collection.inputs.read("occurrences", required=[COUNTRY])

    specimens = collection.specimens.filter(
        col(COUNTRY).isNotNull() if country is None else col(COUNTRY) == country
    )
    trip_countries = (
        filter_clustered_rows(specimens).select(TRIP_ID, COUNTRY).distinct()
    )
    verified_claims = materialize(
        collection.verified_on(specimens.select("gbifid", TRIP_ID, SURNAME, COUNTRY))
    )
    drafts = draft_tables(
        collection,
        specimens,
        join_hot(collection.summaries, trip_countries, TRIP_ID),
        verified_claims,
        [COUNTRY],
    )
    drafts["occ"] = range_partition_specimens(specimens, verified_claims, [COUNTRY])

    def write_table(name: str, df: DataFrame) -> DataFrame:
        output_df = df.withColumn(_SUBFOLDER, _subfolder(col(COUNTRY)))
        metadata = {"overrides": _count_full_builds(spark, folder, name)}
        return _table(spark, folder, name, country).replace(
            output_df, partition_by=[_SUBFOLDER], notes=metadata
        )

    written_dfs = run_concurrently(
        spark, *(partial(write_table, name, df) for name, df in drafts.items())
    )
    return _count_rows({VERIFIED: verified_claims, **dict(zip(drafts, written_dfs))})


def open_edition(spark: SparkSession, folder: str, country: str) -> LinkedTables:
    """Open the tables for one country, reading only that country's partition."""
    tables = {}
    for name in TABLES:
        country_version = _table(spark, folder, name, country).current()
        has_override = country_version is not None and country_version.notes[
            "overrides"
        ] == _count_full_builds(spark, folder, name)
        df = _table(spark, folder, name, country if has_override else None).read()
        df = df.filter(
            (col(_SUBFOLDER) == _subfolder(lit(country))) & (col(COUNTRY) == country)
        )
        tables[name] = (
            df.drop(_SUBFOLDER) if name == "occ" else df.drop(_SUBFOLDER, COUNTRY)
        )
    return LinkedTables(tables)


def _table(
    spark: SparkSession, folder: str, name: str, country: str | None
) -> StoredTable:
    scope = "all" if country is None else f"country-{quote(country, safe='')}"
    return StoredTable(spark, f"{folder}/{scope}/{name}")


def _count_full_builds(spark: SparkSession, folder: str, name: str) -> int:
    version = _table(spark, folder, name, None).current()
    return version.number if version else 0


def _subfolder(country: Column) -> Column:
    # A malformed country code still gets an edition, but must not be used as a partition directory name.
    return when(country.rlike(r"^[A-Z]{2}\z"), country).otherwise("other")


def _count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    is_published = col("key_status") == "ok"
    metrics = {
        "specimens": ("occ", count("*")),
        "verified_claims": (VERIFIED, count("*")),
        "people": (VERIFIED, count_distinct("object")),
        "attributed_specimens": ("occ", count("profile_id")),
        "trips": ("occ", count_distinct(valid_trip_id())),
        "published_trips": ("cluster", count_if(is_published)),
        "attributed_trips": (
            "cluster",
            count_if(is_published & col("profile_object").isNotNull()),
        ),
        "event_keys": ("reconcile_rb_rn_yr", count("*")),
        "datasets": ("dataset", count("*")),
    }
    aggs_by_table: dict[str, list[Column]] = {}
    for metric, (table, agg_expr) in metrics.items():
        aggs_by_table.setdefault(table, []).append(agg_expr.alias(metric))
    count_dfs = (
        tables[table].groupBy(COUNTRY).agg(*agg_exprs)
        for table, agg_exprs in aggs_by_table.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    return combined_df.groupBy(COUNTRY).agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics)
    )
