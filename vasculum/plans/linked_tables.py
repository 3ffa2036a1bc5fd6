"""The five linked tables that make up an edition, and the staged build that writes them."""

import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, expr, lit, struct, when

from vasculum import __version__
from vasculum.columns import IS_DELETED, TRIP_ID, quoted
from vasculum.operators import attribution, datasets, keys, people
from vasculum.operators.cleaning import with_key_status
from vasculum.operators.quality import find_dangling_references
from vasculum.plans.collection import Collection
from vasculum.plans.concurrency import run_concurrently
from vasculum.reporting import log
from vasculum.scaling.joins import (
    join_hot,
    join_range_partitioned,
    join_salted,
    prefilter_for_join,
)
from vasculum.sources.stored import StoredTable, TableVersion, range_partition

VERIFIED = "verified_claims"
TRIP_PEOPLE = "trip_people"
_INPUTS = (
    "occurrences",
    "trip_summaries",
    "claims",
    "profiles",
    "person_payloads",
    "dataset_payloads",
)
_VERIFICATION_INPUTS = ("occurrences", "claims", "profiles", VERIFIED)
_NAMING_INPUTS = (*_VERIFICATION_INPUTS, "person_payloads", "people")


@dataclass(frozen=True)
class TableSpec:
    """A linked table's primary key, input dependencies and foreign keys (column to parent table).

    ``person`` is the column populated by attribution. Files are range-partitioned by key (trip and key for specimens).
    """

    key: str
    inputs: Sequence[str]
    references: Mapping[str, str] = field(default_factory=dict)
    person: str | None = None


TABLES = {
    "occ": TableSpec(
        "gbifid",
        _VERIFICATION_INPUTS,
        {TRIP_ID: "cluster", "datasetkey": "dataset"},
        "profile_id",
    ),
    "cluster": TableSpec(
        TRIP_ID,
        (*_NAMING_INPUTS, "trip_summaries"),
        {"profile_object": "profile"},
        "profile_object",
    ),
    "profile": TableSpec("object", _NAMING_INPUTS),
    "dataset": TableSpec("datasetkey", ("occurrences", "dataset_payloads")),
    "reconcile_rb_rn_yr": TableSpec("gbifid", ("occurrences",)),
}


def draft_tables(
    collection: Collection,
    specimens: DataFrame,
    summaries: DataFrame,
    verified_claims: DataFrame,
    group_cols: Sequence[str] = (),
    consensus: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Return the five tables, each with a ``key_status`` column, computed separately per ``group_cols`` group."""
    if consensus is None:
        consensus = attribution.trip_consensus(
            attribution.trip_evidence(verified_claims), collection.names, group_cols
        )
    drafts = {
        "occ": attribution.with_specimen_person(specimens, verified_claims, group_cols),
        "cluster": summaries,
        "profile": people.build_people_table(
            verified_claims, collection.names, group_cols
        ),
        "dataset": datasets.dataset_table(
            specimens, collection.dataset_registry, within=group_cols
        ),
        "reconcile_rb_rn_yr": keys.event_keys(specimens, group_cols),
    }
    checked_tables = {
        name: with_key_status(df, [*group_cols, TABLES[name].key])
        for name, df in drafts.items()
    }
    return {
        **checked_tables,
        "cluster": attribution.with_trip_person(
            checked_tables["cluster"], consensus, group_cols
        ),
    }


def range_partition_specimens(
    specimens: DataFrame, verified_claims: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the same ``occ`` rows as ``draft_tables``, range-partitioned by ``group_cols``, trip and key.

    Attribution and key status are computed on the id columns alone, so the wide rows are shuffled only once.
    """
    key_cols = [*group_cols, "gbifid"]
    range_cols = [*group_cols, TRIP_ID, "gbifid"]
    status_df = with_key_status(
        attribution.with_specimen_person(
            specimens.select(range_cols), verified_claims, group_cols
        ),
        key_cols,
    )
    non_default_df = status_df.filter("profile_id IS NOT NULL OR key_status <> 'ok'")
    return join_range_partitioned(
        specimens.drop("profile_id", "key_status"), non_default_df, range_cols
    ).fillna("ok", ["key_status"])


class BuiltTable:
    """A base table from a build, plus its amendment from a refresh. Rebuilding invalidates the amendment."""

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self._built = StoredTable(spark, f"{folder}/{name}")
        self._amendments = StoredTable(spark, f"{folder}/amendments/{name}")

    @property
    def state(self) -> str:
        """A version string that changes whenever the data may have changed."""
        return " ".join(str(version.number) for version in self._versions() if version)

    def read(self) -> DataFrame:
        base_version, amendment_version = self._versions()
        base_df = self._built.read(base_version)
        if amendment_version is None:
            return base_df
        amendment_df = self._amendments.read(amendment_version)
        key_cols = amendment_version.notes["key"]
        unchanged_df = base_df.join(
            amendment_df.select(key_cols), key_cols, "left_anti"
        ).select(*map(quoted, base_df.columns))
        return unchanged_df.unionByName(
            amendment_df.filter(f"NOT {IS_DELETED}").drop(IS_DELETED)
        )

    def amend(self, keys_df: DataFrame, updates_df: DataFrame) -> None:
        """Overwrite the amendment: upsert each key in ``keys_df`` from ``updates_df``, or delete it if it has no rows."""
        amendment_df = keys_df.join(
            updates_df.withColumn(IS_DELETED, lit(False)), keys_df.columns, "left"
        ).fillna(True, [IS_DELETED])
        self._amendments.replace(
            amendment_df,
            notes={"amends": self._built.current().number, "key": keys_df.columns},
        )

    def changes(self) -> DataFrame:
        """List the published rows the amendment inserts, deletes or updates, with the changed columns for updates."""
        base_version, amendment_version = self._versions()
        base_df, amendment_df, [key] = (
            self._built.read(base_version),
            self._amendments.read(amendment_version),
            amendment_version.notes["key"],
        )
        columns = sorted(set(base_df.columns) - {"key_status"})

        def pack_published_rows(df: DataFrame, alias: str) -> DataFrame:
            return df.filter("key_status = 'ok'").select(
                key, struct(*map(quoted, columns)).alias(alias)
            )

        replaced_df = prefilter_for_join(base_df, amendment_df.select(key)).join(
            amendment_df, key, "left_semi"
        )
        joined_df = pack_published_rows(replaced_df, "old").join(
            pack_published_rows(amendment_df, "new"), key, "full"
        )
        old, new = col("old"), col("new")
        changed_cols = array(
            [when(~old[column].eqNullSafe(new[column]), column) for column in columns]
        )
        return joined_df.filter(~old.eqNullSafe(new)).select(
            col(key).cast("string").alias("row_key"),
            when(old.isNull(), "inserted")
            .when(new.isNull(), "deleted")
            .otherwise("updated")
            .alias("outcome"),
            array_compact(when(old != new, changed_cols).otherwise(array())).alias(
                "changed_columns"
            ),
        )

    def _versions(self) -> tuple[TableVersion | None, TableVersion | None]:
        base_version = self._built.current()
        amendment_version = self._amendments.current()
        return base_version, (
            amendment_version
            if amendment_version
            and amendment_version.notes["amends"] == base_version.number
            else None
        )


class LinkedTables:
    """The five linked tables. A row is published if its key is non-null and unique, and quarantined otherwise."""

    def __init__(self, checked_tables: Mapping[str, DataFrame]) -> None:
        self.checked = dict(checked_tables)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, names: Iterable[str] = TABLES
    ) -> "LinkedTables":
        """Open the named tables (all by default) from a build's output folder."""
        return cls({name: BuiltTable(spark, folder, name).read() for name in names})

    @classmethod
    def derive(cls, collection: Collection) -> "LinkedTables":
        """Derive the tables without writing them, for queries that need only some of their columns."""
        verified_claims = collection.verify_once().verified_with_trip
        return cls(
            draft_tables(
                collection, collection.specimens, collection.summaries, verified_claims
            )
        )

    def published(self, name: str) -> DataFrame:
        return self.checked[name].filter("key_status = 'ok'").drop("key_status")

    def quarantined(self, name: str) -> DataFrame:
        return self.checked[name].filter("key_status <> 'ok'")

    def register_views(self) -> None:
        """Register the published tables as temporary views for ``spark.sql``."""
        for name in TABLES:
            self.published(name).createOrReplaceTempView(name)

    def describe(self) -> DataFrame:
        """Count the published, quarantined, attributed and orphaned rows in each table."""
        return reduce(DataFrame.union, map(self._describe, TABLES))

    def _describe(self, name: str) -> DataFrame:
        spec = TABLES[name]
        grouped = self.checked[name].groupBy(
            expr("key_status = 'ok' AS published"), *spec.references
        )
        counts_df = grouped.agg(
            expr("count(*) AS rows"),
            expr(f"count({spec.person or 'NULL'}) AS attributed"),
        )
        orphan_conditions = ["false"]
        for column, parent in spec.references.items():
            parent_keys = self.published(parent).selectExpr(
                f"{TABLES[parent].key} AS {column}", f"true AS has_{parent}"
            )
            counts_df = join_hot(counts_df, parent_keys, column, "left")
            orphan_conditions.append(f"({column} IS NOT NULL AND has_{parent} IS NULL)")
        return counts_df.selectExpr(
            f"'{name}' AS table_name",
            "coalesce(sum(rows) FILTER (WHERE published), 0) AS published_rows",
            "coalesce(sum(rows) FILTER (WHERE NOT published), 0) AS quarantined_rows",
            "coalesce(sum(attributed) FILTER (WHERE published), 0) AS attributed_rows",
            f"coalesce(sum(rows) FILTER (WHERE published AND ({' OR '.join(orphan_conditions)})), 0) AS orphan_rows",
        )

    def orphans(self) -> DataFrame:
        """Return each foreign key value that has no published parent, with its ``relation`` and row count."""
        orphan_dfs = (
            find_dangling_references(
                self.published(name), column, self.published(parent), TABLES[parent].key
            ).selectExpr(f"'{name}_to_{parent}' AS relation", "*")
            for name, spec in TABLES.items()
            for column, parent in spec.references.items()
        )
        return reduce(DataFrame.union, orphan_dfs)

    def flattened(self) -> DataFrame:
        """Denormalize to one row per specimen with its trip, the trip's attributed person and its dataset."""
        trips_df = self.published("cluster").selectExpr(
            TRIP_ID,
            "recordedby_first_familyname AS trip_surname",
            "year_min",
            "year_max",
            "num_records",
            "profile_object",
        )
        names_df = self.published("profile").selectExpr(
            "object AS profile_object", "family", "given"
        )
        datasets_df = self.published("dataset").selectExpr(
            "datasetkey", "name AS dataset_name", "license", "source_url"
        )
        specimens_df = self.published("occ").select(
            "gbifid", "scientificname", "profile_id", TRIP_ID, "datasetkey"
        )
        joined_df = join_salted(
            specimens_df,
            join_hot(trips_df, names_df, "profile_object", "left"),
            TRIP_ID,
            "left",
        )
        return join_hot(joined_df, datasets_df, "datasetkey", "left").select(
            "gbifid",
            "scientificname",
            "profile_id",
            *trips_df.columns,
            "family",
            "given",
            *datasets_df.columns,
        )


def build(collection: Collection, folder: str) -> LinkedTables:
    """Write the verified claims, the trip attributions and then the five tables, skipping up-to-date stages.

    Delimited inputs are first staged as Parquet, so a resumed build does not parse them again.
    """
    runner = _StageRunner(collection, folder)
    inputs = collection.inputs
    check_inputs(collection)
    for name in filter(inputs.is_delimited, _INPUTS):
        inputs.read_from_copy(
            name, runner.run(f"inputs/{name}", partial(inputs.read, name), [name])
        )
    verified_claims = runner.run(
        VERIFIED, lambda: collection.verified_with_trip, _VERIFICATION_INPUTS
    )
    evidence = attribution.trip_evidence(verified_claims)
    consensus = runner.run(
        TRIP_PEOPLE,
        partial(attribution.trip_consensus, evidence, collection.names),
        _NAMING_INPUTS,
    )

    def partition_and_sort(name: str) -> DataFrame:
        if name == "occ":
            df = range_partition_specimens(collection.specimens, verified_claims)
            return df.sortWithinPartitions("key_status", TRIP_ID, "gbifid")
        return range_partition(drafts[name], "key_status", TABLES[name].key)

    def write_table(name: str) -> DataFrame:
        return runner.run(
            name,
            partial(partition_and_sort, name),
            TABLES[name].inputs,
            partition_by=["key_status"],
        )

    drafts = draft_tables(
        collection,
        collection.specimens,
        collection.summaries,
        verified_claims,
        consensus=consensus,
    )
    written_dfs = run_concurrently(
        collection.spark, *(partial(write_table, name) for name in drafts)
    )
    return LinkedTables(dict(zip(drafts, written_dfs)))


def check_inputs(collection: Collection) -> None:
    """Fail fast with an ``InputError`` if a build input is missing or lacks a required column."""
    for name in _INPUTS:
        collection.inputs.require(name)
    collection.inputs.require("occurrences", (*keys.EVENT_FIELDS, "datasetkey"))


class _StageRunner:
    """Runs build stages, persisting each result with a fingerprint of the input files it depends on.

    Each stage commits its table atomically, so a build can be safely interrupted at any point.
    """

    def __init__(self, collection: Collection, folder: str) -> None:
        self._collection = collection
        self._folder = folder
        # List the input files before reading any, so the next build detects a file modified in between.
        self._stamp(sorted({name for spec in TABLES.values() for name in spec.inputs}))

    def run(
        self,
        name: str,
        build_df: Callable[[], DataFrame],
        depends_on: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the stage's persisted output, building it first if it is missing or stale."""
        table = StoredTable(self._collection.spark, f"{self._folder}/{name}")
        fingerprint = self._stamp(depends_on)
        if table.has_stamp(fingerprint):
            log.info("%s is up to date", name)
            return table.read()
        log.info("building %s", name)
        return table.replace(build_df(), partition_by=partition_by, stamp=fingerprint)

    def _stamp(self, tables: Sequence[str]) -> str | None:
        inputs = self._collection.inputs
        fingerprint = inputs.fingerprint(
            *(table for table in tables if table in inputs)
        )
        return (
            fingerprint
            and hashlib.sha256(
                f"{__version__} {self._collection.addresses} {fingerprint}".encode()
            ).hexdigest()
        )
