"""Serve queries from a build's published tables instead of the raw inputs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vasculum.operators import search
from vasculum.plans.collection import Collection, Source
from vasculum.plans.linked_tables import TABLES, TRIP_PEOPLE, BuiltTable, LinkedTables
from vasculum.sources.stored import StoredTable, range_partition

_SEARCH_COLUMNS = {
    "occ": search.SPECIMEN_TEXT_COLUMNS,
    "cluster": search.TRIP_TEXT_COLUMNS,
}


class PublishedCollection(Collection):
    """A collection backed by the specimens, trips, attributions and event keys published in ``folder``.

    Repair and verification are skipped, and trip filters are pushed down to the scan. Only requests come from ``source``.
    """

    def __init__(self, source: Collection, folder: str) -> None:
        super().__init__(source.spark, {}, source.addresses)
        self.inputs = source.inputs
        self._folder = folder

    def _published(self, name: str) -> DataFrame:
        return LinkedTables.open(self.spark, self._folder, [name]).published(name)

    @cached_property
    def occurrences(self) -> DataFrame:
        return self._published("occ")

    @property
    def attributed_specimens(self) -> DataFrame:
        return self.occurrences

    @cached_property
    def trips(self) -> DataFrame:
        return self._published("cluster")

    @property
    def attributed_trips(self) -> DataFrame:
        return self.trips

    @cached_property
    def consensus(self) -> DataFrame:
        return BuiltTable(self.spark, self._folder, TRIP_PEOPLE).read()

    @cached_property
    def event_keys(self) -> DataFrame:
        return self._published("reconcile_rb_rn_yr")

    def word_index(self, name: str) -> DataFrame:
        """Return the inverted index for ``occ`` or ``cluster``, written next to the table on each version's first search."""
        index = StoredTable(self.spark, f"{self._folder}/{name}_words")
        table_version = BuiltTable(self.spark, self._folder, name).state
        if index.has_stamp(table_version):
            return index.read()
        df = self._published(name)
        text_cols = _SEARCH_COLUMNS[name]
        tokens_df = search.explode_tokens(df, TABLES[name].key, text_cols)
        partitioned_df = range_partition(
            tokens_df,
            "token",
            "row_id",
            expected_rows=search.estimate_word_count(df, text_cols),
        )
        return index.replace(partitioned_df, stamp=table_version)


def open_collection(
    spark: SparkSession, source: Source, build_folder: str | None
) -> Collection:
    """Open the collection published in ``build_folder``, or use the raw inputs if no folder is given."""
    collection = Collection.of(spark, source)
    return PublishedCollection(collection, build_folder) if build_folder else collection
