"""A merge-on-read table that supports inserts, updates and deletes without rewriting the base data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from vasculum.columns import IS_DELETED
from vasculum.operators.cleaning import get_latest_per_key
from vasculum.scaling.joins import join_hot
from vasculum.sources.stored import StoredTable

# Number of change batches that can accumulate before they are compacted into one.
BATCHES_BEFORE_FOLDING = 32

_MERGE_NUMBER = "_merge_number"
_BUCKET = "key_bucket"


class MergedTable:
    """A base table and its change log, merged on read.

    For each key, the latest change by the ``version`` columns (or by merge order if there are none) replaces
    all base rows with that key, or deletes them if its ``is_deleted`` is true. Merge cost scales with the size
    of the changes rather than the table, and merging versioned changes is idempotent and order-independent.

    If ``bucket_by`` names a key column, rows are partitioned into hash buckets, one per shuffle partition.
    Reads filtered on that column then scan only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        bucket_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._start = StoredTable(spark, f"{folder}/start")
        self._folder = folder
        self._key = list(key)
        self._version = list(version)
        self._bucket_by = bucket_by
        self._partition_by = [_BUCKET] if bucket_by else []

    @property
    def exists(self) -> bool:
        return self._start.current() is not None

    @property
    def has_changes(self) -> bool:
        return self._changes().current() is not None

    def is_started(self, stamp: str | None) -> bool:
        """Return whether the base table was written with the fingerprint ``stamp``."""
        return self._start.has_stamp(stamp)

    def begin(
        self, df: DataFrame, stamp: str | None = None, *, forget_changes: bool = False
    ) -> None:
        """Write ``df`` as the base table, unless ``stamp`` shows it is already up to date.

        Existing changes still apply to the new base. ``forget_changes`` discards them and forces the write.
        """
        if self.is_started(stamp) and not forget_changes:
            return
        layout = {
            "log": 1,
            "buckets": int(self._spark.conf.get("spark.sql.shuffle.partitions")),
        }
        if base_version := self._start.current():
            layout = (
                layout | {"log": base_version.notes["log"] + 1}
                if forget_changes
                else base_version.notes
            )
        self._start.replace(
            self._filed(df, layout),
            partition_by=self._partition_by,
            stamp=stamp,
            notes=layout,
        )

    def merge(self, changes: DataFrame, stamp: str | None = None) -> None:
        """Append a batch of changes. Repeating the latest merge with the same ``stamp`` is a no-op."""
        change_log = self._changes()
        layout = self._layout()
        log_version = change_log.current()
        if (
            log_version
            and log_version.number - log_version.since >= BATCHES_BEFORE_FOLDING
        ):
            compacted_df = self._filed(self._winners(change_log.read()), layout)
            change_log.replace(
                compacted_df, partition_by=self._partition_by, stamp=log_version.stamp
            )
        if IS_DELETED not in changes.columns:
            changes = changes.withColumn(IS_DELETED, lit(False))
        batch_df = changes.withColumn(
            _MERGE_NUMBER, lit(log_version.number if log_version else 0)
        )
        change_log.append(
            self._filed(batch_df, layout), partition_by=self._partition_by, stamp=stamp
        )

    def starting_rows(self) -> DataFrame:
        return self._start.read().drop(_BUCKET)

    def deciding_changes(self) -> DataFrame:
        """Return the latest change for each changed key, including deletes."""
        return self._deciding(self._changes().read().drop(_BUCKET))

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot. Columns that exist only in the change log are null for unchanged rows.

        ``filter_df`` limits the result to matching rows. Its columns must be functionally dependent on the key.
        """
        stored_dfs = [
            self._start.read(),
            *([self._changes().read()] if self.has_changes else []),
        ]
        base_df, *change_dfs = (
            df.drop(_BUCKET)
            for df in (
                stored_dfs
                if filter_df is None
                else self._narrowed(stored_dfs, filter_df)
            )
        )
        if not change_dfs:
            return base_df
        latest_changes = self._deciding(*change_dfs)
        unchanged_df = join_hot(
            base_df, latest_changes.select(self._key), self._key, "left_anti"
        ).select(base_df.columns)
        return unchanged_df.unionByName(
            latest_changes.filter(f"NOT {IS_DELETED}").drop(IS_DELETED),
            allowMissingColumns=True,
        )

    def _deciding(self, changes: DataFrame) -> DataFrame:
        return self._winners(changes).drop(_MERGE_NUMBER)

    def _winners(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key, breaking version ties by value so arrival order does not matter."""
        value_cols = [
            name
            for name in changes.columns
            if name not in (*self._key, *self._version, _MERGE_NUMBER)
        ]
        return get_latest_per_key(
            changes,
            self._key,
            [*self._version, *value_cols] if self._version else [_MERGE_NUMBER],
        )

    def _narrowed(self, dfs: list[DataFrame], filter_df: DataFrame) -> list[DataFrame]:
        if self._bucket_by in filter_df.columns:
            bucket_ids = [
                bucket
                for (bucket,) in filter_df.select(self._bucket(self._layout()))
                .distinct()
                .collect()
            ]
            dfs = [df.filter(col(_BUCKET).isin(bucket_ids)) for df in dfs]
        return [
            join_hot(df, filter_df, filter_df.columns, "left_semi").select(df.columns)
            for df in dfs
        ]

    def _filed(self, df: DataFrame, layout: dict) -> DataFrame:
        return (
            df.withColumn(_BUCKET, self._bucket(layout)).hint("rebalance", _BUCKET)
            if self._bucket_by
            else df
        )

    def _bucket(self, layout: dict) -> Column:
        return pmod(xxhash64(self._bucket_by), lit(layout["buckets"]))

    def _layout(self) -> dict:
        base_version = self._start.current()
        if base_version is None:
            raise FileNotFoundError(f"no starting table in {self._folder}")
        return base_version.notes

    def _changes(self) -> StoredTable:
        return StoredTable(
            self._spark, f"{self._folder}/changes-{self._layout()['log']}"
        )
