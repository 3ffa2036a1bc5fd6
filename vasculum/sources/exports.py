"""CSV exports that support fetching a single trip without a full scan.

Partitioning by trip would create billions of small files, so trips are grouped into numbered buckets. Each bucket is
sorted by trip and split into files of bounded size, and a manifest records the range of trip ids in each file.
"""

from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from vasculum.columns import TRIP_ID
from vasculum.sources.formats import CSV, PARQUET
from vasculum.sources.stored import StoredTable, TableVersion

ROWS_PER_FILE = 200_000

_BUCKET_COLUMN = "shelf"
_MANIFEST_SCHEMA = (
    f"file string, {_BUCKET_COLUMN} bigint, first_trip bigint, last_trip bigint"
)


def write_trip_exports(
    df: DataFrame, folder: str | None, num_buckets: int | None = None
) -> DataFrame:
    """Overwrite the exports in a folder and return the written rows. Defaults to one bucket per shuffle partition."""
    exports = StoredTable(df.sparkSession, folder)
    num_buckets = num_buckets or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def write_manifest(version: TableVersion) -> None:
        by_file = exports.read(version).groupBy(
            col("_metadata.file_path").alias("file"), _BUCKET_COLUMN
        )
        manifest = by_file.agg(
            F.min(TRIP_ID).alias("first_trip"), F.max(TRIP_ID).alias("last_trip")
        )
        PARQUET.write(manifest, _manifest_path(exports, version))

    # Rebalancing keeps the file count per bucket low while splitting a skewed bucket across several tasks.
    bucketed = df.withColumn(_BUCKET_COLUMN, pmod(TRIP_ID, lit(num_buckets))).hint(
        "rebalance", _BUCKET_COLUMN
    )
    written = exports.replace(
        bucketed.sortWithinPartitions(_BUCKET_COLUMN, TRIP_ID),
        replace(CSV, rows_per_file=ROWS_PER_FILE),
        partition_by=[_BUCKET_COLUMN],
        notes={"shelves": num_buckets},
        before_commit=write_manifest,
    )
    return written.drop(_BUCKET_COLUMN)


def fetch_trip_export(spark: SparkSession, folder: str, trip_id: int) -> DataFrame:
    """Return the exported rows of one trip, reading only the files that may contain it."""
    exports = StoredTable(spark, folder)
    version = exports.current()
    if version is None:
        raise FileNotFoundError(f"no finished exports in {folder}")
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        _manifest_path(exports, version)
    )
    bucket = trip_id % version.notes["shelves"]
    entries = manifest.filter(
        f"{_BUCKET_COLUMN} = {bucket} AND {trip_id:d} BETWEEN first_trip AND last_trip"
    ).collect()
    schema = StructType(
        [
            column
            for column in StructType.fromJson(version.schema)
            if column.name != _BUCKET_COLUMN
        ]
    )
    return CSV.read(spark, [unquote(entry.file) for entry in entries], schema).filter(
        col(TRIP_ID) == trip_id
    )


def _manifest_path(exports: StoredTable, version: TableVersion) -> str:
    return f"{exports.path(version.number)}/_contents/files"
