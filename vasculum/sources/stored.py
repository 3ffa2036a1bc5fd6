"""Versioned tables that can be overwritten or appended to without affecting concurrent readers.

Every write goes to a new numbered folder and becomes visible only once a commit file is written next to it.
A job that fails midway therefore leaves the previous version current. This module never deletes data:
``StoredTable.superseded`` lists the folders that a retention policy may remove. A table supports only one
writer at a time.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vasculum.columns import quoted
from vasculum.sources import files
from vasculum.sources.formats import PARQUET, FileFormat
from vasculum.sources.scratch import new_scratch_path

VERSION_FOLDER_PATTERN = "v" + "[0-9]" * 8

# Number of same-generation folders that are compacted into one folder of the next generation. Write amplification
# and a table's folder count therefore grow only logarithmically with the number of appends.
FOLDERS_PER_COMPACTION = 16

# Target number of values (rows times columns) for one task to sort, which is roughly 200 MB in memory.
VALUES_PER_RANGE = 8_000_000


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one committed write.

    ``since`` is the version that last overwrote the table. ``parts`` lists the version number and generation of each
    data folder in this version. A ``compaction`` adds no rows.
    """

    number: int
    since: int
    parts: list[tuple[int, int]]
    schema: dict
    file_format: dict
    stamp: str | None = None
    notes: dict = field(default_factory=dict)
    compaction: bool = False


class StoredTable:
    """A versioned table in a folder. If no folder is given, it is kept in scratch space until the application ends."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_scratch_path(spark)

    def version(self, number: int) -> TableVersion:
        return TableVersion(
            **json.loads(files.read_text(self.spark, f"{self.path(number)}.json"))
        )

    def current(self) -> TableVersion | None:
        committed_numbers = self._numbers(".json")
        return self.version(committed_numbers[-1]) if committed_numbers else None

    def has_stamp(self, stamp: str | None) -> bool:
        """Return whether the latest version was committed with ``stamp`` as its idempotency key."""
        current = self.current()
        return stamp is not None and current is not None and current.stamp == stamp

    def path(self, number: int) -> str:
        """Return the data folder for a version number."""
        return f"{self.folder}/v{number:08d}"

    def superseded(self) -> list[str]:
        """List the folders of overwritten, compacted and aborted writes that the current version does not reference."""
        current = self.current()
        if current is None:
            return []
        active = {number for number, _ in current.parts}
        return [
            self.path(number)
            for number in self._numbers()
            if number < current.number and number not in active
        ]

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot of the given version, by default the current one. Later writes do not affect the result."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"no finished table in {self.folder}")
        return self._read_folders(version, [number for number, _ in version.parts])

    def added_by(self, numbers: Sequence[int]) -> DataFrame:
        """Return the rows that the given committed versions added to the current table."""
        current = self.current()
        data_versions = [
            number
            for number in numbers
            if number >= current.since and not self.version(number).compaction
        ]
        return self._read_folders(current, data_versions)

    def replace(
        self,
        df: DataFrame,
        file_format: FileFormat = PARQUET,
        *,
        partition_by: Sequence[str] = (),
        stamp: str | None = None,
        notes: Mapping[str, object] | None = None,
        before_commit: Callable[[TableVersion], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read back the new version."""
        version = self._write(
            df, file_format, partition_by, stamp=stamp, notes=dict(notes or {})
        )
        if before_commit:
            before_commit(version)
        return self.read(self._commit(version))

    def append(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        stamp: str | None = None,
    ) -> None:
        """Append rows to a Parquet table. Retrying the latest append with the same ``stamp`` is a no-op."""
        current = self.current()
        if current and stamp is not None and current.stamp == stamp:
            return
        append_kwargs = (
            {"kept": current.parts, "since": current.since} if current else {}
        )
        current = self._commit(
            self._write(df, PARQUET, partition_by, stamp=stamp, **append_kwargs)
        )
        while True:
            generation = current.parts[-1][1]
            numbers_to_compact = [
                number
                for number, part_generation in current.parts
                if part_generation == generation
            ]
            if len(numbers_to_compact) < FOLDERS_PER_COMPACTION:
                return
            compacted_version = self._write(
                self._read_folders(current, numbers_to_compact).hint(
                    "rebalance", *partition_by
                ),
                PARQUET,
                partition_by,
                kept=current.parts[: -len(numbers_to_compact)],
                since=current.since,
                generation=generation + 1,
                stamp=stamp,
                compaction=True,
            )
            current = self._commit(compacted_version)

    def _write(
        self,
        df: DataFrame,
        file_format: FileFormat,
        partition_by: Sequence[str],
        *,
        kept: Sequence[tuple[int, int]] = (),
        since: int | None = None,
        generation: int = 0,
        **metadata: object,
    ) -> TableVersion:
        number = max(self._numbers(), default=0) + 1
        file_format.write(df, self.path(number), partition_by)
        parts = [*kept, (number, generation)]
        return TableVersion(
            number,
            since or number,
            parts,
            df.schema.jsonValue(),
            asdict(file_format),
            **metadata,
        )

    def _commit(self, version: TableVersion) -> TableVersion:
        files.create_text(
            self.spark, f"{self.path(version.number)}.json", json.dumps(asdict(version))
        )
        return version

    def _read_folders(self, version: TableVersion, numbers: Sequence[int]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        df = FileFormat(**version.file_format).read(
            self.spark, list(map(self.path, numbers)), schema
        )
        return df.selectExpr(*map(quoted, schema.names))

    def _numbers(self, suffix: str = "") -> list[int]:
        return list(
            map(
                write_number,
                files.list_names(
                    self.spark, self.folder, VERSION_FOLDER_PATTERN + suffix
                ),
            )
        )


def write_number(path: str) -> int:
    """Parse the version number from the path of a data folder or commit file."""
    return int(path.rpartition("/")[2][1:9])


def store(
    df: DataFrame, folder: str | None, file_format: FileFormat = PARQUET
) -> DataFrame:
    """Overwrite the table in ``folder`` with a job's result and read it back."""
    return StoredTable(df.sparkSession, folder).replace(df, file_format)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the parent folder for a job's tables: ``output`` if given, otherwise a new scratch path."""
    return str(output).rstrip("/") if output else new_scratch_path(spark)


def range_partition(df: DataFrame, *columns: str, expected_rows: int = 0) -> DataFrame:
    """Range-partition and sort rows so that output files cover disjoint key ranges, enabling data skipping.

    By default, Spark creates at most ``spark.sql.shuffle.partitions`` partitions and may coalesce them to one per
    core. If ``expected_rows`` would make those partitions too large, a higher partition count is set explicitly.
    """
    spark = df.sparkSession
    num_ranges = math.ceil(expected_rows * len(df.columns) / VALUES_PER_RANGE)
    default_ranges = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    partitioned_df = (
        df.repartitionByRange(num_ranges, *columns)
        if num_ranges > default_ranges
        else df.repartitionByRange(*columns)
    )
    return partitioned_df.sortWithinPartitions(*columns)
