"""Discover input tables and cast their columns to the declared types."""

import hashlib
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, expr

from vasculum.columns import TRIP_ID, quoted
from vasculum.functions.numbers import truth_value, whole_number
from vasculum.sources import files
from vasculum.sources.delimited import column_names, read_delimited
from vasculum.sources.formats import PARQUET, FORMATS_BY_SUFFIX, infer_format
from vasculum.sources.lines import read_lines
from vasculum.sources.schemas import SCHEMAS, InputError
from vasculum.sources.stored import VERSION_FOLDER_PATTERN, StoredTable, write_number

Locations = str | os.PathLike | Mapping[str, str | os.PathLike | DataFrame]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class StreamSource:
    """A streaming input: the ``arrivals`` stream, and a ``rows`` function that loads the rows of a micro-batch."""

    arrivals: DataFrame
    rows: Callable[[DataFrame], DataFrame] = lambda batch: batch


def find_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """The input tables in a folder, where each is named like ``claims.parquet`` or ``claims.csv.gz``."""
    folder = folder.rstrip("/")
    entry_names = set(files.list_names(spark, folder, "{" + ",".join(SCHEMAS) + "}*"))
    tables: dict[str, str] = {}
    for table in SCHEMAS:
        for suffix in (*FORMATS_BY_SUFFIX, ""):
            if table + suffix in entry_names:
                tables.setdefault(table, f"{folder}/{table}{suffix}")
    return tables


class Inputs:
    """The input tables of a run, given as one folder or as a location per table.

    A location is a Parquet or delimited file or folder, the output folder of an upstream job, or a
    DataFrame such as ``spark.table(...)``. ``occurrence_lines`` may also be a folder of text files.
    """

    def __init__(self, spark: SparkSession, locations: Locations) -> None:
        self.spark = spark
        if not isinstance(locations, Mapping):
            locations = find_tables(spark, os.fspath(locations))
        if unknown := sorted(set(locations) - set(SCHEMAS)):
            raise InputError(
                f"unknown input {', '.join(unknown)}; the inputs are {', '.join(SCHEMAS)}"
            )
        self._locations = dict(locations)
        self._tables: dict[str, DataFrame] = {}
        self._fingerprints: dict[str, int] = {}

    def __contains__(self, table: str) -> bool:
        return table in self._locations

    def read(self, table: str, required: Sequence[str] | None = None) -> DataFrame:
        """Read a table, casting its declared columns and lowercasing their names. Other columns are unchanged."""
        self.require(table, required)
        return self._table(table)

    def require(self, table: str, columns: Sequence[str] | None = None) -> None:
        """Raise ``InputError`` if the table lacks any of ``columns`` (default: its required ones). Reads no rows."""
        location = self._location(table)
        if table not in self._tables and self.is_delimited(table):
            actual_columns = column_names(
                self.spark, [location], infer_format(location)
            )
        else:
            actual_columns = self._table(table).columns
        columns = SCHEMAS[table].required if columns is None else columns
        if missing := [
            name
            for name in columns
            if name.lower() not in map(str.lower, actual_columns)
        ]:
            raise InputError(
                f"input {table} lacks the required column {', '.join(missing)} (read from {location})"
            )

    def is_delimited(self, table: str) -> bool:
        """Return whether a table is supplied as delimited files that need parsing."""
        location = self._location(table)
        if (
            isinstance(location, DataFrame)
            or table == "occurrence_lines"
            or infer_format(location) == PARQUET
        ):
            return False
        return StoredTable(self.spark, location).current() is None

    def read_from_copy(self, table: str, copy: DataFrame) -> None:
        """Redirect subsequent reads of a table to a copy that is cheaper to scan."""
        self._tables[table] = copy

    def feed(self, table: str, files_per_batch: int) -> StreamSource:
        """Stream a table's files as they arrive, or a stored table's writes as they are committed.

        Parquet rows are streamed with the declared schema. Otherwise only the paths of new files are streamed, and
        each micro-batch is then loaded the same way as in ``read``.
        """
        location = self._location(table)
        if isinstance(location, DataFrame):
            if not location.isStreaming:
                raise InputError(
                    f"input {table} must be a file, a folder or a streaming DataFrame"
                )
            return StreamSource(location)

        stored = StoredTable(self.spark, location)
        is_stored = stored.current() is not None
        source_path = (
            f"{stored.folder}/{VERSION_FOLDER_PATTERN}.json" if is_stored else location
        )
        if not files.is_folder(self.spark, location):
            # A file stream requires a folder or a glob pattern, so express a single file as a glob.
            folder, slash, name = location.rpartition("/")
            source_path = f"{folder}{slash}{{{name}}}"
        # By default Spark ignores files a week older than the newest, but late-arriving files must be processed.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        if not is_stored and not self._is_text(table, location):
            return StreamSource(reader.schema(SCHEMAS[table].ddl).parquet(source_path))

        def read_batch(new_files: DataFrame) -> DataFrame:
            paths = [file.path for file in new_files.collect()]
            if not paths:
                return self.spark.createDataFrame([], SCHEMAS[table].ddl).limit(0)
            df = (
                stored.added_by(list(map(write_number, paths)))
                if is_stored
                else self._read_text(table, paths)
            )
            return _cast_to_declared_types(df, SCHEMAS[table].types)

        return StreamSource(
            reader.load(source_path, "binaryFile", _BINARY_FILE_SCHEMA)
            .filter("length > 0")
            .select("path"),
            read_batch,
        )

    def fingerprint(self, *tables: str) -> str | None:
        """Return a hash that changes whenever a file of these tables does, or None if any table is a DataFrame."""
        if any(isinstance(self._location(table), DataFrame) for table in tables):
            return None
        if uncached := [table for table in tables if table not in self._fingerprints]:
            listing = reduce(DataFrame.union, map(self._listing, uncached))
            digests = dict(listing.groupBy("input").agg(bit_xor("digest")).collect())
            self._fingerprints.update(
                {table: digests.get(table, 0) for table in uncached}
            )
        return hashlib.sha256(
            repr([(table, self._fingerprints[table]) for table in tables]).encode()
        ).hexdigest()

    def _table(self, table: str) -> DataFrame:
        if table not in self._tables:
            location = self._location(table)
            df = (
                location
                if isinstance(location, DataFrame)
                else self._load(table, location)
            )
            self._tables[table] = _cast_to_declared_types(df, SCHEMAS[table].types)
        return self._tables[table]

    def _load(self, table: str, path: str) -> DataFrame:
        stored = StoredTable(self.spark, path)
        if version := stored.current():
            return stored.read(version)
        return (
            self._read_text(table, [path])
            if self._is_text(table, path)
            else self.spark.read.parquet(path)
        )

    def _is_text(self, table: str, path: str) -> bool:
        return (
            not _is_parquet_path(self.spark, path)
            if table == "occurrence_lines"
            else infer_format(path) != PARQUET
        )

    def _read_text(self, table: str, paths: Sequence[str]) -> DataFrame:
        if table == "occurrence_lines":
            return read_lines(self.spark, paths)
        return read_delimited(self.spark, paths, infer_format(self._location(table)))

    def _listing(self, table: str) -> DataFrame:
        files_df = self.spark.read.load(
            self._location(table), "binaryFile", recursiveFileLookup=True
        )
        return files_df.selectExpr(
            f"'{table}' AS input", "xxhash64(path, length, modificationTime) AS digest"
        )

    def _location(self, table: str) -> str | DataFrame:
        if table not in self._locations:
            raise InputError(
                f"input {table} was not found; found: {', '.join(self._locations) or 'nothing'}"
            )
        location = self._locations[table]
        return location if isinstance(location, DataFrame) else os.fspath(location)


def _is_parquet_path(spark: SparkSession, path: str) -> bool:
    return path.rstrip("/").endswith(".parquet") or bool(
        files.list_names(spark, path, "{*.parquet,*=*}")
    )


def _cast_to_declared_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to their declared types. Already repaired trip ids stay bigint to preserve predicate pushdown."""
    for name, actual_type in df.dtypes:
        declared_type = types.get(name.lower())
        if (
            declared_type
            and declared_type != actual_type
            and (name.lower(), actual_type) != (TRIP_ID, "bigint")
        ):
            df = df.withColumn(name.lower(), _try_cast(name, declared_type))
        elif declared_type and name != name.lower():
            df = df.withColumnRenamed(name, name.lower())
    return df


def _try_cast(column: str, declared_type: str) -> Column:
    if declared_type == "bigint":
        return whole_number(column)
    if declared_type == "boolean":
        return truth_value(column)
    return expr(f"try_cast({quoted(column)} AS {declared_type})")
