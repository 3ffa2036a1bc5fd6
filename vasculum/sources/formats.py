"""File formats: Parquet, and delimited text that round-trips every value."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark reads a quoted empty field as null unless nullValue is overridden. This sentinel uses a Unicode noncharacter
# that does not occur in text, so only an unquoted empty field is null and the country code 'NA' is preserved.
_SENTINEL_TEXT = chr(0xFFFF) * 2

# Values may contain line breaks, so delimited files are not splittable. This caps rows times columns per file.
_VALUES_PER_FILE = 4_000_000


@dataclass(frozen=True)
class FileFormat:
    """Delimited text with a header line, or Parquet when there is no separator."""

    separator: str | None = None
    compression: str | None = None
    rows_per_file: int | None = None

    @property
    def name(self) -> str:
        return "csv" if self.separator else "parquet"

    @property
    def _dialect(self) -> dict[str, object]:
        if not self.separator:
            return {}
        return {
            "sep": self.separator,
            "header": True,
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }

    @property
    def read_options(self) -> dict[str, object]:
        if not self.separator:
            return {}
        return {
            **self._dialect,
            "multiLine": True,
            "nullValue": _SENTINEL_TEXT,
            "enforceSchema": False,
        }

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read files that ``write`` produced with this schema, from any number of output folders."""
        return spark.read.load(
            list(paths),
            self.name,
            schema,
            ignoreInvalidPartitionPaths=True,
            **self.read_options,
        )

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write a DataFrame to a new folder: one file per task, or more to stay within ``rows_per_file``.

        Delimited files are capped in size even when ``rows_per_file`` is unset.
        """
        default_max_rows = (
            _VALUES_PER_FILE // len(df.columns) if self.separator else None
        )
        extra_options = {
            "compression": self.compression,
            "maxRecordsPerFile": self.rows_per_file or default_max_rows,
        }
        options = self._dialect | {
            name: value for name, value in extra_options.items() if value
        }
        df.write.save(path, self.name, partitionBy=list(partition_by), **options)


PARQUET = FileFormat(compression="zstd")
TSV = FileFormat("\t")
CSV = FileFormat(",")
GZIP_TSV = FileFormat("\t", "gzip")
GZIP_CSV = FileFormat(",", "gzip")

FORMATS_BY_SUFFIX = {
    ".parquet": PARQUET,
    ".tsv": TSV,
    ".tsv.gz": GZIP_TSV,
    ".csv": CSV,
    ".csv.gz": GZIP_CSV,
}


def infer_format(path: str) -> FileFormat:
    """Infer the format from the suffix of a file or folder name, defaulting to Parquet."""
    name = path.rstrip("/").lower()
    return next(
        (
            file_format
            for suffix, file_format in FORMATS_BY_SUFFIX.items()
            if name.endswith(suffix)
        ),
        PARQUET,
    )
