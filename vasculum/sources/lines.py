"""Read text files as DataFrames of numbered lines."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from vasculum.scaling.joins import join_hot
from vasculum.sources.scratch import materialize

# Matches a date in a file name, with optional separators and time of day: 2026-03-01, 20260301T1430, ...
_DATE_IN_NAME = (
    r"(?<!\d)(?:19|20)\d\d-?\d\d-?\d\d(?:[T_-]?\d\d[:-]?\d\d(?:[:-]?\d\d)?)?(?!\d)"
)


def read_numbered_lines(
    spark: SparkSession,
    paths: Sequence[str],
    parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Read each ``line`` with its 1-based ``number``, ``file``, ``file_name`` and ``modified_at``.

    Large uncompressed files are read in parallel blocks, so line numbers are derived from per-block line counts.
    ``parse`` may modify ``line`` and add columns before the lines are materialized. It must keep every row.
    """
    lines = spark.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_name AS file_name",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        "value AS line",
    )
    scanned = materialize(parse(lines))
    running_count = F.sum(count("*")).over(Window.partitionBy("file").orderBy("block"))
    block_offsets = materialize(
        scanned.groupBy("file", "block").agg(
            (running_count - F.max("serial")).alias("shift")
        )
    )
    data_cols = scanned.drop(
        "file", "file_name", "modified_at", "block", "serial"
    ).columns
    return join_hot(scanned, block_offsets, ["file", "block"]).selectExpr(
        "file", "file_name", "modified_at", "serial + shift AS number", *data_cols
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read delivered files as raw lines.

    ``line_id`` is a hash of the file name plus the line number, so it is stable across runs and batches.
    ``exported_at`` is the timestamp in the file name. If the name has none, it falls back to the modification time,
    which may change when the file is copied.
    """
    modified_at = "convert_timezone('UTC', to_timestamp_ntz(modified_at))"
    digits = (
        f"regexp_replace(regexp_substr(file_name, r'{_DATE_IN_NAME}'), '[^0-9]', '')"
    )
    file_name_ts = f"try_cast(regexp_replace(rpad({digits}, 14, '0'), '(.{{4}})(..)(..)(..)(..)', '$1-$2-$3 $4:$5:')"
    return read_numbered_lines(spark, paths).selectExpr(
        "shiftrightunsigned(xxhash64(file_name), 2) + number AS line_id",
        "file_name",
        f"coalesce({file_name_ts} AS TIMESTAMP_NTZ), {modified_at}) AS exported_at",
        f"{modified_at} AS delivered_at",
        r"regexp_replace(line, r'\r\z', '') AS line",
    )
