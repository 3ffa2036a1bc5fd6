"""Parallel reader for WARC archives of any size that does not rely on magic bytes alone for record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so tasks only list
*candidates*: offsets that look like a record start, each paired with the offset of the next record. The real
records are those on the chain from offset 0. Pointer jumping resolves that chain, first within each split and then
across splits using joins. The number of join passes is logarithmic in the split count of the largest file.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from vasculum.llm.frames import checkpoint_and_clean_shuffle
from vasculum.llm.warc_records import Archive, locate, payload_digest, extract_payload
from vasculum.reporting import log
from vasculum.scaling.joins import join_hot

SPLIT_BYTES = 4 << 20

_SPLITS_PER_TASK = 32
_BATCH_BYTES = 8 << 20
_OFFSETS = pa.list_(pa.int64())
_CANDIDATE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "split": pa.int64(),
        "offsets": _OFFSETS,
        "successors": _OFFSETS,
        "exits": _OFFSETS,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when an archive's record chain ends before the end of the file."""


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path`` into a DataFrame with one row per record.

    The columns are ``path``, ``offset``, ``record_type``, ``record_id``, ``url``, ``headers`` (keyed by lowercase
    name), ``payload`` and ``payload_digest`` (computed from the payload, not copied from the header). Empty files
    and folders produce no rows.

    A truncated or corrupt archive raises ``CorruptArchiveError``. With ``strict=False``, a warning is logged instead
    and the records before the corruption are returned.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    file_sizes = files_df.selectExpr(
        "path", "length", f"ceil(length / {split_bytes}) AS splits"
    )
    archives = checkpoint_and_clean_shuffle(file_sizes.where("length > 0"))
    total_splits, max_splits = archives.selectExpr(
        "coalesce(sum(splits), 1)", "coalesce(max(splits), 1)"
    ).first()
    num_tasks = max(
        total_splits // _SPLITS_PER_TASK,
        min(total_splits, spark.sparkContext.defaultParallelism),
    )

    splits = archives.selectExpr(
        "path", "explode(sequence(0, splits - 1)) AS split", f"{split_bytes}L AS bytes"
    )
    candidates = checkpoint_and_clean_shuffle(
        splits.repartition(num_tasks).mapInArrow(
            _list_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)
        )
    )
    entry_offsets = _find_split_entry_offsets(archives, candidates, max_splits)
    _validate_record_chains(archives, entry_offsets, strict)

    splits_to_read = entry_offsets.withColumn(
        "split", expr(f"offset DIV {split_bytes}")
    ).join(candidates, ["path", "split"])
    return (
        splits_to_read.drop("exits")
        .repartition(num_tasks)
        .mapInArrow(_read_chains, from_arrow_schema(_RECORD_SCHEMA))
    )


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns`` from the referenced response for revisits, else from the record itself.

    The struct is null for a revisit whose response is not in ``records``. Responses are deduplicated by record id.
    ``records`` is evaluated twice, so materialize it first.
    """
    record_struct = struct(*columns)
    responses = (
        records.where("record_type = 'response'")
        .select("record_id", record_struct)
        .toDF("_wanted", "_found")
    )
    is_revisit = col("record_type") == "revisit"
    join_key = when(is_revisit, col("headers")["warc-refers-to"]).otherwise(
        col("record_id")
    )
    joined = join_hot(
        records.withColumn("_wanted", join_key),
        responses.dropDuplicates(["_wanted"]),
        "_wanted",
        "left",
    )
    return joined.withColumn(
        "original", when(is_revisit, col("_found")).otherwise(record_struct)
    ).drop("_wanted", "_found")


def _find_split_entry_offsets(
    archives: DataFrame, candidates: DataFrame, max_splits: int
) -> DataFrame:
    """Return each ``path`` and ``offset`` at which an archive's record chain enters a split or ends."""
    reachable = archives.selectExpr("path", "0L AS offset")
    exits = candidates.selectExpr(
        "path", "inline(arrays_zip(offsets, exits)) AS (offset, target)"
    )
    candidate_entries = reachable.union(
        candidates.selectExpr("path", "explode(array_distinct(exits))")
    )
    jumps = exits.join(candidate_entries, ["path", "offset"], "left_semi")
    for _ in range(max_splits.bit_length()):
        jumps = checkpoint_and_clean_shuffle(jumps)
        reachable = checkpoint_and_clean_shuffle(
            reachable.union(
                jumps.join(reachable, ["path", "offset"]).select("path", "target")
            )
        )
        two_hop_jumps = jumps.join(
            jumps.toDF("path", "target", "further"), ["path", "target"]
        )
        jumps = two_hop_jumps.selectExpr("path", "offset", "further AS target")
    return reachable


def _validate_record_chains(
    archives: DataFrame, entry_offsets: DataFrame, strict: bool
) -> None:
    chain_ends = (
        entry_offsets.groupBy("path")
        .agg(F.max("offset").alias("stop"))
        .join(archives, "path")
    )
    corrupt_count, example = (
        chain_ends.where("stop < length")
        .selectExpr("count(*)", "min(struct(path, stop))")
        .first()
    )
    if corrupt_count:
        message = f"{corrupt_count} damaged archive(s); {example.path} has no whole record at offset {example.stop}"
        if strict:
            raise CorruptArchiveError(message)
        log.warning(message)


def _list_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split, archive in _open_splits(batches):
        start = split["split"] * split["bytes"]
        offsets, successors = np.fromiter(
            archive.candidates(start, start + split["bytes"]), (np.int64, 2)
        ).T
        *_, last_in_split = _iter_jump_tables(offsets, successors)
        candidates = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[last_in_split],
        }
        yield pa.RecordBatch.from_pylist([split | candidates], _CANDIDATE_SCHEMA)


def _read_chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for split, archive in _open_splits(batches):
        offsets, successors = np.array(
            [split["offsets"], split["successors"]], np.int64
        )
        reachable = offsets == split["offset"]
        for jump_table in _iter_jump_tables(offsets, successors):
            reachable[jump_table[reachable]] = True
        for offset, successor in zip(
            offsets[reachable].tolist(), successors[reachable].tolist()
        ):
            records.append(
                _describe(split["path"], offset, *archive.record(offset, successor))
            )
            buffered_bytes += len(records[-1]["payload"]) + successor - offset
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _open_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Archive]]:
    for batch in batches:
        for split in batch.to_pylist():
            filesystem, path = locate(split["path"])
            with filesystem.open_input_file(path) as file:
                yield split, Archive(file)


def _iter_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield tables mapping each candidate in a split to the one 1, 2, 4, ... hops ahead, capped at its chain's end."""
    next_indices = offsets.searchsorted(successors).clip(max=len(offsets) - 1)
    jump_table = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length() + 1):
        yield jump_table
        jump_table = jump_table[jump_table]


def _describe(path: str, offset: int, fields: dict[str, str], block: bytes) -> dict:
    payload = extract_payload(fields, block)
    return {
        "path": path,
        "offset": offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "headers": fields,
        "payload": payload,
        "payload_digest": payload_digest(payload),
    }
