"""Write web pages to WARC archives, deduplicating identical payloads."""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2

from vasculum.llm.frames import checkpoint_and_clean_shuffle
from vasculum.llm.warc_records import format_record, locate, payload_digest
from vasculum.scaling.joins import join_hot
from vasculum.sources import files

PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ROWS_PER_BATCH = 500


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row (``page_id``, ``url``, ``html``) into a new ``folder``, one archive per task.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the lowest id is written as a ``response``
    and the rest as ``revisit`` records. Rows tied for that id are all responses and share a record id. Null ids sort
    last. A null ``html`` becomes an empty payload, a null id or url omits that field, and other columns are ignored.

    Archives are written to a temp file and renamed, so retried or failed tasks leave no duplicate or partial records.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    originals = (
        pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    pages_with_originals = join_hot(
        pages, checkpoint_and_clean_shuffle(originals.drop("copies")), "content", "left"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, files.create_folder(spark, folder), date, compress
    )
    pages_with_originals.mapInArrow(write_partition, "archive string").write.format(
        "noop"
    ).mode("append").save()
    files.create_text(spark, f"{folder}/_SUCCESS", "")


def _write_archive(
    folder: str, date: str, compress: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(_ROWS_PER_BATCH)
    )
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    filesystem, path = locate(folder)
    task_context = TaskContext.get()
    filename = f"part-{task_context.partitionId():05}.warc{'.gz' if compress else ''}"
    temp_path = f"{path}/.{filename}.{task_context.taskAttemptId()}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for page in chain([first_page], pages):
            archive.write(format_record(*_describe(page, date), compress))
    filesystem.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch({"archive": [filename]})


def _describe(page: dict, date: str) -> tuple[dict[str, object], bytes]:
    """Build the header fields and content block of a page's WARC record."""
    is_revisit = page["original_id"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(page['payload'])}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = _HTTP_HEADER % len(page["payload"])
    if not is_revisit:
        return fields, http_header + page["payload"]
    original_record_id = _record_id(page["original_id"], page["content"])
    return (
        fields
        | {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": original_record_id},
        http_header,
    )


def _record_id(page_id: int | None, content_hash: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{content_hash}').urn}>"
