import gzip
import random

import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import frame, collect_sorted_rows
from vasculum.llm.warc_reader import CorruptArchiveError, read_warc, with_originals
from vasculum.llm.warc_writer import write_warc


def record(block: bytes, length: int | None = None) -> bytes:
    header = b"WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n over\r\nContent-Length: %d\r\n\r\n"
    return header % (len(block) if length is None else length) + block + b"\r\n\r\n"


def stored(data: bytes) -> bytes:
    """Wrap data in an uncompressed gzip member, so any nested members appear verbatim."""
    return gzip.compress(data, compresslevel=0)


@pytest.fixture(scope="module")
def treacherous_blocks():
    """Build adversarial payloads, including nested archives and a record that ends where its enclosing record does."""
    rng = random.Random(1)
    nested_records = [record(b"inner %d" % number) for number in range(40)]
    blocks = [
        b"",
        b"".join(nested_records),
        b"".join(map(stored, nested_records)),
        record(b"rejoins")[:-4],
        record(b"x", 10**9),
    ]
    blocks += [b"WARC/1.0\r\n" * 50, b"\x1f\x8b\x08" * 50, rng.randbytes(9_000)]
    return [
        block
        for edge_case in blocks
        for block in (edge_case, *(rng.randbytes(rng.randint(0, 90)) for _ in range(9)))
    ]


@pytest.mark.parametrize("split_bytes", [97, 2_500, 1 << 20])
def test_reads_only_top_level_records(spark, tmp_path, treacherous_blocks, split_bytes):
    (archive_dir := tmp_path / "odd name 100%").mkdir()
    (archive_dir / "plain.warc").write_bytes(b"".join(map(record, treacherous_blocks)))
    (archive_dir / "zipped.warc.gz").write_bytes(
        b"".join(stored(record(block)) for block in treacherous_blocks)
    )
    (archive_dir / "empty.warc").write_bytes(b"")
    actual = (
        read_warc(spark, str(archive_dir), split_bytes=split_bytes)
        .sort("path", "offset")
        .collect()
    )
    assert [row.payload for row in actual] == treacherous_blocks * 2
    assert {(row.record_type, row.headers["note"]) for row in actual} == {
        ("resource", "folded over")
    }


def test_corrupt_archives_raise_unless_strict_is_disabled(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(record(b"inner") + b"cut off")[:-9]
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        stored(record(b"whole")) + stored(record(b"cut off"))[:-3]
    )
    (tmp_path / "other.warc").write_bytes(b"not an archive" + record(b"stray"))
    with pytest.raises(
        CorruptArchiveError,
        match=f"3 damaged.*cut.warc has no .* at offset {len(record(b'whole'))}",
    ):
        read_warc(spark, str(tmp_path))
    assert (
        collect_sorted_rows(read_warc(spark, str(tmp_path), strict=False), "payload")
        == [(b"whole",)] * 2
    )


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path, compress):
    nested_archive = record(b"inner").decode() * 3
    long_text = generate_text(random.Random(2), 300_000)
    rows = [
        (None, "u0", nested_archive),
        (1, None, None),
        (2, "u2", ""),
        (3, "a b\r\nWARC-Type: x", nested_archive),
    ]
    rows += [
        (4, "u4", long_text),
        (4, "u4", long_text),
        (5, "é", long_text),
        (6, "u6", nested_archive),
    ]
    pages_df = with_conflicting_columns(
        frame(spark, "page_id bigint, url string, html string", rows)
    )
    write_warc(
        pages_df,
        archive_dir := str(tmp_path / "new"),
        min_revisit_bytes=1,
        compress=compress,
    )

    records_df = read_warc(spark, archive_dir, split_bytes=200_000).selectExpr(
        "*", "int(headers['warc-page-id']) AS page"
    )
    result_df = with_originals(records_df, "page", "payload").selectExpr(
        "page",
        "url",
        "record_type",
        "original.page AS source",
        "string(original.payload) AS html",
    )
    assert collect_sorted_rows(result_df) == [
        (None, "u0", "revisit", 3, nested_archive),
        (1, None, "response", 1, ""),
        (2, "u2", "response", 2, ""),
        (3, "a%20b%0D%0AWARC-Type:%20x", "response", 3, nested_archive),
        *[(4, "u4", "response", 4, long_text)] * 2,
        (5, "é", "revisit", 4, long_text),
        (6, "u6", "revisit", 3, nested_archive),
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, archive_dir)
