"""Tests for reading inputs and storing tables. All data is synthetic, and malformed records are intentional."""

import csv
import gzip
import os
import re
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from tests.awkward import TEXTS
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    frame,
    new_scratch_tables,
    physical_plan,
    collect_sorted_rows,
    session_settings,
    specimen,
)
from vasculum.plans import merged
from vasculum.plans.merged import MergedTable
from vasculum.sources import files, stored
from vasculum.sources.delimited import read_delimited
from vasculum.sources.formats import CSV, GZIP_CSV, TSV
from vasculum.sources.inputs import Inputs
from vasculum.sources.lines import read_numbered_lines
from vasculum.sources.schemas import InputError
from vasculum.sources.scratch import materialize, get_checkpoint_folder
from vasculum.sources.stored import StoredTable, store


@pytest.mark.parametrize(
    "file_format", [TSV, CSV, GZIP_CSV], ids=["tsv", "csv", "gzip"]
)
def test_arbitrary_text_round_trips(spark, tmp_path, file_format):
    texts = [*TEXTS, "x" * 100_000]
    rows = [(text, number, text) for number, text in enumerate(texts)]
    df = frame(spark, "a string, n bigint, b string", [*rows, (None, None, None)])

    assert_same_rows(store(df.coalesce(1), str(tmp_path), file_format), df)

    [part_file] = tmp_path.glob("v*/part-*")
    pandas_df = pd.read_csv(
        part_file, sep=file_format.separator, dtype=str, keep_default_na=False
    )
    assert list(pandas_df["b"]) == [text or "" for text in [*texts, None]]


def test_random_special_characters_round_trip(spark):
    rng = Random(1)
    special_chars = [*'""\\\t,\n\r #a\0\x1a\x85', "\N{LINE SEPARATOR}"]
    rows = [
        ["".join(rng.choices(special_chars, k=rng.randint(0, 6))) for _ in range(3)]
        for _ in range(5000)
    ]
    df = frame(spark, "a string, b string, c string", rows)
    assert_same_rows(store(df, None, TSV), df)


def test_large_single_partition_delimited_output_is_read_in_parallel(spark):
    null_columns = [f"string(NULL) AS empty_{i}" for i in range(48)]
    df = store(
        spark.range(0, 100_000, 1, 1).selectExpr(
            "id", r"'two\nlines' AS text", *null_columns
        ),
        None,
        TSV,
    )

    partition_counts = (
        df.where(col("text") == "two\nlines").groupBy(spark_partition_id()).count()
    )
    assert collect_sorted_rows(partition_counts, "count") == [(20_000,), (80_000,)]


def test_skips_rows_with_extra_fields_and_pads_missing_fields(
    spark, tmp_path, reported
):
    path = tmp_path / "rows.tsv"
    path.write_text(
        'a\tb\tc\n1\tx\tNA\n2\t"x\ty"\n3\tx\ty\tz\n4\tx\ty\t\n5\t6" tall\t\n'
    )
    df = read_delimited(spark, [str(path)], TSV)

    assert collect_sorted_rows(df) == [
        ("1", "x", "NA"),
        ("2", "x\ty", None),
        ("5", '6" tall', None),
    ]
    assert collect_sorted_rows(df.select("a")) == [("1",), ("2",), ("5",)]
    assert df.count() == 3
    assert reported("read_delimited")["too_long"] == 2


@pytest.mark.parametrize(
    "later",
    ["plain", '"quoted"', '"two\nlines"', 'ends like a value, 6"'],
    ids=["none", "quoted", "broken", "inches"],
)
def test_unclosed_quote_skips_only_the_malformed_line(spark, tmp_path, caplog, later):
    localities = ["somewhere"] * 1000
    localities[9], localities[500] = '"Big rock, 5 km N', later
    path = tmp_path / "rows.tsv"
    path.write_text(
        "a\tb\tc\n"
        + "".join(
            f"{number}\t{locality}\tz\n" for number, locality in enumerate(localities)
        )
    )

    df = read_delimited(spark, [str(path)], TSV)
    assert sorted(
        int(number) for (number,) in collect_sorted_rows(df.where("c = 'z'"), "a")
    ) == [*range(9), *range(10, 1000)]
    assert df.count() == 999
    assert "skipped 1 malformed line(s), first line 11 of" in caplog.text


def test_single_file_with_multiline_values_is_read_in_parallel(spark, tmp_path):
    rng = Random(2)
    special_chars = '""\t\n\n\r a'
    rows = [
        ["".join(rng.choices(special_chars, k=rng.randint(1, 5))) for _ in range(8)]
        for _ in range(3000)
    ]
    with (path := tmp_path / "rows.tsv").open("w", newline="") as file:
        csv.writer(file, delimiter="\t").writerows([list("abcdefgh"), *rows])

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        assert len(read_numbered_lines(spark, [str(path)]).inputFiles()) > 10
        assert collect_sorted_rows(read_delimited(spark, [str(path)], TSV)) == sorted(
            map(tuple, rows)
        )


def test_single_line_records_are_materialized_only_once(spark, tmp_path):
    rows = [
        (str(number), "two\nlines" if number == 500 else 'a "plain" one')
        for number in range(1000)
    ]
    with (path := tmp_path / "rows.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("a", "b"), *rows])

    with new_scratch_tables(spark) as scratch_tables:
        assert collect_sorted_rows(read_delimited(spark, [str(path)], CSV)) == sorted(
            rows
        )
    materialized_count = sum(
        pd.read_parquet(table).filter(["line", "field_1"]).count().sum()
        for table in scratch_tables
    )
    assert materialized_count < 1.1 * len(rows)


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(InputError, match="same header"):
        read_delimited(spark, [str(tmp_path)], CSV)


def test_delimited_inputs_conform_to_declared_schema(spark, tmp_path):
    (tmp_path / "occurrences.tsv").write_bytes(
        b"Extra\tgbifID\tyear\thascoordinate\televation\tcluster_stage1_id\trecordedby_first_familyname\r\n"
        b"kept\t9007199254740993\t1964.0\tTrue\t1.5\t191.0\tArn\r\n"
        b"\t2\tsoon\tmaybe\thigh\t\t\r\n"
    )
    with gzip.open(tmp_path / "claims.csv.gz", "wt") as claims_file:
        claims_file.write('Subject,Predicate,Object\ns,p,"o,1"\n')
    inputs = Inputs(spark, tmp_path)

    occurrences = inputs.read("occurrences")
    assert occurrences.columns[:3] == ["Extra", "gbifid", "year"]
    assert collect_sorted_rows(occurrences) == [
        (None, 2, None, None, None, None, None),
        ("kept", 9007199254740993, 1964, True, 1.5, "191.0", "Arn"),
    ]
    assert collect_sorted_rows(inputs.read("claims"), "subject", "object") == [
        ("s", "o,1")
    ]


def test_input_errors_identify_the_invalid_input(spark, tmp_path):
    (tmp_path / "claims.csv").write_text("subject,predicate\ns,p\n")
    with pytest.raises(InputError, match="claims lacks the required column object"):
        Inputs(spark, tmp_path).read("claims")
    with pytest.raises(InputError, match="profiles was not found"):
        Inputs(spark, tmp_path).read("profiles")
    with pytest.raises(InputError, match="unknown input clams"):
        Inputs(spark, {"clams": tmp_path})


def test_fingerprint_changes_when_input_files_change(spark, tmp_path):
    def get_fingerprint():
        return Inputs(spark, tmp_path).fingerprint("occurrences")

    append_parquet_file(tmp_path, "occurrences", [specimen(1)])
    initial_fingerprint = get_fingerprint()
    assert get_fingerprint() == initial_fingerprint

    os.utime(next(tmp_path.glob("*/*.parquet")), (1, 1))
    touched_fingerprint = get_fingerprint()
    append_parquet_file(tmp_path, "occurrences", [specimen(2)])
    assert len({initial_fingerprint, touched_fingerprint, get_fingerprint()}) == 3
    assert (
        Inputs(spark, {"occurrences": spark.range(1)}).fingerprint("occurrences")
        is None
    )


def test_failed_write_preserves_current_table_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    original_df = table.replace(spark.range(3))

    with pytest.raises(Exception, match="stopped halfway"):
        table.replace(
            spark.range(9).where(
                when(col("id") < 8, True).otherwise(raise_error("stopped halfway"))
            )
        )
    assert table.read().count() == 3

    assert table.replace(spark.range(5)).count() == 5
    assert original_df.count() == 3
    assert [Path(path).name for path in table.superseded()] == [
        "v00000001",
        "v00000002",
    ]


def test_append_is_idempotent_for_same_stamp(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for idempotency_key in ("first", "first", "second", None, None):
        table.append(spark.range(1), stamp=idempotency_key)
    assert table.read().count() == 4


def test_appended_folders_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "FOLDERS_PER_COMPACTION", 3)
    table = StoredTable(spark, str(tmp_path))
    for batch_id in range(10):
        for _ in range(2):
            df = spark.range(batch_id, batch_id + 1).selectExpr("id", "id % 2 AS part")
            table.append(df, partition_by=["part"], stamp=f"batch {batch_id}")

    expected = [(batch_id, batch_id % 2) for batch_id in range(10)]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.added_by(range(1, table.current().number + 1)))
        == expected
    )
    assert [generation for _, generation in table.current().parts] == [2, 0]
    assert len(table.superseded()) == 12


def test_key_lookup_prunes_bucket_partitions(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), ["id"], bucket_by="id")
    table.begin(spark.range(100).selectExpr("id", "'old' AS value"))
    table.merge(spark.range(50).selectExpr("id", "'new' AS value"))

    df = table.read(spark.range(7, 8))
    assert (
        len(
            re.findall(r"PartitionFilters: \[.*key_bucket#\d+L = \d", physical_plan(df))
        )
        == 3
    )
    assert collect_sorted_rows(df) == [(7, "new")]


@pytest.mark.parametrize("bucket_by", [None, "key"])
def test_merge_result_is_independent_of_batch_order_and_compaction(
    spark, tmp_path, monkeypatch, bucket_by
):
    monkeypatch.setattr(merged, "BATCHES_BEFORE_FOLDING", 1)
    initial_df = frame(
        spark,
        "key string, value string",
        [*((key, "old") for key in "aabc"), (None, "x")],
    )
    batches = [
        [("a", "newest", 3, False), ("b", None, 2, True)],
        [("a", "newer", 2, False), ("d", "added", 1, False)],
        [("b", "stale", 1, False), ("e", None, 1, True), ("d", "a tie", 1, False)],
    ]
    for name, ordered_batches in {
        "forward": batches,
        "backward and repeated": [*batches[::-1], batches[2]],
    }.items():
        table = MergedTable(
            spark, str(tmp_path / name), ["key"], ["version"], bucket_by
        )
        table.begin(initial_df)
        for batch in ordered_batches:
            table.merge(
                frame(
                    spark,
                    "key string, value string, version bigint, is_deleted boolean",
                    batch,
                )
            )

        assert collect_sorted_rows(table.read(), "key", "value") == [
            (None, "x"),
            ("a", "newest"),
            ("c", "old"),
            ("d", "added"),
        ]
        keys_df = frame(spark, "key string", [("a",), ("b",)])
        assert collect_sorted_rows(table.read(keys_df), "key", "value") == [
            ("a", "newest")
        ]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_folder(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    def make_fake_session(settings):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_checkpoint_folder(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_session({}))


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.json")
    files.create_text(spark, path, "první")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "první"
