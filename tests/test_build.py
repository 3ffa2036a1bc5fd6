"""Tests for the staged build and country editions, using synthetic specimens."""

import logging

import pytest

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    claim,
    frame,
    planned_shuffles,
    collect_sorted_rows,
    session_settings,
    specimen,
    write_tables,
)
from vasculum.jobs.publishing import (
    build_country_editions,
    build_linked_tables,
    expand_references,
    orphan_references,
)
from vasculum.plans.collection import Collection
from vasculum.plans.editions import open_edition
from vasculum.plans.linked_tables import LinkedTables
from vasculum.sources import files
from vasculum.sources.formats import infer_format
from vasculum.sources.inputs import Inputs, find_tables
from vasculum.sources.schemas import InputError

EXPECTED_COUNTS = [
    ("cluster", 2, 3, 1, 0),
    ("dataset", 1, 0, 0, 0),
    ("occ", 4, 2, 3, 1),
    ("profile", 2, 0, 0, 0),
    ("reconcile_rb_rn_yr", 3, 2, 0, 0),
]


def sheet(gbifid, trip, country):
    return specimen(
        gbifid,
        trip,
        "Arn",
        countrycode=country,
        datasetkey="d",
        recordnumber_mainnumber="1",
        year=1964,
    )


@pytest.fixture
def tables(tmp_path):
    """Write inputs where trip 1 spans two countries with a different claimant in each, and specimen 9 is duplicated."""
    specimen_rows = [
        (1, 1, "XA"),
        (2, 1, "NA"),
        (3, 2, "x/y"),
        (4, -1, None),
        (9, 2, "XA"),
        (9, 2, "XA"),
    ]
    return write_tables(
        tmp_path / "inputs",
        occurrences=[sheet(*values) for values in specimen_rows],
        trip_summaries=[
            {"cluster_stage1_id": trip} for trip in ("1", "2", "3", "3.0", None)
        ],
        claims=[claim(1, "Q1"), claim(2, "Q2"), claim(3, "Q2")],
        profiles=[
            {"family": "Arn", "given": "Ann", "wikidata": "Q1"},
            {"family": "Arn", "wikidata": "Q2"},
        ],
    )


def get_built_stages(caplog):
    stages = {
        record.args[0] for record in caplog.records if record.msg == "building %s"
    }
    caplog.clear()
    return stages


def test_interrupted_build_resumes_and_rebuilds_only_changed_stages(
    spark, tables, tmp_path, caplog, monkeypatch
):
    caplog.set_level(logging.INFO, "vasculum")
    output = str(tmp_path / "built")
    create_text = files.create_text

    def interrupt_before_cluster_commit(session, path, text):
        if "/cluster/" in path:
            raise KeyboardInterrupt
        create_text(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "create_text", interrupt_before_cluster_commit)
        build_linked_tables(spark, tables, output=output)
    assert len(get_built_stages(caplog)) == 7
    with pytest.raises(FileNotFoundError, match="cluster"):
        LinkedTables.open(spark, output)

    assert (
        collect_sorted_rows(build_linked_tables(spark, tables, output=output))
        == EXPECTED_COUNTS
    )
    assert get_built_stages(caplog) == {"cluster"}
    joined_df = spark.sql(
        "SELECT gbifid, profile_object FROM occ JOIN cluster USING (cluster_stage1_id)"
    )
    assert collect_sorted_rows(joined_df) == [(1, None), (2, None), (3, "Q2")]
    quarantined_df = (
        LinkedTables.open(spark, output)
        .quarantined("cluster")
        .select("cluster_stage1_id", "key_status")
    )
    assert collect_sorted_rows(quarantined_df) == [
        (None, "missing"),
        (3, "repeated"),
        (3, "repeated"),
    ]

    append_parquet_file(
        tables, "dataset_payloads", [{"id": "d", "payload": '{"title": "Found"}'}]
    )
    assert (
        collect_sorted_rows(build_linked_tables(spark, tables, output=output))
        == EXPECTED_COUNTS
    )
    assert get_built_stages(caplog) == {"dataset"}
    assert (
        collect_sorted_rows(expand_references(spark, {}, built=output), "dataset_name")
        == [("Found",)] * 4
    )
    assert collect_sorted_rows(orphan_references(spark, {}, built=output)) == [
        ("occ_to_cluster", "-1", 1)
    ]


def test_full_specimen_rows_are_shuffled_only_once(spark, tables, tmp_path):
    append_parquet_file(
        tables,
        "occurrences",
        [sheet(3, 1, "XA"), sheet(7, None, "XA"), sheet(None, None, "XA")],
    )
    append_parquet_file(tables, "claims", [claim(7, "Q1")])
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), planned_shuffles() as shuffles:
        build_linked_tables(spark, tables, output=f"{tmp_path}/built")

    assert sum("fieldnotes" in columns for columns in shuffles) == 1
    stored = LinkedTables.open(spark, f"{tmp_path}/built")
    derived = LinkedTables.derive(Collection(spark, tables))
    assert_same_rows(stored.checked["occ"], derived.checked["occ"])


def test_build_parses_delimited_files_once(spark, tables, tmp_path, caplog):
    caplog.set_level(logging.INFO, "vasculum")
    input_paths = {
        "occurrences": f"{tmp_path}/occurrences.tsv",
        "claims": f"{tmp_path}/claims.csv.gz",
    }
    for name, path in input_paths.items():
        infer_format(path).write(Inputs(spark, tables).read(name), path)

    for expected_parse_count in (2, 0):
        caplog.clear()
        counts_df = build_linked_tables(
            spark, find_tables(spark, tables) | input_paths, output=f"{tmp_path}/built"
        )
        assert collect_sorted_rows(counts_df) == EXPECTED_COUNTS
        assert caplog.text.count("read_delimited:") == expected_parse_count


def test_missing_column_fails_build_before_writing(spark, tables, tmp_path):
    source = {
        **find_tables(spark, tables),
        "dataset_payloads": frame(spark, "id string", [("d",)]),
    }
    with pytest.raises(
        InputError, match="dataset_payloads lacks the required column payload"
    ):
        build_linked_tables(spark, source, output=str(tmp_path / "built"))
    assert not (tmp_path / "built").exists()


def test_editions_are_attributed_stored_and_rebuilt_independently(
    spark, tables, tmp_path
):
    output = tmp_path / "editions"

    def read_published(country, name, *columns):
        return collect_sorted_rows(
            open_edition(spark, str(output), country).published(name), *columns
        )

    counts_df = build_country_editions(spark, tables, output=str(output))
    assert collect_sorted_rows(
        counts_df, "countrycode", "specimens", "attributed_trips"
    ) == [
        ("NA", 1, 1),
        ("XA", 3, 1),
        ("x/y", 1, 1),
    ]
    assert read_published("XA", "cluster", "cluster_stage1_id", "profile_object") == [
        (1, "Q1"),
        (2, None),
    ]
    assert read_published("NA", "cluster", "cluster_stage1_id", "profile_object") == [
        (1, "Q2")
    ]
    assert read_published("x/y", "occ", "gbifid", "countrycode") == [(3, "x/y")]

    original_mtimes = {
        path: path.stat().st_mtime_ns for path in output.rglob("*") if path.is_file()
    }
    append_parquet_file(tables, "occurrences", [sheet(5, 2, "NA"), sheet(6, 2, "XA")])
    counts_df = build_country_editions(spark, tables, output=str(output), country="NA")
    assert collect_sorted_rows(counts_df, "countrycode", "specimens") == [("NA", 2)]
    assert read_published("NA", "occ", "gbifid") == [(2,), (5,)]
    assert read_published("XA", "occ", "gbifid") == [(1,)]
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )

    append_parquet_file(tables, "occurrences", [sheet(7, 2, "NA")])
    build_country_editions(spark, tables, output=str(output))
    assert read_published("NA", "occ", "gbifid") == [(2,), (5,), (7,)]


def test_country_partitions_are_written_to_few_files(
    spark, tables, tmp_path, many_partitions
):
    countries = ["XA", "XB", "XC", "XD", "NA", "x/y"]
    append_parquet_file(
        tables,
        "occurrences",
        [sheet(gbifid, 1, countries[gbifid % 6]) for gbifid in range(100, 700)],
    )
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "4",
        },
    ):
        build_country_editions(spark, tables, output=f"{tmp_path}/editions")

    part_files = list(tmp_path.glob("editions/all/occ/v*/*/*.parquet"))
    assert len(countries) <= len(part_files) < len(countries) + 4
    assert (
        open_edition(spark, f"{tmp_path}/editions", "XB").published("occ").count()
        == 100
    )
