"""Tests for job outputs, job parameters and the command-line interface."""

import csv
import gzip
import json
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    frame,
    physical_plan,
    collect_sorted_rows,
    run_sql,
    specimen,
    write_tables,
)
from vasculum import cli
from vasculum.jobs import (
    attribution,
    claims,
    datasets,
    exports,
    lookups,
    maps,
    matching,
    preparation,
    quality,
    search,
    search_sql,
    trips,
)
from vasculum.sources.exports import fetch_trip_export
from vasculum.sources.inputs import find_tables
from vasculum.sources.schemas import InputError
from vasculum.sources.stored import StoredTable


def test_repair_occurrence_ids_is_idempotent(spark, awkward_tables, tmp_path):
    repaired_df = preparation.repair_occurrence_ids(
        spark, awkward_tables, output=str(tmp_path / "once")
    )
    [part_file] = tmp_path.glob("once/v*/part-*")
    (tmp_path / "occurrences.tsv").write_bytes(part_file.read_bytes())

    assert_same_rows(preparation.repair_occurrence_ids(spark, tmp_path), repaired_df)


def test_null_trip_keys_log_a_warning(spark, caplog):
    summaries_df = frame(spark, "trip string", [("7",), ("7.0",), ("8",), ("x",)])
    repaired_df = preparation.repair_trip_ids(
        spark, {"trip_summaries": summaries_df}, id_column="trip"
    )

    assert collect_sorted_rows(repaired_df) == [
        (None, "missing"),
        (7, "repeated"),
        (7, "repeated"),
        (8, "ok"),
    ]
    assert "trip is null in 1 trip summaries" in caplog.text


def test_ingests_text_files_and_quarantines_malformed_lines(spark, tmp_path):
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()
    # Synthetic input with two deliberately malformed lines.
    (input_dir / "a.tsv").write_bytes(
        b'gbifid\tcluster_stage1_id\r\n1\t191.0\t"A\tB"\r\n\r\n2\t"open\r\n'
    )
    (input_dir / "b.tsv").write_bytes(b"x\t1\n3\t-1\n")
    parsed_df = preparation.ingest_occurrence_lines(
        spark, {"occurrence_lines": input_dir}, output=str(tmp_path)
    )

    assert parsed_df.select("line_id").distinct().count() == 6
    accepted_df = StoredTable(spark, f"{tmp_path}/accepted").read()
    assert collect_sorted_rows(
        accepted_df, "gbifid", "cluster_stage1_id", "recordedby"
    ) == [(1, 191, "A\tB"), (3, -1, None)]
    assert collect_sorted_rows(
        StoredTable(spark, f"{tmp_path}/quarantine").read(),
        "file_name",
        "line",
        "reason",
    ) == [
        ("a.tsv", '2\t"open', "bad_quoting"),
        ("b.tsv", "x\t1", "bad_id"),
    ]


def test_role_partitions_are_gzipped_csv_with_header(spark, awkward_tables, tmp_path):
    claims_df = claims.split_claims_by_role(spark, awkward_tables, output=str(tmp_path))

    for role, count in claims_df.groupBy("role").count().collect():
        [path] = tmp_path.glob(f"v*/role={role}/*.csv.gz")
        with gzip.open(path, "rt", newline="") as file:
            header, *rows = csv.reader(file)
        assert (header, len(rows)) == (
            ["subject", "predicate", "object", "gbifid"],
            count,
        )


def test_event_key_format_is_configurable(spark):
    occurrences_df = frame(
        spark,
        "sheet string, outing string, a string, b bigint",
        [("s1", "1.0", "x", 2), ("s2", "-1", "x", 2)],
    )
    options = {
        "fields": ["b", "a"],
        "separator": "|",
        "id_column": "sheet",
        "trip_column": "outing",
        "key_column": "k",
    }
    keys_df = matching.build_event_keys(
        spark, {"occurrences": occurrences_df}, output_id_column="id", **options
    )
    assert (keys_df.columns, collect_sorted_rows(keys_df)) == (
        ["id", "k"],
        [("s1", "2|x")],
    )


def test_key_deduplication_and_single_citation_reconciliation(spark, tmp_path):
    specimens = [(2, 10, "12"), (1, 11, "120"), (0, -1, "12")]
    rows = [
        specimen(
            n, trip, "Arn", eventdate="1964", year=1964, recordnumber_mainnumber=number
        )
        for n, trip, number in specimens
    ]
    tables = write_tables(tmp_path, occurrences=rows)

    assert collect_sorted_rows(
        matching.build_collector_day_keys(spark, tables, one_per_key=True)
    ) == [(11, "Arn 1964")]
    year_keys_df = matching.build_event_keys(
        spark, tables, fields=["year"], id_column="cluster_stage1_id", one_per_key=True
    )
    assert collect_sorted_rows(year_keys_df) == [(11, "1964")]
    candidates_df = matching.reconcile_events(spark, tables, query="ARN, 1964")
    assert collect_sorted_rows(candidates_df, "position", "name", "score") == [
        (1, "Arn 12 1964", 72),
        (2, "Arn 120 1964", 66),
    ]


def test_jobs_are_idempotent_on_their_own_output(spark, awkward_tables, tmp_path):
    for job in (preparation.repair_trip_ids, attribution.attribute_trips):
        output = str(tmp_path / job.__name__)
        first_run_df = job(spark, awkward_tables, output=output)
        assert_same_rows(
            job(
                spark, {**find_tables(spark, awkward_tables), "trip_summaries": output}
            ),
            first_run_df,
        )


def test_dataset_column_and_licence_labels_are_configurable(spark, reported):
    source = {
        "occurrences": frame(spark, "holder string", [("d",), ("d",), ("lost",)]),
        "dataset_payloads": frame(
            spark, "id string, payload string", [("d", '{"license": "open:0"}')]
        ),
    }
    datasets_df = datasets.build_dataset_table(
        spark, source, dataset_column="holder", licence_labels={"open:0": "Open"}
    )

    assert collect_sorted_rows(datasets_df) == [
        ("d", "Open", "open:0", None, None),
        ("lost", None, None, None, None),
    ]
    assert reported("build_dataset_table") == {"datasets": 2, "failed_lookups": 1}


def test_provenance_is_merged_into_a_metadata_document(spark, awkward_tables, tmp_path):
    template_path = tmp_path / "template.json"
    merged_path = tmp_path / "merged.json"
    template_path.write_text(
        '{"title": "Flóra", "license": "unknown", "tables": {"occ": {}}}',
        encoding="utf-8",
    )
    downloads_df = datasets.download_provenance(
        spark,
        awkward_tables,
        download_id="d1",
        metadata=str(template_path),
        output=str(merged_path),
    )

    assert json.loads(merged_path.read_text(encoding="utf-8")) == {
        "title": "Flóra",
        "tables": {"occ": {}},
        "license": "CC BY-NC 4.0",
        "license_url": "http://licences.example/by-nc/4.0/legalcode",
        "source_url": "https://doi.example/10.0000/1",
    }
    assert datasets.add_provenance({"license": "unknown"}, downloads_df, "d2") == {
        "license": "unknown"
    }
    with pytest.raises(InputError, match="nowhere"):
        datasets.add_provenance({}, downloads_df, "nowhere")


def test_fetch_trip_export_reads_latest_version(
    spark, sample_tables, awkward_tables, tmp_path
):
    exports.export_trip_localities(spark, sample_tables, output=str(tmp_path))
    latest_df = exports.export_trip_localities(
        spark, awkward_tables, output=str(tmp_path), shelves=3
    )

    for trip in (1, -7, 200):
        trip_df = fetch_trip_export(spark, str(tmp_path), trip)
        assert_same_rows(trip_df, latest_df.filter(col("cluster_stage1_id") == trip))
        assert all(f"/shelf={trip % 3}/" in path for path in trip_df.inputFiles())


def test_fetch_trip_export_prunes_files_by_trip_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("vasculum.sources.exports.ROWS_PER_FILE", 10)
    tables = write_tables(
        tmp_path, occurrences=[specimen(n, n // 4) for n in range(200)]
    )
    all_trips_df = exports.export_trip_localities(
        spark, tables, output=(output := f"{tmp_path}/my exports"), shelves=1
    )

    trip_df = fetch_trip_export(spark, output, 2)
    assert collect_sorted_rows(trip_df, "gbifid") == [(8,), (9,), (10,), (11,)]
    assert (len(trip_df.inputFiles()), len(all_trips_df.inputFiles())) == (2, 20)
    assert fetch_trip_export(spark, output, 999).count() == 0


def test_rejects_conflicting_trip_assignments(spark, tmp_path):
    def export_claims(*pairs):
        assignments_df = frame(spark, "cluster_stage1_id string, profile string", pairs)
        return exports.export_trip_claims(
            spark, {**tables, "trip_assignments": assignments_df}
        )

    tables = find_tables(
        spark, write_tables(tmp_path, occurrences=[specimen(1, 7), specimen(2, 8)])
    )
    assert collect_sorted_rows(
        export_claims(("7", "Q1"), ("7.0", "Q1"), ("x", "Q2"), ("y", "Q3"))
    ) == [(7, 1, "recordedBy", "Q1")]
    with pytest.raises(InputError, match="more than one profile, first trip 7"):
        export_claims(("7", "Q1"), ("7.0", "Q2"))


def test_searches_can_use_the_stored_index(spark, awkward_tables, tmp_path):
    index_path = str(tmp_path)
    search.build_search_index(spark, awkward_tables, output=index_path)

    expected_specimens = run_sql(awkward_tables, search_sql.SPECIMEN_MATCHES)
    assert_same_rows(
        search.search_occurrences(spark, awkward_tables, index=index_path),
        expected_specimens,
    )
    trip_matches_df = search.search_trips(spark, awkward_tables, index=index_path)
    assert_same_rows(trip_matches_df, run_sql(awkward_tables, search_sql.TRIP_MATCHES))
    single_query_df = search.search_occurrences(
        spark, {}, index=index_path, query="arn RÍO"
    )
    assert (
        collect_sorted_rows(single_query_df)
        == [
            row
            for row in collect_sorted_rows(expected_specimens)
            if row[0] == "arn RÍO"
        ]
        != []
    )


def test_single_lookups(spark, awkward_rows, awkward_tables):
    matches_df = lookups.specimen_locator(
        spark, awkward_tables, surname="Arn", number="12.0", year=1964
    )
    assert [gbifid for gbifid, in collect_sorted_rows(matches_df, "gbifid")] == sorted(
        row["gbifid"]
        for row in awkward_rows["occurrences"]
        if (row["recordedby_first_familyname"], row["year"]) == ("Arn", 1964)
        and row["recordnumber_mainnumber"] in ("12", "12.0")
    )
    assert "EqualTo(year,1964)" in physical_plan(matches_df)
    assert_same_rows(
        lookups.who_was_there(spark, awkward_tables, year=1964),
        lookups.who_was_there(spark, awkward_tables).filter("year = 1964"),
    )
    noise_df = lookups.trip_occurrences(spark, awkward_tables, trip_id=-1)
    assert noise_df.count() == sum(
        row["cluster_stage1_id"] in ("-1", "-1.0")
        for row in awkward_rows["occurrences"]
    )


@pytest.mark.parametrize(
    "job",
    [
        trips.trip_report,
        trips.trip_itinerary,
        maps.trip_points,
        maps.trip_extent,
        datasets.dataset_contributions,
        exports.export_trip_localities,
        exports.export_trip_claims,
    ],
    ids=lambda job: job.__name__,
)
def test_reports_filter_by_trip_ids(spark, awkward_tables, job):
    all_trips_df = job(spark, awkward_tables)
    assert_same_rows(
        job(spark, awkward_tables, trip_ids=[1, 9]),
        all_trips_df.filter("cluster_stage1_id IN (1, 9)"),
    )


def test_specimen_details_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_tables
):
    details_df = lookups.specimen_details(spark, awkward_tables, specimen_ids=[3, 4])

    assert collect_sorted_rows(details_df, "gbifid") == [(3,), (4,)]
    assert "In(gbifid, [3,4])" in physical_plan(details_df)
    assert "fieldnotes" not in physical_plan(details_df)


def test_flags_are_found_by_suffix_and_facets_can_be_filtered(spark):
    occurrences_df = frame(
        spark,
        "gbifid bigint, cluster_stage1_id string, recordedby_first_familyname string, new_ok string, old_ok boolean",
        [
            (1, "7", "Arn", "True", True),
            (2, "7.0", None, "no", False),
            (3, "8", "Bel", None, True),
        ],
    )
    source = {"occurrences": occurrences_df}

    flags_df = quality.flag_distribution(spark, source, suffix="_ok")
    assert collect_sorted_rows(flags_df) == [
        ("new_ok", True, 1),
        ("old_ok", False, 1),
        ("old_ok", True, 2),
    ]
    facets_df = quality.facet_counts(
        spark,
        source,
        facets=["recordedby_first_familyname"],
        where="cluster_stage1_id = 7",
    )
    assert collect_sorted_rows(facets_df, "facet_value", "is_missing", "row_count") == [
        (None, True, 1),
        ("Arn", False, 1),
    ]
    with pytest.raises(ValueError, match="_eligible"):
        quality.flag_distribution(spark, source)


def test_command_line(spark, awkward_tables, tmp_path, capsys):
    cli.main(
        [
            "specimen_details",
            awkward_tables,
            "--specimen-ids",
            "3",
            "4",
            "--addresses",
            '{"specimen": "s:"}',
        ]
    )
    assert re.findall(r"s:\d+", capsys.readouterr().out) == ["s:3", "s:4"]

    summaries_path = f"{awkward_tables}/trip_summaries.parquet"
    result_path = str(tmp_path / "labels.tsv")
    cli.main(
        [
            "trip_labels",
            "--input",
            "trip_summaries",
            summaries_path,
            "--large-above",
            "4",
            "--result",
            result_path,
        ]
    )
    assert_same_rows(
        StoredTable(spark, result_path).read(),
        trips.trip_labels(spark, awkward_tables, large_above=4),
    )

    with pytest.raises(SystemExit):
        cli.main(["trip_labels", str(tmp_path)])
    assert "input trip_summaries was not found" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
