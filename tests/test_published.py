"""Tests that queries on published tables match results from the raw inputs and scan little data."""

import re

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    physical_plan,
    planned_shuffles,
    collect_sorted_rows,
    run_sql,
    session_settings,
    specimen,
    write_tables,
)
from vasculum.jobs import (
    answers,
    answers_sql,
    exports,
    lookups,
    maps,
    matching,
    search,
    trips,
)
from vasculum.jobs.publishing import build_linked_tables
from vasculum.operators import search as search_operators
from vasculum.sources import stored
from vasculum.sources.exports import fetch_trip_export
from vasculum.sources.stored import StoredTable


@pytest.fixture(scope="module")
def built(spark, awkward_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("built")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        build_linked_tables(spark, awkward_tables, output=str(output_dir))
    return output_dir


@pytest.fixture
def only_requests(awkward_tables):
    return {"lookup_requests": f"{awkward_tables}/lookup_requests.parquet"}


@pytest.mark.parametrize(
    "job",
    [
        lookups.specimen_locator,
        lookups.fuzzy_specimen_locator,
        lookups.who_was_there,
        lookups.collectors_by_year,
        lookups.trip_occurrences,
        lookups.specimen_details,
        matching.reconcile_events,
        search.search_occurrences,
        search.search_trips,
        trips.trip_report,
        trips.trip_itinerary,
        maps.trip_points,
        exports.export_trip_localities,
        exports.export_trip_claims,
    ],
    ids=lambda job: job.__name__,
)
def test_published_tables_give_same_results_as_raw_inputs(
    spark, awkward_tables, only_requests, built, job
):
    assert_same_rows(
        job(spark, only_requests, built=str(built)), job(spark, awkward_tables)
    )


def test_specimen_files_are_range_partitioned_by_trip_id(built):
    files = sorted(built.glob("occ/v*/key_status=ok/*.parquet"))
    columns = [pq.ParquetFile(file).read()["cluster_stage1_id"] for file in files]
    trip_ids = [
        trip_id for column in columns for trip_id in column.drop_null().to_pylist()
    ]
    assert len(files) > 4 and trip_ids == sorted(trip_ids)


def test_trip_id_filter_is_pushed_down_to_every_scan(spark, built):
    report_df = trips.trip_report(spark, {}, trip_ids=[1], built=str(built))
    for df, scan_count in (
        (report_df, 2),
        (lookups.trip_occurrences(spark, {}, trip_id=1, built=str(built)), 1),
    ):
        pushed_filters = re.findall(r"PushedFilters: \[.*?]", physical_plan(df))
        assert [
            "EqualTo(cluster_stage1_id,1)" in scan_filters
            for scan_filters in pushed_filters
        ] == [True] * scan_count


def test_single_query_token_is_pushed_down_to_index_scan(
    spark, built, tmp_path, monkeypatch
):
    search.build_search_index(spark, {}, built=str(built), output=str(tmp_path))
    monkeypatch.setattr(search_operators, "materialize", lambda df: df)
    plan = physical_plan(
        search.search_occurrences(spark, {}, index=str(tmp_path), query="RÍO")
    )
    assert "EqualTo(token,rio)" in plan and re.search(
        r"PartitionFilters: \[.*source#\d+ = occ", plan
    )


def test_large_index_is_split_into_bounded_range_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "VALUES_PER_RANGE", 2_000)
    specimens = [
        specimen(gbifid, locality=f"upper ridge n{gbifid}") for gbifid in range(3_000)
    ]
    tables = write_tables(tmp_path / "inputs", occurrences=specimens)
    vocabulary = search.build_search_index(spark, tables, output=f"{tmp_path}/index")

    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("index/v*/*/*.parquet")
    ]
    assert sum(row_counts) == 9_000 and max(row_counts) < 800
    assert collect_sorted_rows(vocabulary.filter("token = 'ridge'")) == [
        ("occ", "ridge", 3_000, 3_000)
    ]


def test_large_request_log_with_few_distinct_tokens_does_not_shuffle_index(spark):
    index = spark.range(50_000).selectExpr("'w' || id % 25000 AS token", "id AS row_id")
    requests = spark.range(50_000).selectExpr(
        "id AS request_id", "'w' || id % 2 AS query_text"
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    ), planned_shuffles() as shuffles:
        matches_df = search_operators.search(index, requests)

    assert shuffles and not any("row_id" in columns for columns in shuffles)
    assert collect_sorted_rows(matches_df) == [
        ("w0", 0),
        ("w0", 25_000),
        ("w1", 1),
        ("w1", 25_001),
    ]


def test_request_log_is_answered_without_raw_inputs(
    spark, awkward_tables, only_requests, built, tmp_path
):
    summaries = answers.answer_request_log(
        spark, only_requests, built=str(built), output=str(tmp_path)
    )
    assert_same_rows(summaries, run_sql(awkward_tables, answers_sql.ANSWER_SUMMARIES))

    for summary in (
        summaries.filter("result_count > 1").dropDuplicates(["service"]).collect()
    ):
        ids, people = zip(
            *answers.fetch_request_results(
                spark, str(tmp_path), summary.request_id
            ).collect()
        )
        assert (len(ids), ids[0], ids[-1], len(people) - people.count(None)) == summary[
            2:
        ]


def test_single_trip_request_exports_only_that_trip(
    spark, awkward_tables, built, tmp_path
):
    request = {"service": "trip", "cluster_id": "1.0"}
    [summary] = answers.answer_request_log(
        spark, {}, built=str(built), output=str(tmp_path), request=request
    ).collect()

    assert (
        fetch_trip_export(spark, f"{tmp_path}/trip_localities", 1).count()
        == summary.result_count
        > 0
    )
    for name, job in {
        "trip_reports": trips.trip_report,
        "trip_claims": exports.export_trip_claims,
    }.items():
        exported_df = StoredTable(spark, f"{tmp_path}/{name}").read().drop("shelf")
        assert_same_rows(exported_df, job(spark, awkward_tables, trip_ids=[1]))
