"""Tests that merges and streams reach the same final state regardless of input order, batching or failures."""

import gzip
import os
from contextlib import contextmanager
from datetime import datetime, timedelta
from random import Random

import pytest

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    claim,
    frame,
    new_scratch_tables,
    collect_sorted_rows,
    run_sql,
    specimen,
    write_tables,
)
from vasculum.jobs import preparation_sql, updates, updates_sql
from vasculum.jobs.shared_sql import build_attribution_ctes
from vasculum.plans.collection import Collection
from vasculum.plans.ledger import open_stored_attributions
from vasculum.plans.linked_tables import TABLES, TRIP_PEOPLE, BuiltTable, build
from vasculum.sources import files
from vasculum.sources.inputs import find_tables
from vasculum.sources.stored import StoredTable
from vasculum.streaming import claims, deliveries, final_states_sql, requests
from vasculum.streaming.running import Pace

REJECTED_LINES = f"""
    SELECT line_id, file_name, line, status AS reason
    FROM ({preparation_sql.PARSED_LINES}) JOIN occurrence_lines USING (line_id)
    WHERE status IN ('bad_quoting', 'too_long', 'bad_id')"""
INVALID_CHANGES = f"SELECT change_id FROM claim_changes WHERE ({updates_sql.IS_VALID_CHANGE}) IS NOT TRUE"
QUARANTINE_SQL = {"occurrence_lines": REJECTED_LINES, "claim_changes": INVALID_CHANGES}


def split_in_half(rows):
    shuffled = Random(1).sample(rows, len(rows))
    return shuffled[::2], shuffled[1::2]


def assert_quarantined(spark, output, tables, feed):
    expected = run_sql(tables, QUARANTINE_SQL[feed])
    assert expected.num_rows > 0
    assert_same_rows(
        StoredTable(spark, f"{output}/quarantine").read().select(expected.column_names),
        expected,
    )


@contextmanager
def stopping_at(folder_name, monkeypatch):
    """Inject a failure between writing rows to `folder_name` and committing them, and expect the job to raise."""
    original_create_text = files.create_text

    def fail_before_commit(session, path, text):
        if f"/{folder_name}" in path:
            raise OSError("stopped on purpose")
        original_create_text(session, path, text)

    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patcher.setattr(files, "create_text", fail_before_commit)
        yield


@pytest.mark.parametrize(
    ("job", "feed", "statement", "last_table"),
    [
        (
            updates.upsert_occurrences,
            "occurrence_lines",
            updates_sql.MERGED_SPECIMENS,
            "specimens/changes",
        ),
        (
            updates.apply_claim_changes,
            "claim_changes",
            updates_sql.CURRENT_CLAIMS,
            "claims/changes",
        ),
        (
            updates.refresh_attribution,
            "claim_changes",
            updates_sql.CHANGED_ATTRIBUTIONS,
            "attributions/changes",
        ),
    ],
    ids=["deliveries", "claims", "attributions"],
)
def test_merge_of_unordered_batches_recovers_after_failure(
    spark, awkward_rows, tmp_path, monkeypatch, job, feed, statement, last_table
):
    tables = write_tables(tmp_path / "inputs", **awkward_rows)
    output = str(tmp_path / "output")
    sources = []
    for name, batch in zip(("first", "second"), split_in_half(awkward_rows[feed])):
        append_parquet_file(tmp_path / name, feed, batch)
        table_paths = {table: f"{tables}/{table}.parquet" for table in awkward_rows}
        sources.append({**table_paths, feed: tmp_path / name / f"{feed}.parquet"})

    job(spark, sources[0], output=output)
    with stopping_at(last_table, monkeypatch):
        job(spark, sources[1], output=output)

    assert_same_rows(job(spark, sources[1], output=output), run_sql(tables, statement))
    if job is updates.refresh_attribution:
        rebuild_sql = f"""
            WITH {build_attribution_ctes(f"({updates_sql.CURRENT_CLAIMS})")}
            SELECT 'specimen' AS level, gbifid AS id, profile_id AS profile FROM specimen_people
            UNION ALL SELECT 'trip', cluster_stage1_id, profile_object FROM trip_people"""
        assert_same_rows(
            open_stored_attributions(Collection(spark, tables), output).read(),
            run_sql(tables, rebuild_sql),
        )
    else:
        expected = run_sql(tables, f"SELECT DISTINCT * FROM ({QUARANTINE_SQL[feed]})")
        assert_same_rows(
            StoredTable(spark, f"{output}/quarantine")
            .read()
            .select(expected.column_names),
            expected,
        )


@pytest.mark.parametrize(
    ("job", "feeds", "statement"),
    [
        (
            updates.upsert_occurrences,
            ["occurrence_lines"],
            updates_sql.MERGED_SPECIMENS,
        ),
        (updates.apply_claim_changes, ["claim_changes"], updates_sql.CURRENT_CLAIMS),
        (
            updates.refresh_attribution,
            ["claim_changes"],
            updates_sql.CHANGED_ATTRIBUTIONS,
        ),
        (
            updates.refresh_linked_tables,
            ["occurrence_lines", "claim_changes"],
            updates_sql.CHANGED_LINKED_ROWS,
        ),
    ],
    ids=["deliveries", "claims", "attributions", "tables"],
)
def test_merge_with_dataframe_inputs_preserves_previous_batches(
    spark, awkward_rows, tmp_path, job, feeds, statement
):
    for batch_index in (1, 0):
        tables = write_tables(
            tmp_path / str(batch_index),
            **awkward_rows
            | {f: split_in_half(awkward_rows[f])[batch_index] for f in feeds},
        )
        input_dfs = {
            table: spark.read.parquet(f"{tables}/{table}.parquet")
            for table in awkward_rows
        }
        merged_df = job(spark, input_dfs, output=str(tmp_path / "output"))
    assert_same_rows(
        merged_df, run_sql(write_tables(tmp_path / "all", **awkward_rows), statement)
    )


def test_incremental_refresh_matches_full_rebuild_after_failure(
    spark, awkward_tables, tmp_path, monkeypatch
):
    refreshed_dir = str(tmp_path / "refreshed")
    rebuilt_dir = str(tmp_path / "rebuilt")
    with stopping_at("amendments/cluster", monkeypatch):
        updates.refresh_linked_tables(spark, awkward_tables, output=refreshed_dir)
    updates.refresh_linked_tables(spark, awkward_tables, output=refreshed_dir)
    assert StoredTable(spark, f"{refreshed_dir}/occ").current().number == 1

    original_df = Collection(spark, awkward_tables).specimens
    merged_df = updates.upsert_occurrences(spark, awkward_tables)
    updated_inputs = {
        "occurrences": merged_df.join(
            original_df.drop(*merged_df.columns[1:]), "gbifid", "left"
        ).select(original_df.columns),
        "claims": updates.apply_claim_changes(spark, awkward_tables),
    }
    build(
        Collection(spark, find_tables(spark, awkward_tables) | updated_inputs),
        rebuilt_dir,
    )
    for name in (*TABLES, TRIP_PEOPLE):
        assert_same_rows(
            BuiltTable(spark, refreshed_dir, name).read(),
            BuiltTable(spark, rebuilt_dir, name).read(),
        )


def test_restart_discards_previous_changes(spark, tmp_path):
    def add_claim(gbifid, **options):
        change = {
            "change_id": gbifid,
            "change_kind": "add",
            "changed_at": datetime(2026, 1, 1),
            **claim(gbifid, "Q1"),
        }
        tables = write_tables(tmp_path / str(gbifid), claim_changes=[change])
        return collect_sorted_rows(
            updates.apply_claim_changes(spark, tables, output=str(tmp_path), **options),
            "change_id",
        )

    assert [add_claim(1), add_claim(2), add_claim(3, restart=True)] == [
        [(1,)],
        [(1,), (2,)],
        [(3,)],
    ]


def test_text_delivery_upserts_are_order_independent_and_match_streaming(
    spark, tmp_path
):
    # Synthetic deliveries. The first two share a timestamp, and the last was exported early but arrived late.
    deliveries_by_name = {
        "a.tsv": (1, 9),
        "b.tsv": (1, 9),
        "c-20260301T1200.tsv": (2, 9),
        "d_2026-02-01.tsv": (2, 99),
    }
    (input_dir := tmp_path / "lines").mkdir()
    for name, (gbifid, mtime) in deliveries_by_name.items():
        (input_dir / name).write_text(
            f"{gbifid}\t7\t\tOld\t1\t\t1964\n{gbifid}\t7\t\t{name[0]}\t1\t\t1964\n"
        )
        os.utime(input_dir / name, (mtime, mtime))
    base_inputs = {"occurrences": f"{write_tables(tmp_path)}/occurrences.parquet"}

    def upsert_files(output, file_names):
        for name in file_names:
            df = updates.upsert_occurrences(
                spark,
                base_inputs | {"occurrence_lines": input_dir / name},
                output=str(output),
            )
        return collect_sorted_rows(
            df, "gbifid", "line_id", "recordedby_first_familyname"
        )

    forward_rows = upsert_files(tmp_path / "forward", deliveries_by_name)
    assert forward_rows == upsert_files(
        tmp_path / "backward", reversed(deliveries_by_name)
    )
    assert forward_rows[0][2] in "ab" and forward_rows[1][2] == "c"
    streamed_df = deliveries.stream_occurrence_deliveries(
        spark, base_inputs | {"occurrence_lines": input_dir}, pace=Pace(3)
    )
    assert collect_sorted_rows(streamed_df, "gbifid", "line_id") == [
        row[:2] for row in forward_rows
    ]


STREAMS = {
    claims.stream_verify_claims: (
        "claims",
        final_states_sql.VERIFIED_CLAIMS,
        "verified_claims",
    ),
    claims.stream_specimen_attribution: (
        "claim_changes",
        final_states_sql.SPECIMEN_ATTRIBUTIONS,
        "attributions/changes",
    ),
    claims.stream_trip_consensus: (
        "claims",
        final_states_sql.TRIP_VERDICTS,
        "trips/changes",
    ),
    claims.stream_claim_activity: (
        "claim_changes",
        final_states_sql.DAILY_ACTIVITY,
        "activity/changes",
    ),
    deliveries.stream_occurrence_deliveries: (
        "occurrence_lines",
        final_states_sql.EVENT_KEYS,
        "quarantine",
    ),
    requests.stream_reconcile_requests: (
        "lookup_requests",
        final_states_sql.ANSWERS,
        "answers",
    ),
}


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_stream_of_unordered_files_resumes_after_failure(
    spark, awkward_rows, tmp_path, monkeypatch, stream
):
    feed, statement, last_table = STREAMS[stream]
    first_batch, second_batch = split_in_half(awkward_rows[feed])
    tables = write_tables(tmp_path / "inputs", **{**awkward_rows, feed: first_batch})
    output = str(tmp_path / "output")

    stream(spark, tables, output=output)
    append_parquet_file(tables, feed, second_batch)
    with stopping_at(last_table, monkeypatch):
        stream(spark, tables, output=output)

    assert_same_rows(stream(spark, tables, output=output), run_sql(tables, statement))
    assert not spark.streams.active
    if stream in (
        claims.stream_specimen_attribution,
        deliveries.stream_occurrence_deliveries,
    ):
        assert_quarantined(spark, output, tables, feed)


def test_gzip_claim_stream_skips_rows_with_extra_fields(spark, tmp_path):
    append_parquet_file(
        tmp_path, "occurrences", [specimen(1, 7, "Arn"), specimen(2, 7, "Arn")]
    )
    append_parquet_file(tmp_path, "profiles", [{"family": "Arn", "wikidata": "Q1"}])
    # Synthetic claims. The second intentionally has an extra field.
    csv_bytes = b"Subject,Predicate,Object\n1,recordedBy,Q1\n2,recordedBy,Q1,stray\n"
    (input_dir := tmp_path / "claims.csv.gz").mkdir()
    (input_dir / "full.csv.gz").write_bytes(gzip.compress(csv_bytes))
    (input_dir / "empty.csv.gz").touch()

    assert collect_sorted_rows(
        claims.stream_verify_claims(spark, tmp_path, pace=Pace(1))
    ) == [(1, "Q1", 7)]


def test_micro_batches_release_their_scratch_tables(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "occurrences",
        [specimen(1, 7, "Arn", recordnumber_mainnumber="12", year=1964)],
    )
    for request_id in range(3):
        append_parquet_file(
            tmp_path,
            "lookup_requests",
            [{"request_id": request_id, "service": "reconcile", "query_text": "Arn"}],
        )

    with new_scratch_tables(spark) as remaining_tables:
        answers = requests.stream_reconcile_requests(
            spark, tmp_path, output=f"{tmp_path}/output", pace=Pace(1)
        )
    assert collect_sorted_rows(answers, "request_id", "gbifid") == [
        (0, 1),
        (1, 1),
        (2, 1),
    ]
    assert [spark.read.parquet(str(table)).columns for table in remaining_tables] == [
        ["gbifid", "name", "key_phrase"]
    ]


def test_parsed_profiles_remain_available_after_first_micro_batch(spark, tmp_path):
    append_parquet_file(
        tmp_path, "occurrences", [specimen(1, 7, "Arn"), specimen(2, 7, "Arn")]
    )
    (tmp_path / "profiles.csv").write_text("family,given,orcid,wikidata\nArn,,,Q1\n")
    for gbifid in (1, 2):
        append_parquet_file(tmp_path, "claims", [claim(gbifid, "Q1")])

    assert collect_sorted_rows(
        claims.stream_verify_claims(spark, tmp_path, pace=Pace(1))
    ) == [(1, "Q1", 7), (2, "Q1", 7)]


def test_stream_reads_current_stored_table_version_and_later_appends(spark, tmp_path):
    append_parquet_file(
        tmp_path, "occurrences", [specimen(gbifid, 7, "Arn") for gbifid in range(4)]
    )
    append_parquet_file(tmp_path, "profiles", [{"family": "Arn", "wikidata": "Q1"}])
    claims_table = StoredTable(spark, f"{tmp_path}/claims")
    output = f"{tmp_path}/output"

    def make_claim_df(gbifid):
        return frame(
            spark,
            "subject string, predicate string, object string",
            [claim(gbifid, "Q1").values()],
        )

    claims_table.replace(make_claim_df(0))
    claims_table.replace(make_claim_df(1))
    assert collect_sorted_rows(
        claims.stream_verify_claims(spark, tmp_path, output=output), "gbifid"
    ) == [(1,)]
    claims_table.append(make_claim_df(2))
    assert collect_sorted_rows(
        claims.stream_verify_claims(spark, tmp_path, output=output), "gbifid"
    ) == [(1,), (2,)]


def test_activity_quarantines_late_changes_and_counts_on_time_changes_from_late_files(
    spark, tmp_path
):
    def make_change(change_id, day_offset, delay_days=0, kind="add"):
        changed_at = datetime(2026, 1, 1) + timedelta(days=day_offset)
        timestamps = {
            "changed_at": changed_at,
            "received_at": changed_at + timedelta(days=delay_days),
        }
        return {
            "change_id": change_id,
            "change_kind": kind,
            **timestamps,
            **claim(1, "Q1"),
        }

    append_parquet_file(
        tmp_path,
        "claim_changes",
        [make_change(1, 0), make_change(2, 5), make_change(3, 5, kind="edit")],
    )
    append_parquet_file(
        tmp_path,
        "claim_changes",
        [
            make_change(1, 0),
            make_change(4, 0, 7, "remove"),
            make_change(5, 0, 8),
            make_change(6, 30),
        ],
    )
    output = str(tmp_path / "output")

    claims.stream_claim_activity(spark, tmp_path, output=output, pace=Pace(1))
    append_parquet_file(
        tmp_path, "claim_changes", [make_change(7, 0), make_change(1, 0)]
    )
    activity_df = claims.stream_claim_activity(spark, tmp_path, output=output)

    assert [
        (day.day, *counts) for day, _, *counts in collect_sorted_rows(activity_df)
    ] == [(1, 2, 1), (6, 1, 0), (31, 1, 0)]
    quarantined_df = StoredTable(spark, f"{output}/set_aside").read()
    assert collect_sorted_rows(quarantined_df, "change_id", "reason") == [
        (3, "unknown_kind"),
        (5, "too_late"),
    ]
