"""Run every job on sample, edge-case and empty tables, checking its physical plan and comparing results with DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, physical_plan, run_sql
from vasculum.cli import discover_jobs
from vasculum.jobs import (
    answers,
    answers_sql,
    attribution,
    attribution_sql,
    claims,
    claims_sql,
    datasets,
    datasets_sql,
    duplicates,
    duplicates_sql,
    exports,
    exports_sql,
    georeferencing,
    georeferencing_sql,
    lookups,
    lookups_sql,
    maps,
    maps_sql,
    matching,
    matching_sql,
    people,
    people_sql,
    preparation,
    preparation_sql,
    publishing,
    publishing_sql,
    quality,
    quality_sql,
    search,
    search_sql,
    trips,
    trips_sql,
    updates,
    updates_sql,
)
from vasculum.sources.scratch import materialize
from vasculum.streaming import claims as claim_streams
from vasculum.streaming import deliveries as delivery_streams
from vasculum.streaming import final_states_sql
from vasculum.streaming import requests as request_streams

REFERENCE_SQL = {
    publishing.build_linked_tables: publishing_sql.LINKED_TABLE_COUNTS,
    publishing.build_country_editions: publishing_sql.EDITION_COUNTS,
    publishing.expand_references: publishing_sql.EXPANDED_SPECIMENS,
    publishing.orphan_references: publishing_sql.ORPHAN_REFERENCES,
    preparation.repair_occurrence_ids: preparation_sql.REPAIRED_OCCURRENCES,
    preparation.repair_trip_ids: preparation_sql.REPAIRED_TRIP_SUMMARIES,
    preparation.ingest_occurrence_lines: preparation_sql.PARSED_LINES,
    claims.split_claims_by_role: claims_sql.CLAIMS_BY_ROLE,
    claims.verify_collector_claims: claims_sql.VERIFIED_CLAIMS,
    claims.scope_identifier_claims: claims_sql.IDENTIFIER_CLAIMS,
    claims.flag_name_agreement: claims_sql.NAME_AGREEMENT,
    claims.claim_rejections: claims_sql.REJECTED_CLAIMS,
    claims.classify_person_ids: claims_sql.PERSON_ID_CLASSES,
    people.build_profile_table: people_sql.PROFILE_TABLE,
    people.name_claims: people_sql.NAMED_CLAIMS,
    people.incomplete_orcids: people_sql.INCOMPLETE_ORCIDS,
    people.extract_person_names: people_sql.REGISTRY_NAMES,
    people.top_family_names: people_sql.TOP_FAMILY_NAMES,
    people.profile_first_claims: people_sql.FIRST_CLAIMS,
    people.collector_summary: people_sql.COLLECTOR_SUMMARY,
    people.collector_team_networks: people_sql.TEAM_NETWORKS,
    attribution.attribute_specimens: attribution_sql.ATTRIBUTED_SPECIMENS,
    attribution.attribute_trips: attribution_sql.ATTRIBUTED_TRIPS,
    attribution.claim_evidence: attribution_sql.CLAIM_EVIDENCE,
    attribution.trip_consensus: attribution_sql.TRIP_CONSENSUS,
    attribution.trip_conflicts: attribution_sql.TRIP_CONFLICTS,
    attribution.claim_multiplicity: attribution_sql.CLAIM_MULTIPLICITY,
    attribution.new_claim_proposals: attribution_sql.CLAIM_PROPOSALS,
    attribution.publisher_id_agreement: attribution_sql.PUBLISHER_AGREEMENT,
    attribution.attribution_funnel: attribution_sql.ATTRIBUTION_FUNNEL,
    attribution.trip_claim_coverage: attribution_sql.TRIP_CLAIM_COVERAGE,
    attribution.coverage_rollup: attribution_sql.COVERAGE_ROLLUP,
    matching.build_event_keys: matching_sql.EVENT_KEYS,
    matching.build_collector_day_keys: matching_sql.COLLECTOR_DAY_KEYS,
    matching.first_per_event_key: matching_sql.FIRST_PER_EVENT_KEY,
    matching.reconcile_events: matching_sql.RECONCILED_EVENTS,
    matching.place_stray_specimens: matching_sql.NOISE_TRIP_SUGGESTIONS,
    datasets.build_dataset_table: datasets_sql.DATASET_TABLE,
    datasets.download_provenance: datasets_sql.DOWNLOAD_PROVENANCE,
    datasets.dataset_contributions: datasets_sql.DATASET_CONTRIBUTIONS,
    search.build_search_index: search_sql.VOCABULARY,
    search.search_occurrences: search_sql.SPECIMEN_MATCHES,
    search.search_trips: search_sql.TRIP_MATCHES,
    lookups.specimen_locator: lookups_sql.LOCATED_SPECIMENS,
    lookups.fuzzy_specimen_locator: lookups_sql.NEAR_MISSES,
    lookups.who_was_there: lookups_sql.ACTIVE_TRIPS,
    lookups.collectors_by_year: lookups_sql.COLLECTORS_BY_YEAR,
    lookups.trip_occurrences: lookups_sql.SPECIMENS_OF_TRIPS,
    lookups.specimen_details: lookups_sql.SPECIMEN_DETAILS,
    trips.trip_report: trips_sql.TRIP_REPORT,
    trips.trip_labels: trips_sql.TRIP_LABELS,
    trips.trip_itinerary: trips_sql.ITINERARIES,
    trips.record_number_gaps: trips_sql.NUMBER_GAPS,
    trips.merge_trip_fragments: trips_sql.JOURNEYS,
    trips.suggest_trip_profiles: trips_sql.TRIP_PROFILE_SUGGESTIONS,
    trips.regroup_noise_specimens: trips_sql.NOISE_GROUPS,
    exports.export_trip_localities: exports_sql.EXPORTED_LOCALITIES,
    exports.export_trip_claims: exports_sql.EXPORTED_CLAIMS,
    maps.trip_points: maps_sql.TRIP_POINTS,
    maps.trip_extent: maps_sql.TRIP_EXTENTS,
    maps.map_grid_counts: maps_sql.GRID_MARKERS,
    maps.coordinate_outliers: maps_sql.COORDINATE_OUTLIERS,
    georeferencing.borrow_coordinates: georeferencing_sql.IMPUTED_COORDINATES,
    georeferencing.georeferencing_worklist: georeferencing_sql.WORKLIST,
    duplicates.duplicate_events: duplicates_sql.SHARED_GATHERINGS,
    duplicates.dataset_overlap: duplicates_sql.DATASET_OVERLAP,
    duplicates.duplicate_specimen_groups: duplicates_sql.DUPLICATE_GROUPS,
    duplicates.spread_attribution: duplicates_sql.PROPAGATED_ATTRIBUTIONS,
    quality.flag_distribution: quality_sql.FLAG_DISTRIBUTION,
    quality.flag_combinations: quality_sql.FLAG_COMBINATIONS,
    quality.eligibility_report: quality_sql.ELIGIBILITY,
    quality.clustering_status_report: quality_sql.CLUSTERING_STATUS,
    quality.facet_counts: quality_sql.FACET_COUNTS,
    quality.key_audit: quality_sql.KEY_AUDIT,
    quality.trip_summary_drift: quality_sql.SUMMARY_DRIFT,
    updates.upsert_occurrences: updates_sql.MERGED_SPECIMENS,
    updates.apply_claim_changes: updates_sql.CURRENT_CLAIMS,
    updates.refresh_attribution: updates_sql.CHANGED_ATTRIBUTIONS,
    answers.answer_request_log: answers_sql.ANSWER_SUMMARIES,
    updates.refresh_linked_tables: updates_sql.CHANGED_LINKED_ROWS,
    trips.rebuild_trip_summaries: trips_sql.REBUILT_SUMMARIES,
    trips.trip_encounters: trips_sql.ENCOUNTERS,
    matching.compare_key_layouts: matching_sql.KEY_LAYOUTS,
    georeferencing.build_gazetteer: georeferencing_sql.GAZETTEER,
    people.unify_collector_names: people_sql.UNIFIED_NAMES,
    claim_streams.stream_verify_claims: final_states_sql.VERIFIED_CLAIMS,
    claim_streams.stream_specimen_attribution: final_states_sql.SPECIMEN_ATTRIBUTIONS,
    claim_streams.stream_trip_consensus: final_states_sql.TRIP_VERDICTS,
    claim_streams.stream_claim_activity: final_states_sql.DAILY_ACTIVITY,
    delivery_streams.stream_occurrence_deliveries: final_states_sql.EVENT_KEYS,
    request_streams.stream_reconcile_requests: final_states_sql.ANSWERS,
}

JOBS = discover_jobs()
TABLE_FIXTURES = ("sample_tables", "awkward_tables", "empty_tables")
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable_plan(df):
    plan = physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def checked_writes():
    """Check the plan of every output or intermediate table write, since the job's final plan omits those steps."""
    original_init = DataFrameWriter.__init__

    def check_plan_and_init(writer, df):
        assert_scalable_plan(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "__init__", check_plan_and_init)
        yield


@pytest.fixture(scope="module")
def outcomes(request, spark, checked_writes):
    """Yield a result future for each selected test case. Small jobs mostly wait, so several run concurrently."""

    def run_job(job, data_dir):
        result_df = JOBS[job](spark, data_dir)
        assert_scalable_plan(result_df)
        return result_df.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["job"], case["tables"]): pool.submit(
                run_job, case["job"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


def test_plan_check_covers_intermediate_tables(spark, checked_writes):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_job(request, outcomes, job, tables):
    actual = outcomes[job, tables].result()

    if JOBS[job] in REFERENCE_SQL:
        assert_same_rows(
            actual, run_sql(request.getfixturevalue(tables), REFERENCE_SQL[JOBS[job]])
        )
    if tables != "empty_tables":
        assert actual.num_rows > 0
