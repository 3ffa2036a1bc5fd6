"""Tests for the verification and attribution rules against hand-computed results. All people are fictional."""

import csv
import gzip

import pytest

from tests.support import claim, frame, collect_sorted_rows, specimen, write_tables
from vasculum.addresses import Addresses
from vasculum.jobs import attribution, claims, exports, people
from vasculum.plans.collection import Collection

ANN = "9000-0002-0000-0001"
BOB = "Q2"
CEM = "9000-0002-0000-0003"

PROFILES = [
    {"family": "Arn", "given": None, "orcid": ANN, "wikidata": None},
    {"family": "Arn", "given": "Bob", "orcid": None, "wikidata": BOB},
    {"family": "Bel", "given": "Cem", "orcid": CEM, "wikidata": "Q3"},
]

# Specimen ID, trip ID, surname on the label, and claimant IDs.
CASES = [
    (1, "10.0", "Arn", [ANN]),
    (2, "10", "Lee", []),
    (3, "11", "Arn", [ANN, BOB]),
    (4, "12", "Arn", [ANN, ANN]),
    (5, "13", "Arn", [ANN]),
    (6, "13", "ARN", [ANN]),
    (7, "14", "Arn", [ANN, CEM]),
    (8, "-1", "Arn", [ANN]),
    (9, "15", "Bel", ["Q3"]),
    (10, "16", None, [ANN]),
]
OCCURRENCES = [specimen(gbifid, trip, surname) for gbifid, trip, surname, _ in CASES]
CLAIMS = [
    claim(gbifid, person_id)
    for gbifid, _, _, claimants in CASES
    for person_id in claimants
]
CLAIMS += [
    claim(99, ANN),
    claim("lost", ANN),
    claim(2, "Q404"),
    claim(1, CEM, "identifiedBy"),
]
TRIP_SUMMARIES = [
    {"cluster_stage1_id": f"{trip}.0", "year_min": 1964} for trip in range(10, 17)
]
TRIP_PEOPLE = [
    (10, ANN),
    (11, None),
    (12, ANN),
    (13, None),
    (14, ANN),
    (15, None),
    (16, None),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        occurrences=OCCURRENCES,
        claims=CLAIMS,
        profiles=PROFILES,
        trip_summaries=TRIP_SUMMARIES,
        person_payloads=[
            {
                "id": ANN,
                "payload": '{"name": {"family-name": {"value": "Other"}, "given-names": {"value": "Ann"}}}',
            }
        ],
    )


def test_specimen_attribution_requires_exactly_one_verified_claim(
    spark, tables, reported
):
    attributed_df = attribution.attribute_specimens(spark, tables).filter(
        "profile_id IS NOT NULL"
    )

    assert collect_sorted_rows(attributed_df, "gbifid", "profile_id") == [
        (gbifid, ANN) for gbifid in (1, 5, 6, 7, 8)
    ]
    assert reported("attribute_specimens") == {
        "specimens": 10,
        "with_one_claim": 5,
        "with_several_claims": 2,
    }


def test_trip_attribution_requires_one_person_and_one_surname_spelling(
    spark, tables, reported
):
    assert (
        collect_sorted_rows(
            attribution.attribute_trips(spark, tables),
            "cluster_stage1_id",
            "profile_object",
        )
        == TRIP_PEOPLE
    )
    assert reported("attribute_trips") == {
        "attributed_trips": 3,
        "people": 1,
        "conflicting_trips": 2,
    }
    assert collect_sorted_rows(attribution.trip_conflicts(spark, tables)) == [
        (11, [ANN, BOB], ["Arn"], ["Ann", "Bob"], ["Arn"]),
        (13, [ANN], ["Arn"], ["Ann"], ["ARN", "Arn"]),
    ]


def test_rejected_claims_include_rejection_reason(spark, tables):
    assert collect_sorted_rows(claims.claim_rejections(spark, tables)) == [
        ("10", ANN, "missing_name"),
        ("2", "Q404", "no_profile"),
        ("7", CEM, "name_mismatch"),
        ("9", "Q3", "secondary_id"),
        ("99", ANN, "not_in_download"),
        ("lost", ANN, "bad_subject"),
    ]


def test_registry_fills_missing_names_without_overwriting(spark, tables, reported):
    assert collect_sorted_rows(people.build_profile_table(spark, tables)) == [
        (ANN, "Arn", "Ann"),
        (BOB, "Arn", "Bob"),
    ]
    assert reported("build_profile_table") == {
        "people": 2,
        "lacked_a_name": 1,
        "still_lack_a_name": 0,
    }


def test_profile_first_claims_filters_by_person_id(spark, tables):
    first_claims_df = people.profile_first_claims(
        spark, tables, limit=4, person_ids=[ANN]
    )
    assert collect_sorted_rows(first_claims_df, "object", "position", "gbifid") == [
        (ANN, 1, 1),
        (ANN, 2, 3),
        (ANN, 3, 4),
        (ANN, 4, 4),
    ]


def test_exports_supplied_trip_assignments_for_every_specimen_in_trip(spark, tables):
    assignments_df = frame(
        spark,
        "cluster_stage1_id bigint, profile string",
        [(10, BOB), (10, BOB), (-1, BOB), (77, BOB)],
    )
    source = {
        "occurrences": f"{tables}/occurrences.parquet",
        "trip_assignments": assignments_df,
    }
    exported_df = exports.export_trip_claims(spark, source)
    assert collect_sorted_rows(exported_df) == [
        (10, 1, "recordedBy", BOB),
        (10, 2, "recordedBy", BOB),
    ]


def test_supports_custom_url_prefixes(spark):
    claims_df = frame(
        spark,
        "subject string, predicate string, object string",
        [("s:7", "t:recordedBy", "w:Q1")],
    )
    collection = Collection(
        spark, {"claims": claims_df}, Addresses(specimen="s:", term="t:", wikidata="w:")
    )
    assert collect_sorted_rows(claims.split_claims_by_role(spark, collection)) == [
        ("recordedBy", "7", "recordedBy", "Q1", 7)
    ]


def test_jobs_can_be_chained_through_delimited_files(spark, tables, tmp_path, reported):
    def write_delimited(filename, rows, delimiter):
        with (gzip.open if filename.endswith(".gz") else open)(
            tmp_path / filename, "wt", newline=""
        ) as file:
            csv.writer(file, delimiter=delimiter).writerows(
                [rows[0], *(row.values() for row in rows)]
            )
        return tmp_path / filename

    row_with_extra_field = {**specimen(99, 10, "Arn"), "stray": "field"}
    source = {
        "occurrences": write_delimited(
            "occurrences.tsv", [*OCCURRENCES, row_with_extra_field], "\t"
        ),
        "claims": write_delimited("claims.csv.gz", CLAIMS, ","),
        "profiles": write_delimited("profiles.csv", PROFILES, ","),
        "person_payloads": f"{tables}/person_payloads.parquet",
    }
    verified_path = str(tmp_path / "verified")
    people_path = str(tmp_path / "people")
    claims.verify_collector_claims(spark, source, output=verified_path)
    people.build_profile_table(
        spark, {**source, "verified_claims": verified_path}, output=people_path
    )
    downstream_source = {
        "occurrences": source["occurrences"],
        "trip_summaries": write_delimited("trips.tsv", TRIP_SUMMARIES, "\t"),
        "verified_claims": verified_path,
        "people": people_path,
    }

    counts = reported("verify_collector_claims")
    assert counts == {
        "claims": 16,
        "collector_claims": 15,
        "in_download": 13,
        "verified": 9,
    }
    assert (
        attribution.attribute_specimens(spark, downstream_source)
        .filter("profile_id IS NOT NULL")
        .count()
        == 5
    )
    assert (
        collect_sorted_rows(
            attribution.attribute_trips(spark, downstream_source),
            "cluster_stage1_id",
            "profile_object",
        )
        == TRIP_PEOPLE
    )
