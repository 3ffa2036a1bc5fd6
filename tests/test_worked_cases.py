"""Small synthetic datasets with expected results computed by hand, independently of the DuckDB queries."""

import pytest

from tests.support import claim, collect_sorted_rows, specimen, write_tables
from vasculum.jobs import (
    attribution,
    duplicates,
    georeferencing,
    lookups,
    maps,
    matching,
    people,
    publishing,
    trips,
)
from vasculum.sources.inputs import find_tables
from vasculum.sources.stored import StoredTable

KM_PER_DEGREE = 111.19492664
SAME_SURNAME_PROFILES = [
    {"family": "Arn", "given": given, "wikidata": f"Q{n}"}
    for n, given in enumerate(["Ann", "Bo", "Cy"], 1)
]


def sheet(
    gbifid, trip=1, number=None, surname="Arn", year=1964, at=None, day=None, **columns
):
    coordinates = dict(
        zip(("decimallatitude", "decimallongitude"), map(float, at or ()))
    )
    number = None if number is None else str(number)
    event_fields = {
        "recordnumber_mainnumber": number,
        "year": year,
        "eventdate_day_offset": day,
    }
    return specimen(
        gbifid,
        trip,
        surname,
        **event_fields,
        **coordinates,
        **{"catalognumber": f"C{gbifid}", **columns},
    )


def make_citing_specimen(gbifid, *cited_ids, **columns):
    return sheet(
        gbifid,
        othercatalognumbers=" ; ".join(f"C{cited_id}" for cited_id in cited_ids),
        **columns,
    )


def summary(trip, first_day=None, last_day=None, surname="Arn", **columns):
    day_range = {
        "eventdate_day_offset_min": first_day,
        "eventdate_day_offset_max": last_day,
    }
    return {
        "cluster_stage1_id": str(trip),
        "recordedby_first_familyname": surname,
        **day_range,
        **columns,
    }


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: collect_sorted_rows(
        job(
            spark,
            write_tables(tmp_path, **{"profiles": SAME_SURNAME_PROFILES, **tables}),
        )
    )


def test_attributions_propagate_through_chain_hub_and_mesh_graphs(run):
    chain = [make_citing_specimen(n, n + 1) for n in range(20)] + [sheet(20)]
    hub = [sheet(n, number=5) for n in range(100, 130)] + [
        make_citing_specimen(130, 129)
    ]
    mesh = [
        make_citing_specimen(200 + 10 * x + y, 210 + 10 * x + y, 201 + 10 * x + y)
        for x in range(4)
        for y in range(4)
    ]
    seeds = {0: "Q1", 20: "Q2", 100: "Q3", 101: "Q3", 200: "Q1", 233: "Q2"}

    def make_expected_row(gbifid, q1_distance, q2_distance):
        nearest_person = {q1_distance: "Q1", q2_distance: "Q2"}[
            hops := min(q1_distance, q2_distance)
        ]
        return (
            (gbifid, hops, 2, None)
            if q1_distance == q2_distance
            else (gbifid, hops, 1, nearest_person)
        )

    claims = [claim(*seed) for seed in seeds.items()]
    assert run(
        duplicates.spread_attribution,
        occurrences=[*chain, *hub, *mesh, sheet(999)],
        claims=claims,
    ) == [
        *(make_expected_row(n, n, 20 - n) for n in range(1, 20)),
        *((n, 1, 1, "Q3") for n in range(102, 130)),
        (130, 2, 1, "Q3"),
        *(
            make_expected_row(200 + 10 * x + y, x + y, 6 - x - y)
            for x in range(4)
            for y in range(4)
            if 0 < x + y < 6
        ),
    ]


def test_duplicate_groups(run):
    occurrences = [
        sheet(1, number="12.0", datasetkey="a"),
        sheet(2, "1.0", 12, datasetkey="b"),
        make_citing_specimen(3, 2, 99, trip=None, datasetkey="b"),
        sheet(4, 2, 12, catalognumber="s.n."),
        sheet(5, -1, 12, catalognumber="s.n."),
        sheet(6, -1, 12, othercatalognumbers="s.n."),
    ]
    grouped = [(n, 1, 3, 2) for n in (1, 2, 3)]
    singletons = [(n, n, 1, 0) for n in (4, 5, 6)]
    assert (
        run(duplicates.duplicate_specimen_groups, occurrences=occurrences)
        == grouped + singletons
    )


def test_dataset_overlap(run):
    records = [
        (1, 1, "a", True),
        (1, 1, "a", False),
        (1, 1, "b", False),
        (1, 1, "c", True),
        (1, 1, None, True),
    ]
    records += [
        (1, 2, "a", False),
        (1, 2, "b", True),
        (2, 1, "a", False),
        (2, 1, "b", False),
        (-1, 1, "c", True),
    ]
    occurrences = [
        sheet(
            n, trip, number, datasetkey=dataset, at=(1, 1) if has_coordinates else None
        )
        for n, (trip, number, dataset, has_coordinates) in enumerate(records)
    ]
    expected = [("a", "b", 3, 2, 1, 1), ("a", "c", 1, 1, 0, 0), ("b", "c", 1, 1, 0, 1)]
    assert run(duplicates.dataset_overlap, occurrences=occurrences) == expected


def test_noise_is_regrouped_only_when_days_and_record_numbers_are_close(run):
    noise = [
        (1, 100, -7),
        (2, 120, 0),
        (3, "140.0", 7),
        (4, 161, 7),
        (5, 140, 15),
        (6, "12a", 0),
    ]
    occurrences = [sheet(n, -1, number, day=day) for n, number, day in noise]
    occurrences += [sheet(7, -1, 120, "ARN", day=0), sheet(8, 1, 150, day=10)]
    expected = [
        *((n, 1, 3, -7, 7) for n in (1, 2, 3)),
        (4, 4, 1, 7, 7),
        (5, 5, 1, 15, 15),
        (7, 7, 1, 0, 0),
    ]
    assert run(trips.regroup_noise_specimens, occurrences=occurrences) == expected


def test_long_trip_merges_with_contained_and_subsequent_fragments(run):
    summaries = [
        summary(5, 0, 100),
        summary(2, 10, 20),
        summary(3, 107, 110),
        summary(4, 118, 118),
        summary(6, 9, 1),
    ]
    summaries += [summary(7, 0, 5, "Bel"), summary(8, 111, 117), summary(8, 111, 117)]
    expected = [
        (2, 2, 3, 0, 110),
        (3, 2, 3, 0, 110),
        (4, 4, 1, 118, 118),
        (5, 2, 3, 0, 110),
        (7, 7, 1, 0, 5),
    ]
    assert run(trips.merge_trip_fragments, trip_summaries=summaries) == expected


def test_suggests_profile_from_nearest_attributed_trip(run):
    actual = run(
        trips.suggest_trip_profiles,
        occurrences=[sheet(1, 1), sheet(2, 2)],
        claims=[claim(1, "Q1"), claim(2, "Q2")],
        trip_summaries=[
            summary(1, 100),
            summary(2, 0),
            summary(3, 50),
            summary(4, -900),
            summary(5, 0, surname="arn"),
        ],
    )
    assert actual == [(3, "Q1", 1, 50, 2), (4, "Q2", 2, 900, 2)]


def test_fuzzy_locator_tolerates_small_surname_and_year_differences(run):
    labels = [
        ("Arn", 1964),
        (" ARM", 1965),
        ("Árn", 1963),
        ("Arnes", 1964),
        ("Arn", 1966),
        ("Ran", 1964),
    ]
    requests = [
        {"collector_surname": name, "record_number": "12", "year": 1964}
        for name in ("arn", "Arn")
    ]
    actual = run(
        lookups.fuzzy_specimen_locator,
        occurrences=[sheet(n, -1, "12.0", *label) for n, label in enumerate(labels)]
        + [sheet(9, number=13)],
        lookup_requests=[
            {"request_id": n, "service": "locate", **request}
            for n, request in enumerate(requests)
        ],
    )
    assert actual == [(0, 0, 0, 0), (0, 1, 1, 1), (0, 2, 1, -1)]


def test_reconciliation_scores(run):
    labels = [(12, "Arn"), (12, "van der Berg-Arn"), (120, "Arn")]
    citations = [
        "Árn, 12 (1964)",
        "1964 12 arn",
        "berg van der 12 arn 1964",
        "arn 12 120",
    ]
    actual = run(
        matching.reconcile_events,
        occurrences=[sheet(n, 1, *label) for n, label in enumerate(labels)],
        lookup_requests=[
            {"request_id": n, "service": "reconcile", "query_text": q}
            for n, q in enumerate(citations)
        ],
    )
    # "arn 12 1964" has edit distance 13 to "van der berg arn 12 1964" (24 characters) and 8 to "1964 12 arn".
    assert [(request_id, gbifid) for request_id, _, gbifid, *_ in actual] == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, 1),
    ]
    assert [row[5:7] for row in actual[:3]] == [(100, True), (45, False), (27, False)]


def test_coordinates_are_imputed_from_best_source_without_chaining(run):
    occurrences = [
        sheet(1, number=1, day=5, at=(0, 0)),
        sheet(2, number=2, day=5, at=(2, 20)),
        sheet(3, number=1, day=6, at=(3, 30)),
        sheet(4, number=1, day=7, at=(4, 40), hasgeospatialissues=True),
        sheet(5, number=5, day=5),
        sheet(6, number=6, day=7),
        sheet(7, -1, 1, day=5),
    ]
    assert run(georeferencing.borrow_coordinates, occurrences=occurrences) == [
        (1, "collecting_event", 3, 3, 30),
        (2, "specimen", 2, 2, 20),
        (3, "specimen", 3, 3, 30),
        (4, "collecting_event", 3, 3, 30),
        (5, "collector_day", 2, 2, 20),
        *((n, "none", None, None, None) for n in (6, 7)),
    ]


def test_outliers_are_measured_from_the_lower_median(run):
    occurrences = [
        sheet(n, 1, at=(0, longitude))
        for n, longitude in enumerate([0, 1, 1, 2, 2.7, 11, 999])
    ]
    occurrences += [sheet(10 + n, 2, at=(0, 40 * n)) for n in range(4)]
    assert run(maps.coordinate_outliers, occurrences=occurrences) == [
        (5, 1, 0, 1, pytest.approx(10 * KM_PER_DEGREE))
    ]


def test_attribution_funnel_counts(run):
    occurrences = [
        sheet(1, 1),
        sheet(2, 1),
        sheet(3, 2),
        sheet(4, 2),
        sheet(5, -1),
        sheet(6, 1, surname="Bel"),
    ]
    claim_pairs = [
        (1, "Q1"),
        (1, "Q1"),
        (2, "Q1"),
        (3, "Q1"),
        (4, "Q2"),
        (5, "Q3"),
        (6, "Q9"),
        (7, "Q8"),
        ("x", "Q1"),
    ]
    claims = [claim(*pair) for pair in claim_pairs] + [claim(1, "Q2", "identifiedBy")]
    actual = run(attribution.attribution_funnel, occurrences=occurrences, claims=claims)
    assert [row[2:] for row in actual] == [
        (9, 7, 5),
        (7, 6, 4),
        (6, 5, 3),
        (4, 4, 3),
        (5, 4, 2),
        (3, 2, 1),
    ]


def test_publisher_id_agreement_accepts_orcid_or_wikidata_id(run):
    orcid = "9000-0002-0123-456X"
    supplied_ids = [
        f"https://orcid.example/{orcid}",
        "http://wikidata.example/entity/Q7",
        "Q1",
        "Q7",
        None,
    ]
    actual = run(
        attribution.publisher_id_agreement,
        occurrences=[
            sheet(n, datasetkey="d", recordedbyid=person_id)
            for n, person_id in enumerate(supplied_ids)
        ]
        + [sheet(9, recordedbyid="Q1")],
        claims=[claim(n, orcid) for n in (0, 1, 2, 4)] + [claim(9, "Q1")],
        profiles=[
            *SAME_SURNAME_PROFILES,
            {"family": "Arn", "orcid": orcid, "wikidata": "Q7"},
        ],
    )
    assert actual == [(None, 1, 1, 0, 0), ("d", 4, 2, 1, 1)]


def test_collectors_by_year(run):
    spans = [
        (1, 1963, 1966, 10),
        (2, 1964, 1964, None),
        (3, 1900, 9999, 5),
        (4, 1966, 1964, 1),
    ]
    actual = run(
        lookups.collectors_by_year,
        occurrences=[sheet(1, 1), sheet(2, -1, year=1967)],
        claims=[claim(1, "Q1")],
        trip_summaries=[
            summary(trip, year_min=start, year_max=end, num_records=n)
            for trip, start, end, n in spans
        ],
    )
    assert actual == [
        (1964, "Arn", None, 2, 5),
        (1964, "Arn", "Q1", 1, 10),
        (1967, "Arn", None, 1, 5),
    ]


def test_trip_consensus_deduplicates_profiles(run):
    profiles = [
        {"family": "Arn", "wikidata": "Q2"},
        {"family": "Aa", "given": "A", "wikidata": "Q2"},
        *SAME_SURNAME_PROFILES,
    ]
    actual = run(
        attribution.trip_consensus,
        occurrences=[sheet(1)],
        claims=[claim(1, "Q2")],
        profiles=profiles,
    )
    assert actual == [(1, "Q2", "Arn", "Arn", "Bo")]


def test_gazetteer_groups_by_normalized_locality(run):
    points = [
        ("Río Alto", 10, "a"),
        ("rio-alto", 10, "a"),
        ("RIO ALTO.", 10.05, None),
        ("Rio Alto", 11, "b"),
    ]
    points += [("Rio Alto", 12, "b"), ("?", 10, "a")]
    occurrences = [
        sheet(
            n,
            at=(0, longitude),
            locality=locality,
            countrycode="NA",
            datasetkey=dataset,
        )
        for n, (locality, longitude, dataset) in enumerate(points)
    ]
    expected = [
        ("NA", "rio alto", 5, 0, 10.05, pytest.approx(0.05 * KM_PER_DEGREE), 3, 1)
    ]
    assert run(georeferencing.build_gazetteer, occurrences=occurrences) == expected


def test_surnames_are_fuzzy_matched_only_within_a_trip(run):
    labels = [
        ("Müller", 1),
        ("Müller", 1),
        ("MULLER", 9),
        ("Muler", 1),
        ("Muler", 2),
        ("Maler", 2),
        ("Miller", 3),
    ]
    labels += [("Arn", 1), ("Arno", 1), ("?", 1), ("-", 1)]
    actual = run(
        people.unify_collector_names,
        occurrences=[sheet(n, t, surname=s) for n, (s, t) in enumerate(labels)],
    )
    merged = [
        (*name_count, "Muler", 4, 6)
        for name_count in (("Müller", 2), ("MULLER", 1), ("Muler", 2), ("Maler", 1))
    ]
    assert actual == sorted(
        merged + [(name, 1, name, 1, 1) for name in ("Miller", "Arn", "Arno", "?", "-")]
    )


def test_detects_trip_encounters_across_antimeridian_and_pole(run):
    points = [
        (1, 0, 179.98, 0),
        (1, 0, 179.98, 0),
        (1, 0, 179.98, -31),
        (2, 0, -179.98, 30),
        (2, 0, -179.9, 0),
    ]
    points += [(3, 89.99, 0, -5), (4, 89.99, 180, -5), (-1, 0, 179.98, 0)]
    occurrences = [
        sheet(n, trip, surname="AB"[trip == 4], at=coords, day=day)
        for n, (trip, *coords, day) in enumerate(points)
    ]
    assert run(trips.trip_encounters, occurrences=occurrences) == [
        (1, 2, 2, 1, pytest.approx(0.04 * KM_PER_DEGREE), 0, 30, True),
        (3, 4, 1, 1, pytest.approx(0.02 * KM_PER_DEGREE), -5, -5, False),
    ]


def test_key_layout_comparison_reports_collisions(spark, tmp_path):
    occurrences = [
        sheet(1, 7, 1),
        sheet(2, 8, 1),
        sheet(3, 8, 1),
        sheet(4, 8),
        sheet(5, 9, 2),
    ]
    tables = write_tables(tmp_path, occurrences=occurrences)
    layout = {
        "fields": ["year", "recordnumber_mainnumber"],
        "separator": "/",
        "target": "cluster_stage1_id",
    }
    result_df = matching.compare_key_layouts(
        spark, tables, output=f"{tmp_path}/keys", layouts={"mine": layout}
    )

    assert collect_sorted_rows(result_df) == [("mine", 4, 1, 2, 1, 1, 2)]
    assert collect_sorted_rows(StoredTable(spark, f"{tmp_path}/keys/mine").read()) == [
        (7, "1964/1"),
        (9, "1964/2"),
    ]


def test_all_trips_are_published_after_rebuilding_summaries(spark, tmp_path):
    occurrences = [
        sheet(1, day=1, hascoordinate=True),
        sheet(2, surname="Aa", day=4, year=1965),
        sheet(3, 2),
    ]
    tables = write_tables(
        tmp_path, occurrences=occurrences, trip_summaries=[summary(1, habitat="bog")]
    )
    rebuilt_df = trips.rebuild_trip_summaries(
        spark, tables, output=f"{tmp_path}/rebuilt"
    )

    assert collect_sorted_rows(rebuilt_df)[0][:16] == (
        1,
        "Aa",
        2,
        0,
        0,
        0,
        1,
        4,
        1964,
        1965,
        0,
        4,
        1,
        50,
        50,
        "bog",
    )
    source = find_tables(spark, tables) | {"trip_summaries": f"{tmp_path}/rebuilt"}
    assert collect_sorted_rows(publishing.build_linked_tables(spark, source))[0] == (
        "cluster",
        2,
        0,
        0,
        0,
    )
