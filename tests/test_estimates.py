"""Tests for jobs with approximate or non-unique results, using brute force, error bounds and held-out rows."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations
from random import Random
from statistics import mean, median, median_low

import pytest

from tests.support import collect_sorted_rows, run_sql, specimen, write_tables
from vasculum.jobs import estimates, georeferencing, georeferencing_sql, maps, search
from vasculum.jobs.shared_sql import TRIP_CTES, VERIFICATION_CTES
from vasculum.operators.sketches import estimate_combined_diversity
from vasculum.sources.stored import StoredTable


@pytest.fixture(scope="module", params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def specimens(tables):
    """Return every specimen as a dictionary, including its derived columns and linked profile."""
    return run_sql(
        tables,
        f"WITH {VERIFICATION_CTES} FROM facts LEFT JOIN specimen_people USING (gbifid)",
    ).to_pylist()


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def index_by_gbifid(df):
    rows = df.collect()
    assert len({row.gbifid for row in rows}) == len(rows)
    return {row.gbifid: row for row in rows}


def nearest(row, candidates, column):
    comparable = [
        other for other in candidates if None not in (other[column], row[column])
    ]
    return min(
        comparable,
        key=lambda other: (abs(other[column] - row[column]), other["gbifid"]),
        default=None,
    )


def in_test_trip(row):
    return row["cluster_stage1_id"] is not None and row["cluster_stage1_id"] % 5 == 0


def test_trip_polygons_are_convex_hulls(spark, tables, specimens):
    def to_microdegrees(degrees):
        return int(Decimal(str(degrees)).scaleb(6).to_integral_value(ROUND_HALF_UP))

    def is_hull_edge(a, b, points):
        cross_products = (
            (p, (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]))
            for p in points
        )
        return all(
            cross > 0 or (cross == 0 and min(a, b) <= p <= max(a, b))
            for p, cross in cross_products
        )

    trips = group_rows(
        (row for row in specimens if row["usable"] and row["trip"] is not None),
        lambda row: row["trip"],
    )
    hulls = collect_sorted_rows(maps.trip_polygons(spark, tables))

    assert [trip for trip, *_ in hulls] == sorted(trips)
    for trip, distinct_points, vertex_count, area, wkt in hulls:
        points = {
            (
                to_microdegrees(row["decimallongitude"]),
                to_microdegrees(row["decimallatitude"]),
            )
            for row in trips[trip]
        }
        edges = {
            (a, b) for a, b in permutations(points, 2) if is_hull_edge(a, b, points)
        }
        vertices = [
            (to_microdegrees(x), to_microdegrees(y))
            for x, y in re.findall(r"([-\d.]+) ([-\d.]+)", wkt)
        ]

        assert (distinct_points, vertex_count) == (len(points), len(edges) or 1)
        assert area == pytest.approx(
            sum(a[0] * b[1] - a[1] * b[0] for a, b in edges) / 2e12
        )
        assert wkt.split()[0] == {1: "POINT", 2: "LINESTRING"}.get(
            vertex_count, "POLYGON"
        )
        assert set(vertices) == ({a for a, _ in edges} or points)
        assert vertex_count < 3 or set(zip(vertices, vertices[1:])) == edges


def test_convex_hull_with_many_vertices(spark, tmp_path):
    parabola = [
        specimen(n, 1, decimallongitude=n / 100, decimallatitude=n * n / 1e6)
        for n in range(-9000, 9001)
        if n
    ]
    hull = maps.trip_polygons(
        spark, write_tables(tmp_path, occurrences=parabola)
    ).first()
    assert (hull.distinct_points, hull.corners) == (18_000, 18_000)


def test_long_texts_are_compared_and_searched_without_truncation(spark, tmp_path):
    def make_text(start, end):
        return " ".join(f"w{n}" for n in range(start, end))

    point = {"decimallatitude": 1.0, "decimallongitude": 1.0}
    tables = write_tables(
        tmp_path,
        occurrences=[
            specimen(1, countrycode="XA", locality=make_text(0, 20_000), **point),
            specimen(2, countrycode="XA", locality=make_text(6_000, 20_000)),
            specimen(3, countrycode="XA", locality=make_text(0, 13_999)),
        ],
        lookup_requests=[
            {
                "request_id": 1,
                "service": "search_specimens",
                "query_text": make_text(7_000, 14_000),
            }
        ],
    )

    similar_df = georeferencing.similar_located_localities(spark, tables)
    assert collect_sorted_rows(
        similar_df, "locality_key", "similarity", "donor_gbifid"
    ) == [(make_text(6_000, 20_000), 0.7, 1)]
    assert collect_sorted_rows(search.search_occurrences(spark, tables), "gbifid") == [
        (1,),
        (2,),
    ]


def test_each_matchable_locality_gets_one_valid_match(spark, tables):
    valid_matches = collect_sorted_rows(
        run_sql(tables, georeferencing_sql.ALL_SIMILAR_LOCALITIES)
    )
    actual = collect_sorted_rows(
        georeferencing.similar_located_localities(spark, tables)
    )

    assert set(actual) <= set(valid_matches)
    assert [row[:2] for row in actual] == sorted({row[:2] for row in valid_matches})


def test_diversity_sketches_are_within_tolerance_and_mergeable(
    spark, tables, specimens, tmp_path
):
    def assert_close(estimated, rows):
        assert estimated["specimens"] == len(rows)
        measures = {
            "surnames": "surname",
            "taxa": "scientificname",
            "localities": "locality",
            "trips": "trip",
        }
        for measure, column in measures.items():
            exact = len({row[column] for row in rows} - {None})
            assert abs(estimated[measure] - exact) <= (
                max(0.05 * exact, 2) if exact else 0
            )

    datasets = group_rows(specimens, lambda row: row["datasetkey"])
    report = estimates.approx_dataset_diversity(
        spark, tables, output=str(tmp_path)
    ).collect()

    assert len(report) == len(set(datasets) - {None}) + 1
    for row in report:
        assert_close(
            row, specimens if row.level == "total" else datasets[row.datasetkey]
        )
    selected_keys = sorted(set(datasets) - {None})[::2]
    sketches_df = StoredTable(spark, str(tmp_path)).read()
    combined = estimate_combined_diversity(
        sketches_df.filter(sketches_df.datasetkey.isin(selected_keys))
    ).first()
    assert_close(combined, [row for key in selected_keys for row in datasets[key]])


def test_quantiles_are_within_rank_error_bound(spark, tables):
    values = defaultdict(list)
    for trip in run_sql(tables, f"WITH {TRIP_CTES} FROM sound").to_pylist():
        for measure in ("num_records", "duration_days", "hascoordinate_pct"):
            if trip[measure] is not None and not math.isnan(trip[measure]):
                values[
                    trip["year_min"] and trip["year_min"] // 10 * 10, measure
                ].append(trip[measure])
    report = estimates.approx_trip_quantiles(spark, tables).collect()

    assert {(row.decade, row.measure): row.trips for row in report} == {
        key: len(group) for key, group in values.items()
    }
    for row in report:
        sorted_values = sorted(values[row.decade, row.measure])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(sorted_values, estimate) + 1,
                bisect_right(sorted_values, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * row.trips) <= 0.005 * row.trips + 1
                for rank in ranks
            )


def test_date_estimates_meet_nearest_record_number_baseline(
    spark, tables, specimens, reported
):
    day_col = "eventdate_day_offset"
    eligible = [
        row
        for row in specimens
        if row["surname"] is not None and row["serial"] is not None
    ]
    training = group_rows(
        (row for row in eligible if row[day_col] is not None and row["serial"] % 5),
        lambda row: row["surname"],
    )
    to_predict = [
        row for row in eligible if row[day_col] is None or row["serial"] % 5 == 0
    ]
    predictions = index_by_gbifid(estimates.estimate_missing_dates(spark, tables))

    assert {
        gbifid: (row.is_test, row.predicted_day is not None)
        for gbifid, row in predictions.items()
    } == {
        row["gbifid"]: (row[day_col] is not None, row["surname"] in training)
        for row in to_predict
    }

    def predict_baseline(row):
        return nearest(row, training[row["surname"]], "serial")[day_col]

    test_rows = [
        row
        for row in to_predict
        if row[day_col] is not None and row["surname"] in training
    ]
    errors = [
        abs(predictions[row["gbifid"]].predicted_day - row[day_col])
        for row in test_rows
    ]
    assert (
        median(errors)
        <= median(abs(predict_baseline(row) - row[day_col]) for row in test_rows) + 2
    )
    assert reported("estimate_missing_dates") == {
        "test_rows": len(test_rows),
        "median_error_days": median_low(errors),
    }


def test_predicted_coordinates_outperform_country_median_baseline(
    spark, tables, specimens, reported
):
    eligible = [
        row
        for row in specimens
        if row["locality"] is not None and row["countrycode"] is not None
    ]
    training = group_rows(
        (row for row in eligible if row["usable"] and not in_test_trip(row)),
        lambda row: row["countrycode"],
    )
    to_predict = [row for row in eligible if not row["usable"] or in_test_trip(row)]
    predictions = index_by_gbifid(estimates.georeference_from_text(spark, tables))

    assert {
        gbifid: (row.is_test, None not in row[2:])
        for gbifid, row in predictions.items()
    } == {
        row["gbifid"]: (row["usable"], row["countrycode"] in training)
        for row in to_predict
    }
    assert all(
        abs(row[2]) <= 90 and abs(row[3]) <= 180
        for row in predictions.values()
        if row[2] is not None
    )
    for locality_rows in group_rows(
        to_predict, lambda row: (row["countrycode"], row["locality"])
    ).values():
        assert len({predictions[row["gbifid"]][2:] for row in locality_rows}) == 1

    def distance_km(row, point):
        lat1, lon1, lat2, lon2 = map(
            math.radians, (row["decimallatitude"], row["decimallongitude"], *point)
        )
        cosine = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(
            lat2
        ) * math.cos(lon2 - lon1)
        return 6371 * math.acos(max(-1, min(1, cosine)))

    country_medians = {
        country: [
            median(row[axis] for row in rows)
            for axis in ("decimallatitude", "decimallongitude")
        ]
        for country, rows in training.items()
    }
    test_rows = [
        row for row in to_predict if row["usable"] and row["countrycode"] in training
    ]
    errors = [distance_km(row, predictions[row["gbifid"]][2:]) for row in test_rows]
    baseline_errors = [
        distance_km(row, country_medians[row["countrycode"]]) for row in test_rows
    ]
    assert len(test_rows) < 200 or median(errors) <= median(baseline_errors) / 4
    assert reported("georeference_from_text") == {
        "test_rows": len(test_rows),
        "median_error_km": pytest.approx(median_low(errors)),
    }


def test_namesake_resolution_meets_nearest_date_baseline(
    spark, tables, specimens, reported
):
    day_col = "eventdate_day_offset"
    normalized = [
        {**row, "surname": row["surname"].lower()}
        for row in specimens
        if row["surname"] is not None
    ]
    training = group_rows(
        (
            row
            for row in normalized
            if row["profile_id"] is not None and not in_test_trip(row)
        ),
        lambda row: row["surname"],
    )
    candidates = {
        surname: {row["profile_id"] for row in rows}
        for surname, rows in training.items()
    }
    ambiguous = [
        row for row in normalized if len(candidates.get(row["surname"], ())) > 1
    ]
    to_predict = [
        row for row in ambiguous if row["profile_id"] is None or in_test_trip(row)
    ]
    predictions = index_by_gbifid(estimates.resolve_namesakes(spark, tables))

    assert {
        gbifid: (row.is_test, row.candidates) for gbifid, row in predictions.items()
    } == {
        row["gbifid"]: (row["profile_id"] is not None, len(candidates[row["surname"]]))
        for row in to_predict
    }
    assert all(
        predictions[row["gbifid"]].predicted_profile in candidates[row["surname"]]
        for row in to_predict
    )
    assert all(0 <= row.confidence <= 1 for row in predictions.values())

    def is_correct(row):
        return predictions[row["gbifid"]].predicted_profile == row["profile_id"]

    test_rows = [row for row in to_predict if row["profile_id"] is not None]
    neighbours = [
        (row, nearest(row, training[row["surname"]], day_col)) for row in test_rows
    ]
    gains = [
        is_correct(row) - (neighbour["profile_id"] == row["profile_id"])
        for row, neighbour in neighbours
        if neighbour
    ]
    assert len(gains) < 200 or mean(gains) >= -0.03
    accuracy = mean(map(is_correct, test_rows))
    assert reported("resolve_namesakes") == {
        "test_rows": len(test_rows),
        "accuracy": pytest.approx(accuracy),
    }


def test_recovers_synthetic_habitat_themes(spark, tmp_path):
    rng = Random(1)
    habitats = [
        ["mangrove", "tidal", "mud"],
        ["alpine", "scree", "frost"],
        ["savanna", "thorn", "termite"],
    ]

    def make_habitat_text(trip):
        return "Mostly forest and " + ", ".join(rng.choices(habitats[trip % 3], k=3))

    tables = write_tables(
        tmp_path,
        occurrences=[
            specimen(n, n % 30, habitat=make_habitat_text(n)) for n in range(150)
        ]
        + [
            specimen(900, -1, habitat="mangrove"),
            specimen(901, 77, habitat="of 12"),
            specimen(902, 78),
        ],
        trip_summaries=[
            {"cluster_stage1_id": str(trip), "habitat": make_habitat_text(trip)}
            for trip in range(33)
        ],
    )
    assignments = estimates.trip_habitat_themes(spark, tables, themes=3).collect()

    assert sorted(row.cluster_stage1_id for row in assignments) == [*range(33), 77]
    assignments = [row for row in assignments if row.cluster_stage1_id != 77]
    assert len({(row.cluster_stage1_id % 3, row.theme_id) for row in assignments}) == 3
    assert all(
        set(row.theme_words.split(", ")[:4]) > set(habitats[row.cluster_stage1_id % 3])
        for row in assignments
    )
    assert all(0.5 < row.closeness <= 1 for row in assignments)


@pytest.mark.parametrize(("trips", "words"), [(3000, 1500), (9, 3), (5, 1), (1, 1)])
def test_trips_with_habitat_text_get_a_theme_regardless_of_term_frequency(
    spark, tmp_path, trips, words
):
    tables = write_tables(
        tmp_path,
        occurrences=[specimen(n, n, habitat=f"w{n % words}") for n in range(trips)],
    )
    assignments = estimates.trip_habitat_themes(spark, tables).collect()

    assert sorted(row.cluster_stage1_id for row in assignments) == list(range(trips))
    assert all(
        1 <= row.theme_id <= 8 and row.theme_words and 0 < row.closeness <= 1
        for row in assignments
    )
