"""Tests that distributing large groups across tasks does not change results."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_rows,
    frame,
    physical_plan,
    collect_sorted_rows,
    run_sql,
    session_settings,
    specimen,
    write_tables,
)
from vasculum.jobs import duplicates, duplicates_sql, maps, maps_sql, trips, trips_sql
from vasculum.operators.attribution import trip_claims
from vasculum.operators.claims import verify_claims
from vasculum.operators.reconcile import KeyIndex
from vasculum.scaling.intervals import range_join
from vasculum.scaling.joins import join_hot, join_salted, prefilter_for_join
from vasculum.scaling.ordered import (
    RunningAggregate,
    top_n_per_group,
    partition_ordered_groups,
    with_nearest,
)

GROUP_KEYS = ["hot"] * 6 + ["a", "m", "z", None]


def test_running_aggregates_carry_across_slices(spark, many_partitions):
    rng = Random(1)
    rows = [
        (rng.choice(GROUP_KEYS), position, rng.choice([None, *range(-9, 9)]))
        for position in range(400)
    ]
    ordered = partition_ordered_groups(
        frame(spark, "name string, place bigint, value bigint", rows),
        ["name"],
        ["place"],
    )

    hot_slice_counts = ordered.rows.filter("name = 'hot'").groupBy("_slice").count()
    assert max(count for _, count in hot_slice_counts.collect()) < 100

    def compute_expected(name, position, value):
        preceding = [
            v for n, p, v in rows if n == name and p < position and v is not None
        ]
        following = [
            v for n, p, v in rows if n == name and p > position and v is not None
        ]
        return (
            position,
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    running = ordered.with_running(
        total=RunningAggregate("sum", "value"),
        high=RunningAggregate("max", "value"),
        low=RunningAggregate("min", "value", following=True),
    )
    assert collect_sorted_rows(running.result(), "place", "total", "high", "low") == [
        compute_expected(*row) for row in rows
    ]


@pytest.mark.parametrize("limit", [3, 1100])
def test_top_n_per_group_returns_ranked_rows(spark, many_partitions, limit):
    df = spark.range(3000).selectExpr("id % 2 AS name", "-id AS place")
    top_n_df = top_n_per_group(df, ["name"], ["place"], limit)

    assert collect_sorted_rows(top_n_df) == [
        (name, 2 * n - 2998 - name, n + 1) for name in (0, 1) for n in range(limit)
    ]
    assert ("WindowGroupLimit" in physical_plan(top_n_df)) == (limit == 3)


def test_with_nearest_matches_closest_reference_row(spark, many_partitions):
    rng = Random(2)
    ids = rng.sample(range(1000), 400)
    reference_keys = {
        (rng.choice(["hot", "hot", "a"]), rng.randrange(-100, 100, 2))
        for _ in range(60)
    }
    reference_rows = [(*key, ids.pop()) for key in sorted(reference_keys)]
    rows = [
        (rng.choice(["hot", "hot", "a", "unknown"]), rng.randint(-120, 120), row_id)
        for row_id in ids
    ]
    rows.append(("hot", -(2**63), 1000))

    def find_nearest_id(name, day):
        return min(
            ((abs(day - d), row_id) for n, d, row_id in reference_rows if n == name),
            default=(None, None),
        )[1]

    schema = "name string, day bigint, id bigint"
    result_df = with_nearest(
        frame(spark, schema, rows),
        frame(spark, schema, reference_rows),
        "name",
        "day",
        "id",
    )
    assert collect_sorted_rows(
        result_df.selectExpr("id", "nearest.id AS found")
    ) == sorted((i, find_nearest_id(n, d)) for n, d, i in rows)


def test_range_join_matches_values_within_inclusive_bounds(spark):
    values = [
        -(2**63),
        -1025,
        -2,
        -1,
        0,
        1,
        7,
        8,
        1963,
        1964,
        2047,
        2048,
        9999,
        2**62,
        2**63 - 1,
    ]
    intervals = [(low, high) for low in [*values, None] for high in [*values, None]]
    values_df = frame(spark, "n bigint", zip([*values, None]))
    joined_df = range_join(
        frame(spark, "low bigint, high bigint", intervals),
        values_df,
        "low",
        "high",
        "n",
    )
    assert collect_sorted_rows(joined_df) == [
        (low, high, n)
        for low in values
        for high in values
        for n in values
        if low <= n <= high
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark, how):
    large_data_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS key", "xxhash64(id) AS value"
    )

    def get_max_partition_size(joined_df):
        return max(
            Counter(
                partition_id
                for partition_id, _ in joined_df.select(
                    spark_partition_id(), "value"
                ).collect()
            ).values()
        )

    with session_settings(spark, large_data_settings):
        key_counts = df.groupBy("key").count()
        assert (
            get_max_partition_size(df.join(key_counts.filter("count > 1"), "key"))
            > 20_000
        )
        joined_df = join_hot(df, key_counts, "key", how)
        assert (
            get_max_partition_size(
                joined_df.withColumn("value", F.hash(*joined_df.columns))
            )
            < 8_000
        )


@pytest.fixture
def no_help_with_skew(spark, many_partitions):
    """Disable automatic broadcast joins and AQE skew join optimization."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    with session_settings(spark, settings | {"spark.sql.shuffle.partitions": "32"}):
        yield


def max_key_rows_per_partition(df, key):
    """Return the largest row count for a single key within any partition."""
    return max(Counter(df.select(spark_partition_id(), key).collect()).values())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, no_help_with_skew, how):
    left_df = spark.range(3000).selectExpr(
        "element_at(array(NULL, 5, id % 200), int(id % 3) + 1) AS key", "id"
    )
    right_df = spark.range(300).selectExpr(
        "nullif(id % 150, 9) AS key", "id AS other_id"
    )
    assert_same_rows(
        join_salted(left_df, right_df, "key", how), left_df.join(right_df, "key", how)
    )


def test_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, no_help_with_skew
):
    df = spark.range(50_000).selectExpr(
        "nullif(id, 7) AS key", "spark_partition_id() AS task"
    )
    keys_df = spark.range(0, 60_000, 20).selectExpr("nullif(int(id), 0) AS key")
    filtered_rows = collect_sorted_rows(
        prefilter_for_join(df, keys_df).withColumn("task_now", spark_partition_id())
    )

    assert {key for key, _, _ in filtered_rows} >= set(range(20, 50_000, 20)) and len(
        filtered_rows
    ) < 2_600
    assert all(
        partition_before == partition_after
        for _, partition_before, partition_after in filtered_rows
    )


def test_hot_person_and_trip_keys_are_split_across_partitions(spark, no_help_with_skew):
    skewed_key_expr = "IF(id % 3 = 0, 0, id % 500 + 1)"
    ids_df = spark.range(30_000)
    specimens = ids_df.selectExpr("id", skewed_key_expr, "'Arn'").toDF(*specimen(0))
    claims = ids_df.selectExpr("id AS gbifid", f"'Q' || {skewed_key_expr} AS object")
    profiles = spark.range(501).selectExpr(
        "'Arn' AS family", "string(NULL) AS orcid", "'Q' || id AS wikidata"
    )
    assignments = spark.range(501).selectExpr(
        "id AS cluster_stage1_id", "'Q' || id AS profile_object"
    )

    assert (
        max_key_rows_per_partition(verify_claims(claims, specimens, profiles), "object")
        < 3_000
    )
    assert (
        max_key_rows_per_partition(trip_claims(specimens, assignments), "profile")
        < 3_000
    )


@pytest.mark.parametrize("size", [1_000, 4_000])
def test_multiword_surname_yields_one_candidate_per_full_citation(spark, size):
    keys_df = spark.range(size).selectExpr(
        "id AS gbifid", "'van der Berg Smith n' || id || ' ' || (1900 + id % 9) AS key"
    )
    index = KeyIndex(keys_df.toDF("gbifid", "reconciliation_backend_key"))
    assert index.probe(keys_df.selectExpr("lower(key) AS citation")).count() == size


def test_oversized_citation_has_no_candidates_but_repetitive_citation_matches(spark):
    index = KeyIndex(
        frame(
            spark,
            "gbifid bigint, reconciliation_backend_key string",
            [(1, "Arn 12 1964")],
        )
    )
    oversized = " ".join(map(str, range(100_000)))
    repetitive = " ".join(["arn 12 1964"] * 1_000)
    candidates_df = index.candidates(
        frame(spark, "citation string", [(oversized,), (repetitive,)])
    )
    assert collect_sorted_rows(candidates_df, "gbifid", "citation") == [(1, repetitive)]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(trips.merge_trip_fragments, trips_sql.JOURNEYS, id="journeys"),
        pytest.param(trips.record_number_gaps, trips_sql.NUMBER_GAPS, id="gaps"),
        pytest.param(
            maps.coordinate_outliers, maps_sql.COORDINATE_OUTLIERS, id="medians"
        ),
    ],
)
def test_jobs_match_sql_when_groups_span_multiple_slices(
    spark, many_partitions, awkward_tables, job, statement
):
    assert_same_rows(job(spark, awkward_tables), run_sql(awkward_tables, statement))


def test_dataset_overlap_handles_collecting_event_shared_by_many_datasets(
    spark, tmp_path
):
    def make_specimen(gbifid):
        event_fields = {"recordnumber_mainnumber": str(gbifid % 2), "year": 1964}
        coordinates = (
            {"decimallatitude": 1.0, "decimallongitude": 1.0} if gbifid % 3 == 0 else {}
        )
        return specimen(
            gbifid,
            1,
            "Arn",
            datasetkey=f"d{gbifid % 131}",
            **event_fields,
            **coordinates,
        )

    tables = write_tables(tmp_path, occurrences=map(make_specimen, range(258)))
    assert_same_rows(
        duplicates.dataset_overlap(spark, tables),
        run_sql(tables, duplicates_sql.DATASET_OVERLAP),
    )
