"""Tests that scratch tables are deleted once no longer needed and that no other data is deleted."""

from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import pytest

from tests.support import frame, new_scratch_tables, collect_sorted_rows
from vasculum.graphs.components import connected_components
from vasculum.plans.concurrency import run_concurrently
from vasculum.sources.scratch import materialize, release, self_cleaning, working_tables


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    input_df = spark.read.parquet(f"{tmp_path}/given")
    with new_scratch_tables(spark) as remaining_tables:
        retained_df = materialize(input_df)
        released_df = materialize(input_df)
        release(input_df, retained_df.select("id"), released_df, released_df)
    assert len(remaining_tables) == 1
    assert (
        collect_sorted_rows(input_df)
        == collect_sorted_rows(retained_df)
        == [(0,), (1,), (2,)]
    )


def test_nested_self_cleaning_calls_keep_only_outermost_result(spark):
    @self_cleaning
    def double_ids(df):
        return materialize(df).selectExpr("2 * id AS id")

    @self_cleaning
    def quadruple_ids(df):
        return double_ids(double_ids(df))

    input_df = materialize(spark.range(3))
    with new_scratch_tables(spark) as remaining_tables:
        result_df = quadruple_ids(input_df)
    assert len(remaining_tables) == 1
    assert (collect_sorted_rows(input_df), collect_sorted_rows(result_df)) == (
        [(0,), (1,), (2,)],
        [(0,), (4,), (8,)],
    )


def test_cleanup_keeps_returned_tables_and_tables_from_other_threads(spark):
    input_df = materialize(spark.range(1))
    other_thread_dfs = []

    @self_cleaning
    def run_job():
        with ThreadPoolExecutor(1) as pool:
            other_thread_dfs.append(pool.submit(materialize, spark.range(1)).result())
        return self_cleaning(lambda: input_df)().select("id")

    assert (
        collect_sorted_rows(run_job())
        == collect_sorted_rows(input_df)
        == collect_sorted_rows(other_thread_dfs[0])
        == [(0,)]
    )


def test_failed_block_releases_tables_including_those_from_concurrent_steps(spark):
    with new_scratch_tables(spark) as remaining_tables, pytest.raises(
        OSError, match="on purpose"
    ), working_tables():
        run_concurrently(
            spark,
            lambda: materialize(spark.range(1)),
            lambda: materialize(spark.range(2)),
        )
        materialize(spark.range(3))
        raise OSError("stopped on purpose")
    assert not remaining_tables


def test_connected_components_releases_intermediate_edge_tables(spark, many_partitions):
    with new_scratch_tables(spark) as remaining_tables:
        labels = connected_components(
            frame(spark, "a bigint, b bigint", pairwise(range(30)))
        )
    assert labels.select("component").distinct().count() == 1
    assert (
        sum(
            spark.read.parquet(str(table)).columns == ["a", "b"]
            for table in remaining_tables
        )
        == 1
    )
