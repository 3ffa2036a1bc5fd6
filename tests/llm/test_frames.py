import pytest

from tests.support import collect_sorted_rows
from vasculum.llm import frames


@pytest.mark.parametrize("broadcast_rows", [1, 50, 10_000])
def test_semi_and_anti_joins_are_exact_regardless_of_broadcast_threshold(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "_BROADCAST_ROWS", broadcast_rows)
    docs = spark.range(-3_000, 3_000).selectExpr(
        "nullif(id, 0) AS doc_id", "'mine' AS word"
    )
    ids_df = spark.range(-4_000, 4_000, 8).toDF("doc_id")
    for df in (docs, docs.selectExpr("int(doc_id) AS doc_id", "word")):
        matched_df = frames.semi_join_ids(df, ids_df)
        unmatched_df = frames.anti_join_ids(df, ids_df)
        assert collect_sorted_rows(matched_df) == [
            (doc_id, "mine") for doc_id in range(-3_000, 3_000, 8) if doc_id
        ]
        assert collect_sorted_rows(unmatched_df) == [
            (doc_id, "mine") for doc_id in range(-3_000, 3_000) if doc_id % 8
        ]
