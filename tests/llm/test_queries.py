"""Tests for the full-table queries and the corpus pipeline on sample and empty tables."""

import random
from base64 import b32encode
from hashlib import sha1, sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import build_encoders
from tests.llm.test_quality import compute_metrics_brute_force
from tests.support import (
    assert_same_rows,
    frame,
    new_scratch_tables,
    physical_plan,
    collect_sorted_rows,
    run_sql,
)
from vasculum.llm import frames, queries
from vasculum.llm.queries_sql import NEAR_DUPLICATE_CLASSES
from vasculum.llm.vocabulary import default_path, read_ranks

NATIVE_QUERIES = [
    queries.deduplicated_lines,
    queries.document_licenses,
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.secret_spans,
]
NON_NATIVE_QUERIES = [
    queries.archive_round_trip,
    queries.near_duplicate_classes,
    queries.benchmark_leaks,
    queries.token_round_trip,
    queries.predicted_languages,
    corpus_pipeline.run,
]


def read_column_by_id(data_dir, table, key_column, value_column):
    return dict(
        collect_sorted_rows(
            pq.read_table(f"{data_dir}/{table}.parquet"), key_column, value_column
        )
    )


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_tables):
    return read_column_by_id(sample_tables, "documents", "doc_id", "text")


@pytest.mark.parametrize("query", NATIVE_QUERIES + NON_NATIVE_QUERIES)
def test_empty_tables_return_no_rows_and_plans_avoid_forbidden_operators(
    spark, sample_tables, tmp_path, monkeypatch, query
):
    for table in ("documents", "pages", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_tables}/{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )
    intermediate_dfs = []
    original_materialize = frames.materialize
    monkeypatch.setattr(
        frames,
        "materialize",
        lambda df: intermediate_dfs.append(df) or original_materialize(df),
    )
    result_df = query(spark, str(tmp_path))
    plans = "".join(map(physical_plan, [*intermediate_dfs, result_df]))
    assert result_df.collect() == []
    forbidden_operators = ["Cartesian", "NestedLoop"] + [
        "Python",
        "Arrow",
        "Pandas",
    ] * (query in NATIVE_QUERIES)
    assert [operator for operator in forbidden_operators if operator in plans] == []


def test_archive_round_trip(spark, sample_tables):
    pages = read_column_by_id(sample_tables, "pages", "page_id", "html")
    first_id_by_html = {html: page_id for page_id, html in reversed(pages.items())}
    assert collect_sorted_rows(
        queries.archive_round_trip(spark, sample_tables).drop("url")
    ) == [
        (page_id, len(html.encode()), b32encode(sha1(html.encode()).digest()).decode())
        + (
            ("response", None)
            if first_id_by_html[html] == page_id
            else ("revisit", first_id_by_html[html])
        )
        for page_id, html in pages.items()
    ]


def test_near_duplicate_classes(spark, sample_tables):
    expected = run_sql(sample_tables, NEAR_DUPLICATE_CLASSES, ["documents"])
    assert_same_rows(queries.near_duplicate_classes(spark, sample_tables), expected)


def test_deduplication_keeps_each_long_line_exactly_once(spark, sample_tables, texts):
    def extract_long_lines(doc_texts):
        return [
            line for text in doc_texts for line in text.split("\n") if len(line) >= 40
        ]

    actual = dict(
        collect_sorted_rows(
            queries.deduplicated_lines(spark, sample_tables), "doc_id", "text"
        )
    )
    assert extract_long_lines(actual.values()) == list(
        dict.fromkeys(extract_long_lines(texts.values()))
    )


def test_flags_documents_containing_benchmark_items_as_contaminated(
    spark, sample_tables, texts
):
    items = [
        " ".join(item.split())
        for item in read_column_by_id(
            sample_tables, "benchmark", "item_id", "text"
        ).values()
    ]
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in " ".join(text.split()) for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, sample_tables)
        .where("contaminated")
        .collect()
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(expected_ids)
    )


def test_document_licenses(spark, sample_tables, texts):
    actual = dict(
        collect_sorted_rows(
            queries.document_licenses(spark, sample_tables), "doc_id", "has_license"
        )
    )
    assert actual == {
        doc_id: "icense" in text or "rights reserved" in text
        for doc_id, text in texts.items()
    }


def test_url_verdicts(spark, sample_tables):
    urls = read_column_by_id(sample_tables, "pages", "page_id", "url")
    actual = queries.url_verdicts(spark, sample_tables).sort("page_id").collect()
    assert [row.page_id for row in actual] == list(urls)
    for row in actual:
        assert f"://{row.host}{row.path}".lower() in urls[row.page_id].lower()
        matching_rules = [
            (rule.name, rule.verdict)
            for rule in queries.URL_LIST
            if f".{rule.name}" in urls[row.page_id]
        ]
        mined_fallback = None, "block" if row.mined_rule else "allow"
        assert (row.rule, row.verdict) == max(
            matching_rules, key=lambda rule: len(rule[0]), default=mined_fallback
        )


def test_token_round_trip(spark, sample_tables, texts):
    _, reference_encoder = build_encoders(
        read_ranks(default_path(queries.ENCODING_VOCABULARY))
    )
    encoded = {
        doc_id: reference_encoder.encode_ordinary(text)
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(texts[doc_id]))
        for doc_id, ids in encoded.items()
    ]
    assert (
        collect_sorted_rows(queries.token_round_trip(spark, sample_tables)) == expected
    )


def test_quality_verdicts_match_labels(spark, sample_tables, texts):
    labels = read_column_by_id(sample_tables, "labels", "doc_id", "quality")
    actual = queries.quality_verdicts(spark, sample_tables).collect()
    assert {row.doc_id: row[1:6] for row in actual} == {
        doc_id: tuple(compute_metrics_brute_force(text).values())
        for doc_id, text in texts.items()
    }
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in actual
    )
    assert not any(row.base_failed and row.kept for row in actual)
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in actual
        if row.doc_id in labels and row.n_words >= 20
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_language_prediction_accuracy_on_held_out_documents(spark, sample_tables):
    languages = read_column_by_id(sample_tables, "documents", "doc_id", "lang")
    held_out = (
        queries.predicted_languages(spark, sample_tables).where("held_out").collect()
    )
    assert (
        sum(row.lang_pred == languages[row.doc_id] for row in held_out)
        >= 0.98 * len(held_out)
        > 0
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    original = generate_text(rng, 600)
    footer = generate_text(rng, 60)
    benchmark_item = generate_text(rng, 30)
    unique_text = generate_text(rng, 40)
    rows = [
        (None, generate_text(rng, 30)),
        (1, f"{original}\n{footer}"),
        (1, f"{original}\n{footer}"),
        (2, f"{unique_text}\n{footer}"),
    ]
    rows += [
        (3, None),
        (4, "too short"),
        (5, original),
        (6, replace_random_words(rng, original, 2)),
        (7, f"{generate_text(rng, 50)} {benchmark_item}"),
    ]
    docs_df = with_conflicting_columns(
        frame(
            spark,
            "doc_id bigint, text string, n_chars bigint",
            [(*row, len(row[1] or "")) for row in rows],
        )
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, "item_id bigint, text string", [(1, benchmark_item)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    doc_ids_by_stage, stage_df = [], docs_df
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = frames.checkpoint_and_clean_shuffle(
            stage(spark, stage_df, str(tmp_path))
        )
        assert stage_df.dtypes == docs_df.dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(stage_df, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [None, 1, 1, 2, 5, 6, 7],
        [None, 1, 1, 2, 6, 7],
        [None, 1, 2, 7],
        [None, 1, 2],
    ]
    assert collect_sorted_rows(stage_df.where("doc_id = 2"), "text", "n_chars") == [
        (unique_text, len(unique_text))
    ]
    with new_scratch_tables(spark) as remaining_tables:
        encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert len(remaining_tables) == 1 and queries.read_table(
        spark, str(tmp_path), "documents"
    ).count() == len(rows)
    assert collect_sorted_rows(encoded_df, "doc_id", "round_trip_ok") == [
        (None, True),
        (1, True),
        (2, True),
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_preserve_edge_case_rows(spark, sample_tables, stage):
    rows = [
        (None, None, None),
        (1, None, 7),
        (2, "", 0),
        (3, "", None),
        (4, generate_text(random.Random(2), 100_000), None),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, "doc_id bigint, text string, n_chars bigint", rows)
    )
    assert collect_sorted_rows(stage(spark, docs_df, sample_tables), "doc_id") == [
        row[:1] for row in rows
    ]
