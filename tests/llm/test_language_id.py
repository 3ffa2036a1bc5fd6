import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import frame, new_scratch_tables, collect_sorted_rows
from vasculum.llm.language_id import (
    MAX_LANGUAGES,
    _sample_per_language,
    fit_language_model,
    with_language,
)
from vasculum.llm.lattice import Lattice, PieceTrie
from vasculum.llm.queries import LANGUAGE_VOCABULARY
from vasculum.llm.vocabulary import default_path, read_ranks

# Synthetic languages: two share an alphabet and the third uses a different script.
_SYLLABLES = {
    "aa": ["th", "er", "in", "on"],
    "bb": ["ht", "re", "ni", "no"],
    "cc": ["жи", "ро", "на"],
}


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            yield from (
                [pieces[word[:end]], *rest]
                for rest in enumerate_segmentations(word[end:], pieces)
            )


def test_lattice_sums_over_all_segmentations():
    rng = random.Random(1)
    pieces = {
        piece: piece_id
        for piece_id, piece in enumerate(
            [b"a", b"b", b"ab", b"ba", b"aa", b"abab", b"bbb"]
        )
    }
    words = [bytes(rng.choices(b"ab", k=rng.randint(1, 10))) for _ in range(40)]
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(pieces)), 2).T
    likelihoods, reference_counts = [], Counter()
    for frequency, word in enumerate(words):
        segmentations = [
            (piece_ids, probabilities[piece_ids].prod(axis=0))
            for piece_ids in enumerate_segmentations(word, pieces)
        ]
        likelihoods.append(sum(probability for _, probability in segmentations))
        for piece_ids, probability in segmentations:
            for piece_id in piece_ids:
                reference_counts[piece_id] += (
                    frequency * probability[0] / likelihoods[-1][0]
                )

    lattice = Lattice(PieceTrie(pieces), pa.array(words))
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    lattice_counts = lattice.expected_counts(
        np.log(probabilities[:, 0]), np.arange(len(words))
    )
    assert lattice_counts == pytest.approx(
        [reference_counts[piece_id] for piece_id in range(len(pieces))]
    )


@pytest.fixture(scope="module")
def pieces():
    return read_ranks(default_path(LANGUAGE_VOCABULARY))


@pytest.fixture(scope="module")
def model(spark, pieces):
    rng = random.Random(2)
    rows = [
        (lang, generate_text(rng, 30, _SYLLABLES[lang]))
        for lang in ["aa"] * 300 + ["bb"] * 30 + ["cc"] * 5
    ]
    rows += [rows[0]] * 50 + [
        (None, "no label"),
        ("aa", None),
        ("dd", ""),
        ("dd", "123"),
    ]
    train_df = with_conflicting_columns(frame(spark, "lang string, text string", rows))
    return fit_language_model(train_df, pieces, docs_per_language=40)


def test_predicts_language_of_unseen_texts(spark, model):
    rng = random.Random(3)
    expected = list(enumerate(rng.choices(list(_SYLLABLES), k=300)))
    docs = documents(
        spark,
        [
            (doc_id, generate_text(rng, 4, _SYLLABLES[lang]).upper())
            for doc_id, lang in expected
        ],
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert np.exp(model.log_probabilities).sum(axis=0) == pytest.approx([1, 1, 1])
    assert (
        collect_sorted_rows(with_language(docs, model), "doc_id", "lang_pred")
        == expected
    )


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    rng = random.Random(4)
    mixed_language_text = f"{generate_text(rng, 50_000, _SYLLABLES['aa'])} {generate_text(rng, 150_000, _SYLLABLES['bb'])}"
    rows = [
        (None, "жиро"),
        (1, None),
        (2, ""),
        (3, "12 - 34 ́"),
        (4, mixed_language_text),
        (5, "ther" * 5_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[-1], (6, "漢字")])
    ).selectExpr("*", "'mine' AS score")
    *predictions, unseen_script_row = collect_sorted_rows(
        with_language(docs, model), "doc_id", "lang_pred", "score"
    )
    assert [(lang, round(score, 3)) for _, lang, score in predictions] == [
        ("cc", 1),
        *[("und", 0)] * 3,
        ("bb", 1),
        *[("aa", 1)] * 2,
    ]
    assert (
        unseen_script_row[1] in model.languages and 1 / 3 <= unseen_script_row[2] <= 1
    )


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark, pieces):
    train_df = frame(
        spark, "lang string, text string", [("yy", "same words"), ("xx", "same words")]
    )
    docs = documents(spark, [(1, "words")])
    [(lang, score)] = collect_sorted_rows(
        with_language(docs, fit_language_model(train_df, pieces)), "lang_pred", "score"
    )
    assert lang == "xx" and math.isclose(score, 0.5)
    empty_model = fit_language_model(train_df.limit(0), pieces)
    assert collect_sorted_rows(
        with_language(docs, empty_model), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_sampling_caps_each_language_and_keeps_all_rare_language_rows(spark):
    train_df = spark.range(60_000).selectExpr(
        "IF(id < 7, 'rare', 'common') AS lang", "'text ' || id % 20000 AS text"
    )
    assert collect_sorted_rows(
        _sample_per_language(train_df, 100).groupBy("lang").count()
    ) == [("common", 100), ("rare", 7)]


def test_rejects_too_many_labels_before_broadcast(spark, pieces):
    train_df = spark.range(MAX_LANGUAGES + 1).selectExpr(
        "string(id) AS lang", "'words' AS text"
    )
    with new_scratch_tables(spark) as leftover_tables, pytest.raises(
        ValueError, match="different labels"
    ):
        fit_language_model(train_df, pieces)
    assert not leftover_tables
