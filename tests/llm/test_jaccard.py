import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    WORD_PATTERN,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from vasculum.llm import jaccard
from vasculum.llm.count_tree import CountTree
from vasculum.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from vasculum.llm.shingles import build_shingle_sets


def shingles(text, width=5):
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs_brute_force(sets, threshold_pct):
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    }


def cluster_brute_force(texts, similarity):
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words)
        for doc_id, text in enumerate(texts)
    }
    labels = list(shingle_sets)
    for a, b in find_similar_pairs_brute_force(shingle_sets, similarity.percent):
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    ]


@pytest.fixture(scope="module")
def texts():
    """Return near-threshold clusters, a transitive chain, boilerplate-heavy texts, exact duplicates and short texts."""
    rng = random.Random(1)
    corpus = [
        None,
        "",
        " \n\t",
        "one",
        "ONE",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "a b c d e f",
        "a\xa0b c d",
        "x " * 50,
    ]
    for num_words, num_variants in ((40, 8), (120, 90), (600, 12)):
        base_text = generate_text(rng, num_words)
        corpus += [
            replace_random_words(rng, base_text, rng.randint(0, num_words // 25 + 1))
            for _ in range(num_variants)
        ]
    chain_words = generate_text(rng, 400).split()
    boilerplate = generate_text(rng, 60)
    corpus += [" ".join(chain_words[start : start + 74]) for start in range(0, 300, 10)]
    corpus += [
        f"{generate_text(rng, rng.randint(0, 14))} {boilerplate} {generate_text(rng, rng.randint(0, 14))}"
        for _ in range(60)
    ]
    corpus += [generate_text(rng, rng.randint(1, 200)) for _ in range(40)] + [
        generate_text(rng, 30)
    ] * 70
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(shard_weight=4_000),
        SimilarityConfig(2, 50, 9_000),
    ],
)
def test_clusters_match_brute_force(spark, texts, similarity, many_partitions):
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), similarity
    )
    assert collect_sorted_rows(clusters_df) == cluster_brute_force(texts, similarity)


def test_similar_pairs_include_all_edges_between_distinct_sets(spark, texts):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in enumerate(texts) if shingles(text)
    }
    min_id_by_set = {
        shingle_set: doc_id for doc_id, shingle_set in reversed(shingle_sets.items())
    }
    expected = find_similar_pairs_brute_force(
        {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()}, 75
    )
    expected |= {
        (min_id_by_set[shingle_set], doc_id): 1.0
        for doc_id, shingle_set in shingle_sets.items()
        if min_id_by_set[shingle_set] != doc_id
    }
    pairs_df = find_similar_pairs(
        documents(spark, enumerate(texts)), SimilarityConfig(shard_weight=9_000)
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, score) for pair, score in expected.items()
    )


@pytest.fixture
def tile_passes(monkeypatch):
    """Record the input row count and output edge count of each ``_tile_links`` call."""
    counts = []
    original_tile_links = jaccard._tile_links

    def tile_links_spy(tiles_df, *args, **kwargs):
        edges_df = original_tile_links(tiles_df, *args, **kwargs)
        counts.append((tiles_df.count(), edges_df.count()))
        return edges_df

    monkeypatch.setattr(jaccard, "_tile_links", tile_links_spy)
    return counts


def test_large_cluster_is_connected_without_enumerating_all_pairs(spark, tile_passes):
    rng = random.Random(2)
    base_text = generate_text(rng, 200)
    near_duplicates = [base_text] + [
        f"{replace_random_words(rng, base_text, 2)} {i}" for i in range(1_500)
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(near_duplicates)),
        SimilarityConfig(shard_weight=50_000),
    )
    assert set(collect_sorted_rows(clusters_df, "component_id")) == {(0,)}
    assert sum(map(sum, tile_passes)) < 15 * len(near_duplicates)


def test_finds_cross_shard_edges_within_a_cell(spark, tile_passes):
    rng = random.Random(5)
    similarity = SimilarityConfig(1, 75, 3_000)
    texts = [" ".join(rng.sample("abcdefghijklmnop", 7)) for _ in range(150)]
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), similarity
    )
    assert collect_sorted_rows(clusters_df) == cluster_brute_force(texts, similarity)
    assert tile_passes[1][1] > 0


def test_deduplication_handles_edge_case_rows(spark):
    rng = random.Random(3)
    text_a = generate_text(rng, 50)
    text_b = generate_text(rng, 50)
    long_text = generate_text(rng, 150_000)
    rows = [
        (1, text_a),
        (1, text_a),
        (None, text_a),
        (2, text_b),
        (3, text_b),
        (3, text_a),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    rows += [
        (-(2**63), long_text),
        (2**63 - 1, replace_random_words(rng, long_text, 500)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert collect_sorted_rows(
        cluster_near_duplicates(docs), "doc_id", "component_id"
    ) == [
        (None, None),
        (-(2**63), -(2**63)),
        *[(1, 1), (1, 1), (2, 1), (3, 1), (3, 1), (4, 4), (5, 5), (6, 6)],
        (2**63 - 1, -(2**63)),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (None,),
        (-(2**63),),
        (1,),
        (4,),
        (5,),
        (6,),
    ]


def test_removes_duplicate_rows_and_preserves_schema(spark):
    rows = [
        (None, "a"),
        (None, "a"),
        (None, "b"),
        (1, "c"),
        (1, "c"),
        (1, "d"),
        (2, "D"),
        (2, "D"),
        (3, "e"),
    ]
    docs = documents(spark, rows).selectExpr(
        "text", "map('key', text) AS details", "int(doc_id) AS doc_id"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "a"),
        (None, "b"),
        (1, "c"),
        (1, "d"),
        (3, "e"),
    ]


@given(
    st.lists(st.none() | st.text("ab AB\t\n\x0b\x1c\xa0É\0", max_size=40), min_size=1),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    hashes, offsets = build_shingle_sets(pa.array(texts, pa.string()), width)
    actual = [set(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]
    expected = [shingles(text, width) for text in texts]
    assert list(np.diff(offsets)) == [len(shingle_set) for shingle_set in expected]
    assert [len(a & b) for a, b in combinations(actual, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


def test_count_tree_keeps_similar_sets_and_prunes_unrelated_sets():
    rng = np.random.default_rng(4)
    base_sets = rng.integers(-(2**63), 2**63, (40, 100))
    sets = [
        rng.choice(base_sets[set_id % 40], rng.integers(80, 101), replace=False)
        for set_id in range(600)
    ]
    tree = CountTree(sets, np.array([len(hashes) for hashes in sets]))
    similar_pairs = find_similar_pairs_brute_force(
        {set_id: set(hashes) for set_id, hashes in enumerate(sets)}, 75
    )
    for set_id in range(0, 600, 7):
        candidates = set(tree.candidates(set_id, 75, np.arange(600) > set_id))
        assert (
            {b for a, b in similar_pairs if a == set_id}
            <= candidates
            <= set(range(set_id + 40, 600, 40))
        )
