import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows
from vasculum.llm import decontamination
from vasculum.llm.decontamination import LeakSearchConfig, drop_contaminated, with_leaks
from vasculum.llm.simhash import HammingIndex, iter_window_fingerprints


def benchmark(spark, rows):
    return frame(spark, "item_id bigint, text string", rows)


def find_leaks(docs, benchmark_df, config=LeakSearchConfig()):
    rows = (
        with_leaks(docs, benchmark_df, config)
        .selectExpr("doc_id", "inline(leaks)")
        .collect()
    )
    return {(row.doc_id, row.item_id): row.similarity for row in rows}


def find_leaks_brute_force(texts, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\W_]+", text.lower()))

    def count_shingles(words):
        return Counter(words[start : start + 5] for start in range(len(words) - 4))

    items_per_shingle = Counter(
        shingle
        for words in set(map(tokenize, items))
        for shingle in count_shingles(words)
    )
    similarities = {}
    for item_id, item_words in enumerate(map(tokenize, items)):
        item_shingles = count_shingles(item_words)
        for doc_id, words in enumerate(map(tokenize, texts)):
            if item_shingles & count_shingles(words):
                overlaps = (
                    item_shingles
                    & count_shingles(words[start : start + len(item_words)])
                    for start in range(len(words))
                )
                total_weight, *overlap_weights = (
                    sum(n / items_per_shingle[shingle] for shingle, n in counts.items())
                    for counts in (item_shingles, *overlaps)
                )
                similarities[doc_id, item_id] = round(
                    max(overlap_weights) / total_weight, 9
                )
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.75
    }


@pytest.mark.parametrize("sizes", [[1, 14, 255], [3, 300]])
def test_sliding_window_fingerprints_match_bitwise_majority(sizes):
    word_hashes = np.random.default_rng(1).integers(0, 2**64, 17_000, np.uint64)
    word_hashes[5_000:6_000] = 2**64 - 1
    bits = np.unpackbits(word_hashes.view(np.uint8)).reshape(-1, 64)
    for size in sizes:
        actual = np.concatenate(
            [
                batch
                for window_size, _, batch in iter_window_fingerprints(
                    word_hashes, sizes
                )
                if window_size == size
            ]
        )
        bit_counts = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(
            axis=2
        )
        assert np.array_equal(
            actual, np.packbits(2 * bit_counts > size).view(np.uint64)
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    noise = np.packbits(rng.random((4_000, 64)) < rng.random((4_000, 1)) / 4).view(
        np.uint64
    )
    queries = rng.choice(fingerprints, 4_000) ^ noise
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert {
        pair
        for batch in HammingIndex(fingerprints, radius).search(queries)
        for pair in zip(*batch)
    } == set(zip(*expected))


def test_skewed_bucket_is_fully_searched_in_batches():
    fingerprints = np.full(2_000, 7, np.uint64)
    matched = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for query_indices, entry_indices in HammingIndex(fingerprints, 0).search(
        fingerprints
    ):
        assert len(query_indices) < matched.size / 10
        matched[query_indices, entry_indices] = True
    assert matched.all()


def test_distinguishes_templated_items_regardless_of_candidate_batch_size(
    spark, monkeypatch
):
    rng = random.Random(3)
    template = generate_text(rng, 60)
    items = [f"{template} {generate_text(rng, 5)}" for _ in range(60)]
    texts = [
        f"{template} " * 5,
        " ".join(items[:9]),
        f"{generate_text(rng, 30)} {replace_random_words(rng, items[20], 1)}",
    ]
    docs = documents(spark, enumerate(texts))
    benchmark_df = benchmark(spark, enumerate(items))
    expected = pytest.approx(find_leaks_brute_force(texts, items))
    assert find_leaks(docs, benchmark_df) == expected
    monkeypatch.setattr(decontamination, "_CANDIDATES_AT_ONCE", 50)
    assert find_leaks(docs, benchmark_df) == expected


def test_leaks_match_brute_force_regardless_of_benchmark_block_size(spark):
    rng = random.Random(1)
    template = generate_text(rng, 12)
    items = [generate_text(rng, rng.randint(14, 90)) for _ in range(30)] + [
        f"{template} {generate_text(rng, 15)}" for _ in range(8)
    ]
    passages = items + [
        replace_random_words(rng, item, num_edits)
        for item in items
        for num_edits in (1, 1, 2, 3)
    ]
    passages += [item[: len(item) * 9 // 10] for item in items] + [template] * 3
    texts = [
        f"{generate_text(rng, rng.randint(0, 40))} {passage} {generate_text(rng, rng.randint(0, 40))}"
        for passage in passages
    ]
    docs = documents(spark, enumerate(texts))
    expected = find_leaks_brute_force(texts, items)

    actual = find_leaks(docs, benchmark(spark, enumerate(items)))
    assert actual == pytest.approx({pair: expected.get(pair) for pair in actual})
    assert all(actual[item_id, item_id] == 1 for item_id in range(len(items)))
    assert len(actual) - len(items) >= 0.9 * (len(expected) - len(items))
    assert (
        find_leaks(
            docs, benchmark(spark, enumerate(items)), LeakSearchConfig(block_words=700)
        )
        == actual
    )


@pytest.mark.parametrize("search", [LeakSearchConfig(), LeakSearchConfig(radius=0)])
def test_finds_all_leaks_near_similarity_threshold(spark, search):
    rng = random.Random(4)
    items = [generate_text(rng, size) for size in (16, 20, 24, 31, 32, 40, 48, 59)] + [
        f"{generate_text(rng, 6)} " * 4
    ]
    # Build synthetic truncated and corrupted copies of each item.
    passages = [replace_random_words(rng, item, 2) for item in items]
    for item_words in map(str.split, items):
        max_removed = (len(item_words) - 4) // 4
        for num_removed in (max_removed, max_removed + 1):
            passages += [
                " ".join(item_words[num_removed:]),
                " ".join(item_words[:-num_removed]),
            ]
            passages += [
                " ".join(
                    [
                        *item_words[:6],
                        *["other"] * (num_removed - 4),
                        *item_words[2 + num_removed :],
                    ]
                )
            ]
    texts = passages + [
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}"
        for passage in passages
    ]
    expected = find_leaks_brute_force(texts, items)
    assert min(expected.values()) == 0.75 and len(expected) < len(texts)
    actual = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items)), search
    )
    assert actual == pytest.approx(expected)


def test_decontamination_handles_edge_case_rows(spark):
    rng = random.Random(2)
    question = "What is the capital of the country that lies north of Ärland"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, "?!"),
        (None, "purple elephant"),
        (4, generate_text(rng, 700)),
    ]
    rows = [
        (1, f"Quiz: “{question.upper().replace(' OF ', ',\n of—')}?”"),
        (2, None),
        (2, None),
        (3, ""),
        (4, "elephant, purple"),
        (None, "A purple elephant."),
        (5, f"{generate_text(rng, 100_000)} {items[-1][1]} {question} {question}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    items = with_conflicting_columns(benchmark(spark, items))
    assert collect_sorted_rows(
        with_leaks(docs, items).selectExpr("doc_id", "inline(leaks)")
    ) == [
        (None, None, 1, 2, 1.0),
        (1, 1, 1, 12, 1.0),
        (5, 1, 100_700, 12, 1.0),
        (5, 4, 100_000, 700, 1.0),
    ]
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == rows[1:5]
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(rows)
