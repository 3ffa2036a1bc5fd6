import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows
from vasculum.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    with_decoded,
    with_round_trip,
    with_token_ids,
)
from vasculum.llm.merging import RankQueue
from vasculum.llm.queries import ENCODING_VOCABULARY
from vasculum.llm.vocabulary import default_path, read_ranks


def build_encoders(ranks):
    return Tokenizer(ranks), tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoders():
    return build_encoders(read_ranks(default_path(ENCODING_VOCABULARY)))


def assert_same_encoding(encoders, texts):
    tokenizer, reference_encoder = encoders
    token_ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [
        reference_encoder.encode_ordinary(text) for text in texts
    ]
    assert tokenizer.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text() | st.text(" \n\t\r\x1c\x85\xa0'aslt1."), min_size=1, max_size=5
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(encoders, texts):
    assert_same_encoding(encoders, texts)


def test_character_classification_matches_tiktoken(encoders):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    assert_same_encoding(
        encoders, [f"{character}'s \n\n{character}" for character in characters]
    )


def test_very_long_pre_tokens(encoders):
    letters = "".join(random.Random(1).choices("etaoinshr", k=50_000))
    assert_same_encoding(
        encoders,
        [
            letters,
            "a" * 30_001,
            "=" * 20_000,
            " " * 9_999 + "x",
            "ab" * 10_000,
            "0" * 7_777,
        ],
    )


@pytest.mark.parametrize("seed", range(10))
def test_encoding_matches_tiktoken_with_shuffled_merge_ranks(seed):
    rng = random.Random(seed)
    pieces = rng.sample(
        [
            bytes(letters)
            for length in range(2, 6)
            for letters in product(b"ab", repeat=length)
        ],
        40,
    )
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([byte]) for byte in range(256)] + pieces)
    }
    assert_same_encoding(
        build_encoders(ranks),
        ["".join(rng.choices("aaabb ", k=60)) for _ in range(60)] + ["a" * 99],
    )


def test_rank_queue_pops_buckets_in_rank_order():
    ranks = np.array([300_000, 0, 64, 63, 4_096, 64, 299_999, 262_144])
    queue, popped = RankQueue(300_000), []
    queue.push(ranks, np.arange(len(ranks)))
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, sorted(positions)))
    assert popped == [
        (0, [1]),
        (63, [3]),
        (64, [2, 5]),
        (4_096, [4]),
        (262_144, [7]),
        (299_999, [6]),
    ]


def test_round_trip_handles_edge_case_rows(spark, encoders):
    tokenizer, reference_encoder = encoders
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "<|endoftext|>"),
        (3, "<|endoftext|>"),
    ]
    rows.append((4, generate_text(random.Random(2), 700_000)))
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "0 AS token_ids"
    )
    expected = [
        (doc_id, reference_encoder.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    for result_df in (
        with_round_trip(docs, tokenizer),
        with_decoded(with_token_ids(docs, tokenizer), tokenizer),
    ):
        assert result_df.columns == [*docs.columns, "decoded"]
        assert (
            collect_sorted_rows(result_df, "doc_id", "token_ids", "decoded") == expected
        )


def test_unknown_ids_decode_to_null(spark, encoders):
    id_lists = [None, [], [64, 65], [64, None], [-1], [50_256], [2**31 - 1], [127]]
    df = spark.createDataFrame(enumerate(id_lists), "place int, token_ids array<int>")
    decoded = [
        value
        for _, value in collect_sorted_rows(
            with_decoded(df, encoders[0]), "place", "decoded"
        )
    ]
    assert decoded == [b"", b"", b"ab", None, None, None, None, b"\xc3"]
