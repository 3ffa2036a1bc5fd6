import random
from itertools import pairwise
from os.path import commonprefix

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows
from vasculum.llm.line_dedup import delete_repeated_lines
from vasculum.llm.queries import deduplicated_lines
from vasculum.llm.suffix_array import suffix_array


def deduplicate_brute_force(texts, min_chars):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if run in seen and sum(len(line) + 1 for line in run) >= min_chars:
                    removed.update(range(start, end))
                seen.add(run)
        results.append(
            (
                doc_id,
                "\n".join(
                    line for index, line in enumerate(lines) if index not in removed
                ),
            )
        )
    return results


def test_suffix_array_is_sorted_with_exact_lcp_values(spark, many_partitions):
    rng = random.Random(1)
    sequences = [rng.choices([-5, 0, 7], k=rng.randint(1, 30)) for _ in range(25)]
    sequences += [
        [7] * 37,
        [7] * 16,
        [0, 7] * 11,
        sequences[0],
        sequences[1][3:],
        list(range(100, 180)),
        [],
    ]
    result_df = suffix_array(
        spark.createDataFrame(
            enumerate(sequences), "sequence bigint, symbols array<bigint>"
        )
    )
    ranks, sequence_ids, offsets, lcp_values = zip(
        *collect_sorted_rows(result_df, "rank", "sequence", "offset", "lcp")
    )

    suffixes = [
        sequences[sequence_id][offset:]
        for sequence_id, offset in zip(sequence_ids, offsets)
    ]
    assert ranks == tuple(range(sum(map(len, sequences))))
    assert suffixes == sorted(
        sequence[offset:] for sequence in sequences for offset in range(len(sequence))
    )
    assert lcp_values == (0, *(len(commonprefix(pair)) for pair in pairwise(suffixes)))


@pytest.mark.parametrize("min_chars", [1, 14])
def test_deduplication_matches_brute_force(spark, min_chars, many_partitions):
    rng = random.Random(min_chars)
    common_lines = [
        "",
        "a",
        "b\r",
        "four",
        "ééééé",
        "eight ch",
        "a line that is long enough",
    ]
    texts = [
        "\n".join(
            generate_text(rng, 4) if rng.random() < 0.1 else rng.choice(common_lines)
            for _ in range(rng.randint(1, 14))
        )
        for _ in range(120)
    ]
    texts += texts[:10] + ["a\n" * 30]
    result_df = delete_repeated_lines(documents(spark, enumerate(texts)), min_chars)
    assert collect_sorted_rows(result_df, "doc_id", "text") == deduplicate_brute_force(
        texts, min_chars
    )


def test_deduplicates_short_lines_across_corpus_and_preserves_paragraph_breaks(
    spark, tmp_path
):
    texts = [
        "Home\none\n\ntwo\nShare",
        "three\nHome\nfour\n\nfive\n \nsix",
        "seven\n \neight\nShare\nseven",
    ]
    expected = list(
        enumerate([texts[0], "three\nfour\n\nfive\n \nsix", "seven\n \neight"])
    )
    docs_df = documents(spark, enumerate(texts))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_sorted_rows(deduplicated_lines(spark, str(tmp_path)), "doc_id", "text")
        == expected
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.deduplicate_lines(spark, docs_df, str(tmp_path)),
            "doc_id",
            "text",
        )
        == expected
    )


def test_deduplication_handles_edge_case_rows(spark):
    footer = "This footer is long enough to count on its own."
    long_text = "\n".join(f"line {number}" for number in range(30_000))
    rows = [
        (1, f"Yes.\nfirst\n{footer}\nBye."),
        (1, f"Yes.\nfirst\n{footer}\nBye."),
        (2, f"Yes.\nsecond\n{footer}\nBye.\nown\n{footer}"),
        (3, None),
        (4, ""),
        (5, f"{long_text}\n{footer}"),
        (None, footer),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = delete_repeated_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_runs"]
    assert result_df.select("doc_id", "text", "removed_runs").sort(
        "doc_id"
    ).collect() == [
        (None, "", [(0, 1)]),
        (*rows[0], []),
        (*rows[0], []),
        (2, "Yes.\nsecond\nown", [(2, 2), (5, 1)]),
        (3, None, []),
        (4, "", []),
        (5, long_text, [(30_000, 1)]),
    ]
