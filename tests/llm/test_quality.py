import random
import re
from collections import Counter
from itertools import pairwise

from pyspark.sql.functions import col, expr, lit

from tests.llm.corpus import (
    WORD_PATTERN,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from vasculum.llm.quality import (
    draw_sample,
    drop_low_quality,
    estimate_rules,
    first_rejecting_rule,
    text_metrics,
    with_quality_verdict,
)


def compute_metrics_brute_force(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "#\t",
        "\r\n",
        "😀\x0b",
        "\xa0 ",
        "<|>\x0c",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(4, 11)], k=rng.randint(0, 90)))
        for _ in range(400)
    ]
    texts += [
        None,
        "",
        " ",
        "a " * 8,
        "a " * 9,
        "x " * 100_000,
        generate_text(rng, 100_000),
        generate_text(rng, 50_000) * 2,
    ]
    expected = [
        (doc_id, *compute_metrics_brute_force(text).values())
        for doc_id, text in enumerate(texts)
    ]
    metrics_df = documents(spark, enumerate(texts)).withColumns(
        text_metrics(col("text"))
    )
    assert (
        collect_sorted_rows(
            metrics_df.select("doc_id", *compute_metrics_brute_force(""))
        )
        == expected
    )
    adjacent_repeat_counts = [
        sum(
            word == next_word
            for word, next_word in pairwise(WORD_PATTERN.findall(text or ""))
        )
        for text in texts
    ]
    assert collect_sorted_rows(metrics_df.select("doc_id", "n_echoes")) == list(
        enumerate(adjacent_repeat_counts)
    )


def test_each_standard_rule_rejects_matching_low_quality_text(spark):
    rng = random.Random(2)
    clean_text = generate_text(rng, 80)
    # Synthetic low-quality text, keyed by the rule it should trigger.
    bad_text_by_rule = {
        "too_few_words": generate_text(rng, 19),
        "repeated_passages": f"{clean_text} {clean_text[:200]}",
        "repeated_lines": "\n".join(
            f"{generate_text(rng, 9)}\nHome\nMenu" for _ in range(9)
        ),
        "stuttering": " ".join(
            word for word in clean_text.split()[:12] for _ in range(4)
        ),
        "many_symbols": clean_text.replace(" ", " | "),
        "mostly_capitals": clean_text.upper(),
        "few_letters": " ".join(map(str, range(1_000, 1_080))),
    }
    rows = [
        *enumerate(bad_text_by_rule.values()),
        (20, clean_text),
        (20, clean_text),
        (21, None),
        (22, ""),
        (None, generate_text(rng, 20)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "kept", lit("mine")
    )
    assert collect_sorted_rows(
        with_quality_verdict(docs_df), "doc_id", "rejected_by", "kept"
    ) == [
        (None, None, True),
        *(
            (doc_id, rule_name, False)
            for doc_id, rule_name in enumerate(bad_text_by_rule)
        ),
        *[(20, None, True)] * 2,
        *((doc_id, "too_few_words", False) for doc_id in (21, 22)),
    ]
    assert collect_sorted_rows(drop_low_quality(docs_df)) == collect_sorted_rows(
        docs_df.filter("doc_id IS NULL OR doc_id = 20")
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    slow_predicate = "size(array_distinct(transform(sequence(0, 5000), step -> xxhash64(step, id)))) > 0"
    rules = {
        "never": expr("id < 0"),
        "selective_but_slow": expr(f"{slow_predicate} AND id % 10 < 9"),
        "selective_and_cheap": expr("id % 2 = 0"),
    }
    estimates = estimate_rules(draw_sample(spark.range(100_000), 1_000), rules)
    assert [estimate.name for estimate in estimates] == [
        "selective_and_cheap",
        "selective_but_slow",
        "never",
    ]
    assert [round(estimate.rejection_rate, 1) for estimate in estimates] == [
        0.5,
        0.9,
        0.0,
    ]


def test_rule_evaluation_short_circuits_on_rejected_rows(spark):
    rules = {
        "fragile": expr("IF(id < 0, raise_error('evaluated'), NULL) = 1"),
        "guard": expr("id < 50"),
    }
    rejected_by = first_rejecting_rule(spark.range(100), rules)
    assert Counter(
        row[0] for row in spark.range(-50, 100).select(rejected_by).collect()
    ) == {"guard": 100, None: 50}
