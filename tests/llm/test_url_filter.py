import random
import re
from itertools import combinations

from tests.llm.corpus import with_conflicting_columns
from tests.support import frame, collect_sorted_rows
from vasculum.llm.queries import URL_LIST
from vasculum.llm.url_filter import MiningConfig, classify_urls, mine_block_rules


def labels(spark, rows):
    return with_conflicting_columns(frame(spark, "url string, blocked boolean", rows))


def tokens(url):
    components = zip(
        ("host", "path", "query"),
        re.match(r".*?://([^/?#]*)([^?#]*)([^#]*)", url).groups(),
    )
    return {
        f"{component}:{word}"
        for component, value in components
        for word in re.findall("[a-z]+", value)
    }


def generate_urls(rng, count):
    for _ in range(count):
        site = rng.choice(["news", "free", "casino", "shop"])
        section = rng.choice(["bets", "sport", "help", "bonus"])
        url = f"https://{site}.example.{rng.choice(['com', 'net'])}/{section}/{rng.getrandbits(40)}?ref=a"
        yield url, (site == "casino" or (site, section) == ("free", "bets")) != (
            rng.random() < 0.01
        )


def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark):
    rng = random.Random(1)
    train_rows = list(generate_urls(rng, 1_500))
    test_rows = list(generate_urls(rng, 500))
    transactions = [(tokens(url), blocked) for url, blocked in train_rows]
    candidate_rules = {}
    for rule in {
        itemset
        for items, _ in transactions
        for size in range(1, 7)
        for itemset in combinations(sorted(items), size)
    }:
        blocked_flags = [
            blocked for items, blocked in transactions if items.issuperset(rule)
        ]
        if sum(blocked_flags) >= 20 and sum(blocked_flags) / len(blocked_flags) >= 0.9:
            candidate_rules[rule] = sum(blocked_flags), sum(blocked_flags) / len(
                blocked_flags
            )
    expected = {
        rule: metrics
        for rule, metrics in candidate_rules.items()
        if not any(set(itemset) < set(rule) for itemset in candidate_rules)
    }

    rules_df = mine_block_rules(
        labels(spark, train_rows + train_rows[:99]),
        MiningConfig(min_count=20, min_confidence=0.9),
    )
    assert {
        tuple(sorted(rule.tokens)): (rule.support, rule.confidence)
        for rule in rules_df.collect()
    } == expected
    assert set(expected) == {("host:casino",), ("host:free", "path:bets")}
    classified_df = classify_urls(labels(spark, test_rows), rules_df)
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 0.97 * len(
        test_rows
    )


def test_many_shared_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(first + second for first in "abcdefgh" for second in "abcdefgh")
    rows = [
        (f"http://{site}.example/{path}/{page}", site == "spam")
        for site in ("spam", "fine")
        for page in range(30)
    ]
    assert collect_sorted_rows(mine_block_rules(labels(spark, rows))) == [
        (["host:spam"], 30, 1.0)
    ]


def test_mines_rules_from_weakly_predictive_tokens_in_long_urls(spark):
    rng = random.Random(2)
    rows = []
    for page in range(300):
        weak_tokens = [word for word in ("a", "m", "z") if rng.random() < 0.7]
        blocked = len(weak_tokens) == 3
        correlated_tokens = [
            f"{letter}x" for letter in "bcdefghnopqrst" if blocked or page % 4 == 0
        ]
        rows.append(
            (f"http://site/{'/'.join(weak_tokens + correlated_tokens)}/{page}", blocked)
        )
    # This token pair is below minimum support, even though each long URL is fed to FP-growth many times.
    rows += [
        (f"{url}?first&second", True) for url, _ in [row for row in rows if row[1]][:2]
    ]
    rows += [
        (f"http://other/{page}?{word}", page < 9)
        for word in ("first", "second")
        for page in range(30)
    ]

    support_by_rule = {
        frozenset(rule.tokens): rule.support
        for rule in mine_block_rules(labels(spark, rows)).collect()
    }
    assert support_by_rule == {
        frozenset({"path:a", "path:m", "path:z"}): sum(
            "/a/m/z/" in url for url, _ in rows
        )
    }


def test_mines_rules_of_any_length(spark):
    patterns = ["abcd", "cdefg"]
    rows = [
        (
            f"http://site/same/on/all/{'/'.join(segments)}/{page}",
            any(set(pattern) <= set(segments) for pattern in patterns),
        )
        for size in range(8)
        for segments in combinations("abcdefg", size)
        for page in range(2)
    ]
    rules_df = mine_block_rules(labels(spark, rows))
    assert sorted(
        (sorted(rule.tokens), rule.support, rule.confidence)
        for rule in rules_df.collect()
    ) == [
        ([f"path:{word}" for word in pattern], support, 1.0)
        for pattern, support in zip(patterns, (16, 8))
    ]
    test_df = labels(
        spark, [("http://new/a/b/c", None), ("http://new/g/f/e/d/c", None)]
    )
    assert [
        verdict
        for _, verdict in collect_sorted_rows(
            classify_urls(test_df, rules_df), "url", "verdict"
        )
    ] == ["allow", "block"]


def test_applies_url_list_rules_and_handles_edge_case_rows(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (
            "http://A.Example.ORG/es/x?q#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://com/de/", "com", "/de/", "com/de/", "block"),
        ("http://com/de/", "com", "/de/", "com/de/", "block"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        (
            "http://example.org/en/1\n2",
            "example.org",
            "/en/1\n2",
            "example.org/en/1",
            "block",
        ),
        ("http://spam.com/fr/", "spam.com", "/fr/", "com/fr/", "allow"),
        (
            "http://spam.net/" + "long/" * 50_000,
            "spam.net",
            "/" + "long/" * 50_000,
            None,
            "block",
        ),
        ("http://É.com?to=http://x.org/", "É.com", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        frame(spark, "url string, verdict bigint", [(case[0], 0) for case in cases])
    )
    train_rows = [(f"http://spam/{page}", True) for page in range(5)] + [
        (None, True),
        ("http://spam/", None),
    ]
    classified_df = classify_urls(
        pages_df, mine_block_rules(labels(spark, train_rows)), URL_LIST
    )
    assert classified_df.columns == [
        *pages_df.columns,
        "host",
        "path",
        "rule",
        "mined_rule",
        "confidence",
    ]
    assert (
        collect_sorted_rows(classified_df, "url", "host", "path", "rule", "verdict")
        == cases
    )


def test_mines_no_rules_without_blocked_urls(spark):
    assert mine_block_rules(labels(spark, [("http://a.example/", False)])).isEmpty()
