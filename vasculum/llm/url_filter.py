"""Classify URLs using a curated allow/block list and association rules mined from labelled URLs.

FP-growth finds the token itemsets that are frequent among blocked URLs. An itemset becomes a rule if enough
labelled URLs contain it (support), nearly all of them are blocked (confidence), and no proper subset of it is
already a rule. Frequent itemsets with low confidence are extended one token at a time until none remain, so a rule
may have any length. Rules are matched through an inverted index keyed on each rule's rarest token.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from vasculum.functions.evaluation import prevent_inlining
from vasculum.llm.frames import checkpoint_and_clean_shuffle, make_temp_column_name
from vasculum.scaling.joins import join_hot
from vasculum.sources.scratch import self_cleaning

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_PART_TOKENS = 3
# Itemset size at which mining switches from FP-growth to level-wise extension. Does not affect the results.
_SEED_TOKENS = 3


@dataclass(frozen=True)
class ListedRule:
    """An allow or block rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule may have any number of tokens. It must match at least a ``min_support`` fraction of the blocked URLs and
    at least ``min_count`` of them, and at least a ``min_confidence`` fraction of the labelled URLs that it matches
    must be blocked. Mining is exhaustive over all tokens of all labelled URLs.
    """

    min_support: float = 0.01
    min_count: int = 5
    min_confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 <= self.min_support <= 1 and 0 <= self.min_confidence <= 1):
            raise ValueError(f"out of range: {self}")


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty without ``://``."""
    return translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the sorted, distinct word tokens of the host, path and query, such as ``host:casino``.

    Digits are mostly ids, so they are treated as separators.
    """

    def tokenize(component: str, group: int) -> Column:
        words = regexp_extract_all(lower(_url_part(url, group)), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return sort_array(
        array_distinct(
            concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
        )
    )


def with_listed_verdict(
    pages: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    """Add or replace ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching listed rule.

    ``rule`` and ``verdict`` are null if no rule matches. Ties go to the first rule in the list.
    """
    host, path = col("host"), col("path")
    rule_matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            array(lit(rule.name), lit(rule.verdict)),
        )
        for rule in sorted(listed_rules, key=lambda rule: -len(rule.name))
    )
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    parsed = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


@self_cleaning
def mine_block_rules(
    labels: DataFrame, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine block rules from rows of ``url`` and boolean ``blocked``.

    Returns each rule's ``tokens`` (rarest first), ``support`` (a count of blocked URLs) and ``confidence``.
    Duplicate rows count once, a URL with both labels counts for each, and rows with a null are ignored. The result
    is empty if there are no blocked URLs.
    """
    distinct_labels = labels.select("url", "blocked").dropna().distinct()
    labelled = checkpoint_and_clean_shuffle(
        distinct_labels.select(url_tokens(col("url")).alias("held"), "blocked")
    )
    baskets = checkpoint_and_clean_shuffle(
        labelled.groupBy("held").agg(
            count_if("blocked").alias("blocked"), count("*").alias("urls")
        )
    )
    min_support_count = max(
        mining.min_count,
        mining.min_support * baskets.selectExpr("coalesce(sum(blocked), 0)").first()[0],
    )

    seeds = _score_itemsets(
        baskets,
        checkpoint_and_clean_shuffle(
            _mine_frequent_itemsets(labelled, baskets, min_support_count, mining)
        ),
        min_support_count,
    )
    scored_itemsets = seeds
    for longer_itemsets in _mine_longer_itemsets(
        baskets, seeds, min_support_count, mining
    ):
        scored_itemsets = scored_itemsets.unionByName(longer_itemsets)
    rules = checkpoint_and_clean_shuffle(
        scored_itemsets.filter(col("confidence") >= mining.min_confidence).drop(
            "allowed"
        )
    )
    redundant = _match_rules(rules.selectExpr("tokens AS held"), rules).filter(
        "size(tokens) < size(held)"
    )
    return checkpoint_and_clean_shuffle(
        rules.join(redundant.selectExpr("held AS tokens"), "tokens", "left_anti")
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, listed_rules: Sequence[ListedRule] = ()
) -> DataFrame:
    """Classify each ``url`` by its matching listed rule, otherwise ``block`` if a mined rule matches, else ``allow``.

    Adds or replaces the columns of ``with_listed_verdict``, plus the ``mined_rule`` and ``confidence`` of the
    matching mined rule with the highest confidence. Rows are classified independently. A null or malformed URL has
    an empty host and path, matches no mined rule and is allowed.
    """
    best_rule = F.max(
        struct(
            "confidence",
            "support",
            array_join(sort_array("tokens"), " ").alias("mined_rule"),
        )
    )
    token_sets = pages.select(url_tokens(col("url")).alias("held")).distinct()
    tokens_col = make_temp_column_name("held")
    match_col = make_temp_column_name("found")
    best_matches = (
        _match_rules(token_sets, rules)
        .groupBy("held")
        .agg(best_rule)
        .toDF(tokens_col, match_col)
    )

    tokenized = with_listed_verdict(pages, listed_rules).withColumn(
        tokens_col, prevent_inlining(url_tokens(col("url")))
    )
    mined_verdict = when(col(match_col).isNull(), "allow").otherwise("block")
    return (
        join_hot(tokenized, best_matches, tokens_col, "left")
        .withColumns(
            {name: col(match_col)[name] for name in ("mined_rule", "confidence")}
        )
        .withColumn("verdict", coalesce("verdict", mined_verdict))
        .drop(tokens_col, match_col)
    )


def _url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _mine_frequent_itemsets(
    labelled: DataFrame,
    baskets: DataFrame,
    min_support_count: float,
    mining: MiningConfig,
) -> DataFrame:
    """Return candidate itemsets (``tokens``, rarest first) that include every rule of up to ``_SEED_TOKENS`` tokens.

    A token that is a rule by itself would make any longer rule redundant, so it gets its own transactions.
    """
    basket_tokens = baskets.selectExpr(
        "held", "blocked", "urls", "explode(held) AS token"
    )
    frequent_tokens = checkpoint_and_clean_shuffle(
        basket_tokens.groupBy("token")
        .agg(F.sum("blocked").alias("blocks"), F.sum("urls").alias("holders"))
        .filter(col("blocks") >= min_support_count)
    )
    singleton_rule = when(
        expr("blocks / holders") >= mining.min_confidence, col("token")
    )
    blocked_tokens = join_hot(
        basket_tokens.filter("blocked > 0"), frequent_tokens, "token"
    )
    token_groups = blocked_tokens.groupBy("held", singleton_rule.alias("alone")).agg(
        expr("sort_array(collect_list(token)) AS tokens")
    )
    transactions = checkpoint_and_clean_shuffle(
        _build_short_transactions(
            join_hot(labelled.filter("blocked"), token_groups, "held")
        )
    )
    fp_growth = FPGrowth(
        minSupport=min(
            1.0, max(min_support_count - 0.5, 0.0) / max(transactions.count(), 1)
        )
    )
    itemsets = fp_growth.fit(transactions).freqItemsets.filter(
        size("items") <= _SEED_TOKENS
    )
    return (
        join_hot(
            itemsets.selectExpr("items", "explode(items) AS token"),
            frequent_tokens,
            "token",
        )
        .groupBy("items")
        .agg(expr("sort_array(collect_list(struct(holders, token))).token AS tokens"))
        .select("tokens")
    )


def _score_itemsets(
    baskets: DataFrame, itemsets: DataFrame, min_support_count: float
) -> DataFrame:
    """Return the ``support``, ``confidence`` and ``allowed`` URL count of itemsets that meet ``min_support_count``."""
    return checkpoint_and_clean_shuffle(
        _match_rules(baskets, itemsets.select("tokens"))
        .groupBy("tokens")
        .agg(F.sum("blocked").alias("support"), F.sum("urls").alias("urls"))
        .filter(col("support") >= min_support_count)
        .selectExpr(
            "tokens",
            "support",
            "support / urls AS confidence",
            "urls - support AS allowed",
        )
    )


def _mine_longer_itemsets(
    baskets: DataFrame, seeds: DataFrame, min_support_count: float, mining: MiningConfig
) -> Iterator[DataFrame]:
    """Yield scored itemsets, one size at a time, that include every rule longer than the ``seeds``.

    Every proper subset of a rule is frequent but below the confidence threshold. Each token of a rule also excludes
    an allowed URL that its other tokens match, or confidence would be at least as high without that token. This
    pruning prevents a combinatorial explosion on tokens that always co-occur in a URL template.
    """
    is_low_confidence = col("confidence") < mining.min_confidence
    extendable = seeds.filter(is_low_confidence)
    frontier = seeds.filter(size("tokens") == _SEED_TOKENS)
    while not frontier.filter(is_low_confidence).isEmpty():
        extendable = checkpoint_and_clean_shuffle(
            _prune_by_subsets(frontier.filter(is_low_confidence), extendable).filter(
                "allowed < allowed_by_parts"
            )
        )
        if extendable.isEmpty():
            return
        heads = extendable.selectExpr(
            "tokens[0] AS head", "slice(tokens, 2, size(tokens)) AS shared"
        )
        tails = extendable.selectExpr(
            "tokens", "slice(tokens, 1, size(tokens) - 1) AS shared"
        )
        candidates = join_hot(heads, tails, "shared").selectExpr(
            "array_prepend(tokens, head) AS tokens"
        )
        frontier = _score_itemsets(
            baskets,
            checkpoint_and_clean_shuffle(_prune_by_subsets(candidates, extendable)),
            min_support_count,
        )
        yield frontier


def _prune_by_subsets(itemsets: DataFrame, subsets: DataFrame) -> DataFrame:
    """Keep the k-itemsets whose (k-1)-subsets are all in ``subsets``, and add those subsets' minimum ``allowed``."""
    exploded = itemsets.withColumn(
        "part", expr("explode(transform(tokens, one -> array_remove(tokens, one)))")
    )
    return (
        join_hot(
            exploded,
            subsets.selectExpr("tokens AS part", "allowed AS allowed_by_part"),
            "part",
        )
        .groupBy(itemsets.columns)
        .agg(
            count("*").alias("parts"),
            F.min("allowed_by_part").alias("allowed_by_parts"),
        )
        .filter("parts = size(tokens)")
        .drop("parts")
    )


def _build_short_transactions(df: DataFrame) -> DataFrame:
    """Build short ``items`` lists such that any ``_SEED_TOKENS`` of a row's ``tokens`` co-occur in at least one.

    FP-growth enumerates every subset of a frequent itemset, which is intractable for a long URL template. The tokens
    are therefore split into chunks, and each combination of ``_SEED_TOKENS`` chunks becomes a transaction. A typical
    URL remains a single transaction. A long one may be counted several times, which can only add candidates.
    """
    n_chunks_sql = f"greatest(int(ceil(size(tokens) / {_PART_TOKENS})), {_SEED_TOKENS})"
    transactions = df.selectExpr("tokens", "-1 AS part", "slice(tokens, 1, 0) AS items")
    for n_remaining in range(_SEED_TOKENS, 0, -1):
        transactions = transactions.selectExpr(
            "tokens",
            "items",
            f"explode(sequence(part + 1, {n_chunks_sql} - {n_remaining})) AS part",
        )
        chunk = F.slice("tokens", col("part") * _PART_TOKENS + 1, _PART_TOKENS)
        transactions = transactions.withColumn("items", concat("items", chunk))
    return transactions.select("items")


def _match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``tokens`` are a subset of the row's ``held`` tokens."""
    inverted_index = rules.withColumn("token", col("tokens")[0])
    candidates = join_hot(
        token_sets.withColumn("token", explode("held")), inverted_index, "token"
    )
    return candidates.filter("size(array_except(tokens, held)) = 0").drop("token")
