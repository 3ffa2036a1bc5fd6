"""Match free-text citations such as "Arn 12, 1964" to collecting event keys.

A key is a candidate if it contains every token in the citation. Single tokens are not selective: years
and numbers repeat across collectors, and a surname repeats across all of a collector's keys. Some token
pair is selective, however, so keys are indexed by all their pairs and each citation probes with its rarest pair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, expr, size, sort_array, split

from vasculum.addresses import DEFAULT_URL_PREFIXES, Addresses
from vasculum.columns import MATCH_KEY
from vasculum.functions.evaluation import prevent_inlining
from vasculum.functions.identifiers import url
from vasculum.functions.text import phrase
from vasculum.scaling.joins import join_hot
from vasculum.scaling.ordered import top_n_per_group
from vasculum.sources.scratch import materialize

# Maximum number of candidates per request, and the entity type reported for them.
MAX_CANDIDATES = 5
CANDIDATE_TYPE = "collectingEvent"


class KeyIndex:
    """Index of event keys, materialized once and reused across lookups."""

    def __init__(self, keys: DataFrame) -> None:
        normalized = keys.select(
            "gbifid",
            col(MATCH_KEY).alias("name"),
            phrase(MATCH_KEY).alias("key_phrase"),
        )
        self._keys = materialize(normalized)
        self._most_words = (
            self._keys.agg(F.max(size(_distinct_words("key_phrase")))).first()[0] or 0
        )

    def probe(self, citations: DataFrame) -> DataFrame:
        """Match each distinct ``citation`` phrase to the ``gbifid`` of every key containing its rarest token pair.

        Citations with more distinct tokens than any key cannot match, so they are dropped before pair generation.
        """
        matchable = citations.filter(
            size(_distinct_words("citation")) <= self._most_words
        )
        citation_pairs = _hash_word_pairs(matchable, "citation", "citation")
        key_pairs = _hash_word_pairs(self._keys, "gbifid", "key_phrase")
        hits = materialize(
            join_hot(key_pairs, citation_pairs.select("pair").distinct(), "pair")
        )
        rarest_pairs = (
            join_hot(citation_pairs, hits.groupBy("pair").count(), "pair", "left")
            .groupBy("citation")
            .agg(expr("min_by(pair, struct(coalesce(count, 0), pair)) AS pair"))
        )
        return join_hot(hits, rarest_pairs, "pair").drop("pair")

    def candidates(self, citations: DataFrame) -> DataFrame:
        """Match each distinct ``citation`` phrase to the keys that contain all of its tokens."""
        hits = join_hot(self.probe(citations), self._keys, "gbifid")
        return hits.filter(
            "size(array_except(split(citation, ' '), split(key_phrase, ' '))) = 0"
        )


def _distinct_words(text_column: str) -> Column:
    return array_distinct(split(text_column, " "))


def _hash_word_pairs(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Hash each unordered token ``pair`` in a phrase. Self-pairs are included so that single tokens can match."""
    tokenized = df.select(
        id_column,
        prevent_inlining(sort_array(_distinct_words(text_column))).alias("words"),
    )
    return (
        tokenized.selectExpr("*", "posexplode(words) AS (place, first)")
        .selectExpr(
            id_column,
            "first",
            "explode(slice(words, place + 1, size(words))) AS second",
        )
        .selectExpr(id_column, "xxhash64(first, second) AS pair")
    )


def reconcile(
    index: KeyIndex, requests: DataFrame, url_prefixes: Addresses = DEFAULT_URL_PREFIXES
) -> DataFrame:
    """Return the top candidates for each request, scored from 0 to 100 by edit distance.

    Requests that differ only in case or punctuation are deduplicated before scoring.
    """
    citations = requests.select(
        "request_id",
        expr(f"least(max_results, {MAX_CANDIDATES}) AS wanted"),
        prevent_inlining(phrase("query_text")).alias("citation"),
    ).filter("citation <> '' AND wanted > 0")
    candidates = index.candidates(citations.select("citation").distinct())
    max_length = "bigint(greatest(length(citation), length(key_phrase)))"
    scored = candidates.selectExpr(
        "citation",
        "gbifid",
        "name",
        f"100 - (100 * ({max_length} - levenshtein(citation, key_phrase))) DIV {max_length} AS shortfall",
    )
    top_candidates = top_n_per_group(
        scored, ["citation"], ["shortfall", "gbifid"], MAX_CANDIDATES
    )
    return (
        join_hot(citations, top_candidates, "citation")
        .filter("position <= wanted")
        .selectExpr(
            "request_id",
            "position",
            "gbifid",
            "name",
            f"'{CANDIDATE_TYPE}' AS candidate_type",
            "100 - shortfall AS score",
            "shortfall = 0 AS is_match",
        )
        .withColumn("url", url(url_prefixes.specimen, "gbifid"))
    )


def find_best_candidates(index: KeyIndex, requests: DataFrame) -> DataFrame:
    """Return one row per request with its candidate count and top-ranked candidate, if any."""
    best_candidates = (
        reconcile(index, requests)
        .groupBy("request_id")
        .agg(
            expr("count(*) AS found"),
            expr("min_by(gbifid, position) AS gbifid"),
            expr("max(score) AS score"),
        )
    )
    return (
        requests.select("request_id")
        .join(best_candidates, "request_id", "left")
        .selectExpr(
            "request_id",
            "coalesce(found, 0) AS candidates",
            "gbifid",
            "score",
            "score <=> 100 AS is_match",
        )
    )
