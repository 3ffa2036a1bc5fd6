"""Set similarity join that matches each text to one near-duplicate target.

Uses the Jaccard similarity of token sets with prefix filtering. With tokens sorted by ascending frequency, two texts
can match only if enough tokens follow their first shared token in both, so joining on the rarest tokens suffices (Xiao,
Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vasculum.functions.evaluation import prevent_inlining
from vasculum.scaling.joins import join_hot
from vasculum.sources.scratch import materialize

# Targets are blocked by token, token count and token position.
_BLOCKING_KEY = ["word", "target_size", "target_place"]


def match_to_targets(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return one ``target_id`` and ``similarity`` per ``id`` that has a target in its scope meeting the threshold.

    ``texts`` has the columns ``id``, ``scope``, ``phrase`` (tokens separated by one space) and ``is_target``.
    The first pass compares each text with one representative per candidate block, which matches most texts.
    Only unmatched texts are then compared with all block members, so no match is missed.
    """
    threshold = Fraction(str(min_similarity))
    if not 0 < threshold <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")

    prefix_tokens = materialize(_extract_prefix_tokens(texts, threshold))
    targets = prefix_tokens.filter("is_target").selectExpr(
        "word", "size AS target_size", "place AS target_place", "id AS target_id"
    )
    blocks = targets.groupBy(_BLOCKING_KEY).agg(
        expr("min(target_id) AS target_id"), expr("count(*) AS members")
    )
    candidates = join_hot(prefix_tokens.filter("NOT is_target"), blocks, "word").filter(
        _meets_threshold_sql(
            threshold,
            "least(size - place, target_size - target_place)",
            "size",
            "target_size",
        )
    )

    first_pass_matches = materialize(_select_best_matches(candidates, texts, threshold))
    unmatched = (
        candidates.filter("members > 1")
        .drop("target_id")
        .join(first_pass_matches, "id", "left_anti")
    )
    return first_pass_matches.union(
        _select_best_matches(
            join_hot(unmatched, targets, _BLOCKING_KEY), texts, threshold
        )
    )


def _meets_threshold_sql(
    threshold: Fraction, overlap: str, size: str, other_size: str
) -> str:
    """Build a SQL predicate that checks the Jaccard similarity threshold using integer arithmetic."""
    return f"{threshold.denominator}L * ({overlap}) >= {threshold.numerator}L * ({size} + {other_size} - ({overlap}))"


def _extract_prefix_tokens(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each text's rarest tokens, hashed with their scope, with position ``place`` and token count ``size``."""
    hashed_tokens = texts.selectExpr(
        "*", "explode(array_distinct(split(phrase, ' '))) AS spelt"
    ).selectExpr("id", "is_target", "xxhash64(scope, spelt) AS word")
    return (
        join_hot(hashed_tokens, hashed_tokens.groupBy("word").count(), "word")
        .groupBy("id", "is_target")
        .agg(
            expr("sort_array(collect_list(struct(count, word))).word AS words"),
            expr("count(*) AS size"),
        )
        .selectExpr("id", "is_target", "size", "posexplode(words) AS (place, word)")
        .filter(_meets_threshold_sql(threshold, "size - place", "size", "size - place"))
    )


def _select_best_matches(
    candidates: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify each distinct candidate pair on its unhashed tokens and keep the most similar match per text."""
    pairs = candidates.select("id", "size", "target_id", "target_size").distinct()
    sources = texts.filter("NOT is_target").select("id", "scope", "phrase")
    targets = texts.filter("is_target").selectExpr(
        "id AS target_id", "scope AS target_scope", "phrase AS target_phrase"
    )
    overlap = expr(
        "size(array_intersect(split(phrase, ' '), split(target_phrase, ' ')))"
    )
    return (
        join_hot(join_hot(pairs, targets, "target_id"), sources, "id")
        .filter("scope = target_scope")
        .withColumn("shared", prevent_inlining(overlap))
        .filter(_meets_threshold_sql(threshold, "shared", "size", "target_size"))
        .groupBy("id")
        .agg(
            expr(
                "max(struct(shared / (size + target_size - shared) AS similarity, target_id)) AS best"
            )
        )
        .select("id", "best.target_id", "best.similarity")
    )
