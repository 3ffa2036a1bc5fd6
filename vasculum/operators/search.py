"""Batch keyword search over an inverted index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    explode,
    expr,
    octet_length,
    sort_array,
)

from vasculum.functions.evaluation import prevent_inlining
from vasculum.functions.text import tokens
from vasculum.scaling.joins import join_hot, join_salted, prune_for_join
from vasculum.sources.scratch import materialize

SPECIMEN_TEXT_COLUMNS = ("locality", "recordedby")
TRIP_TEXT_COLUMNS = ("habitat", "itinerary", "collecting_areas")

_BYTES_PER_WORD = 5


def explode_tokens(df: DataFrame, id_column: str, texts: Sequence[str]) -> DataFrame:
    """Return one (``token``, ``row_id``) pair per distinct token in each row's text columns."""
    return df.select(
        explode(array_distinct(tokens(*texts))).alias("token"),
        col(id_column).alias("row_id"),
    )


def build_postings(df: DataFrame, id_column: str, texts: Sequence[str]) -> DataFrame:
    """Return the same pairs as ``explode_tokens``, with the per-row term frequency as ``mentions``.

    Frequencies are computed as run lengths in each row's sorted token array to avoid a shuffle.
    """
    run_end_sql = "IF(word <=> get(words, i + 1), NULL, i + 1)"
    run_length_sql = "run_end - coalesce(get(run_ends, run - 1), 0)"
    return (
        df.select(
            col(id_column).alias("row_id"),
            prevent_inlining(sort_array(tokens(*texts))).alias("words"),
        )
        .selectExpr(
            "*",
            f"array_compact(transform(words, (word, i) -> {run_end_sql})) AS run_ends",
        )
        .selectExpr("*", "posexplode_outer(run_ends) AS (run, run_end)")
        .filter("run IS NOT NULL")
        .selectExpr(
            "words[run_end - 1] AS token", "row_id", f"{run_length_sql} AS mentions"
        )
    )


def estimate_word_count(df: DataFrame, texts: Sequence[str]) -> int:
    """Estimate the word count of the text columns from their byte length. Used only for partitioning."""
    [total_bytes] = df.agg(F.sum(octet_length(concat_ws(" ", *texts)))).first()
    return (total_bytes or 0) // _BYTES_PER_WORD


def build_vocabulary(index: DataFrame) -> DataFrame:
    """Compute the document frequency and total term frequency for each source and token in an index."""
    return index.groupBy("source", "token").agg(
        expr("count(*) AS row_count"), expr("sum(mentions) AS mention_count")
    )


def prune_index(stored_index: DataFrame, requests: DataFrame) -> DataFrame:
    """Prune a stored index for the given requests. For small batches, the token filter is pushed down to the scan."""
    return prune_for_join(
        stored_index, requests.select(explode(tokens("query_text")).alias("token"))
    )


def search(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Match each distinct ``query_text`` to the ``row_id`` of every row that contains all of its tokens.

    Multi-term queries start from the postings of their rarest token and look up the others by row,
    so a common token like "district" is cheap unless it is the query's most selective term.
    """
    queries = requests.groupBy("query_text").agg(expr("min(request_id) AS query"))
    tokenized = queries.withColumn(
        "words", prevent_inlining(array_distinct(tokens("query_text")))
    )
    terms = tokenized.selectExpr(
        "query", "query_text", "size(words) AS needed", "explode(words) AS token"
    )
    # Even a large query log has few distinct tokens. Accurate size statistics let Spark avoid shuffling the index.
    query_tokens = materialize(terms.select("token").distinct())
    hits = materialize(
        join_salted(index.select("token", "row_id"), query_tokens, "token")
    )

    single_term = join_hot(hits, terms.filter("needed = 1"), "token")
    multi_term = join_hot(
        _match_all_terms(hits, terms.filter("needed > 1").drop("query_text")),
        queries,
        "query",
    )
    return single_term.select("query_text", "row_id").union(
        multi_term.select("query_text", "row_id")
    )


def _match_all_terms(hits: DataFrame, terms: DataFrame) -> DataFrame:
    rarest_terms = (
        join_hot(terms, hits.groupBy("token").count(), "token", "left")
        .groupBy("query")
        .agg(expr("min_by(token, struct(coalesce(count, 0), token)) AS token"))
    )
    candidates = join_hot(hits, rarest_terms, "token").withColumnRenamed(
        "token", "rarest"
    )
    remaining_terms = join_hot(candidates, terms, "query").filter("token <> rarest")
    match_counts = (
        join_hot(remaining_terms, hits, ["token", "row_id"])
        .groupBy("query", "row_id", "needed")
        .count()
    )
    return match_counts.filter("count = needed - 1")
