"""Generalized suffix array and longest common prefix (LCP) construction using DataFrame operations.

Suffixes are sorted by prefix doubling (Manber and Myers, "Suffix arrays", 1993). A suffix's prefix ranks, stored in
``names``, order it by its first 1, 2, 4, ... symbols, and each level ranks pairs of ranks from the previous level.
A sequence is excluded from later passes once the order of all its suffixes is final, so passes shrink, and their
number is logarithmic in the length of the longest repeat.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    expr,
    greatest,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
)

from vasculum.llm.frames import checkpoint_and_clean_shuffle
from vasculum.scaling.joins import join_hot
from vasculum.scaling.ordered import RunningAggregate, partition_ordered_groups

_SUFFIX_KEY = ["sequence", "offset"]


def with_order_preserving_id(df: DataFrame, id_col: str, *order_cols: str) -> DataFrame:
    """Add ids that increase, with gaps, in the order of ``order_cols``, which must uniquely identify each row.

    The ids are nondeterministic across actions, so materialize the result before reusing it.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    return sorted_df.withColumn(id_col, monotonically_increasing_id())


def suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes of the rows ``(sequence, symbols)``: a unique id and an array of non-null integers.

    Returns ``sequence`` and ``offset``, the suffix's zero-based ``rank``, and ``lcp``, the length of its longest
    common prefix with the suffix ranked before it. Equal suffixes of different sequences have adjacent ranks.
    """
    symbols = sequences.selectExpr(
        "sequence", "size(symbols) AS length", "posexplode(symbols) AS (offset, symbol)"
    )
    ranked = checkpoint_and_clean_shuffle(
        partition_ordered_groups(
            _rank_suffixes_by_level(symbols), [], ["names", "sequence"]
        )
        .with_running(
            rank=RunningAggregate("sum", "1"),
            previous=RunningAggregate(
                "max", "struct(names, sequence, offset, remaining, preceding)"
            ),
        )
        .result()
    )
    # A reducible LCP is not computed directly: it is the LCP of the suffix one symbol longer, minus one.
    prefix_end = F.max(expr("offset + measured")).over(_sequence_window())
    return ranked.join(
        _compute_irreducible_lcp(ranked, symbols), _SUFFIX_KEY, "left"
    ).select(
        *_SUFFIX_KEY,
        "rank",
        greatest(prefix_end - col("offset"), lit(0)).cast("int").alias("lcp"),
    )


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("sequence").orderBy("offset")


def _rank_suffixes_by_level(symbols: DataFrame) -> DataFrame:
    """Return each suffix with its sort key ``names``: its prefix rank at every level that its sequence reached."""
    suffixes = symbols.select(
        *_SUFFIX_KEY,
        expr("length - offset AS remaining"),
        lag("symbol").over(_sequence_window()).alias("preceding"),
        array("symbol").alias("names"),
        expr("length - offset > 1 AS undecided"),
    )
    finished, prefix_length = [], 1
    while prefix_length == 1 or not suffixes.filter("undecided").isEmpty():
        flagged = suffixes.withColumn(
            "active", F.max("undecided").over(Window.partitionBy("sequence"))
        )
        finished.append(flagged.filter("NOT active").drop("active"))
        suffixes = checkpoint_and_clean_shuffle(
            _double_prefix_ranks(flagged.filter("active"), prefix_length)
        )
        prefix_length *= 2
    return reduce(DataFrame.unionByName, finished, suffixes).drop("undecided")


def _double_prefix_ranks(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Extend the ranks from ``prefix_length`` symbols to twice as many. The end of a sequence sorts first."""
    rank = element_at("names", -1)
    paired = suffixes.withColumns(
        {
            "head": rank,
            "tail": lead(rank, prefix_length, -1 << 63).over(_sequence_window()),
        }
    )
    pair_ranks = with_order_preserving_id(
        paired.groupBy("head", "tail").count(), "name", "head", "tail"
    )
    return join_hot(paired, pair_ranks, ["head", "tail"]).selectExpr(
        *_SUFFIX_KEY,
        "remaining",
        "preceding",
        "array_append(names, name) AS names",
        f"count > 1 AND remaining > {2 * prefix_length} AS undecided",
    )


def _compute_irreducible_lcp(ranked: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute the LCP, as ``measured``, of adjacently ranked suffixes whose match cannot be extended to the left.

    These are maximal repeats, and their lengths sum to O(n log n), so they can be compared symbol by symbol
    (Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array", 2009). The prefix ranks determine
    where each comparison starts.
    """
    lcp_bounds = (
        ranked.filter(
            "names[0] = previous.names[0] AND (preceding = previous.preceding) IS NOT TRUE"
        )
        .selectExpr(
            *_SUFFIX_KEY,
            "previous.sequence AS other_sequence",
            "previous.offset AS other_offset",
            "least(remaining, previous.remaining) AS room",
            "size(filter(zip_with(names, previous.names, (own, other) -> own = other), same -> same)) AS levels",
        )
        .withColumn("at_most", expr("least(shiftleft(1L, levels), room)"))
    )
    comparisons = lcp_bounds.selectExpr(
        "*",
        "explode(sequence(least(shiftleft(1L, levels - 1), room) - 1, at_most - 1)) AS step",
    ).withColumns(
        {"place": expr("offset + step"), "other_place": expr("other_offset + step")}
    )
    symbol_lookup = symbols.selectExpr("sequence", "bigint(offset) AS place", "symbol")
    return (
        comparisons.join(symbol_lookup, ["sequence", "place"])
        .join(
            symbol_lookup.toDF("other_sequence", "other_place", "other_symbol"),
            ["other_sequence", "other_place"],
        )
        .groupBy(_SUFFIX_KEY)
        .agg(expr("min(IF(symbol = other_symbol, at_most, step)) AS measured"))
    )
