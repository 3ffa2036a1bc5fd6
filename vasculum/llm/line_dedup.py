"""Deduplication of repeated runs of lines, using a suffix array over line ids.

A unique line cannot be part of a duplicate run, so unique lines split the documents into *segments* of repeated
lines. Identical segments are added to the suffix array once, however many documents contain them. Suffixes that
start with the same run of lines form an interval of the array in which every longest common prefix (LCP) is at
least as long as the run. The first occurrence in each interval is kept, and the others are duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from vasculum.functions.evaluation import prevent_inlining
from vasculum.llm.frames import checkpoint_and_clean_shuffle, make_temp_column_name
from vasculum.llm.suffix_array import suffix_array, with_order_preserving_id
from vasculum.scaling.joins import join_hot
from vasculum.scaling.ordered import RunningAggregate, partition_ordered_groups
from vasculum.sources.scratch import self_cleaning

_DOCUMENT_KEY = ["document", "version"]
_POSITION_KEY = [*_DOCUMENT_KEY, "first_line"]
_RUN_COLUMNS = ["sequence", "offset", "lines"]


def delete_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    column: str = "removed_runs",
    keep_short: bool = True,
) -> DataFrame:
    """Remove every run of lines of at least ``min_chars`` characters that also starts at an earlier position.

    Lines are split on ``\\n``, which counts towards their length, and compared exactly. A long duplicate line is
    therefore always removed, while a short or blank one is removed only as part of a longer duplicate run. Positions
    are ordered by ``doc_id`` (nulls last) and then by line number, so duplicates within a document count too.

    If ``keep_short`` is false, duplicate runs of any length are removed unless they are entirely blank. Every
    non-blank line is then kept exactly once, and ``min_chars`` only protects paragraph breaks.

    All rows and columns are preserved. ``text`` is rewritten: null stays null, and a fully duplicated text becomes
    empty. ``column`` is added or replaced; it lists the maximal removed runs by ``first_line`` (0-based) and
    ``lines``. Rows with the same id and text are treated as one document and get the same result. Different texts
    with the same id are ordered by hash.
    """
    if min_chars < 1:
        raise ValueError("min_chars must be positive")
    return _apply_line_removals(
        docs, _find_lines_to_remove(docs, min_chars, keep_short), column
    )


@self_cleaning
def _find_lines_to_remove(
    docs: DataFrame, min_chars: int, keep_short: bool
) -> DataFrame:
    """Return one row per affected document, with the sorted line numbers to remove in ``removed``."""
    segments = _build_segments(docs, min_chars, keep_short)
    first_occurrences = segments.groupBy("symbols", "widths").agg(
        F.min(struct(_POSITION_KEY)).alias("place")
    )
    distinct_segments = checkpoint_and_clean_shuffle(
        with_order_preserving_id(
            first_occurrences.select("symbols", "widths", "place.*"),
            "sequence",
            *_POSITION_KEY,
        )
    )

    duplicate_runs = _find_duplicate_runs(distinct_segments, min_chars).join(
        distinct_segments.select("sequence", *_POSITION_KEY), "sequence"
    )
    duplicate_segments = segments.selectExpr(
        *_POSITION_KEY, "size(symbols) AS lines"
    ).join(distinct_segments, _POSITION_KEY, "left_anti")
    return checkpoint_and_clean_shuffle(
        duplicate_runs.selectExpr(
            *_DOCUMENT_KEY, "first_line + offset AS first_line", "lines"
        )
        .unionByName(duplicate_segments)
        .selectExpr(
            *_DOCUMENT_KEY,
            "explode(sequence(first_line, first_line + lines - 1)) AS line",
        )
        .groupBy(_DOCUMENT_KEY)
        .agg(sort_array(collect_set("line")).alias("removed"))
    )


def _document_key_exprs() -> list[Column]:
    return [coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)), xxhash64("text")]


@self_cleaning
def _build_segments(docs: DataFrame, min_chars: int, keep_short: bool) -> DataFrame:
    """Return the position, line ids (``symbols``) and line ``widths`` of each segment long enough to deduplicate."""
    width_expr = "length(content) + 1"
    if not keep_short:
        # Treat every non-blank line as meeting the length threshold on its own.
        width_expr = rf"IF(content RLIKE r'\S', {min_chars}, {width_expr})"
    keyed_docs = docs.select(*_document_key_exprs(), "text").toDF(
        *_DOCUMENT_KEY, "text"
    )
    lines = checkpoint_and_clean_shuffle(
        keyed_docs.select(
            *_DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line", "content")
        ).selectExpr(
            *_DOCUMENT_KEY,
            "line",
            "substring(unhex(sha2(content, 256)), 1, 16) AS digest",
            f"{width_expr} AS width",
        )
    )
    duplicate_digests = lines.groupBy("digest").count().filter("count > 1")
    line_ids = checkpoint_and_clean_shuffle(
        duplicate_digests.selectExpr(
            "digest", "monotonically_increasing_id() AS symbol"
        )
    )
    lines_skipped = col("line") - dense_rank().over(
        Window.partitionBy(_DOCUMENT_KEY).orderBy("line")
    )
    return checkpoint_and_clean_shuffle(
        join_hot(lines, line_ids, "digest")
        .withColumn("skipped", lines_skipped)
        .groupBy(*_DOCUMENT_KEY, "skipped")
        .agg(expr("sort_array(collect_set(struct(line, symbol, width))) AS members"))
        .selectExpr(
            *_DOCUMENT_KEY,
            "members[0].line AS first_line",
            "members.symbol AS symbols",
            "members.width AS widths",
        )
        .filter(
            f"aggregate(widths, 0L, (total, width) -> total + width) >= {min_chars}"
        )
    )


def _find_minimal_runs(distinct_segments: DataFrame, min_chars: int) -> DataFrame:
    """Return the runs that reach ``min_chars`` but fall below it without their first line, or without their last.

    Every longer run is the union of the minimal runs it contains, and there are at most twice as many minimal runs
    as lines.
    """
    segment_window = Window.partitionBy("sequence")

    def count_lines_in_range(order_col: str) -> Column:
        return (
            count("*")
            .over(segment_window.orderBy(order_col).rangeBetween(0, min_chars - 1))
            .cast("int")
        )

    return (
        distinct_segments.selectExpr(
            "sequence", "posexplode(widths) AS (offset, width)"
        )
        .withColumns(
            {
                "ends": F.sum("width").over(segment_window.orderBy("offset")),
                "total": F.sum("width").over(segment_window),
            }
        )
        .withColumn("starts", expr("ends - width"))
        .withColumns(
            {
                "fewest": count_lines_in_range("starts"),
                "most": count_lines_in_range("ends"),
            }
        )
        .filter(f"total - starts >= {min_chars}")
        .selectExpr(
            "sequence",
            "offset",
            "explode(sequence(fewest, greatest(fewest, most))) AS lines",
        )
    )


def _find_duplicate_runs(distinct_segments: DataFrame, min_chars: int) -> DataFrame:
    """Return the minimal runs, excluding the earliest occurrence in each suffix array interval."""
    runs = checkpoint_and_clean_shuffle(
        _find_minimal_runs(distinct_segments, min_chars).join(
            suffix_array(distinct_segments), ["sequence", "offset"]
        )
    )
    interval_start_expr = "IF(lcp < lines, rank, NULL)"
    first_occurrences = (
        partition_ordered_groups(runs, ["lines"], ["rank"])
        .with_running(opened=RunningAggregate("max", interval_start_expr))
        .result()
        .groupBy("lines", expr(f"coalesce({interval_start_expr}, opened)"))
        .agg(expr("min(struct(sequence, offset)) AS earliest"))
    )
    return runs.select(_RUN_COLUMNS).join(
        first_occurrences.select("earliest.*", "lines"), _RUN_COLUMNS, "left_anti"
    )


def _apply_line_removals(
    docs: DataFrame, removed_lines: DataFrame, column: str
) -> DataFrame:
    *join_keys, removed_col, lines_col = temp_cols = [
        make_temp_column_name(hint) for hint in (*_DOCUMENT_KEY, "removed", "lines")
    ]
    removed = col(removed_col)
    lines = col(lines_col)
    joined = join_hot(
        docs.withColumns(dict(zip(join_keys, _document_key_exprs()))),
        removed_lines.toDF(*temp_cols[:3]),
        join_keys,
        "left",
    )

    remaining_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), removed),
        lambda line: lines[line],
    )
    run_starts = F.filter(
        removed, lambda line, i: ~get(removed, i - 1).eqNullSafe(line - 1)
    )
    run_ends = F.filter(
        removed, lambda line, i: ~get(removed, i + 1).eqNullSafe(line + 1)
    )
    runs = zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(
            first.alias("first_line"), (last - first + 1).alias("lines")
        ),
    )
    text = when(removed.isNull(), col("text")).otherwise(
        array_join(remaining_lines, "\n")
    )
    return (
        joined.withColumn(
            lines_col, prevent_inlining(when(removed.isNotNull(), split("text", "\n")))
        )
        .withColumns({"text": text, column: coalesce(runs, array())})
        .drop(*temp_cols)
    )
