"""A parallel reader for external delimited files that isolates malformed lines.

Spark's built-in reader cannot both split a file and allow line breaks in quoted values, and an unmatched quote makes
it consume the rest of the file. This reader splits files into lines and compares only the lines with quotes to find
multiline values. A line that is a complete record is parsed during the scan and bypasses that step.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    get,
    left,
    length,
    lit,
    regexp_replace,
    size,
    when,
)

from vasculum.functions.evaluation import prevent_inlining
from vasculum.functions.fields import (
    has_unclosed_quote,
    parse_fields,
    has_valid_quoting,
)
from vasculum.reporting import MetricsCollector, log
from vasculum.scaling.joins import join_hot
from vasculum.scaling.ordered import RunningAggregate, partition_ordered_groups
from vasculum.sources.formats import FileFormat
from vasculum.sources.lines import read_numbered_lines
from vasculum.sources.schemas import InputError
from vasculum.sources.scratch import materialize

_SPAN_COLUMNS = ["file", "first", "last"]
_LINES_PER_CHUNK = 10_000


def column_names(
    spark: SparkSession, paths: Sequence[str], file_format: FileFormat
) -> list[str]:
    """Return the column names from the header line."""
    return (
        spark.read.options(**{**file_format.read_options, "multiLine": False})
        .csv(list(paths))
        .columns
    )


def read_delimited(
    spark: SparkSession, paths: Sequence[str], file_format: FileFormat
) -> DataFrame:
    """Parse files that share a header into a DataFrame of string columns.

    A line is skipped if it has invalid quoting or too many fields, which means its values are misaligned. The number
    of skipped lines and the location of the first are logged. Short lines are null-padded and blank lines are ignored.
    """
    names = column_names(spark, paths, file_format)
    separator = file_format.separator
    columns = [f"field_{index}" for index in range(max(len(names), 1))]
    scanned = read_numbered_lines(
        spark, paths, partial(_parse_records, separator=separator, columns=columns)
    )
    parsed = scanned.filter("line IS NULL")
    lines = scanned.filter("line IS NOT NULL").select("file", "number", "line")
    if not scanned.filter("opens").isEmpty():
        lines = _merge_multiline_records(
            lines, _find_quoted_spans(scanned), separator, len(names)
        )

    error_expr = f"CASE WHEN fields IS NULL THEN 'bad_quoting' WHEN size(fields) > {len(names)} THEN 'too_long' END"
    header_expr = "IF(number = 1, array_join(fields, ',', ''), NULL)"
    collector = MetricsCollector()
    records = collector.measure(
        lines.filter(r"line NOT IN ('', '\r')")
        .select(
            "file",
            "number",
            prevent_inlining(_parse_fields(col("line"), separator)).alias("fields"),
        )
        .union(parsed.filter("number = 1").select("file", "number", array(columns)))
        .withColumn("fault", expr(error_expr)),
        bad_quoting=expr("count_if(fault = 'bad_quoting')"),
        too_long=expr("count_if(fault = 'too_long')"),
        first_skipped=expr("min(IF(fault IS NULL, NULL, struct(file, number)))"),
        headers_differ=expr(f"min(lower({header_expr})) <> max(lower({header_expr}))"),
    )
    recovered = materialize(
        records.filter("number > 1 AND fault IS NULL").select(
            _fields_to_columns("fields", columns)
        )
    )
    metrics = collector.report("read_delimited")
    if metrics["headers_differ"] or not names:
        raise InputError(
            f"the files at {', '.join(paths)} do not all start with the same header"
        )
    if first_skipped := metrics["first_skipped"]:
        count = metrics["bad_quoting"] + metrics["too_long"]
        log.warning(
            "skipped %d malformed line(s), first line %d of %s",
            count,
            first_skipped[1],
            first_skipped[0],
        )
    return parsed.filter("number > 1").select(columns).union(recovered).toDF(*names)


def _parse_fields(line: Column, separator: str) -> Column:
    return parse_fields(
        when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line),
        separator,
    )


def _fields_to_columns(array_col: str, columns: Sequence[str]) -> list[Column]:
    return [get(array_col, index).alias(name) for index, name in enumerate(columns)]


def _parse_records(
    lines: DataFrame, separator: str, columns: Sequence[str]
) -> DataFrame:
    """Parse single-line records and flag whether each line ``opens``, ``continues`` or ``closes`` a quoted value.

    A line with the expected field count that neither opens nor closes a quoted value is a complete record regardless
    of the surrounding lines. Its values are written to ``columns`` and its ``line`` is set to null.
    """
    line = col("line")
    has_quote = line.contains('"')
    continuation = concat(lit('"'), line)
    quote_flags = {
        "opens": has_unclosed_quote(line, separator),
        "continues": ~has_quote | has_unclosed_quote(continuation, separator),
        "closes": has_quote
        & has_valid_quoting(regexp_replace(continuation, r"\r\z", ""), separator),
    }
    is_record = rf"size(fields) = {len(columns)} AND NOT (opens OR closes) AND line NOT IN ('', '\r')"
    return (
        lines.withColumns(quote_flags)
        .withColumn("fields", prevent_inlining(_parse_fields(line, separator)))
        .withColumn("record", prevent_inlining(expr(f"IF({is_record}, fields, NULL)")))
        .withColumn("line", expr("IF(record IS NULL, line, NULL)"))
        .select(*lines.columns, *quote_flags, *_fields_to_columns("record", columns))
    )


def _merge_multiline_records(
    lines: DataFrame, spans: DataFrame, separator: str, num_fields: int
) -> DataFrame:
    """Concatenate the lines of each record whose quoted values contain line breaks.

    Two stray quotes can look like a multiline value, so a span is merged only if the result has ``num_fields`` fields
    and no interior line is itself a complete record. Lines absent from ``lines`` were already parsed as such.
    """
    is_full_record = size(_parse_fields(col("line"), separator)).eqNullSafe(num_fields)
    span_lines = materialize(
        _explode_line_numbers(spans).join(lines, ["file", "number"])
    )
    line_counts = (
        span_lines.filter(expr("number IN (first, last)") | ~is_full_record)
        .groupBy(_SPAN_COLUMNS)
        .count()
    )
    invalid_spans = line_counts.filter("count <= last - first").select(_SPAN_COLUMNS)
    merged = materialize(
        join_hot(span_lines, invalid_spans, _SPAN_COLUMNS, "left_anti")
        .groupBy(_SPAN_COLUMNS)
        .agg(
            expr(
                r"array_join(sort_array(collect_list(struct(number, line))).line, '\n') AS line"
            )
        )
        .filter(is_full_record)
    )
    unmerged = lines.join(
        _explode_line_numbers(merged), ["file", "number"], "left_anti"
    )
    return unmerged.unionByName(merged.selectExpr("file", "first AS number", "line"))


def _find_quoted_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line number of each span that opens a quote and closes it correctly.

    Most lines set the parser state (inside or outside quotes) regardless of the previous state; the others toggle
    it. The state before a line therefore follows from the last line that set it and the number of toggles since. If
    a line cannot continue an open value, the opening quote is treated as stray and the line starts a new record.
    """
    transitions = lines.filter("opens OR NOT continues").select(
        "file", "number", "opens", "continues", "closes"
    )
    in_quotes = "coalesce(settled.opens, false) <> ((reversals - coalesce(settled.reversals, 0)) % 2 = 1)"
    return (
        partition_ordered_groups(transitions, ["file"], ["number"])
        .with_running(reversals=RunningAggregate("sum", "int(opens AND closes)"))
        .with_running(
            settled=RunningAggregate(
                "max", "IF(opens AND closes, NULL, struct(number, opens, reversals))"
            )
        )
        .with_running(
            first=RunningAggregate(
                "max",
                f"IF(opens AND NOT ({in_quotes} AND (continues OR closes)), number, NULL)",
            )
        )
        .result()
        .filter(f"closes AND {in_quotes}")
        .selectExpr("file", "first", "number AS last")
    )


def _explode_line_numbers(spans: DataFrame) -> DataFrame:
    chunks = spans.selectExpr(
        *_SPAN_COLUMNS, f"explode(sequence(first, last, {_LINES_PER_CHUNK})) AS step"
    )
    return chunks.selectExpr(
        *_SPAN_COLUMNS,
        f"explode(sequence(step, least(last, step + {_LINES_PER_CHUNK - 1}))) AS number",
    )
