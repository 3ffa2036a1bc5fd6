"""Heuristic quality filters, applied as a cascade that short-circuits at the first rule to reject a document.

Each rule is profiled on a sample, and the rules then run in descending order of rejections per unit of time. For
independent rules this order minimises the expected cost. It never changes which documents are kept.

Words are delimited by ASCII whitespace. Null text is treated as empty.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    java_method,
    least,
    lit,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from vasculum.llm.frames import evaluate_once, checkpoint_and_clean_shuffle
from vasculum.reporting import report

SAMPLE_ROWS = 2_000

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_CONSECUTIVE_WORD_PATTERN = r"(?<!\S)(\S++)\s++(?=\1(?!\S))"
_OTHER_WHITE_SPACE = "\t\n\x0b\x0c\r"
_MIN_WORDS = 20
# Must be a power of two, since windows are built by doubling.
_REPEAT_WINDOW = 8


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and mean evaluation time per row, measured on a sample."""

    name: str
    rejection_rate: float
    nanoseconds: float

    @property
    def merit(self) -> float:
        return self.rejection_rate / max(self.nanoseconds, 1.0)


def text_metrics(text: Column) -> dict[str, Column]:
    """Return document-level metric expressions, keyed by name. Each is computed only where it is used.

    ``word_chars`` counts the code points in words, ``n_symbols`` the occurrences of ``#*$%&|<>``, ``n_capitals`` the
    uppercase letters and ``n_non_letters`` the code points in words that are neither letters nor marks.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, ``n_echoes`` words that repeat the previous
    word, and ``n_repeat_words`` words covered by an 8-gram that occurs more than once in the text.
    """
    text = coalesce(text, lit(""))
    return _build_metrics(text, _words(text))


def text_metrics_struct(text: Column, names: Sequence[str]) -> Column:
    """Return a struct of the named ``text_metrics``, splitting the text into words only once."""
    text = coalesce(text, lit(""))

    def build_struct(words: Column) -> Column:
        metrics = _build_metrics(text, words)
        return struct([metrics[name].alias(name) for name in names])

    return evaluate_once(_words(text), build_struct)


def _words(text: Column) -> Column:
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), _OTHER_WHITE_SPACE, text
    )
    return array_remove(split(normalized, " "), "")


def _build_metrics(text: Column, words: Column) -> dict[str, Column]:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))
    non_whitespace = reduce(
        lambda acc, char: replace(acc, lit(char)), f" {_OTHER_WHITE_SPACE}", text
    )
    counts = {
        "n_words": size(words),
        "word_chars": F.length(non_whitespace),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        "n_dup_lines": evaluate_once(
            lines, lambda arr: size(arr) - size(array_distinct(arr))
        ),
        "n_echoes": regexp_count(text, lit(_CONSECUTIVE_WORD_PATTERN)),
        "n_repeat_words": evaluate_once(words, _count_repeated_words),
    }
    return {name: count.cast("bigint") for name, count in counts.items()}


def build_default_rules(known: Sequence[str] = ()) -> dict[str, Column]:
    """Return the default rejection predicates on ``text``, keyed by rule name.

    Metrics listed in ``known`` are read from existing columns of the same name instead of being recomputed.
    """
    metrics = text_metrics(col("text")) | {name: col(name) for name in known}
    word_count = metrics["n_words"]
    char_count = metrics["word_chars"]
    # The regex stops scanning as soon as it has matched the minimum number of words.
    has_min_words = coalesce("text", lit("")).rlike(rf"\A(?:\s*+\S++){{{_MIN_WORDS}}}")

    def exceeds_percent(count: Column, percent: int, total: Column) -> Column:
        return evaluate_once(count, lambda n: (n > 0) & (100 * n > percent * total))

    return {
        "too_few_words": (
            word_count < _MIN_WORDS if "n_words" in known else ~has_min_words
        ),
        "repeated_passages": exceeds_percent(metrics["n_repeat_words"], 30, word_count),
        "repeated_lines": exceeds_percent(
            metrics["n_dup_lines"], 50, size(split("text", "\n")).cast("bigint")
        ),
        "stuttering": exceeds_percent(metrics["n_echoes"], 30, word_count),
        "many_symbols": exceeds_percent(metrics["n_symbols"], 10, word_count),
        "mostly_capitals": exceeds_percent(metrics["n_capitals"], 30, char_count),
        "few_letters": exceeds_percent(metrics["n_non_letters"], 50, char_count),
    }


def draw_sample(docs: DataFrame, num_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Randomly sample about ``num_rows`` rows. This scans ``docs`` twice, so call it before adding costly columns."""
    return checkpoint_and_clean_shuffle(
        docs.sample(min(1.0, num_rows / max(docs.count(), 1)), seed=0)
    )


def estimate_rules(
    sample: DataFrame, rules: Mapping[str, Column]
) -> list[RuleEstimate]:
    """Profile each rule on a sample and return the estimates in descending order of rejections per unit of time.

    Rules that reject nothing come last, cheapest first. Timestamps are taken on the executors immediately before and
    after each evaluation, so scheduling and read time are excluded.
    """

    def read_clock() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("bigint")

    timed_results = (
        sample.select(
            lit(name), read_clock(), coalesce(predicate, lit(False)), read_clock()
        )
        for name, predicate in rules.items()
    )
    rule_stats = (
        reduce(DataFrame.union, timed_results)
        .toDF("name", "began", "rejected", "ended")
        .groupBy("name")
        .agg(expr("avg(int(rejected))"), expr("avg(ended - began)"))
    )
    estimates = {name: RuleEstimate(name, 0.0, 0.0) for name in rules}
    estimates.update({row.name: RuleEstimate(*row) for row in rule_stats.collect()})
    return sorted(
        estimates.values(), key=lambda estimate: (-estimate.merit, estimate.nanoseconds)
    )


def first_rejecting_rule(
    sample: DataFrame, rules: Mapping[str, Column] | None = None
) -> Column:
    """Return a short-circuiting expression for the name of the first rule that rejects a row, or null if none does.

    Rules are ordered by profiling them on ``sample``. If ``rules`` is omitted, the default rules apply.
    """
    rules = build_default_rules() if rules is None else rules
    estimates = estimate_rules(sample, rules) if rules else []
    report("quality_cascade", order=estimates)
    return coalesce(
        *(when(rules[rule.name], rule.name) for rule in estimates),
        lit(None).cast("string"),
    )


def with_quality_verdict(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add or replace ``rejected_by`` and ``kept``. If ``sample`` is omitted, ``docs`` is sampled to order the rules.

    Rows are evaluated independently. A rule that evaluates to null does not reject, and null or empty text has too
    few words. If several rules would reject a row, the profiled order determines which one is reported.
    """
    rejected_by = first_rejecting_rule(
        draw_sample(docs) if sample is None else sample, rules
    )
    return docs.withColumn("rejected_by", rejected_by).withColumn(
        "kept", col("rejected_by").isNull()
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Filter ``docs`` to the rows that ``with_quality_verdict`` marks as kept, leaving their columns unchanged."""
    return docs.filter(
        first_rejecting_rule(
            draw_sample(docs) if sample is None else sample, rules
        ).isNull()
    )


def _count_repeated_words(words: Column) -> Column:
    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.run.isin(
                get(sorted_ngrams, i - 1).run, get(sorted_ngrams, i + 1).run
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(_REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    ngrams = _combine_windows(words, lambda left, right: concat_ws(" ", left, right))
    indexed_ngrams = transform(
        ngrams, lambda ngram, start: struct(ngram.alias("run"), start.alias("start"))
    )
    # If all hashes are distinct, no n-gram is duplicated, so most texts skip the sort.
    num_distinct_hashes = size(
        array_distinct(
            _combine_windows(words, lambda left, right: xxhash64(left, right))
        )
    )
    return (
        when(size(words) <= _REPEAT_WINDOW, 0)
        .when(num_distinct_hashes == size(words) - (_REPEAT_WINDOW - 1), 0)
        .otherwise(
            evaluate_once(
                evaluate_once(sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def _combine_windows(
    values: Column, combine: Callable[[Column, Column], Column], width: int = 1
) -> Column:
    """Return one value per sliding window of ``_REPEAT_WINDOW`` words by recursively combining half-windows.

    ``values`` holds one value per sliding window of ``width`` words.
    """

    def combine_halves(halves: Column) -> Column:
        num_windows = size(halves) - width
        return zip_with(
            F.slice(halves, 1, num_windows),
            F.slice(halves, width + 1, num_windows),
            combine,
        )

    return (
        values
        if width == _REPEAT_WINDOW
        else _combine_windows(evaluate_once(values, combine_halves), combine, 2 * width)
    )
