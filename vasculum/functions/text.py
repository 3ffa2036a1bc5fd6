"""Tokenize and normalize free text and names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    expr,
    lit,
    split,
    trim,
)

from vasculum.columns import quoted

# Accent folding for search: maps each base letter to its accented variants.
ACCENTS = {
    "a": "àáâãäå",
    "c": "ç",
    "e": "èéêë",
    "i": "ìíîï",
    "n": "ñ",
    "o": "òóôõöø",
    "u": "ùúûü",
    "y": "ýÿ",
}
_ACCENTED_CHARS = "".join(ACCENTS.values())
_UNACCENTED_CHARS = "".join(base * len(accented) for base, accented in ACCENTS.items())
_ACCENT_TRANSLATE_ARGS = f"'{_ACCENTED_CHARS}', '{_UNACCENTED_CHARS}'"


def tokens(*columns: str) -> Column:
    """Split the columns into lowercase, accent-folded alphanumeric search tokens, preserving order.

    Null values produce no tokens, and no token spans two columns.
    """
    text = f"concat_ws(' ', {', '.join(map(quoted, columns))})"
    # Accent folding is the slowest step, so skip it for ASCII text (one byte per character).
    normalized = f"IF(length({text}) = octet_length({text}), lower({text}), translate(lower({text}), {_ACCENT_TRANSLATE_ARGS}))"
    return expr(rf"regexp_extract_all({normalized}, r'[\p{{L}}\p{{N}}]+', 0)")


def phrase(column: str) -> Column:
    """Normalize text to space-separated search tokens, or an empty string if it has none."""
    return array_join(tokens(column), " ")


def tokenize_name(column: str) -> Column:
    """Split a family name on hyphens and Unicode whitespace into distinct lowercase tokens.

    Accents and apostrophes are preserved. A leading or trailing hyphen produces an empty token.
    """
    name = quoted(column)
    stripped = rf"regexp_replace(lower({name}), r'(?U)^\s++|(?<!\s)\s++\z', '')"
    name_tokens = (
        rf"array_distinct(split(regexp_replace({stripped}, r'(?U)[-\s]+', '-'), '-'))"
    )
    return expr(
        rf"IF({name} NOT RLIKE r'(?U)[-\s]', array(lower({name})), {name_tokens})"
    )


def names_match(left: str, right: str) -> Column:
    """Check whether two family names share a token, e.g. ``Smith`` and ``Smith-Jones``. Never returns null."""
    return coalesce(
        arrays_overlap(tokenize_name(left), tokenize_name(right)), lit(False)
    )


def split_distinct_items(column: Column | str) -> Column:
    """Split a semicolon-delimited string into distinct, trimmed, non-empty items."""
    return array_distinct(array_remove(split(trim(column), " *; *"), ""))
