"""Licence detection by hashing normalised text.

Copies of a licence differ in case, punctuation, line wrapping, comment markers, copyright lines and spelling. After
normalisation they are identical, so a hash join on their digest finds them. Whole texts are looked up to detect
licence files, and whole paragraphs and lines to detect notices. Matching is exact: a sentence that only mentions a
licence does not match, and neither does a licence with a changed word.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    btrim,
    col,
    concat,
    create_map,
    explode,
    from_json,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from vasculum.functions.evaluation import prevent_inlining
from vasculum.llm.known_licenses import (
    HEADER_PREFIXES,
    LICENSE_NAMES,
    LICENSE_TEXTS,
    NOTICE_PREFIXES,
    load_long_license_texts,
)

# Maps variants that mean the same in a licence to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgment": "acknowledgement",
    "authorised": "authorized",
    "copyright owner": "copyright holder",
    "distributed under": "licensed under",
    "https": "http",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "programme": "program",
    "released under": "licensed under",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "under the": "under",
    "whilst": "while",
}

# These patterns expect lowercase text with a leading newline. A copyright line needs a year or the copyright symbol,
# so that a wrapped sentence that happens to begin with "copyright notice" is not stripped.
_LINE_START_PATTERN = r"\n[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE_PATTERN = r"(?:copyright[ \t]*+(?:\(c\)|©|[\[<{]|\d)|©|\(c\)[ \t]*+\d{4}).*+(?:\W++all rights reserved)?"
_LIST_NUMBER_PATTERN = r"\(?(?:[1-9]\d?|[a-u])[.)](?=[ \t]++\p{L})"
_VERSION_PATTERN = r" (?:version |v ?)(?=\d)| (?<=\d )0 "


def normalize_license_text(text: Column) -> Column:
    """Normalise text to lowercase, single-spaced words in their canonical spellings.

    Copyright lines and list numbers are stripped. "Version 2.0", "v2" and "2" normalise to the same value. Nulls are
    preserved.
    """
    return _standardize_spellings(
        _normalize_words(_strip_copyright_and_numbering(text))
    )


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Load the default catalogue (``license_id``, ``text``) of about a thousand notices, licences and headers."""
    notices = [
        (license_id, f"{prefix} {name}")
        for license_id, names in LICENSE_NAMES.items()
        for name in (license_id, *names)
        for prefix in NOTICE_PREFIXES
    ]
    titled_texts = [
        (license_id, f"{title}\n{text}")
        for license_id, text in LICENSE_TEXTS.items()
        for name in LICENSE_NAMES.get(license_id, ())
        for title in (name, f"The {name}")
    ]
    catalogue_json = json.dumps(
        [
            *notices,
            *LICENSE_TEXTS.items(),
            *titled_texts,
            *HEADER_PREFIXES,
            *load_long_license_texts(),
        ]
    )
    entries = explode(from_json(lit(catalogue_json), "array<array<string>>"))
    return (
        spark.range(1)
        .select(entries.alias("entry"))
        .selectExpr("entry[0] AS license_id", "entry[1] AS text")
    )


def find_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return one row per match: ``doc_id``, ``license_id``, ``unit`` (text, paragraph or line) and 0-based ``number``.

    ``catalogue`` has ``license_id`` and ``text`` columns; union a full licence list with the default one to detect
    more licences. A text listed under two ids matches both. Paragraphs are delimited by lines without a letter or
    digit, and a unit that spans its whole text or paragraph is reported once. Null and empty texts never match,
    duplicate rows produce duplicate matches, and other columns are ignored.
    """
    if catalogue is None:
        digests = broadcast(_hash_licenses(load_known_licenses(docs.sparkSession)))
    else:
        digests = _hash_licenses(catalogue)

    text = col("stripped")
    paragraphs = F.filter(
        split(text, r"\n[^\p{L}\p{N}]*\n"), lambda part: part.rlike(r"[\p{L}\p{N}]")
    )
    lines = F.filter(split(text, "\n"), lambda part: part.rlike(r"[\p{L}\p{N}]"))
    multiline_paragraphs = transform(
        "paragraphs", lambda part: when(btrim(part, lit("\r\n")).contains("\n"), part)
    )
    units = create_map(
        *(lit("text"), array(text)),
        *(lit("paragraph"), when(size("paragraphs") > 1, multiline_paragraphs)),
        *(lit("line"), when(size("lines") > 1, col("lines"))),
    )
    return (
        docs.select(
            "doc_id",
            prevent_inlining(_strip_copyright_and_numbering(col("text"))).alias(
                "stripped"
            ),
        )
        .select(
            "*",
            inline(array(struct(paragraphs.alias("paragraphs"), lines.alias("lines")))),
        )
        .select("doc_id", explode(units).alias("unit", "parts"))
        .select("doc_id", "unit", posexplode("parts").alias("number", "part"))
        .select(
            "doc_id",
            "unit",
            "number",
            prevent_inlining(_normalize_words(col("part"))).alias("words"),
        )
        .select(
            "doc_id",
            "unit",
            "number",
            prevent_inlining(sha2(_standardize_spellings(col("words")), 256)).alias(
                "digest"
            ),
        )
        .join(digests, "digest")
        .select("doc_id", "license_id", "unit", "number")
    )


def _hash_licenses(catalogue: DataFrame) -> DataFrame:
    normalized = catalogue.select(
        "license_id",
        prevent_inlining(normalize_license_text(col("text"))).alias("wording"),
    )
    return (
        normalized.filter("wording <> ''")
        .select("license_id", sha2("wording", 256).alias("digest"))
        .distinct()
    )


def _strip_copyright_and_numbering(text: Column) -> Column:
    lowercased = concat(lit("\n"), replace(lower(text), lit("&"), lit(" and ")))
    return regexp_replace(
        lowercased,
        f"{_LINE_START_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN})",
        "\n",
    )


def _normalize_words(text: Column) -> Column:
    """Pad the text and collapse non-alphanumeric characters so that every word has one space on either side."""
    return regexp_replace(concat(lit(" "), text, lit(" ")), r"[^\p{L}\p{N}]+", " ")


def _standardize_spellings(words: Column) -> Column:
    def replace_variant(acc: Column, variant: str) -> Column:
        return replace(
            acc, lit(f" {variant} "), lit(f" {EQUIVALENT_SPELLINGS[variant]} ")
        )

    standardized = regexp_replace(
        reduce(replace_variant, EQUIVALENT_SPELLINGS, words), _VERSION_PATTERN, " "
    )
    has_variant = words.rlike(rf" (?:{'|'.join(EQUIVALENT_SPELLINGS)}|v?\d)")
    return trim(when(has_variant, standardized).otherwise(words))
