"""Queries that run each corpus operator, with its default settings, on a full input table.

The input folder contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``pages``
(``page_id``, ``url``, ``html``) and ``benchmark`` (``item_id``, ``text``). Every result has one row per input row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat_ws,
    expr,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from vasculum.functions.evaluation import prevent_inlining
from vasculum.llm.bpe import Tokenizer, with_round_trip
from vasculum.llm.decontamination import with_leaks
from vasculum.llm.frames import checkpoint_and_clean_shuffle
from vasculum.llm.jaccard import cluster_near_duplicates
from vasculum.llm.language_id import fit_language_model, with_language
from vasculum.llm.licenses import find_licenses
from vasculum.llm.line_dedup import delete_repeated_lines
from vasculum.llm.quality import (
    draw_sample,
    text_metrics_struct,
    build_default_rules,
    with_quality_verdict,
)
from vasculum.llm.secret_scan import BASE_DETECTORS, scan_secrets
from vasculum.llm.url_filter import (
    ListedRule,
    classify_urls,
    mine_block_rules,
    with_listed_verdict,
)
from vasculum.llm.vocabulary import default_path, read_ranks
from vasculum.llm.warc_reader import read_warc, with_originals
from vasculum.llm.warc_writer import PAGE_ID_FIELD, write_warc
from vasculum.sources.scratch import new_scratch_path

ENCODING_VOCABULARY = "byte_bpe_50k.tiktoken"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

URL_LIST = (
    ListedRule("allow", "org", "/"),
    ListedRule("block", "example.org", "/es/"),
    ListedRule("block", "example.org", "/en/1"),
    ListedRule("allow", "com", "/fr/"),
    ListedRule("block", "com", "/de/"),
)

_REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def load_default_tokenizer() -> Tokenizer:
    return Tokenizer(read_ranks(default_path(ENCODING_VOCABULARY)))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each record's metadata.

    A revisit record reports the payload size and digest of the response that it ``refers_to``.
    """
    write_warc(
        read_table(spark, folder, "pages"), archive_path := new_scratch_path(spark)
    )
    page_id = col("headers")[PAGE_ID_FIELD.lower()].cast("bigint")
    records = read_warc(spark, archive_path).withColumns(
        {"page_id": page_id, "payload_bytes": length("payload")}
    )
    return with_originals(
        checkpoint_and_clean_shuffle(records.drop("payload")),
        "page_id",
        "payload_bytes",
        "payload_digest",
    ).selectExpr(
        "page_id",
        "bigint(original.payload_bytes) AS payload_bytes",
        "original.payload_digest",
        "record_type",
        "IF(record_type = 'revisit', original.page_id, NULL) AS refers_to",
        "url",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and the smallest id in its cluster at 75% Jaccard similarity."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus, and return each document's remaining text and removed runs."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return delete_repeated_lines(docs, keep_short=False).selectExpr(
        "doc_id",
        "text",
        "aggregate(removed_runs, 0L, (total, run) -> total + run.lines) AS n_removed",
        "removed_runs",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, and the benchmark items it contains with their positions."""
    docs = with_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return docs.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "coalesce(array_max(leaks.similarity), 0) AS similarity",
        "leaks",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licenses as sorted, comma-separated identifiers, or null if it has none."""
    docs = read_table(spark, folder, "documents")
    license_ids = array_join(sort_array(collect_set("license_id")), ",")
    licenses_by_doc = (
        find_licenses(docs)
        .groupBy(col("doc_id").alias("found_in"))
        .agg(license_ids.alias("licenses"))
    )
    joined = docs.join(
        licenses_by_doc, col("doc_id").eqNullSafe(col("found_in")), "left"
    )
    return joined.selectExpr(
        "doc_id", "licenses IS NOT NULL AS has_license", "licenses"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page. Pages that match ``URL_LIST`` provide the training labels for classifying the rest."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = mine_block_rules(
        with_listed_verdict(pages, URL_LIST).selectExpr(
            "url", "verdict = 'block' AS blocked"
        )
    )
    classified = classify_urls(pages, rules, URL_LIST)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, and return the token count and digests of the token ids and decoded bytes."""
    return with_round_trip(
        read_table(spark, folder, "documents"), load_default_tokenizer()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base metrics, whether it is too short or repetitive, and the default rules' verdict."""

    def with_text_metrics(df: DataFrame) -> DataFrame:
        metrics = prevent_inlining(text_metrics_struct(col("text"), _REPORTED_METRICS))
        return df.withColumn("counts", metrics).select("doc_id", "text", "counts.*")

    docs = read_table(spark, folder, "documents")
    rules = build_default_rules(known=_REPORTED_METRICS)
    evaluated = with_quality_verdict(
        with_text_metrics(docs),
        rules,
        sample=checkpoint_and_clean_shuffle(with_text_metrics(draw_sample(docs))),
    )
    base_failed = (rules["too_few_words"] | rules["repeated_passages"]).alias(
        "base_failed"
    )
    return evaluated.select("doc_id", *_REPORTED_METRICS, base_failed, "kept")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, treating sources as owners and documents as repositories.

    The counts and ``base_sha256`` cover the base detectors, ``spans`` all findings and ``live_spans`` the live ones.
    """

    def format_spans(findings: Column | str) -> Column:
        return array_join(
            transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda x: x[field].isin(*values))

    kinds = [detector.kind for detector in BASE_DETECTORS]
    return scan_secrets(
        read_table(spark, folder, "documents"), owner="source", repository="doc_id"
    ).select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_findings("kind", *kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
        format_spans(filter_findings("verdict", "live")).alias("live_spans"),
        size(filter_findings("verdict", "example")).cast("bigint").alias("n_examples"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    model = fit_language_model(
        docs.filter("NOT held_out"), read_ranks(default_path(LANGUAGE_VOCABULARY))
    )
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")
