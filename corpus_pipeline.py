"""Clean and tokenize raw documents: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

``TABLES`` is a directory containing the Parquet tables ``documents`` and ``benchmark``. Each stage takes the Spark
session, the previous stage's output, and that directory. Every stage except the last preserves its input columns.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from vasculum.llm.bpe import with_round_trip
from vasculum.llm.decontamination import drop_contaminated
from vasculum.llm.frames import checkpoint_and_clean_shuffle, make_temp_column_name
from vasculum.llm.jaccard import drop_near_duplicates
from vasculum.llm.line_dedup import delete_repeated_lines
from vasculum.llm.quality import drop_low_quality
from vasculum.llm.queries import read_table, load_default_tokenizer
from vasculum.session import get_or_create_session
from vasculum.sources.scratch import release, self_cleaning


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated runs of lines, keeping the first occurrence.

    Modified documents have ``n_chars`` recomputed and are dropped if no words remain.
    """
    runs_col = make_temp_column_name("runs")
    is_unchanged = size(runs_col) == 0
    deduped_df = delete_repeated_lines(docs, column=runs_col, keep_short=False).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(text_length)
        )
    return deduped_df.drop(runs_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster, plus documents with a null id or no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` (empty for null text) and flag whether they decode back to the text."""
    return with_round_trip(
        docs.select("doc_id", "text"), load_default_tokenizer()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded = binary(coalesce(text, '')) AS round_trip_ok",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, checkpointing each result as Parquet in the shared scratch directory.

    After each checkpoint, the stage's intermediate tables and the previous checkpoint are deleted, so the
    directory holds only one stage at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = _run_stage(stage, spark, docs, sf_dir), docs
        release(previous_docs)
    return docs


@self_cleaning
def _run_stage(
    stage: Callable[..., DataFrame], spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return checkpoint_and_clean_shuffle(stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(get_or_create_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
