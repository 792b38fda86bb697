"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input directory containing
``labels`` and ``benchmark``. Every stage except the last preserves its input columns. See each
operator for how it handles nulls, empty and long texts, ties, duplicate rows and empty tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from hemline.llm.decontamination import decontaminate
from hemline.llm.frames import read_table, small_batches
from hemline.llm.jaccard_join import drop_near_duplicates
from hemline.llm.line_dedup import dedup_lines
from hemline.llm.packing import pack_documents
from hemline.llm.queries import (
    train_quality_model_from_labels,
    tokenizer_path,
    with_checksums,
)
from hemline.operators.barriers import filter_without_pushdown
from hemline.sources.workspace import materialize, release, materialize_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on trusted vs. unlabelled examples.

    If no document is labelled as good, there are no positive examples and all documents are kept.
    """
    with small_batches(spark):
        model = train_quality_model_from_labels(
            docs, read_table(spark, sf_dir, "labels")
        )
        return materialize(model.keep_good(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and recompute ``n_chars``.

    Documents that lose all their words are dropped, as are remnants of near-duplicates, which the
    next stage could no longer detect. Documents that had no words pass through unchanged.
    """
    docs_with_row = docs.select("doc_id", "text", struct("*").alias("row"))
    deduplicated = dedup_lines(docs_with_row, drop_remnants=True)
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return filter_without_pushdown(
        deduplicated, (col("n_removed") == 0) | col("text").rlike(r"\S")
    ).select(
        *(
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% of five-word shingles shared)."""
    with small_batches(spark):
        return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    with small_batches(spark):
        return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the segments with their token ids."""
    with small_batches(spark):
        return with_checksums(materialize(pack_documents(docs, tokenizer_path())))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage.

    A stage's input and intermediate tables are released once its output is materialized.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize_result(partial(stage, spark, docs, sf_dir))
        release(previous)
    return docs
