"""Queries that run the corpus operators on an input folder's tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad

from hemline.llm.decontamination import flag_contaminated
from hemline.llm.frames import read_table
from hemline.llm.html_extraction import extract_main_text
from hemline.llm.jaccard_join import JaccardConfig, link_documents
from hemline.llm.language_model import train_language_model
from hemline.llm.line_dedup import dedup_lines
from hemline.llm.packing import pack_documents
from hemline.llm.quality_classifier import MIN_SCORE, QualityModel, train_quality_model
from hemline.llm.quality_rules import evaluate_quality_rules
from hemline.llm.simhash import SimHashConfig, cluster_by_fingerprint
from hemline.llm.warc import read_warc, write_warc
from hemline.sources.workspace import resolve_output_folder

TOKENIZER_FILE = "byte_bpe_50k.json"


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on six of seven folds."""
    docs = read_table(spark, input_dir, "documents")
    held_out = in_fold(2, 7)
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.summary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def jaccard_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity of three-word shingles."""
    return link_documents(
        read_table(spark, input_dir, "documents"), JaccardConfig(3, 90)
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report each one's closest match."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def warc_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    archive_path = resolve_output_folder(spark, output_dir).path
    write_warc(read_table(spark, input_dir, "pages"), archive_path)
    return read_warc(spark, archive_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute document statistics and flag outliers within each language and source."""
    return evaluate_quality_rules(read_table(spark, input_dir, "documents"))


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    pieces = pack_documents(read_table(spark, input_dir, "documents"), tokenizer_path())
    return with_checksums(pieces).drop("ids")


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    return dedup_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% ``held_out`` fold."""
    docs = read_table(spark, input_dir, "documents")
    held_out = in_fold(0, 5)
    model = train_quality_model_from_labels(
        docs.filter(~held_out), read_table(spark, input_dir, "labels")
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, input_dir, "pages"))


def simhash_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents by the SimHash of their three-word shingles, within Hamming distance 2."""
    clustered = cluster_by_fingerprint(
        read_table(spark, input_dir, "documents"), SimHashConfig(3, 2)
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return clustered.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def train_quality_model_from_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a quality model on ``docs``, using those labelled ``quality = 1`` as positives."""
    return train_quality_model(docs, labels.filter("quality = 1").select("doc_id"))


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer file used for packing, by default in ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids so that copies can be verified."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )
