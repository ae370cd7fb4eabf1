"""Queries that run the corpus operators with default settings on full tables in a directory."""

from __future__ import annotations

import os
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.llm import personal_data, pieces, secret_scan
from tidegate.llm.content_archive import ContentArchive
from tidegate.llm.decontamination import flag_contaminated
from tidegate.llm.licenses import scan_licenses
from tidegate.llm.near_duplicates import jaccard_join
from tidegate.llm.page_archive import archive_pages, list_pages
from tidegate.llm.quality_model import fit_quality_model, grade_documents
from tidegate.llm.quality_rules import evaluate_quality
from tidegate.llm.simhash import simhash_components
from tidegate.llm.spans import summarise_spans
from tidegate.llm.tables import read_table
from tidegate.llm.warc_files import read_warc, write_warc
from tidegate.llm.whitening import whitening_report
from tidegate.session import eager_shuffle_cleanup
from tidegate.storage import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"


def default_piece_model_path() -> str:
    """Return the URI of the default SentencePiece model under ``TOKENIZER_DIR``."""
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {PIECE_MODEL}")
    return (Path(tokenizer_dir).absolute() / PIECE_MODEL).as_uri()


def vetted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ``doc_id`` of documents labelled high quality, used to learn language profiles."""
    return (
        read_table(spark, tables_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark and report the overlap in words."""
    docs, benchmark = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the licence names and notices in each document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the spans of plaintext or encoded credentials in each document."""
    doc_spans = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))
    return summarise_spans(doc_spans, secret_scan.BASE_KINDS)


def document_tokens(
    spark: SparkSession, tables_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pieces.encode(docs, model_path or default_piece_model_path())


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is likely to have the top grade.

    Grades are derived from the labels: 0 for toxic, 1 for non-toxic but low quality, and 2 for good.
    """
    docs, labels = (
        read_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    grade = F.when(F.col("toxic") == 1, 0).when(
        F.col("toxic") == 0, 1 + F.col("quality")
    )
    return grade_documents(
        docs, fit_quality_model(docs, labels.withColumn("grade", grade))
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count."""
    with eager_shuffle_cleanup(spark):
        return jaccard_join(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, export the archive as WARC files, and list the exported pages."""
    scratch_dir = new_scratch_path(spark, "web-archive")
    archive = ContentArchive(spark, f"{scratch_dir}/archive")
    with eager_shuffle_cleanup(spark):
        archive_pages(
            read_table(spark, tables_dir, "pages"), archive, datetime.now(timezone.utc)
        )
        write_warc(archive.records(), f"{scratch_dir}/warc")
        return list_pages(read_warc(spark, f"{scratch_dir}/warc"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    docs = read_table(spark, tables_dir, "documents")
    return evaluate_quality(docs, vetted_ids=vetted_ids(spark, tables_dir))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the spans of personal data (PII) in each document."""
    doc_spans = personal_data.scan_personal_data(
        read_table(spark, tables_dir, "documents")
    )
    return summarise_spans(doc_spans, personal_data.BASE_KINDS)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each valid embedding's whitened values on the top four principal components."""
    return whitening_report(read_table(spark, tables_dir, "embeddings"))


def simhash_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate cluster."""
    clusters = simhash_components(read_table(spark, tables_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
