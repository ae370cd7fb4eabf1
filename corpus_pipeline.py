"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact, tokenize.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Edge cases follow the underlying operators: the first stage drops null, empty and short texts, the
second drops duplicate rows, and an empty table passes through all five. Later stages keep any null
or empty texts they receive. Texts are never truncated, and invalid UTF-8 bytes are replaced with
U+FFFD. Extra columns are preserved unless their names collide with the last stage's output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.llm import pieces
from tidegate.llm.decontamination import decontaminate
from tidegate.llm.near_duplicates import drop_near_duplicates
from tidegate.llm.quality_rules import filter_by_quality
from tidegate.llm.queries import default_piece_model_path, vetted_ids
from tidegate.llm.secret_scan import redact_secrets
from tidegate.llm.tables import read_table
from tidegate.session import eager_shuffle_cleanup
from tidegate.storage import temp_table_scope, new_scratch_path, store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using those labelled as good as the reference."""
    return filter_by_quality(docs, vetted_ids=vetted_ids(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    with eager_shuffle_cleanup(spark):
        return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item of the ``benchmark`` table in ``sf_dir``."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids, decoding them as a round-trip check."""
    return pieces.encode(docs, default_piece_model_path())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", blank_out_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage writes its output to shared storage, and its temporary tables are dropped afterwards.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with temp_table_scope(spark), eager_shuffle_cleanup(spark):
            docs = store(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
