"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage's output is written as Parquet to shared storage and read back, so losing an executor only reruns
that executor's tasks. All stages except the last return the columns of ``documents``.

Every stage processes texts without truncation and ignores extra columns regardless of name. Nulls in ``lang`` and
``source`` pass through, rows with a null id are evaluated on their text, and empty input produces empty output.
Duplicate rows are processed independently, except in near-dedup, which keeps one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.decontamination import drop_contaminated
from citylens.llm.frames import load, load_benchmark
from citylens.llm.order_minhash import drop_near_duplicates
from citylens.llm.packing import pack_pieces
from citylens.llm.quality import filter_by_quality, train_quality_model
from citylens.llm.queries import SEQUENCE_TOKENS, tokenize_with_checksums
from citylens.llm.secret_scan import redact_secrets
from citylens.session import spread, stage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return spread(docs).select(*DOCUMENT_COLUMNS)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using quality rules and boosted trees trained on ``labels``.

    Null and empty texts are dropped; duplicate rows are kept.
    """
    docs = _prepare_documents(docs)
    return filter_by_quality(
        docs, train_quality_model(docs, load(spark, sf_dir, "labels"))
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(_prepare_documents(docs))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in ``benchmark`` passages. Null and empty texts are kept."""
    return drop_contaminated(_prepare_documents(docs), load_benchmark(spark, sf_dir))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    redacted_df = redact_secrets(_prepare_documents(docs))
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ids and sequence position.

    A null or empty text produces a single EOS token.
    """
    return pack_pieces(
        tokenize_with_checksums(_prepare_documents(docs)), SEQUENCE_TOKENS
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
