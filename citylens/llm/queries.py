"""Queries that run each operator with its production parameters on a full table in a data directory."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm import pii, secret_scan
from citylens.llm.decontamination import find_contamination
from citylens.llm.frames import load, load_benchmark, load_texts
from citylens.llm.lm_scoring import score_documents, train_language_model
from citylens.llm.order_minhash import find_near_duplicate_classes
from citylens.llm.packing import pack_pieces
from citylens.llm.quality import score_quality, train_quality_model
from citylens.llm.substring_dedup import remove_repeated_substrings
from citylens.llm.tokens import tokenize_documents
from citylens.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from citylens.session import spread

SEQUENCE_TOKENS = 2_048
TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# DuckDB reference implementation of ``benchmark_overlap``, not designed to scale. The tests compare the two.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, width, unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN starts]) AS passage
    FROM (SELECT *, least(len(words), 13) AS width, range(1, len(words) - width + 2) AS starts FROM texts)
    WHERE doc_id IS NULL AND width > 0
), stretches AS (
    SELECT doc_id, unnest(starts) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN starts]) AS passage
    FROM (SELECT *, range(1, len(words) - width + 2) AS starts FROM texts, (SELECT DISTINCT width FROM windows))
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT CAST(item_id AS VARCHAR))) AS items
    FROM (SELECT *, unnest(range(start, start + width)) AS word FROM stretches JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` into pieces and add ``ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_documents(docs, tokenizer_file, SEQUENCE_TOKENS, by_word=True)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = tokenize_with_checksums(spread(load(spark, data_dir, "documents")))
    return pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def _build_span_report(
    docs_with_spans: DataFrame, base_kinds: Sequence[str]
) -> DataFrame:
    """Report each document's span count per base kind, a SHA-256 digest of those spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return docs_with_spans.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets and linked weak credential matches in each document."""
    docs_with_spans = secret_scan.find_secrets(load_texts(spark, data_dir))
    return _build_span_report(
        docs_with_spans, [pattern.kind for pattern in secret_scan.STRONG_PATTERNS]
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    docs_with_spans = pii.find_pii(load_texts(spark, data_dir))
    return _build_span_report(
        docs_with_spans,
        [recogniser.kind for recogniser in pii.HIGH_CONFIDENCE_RECOGNISERS],
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, with a seventh of the documents held out from training."""
    docs = load_texts(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    contamination = find_contamination(
        load_texts(spark, data_dir), load_benchmark(spark, data_dir)
    )
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    n_items = F.size("item_ids").cast("bigint").alias("n_items")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        F.sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the rules and a quality model trained on ``labels``."""
    docs = load_texts(spark, data_dir)
    return score_quality(
        docs, train_quality_model(docs, load(spark, data_dir, "labels"))
    ).drop("text")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 100-byte substrings that occur earlier in the corpus."""
    return remove_repeated_substrings(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed, according to ``URL_RULES`` or a model trained on their labels."""
    classified_pages = filter_urls(
        load(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "ratio", "risk"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate class of each document."""
    return find_near_duplicate_classes(load_texts(spark, data_dir))
