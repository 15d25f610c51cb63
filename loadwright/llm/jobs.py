"""Predefined jobs that run each operator with production settings on the tables in a data directory.

The directory contains ``documents.parquet`` and, for some jobs, a ``labels``, ``benchmark``, ``conversations`` or
``pages`` table. Most jobs output digests instead of full texts or id lists, so runs can be compared cheaply.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.conversations import (
    audit_repairs,
    repair_conversations,
    apply_repairs,
)
from loadwright.llm.credentials import DETECTORS, scan_secrets
from loadwright.llm.decontamination import find_contamination
from loadwright.llm.html_extraction import extract_main_text
from loadwright.llm.packing import tokenize_and_chunk, pack_chunks
from loadwright.llm.pii import pseudonymize_pii
from loadwright.llm.quality import evaluate_quality
from loadwright.llm.ranked_search import rank_documents
from loadwright.llm.scoring import score_documents
from loadwright.llm.sharding import assign_shards
from loadwright.llm.simhash import group_near_duplicates
from loadwright.llm.substring_dedup import remove_repeated_words
from loadwright.llm.suffix_dedup import remove_repeated_bytes
from loadwright.sources.tables import repartition_if_small

logger = logging.getLogger(__name__)

RECORD_HEADER_BYTES = 16
TOKENIZER_NAME = "byte_bpe_50k.json"

# The ".secret" suffix makes Spark redact this setting in logs. Anyone with the key can run a dictionary attack on the
# original values, so the public default is only suitable for testing.
SURROGATE_KEY_SETTING = "spark.loadwright.surrogates.secret"
DEMO_SURROGATE_KEY = "for trials only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def get_surrogate_key(spark: SparkSession) -> str:
    key = spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY)
    if key == DEMO_SURROGATE_KEY:
        logger.warning(
            "Surrogates use a public trial key. Set %s before you publish them.",
            SURROGATE_KEY_SETTING,
        )
    return key


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    return f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER_NAME}"


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to shards whose row counts differ by at most one, and report each record's size and checksum.

    ``law`` identifies this balancing guarantee. ``grown_shard`` is null because a row's assignment after adding a shard
    depends on the other rows, not just its own key.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(text_bytes).cast("bigint") + RECORD_HEADER_BYTES
    records = read_table(spark, data_dir, "documents").withColumns(
        {"size": size, "text_crc32": F.crc32(text_bytes)}
    )
    sharded = assign_shards(records, shards).withColumns(
        {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "home_shard",
    )


def repeated_bytes(
    spark: SparkSession, data_dir: str, min_length: int = 200
) -> DataFrame:
    """Remove all occurrences of long repeated byte strings and report counts and a digest per document."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return remove_repeated_bytes(read_documents(spark, data_dir), min_length).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule statistics and whether it passes the quality filter."""
    evaluated = evaluate_quality(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = 10, slop: int = 2
) -> DataFrame:
    """Report how many words in each document overlap the benchmark, with a count and digest of the matching items.

    ``n_near`` and ``n_near_items`` are the equivalent counts when a match may contain up to ``slop`` extra words.
    """
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(
        read_documents(spark, data_dir), benchmark, window, slop
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "n_near",
        F.size("near_item_ids").cast("bigint").alias("n_near_items"),
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with language models trained on 80% of them, holding out the rest by a hash of the id."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    docs = read_documents(spark, data_dir)
    score_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    ]
    return score_documents(docs, docs.where(~is_held_out)).select(
        "doc_id", is_held_out.alias("held_out"), *score_cols
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with PII replaced by surrogates, along with the replacement count and PII types."""
    pseudonymized = pseudonymize_pii(
        read_documents(spark, data_dir), get_surrogate_key(spark)
    )
    kinds = F.array_join(F.sort_array(F.array_distinct("replaced")), ",")
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("replaced").cast("bigint").alias("n_replaced"),
        kinds.alias("kinds"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's high-confidence secret findings, plus the spans of all findings."""
    strong_kinds = [detector.kind for detector in DETECTORS if detector.strong]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column | str) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*strong_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings("secrets").alias("spans"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize, chunk and pack documents, returning each chunk's training sequence and offset."""
    chunks = tokenize_and_chunk(
        read_documents(spark, data_dir), get_tokenizer_path(tokenizer_dir), capacity
    )
    packed = pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def repeated_words(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    """Deduplicate long word sequences, keeping the first occurrence, and report counts and a digest per document."""
    deduplicated = remove_repeated_words(read_documents(spark, data_dir), window)
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component of near duplicates."""
    grouped = group_near_duplicates(
        read_documents(spark, data_dir), shingle_words, max_distance
    )
    return grouped.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversation rows after applying the minimum-cost repair. ``step`` gives their order."""
    return apply_repairs(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def conversation_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's violations and the edits that repair them."""
    return audit_repairs(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def closest_documents(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """Return the ``top`` documents for each benchmark item, ranked by relevance to its terms."""
    return rank_documents(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), top
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its character count."""
    extracted = extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


JOBS = (
    shard_documents,
    repeated_bytes,
    quality_verdicts,
    benchmark_overlap,
    language_scores,
    surrogate_texts,
    secret_spans,
    packed_pieces,
    repeated_words,
    near_duplicate_groups,
    repaired_conversations,
    conversation_audits,
    closest_documents,
    page_texts,
)
