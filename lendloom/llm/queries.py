"""Queries that run each corpus operator on a full table with production settings. Each takes ``(spark, data_dir)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, sha2, size

from lendloom.llm import (
    embedding_dedup,
    exact_dedup,
    filter_audit,
    line_dedup,
    lm_scoring,
    minhash_dedup,
    mixing,
    packing,
    pii,
    secret_scan,
    sharding,
    spans,
    toxicity,
)
from lendloom.llm.expressions import text_or_empty
from lendloom.llm.pii_examples import generate_synthetic_examples
from lendloom.llm.tables import is_in_fold, read_table, table_path
from lendloom.session import apply_runtime_settings

MIX_SETTINGS = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}
TOXICITY_THRESHOLD = 0.7
TOXICITY_TEST_FOLD = (3, 1)
PACKING_SETTINGS = {"end_id": 1, "max_length": 2048}


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at a cosine similarity of at least 0.95 and its connected component."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line passages that occurred earlier in the corpus."""
    cleaned = line_dedup.remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document using fixed patterns and a tagger trained on synthetic examples."""
    tagger = pii.train_tagger(generate_synthetic_examples(spark))
    return _build_span_report(
        pii.detect_pii(read_table(spark, data_dir, "documents"), tagger),
        pii.PATTERN_KINDS,
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the id of the copy kept by exact deduplication and its duplicate group's size."""
    apply_runtime_settings(spark)
    decisions = exact_dedup.deduplicate_incrementally(
        spark, table_path(data_dir, "documents")
    )
    return decisions.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix 1.5 times the size of the corpus."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), **MIX_SETTINGS)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_in_fold(*TOXICITY_TEST_FOLD).alias("held_out"), "score", predicted
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~is_in_fold(*TOXICITY_TEST_FOLD)
    )
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2048 tokens, returning a checksum in place of the token ids."""
    chunks = packing.split_into_chunks(
        read_table(spark, data_dir, "documents"), **PACKING_SETTINGS
    )
    sequences = packing.bucket_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return sequences.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "index_in_bucket",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials and random-looking tokens in each document."""
    findings = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(findings, secret_scan.PATTERN_KINDS)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking documents that share 85% of their five-word shingles."""
    return minhash_dedup.find_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(7, 2)
    scores = lm_scoring.score(docs, lm_scoring.train(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight byte-balanced shards, returning a checksum in place of its text."""
    assigned = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), 8, crc32(text_or_empty())
    )
    # Byte-balanced shard boundaries are recomputed whenever the shard count changes, so grown_shard is left null.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id",
        "size",
        col("payload").alias("text_crc32"),
        strategy,
        "shard",
        "slot",
        grown_shard,
    )


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what each of five document filters removes under each of their 120 orderings."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return filter_audit.audit_filter_orders(filter_audit.flag_documents(docs, labels))


def _build_span_report(findings: DataFrame, pattern_kinds: Sequence[str]) -> DataFrame:
    """Return per-kind counts and a digest of the spans matched by fixed patterns, plus all spans formatted as text."""
    all_spans = col("spans")
    return findings.select(
        "doc_id",
        *[
            size(spans.filter_spans_by_kind(all_spans, [kind]))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(
            spans.format_spans(spans.filter_spans_by_kind(all_spans, pattern_kinds)),
            256,
        ).alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
    )
