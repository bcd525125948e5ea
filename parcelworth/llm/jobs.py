"""Jobs that run the corpus operators with production settings on a directory of tables.

The directory contains the Parquet tables `documents` (doc_id, text, source), `labels` (doc_id,
quality) and `embeddings` (vec_id, embedding, label). Each job returns one row per input row. Large
outputs are reported as SHA-256 digests, so runs can be compared without transferring the corpus.
"""

import os
from collections.abc import Sequence
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from parcelworth.llm.byte_pairs import BytePairTokenizer
from parcelworth.llm.embedding_dedup import find_similar_vectors
from parcelworth.llm.exact_dedup import TextIndex
from parcelworth.llm.language_model import score_documents
from parcelworth.llm.mixing import MixConfig, plan_mix
from parcelworth.llm.personal_data import find_personal_data
from parcelworth.llm.quality import QualityClassifier, fit_quality_classifier
from parcelworth.llm.secret_scan import GENERIC_RULES, scan_for_secrets
from parcelworth.llm.simhash import find_near_duplicates
from parcelworth.llm.substring_dedup import remove_repeated_passages

RANK_FILE = "byte_bpe_50k.tiktoken"
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIN_QUALITY = 0.7
TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_copies=2)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 6/7 of the corpus."""
    return score_documents(
        read(spark, data_dir, "documents"), ~_is_held_out(7), order=3
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    tokens = load_tokenizer(spark, tokenizer_dir).encode("text", ["packed", "decoded"])
    encoded_df = read(spark, data_dir, "documents").select(
        "doc_id", tokens.alias("tokens")
    )
    return encoded_df.select(
        "doc_id",
        expr("octet_length(tokens.packed) DIV 4").alias("n_tokens"),
        sha2("tokens.packed", 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read(spark, data_dir, "documents")
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups_df = find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, and report word counts."""
    deduped_df = remove_repeated_passages(read(spark, data_dir, "documents"), window=13)
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label, linking those with cosine similarity >= 0.93."""
    return find_similar_vectors(
        read(spark, data_dir, "embeddings"), 0.93, within="label"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan_df = plan_mix(read(spark, data_dir, "documents"), TRAINING_MIX)
    return plan_df.select(
        "document.doc_id", "size", "source_size", "target", "taken", "copies"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id to keep."""
    return TextIndex(spark).add(read(spark, data_dir, "documents")).drop("identity")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with a quarter of the labels held out for testing."""
    docs = read(spark, data_dir, "documents")
    score = train_quality_classifier(docs, data_dir).score("text").alias("score")
    scored_df = docs.select("doc_id", _is_held_out(4).alias("held_out"), score)
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """List the secrets in each document. The counts and digest cover only the generic rules."""
    kinds = [rule.kind for rule in GENERIC_RULES]
    findings_df = scan_for_secrets(read(spark, data_dir, "documents"), ledger_dir)
    generic_spans = F.filter("secrets", lambda secret: secret.kind.isin(kinds))
    return findings_df.select(
        "doc_id", *_build_span_report_columns(col("secrets"), generic_spans, kinds)
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII in each document. The counts and digest cover only spans flagged `certain`."""
    findings_df = find_personal_data(read(spark, data_dir, "documents"))
    certain_spans = F.filter("spans", lambda span: span.certain)
    kinds = ["email", "ip", "card", "phone"]
    return findings_df.select(
        "doc_id", *_build_span_report_columns(col("spans"), certain_spans, kinds)
    )


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Fit the quality classifier on the training split of the labeled documents."""
    labels_df = read(docs.sparkSession, data_dir, "labels")
    return fit_quality_classifier(docs, labels_df.filter(~_is_held_out(4)))


def load_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairTokenizer:
    """Load the tokenizer from a local directory or URI, defaulting to $TOKENIZER_DIR."""
    location = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    location = (
        location if urlparse(location).scheme else f"file://{Path(location).resolve()}"
    )
    return BytePairTokenizer.from_file(spark, f"{location}/{RANK_FILE}")


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the test fold, out of `num_folds` hash-based folds."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 2


def _build_span_report_columns(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    def serialize_spans(span_array: Column) -> Column:
        parts = transform(
            span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]
