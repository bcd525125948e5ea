"""Corpus pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from parcelworth.llm import jobs
from parcelworth.llm.exact_dedup import drop_exact_duplicates
from parcelworth.llm.mixing import mix_sources
from parcelworth.llm.quality import filter_by_quality
from parcelworth.llm.simhash import drop_near_duplicates
from parcelworth.llm.texts import sanitise_text
from parcelworth.sources.storage import resolve_output_dir
from parcelworth.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by a quality classifier trained on the labels in `sf_dir`.

    Null and empty texts are scored like any other. Duplicate rows are all kept or all dropped.
    """
    return filter_by_quality(
        docs, jobs.train_quality_classifier(docs, sf_dir), jobs.MIN_QUALITY
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each SimHash cluster.

    Texts with no words form a single cluster, and duplicate rows are collapsed to one.
    """
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix, emitting each zero, one or two times.

    Null is treated as a separate source. A text with no words gets only its guaranteed copies.
    """
    return mix_sources(docs, jobs.TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether its ids decode to its text. Null text has no tokens."""
    tokens = (
        jobs.load_tokenizer(spark).encode("text", ["ids", "decoded"]).alias("tokens")
    )
    return docs.select("doc_id", "source", "text", tokens).select(
        "doc_id",
        "source",
        size("tokens.ids").cast("long").alias("n_tokens"),
        col("tokens.ids").alias("token_ids"),
        (col("tokens.decoded") == sanitise_text("text").cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output under its stage name.

    `output_dir` defaults to a new directory in shared storage. Empty input produces no rows.
    """
    docs = jobs.read(spark, sf_dir, "documents")
    base_dir = resolve_output_dir(spark, output_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
