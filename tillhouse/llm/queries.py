"""Queries that run each corpus operator on a full input table with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    log1p,
    octet_length,
    replace,
    sha1,
    substring_index,
    try_divide,
)

from tillhouse.llm import mixing, quality_rules, sharding, tokenizing, web_archives
from tillhouse.llm.additive_model import AdditiveModel
from tillhouse.llm.embedding_duplicates import find_embedding_duplicates
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.near_duplicates import find_near_duplicates
from tillhouse.llm.quality_classifier import score_quality, train_quality_model
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.sources.inputs import input_path
from tillhouse.sources.scratch import materialize, create_scratch_folder

NUM_SHARDS = 24
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(input_path(data_dir, table))


def plan_production_mix(docs: DataFrame) -> DataFrame:
    """Plan the training mix with a 1.5x word budget and source weights cycling through 5, 2, 1."""
    return mixing.plan_mix(docs, weights=(5, 2, 1), budget=1.5, max_repeats=2)


def train_production_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality model on the labels in ``data_dir``, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they decode back to its text."""
    return tokenizing.encode(_read_texts(spark, data_dir), tokenizing.load_transducer())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 75% similarity threshold."""
    return find_near_duplicates(_read_texts(spark, data_dir))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence of each."""
    return remove_repeated_passages(_read_texts(spark, data_dir))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster near-duplicate embeddings at a cosine similarity threshold of 0.95."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the quality model and flag whether it is in the holdout set."""
    scored = score_quality(
        _read_texts(spark, data_dir), train_production_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_production_mix(read_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality signals against the base rules and the standard policy."""
    signals = materialize(
        quality_rules.compute_quality_signals(read_table(spark, data_dir, "documents"))
    )
    base_failed = ~quality_rules.BASE_POLICY.keeps(col("failure_bits"))
    return quality_rules.apply_policy(signals.withColumn("base_failed", base_failed))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 byte-balanced shards, clustered by length, line count and script.

    All three dimensions are derived from the text, so exact duplicates are co-located.
    """
    text, size = col("text"), octet_length("text")
    line_breaks = size - octet_length(replace(text, lit("\n")))
    dimensions = [log1p(size), log1p(line_breaks), try_divide(size, length(text))]
    assigned = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), dimensions, NUM_SHARDS
    )
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = create_scratch_folder(spark, "archives").path
    web_archives.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = web_archives.read_records(web_archives.read_index(spark, archive_dir))
    digest = coalesce(sha1("payload"), substring_index("stated_digest", ":", -1))
    return records.select(
        "page_id",
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        col("refers_to_page").alias("refers_to"),
    )
