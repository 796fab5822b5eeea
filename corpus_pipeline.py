"""From raw documents to training tokens: filter, deduplicate twice, mix and tokenize.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage
but the last returns the ``documents`` schema and drops any extra input columns. Empty input
produces empty output at every stage, and texts are never truncated.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillhouse.llm import queries, tokenizing
from tillhouse.llm.mixing import apply_mix
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.quality_classifier import score_quality
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.session import build_session
from tillhouse.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string, and duplicate rows get the same score.
    """
    model = queries.train_production_quality_model(spark, sf_dir)
    scored_df = score_quality(docs.select(DOCUMENT_COLUMNS), model)
    return scored_df.filter(col("score") >= queries.MIN_QUALITY_SCORE).drop("score")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster and drop duplicate rows.

    Documents with no words or a null ID are not clustered and are retained.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each long passage and update ``n_chars`` on changed rows.

    Documents that lose all their words are dropped. Those already null or blank are unchanged.
    """
    deduped_df = remove_repeated_passages(docs.select(DOCUMENT_COLUMNS))
    is_modified = col("removed_words") > 0
    return (
        deduped_df.filter(~is_modified | (col("removed_words") < col("n_words")))
        .withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
        .select(DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of the word count.

    Upsampling duplicates rows. Documents with no words are dropped, and a null source is treated
    as a separate source.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return apply_mix(docs, queries.plan_production_mix(docs)).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs, checked by a round trip. Null text has no tokens."""
    return tokenizing.encode(
        docs.select(DOCUMENT_COLUMNS), tokenizing.load_transducer()
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the tokenized output.

    Each stage's output is materialized as Parquet in the shared scratch directory and read back by
    the next, so losing an executor only requires rerunning its tasks for the current stage.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the tokens as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the tokens")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)
    run(build_session(args.local), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
