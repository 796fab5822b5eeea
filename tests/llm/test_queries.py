"""Tests that run the queries with production settings on the sample tables."""

import html
import re
import zlib

import pandas as pd
import pytest

from tests.llm.corpus import split_words
from tests.support import assert_matches_sql, values
from tillhouse.expected_sql import expected_sql
from tillhouse.llm import queries
from tillhouse.sources.inputs import input_path


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(input_path(data_dir, name))


@pytest.mark.parametrize(
    "name",
    [
        "archived_pages",
        "near_duplicate_documents",
        "near_duplicate_embeddings",
        "rule_verdicts",
    ],
)
def test_query_matches_expected_sql(spark, data_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), expected_sql(name), data_dir
    )


def test_page_text_matches_article_element(spark, data_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(split_words(html.unescape(re.sub("<[^>]*>", " ", inner_html))))

    expected = (
        table(data_dir, "pages")
        .set_index("page_id")
        .html.map(extract_article_text)
        .to_dict()
    )
    assert (
        dict(values(queries.page_texts(spark, data_dir), "page_id", "text")) == expected
    )


def test_tokenization_round_trips_every_document(spark, data_dir):
    round_trip_flags = values(queries.document_tokens(spark, data_dir), "round_trip")
    assert round_trip_flags == [True] * len(table(data_dir, "documents"))


def test_shard_sizes_are_within_one_document_of_the_mean(spark, data_dir):
    assignments_pdf = queries.document_shards(spark, data_dir).toPandas()
    shard_sizes = assignments_pdf.groupby("shard")["size"].sum()
    assert shard_sizes.index.tolist() == list(range(24))
    assert (shard_sizes - shard_sizes.mean()).abs().max() < assignments_pdf[
        "size"
    ].max()


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, data_dir, tmp_path
):
    labels_pdf = table(data_dir, "labels")
    scores_pdf = queries.quality_scores(spark, data_dir).toPandas()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(labels_pdf)
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.97
    is_held_out = labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels_pdf.assign(
        quality=labels_pdf.quality.mask(is_held_out, 1 - labels_pdf.quality)
    ).to_parquet(tmp_path / "labels.parquet")
    table(data_dir, "documents").to_parquet(tmp_path / "documents.parquet")
    assert queries.quality_scores(spark, str(tmp_path)).toPandas().equals(scores_pdf)
