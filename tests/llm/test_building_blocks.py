import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import frame, reference_connected_components, split_words
from tillhouse.llm import components
from tillhouse.llm.batches import pieces
from tillhouse.llm.components import connected_components
from tillhouse.llm.words import TokenizedTexts
from tillhouse.sources.workers import map_batches


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0é\xa0 \t\n\x0b\r", max_size=40), max_size=6))
def test_tokenization_matches_reference_and_only_equal_words_share_a_hash(texts):
    tokenized = TokenizedTexts([value.encode() for value in texts])
    words = [
        tokenized.data[a:b].tobytes().decode()
        for a, b in zip(tokenized.starts, tokenized.ends)
    ]
    assert [words[tokenized.of(i)] for i in range(len(texts))] == list(
        map(split_words, texts)
    )
    assert (
        len(set(zip(words, tokenized.hashes)))
        == len(set(words))
        == len(set(tokenized.hashes))
    )


def test_long_word_hash_depends_on_every_byte_and_its_position():
    variants = [b"x" * i + b"y" + b"x" * (39 - i) for i in range(40)]
    assert len(set(TokenizedTexts([b" ".join(variants)]).hashes)) == 40


def test_batches_are_chunked_by_size_without_splitting_values():
    batch = pa.record_batch({"text": ["aa", None, "b" * 50, "cc", "dd"]})
    assert [len(chunk) for chunk in pieces([batch, batch.slice(0, 0)], "text", 5)] == [
        2,
        2,
        1,
    ]


@pytest.mark.parametrize("links_per_task", [70, 10_000])
def test_connected_components_of_chain_star_and_pair_graphs(spark, links_per_task):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 800))]
    edges += [(2000, 2001), (2001, 2000), (2000, 2000)]
    edges_df = frame(spark, [*edges, (7, None)], "a long, b long")
    result_df = connected_components(edges_df, links_per_task)
    nodes = {node for edge in edges for node in edge}
    assert sorted(result_df.collect()) == sorted(
        reference_connected_components(nodes, edges).items()
    )


def test_no_single_task_processes_the_whole_graph(spark, monkeypatch):
    def spy_map_batches(df, *args):
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return map_batches(df, *args)

    partition_sizes = []
    chain = random.Random(2).sample(range(60), 60)
    monkeypatch.setattr(components, "map_batches", spy_map_batches)
    result_df = connected_components(
        frame(spark, zip(chain, chain[1:]), "a long, b long")
    )
    assert sorted(result_df.collect()) == [(node, 0) for node in range(60)]
    assert max(partition_sizes) <= 30
