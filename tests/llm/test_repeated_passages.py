import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    generate_words,
    split_words,
    text,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.llm.chunking import chunk_texts, gear_hashes, select_candidate_chunks
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.words import TokenizedTexts


def digests(words: list[str], passage_words: int = 50) -> set[int]:
    return set(
        chunk_texts(TokenizedTexts([" ".join(words).encode()]), passage_words).digests
    )


def brute_force_deduplicate_passages(texts: list[str]) -> list[list[str]]:
    """Return the words of each text, excluding those in a previously seen 50-word window."""
    seen, deduplicated = set(), []
    for words in map(split_words, texts):
        duplicate_positions = set()
        for start in range(len(words) - 49):
            if (window := tuple(words[start : start + 50])) in seen:
                duplicate_positions.update(range(start, start + 50))
            seen.add(window)
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return deduplicated


def test_gear_hashes_match_sequential_rolling_hash():
    symbols = np.random.default_rng(0).integers(2**64, size=20, dtype="u8")
    state = 0
    states = []
    for symbol in symbols.tolist():
        states.append(state := ((state << 16) + symbol) % 2**64)
    assert gear_hashes(symbols).tolist() == states[3:]


def test_insertion_changes_only_nearby_chunks():
    words = generate_words(0, 3000)
    before = digests(words)
    after = digests([*words[:100], "inserted", *words[100:]])
    assert len(before) > 200 and len(before - after) <= 6


@pytest.mark.parametrize("length", [12, 13, 50, 51])
def test_passage_shares_a_chunk_regardless_of_context(length):
    for seed in range(200):
        passage = generate_words(seed, length)
        embedded = [
            *generate_words(-seed - 1, seed % 30),
            *passage,
            *generate_words(-seed - 2, seed % 7),
        ]
        assert digests(passage, length) & digests(embedded, length)


@pytest.mark.parametrize("period", [1, 3, 40])
def test_candidate_chunk_count_is_independent_of_periodic_text_length(period):
    def count_candidates(repetitions: int) -> int:
        words = TokenizedTexts([f"{text(period, period)} ".encode() * repetitions])
        return len(select_candidate_chunks(words, chunk_texts(words, 50), 50))

    assert 0 < count_candidates(200) == count_candidates(2000) < 30


def test_deduplication_matches_brute_force(spark):
    rng = random.Random(0)
    passages = [
        text(f"shared {i}", size)
        for i, size in enumerate([13, 30, 49, 50, 51, 80, 400])
    ]
    texts = [
        "\n".join(
            f"{text((i, part), rng.randint(1, 60))} {rng.choice(passages)}"
            for part in range(rng.randint(1, 3))
        )
        for i in range(150)
    ]
    base_words = generate_words("edited", 600)
    texts += [
        " ".join(base_words),
        " ".join([*base_words[:200], "x", *base_words[200:240], *base_words[241:]]),
    ]
    texts += [
        "again " * 500,
        "a b c " * 300,
        *[texts[0]] * 60,
        *[text("long", 30_000)] * 2,
    ]
    rows = (
        remove_repeated_passages(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [split_words(row.text) for row in rows] == brute_force_deduplicate_passages(
        texts
    )
    for row, original in zip(rows, texts):
        assert row.n_words - row.removed_words == len(split_words(row.text))
        assert row.removed_words or row.text == original


def test_removes_duplicate_passage_despite_earlier_partial_match(spark):
    texts = []
    for seed in range(20):
        passage = generate_words(seed, 56)
        texts.append(
            " ".join(
                [
                    *generate_words((seed, 0), 30),
                    *passage[4:52],
                    *generate_words((seed, 1), 30),
                ]
            )
        )
        texts += [
            " ".join([*generate_words((seed, copy), 30), *passage]) for copy in (2, 3)
        ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, enumerate(texts))
    ).orderBy("doc_id")
    assert [row.removed_words for row in deduplicated_df.collect()] == [0, 0, 56] * 20


def test_deduplication_matches_brute_force_on_repeatedly_edited_copies(spark):
    rng = random.Random(1)
    variants = [generate_words("ancestor", 300)]
    for i in range(300):
        words = list(rng.choice(variants))
        for _ in range(rng.randint(1, 4)):
            edit_pos = rng.randrange(len(words))
            excerpt_start = rng.randrange(len(words))
            excerpt = words[excerpt_start : excerpt_start + rng.randint(10, 70)]
            words[edit_pos : edit_pos + 1] = rng.choice(
                [generate_words(i, 2), excerpt, ["la"] * (i % 60)]
            )
        variants.append(words)
    texts = [" ".join(words) for words in rng.sample(variants, len(variants))]
    deduplicated_df = remove_repeated_passages(
        documents(spark, enumerate(texts))
    ).orderBy("doc_id")
    assert [
        split_words(row.text) for row in deduplicated_df.collect()
    ] == brute_force_deduplicate_passages(texts)


def test_preserves_columns_and_whitespace_in_edge_case_rows(spark):
    shared, unique = text(0, 60), text(1, 60)
    cases = {
        (None, f" first\t{shared}\n"): (f" first\t{shared}\n", []),
        (1, f"é  b {shared}\n\nc "): ("é  b\n\nc ", [(2, 62)]),
        (2, shared.replace(" ", "\r\n") + " end"): ("end", [(0, 60)]),
        (2, shared): ("", [(0, 60)]),
        (3, None): (None, []),
        (4, " \n"): (" \n", []),
        (5, unique): (unique, []),
    }
    docs_df = with_conflicting_columns(
        documents(spark, [*cases, *cases]), "doc row runs source removed_words"
    )
    deduplicated_df = remove_repeated_passages(docs_df)
    assert deduplicated_df.columns[:-3] == docs_df.drop("removed_words").columns
    actual = values(deduplicated_df, "doc_id", "runs", "text", "removed_spans")
    assert Counter((*row[:3], *map(tuple, row[3])) for row in actual) == {
        (doc_id, "mine", expected_text, *spans): 2
        for (doc_id, _), (expected_text, spans) in cases.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
