import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    generate_words,
    reference_connected_components,
    split_words,
    text,
    with_conflicting_columns,
)
from tests.support import to_multiset, values
from tillhouse.llm.minhash import UNIVERSE_SIZE, MinHash, permutations
from tillhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def shingles(value: str | None) -> set[tuple[str, ...]]:
    words = split_words((value or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_duplicates(texts: list[str | None]) -> Counter:
    shingle_sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = reference_connected_components(range(len(shingle_sets)), edges)
    return Counter(
        (i, len(shingle_sets[i]), component, i == component)
        for i, component in components.items()
    )


def test_signature_is_the_minimum_under_each_circular_shift():
    minhash, (initial_perm, shifted_perms) = MinHash(), permutations(0, 128)
    elements = np.array([np.argmax(initial_perm), 5, 2**63 + 77], np.uint64)
    positions = initial_perm[elements % UNIVERSE_SIZE]
    expected = [
        shifted_perms[(positions + shift) % UNIVERSE_SIZE, 0].min()
        for shift in range(128)
    ]
    assert minhash.signature(elements).tolist() == expected


def test_signature_agreement_approximates_jaccard_similarity():
    minhash, estimates = MinHash(), []
    for seed in range(50):
        words = generate_words(seed, 404)
        shingle_sets = minhash.shingle_sets(
            [" ".join(part).encode() for part in (words[:-50], words[50:])]
        )
        estimates.append(
            np.mean(
                minhash.signature(shingle_sets[0]) == minhash.signature(shingle_sets[1])
            )
        )
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.02)


def test_components_match_brute_force(spark):
    rng = random.Random(0)
    base_words = generate_words("base", 100)
    chain_words = generate_words("chain", 400)
    near_duplicates = [
        " ".join(w + "x" * (rng.random() < 0.05) for w in base_words)
        for _ in range(120)
    ]
    sliding_windows = [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 12)]
    boilerplate = [
        f"{text('notice', 60)} {text(i, rng.randint(5, 40))}" for i in range(120)
    ]
    threshold_cases = [
        text("on", 104),
        text("on", 79),
        text("under", 104),
        text("under", 78),
    ]
    short_texts = [
        "a b",
        "A\tB ",
        "b a",
        "É",
        "é",
        "a b c d e",
        "a b c d",
        None,
        None,
        "",
        " ",
        " ",
    ]
    texts = [
        *near_duplicates,
        *sliding_windows,
        *boilerplate,
        *threshold_cases,
        *short_texts,
        *[text("copy", 30)] * 100,
    ]
    texts += [
        text("long", 40_000),
        text("long", 35_000),
        text("long", 29_000) + text(1, 20_000),
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(documents(spark, enumerate(texts)), block_docs=5)
    assert to_multiset(result_df) == brute_force_near_duplicates(texts)


def test_id_with_multiple_texts_merges_their_components(spark):
    first_text, second_text = text(0, 30), text(1, 30)
    rows = [
        (1, first_text),
        (2, first_text),
        (2, second_text),
        (3, second_text),
        (4, text(2, 30)),
    ]
    actual = values(
        find_near_duplicates(documents(spark, rows)), "doc_id", "component_id"
    )
    assert sorted(actual) == [(1, 1), (2, 1), (2, 1), (3, 1), (4, 4)]


def test_dedup_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    shared_text, other_text = text(0, 30), text(1, 30)
    rows = [
        (None, shared_text),
        (2, shared_text),
        (2, shared_text),
        (3, shared_text),
        (4, None),
        (5, other_text),
        (5, "own"),
    ]
    rows += [
        (None, shared_text),
        (None, other_text),
        (3, shared_text),
        (4, None),
        (6, text(2, 30)),
    ]
    reordered_df = documents(spark, rows).select("text", "doc_id")
    docs = with_conflicting_columns(
        reordered_df, "kept copies component digest n_shingles group"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(values(deduped_df, "doc_id", "text", "kept")) == Counter(
        (*row, "mine") for row in set(rows) - {(3, shared_text)}
    )


def test_dedup_does_not_shuffle_rows_with_unique_ids(spark):
    doc_ids = random.Random(0).sample(range(60), 60)
    deduped_df = drop_near_duplicates(
        documents(spark, [(i, text(i % 50, 30)) for i in doc_ids])
    )
    assert [row.doc_id for row in deduped_df.collect()] == [
        i for i in doc_ids if i < 50
    ]


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
