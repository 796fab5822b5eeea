import os
from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline
from tests.llm.corpus import frame, split_words, text, with_conflicting_columns
from tests.support import run_cases_concurrently, values
from tillhouse.llm import queries, tokenizing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_consumes_previous_stage_output(
    spark, data_dir, tmp_path, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs) or stage(
            spark, docs, sf_dir
        )

    stages = [(name, capture_input(stage)) for name, stage in STAGES.items()]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    corpus_pipeline.main([data_dir, str(tmp_path / "tokens")])
    tokens_df = spark.read.parquet(str(tmp_path / "tokens"))
    assert len({tuple(docs.dtypes) for docs in stage_inputs}) == 1
    _, filtered_pdf, near_deduped_pdf, substring_deduped_pdf, mixed_pdf = (
        docs.toPandas() for docs in stage_inputs
    )

    labels_pdf = queries.read_table(spark, data_dir, "labels").toPandas()
    assert (
        labels_pdf.doc_id.isin(filtered_pdf.doc_id) == labels_pdf.quality
    ).mean() > 0.98
    assert (
        filtered_pdf.text.duplicated().any()
        and not near_deduped_pdf.text.duplicated().any()
    )

    def max_ngram_count(texts) -> int:
        word_lists = map(split_words, texts)
        ngram_hashes = (
            hash(tuple(w[i : i + 50])) for w in word_lists for i in range(len(w) - 49)
        )
        return max(Counter(ngram_hashes).values())

    assert (
        max_ngram_count(near_deduped_pdf.text)
        > 1
        == max_ngram_count(substring_deduped_pdf.text)
    )
    assert (substring_deduped_pdf.n_chars == substring_deduped_pdf.text.str.len()).all()
    words_before, words_after = (
        docs.text.map(split_words).map(len).sum()
        for docs in (substring_deduped_pdf, mixed_pdf)
    )
    assert words_after / words_before == pytest.approx(1.5, abs=0.02)
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], tokenizing.DEFAULT_MODEL)
    expected_ids = sentencepiece.SentencePieceProcessor(model_file=model_file).encode(
        list(mixed_pdf.text)
    )
    assert sorted(values(tokens_df, "doc_id", "token_ids")) == sorted(
        zip(mixed_pdf.doc_id, expected_ids)
    )


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, small_dir):
    rows = [(None,) * 5, (1, "", "en", "a", 0), (2, text(0, 30_000), None, "a", None)]
    rows += [(3, text(1, 80), "en", None, 1)] * 2 + [(4, text(1, 80), "en", None, 1)]
    docs = with_conflicting_columns(
        frame(spark, rows, SCHEMA), "score kept size copies n_words token_ids"
    )
    expected_counts = {
        "minhash_near_dedup": {None: 1, 1: 1, 2: 1, 3: 1},
        "substring_dedup": {None: 1, 1: 1, 2: 1, 3: 2},
        "source_mixing": {2: 1, 3: 4, 4: 2},
        "sentencepiece_encoding": {None: 1, 1: 1, 2: 1, 3: 2, 4: 1},
    }

    def check_stage(name: str) -> None:
        actual_counts = Counter(values(STAGES[name](spark, docs, small_dir), "doc_id"))
        if name in expected_counts:
            assert actual_counts == expected_counts[name]
        else:
            assert (
                actual_counts[None] == actual_counts[1]
                and actual_counts[3] == 2 * actual_counts[4]
            )
        assert STAGES[name](spark, docs.limit(0), small_dir).collect() == []

    run_cases_concurrently(spark, check_stage, [(name,) for name in STAGES])
