"""Train a text quality classifier on labelled documents and score a corpus without a shuffle."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tillhouse.llm.additive_model import AdditiveModel, fit_additive_model
from tillhouse.llm.batches import derive_columns, offsets, to_utf8_bytes
from tillhouse.llm.words import GOLDEN_RATIO_64, TokenizedTexts

# Each class defines one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_|~",
    "brackets": b"()[]{}",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_SHORT_WORD, _LONG_WORD = 3, 20


def extract_text_features(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Compute language-independent features of each full text, in the order the model expects."""
    words, n_texts = TokenizedTexts(texts), len(texts)
    text_ids = words.text_numbers
    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)

    def mean_per_word(values: np.ndarray, ids: np.ndarray = text_ids) -> np.ndarray:
        return np.bincount(ids, values, n_texts) / n_words

    def count_occurrences(
        hashes: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.unique(
            ids << 40 | (hashes >> 24).astype(np.int64), return_counts=True
        )
        return counts, keys >> 40

    bigram_starts = np.flatnonzero(text_ids[:-1] == text_ids[1:])
    first = words.hashes[bigram_starts]
    second = words.hashes[bigram_starts + 1]
    word_counts, word_text_ids = count_occurrences(words.hashes, text_ids)
    bigram_counts, bigram_text_ids = count_occurrences(
        first * GOLDEN_RATIO_64 + second, text_ids[bigram_starts]
    )
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, word_text_ids, word_counts)
    byte_counts = np.array(
        [np.bincount(memoryview(text), minlength=256) for text in texts]
    )
    byte_ratios = byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    return {
        "log_words": np.log1p(words.counts),
        "word_length": np.log1p(mean_per_word(lengths)),
        "short_words": mean_per_word(lengths <= _SHORT_WORD),
        "long_words": mean_per_word(lengths >= _LONG_WORD),
        "repeated_words": mean_per_word(word_counts - 1, word_text_ids),
        "repeated_pairs": mean_per_word(bigram_counts - 1, bigram_text_ids),
        "doubled_words": mean_per_word(first == second, text_ids[bigram_starts]),
        "commonest_word": top_word_counts / n_words,
        **{
            name: byte_ratios[:, list(chars)].sum(axis=1)
            for name, chars in _BYTE_CLASSES.items()
        },
    }


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 50_000
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from the text of the labelled ``docs``.

    Samples at most ``max_training_rows`` documents by id hash, which bounds the broadcast ids and
    the features collected to the driver. Null ids and labels are ignored, duplicate rows count
    once, and conflicting labels are averaged. With no labelled text, the model always scores 0.5.
    """

    def featurize_batch(texts: pa.Array) -> list[pa.Array]:
        matrix = _build_feature_matrix(texts)
        return [
            pa.ListArray.from_arrays(
                offsets([matrix.shape[1]] * len(matrix)), matrix.ravel()
            )
        ]

    sort_keys = [xxhash64("doc_id"), "doc_id"]
    labels_by_id = (
        labels.select("doc_id", col("quality").cast("double"))
        .dropna()
        .groupBy("doc_id")
    )
    sample = (
        labels_by_id.agg(avg("quality").alias("label"))
        .orderBy(*sort_keys)
        .limit(max_training_rows)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    features = derive_columns(
        labelled, ["text"], featurize_batch, "features array<double>"
    )
    table = (
        features.distinct()
        .orderBy(*sort_keys, "features")
        .limit(max_training_rows)
        .toArrow()
    )
    matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table) or 1, -1)
    )
    return fit_additive_model(matrix[: len(table)], table["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a ``score`` column with the predicted probability that each text is high quality.

    The score depends only on the full ``text``, with null treated as empty. An existing ``score``
    is replaced and other columns are preserved. Empty input produces no rows.
    """

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(model.probabilities(_build_feature_matrix(texts)))]

    return derive_columns(docs, ["text"], score_batch, "score double", keep_inputs=True)


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(extract_text_features(to_utf8_bytes(texts)).values()))
