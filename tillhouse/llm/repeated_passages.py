"""Deduplicate passages across and within documents, keeping the first occurrence of each.

Texts are split into content-defined chunks, and only the chunk digests are shuffled. A run of
chunks that first occurred elsewhere forms the core of a duplicate passage. Chunk boundaries do not
align with passage boundaries, so a second pass deduplicates, also by digest, the passage-length
windows that cross either boundary of a run or of its source.

The result is the same as comparing every window. A duplicate window contains a chunk of some run,
so it is either inside that run or crosses one of its boundaries. Its first occurrence is not inside
any run, so it crosses either the same boundary in the source or the boundary of another run.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    lag,
    struct,
)

from tillhouse.llm.batches import derive_columns, to_utf8_bytes
from tillhouse.llm.chunking import (
    GEAR_WORDS,
    Chunks,
    chunk_texts,
    max_cut_spacing,
    min_chunk_words,
    select_candidate_chunks,
    build_windows,
    windows_of_repetitive_texts,
)
from tillhouse.llm.words import TokenizedTexts
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize, materialized

# A zero-based, half-open range of word indices within a text.
Span = tuple[int, int]

_RESULT_COLUMNS = ("n_words", "removed_words", "removed_spans")
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_RANGES_SCHEMA = "ranges array<struct<digest long, start int, end int>>"


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove duplicate passages of at least ``min_words`` words, keeping the first occurrence.

    Occurrences are ordered by ``doc_id`` (nulls first), then by position in the text. Words must
    match exactly, but whitespace between them is ignored. Every row is returned with its updated
    ``text``, its original ``n_words``, its ``removed_words`` count, and ``removed_spans`` as word
    index ranges. Existing columns with these names are overwritten; all others are preserved.

    Texts with no duplicate passage, including null, blank and very long ones, are unchanged. A
    fully duplicated text becomes empty. Rows with the same id and text are treated as one document
    and get the same result; different texts with the same id are ordered by hash. Empty input
    returns no rows.
    """
    if min_words < 3 * GEAR_WORDS:
        raise ValueError(f"passages must have at least {3 * GEAR_WORDS} words")
    texts = docs.select(_document_key().alias("doc"), "text")
    with materialized(_extract_chunks(texts, min_words)) as chunks:
        runs = materialize(_runs(_find_duplicate_ranges(chunks)))
    with materialized(
        _build_boundary_windows(runs, texts, min_words)
    ) as boundary_windows:
        long_runs = runs.filter(col("end") - col("start") >= min_words)
        duplicates = long_runs.unionByName(
            _find_duplicate_ranges(boundary_windows)
        ).groupBy("doc")
        spans_by_doc = materialize(
            duplicates.agg(collect_list(array("start", "end")).alias("spans"))
        )
    input_df = docs.drop(*_RESULT_COLUMNS)
    # Pack the caller's columns into a struct to avoid name collisions with internal columns.
    packed = input_df.select(
        struct("*").dropFields("text").alias("row"), "text", _document_key()
    )
    joined = (
        packed.toDF("row", "text", "doc").join(spans_by_doc, "doc", "left").drop("doc")
    )
    deduplicated = _remove_passages(joined, min_words).select(
        "row.*", "text", *_RESULT_COLUMNS
    )
    return input_df.limit(0).unionByName(deduplicated, allowMissingColumns=True)


def _document_key() -> Column:
    """Build a sort key that distinguishes documents even when ids are null or duplicated."""
    return struct("doc_id", F.hash("text").alias("version"))


def _to_list_arrays(ranges: Chunks, indices: np.ndarray) -> list[pa.Array]:
    """Convert the ranges at ``indices`` to an Arrow array with one list per text."""
    columns = [ranges.digests[indices], ranges.starts[indices], ranges.ends[indices]]
    structs = pa.StructArray.from_arrays(columns, ["digest", "start", "end"])
    return [pa.ListArray.from_arrays(np.searchsorted(indices, ranges.first), structs)]


def _extract_chunks(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the ``digest``, ``start`` and ``end`` of each ``doc``'s candidate chunks."""

    def compute(values: pa.Array) -> list[pa.Array]:
        chunks = chunk_texts(words := TokenizedTexts(to_utf8_bytes(values)), min_words)
        return _to_list_arrays(
            chunks, select_candidate_chunks(words, chunks, min_words)
        )

    return derive_columns(texts, ["text"], compute, _RANGES_SCHEMA).select(
        "doc", inline("ranges")
    )


def _find_duplicate_ranges(ranges: DataFrame) -> DataFrame:
    """Return ranges that appear in multiple documents, excluding the first occurrence of each.

    The first occurrence is in document ``source``, at word index ``start + shift``.
    """
    digests = ranges.groupBy("digest").agg(
        F.min(struct("doc", "start")).alias("first"), F.max("doc").alias("last")
    )
    shared_digests = materialize(digests.filter("first.doc != last").drop("last"))
    return (
        ranges.join(shared_digests, "digest")
        .selectExpr(
            "doc", "start", "end", "first.doc AS source", "first.start - start AS shift"
        )
        .filter("doc != source OR shift != 0")
    )


def _runs(duplicates: DataFrame) -> DataFrame:
    """Merge duplicate ranges into runs that are contiguous in both the document and its source."""
    # Chunk ends are non-decreasing, so each chunk either extends the previous one or starts a run.
    window = Window.partitionBy("doc", "source", "shift").orderBy("start")
    is_run_start = col("start") > lag("end", default=-1).over(window)
    return (
        duplicates.withColumn("opens_run", is_run_start)
        .withColumn("run", count_if("opens_run").over(window))
        .groupBy("doc", "source", "shift", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _build_boundary_windows(
    runs: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Build the windows that contain a chunk of a run or of its source and cross its boundary.

    Each source is read once, regardless of how many documents duplicate it, and has at most two
    boundaries per chunk.
    """

    def build_start_ranges(doc_col: str, shift: Column | int) -> list[Column]:
        """Return the range of window start positions for each of the run's two boundaries."""
        start = col("start") + shift
        end = col("end") + shift
        left = array(start - max_cut_spacing(min_words) + 1, start)
        right = array(end - min_words + 1, end - min_chunk_words(min_words) + 1)
        return [
            struct(col(doc_col).alias("doc"), bounds.alias("zone"))
            for bounds in (left, right)
        ]

    def compute(values: pa.Array, ranges_by_text: pa.Array) -> list[pa.Array]:
        words = TokenizedTexts(to_utf8_bytes(values))
        is_start = np.zeros(len(words.starts), bool)
        for text_idx, text_ranges in enumerate(ranges_by_text.to_pylist()):
            for low, high in text_ranges:
                is_start[words.of(text_idx)][max(0, low) : high] = True
        windows = build_windows(words, is_start, min_words)
        return _to_list_arrays(windows, np.flatnonzero(~windows.recurring()))

    start_ranges = runs.select(
        inline(
            array(
                *build_start_ranges("doc", 0),
                *build_start_ranges("source", col("shift")),
            )
        )
    )
    ranges_by_doc = materialize(
        start_ranges.groupBy("doc").agg(collect_set("zone").alias("zones"))
    )
    matched_texts = join_lookup(texts, ranges_by_doc, ["doc"], "inner")
    windows_by_doc = derive_columns(
        matched_texts, ["text", "zones"], compute, _RANGES_SCHEMA
    )
    return windows_by_doc.select("doc", inline("ranges"))


def _remove_passages(docs: DataFrame, min_words: int) -> DataFrame:
    def compute(values: pa.Array, cross_doc_spans: pa.Array) -> list[pa.Array]:
        texts = to_utf8_bytes(values)
        words, removed_spans = TokenizedTexts(texts), []
        for text_idx, spans in enumerate(
            _add_intra_document_repeats(words, cross_doc_spans.to_pylist(), min_words)
        ):
            removed_spans.append(_merge_spans(spans))
            if spans:
                word_bounds = np.stack(
                    [words.starts[words.of(text_idx)], words.ends[words.of(text_idx)]]
                )
                texts[text_idx] = _remove_spans(
                    texts[text_idx],
                    *word_bounds - words.origins[text_idx],
                    removed_spans[-1],
                )
        return [
            pa.array(texts, pa.binary(), mask=np.asarray(values.is_null())).view(
                pa.string()
            ),
            pa.array(words.counts),
            pa.array(
                [sum(end - start for start, end in spans) for spans in removed_spans],
                pa.int64(),
            ),
            pa.array(removed_spans, _SPANS_TYPE),
        ]

    schema = """text string, n_words long, removed_words long,
        removed_spans array<struct<start int, end int>>"""
    return derive_columns(docs, ["text", "spans"], compute, schema)


def _add_intra_document_repeats(
    words: TokenizedTexts, cross_doc_spans: list[list | None], min_words: int
) -> list[list[Span]]:
    """Extend each text's spans with windows that already occurred earlier in the same text."""
    windows = windows_of_repetitive_texts(
        words, chunk_texts(words, min_words), min_words
    )
    spans = [text_spans or [] for text_spans in cross_doc_spans]
    is_duplicate = windows.recurring()
    for text_idx, start in zip(
        windows.text_numbers()[is_duplicate].tolist(),
        windows.starts[is_duplicate].tolist(),
    ):
        spans[text_idx].append((start, start + min_words))
    return spans


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged = []
    for start, end in sorted(map(tuple, spans)):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray, spans: list[Span]
) -> bytes:
    """Remove each span and the whitespace on one side, keeping the side with more line breaks."""
    segments, offset = [], 0
    for span_start, span_end in spans:
        left = ends[span_start - 1] if span_start else 0
        right = starts[span_end] if span_end < len(starts) else len(text)
        segments.append(text[offset:left])
        if span_start and span_end < len(starts):
            gaps = text[left : starts[span_start]], text[ends[span_end - 1] : right]
            segments.append(max(gaps, key=lambda gap: gap.count(b"\n")))
        offset = right
    return b"".join([*segments, text[offset:]])
