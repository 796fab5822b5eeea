"""Extract the main text from web pages by minimum-cut labelling of their blocks.

A linear classifier predicts each block's log odds of being content, which set the capacity of its
edge to the source or sink. Consecutive blocks and DOM siblings are connected by edges whose
capacity grows with proximity. The minimum cut therefore keeps a short line or a single link between
two paragraphs, and drops a sentence surrounded by menus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, posexplode, tanh

from tillhouse.llm.batches import derive_columns, to_utf8_bytes
from tillhouse.llm.block_features import Features, extract_block_features
from tillhouse.llm.html_blocks import Block, Element, parse_blocks
from tillhouse.llm.min_cut import solve_min_cut
from tillhouse.sources.scratch import materialized

# Hand-tuned because no labelled pages were available; use ``fit_weights`` to refine them if you
# have some. The boilerplate penalty outweighs all positive signals, including neighbouring blocks.
WEIGHTS = Features(
    constant=-2.5,
    length=1.5,
    ends_sentence=0.4,
    link_share=-5.0,
    headline=2.0,
    notice_wording=-5.0,
    in_furniture=-20.0,
    in_content=0.5,
    outside_landmark=-3.0,
    in_main_region=5.5,
)

# DOM distances between blocks are capped at this many steps.
_MAX_TREE_DISTANCE = 8

# Integer capacities avoid rounding errors in the max-flow computation.
_CAPACITY_SCALE = 100
_NEWTON_STEPS = 100


def extract_main_text(
    pages: DataFrame, weights: Features = WEIGHTS, smoothness: float = 1.0
) -> DataFrame:
    """Replace the ``html`` column with the extracted ``text`` and its length, ``n_chars``.

    The text is the content blocks in document order, joined by single spaces. ``smoothness`` is the
    penalty, in log odds, for labelling two adjacent paragraphs differently. No shuffle is needed.

    Pages are parsed in full, however long or malformed. Null or empty HTML, or a page without
    content, yields an empty string. Duplicate rows are preserved. Existing ``text`` and ``n_chars``
    columns are overwritten, and all others pass through, including nulls. Empty input returns no
    rows.
    """

    def extract_batch(html_array: pa.Array) -> list[pa.Array]:
        texts = [
            extract_page_text(html, weights, smoothness)
            for html in _decode_strings(html_array)
        ]
        return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

    return derive_columns(pages, ["html"], extract_batch, "text string, n_chars long")


def extract_page_text(
    html: str, weights: Features = WEIGHTS, smoothness: float = 1.0
) -> str:
    """Extract the main text from a single page."""
    elements, blocks = parse_blocks(html)
    logits = [
        sum(map(mul, weights, features))
        for features in extract_block_features(elements, blocks)
    ]
    edges = [
        (src, dst, round(proximity * smoothness * _CAPACITY_SCALE))
        for src, dst, proximity in _neighbour_edges(blocks)
    ]
    labels = solve_min_cut([round(logit * _CAPACITY_SCALE) for logit in logits], edges)
    return " ".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def fit_weights(
    pages: DataFrame, prior: Features = WEIGHTS, reg_param: float = 1.0
) -> Features:
    """Fit block weights by logistic regression on pages with ``html`` and ground-truth ``text``.

    A block is labelled as content if it appears in ``text``. ``reg_param`` is the strength of L2
    regularization towards ``prior``, which is returned if no page is labelled.
    """

    def build_examples(html_array: pa.Array, text_array: pa.Array) -> list[pa.Array]:
        examples = map(
            _build_training_rows,
            _decode_strings(html_array),
            _decode_strings(text_array),
        )
        return [pa.array(examples, pa.list_(pa.list_(pa.float64())))]

    labelled_df = pages.select("html", "text").dropna()
    training_df = derive_columns(
        labelled_df, ["html", "text"], build_examples, "blocks array<array<double>>"
    )
    weights, n_features = np.array(prior), len(prior)
    label, *features = (col("block")[i] for i in range(n_features + 1))
    with materialized(
        training_df.select(explode("blocks").alias("block"))
    ) as blocks_df:
        for _ in range(_NEWTON_STEPS):
            prob = (1 + tanh(sum(map(mul, features, weights.tolist())) / 2)) / 2
            terms = [
                label - prob,
                *(prob * (1 - prob) * feature for feature in features),
            ]
            by_feature = blocks_df.select(
                "block", posexplode(array(*features))
            ).groupBy("pos")
            sums = np.zeros((n_features, n_features + 1))
            for i, *row in by_feature.agg(
                *(F.sum(col("col") * t) for t in terms)
            ).collect():
                sums[i] = row
            gradient = sums[:, 0] - reg_param * (weights - prior)
            step = np.linalg.solve(
                sums[:, 1:] + reg_param * np.eye(n_features), gradient
            )
            weights += step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1 / _CAPACITY_SCALE:
                return Features(*weights.tolist())
    raise RuntimeError(f"the block weights did not settle in {_NEWTON_STEPS} steps")


def _decode_strings(values: pa.Array) -> Iterator[str]:
    return (value.decode(errors="replace") for value in to_utf8_bytes(values))


def _build_training_rows(html: str, text: str) -> list[list[float]]:
    """Return ``[label, *features]`` per block, with label 1 if the block appears in ``text``."""
    (elements, blocks), padded_text = parse_blocks(html), f" {text} "
    block_features = zip(blocks, extract_block_features(elements, blocks))
    return [
        [float(f" {block.text} " in padded_text), *map(float, features)]
        for block, features in block_features
    ]


def _neighbour_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges to each block's predecessor and, if not adjacent, previous sibling."""
    last_child = {}
    for index, block in enumerate(blocks):
        box = block.element.box
        if index:
            yield index - 1, index, 2 / max(
                2, _tree_distance(blocks[index - 1].element.box, box)
            )
        if (sibling := last_child.get(box.parent, index)) < index - 1:
            yield sibling, index, 0.5
        last_child[box.parent] = index


def _tree_distance(first: Element, second: Element) -> int:
    """Return the capped path length between two block-level elements via their common ancestor."""
    distance = 0
    while first is not second and distance < _MAX_TREE_DISTANCE:
        if first.depth < second.depth:
            first, second = second, first
        first, distance = first.parent.box, distance + 1
    return distance
