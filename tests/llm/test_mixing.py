import random
from collections import Counter

import pytest

from tests.llm.corpus import frame, with_conflicting_columns
from tests.support import to_multiset, values
from tillhouse.llm.mixing import (
    apply_mix,
    apply_pivotal_step,
    plan_mix,
    compute_source_targets,
)

SCHEMA = "doc_id long, source string, text string"


def collect_source_targets(spark, sizes: dict, weights, budget: float) -> dict:
    sizes_df = frame(spark, sizes.items(), "source string, size long")
    return dict(
        values(compute_source_targets(sizes_df, weights, budget, 2), "source", "target")
    )


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    sizes = {"B": 10, "a": 130, "b": 500, "é": 0, None: 360}
    assert collect_source_targets(spark, sizes, (5, 2, 1), 1.5) == pytest.approx(
        {"B": 20, "a": 260, "b": 500, "é": 0, None: 720}
    )
    assert collect_source_targets(
        spark, sizes, {"b": 1, None: 3}, 0.4
    ) == pytest.approx({"B": 0, "a": 0, "b": 100, "é": 0, None: 300})
    assert collect_source_targets(spark, sizes, [1], 9) == {
        source: 2 * size for source, size in sizes.items()
    }


@pytest.mark.parametrize(
    "first, second", [((0.3, 5), (0.3, 5)), ((1.9, 100), (1.2, 7))]
)
def test_pivotal_step_rounds_one_document_and_preserves_word_count_and_expectation(
    first, second
):
    mean_copies, n_draws = 0, 10_000
    for draw in range(n_draws):
        pair = [{"copies": copies, "size": size} for copies, size in (first, second)]
        apply_pivotal_step(*pair, (draw + 0.5) / n_draws)
        assert any(doc["copies"] % 1 == 0 for doc in pair)
        total_words = sum(doc["copies"] * doc["size"] for doc in pair)
        assert abs(total_words - first[0] * first[1] - second[0] * second[1]) < 1e-9
        mean_copies += pair[0]["copies"] / n_draws
    assert mean_copies == pytest.approx(first[0], abs=1e-3)


def test_source_totals_are_within_half_a_document_of_target_for_any_partitioning(
    spark, configure
):
    rng = random.Random(0)
    rows = [(i, rng.choice("abccccd"), "w " * rng.randint(1, 60)) for i in range(1500)]
    docs = frame(spark, rows, SCHEMA)
    plan_df = plan_mix(docs, (5, 2, 1), budget=1.0, fan_in=16)
    plan_pdf = plan_df.toPandas()
    for _, source_pdf in plan_pdf.groupby("source"):
        assert abs(source_pdf.taken.sum() - source_pdf.target.max()) <= 30
        assert (
            abs(source_pdf.copies - source_pdf.target / source_pdf.source_size) < 1
        ).all()
    downsampled_pdf = plan_pdf[plan_pdf.source == "c"]
    for _, length_bucket in downsampled_pdf.groupby(downsampled_pdf["size"] > 30):
        sampling_rate = length_bucket.target / length_bucket.source_size
        assert length_bucket.copies.mean() == pytest.approx(
            sampling_rate.max(), abs=0.06
        )
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert to_multiset(
        plan_mix(docs.repartition(5), (5, 2, 1), budget=1.0, fan_in=16)
    ) == to_multiset(plan_df)


def test_edge_case_rows_are_planned_and_replicated(spark):
    rows = [(1, "a", None), (2, "a", " \n"), (3, "a", "w " * 50_000), (4, "blank", "")]
    rows += [
        (None, None, "x y"),
        (None, None, "x y z"),
        *[(5, None, "p q")] * 2,
        (5, None, None),
    ]
    docs = with_conflicting_columns(
        frame(spark, rows, SCHEMA), "size copies target node copy_number"
    )
    plan_df = plan_mix(docs, [1], budget=2)
    assert Counter(values(plan_df, "doc_id", "size", "source_size", "taken")) == {
        (1, 0, 50_000, 0): 1,
        (2, 0, 50_000, 0): 1,
        (3, 50_000, 50_000, 100_000): 1,
        (4, 0, 0, 0): 1,
        (None, 2, 9, 4): 1,
        (None, 3, 9, 6): 1,
        (5, 2, 9, 4): 2,
        (5, 0, 9, 0): 1,
    }
    assert Counter(
        values(apply_mix(docs, plan_df), "doc_id", "copy_number", "copies")
    ) == {
        (doc_id, copy_number, "mine"): count
        for doc_id, count in [(3, 1), (None, 2), (5, 2)]
        for copy_number in (1, 2)
    }


def test_empty_input_returns_empty_mix(spark):
    docs = frame(spark, [], SCHEMA)
    assert apply_mix(docs, plan_mix(docs, [1])).collect() == []
