import math
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col, floor

from tests.llm.corpus import frame, text, with_conflicting_columns
from tests.support import to_multiset, values
from tillhouse.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, text string, x double, kind string"


def test_shards_are_balanced_when_a_third_of_rows_are_duplicates(spark):
    rng = random.Random(0)
    rows = [
        (i, text(i, rng.randint(1, 9)), rng.random(), "ab"[i % 2]) for i in range(2000)
    ]
    rows += [(i, "one text for all these", 0.5, "a") for i in range(2000, 3000)]
    total_bytes = sum(len(row[1].encode()) + 8 for row in rows)
    docs_df = frame(spark, rows, SCHEMA)
    assignments_pdf = assign_shards(
        docs_df, ["x", "kind"], target_bytes=total_bytes // 7 + 1
    ).toPandas()
    assert sorted(assignments_pdf.doc_id) == list(range(3000))
    assert sorted(set(assignments_pdf.shard)) == list(range(7))
    for _, shard in assignments_pdf.groupby("shard"):
        assert abs(shard["size"].sum() * 7 / total_bytes - 1) < 0.015
        assert sorted(shard.slot) == list(range(len(shard)))


def test_grid_is_split_into_quadrants_regardless_of_partitioning(spark):
    docs_df = frame(spark, [(i, f"{i:02}", i % 8, None) for i in range(64)], SCHEMA)
    dimensions = ["x", floor(col("doc_id") / 8) * 1000]
    assignments_df = assign_shards(docs_df, dimensions, shards=4)
    assert dict(values(assignments_df, "doc_id", "shard")) == {
        i: 2 * (i % 8 >= 4) + (i >= 32) for i in range(64)
    }
    assert to_multiset(
        assign_shards(docs_df.repartition(3), dimensions, shards=4)
    ) == to_multiset(assignments_df)


def test_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    rows = [
        (None, None, None, None),
        (1, "", math.nan, ""),
        (2, "é" * 100_000, math.inf, "a"),
    ]
    rows += [(3, "twin", 1.0, "b")] * 3
    docs_df = with_conflicting_columns(
        frame(spark, rows, SCHEMA), "shard slot size point key doc text_crc32"
    )
    assignments_df = assign_shards(docs_df, ["x", "kind"], shards=4)
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    assert Counter(values(assignments_df, "doc_id", "size", "text_crc32")) == Counter(
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert len(set(values(assignments_df, "shard", "slot"))) == len(rows)
    assert len(set(values(assignments_df.where("doc_id = 3"), "shard"))) == 1
    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    written_rows = pq.read_table(tmp_path / "shards").to_pylist()
    assert Counter(
        (row["doc_id"], row["shard"], row["size"]) for row in written_rows
    ) == Counter((*row, "mine") for row in values(assignments_df, "doc_id", "shard"))


def test_empty_input_returns_no_assignments(spark):
    assert assign_shards(frame(spark, [], SCHEMA), ["x"], shards=24).collect() == []
