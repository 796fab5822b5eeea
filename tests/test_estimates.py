"""Tests for the error bounds of approximate counts and the exact size of stratified samples."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    log2,
    month,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tests.builders import make_cleaned_sales, make_sale
from tests.support import to_multiset, connect, values
from tillhouse.expected_sql import expand_sql
from tillhouse.operators.queries import sales_cleaned
from tillhouse.operators.sampling import stratified_sample
from tillhouse.plans.queries import approx_assortment_reach
from tillhouse.quality.queries import approx_raw_profile
from tillhouse.reports.estimates import (
    SAMPLE_COLUMNS,
    assortment_sketches,
    sales_sample,
)
from tillhouse.sources.schemas import SALES_FIELDS


def about(count: int):
    return pytest.approx(count, rel=0.03, abs=1)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir", "empty_dir"])
def test_approx_profile_is_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = (
        connect(data_dir)
        .sql(f"SELECT {', '.join(SALES_FIELDS)} FROM sales_raw")
        .fetchall()
    )
    columns = {
        name: [row[i : i + 1] for row in rows] for i, name in enumerate(SALES_FIELDS)
    }
    assert approx_raw_profile(spark, data_dir).collect() == [
        (
            name,
            len(rows),
            sum(None in fields for fields in records),
            sum(
                any(f is not None and not f.strip(" ") for f in fields)
                for fields in records
            ),
            about(len(set(records))),
        )
        for name, records in (columns | {"all_fields": rows}).items()
    ]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_assortment_reach_is_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = expand_sql("""
        SELECT kind, start, count(*), count(DISTINCT (city, sku))
        FROM (
            SELECT
                city, sku,
                unnest(['month', 'year', 'all']) AS kind,
                unnest([month_start, make_date(sale_year, 1, 1), NULL]) AS start
            FROM $sales_cleaned
        )
        GROUP BY 1, 2
    """)
    assert {
        row[:2]: row[2:] for row in approx_assortment_reach(spark, data_dir).collect()
    } == {
        row[:2]: (row[2], about(row[3]))
        for row in connect(data_dir).sql(exact_sql).fetchall()
    }


def test_monthly_sketch_size_is_bounded(spark):
    sku_ids = explode(sequence(lit(1), lit(300_000)))
    high_cardinality_df = make_cleaned_sales(spark, [make_sale()]).withColumn(
        "sku", sku_ids
    )
    assert len(assortment_sketches(high_cardinality_df).first().city_products) < 17_000


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_samples_one_percent_per_city_and_year(spark, request, folder):
    sales = sales_cleaned(spark, request.getfixturevalue(folder))
    sample = sales_sample(sales)
    sizes = Counter(values(sales.select("city", "sale_year"), "city", "sale_year"))
    assert Counter(values(sample, "city", "sale_year", "weight")) == {
        (*stratum, n / math.ceil(n / 100)): math.ceil(n / 100)
        for stratum, n in sizes.items()
    }
    assert to_multiset(sample.drop("weight")) <= to_multiset(
        sales.select(*SAMPLE_COLUMNS)
    )
    assert to_multiset(sales_sample(sales.repartition(5, "sku"))) == to_multiset(sample)


def test_weighted_sample_approximates_population_proportions(spark, data_dir):
    def compute_proportions(df, weight):
        filters = [col("channel") == "Online", month("sale_date") <= 6]
        return tuple(
            df.agg(*(F.sum(when(f, weight)) / F.sum(weight) for f in filters)).first()
        )

    sales = sales_cleaned(spark, data_dir)
    expected = pytest.approx(
        compute_proportions(sales, lit(1)), abs=20 / math.sqrt(sales.count())
    )
    assert compute_proportions(sales_sample(sales), col("weight")) == expected


@pytest.mark.parametrize("one_in", [1, 3, 100])
def test_sample_selects_lowest_hashes_per_stratum(spark, one_in):
    df = spark.range(20_000).withColumn("stratum", floor(log2(col("id") + 1)))
    row_hash = shiftrightunsigned(xxhash64("id", lit(5)), 1)
    sorted_rows = values(df.orderBy(row_hash), "stratum", "id")
    strata = [
        [i for stratum, i in sorted_rows if stratum == target] for target in range(15)
    ]
    expected = [i for ids in strata for i in ids[: math.ceil(len(ids) / one_in)]]
    sample = stratified_sample(df, ["stratum"], "id", one_in, seed=5)
    assert sorted(values(sample, "id")) == sorted(expected)
