"""Builders for small test inputs. All values are synthetic, including the malformed ones."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import clean_catalog, clean_sales
from tillhouse.operators.enrichment import enrich_sales
from tillhouse.sources.schemas import INPUT_SCHEMAS, SALES_FIELDS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_SALE = ("2024-03-01", "SKU0001", "online", "Arden", "card", "0", "0", "500")


def make_sale(*values: str | None, **fields: object) -> dict:
    """Build a valid online sale, overriding leading fields by position and others by keyword."""
    return (
        dict(zip(SALES_FIELDS, _DEFAULT_SALE))
        | dict(zip(SALES_FIELDS, values))
        | fields
    )


def product(
    sku: str | None, name: str | None, price: str | None, **fields: object
) -> dict:
    return {"sku": sku, "sku_name": name, "sku_price": price, **fields}


CATALOG = [
    product("SKU0001", "Wall plug", "2,999"),
    product("SKU0003", "Desk mouse", "3,000"),
    product("SKU0009", "Cell 5,000mAh", "7,999.99"),
    product("SKU0011", "Wrist unit", "8,000"),
    product("SKU0021", "Unlisted", None),
]


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input schema. The leading ID column defaults to the row number."""
    columns = [column.split() for column in INPUT_SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    rows_with_ids = [
        {schema.names[0]: row_id, **row} for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_ids, schema)


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def make_cleaned_sales(spark: SparkSession, sales: Iterable[Mapping]) -> DataFrame:
    return clean_sales(frame(spark, "sales_raw", sales))


def make_cleaned_catalog(
    spark: SparkSession, catalog: Iterable[Mapping] = CATALOG
) -> DataFrame:
    return clean_catalog(frame(spark, "sku_details_raw", catalog))


def enriched(
    spark: SparkSession, sales: Iterable[Mapping], catalog: Iterable[Mapping] = CATALOG
) -> DataFrame:
    return enrich_sales(
        make_cleaned_sales(spark, sales), make_cleaned_catalog(spark, catalog)
    )


def add_parquet_file(folder: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet file to a table in the data directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), table_dir / ".unfinished")
    (table_dir / ".unfinished").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def create_data_dir(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Create a data directory with the given tables, leaving all other input tables empty."""
    for table_name in INPUT_SCHEMAS:
        add_parquet_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def generate_edge_case_tables(seed: int = 7, size: int = 1500) -> dict[str, list[dict]]:
    """Generate tables with nulls, ties, duplicates, malformed values, skew and a missing year."""
    choose = random.Random(seed).choice
    days = [
        start + timedelta(offset)
        for start in (date(2020, 2, 25), date(2022, 12, 20), date(2023, 12, 27))
        for offset in (0, 1, 2, 3, 4, 5, 11, 12, 13, 45)
    ]
    date_formats = ["%Y-%m-%d"] * 6 + [
        " %Y-%m-%d ",
        "%Y/%m/%d",
        "%Y%m%d",
        "%m/%d/%Y",
        "%Y-%m-%d 7:5:59",
    ]
    skus = [
        "SKU0001",
        "sku0001 ",
        "SKU0003",
        "SKU0004",
        "SKU0009",
        "SKU0011",
        "SKU0020",
    ]
    skus += ["SKU0021", "SKU9999", " SKU0001", "", None]
    cities = [
        "Arden",
        "Arden ",
        "ARDEN",
        'Old "Brook", East',
        "Čerín",
        " Dale",
        "",
        None,
    ]
    flags = ["0"] * 6 + ["1", "1", "TRUE", " false ", "-1", "00", "yes", "", None]
    prices = [
        "2,999",
        "3,000",
        "3000.00",
        "7,999.995",
        "0",
        "-15.5",
        "to follow",
        "",
        None,
    ]

    def random_timestamp() -> datetime | None:
        day = datetime.combine(choose(days), datetime.min.time())
        return choose([day, day + timedelta(hours=23), day + timedelta(days=9), None])

    def random_sale() -> dict:
        date_str = choose(days).strftime(choose(date_formats))
        return make_sale(
            choose([date_str] * 20 + ["2023-02-29", "2024-07", "", None]),
            choose(skus),
            choose(["online", "instore", "ONLINE ", "InStore", " online", None]),
            choose(cities),
            choose(["cash", "card", "COD ", "bt", "card\t", None]),
            choose(flags),
            choose(flags + ["1"] * 4),
            choose(
                [
                    "0",
                    "500",
                    "500",
                    " +250 ",
                    "-500",
                    "2147483647",
                    "2147483648",
                    "4.5",
                    None,
                ]
            ),
            _loaded_at=random_timestamp(),
            _source_file=choose(["a.csv", "b.csv", "A.csv", None]),
        )

    sales = [random_sale() for _ in range(size)] + [make_sale("2023-12-31")] * (
        size // 2
    )
    sales += [random_sale() | {"city": f"Hamlet {n % 9}"} for n in range(30)]
    sales += [
        row | {"_source_file": name} for name in ("c", "d", "e") for row in sales[:20]
    ]
    sales += [
        make_sale("2024-05-05", "SKU9999", "phone", "Eastfold", None, None, None, None)
    ]
    updates = [
        random_sale()
        | {"update_id": update_id, "_row_id": choose([5, choose(range(1, 2 * size))])}
        for update_id in range(1, size)
    ]
    catalog = [
        *CATALOG,
        product("sku0003 ", "Desk mouse", "3,000"),
        product("SKU0004", "Desk mouse", "0"),
        product("SKU0011", None, "9,100.5"),
        product("SKU0050", "Never sold", "on request"),
        product(None, "No code", "120"),
    ]
    return {
        "sales_raw": [row | {"_row_id": row_id} for row_id, row in enumerate(sales, 1)],
        "sales_updates": updates + updates[::10],
        "sku_details_raw": [
            row | {"_loaded_at": random_timestamp()} for row in catalog
        ],
        "sku_revisions": [
            product(
                choose(skus),
                choose(["Renamed", None]),
                choose(prices),
                _loaded_at=random_timestamp(),
            )
            for _ in range(200)
        ],
    }
