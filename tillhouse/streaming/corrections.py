"""Process a stream of late and corrected sales to restate revenue and match returns to sales.

Any sale can be corrected at any time, so the state these jobs need grows with sales volume. It is
therefore kept in stored tables, sorted by ID, rather than in the executors' state store.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, datediff, every, lit

from tillhouse.functions.parsing import parse_flag
from tillhouse.operators.cleaning import clean_sales
from tillhouse.operators.joins import fits_broadcast, salted_join
from tillhouse.operators.restatement import monthly_revenue
from tillhouse.operators.versions import build_id_range_filter
from tillhouse.plans.corrections import IncrementalMarts
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.scratch import materialized
from tillhouse.streaming.batches import StreamJob, append_idempotent

_SALE_COLUMNS = ("_row_id", "sale_date", "sku", "city")
_NOTICE_COLUMNS = ("update_id", "_row_id", "return_date")


def maintain_restated_revenue(
    warehouse: Warehouse,
    raw_df: DataFrame,
    catalog_df: DataFrame,
    updates_df: DataFrame,
) -> StreamJob:
    """Maintain the daily mart and the monthly ``restated_revenue`` from the ``updates_df`` stream.

    The first call initializes the tables from the static sales in ``raw_df``.
    """
    marts = IncrementalMarts(warehouse, raw_df, catalog_df)

    def publish_revenue() -> None:
        warehouse.table("restated_revenue").replace(
            monthly_revenue(warehouse.read("daily_sales"))
        )

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        marts.apply(batch_df)
        publish_revenue()

    if not warehouse.table("restated_revenue").exists():
        marts.start()
        publish_revenue()
    return StreamJob(warehouse, "restated_revenue", updates_df, process_batch)


def match_returns(
    warehouse: Warehouse, raw_df: DataFrame, updates_df: DataFrame, max_days: int = 30
) -> StreamJob:
    """Append to ``return_matches`` each return notice that follows its sale within ``max_days``.

    Both inputs are streams. Either side of a match may arrive first, with no limit on the delay.
    """
    sales_df = clean_sales(raw_df, warehouse.rules).filter(
        ~col("is_returned").eqNullSafe(True)
    )
    notices_df = updates_df.filter(
        parse_flag(col("return_flag")) & col("_loaded_at").isNotNull()
    )
    candidates = sales_df.select(*_SALE_COLUMNS).unionByName(
        notices_df.withColumn("return_date", col("_loaded_at").cast("date")).select(
            *_NOTICE_COLUMNS
        ),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        candidates_table = warehouse.table("return_candidates")
        columns = {
            "batch": lit(batch),
            "is_notice": col("update_id").isNotNull().cast("int"),
        }
        append_idempotent(candidates_table, batch_df.withColumns(columns), batch)
        with _find_new_matches(candidates_table.read(), batch) as pairs_df:
            days = datediff("return_date", "sale_date")
            eligible_df = pairs_df.filter(days.between(0, max_days))
            matches_df = eligible_df.select(
                "update_id", *_SALE_COLUMNS, "return_date", days.alias("days_to_return")
            )
            append_idempotent(warehouse.table("return_matches"), matches_df, batch)

    return StreamJob(warehouse, "return_matches", candidates, process_batch, large=True)


@contextmanager
def _find_new_matches(candidates: DataFrame, batch: int) -> Iterator[DataFrame]:
    """Yield the notice-sale pairs first matched in this batch, deduplicating resent notices.

    Earlier rows are filtered to the ID ranges that could match, which skips most old files.
    """
    is_new = col("batch") == batch
    is_notice = col("is_notice") == 1
    in_new_sale_range = build_id_range_filter(candidates.filter(is_new & ~is_notice))
    in_range_df = candidates.filter(
        in_new_sale_range | build_id_range_filter(candidates.filter(is_new & is_notice))
    )
    sales_df = in_range_df.filter(~is_notice).select(
        *_SALE_COLUMNS, is_new.alias("new_sale")
    )
    deduped_df = (
        in_range_df.filter(is_notice)
        .groupBy(*_NOTICE_COLUMNS)
        .agg(every(is_new).alias("new_notice"))
    )
    with materialized(
        deduped_df.filter(col("new_notice") | in_new_sale_range)
    ) as notices_df:
        if fits_broadcast(notices_df):
            pairs_df = broadcast(notices_df).join(sales_df, "_row_id")
        else:
            pairs_df = salted_join(notices_df, sales_df, ["_row_id"], "inner")
        yield pairs_df.filter(col("new_sale") | col("new_notice"))
