"""Report delivery-charge and payment rule violations and their cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, greatest, lit

from tillhouse.functions.labels import expected_delivery_charge
from tillhouse.functions.measures import percent
from tillhouse.functions.windows import share_of_total
from tillhouse.rules import (
    DEFAULT_RULES,
    IN_STORE,
    IN_STORE_CHARGE_REASON,
    IN_STORE_COD_REASON,
    ONLINE_CHARGE_REASON,
    Rules,
)

_OUTPUT_COLUMNS = (
    "_row_id",
    "sale_date",
    "sku",
    "channel",
    "city",
    "payment_method",
    "delivery_charges",
)
_ANOMALY_PREDICATE = "delivery_anomaly = 1 OR cod_instore_anomaly = 1"
_REASON_SQL = f"""
    if(
        delivery_anomaly = 1,
        if(channel = '{IN_STORE}', '{IN_STORE_CHARGE_REASON}', '{ONLINE_CHARGE_REASON}'),
        if(cod_instore_anomaly = 1, '{IN_STORE_COD_REASON}', NULL)
    ) AS anomaly_reason
"""

# SQL view definition of ``anomalies``; the ``cleaned`` placeholder is the source table name.
ANOMALIES_SQL = f"SELECT {', '.join(_OUTPUT_COLUMNS)}, {_REASON_SQL} FROM {{cleaned}} WHERE {_ANOMALY_PREDICATE}"


def anomalies(cleaned: DataFrame) -> DataFrame:
    """Return flagged sales with their reason. The delivery reason takes precedence if both apply."""
    return cleaned.filter(_ANOMALY_PREDICATE).selectExpr(*_OUTPUT_COLUMNS, _REASON_SQL)


def anomaly_summary(cleaned: DataFrame) -> DataFrame:
    """Return each anomaly reason's count and share of all cleaned sales, most frequent first."""
    # Unflagged sales form the null-reason group, so the total is computed in the same pass.
    reason_counts = cleaned.groupBy(expr(_REASON_SQL)).agg(
        count("*").alias("occurrences")
    )
    return (
        reason_counts.withColumn(
            "pct_of_total", share_of_total("occurrences", places=4)
        )
        .filter(col("anomaly_reason").isNotNull())
        .orderBy(desc("occurrences"))
    )


def delivery_charge_leakage(
    cleaned: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum delivery overcharges and undercharges for each city and month with incorrect charges."""
    charge_diff = col("delivery_charges").cast("long") - expected_delivery_charge(
        col("channel"), rules
    )
    by_city_and_month = cleaned.withColumn("error", charge_diff).groupBy(
        "city", "month_start"
    )
    return by_city_and_month.agg(
        count("error").alias("checked_sales"),
        count_if(col("error") != 0).alias("wrong_sales"),
        F.sum(greatest(col("error"), lit(0))).alias("overcharged"),
        F.sum(greatest(-col("error"), lit(0))).alias("undercharged"),
    ).filter(col("wrong_sales") > 0)


def weekly_violations(cleaned: DataFrame) -> DataFrame:
    """Count sales and rule violations per city and trading week. Supports streaming input."""
    flagged_count = count_if(expr(_ANOMALY_PREDICATE))
    return cleaned.groupBy("city", "week_start").agg(
        count("*").alias("transactions"),
        flagged_count.alias("flagged"),
        F.sum("delivery_anomaly").alias("delivery_anomalies"),
        F.sum("cod_instore_anomaly").alias("cod_anomalies"),
        percent(flagged_count, count("*")).alias("flagged_pct"),
    )
