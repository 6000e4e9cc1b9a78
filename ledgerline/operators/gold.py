"""Gold layer: hourly order metrics and the category dimension.

Both are single-shuffle aggregates with partial (map-side) aggregation, so a
hot hour or category is collapsed inside each task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.time import hour_start, plus_one_hour

GOLD_HOURLY_COLUMNS = ("hour_start", "hour_end", "total_orders", "total_revenue", "avg_discount")


def order_metrics(*, orders: str = "total_orders", revenue: str = "total_revenue",
                  discount: str = "avg_discount"):
    """The three gold measures: valid orders, revenue as the sum of unit prices
    (quantity and discount play no part), and the mean discount."""
    return [F.count("order_id").alias(orders),
            F.sum("unit_price").alias(revenue),
            F.avg("discount").alias(discount)]


def hourly_order_metrics(silver: DataFrame, keys=()) -> DataFrame:
    """Per UTC hour holding at least one timed row (and per key, if given).

    Rows without an event time are left out; empty hours have no row.
    """
    keys = list(keys)
    return (silver.filter(F.col("event_timestamp").isNotNull())
            .groupBy(*keys, hour_start("event_timestamp").alias("hour_start"))
            .agg(*order_metrics())
            .select(*keys, "hour_start", plus_one_hour("hour_start").alias("hour_end"),
                    "total_orders", "total_revenue", "avg_discount"))


def category_summary(silver: DataFrame) -> DataFrame:
    """Lifetime orders, revenue and mean quality score per clean category.

    Rows without an event time count here, unlike in the hourly table.
    """
    return (silver.groupBy("category_clean")
            .agg(F.count("order_id").alias("lifetime_orders"),
                 F.sum("unit_price").alias("lifetime_revenue"),
                 F.avg(F.col("dq_score").cast("double")).alias("avg_data_quality")))


def recent_hourly_metrics(gold: DataFrame, as_of, n_hours: int = 24) -> DataFrame:
    """Gold rows with hour_start at or after ``as_of - n_hours``, newest first.

    The cut-off is inclusive, ``as_of`` is not rounded, and there is no upper
    bound, so hours after ``as_of`` stay.
    """
    if as_of is None:
        raise ValueError("as_of is required")
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(hours=F.lit(int(n_hours)))
    return (gold.filter(F.col("hour_start") >= cutoff)
            .select(*GOLD_HOURLY_COLUMNS)
            .orderBy(F.col("hour_start").desc()))
