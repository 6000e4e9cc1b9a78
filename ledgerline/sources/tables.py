"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Order fields of a landing record, in bronze column order.
ORDER_FIELDS = (
    "id", "order_id", "customer_id", "product_id", "category", "quantity",
    "unit_price", "discount", "payment_method", "event_timestamp", "device_type", "coupon",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))
