"""Synthetic raw orders for demonstrations and load tests, generated on the cluster.

Every draw is a hash of (seed, column, row id), so a row's values do not
depend on how many partitions generate it, and a rerun with the same seed and
``as_of`` reproduces the table exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Category spellings the generator draws from, equally likely (three for
# electronics, two each for apparel and home, one for toys).
CATEGORY_SPELLINGS = ["ELECTRONICS", "electronics ", "Elect.", "APPAREL", "Apparel", "HOME", "HOME ", "TOYS"]
PAYMENT_METHODS = ["CREDIT_CARD", "PAYPAL", "APPLE_PAY", "DEBIT"]
DEVICE_TYPES = ["iOS", "Android", "Web", "MobileWeb"]
N_CUSTOMERS = 100_000
N_PRODUCTS = 5_000

_BUCKETS = 1 << 30


def uniform(seed: int, column: str) -> Column:
    """A draw in [0, 1) from the hash of (seed, column, id)."""
    h = F.xxhash64(F.lit(seed), F.lit(column), F.col("id"))
    return F.pmod(h, F.lit(_BUCKETS)).cast("double") / float(_BUCKETS)


def _pick(values, draw: Column) -> Column:
    """One element of a literal list, chosen by a uniform draw (one-based element_at)."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(draw * len(values)) + 1).cast("int"))


def _uuid_like(seed: int, column: str) -> Column:
    """A UUID-shaped string from the md5 of (seed, column, id)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(column), F.col("id").cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def generate_orders(spark: SparkSession, n: int = 5_000_000, days: int = 90, *,
                    as_of: dt.datetime, seed: int = 0) -> DataFrame:
    """Raw orders: ids 0..n-1, event times uniform over the ``days`` before ``as_of``."""
    span_us = days * 86_400_000_000
    end_us = int(as_of.replace(tzinfo=as_of.tzinfo or dt.timezone.utc).timestamp() * 1_000_000)

    def u(name):
        return uniform(seed, name)

    return spark.range(n).select(
        "id",
        _uuid_like(seed, "order_id").alias("order_id"),
        F.concat(F.lit("CUST_"), F.floor(u("customer") * N_CUSTOMERS).cast("string")).alias("customer_id"),
        F.concat(F.lit("PROD_"), F.floor(u("product") * N_PRODUCTS).cast("string")).alias("product_id"),
        _pick(CATEGORY_SPELLINGS, u("category")).alias("category"),
        (F.floor(u("quantity") * 5) + 1).cast("bigint").alias("quantity"),
        F.round(F.lit(10.0) + u("unit_price") * 200.0, 2).alias("unit_price"),
        F.round(u("discount") * 0.3, 2).alias("discount"),
        F.when(u("payment_null") >= 0.2, _pick(PAYMENT_METHODS, u("payment"))).alias("payment_method"),
        F.timestamp_micros(F.lit(end_us) - (u("event_time") * span_us).cast("bigint")).alias("event_timestamp"),
        _pick(DEVICE_TYPES, u("device")).alias("device_type"),
    )


def inject_null_keys(df: DataFrame, column: str = "order_id", rate: float = 0.01, *, seed: int = 0) -> DataFrame:
    """Null a ``rate`` share of ``column``, chosen by hash so it is repeatable."""
    return df.withColumn(column, F.when(uniform(seed, f"null:{column}") >= rate, F.col(column)))
