"""Reports over bronze, silver and gold orders.

Each is one declarative plan; distinct counts and quantiles use Spark's
mergeable sketches or its distinct-aggregate rewrite, so no group is ever
collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.cleansing import strip_unicode_space
from ledgerline.functions.time import hour_start, plus_one_hour, utc_day, utc_day_of_week, utc_hour_of_day
from ledgerline.operators.gold import order_metrics

# Sketch accuracy for percentile_approx: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def _maskable_id() -> F.Column:
    """The raw customer id where it has a pseudonym (not null, not empty), else null.

    The pseudonym is a function of this value alone and SHA-256 does not
    collide in practice, so counting or grouping raw ids equals doing it on
    pseudonyms, with one hash per distinct id instead of one per row.
    """
    return F.nullif(F.col("customer_id"), F.lit(""))


def daily_order_metrics(silver: DataFrame) -> DataFrame:
    """Per UTC day: valid orders, revenue, mean discount, distinct masked customers."""
    return (silver.filter(F.col("event_timestamp").isNotNull())
            .groupBy(utc_day("event_timestamp").alias("day"))
            .agg(*order_metrics(), F.countDistinct(_maskable_id()).alias("customers")))


def hourly_metrics_by(silver: DataFrame, keys, with_end: bool = True) -> DataFrame:
    """Gold hourly measures split by ``keys``; null key values form their own group."""
    keys = list(keys)
    out = (silver.filter(F.col("event_timestamp").isNotNull())
           .groupBy(*keys, hour_start("event_timestamp").alias("hour_start"))
           .agg(*order_metrics()))
    cols = [*keys, "hour_start"]
    if with_end:
        cols.append(plus_one_hour("hour_start").alias("hour_end"))
    return out.select(*cols, "total_orders", "total_revenue", "avg_discount")


def weekly_order_seasonality(gold: DataFrame) -> DataFrame:
    """Mean and maximum orders per non-empty hour by UTC weekday (Monday 0) and hour."""
    return (gold.groupBy(utc_day_of_week("hour_start").alias("day_of_week"),
                         utc_hour_of_day("hour_start").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.avg("total_orders").alias("mean_orders"),
                 F.max("total_orders").alias("max_orders")))


def top_products_by_revenue(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue per clean category.

    Products are aggregated first (partial aggregation absorbs hot products);
    the rank filter becomes a per-task top-k before the category shuffle.
    """
    per_product = (silver.filter(F.col("product_id").isNotNull())
                   .groupBy("category_clean", "product_id")
                   .agg(F.sum("unit_price").alias("revenue"), F.count(F.lit(1)).alias("orders"))
                   .filter(F.col("revenue").isNotNull()))
    w = Window.partitionBy("category_clean").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (per_product.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("category_clean", F.col("rank").cast("int"), "product_id", "revenue", "orders"))


def customer_order_summary(silver: DataFrame) -> DataFrame:
    """Per masked customer: orders, revenue, first and last order, distinct categories.

    The guest key holds a large share of rows; every measure is mergeable, so
    it is pre-aggregated in each task before the shuffle.  Rows are grouped
    by the raw id and each distinct id is hashed once after aggregation; the
    raw id is dropped before output.
    """
    from ledgerline.functions.cleansing import mask_customer_id
    return (silver.select(_maskable_id().alias("_cid"), "unit_price", "event_timestamp", "category_clean")
            .filter(F.col("_cid").isNotNull())
            .groupBy("_cid")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("unit_price").alias("revenue"),
                 F.min("event_timestamp").alias("first_order"),
                 F.max("event_timestamp").alias("last_order"),
                 F.countDistinct("category_clean").alias("categories"))
            .select(mask_customer_id("_cid").alias("customer_id_masked"), "orders", "revenue",
                    "first_order", "last_order", "categories"))


def _lag_seconds() -> F.Column:
    return (F.unix_micros("ingestion_timestamp") - F.unix_micros("event_timestamp")) / F.lit(1e6)


def ingestion_lateness_by_day(bronze: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per UTC event day: rows, rows later than the threshold, worst and mean lag."""
    return (bronze.filter(F.col("event_timestamp").isNotNull())
            .select(utc_day("event_timestamp").alias("day"), _lag_seconds().alias("lag"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lag") > late_after_seconds).alias("late_rows"),
                 F.max("lag").alias("max_lag_seconds"),
                 F.avg("lag").alias("mean_lag_seconds")))


def approx_ingestion_lag_quantiles(bronze: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per UTC event day: exact row count and approximate lag percentiles."""
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99, 0.999], accuracy)
    return (bronze.filter(F.col("event_timestamp").isNotNull())
            .select(utc_day("event_timestamp").alias("day"), _lag_seconds().alias("lag"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("day", "rows", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99", "p999"])]))


def approx_distinct_customers_per_day(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimate of distinct masked customers, exact rows."""
    return (silver.filter(F.col("event_timestamp").isNotNull() & _maskable_id().isNotNull())
            .groupBy(utc_day("event_timestamp").alias("day"))
            .agg(F.approx_count_distinct(_maskable_id(), rsd).alias("customers"),
                 F.count(F.lit(1)).alias("orders")))


# Offsets around each target rank at which the sketch proposes candidates.
CANDIDATE_OFFSETS = tuple(k * 0.0025 for k in range(-4, 5))


def tie_aware_quantiles(df: DataFrame, key: str, value: str, targets, names,
                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per key: exact count and, per target, an observed value whose share of
    values at or below it is as close to the target as the candidates allow.

    A quantile sketch alone returns a value of the right rank, but when one
    value repeats many times, its share of values at or below it can overshoot
    the target by the whole tie.  So the sketch proposes candidates at ranks
    around each target, one more aggregate counts exactly how many values lie
    at or below each candidate, and the closest candidate is kept.  Both passes
    are mergeable aggregates over (key, value); the candidate table has one
    row per key.
    """
    pairs = df.select(key, value).filter(F.col(value).isNotNull())
    ranks = [min(1.0, max(0.0, t + o)) for t in targets for o in CANDIDATE_OFFSETS]
    cands = (pairs.groupBy(key)
             .agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx(value, ranks, accuracy).alias("_c")))
    n_c = len(ranks)
    # Equal values are counted before the join, so a key with most of the rows sends few of them there.
    counted = (pairs.groupBy(key, value).agg(F.count(F.lit(1)).alias("_copies")).join(cands, key)
               .groupBy(key, "_n", "_c")
               .agg(*[F.sum(F.when(F.col(value) <= F.col("_c")[i], F.col("_copies")).otherwise(0)).alias(f"_at{i}")
                      for i in range(n_c)]))
    per = len(CANDIDATE_OFFSETS)
    picks = []
    for j, (t, name) in enumerate(zip(targets, names)):
        options = [F.struct(F.abs(F.col(f"_at{i}") / F.col("_n") - F.lit(t)).alias("d"),
                            F.col("_c")[i].alias("v"))
                   for i in range(j * per, (j + 1) * per)]
        picks.append(F.array_min(F.array(*options))["v"].alias(name))
    out = counted.select(key, F.col("_n").alias("rows"), *picks)
    return out


def approx_revenue_quantiles_by_category(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per clean category: exact price count and tie-aware approximate price quantiles."""
    out = tie_aware_quantiles(silver, "category_clean", "unit_price", [0.25, 0.5, 0.75, 0.99],
                              ["p25", "p50", "p75", "p99"], accuracy)
    return out.select("category_clean", F.col("rows").alias("prices"), "p25", "p50", "p75", "p99")


def duplicate_order_report(bronze: DataFrame) -> DataFrame:
    """Order ids held by more than one bronze row, split into re-sends and amendments.

    event_times and silver_rows count distinct event times with a null time
    counting once; records counts distinct producer record numbers.
    """
    times = F.countDistinct("event_timestamp") + F.max(F.col("event_timestamp").isNull().cast("int"))
    return (bronze.filter(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("raw_rows"),
                 times.alias("event_times"),
                 F.countDistinct("id").alias("records"))
            .filter(F.col("raw_rows") > 1)
            .select("order_id", "raw_rows", F.col("event_times").cast("bigint"), "records",
                    F.col("event_times").cast("bigint").alias("silver_rows")))


def gold_silver_reconciliation(silver: DataFrame) -> DataFrame:
    """Silver versus gold totals in one pass.

    Silver is grouped by UTC hour, with untimed rows in a null hour; the timed
    groups are exactly the gold rows, so both sides come from one aggregate.
    """
    per_hour = (silver.groupBy(hour_start("event_timestamp").alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count("order_id").alias("orders"),
                     F.sum("unit_price").alias("revenue")))
    timed = F.col("hour_start").isNotNull()
    span_hours = ((F.unix_micros(F.max("hour_start")) - F.unix_micros(F.min("hour_start")))
                  / F.lit(3_600_000_000) + 1)
    return per_hour.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("silver_orders"),
        F.coalesce(F.sum(F.when(timed, F.col("orders"))), F.lit(0)).cast("bigint").alias("gold_orders"),
        F.coalesce(F.sum(F.when(~timed, F.col("rows"))), F.lit(0)).cast("bigint").alias("untimed_orders"),
        F.sum("revenue").alias("silver_revenue"),
        F.sum(F.when(timed, F.col("revenue"))).alias("gold_revenue"),
        F.coalesce(span_hours.cast("bigint") - F.count_if(timed), F.lit(0)).cast("bigint").alias("empty_hours"))


def coupon_code(c) -> F.Column:
    """Coupon upper-cased and trimmed; NONE when null or empty."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nullif(F.upper(strip_unicode_space(col)), F.lit("")), F.lit("NONE"))


def coupon_usage_by_day(silver: DataFrame) -> DataFrame:
    """Per UTC day and coupon code: orders and revenue."""
    return (silver.filter(F.col("event_timestamp").isNotNull())
            .groupBy(utc_day("event_timestamp").alias("day"), coupon_code("coupon").alias("coupon_code"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("unit_price").alias("revenue")))


def category_spellings(bronze: DataFrame) -> DataFrame:
    """Each distinct raw category (null included) with its clean category and rows.

    Counting first and normalising after keeps the regex off the row path.
    """
    from ledgerline.functions.cleansing import normalize_category
    return (bronze.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
            .select("category", normalize_category("category").alias("category_clean"), "rows"))


def customer_id_masks(bronze: DataFrame) -> DataFrame:
    """Each distinct raw customer id (null included) with its hash and rows."""
    from ledgerline.functions.cleansing import mask_customer_id
    return (bronze.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
            .select("customer_id", mask_customer_id("customer_id").alias("customer_id_masked"), "rows"))


def order_quality_scores(bronze: DataFrame) -> DataFrame:
    """Quality score of every bronze row, repeats included."""
    from ledgerline.functions.cleansing import quality_score
    return bronze.select("id", "order_id", "ingestion_timestamp",
                         quality_score("order_id", "customer_id", "unit_price", "quantity").alias("dq_score"))


def rescued_field_counts(bronze: DataFrame) -> DataFrame:
    """How often each field was rescued at ingestion, with the smallest rejected text."""
    kv = F.explode(F.from_json("_rescue_data", "map<string,string>"))
    return (bronze.filter(F.col("_rescue_data").isNotNull())
            .select(kv.alias("field_name", "value"))
            .groupBy("field_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("value").alias("distinct_values"),
                 F.min("value").alias("example")))


def order_outage_hours(gold: DataFrame) -> DataFrame:
    """Runs of consecutive UTC hours without orders between the first and last gold hour.

    One row per outage: its first empty hour, the hour orders resumed, and
    its length in hours.  The gold series has one row per non-empty hour, so
    a gap between neighbouring rows is an outage; the window runs over the
    hourly series, which is bounded by the number of hours.
    """
    w = Window.orderBy("hour_start")
    prev = F.lag("hour_start").over(w)
    gaps = gold.select("hour_start", prev.alias("prev"))
    hours = ((F.unix_micros("hour_start") - F.unix_micros("prev")) / F.lit(3_600_000_000) - 1).cast("bigint")
    return (gaps.filter(F.col("prev").isNotNull())
            .select(plus_one_hour("prev").alias("outage_start"), F.col("hour_start").alias("resumed_at"),
                    hours.alias("empty_hours"))
            .filter(F.col("empty_hours") > 0))


def category_hourly_share(silver: DataFrame) -> DataFrame:
    """Each clean category's share of the valid orders of every UTC hour.

    The per-hour total comes from a window over at most one row per category
    (six clean categories), so no large group forms.
    """
    per_cat = hourly_metrics_by(silver, ["category_clean"], with_end=False)
    hour_total = F.sum("total_orders").over(Window.partitionBy("hour_start"))
    return per_cat.select("hour_start", "category_clean", "total_orders",
                          (F.col("total_orders") / hour_total).alias("share"))
