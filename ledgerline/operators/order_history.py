"""How orders, customers and uploaded files develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.time import utc_day
from ledgerline.operators import silver
from ledgerline.sources.landing import first_upload_times, non_blank


def daily_revenue_restatements(bronze: DataFrame) -> DataFrame:
    """Each UTC day's orders and revenue as known at the day's end, a week later, and now."""
    orders = (silver.deduplicate_orders(bronze, ties=[F.col("unit_price").asc_nulls_last()])
              .filter("order_id is not null and event_timestamp is not null")
              .select("unit_price", "ingestion_timestamp", utc_day("event_timestamp").alias("day")))
    # Whole days from the order to its ingestion, both in UTC.
    days_later = F.date_diff(utc_day("ingestion_timestamp"), "day")
    measures = []
    for name, known in (("first", days_later < 1), ("week", days_later < 8), ("final", F.lit(True))):
        measures += [F.count_if(known).alias(f"{name}_orders"),
                     F.sum(F.when(known, F.col("unit_price"))).alias(f"{name}_revenue")]
    return orders.groupBy("day").agg(*measures)


def weekly_customer_retention(bronze: DataFrame) -> DataFrame:
    """Per week of first order, how many of its customers order in each later week.

    Weeks start on Monday.  A customer's weeks are gathered as a set, which is
    merged in each task and is no longer than the history has weeks.
    """
    # 1970-01-01 was a Thursday, so Monday-based weeks are counted from three days earlier.
    week = F.floor((F.unix_date(utc_day("event_timestamp")) + 3) / 7)
    weeks = (bronze.filter("order_id is not null and event_timestamp is not null and customer_id <> ''")
             .groupBy("customer_id").agg(F.collect_set(week).alias("weeks"))
             .select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week")))
    cohorts = weeks.groupBy("cohort", (F.col("week") - F.col("cohort")).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("customers"))
    # All customers of a cohort order in its first week.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return (cohorts.withColumn("cohort_customers", size)
            .select(F.date_from_unix_date((F.col("cohort") * 7 - 3).cast("int")).alias("cohort_week"), "weeks_later",
                    "customers", "cohort_customers", (F.col("customers") / F.col("cohort_customers")).alias("retention")))


def file_reupload_changes(lines: DataFrame) -> DataFrame:
    """Per later upload of a landing file, the lines it adds to and removes from the first upload.

    Lines compare as exact text and count as often as they stand in the file; blank lines are left out.
    """
    first = first_upload_times(lines).withColumnRenamed("arrived_at", "first_arrived_at")
    uploads = lines.select("file_path", "arrived_at").distinct().join(first, "file_path")
    later = uploads.filter("arrived_at > first_arrived_at")
    again = lines.join(later.select("file_path").distinct(), "file_path", "left_semi")
    counts = non_blank(again).groupBy("file_path", "arrived_at", "line").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("file_path", "arrived_at").agg(F.sum("n").alias("lines"))
    held = (counts.join(first, "file_path").filter("arrived_at = first_arrived_at")
            .select("file_path", "line", F.col("n").alias("n_first")))
    common = (counts.join(held, ["file_path", "line"]).groupBy("file_path", "arrived_at")
              .agg(F.sum(F.least("n", "n_first")).alias("common")))
    first_sizes = sizes.select("file_path", F.col("arrived_at").alias("first_arrived_at"), F.col("lines").alias("first_lines"))
    return (later.join(sizes, ["file_path", "arrived_at"], "left").join(common, ["file_path", "arrived_at"], "left")
            .join(first_sizes, ["file_path", "first_arrived_at"], "left").na.fill(0, ["lines", "common", "first_lines"])
            .select("file_path", "arrived_at", "first_arrived_at", "lines",
                    (F.col("lines") - F.col("common")).alias("added_lines"),
                    (F.col("first_lines") - F.col("common")).alias("removed_lines")))
