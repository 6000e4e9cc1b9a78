"""What customers buy together, and forgetting those who have long been inactive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.cleansing import strip_unicode_space
from ledgerline.operators.sift import sift

# An id in running text: it touches no letter, digit or underscore, but may follow an escaped white-space character.
_BEFORE, _AFTER = r"(?:(?<![\p{L}\p{N}_])|(?<=\\[bfnrt]))", r"(?![\p{L}\p{N}_])"


def _person(customer_id: str = "customer_id") -> Column:
    """The customer whom an id stands for, in whatever case and spacing; null for null and blank ids."""
    return F.nullif(F.upper(strip_unicode_space(customer_id)), F.lit(""))


def products_bought_together(orders: DataFrame, guest_id: str = "CUST_0", top: int = 10) -> DataFrame:
    """For each product, the ``top`` products whose buyers overlap most with its own.

    ``similarity`` is the number of customers who bought both by that of customers
    who bought either. ``guest_id`` stands for guest checkout, which is no single person.

    A customer counts once for each product, so even the busiest one adds at most
    one row for each pair of products; the pairs are counted in each task before they
    are shuffled.
    """
    guest = F.coalesce(_person() == guest_id.upper(), F.lit(False))
    bought = (orders.filter("order_id is not null and product_id is not null and customer_id <> ''").filter(~guest)
              .select("customer_id", "product_id").distinct())
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    pairs = (bought.join(bought.select("customer_id", F.col("product_id").alias("related_product_id")), "customer_id")
             .filter("product_id < related_product_id").groupBy("product_id", "related_product_id")
             .agg(F.count("*").alias("shared_customers")))
    related = buyers.select(F.col("product_id").alias("related_product_id"), F.col("buyers").alias("related_buyers"))
    either = F.col("buyers") + F.col("related_buyers") - F.col("shared_customers")
    scored = pairs.join(buyers, "product_id").join(related, "related_product_id").withColumn(
        "similarity", F.col("shared_customers") / either)
    # Each pair is counted once and listed under both of its products.
    ends = F.explode(F.array(*[F.struct(F.col(a).alias("product_id"), F.col(b).alias("related_product_id"))
                               for a, b in (("product_id", "related_product_id"), ("related_product_id", "product_id"))]))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "related_product_id")
    return (scored.select(ends.alias("pair"), "shared_customers", "similarity")
            .select("pair.*", "shared_customers", "similarity").withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= top)
            .select("product_id", "rank", "related_product_id", "shared_customers", "similarity"))


def inactive_customers(bronze: DataFrame, as_of: str, inactive_days: int) -> DataFrame:
    """``person`` of every customer whose latest order is older than so many days at ``as_of``, a UTC time.

    Customers without any order time stay.
    """
    limit = F.lit(as_of).cast("timestamp") - F.make_dt_interval(days=F.lit(inactive_days))
    return (bronze.select(_person().alias("person"), "event_timestamp").filter("person is not null")
            .groupBy("person").agg(F.max("event_timestamp").alias("latest")).filter(F.col("latest") < limit)
            .select("person"))


def _cleared_lines(broken: DataFrame, forgotten: DataFrame) -> DataFrame:
    """``_rescue_data`` of each distinct broken line that names a forgotten customer, and ``cleared``, without those ids."""
    words = F.regexp_extract_all("_rescue_data", F.lit(_BEFORE + r"([\p{L}\p{N}_]+)" + _AFTER), F.lit(1))
    named = (broken.select("_rescue_data").distinct()
             .withColumn("person", F.explode(F.array_distinct(F.transform(words, F.upper))))
             .join(forgotten, "person").groupBy("_rescue_data").agg(F.collect_set("person").alias("people")))
    pattern = F.concat(F.lit(f"(?iu){_BEFORE}(?:"), F.array_join("people", "|"), F.lit(f"){_AFTER}"))
    return named.select("_rescue_data", F.regexp_replace("_rescue_data", pattern, F.lit("")).alias("cleared"))


def forget_customers(bronze: DataFrame, forgotten: DataFrame) -> DataFrame:
    """Bronze with the ids of ``forgotten`` customers (``person``) erased; all rows and other values stay.

    Ids are also taken out of broken lines kept as ``_raw_line``. There, an id is a
    run of letters, digits and underscores.
    """
    gone = forgotten.withColumn("_gone", F.lit(True))

    def without_ids(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("person", _person()).join(gone, "person", "left")
                .withColumn("customer_id", F.when(F.col("_gone").isNull(), F.col("customer_id"))).select(*bronze.columns))

    is_broken = F.coalesce(F.get_json_object("_rescue_data", "$._raw_line").isNotNull(), F.lit(False))
    # Most orders are of active customers and needn't meet the forgotten ones.
    inactive, others = sift(bronze.filter(~is_broken), F.xxhash64(_person()), forgotten.select(F.xxhash64("person")))
    # Only broken lines are matched by their text; all other rows would meet under one null key.
    broken = bronze.filter(is_broken)
    cleared = (without_ids(broken).join(_cleared_lines(broken, forgotten), "_rescue_data", "left")
               .withColumn("_rescue_data", F.coalesce("cleared", "_rescue_data")).select(*bronze.columns))
    return others.union(without_ids(inactive)).union(cleared)
