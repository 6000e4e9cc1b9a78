"""Repair of prices that ingestion could only rescue as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.time import hour_start
from ledgerline.sources.landing import RESCUE_COLUMN

# Marks the rows whose price was repaired.
REPAIRED = "price_repaired"
# A number with a decimal comma, as text.
COMMA_PRICE = r"^\s*-?[0-9]+,[0-9]+\s*$"


def repair_prices(bronze: DataFrame) -> DataFrame:
    """Bronze with comma prices such as ``"12,50"`` moved from the rescued fields to ``unit_price``.

    The entry leaves the rescued fields, which become null when nothing else is
    in them.  All other rows stay as they are.  ``price_repaired`` flags the
    repaired ones; a second run repairs nothing.
    """
    fields = F.expr(f"try_variant_get(try_parse_json({RESCUE_COLUMN}), '$', 'map<string,variant>')")
    price = F.try_element_at("_fields", F.lit("unit_price"))
    text = F.when(F.call_function("schema_of_variant", price) == "STRING", price.cast("string"))
    rest = F.map_filter("_fields", lambda name, _: name != "unit_price")
    fixed = F.col("_text").isNotNull()
    return (bronze.withColumn("_fields", F.when(F.col("unit_price").isNull(), fields))
            .withColumn("_text", F.when(text.rlike(COMMA_PRICE), text))
            .withColumns({
                "unit_price": F.when(fixed, F.replace(F.trim(F.regexp_replace("_text", r"\s", "")), F.lit(","), F.lit("."))
                                     .cast("double")).otherwise(F.col("unit_price")),
                RESCUE_COLUMN: F.when(~fixed, F.col(RESCUE_COLUMN)).when(F.size(rest) > 0, F.to_json(rest)),
                REPAIRED: fixed})
            .drop("_fields", "_text"))


def repaired_hours(clean: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per UTC hour with a repaired silver row: their number, the revenue they add and the hour's new revenue."""
    hours = (clean.filter(F.col(REPAIRED) & F.col("event_timestamp").isNotNull())
             .groupBy(hour_start("event_timestamp").alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("repaired_orders"), F.sum("unit_price").alias("added_revenue")))
    return hours.join(hourly.select("hour_start", "total_revenue"), "hour_start")
