"""The synthetic order generator: schema, value ranges, repeatability."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.sources.generator import generate_orders, inject_null_keys

AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_generated_orders_are_repeatable_and_in_range(spark):
    a = inject_null_keys(generate_orders(spark, 20_000, as_of=AS_OF, seed=3), seed=3)
    b = inject_null_keys(generate_orders(spark, 20_000, as_of=AS_OF, seed=3).repartition(7), seed=3)
    assert a.exceptAll(b).count() == 0
    s = a.agg(F.min("quantity"), F.max("quantity"), F.min("unit_price"), F.max("unit_price"),
              F.max("discount"), F.avg(F.col("order_id").isNull().cast("double")),
              F.avg(F.col("payment_method").isNull().cast("double")),
              F.min("event_timestamp"), F.max("event_timestamp"), F.countDistinct("category")).first()
    assert (s[0], s[1]) == (1, 5) and 10.0 <= s[2] and s[3] <= 210.0 and s[4] <= 0.3
    assert 0.005 < s[5] < 0.015 and 0.17 < s[6] < 0.23
    assert s[7] >= dt.datetime(2024, 10, 3) and s[8] <= dt.datetime(2025, 1, 1) and s[9] == 8
