"""Products bought together, and forgetting inactive customers."""

import datetime as dt

import pytest

from ledgerline.operators import customers, gold, reference_sql, silver
from ledgerline.plans import history
from tests.oracle import assert_same_rows

DAY = dt.datetime(2024, 6, 1)
SCHEMA = "order_id string, customer_id string, product_id string, event_timestamp timestamp, _rescue_data string"


def test_products_against_sql(spark, small):
    assert_same_rows(history.run_products_bought_together(spark, small), small, reference_sql.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_copies_guests_and_nobody_say_nothing_about_products(spark):
    bought = [("a", "x"), ("a", "x"), ("a", "y"), ("b", "x"), ("b", "y"), ("b", "z"), ("c", "x"), (" cust_0 ", "x"),
              ("CUST_0", "z"), ("", "x"), ("", "z"), (None, "x"), (None, "z"), ("a", None)]
    orders = spark.createDataFrame([("o", c, p, DAY, None) for c, p in bought], SCHEMA)
    rows = {(r.product_id, r.rank): tuple(r)[2:] for r in customers.products_bought_together(orders).collect()}
    assert rows == {("x", 1): ("y", 2, pytest.approx(2 / 3)), ("x", 2): ("z", 1, pytest.approx(1 / 3)),
                    ("y", 1): ("x", 2, pytest.approx(2 / 3)), ("y", 2): ("z", 1, 0.5),
                    ("z", 1): ("y", 1, 0.5), ("z", 2): ("x", 1, pytest.approx(1 / 3))}
    assert customers.products_bought_together(orders.limit(0)).collect() == []


def test_inactive_ids_leave_columns_and_broken_lines(spark):
    """Made-up customers and a deliberately broken line."""
    raw = '{"_raw_line":"{\\"customer_id\\": \\"%s\\", \\"note\\": \\"CUST_55 xCUST_5 \\\\tcust_5\\", CUST_7"}'
    rows = [("1", "CUST_5", 0, None), ("2", " cust_5", 3, None), ("3", "CUST_7", 3, None), ("4", "CUST_7", 20, None),
            ("5", "CUST_8", None, None), ("6", "", 0, None), ("7", None, 0, '{"quantity":"CUST_5"}'),
            (None, None, None, raw % "CUST_5")]
    bronze = spark.createDataFrame(
        [(o, c, "p", None if d is None else DAY + dt.timedelta(d), r) for o, c, d, r in rows], SCHEMA)
    gone = customers.inactive_customers(bronze, "2024-06-25 00:00:00", 14)
    erased = customers.forget_customers(bronze, gone)
    got = {r.order_id: (r.customer_id, r._rescue_data) for r in erased.collect()}
    want = {o: (None if o in ("1", "2") else c, r) for o, c, _, r in rows}
    want[None] = (None, (raw % "").replace("cust_5", ""))
    assert got == want and erased.count() == len(rows)
    again = customers.forget_customers(erased, customers.inactive_customers(erased, "2024-06-25 00:00:00", 14))
    assert again.exceptAll(erased).count() == 0 and again.count() == len(rows)


def test_orders_of_active_customers_stay_where_they_are(spark):
    """Made-up customers, one of them inactive. Rows that meet the forgotten customers would lose their order."""
    rows = [(str(i), "OLD" if i == 7 else f"C{i}", "p", DAY + dt.timedelta(0 if i == 7 else 20), None) for i in range(300)]
    bronze = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    gone = customers.inactive_customers(bronze, "2024-06-25 00:00:00", 14)
    with_hint = customers.forget_customers(bronze, gone.hint("shuffle_hash")).collect()
    assert [r.order_id for r in with_hint if r.customer_id] == [str(i) for i in range(300) if i != 7]
    assert [r.order_id for r in with_hint if not r.customer_id] == ["7"]


def test_forgetting_rewrites_all_layers(spark, small):
    erased = history.run_forget_inactive_customers(spark, small, database="forgetting")
    assert_same_rows(erased, small, reference_sql.FORGET_INACTIVE_CUSTOMERS_SQL)
    before = spark.read.parquet(f"{small}/order_events.parquet")
    assert erased.columns == before.columns
    counts = lambda hours: sorted((r.hour_start, r.total_orders) for r in hours.collect())
    assert counts(spark.table("forgetting.hourly_order_metrics")) == counts(
        gold.hourly_order_metrics(silver.clean_orders(before)))
    known = erased.selectExpr("sha2(customer_id, 256) as customer_id_masked")
    assert spark.table("forgetting.clean_orders").where("customer_id_masked is not null").join(
        known, "customer_id_masked", "left_anti").count() == 0
