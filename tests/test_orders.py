"""Silver, gold and order reports, against hand-made rows and reference SQL."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import gold, reports, silver
from ledgerline.operators.reference_sql import REFERENCE_SQL
from ledgerline.plans import orders
from tests.oracle import assert_same_rows

T = dt.datetime(2024, 11, 5, 9, 30)
HOUR = dt.datetime(2024, 11, 5, 9)
SCHEMA = ("id bigint, order_id string, customer_id string, unit_price double, discount double, "
          "event_timestamp timestamp, ingestion_timestamp timestamp, data string")


def test_dedup_equals_a_loop_over_random_rows(spark):
    """Made-up rows with few ids and times, so that many share both."""
    draw = random.Random(11)
    rows = [(draw.choice([None, i]), draw.choice(["x", "y", None, ""]), "c", 1.0, 0.0,
             draw.choice([T, T + dt.timedelta(days=1), None]), T + dt.timedelta(minutes=draw.randrange(90)), str(i))
            for i in range(400)]
    first = {}
    for row in rows:
        rank = (row[6], row[0] is None, row[0] or 0)
        key = (row[1], row[5])
        if key not in first or rank < first[key]:
            first[key] = rank
    df = spark.createDataFrame(rows, SCHEMA)
    for out in (silver.deduplicate_whole_orders(df), silver.deduplicate_orders(df)):
        got = {(r.order_id, r.event_timestamp): (r.ingestion_timestamp, r.id is None, r.id or 0) for r in out.collect()}
        assert got == first and out.count() == len(first) and out.columns == df.columns
    counts = silver.expectation_counts(out, silver.SILVER_RULES).first()
    assert counts.failed == sum(order_id is None for order_id, _ in first)


def test_writing_silver_compares_only_rows_with_copies(spark, monkeypatch):
    """Made-up orders, three of which were sent twice."""
    rows = [(i, f"o{i % 500}", "C", 5.0, 0.1, T, T + dt.timedelta(minutes=i), "") for i in range(503)]
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"category": F.lit("HOME"), "quantity": F.lit(1)})
    compared, exact = [], silver.deduplicate_orders
    monkeypatch.setattr(silver, "deduplicate_orders", lambda bronze, *a: compared.append(bronze.count()) or exact(bronze, *a))
    assert silver.clean_orders_observed(df)[0].count() == 500
    assert len(compared) == 1 and 6 <= compared[0] < 12


def test_empty_order_id_passes_and_counts(spark):
    df = spark.createDataFrame([(1, "", "C", 5.0, 0.1, T, T, "x"), (2, None, "C", 5.0, 0.1, T, T, "y")], SCHEMA)
    df = df.withColumns({"category": F.lit("HOME"), "quantity": F.lit(1).cast("bigint")})
    clean = silver.clean_orders(df)
    assert clean.count() == 1
    assert clean.first().dq_score == pytest.approx(0.6, abs=1e-6)
    g = gold.hourly_order_metrics(clean).first()
    assert (g.total_orders, g.total_revenue, g.hour_start) == (1, 5.0, HOUR)


def test_empty_hours_have_no_row_and_revenue_is_unit_price(spark):
    rows = [(1, "A", "C", 10.0, None, T, T, ""), (2, "B", "C", None, 0.2, T + dt.timedelta(hours=2), T, ""),
            (3, "C", "C", -4.0, 0.1, T + dt.timedelta(minutes=29), T, "")]
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"category": F.lit("x"), "quantity": F.lit(3)})
    g = {r.hour_start: r for r in gold.hourly_order_metrics(silver.clean_orders(df)).collect()}
    later = HOUR + dt.timedelta(hours=2)
    assert sorted(g) == [HOUR, later]
    assert g[HOUR].total_revenue == 6.0 and g[HOUR].avg_discount == pytest.approx(0.1)
    assert g[later].total_revenue is None


def test_recent_hours_reach_back_from_the_end_of_bronze(spark, small):
    got = [r.hour_start for r in orders.run_recent_hourly_metrics(spark, small).collect()]
    since = dt.datetime(2024, 12, 23)
    filled = {r.hour_start for r in orders.gold_hourly(spark, small).collect() if r.hour_start >= since}
    assert got == sorted(filled, reverse=True) and got
    assert orders.run_recent_hourly_metrics(spark, small, n_hours=0).count() == 0


def _job(name):
    from ledgerline.plans import forecasting, history, operations
    for module in (orders, operations, forecasting, history):
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, small, name):
    assert_same_rows(_job(name)(spark, small), small, REFERENCE_SQL[name])


# On the odd tables some copies tie on ingestion time and id yet differ in a
# field, so only queries that do not depend on which copy survives are compared.
@pytest.mark.parametrize("name", ["weekly_order_seasonality", "duplicate_order_report", "ingestion_lateness_by_day",
                                  "normalize_categories", "order_quality_scores", "last_successful_run",
                                  "flow_health", "invalid_forecast_requests"])
def test_matches_reference_sql_on_odd_tables(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same_rows(_job(name)(spark, odd), odd, REFERENCE_SQL[name])


def test_laws_on_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    clean = orders.silver_orders(spark, odd)
    g = gold.hourly_order_metrics(clean)
    by_cat = reports.hourly_metrics_by(clean, ["category_clean"])
    per_hour = by_cat.groupBy("hour_start").agg(F.sum("total_orders").alias("n"))
    assert g.join(per_hour, "hour_start").filter(F.col("n") != F.col("total_orders")).count() == 0
    rec = reports.gold_silver_reconciliation(clean).first()
    assert rec.silver_orders == rec.gold_orders + rec.untimed_orders
    top = reports.top_products_by_revenue(clean)
    assert top.groupBy("category_clean", "rank").count().filter("count > 1").count() == 0
    assert top.agg(F.max("rank")).first()[0] <= 10


def test_approximate_reports_are_close(spark, small):
    clean = orders.silver_orders(spark, small)
    approx = reports.approx_distinct_customers_per_day(clean)
    exact = (clean.filter(F.col("event_timestamp").isNotNull() & F.col("customer_id_masked").isNotNull())
             .groupBy(F.to_date("event_timestamp").alias("day"))
             .agg(F.countDistinct("customer_id_masked").alias("exact")))
    rows = approx.join(exact, "day").collect()
    close = [abs(r.customers - r.exact) <= 0.05 * r.exact for r in rows]
    assert sum(close) >= 0.95 * len(close)
    q = reports.approx_revenue_quantiles_by_category(clean).collect()
    prices = {r.category_clean: sorted(x.unit_price for x in clean.filter(F.col("unit_price").isNotNull())
                                       .filter(F.col("category_clean") == r.category_clean).collect())
              for r in q}
    for r in q:
        ps = prices[r.category_clean]
        for target, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert v in ps
            # With tied prices, any rank inside the tie block counts.
            below = sum(1 for p in ps if p < v) / len(ps)
            at_most = sum(1 for p in ps if p <= v) / len(ps)
            assert below - 0.01 <= target <= at_most + 0.01


def test_outages_sum_to_empty_hours_and_shares_sum_to_one(spark, data_root):
    root = f"{data_root}/sf0.01"
    clean = orders.silver_orders(spark, root)
    outages = reports.order_outage_hours(gold.hourly_order_metrics(clean))
    total = outages.agg(F.sum("empty_hours")).first()[0] or 0
    assert total == reports.gold_silver_reconciliation(clean).first().empty_hours
    shares = reports.category_hourly_share(clean).groupBy("hour_start").agg(F.sum("share").alias("s"))
    assert shares.filter(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0
    outage_day = outages.filter(F.to_date("outage_start") == "2024-11-15").collect()
    assert any(r.empty_hours >= 3 for r in outage_day)


def test_tie_aware_quantile_steps_off_a_heavy_tie(spark):
    # Made-up prices: 1..49 once each, then 50 ten times, then 51..91 once each.
    values = list(range(1, 50)) + [50] * 10 + list(range(51, 92))
    df = spark.createDataFrame([("c", float(v)) for v in values], "k string, x double")
    plain = df.agg(F.percentile_approx("x", 0.5, 10000)).first()[0]
    assert plain == 50.0  # its share at or below is 0.59
    got = reports.tie_aware_quantiles(df, "k", "x", [0.5], ["p50"]).first()
    at_most = sum(1 for v in values if v <= got.p50)
    assert got.p50 in values and got.rows == 100
    assert abs(at_most - 50) <= 1  # share within 0.01 of one half, counted exactly
