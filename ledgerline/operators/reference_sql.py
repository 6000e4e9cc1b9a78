"""Reference SQL for queries whose result plain SQL can state.

Each statement is written for DuckDB over the input tables registered as
views under their own names (order_events, flows, flow_runs, ...), with the
session in UTC.  Tests run them next to the Spark jobs and compare results.
"""

# Silver rows as far as the measures below need them: one row per
# (order_id, event_timestamp) pair, earliest ingested surviving (then smallest
# id), order id present.
_SILVER = """
silver AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id, event_timestamp
      ORDER BY ingestion_timestamp, id IS NULL, id) AS rn
    FROM order_events) d
  WHERE rn = 1 AND order_id IS NOT NULL
)"""

HOURLY_ORDER_METRICS_SQL = f"""
WITH {_SILVER}
SELECT date_trunc('hour', event_timestamp) AS hour_start,
       date_trunc('hour', event_timestamp) + INTERVAL 1 HOUR AS hour_end,
       count(order_id) AS total_orders,
       sum(unit_price) AS total_revenue,
       avg(discount) AS avg_discount
FROM silver WHERE event_timestamp IS NOT NULL
GROUP BY 1, 2
"""

DAILY_ORDER_METRICS_SQL = f"""
WITH {_SILVER}
SELECT CAST(event_timestamp AS DATE) AS day,
       count(order_id) AS total_orders,
       sum(unit_price) AS total_revenue,
       avg(discount) AS avg_discount,
       count(DISTINCT nullif(customer_id, '')) AS customers
FROM silver WHERE event_timestamp IS NOT NULL
GROUP BY 1
"""

WEEKLY_ORDER_SEASONALITY_SQL = f"""
WITH {_SILVER},
gold AS (
  SELECT date_trunc('hour', event_timestamp) AS hour_start, count(order_id) AS total_orders
  FROM silver WHERE event_timestamp IS NOT NULL GROUP BY 1)
SELECT CAST(isodow(hour_start) - 1 AS INTEGER) AS day_of_week,
       CAST(hour(hour_start) AS INTEGER) AS hour_of_day,
       count(*) AS hours, avg(total_orders) AS mean_orders, max(total_orders) AS max_orders
FROM gold GROUP BY 1, 2
"""

INGESTION_LATENESS_BY_DAY_SQL = """
WITH lags AS (
  SELECT CAST(event_timestamp AS DATE) AS day,
         (epoch_us(ingestion_timestamp) - epoch_us(event_timestamp)) / 1e6 AS lag
  FROM order_events WHERE event_timestamp IS NOT NULL)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE lag > 3600) AS late_rows,
       max(lag) AS max_lag_seconds, avg(lag) AS mean_lag_seconds
FROM lags GROUP BY day
"""

DUPLICATE_ORDER_REPORT_SQL = """
SELECT order_id, count(*) AS raw_rows,
       count(DISTINCT event_timestamp) + max(CASE WHEN event_timestamp IS NULL THEN 1 ELSE 0 END) AS event_times,
       count(DISTINCT id) AS records,
       count(DISTINCT event_timestamp) + max(CASE WHEN event_timestamp IS NULL THEN 1 ELSE 0 END) AS silver_rows
FROM order_events
WHERE order_id IS NOT NULL AND order_id <> ''
GROUP BY order_id HAVING count(*) > 1
"""

GOLD_SILVER_RECONCILIATION_SQL = f"""
WITH {_SILVER},
gold AS (
  SELECT date_trunc('hour', event_timestamp) AS hour_start, count(order_id) AS total_orders,
         sum(unit_price) AS total_revenue
  FROM silver WHERE event_timestamp IS NOT NULL GROUP BY 1)
SELECT (SELECT count(*) FROM silver) AS silver_orders,
       (SELECT CAST(sum(total_orders) AS BIGINT) FROM gold) AS gold_orders,
       (SELECT count(*) FROM silver WHERE event_timestamp IS NULL) AS untimed_orders,
       (SELECT sum(unit_price) FROM silver) AS silver_revenue,
       (SELECT sum(total_revenue) FROM gold) AS gold_revenue,
       (SELECT CAST((epoch(max(hour_start)) - epoch(min(hour_start))) / 3600 + 1 - count(*) AS BIGINT)
          FROM gold) AS empty_hours
"""

FLOW_HEALTH_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pipeline_id ORDER BY creation_time DESC, update_id DESC) AS rn
  FROM flow_runs)
SELECT f.pipeline_id, f.pipeline_name, coalesce(f.state, 'UNKNOWN') AS state,
       CASE WHEN r.update_id IS NULL THEN 'NO_RUNS' ELSE coalesce(r.state, 'UNKNOWN') END AS last_update_state,
       r.creation_time AS last_update_time
FROM flows f LEFT JOIN ranked r ON r.pipeline_id = f.pipeline_id AND r.rn = 1
"""

RUN_STATE_COUNTS_SQL = """
SELECT r.pipeline_id, coalesce(r.state, 'UNKNOWN') AS state, count(*) AS runs,
       bool_or(f.pipeline_id IS NOT NULL) AS known
FROM flow_runs r LEFT JOIN flows f ON f.pipeline_id = r.pipeline_id
GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "hourly_order_metrics": HOURLY_ORDER_METRICS_SQL,
    "daily_order_metrics": DAILY_ORDER_METRICS_SQL,
    "weekly_order_seasonality": WEEKLY_ORDER_SEASONALITY_SQL,
    "ingestion_lateness_by_day": INGESTION_LATENESS_BY_DAY_SQL,
    "duplicate_order_report": DUPLICATE_ORDER_REPORT_SQL,
    "gold_silver_reconciliation": GOLD_SILVER_RECONCILIATION_SQL,
    "flow_health": FLOW_HEALTH_SQL,
    "run_state_counts": RUN_STATE_COUNTS_SQL,
}

# Unicode white space at either end (RE2 syntax): ASCII space characters, the
# information separators, next line, no-break space and the Unicode spaces.
_EDGE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _clean_category(col: str) -> str:
    stripped = f"upper(regexp_replace({col}, '^{_EDGE}+|{_EDGE}+$', '', 'g'))"
    return (f"CASE WHEN {col} IS NULL OR {col} = '' THEN 'UNKNOWN' ELSE CASE {stripped} "
            "WHEN 'ELECT.' THEN 'ELECTRONICS' WHEN 'ELECTRONICS' THEN 'ELECTRONICS' "
            "WHEN 'APPAREL' THEN 'APPAREL' WHEN 'HOME' THEN 'HOME' WHEN 'TOYS' THEN 'TOYS' "
            "ELSE 'OTHER' END END")


def _quality(o="order_id", c="customer_id", p="unit_price", q="quantity") -> str:
    return (f"CAST(greatest(10 - CASE WHEN {o} IS NULL OR {o} = '' THEN 4 ELSE 0 END"
            f" - CASE WHEN {c} IS NULL OR {c} = '' THEN 3 ELSE 0 END"
            f" - CASE WHEN {p} IS NULL OR {p} < 0 THEN 2 ELSE 0 END"
            f" - CASE WHEN {q} IS NULL OR {q} < 1 THEN 1 ELSE 0 END, 0) / 10.0 AS FLOAT)")


_CLEAN = f"""{_SILVER},
clean AS (
  SELECT *, {_clean_category('category')} AS category_clean,
         sha256(nullif(customer_id, '')) AS customer_id_masked,
         {_quality()} AS dq_score
  FROM silver)"""

NORMALIZE_CATEGORIES_SQL = f"""
SELECT category, {_clean_category('category')} AS category_clean, count(*) AS rows
FROM order_events GROUP BY category
"""

MASK_CUSTOMER_IDS_SQL = """
SELECT customer_id, sha256(nullif(customer_id, '')) AS customer_id_masked, count(*) AS rows
FROM order_events GROUP BY customer_id
"""

ORDER_QUALITY_SCORES_SQL = f"""
SELECT id, order_id, ingestion_timestamp, {_quality()} AS dq_score FROM order_events
"""

CATEGORY_SUMMARY_SQL = f"""
WITH {_CLEAN}
SELECT category_clean, count(order_id) AS lifetime_orders, sum(unit_price) AS lifetime_revenue,
       avg(CAST(dq_score AS DOUBLE)) AS avg_data_quality
FROM clean GROUP BY category_clean
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH {_CLEAN}
SELECT customer_id_masked, count(*) AS orders, sum(unit_price) AS revenue,
       min(event_timestamp) AS first_order, max(event_timestamp) AS last_order,
       count(DISTINCT category_clean) AS categories
FROM clean WHERE customer_id_masked IS NOT NULL GROUP BY customer_id_masked
"""

HOURLY_METRICS_BY_CATEGORY_SQL = f"""
WITH {_CLEAN}
SELECT category_clean, date_trunc('hour', event_timestamp) AS hour_start,
       date_trunc('hour', event_timestamp) + INTERVAL 1 HOUR AS hour_end,
       count(order_id) AS total_orders, sum(unit_price) AS total_revenue, avg(discount) AS avg_discount
FROM clean WHERE event_timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

HOURLY_METRICS_BY_DEVICE_SQL = f"""
WITH {_SILVER}
SELECT device_type, payment_method, date_trunc('hour', event_timestamp) AS hour_start,
       count(order_id) AS total_orders, sum(unit_price) AS total_revenue, avg(discount) AS avg_discount
FROM silver WHERE event_timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {_CLEAN},
per_product AS (
  SELECT category_clean, product_id, sum(unit_price) AS revenue, count(*) AS orders
  FROM clean WHERE product_id IS NOT NULL GROUP BY 1, 2 HAVING sum(unit_price) IS NOT NULL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_clean ORDER BY revenue DESC, product_id) AS INTEGER)
         AS rank
  FROM per_product)
SELECT category_clean, rank, product_id, revenue, orders FROM ranked WHERE rank <= 10
"""

LAST_SUCCESSFUL_RUN_SQL = """
WITH ok AS (
  SELECT * FROM (
    SELECT pipeline_id, update_id, creation_time,
           row_number() OVER (PARTITION BY pipeline_id ORDER BY creation_time DESC, update_id DESC) AS rn
    FROM flow_runs WHERE state = 'COMPLETED') r WHERE rn = 1),
since AS (
  SELECT r.pipeline_id,
         count(*) FILTER (WHERE ok.update_id IS NULL OR r.creation_time > ok.creation_time
                          OR (r.creation_time = ok.creation_time AND r.update_id > ok.update_id)) AS runs_since
  FROM flow_runs r LEFT JOIN ok ON ok.pipeline_id = r.pipeline_id GROUP BY r.pipeline_id)
SELECT f.pipeline_id, f.pipeline_name, ok.update_id AS last_success_update_id,
       ok.creation_time AS last_success_time, coalesce(s.runs_since, 0) AS runs_since
FROM flows f LEFT JOIN ok ON ok.pipeline_id = f.pipeline_id LEFT JOIN since s ON s.pipeline_id = f.pipeline_id
"""

TABLE_LINEAGE_SQL = """
WITH e AS (SELECT DISTINCT lower(trim(source_table)) AS src, lower(trim(target_table)) AS dst FROM table_edges)
SELECT DISTINCT 'main_orders.silver.clean_orders' AS "table", direction, related_table FROM (
  SELECT 'upstream' AS direction, src AS related_table FROM e WHERE dst = 'main_orders.silver.clean_orders'
  UNION ALL
  SELECT 'downstream', dst FROM e WHERE src = 'main_orders.silver.clean_orders')
"""

INVALID_FORECAST_REQUESTS_SQL = """
SELECT request_id, min(requested_at) AS requested_at,
       first(list_filter([
         CASE WHEN hour_sin IS NULL THEN 'hour_sin' END, CASE WHEN hour_cos IS NULL THEN 'hour_cos' END,
         CASE WHEN is_weekend IS NULL THEN 'is_weekend' END, CASE WHEN lag_1h IS NULL THEN 'lag_1h' END,
         CASE WHEN lag_2h IS NULL THEN 'lag_2h' END, CASE WHEN lag_3h IS NULL THEN 'lag_3h' END,
         CASE WHEN rolling_mean_3h IS NULL THEN 'rolling_mean_3h' END,
         CASE WHEN rolling_mean_6h IS NULL THEN 'rolling_mean_6h' END,
         CASE WHEN rolling_std_6h IS NULL THEN 'rolling_std_6h' END], lambda x: x IS NOT NULL)) AS missing,
       count(*) AS copies
FROM forecast_requests
GROUP BY request_id
HAVING bool_or(hour_sin IS NULL OR hour_cos IS NULL OR is_weekend IS NULL OR lag_1h IS NULL OR lag_2h IS NULL
               OR lag_3h IS NULL OR rolling_mean_3h IS NULL OR rolling_mean_6h IS NULL OR rolling_std_6h IS NULL)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (
  SELECT DISTINCT customer_id, product_id FROM order_events
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND customer_id <> '' AND upper(trim(customer_id)) <> 'CUST_0'
), buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
pairs AS (
  SELECT a.product_id, b.product_id AS related_product_id, count(*) AS shared_customers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY 1, 2
), scored AS (
  SELECT p.*, p.shared_customers / (x.n + y.n - p.shared_customers) AS similarity
  FROM pairs p JOIN buyers x ON x.product_id = p.product_id JOIN buyers y ON y.product_id = p.related_product_id
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, related_product_id) AS rank,
       related_product_id, shared_customers, similarity
FROM scored QUALIFY rank <= 10
"""

FORGET_INACTIVE_CUSTOMERS_SQL = """
WITH forgotten AS (
  SELECT upper(trim(customer_id)) AS person FROM order_events WHERE trim(customer_id) <> ''
  GROUP BY 1 HAVING max(event_timestamp) < TIMESTAMPTZ '2024-12-24 00:00:00+00' - INTERVAL 14 DAY
)
SELECT id, order_id, CASE WHEN upper(trim(customer_id)) NOT IN (FROM forgotten) THEN customer_id END AS customer_id,
       product_id, quantity, unit_price, event_timestamp, ingestion_timestamp
FROM order_events
"""

REFERENCE_SQL.update({
    "normalize_categories": NORMALIZE_CATEGORIES_SQL,
    "mask_customer_ids": MASK_CUSTOMER_IDS_SQL,
    "order_quality_scores": ORDER_QUALITY_SCORES_SQL,
    "category_summary": CATEGORY_SUMMARY_SQL,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY_SQL,
    "hourly_metrics_by_category": HOURLY_METRICS_BY_CATEGORY_SQL,
    "hourly_metrics_by_device": HOURLY_METRICS_BY_DEVICE_SQL,
    "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE_SQL,
    "last_successful_run": LAST_SUCCESSFUL_RUN_SQL,
    "table_lineage": TABLE_LINEAGE_SQL,
    "invalid_forecast_requests": INVALID_FORECAST_REQUESTS_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
})
