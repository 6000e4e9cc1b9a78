"""The cleansing rules as session SQL functions.

Each body is a SQL expression, so the functions are inlined into the plan
like built-ins rather than called through Python.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Unicode white space at either end of a string; see cleansing.strip_unicode_space.
_EDGE_SPACE_SQL = r"(?U)^[\\s\\x{1c}-\\x{1f}]+|[\\s\\x{1c}-\\x{1f}]+$"

NORMALIZE_CATEGORY_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION normalize_category(category STRING)
RETURNS STRING
RETURN CASE
  WHEN category IS NULL OR category = '' THEN 'UNKNOWN'
  ELSE coalesce(
    try_element_at(
      map('ELECT.', 'ELECTRONICS', 'ELECTRONICS', 'ELECTRONICS', 'APPAREL', 'APPAREL',
          'HOME', 'HOME', 'TOYS', 'TOYS'),
      upper(regexp_replace(category, '{_EDGE_SPACE_SQL}', ''))),
    'OTHER')
END
"""

MASK_CUSTOMER_ID_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION mask_customer_id(customer_id STRING)
RETURNS STRING
RETURN sha2(nullif(customer_id, ''), 256)
"""

QUALITY_SCORE_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION quality_score(
  order_id STRING, customer_id STRING, unit_price DOUBLE, quantity DOUBLE)
RETURNS FLOAT
RETURN CAST(greatest(10
    - CASE WHEN order_id IS NULL OR order_id = '' THEN 4 ELSE 0 END
    - CASE WHEN customer_id IS NULL OR customer_id = '' THEN 3 ELSE 0 END
    - CASE WHEN unit_price IS NULL OR unit_price < 0 THEN 2 ELSE 0 END
    - CASE WHEN quantity IS NULL OR isnan(quantity) OR quantity < 1 THEN 1 ELSE 0 END, 0) / 10.0 AS FLOAT)
"""

SQL_FUNCTIONS = (NORMALIZE_CATEGORY_SQL, MASK_CUSTOMER_ID_SQL, QUALITY_SCORE_SQL)


def register_sql_functions(spark: SparkSession) -> None:
    """Register normalize_category, mask_customer_id and quality_score for SQL use."""
    for statement in SQL_FUNCTIONS:
        spark.sql(statement)


# Applies the three functions to every bronze row of the view named ``{view}``.
CLEANSE_BRONZE_SQL = """
SELECT id, ingestion_timestamp,
       normalize_category(category) AS category_clean,
       mask_customer_id(customer_id) AS customer_id_masked,
       quality_score(order_id, customer_id, unit_price, quantity) AS dq_score
FROM {view}
"""
