"""Parsing landing lines: types, rescue, new fields and files taken once.

The order lines below are made up for the tests, including deliberately
broken ones.
"""

import datetime as dt
import json
import uuid

from pyspark.sql import types as T

from ledgerline.plans import orders, refresh
from ledgerline.sources import landing
from ledgerline.sources.tables import read_table

BRONZE = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("order_id", T.StringType()),
    T.StructField("quantity", T.LongType()), T.StructField("unit_price", T.DoubleType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("ingestion_timestamp", T.TimestampType()), T.StructField("_rescue_data", T.StringType()),
])
A = dt.datetime(2025, 1, 1)
LINES = [
    ("f1", 1, A, '{"id": 1, "order_id": "o1", "quantity": 2, "unit_price": 12.5, '
                 '"event_timestamp": "2024-12-24T00:13:30.306850Z"}'),
    ("f1", 2, A, '{"id": 2, "order_id": "o2", "quantity": "two", "unit_price": "12,50", '
                 '"event_timestamp": "2024-12-24T00:13:30.306851+00:00"}'),
    ("f1", 3, A, '{"id": 3, "quantity": 1.5, "order_id": null, "gift_wrap": true}'),
    ("f1", 4, A, '{"id": 4, "order_id": "o4"'),
    ("f1", 5, A, "   "),
    ("f2", 1, A, '{"id": 5, "quantity": "", "gift_wrap": false}'),
    ("f2", 1, A + dt.timedelta(hours=1), '{"id": 5, "quantity": "", "gift_wrap": false}'),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_path string, line_no bigint, arrived_at timestamp, line string")


def test_ingest_types_rescue_and_new_fields(spark):
    rows = landing.ingest_landed_lines(_lines(spark), BRONZE).collect()
    assert [f.name for f in landing.ingest_landed_lines(_lines(spark), BRONZE).schema.fields][-1] == "gift_wrap"
    by_id = {r.id: r for r in rows}
    assert len(rows) == 5  # blank line skipped, re-upload of f2 ignored
    assert by_id[1].event_timestamp == dt.datetime(2024, 12, 24, 0, 13, 30, 306850)
    assert by_id[1]._rescue_data is None and by_id[1].unit_price == 12.5
    assert by_id[2].quantity is None and by_id[2].unit_price is None
    assert json.loads(by_id[2]._rescue_data) == {"quantity": "two", "unit_price": "12,50"}
    assert by_id[2].event_timestamp == dt.datetime(2024, 12, 24, 0, 13, 30, 306851)
    assert json.loads(by_id[3]._rescue_data) == {"quantity": 1.5} and by_id[3].gift_wrap is True
    assert json.loads(by_id[5]._rescue_data) == {"quantity": ""} and by_id[5].gift_wrap is False
    whole = [r for r in rows if r.id is None]
    assert len(whole) == 1 and json.loads(whole[0]._rescue_data) == {"_raw_line": LINES[3][3]}


def test_rescued_lines_and_inference(spark):
    rescued = {(r.file_path, r.line_no): r for r in landing.rescued_lines(_lines(spark), BRONZE).collect()}
    assert set(rescued) == {("f1", 2), ("f1", 3), ("f1", 4), ("f2", 1)}
    assert rescued[("f1", 4)].whole_line and not rescued[("f1", 2)].whole_line
    inferred = {r.field_name: r for r in landing.infer_landing_schema(_lines(spark)).collect()}
    assert inferred["gift_wrap"].data_type == "boolean"
    assert inferred["quantity"].data_type == "string"  # any string makes a string
    assert inferred["unit_price"].data_type == "string"
    assert inferred["event_timestamp"].data_type == "timestamp"
    assert inferred["order_id"].non_null_lines == 2 and inferred["id"].first_file == "f1"
    drift = landing.schema_drift(_lines(spark), BRONZE.fieldNames()).collect()
    assert [(r.field_name, r.lines, r.first_file) for r in drift] == [("gift_wrap", 3, "f1")]


def test_text_after_an_object_and_times_without_a_date_are_rescued(spark):
    # Made-up damaged lines.
    lines = spark.createDataFrame([(x,) for x in (
        '{"id": 1} trailing', '{"id": 1},{"id": 2}', '{"id": 1, "event_timestamp": "12:30"}', '{"id": 1}')], "line string")
    rows = landing.parse_order_lines(lines, T.StructType([
        T.StructField("id", T.LongType()), T.StructField("event_timestamp", T.TimestampType())])).collect()
    assert [r.id for r in rows] == [None, None, 1, 1]
    assert "trailing" in rows[0]._rescue_data and "12:30" in rows[2]._rescue_data
    assert rows[2].event_timestamp is None and rows[3]._rescue_data is None


def test_published_tables_have_the_counts_of_their_jobs(spark, small):
    rows = {r.table_name: r for r in refresh.run_publish_layer_tables(spark, small).collect()}
    assert [rows[t].quality for t in refresh.LAYER_TABLES] == ["bronze", "silver", "gold", "gold"]
    assert all(r.comment for r in rows.values())
    assert rows["raw_orders"].row_count == read_table(spark, small, "order_events").count()
    assert rows["clean_orders"].row_count == orders.run_clean_orders(spark, small).count()
    assert rows["hourly_order_metrics"].row_count == orders.run_hourly_order_metrics(spark, small).count()


def test_publishing_again_keeps_comments_and_tags(spark, small):
    name = f"published_{uuid.uuid4().hex[:8]}"
    first, again = (sorted(refresh.run_publish_layer_tables(spark, small, name).collect()) for _ in range(2))
    assert first == again and all(r.comment and r.quality for r in again)
