"""Histories of runs, orders, files and requests; all rows here are made up for the tests."""

import datetime as dt
import json

import pytest

from ledgerline.operators import drift, order_history, repair, run_log

D = dt.datetime(2025, 1, 1)
HOUR = dt.timedelta(hours=1)
EVENTS = "event_id long, update_id string, table_name string, event_type string, event_time timestamp, details string"


@pytest.fixture(scope="module")
def flow_runs(spark):
    runs = [("r0", "COMPLETED", 0), ("r1", "FAILED", 1), ("r2", "CANCELED", 2), ("r3", "FAILED", 26),
            ("r4", "COMPLETED", 27), ("r5", "FAILED", 28)]
    return spark.createDataFrame([(u, "p", s, D + h * HOUR) for u, s, h in runs],
                                 "update_id string, pipeline_id string, state string, creation_time timestamp")


@pytest.fixture(scope="module")
def ends(spark):
    state = lambda s: json.dumps({"update_progress": {"state": s}})
    rows = [("r0", 60, state("COMPLETED")), ("r1", 3700, state("FAILED")[:-1]), ("r4", 27 * 3600 + 60, state("FAILED")),
            ("r4", 27 * 3600 + 120, state("COMPLETED")), ("r4", 27 * 3600 + 180, state("RUNNING")),
            ("r5", 28 * 3600, None), ("unknown", 5, state("COMPLETED"))]
    return spark.createDataFrame([(i, u, None, "update_progress", D + dt.timedelta(seconds=s), d)
                                  for i, (u, s, d) in enumerate(rows)], EVENTS)


def test_durations_and_median_of_completed_runs(flow_runs, ends):
    rows = {r.update_id: (r.end_state, r.duration_seconds, r.median_seconds)
            for r in run_log.run_durations(flow_runs, ends).collect()}
    assert len(rows) == 6
    assert rows["r0"] == ("COMPLETED", 60.0, 90.0) and rows["r4"] == ("COMPLETED", 120.0, 90.0)
    assert rows["r1"] == (None, None, 90.0)


def test_outage_lasts_until_the_next_completed_run(flow_runs, ends):
    first, second = sorted(run_log.failure_recovery_times(flow_runs, ends).collect(), key=lambda r: r.failed_at)
    assert (first.failed_update_id, first.failed_runs, first.recovered_update_id) == ("r1", 2, "r4")
    assert first.hours_down == pytest.approx(26 + 1 / 30)
    assert (second.failed_update_id, second.failed_runs, second.recovered_update_id, second.hours_down) == ("r5", 1, None, None)


def test_rows_written_against_the_run_before(spark, flow_runs):
    rows = lambda n: '{"flow_progress": {"metrics": {"num_output_rows": %s}}}' % n
    details = [("r0", rows(9)), ("r0", rows(10)), ("r1", rows(5)), ("r2", rows('"7"')), ("r3", rows(20)), ("r4", rows(3)[:-2])]
    events = spark.createDataFrame([(i, u, " A.gold.T" if i % 2 else "a.GOLD.t", "flow_progress", D + i * HOUR, d)
                                    for i, (u, d) in enumerate(details)], EVENTS)
    got = sorted(tuple(r)[:2] + tuple(r)[3:] for r in run_log.table_row_history(events, flow_runs).collect())
    assert got == [("a.gold.t", "r0", 10, None, None), ("a.gold.t", "r1", 5, 10, -0.5), ("a.gold.t", "r3", 20, 5, 3.0)]


def test_age_of_gold_tables(spark, flow_runs):
    edges = spark.createDataFrame([("a.silver.x", "A.gold.y ", "p"), ("a.gold.y", "b.gold.z", None)],
                                  "source_table string, target_table string, pipeline_id string")
    rows = run_log.stale_table_age(edges, flow_runs, D + 28 * HOUR).collect()
    assert {r.table_name: r.age_hours for r in rows} == {"a.gold.y": 1.0, "b.gold.z": None}


def test_revenue_known_at_days_end_and_later(spark):
    rows = [(1, "a", 10.0, 1), (1, "a", 99.0, 48), (2, "b", 5.0, 24), (3, "c", None, 8 * 24), (4, None, 7.0, 1)]
    bronze = spark.createDataFrame([(i, o, p, D, D + h * HOUR) for i, o, p, h in rows],
                                   "id long, order_id string, unit_price double, event_timestamp timestamp, "
                                   "ingestion_timestamp timestamp")
    assert [tuple(r) for r in order_history.daily_revenue_restatements(bronze).collect()] == [
        (D.date(), 1, 10.0, 2, 15.0, 3, 15.0)]


def test_retention_by_week_of_first_order(spark):
    rows = [("a", 0), ("a", 0), ("a", 14), ("b", 1), ("c", 14), ("", 0), (None, 0)]
    bronze = spark.createDataFrame([("o", c, D + dt.timedelta(d)) for c, d in rows],
                                   "order_id string, customer_id string, event_timestamp timestamp")
    got = sorted(tuple(r) for r in order_history.weekly_customer_retention(bronze).collect())
    assert got == [(dt.date(2024, 12, 30), 0, 2, 2, 1.0), (dt.date(2024, 12, 30), 2, 1, 2, 0.5),
                   (dt.date(2025, 1, 13), 0, 1, 1, 1.0)]


def test_lines_that_later_uploads_change(spark):
    uploads = {("f", 0): ["a", "a", "b", ""], ("f", 1): ["a", "c", "c"], ("f", 2): [" "], ("g", 0): ["a"]}
    lines = spark.createDataFrame([(f, D + h * HOUR, line) for (f, h), ls in uploads.items() for line in ls],
                                  "file_path string, arrived_at timestamp, line string")
    got = sorted(tuple(r)[1:] for r in order_history.file_reupload_changes(lines).collect())
    assert got == [(D + HOUR, D, 3, 2, 2), (D + 2 * HOUR, D, 0, 0, 3)]


def test_drift_counts_each_request_once(spark):
    training = spark.createDataFrame([(1.0, 1), (2.0, 1), (3.0, 1), (4.0, 1)], "lag double, flag int")
    requests = spark.createDataFrame([(1, 1.0, 2), (1, 1.0, 2), (2, float("nan"), 2), (3, 9.0, 2)],
                                     "request_id long, lag double, flag int")
    rows = {r.feature: tuple(r)[1:] for r in drift.feature_drift(training, requests, ["lag", "flag"]).collect()}
    assert rows == {"lag": (4, 2, pytest.approx(1 / 3), 2.5, 5.0, 0.5), "flag": (4, 3, 0.0, 1.0, 2.0, 1.0)}
    none = drift.feature_drift(training, requests.limit(0), ["lag"]).first()
    assert tuple(none) == ("lag", 4, 0, None, 2.5, None, None)


def test_repair_of_comma_prices(spark):
    rows = [(1, None, '{"unit_price":"12,50","quantity":"two"}'), (2, None, '{"unit_price":" -3,5 "}'),
            (3, None, '{"unit_price":"abc"}'), (4, 1.0, '{"unit_price":"1,0"}'), (5, None, None)]
    bronze = spark.createDataFrame(rows, "id long, unit_price double, _rescue_data string")
    repaired = repair.repair_prices(bronze)
    assert sorted(tuple(r)[:3] for r in repaired.collect()) == [
        (1, 12.5, '{"quantity":"two"}'), (2, -3.5, None), *rows[2:]]
    assert repair.repair_prices(repaired).filter("price_repaired").count() == 0
