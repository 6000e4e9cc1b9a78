"""Refresh runs: what they record, how they build on each other, and what readers see meanwhile."""

import datetime as dt

import pytest

from ledgerline.operators import gold, silver
from ledgerline.plans import landing, operations, refresh
from ledgerline.sources.tables import read_table

ARRIVED = dt.datetime(2025, 1, 2)


def _lines(spark, *files):
    """Made-up landing files of one order each; extra text adds fields."""
    line = '{"id": %d, "order_id": "n%d", "unit_price": 5.0, "event_timestamp": "2025-01-01T10:00:00Z"%s}'
    return spark.createDataFrame([(f"f{i}", 1, ARRIVED, line % (10**9 + i, i, more)) for i, more in files],
                                 "file_path string, line_no bigint, arrived_at timestamp, line string")


def _new_orders(spark, root, work):
    clean = refresh.read_layer(spark, root, work, "clean_orders")
    return sorted(r.order_id for r in clean.filter("id > 1000000000").collect())


def test_report_comes_from_the_run_s_own_records(spark, small, tmp_path):
    work = str(tmp_path / "work")
    other = read_table(spark, small, "flows").filter("catalog <> 'main_orders'").first()
    refresh.refresh_order_tables(spark, small, work, landing_lines=_lines(spark, (1, "")))
    report = {r.table_name: r for r in refresh.run_refresh_run_report(spark, small, work, other.pipeline_id).collect()}
    assert {name: r.source_table for name, r in report.items()} == refresh.REFRESHED
    assert {r.run_state for r in report.values()} == {"COMPLETED"}
    clean = refresh.read_layer(spark, small, work, "clean_orders").count()
    checked = report["silver.clean_orders"]
    assert checked.passed == checked.output_rows == clean and checked.failed >= 1
    assert report["bronze.raw_orders"].output_rows == landing.ingested_rows(spark, small).count()
    assert report["gold.category_summary"].passed is None
    assert report["gold.hourly_order_metrics"].output_rows == refresh.read_layer(
        spark, small, work, "hourly_order_metrics").count()
    # The operational jobs see the run beside the given records.
    silver_table = f"{other.catalog}.silver.clean_orders"
    assert operations.run_flow_health(spark, small, other.pipeline_id, work).first().last_update_state == "COMPLETED"
    before = {r.expectation: r.passed for r in operations.run_data_quality_report(spark, small, silver_table).collect()}
    after = {r.expectation: r.passed for r in operations.run_data_quality_report(
        spark, small, silver_table, work).collect()}
    assert after["valid_order_id"] == before.get("valid_order_id", 0) + clean
    assert operations.run_table_lineage(spark, small, silver_table, work).count() >= 3


def test_runs_build_on_each_other_and_a_full_refresh_starts_again(spark, small, tmp_path):
    work = str(tmp_path / "runs")
    run = lambda *files, full=False: refresh.refresh_order_tables(
        spark, small, work, full_refresh=full, landing_lines=_lines(spark, *files))
    one, two, three = (1, ""), (2, ', "gift_note": "hi"'), (3, "")
    run(one)
    assert _new_orders(spark, small, work) == ["n1"]
    run(one, two)
    assert _new_orders(spark, small, work) == ["n1", "n2"]
    run(two, full=True)
    assert _new_orders(spark, small, work) == ["n2"]
    run(two, three)
    clean = refresh.read_layer(spark, small, work, "clean_orders")
    assert _new_orders(spark, small, work) == ["n2", "n3"]
    assert clean.filter("gift_note = 'hi'").count() == 1


def test_readers_keep_the_old_tables_until_a_refresh_ends(spark, small, tmp_path, monkeypatch):
    work = str(tmp_path / "stopped")
    refresh.refresh_order_tables(spark, small, work, landing_lines=_lines(spark, (1, "")))
    names = ("raw_orders", *refresh.LAYER_TABLES)
    state = lambda: [(refresh.read_layer(spark, small, work, n).columns, refresh.read_layer(spark, small, work, n).count())
                     for n in names]
    before = state()
    with monkeypatch.context() as patch:
        patch.setattr(refresh.gold, "hourly_order_metrics", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_order_tables(spark, small, work, landing_lines=_lines(spark, (2, ', "gift_note": 1')))
    assert state() == before
    refresh.refresh_order_tables(spark, small, work, landing_lines=_lines(spark, (2, ', "gift_note": 1')))
    assert _new_orders(spark, small, work) == ["n1", "n2"]
    states = [r.state for r in spark.read.parquet(f"{work}/flow_runs").orderBy("creation_time").collect()]
    assert sorted(states) == ["COMPLETED", "COMPLETED", "FAILED"]


def test_recovery_ends_like_one_uninterrupted_refresh(spark, small, tmp_path):
    work, whole = str(tmp_path / "recovery"), str(tmp_path / "whole")
    found = {(r.stage, r.table_name): (r.row_count, r.order_count)
             for r in refresh.run_interrupted_refresh_recovery(spark, small, work).collect()}
    refresh.refresh_order_tables(spark, small, whole)
    want = {name: (rows, orders) for name, rows, orders in refresh.layer_sizes(spark, small, whole)}
    bronze = read_table(spark, small, "order_events")
    assert len(found) == 12
    for name in refresh.LAYER_TABLES:
        assert found["interrupted", name] == found["before", name]
        assert found["recovered", name] == want[name]
    for name in ("raw_orders", "clean_orders"):
        orders = lambda folder: refresh.read_layer(spark, small, folder, name).select("id", "order_id", "event_timestamp")
        assert orders(work).exceptAll(orders(whole)).isEmpty()
    assert found["before", "raw_orders"] == (bronze.count(), None)
    assert found["before", "clean_orders"][0] == silver.clean_orders(bronze).count()
    runs = spark.read.parquet(f"{work}/flow_runs").collect()
    assert [r.state for r in runs] == ["COMPLETED"] * 2
