"""Run history, expectation log and lineage operators on hand-made tables.

Pipelines, runs, events and edges here are made up for the tests.
"""

import datetime as dt
import json
from collections import deque

from ledgerline.operators import lineage, runs

D = dt.datetime(2025, 1, 1)
RUNS = "update_id string, pipeline_id string, state string, creation_time timestamp"
FLOWS = "pipeline_id string, pipeline_name string, state string"


def test_flow_health_shows_the_newest_run_of_each_pipeline(spark):
    hours = [7, 3, 9, 9, 1]
    flows = spark.createDataFrame([(f"flow-{i}", f"load {i}", state) for i, state in enumerate(
        ["IDLE", "FAILED", None])], FLOWS)
    states = ["CANCELED", "QUEUED", None, "RUNNING", "COMPLETED"]
    rs = spark.createDataFrame(
        [(f"run-{k}", f"flow-{k % 2}", states[k], D + dt.timedelta(hours=h)) for k, h in enumerate(hours)]
        + [("run-9", "flow-unlisted", "COMPLETED", D)], RUNS)
    got = {r.pipeline_id: (r.state, r.last_update_state, r.last_update_time) for r in runs.flow_health(flows, rs).collect()}
    assert got == {"flow-0": ("IDLE", "UNKNOWN", D + dt.timedelta(hours=9)),
                   "flow-1": ("FAILED", "RUNNING", D + dt.timedelta(hours=9)),
                   "flow-2": ("UNKNOWN", "NO_RUNS", None)}
    assert [r.pipeline_id for r in runs.flow_health(flows, rs, "flow-1").collect()] == ["flow-1"]


def test_last_success_and_streaks(spark):
    states = ["FAILED", "COMPLETED", "FAILED", "FAILED", None, "FAILED", "FAILED", "CANCELED", "FAILED", "FAILED"]
    rs = spark.createDataFrame([(f"u{i:02d}", "p", s, D + dt.timedelta(hours=i)) for i, s in enumerate(states)], RUNS)
    flows = spark.createDataFrame([("p", "n", "IDLE"), ("q", "m", "IDLE")], FLOWS)
    last = {r.pipeline_id: r for r in runs.last_successful_run(flows, rs).collect()}
    assert last["p"].last_success_update_id == "u01" and last["p"].runs_since == 8
    assert last["q"].last_success_update_id is None and last["q"].runs_since == 0
    s = runs.failed_run_streaks(rs).first()
    assert (s.current_streak, s.longest_streak, s.longest_streak_start) == (2, 2, D + dt.timedelta(hours=2))


def _details(*elems):
    return json.dumps({"flow_progress": {"data_quality": {"dropped_records": list(elems)}}})


def _closure(edges):
    adj = {}
    for s, t in edges:
        adj.setdefault(s, set()).add(t)
    out = {}
    for start in adj:
        dist, todo = {}, deque((n, 1) for n in adj[start])
        while todo:
            node, d = todo.popleft()
            if node in dist:
                continue
            dist[node] = d
            todo.extend((n, d + 1) for n in adj.get(node, ()))
        for node, d in dist.items():
            out[(start, "downstream", node)] = d
            out[(node, "upstream", start)] = d
    return out


def test_lineage_closure_matches_breadth_first_search(spark):
    raw = [("land.x", "a.b.bronze"), ("A.B.Bronze ", "a.b.silver"), ("a.b.silver", "a.b.gold"),
           ("a.b.silver", "a.b.gold"), ("a.b.gold", "a.b.report"), ("a.b.report", "a.b.silver"),
           ("self.t", "self.t"), ("lonely.src", "lonely.dst")]
    edges = spark.createDataFrame([(s, t) for s, t in raw], "source_table string, target_table string")
    got = {(r.table, r.direction, r.related_table): r.hops for r in lineage.lineage_closure(edges).collect()}
    assert got == _closure([(s.strip().lower(), t.strip().lower()) for s, t in raw])
    assert got[("a.b.silver", "downstream", "a.b.silver")] == 3
    direct = {(r.direction, r.related_table) for r in lineage.table_lineage(edges, " A.B.SILVER").collect()}
    assert direct == {("upstream", "a.b.bronze"), ("upstream", "a.b.report"), ("downstream", "a.b.gold")}


def test_streaks_cross_day_boundaries(spark):
    t0 = dt.datetime(2025, 1, 1, 20)
    states = ["COMPLETED", "FAILED", "FAILED", "FAILED", "FAILED", "COMPLETED", "FAILED", "FAILED"]
    gaps = [0, 2, 3, 4, 30, 31, 50, 51]  # hours after t0: the first streak runs past midnight
    rs = spark.createDataFrame([(f"u{i}", "p", s, t0 + dt.timedelta(hours=h))
                                for i, (s, h) in enumerate(zip(states, gaps))], RUNS)
    s = runs.failed_run_streaks(rs).first()
    assert (s.current_streak, s.longest_streak, s.longest_streak_start) == (2, 4, t0 + dt.timedelta(hours=2))
