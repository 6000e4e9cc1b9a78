"""Landing files streamed into one bronze table, on made-up files."""

import json
import os
import threading
import time

import pytest

from ledgerline.plans import landing as jobs
from ledgerline.streaming import ingest


def test_streamed_files_equal_the_batch_parse(spark, small):
    want = jobs.ingested_rows(spark, small)
    columns = [c for c in want.columns if c not in ("ingestion_timestamp", "_rescue_data")]
    parsed = lambda df: sorted(json.dumps(json.loads(r[0]), sort_keys=True)
                               for r in df.select("_rescue_data").collect() if r[0])
    for job in (jobs.run_ingest_order_files, jobs.run_resume_order_ingestion):
        got = job(spark, small)
        assert got.columns[-1] == "gift_wrap" and set(got.columns) == set(want.columns)
        assert got.select(columns).exceptAll(want.select(columns)).count() == 0
        assert want.select(columns).exceptAll(got.select(columns)).count() == 0
        assert parsed(got) == parsed(want)
