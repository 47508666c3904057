import datetime as dt
import hashlib
import os
import time
import uuid

import pytest

T0 = dt.datetime(2025, 1, 5, 6, 0, tzinfo=dt.timezone.utc)
# Made-up page bodies for the test: compact, pretty-printed, empty and truncated.
GOOD = '[{"incident_report_number": "1", "address": "1 MAIN ST", "extra": 5, "location": {"latitude": "30.1"}}]'
PRETTY = '[\n {\n  "incident_report_number": 2,\n  "ucr_code": 600.50\n }\n]\n'
EMPTY = " [] \n"
TRUNCATED = '[{"incident_report_number": "3", "addr'


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id bigint, run_id bigint, page_offset bigint, file_name string, fetched_at timestamp, body string"
    )


def fresh(scratch):
    return f"{scratch}/pages-{uuid.uuid4().hex[:8]}"


def test_bronze_from_pages_fails_whole_and_keeps_old_table(spark, scratch, data_root):
    from blotter.plans import loads

    src = f"{scratch}/pages-src-{uuid.uuid4().hex[:6]}"
    spark.read.parquet(f"{data_root}/sf0.001/column_docs.parquet").write.parquet(f"{src}/column_docs.parquet")
    pages(spark, [(1, 1, 0, "a.json", T0, GOOD), (2, 1, 5, "b.json", T0, PRETTY)]).write.parquet(
        f"{src}/raw_pages.parquet")
    good = loads.bronze_from_pages(spark, src)
    assert sorted(r["incident_report_number"] for r in good.collect()) == [1, 2]
    bad_src = f"{scratch}/pages-src-{uuid.uuid4().hex[:6]}"
    spark.read.parquet(f"{src}/column_docs.parquet").write.parquet(f"{bad_src}/column_docs.parquet")
    pages(spark, [(1, 1, 0, "a.json", T0, GOOD), (3, 1, 10, "c.json", T0, TRUNCATED)]).write.parquet(
        f"{bad_src}/raw_pages.parquet")
    with pytest.raises(Exception):
        loads.bronze_from_pages(spark, bad_src)
    assert sorted(r["incident_report_number"] for r in spark.table("bronze_incidents").collect()) == [1, 2]
