"""Each stream's final result against its batch rule, over several batches, and after a restart or a replayed batch."""

import os

import pytest
from pyspark.sql import functions as F

from stockade import streaming as st
from stockade.operators import access as acc
from stockade.operators.allocation import run_allocate_stock
from stockade.operators.material_feed import run_apply_material_changes
from tests.oracle import assert_same

SQL_CASES = [
    ("stream_low_stock", st.run_stream_low_stock, st.STREAM_LOW_STOCK_SQL),
    ("stream_low_stock_append", st.run_stream_low_stock_append, st.STREAM_LOW_STOCK_APPEND_SQL),
    ("stream_shipment_status", st.run_stream_shipment_status, st.STREAM_SHIPMENT_STATUS_SQL),
    ("stream_severe_incidents", st.run_stream_severe_incidents, st.STREAM_SEVERE_INCIDENTS_SQL),
    ("stream_denial_bursts", st.run_stream_denial_bursts, acc.DENIAL_BURSTS_SQL),
    ("stream_access_log", st.run_stream_access_log, acc.CHECK_ACCESS_SQL),
    ("stream_security_actions", st.run_stream_security_actions, st.STREAM_SECURITY_ACTIONS_SQL),
    ("stream_audit_dedup", st.run_stream_audit_dedup, st.STREAM_AUDIT_DEDUP_SQL),
]


@pytest.mark.parametrize("name,run,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_stream_final_result_matches_sql(spark, odd, name, run, sql):
    assert_same(run(spark, odd), odd, sql)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_allocation_equals_batch(spark, odd):
    streamed = st.run_stream_stock_allocation(spark, odd)
    batch = run_allocate_stock(spark, odd)
    assert _rows(streamed.select(*batch.columns)) == _rows(batch)


def test_stream_material_feed_equals_batch(spark, odd):
    streamed = st.run_stream_material_feed(spark, odd)
    batch = run_apply_material_changes(spark, odd)
    assert _rows(streamed.select(*batch.columns)) == _rows(batch)


def test_restart_resumes_without_doubling(spark, odd, scratch):
    first = _rows(st.run_stream_severe_incidents(spark, odd, work=scratch))
    again = _rows(st.run_stream_severe_incidents(spark, odd, work=scratch))
    assert first == again and len(first) > 0
    first = _rows(st.run_stream_shipment_status(spark, odd, work=scratch + "/s"))
    again = _rows(st.run_stream_shipment_status(spark, odd, work=scratch + "/s"))
    assert first == again


def in_files(spark, tables_dir, scratch, table, order, files=3):
    """A folder like ``tables_dir`` whose ``table`` is cut into files that arrive one after another."""
    root = f"{scratch}/tables"
    os.makedirs(root)
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet") and name != f"{table}.parquet":
            os.symlink(f"{tables_dir}/{name}", f"{root}/{name}")
    rows = spark.read.parquet(f"{tables_dir}/{table}.parquet")
    bounds = rows.approxQuantile(order, [i / files for i in range(1, files)], 0.0)
    for low, high in zip([float("-inf"), *bounds], [*bounds, float("inf")]):
        unordered = rows[order].isNull() if low == float("-inf") else F.lit(False)
        rows.where(((rows[order] > low) & (rows[order] <= high)) | unordered).coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")
    return root


@pytest.mark.parametrize("table,stream,batch", [
    ("order_requests", st.run_stream_stock_allocation, run_allocate_stock),
    ("material_changes", st.run_stream_material_feed, run_apply_material_changes)], ids=["allocation", "material_feed"])
def test_batches_and_a_replay_equal_one_run(spark, odd, scratch, table, stream, batch):
    root = in_files(spark, odd, scratch, table, "seq")
    want = batch(spark, odd)
    got = stream(spark, root, files_per_batch=1, work=f"{scratch}/work")
    assert _rows(got.select(*want.columns)) == _rows(want)
    # Spark takes a batch without this entry for unfinished and runs it again; so does a lost manifest with its commit.
    for folder, names in ((f"{scratch}/work/checkpoint/commits", ["2", ".2.crc"]), (f"{scratch}/work/commits/batch_id=2/_manifest", ["_SUCCESS"])):
        for name in names:
            if os.path.exists(f"{folder}/{name}"):
                os.remove(f"{folder}/{name}")
    os.rename(f"{scratch}/work/commits/batch_id=2/_manifest", f"{scratch}/work/lost_manifest")
    again = stream(spark, root, files_per_batch=1, work=f"{scratch}/work")
    assert _rows(again.select(*want.columns)) == _rows(want)


def test_late_tracking_events_count(spark, odd, scratch):
    """Events arrive newest first, so later files hold events that are months late."""
    root = f"{scratch}/tables"
    os.makedirs(root)
    os.symlink(f"{odd}/transportation_orders.parquet", f"{root}/transportation_orders.parquet")
    events = spark.read.parquet(f"{odd}/shipment_events.parquet")
    for late in ("created_at >= '2026-07-01'", "created_at < '2026-07-01' OR created_at IS NULL"):
        events.where(late).coalesce(1).write.mode("append").parquet(f"{root}/shipment_events.parquet")
    from stockade.streaming import jobs
    whole = jobs.stream_table
    jobs.stream_table = lambda *a: whole(*a, files_per_batch=1)
    try:
        got = st.run_stream_shipment_status(spark, root)
    finally:
        jobs.stream_table = whole
    assert_same(got, odd, st.STREAM_SHIPMENT_STATUS_SQL)


@pytest.mark.parametrize("table,order,stream,sql", [
    ("material_changes", "seq", st.run_stream_low_stock_append, st.STREAM_LOW_STOCK_APPEND_SQL),
    ("material_changes", "current_stock", st.run_stream_low_stock, st.STREAM_LOW_STOCK_SQL),
    ("access_requests", "required_level", st.run_stream_denial_bursts, acc.DENIAL_BURSTS_SQL),
    ("access_requests", "request_id", st.run_stream_denial_bursts, acc.DENIAL_BURSTS_SQL),
    ("access_requests", "required_level", st.run_stream_access_log, acc.CHECK_ACCESS_SQL),
    ("security_audit_logs", "record_id", st.run_stream_security_actions, st.STREAM_SECURITY_ACTIONS_SQL),
    ("security_audit_logs", "record_id", st.run_stream_audit_dedup, st.STREAM_AUDIT_DEDUP_SQL)],
    ids=["low_stock_append", "low_stock", "late_denial_bursts", "denial_bursts", "access_log", "security_actions", "audit_dedup"])
def test_late_rows_over_several_batches(spark, odd, scratch, table, order, stream, sql):
    """Rows arrive by seq or request_id, or in an order that makes many of them months late."""
    root = in_files(spark, odd, scratch, table, order)
    work = f"{scratch}/work"
    assert_same(stream(spark, root, files_per_batch=1, work=work), odd, sql)
    assert_same(stream(spark, root, files_per_batch=1, work=work), odd, sql)
    if os.path.isdir(f"{work}/alerts"):
        alerts = spark.read.parquet(f"{work}/alerts").drop("batch_id")
        keys = [c for c in ("material_code", "user_id", "action_type", "window_start") if c in alerts.columns]
        assert alerts.count() == alerts.select(*keys).distinct().count()
        assert alerts.count() > 0 or order == "required_level"  # each burst's denials then come in different files
