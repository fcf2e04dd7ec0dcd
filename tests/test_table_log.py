"""Runs that build on each other's commits.  Input rows here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from stockade.operators import accounts, allocation
from stockade.outcome import Outcome
from stockade.sources import Tables
from stockade.sources.commit import commit_outcome
from stockade.sources.log import CommitConflict


def ids(df, column):
    return [r[0] for r in df.select(column).collect()]


def test_two_allocations_use_one_stock(spark, sf0001, scratch):
    first = allocation.run_allocate_stock(spark, sf0001, target=scratch, run_id="first")
    between = Tables(spark, sf0001, scratch)
    left = {r["material_id"]: r["current_stock"] for r in between.logistics_materials.collect()}
    assert between.log.version == 1
    second = allocation.run_allocate_stock(spark, sf0001, target=scratch, run_id="second")
    after = Tables(spark, sf0001, scratch)
    start = {r["material_id"]: r["current_stock"] for r in Tables(spark, sf0001).logistics_materials.collect()}
    assert left != start and first.count() == second.count()
    assert all((r["current_stock"] or 0) <= (left[r["material_id"]] or 0) for r in after.logistics_materials.collect())
    new = [spark.read.parquet(f"{scratch}/{run}/security_audit_logs__appended") for run in ("first", "second")]
    assert min(ids(new[1], "audit_id"), default=1 << 62) > max(ids(new[0], "audit_id"))
    orders = [spark.read.parquet(f"{scratch}/{run}/transportation_orders__appended") for run in ("first", "second")]
    assert not set(ids(orders[0], "order_id")) & set(ids(orders[1], "order_id"))
    assert after.transportation_orders.count() == Tables(spark, sf0001).transportation_orders.count() + orders[0].count() + orders[1].count()
    again = allocation.run_allocate_stock(spark, sf0001, target=scratch, run_id="first")
    assert again.exceptAll(first).isEmpty() and Tables(spark, sf0001, scratch).log.version == 2


def test_a_run_that_read_an_older_version_fails(spark, sf0001, scratch):
    early, late = Tables(spark, sf0001, scratch), Tables(spark, sf0001, scratch)
    change = lambda t, level: Outcome(result=t.security_levels, replaced={"m_user": t.m_user.withColumn("security_level", F.lit(level))})
    assert commit_outcome(change(early, 1), early, scratch, "early")
    with pytest.raises(CommitConflict):
        commit_outcome(change(late, 2), late, scratch, "late")
    assert set(ids(Tables(spark, sf0001, scratch).m_user, "security_level")) == {1}
    now = Tables(spark, sf0001, scratch)
    assert commit_outcome(change(now, 2), now, scratch, "late")
    assert set(ids(Tables(spark, sf0001, scratch).m_user, "security_level")) == {2}


def test_json_loads_number_audit_rows_of_wide_ids(spark, scratch):
    wide = (1 << 62) + 5
    rows = [(wide, '[{"name":"b"},{"name":"a"}]'), (7, '[{"name":"c"}, {"x":1}]')]
    audit = spark.createDataFrame(rows, "audit_id long, new_values string").selectExpr(
        "*", "'BATCH_REQUEST' action_type", "1L user_id", "timestamp_ntz'2025-01-01' timestamp")
    outcome = accounts.ingest_users_json(audit)
    added = outcome.appended["security_audit_logs"].orderBy("_order").collect()
    assert ['"c"' in added[0]["new_values"], '"b"' in added[1]["new_values"], '"a"' in added[2]["new_values"]] == [True] * 3
    assert outcome.result.count() == 4
