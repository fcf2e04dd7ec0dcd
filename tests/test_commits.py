"""What changing jobs write, and parameters away from their defaults.  Input rows here are made up for the tests."""

import json
import os
from datetime import date, datetime

from stockade.operators import access, accounts, alerts, health, incidents, listings, reports, stock
from stockade.operators.routes import date_range
from stockade.sources import Tables, snapshot


def test_a_run_is_committed_once(spark, sf0001, scratch):
    first = alerts.run_create_alerts(spark, sf0001, target=scratch, run_id="one")
    accepted = first.where("accepted").count()
    written = spark.read.parquet(f"{scratch}/one/inventory_alerts__appended")
    audit = spark.read.parquet(f"{scratch}/one/security_audit_logs__appended")
    assert written.count() == audit.count() == accepted > 0
    assert written.where("alert_type IS NULL OR message IS NULL").isEmpty()
    assert audit.agg({"audit_id": "min"}).first()[0] > Tables(spark, sf0001).security_audit_logs.agg({"audit_id": "max"}).first()[0]
    assert spark.read.parquet(f"{scratch}/one/_rejects").count() == first.count() - accepted
    alerts.run_create_alerts(spark, sf0001, target=scratch, run_id="one")
    assert spark.read.parquet(f"{scratch}/one/inventory_alerts__appended").count() == accepted


def test_replaced_tables_read_back(spark, sf0001, scratch):
    accounts.run_cap_clearance(spark, sf0001, cap=1, target=scratch, run_id="cap")
    assert spark.read.parquet(f"{scratch}/cap/m_user").where("security_level > 1").isEmpty()
    result = stock.run_low_stock_alerts(spark, sf0001, threshold=100, target=scratch, run_id="low")
    assert spark.read.parquet(f"{scratch}/low/inventory_alerts__appended").count() == result.count()


def test_name_search_takes_wildcards_and_plain_backslashes(spark):
    users = spark.createDataFrame([(1, "Anna"), (2, "a\\b"), (3, "Bo")], "id long, name string").selectExpr(
        "*", "'active' status", "timestamp_ntz'2025-01-01' last_login_at", "timestamp_ntz'2025-01-01' created_at",
        "cast(null as timestamp_ntz) deleted_at")
    find = lambda name: [r["id"] for r in listings.search_users(users, name).collect()]
    assert (find("ANN"), find("a\\b"), find("b_")) == ([1], [2], [3])


def test_default_start_counts_back_from_the_run_day():
    low, high = date_range(datetime(2026, 12, 31, 23, 59, 59), None, date(2026, 12, 20))
    assert (low, high) == (datetime(2026, 12, 1), datetime(2026, 12, 21))


def test_json_arrays_with_text_behind_them_are_bad(spark):
    audit = spark.createDataFrame([(1, '[{"name":"a"}] x'), (2, ' [{"name":"b"}] '), (3, "{}")], "audit_id long, new_values string").selectExpr(
        "*", "'BATCH_REQUEST' action_type", "1L user_id", "timestamp_ntz'2025-01-01' timestamp")
    found = {r["audit_id"]: r["reason"] for r in accounts.ingest_users_json(audit).result.collect()}
    assert found == {1: "BAD_JSON", 2: None, 3: "BAD_JSON"}


def test_reports_are_recorded(spark, sf0001, scratch):
    report = reports.run_daily_report(spark, sf0001, target=scratch, run_id="day").first()
    kept = spark.read.parquet(f"{scratch}/day/daily_reports__appended").first()
    assert kept["created_at"] == datetime(2026, 12, 31, 23, 59, 59) and tuple(kept)[:-1] == tuple(report)
    low = listings.run_low_stock(spark, sf0001, threshold=50, target=scratch, run_id="low").count()
    audit = spark.read.parquet(f"{scratch}/low/security_audit_logs__appended").collect()
    assert [(r["action_type"], json.loads(r["new_values"])) for r in audit] == [("MONITOR_INVENTORY", {"rows": low})]


def test_backup_reads_back_unchanged_and_is_recorded_once(spark, sf0001, scratch):
    manifest = snapshot.run_snapshot_tables(spark, sf0001, scratch).collect()
    tables = Tables(spark, sf0001)
    for row in manifest:
        copy, source = spark.read.parquet(f"{scratch}/{row.backup_id}/{row.table_name}"), tables[row.table_name]
        assert row.status == "COMPLETED" and row.row_count == copy.count() == source.count()
        assert copy.exceptAll(source).isEmpty()
    audit = spark.read.parquet(f"{scratch}/runs/*/security_audit_logs__appended").collect()
    assert [(r.action_type, r.new_values) for r in audit] == [("CREATE_BACKUP", f'{{"rows":{len(manifest)}}}')]


def test_alerts_documents_and_new_materials_are_written(spark, sf0001, scratch):
    severe = incidents.run_severe_incident_alerts(spark, sf0001, target=f"{scratch}/i", run_id="severe")
    audit = spark.read.parquet(f"{scratch}/i/severe/security_audit_logs__appended").collect()
    assert sorted((r["record_id"], json.loads(r["new_values"])["location"]) for r in audit) == sorted(
        (r["incident_id"], r["location"]) for r in severe.collect()) != []
    graded = incidents.run_ingest_graded_incidents(spark, sf0001, target=f"{scratch}/g", run_id="graded")
    written = spark.read.parquet(f"{scratch}/g/graded/security_audit_logs__appended")
    new = spark.read.parquet(f"{scratch}/g/graded/emergency_incidents__appended")
    assert written.where("action_type = 'REPORT_EMERGENCY'").count() == graded.where("accepted").count()
    assert written.where("action_type = 'EMERGENCY_ALERT'").count() == new.where("severity_level >= 4").count() > 0
    found = access.run_build_security_alerts(spark, sf0001, target=f"{scratch}/s", run_id="alerts")
    assert spark.read.parquet(f"{scratch}/s/alerts/security_alerts").count() == found.count() > 0
    row = health.run_health_document(spark, sf0001, target=f"{scratch}/h", run_id="health").first().asDict()
    document = json.loads(spark.read.parquet(f"{scratch}/h/health/health_documents__appended").first()["document"])
    assert list(document) == ["summary", "activity_24h", "table_stats"]
    assert {k: v for part in document.values() for k, v in part.items()} == row


def test_inserted_materials_are_stock_rows_and_go_in_once(spark, sf0001, scratch):
    before = Tables(spark, sf0001).logistics_materials
    first = stock.run_insert_missing(spark, sf0001, target=scratch, run_id="first")
    rows = spark.read.parquet(f"{scratch}/first/logistics_materials__appended")
    assert rows.columns == before.columns and rows.count() == first.count() > 0
    last = before.agg({"material_id": "max"}).first()[0]
    assert sorted(r["material_id"] for r in rows.collect()) == list(range(last + 1, last + 1 + rows.count()))
    assert stock.run_insert_missing(spark, sf0001, target=scratch, run_id="second").isEmpty()
