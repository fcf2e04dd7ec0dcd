"""Stock alerts that staff ask for by hand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade import DEFAULT_AS_OF
from stockade.functions import add_position, first_reason, ts_lit
from stockade.operators.audit import audit_rows, json_object
from stockade.outcome import Outcome
from stockade.sources import Tables
from stockade.sources.commit import committed

TEXT_LIMIT = 20


def create_alerts(requests: DataFrame, materials: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> Outcome:
    """Raise an alert for each request that has a type, a message and a known material.

    Alerts are numbered from 1 in request order; a request without a priority gets MEDIUM.
    """
    known = materials.select("material_id", "material_name", F.lit(True).alias("_known"))
    reason = first_reason(
        (F.col("alert_type").isNull() | F.col("message").isNull(), "MISSING_FIELD"),
        ((F.char_length("alert_type") > TEXT_LIMIT) | F.coalesce(F.char_length("priority") > TEXT_LIMIT, F.lit(False)), "TOO_LONG"),
        (F.col("_known").isNull(), "UNKNOWN_MATERIAL"))
    decided = requests.join(known, "material_id", "left").withColumn("reason", reason)
    numbers = add_position(decided.where(F.col("reason").isNull()).select("request_id"), [F.col("request_id").asc()], "alert_id")
    rows = decided.join(numbers, "request_id", "left").withColumn("accepted", F.col("reason").isNull())
    when_accepted = lambda value: F.when(F.col("accepted"), value)
    result = rows.select("request_id", "accepted", "reason", F.col("alert_id").cast("long").alias("alert_id"),
                         when_accepted(F.coalesce("priority", F.lit("MEDIUM"))).alias("priority"),
                         when_accepted(F.lit("ACTIVE")).alias("status"), when_accepted(F.col("material_name")).alias("material_name"))
    raised = rows.where("accepted")
    alerts = raised.select("alert_id", "material_id", "alert_type", "message", F.coalesce("priority", F.lit("MEDIUM")).alias("priority"),
                           F.lit("ACTIVE").alias("status"), ts_lit(as_of).alias("created_at"))
    audit = audit_rows(raised, action_type="CREATE_INVENTORY_ALERT", table_name="inventory_alerts", record_id=F.col("alert_id"),
                       at=as_of, order=F.col("alert_id"), user_id=F.col("requested_by"),
                       new_values=json_object(material_name=F.col("material_name"), alert_type=F.col("alert_type")))
    rejects = rows.where(~F.col("accepted")).select(F.lit("create_alerts").alias("source"), F.col("request_id").alias("key"), "reason",
                                                    F.lit(None).cast("string").alias("payload"))
    return Outcome(result=result, appended={"inventory_alerts": alerts, "security_audit_logs": audit}, rejects=rejects)


def run_create_alerts(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(create_alerts(t.alert_requests, t.logistics_materials, as_of), t, "create_alerts", target, run_id)


CREATE_ALERTS_SQL = """
WITH d AS (
  SELECT r.*, m.material_name, CASE
    WHEN alert_type IS NULL OR message IS NULL THEN 'MISSING_FIELD'
    WHEN length(alert_type) > 20 OR length(priority) > 20 THEN 'TOO_LONG'
    WHEN m.material_id IS NULL THEN 'UNKNOWN_MATERIAL' END AS reason
  FROM alert_requests r LEFT JOIN logistics_materials m USING (material_id))
SELECT request_id, reason IS NULL AS accepted, reason,
  CASE WHEN reason IS NULL THEN count(*) FILTER (reason IS NULL) OVER (ORDER BY request_id) END AS alert_id,
  CASE WHEN reason IS NULL THEN coalesce(priority, 'MEDIUM') END AS priority,
  CASE WHEN reason IS NULL THEN 'ACTIVE' END AS status,
  CASE WHEN reason IS NULL THEN material_name END AS material_name
FROM d
"""
