"""Transport orders: loads, completion, tracking events and fulfilment status.

Tracking events are aggregated per order *before* they meet the order table:
``max_by`` over (event_id) aggregates partially on the map side, so an order
with a huge number of events never lands in one task with all its rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade import DEFAULT_AS_OF
from stockade.functions import first_reason, ts_lit
from stockade.functions.rules import is_empty
from stockade.operators.audit import audit_rows, json_object
from stockade.outcome import Outcome
from stockade.sources import Tables
from stockade.sources.commit import committed


def ingest_orders(requests: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> Outcome:
    """Load orders as PENDING in order_id order; numbers are unique, stock is untouched."""
    static = first_reason(
        (is_empty(F.col("order_number")) | is_empty(F.col("origin_location"))
         | is_empty(F.col("destination_location")), "MISSING_FIELD"))
    checked = requests.withColumn("_static", static)
    firsts = checked.where(F.col("_static").isNull()).groupBy("order_number").agg(F.min("order_id").alias("_first"))
    decided = checked.join(firsts, "order_number", "left").withColumn(
        "reason", F.coalesce("_static", F.when(F.col("order_id") != F.col("_first"), F.lit("NUMBER_TAKEN"))))
    result = decided.select("order_id", F.col("reason").isNull().alias("accepted"), "reason")
    good = decided.where(F.col("reason").isNull())
    orders = good.select("order_id", "order_number", "origin_location", "destination_location",
                         F.col("priority_level"), F.col("required_date").alias("estimated_delivery_date"),
                         F.lit("PENDING").alias("status"), ts_lit(as_of).alias("created_at"),
                         ts_lit(as_of).alias("updated_at"))
    audit = audit_rows(good, action_type="CREATE_TRANSPORT_ORDER", table_name="transport_orders",
                       record_id=F.col("order_id"), at=as_of, order=F.col("order_id"),
                       new_values=json_object(order_number=F.col("order_number"),
                                              origin=F.col("origin_location"),
                                              destination=F.col("destination_location")))
    return Outcome(result=result, appended={"transport_orders": orders, "security_audit_logs": audit})


def run_ingest_orders(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(ingest_orders(t.transportation_orders, as_of), t, "ingest_orders", target, run_id)


INGEST_ORDERS_SQL = """
WITH c AS (SELECT order_id, order_number,
    CASE WHEN coalesce(order_number, '') = '' OR coalesce(origin_location, '') = ''
              OR coalesce(destination_location, '') = '' THEN 'MISSING_FIELD' END AS r FROM transportation_orders),
 f AS (SELECT order_number, min(order_id) AS first_id FROM c WHERE r IS NULL GROUP BY 1)
SELECT order_id, coalesce(r, CASE WHEN order_id <> first_id THEN 'NUMBER_TAKEN' END) IS NULL AS accepted,
       coalesce(r, CASE WHEN order_id <> first_id THEN 'NUMBER_TAKEN' END) AS reason
FROM c LEFT JOIN f USING (order_number)
"""


def complete_pending_orders(orders: DataFrame, n: int = 10, as_of: datetime = DEFAULT_AS_OF) -> Outcome:
    """Mark the n pending 'TO-' orders with the lowest ids completed (a top-n, merged from per-partition top-n)."""
    picked = (orders.where((F.col("status") == "pending") & F.col("order_number").startswith("TO-"))
              .select("order_id").orderBy("order_id").limit(n))
    result = picked.select("order_id", F.lit("completed").alias("status"))
    flag = picked.select("order_id", F.lit(True).alias("_done"))
    next_orders = orders.join(flag, "order_id", "left").withColumn(
        "status", F.when(F.col("_done"), F.lit("completed")).otherwise(F.col("status"))).withColumn(
        "updated_at", F.when(F.col("_done"), ts_lit(as_of)).otherwise(F.col("updated_at"))).drop("_done")
    return Outcome(result=result, replaced={"transportation_orders": next_orders})


def run_complete_pending_orders(spark: SparkSession, root: str, n: int = 10, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(complete_pending_orders(t.transportation_orders, n), t, "complete_pending_orders", target, run_id)


COMPLETE_PENDING_ORDERS_SQL = """
SELECT order_id, 'completed' AS status FROM transportation_orders
WHERE status = 'pending' AND order_number LIKE 'TO-%' ORDER BY order_id LIMIT 10
"""


def event_summary(events: DataFrame) -> DataFrame:
    """Per order: last event by event_id, number of events and last event id (non-NULL status only).

    Identical redelivered copies share an event_id; counting distinct ids
    keeps them from counting twice.
    """
    kept = events.where(F.col("status").isNotNull())
    return kept.groupBy("order_id").agg(
        F.max(F.struct("event_id", "status", "created_at")).alias("_last"),
        F.count_distinct("event_id").alias("event_count"))


def apply_shipment_events(events: DataFrame, orders: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> Outcome:
    """Every known order takes the status of its accepted event with the largest event_id."""
    summary = event_summary(events)
    base = orders.select("order_id", "status", "updated_at")
    joined = base.join(summary, "order_id", "left")
    has = F.col("_last").isNotNull()
    result = joined.select(
        "order_id", F.when(has, F.col("_last.status")).otherwise(F.col("status")).alias("status"),
        F.coalesce(F.col("event_count"), F.lit(0)).cast("long").alias("event_count"),
        F.col("_last.event_id").alias("last_event_id"),
        F.when(has, F.col("_last.created_at")).otherwise(F.col("updated_at")).alias("updated_at"))
    once = events.dropDuplicates(["event_id"])
    known = orders.select("order_id")
    accepted = once.where(F.col("status").isNotNull()).join(known, "order_id", "left_semi")
    refused = once.join(known.withColumn("_k", F.lit(True)), "order_id", "left").where(
        F.col("_k").isNull() | F.col("status").isNull()).select(
        F.lit("apply_shipment_events").alias("source"), F.col("event_id").alias("key"),
        F.when(F.col("_k").isNull(), F.lit("UNKNOWN_ORDER")).otherwise(F.lit("NULL_STATUS")).alias("reason"),
        json_object(order_id=F.col("order_id"), status=F.col("status")).alias("payload"))
    next_orders = orders.drop("status", "updated_at").join(
        result.select("order_id", "status", "updated_at"), "order_id", "left")
    audit = audit_rows(accepted, action_type="UPDATE_TRANSPORT_STATUS", table_name="transportation_orders",
                       record_id=F.col("order_id"), at=F.col("created_at"), order=F.col("event_id"),
                       user_id=F.col("created_by"),
                       new_values=json_object(status=F.col("status"), location=F.col("location"),
                                              notes=F.col("notes")))
    return Outcome(result=result, replaced={"transportation_orders": next_orders},
                   appended={"transport_tracking": accepted, "security_audit_logs": audit}, rejects=refused)


def run_apply_shipment_events(spark: SparkSession, root: str, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(apply_shipment_events(t.shipment_events, t.transportation_orders), t, "apply_shipment_events", target, run_id)


APPLY_SHIPMENT_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM shipment_events WHERE status IS NOT NULL),
 g AS (SELECT order_id, count(*) AS n, max(event_id) AS last_id FROM e GROUP BY 1)
SELECT o.order_id, CASE WHEN g.last_id IS NULL THEN o.status ELSE l.status END AS status,
       coalesce(g.n, 0) AS event_count, g.last_id AS last_event_id,
       CASE WHEN g.last_id IS NULL THEN o.updated_at ELSE l.created_at END AS updated_at
FROM transportation_orders o LEFT JOIN g ON g.order_id = o.order_id LEFT JOIN e l ON l.event_id = g.last_id
"""


def order_fulfilment_status(orders: DataFrame, materials: DataFrame, events: DataFrame) -> DataFrame:
    summary = event_summary(events)
    names = materials.select("material_id", "material_name")
    joined = orders.select("order_id", "order_number", "material_id", "status") \
        .join(summary, "order_id", "left").join(names, "material_id", "left")
    return joined.select(
        "order_id", "order_number", "material_name",
        F.when(F.col("_last").isNotNull(), F.col("_last.status")).otherwise(F.col("status")).alias("status"),
        F.coalesce(F.col("event_count"), F.lit(0)).cast("long").alias("events"))


def run_order_fulfilment_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_fulfilment_status(t.transportation_orders, t.logistics_materials, t.shipment_events)


ORDER_FULFILMENT_STATUS_SQL = """
WITH e AS (SELECT DISTINCT * FROM shipment_events WHERE status IS NOT NULL),
 g AS (SELECT order_id, count(*) AS n, max(event_id) AS last_id FROM e GROUP BY 1)
SELECT o.order_id, o.order_number, m.material_name,
       CASE WHEN g.last_id IS NULL THEN o.status ELSE l.status END AS status, coalesce(g.n, 0) AS events
FROM transportation_orders o LEFT JOIN g ON g.order_id = o.order_id LEFT JOIN e l ON l.event_id = g.last_id
LEFT JOIN logistics_materials m ON m.material_id = o.material_id
"""
