"""Allocation followed by reporting, and change feed and allocation against one stock."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade import DEFAULT_AS_OF
from stockade.functions import first_reason
from stockade.functions.scan import running_sum_by_key
from stockade.operators.allocation import allocate, settle_allocation
from stockade.operators.material_feed import check_changes, decide_changes
from stockade.operators.routes import route_efficiency
from stockade.sources import Tables


def allocate_then_route_report(tables: Tables, as_of: datetime = DEFAULT_AS_OF,
                               start: date | None = None, end: date | None = None) -> DataFrame:
    """Allocate the pending requests, then report routes over existing plus new orders."""
    decided, _ = allocate(tables.order_requests, tables.logistics_materials, tables.transportation_orders,
                          tables.security_levels, as_of)
    cols = ["origin_location", "destination_location", "quantity", "priority_level", "status", "created_at"]
    new_orders = decided.where("accepted").select(
        "origin_location", "destination_location", "quantity", "priority_level", F.lit("pending").alias("status"),
        F.col("requested_at").alias("created_at"))
    every = tables.transportation_orders.select(*cols).unionByName(new_orders)
    return route_efficiency(every, as_of, start, end)


def run_allocate_then_route_report(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return allocate_then_route_report(Tables(spark, root), as_of)


def material_feed_then_allocation(tables: Tables) -> DataFrame:
    """Stock-master changes and allocation requests against one stock, in time order.

    Both feeds are ordered by request time (changes before requests at the same instant, then seq), and each follows
    its own job's rules: a request is served by the row that holds its code at that moment, the lowest id first, and a
    row that an order refers to is not deleted.  An accepted CREATE or UPDATE sets its row's stock, so the requests between
    two of them share one amount and are allocated like those of one material.  ``stock_after`` is what a request left of
    its row's stock, or what a change set it to; it is NULL for DELETEs, rejected changes and unknown codes.
    """
    changes = check_changes(tables.material_changes, tables.security_levels).select(
        F.lit("change").alias("source"), F.struct("requested_at", F.lit(0).alias("request"), "seq").alias("at"), "seq",
        "material_code", "action", "static_reason", "missing", F.col("current_stock").cast("long").alias("value"))
    late = first_reason(
        (F.col("priority_level").isNotNull() & ~F.col("priority_level").between(1, 5), "BAD_PRIORITY"),
        (F.col("origin_location").isNull() | F.col("destination_location").isNull()
         | F.col("required_date").isNull(), "MISSING_FIELD"))
    requests = tables.order_requests.select(
        F.lit("request").alias("source"), F.struct("requested_at", F.lit(1).alias("request"), "seq").alias("at"), "seq",
        "material_code", F.lit("REQUEST").alias("action"), F.lit(None).cast("string").alias("static_reason"),
        F.lit(False).alias("missing"), F.col("quantity").cast("long").alias("value"), late.alias("late_reason"))
    decided = decide_changes(changes.unionByName(requests, allowMissingColumns=True), tables.logistics_materials,
                             tables.transportation_orders).checkpoint()

    sets = F.col("reason").isNull() & F.col("action").isin("CREATE", "UPDATE")
    on_rows = decided.where(F.col("material_id").isNotNull()).withColumn("_set", F.when(sets, 1).otherwise(0))
    periods = running_sum_by_key(on_rows, "material_id", ["at"], "_set", "_period").withColumn(
        "period", F.struct("material_id", "_period"))
    start = periods.where("_set = 1").select("period", F.col("value").alias("stock")).unionByName(
        tables.logistics_materials.select(F.struct("material_id", F.lit(0).cast("long").alias("_period")).alias("period"),
                                          F.col("current_stock").cast("long").alias("stock")))
    asked = periods.where("source = 'request'").select("period", "at", "seq", "value", "late_reason").join(
        start, "period", "left").checkpoint()
    eligible = asked.where("value > 0 AND stock IS NOT NULL AND late_reason IS NULL").select(
        F.col("period").alias("material_id"), F.col("at").alias("seq"), F.col("value").alias("quantity"))
    taken = settle_allocation(eligible, start.where("stock IS NOT NULL").select(F.col("period").alias("material_id"), "stock"))
    marked = asked.join(taken.select(F.col("seq.seq").alias("seq"), F.lit(True).alias("took")), "seq", "left").withColumn(
        "_used", F.when(F.col("took"), F.col("value")).otherwise(0))
    left = running_sum_by_key(marked, "period", ["at"], "_used", "used").withColumn("left", F.col("stock") - F.col("used"))
    reason = F.when(F.col("took"), F.lit(None)).otherwise(first_reason(
        (F.col("value").isNull() | (F.col("value") <= 0), "BAD_QUANTITY"), (F.col("stock").isNull(), "NO_STOCK_VALUE"),
        (F.col("left") < F.col("value"), "INSUFFICIENT_STOCK"), (F.col("late_reason") == "BAD_PRIORITY", "BAD_PRIORITY"),
        (F.lit(True), "MISSING_FIELD")))
    served = left.select(F.lit("request").alias("source"), "seq", reason.alias("reason"), F.col("left").alias("stock_after"))
    unserved = decided.where("source = 'request' AND material_id IS NULL").select(
        "source", "seq", F.lit("UNKNOWN_MATERIAL").alias("reason"), F.lit(None).cast("long").alias("stock_after"))
    changed = decided.where("source = 'change'").select("source", "seq", "reason", F.when(sets, F.col("value")).alias("stock_after"))
    return changed.unionByName(served).unionByName(unserved).select(
        "source", "seq", F.col("reason").isNull().alias("accepted"), "reason", F.col("stock_after").cast("int").alias("stock_after"))


def run_material_feed_then_allocation(spark: SparkSession, root: str) -> DataFrame:
    return material_feed_then_allocation(Tables(spark, root))
