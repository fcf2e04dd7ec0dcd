"""Stock allocation: requests take stock strictly in arrival (seq) order.

A rejected request uses no stock, so a later, smaller request can still be
served: stock 10 with requests 6, 6, 4 gives accept, reject, accept.  That is
not a running sum, but a few phases of running sums settle it exactly:

1. Requests that pass the checks not involving stock ("eligible") are the
   only ones that can consume stock.
2. With s = stock left for a material and p the largest power of two within
   s, requests below p all fit while the stock stays at or above p.  The phase
   ends at the first request that takes the stock below p: a small one, or the
   first larger one that still fits.  Larger ones before it are rejected.
3. Stock never grows, so later requests above the stock left are rejected at
   once; the others enter the next phase.  Each phase lowers the power of two,
   so integer stock needs at most 31 phases, whatever the number of requests.
   The running sums split a hot material over many tasks.  The requests are
   sorted once; every phase scans what is left of them in that order.

Finally one more keyed running sum of accepted quantities gives every
request's stock after it, which also decides whether a request failing the
priority or field checks is reported as INSUFFICIENT_STOCK (checked first)
or by its own reason.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade import DEFAULT_AS_OF
from stockade.functions import add_position, first_reason
from stockade.functions.scan import PID, in_ranges, running_min, running_sum
from stockade.operators.audit import audit_rows, json_object
from stockade.outcome import Outcome
from stockade.sources import Tables
from stockade.sources.commit import committed

def material_by_code(materials: DataFrame) -> DataFrame:
    """For each exact code, the row with the lowest material_id (its id, stock and level)."""
    first = materials.groupBy("material_code").agg(
        F.min(F.struct("material_id", "current_stock", "security_level_id")).alias("m"))
    return first.select("material_code", F.col("m.material_id").alias("material_id"),
                        F.col("m.current_stock").alias("start_stock"),
                        F.col("m.security_level_id").alias("material_level"))


def allocation_phase(undecided: DataFrame) -> DataFrame:
    """Add ``took`` (accepted in this phase) and set ``stock`` to what the phase left (NULL before the request that ends it).

    ``undecided``: rows from ``in_ranges`` with material_id, seq, quantity and stock, and 0 < quantity <= stock.
    """
    power = F.expr("shiftleft(1L, length(bin(stock)) - 1)")
    sized = undecided.withColumn("small", F.when(F.col("quantity") < power, F.col("quantity")).otherwise(0).cast("long"))
    summed = running_sum(sized, "material_id", ["seq"], "small", "used")
    left, small = F.col("stock") - F.col("used"), F.col("small") > 0
    ending = F.when(small, F.when(left < power, left)).when(F.col("quantity") <= left, left - F.col("quantity"))
    stops = summed.withColumn("stop", F.when(ending.isNotNull(), F.struct("seq", ending.alias("left"))))
    ended = running_min(stops, "material_id", ["seq"], "stop", "end")
    took = (small & F.col("end").isNull()) | F.col("end.seq").eqNullSafe(F.col("seq"))
    return ended.select(PID, "material_id", "seq", "quantity", took.alias("took"), F.col("end.left").alias("stock"))


def settle_in_ranges(undecided: DataFrame) -> DataFrame:
    """(material_id, seq) of the accepted requests among rows from ``in_ranges``.

    ``undecided``: material_id, seq, quantity (> 0) and the material's stock at the start.
    """
    accepted = undecided.select("material_id", "seq").limit(0)
    while True:
        phase = allocation_phase(undecided.where("quantity <= stock")).checkpoint()
        if phase.isEmpty():
            return accepted
        accepted = accepted.unionByName(phase.where("took").select("material_id", "seq"))
        undecided = phase.where("NOT took").drop("took")


def settle_allocation(eligible: DataFrame, start: DataFrame) -> DataFrame:
    """(material_id, seq) of the accepted eligible requests.

    ``eligible``: material_id, seq, quantity (> 0).  ``start``: material_id, stock.
    """
    stock = start.select("material_id", F.col("stock").cast("long").alias("stock"))
    asked = eligible.select("material_id", "seq", "quantity").join(stock, "material_id").where("quantity <= stock")
    return settle_in_ranges(in_ranges(asked, "material_id", ["seq"]))


def allocate(requests: DataFrame, materials: DataFrame, orders: DataFrame, levels: DataFrame,
             as_of: datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Per-request decisions (full rows, with order ids) and the accepted material quantities.

    Only the columns that decide are joined and sorted by material.  The decisions are joined to the requests when the
    rows are read, so a caller that filters them or takes few columns moves only those.
    """
    codes = material_by_code(materials)
    late = first_reason(
        (F.col("priority_level").isNotNull() & ~F.col("priority_level").between(1, 5), "BAD_PRIORITY"),
        (F.col("origin_location").isNull() | F.col("destination_location").isNull()
         | F.col("required_date").isNull(), "MISSING_FIELD"))
    asked = in_ranges(requests.select("seq", "material_code", "quantity", late.alias("_late")).join(
        codes, "material_code", "left").drop("material_code"), "material_id", ["seq"])
    eligible = asked.where("quantity > 0 AND start_stock IS NOT NULL AND _late IS NULL")
    accepted = settle_in_ranges(eligible.select(
        PID, "material_id", "seq", "quantity", F.col("start_stock").cast("long").alias("stock")))
    marked = asked.join(accepted.withColumn("_acc", F.lit(True)), ["material_id", "seq"], "left").withColumn(
        "_took", F.when(F.col("_acc"), F.col("quantity")).otherwise(F.lit(0))).checkpoint()
    scanned = running_sum(marked, "material_id", ["seq"], "_took", "_used")
    stock_after = (F.col("start_stock") - F.col("_used")).cast("int")
    refused = first_reason(
        (F.col("material_id").isNull(), "UNKNOWN_MATERIAL"),
        (F.col("quantity").isNull() | (F.col("quantity") <= 0), "BAD_QUANTITY"),
        (F.col("start_stock").isNull(), "NO_STOCK_VALUE"),
        (stock_after < F.col("quantity"), "INSUFFICIENT_STOCK"))
    reason = F.when(F.col("_acc").isNull(), F.coalesce(refused, F.col("_late")))
    decisions = scanned.select("seq", "material_id", "material_level", stock_after.alias("stock_after"),
                               reason.alias("reason"), F.coalesce("_acc", F.lit(False)).alias("accepted")).checkpoint()
    base = orders.agg(F.coalesce(F.max("order_id"), F.lit(0)).alias("b")).first()["b"]
    numbered = add_position(decisions.where("accepted").select("seq"), [F.col("seq").asc()], "order_id",
                            start=int(base) + 1)
    out = requests.join(decisions, "seq").join(numbered, "seq", "left").withColumn(
        "order_number", F.when(F.col("order_id").isNotNull(), F.concat(
            F.lit("TO-"), F.date_format("requested_at", "yyyyMMdd"), F.lit("-"), F.col("order_id").cast("string"))))
    used = marked.where("_acc").groupBy("material_id").agg(F.sum("quantity").alias("allocated"))
    return out, used


def allocate_stock(tables: Tables, as_of: datetime = DEFAULT_AS_OF, requests: DataFrame | None = None,
                   materials: DataFrame | None = None) -> Outcome:
    """Allocate stock to order requests in seq order; see the module docstring for the plan."""
    requests = tables.order_requests if requests is None else requests
    materials = tables.logistics_materials if materials is None else materials
    decided, used = allocate(requests, materials, tables.transportation_orders, tables.security_levels, as_of)
    decided = decided.checkpoint()  # several tables are written from it
    result = decided.select("seq", "accepted", "reason", "material_id", "stock_after", "order_id", "order_number")
    levels = tables.security_levels.select(F.col("level_id").alias("material_level"),
                                           F.col("level_name").alias("security_clearance"))
    good = decided.where("accepted").join(F.broadcast(levels), "material_level", "left")
    new_orders = good.select(
        "order_id", "order_number", "priority_level", "origin_location", "destination_location", "material_id",
        "quantity", "required_date", F.lit("pending").alias("status"), "assigned_vehicle", "assigned_driver",
        "security_clearance", "created_by", F.col("requested_at").alias("created_at"),
        F.col("requested_at").alias("updated_at"))
    next_materials = materials.join(used, "material_id", "left").withColumn(
        "current_stock", (F.col("current_stock") - F.coalesce("allocated", F.lit(0))).cast("int")).drop("allocated")
    audit = audit_rows(good, action_type="CREATE_TRANSPORT_ORDER", table_name="transportation_orders",
                       record_id=F.col("order_id"), at=F.col("requested_at"), order=F.col("seq"),
                       user_id=F.col("created_by"), security_level=F.col("security_clearance"),
                       new_values=json_object(order_number=F.col("order_number"),
                                              material_code=F.col("material_code"), quantity=F.col("quantity")))
    rejects = decided.where(~F.col("accepted")).select(
        F.lit("allocate_stock").alias("source"), F.col("seq").alias("key"), "reason",
        json_object(material_code=F.col("material_code"), quantity=F.col("quantity")).alias("payload"))
    return Outcome(result=result, replaced={"logistics_materials": next_materials},
                   appended={"transportation_orders": new_orders, "security_audit_logs": audit}, rejects=rejects)


def run_allocate_stock(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(allocate_stock(t, as_of), t, "allocate_stock", target, run_id)
