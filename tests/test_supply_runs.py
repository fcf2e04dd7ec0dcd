"""Stock-master changes and requests on one stock, against a sequential model."""

from datetime import datetime

from stockade.plans.supply_runs import material_feed_then_allocation
from stockade.sources import Tables


def model(t):
    stock, holders = {}, {}
    for m in t.logistics_materials.orderBy("material_id").collect():
        stock[m.material_id] = m.current_stock
        holders.setdefault(m.material_code, []).append(m.material_id)
    referenced = {o.material_id for o in t.transportation_orders.collect()}
    levels = {r.level_id for r in t.security_levels.collect()}
    next_id, out = max(stock), {}
    rows = [(0, r) for r in t.material_changes.collect()] + [(1, r) for r in t.order_requests.collect()]
    for is_request, r in sorted(rows, key=lambda x: (x[1].requested_at or datetime.min, x[0], x[1].seq)):
        held = holders.get(r.material_code, []) if r.material_code is not None else []
        reason = after = None
        if is_request:
            left = stock[held[0]] if held else None
            reason = ("UNKNOWN_MATERIAL" if not held else "BAD_QUANTITY" if r.quantity is None or r.quantity <= 0
                      else "NO_STOCK_VALUE" if left is None else "INSUFFICIENT_STOCK" if left < r.quantity
                      else "BAD_PRIORITY" if r.priority_level is not None and not 1 <= r.priority_level <= 5
                      else "MISSING_FIELD" if None in (r.origin_location, r.destination_location, r.required_date) else None)
            if reason is None:
                stock[held[0]] -= r.quantity
            after = stock[held[0]] if held else None
        else:
            missing = None in (r.material_code, r.material_name, r.category, r.unit)
            reason = ("BAD_LEVEL" if r.security_level_id not in levels else "BAD_ACTION" if r.action not in ("CREATE", "UPDATE", "DELETE")
                      else "CODE_NOT_FOUND" if r.action != "CREATE" and not held else "MISSING_FIELD" if r.action != "DELETE" and missing
                      else "CODE_EXISTS" if r.action == "CREATE" and held
                      else "REFERENCED" if r.action == "DELETE" and held[0] in referenced else None)
            if reason is None and r.action == "DELETE":
                held.pop(0)
            elif reason is None:
                if r.action == "CREATE":
                    next_id += 1
                    holders[r.material_code] = held = [next_id]
                after = stock[held[0]] = r.current_stock
        out["request" if is_request else "change", r.seq] = (reason is None, reason, after)
    return out


def test_changes_and_requests_share_one_stock(spark, odd):
    t = Tables(spark, odd)
    got = {(r.source, r.seq): (r.accepted, r.reason, r.stock_after) for r in material_feed_then_allocation(t).collect()}
    assert got == model(t)
