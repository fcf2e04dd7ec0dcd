"""A day's supply work against a sequential model, and after a stop."""

from collections import Counter

import pytest

from stockade.plans import supply_day
from stockade.sources import Tables
from tests.test_allocation import model


def expected(t):
    materials = t.logistics_materials.orderBy("material_id").collect()
    codes = {}
    for m in materials:
        codes.setdefault(m.material_code, (m.material_id, m.current_stock))
    requests = [r.asDict() for r in t.order_requests.collect()]
    orders = {o.order_id: [o.material_id, o.status] for o in t.transportation_orders.collect()}
    decided = model(requests, codes, max(orders))
    allocated, refused = Counter(), Counter()
    for r in requests:
        accepted, reason, _, order_id = decided[r["seq"]]
        material = codes.get(r["material_code"], (None,))[0]
        if accepted:
            allocated[material] += r["quantity"]
            orders[order_id] = [material, "pending"]
        refused[material] += reason == "INSUFFICIENT_STOCK"
    for e in sorted(t.shipment_events.collect(), key=lambda e: e.event_id):
        if e.order_id in orders and e.status is not None:
            orders[e.order_id][1] = e.status
    still_open = Counter(material for material, status in orders.values() if status in ("pending", "PENDING", "IN_TRANSIT"))
    out = {}
    for m in materials:
        stock = None if m.current_stock is None else m.current_stock - allocated[m.material_id]
        at_most = lambda a, b: a is not None and b is not None and a <= b
        status = "LOW" if at_most(stock, m.min_stock_level) else "OVER" if at_most(m.max_stock_level, stock) else "NORMAL"
        out[m.material_id] = (m.current_stock, allocated[m.material_id], refused[m.material_id], stock, status, at_most(stock, 10),
                              still_open[m.material_id])
    return out


def test_day_matches_model_and_goes_on_after_a_stop(spark, odd, scratch, monkeypatch):
    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(supply_day, "run_low_stock_alerts", stop)
        with pytest.raises(RuntimeError):
            supply_day.run_supply_day(spark, odd, target=scratch)
    assert Tables(spark, odd, scratch).log.version == 2
    for _ in range(2):
        day = supply_day.run_supply_day(spark, odd, target=scratch)
        assert {r[0]: tuple(r)[1:] for r in day.collect()} == expected(Tables(spark, odd))
        assert Tables(spark, odd, scratch).log.version == 4
    report = spark.read.parquet(f"{scratch}/day-report/daily_reports__appended").collect()
    now = Tables(spark, odd, scratch)
    assert [r["active_orders"] for r in report] == [now.transportation_orders.where("status = 'pending'").count()]
