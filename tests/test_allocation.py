"""Stock allocation against a sequential model of the same rule."""

import random
from datetime import date, datetime

import pytest

from stockade.functions import scan
from stockade.functions.scan import in_ranges
from stockade.operators import allocation
from stockade.operators.allocation import allocate, settle_allocation
from stockade.sources import Tables


def model(requests, materials, base_order_id):
    """requests: dicts in seq order; materials: code -> (id, stock)."""
    stock = {mid: s for code, (mid, s) in materials.items()}
    out, next_id = {}, base_order_id
    for r in sorted(requests, key=lambda r: r["seq"]):
        m = materials.get(r["material_code"])
        if m is None:
            out[r["seq"]] = (False, "UNKNOWN_MATERIAL", None, None)
            continue
        mid = m[0]
        q, s = r["quantity"], stock[mid]
        if q is None or q <= 0:
            reason = "BAD_QUANTITY"
        elif s is None:
            reason = "NO_STOCK_VALUE"
        elif s < q:
            reason = "INSUFFICIENT_STOCK"
        elif r["priority_level"] is not None and not 1 <= r["priority_level"] <= 5:
            reason = "BAD_PRIORITY"
        elif r["origin_location"] is None or r["destination_location"] is None or r["required_date"] is None:
            reason = "MISSING_FIELD"
        else:
            reason = None
        if reason is None:
            stock[mid] = s - q
            next_id += 1
        out[r["seq"]] = (reason is None, reason, stock[mid], next_id if reason is None else None)
    return out


def test_six_six_four(spark):
    elig = spark.createDataFrame([(1, 1, 6), (1, 2, 6), (1, 3, 4), (1, 4, 1)], "material_id long, seq long, quantity int")
    start = spark.createDataFrame([(1, 10)], "material_id long, stock long")
    got = sorted(r.seq for r in settle_allocation(elig, start).collect())
    assert got == [1, 3]


@pytest.mark.parametrize("largest", [30, 600])
def test_phases_agree_with_model(spark, largest):
    """Small requests, and mostly requests that are too large for the stock left."""
    rng = random.Random(3)
    rows, stock = [], {1: 500, 2: 40, 3: 7}
    for seq in range(1, 1500):
        mid = 1 if rng.random() < 0.7 else rng.choice([2, 3])
        rows.append((mid, seq * 11, rng.randint(1, largest)))
    elig = spark.createDataFrame(rows, "material_id long, seq long, quantity int")
    start = spark.createDataFrame(list(stock.items()), "material_id long, stock long")
    got = {(r.material_id, r.seq) for r in settle_allocation(elig, start).collect()}
    want, left = set(), dict(stock)
    for mid, seq, q in rows:
        if q <= left[mid]:
            left[mid] -= q
            want.add((mid, seq))
    assert got == want


def test_full_rules_on_odd_rows(spark, odd):
    t = Tables(spark, odd)
    decided, _ = allocate(t.order_requests, t.logistics_materials, t.transportation_orders, t.security_levels)
    got = {r.seq: (r.accepted, r.reason, r.stock_after, r.order_id) for r in decided.collect()}
    mats = {}
    for r in t.logistics_materials.orderBy("material_id").collect():
        mats.setdefault(r.material_code, (r.material_id, r.current_stock))
    reqs = [r.asDict() for r in t.order_requests.collect()]
    base = t.transportation_orders.agg({"order_id": "max"}).first()[0]
    assert got == model(reqs, mats, base)


def test_deciding_columns_are_sorted_once(spark, odd, monkeypatch):
    """The other columns of a request wait for the one join at the end, and are all in the decided rows."""
    seen = []

    def sort(rows, *args):
        seen.append(set(rows.columns))
        return in_ranges(rows, *args)

    for module in (allocation, scan):
        monkeypatch.setattr(module, "in_ranges", sort)
    t = Tables(spark, odd)
    decided, _ = allocate(t.order_requests, t.logistics_materials, t.transportation_orders, t.security_levels)
    whole = {"requested_at", "origin_location", "destination_location", "required_date", "assigned_driver", "created_by"}
    assert len(seen) == 1 and not seen[0] & whole
    assert whole <= set(decided.columns)


def test_a_material_over_many_ranges_agrees_with_model(spark):
    """Nearly all requests are for one material, whose phases then cross the borders of ranges."""
    rng, stock = random.Random(5), {1: 9000, 2: 60}
    rows = [(1 if rng.random() < 0.95 else 2, seq, rng.choice([1, 3, 40, 700, 5000])) for seq in range(2000)]
    asked = spark.createDataFrame([(m, s, q, stock[m]) for m, s, q in rows], "material_id long, seq long, quantity int, stock long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranged = in_ranges(asked, "material_id", ["seq"])
        assert ranged.where("material_id = 1").select(scan.PID).distinct().count() > 3
        got = {(r.material_id, r.seq) for r in allocation.settle_in_ranges(ranged).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = set()
    for m, s, q in rows:
        if q <= stock[m]:
            stock[m] -= q
            want.add((m, s))
    assert got == want
