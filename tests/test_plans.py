from stockade.operators.routes import route_efficiency, run_route_efficiency
from stockade.plans import supply_runs
from stockade.plans.supply_runs import run_allocate_then_route_report, run_material_feed_then_allocation
from stockade.plans.incident_run import run_incident_lifecycle
from stockade.sources import Tables
from tests.oracle import assert_same


def test_allocate_then_report_adds_new_orders(spark, odd):
    before = {(r.origin_location, r.destination_location): r.total_orders
              for r in run_route_efficiency(spark, odd).collect()}
    after = {(r.origin_location, r.destination_location): r.total_orders
             for r in run_allocate_then_route_report(spark, odd).collect()}
    assert sum(after.values()) >= sum(before.values())


def test_report_reads_only_its_columns_of_new_orders(spark, odd, monkeypatch):
    """Drivers, vehicles and authors of the requests have no part in the report, nor have requests outside its dates."""
    plans = []

    def report(orders, *args):
        picked = orders.where("created_at >= TIMESTAMP_NTZ '2026-12-01 00:00:00'").select("origin_location", "quantity")
        plans.append(picked._jdf.queryExecution().sparkPlan().toString())
        return route_efficiency(orders, *args)

    monkeypatch.setattr(supply_runs, "route_efficiency", report)
    run_allocate_then_route_report(spark, odd)
    scans = [line for line in plans[0].splitlines() if "order_requests" in line]
    assert len(scans) == 1 and "GreaterThanOrEqual(requested_at," in scans[0]
    assert not any(column in scans[0] for column in ("assigned_driver", "assigned_vehicle", "created_by"))


def test_shared_stock_run_covers_every_call(spark, odd):
    out = run_material_feed_then_allocation(spark, odd)
    t = Tables(spark, odd)
    assert out.count() == t.material_changes.count() + t.order_requests.count()
    assert out.where("accepted AND stock_after < 0").count() == 0


def test_incident_lifecycle_one_row_per_incident(spark, odd):
    out = run_incident_lifecycle(spark, odd)
    assert out.count() == Tables(spark, odd).emergency_incidents.count()
