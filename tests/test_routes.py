from datetime import date, datetime

import pytest

from stockade.operators.routes import ROUTE_EFFICIENCY_SQL, route_efficiency, run_route_efficiency
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_route_efficiency_matches_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert assert_same(run_route_efficiency(spark, root), root, ROUTE_EFFICIENCY_SQL) > 0


def test_route_efficiency_rounding_and_ranges(spark):
    rows = [
        # (origin, destination, priority, quantity, status, created_at)
        ("A", "B", 1, 10, "completed", datetime(2026, 12, 31, 23, 59, 59)),
        ("A", "B", 2, 5, "pending", datetime(2026, 12, 1, 0, 0, 0)),
        ("A", "B", None, 1, "Completed", datetime(2026, 12, 15)),
        ("a", "B", 5, 1, "completed", datetime(2026, 12, 15)),
        ("A", "B", 1, 1, "completed", datetime(2026, 11, 30, 23, 59, 59)),
    ]
    df = spark.createDataFrame(rows, "origin_location string, destination_location string, priority_level int, "
                                     "quantity int, status string, created_at timestamp_ntz")
    out = {(r.origin_location, r.destination_location): r for r in route_efficiency(df).collect()}
    ab = out[("A", "B")]
    assert ab.total_orders == 3 and ab.total_quantity == 16
    assert str(ab.avg_priority) == "1.50" and str(ab.completion_rate) == "33.33"
    assert ab.position == 1 and out[("a", "B")].position == 2
    narrow = route_efficiency(df, start=date(2026, 12, 15), end=date(2026, 12, 15)).collect()
    assert sorted(r.total_orders for r in narrow) == [1, 1]
