from stockade.operators.stock import LOW_STOCK_ALERTS_SQL, run_low_stock_alerts
from tests.oracle import assert_same


def test_low_stock_alerts_match_sql_and_never_lack_a_message(spark, odd, sf001):
    for root in (odd, sf001):
        out = run_low_stock_alerts(spark, root)
        assert_same(out, root, LOW_STOCK_ALERTS_SQL,
                    columns=["material_id", "alert_type", "priority", "status", "created_at"])
        assert out.where("message IS NULL").count() == 0
