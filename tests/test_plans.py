"""Physical plans stay on the JVM, never pair rows blindly, and read only needed columns."""

import pytest

from shoplake.operators.analytics import payment_retry_outcomes
from shoplake.plans import queries as Q

JOBS = ["sales_per_customer", "orders_per_country", "vw_sales_by_date", "quarantine_payments",
        "customer_360", "vw_competitors_by_product", "load_reviews", "date_format_profile",
        "approx_distinct_payers_per_day", "competitor_price_gap"]


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_and_no_cartesian_product(spark, data_dir, name):
    plan = executed(getattr(Q, name)(spark, f"{data_dir}/sf0.001"))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_payment_scan_reads_only_needed_columns(spark, data_dir):
    plan = executed(Q.orders_per_day(spark, f"{data_dir}/sf0.001"))
    for unused in ("gateway", "card_last4", "card_brand", "bank_name", "fees", "refund_date",
                   "payment_method"):
        assert f"{unused}:" not in plan, unused


def test_calendar_join_is_broadcast(spark, data_dir):
    plan = executed(Q.vw_sales_by_date(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_retry_window_reads_counted_payments(spark):
    rows = [("t", "card", "failed", 1)] * 50 + [("t", "card", "completed", 4), ("u", "card", "failed", 2)]
    payments = spark.createDataFrame(rows, "transaction_id string, payment_method string, status string, n int")
    found = payment_retry_outcomes(payments.selectExpr(
        "transaction_id", "payment_method", "status", "date_add(date'2024-01-01', n) AS day"))
    assert "HashAggregate" in executed(found).split("Window [", 1)[1]
    assert [tuple(row) for row in found.collect()] == [("card", 51, 50, 50 / 51, 3.0)]
