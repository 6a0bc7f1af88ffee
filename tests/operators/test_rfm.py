"""Test RFM operators against independently computed results for the wholesale sample."""

from datetime import date
from decimal import Decimal

from martkit.operators import rfm
from martkit.sources.tables import read_table
from tests.comparing import rows_of, table

METRICS_SCHEMA = "customer_id int, last_order_date date, order_count bigint, total_spend decimal(28,2)"


def test_wholesale_sample_matches_known_totals(spark, larger_dir):
    customers = read_table(spark, larger_dir, "customer").selectExpr(
        "c_custkey AS customer_id"
    )
    fulfilled = read_table(spark, larger_dir, "orders").filter("o_orderstatus = 'F'")
    orders = fulfilled.selectExpr(
        "o_custkey AS customer_id",
        "date(o_orderdate) AS order_date",
        "CAST(o_totalprice AS decimal(18,2)) AS amount",
    )
    scored = rfm.rfm_scores(rfm.rfm_metrics(customers, orders, date(2001, 8, 1)))
    expected = {
        "count_if(order_count = 0)": 511,
        "sum(total_spend)": Decimal("12424925904.46"),
        "count_if(rfm_code = '5-5-5')": 750,
        "count_if(rfm_code = '1-1-1')": 1_267,
        "sum(customer_id * r_score)": 338_941_133,
        "sum(customer_id * f_score)": 351_427_666,
        "sum(customer_id * m_score)": 338_386_451,
    }
    assert dict(zip(expected, scored.selectExpr(*expected).first())) == expected


def test_stored_thresholds_score_new_customers(spark):
    existing = table(
        spark,
        METRICS_SCHEMA,
        [(n, date(2024, 1, n), n, Decimal(n)) for n in range(1, 11)],
    )
    new_customers = table(
        spark,
        METRICS_SCHEMA,
        [(11, None, 2, Decimal("2.01")), (12, date(2025, 1, 1), 5, 0)],
    )
    scored = rfm.score_by_thresholds(new_customers, rfm.score_thresholds(existing))
    assert rows_of(scored, "customer_id", *rfm.SCORES) == [(11, 1, 1, 2), (12, 5, 3, 1)]
