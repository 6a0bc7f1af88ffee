"""Marts and reports on orders, sales and shipments."""

from martkit.plans.marts.analyst_queries import above_average_buyers, run_query
from martkit.plans.marts.backlog import order_backlog_mart
from martkit.plans.marts.estimates import (
    approx_amount_quantiles,
    approx_distinct_buyers_mart,
)
from martkit.plans.marts.order_sequences import (
    order_neighbours,
    order_ranks,
    order_spend_windows,
)
from martkit.plans.marts.restatements import mart_restatement_report
from martkit.plans.marts.retention import cohort_retention_mart, customer_retention_mart
from martkit.plans.marts.revenue import (
    enrich_order_lines,
    monthly_order_mart,
    revenue_rollup_mart,
    top_products_mart,
)
from martkit.plans.marts.shipping import seller_commission_mart, shipping_mart

__all__ = [
    "above_average_buyers",
    "approx_amount_quantiles",
    "approx_distinct_buyers_mart",
    "cohort_retention_mart",
    "customer_retention_mart",
    "enrich_order_lines",
    "mart_restatement_report",
    "monthly_order_mart",
    "order_backlog_mart",
    "order_neighbours",
    "order_ranks",
    "order_spend_windows",
    "revenue_rollup_mart",
    "run_query",
    "seller_commission_mart",
    "shipping_mart",
    "top_products_mart",
]
