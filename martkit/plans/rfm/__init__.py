"""Customer value analytics: RFM metrics, scores, history and the models trained on them."""

from martkit.plans.rfm.clusters import rfm_clusters
from martkit.plans.rfm.history import rfm_quarterly_history, rfm_segment_transitions
from martkit.plans.rfm.mart import approx_rfm_scores, rfm_mart, rfm_segment_summary
from martkit.plans.rfm.metrics import rfm_metrics, rfm_metrics_from_status_log
from martkit.plans.rfm.peers import rfm_by_market_segment
from martkit.plans.rfm.repeat_purchase import repeat_purchase_model
from martkit.plans.rfm.value_classes import customer_abc_classes, order_amount_deciles

__all__ = [
    "approx_rfm_scores",
    "customer_abc_classes",
    "order_amount_deciles",
    "repeat_purchase_model",
    "rfm_by_market_segment",
    "rfm_clusters",
    "rfm_mart",
    "rfm_metrics",
    "rfm_metrics_from_status_log",
    "rfm_quarterly_history",
    "rfm_segment_summary",
    "rfm_segment_transitions",
]
