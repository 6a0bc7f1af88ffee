"""Data quality: source audits, profiling and per-batch checks on the sale feed."""

from martkit.plans.quality.audit import (
    order_total_reconciliation,
    orphan_key_report,
    price_outlier_check,
    source_quality_audit,
    status_sequence_check,
)
from martkit.plans.quality.feed_gates import (
    quality_gate,
    quarantine_feed_rows,
    suggest_quality_rules,
)
from martkit.plans.quality.feed_health import (
    amount_drift_check,
    batch_volume_check,
    feed_lateness_report,
)
from martkit.plans.quality.profiles import (
    approx_profile_columns,
    dependency_profile,
    duplicate_key_report,
    format_profile,
    frequent_key_profile,
    profile_columns,
)
from martkit.plans.quality.sql_checks import check_sql, check_value
from martkit.plans.quality.table_checks import (
    check_not_null,
    check_references,
    check_rule,
    check_unique,
    quality_report,
)

__all__ = [
    "amount_drift_check",
    "approx_profile_columns",
    "batch_volume_check",
    "check_not_null",
    "check_references",
    "check_rule",
    "check_sql",
    "check_unique",
    "check_value",
    "dependency_profile",
    "duplicate_key_report",
    "feed_lateness_report",
    "format_profile",
    "frequent_key_profile",
    "order_total_reconciliation",
    "orphan_key_report",
    "price_outlier_check",
    "profile_columns",
    "quality_gate",
    "quality_report",
    "quarantine_feed_rows",
    "source_quality_audit",
    "status_sequence_check",
    "suggest_quality_rules",
]
