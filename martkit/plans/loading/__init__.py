"""Automated, idempotent loads from raw increments into fact tables and marts."""

from martkit.plans.loading.checked import checked_etl_load, load_new_batches
from martkit.plans.loading.corrections import (
    load_and_repair_warehouse,
    reprocess_quarantined_rows,
    upsert_sales,
    withdraw_bad_batches,
)
from martkit.plans.loading.daily import (
    etl_load,
    follow_product_changes,
    prepare_sales,
    refresh_category_mart,
)
from martkit.plans.loading.drills import (
    archive_with_retry,
    etl_restart_after_stop,
    expire_old_releases,
    reload_with_retry,
)
from martkit.plans.loading.journal import run_journalled_load
from martkit.plans.loading.monthly_orders import (
    archive_history,
    archive_remainder,
    load_all_months,
    reload_closed_months,
)
from martkit.plans.loading.published import (
    compact_sales,
    expire_releases,
    read_published,
    revenue_by_release,
)
from martkit.plans.loading.scripts import month_to_date_report

__all__ = [
    "archive_history",
    "archive_remainder",
    "archive_with_retry",
    "checked_etl_load",
    "compact_sales",
    "etl_load",
    "etl_restart_after_stop",
    "expire_old_releases",
    "expire_releases",
    "follow_product_changes",
    "load_all_months",
    "load_and_repair_warehouse",
    "load_new_batches",
    "month_to_date_report",
    "prepare_sales",
    "read_published",
    "refresh_category_mart",
    "reload_closed_months",
    "reload_with_retry",
    "reprocess_quarantined_rows",
    "revenue_by_release",
    "run_journalled_load",
    "upsert_sales",
    "withdraw_bad_batches",
]
