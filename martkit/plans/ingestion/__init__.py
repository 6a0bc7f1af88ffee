"""Data ingestion and export: landing files, a marketplace report API, and databases."""

from martkit.plans.ingestion.activity_files import (
    file_load_history,
    load_activity_files,
    read_activity,
    report_arrivals,
)
from martkit.plans.ingestion.marketplace import (
    extract_to_mart,
    fetch_and_retry,
    fetch_extracts,
    retry_failed_pages,
)
from martkit.plans.ingestion.sale_extracts import read_sale_extracts

__all__ = [
    "extract_to_mart",
    "fetch_and_retry",
    "fetch_extracts",
    "file_load_history",
    "load_activity_files",
    "read_activity",
    "read_sale_extracts",
    "report_arrivals",
    "retry_failed_pages",
]
