"""Structured Streaming jobs. Each processes the data that arrived since its last run, then stops.

Late data is never dropped, so none of the jobs use a watermark. State per sale, order or record
is kept in warehouse tables rather than in executor state stores.
"""

from martkit.streaming.activity import ingest_new_files, stream_activity_mart
from martkit.streaming.feed_monitor import stream_quality_monitor
from martkit.streaming.rfm import stream_rfm_metrics
from martkit.streaming.sales import stream_daily_mart, stream_upsert_fact

__all__ = [
    "ingest_new_files",
    "stream_activity_mart",
    "stream_daily_mart",
    "stream_quality_monitor",
    "stream_rfm_metrics",
    "stream_upsert_fact",
]
