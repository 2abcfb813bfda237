"""Structured Streaming jobs that keep tables up to date as files and messages arrive.

Each job class runs on live streams and has a ``stream_*`` function that replays a recorded feed.
"""

from dialbook.streaming.addresses import stream_marketing_addresses
from dialbook.streaming.calls import stream_best_performers, stream_csv_call_totals
from dialbook.streaming.sales import (
    stream_sales_ingest,
    stream_sliding_country_sales,
    stream_top_products_netherlands,
)
from dialbook.streaming.sessions import stream_selling_sessions
from dialbook.streaming.shifts import stream_shift_sales

__all__ = [
    "stream_best_performers",
    "stream_csv_call_totals",
    "stream_marketing_addresses",
    "stream_sales_ingest",
    "stream_selling_sessions",
    "stream_shift_sales",
    "stream_sliding_country_sales",
    "stream_top_products_netherlands",
]
