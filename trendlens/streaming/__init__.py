"""Structured Streaming jobs over the trending feed."""

from trendlens.streaming.exits import chart_exits
from trendlens.streaming.feeds import (
    channel_appearances,
    daily_top_keyword_late,
    dedup_rows,
    feed_stream,
    hourly_ingest_counts,
    ingest_csv,
    keyword_totals,
    late_rows,
    read_ingested,
    video_breakouts,
)

__all__ = [
    "channel_appearances",
    "chart_exits",
    "daily_top_keyword_late",
    "dedup_rows",
    "feed_stream",
    "hourly_ingest_counts",
    "ingest_csv",
    "keyword_totals",
    "late_rows",
    "read_ingested",
    "video_breakouts",
]
