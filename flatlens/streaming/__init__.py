"""Structured Streaming loaders that clean feed rows as they land."""

from flatlens.streaming.feeds import (
    feed_stream,
    stream_batch_counts,
    stream_city_stats,
    stream_feed_load,
    stream_quarantine_invalid,
)

__all__ = [
    "feed_stream",
    "stream_batch_counts",
    "stream_city_stats",
    "stream_feed_load",
    "stream_quarantine_invalid",
]
