"""Sources and sinks: raw feeds, landed CSVs, the listing history, reports and marts."""

from flatlens.sources.feeds import (
    default_city,
    discover_feed,
    feed_file_name,
    land_raw,
    landed_feed_stream,
    normalize_feed,
    read_batch,
    read_feed,
    read_feed_table,
    snake_case,
)
from flatlens.sources.tables import (
    load_listings,
    read_listings,
    read_processed,
    register_views,
    write_clustered,
    write_mart,
    write_processed,
    write_reports,
)

__all__ = [
    "default_city",
    "discover_feed",
    "feed_file_name",
    "land_raw",
    "landed_feed_stream",
    "normalize_feed",
    "read_batch",
    "read_feed",
    "read_feed_table",
    "snake_case",
    "load_listings",
    "read_listings",
    "read_processed",
    "register_views",
    "write_clustered",
    "write_mart",
    "write_processed",
    "write_reports",
]
